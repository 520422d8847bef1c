"""Change feed upserts into Parquet targets, and pre-upsert checks."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tideload import Job
from tideload.operators import upsert
from tideload.queries.service import (
    CHANGE_ORDER_COLUMNS,
    DELIVERY_CUTOFFS,
    NO_SAMPLE_OPTIONS,
    COLUMNS_WITH_UPDATE_DAY,
    Workspace,
    build_incremental_feed_source,
    table,
    build_table_source,
)

CANDIDATE_KEYS = ("id", "tenant,id", "tenant,id,updated_at", "change_no")

LATEST_FIRST_ORDER_SQL = "updated_at DESC NULLS LAST, change_no DESC, delivery DESC"

LATEST_VERSIONS_SQL = f"""
    FROM change_feed QUALIFY id IS NULL OR row_number() OVER (PARTITION BY id ORDER BY {LATEST_FIRST_ORDER_SQL}) = 1
"""


def latest_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each id, keeping all rows with a null id."""
    return upsert.latest_by_key(
        table(spark, data_dir, "change_feed"), ["id"], CHANGE_ORDER_COLUMNS
    )


UPSERTED_BY_TENANT_AND_ID_SQL = f"""
    FROM change_feed
    QUALIFY tenant IS NULL OR id IS NULL
         OR row_number() OVER (PARTITION BY tenant, id ORDER BY delivery > 8 DESC, {LATEST_FIRST_ORDER_SQL}) = 1
"""


def upsert_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed by tenant and id in two batches and return the target. The later batch takes precedence."""
    workspace = Workspace(spark, "composite-upsert")
    target = workspace.parquet(
        mode="upsert", unique_key="tenant,id", order_by=CHANGE_ORDER_COLUMNS
    )
    job = Job(
        "upsert_changes",
        build_table_source(data_dir, "change_feed"),
        target,
        NO_SAMPLE_OPTIONS,
    )
    return _load_in_two_batches(workspace, job, first_ends_with=8)


UPSERTED_INTO_DAY_PARTITIONS_SQL = f"""
    SELECT *, updated_at::DATE AS update_day FROM change_feed
    QUALIFY id IS NULL OR row_number() OVER (PARTITION BY id ORDER BY delivery > 11 DESC, {LATEST_FIRST_ORDER_SQL}) = 1
"""


def upsert_partitioned_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the last delivery into daily partitions of earlier deliveries. Updated records can change partition."""
    workspace = Workspace(spark, "day-upsert")
    target = workspace.parquet(
        mode="upsert",
        unique_key="id",
        order_by=CHANGE_ORDER_COLUMNS,
        partition_by="update_day",
    )
    job = Job(
        "upsert_changes",
        build_table_source(data_dir, "change_feed", columns=COLUMNS_WITH_UPDATE_DAY),
        target,
        NO_SAMPLE_OPTIONS,
    )
    return _load_in_two_batches(workspace, job, first_ends_with=11)


def _load_in_two_batches(
    workspace: Workspace, job: Job, first_ends_with: int
) -> DataFrame:
    workspace.run(job, delivery=first_ends_with)
    return workspace.load(
        replace(job, source=replace(job.source, where=f"delivery > {first_ends_with}"))
    )


UPSERTED_WITH_LOOKBACK_SQL = f"""
    WITH runs(run_no, seen, mark) AS (
        VALUES (1, 4, NULL),
               (2, 8, (SELECT max(updated_at) FROM change_feed WHERE delivery <= 4)),
               (3, 2147483647, (SELECT max(updated_at) FROM change_feed WHERE delivery <= 8))
    )
    SELECT f.* FROM change_feed f JOIN runs ON delivery <= seen
    WHERE id IS NOT NULL AND (mark IS NULL OR updated_at > mark - INTERVAL 72 HOURS)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_no DESC, {LATEST_FIRST_ORDER_SQL}) = 1
"""


def lookback_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load late-arriving rows using a three-day lookback window. The upsert deduplicates reprocessed rows."""
    workspace = Workspace(spark, "lookback")
    target = workspace.parquet(
        mode="upsert", unique_key="id", order_by=CHANGE_ORDER_COLUMNS, null_keys="drop"
    )
    job = Job(
        "upsert_changes",
        build_incremental_feed_source(data_dir, lookback_window="3 days"),
        target,
        NO_SAMPLE_OPTIONS,
    )
    return workspace.load(job, DELIVERY_CUTOFFS)


UPSERT_OUTCOMES_SQL = f"""
    WITH ranked AS (
        SELECT *, row_number() OVER (PARTITION BY delivery > 8, tenant, id ORDER BY {LATEST_FIRST_ORDER_SQL}) AS place
        FROM change_feed
    ),
    outcomes AS (
        SELECT b.tenant, CASE
            WHEN b.tenant IS NULL OR b.id IS NULL THEN 'null_key'
            WHEN b.place > 1 THEN 'superseded'
            WHEN s.id IS NULL THEN 'inserted'
            WHEN b.val IS NOT DISTINCT FROM s.val AND b.amount IS NOT DISTINCT FROM s.amount THEN 'unchanged'
            ELSE 'updated'
        END AS outcome
        FROM (FROM ranked WHERE delivery > 8) b
        LEFT JOIN (FROM ranked WHERE delivery <= 8 AND place = 1) s ON s.tenant = b.tenant AND s.id = b.id
    )
    SELECT tenant, count(*) FILTER (outcome = 'inserted') AS inserted, count(*) FILTER (outcome = 'updated') AS updated,
           count(*) FILTER (outcome = 'unchanged') AS unchanged, count(*) FILTER (outcome = 'superseded') AS superseded,
           count(*) FILTER (outcome = 'null_key') AS null_key
    FROM outcomes
    GROUP BY tenant
"""


def upsert_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run an upsert of the rows after delivery 8, and return row counts by outcome for each tenant."""
    feed_df = table(spark, data_dir, "change_feed")
    existing_df = feed_df.where("delivery <= 8")
    batch_df = feed_df.where("delivery > 8")
    return upsert.dry_run_upsert(
        existing_df,
        batch_df,
        ["tenant", "id"],
        CHANGE_ORDER_COLUMNS,
        ["val", "amount"],
        report_by=["tenant"],
    )


KEY_UNIQUENESS_SQL = "UNION ALL".join(f"""
    SELECT '{candidate}' AS candidate,
           CAST((SELECT count(*) FROM change_feed) - coalesce(sum(n), 0) AS BIGINT) AS null_rows,
           count(*) AS distinct_keys, count(*) FILTER (n > 1) AS repeated_keys, coalesce(max(n), 0) AS max_rows_per_key,
           count(*) = (SELECT count(*) FROM change_feed) AS is_unique
    FROM (
        SELECT count(*) AS n FROM change_feed WHERE COLUMNS({candidate.split(",")}) IS NOT NULL GROUP BY {candidate}
    )
    """ for candidate in CANDIDATE_KEYS)


def unique_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each of the change feed's four candidate keys for duplicates and nulls."""
    candidates = [candidate.split(",") for candidate in CANDIDATE_KEYS]
    return upsert.check_unique_keys(table(spark, data_dir, "change_feed"), candidates)
