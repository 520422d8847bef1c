"""Incremental loads of the change feed using a high watermark."""

from __future__ import annotations

import math
from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideload import Job, Source, Target, WatermarkStore
from tideload.frames import create_local_df
from tideload.operators.watermarks import Watermark
from tideload.plans.catch_up import catch_up
from tideload.plans.fan_out import run_per_owner
from tideload.plans.parallel import parallel_map
from tideload.plans.runner import preview_batch
from tideload.queries.service import (
    DELIVERY_CUTOFFS,
    NO_SAMPLE_OPTIONS,
    COLUMNS_WITH_UPDATE_DAY,
    Workspace,
    build_incremental_feed_source,
    table,
    build_table_source,
)

THREE_BATCHES_SQL = """
    WITH batch1 AS (SELECT * FROM change_feed WHERE delivery <= 4),
    saved1 AS (SELECT max(updated_at) AS mark FROM batch1),
    batch2 AS (SELECT f.* FROM change_feed f, saved1 WHERE delivery <= 8 AND (mark IS NULL OR updated_at > mark)),
    saved2 AS (SELECT coalesce(max(updated_at), (SELECT mark FROM saved1)) AS mark FROM batch2),
    batch3 AS (SELECT f.* FROM change_feed f, saved2 WHERE mark IS NULL OR updated_at > mark)
"""

APPENDED_BATCHES_SQL = (
    f"{THREE_BATCHES_SQL} FROM batch1 UNION ALL FROM batch2 UNION ALL FROM batch3"
)


def incremental_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append rows above the watermark in three runs and return the target. Late-arriving rows are never loaded."""
    workspace = Workspace(spark, "append")
    return workspace.load(
        Job(
            "append_changes",
            build_incremental_feed_source(data_dir),
            workspace.parquet(),
            NO_SAMPLE_OPTIONS,
        ),
        DELIVERY_CUTOFFS,
    )


LAST_BATCH_SQL = f"{THREE_BATCHES_SQL} FROM batch3"


def incremental_delta_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each run's batch as CSV, overwriting the previous one, and return the last export."""
    workspace = Workspace(spark, "delta-export")
    export_target = Target("csv", workspace.path("export"), mode="overwrite")
    return workspace.load(
        Job(
            "export_changes",
            build_incremental_feed_source(data_dir),
            export_target,
            NO_SAMPLE_OPTIONS,
        ),
        DELIVERY_CUTOFFS,
    )


BATCH_PROFILE_SQL = """
    WITH saved AS (SELECT max(updated_at) AS mark FROM change_feed WHERE delivery <= 8),
    batch AS (SELECT f.* FROM change_feed f, saved WHERE mark IS NULL OR updated_at > mark)
    SELECT 'updated_at' AS column_name, count(*) AS row_count, count(*) - count(updated_at) AS null_count,
           strftime(min(updated_at), '%Y-%m-%d %H:%M:%S.%f') AS min_value,
           strftime(max(updated_at), '%Y-%m-%d %H:%M:%S.%f') AS max_value
    FROM batch
""" + "".join(
    f"UNION ALL SELECT '{name}', count(*), count(*) - count({name}), min({name})::TEXT, max({name})::TEXT FROM batch\n"
    for name in ("change_no", "id", "tenant", "val", "amount", "delivery")
)


def incremental_run_with_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial load, then an incremental load with all stages enabled, and return the second batch's profile."""
    workspace = Workspace(spark, "profiled-run")
    job = Job(
        "append_changes", build_incremental_feed_source(data_dir), workspace.parquet()
    )
    workspace.run(job, delivery=8)
    profile_df = workspace.run(job, compute_summary=True).profile
    return profile_df.select(
        "column_name", "row_count", "null_count", "min_value", "max_value"
    )


RUN_LEDGER_SQL = """
    WITH runs(run_no, seen) AS (VALUES (1, 4), (2, 4), (3, 8), (4, 2147483647)),
    saves AS (SELECT *, (SELECT max(change_no) FROM change_feed WHERE delivery <= seen) AS watermark_after FROM runs),
    starts AS (SELECT *, lag(watermark_after) OVER (ORDER BY run_no) AS watermark_before FROM saves),
    loads AS (
        SELECT *, (
            SELECT count(*) FROM change_feed
            WHERE delivery <= seen AND (watermark_before IS NULL OR change_no > watermark_before)
        ) AS rows_loaded
        FROM starts
    )
    SELECT run_no, watermark_before, rows_loaded, watermark_after,
           CAST(sum(rows_loaded) OVER (ORDER BY run_no) AS BIGINT) AS target_rows
    FROM loads
"""


def incremental_run_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load incrementally by `change_no` in four runs and return per-run metrics. The second run has no new rows."""
    workspace = Workspace(spark, "ledger")
    source = build_table_source(data_dir, "change_feed", incremental_key="change_no")
    job = Job("append_by_number", source, workspace.parquet(), NO_SAMPLE_OPTIONS)
    run_metrics = []
    for run_no, delivery in enumerate((4, 4, 8, None), start=1):
        result = workspace.run(job, delivery)
        target_row_count = workspace.read(job.target).count()
        run_metrics.append(
            (
                run_no,
                result.watermark_before,
                result.rows,
                result.watermark_after,
                target_row_count,
            )
        )
    schema = "run_no int, watermark_before string, rows_loaded bigint, watermark_after string, target_rows bigint"
    watermark_casts = {
        name: F.col(name).cast("bigint")
        for name in ("watermark_before", "watermark_after")
    }
    return create_local_df(spark, run_metrics, schema).withColumns(watermark_casts)


LOADS_BY_DELIVERY_SQL = """
    WITH newest AS (SELECT delivery, max(updated_at) AS newest FROM change_feed GROUP BY delivery),
    saves AS (SELECT delivery, max(newest) OVER (ORDER BY delivery) AS watermark FROM newest),
    starts AS (SELECT *, lag(watermark) OVER (ORDER BY delivery) AS mark FROM saves),
    loads AS (
        SELECT s.delivery, s.watermark, count(*) FILTER (mark IS NULL OR updated_at > mark) AS rows_loaded
        FROM starts s JOIN change_feed f ON f.delivery <= s.delivery
        GROUP BY ALL
    )
    SELECT delivery, rows_loaded, watermark, CAST(sum(rows_loaded) OVER (ORDER BY delivery) AS BIGINT) AS target_rows
    FROM loads
"""


def scheduled_incremental_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a scheduler by running the same job once per delivery, and return per-run metrics."""
    workspace = Workspace(spark, "schedule")
    job = Job(
        "append_changes",
        build_incremental_feed_source(data_dir),
        workspace.parquet(),
        NO_SAMPLE_OPTIONS,
    )
    run_metrics = []
    for (delivery,) in sorted(
        table(spark, data_dir, "change_feed").select("delivery").distinct().collect()
    ):
        result = workspace.run(job, delivery)
        run_metrics.append(
            (
                delivery,
                result.rows,
                result.watermark_after,
                workspace.read(job.target).count(),
            )
        )
    metrics_df = create_local_df(
        spark,
        run_metrics,
        "delivery int, rows_loaded bigint, watermark string, target_rows bigint",
    )
    return metrics_df.withColumn("watermark", F.col("watermark").cast("timestamp_ntz"))


REFRESHED_TARGET_SQL = (
    f"{THREE_BATCHES_SQL} FROM change_feed WHERE delivery <= 8 UNION ALL FROM batch3"
)


def full_refresh_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully refresh the target in the second run to recover missed rows, then resume incremental loading."""
    workspace = Workspace(spark, "refresh")
    job = Job(
        "append_changes",
        build_incremental_feed_source(data_dir),
        workspace.parquet(),
        NO_SAMPLE_OPTIONS,
    )
    workspace.run(job, delivery=4)
    workspace.run(
        replace(job, target=replace(job.target, mode="overwrite")),
        delivery=8,
        full_refresh=True,
    )
    return workspace.load(job)


COPIES_AFTER_RELOAD_SQL = f"""
    {THREE_BATCHES_SQL}
    SELECT change_no, delivery, count(*) AS copies
    FROM (FROM batch1 UNION ALL FROM batch2 UNION ALL FROM change_feed)
    GROUP BY ALL
"""


def full_refresh_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ignore the watermark in the third append run, and count the copies of each change in the target."""
    workspace = Workspace(spark, "reload")
    job = Job(
        "append_changes",
        build_incremental_feed_source(data_dir),
        workspace.parquet(),
        NO_SAMPLE_OPTIONS,
    )
    workspace.run(job, delivery=4)
    workspace.run(job, delivery=8)
    workspace.run(job, ignore_watermark=True)
    return (
        workspace.read(job.target)
        .groupBy("change_no", "delivery")
        .agg(F.count("*").alias("copies"))
    )


LOADED_UP_TO_NOW_SQL = f"""
    WITH changes AS (FROM change_feed WHERE updated_at IS NULL OR updated_at <= make_timestamp(epoch_us(now())))
    FROM (WITH change_feed AS (FROM changes) FROM ({APPENDED_BATCHES_SQL}))
"""


def append_without_future_rows(
    spark: SparkSession, data_dir: str, now: str | None = None
) -> DataFrame:
    """Append in three runs, deferring rows dated after `now`, and return the target.

    Without this upper bound, one mistyped year would advance the watermark and block loads until that year.
    `now` defaults to the current UTC time.
    """
    workspace = Workspace(spark, "up-to-now")
    now = now or f"{datetime.now(timezone.utc):%Y-%m-%d %H:%M:%S}"
    job = Job(
        "append_changes",
        build_incremental_feed_source(data_dir),
        workspace.parquet(),
        replace(NO_SAMPLE_OPTIONS, up_to=now),
    )
    return workspace.load(job, DELIVERY_CUTOFFS)


TOTALS_BY_RECORD_SQL = """
    SELECT id, count(*) AS change_count, CAST(sum(amount) AS DECIMAL(24, 2)) AS amount_sum,
           max(updated_at) AS last_updated
    FROM changes
    WHERE id IS NOT NULL
    GROUP BY id
"""

UPSERTED_TOTALS_SQL = f"""
    WITH totals1 AS (WITH changes AS (FROM change_feed WHERE delivery <= 4) {TOTALS_BY_RECORD_SQL}),
    totals2 AS (WITH changes AS (FROM change_feed WHERE delivery <= 8) {TOTALS_BY_RECORD_SQL}),
    totals3 AS (WITH changes AS (FROM change_feed) {TOTALS_BY_RECORD_SQL}),
    offered AS (
        SELECT *, 1 AS run_no, NULL AS mark FROM totals1
        UNION ALL SELECT *, 2, (SELECT max(last_updated) FROM totals1) FROM totals2
        UNION ALL SELECT *, 3, (SELECT max(last_updated) FROM totals2) FROM totals3
    )
    SELECT * EXCLUDE (run_no, mark) FROM offered
    WHERE mark IS NULL OR last_updated > mark
    QUALIFY run_no = max(run_no) OVER (PARTITION BY id)
"""


def incremental_query_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain totals per id by upserting the aggregated rows whose `last_updated` is above the watermark."""
    workspace = Workspace(spark, "totals")
    inputs = {"changes": build_table_source(data_dir, "change_feed")}
    source = Source(
        "query",
        query=TOTALS_BY_RECORD_SQL,
        inputs=inputs,
        incremental_key="last_updated",
    )
    return workspace.load(
        Job(
            "upsert_totals",
            source,
            workspace.parquet(mode="upsert", unique_key="id"),
            NO_SAMPLE_OPTIONS,
        ),
        DELIVERY_CUTOFFS,
    )


WATERMARKS_BY_KEY_SQL = "UNION ALL".join(
    f"""
    SELECT '{name}' AS key_name, {to_string_template.format("any_value(mark)")} AS first_watermark,
           count(change_no) FILTER (mark IS NULL OR {key} > mark) AS second_rows,
           {to_string_template.format(f"max({key})")} AS second_watermark
    FROM (SELECT max({key}) AS mark FROM change_feed WHERE delivery <= 6) LEFT JOIN change_feed ON true
    """
    for name, key, to_string_template in (
        ("change_no", "change_no", "{}::TEXT"),
        ("amount", "amount", "{}::TEXT"),
        ("val", "val", "{}"),
        ("updated_at", "updated_at", "strftime({}, '%Y-%m-%d %H:%M:%S.%f')"),
        ("update_day", "updated_at::DATE", "{}::TEXT"),
    )
)


def watermark_key_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five jobs twice, each with a different incremental key type, and return the persisted watermarks."""
    workspace = Workspace(spark, "key-types")

    def run_job_twice(key: str) -> tuple:
        source = build_table_source(
            data_dir,
            "change_feed",
            columns=COLUMNS_WITH_UPDATE_DAY,
            incremental_key=key,
        )
        job = Job(f"append_by_{key}", source, workspace.parquet(key), NO_SAMPLE_OPTIONS)
        workspace.run(job, delivery=6)
        second_run = workspace.run(job)
        return (
            key,
            second_run.watermark_before,
            second_run.rows,
            second_run.watermark_after,
        )

    run_metrics = parallel_map(
        spark, run_job_twice, ("change_no", "amount", "val", "updated_at", "update_day")
    )
    schema = "key_name string, first_watermark string, second_rows bigint, second_watermark string"
    return create_local_df(spark, run_metrics, schema)


CHUNKS_SQL = """
    WITH RECURSIVE ranked AS (
        SELECT updated_at, sum(count(*)) OVER (ORDER BY updated_at) AS rows_up_to
        FROM change_feed WHERE updated_at IS NOT NULL GROUP BY updated_at
    ),
    sizes AS (
        SELECT count(updated_at) AS timed, count(*) - timed AS untimed, (timed + 5) // 6 AS budget FROM change_feed
    ),
    runs(run_no, taken_before, taken) AS (
        SELECT 0, 0::HUGEINT, 0::HUGEINT
        UNION ALL
        SELECT run_no + 1, taken,
               coalesce((SELECT min(rows_up_to) FROM ranked WHERE rows_up_to >= taken + budget), timed)
        FROM runs, sizes
        WHERE run_no = 0 OR taken < timed
    )
    SELECT run_no, CAST(taken - taken_before + if(run_no = 1, untimed, 0) AS BIGINT) AS rows_loaded,
           updated_at AS watermark
    FROM sizes, runs LEFT JOIN ranked ON rows_up_to = taken
    WHERE run_no > 0
"""


def catch_up_in_chunks(
    spark: SparkSession, data_dir: str, chunks: int = 6
) -> DataFrame:
    """Backfill the whole feed in about `chunks` restartable runs of similar size, and return per-run metrics."""
    workspace = Workspace(spark, "catch-up")
    job = Job(
        "catch_up",
        build_incremental_feed_source(data_dir),
        workspace.parquet(),
        NO_SAMPLE_OPTIONS,
    )
    backlog_count = (
        table(spark, data_dir, "change_feed").where("updated_at IS NOT NULL").count()
    )
    results = catch_up(
        spark,
        job,
        workspace.state,
        rows_per_run=max(1, math.ceil(backlog_count / chunks)),
    )
    run_metrics = [
        (run_no, result.rows, result.watermark_after)
        for run_no, result in enumerate(results, start=1)
    ]
    metrics_df = create_local_df(
        spark, run_metrics, "run_no int, rows_loaded bigint, watermark string"
    )
    return metrics_df.withColumn("watermark", F.col("watermark").cast("timestamp_ntz"))


LOADS_BY_TENANT_SQL = """
    WITH last_saves AS (FROM watermark_saves QUALIFY save_no = max(save_no) OVER (PARTITION BY job_name)),
    saved AS (
        SELECT job_name, TRY_CAST(watermark AS TIMESTAMP) AS mark FROM last_saves
        WHERE key_type = 'timestamp' AND strftime(mark, '%Y-%m-%d %H:%M:%S.%f') = watermark
    )
    SELECT tenant, mark AS watermark_before, count(*) FILTER (mark IS NULL OR updated_at > mark) AS rows_loaded,
           greatest(mark, max(updated_at)) AS watermark_after
    FROM change_feed LEFT JOIN saved ON job_name = tenant
    WHERE tenant IS NOT NULL
    GROUP BY tenant, mark
"""


def resume_from_saved_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume each tenant's load from its saved watermark, using a copy of the state, and return per-tenant metrics."""
    workspace = Workspace(spark, "resume")
    WatermarkStore(spark, workspace.state).add_saves(
        table(spark, data_dir, "watermark_saves")
    )
    job = Job(
        "append_per_tenant",
        build_incremental_feed_source(data_dir),
        workspace.parquet(),
    )
    return run_per_owner(spark, job, workspace.state, "tenant").withColumnRenamed(
        "job_name", "tenant"
    )


def preview_rows(
    spark: SparkSession,
    data_dir: str,
    watermark: str = "2024-01-15 00:00:00.000000",
    num_rows: int = 50,
) -> DataFrame:
    """Return up to `num_rows` rows of the batch that a run resuming from `watermark` would load."""
    return preview_batch(
        spark,
        build_incremental_feed_source(data_dir),
        Watermark("timestamp", watermark),
        num_rows,
    )
