"""Full-table file-to-file loads and loads of query results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideload import Job, Source, Target, open_target
from tideload.frames import create_local_df, union_all
from tideload.plans.definitions import resolve_job
from tideload.plans.job import CODECS
from tideload.plans.parallel import parallel_map
from tideload.queries.service import NO_SAMPLE_OPTIONS, Workspace, build_table_source

ALL_SUBSCRIBERS_SQL = "SELECT * FROM subscribers"


def parquet_copy_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the subscribers twice, first creating and then overwriting the target, and return its contents."""
    workspace = Workspace(spark, "copy")
    job = Job(
        "copy_subscribers",
        build_table_source(data_dir, "subscribers"),
        workspace.parquet(mode="overwrite"),
    )
    workspace.run(job)
    return workspace.load(job)


ALL_SUBSCRIBER_UPDATES_SQL = "SELECT * FROM subscriber_updates"


def object_store_round_trip(
    spark: SparkSession, data_dir: str, bucket_uri: str | None = None
) -> DataFrame:
    """Upload the nested subscriber updates to `bucket_uri`, download them again, and return the downloaded rows."""
    workspace = Workspace(spark, "object-store")
    bucket_target = Target(
        "parquet", bucket_uri or workspace.path("bucket"), mode="overwrite"
    )
    workspace.run(
        Job(
            "upload",
            build_table_source(data_dir, "subscriber_updates"),
            bucket_target,
            NO_SAMPLE_OPTIONS,
        )
    )
    return workspace.load(
        Job(
            "download",
            Source("parquet", bucket_target.path),
            workspace.parquet(mode="overwrite"),
            NO_SAMPLE_OPTIONS,
        )
    )


REVENUE_BY_REGION_SQL = """
    SELECT r_name, CAST(year(o_orderdate) AS INT) AS order_year, count(*) AS line_count,
           sum(l_extendedprice * (1 - l_discount)) AS revenue
    FROM lineitem
    JOIN orders ON l_orderkey = o_orderkey
    JOIN customer ON o_custkey = c_custkey
    JOIN nation ON c_nationkey = n_nationkey
    JOIN region ON n_regionkey = r_regionkey
    GROUP BY r_name, order_year
"""

# Equivalent query that pre-aggregates before joining to avoid join skew from large orders or customers.
REVENUE_BY_REGION_STAGED_SQL = """
    WITH per_order AS (
        SELECT l_orderkey, count(*) AS line_count, sum(l_extendedprice * (1 - l_discount)) AS revenue
        FROM lineitem
        GROUP BY l_orderkey
    ),
    per_customer AS (
        SELECT o_custkey, year(o_orderdate) AS order_year, sum(line_count) AS line_count, sum(revenue) AS revenue
        FROM per_order JOIN orders ON l_orderkey = o_orderkey
        GROUP BY o_custkey, order_year
    )
    SELECT r_name, order_year, sum(line_count) AS line_count, sum(revenue) AS revenue
    FROM per_customer
    JOIN customer ON o_custkey = c_custkey
    JOIN nation ON c_nationkey = n_nationkey
    JOIN region ON n_regionkey = r_regionkey
    GROUP BY r_name, order_year
"""


def query_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load line item counts and revenue by region and year from a SQL query over five tables."""
    tables = ("lineitem", "orders", "customer", "nation", "region")
    return _load_query(spark, data_dir, REVENUE_BY_REGION_STAGED_SQL, *tables)


TOP_ORDER_PER_CUSTOMER_SQL = """
    SELECT o_custkey, o_orderkey, o_totalprice, o_orderdate
    FROM (
        SELECT *,
               row_number() OVER (PARTITION BY o_custkey ORDER BY o_totalprice DESC NULLS LAST, o_orderkey) AS place
        FROM orders
        WHERE o_custkey IS NOT NULL
    )
    WHERE place = 1
"""


def query_top_order_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each customer's largest order. Spark applies the rank limit in each task before the shuffle."""
    return _load_query(spark, data_dir, TOP_ORDER_PER_CUSTOMER_SQL, "orders")


def _load_query(
    spark: SparkSession, data_dir: str, query: str, *tables: str
) -> DataFrame:
    workspace = Workspace(spark, "query")
    source = Source(
        "query",
        query=query,
        inputs={name: build_table_source(data_dir, name) for name in tables},
    )
    return workspace.load(
        Job(
            "load_query", source, workspace.parquet(mode="overwrite"), NO_SAMPLE_OPTIONS
        )
    )


def named_job_report(
    spark: SparkSession, data_dir: str, job_name: str = "copy_subscribers"
) -> DataFrame:
    """Run a configured job by name with three sets of overrides, and report each run's metrics and throughput.

    `python -m tideload run DEFINITIONS JOB` is the CLI equivalent for a job defined in a file.
    """
    workspace = Workspace(spark, "named-job")
    job_config = {
        "source": {"type": "parquet", "path": f"{data_dir}/subscribers.parquet"},
        "target": {
            "type": "parquet",
            "path": workspace.path("target"),
            "mode": "overwrite",
        },
    }
    job = resolve_job({"copy_subscribers": job_config}, job_name)
    variants = {
        "defaults": {},
        "all_on": {"sample_rows": 200, "compute_summary": True},
        "all_off": {"compute_counts": False, "sample_data": False},
    }
    report_rows = []
    for variant, overrides in variants.items():
        result = workspace.run(job, **overrides)
        preview_row_count = None if result.preview is None else len(result.preview)
        profiled_column_count = (
            None if result.profile is None else result.profile.count()
        )
        target_row_count = workspace.read(job.target).count()
        report_rows.append(
            (
                variant,
                result.rows,
                preview_row_count,
                profiled_column_count,
                target_row_count,
                result.timings.total_s,
                result.rows_per_s,
            )
        )
    return create_local_df(
        spark,
        report_rows,
        "variant string, row_count bigint, preview_rows bigint, profiled_columns int, target_rows bigint, "
        "duration_s double, rows_per_s double",
    )


TOTALS_BY_DAY_PARTITION_SQL = """
    SELECT strftime(updated_at, 'year=%Y/month=%m/day=%d') AS folder, count(*) AS row_count,
           CAST(sum(amount) AS DECIMAL(24, 2)) AS amount_sum
    FROM change_feed
    GROUP BY folder
"""


def partitioned_export_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the change feed partitioned by year, month and day, and return the totals for each partition."""
    workspace = Workspace(spark, "day-export")
    target = workspace.parquet(mode="overwrite", calendar_column="updated_at")
    target_df = workspace.load(
        Job(
            "export_by_day",
            build_table_source(data_dir, "change_feed"),
            target,
            NO_SAMPLE_OPTIONS,
        )
    )
    file_totals_df = target_df.groupBy("_metadata.file_path").agg(
        F.count("*").alias("rows"), F.sum("amount").alias("amount")
    )
    partition_path = F.regexp_extract(
        "file_path", r"(year=[0-9]+/month=[0-9]+/day=[0-9]+)/[^/]+$", 1
    )
    return file_totals_df.groupBy(
        F.nullif(partition_path, F.lit("")).alias("folder")
    ).agg(
        F.sum("rows").alias("row_count"),
        F.sum("amount").cast("decimal(24,2)").alias("amount_sum"),
    )


def parquet_codec_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the change feed with each compression codec, and report each target's totals and size in bytes."""
    workspace = Workspace(spark, "codecs")

    def write_and_summarize(codec: str) -> DataFrame:
        target = workspace.parquet(codec, mode="overwrite", compression=codec)
        target_df = workspace.load(
            Job(
                f"write_{codec}",
                build_table_source(data_dir, "change_feed"),
                target,
                NO_SAMPLE_OPTIONS,
            )
        )
        total_bytes = (
            open_target(spark, target).data_files().agg(F.sum("length")).first()[0]
        )
        return target_df.agg(
            F.lit(codec).alias("codec"),
            F.count("*").alias("row_count"),
            F.sum("amount").alias("amount_sum"),
            F.sum(F.length("val")).alias("val_chars"),
            F.lit(total_bytes).cast("bigint").alias("total_bytes"),
        )

    return union_all(parallel_map(spark, write_and_summarize, CODECS))
