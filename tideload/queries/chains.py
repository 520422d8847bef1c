"""Run a pipeline of dependent jobs in a single call."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tideload import Job, Source, run_jobs
from tideload.queries.service import (
    NO_SAMPLE_OPTIONS,
    Workspace,
    limit_job_to_delivery,
    build_table_source,
)

TOTALS_BY_PAYMENT_METHOD_SQL = """
    SELECT payment_method, count(*) AS row_count, CAST(sum(tenure) AS BIGINT) AS tenure_sum,
           max(update_no) AS last_update_no
    FROM customers
    GROUP BY payment_method
"""

REPORT_AFTER_TWO_CALLS_SQL = f"""
    WITH customers AS (
        FROM subscriber_updates
        QUALIFY customer_id IS NULL
             OR row_number() OVER (PARTITION BY customer_id ORDER BY delivery > 8 DESC, update_no DESC) = 1
    )
    {TOTALS_BY_PAYMENT_METHOD_SQL}
"""


def chained_jobs_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest updates, upsert them by customer and aggregate totals in two incremental runs. Return the final report.

    The jobs are listed in reverse; their execution order is inferred from their sources and targets.
    """
    workspace = Workspace(spark, "chain")
    landing_target = workspace.parquet("landed", partition_by="payment_method")
    merge_target = workspace.parquet(
        "merged", mode="upsert", unique_key="customer_id", order_by="update_no"
    )
    totals_source = Source(
        "query",
        query=TOTALS_BY_PAYMENT_METHOD_SQL,
        inputs={"customers": Source("parquet", merge_target.path)},
    )
    report_job = Job(
        "report",
        totals_source,
        workspace.parquet("report", mode="overwrite"),
        NO_SAMPLE_OPTIONS,
    )
    merge_job = Job(
        "merge",
        Source("parquet", landing_target.path, incremental_key="delivery"),
        merge_target,
        NO_SAMPLE_OPTIONS,
    )
    landing_job = Job(
        "land",
        build_table_source(data_dir, "subscriber_updates", incremental_key="delivery"),
        landing_target,
        NO_SAMPLE_OPTIONS,
    )
    for delivery in (8, None):
        run_jobs(
            spark,
            [report_job, merge_job, limit_job_to_delivery(landing_job, delivery)],
            workspace.state,
        ).require_success()
    return workspace.read(report_job.target)
