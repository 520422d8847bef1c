"""Reports on the service's run history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tideload.operators import history
from tideload.queries.service import table

IS_MEASURED_SQL = "status = 'SUCCESS' AND row_count IS NOT NULL AND isfinite(duration_s) AND duration_s > 0"

RECENT_RUNS_SQL = """
    SELECT CAST(row_number() OVER (
        ORDER BY finished_at DESC, job_name, status, row_count NULLS FIRST, duration_s NULLS FIRST
    ) AS INT) AS recency, *
    FROM run_history
    QUALIFY recency <= 5
"""


def recent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most recent runs."""
    return history.get_recent_runs(table(spark, data_dir, "run_history"))


THROUGHPUT_SQL = f"""
    SELECT job_name, count(*) AS runs, count(*) FILTER (status <> 'SUCCESS') AS failed_runs,
           count(*) FILTER ({IS_MEASURED_SQL}) AS measured_runs,
           CAST(coalesce(sum(row_count) FILTER ({IS_MEASURED_SQL}), 0) AS BIGINT) AS total_rows,
           coalesce(sum(duration_s) FILTER ({IS_MEASURED_SQL}), 0) AS total_seconds,
           if(measured_runs = 0, 0, total_rows / total_seconds) AS rows_per_s
    FROM run_history
    GROUP BY job_name
"""


def job_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's run count, failure count, total rows loaded and rows per second."""
    return history.compute_throughput(table(spark, data_dir, "run_history"))


FRESHNESS_SQL = """
    WITH runs AS (
        SELECT *, max(finished_at) FILTER (status = 'SUCCESS') OVER (PARTITION BY job_name) AS last_success_at
        FROM run_history
    )
    SELECT job_name, count(j.job_name) > 0 AS is_defined, max(finished_at) AS last_run_at, last_success_at,
           count(finished_at) FILTER (last_success_at IS NULL OR finished_at > last_success_at) AS failures_since,
           (epoch_us((SELECT max(finished_at) FROM run_history)) - epoch_us(last_success_at)) / 3600e6 AS hours_stale
    FROM load_jobs j FULL JOIN runs USING (job_name)
    GROUP BY job_name, last_success_at
"""


def job_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's last success time and failure count since then, including jobs that have never run."""
    return history.compute_freshness(
        table(spark, data_dir, "load_jobs"), table(spark, data_dir, "run_history")
    )


DURATION_FITS_SQL = f"""
    SELECT job_name, count(*) AS measured_runs, regr_intercept(duration_s, row_count) AS overhead_s,
           regr_slope(duration_s, row_count) AS seconds_per_row, overhead_s + seconds_per_row * 1e6 AS million_rows_s
    FROM run_history
    WHERE {IS_MEASURED_SQL}
    GROUP BY job_name
    HAVING count(*) >= 5 AND count(DISTINCT row_count) >= 2
"""


def run_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each job's fixed overhead, time per row and duration for one million rows using linear regression."""
    return history.fit_duration_model(table(spark, data_dir, "run_history"))


SLOW_RUNS_SQL = f"""
    SELECT job_name, finished_at, row_count, duration_s, overhead_s + seconds_per_row * row_count AS expected_s
    FROM run_history JOIN ({DURATION_FITS_SQL}) USING (job_name)
    WHERE {IS_MEASURED_SQL} AND expected_s > 0 AND duration_s > 3 * expected_s
"""


def slow_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs that took more than three times the expected duration for their job and row count."""
    return history.find_slow_runs(table(spark, data_dir, "run_history"), factor=3)
