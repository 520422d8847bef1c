"""Reports on a run history table with columns `finished_at`, `job_name`, `row_count`, `duration_s` and `status`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideload.functions.columns import finite_or_null
from tideload.functions.text import seconds_between
from tideload.operators.joins import join_lookup

SUCCESS, FAILED = "SUCCESS", "FAILED"


def _succeeded() -> Column:
    return F.col("status") == SUCCESS


def _is_measured() -> Column:
    """Return whether a run succeeded with a row count and a finite, positive duration."""
    return (
        _succeeded()
        & F.col("row_count").isNotNull()
        & (finite_or_null(F.col("duration_s")) > 0)
    )


def get_recent_runs(history: DataFrame, limit: int = 5) -> DataFrame:
    """Return the most recent runs, ranked by `recency`."""
    sort_cols = [F.desc("finished_at"), "job_name", "status", "row_count", "duration_s"]
    recent_runs = history.orderBy(*sort_cols).limit(limit)
    return recent_runs.select(
        F.row_number().over(Window.orderBy(*sort_cols)).alias("recency"), "*"
    )


def compute_throughput(history: DataFrame) -> DataFrame:
    """Compute each job's run and failure counts, plus total rows, seconds and rows per second over its measured runs."""

    def sum_measured(name: str) -> Column:
        return F.zeroifnull(F.sum(F.when(_is_measured(), F.col(name))))

    return history.groupBy("job_name").agg(
        F.count("*").alias("runs"),
        F.count_if(~_succeeded()).alias("failed_runs"),
        F.count_if(_is_measured()).alias("measured_runs"),
        sum_measured("row_count").alias("total_rows"),
        sum_measured("duration_s").alias("total_seconds"),
        F.zeroifnull(
            F.try_divide(sum_measured("row_count"), sum_measured("duration_s"))
        ).alias("rows_per_s"),
    )


def compute_freshness(jobs: DataFrame, history: DataFrame) -> DataFrame:
    """Compute the last run, last success, and failures and hours since that success for each job in either input.

    Staleness is relative to the latest timestamp in the whole history. Successes are aggregated to one
    row per job up front; only failed runs are joined back.
    """
    finished_at = F.col("finished_at")
    last_success_at = F.col("last_success_at")
    successes = (
        history.where(_succeeded())
        .groupBy("job_name")
        .agg(F.max(finished_at).alias("last_success_at"))
    )
    failures = history.where(~_succeeded()).select("job_name", finished_at)
    failures_since = (
        join_lookup(failures, successes, ["job_name"], ["finished_at"])
        .where(last_success_at.isNull() | (finished_at > last_success_at))
        .select("job_name", finished_at.alias("failed_at"))
    )
    history_end = history.agg(F.max(finished_at)).scalar()
    return (
        jobs.select("job_name", F.lit(True).alias("is_defined"))
        .unionByName(successes, allowMissingColumns=True)
        .unionByName(failures_since, allowMissingColumns=True)
        .groupBy("job_name")
        .agg(
            (F.count("is_defined") > 0).alias("is_defined"),
            F.greatest(F.max("failed_at"), F.max(last_success_at)).alias("last_run_at"),
            F.max(last_success_at).alias("last_success_at"),
            F.count("failed_at").alias("failures_since"),
        )
        .withColumn("hours_stale", seconds_between(last_success_at, history_end) / 3600)
    )


def fit_duration_model(history: DataFrame, min_runs: int = 5) -> DataFrame:
    """Fit `duration_s = overhead_s + seconds_per_row * row_count` for each job by least squares.

    Excludes jobs with fewer than `min_runs` measured runs or with the same row count in every run.
    """
    models = (
        history.where(_is_measured())
        .groupBy("job_name")
        .agg(
            F.count("*").alias("measured_runs"),
            F.regr_intercept("duration_s", "row_count").alias("overhead_s"),
            F.regr_slope("duration_s", "row_count").alias("seconds_per_row"),
            (F.min("row_count") < F.max("row_count")).alias("sizes_differ"),
        )
    )
    return (
        models.where(F.col("sizes_differ") & (F.col("measured_runs") >= min_runs))
        .withColumn(
            "million_rows_s", F.col("overhead_s") + F.col("seconds_per_row") * 1_000_000
        )
        .drop("sizes_differ")
    )


def find_slow_runs(history: DataFrame, factor: float = 3.0) -> DataFrame:
    """Return measured runs that took more than `factor` times the `expected_s` predicted by `fit_duration_model`."""
    models = fit_duration_model(history).select(
        "job_name", "overhead_s", "seconds_per_row"
    )
    expected_s = F.col("overhead_s") + F.col("seconds_per_row") * F.col("row_count")
    return (
        join_lookup(
            history.where(_is_measured()), models, ["job_name"], ["finished_at"]
        )
        .where((expected_s > 0) & (F.col("duration_s") > expected_s * factor))
        .select(
            "job_name",
            "finished_at",
            "row_count",
            "duration_s",
            expected_s.alias("expected_s"),
        )
    )


def find_failing_jobs(history: DataFrame) -> DataFrame:
    """Return the names of jobs whose latest run failed. If runs tie for latest, any failure counts."""
    last_run = F.max("finished_at")
    last_failure = F.max(F.when(~_succeeded(), F.col("finished_at")))
    return (
        history.groupBy("job_name")
        .agg((last_run == last_failure).alias("failed"))
        .where("failed")
        .drop("failed")
    )
