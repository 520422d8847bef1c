"""Process a large backlog in incremental runs of bounded size."""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideload.errors import InvalidJob
from tideload.frames import materialize, scoped_intermediates
from tideload.functions.columns import column
from tideload.functions.text import as_text
from tideload.operators.sequence import with_ordered_running_aggregate
from tideload.plans.job import Job
from tideload.plans.runner import RunResult, read_pending_batch, run_job


def catch_up(
    spark: SparkSession, job: Job, state_dir: str, rows_per_run: int, **overrides: Any
) -> Iterator[RunResult]:
    """Run an incremental job until its backlog is cleared, yielding each run's result as it completes.

    Each run loads the `rows_per_run` rows with the smallest keys above the watermark, plus any rows tied
    with the last key, which the next run would otherwise skip. Null keys are loaded in the very first
    run. Each run commits and saves its watermark, so an interrupted catch-up resumes where it left off.

    Keys are counted and sorted once up front; each run then reads only its own key range.
    """
    source = job.source
    if (
        not source.incremental_key
        or source.lookback_window
        or job.options.overridden(overrides).loads_everything
    ):
        raise InvalidJob(
            "A catch-up needs an incremental_key, and neither a lookback nor a full refresh"
        )
    if rows_per_run < 1:
        raise InvalidJob("rows_per_run must be at least 1")

    with scoped_intermediates(spark):
        backlog_df = read_pending_batch(spark, job, state_dir, **overrides)
        upper_bounds = list(
            _iter_chunk_upper_bounds(
                backlog_df.select(column(source.incremental_key).alias("key")),
                rows_per_run,
            )
        )
    for upper_bound in upper_bounds:
        yield run_job(spark, job, state_dir, **{**overrides, "up_to": upper_bound})
    yield run_job(spark, job, state_dir, **overrides)


def _iter_chunk_upper_bounds(keys_df: DataFrame, rows_per_run: int) -> Iterator[str]:
    """Yield the maximum `key` of each chunk except the last, as a string."""
    key_counts_df = keys_df.where(F.col("key").isNotNull()).groupBy("key").count()
    cumulative_df = materialize(
        with_ordered_running_aggregate(
            key_counts_df, [], "key", F.sum, F.col("count"), "rows_up_to"
        ).drop("count")
    )
    bound_aggs = [
        as_text(F.min("key"), cumulative_df.schema["key"].dataType),
        F.min("rows_up_to"),
    ]
    total_rows = cumulative_df.agg(F.max("rows_up_to")).first()[0] or 0
    offset = 0
    while offset + rows_per_run < total_rows:
        upper_bound, offset = (
            cumulative_df.where(F.col("rows_up_to") >= offset + rows_per_run)
            .agg(*bound_aggs)
            .first()
        )
        if offset < total_rows:
            yield upper_bound
