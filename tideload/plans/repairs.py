"""Reconcile, repair and maintain the target and state of a job that has already run."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

from tideload.errors import InvalidJob
from tideload.functions.columns import all_keys_not_null, quoted
from tideload.functions.text import as_text
from tideload.operators.reconcile import find_row_mismatches
from tideload.operators.schema import get_field
from tideload.operators.upsert import latest_by_key
from tideload.operators.watermarks import Watermark
from tideload.plans.job import DATE_PARTITION_COLUMNS, Job, Target
from tideload.plans.runner import RunResult, run_job
from tideload.plans.state import WatermarkStore
from tideload.sources import read_source
from tideload.targets import TargetStore, open_target

log = logging.getLogger(__name__)


def find_unreconciled_keys(spark: SparkSession, job: Job) -> DataFrame:
    """Return the keys where a job's target differs from the latest source records; see `find_row_mismatches`."""
    target = job.ordered_target
    if not target.keys:
        raise InvalidJob("Reconciling needs a unique_key")
    latest_df = latest_by_key(
        read_source(spark, job.source),
        target.keys,
        target.version_columns,
        null_keys="drop",
    )
    return find_row_mismatches(
        latest_df,
        open_target(spark, target).read().where(all_keys_not_null(target.keys)),
        target.keys,
    )


def set_watermark(
    spark: SparkSession, job: Job, state_dir: str, value: str
) -> Watermark:
    """Set a job's watermark to `value`, e.g. to recover from a misdated row or take over an existing target."""
    if not job.source.incremental_key:
        raise InvalidJob("A watermark needs an incremental_key")
    key = get_field(
        read_source(spark, job.source).schema,
        job.source.incremental_key,
        "incremental key",
    )
    # Timestamps are given in UTC, matching how watermarks are stored.
    data_type = (
        TimestampNTZType() if isinstance(key.dataType, TimestampType) else key.dataType
    )
    normalized_value = (
        spark.range(1)
        .select(as_text(F.lit(value).try_cast(data_type), data_type))
        .first()[0]
    )
    watermark = (
        None
        if normalized_value is None
        else Watermark.of(normalized_value, key.dataType)
    )
    if watermark is None or not watermark.is_readable:
        raise InvalidJob(
            f"{value!r} is no value of {key.name!r}, which has type {key.dataType.simpleString()}"
        )
    state = WatermarkStore(spark, state_dir)
    store = open_target(spark, job.target)
    with state.exclusive(job.name, job.target.wait_s):
        state.recover(job.name, store.has_commit)
        state.confirm(state.prepare(state.last_save(job.name), watermark))
    return watermark


def backfill_days(
    spark: SparkSession,
    job: Job,
    start_date: date,
    end_date: date,
    state_dir: str | None = None,
) -> RunResult:
    """Reload the daily partitions in an inclusive date range. Other partitions and the watermark are unchanged."""
    target = job.target
    if start_date > end_date or not target.folder_columns:
        raise InvalidJob(
            "A backfill needs a target in day folders, and a first day that is not after the last"
        )
    if target.calendar_column:
        # The partition columns prune the target scan; the calendar column prunes the source scan.
        date_exprs = [
            f"make_date({', '.join(DATE_PARTITION_COLUMNS)})",
            f"CAST({quoted(target.calendar_column)} AS DATE)",
        ]
    else:
        date_exprs = [quoted(target.folder_columns[0])]
    predicate = " AND ".join(
        f"{expr} BETWEEN DATE '{start_date}' AND DATE '{end_date}'"
        for expr in date_exprs
    )
    source = replace(job.source, incremental_key=None, lookback_window=None)
    target = replace(target, mode="overwrite", replace_where=predicate)
    return run_job(spark, replace(job, source=source, target=target), state_dir)


def deduplicate_target(
    spark: SparkSession,
    target: Target,
    keys: Sequence[str],
    order_by: Sequence[str | Column] = (),
) -> int:
    """Deduplicate a target in place, keeping the latest row per key, and return the number of rows removed."""
    with _open_for_rewrite(spark, target) as (store, target_df):
        initial_count = target_df.count()
        store.load(latest_by_key(target_df, keys, order_by))
        removed_count = initial_count - store.read().count()
    log.info("Removed %s repeated rows from %s", f"{removed_count:,}", target.label)
    return removed_count


def compact(spark: SparkSession, target: Target) -> None:
    """Compact the small files left by repeated small loads, sorting by `unique_key` if the target has one."""
    with _open_for_rewrite(spark, target) as (store, target_df):
        store.load(
            target_df
            if target.folder_columns or target.keys
            else target_df.hint("rebalance")
        )


@contextmanager
def _open_for_rewrite(
    spark: SparkSession, target: Target
) -> Iterator[tuple[TargetStore, DataFrame]]:
    store = open_target(spark, replace(target, mode="overwrite", replace_where=None))
    with store.exclusive():
        yield store, (
            store.read().drop(*DATE_PARTITION_COLUMNS)
            if target.calendar_column
            else store.read()
        )
