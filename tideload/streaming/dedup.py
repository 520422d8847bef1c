"""Streaming deduplication of redelivered change events within a bounded lookback window."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tideload.functions.columns import column
from tideload.functions.text import as_text
from tideload.operators.audits import watermarks_by_delivery
from tideload.operators.joins import join_lookup
from tideload.operators.upsert import latest_by_key, filter_by_keys
from tideload.operators.watermarks import Watermark, subtract_lookback
from tideload.plans.job import Target
from tideload.streaming.batches import Progress, write_batches
from tideload.targets import open_target


@dataclass(frozen=True)
class DeduplicationRule:
    """The deduplication key and allowed lateness for change events.

    Attributes:
        keys: The columns that, together with `time`, identify a change event.
        time: The event time column.
        delivery: The column holding the delivery sequence number. Deliveries must arrive in order.
        lookback: Allowed lateness relative to the maximum event time of all earlier deliveries, such as `3 days`.
    """

    keys: Sequence[str]
    time: str
    delivery: str
    lookback: str


def load_deduplicated(
    stream_df: DataFrame,
    rule: DeduplicationRule,
    target: Target,
    quarantine: Target,
    options: Progress,
) -> StreamingQuery:
    """Append deduplicated events to `target`, routing rows that are too late or have no event time to `quarantine`.

    Spark's built-in watermark advances per micro-batch, lags by one batch and silently drops late rows, so
    results would depend on batch boundaries. This watermark advances per delivery and is stored with the
    checkpoint. Duplicates are removed by an anti join against the target, reading only the lookback window.
    """
    spark = stream_df.sparkSession
    event_time = F.col(rule.time)
    columns = list(map(column, stream_df.columns))
    time_type = stream_df.schema[rule.time].dataType
    dedup_keys = [*rule.keys, rule.time]
    target_store = open_target(spark, target)
    quarantine_store = open_target(spark, quarantine)
    watermark_store = open_target(
        spark, Target("parquet", f"{options.checkpoint}/newest_times")
    )

    def deduplicate(df: DataFrame) -> DataFrame:
        deduplicated_df = latest_by_key(
            df, dedup_keys, [-F.col(rule.delivery)], null_keys="match"
        )
        if target_store.layout() is None:
            return deduplicated_df
        min_event_time = df.agg(as_text(F.min(event_time), time_type)).first()[0]
        if min_event_time is None:
            return deduplicated_df
        recent_df = target_store.read_from(
            rule.time, Watermark.of(min_event_time, time_type)
        )
        return filter_by_keys(
            deduplicated_df, recent_df.select(*dedup_keys), "anti", null_keys="match"
        )

    def write_batch(batch_df: DataFrame, commit_id: str) -> None:
        watermark_store.load(
            batch_df.groupBy(rule.delivery).agg(F.max(event_time).alias(rule.time)),
            commit_id,
        )
        watermarks_df = watermarks_by_delivery(
            watermark_store.read(), rule.time, rule.delivery
        )
        joined_df = join_lookup(
            batch_df,
            watermarks_df.withColumnRenamed("watermark", "_watermark"),
            [rule.delivery],
            dedup_keys,
        )
        cutoff = subtract_lookback(F.col("_watermark"), time_type, rule.lookback)
        is_on_time = event_time.isNotNull() & (cutoff.isNull() | (event_time > cutoff))
        quarantine_store.load(joined_df.where(~is_on_time).select(*columns), commit_id)
        with target_store.exclusive():
            target_store.load(
                deduplicate(joined_df.where(is_on_time).select(*columns)), commit_id
            )

    return write_batches(stream_df, options, write_batch)
