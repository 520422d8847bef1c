"""Continuously updated metrics for streaming loads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tideload.errors import InvalidJob
from tideload.frames import cached
from tideload.functions.sketches import distinct_sketch
from tideload.plans.job import Target
from tideload.streaming.batches import Progress, write_batches
from tideload.targets import open_target


def compute_load_metrics(
    df: DataFrame, group_col: str, key_col: str, time_col: str
) -> DataFrame:
    """Compute the row count, null key and time counts, high watermark and approximate distinct key count per group.

    State per group is limited to a few counters and one HLL sketch, regardless of the row count.
    """
    return df.groupBy(group_col).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col(key_col).isNull()).alias("null_ids"),
        F.count_if(F.col(time_col).isNull()).alias("null_times"),
        F.max(time_col).alias("high_watermark"),
        F.hll_sketch_estimate(distinct_sketch(F.col(key_col))).alias("approx_ids"),
    )


def build_metrics_target(path: str, group_cols: Sequence[str] = ()) -> Target:
    """Build a Parquet target for `publish_metrics`.

    By default it is overwritten after each micro-batch, which is fastest when there are few groups. With
    `group_cols`, only changed groups are upserted, and null is treated as its own group.
    """
    if not group_cols:
        return Target("parquet", path, mode="overwrite")
    return Target(
        "parquet", path, mode="upsert", unique_key=group_cols, null_keys="match"
    )


def publish_metrics(
    metrics_df: DataFrame, target: Target, options: Progress
) -> StreamingQuery:
    """Write a streaming aggregate to a `build_metrics_target` target after each micro-batch. Late rows are included."""
    if target.mode == "append":
        raise InvalidJob("Figures are published by overwrite or upsert")
    store = open_target(metrics_df.sparkSession, target)

    def write_batch(batch_df: DataFrame, commit_id: str) -> None:
        if store.writes_in_one_pass and not store.has_commit(commit_id):
            store.load(batch_df, commit_id)
            return
        with cached(batch_df):
            # Spark commits a partition's state only once it is fully consumed, even in a replayed batch.
            batch_df.write.format("noop").mode("append").save()
            store.load(batch_df, commit_id)

    return write_batches(
        metrics_df,
        options,
        write_batch,
        output_mode="update" if target.mode == "upsert" else "complete",
    )
