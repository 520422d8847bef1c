"""Incremental table profiling based on stored per-batch summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideload.functions import sketches
from tideload.operators.watermarks import filter_above_watermark, max_key_as_text
from tideload.plans.job import Target
from tideload.targets import open_target


class RunningProfile:
    """Tracks the cardinality of `key` and the distribution of `measure` across batches that arrive in order."""

    def __init__(
        self, spark: SparkSession, path: str, batch: str, key: str, measure: str
    ):
        self._summaries = open_target(spark, Target("parquet", path))
        self._batch = batch
        self._key = key
        self._measure = measure

    def update(self, df: DataFrame) -> None:
        """Summarize batches newer than the last stored one. The batch filter is pushed down to the scan."""
        self._summaries.repair()
        if self._summaries.layout() is not None:
            summaries_df = self._summaries.read()
            df = filter_above_watermark(
                df,
                self._batch,
                summaries_df.agg(
                    max_key_as_text(summaries_df.schema, self._batch)
                ).first()[0],
            )
        self._summaries.load(
            df.coalesce(sketches.MAX_TASKS)
            .groupBy(self._batch)
            .agg(
                F.count("*").alias("row_count"),
                F.min(self._measure).alias("least"),
                F.max(self._measure).alias("greatest"),
                sketches.distinct_sketch(F.col(self._key)).alias("keys"),
                sketches.quantile_sketch(F.col(self._measure)).alias("spread"),
            )
        )

    def cumulative(self) -> DataFrame:
        """Return the cumulative profile as of each batch, using only the stored summaries."""
        cumulative_window = Window.orderBy(self._batch).rowsBetween(
            Window.unboundedPreceding, 0
        )
        merged_df = self._summaries.read().select(
            self._batch,
            F.sum("row_count").over(cumulative_window).alias("row_count"),
            F.hll_sketch_estimate(
                F.hll_union_agg("keys").over(cumulative_window)
            ).alias("approx_keys"),
            F.min("least").over(cumulative_window).alias(f"{self._measure}_min"),
            F.max("greatest").over(cumulative_window).alias(f"{self._measure}_max"),
            sketches.merge_quantile_sketches(F.col("spread"))
            .over(cumulative_window)
            .alias("spread"),
        )
        return merged_df.withColumns(sketches.quartiles(F.col("spread"))).drop("spread")
