"""Audit watermark-based incremental loads for missed rows, using a source that records each row's delivery.

Both audits assume one run per delivery, resuming from the maximum timestamp of all earlier deliveries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideload.frames import checkpoint
from tideload.functions.columns import case_when
from tideload.functions.text import epoch_microseconds
from tideload.operators.joins import join_lookup

_MICROS_PER_HOUR = 3_600_000_000


def watermarks_by_delivery(
    df: DataFrame, time_col: str, delivery_col: str
) -> DataFrame:
    """Return the `watermark` in effect for each delivery. The global window processes only one row per delivery."""
    preceding_window = Window.orderBy(delivery_col).rowsBetween(
        Window.unboundedPreceding, -1
    )
    max_time_df = df.groupBy(delivery_col).agg(F.max(time_col).alias("newest"))
    return max_time_df.select(
        delivery_col, F.max("newest").over(preceding_window).alias("watermark")
    )


def find_missed_rows(df: DataFrame, time_col: str, delivery_col: str) -> DataFrame:
    """Return each distinct row that is never loaded, with its `watermark`, `reason` and row count (`copies`)."""
    joined_df = join_lookup(
        df,
        watermarks_by_delivery(df, time_col, delivery_col),
        [delivery_col],
        [time_col],
    )
    event_time = F.col(time_col)
    watermark = F.col("watermark")
    reason = case_when(
        [(event_time.isNull(), "null_time"), (event_time == watermark, "tie")]
    ).otherwise("late")
    return (
        joined_df.where(
            watermark.isNotNull() & (event_time.isNull() | (event_time <= watermark))
        )
        .groupBy(*df.columns, "watermark")
        .agg(reason.alias("reason"), F.count("*").alias("copies"))
    )


def compute_lookback_costs(
    df: DataFrame, time_col: str, delivery_col: str, lookback_hours: Sequence[int]
) -> DataFrame:
    """Count the rows read, rows missed and duplicate reads across all runs for each lookback.

    Watermarks never decrease, so a row is read by every run from its own delivery until the lookback window has
    passed it. Read counts are derived from per-delivery and per-hour aggregates, avoiding a range join to the runs.
    """
    event_time = epoch_microseconds(F.col(time_col))
    hour = F.col("hour")
    within_hour = F.col("within_hour")
    df = df.select(F.col(delivery_col).alias("delivery"), event_time.alias("time"))
    prior_run_count = F.row_number().over(Window.orderBy("delivery")) - 1
    full_load_count = F.count_if(F.col("watermark").isNull()).over(Window.partitionBy())
    runs_df = watermarks_by_delivery(df, "time", "delivery").withColumn(
        "head_start", full_load_count - prior_run_count
    )
    runs_df = checkpoint(runs_df)

    df = df.select("delivery", *_split_hour_and_offset("time"))
    watermarks_df = runs_df.where(F.col("watermark").isNotNull()).select(
        *_split_hour_and_offset("watermark")
    )
    watermarks_df = watermarks_df.withColumn(
        "lookback", F.explode(F.lit(sorted(set(lookback_hours))))
    )
    cutoffs_df = watermarks_df.withColumn("hour", hour - F.col("lookback"))
    by_hour = cutoffs_df.unionByName(
        df.select("hour").dropna().distinct(), allowMissingColumns=True
    ).groupBy("hour")
    cutoff_offsets = {
        hours: F.when(F.col("lookback") == hours, within_hour)
        for hours in lookback_hours
    }
    by_hour = by_hour.agg(
        *(
            F.collect_list(cutoff).alias(f"in_{hours}")
            for hours, cutoff in cutoff_offsets.items()
        )
    )
    preceding_window = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    by_hour = by_hour.withColumns(
        {
            f"before_{hours}": F.sum(F.size(f"in_{hours}")).over(preceding_window)
            for hours in lookback_hours
        }
    )
    joined_df = join_lookup(
        df, runs_df.drop("watermark"), ["delivery"], ["within_hour"]
    )
    joined_df = join_lookup(joined_df, by_hour, ["hour"], ["within_hour"])

    def count_reads(hours: int) -> Column:
        same_hour_count = F.array_size(
            F.filter(f"in_{hours}", lambda cutoff: cutoff < within_hour)
        )
        return F.greatest(
            F.col("head_start")
            + F.zeroifnull(f"before_{hours}")
            + F.zeroifnull(same_hour_count),
            F.lit(0),
        )

    def aggregate_costs(hours: int) -> Column:
        read_count = F.col(f"reads_{hours}")
        rows_read = F.zeroifnull(F.sum(read_count))
        return F.struct(
            F.lit(hours).alias("lookback_hours"),
            rows_read.alias("rows_read"),
            F.count_if(read_count == 0).alias("rows_missed"),
            (rows_read - F.count_if(read_count > 0)).alias("extra_reads"),
        )

    read_counts_df = joined_df.select(
        *(count_reads(hours).alias(f"reads_{hours}") for hours in lookback_hours)
    )
    return read_counts_df.agg(
        F.array(*map(aggregate_costs, lookback_hours)).alias("costs")
    ).select(F.inline("costs"))


def _split_hour_and_offset(micros_col: str) -> list[Column]:
    within_hour = F.pmod(micros_col, F.lit(_MICROS_PER_HOUR))
    hour = F.call_function(
        "div", F.col(micros_col) - within_hour, F.lit(_MICROS_PER_HOUR)
    )
    return [hour.alias("hour"), within_hour.alias("within_hour")]
