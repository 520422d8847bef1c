"""Exact quartiles without sorting the values or collecting them in a single task.

A histogram locates the bucket containing each target rank, and the next pass splits only those buckets.
Each pass is a scan with a small aggregation. The initial buckets are logarithmic, so six passes suffice
for doubles of any magnitude; most data needs two or three.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideload.frames import create_local_df
from tideload.functions.columns import any_of, column, finite_or_null, case_when
from tideload.functions.sketches import QUARTILES

BUCKETS_PER_DOUBLING = 64
BUCKETS_PER_SPLIT = 8192


class _Bucket(NamedTuple):
    column_name: str
    low: float
    high: float
    size: int


def exact_quartiles(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's count of finite values and their linearly interpolated quartiles.

    `rows` is scanned several times and must not change between scans.
    """
    value = F.col("value")
    magnitude = F.floor(F.log2(F.abs(value)) * BUCKETS_PER_DOUBLING)
    histograms = _build_histograms(
        rows,
        [(name, finite_or_null(_number(name))) for name in columns],
        F.signum(value),
        magnitude,
    )
    counts = {
        name: sum(bucket.size for bucket in buckets)
        for name, buckets in zip(columns, histograms)
    }
    positions = {
        name: [q * (count - 1) for q in QUARTILES.values() if count]
        for name, count in counts.items()
    }
    locations = {
        (name, rank): _locate_rank(buckets, rank)
        for name, buckets in zip(columns, histograms)
        for position in positions[name]
        for rank in (math.floor(position), math.ceil(position))
    }
    while buckets_to_split := sorted(
        {bucket for bucket, _ in locations.values() if bucket.low < bucket.high}
    ):
        splits = dict(zip(buckets_to_split, _split_buckets(rows, buckets_to_split)))
        locations = {
            key: _locate_rank(splits.get(bucket, [bucket]), rank)
            for key, (bucket, rank) in locations.items()
        }

    def interpolate(name: str, position: float) -> float:
        lower, upper = (
            locations[name, rank][0].low
            for rank in (math.floor(position), math.ceil(position))
        )
        weight = position - math.floor(position)
        return lower if lower == upper else lower * (1 - weight) + upper * weight

    results = [
        (
            name,
            counts[name],
            *(interpolate(name, position) for position in positions[name]),
        )
        for name in columns
    ]
    schema = "column_name string, value_count bigint, " + ", ".join(
        f"{name} double" for name in QUARTILES
    )
    return create_local_df(rows.sparkSession, results, schema)


def _number(name: str) -> Column:
    return column(name).cast("double")


def _build_histograms(
    rows: DataFrame, series: Sequence[tuple[str, Column]], *bucket_by: Column
) -> list[list[_Bucket]]:
    """Return the buckets of each series in ascending order. `bucket_by` must preserve the ordering of `value`."""
    unpivoted_df = rows.select(
        F.posexplode(F.array(*[values for _, values in series])).alias("place", "value")
    )
    histogram_df = (
        unpivoted_df.where(F.col("value").isNotNull())
        .groupBy("place", *bucket_by)
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.count("*").alias("size"),
        )
    )
    buckets = defaultdict(list)
    for index, low, high, size in histogram_df.select(
        "place", "low", "high", "size"
    ).collect():
        buckets[index].append(_Bucket(series[index][0], low, high, size))
    return [sorted(buckets[index]) for index in range(len(series))]


def _split_buckets(rows: DataFrame, buckets: Sequence[_Bucket]) -> list[list[_Bucket]]:
    def build_split_key(bucket: _Bucket) -> Column:
        if bucket.size <= BUCKETS_PER_SPLIT:
            return F.col("value")
        return F.floor(
            (F.col("value") - bucket.low)
            / (bucket.high - bucket.low)
            * BUCKETS_PER_SPLIT
        )

    range_filters = [
        _number(bucket.column_name).between(bucket.low, bucket.high)
        for bucket in buckets
    ]
    series = [
        (name, F.when(in_range, _number(name)))
        for (name, *_), in_range in zip(buckets, range_filters)
    ]
    split_key = case_when(
        (F.col("place") == index, build_split_key(bucket))
        for index, bucket in enumerate(buckets)
    )
    return _build_histograms(rows.where(any_of(range_filters)), series, split_key)


def _locate_rank(buckets: Sequence[_Bucket], rank: int) -> tuple[_Bucket, int]:
    """Return the bucket containing the value at `rank`, and the value's rank within that bucket."""
    start_ranks = list(accumulate((bucket.size for bucket in buckets), initial=0))
    index = bisect_right(start_ranks, rank) - 1
    return buckets[index], rank - start_ranks[index]
