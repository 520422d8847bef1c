"""Tests for joins and running totals on skewed keys."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.support import sort_rows, get_physical_plan, collect_sorted_rows
from tideload.frames import create_local_df
from tideload.operators import joins, sequence


@pytest.fixture
def skewed(spark):
    """Return 120,000 rows, where a third are exact duplicates with key 0 and a few have a null key."""
    is_duplicate = F.col("id") % 3 == 0
    join_key = F.when(is_duplicate, 0).when(F.col("id") % 1000 != 1, F.col("id") % 5000)
    return spark.range(0, 120_000, 1, 32).select(
        join_key.alias("key"), F.when(~is_duplicate, F.col("id")).alias("row_no")
    )


@pytest.fixture
def lookup(spark):
    return spark.range(0, 5000, 2).select(
        F.col("id").alias("key"), F.col("id").cast("string").alias("label")
    )


def assert_same_rows(actual_df, expected_df):
    assert actual_df.columns == expected_df.columns
    assert (
        actual_df.exceptAll(expected_df)
        .union(expected_df.exceptAll(actual_df))
        .isEmpty()
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(skewed, lookup, how):
    duplicate_keys_df = lookup.union(lookup.withColumn("label", F.lit("second")))
    assert_same_rows(
        joins.salted_join(skewed, duplicate_keys_df, ["key"], ["row_no"], how),
        skewed.join(duplicate_keys_df, "key", how),
    )


def test_keys_beyond_salted_key_limit_are_still_joined(skewed, lookup, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 4)
    monkeypatch.setattr(joins, "MAX_SLICED_KEYS", 3)
    assert_same_rows(
        joins.salted_join(skewed, lookup, ["key"], ["row_no"]),
        skewed.join(lookup, "key"),
    )


def test_exact_duplicates_are_distributed_across_tasks(skewed, lookup, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    joined_df = joins.salted_join(skewed, lookup, ["key"], ["row_no"]).withColumn(
        "task", F.spark_partition_id()
    )
    rows_per_task = [
        row["count"]
        for row in joined_df.where("row_no IS NULL").groupBy("task").count().collect()
    ]
    assert sum(rows_per_task) == 40_000
    assert max(rows_per_task) < 20_000


@pytest.mark.parametrize(
    "threshold, is_shuffled", [("10MB", False), ("1k", True), ("-1", True)]
)
def test_lookup_is_broadcast_only_below_size_threshold(
    skewed, lookup, settings, threshold, is_shuffled
):
    settings("spark.sql.autoBroadcastJoinThreshold", threshold)
    joined_df = joins.join_lookup(skewed, lookup, ["key"], ["row_no"])
    assert ("SortMergeJoin" in get_physical_plan(joined_df)) == is_shuffled
    assert_same_rows(joined_df, skewed.join(lookup, "key", "left"))


def test_lookup_with_a_few_large_rows_is_not_broadcast(spark, skewed):
    large_rows_df = spark.range(3).select(
        F.col("id").alias("key"), F.repeat(F.lit("x"), 4 << 20).alias("label")
    )
    assert "SortMergeJoin" in get_physical_plan(
        joins.join_lookup(skewed, large_rows_df, ["key"], ["row_no"])
    )


@pytest.mark.parametrize(
    "size, strategy",
    [
        (1 << 20, "BroadcastHashJoin"),
        (100 << 20, "ShuffledHashJoin"),
        (1 << 40, "SortMergeJoin"),
    ],
)
def test_join_strategy_is_selected_by_measured_size(skewed, lookup, size, strategy):
    assert strategy in get_physical_plan(
        skewed.join(joins.with_join_strategy(lookup, size), "key", "anti")
    )


@pytest.mark.parametrize("needs_sort", [False, True])
def test_running_total_over_many_blocks(spark, monkeypatch, needs_sort):
    monkeypatch.setattr(sequence, "BLOCK_BITS", 3)
    rng, rows, expected = random.Random(5), [], []
    for group, size in (("large", 400), ("small", 3), ("single", 1)):
        positions, weights = sorted(rng.sample(range(-500, 500), size)), [
            rng.randrange(9) for _ in range(size)
        ]
        rows += [(group, *row) for row in zip(positions, weights)]
        expected += [
            (group, *row) for row in zip(positions, weights, accumulate(weights))
        ]
    rng.shuffle(rows)
    df = create_local_df(spark, rows, "name string, position bigint, weight bigint")
    if needs_sort:
        result_df = sequence.with_ordered_running_aggregate(
            df, ["name"], "position", F.sum, F.col("weight"), "total"
        )
    else:
        result_df = sequence.with_running_aggregate(
            df, "name", "position", F.sum, F.col("weight"), "total"
        )
    assert collect_sorted_rows(result_df) == sort_rows(expected)
