"""Tests for the upsert operators, checked against a row-by-row reference implementation."""

import random
import re

import pytest

from tests.support import sort_rows, get_physical_plan, collect_sorted_rows
from tideload import InvalidJob
from tideload.frames import create_local_df
from tideload.operators.upsert import latest_by_key, merge, select_rows_to_upsert

SCHEMA = "a string, b int, version int, payload string"


def random_rows(seed, num_rows):
    choose = random.Random(seed).choice
    choices = [None, "x", "x ", "X"], [None, *range(12)], [None, 1, 2], [None, "p", "q"]
    return [tuple(map(choose, choices)) for _ in range(num_rows)]


def reference_upsert(existing_rows, batch_rows, keep_newest, null_keys):
    def has_matchable_key(row):
        return null_keys == "match" or None not in row[:2]

    def sort_key(row):
        return row[2] or 0, row[3] or ""

    result = list(existing_rows)
    for key in {row[:2] for row in batch_rows if has_matchable_key(row)}:
        latest_row = max((row for row in batch_rows if row[:2] == key), key=sort_key)
        if not (
            keep_newest
            and any(
                row[:2] == key and sort_key(row) > sort_key(latest_row)
                for row in existing_rows
            )
        ):
            result = [row for row in result if row[:2] != key] + [latest_row]
    return result + [
        row for row in batch_rows if null_keys == "add" and not has_matchable_key(row)
    ]


@pytest.mark.parametrize("null_keys", ["add", "drop", "match"])
@pytest.mark.parametrize("keep_newest", [False, True])
def test_merge_matches_reference_implementation(spark, keep_newest, null_keys):
    existing_rows = random_rows(1, 80)
    batch_rows = random_rows(2, 60)
    dfs = [create_local_df(spark, rows, SCHEMA) for rows in (existing_rows, batch_rows)]
    merged_df = merge(
        *dfs,
        ["a", "b"],
        ["version", "payload"],
        keep_newest=keep_newest,
        null_keys=null_keys,
    )
    assert collect_sorted_rows(merged_df) == sort_rows(
        reference_upsert(existing_rows, batch_rows, keep_newest, null_keys)
    )


def test_latest_by_key_is_order_independent_and_idempotent(spark):
    rows = random_rows(3, 200)
    dfs = [
        create_local_df(spark, input_rows, SCHEMA) for input_rows in (rows, rows[::-1])
    ]
    forward_df, reversed_df = (latest_by_key(df, ["a"], ["version"]) for df in dfs)
    assert (
        collect_sorted_rows(forward_df)
        == collect_sorted_rows(reversed_df)
        == collect_sorted_rows(latest_by_key(forward_df, ["a"], ["version"]))
    )


def test_latest_by_key_supports_maps_special_column_names_and_key_only_rows(spark):
    df = spark.sql(
        "SELECT * FROM VALUES (1, 1, map('k', 1)), (1, 2, map('k', 0)) AS t(`the.key`, `v 1`, m)"
    )
    assert [
        tuple(row) for row in latest_by_key(df, ["THE.key"], ["v 1"]).collect()
    ] == [(1, 2, {"k": 0})]
    assert collect_sorted_rows(latest_by_key(df.select("`the.key`"), ["the.key"])) == [
        (1,)
    ]


def test_rejects_unknown_key_column(spark):
    with pytest.raises(InvalidJob, match="key column 'nope'"):
        latest_by_key(spark.range(1), ["nope"])


def count_shuffled_rows(plan) -> int:
    records_written = (
        plan.metrics().apply("shuffleRecordsWritten").value()
        if plan.nodeName() == "Exchange"
        else 0
    )
    return records_written + sum(
        count_shuffled_rows(plan.children().apply(i))
        for i in range(plan.children().size())
    )


def test_skewed_target_keys_are_aggregated_before_join(spark, settings, no_broadcast):
    settings("spark.sql.adaptive.enabled", "false")
    existing_df = spark.range(0, 90_000, 1, 4).selectExpr(
        "nullif(id % 3, 0) AS key", "id AS version"
    )
    batch_df = create_local_df(
        spark, [(1, 5), (2, 90_000)], "key bigint, version bigint"
    )
    upsert_df = select_rows_to_upsert(existing_df, batch_df, ["key"], ["version"])
    assert collect_sorted_rows(upsert_df) == [(2, 90_000)]
    assert 0 < count_shuffled_rows(upsert_df._jdf.queryExecution().executedPlan()) < 100


def test_large_batch_join_shuffles_each_side_once(spark, tmp_path, no_broadcast):
    for seed, name in enumerate(("stored", "batch")):
        create_local_df(spark, random_rows(seed, 50), SCHEMA).write.parquet(
            str(tmp_path / name)
        )
    existing_df, batch_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("stored", "batch")
    )
    plan = get_physical_plan(
        select_rows_to_upsert(existing_df, batch_df, ["a", "b"], ["version"])
    )
    assert len(re.findall(r"\d\) Exchange", plan)) == 2
    assert sorted("payload" in scan for scan in re.findall("ReadSchema: .*", plan)) == [
        False,
        True,
        True,
    ]


def test_small_batch_shuffles_only_target_rows_with_matching_keys(spark, settings):
    settings("spark.sql.adaptive.enabled", "false")
    existing_df = spark.range(0, 90_000, 1, 4).selectExpr("id AS key", "id AS version")
    batch_df = create_local_df(spark, [(7, 6), (8, 9)], "key bigint, version bigint")
    upsert_df = select_rows_to_upsert(existing_df, batch_df, ["key"], ["version"])
    assert collect_sorted_rows(upsert_df) == [(8, 9)]
    assert 0 < count_shuffled_rows(upsert_df._jdf.queryExecution().executedPlan()) < 100


@pytest.mark.parametrize("threshold", ["-1", "10m"])
@pytest.mark.parametrize(
    "null_keys, keyless",
    [("add", [(None, 1, "twice")] * 2), ("drop", []), ("match", [(None, 1, "twice")])],
)
def test_batch_takes_precedence_on_ties_and_null_versions_are_oldest(
    spark, settings, threshold, null_keys, keyless
):
    settings("spark.sql.autoBroadcastJoinThreshold", threshold)
    existing_rows = [
        (1, 1, "z"),
        (2, None, "z"),
        (3, None, "z"),
        (4, 1, "z"),
        (5, 1, "z"),
        (5, 3, "z"),
        (None, 1, "z"),
    ]
    accepted_rows = [(1, 1, "a"), (2, None, "a"), (3, 1, None), (6, None, "a")]
    stale_rows = [(4, None, "a"), (5, 2, "a")]
    batch_rows = [*accepted_rows, *stale_rows, (None, 1, "twice")] * 2

    def collect_upserts(existing_rows, batch_rows, order_by):
        dfs = [
            create_local_df(spark, rows, "key int, `v.1` int, payload string")
            for rows in (existing_rows, batch_rows)
        ]
        return collect_sorted_rows(
            select_rows_to_upsert(*dfs, ["KEY"], order_by, null_keys)
        )

    assert collect_upserts(existing_rows, batch_rows, ["v.1"]) == sort_rows(
        accepted_rows + keyless
    )
    assert (
        collect_upserts([], batch_rows, ["v.1"])
        == collect_upserts(existing_rows, batch_rows, [])
        == sort_rows(accepted_rows + stale_rows + keyless)
    )
    assert collect_upserts(existing_rows, [], ["v.1"]) == []
