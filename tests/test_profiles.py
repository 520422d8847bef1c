"""Tests that compare profiles with exact statistics computed from the full data."""

import math
import random
import statistics
from collections import Counter
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows
from tideload.frames import create_local_df
from tideload.functions.columns import percentage
from tideload.operators import quantiles
from tideload.operators.profile import find_frequent_values, summarize
from tideload.plans.running_profile import RunningProfile
from tideload.queries import profiles


def read_columns(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pydict()


def get_valid_values(values):
    return [
        value
        for value in values
        if value is not None and (not isinstance(value, float) or math.isfinite(value))
    ]


def to_numeric_values(values):
    epoch_seconds = [
        (value - datetime(1970, 1, 1)).total_seconds()
        for value in values
        if isinstance(value, datetime)
    ]
    return epoch_seconds or [value for value in values if not isinstance(value, str)]


def assert_approx_distinct_count(estimate, values):
    assert abs(estimate - len(set(values))) <= (
        max(2, 0.05 * len(set(values))) if values else 0
    )


def assert_quartiles(row, numbers):
    numbers = np.array(numbers, float)
    for probability, estimate in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
        if numbers.size:
            assert np.mean(numbers < estimate) <= probability + 0.01
            assert np.mean(numbers <= estimate) >= probability - 0.01
        else:
            assert estimate is None


def assert_profile_matches(row, raw_values):
    values = get_valid_values(raw_values)
    numbers = to_numeric_values(values)
    has_stddev = len(numbers) > 1 and not isinstance(values[0], datetime)
    assert row.row_count == len(raw_values)
    assert row.mean == (
        pytest.approx(float(statistics.mean(numbers)), rel=1e-9) if numbers else None
    )
    assert row.std == (
        pytest.approx(float(statistics.stdev(numbers)), rel=1e-9)
        if has_stddev
        else None
    )
    assert_approx_distinct_count(row.approx_unique, values)
    assert_quartiles(row, numbers)


def test_column_profile(spark, data_dir):
    def format_value(value):
        return (
            f"{value:%Y-%m-%d %H:%M:%S.%f}"
            if isinstance(value, datetime)
            else str(value)
        )

    columns = read_columns(data_dir, "change_feed")
    actual = profiles.column_profile(spark, data_dir).collect()
    assert sorted(row.column_name for row in actual) == sorted(columns)
    for row in actual:
        raw_values = columns[row.column_name]
        values = get_valid_values(raw_values)
        assert_profile_matches(row, raw_values)
        assert [row.min_value, row.max_value] == [
            format_value(agg(values)) if values else None for agg in (min, max)
        ]
        null_pct = (
            Decimal(100 * raw_values.count(None)) / len(raw_values)
            if raw_values
            else None
        )
        rounded_null_pct = (
            None
            if null_pct is None
            else null_pct.quantize(Decimal("0.01"), ROUND_HALF_UP)
        )
        assert row.null_percentage == rounded_null_pct


def test_wide_table_profile(spark, data_dir):
    columns = read_columns(data_dir, "usage_wide")
    actual = profiles.wide_table_profile(spark, data_dir).collect()
    assert sorted(row.column_name for row in actual) == sorted(columns)
    for row in actual:
        raw_values = columns[row.column_name]
        numbers = to_numeric_values(get_valid_values(raw_values))
        assert_profile_matches(row, raw_values)
        assert row.null_count == raw_values.count(None)
        assert [row.min_value, row.max_value] == [
            float(agg(numbers)) if numbers else None for agg in (min, max)
        ]


def test_cumulative_profile(spark, data_dir):
    feed = pq.read_table(f"{data_dir}/change_feed.parquet").to_pylist()
    actual = profiles.cumulative_profile(spark, data_dir).collect()
    assert sorted(row.delivery for row in actual) == sorted(
        {change["delivery"] for change in feed}
    )
    for row in actual:
        cumulative_changes = [
            change for change in feed if change["delivery"] <= row.delivery
        ]
        amounts = get_valid_values(change["amount"] for change in cumulative_changes)
        assert row.row_count == len(cumulative_changes)
        assert (row.amount_min, row.amount_max) == (
            min(amounts, default=None),
            max(amounts, default=None),
        )
        assert_approx_distinct_count(
            row.approx_ids,
            get_valid_values(change["id"] for change in cumulative_changes),
        )
        assert_quartiles(row, amounts)


def test_running_profile_updates_incrementally(spark, tmp_path):
    df = spark.range(300_000).selectExpr(
        "id DIV 100000 AS batch", "id DIV 2 AS key", "id AS measure"
    )
    running_profile = RunningProfile(
        spark, str(tmp_path / "summaries"), "batch", "key", "measure"
    )
    for batch_filter in ("batch < 2", "batch = 2", "batch >= 1"):
        running_profile.update(df.where(batch_filter))
    actual = running_profile.cumulative().orderBy("batch").collect()
    assert [row.row_count for row in actual] == [100_000, 200_000, 300_000]
    for row in actual:
        assert_approx_distinct_count(row.approx_keys, range(row.row_count // 2))
        assert_quartiles(row, range(row.row_count))


def assert_frequent_items(estimates, values):
    counts = Counter(map(str, values))
    tolerance = 0.0005 * len(values)
    assert {value for value, count in counts.items() if count >= 2 * tolerance} <= set(
        estimates
    )
    assert all(
        counts[value] >= tolerance and abs(estimate - counts[value]) <= tolerance
        for value, estimate in estimates.items()
    )


def test_frequent_values(spark, data_dir):
    columns = read_columns(data_dir, "change_feed")
    actual = profiles.frequent_values(spark, data_dir).collect()
    for name in ("id", "tenant", "val"):
        assert_frequent_items(
            {value: count for column, value, count in actual if column == name},
            get_valid_values(columns[name]),
        )


def test_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(0, 1_000_000, 1, 7).selectExpr(
        "CASE WHEN id % 1000 < 3 THEN -(id % 1000) WHEN id % 2001 = 5 THEN -5 ELSE id END AS n"
    )
    estimates = {
        value: count for _, value, count in find_frequent_values(df, ["n"]).collect()
    }
    assert set(estimates) == {"0", "-1", "-2"}
    assert_frequent_items(estimates, df.toArrow()["n"].to_pylist())


def test_summarize_supports_any_data_type(spark):
    df = spark.sql(
        "SELECT true AS `a.b`, DATE '1970-01-02' AS day, TIMESTAMP '1970-01-01 00:00:01Z' AS at, X'0A' AS raw, "
        "array(1) AS list, map('k', 1) AS pairs, named_struct('x', 1) AS point, NULL AS nothing, "
        "CAST(1.5 AS FLOAT) AS f"
    )
    assert collect_sorted_rows(
        summarize(df).select("column_no", "max_value", "mean", "approx_unique")
    ) == [
        (1, "true", None, 1),
        (2, str(date(1970, 1, 2)), 86400.0, 1),
        (3, "1970-01-01 00:00:01.000000", 1.0, 1),
        (4, "0A", None, 1),
        (5, "[1]", None, 1),
        (6, '{"k":1}', None, 1),
        (7, '{"x":1}', None, 1),
        (8, None, None, 0),
        (9, "1.5", 1.5, 1),
    ]


def test_summarize_handles_hundreds_of_columns_of_same_type(spark):
    df = spark.range(3).selectExpr(*[f"id + {i} AS c{i}" for i in range(300)])
    means = dict(summarize(df).select("column_name", "mean").collect())
    assert means == {f"c{i}": i + 1 for i in range(300)}


def test_percentage_rounds_half_up(spark):
    df = create_local_df(
        spark,
        [(1, 800), (1, 3), (2, 3), (29, 20_000), (5, 5), (0, 0)],
        "part bigint, whole bigint",
    )
    actual = [
        pct for (pct,) in df.select(percentage(F.col("part"), F.col("whole"))).collect()
    ]
    assert actual == [*map(Decimal, ("0.13", "33.33", "66.67", "0.15", "100.00")), None]


def test_exact_quartiles_of_edge_case_distributions(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "BUCKETS_PER_SPLIT", 16)
    rng, size = random.Random(4), 1_002
    columns = {
        "magnitudes": [
            rng.choice([-1, 1]) * 10.0 ** rng.uniform(-300, 300) for _ in range(size)
        ],
        "neighbours": [1 + rng.randrange(200) * 2.0**-52 for _ in range(size - 1)]
        + [1.005],
        "mostly_zero": [
            rng.choice([0.0, -0.0, 0.0, 5e-324, -3.0]) for _ in range(size)
        ],
        "clustered": [1e9 + rng.gauss(0, 1) for _ in range(size)],
    }
    df = create_local_df(
        spark, zip(*columns.values()), ", ".join(f"{name} double" for name in columns)
    )
    for name, count, *quartiles in quantiles.exact_quartiles(
        df, list(columns)
    ).collect():
        assert count == size
        assert quartiles == pytest.approx(
            np.quantile(columns[name], [0.25, 0.5, 0.75]), rel=3e-16, abs=0
        )


@pytest.mark.parametrize(
    "type_name, values, std",
    [
        ("bigint", [2**63 - 3, 2**63 - 2, 2**63 - 1], 1.0),
        ("bigint", [-(10**18) - 1, -(10**18), 1 - 10**18], 1.0),
        ("bigint", [1 - 2**63, 0, 2**63 - 1], 2.0**63),
        ("decimal(38,2)", [f"{10**30}.0{digit}" for digit in (1, 2, 3)], 0.01),
        ("double", [1e200, -1e200, 0], 1e200),
        ("double", [1e-200, -1e-200, 0], 1e-200),
    ],
)
def test_stddev_is_accurate_for_extreme_values(spark, type_name, values, std):
    df = create_local_df(
        spark, [(str(value),) for value in values], "n string"
    ).selectExpr(f"CAST(n AS {type_name})")
    assert summarize(df).first().std == pytest.approx(std, rel=1e-9, abs=0)
