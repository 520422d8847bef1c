"""Helpers for comparing results in tests."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def plain(value):
    """Recursively convert rows, structs and lists to tuples, and NaN to a string so that NaNs compare equal."""
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return tuple(map(plain, value))
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def _sort_key(value):
    if isinstance(value, tuple):
        return 3, tuple(map(_sort_key, value))
    return (
        (0,) if value is None else (2, value) if isinstance(value, str) else (1, value)
    )


def sort_rows(rows) -> list[tuple]:
    return sorted(map(plain, rows), key=_sort_key)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    return sort_rows(df.collect())


def connect_to_tables(data_dir) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
        )
    return connection


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir, tolerance: float = 0.0
) -> None:
    """Assert that `df` has the same columns and rows as the DuckDB query, with relative `tolerance` for floats."""
    expected_relation = connect_to_tables(data_dir).sql(sql)
    assert df.columns == expected_relation.columns
    actual_rows = collect_sorted_rows(df)
    expected_rows = sort_rows(expected_relation.fetchall())
    assert len(actual_rows) == len(expected_rows)
    for actual, expected in zip(actual_rows, expected_rows):
        assert actual == expected or all(
            _values_match(*pair, tolerance) for pair in zip(actual, expected)
        ), (actual, expected)


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance * 1e-3
        )
    return actual == expected


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by `explain("formatted")`."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def data_files(directory) -> set[str]:
    root = Path(directory)
    return {str(path.relative_to(root)) for path in root.rglob("part-*")}
