"""Tests for Parquet and query sources. The corrupt files are synthetic."""

from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import collect_sorted_rows
from tideload import Source, SourceMissing, read_source


@pytest.mark.parametrize("kind", ["parquet", "csv"])
@pytest.mark.parametrize("name", ["nothing", "*.nothing", "."])
def test_missing_files_raise_source_missing(spark, tmp_path, kind, name):
    with pytest.raises(SourceMissing):
        read_source(spark, Source(kind, str(tmp_path / name)))


def test_merges_schemas_across_files(spark, tmp_path):
    pq.write_table(pa.table({"id": [1]}), tmp_path / "a.parquet")
    pq.write_table(pa.table({"note": ["x"], "id": [2]}), tmp_path / "b.parquet")
    assert collect_sorted_rows(
        read_source(spark, Source("parquet", str(tmp_path)))
    ) == [(1, None), (2, "x")]


@pytest.mark.parametrize("names", [("a 1%", "b"), ("b", "a 1%")])
def test_widens_mixed_schemas_regardless_of_file_order(spark, tmp_path, names):
    pq.write_table(pa.table({"n": [2**40]}), tmp_path / f"{names[0]}.parquet")
    pq.write_table(
        pa.table({"note": ["x"], "n": pa.array([1], pa.int32())}),
        tmp_path / f"{names[1]}.parquet",
    )
    (tmp_path / "notes.txt").write_text("not Parquet")
    df = read_source(
        spark, Source("parquet", f"{tmp_path}/*.parquet", mixed_layouts=True)
    )
    assert df.dtypes == [("n", "bigint"), ("note", "string")]
    assert collect_sorted_rows(df) == [(1, "x"), (2**40, None)]


def test_reads_nanosecond_timestamps_as_microseconds(spark, tmp_path):
    timestamps = pa.array([-1, 1_700_000_000_123_456_789, None], pa.timestamp("ns"))
    pq.write_table(pa.table({"n": [1, 2, 3], "at": timestamps}), tmp_path / "a.parquet")
    assert collect_sorted_rows(
        read_source(spark, Source("parquet", str(tmp_path)))
    ) == [
        (1, datetime(1969, 12, 31, 23, 59, 59, 999_999)),
        (2, datetime(2023, 11, 14, 22, 13, 20, 123_456)),
        (3, None),
    ]


def test_prunes_partitions_outside_date_range(spark, tmp_path):
    for partition in (
        "2023/month=12/day=30",
        "2023/month=12/day=31",
        "2024/month=01/day=01",
        "2024/month=12/day=31",
    ):
        (tmp_path / f"year={partition}").mkdir(parents=True)
        (tmp_path / f"year={partition}" / "a.parquet").write_text("damaged")
    for i, partition in enumerate(("2023/month=12/day=31", "2024/month=01/day=01")):
        pq.write_table(
            pa.table({"id": [i]}), tmp_path / f"year={partition}" / "a.parquet"
        )
    source = Source("parquet", str(tmp_path), days=("2023-12-31", date(2024, 1, 3)))
    assert collect_sorted_rows(read_source(spark, source)) == [
        (0, 2023, 12, 31),
        (1, 2024, 1, 1),
    ]


def test_query_resolves_inputs_without_replacing_temp_views(spark, tmp_path):
    pq.write_table(pa.table({"n": [1, 2, 3]}), tmp_path / "a.parquet")
    spark.range(99).createOrReplaceTempView("numbers")
    query = "WITH doubled AS (SELECT 2 * n AS n FROM numbers) SELECT sum(n), '{x}' FROM doubled -- a comment"
    source = Source(
        "query",
        query=query,
        inputs={"numbers": Source("parquet", str(tmp_path), where="n > 1")},
    )
    assert collect_sorted_rows(read_source(spark, source)) == [(10, "{x}")]
    assert spark.table("numbers").count() == 99


def test_query_source_rejects_sql_commands(spark):
    with pytest.raises(Exception, match="PARSE_SYNTAX_ERROR"):
        read_source(spark, Source("query", query="DROP TABLE IF EXISTS t"))


def test_widens_conflicting_column_types_by_default(spark, tmp_path):
    pq.write_table(pa.table({"n": [2**40]}), tmp_path / "a.parquet")
    pq.write_table(pa.table({"n": pa.array([1], pa.int32())}), tmp_path / "b.parquet")
    assert collect_sorted_rows(
        read_source(spark, Source("parquet", str(tmp_path)))
    ) == [(1,), (2**40,)]


@pytest.mark.parametrize("files", [2, 40])
def test_reads_mixed_timestamp_units_regardless_of_file_count(spark, tmp_path, files):
    timestamp = datetime(2024, 1, 1, 0, 0, 0, 1)
    for i in range(files):
        timestamps = pa.array([timestamp], pa.timestamp("ns" if i % 2 else "us"))
        (tmp_path / f"part={i}").mkdir()
        column_names = ["at", "late"] if i % 2 else ["at"]
        pq.write_table(
            pa.table(dict.fromkeys(column_names, timestamps)),
            tmp_path / f"part={i}" / "a.parquet",
        )
    df = read_source(spark, Source("parquet", str(tmp_path))).select(
        "part", "at", "late"
    )
    assert collect_sorted_rows(df) == [
        (i, timestamp, timestamp if i % 2 else None) for i in range(files)
    ]
