"""Tests for reading CSV files as a job source. The malformed files are synthetic."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.odd_tables import EDGE_CASE_STRINGS
from tests.support import collect_sorted_rows
from tideload import (
    Job,
    SchemaMismatch,
    Source,
    Target,
    open_target,
    read_source,
    run_job,
)
from tideload.frames import create_local_df


@pytest.fixture
def inbound(tmp_path):
    """Provide a factory that writes files from a name-to-content mapping and returns a CSV source for them."""

    def make_source(files, **options):
        (tmp_path / "in").mkdir(exist_ok=True)
        for name, content in files.items():
            (tmp_path / "in" / name).write_bytes(content.encode())
        return Source("csv", str(tmp_path / "in"), **options)

    return make_source


@pytest.mark.parametrize("delimiter", [",", ";", "|", "\t"])
@pytest.mark.parametrize("has_header", [True, False])
def test_infers_csv_dialect_and_types(spark, tmp_path, delimiter, has_header):
    column_names = ["id", "day_01", "at", "ok", "share", "note", "unused"]
    records = [
        ["1", "2024-01-01", "2024-01-01", "true", "1", '"a,b;c|d\t""e"",,,,,,,"', ""],
        [
            "9007199254740993",
            "",
            "2024-03-31 02:30:00.000001",
            "FALSE",
            "1e-3",
            '"two\nlines"',
            "",
        ],
    ]
    (tmp_path / "a.csv").write_text(
        "".join(
            delimiter.join(row) + "\r\n"
            for row in [column_names] * has_header + records
        )
    )
    df = read_source(spark, Source("csv", str(tmp_path)))
    assert df.columns == (
        column_names if has_header else [f"column{index}" for index in range(7)]
    )
    assert collect_sorted_rows(df) == [
        (
            1,
            date(2024, 1, 1),
            datetime(2024, 1, 1),
            True,
            1.0,
            'a,b;c|d\t"e",,,,,,,',
            None,
        ),
        (
            9007199254740993,
            None,
            datetime(2024, 3, 31, 2, 30, 0, 1),
            False,
            0.001,
            "two\nlines",
            None,
        ),
    ]


def test_single_non_numeric_value_keeps_column_as_string(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,n\n" + "1,2\n" * 50_000 + "1,n/a\n")
    df = read_source(spark, Source("csv", str(tmp_path), multiline=False))
    assert df.dtypes == [("id", "bigint"), ("n", "string")]


@pytest.mark.parametrize("other_file", ["b,a\n1,2\n", "a,b\n1,2,3\n"])
def test_schema_mismatch_fails_instead_of_misaligning_columns(
    spark, tmp_path, other_file
):
    (tmp_path / "a.csv").write_text("a,b\n1,2\n")
    (tmp_path / "b.csv").write_text(other_file)
    with pytest.raises(Exception, match="b.csv"):
        read_source(
            spark, Source("csv", str(tmp_path), schema="a int, b int")
        ).collect()


def test_infers_lossless_types_and_date_order_per_column(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "code,price,european,american,at\n"
        "007,12.0,01.02.2024,02/01/2024,2024-03-31T02:30:00\n"
        "120,3.0,31.01.2024,01/31/2024,2024/04/01 00:00:00.5\n"
    )
    df = read_source(spark, Source("csv", str(tmp_path)))
    assert [type_name for _, type_name in df.dtypes] == [
        "string",
        "double",
        "date",
        "date",
        "timestamp_ntz",
    ]
    assert collect_sorted_rows(df) == [
        ("007", 12.0, date(2024, 2, 1), date(2024, 2, 1), datetime(2024, 3, 31, 2, 30)),
        (
            "120",
            3.0,
            date(2024, 1, 31),
            date(2024, 1, 31),
            datetime(2024, 4, 1, 0, 0, 0, 500_000),
        ),
    ]


@pytest.fixture
def every_file_is_large(settings):
    settings("spark.sql.files.maxPartitionBytes", "4000")


@pytest.mark.usefixtures("every_file_is_large")
@pytest.mark.parametrize("has_line_breaks", [False, True])
def test_splits_large_csv_into_partitions_without_data_loss(
    spark, tmp_path, has_line_breaks
):
    texts = [
        text
        for text in EDGE_CASE_STRINGS[:-1]
        if has_line_breaks or not {"\r", "\n"} & set(text or "")
    ]
    expected_rows = list(enumerate(texts * 60))
    target = Target("csv", str(tmp_path / "inbound"))
    open_target(spark, target).load(
        create_local_df(spark, expected_rows, "id int, note string").coalesce(1)
    )
    df = read_source(spark, Source("csv", target.path))
    assert collect_sorted_rows(df) == expected_rows
    assert df.select(F.spark_partition_id()).distinct().count() > 1


@pytest.mark.usefixtures("every_file_is_large")
def test_rejects_large_csv_with_mismatched_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text('note,id\n"two\nlines",1\n')
    with pytest.raises(SchemaMismatch, match="a.csv"):
        read_source(spark, Source("csv", str(tmp_path), schema="id int, note string"))


@pytest.mark.parametrize("split_bytes", ["16", "128m"])
def test_records_are_independent_of_split_size(spark, settings, inbound, split_bytes):
    settings("spark.sql.files.maxPartitionBytes", split_bytes)
    files = {
        "blank first": '\nid,a,b\n1,"x\ny",\n',
        "crlf": '\ufeffid;a;b\r\n2;"x\r\ny";""\r\n',
        "bare quote": 'id,a,b\n3,5" disk,"x\ny"\n4,"x\n","\ny"\n',
        "cr": 'id,a,b\r5,"x\ry",   \r6,"x\ny",z\r',
        "title": "Export of the night\n\nb|id|a\nz|7|y",
    }
    assert collect_sorted_rows(
        read_source(spark, inbound(files)).select("id", "a", "b")
    ) == [
        (1, "x\ny", None),
        (2, "x\r\ny", ""),
        (3, '5" disk', "x\ny"),
        (4, "x\n", "\ny"),
        (5, "x\ry", "   "),
        (6, "x\ny", "z"),
        (7, "y", "z"),
    ]


def test_preserves_whitespace_only_row_in_single_column_file(spark, inbound):
    assert collect_sorted_rows(
        read_source(spark, inbound({"a": "name\nx\n   \ny\n"}))
    ) == [("   ",), ("x",), ("y",)]


def test_ambiguous_header_requires_explicit_header_option(spark, inbound):
    files = {"a": "region,2023,2024\nnorth,1,2\n"}
    with pytest.raises(SchemaMismatch, match="header or data"):
        read_source(spark, inbound(files))
    assert read_source(spark, inbound(files, header=True)).columns == [
        "region",
        "2023",
        "2024",
    ]


def test_infers_lossless_types_for_typical_export(spark, inbound):
    csv_text = (
        ",postcode,balance,sim,usage,at\n"
        "0,01001,12345678901234567.89,89000000000000005815,NaN,2024-01-01T05:30:00+05:30\n"
        "1,99999,1.5,1,0.30000000000000004,2024-01-01 00:00:01Z\n"
    )
    df = read_source(spark, inbound({"a": csv_text}))
    assert [
        type_name for _, type_name in df.dtypes
    ] == "bigint string decimal(19,2) decimal(20,0) double timestamp".split()
    assert collect_sorted_rows(
        df.withColumn("at", F.unix_seconds("at")).select("column0", *df.columns[1:])
    ) == [
        (
            0,
            "01001",
            Decimal("12345678901234567.89"),
            89000000000000005815,
            "NaN",
            1704067200,
        ),
        (1, "99999", Decimal("1.5"), 1, 0.1 + 0.2, 1704067201),
    ]


def test_job_uses_target_types_skips_bad_files_and_cleans_up(
    spark, inbound, tmp_path, state, monkeypatch
):
    monkeypatch.setattr(
        "tideload.storage.checkpoint_dir", lambda spark: str(tmp_path / "shared")
    )
    target = Target("parquet", str(tmp_path / "out"), keep_types=True)
    open_target(spark, target).load(
        create_local_df(spark, [], "id int, code string, day date")
    )
    job = Job(
        "j",
        inbound({"header": "id,code,day\n"}, incremental_key="id", bad_files="skip"),
        target,
    )
    assert run_job(spark, job, state).rows == 0

    invalid_records = {
        "ragged": "2,x",
        "misquoted": '3,"x',
        "too large": "3000000000,x,",
        "no date": "4,x,31/02/2024",
    }
    inbound(
        {
            name: f"id,code,day\n1,7,01/02/2024\n{record}\n"
            for name, record in {**invalid_records, "good": ""}.items()
        }
    )
    assert {
        Path(path).name for path in run_job(spark, job, state).rejected_files
    } == set(invalid_records)
    assert collect_sorted_rows(open_target(spark, target).read()) == [
        (1, "7", date(2024, 2, 1))
    ]
    assert not list((tmp_path / "shared").glob("*/*"))


def test_header_only_file_does_not_determine_new_target_schema(
    spark, inbound, tmp_path, state
):
    job = Job(
        "j",
        inbound({"a": "id,note\n"}, incremental_key="id"),
        Target("parquet", str(tmp_path / "out")),
    )
    assert run_job(spark, job, state).rows == 0
    inbound({"b": "id,note\n9,x\n10,y\n"})
    assert run_job(spark, job, state).watermark_after == "10"


def test_declared_schema_parses_values_that_inference_keeps_as_strings(spark, inbound):
    files = {"a": "n,share,at,huge\n+5,.5,2024-01-01T10:00,1e400\n"}
    assert collect_sorted_rows(read_source(spark, inbound(files))) == [
        ("+5", 0.5, datetime(2024, 1, 1, 10), "1e400")
    ]
    typed_source = inbound(
        files, schema="n smallint, share decimal(2,1), at timestamp_ntz, huge string"
    )
    assert collect_sorted_rows(read_source(spark, typed_source)) == [
        (5, Decimal("0.5"), datetime(2024, 1, 1, 10), "1e400")
    ]
