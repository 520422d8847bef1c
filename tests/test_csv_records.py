"""Tests for parsing and validating CSV records in mixed dialects. The malformed records are synthetic."""

import csv
import io
import random
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.odd_tables import CSV_FILES
from tests.support import connect_to_tables, collect_sorted_rows
from tideload.frames import create_local_df
from tideload.functions.csv import DELIMITERS, unquote_field, split_fields
from tideload.operators import csv_guessing, csv_records
from tideload.queries.inbound_csv import INBOUND_SCHEMA, csv_auto_load


def make_records_df(spark, files):
    rows = [
        (file_name, record_no, text)
        for file_name, records in files.items()
        for record_no, text in enumerate(records)
    ]
    return create_local_df(
        spark, rows, "file_name string, record_no bigint, raw_text string"
    )


def reference_split_fields(record):
    fields, state, text = [], "start", ""
    for character in record + ",":
        if state == "quoted":
            state, text = (
                ("closed", text) if character == '"' else (state, text + character)
            )
        elif character == ",":
            fields.append(None if state == "start" else text)
            state, text = "start", ""
        elif character == '"' and state != "bare":
            state, text = "quoted", text + ('"' if state == "closed" else "")
        elif character in '"\r\n' or state == "closed":
            return None
        else:
            state, text = "bare", text + character
    return fields if state == "start" else None


def test_split_fields_matches_reference_parser_on_random_records(spark):
    rng = random.Random(1)
    texts = {
        "".join(rng.choices('",a \n\\é', [6, 5, 3, 1, 1, 1, 1], k=rng.randrange(10)))
        for _ in range(8_000)
    }
    df = create_local_df(spark, [(text,) for text in texts], "text string")
    split_df = df.select(
        "text",
        F.transform(
            split_fields(F.col("text"), ","), lambda field: unquote_field(field)
        ),
    )
    assert dict(split_df.collect()) == {
        text: reference_split_fields(text) for text in texts
    }


def test_reports_first_applicable_rejection_reason(spark):
    records_df = make_records_df(spark, {"plain": CSV_FILES["plain"]})
    validated_df = csv_records.validate_records(
        records_df, StructType.fromDDL(INBOUND_SCHEMA)
    )
    reason_counts = {
        "quoting": 4,
        "field_count": 1,
        "id": 4,
        "int_col": 2,
        "float_col": 2,
        "bool_col": 1,
        "timestamp_col": 3,
    }
    ordered_reasons = [
        reason for reason, count in reason_counts.items() for _ in range(count)
    ]
    expected = [None] * 6 + ["field_count", *ordered_reasons, "date_col", "id"]
    assert [
        reason
        for _, reason in collect_sorted_rows(validated_df.select("record_no", "reason"))
    ] == expected


def test_detects_dialect_from_first_record(spark):
    assert collect_sorted_rows(
        csv_records.detect_file_dialects(make_records_df(spark, CSV_FILES))
    ) == [
        ("blank first", "comma", True, 1, 3, 1),
        ("broken first", "comma", True, None, 1, 1),
        ("header only", "pipe", True, 4, 0, 0),
        ("no header", "tab", False, 7, 2, 0),
        ("plain", "comma", True, 7, 26, 6),
        ("quoted commas", "comma", True, None, 1, 1),
        ("tie", "semicolon", True, 2, 2, 0),
    ]


WRITER_OPTIONS = {
    "double": dict(quotechar='"'),
    "backslash": dict(
        quotechar='"', doublequote=False, escapechar="\\", quoting=csv.QUOTE_NOTNULL
    ),
    "single": dict(quotechar="'", quoting=csv.QUOTE_NOTNULL),
}
DATE_FORMATS = {"ymd": "%Y/%m/%d", "dmy": "%d.%m.%Y", "mdy": "%m/%d/%Y"}


def test_inference_round_trips_rows_written_in_random_dialects(spark):
    rng = random.Random(2)
    column_names = ["id", "share", "ok", "day", "at", "note"]
    files = {}
    expected_dialects = {}
    expected_rows = {}
    for name in map(str, range(40)):
        delimiter, quoting, date_order = (
            rng.choice(list(choices))
            for choices in (DELIMITERS, WRITER_OPTIONS, DATE_FORMATS)
        )
        has_header, preamble = (
            rng.random() < 0.7,
            ["Export of the night", ""][: rng.randrange(3)],
        )
        notes = ['a "b", c;d|e', "it's", "two\nlines", "back\\slash", None, "plain"] * 3
        rows = [
            (
                2**60 + i,
                i / 4,
                i % 2 == 0,
                date(2024, 2, i + 1),
                datetime(2024, 3, 31 - i, 2, 30),
                note,
            )
            for i, note in enumerate(notes)
        ]

        def format_record(fields):
            buffer = io.StringIO()
            csv.writer(
                buffer, delimiter=DELIMITERS[delimiter], **WRITER_OPTIONS[quoting]
            ).writerow(fields)
            return buffer.getvalue().removesuffix("\r\n")

        date_format = DATE_FORMATS[date_order]
        formatted_rows = [
            (
                *row[:3],
                f"{row[3]:{date_format}}",
                f"{row[4]:{date_format}T%H:%M:%S}",
                row[5],
            )
            for row in rows
        ]
        files[name] = preamble + list(
            map(format_record, [column_names] * has_header + formatted_rows)
        )
        expected_dialects[name] = (delimiter, quoting, has_header, len(preamble))
        expected_rows[name] = [
            dict(
                zip(
                    column_names if has_header else [f"column{i}" for i in range(6)],
                    row,
                )
            )
            for row in rows
        ]

    records_df = make_records_df(spark, files)
    layouts_df = csv_guessing.infer_layouts(records_df)
    inferred_dialects = {
        row.file_name: (row.delimiter, row.quoting, row.has_header, row.first_no)
        for row in layouts_df.collect()
    }
    assert inferred_dialects == expected_dialects
    loaded_records = (
        csv_records.accepted(
            csv_guessing.validate_inferred_records(records_df, layouts_df)
        )
        .orderBy("record_no")
        .collect()
    )
    assert {
        name: [
            record.row.toPython()
            for record in loaded_records
            if record.file_name == name
        ]
        for name in files
    } == expected_rows


def test_inference_tolerates_a_few_malformed_records(spark):
    files = {
        "dirty": ["n,n,", *["1.0,x,"] * 20, "oops,x,", '1,"x,', "1,x", ""],
        "inches": ["size,n", '5" bolt,1', '6" bolt,2'],
        "one column": ["name", "a", "b", "c", "d,e"],
        "nothing": ["", ""],
    }
    records_df = make_records_df(spark, files)
    layouts_df = csv_guessing.infer_layouts(records_df, min_share=0.9)
    assert collect_sorted_rows(
        layouts_df.select("file_name", "quoting", "column_names", "readings")
    ) == [
        (
            "dirty",
            "double",
            ("n", "column1", "column2"),
            ("bigint", "string", "string"),
        ),
        ("inches", "none", ("size", "n"), ("string", "bigint")),
        ("one column", "double", ("name",), ("string",)),
    ]
    rejected_df = csv_records.rejected(
        csv_guessing.validate_inferred_records(records_df, layouts_df)
    )
    reasons = [row[2] for row in collect_sorted_rows(rejected_df)]
    assert reasons == [
        "n",
        "quoting",
        "field_count",
        "blank",
        "blank",
        "blank",
        "field_count",
    ]


def test_inferred_types_are_lossless_by_default(spark):
    records_df = make_records_df(
        spark,
        {
            "a": [
                "zip,code,sum,n",
                *["12345,1,1.5,1"] * 20,
                "01001,A1,12345678901234567.89,2",
            ]
        },
    )
    assert csv_guessing.infer_layouts(records_df).first().readings == [
        "string",
        "string",
        "string",
        "bigint",
    ]


def test_auto_load_accounts_for_every_record(spark, data_dir):
    record_counts = dict(
        connect_to_tables(data_dir)
        .sql("SELECT file_name, count(*) FROM csv_records GROUP BY ALL")
        .fetchall()
    )
    report = csv_auto_load(spark, data_dir).collect()
    assert {
        row.file_name: row.loaded + row.preamble + row.rejected + bool(row.has_header)
        for row in report
    } == record_counts


@pytest.mark.usefixtures("no_broadcast")
def test_inferred_layouts_agree_with_declared_inbound_schema(spark, medium_dir):
    records_df = spark.read.parquet(f"{medium_dir}/csv_records.parquet")
    declared_df = csv_records.accepted(
        csv_records.validate_records(records_df, StructType.fromDDL(INBOUND_SCHEMA))
    )
    layouts_df = csv_guessing.infer_layouts(records_df, min_share=0.9)
    inferred_df = csv_records.accepted(
        csv_guessing.validate_inferred_records(records_df, layouts_df)
    )
    value_columns = [
        F.coalesce(
            *[
                F.variant_get("row", f"$.{key}", type_name)
                for key in (name, f"column{index}")
            ]
        )
        for index, (name, type_name) in enumerate(declared_df.dtypes[2:])
    ]
    assert set(collect_sorted_rows(declared_df)) <= set(
        collect_sorted_rows(
            inferred_df.select("file_name", "record_no", *value_columns)
        )
    )
