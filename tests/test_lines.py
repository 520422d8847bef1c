"""Tests for reading text files from disk across many small input splits. The malformed lines are synthetic."""

import csv
import gzip
import io
import random

import pytest

from tests.support import collect_sorted_rows
from tideload.operators import sequence
from tideload.sources.lines import read_csv_records, read_log_lines


@pytest.fixture(autouse=True)
def tiny_splits_and_blocks(settings, monkeypatch):
    settings("spark.sql.files.maxPartitionBytes", "2000")
    monkeypatch.setattr(sequence, "BLOCK_BITS", 3)


def test_lines_are_numbered_across_splits(spark, tmp_path):
    lines = [f"line {i}" * (i % 4) for i in range(900)]
    (tmp_path / "a.log").write_text("\n".join(lines) + "\n")
    (tmp_path / "b.log.gz").write_bytes(gzip.compress(b"first\r\n\r\nlast"))
    numbered_lines = collect_sorted_rows(read_log_lines(spark, str(tmp_path)))
    actual = [
        (path.rpartition("/")[2], line_no, text)
        for path, line_no, text in numbered_lines
    ]
    expected = {"a.log": lines, "b.log.gz": ["first", "", "last"]}
    assert actual == [
        (name, *line)
        for name, file_lines in expected.items()
        for line in enumerate(file_lines, start=1)
    ]


def test_multiline_csv_records_round_trip(spark, tmp_path):
    rng, records = random.Random(3), []
    for _ in range(600):
        buffer = io.StringIO()
        fields = [
            "".join(rng.choices(['"', ",", "\n", "\r\n", "a"], k=rng.randrange(4)))
            for _ in range(3)
        ]
        csv.writer(buffer).writerow(fields)
        records.append(buffer.getvalue())
    (tmp_path / "a.csv").write_bytes("".join(records).encode())
    actual = [
        text
        for _, _, text in collect_sorted_rows(read_csv_records(spark, str(tmp_path)))
    ]
    assert actual == [record.removesuffix("\r\n") for record in records]


def test_unbalanced_quote_does_not_corrupt_other_records(spark, tmp_path):
    records = [
        '1,"never closed',
        "2,plain",
        '3,"two\nlines"',
        '4,5" bolt',
        "5,plain",
        '6,"open at the end',
    ]
    (tmp_path / "a.csv").write_text("\n".join(records))
    actual = [
        row[1:] for row in collect_sorted_rows(read_csv_records(spark, str(tmp_path)))
    ]
    assert actual == list(zip((1, 2, 3, 5, 6, 7), records))
