"""Tests for jobs that share a parsed CSV source. All files, including the malformed ones, are synthetic."""

from dataclasses import replace

import pytest

from tests.support import collect_sorted_rows
from tideload import (
    Job,
    SchemaMismatch,
    Source,
    Target,
    open_target,
    run_job,
    shared_reader,
    sources,
)
from tideload.plans.parallel import parallel_map
from tideload.storage import get_scratch_root

SCHEMA = "id int, note string"
EDGE_CASE_RECORDS = '1,a\n1,a\n,no id\n2,\n3,""\n4,"two\nlines"\n'
EDGE_CASE_ROWS = [
    (None, "no id"),
    (1, "a"),
    (1, "a"),
    (2, None),
    (3, ""),
    (4, "two\nlines"),
]


@pytest.fixture
def parses(monkeypatch):
    """Return a list that records the source path of each read_csv call."""
    paths, read_csv = [], sources.read_csv

    def spy_read_csv(spark, source, hints):
        paths.append(source.path)
        return read_csv(spark, source, hints)

    monkeypatch.setattr(sources, "read_csv", spy_read_csv)
    return paths


def inbound(base_dir, **files):
    (base_dir / "in").mkdir()
    for name, records in files.items():
        (base_dir / "in" / f"{name}.csv").write_text(f"id,note\n{records}")
    return str(base_dir / "in")


def make_copy_job(source, base_dir, name, target_type="parquet"):
    return Job(
        name, source, Target(target_type, str(base_dir / name), mode="overwrite")
    )


@pytest.mark.parametrize(
    "records, rows",
    [(EDGE_CASE_RECORDS, EDGE_CASE_ROWS), ("", [])],
    ids=["odd", "empty"],
)
def test_concurrent_jobs_parse_once_and_clean_up_scratch_tables(
    spark, tmp_path, parses, records, rows
):
    source = Source("csv", inbound(tmp_path, notes=records), schema=SCHEMA)
    jobs = [
        make_copy_job(source, tmp_path, target_type, target_type)
        for target_type in ("parquet", "csv")
    ]
    jobs.append(
        make_copy_job(replace(source, columns=["id"], where="id = 1"), tmp_path, "ones")
    )
    tables_before = set(get_scratch_root(spark).modification_times("*"))
    with shared_reader(spark) as reader:
        results = parallel_map(
            spark, lambda job: run_job(spark, job, reader=reader), jobs
        )

    expected = [rows, rows, [(1,) for row in rows if row[0] == 1]]
    assert [
        collect_sorted_rows(open_target(spark, job.target).read()) for job in jobs
    ] == expected
    assert [result.rows for result in results] == list(map(len, expected))
    assert parses == [source.path]
    assert set(get_scratch_root(spark).modification_times("*")) == tables_before


def test_bad_file_is_reported_to_every_job(spark, tmp_path):
    source = Source(
        "csv",
        inbound(tmp_path, good="1,a\n", bad="one,b\n"),
        schema=SCHEMA,
        bad_files="skip",
    )
    with shared_reader(spark) as reader:
        for name in ("first", "second"):
            result = run_job(
                spark, make_copy_job(source, tmp_path, name), reader=reader
            )
            assert result.rows == 1 and [
                path.rpartition("/")[2] for path in result.rejected_files
            ] == ["bad.csv"]
        with pytest.raises(SchemaMismatch, match="bad.csv"):
            run_job(
                spark,
                make_copy_job(replace(source, bad_files="fail"), tmp_path, "strict"),
                reader=reader,
            )


def test_source_is_parsed_separately_for_target_with_different_types(spark, tmp_path):
    source = Source("csv", inbound(tmp_path, notes="1.50,a\n"))
    string_target = Target("parquet", str(tmp_path / "texts"))
    open_target(spark, string_target).load(spark.sql("SELECT 'x' AS id, 'b' AS note"))
    jobs = [
        make_copy_job(source, tmp_path, "numbers"),
        Job("texts", source, string_target),
    ]
    with shared_reader(spark) as reader:
        for job in jobs:
            run_job(spark, job, reader=reader)
    actual = [
        collect_sorted_rows(open_target(spark, job.target).read()) for job in jobs
    ]
    assert actual == [[(1.5, "a")], [("1.50", "a"), ("x", "b")]]
