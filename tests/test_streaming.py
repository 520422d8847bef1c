"""Tests for streaming loads across restarts, batch replays and schema changes."""

import os
from dataclasses import replace
from datetime import datetime
from itertools import count

import pyarrow as pa
import pytest
from pyspark.sql.types import StructType

from tests.support import data_files, sort_rows, collect_sorted_rows
from tideload import Job, SchemaMismatch, Source, Target, TargetMissing, open_target
from tideload.frames import to_arrow_table, to_parquet_bytes
from tideload.operators.logs import count_hourly_levels
from tideload.streaming.batches import Progress, read_log_stream, read_parquet_stream
from tideload.streaming.dedup import DeduplicationRule, load_deduplicated
from tideload.streaming.loads import (
    run_streaming_job,
    load_files_with_schema_evolution,
    load_csv_files,
    load_csv_records,
    load_stream,
)
from tideload.streaming.monitors import (
    build_metrics_target,
    compute_load_metrics,
    publish_metrics,
)


class LandingZone:
    """A source directory that receives files in order, with sibling target and checkpoint directories."""

    def __init__(self, spark, home):
        self.spark = spark
        self.home = home
        self.folder = home / "drop"
        self.folder.mkdir()
        self.layout = "id int, version int"
        self.progress = Progress(str(home / "checkpoint"))
        self._numbers = count(1)

    def arrive(self, *rows):
        file_number = next(self._numbers)
        path = self.folder / f"file {file_number}.parquet"
        path.write_bytes(
            to_parquet_bytes(to_arrow_table(rows, StructType.fromDDL(self.layout)))
        )
        os.utime(path, (file_number, file_number))

    def stream(self, max_files=1):
        return read_parquet_stream(self.spark, str(self.folder), self.layout, max_files)

    def target(self, name="target", **options):
        return Target("parquet", str(self.home / name), **options)

    def stored(self, target):
        return collect_sorted_rows(open_target(self.spark, target).read())

    def forget_last_batch(self):
        """Simulate a crash after the last batch was written but before it was committed to the checkpoint."""
        commits_dir = self.home / "checkpoint" / "commits"
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink()


@pytest.fixture
def drop(spark, tmp_path):
    return LandingZone(spark, tmp_path)


def test_append_is_exactly_once_across_restarts_and_replays(drop):
    target = drop.target()
    drop.arrive((1, 1), (1, 1))
    load_stream(drop.stream(), target, drop.progress)
    drop.forget_last_batch()
    drop.arrive((None, 2))
    load_stream(drop.stream(), target, drop.progress)
    files_before = data_files(target.path)
    load_stream(drop.stream(), target, drop.progress)
    assert drop.stored(target) == [(None, 2), (1, 1), (1, 1)]
    assert data_files(target.path) == files_before


def test_stream_runs_in_background_with_trigger_interval(drop):
    target = drop.target()
    query = load_stream(
        drop.stream(), target, replace(drop.progress, every="100 milliseconds")
    )
    try:
        drop.arrive((1, 1))
        query.processAllAvailable()
    finally:
        query.stop()
    assert drop.stored(target) == [(1, 1)]


@pytest.mark.parametrize("kind", ["parquet", "jdbc"])
def test_upsert_ignores_stale_versions_and_is_idempotent_on_replay(
    spark, drop, derby, kind
):
    options = dict(mode="upsert", unique_key="id", order_by="version", keep_newest=True)
    target = (
        drop.target(**options)
        if kind == "parquet"
        else Target("database", conn=derby, table="t", **options)
    )
    open_target(spark, replace(target, mode="overwrite")).load(
        spark.sql("SELECT 9 AS id, 9 AS version")
    )
    drop.arrive((1, 5), (2, None), (None, 1))
    drop.arrive((1, 4), (2, 1), (None, 1))
    load_stream(drop.stream(), target, drop.progress)
    drop.forget_last_batch()
    load_stream(drop.stream(), target, drop.progress)
    assert drop.stored(target) == [(None, 1), (None, 1), (1, 5), (2, 1), (9, 9)]


def test_missing_table_aborts_the_stream(drop, derby):
    with pytest.raises(TargetMissing):
        load_stream(
            drop.stream(), Target("database", conn=derby, table="t"), drop.progress
        )


@pytest.mark.parametrize("policy", ["ignore", "fail"])
def test_schema_change_fails_stream_until_evolution_is_enabled(spark, drop, policy):
    target = drop.target(schema_evolution=policy)
    drop.arrive((1, 1))
    drop.layout = "note string, id bigint"
    drop.arrive(("x", 2**40))
    with pytest.raises(SchemaMismatch, match="lacks column 'note'"):
        load_files_with_schema_evolution(
            spark, str(drop.folder), target, drop.progress, max_files=1
        )
    assert drop.stored(target) == [(1, 1)]
    load_files_with_schema_evolution(
        spark,
        str(drop.folder),
        replace(target, schema_evolution="evolve"),
        drop.progress,
    )
    assert drop.stored(target) == [(1, 1, None), (2**40, None, "x")]


@pytest.mark.parametrize("max_files", [1, None])
def test_deduplicates_redeliveries_regardless_of_batch_boundaries(drop, max_files):
    def ts(day, microsecond=0):
        return datetime(2024, 1, day, microsecond=microsecond)

    drop.layout = "change_no int, at timestamp_ntz, delivery int"
    accepted_rows = [
        (1, ts(10), 1),
        (2, ts(1), 1),
        (3, ts(7, 1), 2),
        (4, ts(20), 2),
        (5, ts(8), 2),
        (4, ts(19), 3),
    ]
    late_rows = [(6, None, 1), (7, ts(7), 2), (5, ts(8), 3)]
    drop.arrive(accepted_rows[0], accepted_rows[0], accepted_rows[1], late_rows[0])
    drop.arrive(accepted_rows[2], accepted_rows[3], late_rows[1], (1, ts(10), 2))
    drop.arrive(accepted_rows[4])
    drop.arrive(accepted_rows[5], late_rows[2], (4, ts(20), 3))
    target = drop.target()
    late_target = drop.target("late")
    rule = DeduplicationRule(["change_no"], "at", "delivery", "3 days")
    load_deduplicated(drop.stream(max_files), rule, target, late_target, drop.progress)
    drop.forget_last_batch()
    load_deduplicated(drop.stream(max_files), rule, target, late_target, drop.progress)
    assert (drop.stored(target), drop.stored(late_target)) == (
        sort_rows(accepted_rows),
        sort_rows(late_rows),
    )


def test_csv_records_are_loaded_or_quarantined_exactly_once(drop):
    drop.layout = "file_name string, record_no bigint, raw_text string"
    target = drop.target()
    quarantine = drop.target("quarantine")
    schema = StructType.fromDDL("n int, note string")
    drop.arrive(("a", 1, "n;note"), ("a", 2, "1;x"), ("a", 3, "one;x"))
    for _ in range(2):
        load_csv_records(drop.stream(), schema, target, quarantine, drop.progress)
        drop.forget_last_batch()
    assert (drop.stored(target), drop.stored(quarantine)) == (
        [("a", 2, 1, "x")],
        [("a", 3, "n", "one;x")],
    )


@pytest.mark.parametrize("upserted_by", [["tenant"], []])
def test_metrics_are_published_per_batch_and_correct_after_replay(drop, upserted_by):
    drop.layout = "tenant string, id int, at int"
    metrics_target = build_metrics_target(drop.target().path, upserted_by)

    def publish_and_read_metrics():
        publish_metrics(
            compute_load_metrics(drop.stream(), "tenant", "id", "at"),
            metrics_target,
            drop.progress,
        )
        return drop.stored(metrics_target)

    drop.arrive(("a", 1, 5), (None, None, None))
    assert publish_and_read_metrics() == [
        (None, 1, 1, 1, None, 0),
        ("a", 1, 0, 0, 5, 1),
    ]
    drop.forget_last_batch()
    drop.arrive((None, 1, 1), ("a", 1, 2))
    assert publish_and_read_metrics() == [(None, 2, 1, 1, 1, 1), ("a", 2, 0, 0, 5, 1)]


@pytest.mark.parametrize("schema", [None, "id int, version int"])
def test_job_runs_as_stream(spark, drop, schema):
    source = Source(
        "parquet",
        str(drop.folder),
        schema=schema,
        where="id > 0",
        incremental_key="version",
    )
    job = Job(
        "j", source, drop.target(mode="upsert", unique_key="id", keep_newest=True)
    )
    for rows in ([(0, 1), (1, 5)], [(1, 4), (2, 1)]):
        drop.arrive(*rows)
        run_streaming_job(spark, job, drop.progress)
    assert drop.stored(job.target) == [(1, 5), (2, 1)]


def test_detects_csv_dialect_per_file(spark, drop):
    target = drop.target()
    quarantine = drop.target("quarantine")
    schema = StructType.fromDDL("n int, note string")
    for name, content in (
        ("a 1.csv", 'n;note\n1;"two\nlines"\none;x\n'),
        ("b.csv", "2|y\r\n"),
    ):
        (drop.folder / name).write_bytes(content.encode())
        load_csv_files(
            spark, str(drop.folder), schema, target, quarantine, drop.progress
        )
    assert [row[1:] for row in drop.stored(target)] == [
        (2, 1, "two\nlines"),
        (1, 2, "y"),
    ]
    assert [row[1:] for row in drop.stored(quarantine)] == [(4, "n", "one;x")]


def test_hourly_log_counts_include_late_arriving_entries(spark, drop):
    metrics_target = build_metrics_target(
        drop.target().path, ["hour_start", "log_level"]
    )
    # The log entries are synthetic.
    for name, timestamps in (
        ("a.log", ["2024-03-31 02:30:00", "2025-01-01 00:00:00"]),
        ("b.log", ["2024-03-31 02:59:59"]),
    ):
        (drop.folder / name).write_text(
            "".join(f"{ts} | INFO     | loader | text\n  detail\n" for ts in timestamps)
        )
        publish_metrics(
            count_hourly_levels(read_log_stream(spark, str(drop.folder))),
            metrics_target,
            drop.progress,
        )
    assert drop.stored(metrics_target) == [
        (datetime(2024, 3, 31, 2), "INFO", 2),
        (datetime(2025, 1, 1), "INFO", 1),
    ]


def test_stream_reads_nanosecond_timestamps(spark, drop):
    table = pa.table({"at": pa.array([1_000_001_999], pa.timestamp("ns"))})
    (drop.folder / "a.parquet").write_bytes(to_parquet_bytes(table))
    load_files_with_schema_evolution(
        spark, str(drop.folder), drop.target(), drop.progress
    )
    assert drop.stored(drop.target()) == [(datetime(1970, 1, 1, 0, 0, 1, 1),)]
