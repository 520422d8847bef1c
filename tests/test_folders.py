"""Tests for folder targets, covering which files a write modifies and crash recovery."""

import csv
from dataclasses import replace
from datetime import date, datetime
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import data_files, collect_sorted_rows
from tideload import (
    CommitUnderway,
    InvalidJob,
    Job,
    Source,
    Target,
    open_target,
    read_source,
)
from tideload.commits import settled
from tideload.frames import create_local_df
from tideload.plans.repairs import backfill_days, compact, deduplicate_target
from tideload.storage import Location


@pytest.fixture
def place(tmp_path):
    return tmp_path / "target"


@pytest.fixture
def load(spark, place):
    def load_and_collect(rows, schema="id int, day string", kind="parquet", **options):
        store = open_target(spark, Target(kind, str(place), **options))
        store.load(create_local_df(spark, rows, schema).coalesce(1))
        return collect_sorted_rows(store.read())

    return load_and_collect


def test_upsert_rewrites_only_files_with_matching_keys(load, place):
    load([(1, "a"), (2, "a")])
    unaffected_files = data_files(place)
    load([(3, "a"), (4, "a")])
    affected_files = data_files(place) - unaffected_files
    assert load([(3, "b")], mode="upsert", unique_key="id") == [
        (1, "a"),
        (2, "a"),
        (3, "b"),
        (4, "a"),
    ]
    assert unaffected_files <= data_files(place)
    assert not affected_files & data_files(place)


def test_upsert_of_new_keys_preserves_data_and_user_files(load, place):
    load([(1, "a")], mode="upsert", unique_key="id")
    (place / "_notes.txt").write_text("kept by a user")
    files_before = data_files(place)
    load([(2, "b")], mode="upsert", unique_key="id")
    assert files_before < data_files(place) and (place / "_notes.txt").exists()


def test_upserts_cluster_files_by_key_range(spark, settings, place):
    settings("spark.sql.shuffle.partitions", "32")
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    target = Target("parquet", str(place), mode="upsert", unique_key="id")

    def upsert_and_count_rewrites(start_id, num_rows=300):
        files_before = data_files(place)
        open_target(spark, target).load(
            spark.range(start_id, start_id + num_rows).selectExpr(
                "id", f"{start_id} AS version"
            )
        )
        return len(files_before - data_files(place))

    upsert_and_count_rewrites(0, 64_000)
    assert len(data_files(place)) == 32
    assert (
        max(map(upsert_and_count_rewrites, [63_700, *range(1_000, 2_500, 150), 1_900]))
        <= 2
    )
    compact(spark, target)
    assert (len(data_files(place)), upsert_and_count_rewrites(30_000)) in [
        (32, 1),
        (32, 2),
    ]
    assert open_target(spark, target).read().count() == 64_000


@pytest.mark.parametrize("kind", ["parquet", "csv"])
def test_string_partition_values_round_trip(spark, load, place, kind):
    rows = list(
        enumerate(
            [None, "", " ", "7", "007", "a ", "__EMPTY__", "__HIVE_DEFAULT_PARTITION__"]
        )
    )
    assert load(rows, kind=kind, partition_by="day") == rows
    assert collect_sorted_rows(read_source(spark, Source(kind, str(place)))) == rows


def test_nested_partition_columns_preserve_types(spark, load, place):
    load([(1, "a", "007")], "id int, day string, code string", partition_by="day,code")
    assert collect_sorted_rows(
        read_source(spark, Source("parquet", str(place / "day=a")))
    ) == [(1, "007")]


def test_upsert_moves_rows_between_partitions_without_rewriting_others(load, place):
    options = dict(mode="upsert", unique_key="id", partition_by="day")
    load([(1, "mon 1/2%"), (2, "tue"), (3, None)], **options)
    tuesday_files = {name for name in data_files(place) if "tue" in name}
    assert load([(1, "wed"), (3, "wed")], **options) == [
        (1, "wed"),
        (2, "tue"),
        (3, "wed"),
    ]
    assert {name for name in data_files(place) if "wed" not in name} == tuesday_files


@pytest.mark.parametrize("mode", ["append", "upsert"])
def test_empty_batch_leaves_files_unchanged(load, place, mode):
    load([(1, "a")])
    files_before = data_files(place)
    load([], mode=mode, unique_key="id")
    assert data_files(place) == files_before


def test_added_columns_are_visible_to_native_reader_without_rewrite(spark, load, place):
    load([(1, "a")])
    files_before = data_files(place)
    load([(2, 0.5)], "id int, share double", schema_evolution="evolve")
    load([(3, True)], "id int, flag boolean", schema_evolution="evolve")
    assert files_before < data_files(place)
    result_df = spark.read.parquet(str(place))
    assert collect_sorted_rows(result_df) == [
        (1, "a", None, None),
        (2, None, 0.5, None),
        (3, None, None, True),
    ]


def test_overwrite_archives_replaced_data(spark, load, place):
    load([(1, "old")])
    load([(2, "new")], mode="overwrite")
    [archive_dir] = (place.parent / "_target.loads" / "_replaced").iterdir()
    assert collect_sorted_rows(spark.read.parquet(str(archive_dir))) == [(1, "old")]
    assert not list((place.parent / "_target.loads" / "_staging").iterdir())


@pytest.mark.parametrize(
    "codec, stored_as",
    [(None, "ZSTD"), ("snappy", "SNAPPY"), ("gzip", "GZIP"), ("none", "UNCOMPRESSED")],
)
def test_compression_codec(load, place, codec, stored_as):
    load([(1, "a")], **({"compression": codec} if codec else {}))
    [name] = data_files(place)
    assert (
        pq.read_metadata(place / name).row_group(0).column(0).compression == stored_as
    )


def test_date_partitions_are_zero_padded(load, place):
    stored_rows = load(
        [(datetime(2024, 1, 5, 23, 59),), (None,)],
        "at timestamp_ntz",
        calendar_column="at",
    )
    assert stored_rows == [
        (None, None, None, None),
        (datetime(2024, 1, 5, 23, 59), 2024, 1, 5),
    ]
    assert min(data_files(place)).startswith("year=2024/month=01/day=05/")


def test_rejects_mismatched_partition_columns(load):
    load([(1, "a")], partition_by="day")
    with pytest.raises(InvalidJob, match="has folders by"):
        load([(2, "b")])


def test_appends_to_externally_written_target(spark, load, place):
    spark.sql("SELECT 1 AS id, 'x' AS note, 'a' AS day").write.partitionBy(
        "day"
    ).parquet(str(place))
    assert load([(2, "b")], partition_by="day") == [(1, "x", "a"), (2, None, "b")]


def test_single_file_target_is_converted_to_folder(load, place):
    pq.write_table(pa.table({"id": [1], "day": ["a"]}), place)
    assert load([(2, "b")]) == [(1, "a"), (2, "b")]


def test_appends_to_csv_with_different_dialect(load, place):
    place.mkdir()
    (place / "old.csv").write_text("id;day\n1;a,b\n")
    assert load([(2, "c")], kind="csv") == [(1, "a,b"), (2, "c")]


def test_csv_output_follows_rfc_4180(load, place):
    load([(1, 'a "b",\r\nc'), (2, ""), (3, None)], kind="csv")
    [name] = data_files(place)
    assert (place / name).read_bytes() == b'id,day\n1,"a ""b"",\r\nc"\n2,""\n3,\n'
    with open(place / name, newline="") as file:
        assert list(csv.reader(file, strict=True))[1] == ["1", 'a "b",\r\nc']


def test_csv_rejects_rows_that_serialize_to_blank_lines(load):
    with pytest.raises(Exception, match="blank line"):
        load([(1,), (None,)], "id int", kind="csv")


class SimulatedCrash(BaseException):
    pass


@pytest.mark.parametrize("fault", [OSError, SimulatedCrash])
@pytest.mark.parametrize("mode", ["overwrite", "append", "upsert"])
def test_commit_rolls_back_when_any_move_fails(
    spark, load, place, monkeypatch, mode, fault
):
    options = dict(unique_key="id", partition_by="day", schema_evolution="evolve")
    rows_before = load([(1, "a"), (2, "b")], **options)
    store = open_target(spark, Target("parquet", str(place)))
    original_move = Location.move_to

    for failure_index in count():
        move_counter = count()

        def move_or_fail(source, destination):
            if next(move_counter) == failure_index:
                raise fault
            original_move(source, destination)

        with monkeypatch.context() as patch:
            patch.setattr(Location, "move_to", move_or_fail)
            try:
                load(
                    [(1, "c", 0.5)],
                    "id int, day string, share double",
                    mode=mode,
                    **options,
                )
                break
            except fault:
                pass
        if fault is SimulatedCrash:
            store.repair()
        assert collect_sorted_rows(store.read()) == rows_before
    assert failure_index >= 4
    assert (1, "c", 0.5) in collect_sorted_rows(store.read())


@pytest.mark.parametrize("kind", ["parquet", "csv"])
def test_pending_commit_rejects_root_partition_and_glob_reads(spark, load, place, kind):
    load([(1, "a")], kind=kind, partition_by="day")
    (place.parent / "_target.loads" / "_pending.json").write_text(
        '{"outgoing": {}, "incoming": {}}'
    )
    for path in ("target", "target/day=a", "target/*/part-*", "tar*/day=a"):
        with pytest.raises(CommitUnderway):
            read_source(spark, Source(kind, str(place.parent / path)))
    assert load([(2, "b")], kind=kind, partition_by="day") == [(1, "a"), (2, "b")]


def test_detects_commit_during_file_listing(spark, load, place):
    load([(1, "a")])
    with pytest.raises(CommitUnderway), settled(Location.of(spark, str(place))):
        load([(2, "b")])


def test_backfill_overwrites_only_requested_days_including_empty_ones(
    spark, load, place, tmp_path
):
    schema = "id int, at date"
    days = [date(2024, 1, 30), date(2024, 1, 31), date(2024, 2, 1)]
    load([*enumerate(days), (3, None)], schema, calendar_column="at")
    unaffected_files = {
        name
        for name in data_files(place)
        if "day=31" not in name and "day=01" not in name
    }
    create_local_df(spark, [(7, days[0]), (8, days[1])], schema).write.parquet(
        str(tmp_path / "source")
    )
    job = Job(
        "j",
        Source("parquet", str(tmp_path / "source")),
        Target("parquet", str(place), calendar_column="at"),
    )
    for _ in range(2):
        assert backfill_days(spark, job, days[1], days[2]).rows == 1
        assert [
            row[0] for row in collect_sorted_rows(open_target(spark, job.target).read())
        ] == [0, 3, 8]
    assert unaffected_files < data_files(place)


def test_deduplicate_target_returns_removed_row_count(spark, load, place):
    load([(1, "a"), (1, "b"), (1, "b"), (2, "a"), (None, "a"), (None, "a")])
    target = Target("parquet", str(place))
    assert [deduplicate_target(spark, target, ["id"], ["day"]) for _ in range(2)] == [
        2,
        0,
    ]
    assert load([]) == [(None, "a"), (None, "a"), (1, "b"), (2, "a")]


def test_compaction_preserves_rows_and_reduces_file_count(spark, load, place):
    for row_id in range(3):
        stored_rows = load([(row_id, "a")], partition_by="day")
    target = Target("parquet", str(place))
    compact(spark, replace(target, partition_by="day"))
    assert len(data_files(place)) == 1
    assert collect_sorted_rows(open_target(spark, target).read()) == stored_rows
