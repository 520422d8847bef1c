"""Tests for how upserts distribute rewritten rows across tasks."""

from collections import Counter

import pytest

from tests.support import sort_rows, get_physical_plan, collect_sorted_rows
from tideload import Target, open_target
from tideload.databases import SESSION_CATALOG
from tideload.frames import create_local_df

ROW_COUNT = 3000


def make_large_df(spark):
    """Return 120 MB of highly compressible rows."""
    return spark.range(0, ROW_COUNT, 1, 4).selectExpr(
        "id", "int(id % 3) AS day", "repeat('x', 40000) AS note"
    )


def make_updates_df(spark):
    """Return updates that give every tenth id a new day and a short note."""
    return spark.range(0, ROW_COUNT, 10).selectExpr("id", "3 AS day", "'new' AS note")


def assert_updated_by_several_tasks(df):
    expected = [
        (key, key % 3, 40_000) if key % 10 else (key, 3, 3) for key in range(ROW_COUNT)
    ]
    assert collect_sorted_rows(df.selectExpr("id", "day", "length(note)")) == expected
    rows_per_task = Counter(
        collect_sorted_rows(
            df.selectExpr("regexp_extract(input_file_name(), '/part-([^./]+)')")
        )
    )
    assert max(rows_per_task.values()) < 0.4 * ROW_COUNT


def test_partitioned_rewrite_uses_multiple_tasks(spark, tmp_path):
    open_target(
        spark, Target("parquet", str(tmp_path / "days"), partition_by="day")
    ).load(make_large_df(spark))
    target = Target(
        "parquet",
        str(tmp_path / "days"),
        mode="upsert",
        unique_key="id",
        partition_by="day",
    )
    open_target(spark, target).load(make_updates_df(spark))
    assert_updated_by_several_tasks(open_target(spark, target).read())


def test_low_shuffle_partition_count_does_not_increase_task_size(
    spark, settings, monkeypatch, tmp_path
):
    settings("spark.sql.shuffle.partitions", "1")
    monkeypatch.setattr("tideload.targets.folder.TASK_BYTES", (1 << 20, 32 << 20))
    make_large_df(spark).write.parquet(str(tmp_path / "notes"))
    store = open_target(
        spark,
        Target("parquet", str(tmp_path / "notes"), mode="upsert", unique_key="id"),
    )
    store.load(make_updates_df(spark))
    assert_updated_by_several_tasks(store.read())


def test_rewrite_with_schema_evolution_uses_multiple_tasks(spark, tmp_path):
    make_large_df(spark).write.parquet(str(tmp_path / "notes"))
    target = Target(
        "parquet",
        str(tmp_path / "notes"),
        mode="upsert",
        unique_key="id",
        schema_evolution="evolve",
    )
    store = open_target(spark, target)
    store.load(
        make_updates_df(spark).selectExpr(
            "*", "array('a', null) AS tags", "named_struct('ports', 2) AS device"
        )
    )
    assert_updated_by_several_tasks(store.read())
    assert collect_sorted_rows(store.read().groupBy("tags", "device").count()) == [
        (None, None, 2700),
        (("a", None), (2,), 300),
    ]


def test_catalog_table_rewrite_uses_multiple_tasks(spark):
    table_options = dict(conn=SESSION_CATALOG, table="default.bulky_notes")
    open_target(spark, Target("database", mode="overwrite", **table_options)).load(
        make_large_df(spark)
    )
    store = open_target(
        spark, Target("database", mode="upsert", unique_key="id", **table_options)
    )
    store.load(make_updates_df(spark))
    assert_updated_by_several_tasks(store.read())


@pytest.mark.parametrize(
    "null_keys, keyless",
    [("add", ["old", "new"]), ("drop", ["old"]), ("match", ["new"])],
)
def test_shuffle_join_does_not_run_in_single_write_task(
    spark, no_broadcast, monkeypatch, tmp_path, null_keys, keyless
):
    def make_notes_df(note, *keys):
        return create_local_df(
            spark, [(key, note) for key in keys], "id int, note string"
        )

    make_notes_df("old", None, 1, 1, 2, 2).coalesce(1).write.parquet(
        str(tmp_path / "notes")
    )
    target = Target(
        "parquet",
        str(tmp_path / "notes"),
        mode="upsert",
        unique_key="id",
        null_keys=null_keys,
    )
    store, plans = open_target(spark, target), []
    original_writer = store._writer
    monkeypatch.setattr(
        store,
        "_writer",
        lambda df: plans.append(get_physical_plan(df)) or original_writer(df),
    )
    store.load(make_notes_df("new", None, 1, 3))

    expected = [
        (1, "new"),
        (2, "old"),
        (2, "old"),
        (3, "new"),
        *((None, note) for note in keyless),
    ]
    assert collect_sorted_rows(store.read()) == sort_rows(expected)
    assert (
        "ShuffledHashJoin LeftAnti" in plans[0]
        and "SinglePartition, REPARTITION" in plans[0]
    )
