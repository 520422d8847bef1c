"""Tests for behavior shared across target types."""

import uuid
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.odd_tables import EDGE_CASE_STRINGS
from tests.support import sort_rows, collect_sorted_rows
from tests.test_upsert import SCHEMA, reference_upsert, random_rows
from tideload import InvalidJob, SchemaMismatch, Target, TargetMissing, open_target
from tideload.databases import SESSION_CATALOG
from tideload.frames import create_local_df

FOLDERS = ["parquet", "csv"]
TABLES = ["catalog", "jdbc"]
parametrize_target_kinds = pytest.mark.parametrize("kind", FOLDERS + TABLES)


class TargetHarness:
    def __init__(self, spark, target):
        self.spark = spark
        self.target = target

    def load(self, rows, layout="id int, name string", commit_id=None, **overrides):
        df = (
            create_local_df(self.spark, rows, layout)
            if isinstance(rows, list)
            else rows
        )
        open_target(self.spark, replace(self.target, **overrides)).load(df, commit_id)

    def read(self):
        return open_target(self.spark, self.target).read()

    def rows(self):
        return collect_sorted_rows(self.read())


@pytest.fixture
def target(spark, kind, tmp_path, derby):
    if kind in FOLDERS:
        return TargetHarness(
            spark, Target(kind, str(tmp_path / "odd [name] 100%" / "target"))
        )
    conn = derby if kind == "jdbc" else SESSION_CATALOG
    return TargetHarness(
        spark, Target("database", conn=conn, table=f"t_{uuid.uuid4().hex}")
    )


@parametrize_target_kinds
def test_overwrite_then_append_matches_columns_by_name(target):
    target.load([(0, "old")], mode="overwrite")
    target.load([(1, "a")], mode="overwrite")
    target.load([("b", 1)], "NAME string, id smallint")
    target.load([(3,)], "id int")
    assert target.rows() == [(1, "a"), (1, "b"), (3, None)]
    assert target.read().dtypes == [("id", "int"), ("name", "string")]


@parametrize_target_kinds
def test_edge_case_strings_round_trip(target):
    rows = list(enumerate(EDGE_CASE_STRINGS))
    target.load(rows, mode="overwrite")
    assert target.rows() == rows


@parametrize_target_kinds
def test_empty_overwrite_leaves_a_readable_target(target):
    target.load([(1, "a")], mode="overwrite")
    target.load([], mode="overwrite")
    assert (target.rows(), target.read().columns) == ([], ["id", "name"])


@parametrize_target_kinds
@pytest.mark.parametrize(
    "keep_newest, null_keys", [(False, "add"), (True, "drop"), (True, "match")]
)
def test_upsert_matches_reference_implementation(target, keep_newest, null_keys):
    existing_rows = random_rows(4, 60)
    batch_rows = random_rows(5, 40)
    options = dict(
        unique_key="a,b",
        order_by="version,payload",
        keep_newest=keep_newest,
        null_keys=null_keys,
    )
    target.load(existing_rows, SCHEMA, mode="overwrite")
    target.load(batch_rows, SCHEMA, mode="upsert", **options)
    assert target.rows() == sort_rows(
        reference_upsert(existing_rows, batch_rows, keep_newest, null_keys)
    )


@parametrize_target_kinds
@pytest.mark.parametrize("mode", ["append", "upsert"])
def test_new_column_requires_schema_evolution(target, mode):
    target.load([(1, "a")], mode="overwrite")
    load_kwargs = dict(
        rows=[(True, 2)], layout="extra boolean, id int", mode=mode, unique_key="id"
    )
    for policy in ("ignore", "fail"):
        with pytest.raises(SchemaMismatch, match="lacks column 'extra'"):
            target.load(**load_kwargs, schema_evolution=policy)
    assert target.rows() == [(1, "a")]
    target.load(**load_kwargs, schema_evolution="evolve")
    assert target.rows() == [(1, "a", None), (2, None, True)]


@pytest.mark.parametrize("kind", [*FOLDERS, "catalog"])
def test_type_widening_requires_schema_evolution(target):
    target.load([(1, "a")], mode="overwrite")
    with pytest.raises(SchemaMismatch, match="needs type bigint for 'id'"):
        target.load([(2**40,)], "id bigint")
    target.load([(2**40,)], "id bigint", schema_evolution="evolve")
    assert target.rows() == [(1, "a"), (2**40, None)]


@parametrize_target_kinds
@pytest.mark.parametrize("mode", ["overwrite", "append", "upsert"])
def test_failed_write_leaves_target_unchanged_and_can_be_retried(spark, target, mode):
    target.load([(1, "a")], mode="overwrite")
    failing_expr = F.when(
        F.col("id") == 999, F.raise_error("deliberate fault")
    ).otherwise("b")
    with pytest.raises(Exception, match="deliberate fault"):
        df = spark.range(0, 1000, 1, 20).select(
            F.col("id").cast("int"), failing_expr.alias("name")
        )
        target.load(df, mode=mode, unique_key="id")
    assert target.rows() == [(1, "a")]
    target.load([(2, "b")], mode=mode, unique_key="id")
    assert target.rows() == ([] if mode == "overwrite" else [(1, "a")]) + [(2, "b")]


@parametrize_target_kinds
def test_batch_replay_is_idempotent(target):
    target.load([], mode="overwrite")
    for commit_id in ("first", "second", "first", "second"):
        target.load([(None, commit_id)], commit_id=commit_id)
    assert target.rows() == [(None, "first"), (None, "second")]


@parametrize_target_kinds
def test_rejects_unknown_key_column(target):
    with pytest.raises(InvalidJob, match="key column 'tenant'"):
        target.load([(1, "a")], mode="upsert", unique_key="tenant,id")


@pytest.mark.parametrize("kind", ["csv", *TABLES])
def test_rejects_nested_columns_before_writing(spark, target):
    with pytest.raises(SchemaMismatch, match=r"nested columns \['tags'\]"):
        target.load([(1, ["a"])], "id int, tags array<string>", mode="overwrite")
    assert open_target(spark, target.target).layout() is None


@pytest.mark.parametrize("kind", TABLES)
@pytest.mark.parametrize("mode", ["append", "upsert"])
def test_missing_table_aborts(target, mode):
    with pytest.raises(TargetMissing, match="mode overwrite"):
        target.load([(1, "a")], mode=mode, unique_key="id")


@pytest.mark.parametrize("kind", TABLES)
def test_table_overwrite_allows_type_changes_but_new_columns_require_evolution(target):
    target.load([(1, "a")], mode="overwrite")
    with pytest.raises(SchemaMismatch):
        target.load([(1,)], "other int", mode="overwrite")
    target.load([("x",)], "id string", mode="overwrite")
    assert target.read().dtypes == [("id", "string")]


@pytest.mark.parametrize("kind", FOLDERS)
def test_file_target_is_created_on_append_and_accepts_any_schema_on_overwrite(target):
    target.load([(1, "a")])
    target.load([(1.5, True)], "x double, y boolean", mode="overwrite")
    assert target.rows() == [(1.5, True)]


@parametrize_target_kinds
def test_keep_types_casts_to_target_schema_and_fails_on_overflow(target):
    target.load([(1, "a")], mode="overwrite")
    target.load([(2, 7)], "id bigint, name bigint", keep_types=True)
    with pytest.raises(Exception, match="CAST_OVERFLOW"):
        target.load([(3, 8), (2**40, 9)], "id bigint, name bigint", keep_types=True)
    assert target.rows() == [(1, "a"), (2, "7")]
