"""Tests for database reads and writes. Embedded Derby is used as the JDBC database."""

import uuid
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.support import get_physical_plan, collect_sorted_rows
from tideload import (
    ConnectionFailed,
    Job,
    SchemaMismatch,
    Source,
    SourceMissing,
    Target,
    TargetMissing,
    open_target,
    read_source,
    run_job,
)
from tideload.databases import SESSION_CATALOG, CatalogDatabase, JdbcDatabase, connect
from tideload.databases.dialects import get_dialect
from tideload.frames import create_local_df
from tideload.operators.catalogs import list_tables
from tideload.operators.schema import SchemaPlan, merge_schemas
from tideload.operators.watermarks import Watermark
from tideload.plans.connections import extract_all_tables, check_job_connections
from tideload.plans.runner import read_next_batch
from tideload.sources import database as database_source
from tideload.sources.hints import ReadHints


@pytest.fixture
def database(spark, derby):
    return connect(spark, "database", derby)


@pytest.fixture
def split_small_tables(monkeypatch):
    monkeypatch.setattr(database_source, "MIN_ROWS_PER_CONNECTION", 10)


def table_names(database):
    return [
        name
        for _, name, *_ in collect_sorted_rows(list_tables(database.catalog_columns()))
    ]


def test_partitioned_read_is_balanced_with_skewed_ids(
    spark, derby, database, split_small_tables
):
    ids = [None, -(2**63), *range(-200, 200), *range(10**12, 10**12 + 400), 2**63 - 1]
    database.create_table(
        "app.t", create_local_df(spark, [(row_id,) for row_id in ids], "id bigint"), 1
    )
    df = read_source(
        spark,
        Source("database", conn=derby, object="app.t", split_by="id", connections=4),
    )
    assert collect_sorted_rows(df) == [(row_id,) for row_id in ids]
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 4
    assert max(partition_sizes) <= 1.25 * len(ids) / 4


@pytest.mark.usefixtures("split_small_tables")
def test_auto_partitioning_uses_only_an_evenly_distributed_primary_key_column(
    spark, derby, database
):
    input_df = spark.range(400).selectExpr(
        "id AS mutable", "if(id % 2 = 0, 7, id) AS dominated", "string(id) AS name"
    )
    database.execute(
        [
            "CREATE TABLE t (mutable BIGINT, dominated BIGINT NOT NULL, name VARCHAR(9) NOT NULL)"
        ]
    )
    open_target(spark, Target("database", conn=derby, table="t")).load(input_df)
    source = Source("database", conn=derby, object="t", connections=4)
    assert read_source(spark, source).rdd.getNumPartitions() == 1

    database.execute(["ALTER TABLE t ADD PRIMARY KEY (dominated, name)"])
    result_df = read_source(spark, source)
    assert collect_sorted_rows(result_df) == collect_sorted_rows(input_df)
    assert [
        size for _, size in result_df.groupBy(F.spark_partition_id()).count().collect()
    ] == [100] * 4


@pytest.mark.usefixtures("split_small_tables")
def test_inserts_during_partitioned_read_are_deferred_to_next_run(
    spark, derby, database, tmp_path, state
):
    database.create_table("t", spark.range(40).selectExpr("id", "id AS version"), 1)
    source = Source(
        "database", conn=derby, object="t", incremental_key="version", split_by="id"
    )
    job = Job("j", source, Target("parquet", str(tmp_path / "out")))

    def insert_during_write(stage):
        if stage == "write":
            database.execute(["INSERT INTO t VALUES (-1, 100), (99, 101)"])

    first_run = run_job(spark, job, state, progress=insert_during_write)
    second_run = run_job(spark, job, state)
    assert [(run.rows, run.watermark_after) for run in (first_run, second_run)] == [
        (40, "39"),
        (2, "101"),
    ]
    assert collect_sorted_rows(
        open_target(spark, job.target).read()
    ) == collect_sorted_rows(database.read("t"))


def test_watermark_filter_is_pushed_down(spark, derby, database):
    database.create_table("t", spark.range(5), 1)
    source = Source("database", conn=derby, object="t", incremental_key="id")
    batch_df = read_next_batch(spark, source, Watermark("bigint", "2"))
    assert "*GreaterThan(id,2)" in get_physical_plan(batch_df)
    assert collect_sorted_rows(batch_df) == [(3,), (4,)]


@pytest.mark.parametrize("key", ["at", "day", "name", "amount"])
def test_incremental_extract_supports_each_key_type(
    spark, derby, database, split_small_tables, tmp_path, state, key
):
    df = spark.range(60).selectExpr(
        "id",
        "TIMESTAMP_NTZ '2024-03-31 02:30:00' + id * INTERVAL '0.000001' SECOND AS at",
        "date_add(DATE '2024-01-01', int(id)) AS day",
        "format_string('k%02d', id) AS name",
        "CAST(id / 100 AS DECIMAL(9, 2)) AS amount",
    )
    db_target = Target("database", conn=derby, table="t")
    source = Source(
        "database", conn=derby, object="t", incremental_key=key, split_by=key
    )
    job = Job("j", source, Target("parquet", str(tmp_path / "out")))
    database.create_table("t", df.where("id < 25"), 1)
    assert run_job(spark, job, state).rows == 25
    open_target(spark, db_target).load(df.where("id >= 25"))
    assert run_job(spark, job, state).rows == 35
    assert collect_sorted_rows(
        open_target(spark, job.target).read()
    ) == collect_sorted_rows(df)


def test_query_overrides_table_and_runs_in_database(spark, derby, database):
    database.create_table("t", spark.range(5), 1)
    source = Source(
        "database",
        conn=derby,
        object="elsewhere",
        query='SELECT SUM("id") AS total FROM t;',
    )
    assert collect_sorted_rows(read_source(spark, source)) == [(10,)]


def test_missing_source_table(spark, derby):
    for conn in (derby, SESSION_CATALOG):
        with pytest.raises(SourceMissing):
            read_source(
                spark, Source("database", conn=conn, object="no_schema.no_table")
            )


def test_missing_target_schema(spark, derby):
    for conn in (derby, SESSION_CATALOG):
        with pytest.raises(TargetMissing):
            open_target(
                spark, Target("database", conn=conn, table="no_schema.no_table")
            ).load(spark.range(1))


def test_connection_error_does_not_leak_password(spark):
    # The password is a dummy value, and no JDBC driver accepts this URL.
    with pytest.raises(ConnectionFailed) as exc_info:
        read_source(
            spark,
            Source(
                "database",
                conn="jdbc:nothing://db.invalid?password=made-up",
                object="t",
            ),
        )
    assert exc_info.value.fault == "missing_driver"
    assert "made-up" not in str(exc_info.value)


def test_failed_insert_rolls_back_deletes_and_added_column(spark, derby, database):
    database.execute(
        ["CREATE TABLE t (id INT, n INT CHECK (n > 0))", "INSERT INTO t VALUES (1, 1)"]
    )
    target = Target(
        "database",
        conn=derby,
        table="t",
        mode="upsert",
        unique_key="id",
        schema_evolution="evolve",
    )
    with pytest.raises(Exception, match="check constraint"):
        open_target(spark, target).load(
            spark.sql("SELECT 1 AS id, -1 AS n, 2 AS extra")
        )
    assert collect_sorted_rows(database.read("t")) == [(1, 1)]
    assert table_names(database) == ["APP.T"]


def test_columns_missing_from_batch_use_defaults(spark, derby, database):
    database.execute(["CREATE TABLE t (name VARCHAR(9), n INT DEFAULT 7)"])
    open_target(spark, Target("database", conn=derby, table="t")).load(
        spark.sql("SELECT 'a' AS name")
    )
    assert collect_sorted_rows(database.read("t")) == [("a", 7)]


def test_batch_is_restaged_when_task_retry_duplicates_rows(
    spark, derby, database, monkeypatch
):
    original_create = JdbcDatabase.create_table
    duplicate_flags = iter([True, False])

    def create_with_duplicate(self, table, df, connections):
        original_create(
            self,
            table,
            df.union(df.limit(1)) if next(duplicate_flags) else df,
            connections,
        )

    monkeypatch.setattr(JdbcDatabase, "create_table", create_with_duplicate)
    open_target(
        spark, Target("database", conn=derby, table="t", mode="overwrite")
    ).load(spark.range(3))
    assert collect_sorted_rows(database.read("t")) == [(0,), (1,), (2,)]


# Dummy servers; the tests never connect to them.
CONNECTION_STRINGS = {"postgres": "host=db.invalid", "snowflake": "account=made-up"}


@pytest.mark.parametrize("kind", CONNECTION_STRINGS)
def test_statements_for_append_and_upsert(spark, kind):
    target = Target(
        kind, conn=CONNECTION_STRINGS[kind], table="s.t", mode="upsert", unique_key="id"
    )
    plan = merge_schemas(
        StructType.fromDDL("id int"), StructType.fromDDL('id bigint, `a"b` string')
    )
    alter_statements = [
        'ALTER TABLE s.t ADD COLUMN "a""b" TEXT',
        'ALTER TABLE s.t ALTER COLUMN "id" SET DATA TYPE BIGINT',
    ]
    insert_sql = 'INSERT INTO s.t ("id", "a""b") SELECT "id", "a""b" FROM s.stage'
    append_store = open_target(spark, replace(target, mode="append"))
    assert append_store.statements("s.stage", plan.layout, plan) == [
        *alter_statements,
        insert_sql,
    ]
    assert open_target(spark, target).statements("s.stage", plan.layout, plan) == [
        *alter_statements,
        'DELETE FROM s.t t WHERE EXISTS (SELECT 1 FROM (SELECT k0 FROM (SELECT t."id" AS k0 FROM s.t t JOIN s.stage s '
        'ON t."id" = s."id") m GROUP BY k0 HAVING COUNT(*) > 1) r WHERE t."id" = r.k0)',
        'UPDATE s.t t SET "a""b" = s."a""b" FROM s.stage s WHERE t."id" = s."id"',
        f'{insert_sql} s WHERE NOT EXISTS (SELECT 1 FROM s.t t WHERE t."id" = s."id")',
    ]


@pytest.mark.parametrize(
    "kind, exists, statements",
    [
        ("postgres", False, ["ALTER TABLE s.stage RENAME TO t"]),
        ("postgres", True, ["DROP TABLE s.t", "ALTER TABLE s.stage RENAME TO t"]),
        ("snowflake", False, ["ALTER TABLE s.stage RENAME TO s.t"]),
        ("snowflake", True, ["ALTER TABLE s.t SWAP WITH s.stage"]),
    ],
)
def test_statements_for_create_and_overwrite(
    spark, monkeypatch, kind, exists, statements
):
    monkeypatch.setattr(JdbcDatabase, "has_table", lambda self, table: exists)
    store = open_target(
        spark,
        Target(kind, conn=CONNECTION_STRINGS[kind], table="s.t", mode="overwrite"),
    )
    schema = StructType.fromDDL("id int")
    assert store.statements("s.stage", schema, SchemaPlan(None, schema)) == statements


@pytest.mark.parametrize(
    "kind, sql_state, code, fault",
    [
        ("postgresql", "28P01", 0, "authentication"),
        ("postgresql", "08001", 0, "network"),
        ("postgresql", "3D000", 0, "other"),
        ("snowflake", "08001", 390100, "authentication"),
        ("snowflake", "58030", 200015, "network"),
        ("derby", "08004", 40000, "authentication"),
    ],
)
def test_errors_are_classified_by_dialect_specific_codes(kind, sql_state, code, fault):
    assert get_dialect(f"jdbc:{kind}:").fault(sql_state, code) == fault


def test_upsert_does_not_cascade_delete_child_rows(spark, derby, database):
    database.execute(
        [
            "CREATE TABLE t (id INT PRIMARY KEY, n INT)",
            "CREATE TABLE child (id INT REFERENCES t ON DELETE CASCADE)",
            "INSERT INTO t VALUES (1, 1)",
            "INSERT INTO child VALUES (1)",
        ]
    )
    target = Target("database", conn=derby, table="t", mode="upsert", unique_key="id")
    open_target(spark, target).load(
        create_local_df(spark, [(1, 5), (2, 6)], "id int, n int")
    )
    assert (
        collect_sorted_rows(database.read("t")),
        collect_sorted_rows(database.read("child")),
    ) == ([(1, 5), (2, 6)], [(1,)])


def test_rejects_string_key_too_long_to_compare(spark, derby, database):
    database.execute(["CREATE TABLE t (name CLOB)"])
    target = Target("database", conn=derby, table="t", mode="upsert", unique_key="name")
    with pytest.raises(SchemaMismatch, match="cannot compare"):
        open_target(spark, target).load(spark.sql("SELECT repeat('x', 40000) AS name"))


def test_string_watermark_filter_is_pushed_down(spark, derby, database):
    database.create_table(
        "t",
        create_local_df(
            spark, [("a",), ("k'",), ("k'\t",), ("\U0001f9ed",)], "name string"
        ),
        1,
    )
    source = Source("database", conn=derby, object="t", incremental_key="name")
    watermark = Watermark("string", "k'")
    assert ("a",) not in collect_sorted_rows(
        read_source(spark, source, ReadHints(since=watermark))
    )
    assert collect_sorted_rows(read_next_batch(spark, source, watermark)) == [
        ("k'\t",),
        ("\U0001f9ed",),
    ]


def test_extract_all_tables_handles_special_characters_in_names(
    spark, derby, database, tmp_path
):
    quoted_table = 's."../odd name"'
    database.execute(
        [
            "CREATE TABLE s.t (x INT, y INT)",
            f"CREATE TABLE {quoted_table} (x INT)",
            f"INSERT INTO {quoted_table} VALUES 1",
        ]
    )
    targets, runs = extract_all_tables(spark, "database", derby, str(tmp_path))
    assert {name: run.rows for name, run in runs.finished.items()} == {
        "S.T": 0,
        "S.../odd name": 1,
    }
    assert open_target(spark, targets["S.T"]).read().columns == ["X", "Y"]


def test_job_connections_are_checked_without_a_table(spark, derby):
    endpoints = [
        ("database", "up", "database", "up"),
        ("database", "gone", "postgres", "unset"),
        ("csv", "up", None, None),
    ]
    jobs_df = create_local_df(
        spark,
        endpoints,
        "source_type string, source_conn string, target_type string, target_conn string",
    )
    result_df = check_job_connections(
        jobs_df, {"up": derby, "gone": "jdbc:derby:memory:never_created"}
    )
    assert collect_sorted_rows(result_df.drop("detail")) == [
        ("database", "gone", 1, "other"),
        ("database", "up", 1, "ok"),
        ("postgres", "unset", 1, "missing_driver"),
    ]


def test_upsert_preserves_catalog_table_partitioning(spark):
    schema = f"s_{uuid.uuid4().hex}"
    spark.sql(f"CREATE SCHEMA {schema}")
    df = spark.sql("SELECT * FROM VALUES (1, 'a'), (2, 'b') AS t(id, day)")
    df.write.partitionBy("day").saveAsTable(f"{schema}.t")
    target = Target(
        "database",
        conn=SESSION_CATALOG,
        table=f"spark_catalog.{schema}.t",
        mode="upsert",
        unique_key="id",
    )
    open_target(spark, target).load(spark.sql("SELECT 1 AS id, 'c' AS day"))
    assert collect_sorted_rows(spark.table(f"{schema}.t")) == [(1, "c"), (2, "b")]

    catalog_df = (
        connect(spark, "database", SESSION_CATALOG)
        .catalog_columns()
        .where(F.col("table_schema") == schema)
    )
    assert collect_sorted_rows(list_tables(catalog_df)) == [
        ("spark_catalog", f"{schema}.t", 1, 2)
    ]


@pytest.fixture
def catalog_table(spark):
    """Create a session catalog table with a single row (id 1) and return its target."""
    target = Target(
        "database",
        conn=SESSION_CATALOG,
        table=f"t_{uuid.uuid4().hex}",
        mode="overwrite",
    )
    open_target(spark, target).load(spark.sql("SELECT 1 AS id"))
    return target


def test_overwrite_with_same_schema_preserves_catalog_table_properties(
    spark, catalog_table
):
    spark.sql(
        f"ALTER TABLE {catalog_table.table} SET TBLPROPERTIES (steward = 'billing')"
    )
    open_target(spark, catalog_table).load(spark.sql("SELECT 2 AS id"))
    assert collect_sorted_rows(spark.table(catalog_table.table)) == [(2,)]
    assert ("steward", "billing") in collect_sorted_rows(
        spark.sql(f"SHOW TBLPROPERTIES {catalog_table.table}")
    )


def test_failed_write_leaves_catalog_table_schema_unchanged(spark, catalog_table):
    store = open_target(
        spark, replace(catalog_table, mode="append", schema_evolution="evolve")
    )
    with pytest.raises(Exception, match="deliberate fault"):
        store.load(
            spark.sql(
                "SELECT 2 AS id, CAST(raise_error('deliberate fault') AS STRING) AS note"
            )
        )
    assert store.read().columns == ["id"]


def test_catalog_table_is_restored_after_interrupted_swap(
    spark, catalog_table, monkeypatch
):
    original_rename = CatalogDatabase.rename

    def interrupt_rename(self, table, new_name):
        if new_name == catalog_table.table:
            raise KeyboardInterrupt
        original_rename(self, table, new_name)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(CatalogDatabase, "rename", interrupt_rename)
        open_target(spark, catalog_table).load(spark.sql("SELECT 'retyped' AS id"))
    open_target(spark, replace(catalog_table, mode="append")).load(
        spark.sql("SELECT 2 AS id")
    )
    assert collect_sorted_rows(spark.table(catalog_table.table)) == [(1,), (2,)]


@pytest.mark.parametrize(
    "mode, ids", [("append", [1, 1, 2**40]), ("upsert", [1, 2**40])]
)
def test_catalog_load_with_type_widening_is_idempotent(spark, catalog_table, mode, ids):
    store = open_target(
        spark,
        replace(catalog_table, mode=mode, unique_key="id", schema_evolution="evolve"),
    )
    for _ in range(2):
        store.load(
            create_local_df(spark, [(1,), (2**40,)], "id bigint"), commit_id="widening"
        )
    assert collect_sorted_rows(store.read()) == [(row_id,) for row_id in ids]
