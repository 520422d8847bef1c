"""Tests for job settings, definition files and connection strings. All hosts and passwords are fake."""

import json
from pathlib import Path

import pytest

from tideload import (
    InvalidJob,
    Job,
    RunOptions,
    Source,
    Target,
    job_from_settings,
    load_job,
    load_jobs,
)
from tideload.databases.connections import parse_jdbc_settings
from tideload.storage import spark_uri

COPY_JOB_CONFIG = {
    "source": {"type": "parquet", "path": "in"},
    "target": {"type": "csv", "path": "out"},
}


def write_definitions_file(directory, **jobs):
    path = directory / "jobs.json"
    path.write_text(json.dumps({"pipelines": jobs}))
    return path


def make_postgres_job_config(conn):
    return COPY_JOB_CONFIG | {
        "source": {"type": "postgres", "conn": conn, "object": "public.t"}
    }


def test_defaults():
    job = job_from_settings("copy", COPY_JOB_CONFIG)
    assert (job.target.mode, job.target.compression, job.target.schema_evolution) == (
        "append",
        "zstd",
        "ignore",
    )
    assert job.options == RunOptions(
        compute_counts=True, sample_data=True, sample_rows=50, compute_summary=False
    )


@pytest.mark.parametrize(
    "settings",
    [
        dict(type="excel", path="p"),
        dict(type="Parquet", path="p"),
        dict(type="parquet"),
        dict(type="csv", path=""),
        dict(type="parquet", path="s3://key:made-up@bucket/in"),
        dict(type="parquet", path="p", query="SELECT 1"),
        dict(type="postgres", object="t"),
        dict(type="snowflake", conn="c"),
        dict(type="query"),
        dict(type="parquet", path="p", lookback_window="3 days"),
        dict(type="parquet", path="p", incremental_key="k", lookback_window="soon"),
        dict(type="parquet", path="p", days=("2024-02-02", "2024-02-01")),
        dict(type="parquet", path="p", days=("2024-02-30", "2024-03-01")),
        dict(type="parquet", path="p", columns="a, b"),
    ],
)
def test_invalid_source_is_rejected(settings):
    with pytest.raises(InvalidJob):
        Source(**settings)


@pytest.mark.parametrize(
    "settings",
    [
        dict(type="query", path="p"),
        dict(type="parquet"),
        dict(type="postgres", conn="c"),
        dict(type="postgres", table="t"),
        dict(type="parquet", path="s3://key:made-up@bucket/out"),
        dict(type="postgres", conn="c", table="t", partition_by="day"),
        dict(type="parquet", path="p", mode="merge"),
        dict(type="parquet", path="p", mode="upsert"),
        dict(type="parquet", path="p", mode="upsert", unique_key="a;b"),
        dict(type="parquet", path="p", mode="upsert", unique_key="a,,b"),
        dict(type="parquet", path="p", compression="rar"),
        dict(type="parquet", path="p", schema_evolution="guess"),
        dict(type="parquet", path="p", replace_where="day = 1"),
    ],
)
def test_invalid_target_is_rejected(settings):
    with pytest.raises(InvalidJob):
        Target(**settings)


@pytest.mark.parametrize(
    "name",
    ["t; DROP TABLE t", "t--", "a b", "t\n", "é", "a..b", "a.b.c.d", "a,b", "'t'"],
)
def test_table_name_with_sql_injection_risk_is_rejected(name):
    with pytest.raises(InvalidJob, match="Invalid table name"):
        Source("postgres", conn="c", object=name)
    with pytest.raises(InvalidJob, match="Invalid table name"):
        Target("postgres", conn="c", table=name)


@pytest.mark.parametrize("name", ["t", "Public.T_1", "db.schema.table"])
def test_table_name_with_up_to_three_parts_is_accepted(name):
    assert Source("snowflake", conn="c", object=name).object == name


@pytest.mark.parametrize(
    "override",
    [
        {"sample_rows": 0},
        {"sample_rows": 100_001},
        {"schema_evolution": ""},
        {"full_refresh": "no"},
        {"x": 1},
    ],
)
def test_invalid_override_is_rejected(override):
    with pytest.raises(InvalidJob):
        RunOptions().overridden(override)


def test_override_changes_only_specified_options():
    options = RunOptions(sample_rows=1, compute_summary=True).overridden(
        {"sample_rows": 100_000}
    )
    assert (options.sample_rows, options.compute_summary) == (100_000, True)


def test_version_columns_default_to_incremental_key():
    source = Source("parquet", "in", incremental_key="at")
    assert Job(
        "j", source, Target("parquet", "out")
    ).ordered_target.version_columns == ("at",)
    assert Job(
        "j", source, Target("parquet", "out", order_by="a, b")
    ).ordered_target.version_columns == ("a", "b")


def test_placeholders_are_resolved_and_secrets_are_hidden_from_repr(
    tmp_path, monkeypatch
):
    monkeypatch.setenv("DB_USER", "loader")
    monkeypatch.setenv("DB_PASSWORD", "made-up")
    job = load_job(
        write_definitions_file(
            tmp_path,
            a=make_postgres_job_config(
                "user=__ENV:DB_USER password=SECRET:DB_PASSWORD"
            ),
        ),
        "a",
    )
    assert job.source.conn == "user=loader password=made-up"
    assert "made-up" not in repr(job)


def test_env_vars_are_required_only_for_selected_job(tmp_path):
    path = write_definitions_file(
        tmp_path,
        copy=COPY_JOB_CONFIG,
        extract=make_postgres_job_config("password=__ENV:NOT_SET_ANYWHERE"),
    )
    assert load_job(path, "copy").name == "copy"
    with pytest.raises(InvalidJob, match="'extract'.*NOT_SET_ANYWHERE"):
        load_jobs(path)


@pytest.mark.parametrize(
    "conn",
    ["user=u password=made-up", "PWD = made-up", "postgresql://u:made-up@db.invalid/d"],
)
def test_plaintext_password_is_rejected(tmp_path, conn):
    with pytest.raises(InvalidJob, match="plain text") as exc_info:
        load_jobs(write_definitions_file(tmp_path, a=make_postgres_job_config(conn)))
    assert "made-up" not in str(exc_info.value)


def test_unknown_job_and_misspelled_setting_are_rejected(tmp_path):
    path = write_definitions_file(
        tmp_path, copy=COPY_JOB_CONFIG | {"options": {"sample_row": 3}}
    )
    with pytest.raises(InvalidJob, match="Unknown job 'other'.*copy"):
        load_job(path, "other")
    with pytest.raises(InvalidJob, match="sample_row"):
        load_job(path, "copy")


@pytest.mark.parametrize(
    "text",
    ["", "jobs: {}", "pipelines: [", "pipelines: {a: {source: {type: csv, path: p}}}"],
)
def test_malformed_file_is_rejected(tmp_path, text):
    (tmp_path / "jobs.yml").write_text(text)
    with pytest.raises(InvalidJob):
        load_jobs(tmp_path / "jobs.yml")


def test_resource_settings_and_aliases_are_ignored():
    settings = COPY_JOB_CONFIG | {
        "source": COPY_JOB_CONFIG["source"] | {"name": "alias"},
        "options": {"threads": 8, "memory_limit": "4GB"},
    }
    assert job_from_settings("copy", settings) == job_from_settings(
        "copy", COPY_JOB_CONFIG
    )


def test_example_definitions_are_valid(monkeypatch):
    pytest.importorskip("yaml")
    for name in ("INBOUND", "LAKE", "SHOP_PASSWORD", "WAREHOUSE_PASSWORD"):
        monkeypatch.setenv(name, "made-up")
    jobs = load_jobs(Path(__file__).parent.parent / "examples" / "jobs.yml")
    assert jobs["newest_changes"].target.keys == ("tenant", "id")
    assert (
        jobs["totals_by_tenant"].source.inputs["changes"].path
        == "made-up/change_feed.parquet"
    )


@pytest.mark.parametrize(
    "conn",
    [
        r"host=db.invalid port = 6543 dbname=shop user=u password='made \'up'",
        "postgresql://u:made%20'up@db.invalid:6543/shop",
    ],
)
def test_postgres_connection_strings(conn):
    url, properties = parse_jdbc_settings("postgres", conn)
    assert url == "jdbc:postgresql://db.invalid:6543/shop"
    assert (properties["user"], properties["password"]) == ("u", "made 'up")


def test_snowflake_connection_string():
    url, properties = parse_jdbc_settings(
        "snowflake", "account=acme user=u warehouse=w\n database=d schema=s"
    )
    assert url == "jdbc:snowflake://acme.snowflakecomputing.com/"
    assert properties == {"user": "u", "warehouse": "w", "db": "d", "schema": "s"}


@pytest.mark.parametrize(
    "database_type, conn",
    [("postgres", "just words"), ("snowflake", "user=u"), ("database", "a=b")],
)
def test_invalid_connection_string_is_rejected(database_type, conn):
    with pytest.raises(InvalidJob):
        parse_jdbc_settings(database_type, conn)


def test_s3_paths_use_s3a_scheme():
    assert spark_uri("s3://bucket/s3://odd") == "s3a://bucket/s3://odd"
    assert spark_uri("/plain/path") == "/plain/path"
