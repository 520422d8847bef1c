"""Tests for job runs, watermarks and run history."""

import uuid
from dataclasses import replace
from itertools import islice
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import data_files, collect_sorted_rows
from tideload import (
    InvalidJob,
    Job,
    RunFailed,
    RunHistory,
    SchemaMismatch,
    Source,
    SourceMissing,
    Target,
    WatermarkStore,
    open_target,
    run_job,
)
from tideload.commits import FolderCommits
from tideload.databases import SESSION_CATALOG
from tideload.frames import create_local_df
from tideload.plans.catch_up import catch_up
from tideload.plans.fan_out import run_per_owner
from tideload.plans.parallel import parallel_map


@pytest.fixture
def job(tmp_path):
    source = Source("parquet", str(tmp_path / "source"), incremental_key="at")
    return Job("j", source, Target("parquet", str(tmp_path / "target")))


@pytest.fixture
def arrive(spark, job):
    def append_source_rows(*rows, schema="id int, at int"):
        create_local_df(spark, rows, schema).write.mode("append").parquet(
            job.source.path
        )

    return append_source_rows


def stored(spark, job):
    return collect_sorted_rows(open_target(spark, job.target).read())


def with_source(job, **overrides):
    return replace(job, source=replace(job.source, **overrides))


def with_target(job, **overrides):
    return replace(job, target=replace(job.target, **overrides))


def add_saves(spark, state_dir, *records):
    df = create_local_df(
        spark,
        records,
        "save_no bigint, job_name string, key_type string, watermark string",
    )
    WatermarkStore(spark, state_dir).add_saves(
        df.withColumn("saved_at", F.localtimestamp())
    )


def test_incremental_run_loads_only_new_rows(spark, job, arrive, state):
    arrive((1, 90), (2, 200), (3, None))
    first = run_job(spark, job, state)
    files = data_files(job.target.path)
    second = run_job(spark, job, state)
    assert data_files(job.target.path) == files
    arrive((4, 1000), (5, 200), (6, 100), (7, None))
    third = run_job(spark, job, state)

    run_summaries = [
        (run.watermark_before, run.rows, run.watermark_after)
        for run in (first, second, third)
    ]
    assert run_summaries == [(None, 3, "200"), ("200", 0, "200"), ("200", 1, "1000")]
    assert stored(spark, job) == [(1, 90), (2, 200), (3, None), (4, 1000)]
    assert WatermarkStore(spark, state).saves().count() == 2
    runs = RunHistory(spark, state).runs().orderBy("finished_at").collect()
    assert [(run.job_name, run.row_count, run.status) for run in runs] == [
        ("j", count, "SUCCESS") for count in (3, 0, 1)
    ]


def test_stages_report_batch_metrics_and_can_be_disabled(spark, job, arrive, state):
    arrive(*[(i, i) for i in range(60)])
    stages = []
    result = run_job(spark, job, state, compute_summary=True, progress=stages.append)
    assert (result.rows, len(result.preview)) == (60, 50)
    assert collect_sorted_rows(result.profile.select("column_name", "max_value")) == [
        ("at", "59"),
        ("id", "59"),
    ]
    assert stages == ["check", "sample", "summary", "write", "state"]
    assert (
        0 < result.timings.summary_s + result.timings.write_s < result.timings.total_s
    )

    arrive((60, 60))
    minimal_run = run_job(spark, job, state, compute_counts=False, sample_data=False)
    assert (
        minimal_run.rows,
        minimal_run.preview,
        minimal_run.profile,
        minimal_run.rows_per_s,
        minimal_run.watermark_after,
    ) == (None,) * 4 + ("60",)


@pytest.mark.parametrize("option", ["full_refresh", "ignore_watermark"])
@pytest.mark.parametrize("mode, copies", [("append", 2), ("overwrite", 1)])
def test_full_load_respects_write_mode(spark, job, arrive, state, option, mode, copies):
    arrive((1, 1))
    run_job(spark, job, state)
    arrive((2, 2))
    assert (
        run_job(
            spark, with_target(job, mode=mode), state, **{option: True}
        ).watermark_after
        == "2"
    )
    assert stored(spark, job) == [(1, 1)] * copies + [(2, 2)]


def test_lookback_loads_late_rows_without_lowering_watermark(spark, job, arrive, state):
    job = with_source(
        with_target(job, mode="upsert", unique_key="id"), lookback_window="10"
    )
    arrive((1, 100))
    run_job(spark, job, state)
    arrive((1, 95), (2, 91), (3, 90))
    assert run_job(spark, job, state).watermark_after == "100"
    assert stored(spark, job) == [(1, 100), (2, 91)]


@pytest.mark.parametrize(
    "first, following",
    [
        ("9007199254740992L", "9007199254740993L"),
        ("1e-7D", "1.0000000000000001e-7D"),
        ("CAST(0.1 AS FLOAT)", "CAST(0.10000001 AS FLOAT)"),
        ("CAST(1e-18 AS DECIMAL(38, 18))", "CAST(2e-18 AS DECIMAL(38, 18))"),
        ("''", "' '"),
        ("DATE '1969-12-31'", "DATE '1970-01-01'"),
        (
            "TIMESTAMP_NTZ '2024-03-31 02:30:00.000001'",
            "TIMESTAMP_NTZ '2024-03-31 02:30:00.000002'",
        ),
        ("TIMESTAMP '2024-10-27 01:30:00Z'", "TIMESTAMP '2024-10-27 01:30:00.000001Z'"),
    ],
)
def test_watermark_distinguishes_adjacent_values(spark, job, state, first, following):
    for value in (first, following):
        spark.sql(f"SELECT {value} AS at").write.mode("append").parquet(job.source.path)
        assert run_job(spark, job, state).rows == 1


def test_run_schema_evolution_policy_overrides_target_policy(spark, job, arrive, state):
    arrive((1, 1))
    run_job(spark, job, state)
    arrive((2, 2, "x"), schema="id int, at int, note string")
    with pytest.raises(SchemaMismatch):
        run_job(
            spark,
            with_target(job, schema_evolution="evolve"),
            state,
            schema_evolution="fail",
        )
    run_job(spark, job, state, schema_evolution="evolve")
    assert stored(spark, job) == [(1, 1, None), (2, 2, "x")]


def test_validation_fails_before_target_is_written(spark, job, arrive, state, tmp_path):
    with pytest.raises(SourceMissing):
        run_job(spark, job, state)
    arrive((1, 1))
    with pytest.raises(InvalidJob, match="incremental key 'when'"):
        run_job(spark, with_source(job, incremental_key="when"), state)
    with pytest.raises(InvalidJob, match="does not suit"):
        run_job(
            spark,
            with_source(with_target(job, mode="overwrite"), lookback_window="3 days"),
            state,
        )
    with pytest.raises(InvalidJob, match="state folder"):
        run_job(spark, job)
    assert sorted(path.name for path in tmp_path.iterdir()) == ["source", "state"]


def test_failed_write_saves_no_watermark_and_is_recorded(spark, job, arrive, state):
    arrive((1, 1))
    run_job(spark, job, state)
    arrive((2, 2), (3, 3))
    failing_job = with_source(
        job, columns=["if(id = 3, raise_error('deliberate fault'), id) AS id", "at"]
    )
    with pytest.raises(RunFailed):
        run_job(spark, failing_job, state, sample_data=False)
    assert stored(spark, job) == [(1, 1)]
    assert run_job(spark, job, state).rows == 2
    runs_df = RunHistory(spark, state).runs().select("status", "row_count")
    assert collect_sorted_rows(runs_df) == [
        ("FAILED", None),
        ("SUCCESS", 1),
        ("SUCCESS", 2),
    ]


def test_job_can_overwrite_its_source(spark, job, arrive):
    arrive((1, 1), (2, 2))
    filtered_job = with_source(job, incremental_key=None, where="id > 1")
    in_place_job = with_target(filtered_job, path=job.source.path, mode="overwrite")
    assert run_job(spark, in_place_job).rows == 1
    assert stored(spark, in_place_job) == [(2, 2)]


def test_jobs_sharing_state_dir_can_run_concurrently(spark, job, arrive, state):
    arrive(*[(i, i) for i in range(6)])
    jobs = [
        Job(
            f"../job {limit}",
            replace(job.source, where=f"at <= {limit}"),
            Target("parquet", f"{state}-{limit}"),
        )
        for limit in range(6)
    ]
    parallel_map(
        spark, lambda concurrent_job: run_job(spark, concurrent_job, state), jobs
    )
    watermarks_df = (
        WatermarkStore(spark, state).current().select("job_name", "watermark")
    )
    assert collect_sorted_rows(watermarks_df) == [
        (f"../job {limit}", str(limit)) for limit in range(6)
    ]


def test_lookback_with_append_is_rejected(job):
    with pytest.raises(InvalidJob, match="would double"):
        with_source(job, lookback_window="10")


def test_widened_key_keeps_watermark_and_incompatible_type_is_rejected(
    spark, job, arrive, state
):
    job = with_target(job, schema_evolution="evolve")
    arrive((1, 10))
    run_job(spark, job, state)
    arrive((2, 11))
    assert (
        run_job(
            spark,
            with_source(job, columns=["id", "CAST(at AS DECIMAL(20, 1)) AS at"]),
            state,
        ).rows
        == 1
    )
    assert run_job(spark, job, state).rows == 0
    with pytest.raises(SchemaMismatch, match="saved decimal watermark"):
        run_job(
            spark, with_source(job, columns=["id", "CAST(at AS STRING) AS at"]), state
        )


def test_watermark_ignores_non_finite_keys(spark, job, arrive, state):
    arrive((1, 1.5), (2, float("nan")), (3, float("inf")), schema="id int, at double")
    assert run_job(spark, job, state).watermark_after == "1.5"
    arrive((4, 2.5), schema="id int, at double")
    assert run_job(spark, job, state).rows == 1


@pytest.mark.parametrize(
    "key_type, watermark, rows",
    [("bigint", "1", 1), ("bigint", "1?", 2), ("decimal", "NaN", 2)],
)
def test_latest_watermark_is_used_only_if_valid_despite_clock_skew(
    spark, job, arrive, state, key_type, watermark, rows
):
    add_saves(spark, state, (1, "j", "bigint", "5"), (2**62, "j", key_type, watermark))
    arrive((1, 1), (2, 2))
    assert [run_job(spark, job, state).rows for _ in range(2)] == [rows, 0]


def test_interrupted_catch_up_resumes_and_loads_each_row_once(
    spark, job, arrive, state
):
    rows = list(enumerate([None, 1, 2, 2, 2, 3, 4, 5, 6, 7]))
    arrive(*rows)
    initial_runs = list(islice(catch_up(spark, job, state, rows_per_run=2), 2))
    resumed_runs = list(catch_up(spark, job, state, rows_per_run=2))
    run_summaries = [
        (run.rows, run.watermark_after) for run in initial_runs + resumed_runs
    ]
    assert run_summaries == [(5, "2"), (2, "4"), (2, "6"), (1, "7")]
    assert stored(spark, job) == rows


def test_each_owner_resumes_from_its_own_watermark(spark, job, arrive, state):
    add_saves(
        spark,
        state,
        (1, "a", "bigint", "5"),
        (2, "b", "bigint", "99"),
        (3, "elsewhere", "bigint", "7"),
    )
    arrive(
        ("a", 5),
        ("a", 6),
        ("b", 6),
        ("c", None),
        ("c", 1),
        (None, 9),
        schema="owner string, at int",
    )
    assert collect_sorted_rows(run_per_owner(spark, job, state, "owner")) == [
        ("a", 5, 1, 6),
        ("b", 99, 0, 99),
        ("c", None, 2, 1),
    ]
    assert [
        row.rows_loaded for row in run_per_owner(spark, job, state, "owner").collect()
    ] == [0, 0, 0]
    assert stored(spark, job) == [("a", 6), ("c", None), ("c", 1)]
    watermarks_df = (
        WatermarkStore(spark, state)
        .current()
        .select("job_name", "watermark", "save_count")
    )
    assert collect_sorted_rows(watermarks_df) == [
        ("a", "6", 2),
        ("b", "99", 1),
        ("c", "1", 1),
        ("elsewhere", "7", 1),
    ]


class SimulatedCrash(BaseException):
    pass


def die(*arguments):
    raise SimulatedCrash


def die_before_state(stage):
    if stage == "state":
        raise SimulatedCrash


@pytest.mark.parametrize("kind", ["parquet", "catalog", "jdbc"])
def test_append_that_crashes_after_commit_is_not_replayed(
    spark, job, arrive, state, derby, kind
):
    if kind != "parquet":
        conn = derby if kind == "jdbc" else SESSION_CATALOG
        job = replace(
            job, target=Target("database", conn=conn, table=f"t_{uuid.uuid4().hex}")
        )
    arrive((1, 1))
    run_job(spark, with_target(job, mode="overwrite"), state)
    arrive((2, 2))
    with pytest.raises(SimulatedCrash):
        run_job(spark, job, state, progress=die_before_state)
    assert WatermarkStore(spark, state).last_save(job.name).watermark.value == "1"
    arrive((3, 3))
    recovery_run = run_job(spark, job, state)
    assert (recovery_run.watermark_before, recovery_run.rows) == ("2", 1)
    assert stored(spark, job) == [(1, 1), (2, 2), (3, 3)]


def test_append_that_crashes_before_commit_is_replayed(
    spark, job, arrive, state, monkeypatch
):
    arrive((1, 1))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(FolderCommits, "replace_folder", die)
        run_job(spark, job, state)
    assert WatermarkStore(spark, state).saves().count() == 0
    assert [run_job(spark, job, state).rows for _ in range(2)] == [1, 0]


def test_upsert_that_crashes_after_commit_restarts_from_previous_watermark(
    spark, job, arrive, state
):
    job = with_target(job, mode="upsert", unique_key="id")
    arrive((1, 1))
    with pytest.raises(SimulatedCrash):
        run_job(spark, job, state, progress=die_before_state)
    recovery_run = run_job(spark, job, state)
    assert (recovery_run.watermark_before, recovery_run.rows, stored(spark, job)) == (
        None,
        1,
        [(1, 1)],
    )


def test_corrupt_state_file_is_treated_as_missing_watermark(spark, job, arrive, state):
    arrive((1, 1))
    run_job(spark, job, state)
    [watermark_file] = Path(state).glob("watermarks/jobs/*/*.parquet")
    watermark_file.with_name(f"{2**62:019d}.parquet").write_text("damaged on purpose")
    assert [run_job(spark, job, state).rows for _ in range(2)] == [1, 0]


def test_catch_up_stops_at_upper_bound(spark, job, arrive, state):
    arrive(*[(i, i) for i in range(1, 10)])
    runs = catch_up(spark, job, state, rows_per_run=2, up_to="5")
    assert [run.watermark_after for run in runs] == ["2", "4", "5"]


def test_per_owner_run_that_crashes_after_commit_is_not_replayed(
    spark, job, arrive, state, monkeypatch
):
    arrive(("a", 1), ("b", 2), schema="owner string, at int")
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(WatermarkStore, "confirm", die)
        run_per_owner(spark, job, state, "owner")
    assert collect_sorted_rows(run_per_owner(spark, job, state, "owner")) == [
        ("a", 1, 0, 1),
        ("b", 2, 0, 2),
    ]
    assert stored(spark, job) == [("a", 1), ("b", 2)]


def test_run_failure_includes_jvm_error_message(spark, job, state):
    with pytest.raises(RunFailed, match='No FileSystem for scheme "nowhere"'):
        run_job(spark, with_target(job, path="nowhere://bucket/target"), state)
