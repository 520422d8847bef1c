"""Tests for concurrent runs and job dependency ordering."""

import os
import time
from dataclasses import replace

import pytest

from tests.support import collect_sorted_rows
from tideload import (
    Busy,
    InvalidJob,
    Job,
    RunHistory,
    Source,
    Target,
    leases,
    open_target,
    run_job,
    run_jobs,
)
from tideload.plans.parallel import parallel_map
from tideload.storage import Location


@pytest.fixture
def job(spark, tmp_path):
    spark.range(20).write.parquet(str(tmp_path / "source"))
    source = Source("parquet", str(tmp_path / "source"), incremental_key="id")
    return Job("j", source, Target("parquet", str(tmp_path / "target")))


def read_target_ids(spark, job):
    return [
        row_id
        for (row_id,) in collect_sorted_rows(open_target(spark, job.target).read())
    ]


def test_concurrent_runs_with_wait_timeout_load_rows_exactly_once(spark, job, state):
    target = replace(job.target, wait_s=120)
    jobs = [
        Job(f"half {parity}", replace(job.source, where=f"id % 2 = {parity}"), target)
        for parity in (0, 1)
    ]
    results = parallel_map(
        spark, lambda concurrent_job: run_job(spark, concurrent_job, state), jobs * 2
    )
    assert sorted(result.rows for result in results) == [0, 0, 10, 10]
    assert read_target_ids(spark, job) == list(range(20))


@pytest.mark.parametrize("second_name", ["j", "another"])
def test_concurrent_run_is_rejected_without_side_effects(
    spark, job, state, second_name
):
    def attempt_concurrent_run(stage):
        if stage == "write":
            with pytest.raises(Busy):
                run_job(spark, replace(job, name=second_name), state)

    run_job(spark, job, state, progress=attempt_concurrent_run)
    assert read_target_ids(spark, job) == list(range(20))


def test_stale_lease_expires_automatically(spark, job, state, tmp_path):
    stale_lease = tmp_path / "_target.lease-dead"
    stale_lease.touch()
    with pytest.raises(Busy):
        run_job(spark, job, state)
    os.utime(stale_lease, (0, time.time() - leases.LEASE_SECONDS - 2))
    assert run_job(spark, job, state).rows == 20


def test_stalled_run_does_not_commit_after_losing_lease(spark, job, state, tmp_path):
    def expire_leases_and_rerun(stage):
        if stage == "write":
            for lease_file in tmp_path.rglob("_*.lease-*"):
                os.utime(lease_file, (0, 0))
            run_job(spark, job, state)

    with pytest.raises(Busy, match="passed to another"):
        run_job(spark, job, state, progress=expire_leases_and_rerun)
    assert read_target_ids(spark, job) == list(range(20))


def test_lease_is_renewed_while_held(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(leases, "LEASE_SECONDS", 3.0)
    resource = Location.of(spark, str(tmp_path / "subject"))
    with leases.lease(resource, "It") as verify_lease:
        time.sleep(3.5)
        with pytest.raises(Busy), leases.lease(resource, "It"):
            pass
        verify_lease()


def copy(tmp_path, source, target):
    return Job(
        target,
        Source("parquet", str(tmp_path / source)),
        Target("parquet", str(tmp_path / target)),
    )


def test_jobs_run_in_dependency_order_and_skip_on_upstream_failure(
    spark, job, state, tmp_path
):
    path_pairs = [
        ("b/*.parquet", "c"),
        ("a", "b"),
        ("source", "a"),
        ("x", "y"),
        ("missing", "x"),
    ]
    result = run_jobs(spark, [copy(tmp_path, *pair) for pair in path_pairs], state)
    assert [(name, run.rows) for name, run in result.finished.items()] == [
        ("a", 20),
        ("b", 20),
        ("c", 20),
    ]
    assert (list(result.failed), result.skipped) == (["x"], ["y"])
    assert RunHistory(spark, state).runs().count() == 4


def test_dependency_cycle_is_rejected_before_any_job_runs(spark, tmp_path):
    with pytest.raises(InvalidJob, match="wait for one another"):
        run_jobs(spark, [copy(tmp_path, "a", "b"), copy(tmp_path, "b", "a")])
