"""Run a set of jobs in dependency order."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from graphlib import CycleError, TopologicalSorter
from typing import Any

from pyspark.sql import SparkSession

from tideload.errors import InvalidJob, LoadError
from tideload.plans.job import FILE_TYPES, Job, Source, Target
from tideload.plans.parallel import parallel_map
from tideload.plans.runner import RunResult, run_job
from tideload.storage import Location

log = logging.getLogger(__name__)


@dataclass
class ChainResult:
    """Results and errors by job name, plus the jobs skipped because of an upstream failure."""

    finished: dict[str, RunResult] = field(default_factory=dict)
    failed: dict[str, LoadError] = field(default_factory=dict)
    skipped: list[str] = field(default_factory=list)

    def require_success(self) -> ChainResult:
        """Raise the first failure, if there is one."""
        for error in self.failed.values():
            raise error
        return self


def run_jobs(
    spark: SparkSession,
    jobs: Iterable[Job],
    state_dir: str | None = None,
    **overrides: Any,
) -> ChainResult:
    """Run each job once, after its upstream jobs. A failure blocks only downstream jobs.

    A job depends on another if its source is that job's target table, target directory or a path inside it.
    A query source depends on its `inputs`. Ready jobs run in parallel unless they share a target.
    """
    jobs_by_name = _index_jobs_by_name(jobs)
    result = ChainResult()
    sorter = TopologicalSorter(upstream_jobs(spark, jobs_by_name.values()))
    try:
        sorter.prepare()
    except CycleError as error:
        raise InvalidJob(
            f"These jobs wait for one another: {', '.join(error.args[1][1:])}"
        ) from None

    def run_sequentially(names: list[str]) -> None:
        for name in names:
            try:
                result.finished[name] = run_job(
                    spark, jobs_by_name[name], state_dir, **overrides
                )
            except LoadError as error:
                result.failed[name] = error

    while ready := sorter.get_ready():
        names_by_target = defaultdict(list)
        for name in ready:
            names_by_target[
                _get_output_dataset(spark, jobs_by_name[name].target)
            ].append(name)
        parallel_map(spark, run_sequentially, names_by_target.values())
        sorter.done(*(name for name in ready if name in result.finished))
    result.skipped = [
        name
        for name in jobs_by_name
        if name not in result.finished and name not in result.failed
    ]
    if result.skipped:
        log.warning(
            "Not run, as a job before them has failed: %s", ", ".join(result.skipped)
        )
    return result


def upstream_jobs(spark: SparkSession, jobs: Iterable[Job]) -> dict[str, set[str]]:
    """Map each job name to the names of the other jobs that write its source."""
    jobs, writers = list(jobs), defaultdict(set)
    for job in jobs:
        writers[_get_output_dataset(spark, job.target)].add(job.name)
    return {
        job.name: {
            name
            for dataset in _iter_input_datasets(spark, job.source)
            for name in writers[dataset]
            if name != job.name
        }
        for job in jobs
    }


def _index_jobs_by_name(jobs: Iterable[Job]) -> dict[str, Job]:
    jobs_by_name = {}
    for job in jobs:
        if jobs_by_name.setdefault(job.name, job) is not job:
            raise InvalidJob(f"Two jobs are named {job.name!r}")
    return jobs_by_name


def _get_output_dataset(spark: SparkSession, target: Target) -> tuple[str, ...]:
    return (
        (Location.of(spark, target.path).uri,)
        if target.type in FILE_TYPES
        else (target.conn, target.table.lower())
    )


def _iter_input_datasets(
    spark: SparkSession, source: Source
) -> Iterator[tuple[str, ...]]:
    if source.type in FILE_TYPES:
        location = Location.of(spark, source.path)
        while location.name:
            yield (location.uri,)
            location = location.parent
    elif source.object:
        yield source.conn, source.object.lower()
    for input_source in source.inputs.values():
        yield from _iter_input_datasets(spark, input_source)
