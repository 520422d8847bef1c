"""Incremental extract-and-load jobs on Spark."""

import logging

from tideload.errors import (
    Busy,
    CommitUnderway,
    ConnectionFailed,
    InvalidJob,
    LoadError,
    RunFailed,
    SchemaMismatch,
    SourceMissing,
    TargetMissing,
)
from tideload.plans.chained import run_jobs
from tideload.plans.definitions import job_from_settings, load_job, load_jobs
from tideload.plans.job import Job, RunOptions, Source, Target
from tideload.plans.runner import RunResult, run_job
from tideload.plans.state import RunHistory, WatermarkStore
from tideload.sources import read_source
from tideload.sources.shared import shared_reader
from tideload.targets import open_target

__all__ = [
    "Busy",
    "CommitUnderway",
    "ConnectionFailed",
    "InvalidJob",
    "Job",
    "LoadError",
    "RunFailed",
    "RunHistory",
    "RunOptions",
    "RunResult",
    "SchemaMismatch",
    "Source",
    "SourceMissing",
    "Target",
    "TargetMissing",
    "WatermarkStore",
    "job_from_settings",
    "load_job",
    "load_jobs",
    "open_target",
    "read_source",
    "run_job",
    "run_jobs",
    "shared_reader",
]

logging.getLogger(__name__).addHandler(logging.NullHandler())
