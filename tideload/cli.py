"""The command line: `python -m tideload COMMAND ...`."""

from __future__ import annotations

import argparse
import json
import logging
import sys
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tideload.databases import connect
from tideload.errors import InvalidJob, LoadError
from tideload.operators import catalogs, history, logs
from tideload.operators.profile import summarize
from tideload.plans.catch_up import catch_up
from tideload.plans.chained import ChainResult, run_jobs
from tideload.plans.connections import extract_all_tables
from tideload.plans.definitions import resolve_placeholders, load_job, load_jobs
from tideload.plans.job import DATABASE_TYPES, FILE_TYPES, Job
from tideload.plans.repairs import (
    backfill_days,
    compact,
    set_watermark,
    find_unreconciled_keys,
)
from tideload.plans.runner import RunResult, read_pending_batch, run_job
from tideload.plans.state import RunHistory, WatermarkStore
from tideload.session import build_session
from tideload.sources.lines import read_log_lines
from tideload.streaming.batches import Progress
from tideload.streaming.loads import run_streaming_job
from tideload.targets import open_target


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Results go to standard output as one JSON object per line, the log to standard error."""
    options = _build_parser().parse_args(arguments)
    try:
        job = load_job(options.definitions, options.job) if "job" in options else None
        if "set" in options:
            job.options.overridden(dict(options.set))
        with _logging_context(options.log_file):
            for record in options.command(spark or build_session(), job, options):
                print(json.dumps(record, default=str, ensure_ascii=False), flush=True)
    except (LoadError, OSError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 2 if isinstance(error, InvalidJob) else 1
    return 0


def _run(spark: SparkSession, job: Job, options: argparse.Namespace) -> Iterator[dict]:
    """Run a job once and report its rows, times and throughput."""
    yield _report(run_job(spark, job, options.state, **dict(options.set)))


def _run_all(
    spark: SparkSession, job: None, options: argparse.Namespace
) -> Iterator[dict]:
    """Run all jobs of a file, each after those that write its source."""
    yield from _summarize_chain(
        run_jobs(spark, load_jobs(options.definitions).values(), options.state)
    )


def _catch_up(
    spark: SparkSession, job: Job, options: argparse.Namespace
) -> Iterator[dict]:
    """Work off an incremental job's backlog in runs of bounded size."""
    yield from map(
        _report,
        catch_up(spark, job, options.state, options.rows_per_run, **dict(options.set)),
    )


def _follow(
    spark: SparkSession, job: Job, options: argparse.Namespace
) -> Iterator[dict]:
    """Load the Parquet files that arrive at a job's source, each exactly once."""
    query = run_streaming_job(spark, job, Progress(options.checkpoint, options.every))
    query.awaitTermination()
    yield {"job": job.name, "stream_id": query.id}


def _backfill(
    spark: SparkSession, job: Job, options: argparse.Namespace
) -> Iterator[dict]:
    """Reload a range of days of a target in day folders, leaving all other days alone."""
    yield _report(backfill_days(spark, job, options.first, options.last, options.state))


def _set_watermark(
    spark: SparkSession, job: Job, options: argparse.Namespace
) -> Iterator[dict]:
    """Make a job resume from a given value of its incremental key."""
    yield {
        "job": job.name,
        "watermark": set_watermark(spark, job, options.state, options.to).value,
    }


def _compact(
    spark: SparkSession, job: Job, options: argparse.Namespace
) -> Iterator[dict]:
    """Rewrite a job's target in fewer, larger files."""
    compact(spark, job.target)
    yield {"job": job.name, "rows": open_target(spark, job.target).read().count()}


def _replaced(
    spark: SparkSession, job: Job, options: argparse.Namespace
) -> Iterator[dict]:
    """List the folders of data that loads have replaced, but for the newest few. No load needs them."""
    if job.target.type not in FILE_TYPES:
        raise InvalidJob("Only a file target keeps replaced folders")
    for folder in open_target(spark, job.target).replaced_versions()[options.keep :]:
        yield {"folder": folder.uri, "bytes": folder.size()}


def _reconcile(
    spark: SparkSession, job: Job, options: argparse.Namespace
) -> Iterator[dict]:
    """Count the keys that are missing, extra, repeated or changed in a job's target."""
    yield from _records(
        find_unreconciled_keys(spark, job).groupBy("problem").count().orderBy("problem")
    )


def _check(
    spark: SparkSession, job: Job, options: argparse.Namespace
) -> Iterator[dict]:
    """Connect to both ends and compare their columns, without writing."""
    schema = read_pending_batch(spark, job, None).schema
    plan = open_target(spark, job.ordered_target).plan(
        schema, job.options.schema_evolution
    )
    yield {
        "job": job.name,
        "keeps_stored_rows": plan.stored is not None,
        "added_columns": [field.simpleString() for field in plan.added],
        "widened_columns": [field.simpleString() for field in plan.widened],
    }


def _preview(
    spark: SparkSession, job: Job, options: argparse.Namespace
) -> Iterator[dict]:
    """Show a few rows of the batch that the next run would load."""
    overrides = dict(options.set)
    batch = read_pending_batch(spark, job, options.state, **overrides)
    for row in batch.take(job.options.overridden(overrides).sample_rows):
        yield row.asDict(recursive=True)


def _profile(
    spark: SparkSession, job: Job, options: argparse.Namespace
) -> Iterator[dict]:
    """Profile each column of the batch that the next run would load."""
    yield from _records(
        summarize(read_pending_batch(spark, job, options.state)).orderBy("column_no")
    )


def _tables(
    spark: SparkSession, job: Job, options: argparse.Namespace
) -> Iterator[dict]:
    """List the tables of the databases that a job connects to."""
    ends = [end for end in (job.source, job.target) if end.type in DATABASE_TYPES]
    for database_type, conn in dict.fromkeys((end.type, end.conn) for end in ends):
        tables = catalogs.list_tables(
            connect(spark, database_type, conn).catalog_columns()
        )
        yield from _records(tables.orderBy("db_name", "list_no"))


def _connect(
    spark: SparkSession, job: None, options: argparse.Namespace
) -> Iterator[dict]:
    """Test a connection and list its tables, before any job names one."""
    database = connect(spark, options.type, resolve_placeholders(options.conn))
    database.check_connection()
    yield {"connected": True, "tables": list(map(".".join, database.table_names()))}


def _extract_all(
    spark: SparkSession, job: None, options: argparse.Namespace
) -> Iterator[dict]:
    """Extract each table of a database into a Parquet target of its own."""
    _, result = extract_all_tables(
        spark,
        options.type,
        resolve_placeholders(options.conn),
        options.folder,
        options.state,
    )
    yield from _summarize_chain(result)


def _watermarks(
    spark: SparkSession, job: None, options: argparse.Namespace
) -> Iterator[dict]:
    """Show the watermark from which each job would resume."""
    yield from _records(
        WatermarkStore(spark, options.state).current().orderBy("job_name")
    )


def _history(
    spark: SparkSession, job: None, options: argparse.Namespace
) -> Iterator[dict]:
    """Show the newest runs."""
    yield from _records(
        history.get_recent_runs(RunHistory(spark, options.state).runs(), options.newest)
    )


def _compact_history(
    spark: SparkSession, job: None, options: argparse.Namespace
) -> Iterator[dict]:
    """Gather the runs of past days in few files, and list the folders that are then no longer read."""
    yield from (
        {"folder": folder.uri} for folder in RunHistory(spark, options.state).compact()
    )


def _logs(
    spark: SparkSession, job: None, options: argparse.Namespace
) -> Iterator[dict]:
    """Search log files by level and text, newest lines first."""
    hits = logs.search(
        read_log_lines(spark, options.path),
        [logs.Search(options.level, options.term)],
        options.newest,
    )
    yield from _records(hits.drop("search_no").orderBy("log_file", "recency"))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tideload", description="Incremental extract-and-load jobs on Spark."
    )
    parser.add_argument("--log-file", help="append the log to this file as well")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Any,
        *,
        job: bool = False,
        overrides: bool = False,
        state: str | None = None,
    ) -> Any:
        name = command.__name__.strip("_").replace("_", "-")
        sub = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        sub.set_defaults(command=command)
        if job:
            sub.add_argument("definitions", help="YAML or JSON file of job definitions")
            sub.add_argument("job", help="name of a job in that file")
        if overrides:
            sub.add_argument(
                "--set",
                type=_override,
                action="append",
                default=[],
                metavar="OPTION=VALUE",
            )
        if state:
            sub.add_argument(
                "--state",
                required=state == "required",
                help="folder of watermarks and run history",
            )
        return sub

    add(_run, job=True, overrides=True, state="required")
    add(_catch_up, job=True, overrides=True, state="required").add_argument(
        "--rows-per-run", type=int, required=True
    )
    add(_run_all, state="required").add_argument(
        "definitions", help="YAML or JSON file of job definitions"
    )
    follow = add(_follow, job=True)
    follow.add_argument(
        "--checkpoint",
        required=True,
        help="folder in which the stream keeps its progress",
    )
    follow.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    backfill = add(_backfill, job=True, state="optional")
    for end in ("--first", "--last"):
        backfill.add_argument(
            end, type=date.fromisoformat, required=True, metavar="YYYY-MM-DD"
        )
    add(_set_watermark, job=True, state="required").add_argument(
        "--to", required=True, metavar="VALUE"
    )
    add(_compact, job=True)
    add(_replaced, job=True).add_argument(
        "--keep", type=int, default=0, help="how many of the newest to leave out"
    )
    add(_reconcile, job=True)
    add(_check, job=True)
    add(_preview, job=True, overrides=True, state="optional")
    add(_profile, job=True, state="optional")
    add(_tables, job=True)
    extract_all = add(_extract_all, state="optional")
    for sub in (add(_connect), extract_all):
        sub.add_argument("type", choices=DATABASE_TYPES)
        sub.add_argument("conn", help="as in a job; write a password as __ENV:NAME")
    extract_all.add_argument("folder")
    add(_watermarks, state="required")
    add(_history, state="required").add_argument("--newest", type=int, default=5)
    add(_compact_history, state="required")
    search = add(_logs)
    search.add_argument("path", help="log file, folder or pattern")
    search.add_argument("--level", default=logs.ALL_LEVELS)
    search.add_argument("--term", default="")
    search.add_argument("--newest", type=int, default=100)
    return parser


def _override(text: str) -> tuple[str, Any]:
    name, _, value = text.partition("=")
    if name == "sample_rows":
        return name, int(value)
    return name, {"true": True, "false": False}.get(value.lower(), value)


@contextmanager
def _logging_context(log_file: str | None) -> Iterator[None]:
    logger = logging.getLogger("tideload")
    logger.setLevel(logging.INFO)
    handlers = [
        logging.StreamHandler(),
        *([logging.FileHandler(log_file, encoding="utf-8")] if log_file else []),
    ]
    for handler in handlers:
        handler.setFormatter(logging.Formatter(logs.LOG_FORMAT, logs.LOG_TIME_FORMAT))
        logger.addHandler(handler)
    try:
        yield
    finally:
        for handler in handlers:
            logger.removeHandler(handler)
            handler.close()


def _records(frame: DataFrame) -> Iterator[dict]:
    return (row.asDict(recursive=True) for row in frame.toLocalIterator())


def _summarize_chain(result: ChainResult) -> Iterator[dict]:
    yield from map(_report, result.finished.values())
    yield from (
        {"job": name, "failed": str(error)} for name, error in result.failed.items()
    )
    yield from ({"job": name, "skipped": True} for name in result.skipped)
    result.require_success()


def _report(result: RunResult) -> dict:
    return {
        "job": result.job_name,
        "rows": result.rows,
        "rows_per_s": result.rows_per_s,
        "watermark_before": result.watermark_before,
        "watermark_after": result.watermark_after,
        "rejected_files": result.rejected_files,
        "timings": asdict(result.timings),
        "preview": (
            None
            if result.preview is None
            else [row.asDict(recursive=True) for row in result.preview]
        ),
        "profile": None if result.profile is None else list(_records(result.profile)),
    }
