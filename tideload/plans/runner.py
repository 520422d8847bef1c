"""Execute a single run of a load job."""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from tideload.errors import InvalidJob, LoadError, RunFailed, get_error_message
from tideload.frames import create_local_df, materialize, scoped_intermediates
from tideload.leases import LeaseCheck
from tideload.operators import watermarks
from tideload.operators.history import FAILED, SUCCESS
from tideload.operators.profile import summarize
from tideload.operators.schema import SchemaPlan, get_field
from tideload.operators.watermarks import Watermark
from tideload.plans.job import Job, RunOptions, Source, require_preview_size
from tideload.plans.state import LastSave, PendingSave, RunHistory, WatermarkStore
from tideload.sources import read_source
from tideload.sources.hints import ReadHints
from tideload.sources.shared import SourceReader
from tideload.targets import Commit, open_target

log = logging.getLogger(__name__)

StageListener = Callable[[str], None]


@dataclass
class Timings:
    """Stage durations in seconds; 0 for skipped stages. A count observed during the write is part of `write_s`."""

    check_s: float = 0.0
    extract_s: float = 0.0
    count_s: float = 0.0
    sample_s: float = 0.0
    summary_s: float = 0.0
    write_s: float = 0.0
    state_s: float = 0.0
    total_s: float = 0.0


@dataclass
class RunResult:
    """The result of a run. `rows`, `preview` and `profile` describe its batch and are None if disabled.

    `rejected_files` maps each skipped CSV file to the reason it was rejected.
    """

    job_name: str
    rows: int | None = None
    preview: list[Row] | None = None
    profile: DataFrame | None = None
    watermark_before: str | None = None
    watermark_after: str | None = None
    rejected_files: dict[str, str] = field(default_factory=dict)
    timings: Timings = field(default_factory=Timings)

    @property
    def rows_per_s(self) -> float | None:
        return None if self.rows is None else self.rows / self.timings.total_s


def run_job(
    spark: SparkSession,
    job: Job,
    state_dir: str | None = None,
    *,
    progress: StageListener | None = None,
    reader: SourceReader = read_source,
    **overrides: Any,
) -> RunResult:
    """Run a job once. All state lives in the target and `state_dir`, so a scheduler can call this directly.

    The data is committed before the watermark. If a run crashes between the two, no rows are lost or
    duplicated: the next run repeats an upsert or overwrite, or recovers the pending watermark of an append.
    Runs that share a job or a target are serialized: a concurrent run waits or fails with `Busy`.

    Args:
        state_dir: Directory for watermarks and run history; required for incremental jobs.
        progress: Callback invoked with the name of each stage (see `Timings`) when it starts.
        reader: Source reader. Jobs that use the same `shared_reader` parse a CSV source only once.
        overrides: `RunOptions` for this run, which take precedence over the job's options.

    Raises:
        LoadError: The run did not finish. The target contains either all of the batch or none of it.
    """
    options = job.options.overridden(overrides)
    if job.source.incremental_key and state_dir is None:
        raise InvalidJob(f"Job {job.name!r} is incremental and needs a state folder")
    if options.up_to is not None and not job.source.incremental_key:
        raise InvalidJob("up_to needs an incremental_key")

    result = RunResult(job.name)
    status = FAILED
    start_time = time.perf_counter()
    log.info("Run started: %s", job.name)
    try:
        _Run(spark, job, options, state_dir, progress, reader, result).execute()
        status = SUCCESS
    except Exception as error:
        reason = get_error_message(error)
        log.exception("Run aborted: %s", reason)
        if isinstance(error, LoadError):
            raise
        raise RunFailed(f"Job {job.name!r} failed: {reason}") from error
    finally:
        result.timings.total_s = time.perf_counter() - start_time
        if state_dir is not None:
            row_count = result.rows if status == SUCCESS else None
            RunHistory(spark, state_dir).record(
                job.name, row_count, result.timings.total_s, status
            )
    log.info(
        "Run finished: %s rows", "N/A" if result.rows is None else f"{result.rows:,}"
    )
    return result


def read_next_batch(
    spark: SparkSession,
    source: Source,
    watermark: Watermark | None,
    up_to: str | None = None,
    hints: ReadHints = ReadHints(),
    reader: SourceReader = read_source,
) -> DataFrame:
    """Return the rows that a run resuming from `watermark` would load."""
    df = reader(spark, source, replace(hints, since=watermark, up_to=up_to))
    key = source.incremental_key
    if not key:
        return df
    data_type = get_field(df.schema, key, "incremental key").dataType
    df = watermarks.filter_above_watermark(
        df,
        key,
        watermark and watermark.for_key(data_type).value,
        source.lookback_window,
    )
    return df if up_to is None else watermarks.filter_at_most_or_null(df, key, up_to)


def read_pending_batch(
    spark: SparkSession, job: Job, state_dir: str | None, **overrides: Any
) -> DataFrame:
    """Return the rows that `run_job` would load now with the same arguments, without writing anything."""
    options = job.options.overridden(overrides)
    should_resume = state_dir is not None and not options.loads_everything
    watermark = (
        WatermarkStore(spark, state_dir).last_save(job.name).watermark
        if should_resume
        else None
    )
    return read_next_batch(
        spark, job.source, watermark, options.up_to, _get_target_type_hints(spark, job)
    )


def _get_target_type_hints(spark: SparkSession, job: Job) -> ReadHints:
    """Return hints to read CSV with the target's types, unless `columns` is set or the target is fully overwritten."""
    if job.source.type != "csv" or job.source.columns or job.target.replaces_everything:
        return ReadHints()
    return ReadHints(
        stored=open_target(spark, job.target).layout(), keep_types=job.target.keep_types
    )


def preview_batch(
    spark: SparkSession, source: Source, watermark: Watermark | None, num_rows: int = 50
) -> DataFrame:
    """Return up to `num_rows` arbitrary rows from the next batch, without writing anything."""
    require_preview_size(num_rows)
    return read_next_batch(spark, source, watermark).limit(num_rows)


class _Run:
    """Executes the stages of a run and populates `result`."""

    def __init__(
        self,
        spark: SparkSession,
        job: Job,
        options: RunOptions,
        state_dir: str | None,
        progress: StageListener | None,
        reader: SourceReader,
        result: RunResult,
    ):
        self._spark = spark
        self._job = job
        self._options = options
        self._progress = progress
        self._reader = reader
        self._result = result
        self._key = job.source.incremental_key
        self._store = open_target(spark, job.ordered_target)
        self._state = WatermarkStore(spark, state_dir) if self._key else None
        self._last_save = LastSave(job.name)
        self._next_save: PendingSave | None = None
        self._leases: list[LeaseCheck] = []

    def execute(self) -> None:
        with ExitStack() as stack:
            if self._key:
                self._leases.append(
                    stack.enter_context(
                        self._state.exclusive(self._job.name, self._job.target.wait_s)
                    )
                )
            self._leases.append(stack.enter_context(self._store.exclusive()))
            if self._job.source.type != "parquet":
                stack.enter_context(scoped_intermediates(self._spark))

            with self._stage("check"):
                batch_df, plan = self._check()
                single_pass = self._store.writes_in_one_pass
            if self._must_pin(single_pass):
                with self._stage("extract"):
                    batch_df = materialize(batch_df)
            self._describe(batch_df)
            if self._would_fix_unknown_types(batch_df, plan):
                self._result.rows = 0 if self._options.compute_counts else None
                return
            self._write(batch_df, plan, single_pass)
            if self._next_save:
                with self._stage("state"):
                    self._state.confirm(self._next_save)

    def _check(self) -> tuple[DataFrame, SchemaPlan]:
        """Recover any pending watermark, read the next batch, and validate it against the target."""
        if self._key:
            self._state.recover(self._job.name, self._store.has_commit)
            self._last_save = self._state.last_save(self._job.name)
        watermark = self._last_save.watermark
        self._result.watermark_before = self._result.watermark_after = (
            watermark.value if watermark else None
        )
        if watermark and self._options.loads_everything:
            watermark = None
            if self._job.target.mode == "append":
                log.warning(
                    "The watermark is ignored in append mode, so rows that were loaded before are doubled"
                )
        hints = replace(
            _get_target_type_hints(self._spark, self._job),
            on_bad_file=self._result.rejected_files.__setitem__,
        )
        batch_df = read_next_batch(
            self._spark,
            self._job.source,
            watermark,
            self._options.up_to,
            hints,
            self._reader,
        )
        plan = self._store.plan(batch_df.schema, self._options.schema_evolution)
        return self._store.accepted(batch_df), plan

    def _would_fix_unknown_types(self, batch_df: DataFrame, plan: SchemaPlan) -> bool:
        """Return whether an empty CSV batch with no explicit schema would lock in a new target's types.

        Types cannot be inferred from headers alone, so later runs should not have to conform to them.
        """
        source = self._job.source
        locks_in_schema = (
            plan.stored is None and not self._job.target.replaces_everything
        )
        return (
            source.type == "csv"
            and not source.schema
            and locks_in_schema
            and batch_df.isEmpty()
        )

    def _must_pin(self, single_pass: bool) -> bool:
        """Return whether to materialize the batch because it is reused and may change or be expensive to recompute."""
        source, options = self._job.source, self._options
        is_reused = (
            options.compute_summary
            or not single_pass
            or bool(options.sample_data and source.query)
        )
        return is_reused and source.type != "parquet"

    def _describe(self, batch_df: DataFrame) -> None:
        if self._options.sample_data:
            with self._stage("sample"):
                self._result.preview = batch_df.take(self._options.sample_rows)
        if self._options.compute_summary:
            with self._stage("summary"):
                profile_df = summarize(batch_df)
                self._result.profile = create_local_df(
                    self._spark, sorted(profile_df.collect()), profile_df.schema
                )

    def _write(self, batch_df: DataFrame, plan: SchemaPlan, single_pass: bool) -> None:
        output_df, get_metrics = self._measured(batch_df, single_pass)
        # Append is the only non-idempotent mode, so only its commits need an ID for recovery.
        commit_id = (
            uuid.uuid4().hex
            if self._key and self._job.target.mode == "append"
            else None
        )

        def prepare_commit() -> None:
            metrics = get_metrics()
            for verify_lease in self._leases:
                verify_lease()
            self._result.rows = metrics.get("rows")
            if metrics.get("greatest") is not None:
                watermark = Watermark.of(
                    metrics["greatest"], get_field(batch_df.schema, self._key).dataType
                )
                self._next_save = self._state.prepare(
                    self._last_save, watermark, commit_id
                )
                self._result.watermark_after = watermark.value

        with self._stage("write"):
            self._store.write(
                output_df, plan, Commit(commit_id, when_staged=prepare_commit)
            )

    def _measured(
        self, batch_df: DataFrame, single_pass: bool
    ) -> tuple[DataFrame, Callable[[], Mapping[str, Any]]]:
        """Return the batch to write and a callable that gets its row count and maximum key after staging.

        Single-pass writes collect these metrics with `observe`. Upstream of a shuffle, that would double-count
        recomputed tasks, so other writes use a separate aggregation that reads only the key column.
        """
        metric_exprs = (
            [F.count("*").alias("rows")] if self._options.compute_counts else []
        )
        if self._key:
            metric_exprs.append(
                watermarks.max_key_as_text(batch_df.schema, self._key).alias("greatest")
            )
        if not metric_exprs:
            return batch_df, lambda: {}
        if single_pass:
            observation = Observation()
            return batch_df.observe(observation, *metric_exprs), lambda: observation.get
        with self._stage("count"):
            return batch_df, batch_df.agg(*metric_exprs).first().asDict

    @contextmanager
    def _stage(self, name: str) -> Iterator[None]:
        if self._progress:
            self._progress(name)
        start_time = time.perf_counter()
        yield
        elapsed_s = time.perf_counter() - start_time
        setattr(self._result.timings, f"{name}_s", elapsed_s)
        log.info("Stage %s took %.2fs", name, elapsed_s)
