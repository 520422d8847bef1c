"""Persistent job state: watermarks and run history, stored as Parquet in one state directory.

Both stores are append-only and use unique file names, so any number of jobs can share the directory
and run concurrently.
"""

from __future__ import annotations

import hashlib
import io
import logging
import time
import uuid
from collections.abc import Callable
from contextlib import AbstractContextManager
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from tideload.frames import to_arrow_table, create_local_df, to_parquet_bytes
from tideload.leases import LeaseCheck, lease
from tideload.operators.watermarks import (
    Watermark,
    get_current_watermarks,
    valid_watermark_or_null,
)
from tideload.storage import Location, escape_glob

log = logging.getLogger(__name__)

SAVES_SCHEMA = (
    StructType()
    .add("save_no", LongType())
    .add("job_name", StringType())
    .add("key_type", StringType())
    .add("watermark", StringType())
    .add("saved_at", TimestampNTZType())
)
RUNS_SCHEMA = (
    StructType()
    .add("finished_at", TimestampNTZType())
    .add("job_name", StringType())
    .add("row_count", LongType())
    .add("duration_s", DoubleType())
    .add("status", StringType())
)

_DAY_GLOB = "????-??-??"


def _utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def _next_save_no(last_save_no: int | None) -> int:
    """Return the epoch time in microseconds, kept above `last_save_no` even if the clock moves backwards."""
    return max(time.time_ns() // 1000, (last_save_no or 0) + 1)


def _read_parquet_folders(
    spark: SparkSession, schema: StructType, *folders: Location
) -> DataFrame:
    paths = [escape_glob(folder.uri) for folder in folders if folder.exists()]
    if not paths:
        return create_local_df(spark, [], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*paths)


def _write_saves(saves_df: DataFrame, folder: Location) -> None:
    saves_df.select(*SAVES_SCHEMA.names).sortWithinPartitions("job_name").write.parquet(
        folder.uri
    )


@dataclass(frozen=True)
class LastSave:
    """A job's latest watermark record. `watermark` is None if it is missing or unreadable."""

    job_name: str
    save_no: int | None = None
    watermark: Watermark | None = None


@dataclass(frozen=True)
class PendingSave:
    """Staged, uncommitted watermarks. Readers skip their path, which is named `_SAVE_NO.COMMIT_ID.pending`."""

    place: Location

    @property
    def save_no(self) -> str:
        return self.place.name.split(".")[0].removeprefix("_")

    @property
    def commit_id(self) -> str | None:
        """The ID of the target commit that these watermarks depend on, if any."""
        return self.place.name.split(".")[1] or None


class WatermarkStore:
    """Stores the watermark history of all jobs.

    Single-job runs write to a per-job directory, so they never have to list other jobs' files.
    """

    def __init__(self, spark: SparkSession, state_dir: str):
        self._spark = spark
        self._root = Location.of(spark, state_dir) / "watermarks"
        self._bulk = self._root / "bulk"

    def saves(self) -> DataFrame:
        """Return all watermark records for all jobs."""
        return _read_parquet_folders(self._spark, SAVES_SCHEMA, self._root)

    def current(self) -> DataFrame:
        """Return the watermark that each job would resume from."""
        return get_current_watermarks(self.saves())

    def exclusive(
        self, job_name: str, wait_s: float = 0.0
    ) -> AbstractContextManager[LeaseCheck]:
        """Return an exclusive lease on a job's watermark, to be held from reading it until the next one is saved."""
        return lease(self._folder_of(job_name) / "run", f"Job {job_name!r}", wait_s)

    def last_save(self, job_name: str) -> LastSave:
        """Return the job's latest watermark record, which its next run resumes from."""
        records = filter(
            None, [self._last_own_save(job_name), self._last_bulk_save(job_name)]
        )
        latest = max(records, key=lambda record: record["save_no"], default=None)
        if latest is None:
            return LastSave(job_name)
        watermark = (
            None
            if latest["watermark"] is None
            else Watermark(latest["key_type"], latest["watermark"])
        )
        if watermark is None or not watermark.is_readable:
            log.warning(
                "The saved watermark of %s is unreadable and counts as none", job_name
            )
            return LastSave(job_name, latest["save_no"])
        return LastSave(job_name, latest["save_no"], watermark)

    def prepare(
        self, last_save: LastSave, watermark: Watermark, commit_id: str | None = None
    ) -> PendingSave:
        """Stage the watermark record that follows `last_save`. Call `confirm` once the batch is committed."""
        save_no = _next_save_no(last_save.save_no)
        row = (
            save_no,
            last_save.job_name,
            watermark.key_type,
            watermark.value,
            _utc_now(),
        )
        pending = self._pending(last_save.job_name, save_no, commit_id)
        pending.place.write_bytes(to_parquet_bytes(to_arrow_table([row], SAVES_SCHEMA)))
        return pending

    def prepare_many(
        self, job_name: str, watermarks_df: DataFrame, commit_id: str | None = None
    ) -> PendingSave:
        """Stage watermarks in bulk on behalf of many jobs. Each row needs `job_name`, `key_type` and `watermark`."""
        first_save_no = _next_save_no(self.saves().agg(F.max("save_no")).first()[0])
        save_no = F.lit(first_save_no) + F.monotonically_increasing_id()
        saved_at = F.lit(_utc_now().isoformat()).cast("timestamp_ntz")
        pending = self._pending(job_name, first_save_no, commit_id)
        _write_saves(
            watermarks_df.withColumns({"save_no": save_no, "saved_at": saved_at}),
            pending.place,
        )
        return pending

    def confirm(self, pending: PendingSave) -> None:
        """Atomically commit staged watermarks."""
        path = pending.place
        path.move_to(
            path.sibling(f"{pending.save_no}.parquet")
            if path.is_file()
            else self._bulk / uuid.uuid4().hex
        )

    def recover(self, job_name: str, is_committed: Callable[[str], bool]) -> None:
        """Commit the pending watermark of a run that crashed after committing its data."""
        path = self._folder_of(job_name).last("_*.pending")
        pending = PendingSave(path) if path else None
        if pending and pending.commit_id and is_committed(pending.commit_id):
            log.warning(
                "The last run of %s stopped after its commit; its watermark is saved now",
                job_name,
            )
            self.confirm(pending)

    def add_saves(self, saves_df: DataFrame) -> None:
        """Atomically import complete watermark records, for example from another store."""
        with self._root.sibling("_staging").temporary_folder() as staging_dir:
            _write_saves(saves_df, staging_dir)
            staging_dir.move_to(self._bulk / staging_dir.name)

    def _pending(
        self, job_name: str, save_no: int, commit_id: str | None
    ) -> PendingSave:
        return PendingSave(
            self._folder_of(job_name) / f"_{save_no:019d}.{commit_id or ''}.pending"
        )

    def _last_own_save(self, job_name: str) -> dict[str, Any] | None:
        file = self._folder_of(job_name).last("*.parquet")
        if file is None:
            return None
        try:
            return pq.ParquetFile(io.BytesIO(file.read_bytes())).read().to_pylist()[0]
        except pa.ArrowInvalid:
            return {
                "save_no": int(file.name.removesuffix(".parquet")),
                "watermark": None,
            }

    def _last_bulk_save(self, job_name: str) -> Row | None:
        if not self._bulk.exists():
            return None
        saves_df = (
            _read_parquet_folders(self._spark, SAVES_SCHEMA, self._bulk)
            .where(F.col("job_name") == job_name)
            .orderBy(F.desc("save_no"))
        )
        return saves_df.withColumn(
            "watermark", valid_watermark_or_null(F.col("key_type"), F.col("watermark"))
        ).first()

    def _folder_of(self, job_name: str) -> Location:
        return self._root / "jobs" / hashlib.sha256(job_name.encode()).hexdigest()[:32]


class RunHistory:
    """Stores one row per finished run, whether it succeeded or failed. Timestamps are in UTC.

    Each run adds a file to a daily directory. `compact` merges past days into an archive named after the latest one.
    """

    def __init__(self, spark: SparkSession, state_dir: str):
        self._spark = spark
        self._root = Location.of(spark, state_dir) / "history"
        self._archives = self._root / "_archives"

    def runs(self) -> DataFrame:
        """Return all runs of all jobs."""
        return _read_parquet_folders(self._spark, RUNS_SCHEMA, *self._parts())

    def compact(self) -> list[Location]:
        """Atomically archive the days before yesterday and return the directories that `runs` no longer reads.

        Yesterday is excluded to allow for clock skew, so jobs can keep running during compaction. Nothing is deleted.
        """
        yesterday = f"{_utc_now() - timedelta(days=1):%Y-%m-%d}"
        with lease(self._archives / "compaction", "The run history", 0.0):
            dirs_to_compact = [
                folder for folder in self._parts() if folder.name < yesterday
            ]
            if dirs_to_compact and dirs_to_compact[-1].parent != self._archives:
                with self._root.sibling("_staging").temporary_folder() as staging_dir:
                    _read_parquet_folders(
                        self._spark, RUNS_SCHEMA, *dirs_to_compact
                    ).orderBy("finished_at").write.parquet(staging_dir.uri)
                    staging_dir.move_to(self._archives / dirs_to_compact[-1].name)
            all_dirs = [*self._archives.glob(_DAY_GLOB), *self._root.glob(_DAY_GLOB)]
            active_dirs = set(self._parts())
        return [folder for folder in all_dirs if folder not in active_dirs]

    def record(
        self, job_name: str, row_count: int | None, duration_s: float, status: str
    ) -> None:
        """Record a run, using the current time as its finish time."""
        now = _utc_now()
        file = self._root / f"{now:%Y-%m-%d}" / f"{uuid.uuid4().hex}.parquet"
        file.write_bytes(
            to_parquet_bytes(
                to_arrow_table(
                    [(now, job_name, row_count, duration_s, status)], RUNS_SCHEMA
                )
            )
        )

    def _parts(self) -> list[Location]:
        """Return the latest archive and the daily directories after it, in chronological order."""
        archive = self._archives.last(_DAY_GLOB)
        day_dirs = self._root.glob(_DAY_GLOB)
        return (
            [archive, *(day_dir for day_dir in day_dirs if day_dir.name > archive.name)]
            if archive
            else day_dirs
        )
