"""Streaming queries that load data into a target."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tideload.errors import InvalidJob
from tideload.operators.csv_records import validate_records
from tideload.plans.csv_intake import load_validated_records
from tideload.plans.job import Job, Target
from tideload.sources import apply_select_and_filter
from tideload.sources.lines import read_csv_records
from tideload.sources.parquet import read_files
from tideload.storage import escape_glob
from tideload.streaming.batches import (
    Progress,
    read_file_uri_stream,
    read_parquet_stream,
    write_batches,
)
from tideload.targets import open_target

# Limits the number of paths collected to the driver. Remaining files are deferred to the next micro-batch.
MAX_FILES_PER_BATCH = 10_000


def run_streaming_job(
    spark: SparkSession, job: Job, options: Progress
) -> StreamingQuery:
    """Run a job as a streaming query over its Parquet source.

    Progress is tracked by file rather than by watermark, so late rows and null keys are loaded too. Unless
    the source declares a `schema`, each micro-batch's schema is inferred from its files.
    """
    source, target = job.source, job.ordered_target
    if source.type != "parquet" or source.days or target.mode == "overwrite":
        raise InvalidJob(
            "A stream needs a parquet source without days, and mode append or upsert"
        )
    if source.schema:
        return load_stream(
            apply_select_and_filter(
                read_parquet_stream(spark, source.path, source.schema), source
            ),
            target,
            options,
        )
    return load_files_with_schema_evolution(
        spark,
        source.path,
        target,
        options,
        prepare=lambda df: apply_select_and_filter(df, source),
    )


def load_stream(
    stream_df: DataFrame, target: Target, options: Progress
) -> StreamingQuery:
    """Append or upsert each micro-batch atomically and exactly once.

    For an upsert, set `keep_newest` on the target unless batches are guaranteed to arrive in order.
    """
    store = open_target(stream_df.sparkSession, target)
    store.repair()
    store.plan(stream_df.schema)
    return write_batches(stream_df, options, store.load)


def load_files_with_schema_evolution(
    spark: SparkSession,
    path: str,
    target: Target,
    options: Progress,
    max_files: int = MAX_FILES_PER_BATCH,
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    """Load incoming Parquet files, handling schema changes according to the target's schema evolution policy.

    A streaming DataFrame has a fixed schema and would silently drop new columns. This streams the file
    paths instead and infers each micro-batch's schema from its files.
    """
    store = open_target(spark, target)

    def load_files(paths: list[str], commit_id: str) -> None:
        store.load(prepare(read_files(spark, paths, mixed_layouts=True)), commit_id)

    return _write_file_batches(spark, path, options, max_files, load_files)


def load_csv_records(
    records_df: DataFrame,
    schema: StructType,
    target: Target,
    quarantine: Target,
    options: Progress,
) -> StreamingQuery:
    """Validate and load a stream of CSV records. All records from a file must arrive in the same micro-batch."""

    def write_batch(batch_df: DataFrame, commit_id: str) -> None:
        load_validated_records(
            validate_records(batch_df, schema), target, quarantine, commit_id
        )

    return write_batches(records_df, options, write_batch)


def load_csv_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    target: Target,
    quarantine: Target,
    options: Progress,
) -> StreamingQuery:
    """Validate and load new CSV files from a directory or glob pattern exactly once, using each file's dialect."""

    def load_files(paths: list[str], commit_id: str) -> None:
        load_validated_records(
            validate_records(read_csv_records(spark, *paths), schema),
            target,
            quarantine,
            commit_id,
        )

    return _write_file_batches(spark, path, options, MAX_FILES_PER_BATCH, load_files)


def _write_file_batches(
    spark: SparkSession,
    path: str,
    options: Progress,
    max_files: int,
    write_fn: Callable[[list[str], str], None],
) -> StreamingQuery:
    def write_batch(files_df: DataFrame, commit_id: str) -> None:
        paths = [escape_glob(row.uri) for row in files_df.collect()]
        if paths:
            write_fn(paths, commit_id)

    return write_batches(
        read_file_uri_stream(spark, path, max_files), options, write_batch
    )
