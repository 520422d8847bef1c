"""Streaming file sources and exactly-once micro-batch writes."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from tideload.errors import LoadError
from tideload.frames import scoped_intermediates
from tideload.storage import Location, spark_uri


@dataclass(frozen=True)
class Progress:
    """Checkpoint and trigger settings for a streaming query.

    Attributes:
        checkpoint: A checkpoint directory on shared storage, unique to this query.
        every: A processing-time trigger interval, such as `1 minute`, for a background query. If unset,
            the query processes all available data and then stops, which suits scheduled runs.
    """

    checkpoint: str
    every: str | None = None


def _build_stream_reader(
    spark: SparkSession, max_files: int | None
) -> DataStreamReader:
    return (
        spark.readStream.option("maxFilesPerTrigger", max_files)
        if max_files
        else spark.readStream
    )


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_files: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory or glob pattern, reading at most `max_files` per micro-batch."""
    return (
        _build_stream_reader(spark, max_files).schema(schema).parquet(spark_uri(path))
    )


def read_log_stream(
    spark: SparkSession, path: str, max_files: int | None = None
) -> DataFrame:
    """Stream completed log files from a directory or glob pattern as `line_text` rows."""
    return (
        _build_stream_reader(spark, max_files)
        .text(spark_uri(path))
        .select(F.col("value").alias("line_text"))
    )


def read_file_uri_stream(
    spark: SparkSession, path: str, max_files: int | None = None
) -> DataFrame:
    """Stream the `uri` of each new file without opening it."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    files_df = (
        _build_stream_reader(spark, max_files)
        .format("binaryFile")
        .schema(schema)
        .load(spark_uri(path))
    )
    return files_df.select(F.col("path").alias("uri"))


def write_batches(
    stream_df: DataFrame,
    options: Progress,
    write_fn: Callable[[DataFrame, str], object],
    output_mode: str = "append",
) -> StreamingQuery:
    """Call `write_fn` with each micro-batch and a commit ID that is stable across replays."""
    checkpoint = Location.of(stream_df.sparkSession, options.checkpoint)
    load_errors: list[LoadError] = []

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads((checkpoint / "metadata").read_bytes())["id"]
        try:
            with scoped_intermediates(stream_df.sparkSession):
                write_fn(batch_df, f"{query_id}-{batch_id}")
        except LoadError as error:
            load_errors.append(error)
            raise

    writer = stream_df.writeStream.foreachBatch(write_batch).outputMode(output_mode)
    writer = writer.option("checkpointLocation", checkpoint.uri)
    if options.every:
        return writer.trigger(processingTime=options.every).start()
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    except StreamingQueryException:
        if load_errors:
            raise load_errors[0] from None
        raise
    return query
