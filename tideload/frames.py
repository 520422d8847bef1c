"""Helpers for creating, materializing and caching DataFrames."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import reduce

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tideload.storage import (
    Location,
    checkpoint_dir,
    escape_glob,
    new_workspace_uri,
    get_scratch_root,
)

# Evaluates a DataFrame once and returns a DataFrame backed by the stored result.
Materializer = Callable[[DataFrame], DataFrame]

_intermediates_dir: ContextVar[Location | None] = ContextVar(
    "folder of the innermost `scoped_intermediates`", default=None
)


def to_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    """Convert a small collection of Python rows to an Arrow table."""
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def to_parquet_bytes(table: pa.Table) -> bytes:
    """Serialize `table` to Parquet bytes."""
    sink = pa.BufferOutputStream()
    pq.write_table(table, sink)
    return sink.getvalue().to_pybytes()


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows, such as run metrics, without requiring Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def materialize(frame: DataFrame, path: str | None = None) -> DataFrame:
    """Write `frame` to Parquet, in shared storage by default, and read it back.

    This truncates the lineage in a way that survives executor loss and gives the planner accurate size statistics.
    """
    scope_dir = _intermediates_dir.get()
    path = path or (
        (scope_dir / uuid.uuid4().hex).uri
        if scope_dir
        else new_workspace_uri(frame.sparkSession, "table")
    )
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(escape_glob(path))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer for intermediate results, deleting its output on exit."""
    with get_scratch_root(spark).temporary_folder() as folder:
        yield lambda frame: materialize(frame, (folder / uuid.uuid4().hex).uri)


@contextmanager
def scoped_intermediates(spark: SparkSession) -> Iterator[None]:
    """On exit, delete intermediates written by `materialize` and `checkpoint` in the block, including nested calls."""
    with get_scratch_root(spark).temporary_folder() as folder:
        token = _intermediates_dir.set(folder)
        try:
            yield
        finally:
            _intermediates_dir.reset(token)


def checkpoint(frame: DataFrame) -> DataFrame:
    """Checkpoint `frame` to shared storage. Faster than `materialize` for small results."""
    if _intermediates_dir.get():
        return materialize(frame)
    sc = frame.sparkSession.sparkContext
    folder = checkpoint_dir(frame.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return frame.checkpoint()


@contextmanager
def cached(
    frame: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist `frame` for reuse across actions and unpersist it on exit. Lost blocks are recomputed from lineage."""
    frame.persist(level)
    try:
        yield frame
    finally:
        frame.unpersist()


def with_columns_evaluated_once(frame: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, evaluating each only once per row.

    The optimizer inlines a projected expression into every filter that references it, but does
    not inline through a generator.
    """
    fields = [column.alias(name) for name, column in columns.items()]
    return frame.select("*", F.inline(F.array(F.struct(*fields))))


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All inputs must have the same columns."""
    return reduce(lambda left, right: left.unionByName(right), frames)
