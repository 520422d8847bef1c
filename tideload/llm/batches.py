"""Apply NumPy functions to texts and groups of rows in size-limited Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tideload.functions.columns import column
from tideload.llm.arrays import counts_to_offsets, chunk_by_weight, run_offsets

CHUNK_BYTES = 1 << 21

# Spark's default allows batches of up to 64 MB, and both the JVM and Python hold several off-heap copies of each.
# This lower limit applies only if the session has not configured one.
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 6 << 20

# Result columns in schema order, as NumPy arrays, Arrow arrays or lists.
Columns = Sequence[np.ndarray | pa.Array | list]


def with_arrow_columns(
    df: DataFrame,
    func: Callable[..., Columns],
    schema: str,
    input_cols: Sequence[str] = ("text",),
    portion: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in `schema` to `df` by applying `func` to `input_cols` as Arrow arrays.

    The total length of the first input's values is at most `portion` per call. Only `input_cols` leave the JVM.
    """
    _limit_arrow_batch_size(df)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply_in_chunks(*arrays: pa.Array) -> pa.Array:
        outputs = (
            func(*(array[chunk] for array in arrays))
            for chunk in chunk_by_weight(_row_weights(arrays[0]), portion)
        )
        results = pa.concat_arrays(
            [_batch(columns, arrow_schema).to_struct_array() for columns in outputs]
        )
        # Python workers are reused across tasks and would otherwise retain their peak memory allocation.
        pa.default_memory_pool().release_unused()
        return results

    result = F.arrow_udf(apply_in_chunks, spark_schema)(*map(column, input_cols))
    passthrough_cols = [
        column(name) for name in df.columns if name.lower() not in spark_schema.names
    ]
    # Wrap the UDF in a generator so that it is evaluated once, however many filters and columns use its results.
    return df.select(*passthrough_cols, F.inline(F.array(result)))


def flat_map(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
    payload: str = "text",
    portion: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to batches with at most `portion` bytes in the `payload` column, and return the rows it yields."""
    _limit_arrow_batch_size(df)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_by_weight(_row_weights(batch[payload]), portion):
                yield from (
                    _batch(columns, arrow_schema) for columns in func(batch[chunk])
                )

    return df.mapInArrow(map_partition, schema)


def flat_map_groups(
    df: DataFrame,
    group_col: str,
    sort_cols: Sequence[str],
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
    payload: str = "text",
    portion: int = CHUNK_BYTES,
) -> DataFrame:
    """Like `flat_map`, but each batch holds complete, sorted groups. The caller must keep group sizes bounded.

    Unlike `applyInArrow`, this passes thousands of small groups per call.
    """
    _limit_arrow_batch_size(df)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_groups(batches, group_col):
            offsets = run_offsets(batch[group_col].to_numpy())
            for chunk in chunk_by_weight(
                np.diff(counts_to_offsets(_row_weights(batch[payload]))[offsets]),
                portion,
            ):
                groups = batch[offsets[chunk.start] : offsets[chunk.stop]]
                yield from (_batch(columns, arrow_schema) for columns in func(groups))

    return (
        df.repartition(group_col)
        .sortWithinPartitions(group_col, *sort_cols)
        .mapInArrow(map_partition, schema)
    )


def _limit_arrow_batch_size(df: DataFrame) -> None:
    conf = df.sparkSession.conf
    if conf.get(_ARROW_BATCH_SETTING, None) is None:
        conf.set(_ARROW_BATCH_SETTING, _ARROW_BATCH_BYTES)


def _align_batches_to_groups(
    batches: Iterator[pa.RecordBatch], group_col: str
) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        last_group_start = run_offsets(batch[group_col].to_numpy())[-2]
        pending = [batch[last_group_start:]]
        yield batch[:last_group_start]
    yield from pending


def _row_weights(values: pa.Array) -> np.ndarray:
    """Return the length of each string or list, plus one so that empty values have a nonzero weight."""
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return length_func(values).fill_null(0).to_numpy() + 1


def _batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, arrow_schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
