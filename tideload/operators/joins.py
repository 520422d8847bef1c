"""Skew-tolerant joins that broadcast based on measured size rather than Spark's estimates."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from tideload.frames import checkpoint, create_local_df
from tideload.functions.columns import column

# Keys with more rows than this are salted into buckets of about this size, which are joined separately.
ROWS_PER_SLICE = 4096
MAX_SALT_BUCKETS = 1 << 16

# Salt only this many of the most frequent keys. Any other key holds under 0.01% of the rows and is joined unsalted.
MAX_SLICED_KEYS = 10_000

# Maximum hash table size per task. Unlike a sort, a hash table cannot spill to disk.
HASH_TABLE_BYTES = 32 << 20

_FIXED_WIDTH_TYPES = (
    NumericType,
    BooleanType,
    DateType,
    TimestampType,
    TimestampNTZType,
)
_WORD_BYTES = 8


def total_bytes(fields: Iterable[StructField]) -> Column:
    """Return an aggregate expression that estimates the in-memory size of these columns across all rows."""
    fields = list(fields)
    var_width = [
        column(field.name).cast("string")
        for field in fields
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES)
    ]
    fixed_bytes = F.lit(_WORD_BYTES * (len(fields) + 1))
    return F.zeroifnull(
        F.sum(fixed_bytes + F.octet_length(F.concat_ws("", *var_width)))
    )


def materialize_with_size(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint `df` to the shared directory and return it with its `total_bytes`."""
    observation = Observation()
    return (
        checkpoint(df.observe(observation, total_bytes(df.schema).alias("bytes"))),
        observation.get["bytes"],
    )


def with_join_strategy(df: DataFrame, size: int) -> DataFrame:
    """Hint the fastest safe join strategy for `df`, which has one row per key and takes `size` bytes.

    Without a hint, Spark estimates from compressed file sizes, which can be a hundred times too small.
    """
    spark = df.sparkSession
    if size <= _get_broadcast_threshold(spark):
        return F.broadcast(df)
    bytes_per_task = size / int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.hint("shuffle_hash" if bytes_per_task <= HASH_TABLE_BYTES else "merge")


def fits_broadcast(spark: SparkSession, size: int) -> bool:
    """Return whether `size` bytes is within the session's broadcast threshold."""
    return size <= _get_broadcast_threshold(spark)


def would_be_broadcast(df: DataFrame) -> bool:
    """Return whether Spark would auto-broadcast `df` based on its plan statistics. No rows are read."""
    estimate = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return fits_broadcast(df.sparkSession, int(str(estimate)))


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], salt_cols: Sequence[str]
) -> DataFrame:
    """Left-join `lookup`, which has one row per key, without shuffling all rows of a skewed key to one task.

    The lookup is eagerly materialized and measured. If it is within the session's broadcast threshold,
    it is broadcast and `rows` is not shuffled; otherwise this falls back to `salted_join`.
    """
    lookup, size = materialize_with_size(lookup)
    if size <= _get_broadcast_threshold(rows.sparkSession):
        return rows.join(F.broadcast(lookup), list(keys), "left")
    return salted_join(rows, lookup, keys, salt_cols, "left")


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Perform an `inner` or `left` shuffle join, salting the skewed keys of `rows` to spread them across tasks.

    A scan of just the join keys finds the skewed ones. Their rows are assigned to salt buckets, and the matching
    rows of `other` are replicated to each bucket. The salt is a hash of `salt_cols` and the partition ID, so exact
    duplicates are also spread out and a retried task assigns the same salts.
    The join keys must have the same types on both sides.
    """
    key_hash = F.xxhash64(*map(column, keys))
    skewed_keys = rows.groupBy(key_hash).count().where(F.col("count") > ROWS_PER_SLICE)
    top_keys = skewed_keys.orderBy(F.desc("count")).take(MAX_SLICED_KEYS)
    if not top_keys:
        return rows.join(other.hint("merge"), list(keys), how)

    bucket_counts = [
        (hashed, min(MAX_SALT_BUCKETS, math.ceil(size / ROWS_PER_SLICE)))
        for hashed, size in top_keys
    ]
    bucket_counts_df = F.broadcast(
        create_local_df(
            rows.sparkSession, bucket_counts, "_hash bigint, _slices bigint"
        )
    )
    num_buckets = F.coalesce("_slices", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(bucket_counts_df, key_hash == F.col("_hash"), "left")
        return joined.withColumn("_slice", salt).drop("_hash", "_slices")

    salted = add_salt(
        rows,
        F.pmod(
            F.xxhash64(F.spark_partition_id(), *map(column, salt_cols)), num_buckets
        ),
    )
    replicated = add_salt(
        other, F.explode(F.sequence(F.lit(0).cast("bigint"), num_buckets - 1))
    )
    return salted.join(replicated.hint("merge"), [*keys, "_slice"], how).drop("_slice")


def _get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes; negative if broadcasting is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?[0-9]+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)
