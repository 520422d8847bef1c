"""Column profiling. Rows are aggregated map-side; only counters and sketches are shuffled."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    LongType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from tideload.frames import create_local_df, union_all
from tideload.functions import sketches
from tideload.functions.columns import column, finite_or_null, percentage
from tideload.functions.text import as_text, epoch_seconds
from tideload.operators.schema import get_field, is_nested

# Stay below the 128 groups per task at which Spark falls back to sort-based aggregation for sketches.
_COLUMNS_PER_SCAN = 120

_TEMPORAL_TYPES = (DateType, TimestampType, TimestampNTZType)
_FLOAT_TYPES = (FloatType, DoubleType)


def summarize(df: DataFrame) -> DataFrame:
    """Return summary statistics with one row per input column.

    `row_count`, `null_count` and `null_percentage` cover all rows. The other statistics cover the
    `value_count` values that are not null, NaN or infinite: `min_value` and `max_value` as strings,
    `approx_unique`, and for numeric and temporal columns (as epoch seconds) `min_number`, `max_number`, `mean`
    and the approximate `q25`, `q50` and `q75`. Numeric columns also get a sample `std`. Nested values are
    profiled as JSON strings. Statistics that the caller does not select are not computed.

    Columns of the same type are unpivoted and aggregated together, so the query plan stays small for wide
    tables and each column is read once.
    """
    columns_by_type: dict[DataType, list[tuple[int, Column]]] = defaultdict(list)
    for column_no, field in enumerate(df.schema, start=1):
        value, data_type = _to_comparable(field)
        columns_by_type[data_type].append((column_no, value))
    stats_df = union_all(
        _compute_column_stats(df, data_type, columns[start : start + _COLUMNS_PER_SCAN])
        for data_type, columns in columns_by_type.items()
        for start in range(0, len(columns), _COLUMNS_PER_SCAN)
    )
    counts = {
        name: F.zeroifnull(name)
        for name in ("row_count", "null_count", "value_count", "approx_unique")
    }
    return (
        _layout(df)
        .join(F.broadcast(stats_df), "column_no", "left")
        .withColumns(counts)
        .withColumn(
            "null_percentage", percentage(F.col("null_count"), F.col("row_count"))
        )
    )


def _layout(df: DataFrame) -> DataFrame:
    column_info = [
        (no, field.name, field.dataType.simpleString())
        for no, field in enumerate(df.schema, start=1)
    ]
    return create_local_df(
        df.sparkSession,
        column_info,
        "column_no int, column_name string, column_type string",
    )


def _to_comparable(field: StructField) -> tuple[Column, DataType]:
    if is_nested(field.dataType):
        return F.to_json(column(field.name)), StringType()
    return column(field.name), field.dataType


def _compute_column_stats(
    df: DataFrame, data_type: DataType, columns: Sequence[tuple[int, Column]]
) -> DataFrame:
    """Compute statistics for columns of the same type, keyed by `column_no`."""
    column_numbers, values = zip(*columns)
    cell = F.col("cell")
    value = F.col("value")
    number = F.col("number")
    min_value, max_value = F.min(value), F.max(value)
    stats = {
        "column_no": F.lit(list(column_numbers))[F.col("place")],
        "row_count": F.count("*"),
        "null_count": F.count("*") - F.count(cell),
        "value_count": F.count(value),
        "min_value": as_text(min_value, data_type),
        "max_value": as_text(max_value, data_type),
        "approx_unique": F.hll_sketch_estimate(sketches.hash_sketch(F.col("hash"))),
        **dict.fromkeys(
            ("min_number", "max_number", "mean", "std", *sketches.QUARTILES),
            F.lit(None).cast("double"),
        ),
    }
    if isinstance(data_type, (NumericType, *_TEMPORAL_TYPES)):
        stats.update(
            min_number=_number(min_value, data_type),
            max_number=_number(max_value, data_type),
        )
        stats.update(sketches.quartiles(sketches.quantile_sketch(number)))
        stats["mean"] = (
            _mean_of_longs(value) if isinstance(data_type, LongType) else F.avg(number)
        )
    if isinstance(data_type, NumericType):
        stats["std"] = (
            _std_of_floats(number)
            if isinstance(data_type, _FLOAT_TYPES)
            else _exact_std(value, data_type)
        )

    # Sketch aggregates evaluate their arguments without codegen, so precompute them before the coalesce.
    unpivoted_df = (
        df.select(F.posexplode(F.array(*values)).alias("place", "cell"))
        .withColumn(
            "value",
            finite_or_null(cell) if isinstance(data_type, _FLOAT_TYPES) else cell,
        )
        .withColumns(
            {"number": _number(value, data_type), "hash": sketches.value_hash(value)}
        )
        .coalesce(sketches.MAX_TASKS)
    )
    return (
        unpivoted_df.groupBy("place")
        .agg(*[stat.alias(name) for name, stat in stats.items()])
        .drop("place")
    )


def _number(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, _TEMPORAL_TYPES):
        return epoch_seconds(value, data_type)
    return (value if isinstance(data_type, NumericType) else F.lit(None)).cast("double")


def _mean_of_longs(value: Column) -> Column:
    """Compute the mean, summing the low bits separately to avoid precision loss when large values cancel out."""
    low_bits = value % (1 << 32)
    return F.try_divide(
        F.sum((value - low_bits).cast("double")) + F.sum(low_bits.cast("double")),
        F.count(value),
    )


def _std_of_floats(number: Column) -> Column:
    """Compute the sample standard deviation, rescaling extreme values so their squares do not overflow or underflow."""
    max_abs, scale = F.max(F.abs(number)), 2.0**600
    return (
        F.when(max_abs > 2.0**400, F.stddev_samp(number / scale) * scale)
        .when(max_abs < 2.0**-400, F.stddev_samp(number * scale) / scale)
        .otherwise(F.stddev_samp(number))
    )


def _exact_std(value: Column, data_type: DataType) -> Column:
    """Compute the sample standard deviation of an integer or decimal column.

    Large values in a narrow range differ only in digits that a cast to double drops, so their low-order digits
    are used instead. If those wrap around the modulus, they are shifted by half the modulus first.
    """
    default_std = F.stddev_samp(value.cast("double"))
    if getattr(data_type, "precision", 19 if data_type == LongType() else 0) <= 10:
        return default_std
    modulus = (
        10**10 if data_type == LongType() else Decimal(10) ** (10 - data_type.scale)
    )
    half_modulus = modulus // 2 if data_type == LongType() else modulus / 2

    def get_low_digits(number: Column) -> Column:
        return F.pmod(number, F.lit(modulus))

    min_value, max_value = F.min(value), F.max(value)
    is_large = F.abs(min_value.cast("double")) > float(modulus)
    is_narrow = is_large & (F.try_subtract(max_value, min_value) < half_modulus)
    return (
        F.when(
            is_narrow & (get_low_digits(min_value) <= get_low_digits(max_value)),
            F.stddev_samp(get_low_digits(value)),
        )
        .when(
            is_narrow,
            F.stddev_samp(get_low_digits(get_low_digits(value) + half_modulus)),
        )
        .otherwise(default_std)
    )


def count_nulls(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, type, null count and null percentage."""
    non_null_counts = F.array(*[F.count(column(name)) for name in df.columns])
    counts_df = df.agg(F.count("*").alias("row_count"), non_null_counts.alias("filled"))
    index = F.col("pos")
    null_count = F.col("row_count") - F.col("col")
    return counts_df.select("row_count", F.posexplode("filled")).select(
        F.lit(df.columns)[index].alias("column_name"),
        (index + 1).alias("column_no"),
        F.lit([field.dataType.simpleString() for field in df.schema])[index].alias(
            "column_type"
        ),
        "row_count",
        null_count.alias("null_count"),
        percentage(null_count, F.col("row_count")).alias("null_percentage"),
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], share: float = 0.001
) -> DataFrame:
    """Return the values that make up at least `share` of a column's non-null values, as strings.

    Values below `share / 2` are never returned, and frequencies are off by less than `share / 4`: the
    frequent-items sketch has a count error of at most 3.5 * value count / sketch size. It needs a single
    pass and bounded memory.
    """
    string_columns = [
        as_text(column(name), get_field(df.schema, name).dataType) for name in columns
    ]
    unpivoted_df = df.coalesce(sketches.MAX_TASKS).select(
        F.posexplode(F.array(*string_columns)).alias("place", "value")
    )
    top_k = F.expr(
        f"approx_top_k(value, {math.ceil(2 / share)}, {math.ceil(11 / share)})"
    )
    return (
        unpivoted_df.where(F.col("value").isNotNull())
        .groupBy("place")
        .agg(top_k.alias("top"), F.count("*").alias("values"))
        .select("place", "values", F.inline("top"))
        .where(F.col("count") >= F.col("values") * (0.75 * share))
        .select(
            F.lit(list(columns))[F.col("place")].alias("column_name"),
            F.col("item").alias("value_text"),
            F.col("count").alias("approx_count"),
        )
    )


def compute_drift(
    df: DataFrame, batch_column: str, columns: Sequence[str]
) -> DataFrame:
    """Return, per batch and column, the exact distinct count, null percentage and its change from the prior batch."""

    def count_per_batch(name: str) -> DataFrame:
        value = F.col("_value")
        occurrences = F.col("_copies")
        value_counts_df = df.groupBy(batch_column, column(name).alias("_value")).agg(
            F.count("*").alias("_copies")
        )
        return value_counts_df.groupBy(batch_column).agg(
            F.lit(name).alias("column_name"),
            F.sum(occurrences).alias("row_count"),
            F.count(value).alias("distinct_count"),
            F.zeroifnull(F.sum(F.when(value.isNull(), occurrences))).alias(
                "null_count"
            ),
        )

    null_pct = F.col("null_percentage")
    null_change = null_pct - F.lag(null_pct).over(
        Window.partitionBy("column_name").orderBy(batch_column)
    )
    return (
        union_all(map(count_per_batch, columns))
        .withColumn(
            "null_percentage", percentage(F.col("null_count"), F.col("row_count"))
        )
        .withColumn("null_change", null_change.cast("decimal(9,2)"))
        .drop("null_count")
    )
