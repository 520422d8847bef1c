"""High watermarks: choosing a batch by one, and reading them from saved state."""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegralType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tideload.errors import InvalidJob, SchemaMismatch
from tideload.functions import text
from tideload.functions.columns import column, finite_or_null, case_when
from tideload.operators.schema import get_field
from tideload.operators.sequence import with_ordered_running_aggregate

_KEY_TYPES = (
    (IntegralType, "bigint"),
    (FractionalType, "decimal"),
    (DateType, "date"),
    ((TimestampNTZType, TimestampType), "timestamp"),
    (StringType, "string"),
)
_PARSERS = {
    "bigint": int,
    "decimal": lambda value: int(Decimal(value)),
    "date": date.fromisoformat,
    "timestamp": datetime.fromisoformat,
    "string": str,
}
_CONVERSIONS = {
    ("bigint", "decimal"): str,
    ("decimal", "bigint"): lambda value: str(math.floor(Decimal(value))),
    ("date", "timestamp"): lambda value: f"{value} 00:00:00.000000",
    ("timestamp", "date"): lambda value: value[: text.DATE_LENGTH],
}
_FLOAT_TYPES = (FloatType, DoubleType)


def get_key_type(data_type: DataType) -> str:
    """The name under which watermarks of this column type are saved."""
    for classes, name in _KEY_TYPES:
        if isinstance(data_type, classes):
            return name
    raise InvalidJob(
        f"A column of type {data_type.simpleString()} cannot be an incremental key"
    )


@dataclass(frozen=True)
class Watermark:
    """The greatest key value loaded so far, as text that loses nothing."""

    key_type: str
    value: str

    @classmethod
    def of(cls, value: str, data_type: DataType) -> Watermark:
        """From the `as_text` form of a key value. Floats lose their exponent notation."""
        key_type = get_key_type(data_type)
        return cls(
            key_type, format(Decimal(value), "f") if key_type == "decimal" else value
        )

    @property
    def is_readable(self) -> bool:
        """Whether the text is a value of its key type, and a finite one."""
        try:
            _PARSERS[self.key_type](self.value)
        except (KeyError, ValueError, ArithmeticError):
            return False
        return True

    def for_key(self, data_type: DataType) -> Watermark:
        """The watermark that lets the same values pass on a key that has since become another number or time."""
        change = self.key_type, get_key_type(data_type)
        if change[0] == change[1]:
            return self
        if change not in _CONVERSIONS:
            raise SchemaMismatch(
                f"The saved {self.key_type} watermark does not suit a key of type {data_type.simpleString()}; "
                "set a new watermark, or run with full_refresh"
            )
        return Watermark(change[1], _CONVERSIONS[change](self.value))


def subtract_lookback(
    bound: Column, data_type: DataType, lookback: str | None
) -> Column:
    """`bound` moved back by a length of time such as `3 days`, or by a number."""
    key_type = get_key_type(data_type)
    is_length = " " in str(lookback)
    if lookback is None:
        return bound
    if is_length and key_type in ("date", "timestamp"):
        return bound - F.expr(f"INTERVAL {lookback}")
    if not is_length and key_type in ("bigint", "decimal"):
        return bound - F.expr(str(lookback))
    raise InvalidJob(
        f"A lookback of {lookback!r} does not suit a key of type {data_type.simpleString()}"
    )


def filter_above_watermark(
    rows: DataFrame, key: str, watermark: str | None, lookback: str | None = None
) -> DataFrame:
    """The rows whose key lies strictly above the watermark; without one, all rows, null keys included.

    The watermark is cast to the key's type, never the reverse, so the filter reaches the scan. NaN and infinite keys
    count as null.
    """
    data_type = get_field(rows.schema, key, "incremental key").dataType
    bound = subtract_lookback(
        text.from_text(F.lit(watermark), data_type), data_type, lookback
    )
    if watermark is None:
        return rows
    return rows.where((column(key) > bound) & _finite_key(key, data_type).isNotNull())


def _finite_key(key: str, data_type: DataType) -> Column:
    return (
        finite_or_null(column(key))
        if isinstance(data_type, _FLOAT_TYPES)
        else column(key)
    )


def filter_at_least(rows: DataFrame, key: str, least: str) -> DataFrame:
    return rows.where(
        column(key)
        >= text.from_text(F.lit(least), get_field(rows.schema, key).dataType)
    )


def filter_at_most_or_null(rows: DataFrame, key: str, limit: str) -> DataFrame:
    """The rows whose key is null or at most `limit`."""
    data_type = get_field(rows.schema, key, "incremental key").dataType
    return rows.where(
        _finite_key(key, data_type).isNull()
        | (column(key) <= text.from_text(F.lit(str(limit)), data_type))
    )


def max_key_as_text(schema: StructType, key: str) -> Column:
    """The aggregate that gives a batch's next watermark; null if it has no finite key value."""
    data_type = get_field(schema, key, "incremental key").dataType
    return text.as_text(F.max(_finite_key(key, data_type)), data_type)


def valid_watermark_or_null(key_type: Column, value: Column) -> Column:
    """The saved text if it is a well-formed value of its key type, else null."""
    is_readable = case_when(
        [
            (
                key_type == "timestamp",
                text.parse(value, "timestamp_ntz", text.EXACT_TIMESTAMP).isNotNull(),
            ),
            (key_type == "date", text.parse(value, "date").isNotNull()),
            (key_type == "bigint", text.parse(value, "bigint").isNotNull()),
            (key_type == "decimal", text.full_match(value, text.DECIMAL)),
            (key_type == "string", True),
        ]
    )
    return F.when(is_readable, value)


def get_current_watermarks(saves: DataFrame) -> DataFrame:
    """Per job, its last save. A damaged one counts as no watermark; an older save never stands in."""
    last_save = F.max_by(F.struct("key_type", "watermark", "saved_at"), "save_no")
    return (
        saves.groupBy("job_name")
        .agg(last_save.alias("last"), F.count("*").alias("save_count"))
        .select(
            "job_name",
            "last.key_type",
            valid_watermark_or_null(
                F.col("last.key_type"), F.col("last.watermark")
            ).alias("watermark"),
            "last.saved_at",
            "save_count",
        )
    )


def find_watermark_regressions(saves: DataFrame) -> DataFrame:
    """The saves that lie below the `highest_before` of their job and key type. An append after one repeats rows.

    Watermarks compare in their own type. Unreadable saves are passed over.
    """
    key_type = F.col("key_type")
    watermark = F.col("watermark")
    number = F.when(key_type.isin("bigint", "decimal"), watermark)
    # The double orders numbers of any size, and the decimal tells those apart that are close together.
    rank = F.struct(
        number.try_cast("double").alias("rough"),
        number.try_cast("decimal(38,18)").alias("fine"),
        F.when(number.isNull(), watermark).alias("text"),
    )
    readable = saves.where(valid_watermark_or_null(key_type, watermark).isNotNull())
    ranked = F.struct(rank.alias("rank"), watermark)
    return (
        with_ordered_running_aggregate(
            readable, ["job_name", "key_type"], "save_no", F.max, ranked, "highest"
        )
        .where(rank < F.col("highest.rank"))
        .select(
            "job_name",
            "save_no",
            key_type,
            watermark,
            F.col("highest.watermark").alias("highest_before"),
        )
    )
