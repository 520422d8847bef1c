"""The ways in which a text column of unknown origin may be read, and which of them a value fits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    TimestampNTZType,
    TimestampType,
)

from tideload.functions import text
from tideload.functions.columns import finite_or_null, case_when

# The orders in which dates are written: the pattern of each, and where its year, month and day begin.
_YEAR_FIRST = r"(?!0000)\d\d\d\d[-/.]\d\d[-/.]\d\d"
_YEAR_LAST = r"\d\d[-/.]\d\d[-/.](?!0000)\d\d\d\d"
DATE_ORDERS = {
    "ymd": (_YEAR_FIRST, 1, 6, 9),
    "dmy": (_YEAR_LAST, 7, 4, 1),
    "mdy": (_YEAR_LAST, 7, 1, 4),
}
_TIME_OF_DAY = rf"[ T](?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d{text.FRACTION})?"
_TIMESTAMP_WITH_OFFSET = rf"{text.DATE}{_TIME_OF_DAY}(?:Z|[+-]\d\d(?::?\d\d)?)"
_DECIMAL = r"[+-]?(?:\d++(?:\.\d++)?|\.\d++)"
_FLOAT = _DECIMAL + r"(?:[eE][+-]?\d++)?|(?i:nan|-?inf(?:inity)?)"

# Any number of so many digits survives as a double.
_DOUBLE_DIGITS = 15

# The readings that are tried, narrowest first, and their types. A column that fits none stays a `string`.
FORMAT_TYPES = {
    "boolean": BooleanType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "decimal": DecimalType(),
    **{f"date {order}": DateType() for order in DATE_ORDERS},
    **{f"timestamp {order}": TimestampNTZType() for order in DATE_ORDERS},
    "instant": TimestampType(),
}
FORMAT_BITS = {reading: 1 << place for place, reading in enumerate(FORMAT_TYPES)}


def parse_as(value: Column, reading: str) -> Column:
    """The value in a reading, or null if it does not fit. A decimal stays text, for a cast to the caller's scale."""
    type_name, _, order = reading.partition(" ")
    if type_name == "bigint":
        # Whole numbers that went through a float on their way, as `12.0`, are still whole.
        is_whole = text.full_match(value, r"[+-]?\d++(?:\.0++)?")
        return F.when(is_whole, F.substring_index(value, ".", 1).try_cast("bigint"))
    if type_name == "double":
        return text.parse(value, type_name, _FLOAT)
    if type_name == "decimal":
        return F.when(text.full_match(value, _DECIMAL), value)
    if type_name == "instant":
        return F.coalesce(
            _parse_timestamp_with_offset(value),
            parse_as(value, "timestamp ymd").cast("timestamp"),
        )
    if not order:
        return text.parse(value, type_name)
    pattern, year, month, day = DATE_ORDERS[order]
    iso_date = F.concat_ws(
        "-", value.substr(year, 4), value.substr(month, 2), value.substr(day, 2)
    )
    if type_name == "date":
        return F.when(text.full_match(value, pattern), iso_date.try_cast("date"))
    iso_time = F.concat(iso_date, F.substr(value, F.lit(text.DATE_LENGTH + 1)))
    return F.when(
        text.full_match(value, f"{pattern}(?:{_TIME_OF_DAY})?"),
        iso_time.try_cast("timestamp_ntz"),
    )


def matching_formats_mask(value: Column) -> Column:
    """The `READING_BITS` of all readings that fit; null for null.

    Keep this short: the JVM does not compile generated methods of more than 8,000 bytes.
    """

    def bit_if(fits: Column, reading: str) -> Column:
        return F.when(fits, FORMAT_BITS[reading]).otherwise(0)

    def dated(order: str) -> Column:
        as_time = FORMAT_BITS[f"timestamp {order}"] + FORMAT_BITS["instant"] * (
            order == "ymd"
        )
        as_date = bit_if(F.octet_length(value) == text.DATE_LENGTH, f"date {order}")
        return F.when(
            parse_as(value, f"timestamp {order}").isNotNull(), as_date + as_time
        ).otherwise(0)

    as_bigint = bit_if(parse_as(value, "bigint").isNotNull(), "bigint")
    as_decimal = bit_if(text.full_match(value, _DECIMAL), "decimal")
    return case_when(
        [
            (
                text.full_match(value, _FLOAT),
                as_bigint + as_decimal + FORMAT_BITS["double"],
            ),
            (
                text.has_non_numeric_start(value),
                bit_if(text.is_boolean(value), "boolean"),
            ),
            (_parse_timestamp_with_offset(value).isNotNull(), FORMAT_BITS["instant"]),
            (value.isNotNull(), dated("ymd") + dated("dmy") + dated("mdy")),
        ]
    )


def lossy_formats_mask(value: Column) -> Column:
    """The `READING_BITS` of the readings that, even if they fit, would lose or invent something.

    A code with leading zeros or a plus is no number, a long or huge number may not survive as a double, and a time
    without a zone is no instant.
    """
    bigint, double, decimal, instant = map(
        FORMAT_BITS.get, ("bigint", "double", "decimal", "instant")
    )
    exact = "decimal(38,22)"
    survives = value.contains(".") & (
        value.try_cast("double").try_cast(exact) == value.try_cast(exact)
    )
    # A look at the length or at one character spares most values the patterns.
    is_long = (F.octet_length(value) > _DOUBLE_DIGITS) & text.full_match(
        value, _DECIMAL
    )
    is_code = (value < "1") & value.rlike(r"\A(?:\+|-?0\d)")
    may_overflow = (value.contains("e") | value.contains("E")) & value.rlike(
        r"[eE]\+?\d{3,}\z"
    )
    return case_when(
        [
            (is_code, bigint | double | decimal | instant),
            (text.has_non_numeric_start(value), 0),
            (is_long, F.when(survives & (F.length(value) <= 24), 0).otherwise(double)),
            (may_overflow & finite_or_null(value.try_cast("double")).isNull(), double),
            (
                ~(value.contains(":") & text.full_match(value, _TIMESTAMP_WITH_OFFSET)),
                instant,
            ),
        ]
    ).otherwise(0)


def _parse_timestamp_with_offset(value: Column) -> Column:
    return text.parse(value, "timestamp", _TIMESTAMP_WITH_OFFSET)
