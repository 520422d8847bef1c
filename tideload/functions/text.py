"""Strict, lossless conversions between typed values and strings.

Spark's casts are lenient: they trim whitespace, and accept `1d` as a number and `2024` as a date. The parsers
here therefore validate the format first and return null for malformed input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DataType, TimestampNTZType, TimestampType

from tideload.functions.columns import case_when

# Regexes for each type. In Spark, \d matches only ASCII digits, and repeating it is faster than using a quantifier.
BOOLEAN = r"(?i:true|false)"
INTEGER = r"-?\d++"
DECIMAL = INTEGER + r"(?:\.\d++)?"
FLOAT = DECIMAL + r"(?:[eE][+-]?\d++)?"
DATE = r"(?!0000)\d\d\d\d-\d\d-\d\d"
TIME = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
FRACTION = r"(?:\.\d{1,6})?"
TIMESTAMP = rf"{DATE}(?: {TIME}{FRACTION})?"
EXACT_TIMESTAMP = rf"{DATE} {TIME}\.\d{{6}}"
DATE_LENGTH = len("yyyy-MM-dd")

# Types that a string can be parsed as, narrowest first.
TYPE_PATTERNS = {
    "boolean": BOOLEAN,
    "bigint": INTEGER,
    "double": FLOAT,
    "date": DATE,
    "timestamp_ntz": TIMESTAMP,
}
_TYPE_BITS = {name: 1 << index for index, name in enumerate(TYPE_PATTERNS)}

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches `pattern`."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse(text: Column, type_name: str, pattern: str | None = None) -> Column:
    """Parse a string as the given type, returning null if it is malformed, out of range or an invalid date."""
    if type_name == "string":
        return text
    return F.when(
        full_match(text, pattern or _get_type_pattern(type_name)),
        text.try_cast(type_name),
    )


def _get_type_pattern(type_name: str) -> str:
    if type_name.startswith("decimal"):
        return DECIMAL
    extra_patterns = {
        "tinyint": INTEGER,
        "smallint": INTEGER,
        "int": INTEGER,
        "float": FLOAT,
        "timestamp": TIMESTAMP,
    }
    try:
        return (TYPE_PATTERNS | extra_patterns)[type_name]
    except KeyError:
        raise ValueError(f"Text cannot be read as {type_name}") from None


def has_non_numeric_start(text: Column) -> Column:
    """Check whether the first character rules out a number, date or timestamp. Much cheaper than a regex."""
    return (text < "-") | (text >= ":")


def is_boolean(text: Column) -> Column:
    """Check whether the string is `true` or `false`, ignoring case."""
    return F.octet_length(text).between(4, 5) & full_match(text, BOOLEAN)


def matching_types_mask(text: Column) -> Column:
    """Return a bitmask of the types that the string can be parsed as, or null for null input.

    Aggregate with `bit_and` to get the mask for a whole column. Cheap character checks select the only regex that
    each value could match.
    """
    boolean, bigint, double, date, timestamp = _TYPE_BITS.values()

    def bits_if(condition: Column, bits: Column | int) -> Column:
        return F.when(condition, bits).otherwise(0)

    is_date_like = (text.substr(5, 1) == "-") & (text.substr(8, 1) == "-")
    datetime_bits = bits_if(F.octet_length(text) == DATE_LENGTH, date) + timestamp
    return case_when(
        [
            (has_non_numeric_start(text), bits_if(is_boolean(text), boolean)),
            (
                is_date_like,
                bits_if(parse(text, "timestamp_ntz").isNotNull(), datetime_bits),
            ),
            (~text.contains(".") & parse(text, "bigint").isNotNull(), bigint | double),
            (text.isNotNull(), bits_if(full_match(text, FLOAT), double)),
        ]
    )


def narrowest_type(mask: Column) -> Column:
    """Return the name of the narrowest type set in `mask`, falling back to `string`."""
    return case_when(
        (mask.bitwiseAND(bit) > 0, name) for name, bit in _TYPE_BITS.items()
    ).otherwise("string")


def as_text(value: Column, data_type: DataType) -> Column:
    """Format a value as a string. Timestamps get six fractional digits, and `TimestampType` is rendered in UTC."""
    if isinstance(data_type, TimestampType):
        value = from_epoch_microseconds(F.unix_micros(value))
    if isinstance(data_type, (TimestampType, TimestampNTZType)):
        # date_format would apply the session time zone and shift timestamps that fall in a daylight-saving gap.
        text = value.cast("string")
        return F.when(text.contains("."), F.rpad(text, 26, "0")).otherwise(
            F.concat(text, F.lit(".000000"))
        )
    return F.hex(value) if isinstance(data_type, BinaryType) else value.cast("string")


def from_text(text: Column, data_type: DataType) -> Column:
    """Parse a number, date, timestamp or string that was formatted by `as_text`."""
    return (
        F.concat(text, F.lit("Z")) if isinstance(data_type, TimestampType) else text
    ).cast(data_type)


def from_epoch_microseconds(microseconds: Column) -> Column:
    """Convert microseconds since the Unix epoch to a `timestamp_ntz`."""
    return F.expr(_EPOCH) + F.expr(_MICROSECOND) * microseconds


def epoch_seconds(value: Column, data_type: DataType) -> Column:
    """Convert a date or timestamp to seconds since the Unix epoch, regardless of the session time zone."""
    if isinstance(data_type, TimestampType):
        return F.unix_micros(value) / 1e6
    return seconds_between(F.expr(_EPOCH), value.cast("timestamp_ntz"))


def epoch_microseconds(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch. Inverse of `from_epoch_microseconds`."""
    return F.call_function(
        "div", timestamp.cast("timestamp_ntz") - F.expr(_EPOCH), F.expr(_MICROSECOND)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds elapsed from `start` to `end`, with microsecond precision."""
    return F.call_function("div", end - start, F.expr(_MICROSECOND)) / 1e6
