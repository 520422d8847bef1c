"""Parse the records of many CSV files into one typed table, loading or rejecting each file as a whole.

Files may differ in delimiter, preamble and column order. A first pass detects each file's delimiter and width. A
second computes per-column statistics, which are used to detect headers, infer types and identify invalid files.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    FractionalType,
    IntegerType,
    IntegralType,
    LongType,
    ShortType,
    StringType,
    StructType,
)

from tideload.frames import create_local_df, materialize, with_columns_evaluated_once
from tideload.functions import csv, text
from tideload.functions.columns import case_when
from tideload.functions.readings import (
    FORMAT_BITS,
    FORMAT_TYPES,
    matching_formats_mask,
    lossy_formats_mask,
    parse_as,
)
from tideload.operators.joins import join_lookup
from tideload.operators.schema import fields_by_name

log = logging.getLogger(__name__)

_INTEGER_BITS = {ByteType(): 8, ShortType(): 16, IntegerType(): 32, LongType(): 64}
_MAX_DECIMAL_DIGITS = 38
_YEAR = r"(?:19|20)\d\d"


@dataclass(frozen=True)
class CsvRules:
    """CSV parsing options and schema constraints.

    Attributes:
        delimiters: Candidate delimiters.
        header: Whether files have a header; None to auto-detect.
        strict_quotes: Treat a quote inside an unquoted field as an error instead of a literal character.
        known: Known schema. A column keeps its known type if all its values convert without loss.
        is_declared: Require every file to match the `known` columns exactly, including order and types.
        keep_types: Reject files with a value that does not fit its `known` type.
    """

    delimiters: Sequence[str]
    header: bool | None
    strict_quotes: bool
    known: StructType
    is_declared: bool
    keep_types: bool


class _TypeStats(NamedTuple):
    """Type inference stats: bitmasks of the formats that match all values or are lossy for any, and max numeric sizes."""

    fits: int
    lossy: int
    digits: int
    scale: int
    integer_bits: int

    def allow(self, fmt: str, data_type: DataType, lossless: bool) -> bool:
        if fmt == "string":
            return True
        if not self.fits & ~(self.lossy * lossless) & FORMAT_BITS[fmt]:
            return False
        if isinstance(data_type, DecimalType):
            return (
                self.scale <= data_type.scale
                and self.digits <= data_type.precision - data_type.scale
            )
        return self.integer_bits <= _INTEGER_BITS.get(data_type, 64)


class CsvTable:
    """A table parsed from `records`: `layout` is its schema, `rows` its data, and `bad_files` the rejected files."""

    def __init__(self, records: DataFrame, rules: CsvRules):
        self._records, self._rules = records, rules
        self._shapes = materialize(_shapes(records, rules.delimiters))
        columns = _flag_unrelated_files(
            materialize(
                _resolve_column_names(_measured(self._fields(self._shapes)), rules)
            )
        )

        self.layout = StructType()
        self._readings = []
        mismatches = []
        for name, file_counts in _count_files_by_stats(columns, rules).items():
            fmt, data_type = _choose_type(name, file_counts, rules)
            self.layout.add(name, data_type)
            self._readings.append(fmt)
            error = f"a value of {name} is no {data_type.simpleString()}"
            mismatches += [
                (name.lower(), *stats, error)
                for stats in file_counts
                if not stats.allow(fmt, data_type, False)
            ]

        schema = f"key string, {', '.join(f'{name} int' for name in _TypeStats._fields)}, misfit string"
        mismatches = F.broadcast(
            create_local_df(records.sparkSession, mismatches, schema)
        )
        self._files = (
            columns.join(mismatches, ["key", *_TypeStats._fields], "left")
            .groupBy("file_name")
            .agg(
                F.min(F.coalesce("fault", "misfit")).alias("fault"),
                F.sort_array(F.collect_list(F.struct("place", "key")))["key"].alias(
                    "keys"
                ),
                F.max("has_header").alias("has_header"),
            )
        )
        self.bad_files = self._files.where(F.col("fault").isNotNull()).select(
            "file_name", "fault"
        )

    def rows(self, folders: DataFrame) -> DataFrame:
        """Return the typed rows of valid files, adding the fields of each `file_name`'s `folders` struct as columns."""
        positions = [
            F.array_position("keys", name.lower()).cast("int") - 1
            for name in self.layout.names
        ]
        valid = self._files.where(F.col("fault").isNull())
        files = valid.select(
            "file_name", "has_header", F.array(*positions).alias("places")
        ).join(self._shapes, "file_name")
        extra_cols = ["folders.*"] if folders.schema["folders"].dataType.names else []
        if extra_cols:
            files = files.join(folders, "file_name", "left")
        data_rows = self._fields(files).where(
            ~(F.col("has_header") & (F.col("record_no") == F.col("first_no")))
        )
        values = [
            csv.unquote_field(F.get("fields", F.col("places")[index]))
            for index in range(len(self.layout))
        ]
        raw_df = data_rows.withColumns(
            {f"_{index}": value for index, value in enumerate(values)}
        )
        typed_cols = [
            parse_as(F.col(f"_{index}"), fmt).try_cast(field.dataType).alias(field.name)
            for index, (field, fmt) in enumerate(zip(self.layout, self._readings))
        ]
        return raw_df.select(*typed_cols, *extra_cols)

    def _fields(self, files: DataFrame) -> DataFrame:
        """Split the records of the given files into `fields`, skipping any preamble."""
        quoting = csv.RFC_4180 if self._rules.strict_quotes else csv.LENIENT
        fields = case_when(
            (
                F.col("delimiter") == delimiter,
                csv.split_fields(F.col("raw_text"), delimiter, quoting),
            )
            for delimiter in self._rules.delimiters
        )
        joined = join_lookup(self._records, files, ["file_name"], ["record_no"])
        return with_columns_evaluated_once(
            joined.where(F.col("record_no") >= F.col("first_no")), fields=fields
        )


def _shapes(records: DataFrame, delimiters: Sequence[str]) -> DataFrame:
    """Detect each file's most common `delimiter` and `width`, and the record where its table starts (`first_no`).

    A file is single-column if its undelimited records outnumber the total fields of that shape. Leading records with
    at most half the columns are treated as a preamble; wider ones stay in the table so they are not silently dropped.
    """
    masked = with_columns_evaluated_once(
        records, bare=csv.blank_quoted_fields(F.col("raw_text"), delimiters)
    )
    widths = [
        (csv.count_occurrences(F.col("bare"), delimiter) + 1).alias("width")
        for delimiter in delimiters
    ]
    shapes = F.array(
        *(
            F.struct(F.lit(sep).alias("delimiter"), width)
            for sep, width in zip(delimiters, widths)
        )
    )
    is_undelimited = (F.col("widest") == 1) & (F.col("delimiter") == delimiters[0])
    shape_counts = (
        with_columns_evaluated_once(masked, shapes=shapes)
        .select(
            "file_name",
            "record_no",
            F.array_max("shapes.width").alias("widest"),
            F.inline("shapes"),
        )
        .where((F.col("width") > 1) | is_undelimited)
        .groupBy("file_name", "delimiter", "width")
        .agg(F.count("*").alias("votes"), F.min("record_no").alias("first_no"))
    )
    file_window = Window.partitionBy("file_name")
    width = F.col("width")
    record_count = F.col("votes")
    undelimited_count = F.sum(F.when(width == 1, record_count).otherwise(0)).over(
        file_window
    )
    priority = F.when(
        width > 1, F.when(record_count * width >= undelimited_count, 2).otherwise(0)
    ).otherwise(1)
    rank_key = F.struct(
        "outweighs",
        record_count,
        (-F.col("first_no")).alias("earliness"),
        width,
        "delimiter",
    )
    ranked = shape_counts.withColumn("outweighs", priority).withColumn(
        "best", F.max(rank_key).over(file_window)
    )
    in_table = (F.col("delimiter") == F.col("best.delimiter")) & (
        2 * width > F.col("best.width")
    )
    return (
        ranked.where(in_table | (F.col("best.width") == 1))
        .groupBy("file_name", "best.delimiter", "best.width")
        .agg(F.min("first_no").alias("first_no"))
    )


def _build_type_stats(value: Column) -> dict[str, Column]:
    """Build the `_TypeStats` expressions for a single value. Null is compatible with every type."""
    is_number = ~text.has_non_numeric_start(value) | value.startswith("+")
    integer_part = F.substring_index(value, ".", 1)
    fraction = F.substr(value, F.length(integer_part) + 2)
    is_integer = is_number & text.full_match(integer_part, r"[+-]?\d++")
    integer = integer_part.try_cast("bigint")
    bit_widths = (
        (integer.between(-(2 ** (bits - 1)), 2 ** (bits - 1) - 1), bits)
        for bits in _INTEGER_BITS.values()
    )
    # A decimal point implies a fractional type, so mark bigint as lossy even for whole numbers.
    bigint_lossy_bit = F.when(value.contains("."), FORMAT_BITS["bigint"]).otherwise(0)
    return {
        "fits": F.coalesce(matching_formats_mask(value), F.lit(-1)),
        "lossy": lossy_formats_mask(value).bitwiseOR(bigint_lossy_bit),
        "digits": F.when(
            is_number, F.least(F.length(F.ltrim(integer_part, F.lit("+-0"))), F.lit(99))
        ).otherwise(0),
        "scale": F.when(
            is_number, F.least(F.length(F.rtrim(fraction, F.lit("0"))), F.lit(99))
        ).otherwise(0),
        "integer_bits": case_when([(~is_integer, 0), *bit_widths]).otherwise(0),
    }


def _aggregate_type_stats() -> list[Column]:
    return [F.bit_and("fits").alias("fits"), F.bit_or("lossy").alias("lossy")] + [
        F.max(name).alias(name) for name in ("digits", "scale", "integer_bits")
    ]


def _measured(records: DataFrame) -> DataFrame:
    """Compute type stats per file and column position (`place`), separately for the first record (`top`) and the rest.

    Records that are misquoted or do not match the file's width yield a row with a null `place` and the error in `fault`.
    """
    fields = F.col("fields")
    error = F.when(fields.isNull(), "a record is misquoted").when(
        F.array_size(fields) != F.col("width"),
        "its records differ in their number of fields",
    )
    is_first_record = (F.col("record_no") == F.col("first_no")).alias("is_top")
    checked = records.select("file_name", is_first_record, error.alias("fault"), fields)
    cells = checked.select(
        "*",
        F.posexplode_outer(F.when(F.col("fault").isNull(), fields)).alias(
            "place", "field"
        ),
    )
    cells = with_columns_evaluated_once(
        cells.drop("fields"), value=csv.unquote_field(F.col("field"))
    )
    cells = cells.withColumns(
        {
            "top": F.when(F.col("is_top"), F.col("value")),
            **_build_type_stats(F.col("value")),
        }
    )
    return cells.groupBy("file_name", "place", "is_top", "top", "fault").agg(
        *_aggregate_type_stats()
    )


def _has_header(rules: CsvRules) -> Column:
    """Return whether a file's first record is a header, or null if it is ambiguous.

    A record of only known names or plain text is a header; one with a value of its column's type is data. The latter is
    ambiguous if another field mismatches its column's type, or if the only values are years, which are common in headers.
    """
    if rules.header is not None:
        return F.lit(rules.header)

    def in_any_column(condition: Column) -> Column:
        return F.bool_or(F.col("is_top") & condition.eqNullSafe(True)).over(
            Window.partitionBy("file_name")
        )

    first_value = F.col("top")
    formats = F.col("fits")
    body_formats = F.col("fits_below")
    is_mismatch = (body_formats > 0) & (formats.bitwiseAND(body_formats) == 0)
    is_value = (formats > 0) & ~is_mismatch.eqNullSafe(True)
    is_year = text.full_match(first_value, _YEAR)
    is_known = F.lower(first_value).isin(list(fields_by_name(rules.known)))
    any_mismatch = in_any_column(is_mismatch)
    any_text = in_any_column(formats == 0)
    return (
        F.when(in_any_column(is_known) & ~in_any_column(~is_known), True)
        .when(in_any_column(is_value & ~is_year), F.when(~any_mismatch, False))
        .when(in_any_column(is_value) & ~any_mismatch, F.when(~any_text, False))
        .otherwise(any_text | any_mismatch)
    )


def _resolve_column_names(stats_df: DataFrame, rules: CsvRules) -> DataFrame:
    """Return one row per file and column position with its `name`, lowercase `key`, type stats and the file's `fault`."""
    file_window = Window.partitionBy("file_name")
    column_window = Window.partitionBy("file_name", "place")
    first_value = F.col("top")
    position = F.col("place")
    has_header = F.col("has_header")
    flagged = stats_df.withColumn(
        "fits_below", F.max(F.when(~F.col("is_top"), F.col("fits"))).over(column_window)
    )
    flagged = flagged.withColumns(
        {"has_header": _has_header(rules), "fault": F.min("fault").over(file_window)}
    )

    is_header = F.col("is_top") & has_header
    data_stats = {
        name: F.when(is_header, -(name == "fits")).otherwise(F.col(name))
        for name in _TypeStats._fields
    }
    columns = flagged.withColumns(data_stats).groupBy(
        "file_name", "place", "has_header", "fault"
    )
    columns = columns.agg(
        F.max(first_value).alias("top"),
        F.bool_or(~is_header).alias("has_rows"),
        *_aggregate_type_stats(),
    )

    is_first_use = position == F.min(position).over(
        Window.partitionBy("file_name", F.lower(first_value))
    )
    default_name = F.format_string("column%d", position)
    is_valid_name = (
        has_header
        & (first_value != "")
        & is_first_use
        & ~text.full_match(F.lower(first_value), "column[0-9]+")
    )
    name, errors = F.when(is_valid_name, first_value).otherwise(default_name), [
        F.col("fault")
    ]
    errors.append(
        F.when(
            has_header.isNull(),
            "its first record could be a header or data; say which with `header`",
        )
    )
    if rules.is_declared:
        name = F.get(F.lit(rules.known.names), position)
        schema_mismatch = F.bool_or(
            is_valid_name & (F.lower(first_value) != F.lower(name))
        ).over(file_window)
        schema_mismatch |= F.count(position).over(file_window) != len(rules.known)
        errors.append(
            F.when(schema_mismatch, f"its columns differ from {rules.known.names}")
        )
    return columns.withColumns(
        {"name": name, "key": F.lower(name), "fault": F.coalesce(*errors)}
    )


def _flag_unrelated_files(columns: DataFrame) -> DataFrame:
    """Flag files that lack the most common column as invalid, assuming they belong to another table."""
    valid = columns.where(F.col("fault").isNull() & F.col("has_rows"))
    most_common = valid.groupBy("key").agg(
        F.count("*").alias("files"), F.bool_and("has_header").alias("has_header")
    )
    most_common = most_common.orderBy(F.desc("files"), "key").first()
    if most_common is None:
        return columns
    if not most_common.has_header:
        log.warning(
            "The first records of the CSV files are loaded as data, not as a header"
        )
    has_column = F.bool_or(F.col("key") == most_common.key).over(
        Window.partitionBy("file_name")
    )
    error = F.when(
        F.col("has_rows") & ~has_column,
        f"it lacks the column {most_common.key}, which most files have",
    )
    return columns.withColumn("fault", F.coalesce("fault", error))


def _count_files_by_stats(
    columns: DataFrame, rules: CsvRules
) -> dict[str, dict[_TypeStats, int]]:
    """Count files by type stats for each column, in column order. Files without rows add no columns to a known schema."""
    is_included = (
        F.col("has_rows")
        | F.col("key").isin(list(fields_by_name(rules.known)))
        | F.lit(not rules.known)
    )
    grouped = columns.where(F.col("fault").isNull() & is_included).groupBy(
        "key", *_TypeStats._fields
    )
    counts_df = grouped.agg(
        F.count("*").alias("files"),
        F.min("place").alias("place"),
        F.min("name").alias("name"),
    )
    names, counts = {}, defaultdict(dict)
    for row in sorted(counts_df.collect(), key=lambda row: (row.place, row.name)):
        counts[names.setdefault(row.key, row.name)][
            _TypeStats(*(row[name] for name in _TypeStats._fields))
        ] = row.files
    return counts


def _choose_type(
    name: str, file_counts: Mapping[_TypeStats, int], rules: CsvRules
) -> tuple[str, DataType]:
    """Choose the known type with the format matching the most files, falling back to the narrowest lossless type."""
    if known_field := fields_by_name(rules.known).get(name.lower()):
        is_enforced, data_type = (
            rules.keep_types or rules.is_declared,
            known_field.dataType,
        )
        match_counts = {
            fmt: sum(
                count
                for stats, count in file_counts.items()
                if stats.allow(fmt, data_type, not is_enforced)
            )
            for fmt in _get_formats_for_type(data_type)
        }
        best_format = max(match_counts, key=match_counts.get)
        if is_enforced or match_counts[best_format] == sum(file_counts.values()):
            return best_format, data_type
    if any(stats.fits != -1 for stats in file_counts):
        scale = max(stats.scale for stats in file_counts)
        digits = max(stats.digits for stats in file_counts)
        precision = min(max(digits + scale, 1), _MAX_DECIMAL_DIGITS)
        types = FORMAT_TYPES | {
            "decimal": DecimalType(precision, min(scale, precision))
        }
        for fmt, data_type in types.items():
            if all(stats.allow(fmt, data_type, True) for stats in file_counts):
                return fmt, data_type
    return "string", StringType()


def _get_formats_for_type(data_type: DataType) -> list[str]:
    numeric_types = (
        (IntegralType, "bigint"),
        (DecimalType, "decimal"),
        (FractionalType, "double"),
    )
    numeric_formats = [
        fmt for type_class, fmt in numeric_types if isinstance(data_type, type_class)
    ][:1]
    return (
        numeric_formats
        or [
            fmt for fmt, parsed_type in FORMAT_TYPES.items() if parsed_type == data_type
        ]
        or ["string"]
    )
