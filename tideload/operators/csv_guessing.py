"""Load CSV records by inferring their dialect and schema.

The dialect and then each column's format are chosen by voting across all records in a file, so a few
malformed records cannot skew the result. Votes are pre-aggregated within each partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideload.frames import materialize, with_columns_evaluated_once
from tideload.functions import csv, text
from tideload.functions.columns import any_of, case_when
from tideload.functions.readings import (
    FORMAT_BITS,
    matching_formats_mask,
    lossy_formats_mask,
    parse_as,
)
from tideload.operators.joins import join_lookup

# Candidate quote styles, in tie-breaking order.
QUOTE_STYLES = {
    "double": csv.RFC_4180,
    "backslash": csv.Quoting('"', "\\"),
    "none": None,
    "single": csv.Quoting("'", "'"),
}

# A variant cannot hold an arbitrary-scale decimal, so numbers that need one to parse losslessly remain strings.
CANDIDATE_FORMATS = [fmt for fmt in FORMAT_BITS if fmt != "decimal"]

# Any text parses as a single column, so single-column votes are down-weighted.
_ONE_COLUMN_WEIGHT = 1 / 3


def infer_layouts(records_df: DataFrame, min_share: float = 1.0) -> DataFrame:
    """Infer each file's `delimiter`, `quoting`, `column_count`, `first_no`, `has_header`, `column_names` and `readings`.

    Records before `first_no` are preamble. Record `first_no` is a header if all its fields are plain text.
    `readings` holds the narrowest format that parses each column losslessly. With `min_share` below 1, only
    that fraction of values must match, and records with values that fail to parse are rejected.
    """
    dialects_df = materialize(_infer_dialects(records_df))
    columns_df = _infer_columns(records_df, dialects_df, min_share)
    sorted_columns = F.sort_array(
        F.collect_list(F.struct("column_no", "top", "reading"))
    )
    files_df = columns_df.groupBy("file_name").agg(
        (~F.bool_or("top_is_value")).alias("has_header"),
        sorted_columns["top"].alias("tops"),
        sorted_columns["reading"].alias("readings"),
    )
    schemas_df = files_df.withColumn(
        "column_names", F.transform("tops", _column_name)
    ).drop("tops")
    return materialize(dialects_df.join(schemas_df, "file_name"))


def validate_inferred_records(
    records_df: DataFrame, layouts_df: DataFrame
) -> DataFrame:
    """Return each non-header record with its parsed `row` or a rejection `reason`.

    Schemas vary between files, so `row` is a variant object of typed values. The reason is
    `preamble`, `blank`, `quoting`, `field_count`, or the name of the first column that fails to parse.
    """
    values = F.col("values")
    typed_values = F.col("typed")
    column_names = F.col("column_names")
    is_header = F.col("has_header") & (F.col("record_no") == F.col("first_no"))
    split_df = _with_values(records_df, layouts_df).where(~is_header.eqNullSafe(True))
    parsed_df = with_columns_evaluated_once(
        split_df, typed=F.zip_with(values, "readings", _parse_as_variant)
    )
    first_invalid_pos = F.array_position(
        F.zip_with(
            values,
            typed_values,
            lambda value, parsed: value.isNotNull() & parsed.isNull(),
        ),
        True,
    )
    reason = case_when(
        [
            (F.col("record_no") < F.col("first_no"), "preamble"),
            (F.col("raw_text") == "", "blank"),
            (values.isNull(), "quoting"),
            (F.array_size(values) != F.col("column_count"), "field_count"),
            (
                first_invalid_pos > 0,
                F.element_at(column_names, first_invalid_pos.cast("int")),
            ),
        ]
    )
    row = F.when(
        F.col("reason").isNull(),
        F.to_variant_object(F.map_from_arrays(column_names, typed_values)),
    )
    return with_columns_evaluated_once(parsed_df, reason=reason).select(
        "file_name", "record_no", "raw_text", "reason", row.alias("row")
    )


def _infer_dialects(records_df: DataFrame) -> DataFrame:
    """Select the delimiter and quote style that give the most records the same field count in each file."""
    raw_text = F.col("raw_text")
    quoting = F.col("quoting")
    all_quote_styles = F.lit(list(QUOTE_STYLES))
    default_delimiter, *other_delimiters = csv.DELIMITERS
    delimiters = [
        F.lit(default_delimiter),
        *(
            F.when(raw_text.contains(csv.DELIMITERS[name]), name)
            for name in other_delimiters
        ),
    ]
    # Most records split identically under every quote style, so split them once and count them toward all styles.
    candidates_df = (
        records_df.where(raw_text != "")
        .withColumn(
            "is_plain", ~any_of(raw_text.contains(character) for character in "\"'\r\n")
        )
        .withColumn("delimiter", F.explode(F.array(*delimiters)))
        .where(F.col("delimiter").isNotNull())
        .withColumn(
            "quoting",
            F.explode(
                F.when(F.col("is_plain"), F.lit(["none"])).otherwise(all_quote_styles)
            ),
        )
        .where(F.col("is_plain") | ~_has_unparsed_quotes())
    )
    counts_df = (
        candidates_df.groupBy(
            "file_name",
            "delimiter",
            quoting,
            "is_plain",
            F.array_size(_fields()).alias("column_count"),
        )
        .agg(F.count("*").alias("votes"), F.min("record_no").alias("first_no"))
        .withColumn(
            "quoting",
            F.explode(
                F.when(F.col("is_plain"), all_quote_styles).otherwise(F.array(quoting))
            ),
        )
        .groupBy("file_name", "delimiter", quoting, "column_count")
        .agg(F.sum("votes").alias("votes"), F.min("first_no").alias("first_no"))
    )
    column_count = F.col("column_count")
    sort_key = F.struct(
        F.col("votes")
        * F.when(column_count > 1, 1.0).when(column_count == 1, _ONE_COLUMN_WEIGHT),
        column_count,
        -F.array_position(F.lit(list(csv.DELIMITERS)), F.col("delimiter")),
        -F.array_position(F.lit(list(QUOTE_STYLES)), F.col("quoting")),
    )
    best_dialect = F.max_by(
        F.struct("delimiter", "quoting", "column_count", "first_no"), sort_key
    )
    return (
        counts_df.groupBy("file_name")
        .agg(best_dialect.alias("best"))
        .select("file_name", "best.*")
    )


def _infer_columns(
    records_df: DataFrame, dialects_df: DataFrame, min_share: float
) -> DataFrame:
    """Return the format (`reading`), first-record value (`top`) and whether that value is typed, per file and column."""
    well_formed_df = _with_values(records_df, dialects_df).where(
        F.array_size("values") == F.col("column_count")
    )
    is_first = F.col("record_no") == F.col("first_no")
    value = F.col("value")
    cells_df = well_formed_df.select(
        "file_name",
        is_first.alias("is_first"),
        F.posexplode("values").alias("column_no", "value"),
    )
    counts_df = cells_df.groupBy(
        "file_name",
        "column_no",
        F.when(F.col("is_first"), value).alias("top"),
        matching_formats_mask(value).alias("fits"),
        lossy_formats_mask(value).alias("lossy"),
    ).count()

    format_mask = F.col("fits")
    first_value = F.col("top")
    is_header_candidate = first_value.isNotNull() & (format_mask == 0)
    value_count = F.sum(
        F.when(format_mask.isNotNull() & ~is_header_candidate, F.col("count"))
    )
    lossless_mask = format_mask.bitwiseAND(F.bitwise_not("lossy"))
    match_counts = [
        F.sum(F.when(lossless_mask.bitwiseAND(FORMAT_BITS[fmt]) > 0, F.col("count")))
        for fmt in CANDIDATE_FORMATS
    ]
    threshold = F.greatest(*match_counts, value_count * min_share)
    return counts_df.groupBy("file_name", "column_no").agg(
        case_when(
            (count >= threshold, fmt)
            for count, fmt in zip(match_counts, CANDIDATE_FORMATS)
        )
        .otherwise("string")
        .alias("reading"),
        F.max(first_value).alias("top"),
        F.bool_or(first_value.isNotNull() & ~is_header_candidate).alias("top_is_value"),
    )


def _has_unparsed_quotes() -> Column:
    """Return true if a field is clearly quoted with a character that the candidate quote style would not strip."""
    delimiter_pattern = "[" + "".join(csv.DELIMITERS.values()) + "]"
    quoted_field_patterns = {
        '"': rf'(?:\A|{delimiter_pattern})"',
        "'": rf"(?:\A|{delimiter_pattern})'[^']*+'(?:{delimiter_pattern}|\z)",
    }
    raw_text = F.col("raw_text")
    return any_of(
        ~F.col("quoting").isin(
            [
                name
                for name, quoting in QUOTE_STYLES.items()
                if quoting and quoting.quote == quote
            ]
        )
        & raw_text.contains(quote)
        & raw_text.rlike(pattern)
        for quote, pattern in quoted_field_patterns.items()
    )


def _fields() -> Column:
    raw_text = F.col("raw_text")
    delimiter = F.col("delimiter")
    return case_when(
        (F.col("quoting") == name, csv.split_record(raw_text, delimiter, quoting))
        for name, quoting in QUOTE_STYLES.items()
    )


def _with_values(records_df: DataFrame, dialects_df: DataFrame) -> DataFrame:
    def unquote(field: Column) -> Column:
        return case_when(
            (F.col("quoting") == name, csv.unquote_field(field, quoting))
            for name, quoting in QUOTE_STYLES.items()
        )

    joined_df = join_lookup(records_df, dialects_df, ["file_name"], ["record_no"])
    return with_columns_evaluated_once(
        joined_df, values=F.transform(_fields(), unquote)
    )


def _parse_as_variant(value: Column, reading: Column) -> Column:
    cases = [
        (reading == fmt, parse_as(value, fmt).cast("variant"))
        for fmt in CANDIDATE_FORMATS
    ]
    return case_when(cases).otherwise(value.cast("variant"))


def _column_name(top: Column, place: Column) -> Column:
    """Return the header value, or `column<N>` if it is missing or could collide with another column's name."""
    is_unambiguous = (F.array_position("tops", top) == place + 1) & ~text.full_match(
        top, "column[0-9]+"
    )
    return F.when(F.col("has_header") & is_unambiguous, top).otherwise(
        F.format_string("column%d", place)
    )
