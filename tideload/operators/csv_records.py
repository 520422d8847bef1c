"""Parse mixed-dialect CSV files from records with `file_name`, `record_no` and `raw_text` columns.

A file's dialect is detected from its first record: the most frequent delimiter is used, and the record is a header
if it contains no digits. Each record is then split independently, strictly following RFC 4180, so a malformed quote
affects only that record. A file's records never need to be collected into a single partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tideload.frames import with_columns_evaluated_once
from tideload.functions import csv, text
from tideload.functions.columns import case_when
from tideload.operators.joins import join_lookup


def split_records(records_df: DataFrame) -> DataFrame:
    """Add each file's `delimiter`, `has_header` and `column_count`, and each record's `is_header` and `fields`."""
    first_record = F.min(F.struct("record_no", "raw_text"))
    raw_text = F.col("raw_text")
    fields = csv.split_record(raw_text, F.col("delimiter"))
    dialects_df = (
        records_df.groupBy("file_name")
        .agg(
            first_record["record_no"].alias("first_no"),
            first_record["raw_text"].alias("raw_text"),
        )
        .withColumn("delimiter", csv.most_frequent_delimiter(raw_text))
        .withColumns(
            {
                "has_header": ~raw_text.rlike("[0-9]"),
                "column_count": F.array_size(fields),
            }
        )
        .drop("raw_text")
    )
    joined_df = join_lookup(records_df, dialects_df, ["file_name"], ["record_no"])
    is_header = F.col("has_header") & (F.col("record_no") == F.col("first_no"))
    return with_columns_evaluated_once(
        joined_df.withColumn("is_header", is_header), fields=fields
    )


def detect_file_dialects(records_df: DataFrame) -> DataFrame:
    """Return each file's dialect, column count, data record count and malformed record count."""
    is_data = ~F.col("is_header")
    is_well_formed = (F.array_size("fields") == F.col("column_count")).eqNullSafe(True)
    return (
        split_records(records_df)
        .groupBy("file_name", "delimiter", "has_header", "column_count")
        .agg(
            F.count_if(is_data).alias("data_records"),
            F.count_if(is_data & ~is_well_formed).alias("ragged_records"),
        )
    )


def infer_column_types(records_df: DataFrame) -> DataFrame:
    """Infer each column's name and the narrowest type compatible with all well-formed records in its file."""
    well_formed_df = split_records(records_df).where(
        F.array_size("fields") == F.col("column_count")
    )
    cells_df = well_formed_df.select(
        "file_name",
        "has_header",
        "is_header",
        F.posexplode("fields").alias("column_no", "field"),
    )
    is_header = F.col("is_header")
    value = F.col("value")
    column_name = F.when(F.col("has_header"), F.max("heading")).otherwise(
        F.format_string("column%d", "column_no")
    )
    type_name = F.replace(text.narrowest_type(F.bit_and("types")), F.lit("_ntz"))
    # Grouping by the header value keeps strings out of the first aggregation's buffers, so it stays a hash aggregate.
    return (
        cells_df.withColumn("value", csv.unquote_field(F.col("field")))
        .groupBy(
            "file_name",
            "has_header",
            "column_no",
            F.when(is_header, value).alias("heading"),
        )
        .agg(
            F.bit_and(F.when(~is_header, text.matching_types_mask(value))).alias(
                "types"
            )
        )
        .groupBy("file_name", "has_header", "column_no")
        .agg(column_name.alias("column_name"), type_name.alias("column_type"))
        .drop("has_header")
    )


def validate_records(records_df: DataFrame, schema: StructType) -> DataFrame:
    """Validate data records against `schema`, returning each with its typed `row` and any rejection `reason`.

    The reason is `quoting`, `field_count`, or the name of the first column that fails to parse.
    """
    fields = F.col("fields")
    indices = range(len(schema))
    text_cols, value_cols = (
        [F.col(f"{prefix}_{i}") for i in indices] for prefix in ("text", "value")
    )
    split_df = split_records(records_df).where(~F.col("is_header"))
    unquoted_df = split_df.withColumns(
        {f"text_{i}": csv.unquote_field(F.get(fields, i)) for i in indices}
    )
    parsed_df = with_columns_evaluated_once(
        unquoted_df,
        **{
            f"value_{i}": text.parse(text_cols[i], schema[i].dataType.simpleString())
            for i in indices
        },
    )
    reason = case_when(
        [
            (fields.isNull(), "quoting"),
            (F.array_size(fields) != len(schema), "field_count"),
            *(
                (text_cols[i].isNotNull() & value_cols[i].isNull(), schema[i].name)
                for i in indices
            ),
        ]
    )
    row = F.struct(
        *[value.alias(name) for value, name in zip(value_cols, schema.names)]
    )
    return parsed_df.select(
        "file_name", "record_no", "raw_text", reason.alias("reason"), row.alias("row")
    )


def accepted(validated_df: DataFrame) -> DataFrame:
    """Return `file_name`, `record_no` and the parsed values of records that passed validation."""
    row_selector = (
        "row.*"
        if isinstance(validated_df.schema["row"].dataType, StructType)
        else "row"
    )
    return validated_df.where(F.col("reason").isNull()).select(
        "file_name", "record_no", row_selector
    )


def rejected(validated_df: DataFrame) -> DataFrame:
    return validated_df.where(F.col("reason").isNotNull()).select(
        "file_name", "record_no", "reason", "raw_text"
    )
