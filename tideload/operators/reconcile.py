"""Source-to-target reconciliation.

Values are compared directly rather than by hash, after casting both sides to their wider type: null
equals only null, NaN equals NaN, and a date equals only the timestamp at midnight on that date.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideload.functions.columns import column, case_when, all_keys_not_null
from tideload.operators.joins import salted_join
from tideload.operators.schema import conform_to_schema, merge_schemas


def compare_daily_counts(
    source_df: DataFrame, target_df: DataFrame, time_column: str
) -> DataFrame:
    """Compare source and target row counts per day of `time_column`. Nulls form their own group."""

    def select_days(df: DataFrame, is_source: bool) -> DataFrame:
        return df.select(
            column(time_column).cast("date").alias("row_day"),
            F.lit(is_source).alias("is_source"),
        )

    is_source = F.col("is_source")
    return (
        select_days(source_df, True)
        .unionByName(select_days(target_df, False))
        .groupBy("row_day")
        .agg(
            F.count_if(is_source).alias("source_rows"),
            F.count_if(~is_source).alias("target_rows"),
        )
        .withColumn("counts_match", F.col("source_rows") == F.col("target_rows"))
    )


def find_row_mismatches(
    source_df: DataFrame, target_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return keys that are `missing`, `extra`, `repeated` or `changed` in the target. Source keys must be unique."""
    expected_df, actual_df = _pack_for_comparison(source_df, target_df, keys)
    per_key_df = actual_df.groupBy(*map(column, keys)).agg(
        F.count("*").alias("target_rows"), F.first("found").alias("found")
    )
    mismatch_type = case_when(
        [
            (F.col("found").isNull(), "missing"),
            (F.col("expected").isNull(), "extra"),
            (F.col("target_rows") > 1, "repeated"),
            (F.col("expected") != F.col("found"), "changed"),
        ]
    )
    return (
        expected_df.join(per_key_df, list(keys), "full")
        .select(
            *map(column, keys),
            mismatch_type.alias("problem"),
            F.zeroifnull("target_rows").alias("target_rows"),
        )
        .where(F.col("problem").isNotNull())
    )


def find_column_differences(
    source_df: DataFrame, target_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count per-column differences between source and target rows with the same key."""
    expected_df, actual_df = _pack_for_comparison(source_df, target_df, keys)
    joined_df = salted_join(
        actual_df.where(all_keys_not_null(keys)), expected_df, keys, ["found"]
    )

    def count_differences(name: str) -> Column:
        source_value = F.col("expected")[name]
        target_value = F.col("found")[name]
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("compared"),
            F.count_if(source_value.isNotNull() & target_value.isNull()).alias(
                "became_null"
            ),
            F.count_if(source_value.isNull() & target_value.isNotNull()).alias(
                "became_filled"
            ),
            F.count_if(source_value != target_value).alias("changed"),
        )

    value_columns = expected_df.schema["expected"].dataType.names
    return joined_df.agg(
        F.array(*map(count_differences, value_columns)).alias("columns")
    ).select(F.inline("columns"))


def _pack_for_comparison(
    source_df: DataFrame, target_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return each side's keys plus a struct of the non-key columns: `expected` (source) or `found` (target)."""
    merged_schema = merge_schemas(source_df.schema, target_df.schema).layout
    values = F.struct(*[column(name) for name in source_df.columns if name not in keys])
    return (
        conform_to_schema(source_df, merged_schema).select(
            *map(column, keys), values.alias("expected")
        ),
        conform_to_schema(target_df, merged_schema).select(
            *map(column, keys), values.alias("found")
        ),
    )
