"""Data profiling queries for the service's source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tideload.functions.sketches import QUARTILES
from tideload.operators import profile, quantiles
from tideload.plans.running_profile import RunningProfile
from tideload.queries.service import Workspace, table

LINE_MEASURES = ("l_quantity", "l_extendedprice", "l_discount", "l_tax")
MONITORED_COLUMNS = ("id", "tenant", "val", "amount", "updated_at")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each change feed column: type, min/max, distinct count, mean, stddev, quartiles and null percentage."""
    stat_columns = (
        "min_value",
        "max_value",
        "approx_unique",
        "mean",
        "std",
        *QUARTILES,
        "row_count",
        "null_percentage",
    )
    return profile.summarize(table(spark, data_dir, "change_feed")).select(
        "column_name", "column_type", *stat_columns
    )


def wide_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the wide usage table, which has more than 100 columns."""
    count_columns = ("row_count", "null_count", "approx_unique")
    summary_df = profile.summarize(table(spark, data_dir, "usage_wide"))
    return summary_df.select(
        "column_name",
        *count_columns,
        *_numeric_min_max_columns(),
        "mean",
        "std",
        *QUARTILES,
    )


NUMERIC_STATS_SQL = "UNION ALL".join(f"""
    SELECT '{name}' AS column_name, count(*) AS value_count, min({name})::DOUBLE AS min_value,
           max({name})::DOUBLE AS max_value, avg({name}) AS mean, stddev_samp({name}) AS std
    FROM typed_rows WHERE isfinite({name}::DOUBLE)
    """ for name in ("id", "int_col", "float_col"))


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact min, max, mean and standard deviation of each numeric column in `typed_rows`."""
    df = table(spark, data_dir, "typed_rows")
    numeric_df = df.select(
        *[field.name for field in df.schema if isinstance(field.dataType, NumericType)]
    )
    return profile.summarize(numeric_df).select(
        "column_name", "value_count", *_numeric_min_max_columns(), "mean", "std"
    )


def _numeric_min_max_columns() -> list:
    return [F.col(f"{stat}_number").alias(f"{stat}_value") for stat in ("min", "max")]


QUARTILES_SQL = "UNION ALL".join(f"""
    SELECT '{name}' AS column_name, count(*) AS value_count, quantile_cont({name}, 0.25) AS q25,
           quantile_cont({name}, 0.5) AS q50, quantile_cont({name}, 0.75) AS q75
    FROM lineitem WHERE isfinite({name})
    """ for name in LINE_MEASURES)


def exact_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles for the four measure columns in `lineitem`."""
    return quantiles.exact_quartiles(table(spark, data_dir, "lineitem"), LINE_MEASURES)


NULL_COUNTS_SQL = """
    WITH layout AS (
        SELECT column_name, CAST(row_number() OVER () AS INT) AS column_no, CASE column_type
            WHEN 'VARCHAR' THEN 'string'
            WHEN 'INTEGER' THEN 'int'
            WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
            WHEN 'VARCHAR[]' THEN 'array<string>'
            WHEN 'STRUCT(model VARCHAR, ports INTEGER)' THEN 'struct<model:string,ports:int>'
            ELSE lower(column_type)
        END AS column_type
        FROM (DESCRIBE subscriber_updates)
    ),
    filled AS (
        UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM subscriber_updates)
        ON COLUMNS(* EXCLUDE (row_count)) INTO NAME column_name VALUE filled
    )
    SELECT layout.*, row_count, row_count - filled AS null_count,
           CAST((20000 * null_count + row_count) // nullif(2 * row_count, 0) * 0.01 AS DECIMAL(9, 2)) AS null_percentage
    FROM layout JOIN filled USING (column_name)
"""


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the schema of `subscriber_updates`, including nested types, with null statistics for each column."""
    return profile.count_nulls(table(spark, data_dir, "subscriber_updates"))


COUNTS_BY_DELIVERY_SQL = "UNION ALL".join(f"""
    SELECT delivery, '{name}' AS column_name, count(*) AS row_count, count(DISTINCT {name}) AS distinct_count,
           CAST((20000 * (count(*) - count({name})) + count(*)) // (2 * count(*)) * 0.01 AS DECIMAL(9, 2))
               AS null_percentage
    FROM change_feed GROUP BY delivery
    """ for name in MONITORED_COLUMNS)

DRIFT_SQL = f"""
    SELECT *, CAST(
        null_percentage - lag(null_percentage) OVER (PARTITION BY column_name ORDER BY delivery) AS DECIMAL(9, 2)
    ) AS null_change
    FROM ({COUNTS_BY_DELIVERY_SQL})
"""


def profile_drift_by_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track distinct counts and null percentages across consecutive deliveries to detect source data drift."""
    return profile.compute_drift(
        table(spark, data_dir, "change_feed"), "delivery", MONITORED_COLUMNS
    )


def cumulative_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's cumulative profile as of each delivery by merging stored per-delivery summaries.

    The summaries are updated twice; the second update reads only the new deliveries.
    """
    feed_df = table(spark, data_dir, "change_feed")
    running_profile = RunningProfile(
        spark,
        Workspace(spark, "summaries").path("summaries"),
        "delivery",
        "id",
        "amount",
    )
    running_profile.update(feed_df.where("delivery <= 8"))
    running_profile.update(feed_df)
    return running_profile.cumulative().withColumnRenamed("approx_keys", "approx_ids")


def frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the `id`, `tenant` and `val` values that each occur in at least 0.1% of change feed rows."""
    return profile.find_frequent_values(
        table(spark, data_dir, "change_feed"), ["id", "tenant", "val"], share=0.001
    )
