"""Source-to-target reconciliation of `typed_rows` and its loaded copy, `typed_copy`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tideload.operators import reconcile
from tideload.queries.service import table

_COMPARED_COLUMNS = (
    "int_col",
    "float_col",
    "string_col",
    "bool_col",
    "timestamp_col",
    "date_col",
)

DAILY_COUNTS_SQL = """
    WITH s AS (SELECT timestamp_col::DATE AS row_day, count(*) AS n FROM typed_rows GROUP BY row_day),
    t AS (SELECT timestamp_col::DATE AS row_day, count(*) AS n FROM typed_copy GROUP BY row_day)
    SELECT coalesce(s.row_day, t.row_day) AS row_day, coalesce(s.n, 0) AS source_rows, coalesce(t.n, 0) AS target_rows,
           source_rows = target_rows AS counts_match
    FROM s FULL JOIN t ON s.row_day IS NOT DISTINCT FROM t.row_day
"""


def reconcile_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily row counts between source and target to find the days that need reloading."""
    return reconcile.compare_daily_counts(
        *_read_source_and_copy(spark, data_dir), "timestamp_col"
    )


ROW_MISMATCHES_SQL = f"""
    SELECT coalesce(s.id, t.id) AS id, CASE
        WHEN count(t.present) = 0 THEN 'missing'
        WHEN count(s.id) = 0 THEN 'extra'
        WHEN count(t.present) > 1 THEN 'repeated'
        WHEN bool_or({" OR ".join(f"s.{name} IS DISTINCT FROM t.{name}" for name in _COMPARED_COLUMNS)}) THEN 'changed'
    END AS problem, count(t.present) AS target_rows
    FROM typed_rows s FULL JOIN (SELECT *, true AS present FROM typed_copy) t ON s.id = t.id
    GROUP BY coalesce(s.id, t.id)
    HAVING problem IS NOT NULL
"""


def reconcile_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of rows that are missing, extra, duplicated or changed in the target."""
    return reconcile.find_row_mismatches(
        *_read_source_and_copy(spark, data_dir), ["id"]
    )


COLUMN_DIFFERENCES_SQL = "UNION ALL".join(f"""
    SELECT '{name}' AS column_name, count(*) AS compared,
           count(*) FILTER (s.{name} IS NOT NULL AND t.{name} IS NULL) AS became_null,
           count(*) FILTER (s.{name} IS NULL AND t.{name} IS NOT NULL) AS became_filled,
           count(*) FILTER (s.{name} <> t.{name}) AS changed
    FROM typed_rows s JOIN typed_copy t USING (id)
    """ for name in _COMPARED_COLUMNS)


def reconcile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each column that became null, became non-null or changed from source to target."""
    return reconcile.find_column_differences(
        *_read_source_and_copy(spark, data_dir), ["id"]
    )


def _read_source_and_copy(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return table(spark, data_dir, "typed_rows"), table(spark, data_dir, "typed_copy")
