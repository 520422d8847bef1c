"""Schema inspection and preflight checks across databases, using only catalog metadata.

A catalog has one row per column: `db_name`, `table_schema`, `table_name`, `ordinal_position`,
`column_name` and `data_type`. Names and types are compared exactly, without normalization.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideload.frames import materialize
from tideload.functions.columns import case_when, all_keys_not_null
from tideload.operators.joins import salted_join
from tideload.operators.sequence import with_ordered_running_aggregate
from tideload.plans.job import DEFAULT_SCHEMA_POLICY, DEFAULT_WRITE_MODE

# Built-in schemas that hold database metadata.
SYSTEM_SCHEMAS = ("information_schema", "INFORMATION_SCHEMA", "pg_catalog")

_ENDPOINT_COLUMNS = {
    "source": ("source_conn", "source_object"),
    "target": ("target_conn", "target_table"),
}


def _qualified_name() -> Column:
    return F.concat("table_schema", F.lit("."), "table_name").alias("qualified_name")


def list_tables(catalog_df: DataFrame) -> DataFrame:
    """List each database's non-system tables, numbered in name order, with their `column_count`."""
    tables_df = (
        catalog_df.where(~F.col("table_schema").isin(*SYSTEM_SCHEMAS))
        .groupBy("db_name", _qualified_name())
        .agg(F.count("*").alias("column_count"))
    )
    numbered_df = with_ordered_running_aggregate(
        tables_df, ["db_name"], "qualified_name", F.sum, F.lit(1), "list_no"
    )
    return numbered_df.select("db_name", "qualified_name", "list_no", "column_count")


def find_schema_differences(jobs_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Return columns that are missing on one side or differ in type, for jobs whose source and target both exist."""
    source_type = F.col("source_data_type")
    target_type = F.col("target_data_type")
    job_window = Window.partitionBy("job_name")
    both_exist = (F.count(source_type).over(job_window) > 0) & (
        F.count(target_type).over(job_window) > 0
    )
    difference = case_when(
        [
            (target_type.isNull(), "missing_in_target"),
            (source_type.isNull(), "only_in_target"),
            (source_type != target_type, "type_differs"),
        ]
    )
    return (
        _align_source_target_columns(jobs_df, catalog_df)
        .select(
            "job_name",
            "column_name",
            F.when(both_exist, difference).alias("difference"),
            source_type,
            target_type,
        )
        .where(F.col("difference").isNotNull())
    )


def run_preflight_checks(jobs_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Return the schema `policy`, target `missing_columns` and expected `outcome` for each table-to-table job."""
    settings_df = jobs_df.withColumns(
        {
            "policy": F.coalesce(
                "run_evolution", "schema_evolution", F.lit(DEFAULT_SCHEMA_POLICY)
            ),
            "needs_target": F.coalesce("write_mode", F.lit(DEFAULT_WRITE_MODE)).isin(
                "append", "upsert"
            ),
        }
    )
    has_source = F.count("source_data_type") > 0
    has_target = F.count("target_data_type") > 0
    source_only = F.collect_list(
        F.when(
            F.col("target_data_type").isNull(),
            F.struct("source_position", "column_name"),
        )
    )
    missing_columns = F.when(
        has_source & has_target, F.sort_array(source_only)["column_name"]
    ).otherwise(F.array())
    outcome = case_when(
        [
            (~has_source, "no_source"),
            (~has_target & F.col("needs_target"), "no_target"),
            (~has_target, "create"),
            (F.array_size(missing_columns) == 0, "proceed"),
            (F.col("policy") == "evolve", "evolve"),
        ]
    ).otherwise("abort")
    return (
        _align_source_target_columns(settings_df, catalog_df, "policy", "needs_target")
        .groupBy("job_name", "policy", "needs_target")
        .agg(missing_columns.alias("missing_columns"), outcome.alias("outcome"))
        .drop("needs_target")
    )


def find_missing_key_columns(jobs_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Return the `setting` and `column_name` of each configured key missing from a job's existing source table."""
    table_keys = ["db_name", "qualified_name"]
    key_settings = F.create_map(
        F.lit("incremental_key"),
        F.array("incremental_key"),
        F.lit("unique_key"),
        F.split("unique_key", ","),
    )
    required_df = (
        jobs_df.where(F.col("source_query").isNull())
        .withColumnsRenamed(dict(zip(_ENDPOINT_COLUMNS["source"], table_keys)))
        .select(
            "job_name", *table_keys, F.explode(key_settings).alias("setting", "names")
        )
        .select(
            "job_name",
            *table_keys,
            "setting",
            F.explode(F.array_distinct("names")).alias("column_name"),
        )
        .where(all_keys_not_null(table_keys) & (F.col("column_name") != ""))
    )
    columns_df = catalog_df.select(
        "db_name", _qualified_name(), "column_name", "data_type"
    )
    unmatched_df = salted_join(
        required_df, columns_df, [*table_keys, "column_name"], ["job_name"], "left"
    ).where("data_type IS NULL")
    missing_df = salted_join(
        materialize(unmatched_df),
        columns_df.select(*table_keys).distinct(),
        table_keys,
        ["job_name"],
    )
    return missing_df.select("job_name", "setting", "column_name")


def _align_source_target_columns(
    jobs_df: DataFrame, catalog_df: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Return one row per job and column name with its source and target types. A missing table yields a null name.

    The catalog is scanned once for both sides. Rows are then partitioned by job, so each key holds at most
    the columns of two tables, regardless of how many jobs share a table.
    """
    endpoints = [
        F.struct(
            F.lit(side).alias("side"),
            F.col(conn).alias("db_name"),
            F.col(table).alias("qualified_name"),
        )
        for side, (conn, table) in _ENDPOINT_COLUMNS.items()
    ]
    table_jobs_df = jobs_df.where(
        F.col("source_query").isNull()
        & all_keys_not_null(_ENDPOINT_COLUMNS["source"] + _ENDPOINT_COLUMNS["target"])
    )
    columns_df = catalog_df.select(
        "db_name", _qualified_name(), "column_name", "data_type", "ordinal_position"
    )

    def get_side_value(side: str, col_name: str) -> Column:
        return F.min(F.when(F.col("side") == side, F.col(col_name)))

    tables_df = table_jobs_df.select(
        "job_name", *passthrough_cols, F.inline(F.array(*endpoints))
    )
    return (
        salted_join(
            tables_df, columns_df, ["db_name", "qualified_name"], ["job_name"], "left"
        )
        .repartition("job_name")
        .groupBy("job_name", *passthrough_cols, "column_name")
        .agg(
            get_side_value("source", "data_type").alias("source_data_type"),
            get_side_value("target", "data_type").alias("target_data_type"),
            get_side_value("source", "ordinal_position").alias("source_position"),
        )
    )
