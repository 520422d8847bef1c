"""Run a user-supplied SQL query as a source."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tideload.functions.columns import quoted


def as_subquery(query: str) -> str:
    """Wrap the query as an aliased subquery. DDL and DML are invalid there, which keeps the source read-only."""
    return f"(\n{query.strip().rstrip(';')}\n) source_query"


def run_query(
    spark: SparkSession, query: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Run a Spark SQL query with `tables` exposed as named CTEs, leaving the session's own views unchanged."""
    select_sql = f"SELECT * FROM {as_subquery(query)}"
    if not tables:
        return spark.sql(select_sql)
    input_dfs = {f"input_{index}": df for index, df in enumerate(tables.values())}
    ctes = ", ".join(
        f"{quoted(name)} AS (SELECT * FROM {{{placeholder}}})"
        for name, placeholder in zip(tables, input_dfs)
    )
    return spark.sql(
        f"WITH {ctes} " + select_sql.replace("{", "{{").replace("}", "}}"), **input_dfs
    )
