"""Connection-level operations: test connectivity and extract all tables."""

from __future__ import annotations

import re
from collections.abc import Mapping
from typing import Any, NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideload.databases import connect
from tideload.databases.dialects import Postgres, Snowflake
from tideload.databases.jdbc import MISSING_DRIVER, has_driver
from tideload.errors import ConnectionFailed, InvalidJob
from tideload.frames import create_local_df
from tideload.plans.chained import ChainResult, run_jobs
from tideload.plans.job import DATABASE_TYPES, Job, RunOptions, Source, Target
from tideload.plans.parallel import parallel_map


class ConnectionTestResult(NamedTuple):
    """Result of a connection test. `outcome` is `ok` or a `ConnectionFailed.fault` value."""

    outcome: str
    detail: str | None = None


def check_connection(
    spark: SparkSession, database_type: str, conn: str
) -> ConnectionTestResult:
    """Test connectivity by opening and closing a connection, without accessing any table."""
    try:
        connect(spark, database_type, conn).check_connection()
    except ConnectionFailed as error:
        return ConnectionTestResult(error.fault, str(error))
    except InvalidJob as error:
        return ConnectionTestResult("other", str(error))
    return ConnectionTestResult("ok")


def check_job_connections(
    jobs_df: DataFrame, connections: Mapping[str, str]
) -> DataFrame:
    """Return `jobs`, `outcome` and `detail` for each `database_type` and `conn_name` in the job definitions.

    `connections` maps connection names to conn settings; each one in use is tested once. Unconfigured names are
    never tried: they are reported as a missing driver if the JDBC driver is absent, and as unconfigured otherwise.
    """
    spark = jobs_df.sparkSession
    join_keys = ["database_type", "conn_name"]
    endpoints = [
        F.struct(
            F.col(f"{side}_type").alias("database_type"),
            F.col(f"{side}_conn").alias("conn_name"),
        )
        for side in ("source", "target")
    ]
    usage_df = (
        jobs_df.select(F.inline(F.array_distinct(F.array(*endpoints))))
        .where(
            F.col("database_type").isin(*DATABASE_TYPES) & (F.col("conn_name") != "")
        )
        .groupBy(*join_keys)
        .agg(F.count("*").alias("jobs"))
    )
    configured = (
        usage_df.where(F.col("conn_name").isin(*connections))
        .select(*join_keys)
        .collect()
    )
    results = parallel_map(
        spark,
        lambda row: (*row, *check_connection(spark, row[0], connections[row[1]])),
        configured,
    )
    results = create_local_df(
        spark,
        results,
        "database_type string, conn_name string, outcome string, detail string",
    )

    dialects = {"postgres": Postgres, "snowflake": Snowflake}
    lacks_driver = F.col("database_type").isin(
        [name for name in dialects if not has_driver(spark, dialects[name]())]
    )
    outcome = F.when(lacks_driver, MISSING_DRIVER).otherwise("other")
    detail = F.when(lacks_driver, "The JDBC jar is not on the class path").otherwise(
        "No conn is set for this name"
    )
    return usage_df.join(F.broadcast(results), join_keys, "left").withColumns(
        {
            "outcome": F.coalesce("outcome", outcome),
            "detail": F.nvl2("outcome", "detail", detail),
        }
    )


def extract_all_tables(
    spark: SparkSession,
    database_type: str,
    conn: str,
    output_dir: str,
    state_dir: str | None = None,
    **overrides: Any,
) -> tuple[dict[str, Target], ChainResult]:
    """Extract each non-system table to its own Parquet target under `output_dir`, overwriting existing data.

    Returns the targets and run results, both keyed by `schema.table`. A failed table does not block the others.
    """
    database = connect(spark, database_type, conn)
    database.check_connection()
    jobs = []
    for schema, table in database.table_names():
        name = f"{schema}.{table}"
        if re.fullmatch(
            r"[A-Za-z_]\w*\.[A-Za-z_]\w*", name, re.ASCII
        ) and database.is_named_unquoted(name):
            source = Source(database_type, conn=conn, object=name)
        else:
            source = Source(
                database_type,
                conn=conn,
                query=f"SELECT * FROM {database.quoted_name(schema, table)}",
            )
        target = Target(
            "parquet", f"{output_dir}/{quote(name, safe='')}.parquet", mode="overwrite"
        )
        jobs.append(Job(name, source, target, RunOptions(sample_data=False)))
    return {job.name: job.target for job in jobs}, run_jobs(
        spark, jobs, state_dir, **overrides
    )
