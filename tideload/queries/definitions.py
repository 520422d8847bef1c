"""Validation and lineage reports based on the service's job definitions and database catalogs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tideload.operators import catalogs, job_checks, lineage
from tideload.plans.connections import check_job_connections
from tideload.queries.service import table

DEFINITION_PROBLEMS_SQL = """
    WITH jobs AS (SELECT coalesce(COLUMNS(* EXCLUDE (sample_rows)), ''), sample_rows FROM load_jobs),
    problems AS (
        SELECT job_name, unnest([
            if(source_type NOT IN ('parquet', 'csv', 'postgres', 'snowflake'), 'source_type', NULL),
            if(target_type NOT IN ('parquet', 'csv', 'postgres', 'snowflake'), 'target_type', NULL),
            if(source_type IN ('parquet', 'csv') AND source_path = ''
               OR source_type IN ('postgres', 'snowflake') AND '' IN (source_conn, source_object || source_query),
               'source_location', NULL),
            if(target_type IN ('parquet', 'csv') AND target_path = ''
               OR target_type IN ('postgres', 'snowflake') AND '' IN (target_conn, target_table),
               'target_location', NULL),
            if(regexp_matches(source_object || target_table || replace(unique_key, ',', ''), '[^A-Za-z0-9_.]'),
               'identifier', NULL),
            if(write_mode NOT IN ('', 'overwrite', 'append', 'upsert'), 'write_mode', NULL),
            if(write_mode = 'upsert' AND unique_key = '', 'unique_key', NULL),
            if(NOT list_has_all(['', 'ignore', 'fail', 'evolve'], [schema_evolution, run_evolution]), 'policy', NULL),
            if(sample_rows NOT BETWEEN 1 AND 100000, 'sample_rows', NULL)
        ]) AS problem
        FROM jobs
    )
    FROM problems WHERE problem IS NOT NULL
"""


def job_definition_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all validation errors for each job definition."""
    return job_checks.validate_definitions(table(spark, data_dir, "load_jobs"))


SHARED_TARGETS_SQL = """
    WITH writes AS (
        SELECT if(target_type IN ('parquet', 'csv'), NULL, target_conn) AS target_conn,
               if(target_type IN ('parquet', 'csv'), target_path, target_table) AS target_name,
               coalesce(nullif(write_mode, ''), 'append') AS mode,
               list_sort(string_split(nullif(unique_key, ''), ',')) AS key_columns
        FROM load_jobs j
        WHERE target_type IN ('parquet', 'csv') OR target_type IN ('postgres', 'snowflake') AND j.target_conn <> ''
    )
    SELECT target_conn, target_name, count(*) AS writers, CASE
        WHEN 'overwrite' IN list(mode) THEN 'overwritten'
        WHEN count(DISTINCT key_columns) FILTER (mode = 'upsert') > 1 THEN 'different_keys'
        WHEN list_has_all(list(mode), ['append', 'upsert']) THEN 'appended_and_upserted'
    END AS conflict
    FROM writes
    WHERE target_name <> ''
    GROUP BY target_conn, target_name
    HAVING writers > 1
"""


def target_write_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return targets written by multiple jobs, with any conflict between their write modes or upsert keys."""
    return job_checks.find_write_conflicts(table(spark, data_dir, "load_jobs"))


MISSING_KEY_COLUMNS_SQL = """
    WITH wanted AS (
        SELECT job_name, 'incremental_key' AS setting, incremental_key AS column_name FROM load_jobs
        UNION SELECT job_name, 'unique_key', unnest(string_split(unique_key, ',')) FROM load_jobs
    ),
    offered AS (
        SELECT job_name, column_name
        FROM load_jobs JOIN catalog_columns
             ON db_name = source_conn AND table_schema || '.' || table_name = source_object
        WHERE source_query IS NULL
    )
    FROM wanted SEMI JOIN offered USING (job_name) ANTI JOIN offered found USING (job_name, column_name)
    WHERE column_name <> ''
"""


def job_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incremental and unique key columns that are missing from each job's source table."""
    return catalogs.find_missing_key_columns(
        table(spark, data_dir, "load_jobs"), table(spark, data_dir, "catalog_columns")
    )


JOB_DEPENDENCIES_SQL = """
    SELECT a.job_name AS earlier, b.job_name AS later
    FROM load_jobs a JOIN load_jobs b ON b.source_path = nullif(a.target_path, '') AND a.job_name <> b.job_name
    UNION
    SELECT a.job_name, b.job_name
    FROM load_jobs a JOIN load_jobs b ON b.source_conn = nullif(a.target_conn, '')
         AND b.source_object = nullif(a.target_table, '') AND a.job_name <> b.job_name
"""

JOB_WAVES_SQL = f"""
    WITH RECURSIVE links AS ({JOB_DEPENDENCIES_SQL}),
    chains AS (FROM links UNION SELECT c.earlier, l.later FROM chains c JOIN links l ON l.earlier = c.later),
    stuck AS (SELECT later FROM chains WHERE earlier IN (SELECT earlier FROM chains WHERE earlier = later)),
    depths(job_name, depth) AS (
        SELECT job_name, 1 FROM load_jobs WHERE job_name NOT IN (FROM stuck)
        UNION
        SELECT later, depth + 1 FROM depths JOIN links ON earlier = job_name WHERE later NOT IN (FROM stuck)
    )
    SELECT job_name, (SELECT count(*) FROM links WHERE later = j.job_name) AS upstream_jobs,
           (SELECT max(depth) FROM depths d WHERE d.job_name = j.job_name) AS wave
    FROM load_jobs j
"""


def job_run_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each job a topological level (`wave`) so that it runs after all jobs that write its source."""
    return lineage.compute_run_order(table(spark, data_dir, "load_jobs"))


STALE_JOBS_SQL = f"""
    WITH RECURSIVE links AS ({JOB_DEPENDENCIES_SQL}),
    last_runs AS (FROM run_history QUALIFY finished_at = max(finished_at) OVER (PARTITION BY job_name)),
    reached(job_name, failed_job, hops) USING KEY (job_name, failed_job) AS (
        SELECT job_name, job_name, 0 FROM load_jobs
        WHERE job_name IN (SELECT job_name FROM last_runs WHERE status <> 'SUCCESS')
        UNION ALL
        SELECT later, r.failed_job, hops + 1
        FROM reached r JOIN links ON earlier = r.job_name
        WHERE NOT EXISTS (FROM recurring.reached seen WHERE seen.job_name = later AND seen.failed_job = r.failed_job)
    )
    SELECT job_name, hops, failed_job FROM reached
    QUALIFY row_number() OVER (PARTITION BY job_name ORDER BY hops, failed_job) = 1
"""


def failed_job_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return jobs whose data is stale because their latest run, or that of an upstream job, failed."""
    return lineage.compute_failure_impact(
        table(spark, data_dir, "load_jobs"), table(spark, data_dir, "run_history")
    )


AVAILABLE_TABLES_SQL = """
    SELECT db_name, table_schema || '.' || table_name AS qualified_name,
           row_number() OVER (PARTITION BY db_name ORDER BY qualified_name) AS list_no, count(*) AS column_count
    FROM catalog_columns
    WHERE table_schema NOT IN ('information_schema', 'INFORMATION_SCHEMA', 'pg_catalog')
    GROUP BY db_name, qualified_name
"""


def list_database_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tables available as sources and targets in each database, numbered in name order."""
    return catalogs.list_tables(table(spark, data_dir, "catalog_columns"))


JOB_COLUMNS_SQL = """
    WITH jobs AS (
        FROM load_jobs
        WHERE source_query IS NULL AND (source_conn || source_object || target_conn || target_table) IS NOT NULL
    ),
    s AS (
        SELECT job_name, c.* FROM jobs
        JOIN catalog_columns c ON db_name = source_conn AND table_schema || '.' || table_name = source_object
    ),
    t AS (
        SELECT job_name, c.* FROM jobs
        JOIN catalog_columns c ON db_name = target_conn AND table_schema || '.' || table_name = target_table
    )
"""

SCHEMA_DIFFERENCES_SQL = f"""
    {JOB_COLUMNS_SQL}
    SELECT job_name, column_name, CASE
        WHEN t.data_type IS NULL THEN 'missing_in_target'
        WHEN s.data_type IS NULL THEN 'only_in_target'
        ELSE 'type_differs'
    END AS difference, s.data_type AS source_data_type, t.data_type AS target_data_type
    FROM s FULL JOIN t USING (job_name, column_name)
    WHERE s.data_type IS DISTINCT FROM t.data_type
      AND job_name IN (SELECT job_name FROM s INTERSECT SELECT job_name FROM t)
"""


def catalog_schema_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the differences between the source and target schemas of each table-to-table job."""
    return catalogs.find_schema_differences(
        table(spark, data_dir, "load_jobs"), table(spark, data_dir, "catalog_columns")
    )


PREDICTED_OUTCOMES_SQL = f"""
    {JOB_COLUMNS_SQL},
    lacking AS (
        SELECT job_name, list(column_name ORDER BY ordinal_position, column_name) AS names
        FROM s ANTI JOIN t USING (job_name, column_name)
        WHERE job_name IN (SELECT job_name FROM t)
        GROUP BY job_name
    )
    SELECT job_name, coalesce(run_evolution, schema_evolution, 'ignore') AS policy,
           coalesce(names, []) AS missing_columns,
           CASE
               WHEN job_name NOT IN (SELECT job_name FROM s) THEN 'no_source'
               WHEN job_name NOT IN (SELECT job_name FROM t)
                   THEN if(write_mode NOT IN ('append', 'upsert'), 'create', 'no_target')
               WHEN names IS NULL THEN 'proceed'
               WHEN policy = 'evolve' THEN 'evolve'
               ELSE 'abort'
           END AS outcome
    FROM jobs LEFT JOIN lacking USING (job_name)
"""


def schema_preflight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whether each table-to-table job would proceed, create its target, evolve the target schema or abort."""
    return catalogs.run_preflight_checks(
        table(spark, data_dir, "load_jobs"), table(spark, data_dir, "catalog_columns")
    )


def connection_test(
    spark: SparkSession, data_dir: str, connections: Mapping[str, str] | None = None
) -> DataFrame:
    """Test the jobs' database connections and classify any errors. `connections` maps each name to its conn setting."""
    return check_job_connections(table(spark, data_dir, "load_jobs"), connections or {})
