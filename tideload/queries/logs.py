"""Reports on the service's log files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tideload import open_target
from tideload.operators import logs
from tideload.queries.service import Workspace, table

SEARCHES = (
    logs.Search("ERROR", "TimeOut"),
    logs.Search(logs.ALL_LEVELS, "stage WRITE"),
)

PARSED_LINES_SQL = """
    WITH split AS (SELECT *, string_split(line_text, ' | ') AS parts FROM log_lines),
    lines AS (
        SELECT log_file, line_no, line_text, TRY_CAST(parts[1] AS TIMESTAMP) AS logged_at,
               trim(parts[2], ' ') AS log_level, parts[3] AS logger,
               if(len(parts) > 3, array_to_string(parts[4:], ' | '), NULL) AS message,
               coalesce(len(parts) > 3 AND strftime(logged_at, '%Y-%m-%d %H:%M:%S') = parts[1], false) AS is_entry
        FROM split
    )
"""

LEVEL_COUNTS_SQL = """
    SELECT log_file, count(*) AS total_lines, count(*) FILTER (contains(line_text, 'ERROR')) AS error_lines,
           count(*) FILTER (contains(line_text, 'WARNING')) AS warning_lines,
           count(*) FILTER (contains(line_text, 'INFO')) AS info_lines
    FROM log_lines
    GROUP BY log_file
"""


def log_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total, ERROR, WARNING and INFO lines in each log file."""
    return logs.count_levels(table(spark, data_dir, "log_lines"))


SEARCH_HITS_SQL = """
    WITH searches(search_no, level, term) AS (VALUES (1, 'ERROR', 'timeout'), (2, '', 'stage write'))
    SELECT search_no, log_file, line_no,
           CAST(row_number() OVER (PARTITION BY search_no, log_file ORDER BY line_no DESC) AS INT) AS recency,
           line_text, count(*) OVER (PARTITION BY search_no, log_file) AS match_count
    FROM log_lines JOIN searches ON contains(line_text, level) AND contains(lower(line_text), term)
    QUALIFY recency <= 100
"""


def log_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 100 timeout errors and the latest 100 write-stage lines in each log file."""
    return logs.search(table(spark, data_dir, "log_lines"), SEARCHES)


ENTRIES_SQL = f"""
    {PARSED_LINES_SQL},
    owned AS (
        SELECT *, max(line_no) FILTER (is_entry) OVER (PARTITION BY log_file ORDER BY line_no) AS entry_no FROM lines
    ),
    details AS (
        SELECT log_file, entry_no AS line_no, string_agg(line_text, chr(10) ORDER BY owned.line_no) AS detail
        FROM owned WHERE NOT is_entry GROUP BY log_file, entry_no
    )
    SELECT log_file, line_no, logged_at, log_level, logger, message, detail
    FROM lines LEFT JOIN details USING (log_file, line_no)
    WHERE is_entry
"""


def log_entries_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the parsed log entries, including stack traces, to a Parquet table and return it."""
    target = open_target(
        spark, Workspace(spark, "log-entries").parquet(mode="overwrite")
    )
    target.load(logs.parse_multiline_entries(table(spark, data_dir, "log_lines")))
    return target.read()


LOGGED_RUNS_SQL = rf"""
    {PARSED_LINES_SQL},
    events AS (
        SELECT *, max(line_no) FILTER (message ^@ 'Run started: ')
                      OVER (PARTITION BY log_file ORDER BY line_no) AS start_line,
               regexp_extract(message, '^Run finished: (N/A|,*(?:[0-9],*){{1,18}}) rows$', 1) AS finished,
               CASE WHEN finished <> '' THEN 'finished' WHEN message ^@ 'Run aborted:' THEN 'aborted' END AS ending,
               regexp_extract(message, '^Stage (\w+) took ([0-9]+\.[0-9]+)s$', ['name', 'seconds']) AS stage
        FROM lines
    )
    SELECT log_file, start_line, first(message[14:] ORDER BY line_no) AS job_name,
           coalesce(first(ending ORDER BY line_no) FILTER (ending IS NOT NULL), 'unfinished') AS outcome,
           first(TRY_CAST(replace(finished, ',', '') AS BIGINT) ORDER BY line_no)
               FILTER (ending IS NOT NULL) AS row_count,
           coalesce(first(stage.seconds ORDER BY line_no) FILTER (stage.name = 'count'), '0')::DOUBLE AS count_s,
           coalesce(first(stage.seconds ORDER BY line_no) FILTER (stage.name = 'sample'), '0')::DOUBLE AS sample_s,
           coalesce(first(stage.seconds ORDER BY line_no) FILTER (stage.name = 'summary'), '0')::DOUBLE AS summary_s,
           coalesce(first(stage.seconds ORDER BY line_no) FILTER (stage.name = 'write'), '0')::DOUBLE AS write_s
    FROM events
    WHERE start_line IS NOT NULL
    GROUP BY log_file, start_line
"""


def log_run_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each run's outcome, row count and stage durations from the logs."""
    return logs.extract_run_timings(table(spark, data_dir, "log_lines"))


STAGE_SHARES_SQL = f"""
    WITH totals AS (
        SELECT job_name, count(*) AS runs, sum(COLUMNS('.*_s$')::DECIMAL(24, 6))::DOUBLE AS '\\0'
        FROM ({LOGGED_RUNS_SQL})
        WHERE outcome = 'finished'
        GROUP BY job_name
    ),
    slowest AS (SELECT *, nullif(greatest(count_s, sample_s, summary_s, write_s), 0) AS most FROM totals)
    SELECT * EXCLUDE (most),
           CASE most WHEN count_s THEN 'count' WHEN sample_s THEN 'sample' WHEN summary_s THEN 'summary'
                     WHEN write_s THEN 'write' END AS slowest_stage,
           most / (count_s + sample_s + summary_s + write_s) AS slowest_share
    FROM slowest
"""


def stage_time_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the runtime of each job's finished runs by stage, to identify stages to disable or tune."""
    return logs.compute_stage_shares(
        logs.extract_run_timings(table(spark, data_dir, "log_lines"))
    )


CONNECTION_FAULTS_SQL = f"""
    {PARSED_LINES_SQL}
    SELECT logged_at::DATE AS log_day, CASE
        WHEN regexp_matches(lower(message), 'authentication failed|password|role|permission denied')
            THEN 'authentication'
        WHEN regexp_matches(lower(message), 'could not connect|timeout|host|connection refused|no route') THEN 'network'
        ELSE 'other'
    END AS error_class, count(*) AS failures
    FROM lines
    WHERE is_entry AND message ^@ 'Connect failed:'
    GROUP BY ALL
"""


def connection_error_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count database connection failures by day and error class (authentication, network or other)."""
    return logs.count_connection_failures(table(spark, data_dir, "log_lines"))
