"""Watermark reports: the current position of each job and the rows that incremental loads miss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tideload.operators import audits, watermarks
from tideload.queries.service import table

LOOKBACK_HOURS = (0, 1, 6, 24, 72, 168)

IS_PARSEABLE_SQL = r"""
    CASE key_type
        WHEN 'timestamp' THEN strftime(TRY_CAST(watermark AS TIMESTAMP), '%Y-%m-%d %H:%M:%S.%f') = watermark
        WHEN 'date' THEN strftime(TRY_CAST(watermark AS DATE), '%Y-%m-%d') = watermark
        WHEN 'bigint' THEN regexp_full_match(watermark, '-?[0-9]+') AND TRY_CAST(watermark AS BIGINT) IS NOT NULL
        WHEN 'decimal' THEN regexp_full_match(watermark, '-?[0-9]+(\.[0-9]+)?')
        WHEN 'string' THEN true
    END
"""

CURRENT_WATERMARKS_SQL = f"""
    SELECT job_name, key_type, CASE WHEN {IS_PARSEABLE_SQL} THEN watermark END AS watermark,
           saved_at, count(*) OVER (PARTITION BY job_name) AS save_count
    FROM watermark_saves
    QUALIFY save_no = max(save_no) OVER (PARTITION BY job_name)
"""


def current_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watermark each job would resume from, or null if its latest saved value cannot be parsed."""
    return watermarks.get_current_watermarks(table(spark, data_dir, "watermark_saves"))


WATERMARK_BY_DELIVERY_SQL = """
    SELECT delivery, (SELECT max(updated_at) FROM change_feed earlier WHERE earlier.delivery < d.delivery) AS watermark
    FROM (SELECT DISTINCT delivery FROM change_feed) d
"""

MISSED_ROWS_SQL = f"""
    SELECT change_no, delivery, id, updated_at, watermark,
           CASE WHEN updated_at IS NULL THEN 'null_time' WHEN updated_at = watermark THEN 'tie' ELSE 'late' END
               AS reason,
           count(*) AS copies
    FROM change_feed JOIN ({WATERMARK_BY_DELIVERY_SQL}) USING (delivery)
    WHERE watermark IS NOT NULL AND (updated_at IS NULL OR updated_at <= watermark)
    GROUP BY ALL
"""


def missed_rows_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes that an incremental load after each delivery would miss, with the reason for each."""
    changes_df = table(spark, data_dir, "change_feed").select(
        "change_no", "delivery", "id", "updated_at"
    )
    return audits.find_missed_rows(changes_df, "updated_at", "delivery")


LOOKBACK_COSTS_SQL = f"""
    WITH lookbacks AS (SELECT unnest({list(LOOKBACK_HOURS)}) AS lookback_hours),
    numbered AS (SELECT row_number() OVER () AS row_no, delivery, updated_at FROM change_feed),
    per_row AS (
        SELECT lookback_hours, row_no,
               count(*) FILTER (watermark IS NULL OR updated_at > watermark - to_hours(lookback_hours)) AS reads
        FROM lookbacks, numbered JOIN ({WATERMARK_BY_DELIVERY_SQL}) runs ON runs.delivery >= numbered.delivery
        GROUP BY ALL
    )
    SELECT lookback_hours, CAST(coalesce(sum(reads), 0) AS BIGINT) AS rows_read,
           count(*) FILTER (reads = 0) AS rows_missed, rows_read - count(*) FILTER (reads > 0) AS extra_reads
    FROM lookbacks LEFT JOIN per_row USING (lookback_hours)
    GROUP BY lookback_hours
"""


def lookback_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missed rows and redundant reads for each candidate lookback window."""
    return audits.compute_lookback_costs(
        table(spark, data_dir, "change_feed"), "updated_at", "delivery", LOOKBACK_HOURS
    )


WATERMARK_REGRESSIONS_SQL = f"""
    WITH readable AS (
        SELECT *, {{
            'rough': CASE WHEN key_type IN ('bigint', 'decimal') THEN TRY_CAST(watermark AS DOUBLE) ELSE 0 END,
            'fine': CASE WHEN key_type IN ('bigint', 'decimal') THEN TRY_CAST(watermark AS DECIMAL(38, 18)) ELSE 0 END,
            'text': CASE WHEN key_type IN ('bigint', 'decimal') THEN '' ELSE watermark END
        }} AS place
        FROM watermark_saves
        WHERE {IS_PARSEABLE_SQL}
    )
    SELECT job_name, save_no, key_type, watermark, arg_max(watermark, place) OVER so_far AS highest_before
    FROM readable
    WINDOW so_far AS (PARTITION BY job_name, key_type ORDER BY save_no)
    QUALIFY place < max(place) OVER so_far
"""


def watermark_setbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saves that moved a job's watermark backwards, which causes append jobs to load duplicates."""
    return watermarks.find_watermark_regressions(
        table(spark, data_dir, "watermark_saves")
    )
