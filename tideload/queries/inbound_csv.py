"""Queries that inspect and load inbound CSV files, which are stored as one row per raw record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tideload.operators import csv_guessing, csv_records
from tideload.plans.csv_intake import load_validated_records
from tideload.queries.service import Workspace, table

INBOUND_SCHEMA = (
    "id bigint, int_col bigint, float_col double, string_col string, bool_col boolean, "
    "timestamp_col timestamp_ntz, date_col date"
)

SPLIT_RECORDS_SQL = r"""
    WITH delimiters(preference, delimiter, d) AS (
        VALUES (1, 'comma', ','), (2, 'semicolon', ';'), (3, 'pipe', '|'), (4, 'tab', chr(9))
    ),
    firsts AS (FROM csv_records QUALIFY record_no = min(record_no) OVER (PARTITION BY file_name)),
    files AS (
        SELECT file_name, record_no AS first_no, delimiter, d, NOT regexp_matches(raw_text, '[0-9]') AS has_header,
               '("(?:[^"]|"")*"|[^"\r\n' || d || ']*)[' || d || ']' AS field
        FROM firsts, delimiters
        QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY length(replace(raw_text, d, '')), preference) = 1
    ),
    split AS (
        SELECT *, has_header AND record_no = first_no AS is_header,
               CASE WHEN regexp_full_match(raw_text || d, '(?:' || field || ')+') THEN [
                   if(f LIKE '"%', replace(f[2:-2], '""', '"'), nullif(f, ''))
                   FOR f IN regexp_extract_all(raw_text || d, field, 1)
               ] END AS texts
        FROM csv_records JOIN files USING (file_name)
    ),
    records AS (
        SELECT *, first(texts) OVER (PARTITION BY file_name ORDER BY record_no) AS first_texts, [
            {
                'boolean': lower(t) IN ('true', 'false'),
                'bigint': regexp_full_match(t, '-?[0-9]+') AND (t IS NULL OR TRY_CAST(t AS BIGINT) IS NOT NULL),
                'double': regexp_full_match(t, '-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?'),
                'date': regexp_full_match(t, '\d{4}-\d\d-\d\d') AND (t IS NULL OR TRY_CAST(t AS DATE) IS NOT NULL),
                'timestamp': regexp_full_match(t, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?')
                             AND (t IS NULL OR TRY_CAST(t AS TIMESTAMP) IS NOT NULL)
            }
            FOR t IN texts
        ] AS fits
        FROM split
    ),
    judged AS (
        SELECT *, CASE
            WHEN texts IS NULL THEN 'quoting'
            WHEN len(texts) <> 7 THEN 'field_count'
            WHEN NOT fits[1].bigint THEN 'id'
            WHEN NOT fits[2].bigint THEN 'int_col'
            WHEN NOT fits[3].double THEN 'float_col'
            WHEN NOT fits[5].boolean THEN 'bool_col'
            WHEN NOT fits[6].timestamp THEN 'timestamp_col'
            WHEN NOT fits[7].date THEN 'date_col'
        END AS reason
        FROM records
    )
"""

FILE_DIALECTS_SQL = f"""
    {SPLIT_RECORDS_SQL}
    SELECT file_name, delimiter, has_header, CAST(len(first_texts) AS INT) AS column_count,
           count(*) FILTER (NOT is_header) AS data_records,
           count(*) FILTER (NOT is_header AND (len(texts) = len(first_texts)) IS NOT TRUE) AS ragged_records
    FROM records
    GROUP BY ALL
"""


def csv_dialect_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each file's delimiter, header and column count, and count its ragged records."""
    return csv_records.detect_file_dialects(table(spark, data_dir, "csv_records"))


COLUMN_TYPES_SQL = f"""
    {SPLIT_RECORDS_SQL},
    cells AS (
        SELECT *, generate_subscripts(texts, 1) AS place FROM records WHERE len(texts) = len(first_texts)
    ),
    votes AS (SELECT *, CASE WHEN NOT is_header THEN fits[place] END AS fit FROM cells)
    SELECT file_name, CAST(place - 1 AS INT) AS column_no,
           if(has_header, first_texts[place], 'column' || (place - 1)) AS column_name,
           CASE
               WHEN bool_and(fit.boolean) THEN 'boolean'
               WHEN bool_and(fit.bigint) THEN 'bigint'
               WHEN bool_and(fit.double) THEN 'double'
               WHEN bool_and(fit.date) THEN 'date'
               WHEN bool_and(fit.timestamp) THEN 'timestamp'
               ELSE 'string'
           END AS column_type
    FROM votes
    GROUP BY ALL
"""


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column names and types from all of its well-formed records."""
    return csv_records.infer_column_types(table(spark, data_dir, "csv_records"))


REJECTED_RECORDS_SQL = f"""
    {SPLIT_RECORDS_SQL}
    SELECT file_name, record_no, reason, raw_text FROM judged WHERE NOT is_header AND reason IS NOT NULL
"""


def csv_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that fail validation against the inbound schema, with the rejection reason."""
    return csv_records.rejected(_read_validated_records(spark, data_dir))


LOADED_RECORDS_SQL = f"""
    {SPLIT_RECORDS_SQL}
    SELECT file_name, record_no, TRY_CAST(texts[1] AS BIGINT) AS id, TRY_CAST(texts[2] AS BIGINT) AS int_col,
           TRY_CAST(texts[3] AS DOUBLE) AS float_col, texts[4] AS string_col, TRY_CAST(texts[5] AS BOOLEAN) AS bool_col,
           TRY_CAST(texts[6] AS TIMESTAMP) AS timestamp_col, TRY_CAST(texts[7] AS DATE) AS date_col
    FROM judged
    WHERE NOT is_header AND reason IS NULL
"""


def csv_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the files into one typed Parquet target, quarantine invalid records, and return the target."""
    workspace = Workspace(spark, "csv-load")
    target = workspace.parquet(mode="overwrite")
    load_validated_records(
        _read_validated_records(spark, data_dir),
        target,
        workspace.parquet("quarantine", mode="overwrite"),
    )
    return workspace.read(target)


def csv_auto_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the files using inferred layouts, and return each file's layout and loaded and quarantined counts."""
    workspace = Workspace(spark, "csv-guess")
    records_df = table(spark, data_dir, "csv_records")
    target = workspace.parquet(mode="overwrite")
    quarantine = workspace.parquet("quarantine", mode="overwrite")
    layouts_df = csv_guessing.infer_layouts(records_df)
    load_validated_records(
        csv_guessing.validate_inferred_records(records_df, layouts_df),
        target,
        quarantine,
    )

    reason = F.col("reason")
    written_df = (
        workspace.read(target)
        .select("file_name")
        .unionByName(workspace.read(quarantine), allowMissingColumns=True)
    )
    counts_df = written_df.groupBy("file_name").agg(
        F.count_if(reason.isNull()).alias("loaded"),
        F.count_if(reason == "preamble").alias("preamble"),
        F.count_if(reason != "preamble").alias("rejected"),
    )
    return (
        layouts_df.drop("first_no")
        .join(counts_df, "file_name", "full")
        .fillna(0, counts_df.columns[1:])
    )


def _read_validated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_records.validate_records(
        table(spark, data_dir, "csv_records"), StructType.fromDDL(INBOUND_SCHEMA)
    )
