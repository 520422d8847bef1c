"""Read a job's source into a DataFrame."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tideload.errors import SourceMissing
from tideload.plans.job import Source
from tideload.sources.csv import read_csv
from tideload.sources.database import read_database
from tideload.sources.hints import ReadHints
from tideload.sources.parquet import read_parquet
from tideload.sources.query import run_query


def read_source(
    spark: SparkSession, source: Source, hints: ReadHints = ReadHints()
) -> DataFrame:
    """Read the source and apply its `columns` and `where` settings."""
    try:
        df = _read(spark, source, hints)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise SourceMissing(f"No {source.type} files at {source.path}") from None
        raise
    return apply_select_and_filter(df, source)


def apply_select_and_filter(rows: DataFrame, source: Source) -> DataFrame:
    """Apply the source's `columns` and `where` settings to a batch or streaming DataFrame."""
    if source.columns:
        rows = rows.selectExpr(*source.columns)
    return rows.where(source.where) if source.where else rows


def _read(spark: SparkSession, source: Source, hints: ReadHints) -> DataFrame:
    if source.type == "parquet":
        return read_parquet(spark, source, hints)
    if source.type == "csv":
        return read_csv(spark, source, hints)
    if source.type == "query":
        return run_query(
            spark,
            source.query,
            {name: read_source(spark, src) for name, src in source.inputs.items()},
        )
    return read_database(spark, source, hints.since)
