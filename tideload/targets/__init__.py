"""Atomic batch writes to a job's target."""

from pyspark.sql import SparkSession

from tideload.databases import CatalogDatabase, connect
from tideload.plans.job import Target
from tideload.targets.base import Commit, TargetStore
from tideload.targets.catalog import CatalogTable
from tideload.targets.csv import CsvFolder
from tideload.targets.jdbc import JdbcTable
from tideload.targets.parquet import ParquetFolder

__all__ = ["Commit", "TargetStore", "open_target"]


def open_target(spark: SparkSession, target: Target) -> TargetStore:
    """Return the store for the configured directory or table, which need not exist yet."""
    if target.type == "parquet":
        return ParquetFolder(spark, target)
    if target.type == "csv":
        return CsvFolder(spark, target)
    database = connect(spark, target.type, target.conn)
    return (CatalogTable if isinstance(database, CatalogDatabase) else JdbcTable)(
        database, target
    )
