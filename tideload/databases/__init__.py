"""Database backends for sources and targets: JDBC databases and Spark catalogs."""

from pyspark.sql import SparkSession

from tideload.databases.catalog import CatalogDatabase
from tideload.databases.connections import parse_jdbc_settings
from tideload.databases.jdbc import JdbcDatabase

CATALOG_PREFIX = "catalog:"
SESSION_CATALOG = CATALOG_PREFIX + "spark_catalog"


def connect(
    spark: SparkSession, database_type: str, conn: str
) -> CatalogDatabase | JdbcDatabase:
    """Return the database for a `conn` setting without opening a connection."""
    if conn.startswith(CATALOG_PREFIX):
        return CatalogDatabase(spark, conn.removeprefix(CATALOG_PREFIX))
    return JdbcDatabase(spark, *parse_jdbc_settings(database_type, conn))
