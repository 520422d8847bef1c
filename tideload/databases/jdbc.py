"""JDBC database backend. Bulk data goes through Spark's connector; only SQL statements are sent directly."""

from __future__ import annotations

import logging
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

from py4j.java_gateway import is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from tideload.databases.catalog import CATALOG_COLUMNS_SCHEMA
from tideload.databases.dialects import Dialect, get_dialect
from tideload.errors import ConnectionFailed
from tideload.operators.catalogs import SYSTEM_SCHEMAS

log = logging.getLogger(__name__)

JDBC_BATCH_SIZE = 10_000

# SQLSTATE codes that indicate a missing table or schema.
_TABLE_NOT_FOUND_SQL_STATES = {"42P01", "3F000", "42S02", "42X05", "42Y07", "02000"}

MISSING_DRIVER = "missing_driver"
_ERROR_HINTS = {
    "authentication": "check the user and the password",
    "network": "check the host, the port and the network",
    MISSING_DRIVER: "put its JDBC jar on the class path",
    "other": "check the conn setting",
}


def has_driver(spark: SparkSession, dialect: Dialect, url: str = "") -> bool:
    """Return whether the dialect's JDBC driver loads or, if it specifies none, whether any driver accepts the URL."""
    try:
        if dialect.jdbc_class:
            registry = getattr(
                spark._jvm,
                "org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry",
            )
            registry.register(dialect.jdbc_class)
        else:
            getattr(spark._jvm, "java.sql.DriverManager").getDriver(url)
    except Py4JJavaError:
        return False
    return True


class JdbcDatabase:
    def __init__(self, spark: SparkSession, url: str, properties: Mapping[str, str]):
        self.spark = spark
        self.dialect = get_dialect(url)
        self._url = url
        self._properties = dict(properties)

    @property
    def address(self) -> str:
        """The JDBC URL without its parameters, which may contain a password."""
        return re.split("[?;]", self._url)[0]

    def check_connection(self) -> None:
        """Raise `ConnectionFailed` if a connection cannot be opened."""
        with self._connection():
            pass

    def has_table(self, table: str) -> bool:
        try:
            self.fetch(f"SELECT 1 FROM {table} WHERE 1 = 0")
        except Py4JJavaError as error:
            if error.java_exception.getSQLState() in _TABLE_NOT_FOUND_SQL_STATES:
                return False
            raise
        return True

    def read(
        self, relation: str, predicates: Sequence[str] = (), **options: str
    ) -> DataFrame:
        """Read a table or aliased subquery, with one partition per predicate."""
        settings = self._options(
            fetchsize=str(JDBC_BATCH_SIZE), preferTimestampNTZ="true", **options
        )
        return self.spark.read.jdbc(
            self._url,
            relation,
            predicates=list(predicates) or None,
            properties=settings,
        )

    def create_table(self, table: str, df: DataFrame, max_connections: int) -> None:
        """Create a table and write `df` to it in parallel. All columns are nullable, regardless of `df.schema`."""
        column_defs = [
            f"{self.dialect.quote(field.name)} {self.sql_type(field.dataType)}"
            for field in df.schema
        ]
        self.execute([f"CREATE TABLE {table} ({', '.join(column_defs)})"])
        settings = self._options(
            batchsize=str(JDBC_BATCH_SIZE), numPartitions=str(max_connections)
        )
        df.write.jdbc(self._url, table, mode="append", properties=settings)

    def catalog_columns(self) -> DataFrame:
        """Return one row of metadata for each column of each table."""
        self.check_connection()
        schema = StructType.fromDDL(CATALOG_COLUMNS_SCHEMA)
        columns_df = self.read(f"({self.dialect.columns_query}) catalog_columns").toDF(
            *schema.names
        )
        return columns_df.select(
            *[F.col(field.name).cast(field.dataType) for field in schema]
        )

    def table_names(self) -> list[tuple[str, str]]:
        """Return sorted (schema, table) pairs, excluding system schemas."""
        columns_df = self.catalog_columns().where(
            ~F.col("table_schema").isin(*SYSTEM_SCHEMAS)
        )
        return sorted(
            map(
                tuple,
                columns_df.select("table_schema", "table_name").distinct().collect(),
            )
        )

    def quoted_name(self, schema: str, table: str) -> str:
        return f"{self.dialect.quote(schema)}.{self.dialect.quote(table)}"

    def is_named_unquoted(self, stored_name: str) -> bool:
        """Return whether an identifier, as stored in the catalog, resolves to the same name when unquoted."""
        with self._connection() as connection:
            return (
                _normalize_identifier_case(stored_name, connection.getMetaData())
                == stored_name
            )

    def primary_key(self, table: str) -> list[str]:
        """Return the primary key columns in order, or an empty list for a view or a table without a primary key."""
        with self._connection() as connection:
            metadata, columns = connection.getMetaData(), {}
            catalog, schema, name = [
                None,
                None,
                *_normalize_identifier_case(table, metadata).split("."),
            ][-3:]
            result_set = metadata.getPrimaryKeys(
                catalog, schema or connection.getSchema(), name
            )
            while result_set.next():
                columns[result_set.getInt("KEY_SEQ")] = result_set.getString(
                    "COLUMN_NAME"
                )
            return [columns[position] for position in sorted(columns)]

    def execute(self, statements: Iterable[str]) -> None:
        """Run the statements in one transaction."""
        with self._connection() as connection:
            for statement in statements:
                log.debug("Executing %s", statement)
                connection.createStatement().execute(statement)

    def fetch(self, query: str) -> list[tuple[str | None, ...]]:
        """Run a query and return its rows as tuples of strings. Intended for small result sets."""
        with self._connection() as connection:
            result_set = connection.createStatement().executeQuery(query)
            positions = range(1, result_set.getMetaData().getColumnCount() + 1)
            rows = []
            while result_set.next():
                rows.append(
                    tuple(result_set.getString(position) for position in positions)
                )
            return rows

    def sql_type(self, data_type: DataType) -> str:
        """Return the SQL column type that Spark's JDBC connector uses for `data_type`."""
        connector_dialect = self._java("org.apache.spark.sql.jdbc.JdbcDialects").get(
            self._url
        )
        java_type = self.spark._jsparkSession.parseDataType(data_type.json())
        jdbc_utils = self._java(
            "org.apache.spark.sql.execution.datasources.jdbc.JdbcUtils"
        )
        return jdbc_utils.getJdbcType(
            java_type, connector_dialect
        ).databaseTypeDefinition()

    def _options(self, **options: str) -> dict[str, str]:
        driver_option = (
            {"driver": self.dialect.jdbc_class} if self.dialect.jdbc_class else {}
        )
        return driver_option | options | self._properties

    def _java(self, class_name: str) -> Any:
        return getattr(self.spark._jvm, class_name)

    @contextmanager
    def _connection(self) -> Iterator[Any]:
        connection = self._open()
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()

    def _open(self) -> Any:
        properties = self._java("java.util.Properties")()
        for key, value in self._properties.items():
            properties.setProperty(key, value)
        fault = MISSING_DRIVER
        reason = f"No JDBC driver for {self._url.split(':')[1]} was found"
        if has_driver(self.spark, self.dialect, self._url):
            try:
                return self._java("java.sql.DriverManager").getConnection(
                    self._url, properties
                )
            except Py4JJavaError as error:
                cause = error.java_exception
                is_sql_error = is_instance_of(
                    self.spark.sparkContext._gateway, cause, "java.sql.SQLException"
                )
                fault = (
                    self.dialect.fault(cause.getSQLState() or "", cause.getErrorCode())
                    if is_sql_error
                    else "other"
                )
                reason = cause.toString().replace(self._url, "the given URL")
        log.error("Connect failed: %s", reason)
        raise ConnectionFailed(
            f"Could not open the database; {_ERROR_HINTS[fault]}. {reason}", fault
        )


def _normalize_identifier_case(unquoted_name: str, metadata: Any) -> str:
    if metadata.storesUpperCaseIdentifiers():
        return unquoted_name.upper()
    return (
        unquoted_name.lower()
        if metadata.storesLowerCaseIdentifiers()
        else unquoted_name
    )
