"""Database backend for Spark catalogs."""

from __future__ import annotations

import json
from collections.abc import Iterable
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tideload.errors import ConnectionFailed, get_error_message
from tideload.frames import create_local_df
from tideload.functions.columns import quoted
from tideload.operators.catalogs import SYSTEM_SCHEMAS

CATALOG_COLUMNS_SCHEMA = (
    "db_name string, table_schema string, table_name string, ordinal_position int, column_name string, "
    "data_type string"
)


class CatalogDatabase:
    """Provides access to the tables in a Spark catalog. Three-part table names specify their own catalog.

    Several databases can share a catalog: `CATALOG/PREFIX` selects the schemas whose names start with the
    prefix and exposes them with the prefix stripped.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name, _, self._prefix = name.partition("/")

    def qualified(self, table: str) -> str:
        """Return the quoted, fully qualified table name."""
        return _quote_qualified_name(self._pieces(table))

    def check_connection(self) -> None:
        """Raise `ConnectionFailed` if the catalog cannot be queried."""
        try:
            self._schemas()
        except (Py4JJavaError, PySparkException) as error:
            raise ConnectionFailed(
                f"Could not open the catalog {self.name}. {get_error_message(error)}",
                "other",
            ) from None

    def table_names(self) -> list[tuple[str, str]]:
        """Return sorted (schema, table) pairs, excluding system schemas, without loading any table."""
        return sorted(
            (schema, table.tableName)
            for schema in self._schemas()
            if schema not in SYSTEM_SCHEMAS
            for table in self.spark.sql(
                f"SHOW TABLES IN {_quote_qualified_name([self.name, self._prefix + schema])}"
            ).collect()
            if not table.isTemporary
        )

    def quoted_name(self, schema: str, table: str) -> str:
        return _quote_qualified_name([self.name, self._prefix + schema, table])

    def is_named_unquoted(self, stored_name: str) -> bool:
        return True

    def schema_folder(self, table: str) -> str | None:
        """Return the location URI of the schema containing the table, or None if the schema does not exist."""
        schema = _quote_qualified_name(self._pieces(table)[:-1])
        catalog = self.spark.catalog
        return (
            catalog.getDatabase(schema).locationUri
            if catalog.databaseExists(schema)
            else None
        )

    def has_table(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(table))

    def read(self, table: str) -> DataFrame:
        """Read the table, refreshing it first because the session's cached file listing may be stale."""
        self.spark.catalog.refreshTable(self.qualified(table))
        return self.spark.table(self.qualified(table))

    def rename(self, table: str, new_name: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.qualified(table)} RENAME TO {_quote_qualified_name(self._pieces(new_name)[1:])}"
        )

    def name_endings(self, prefix: str) -> list[str]:
        """Return the suffix of each table name that starts with `prefix`."""
        *schema, table_prefix = self._pieces(prefix)
        if not self.spark.catalog.databaseExists(_quote_qualified_name(schema)):
            return []
        tables = self.spark.sql(
            f"SHOW TABLES IN {_quote_qualified_name(schema)} LIKE '{table_prefix}*'"
        ).collect()
        return [table.tableName[len(table_prefix) :] for table in tables]

    def details(self, table: str) -> dict[str, Any]:
        """Return table metadata, such as `provider`, `location` and `partition_columns`."""
        return json.loads(
            self.spark.sql(
                f"DESCRIBE TABLE EXTENDED {self.qualified(table)} AS JSON"
            ).first()[0]
        )

    def catalog_columns(self) -> DataFrame:
        """Return one row of metadata for each column of each table."""
        rows = [
            (
                self.name,
                schema,
                table,
                position,
                field.name,
                field.dataType.simpleString(),
            )
            for schema, table in self.table_names()
            for position, field in enumerate(
                self.read(f"{schema}.{table}").schema, start=1
            )
        ]
        return create_local_df(self.spark, rows, CATALOG_COLUMNS_SCHEMA)

    def _schemas(self) -> list[str]:
        namespaces = self.spark.sql(f"SHOW NAMESPACES IN {quoted(self.name)}").collect()
        return [
            name.removeprefix(self._prefix)
            for (name,) in namespaces
            if name.startswith(self._prefix)
        ]

    def _pieces(self, table: str) -> list[str]:
        """Resolve a table identifier to [catalog, schema, table]."""
        parts = table.split(".")
        if len(parts) == 1:
            parts.insert(0, self.spark.catalog.currentDatabase())
        return (
            parts if len(parts) == 3 else [self.name, self._prefix + parts[0], parts[1]]
        )


def _quote_qualified_name(parts: Iterable[str]) -> str:
    return ".".join(map(quoted, parts))
