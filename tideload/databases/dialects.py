"""Database-specific SQL and connection error classification. Table names are validated upstream."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql.types import DataType, StringType

from tideload.errors import SchemaMismatch


class Dialect:
    """Base dialect that generates standard SQL."""

    jdbc_class: str | None = None

    # Maximum string length that `comparable` supports without truncation, or None if unlimited.
    max_compared_chars: int | None = None

    # Whether a grouped subquery is evaluated once and joined, rather than re-evaluated for every row.
    joins_subqueries = True

    columns_query = """
        SELECT table_catalog, table_schema, table_name, ordinal_position, column_name, data_type
        FROM information_schema.columns
    """

    def quote(self, column_name: str) -> str:
        return '"' + column_name.replace('"', '""') + '"'

    def literal(self, text: str) -> str:
        return "'" + text.replace("'", "''") + "'"

    def comparable(self, expression: str, data_type: DataType) -> str:
        """Return `expression` in a form that supports exact comparison."""
        return expression

    def text_above(self, expression: str, lower_bound: str) -> str | None:
        """Return a predicate matching a superset of `expression > lower_bound` by code point; None if unsupported."""
        return None

    def numbered(self, query: str) -> str:
        """Wrap `query` to return its values `v` with row numbers `n`, assigned in ascending order of `v`."""
        return f"SELECT v, ROW_NUMBER() OVER (ORDER BY v) AS n FROM ({query}) unordered"

    def rename(self, table: str, new_name: str) -> str:
        return f"ALTER TABLE {table} RENAME TO {new_name.rpartition('.')[2]}"

    def replace(self, table: str, staging_table: str) -> list[str]:
        """Return statements that replace `table` with `staging_table` when run in one transaction."""
        return [f"DROP TABLE {table}", self.rename(staging_table, table)]

    def update(
        self,
        table: str,
        staging_table: str,
        join_condition: str,
        column_names: Sequence[str],
    ) -> str:
        """Return SQL that updates the given columns of `table` (alias `t`) from matching staging rows (alias `s`)."""
        assignments = self._changes(column_names)
        return f"MERGE INTO {table} t USING {staging_table} s ON {join_condition} WHEN MATCHED THEN UPDATE SET {assignments}"

    def add_column(self, table: str, column_name: str, sql_type: str) -> str:
        return f"ALTER TABLE {table} ADD COLUMN {self.quote(column_name)} {sql_type}"

    def widen(self, table: str, column_name: str, sql_type: str) -> str:
        return f"ALTER TABLE {table} ALTER COLUMN {self.quote(column_name)} SET DATA TYPE {sql_type}"

    def fault(self, sql_state: str, vendor_code: int) -> str:
        """Classify a connection failure. SQLSTATE class 28 covers authorization errors and 08 connection errors."""
        return {"28": "authentication", "08": "network"}.get(sql_state[:2], "other")

    def _changes(self, column_names: Sequence[str]) -> str:
        return ", ".join(f"{name} = s.{name}" for name in map(self.quote, column_names))


class _UpdateFromDialect(Dialect):
    def update(
        self,
        table: str,
        staging_table: str,
        join_condition: str,
        column_names: Sequence[str],
    ) -> str:
        return f"UPDATE {table} t SET {self._changes(column_names)} FROM {staging_table} s WHERE {join_condition}"


class Postgres(_UpdateFromDialect):
    jdbc_class = "org.postgresql.Driver"

    def text_above(self, expression: str, lower_bound: str) -> str | None:
        return f'CAST({expression} AS TEXT) COLLATE "C" > {self.literal(lower_bound)}'

    def fault(self, sql_state: str, vendor_code: int) -> str:
        # A required password is missing (08004), or the user lacks permission to connect to the database (42501).
        return (
            "authentication"
            if sql_state in ("08004", "42501")
            else super().fault(sql_state, vendor_code)
        )


class Snowflake(_UpdateFromDialect):
    jdbc_class = "net.snowflake.client.jdbc.SnowflakeDriver"

    def literal(self, text: str) -> str:
        return super().literal(text.replace("\\", "\\\\"))

    def text_above(self, expression: str, lower_bound: str) -> str | None:
        return f"COLLATE({expression}, 'utf8') > {self.literal(lower_bound)}"

    def rename(self, table: str, new_name: str) -> str:
        return f"ALTER TABLE {table} RENAME TO {new_name}"

    def replace(self, table: str, staging_table: str) -> list[str]:
        # Snowflake autocommits DDL, so the swap must be a single statement to be atomic.
        return [f"ALTER TABLE {table} SWAP WITH {staging_table}"]

    def fault(self, sql_state: str, vendor_code: int) -> str:
        # Login failures use SQLSTATE class 08, so only the vendor code distinguishes them from network errors.
        if 390100 <= vendor_code < 390200:
            return "authentication"
        return (
            "network" if sql_state == "58030" else super().fault(sql_state, vendor_code)
        )


class Derby(Dialect):
    max_compared_chars = 32671
    joins_subqueries = False

    columns_query = """
        SELECT 'derby' AS db_name, s.schemaname, t.tablename, c.columnnumber, c.columnname,
               CAST(c.columndatatype AS VARCHAR(128)) AS data_type
        FROM sys.syscolumns c
        JOIN sys.systables t ON t.tableid = c.referenceid
        JOIN sys.sysschemas s ON s.schemaid = t.schemaid
        WHERE t.tabletype <> 'S'
    """

    def comparable(self, expression: str, data_type: DataType) -> str:
        # Strings are stored as CLOBs, which cannot be compared, and VARCHAR comparisons ignore trailing spaces.
        is_string = isinstance(data_type, StringType)
        return (
            f"CAST({expression} || '\x01' AS VARCHAR({self.max_compared_chars + 1}))"
            if is_string
            else expression
        )

    def text_above(self, expression: str, lower_bound: str) -> str | None:
        # The default collation (UTF-16 code units, space-padded) matches code point order for visible ASCII.
        prefix = re.match("[!-~]{0,1000}", lower_bound).group()
        collation = "SYSCS_UTIL.SYSCS_GET_DATABASE_PROPERTY('derby.database.collation')"
        predicate = (
            f"CAST({expression} AS VARCHAR({len(prefix)})) >= {self.literal(prefix)}"
        )
        return f"({predicate} OR {collation} <> 'UCS_BASIC')" if prefix else None

    def numbered(self, query: str) -> str:
        return f"SELECT v, ROW_NUMBER() OVER () AS n FROM ({query} ORDER BY v) ordered"

    def rename(self, table: str, new_name: str) -> str:
        return f"RENAME TABLE {table} TO {new_name.rpartition('.')[2]}"

    def widen(self, table: str, column_name: str, sql_type: str) -> str:
        raise SchemaMismatch(
            f"Derby cannot change column {column_name!r} of {table} to {sql_type}"
        )

    def fault(self, sql_state: str, vendor_code: int) -> str:
        return (
            "authentication"
            if sql_state == "08004"
            else super().fault(sql_state, vendor_code)
        )


def get_dialect(url: str) -> Dialect:
    return {"postgresql": Postgres, "snowflake": Snowflake, "derby": Derby}.get(
        url.split(":")[1], Dialect
    )()
