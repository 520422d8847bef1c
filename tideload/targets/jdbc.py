"""JDBC table targets."""

from __future__ import annotations

import hashlib
import logging
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tideload.databases import JdbcDatabase
from tideload.errors import RunFailed, SchemaMismatch
from tideload.functions.columns import column
from tideload.operators.schema import (
    SchemaPlan,
    conform_to_schema,
    get_field,
    fields_by_name,
)
from tideload.plans.job import Target
from tideload.storage import Location, get_scratch_root
from tideload.targets.base import Commit, TargetStore

log = logging.getLogger(__name__)

STAGING_ATTEMPTS = 3


class JdbcTable(TargetStore):
    """JDBC target that loads a staging table in parallel, then applies it in a single database transaction."""

    is_table = True

    def __init__(self, database: JdbcDatabase, target: Target):
        super().__init__(database.spark, target)
        self._database = database
        self._dialect = database.dialect
        self._commits = self._beside("tideload_commits")

    def layout(self) -> StructType | None:
        return (
            self.read().schema if self._database.has_table(self.target.table) else None
        )

    def read(self) -> DataFrame:
        return self._database.read(self.target.table)

    def has_commit(self, commit_id: str) -> bool:
        query = f"SELECT 1 FROM {self._commits} WHERE commit_id = {self._commit_literal(commit_id)}"
        return self._database.has_table(self._commits) and bool(
            self._database.fetch(query)
        )

    def _undo_unfinished(self) -> None:
        """Do nothing: the database rolls back a crashed writer's transaction."""

    def _leased_place(self) -> Location | None:
        """Return the lease location, or None for appends, which transactions already isolate.

        Without a lease, concurrent upserts could both insert the same key if it has no unique constraint.
        """
        if self.target.mode == "append":
            return None
        lease_name = hashlib.sha256(
            f"{self._database.address} {self.target.table.lower()}".encode()
        ).hexdigest()[:32]
        return get_scratch_root(self.spark) / "leases" / lease_name

    @property
    def writes_in_one_pass(self) -> bool:
        # Rows are counted before staging, and Spark's JDBC connector reports no observed metrics.
        return False

    def write(self, batch: DataFrame, plan: SchemaPlan, commit: Commit) -> None:
        # Omit columns missing from the batch so that the table's defaults apply.
        batch_fields = fields_by_name(batch.schema)
        df = conform_to_schema(
            batch,
            StructType(
                [field for field in plan.layout if field.name.lower() in batch_fields]
            ),
        )
        staging_table = self._beside(f"tideload_stage_{uuid.uuid4().hex[:12]}")
        statements = self.statements(staging_table, df.schema, plan)
        if commit.id:
            if not self._database.has_table(self._commits):
                self._database.execute(
                    [
                        f"CREATE TABLE {self._commits} (commit_id VARCHAR(500) NOT NULL PRIMARY KEY)"
                    ]
                )
            statements.append(
                f"INSERT INTO {self._commits} VALUES ({self._commit_literal(commit.id)})"
            )
        try:
            self._require_comparable(df)
            self._fill(staging_table, self._reduced(df))
            commit.when_staged()
            self._database.execute(statements)
        finally:
            self._drop(staging_table)

    def statements(
        self, staging_table: str, staging_schema: StructType, plan: SchemaPlan
    ) -> list[str]:
        """Build the SQL statements for the transaction that applies a loaded staging table."""
        table = self.target.table
        dialect = self._dialect
        sql_type = self._database.sql_type
        if plan.stored is None:
            return (
                dialect.replace(table, staging_table)
                if self._database.has_table(table)
                else [dialect.rename(staging_table, table)]
            )
        column_list = ", ".join(map(dialect.quote, staging_schema.names))
        insert_sql = f"INSERT INTO {table} ({column_list}) SELECT {column_list} FROM {staging_table}"
        return [
            *(
                dialect.add_column(table, field.name, sql_type(field.dataType))
                for field in plan.added
            ),
            *(
                dialect.widen(table, field.name, sql_type(field.dataType))
                for field in plan.widened
            ),
            *(
                self._upsert(staging_table, staging_schema, insert_sql)
                if self.target.mode == "upsert"
                else [insert_sql]
            ),
        ]

    def _require_comparable(self, df: DataFrame) -> None:
        target = self.target
        max_chars = self._dialect.max_compared_chars
        if target.mode != "upsert" or max_chars is None:
            return
        for name in (
            *target.keys,
            *(target.version_columns if target.keep_newest else ()),
        ):
            is_string = get_field(df.schema, name).dataType == StringType()
            if (
                is_string
                and not df.where(
                    F.octet_length(F.encode(column(name), "UTF-16BE")) > 2 * max_chars
                ).isEmpty()
            ):
                raise SchemaMismatch(
                    f"The database cannot compare values of {name!r} beyond {max_chars} characters"
                )

    def _fill(self, staging_table: str, df: DataFrame) -> None:
        """Load the staging table, retrying on a row count mismatch.

        Each task commits independently, so a task that is rerun after committing inserts duplicate rows.
        """
        expected_count = df.count()
        for _ in range(STAGING_ATTEMPTS):
            self._database.create_table(staging_table, df, self.target.connections)
            staged_count = int(
                self._database.fetch(f"SELECT COUNT(*) FROM {staging_table}")[0][0]
            )
            if staged_count == expected_count:
                return
            log.warning(
                "Staged %d rows instead of %d; staging again",
                staged_count,
                expected_count,
            )
            self._drop(staging_table)
        raise RunFailed(
            f"Repeated tasks kept doubling the rows staged for {self.target.table}"
        )

    def _drop(self, staging_table: str) -> None:
        if self._database.has_table(staging_table):
            self._database.execute([f"DROP TABLE {staging_table}"])

    def _upsert(
        self, staging_table: str, staging_schema: StructType, insert_sql: str
    ) -> Iterator[str]:
        """Yield the upsert statements. No unique constraint is required.

        Matched rows are updated in place to preserve rows that reference them. Only keys that are duplicated in the
        target, and so cannot be referenced by a foreign key, are deleted and reinserted.
        """
        table = self.target.table
        keys = [get_field(staging_schema, key) for key in self.target.keys]
        key_match = " AND ".join(self._equal(*self._both(key)) for key in keys)
        if self.target.keep_newest and self.target.version_columns:
            is_newer = self._stored_is_newer(
                [
                    get_field(staging_schema, name)
                    for name in self.target.version_columns
                ]
            )
            yield f"DELETE FROM {staging_table} s WHERE EXISTS (SELECT 1 FROM {table} t WHERE {key_match} AND ({is_newer}))"
        yield f"DELETE FROM {table} t WHERE {self._is_repeated(staging_table, keys, key_match)}"
        if update_cols := [field.name for field in staging_schema if field not in keys]:
            yield self._dialect.update(table, staging_table, key_match, update_cols)
        yield f"{insert_sql} s WHERE NOT EXISTS (SELECT 1 FROM {table} t WHERE {key_match})"

    def _is_repeated(
        self, staging_table: str, keys: list[StructField], key_match: str
    ) -> str:
        """Build a predicate for target rows `t` whose key is in the staging table and duplicated in the target."""
        table = self.target.table
        if not self._dialect.joins_subqueries:
            self_join_condition = " AND ".join(
                self._equal(*self._both(key, "to")) for key in keys
            )
            count_sql = f"SELECT COUNT(*) FROM {table} o WHERE {self_join_condition}"
            return f"CASE WHEN EXISTS (SELECT 1 FROM {staging_table} s WHERE {key_match}) THEN ({count_sql}) ELSE 0 END > 1"
        key_exprs = {f"k{index}": self._both(key)[0] for index, key in enumerate(keys)}
        select_list = ", ".join(
            f"{expr} AS {alias}" for alias, expr in key_exprs.items()
        )
        alias_list = ", ".join(key_exprs)
        matched_sql = (
            f"SELECT {select_list} FROM {table} t JOIN {staging_table} s ON {key_match}"
        )
        duplicates_sql = f"SELECT {alias_list} FROM ({matched_sql}) m GROUP BY {alias_list} HAVING COUNT(*) > 1"
        duplicate_match = " AND ".join(
            self._equal(expr, f"r.{alias}") for alias, expr in key_exprs.items()
        )
        return f"EXISTS (SELECT 1 FROM ({duplicates_sql}) r WHERE {duplicate_match})"

    def _both(self, field: StructField, aliases: str = "ts") -> list[str]:
        """Return a comparable column expression per table alias; by default target `t` and staging `s`."""
        name = self._dialect.quote(field.name)
        return [
            self._dialect.comparable(f"{alias}.{name}", field.dataType)
            for alias in aliases
        ]

    def _equal(self, left: str, right: str) -> str:
        return (
            _build_null_safe_equality(left, right)
            if self.target.null_keys == "match"
            else f"{left} = {right}"
        )

    def _stored_is_newer(self, version_fields: list[StructField]) -> str:
        target_col, staging_col = self._both(version_fields[0])
        is_greater = f"{target_col} > {staging_col} OR {target_col} IS NOT NULL AND {staging_col} IS NULL"
        if len(version_fields) == 1:
            return is_greater
        return f"{is_greater} OR {_build_null_safe_equality(target_col, staging_col)} AND ({self._stored_is_newer(version_fields[1:])})"

    def _beside(self, table_name: str) -> str:
        """Qualify `table_name` with the target's database schema."""
        return ".".join([*self.target.table.split(".")[:-1], table_name])

    def _commit_literal(self, commit_id: str) -> str:
        return self._dialect.literal(f"{self.target.table} {commit_id}")


def _build_null_safe_equality(left: str, right: str) -> str:
    return f"({left} = {right} OR {left} IS NULL AND {right} IS NULL)"
