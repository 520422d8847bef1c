"""Parquet table targets registered in a Spark catalog."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping
from dataclasses import replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tideload.databases import CatalogDatabase
from tideload.errors import InvalidJob
from tideload.operators.schema import SchemaPlan, conform_to_schema, normalize_schema
from tideload.operators.upsert import merge
from tideload.plans.job import Target
from tideload.storage import Location
from tideload.targets.base import Commit, TargetStore
from tideload.targets.parquet import ParquetFolder

log = logging.getLogger(__name__)

# Table name suffixes for the staging table and the backup of the original during a rebuild.
_NEW, _REPLACED = "__new_", "__replaced_"


class _TableFolder(ParquetFolder):
    """A catalog table's data directory, protected by the table's lease."""

    def _leased_place(self) -> Location | None:
        return None

    def _folder_name(self, partition_value: Column) -> Column:
        error_expr = F.raise_error(
            "A catalog table would read empty text in a partition column as null"
        )
        return F.when(partition_value == "", error_expr).otherwise(partition_value)


class CatalogTable(TargetStore):
    """A catalog table whose data directory is written like a Parquet target.

    The catalog cannot change a column's type or drop a column, so these changes build a new table and swap
    it in by renaming. The old table is kept as a backup with the suffix `__replaced_ID`.
    """

    is_table = True

    def __init__(self, database: CatalogDatabase, target: Target):
        super().__init__(database.spark, target)
        self._database = database
        self._name = database.qualified(target.table)

    def layout(self) -> StructType | None:
        return self.spark.table(self._name).schema if self._exists() else None

    def read(self) -> DataFrame:
        return self._database.read(self.target.table)

    def has_commit(self, commit_id: str) -> bool:
        if not self._exists():
            return False
        file_store = self._files(self._details())
        return (
            file_store.has_commit(commit_id)
            or _get_commit_marker(file_store.folder, commit_id).exists()
        )

    def _leased_place(self) -> Location | None:
        schema_dir = self._database.schema_folder(self.target.table)
        table_name = self.target.table.rpartition(".")[2].lower()
        return Location.of(self.spark, schema_dir) / table_name if schema_dir else None

    def _undo_unfinished(self) -> None:
        if self._exists():
            self._files(self._details()).repair()
            return
        table = self.target.table
        for suffix in self._database.name_endings(table + _NEW):
            if self._database.has_table(table + _REPLACED + suffix):
                log.warning(
                    "An exchange of %s was interrupted; the former table is put back",
                    table,
                )
                self._database.rename(table + _REPLACED + suffix, table)

    @property
    def writes_in_one_pass(self) -> bool:
        if self.target.replaces_everything:
            return not self.target.keys
        return self._files(self._details()).writes_in_one_pass

    def write(self, batch_df: DataFrame, plan: SchemaPlan, commit: Commit) -> None:
        file_store = self._files(self._details()) if self._exists() else None
        if file_store is None or self._needs_new_table(file_store, plan):
            self._rebuild(file_store, batch_df, plan, commit)
            return

        def add_columns() -> None:
            if plan.added:
                self.spark.sql(
                    f"ALTER TABLE {self._name} ADD COLUMNS ({StructType(list(plan.added)).toDDL()})"
                )
            commit.when_staged()

        # The catalog stores the schema, and columns missing from existing files are read as null.
        file_plan = (
            plan if plan.stored is None else SchemaPlan(plan.layout, plan.layout)
        )
        file_store.write(batch_df, file_plan, Commit(commit.id, add_columns))
        if file_store.target.folder_columns:
            self.spark.catalog.recoverPartitions(self._name)
        self.spark.catalog.refreshTable(self._name)

    def _exists(self) -> bool:
        return self._database.has_table(self.target.table)

    def _details(self) -> dict[str, Any]:
        return self._database.details(self.target.table)

    def _files(self, metadata: Mapping[str, Any]) -> ParquetFolder:
        if (
            metadata.get("provider", "").lower() != "parquet"
            or "num_buckets" in metadata
        ):
            raise InvalidJob(
                f"Table {self.target.table} must be a Parquet table without buckets"
            )
        storage_options = {
            "path": metadata["location"],
            "partition_by": metadata.get("partition_columns"),
        }
        return _TableFolder(
            self.spark,
            replace(
                self.target, type="parquet", conn=None, table=None, **storage_options
            ),
        )

    def _needs_new_table(self, file_store: ParquetFolder, plan: SchemaPlan) -> bool:
        if plan.stored is not None:
            return bool(plan.widened)
        return (
            bool(file_store.target.folder_columns)
            or normalize_schema(self.layout()) != plan.layout
        )

    def _rebuild(
        self,
        existing_store: ParquetFolder | None,
        batch_df: DataFrame,
        plan: SchemaPlan,
        commit: Commit,
    ) -> None:
        table = self.target.table
        database = self._database
        suffix = uuid.uuid4().hex[:12]
        staging_table = table + _NEW + suffix
        backup_table = table + _REPLACED + suffix
        writer = self._all_rows(
            conform_to_schema(batch_df, plan.layout), plan
        ).write.format("parquet")
        if plan.stored is not None:
            writer = writer.partitionBy(*existing_store.target.folder_columns)
        writer.option("compression", self.target.compression).saveAsTable(
            database.qualified(staging_table)
        )
        if commit.id:
            _get_commit_marker(
                self._files(database.details(staging_table)).folder, commit.id
            ).write_bytes(b"")
        commit.when_staged()

        if existing_store is not None:
            database.rename(table, backup_table)
            log.info("The former %s is kept as %s", table, backup_table)
        try:
            database.rename(staging_table, table)
        except Exception:
            self._undo_unfinished()
            raise

    def _all_rows(self, batch_df: DataFrame, plan: SchemaPlan) -> DataFrame:
        """Return the full table contents after applying the batch."""
        if plan.stored is None:
            return batch_df
        target = self.target
        existing_df = conform_to_schema(self.read(), plan.layout)
        if target.mode == "append":
            return existing_df.unionByName(batch_df)
        merge_options = {
            "keep_newest": target.keep_newest,
            "null_keys": target.null_keys,
        }
        return merge(
            existing_df, batch_df, target.keys, target.version_columns, **merge_options
        )


def _get_commit_marker(table_dir: Location, commit_id: str) -> Location:
    """Return the location of a rebuilt table's commit marker, which becomes visible atomically with its data."""
    return table_dir / f"_built_by_{commit_id}"
