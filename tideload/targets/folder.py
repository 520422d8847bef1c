"""Targets stored as directories of data files."""

from __future__ import annotations

import math
from abc import abstractmethod
from collections.abc import Collection

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    Observation,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tideload.commits import FolderCommits, settled
from tideload.errors import InvalidJob, TargetMissing
from tideload.folders import LAYOUT_FILE, FolderLayout, escape_partition_value
from tideload.frames import materialize
from tideload.functions.columns import column
from tideload.operators.joins import total_bytes
from tideload.operators.schema import (
    SchemaPlan,
    conform_to_schema,
    get_field,
    is_orderable,
)
from tideload.operators.upsert import select_rows_to_upsert
from tideload.plans.job import DATE_PARTITION_COLUMNS, Target
from tideload.storage import Location, escape_glob
from tideload.targets.base import Commit, TargetStore
from tideload.targets.displacement import ReplaceByCondition, ByKey, ReplaceStrategy

# An upsert distributes its batch and the affected files across the session's shuffle partitions. These are the min
# and max bytes per task, measured as in-memory row size because compressed file size is a poor estimate of it.
TASK_BYTES = (32 << 20, 256 << 20)


class FolderTarget(TargetStore):
    """File-based target. Appends add files; upserts and partial overwrites also rewrite files with replaced rows.

    An upsert materializes its deduplicated batch first, so the source is deduplicated only once and the size of the
    keys is known before the join. Each output file holds a sorted key range, so a later batch of nearby keys
    rewrites few files.
    """

    def __init__(self, spark: SparkSession, target: Target):
        super().__init__(spark, target)
        self.folder = Location.of(spark, target.path)
        self._commits = FolderCommits(self.folder)

    @abstractmethod
    def _reader(self) -> DataFrameReader:
        """Return a reader for the files written by `_writer`."""

    @abstractmethod
    def _writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer for `df` in the target's format."""

    @abstractmethod
    def _read_foreign(self) -> DataFrame:
        """Read a target written by an external tool."""

    @abstractmethod
    def _files_stay_valid(self, plan: SchemaPlan) -> bool:
        """Return whether the existing files are compatible with new files in the planned schema."""

    def layout(self) -> StructType | None:
        metadata = self._stored_description()
        return None if metadata is None else metadata.layout

    def read(self) -> DataFrame:
        with settled(self.folder.at(escape_glob(self.folder.uri))):
            schema = self.layout()
            if schema is None:
                raise TargetMissing(f"Target {self.target.label} does not exist")
            return conform_to_schema(self._scan(schema), schema)

    def replaced_versions(self) -> list[Location]:
        """List the directories of files replaced by overwrites and upserts, newest first. Loads never read them."""
        return self._commits.replaced_versions()

    def data_files(self) -> DataFrame:
        """Return the `path` and `length` of each data file without opening it."""
        return (
            self.spark.read.format("binaryFile")
            .load(escape_glob(self.folder.uri))
            .select("path", "length")
        )

    def has_commit(self, commit_id: str) -> bool:
        return self._commits.has(commit_id)

    def _undo_unfinished(self) -> None:
        self._commits.undo_unfinished()

    def _leased_place(self) -> Location | None:
        return self.folder

    @property
    def writes_in_one_pass(self) -> bool:
        return super().writes_in_one_pass and not self._is_clustered

    @property
    def _is_clustered(self) -> bool:
        return bool(self.target.keys) and self.target.mode != "append"

    def plan(self, schema: StructType, policy: str | None = None) -> SchemaPlan:
        if self.target.calendar_column:
            get_field(schema, self.target.calendar_column, "calendar column")
            schema = StructType(
                [
                    *schema,
                    *(
                        StructField(name, IntegerType())
                        for name in DATE_PARTITION_COLUMNS
                    ),
                ]
            )
        plan = super().plan(schema, policy)
        if plan.stored is not None:
            existing = self._stored_description().folder_columns
            requested = list(self.target.folder_columns)
            if [name.lower() for name in existing] != [
                name.lower() for name in requested
            ]:
                raise InvalidJob(
                    f"Target {self.target.label} has folders by {existing}, not by {requested}"
                )
        return plan

    def accepted(self, batch: DataFrame) -> DataFrame:
        if not self.target.replace_where:
            return batch
        return (
            self._with_calendar(batch)
            .where(self.target.replace_where)
            .select(*map(column, batch.columns))
        )

    def write(self, batch: DataFrame, plan: SchemaPlan, commit: Commit) -> None:
        df = conform_to_schema(self._with_calendar(batch), plan.layout)
        target = self.target
        with self._commits.staging() as work_dir:
            if plan.stored is not None and target.mode == "upsert":
                df, size_bytes, strategy = self._winners(df, plan, work_dir / "batch")
            else:
                df, size_bytes = self._reduced(df), None
                strategy = (
                    ReplaceByCondition(target.replace_where)
                    if target.replace_where
                    else None
                )
            if (
                plan.stored is None
                or not self._files_stay_valid(plan)
                or self.folder.is_file()
            ):
                self._replace_folder(df, strategy, plan, work_dir / "rows", commit)
            else:
                self._exchange_files(
                    df, size_bytes, strategy, plan, work_dir / "rows", commit
                )

    def _winners(
        self, df: DataFrame, plan: SchemaPlan, batch_dir: Location
    ) -> tuple[DataFrame, int, ReplaceStrategy | None]:
        """Materialize the rows to upsert in `batch_dir`. Return them, their `total_bytes` and the replace strategy."""
        target, observation = self.target, Observation()
        if target.keep_newest:
            df = select_rows_to_upsert(
                self._stored_rows(plan),
                df,
                target.keys,
                target.version_columns,
                target.null_keys,
            )
        else:
            df = self._reduced(df)
        key_metrics = ByKey.figures(
            [get_field(plan.layout, key) for key in target.keys]
        )
        df = materialize(
            df.observe(
                observation, total_bytes(plan.layout).alias("bytes"), *key_metrics
            ),
            batch_dir.uri,
        )
        keys_df = df.select(*map(column, target.keys))
        size_bytes = observation.get["bytes"]
        return (
            df,
            size_bytes,
            ByKey(keys_df, observation.get, target.null_keys) if size_bytes else None,
        )

    def _replace_folder(
        self,
        df: DataFrame,
        strategy: ReplaceStrategy | None,
        plan: SchemaPlan,
        staging_dir: Location,
        commit: Commit,
    ) -> None:
        if plan.stored is not None:
            existing_df = self._stored_rows(plan)
            df = df.unionByName(
                strategy.staying(existing_df) if strategy else existing_df
            )
        self._describe(
            staging_dir, plan.layout, files_tell=self._stage(df, staging_dir) > 0
        )
        commit.when_staged()
        self._commits.replace_folder(staging_dir, commit.id)

    def _exchange_files(
        self,
        df: DataFrame,
        size_bytes: int | None,
        strategy: ReplaceStrategy | None,
        plan: SchemaPlan,
        staging_dir: Location,
        commit: Commit,
    ) -> None:
        affected_files = (
            self._files_that_lose_rows(plan.layout, strategy) if strategy else []
        )
        if affected_files:
            existing_df = conform_to_schema(
                self._scan(plan.layout, affected_files), plan.layout
            )
            if size_bytes is not None:
                size_bytes += existing_df.agg(total_bytes(plan.layout)).first()[0]
            df = df.unionByName(
                strategy.staying(existing_df, self._fits_one_task(size_bytes))
            )
        row_count = self._stage(df, staging_dir, size_bytes)
        files_to_add = list(staging_dir.data_files()) if row_count else []
        files_to_remove = list(affected_files)
        if plan.added or (files_to_remove and not row_count):
            metadata_files = self._describe(staging_dir, plan.layout, files_tell=False)
            files_to_add += metadata_files
            files_to_remove += [
                name for name in metadata_files if (self.folder / name).exists()
            ]
        commit.when_staged()
        if files_to_add or files_to_remove:
            self._commits.exchange_files(
                staging_dir, files_to_add, files_to_remove, commit.id
            )

    def _stage(
        self, df: DataFrame, staging_dir: Location, size_bytes: int | None = None
    ) -> int:
        """Write `df` (at most `size_bytes` in memory) to staging, hidden from readers, and return the row count."""
        partition_cols = [
            get_field(df.schema, name).name for name in self.target.folder_columns
        ]
        observation = Observation()
        df = self._arranged(df, partition_cols, size_bytes).observe(
            observation, F.count("*").alias("rows")
        )
        path_exprs = {
            name: self._folder_name(column(name))
            for name in self._description(df.schema).text_folders
        }
        if self.target.calendar_column:
            widths = zip(DATE_PARTITION_COLUMNS, (4, 2, 2))
            path_exprs |= {
                name: F.lpad(F.col(name).cast("string"), width, "0")
                for name, width in widths
            }
        self._writer(df.withColumns(path_exprs) if path_exprs else df).partitionBy(
            *partition_cols
        ).save(staging_dir.uri)
        return observation.get["rows"]

    def _arranged(
        self, df: DataFrame, partition_cols: list[str], size_bytes: int | None
    ) -> DataFrame:
        if not self._is_clustered:
            # Unlike a repartition, a rebalance splits skewed partitions across tasks and coalesces small ones.
            return (
                df.hint("rebalance", *map(column, partition_cols))
                if partition_cols
                else df
            )
        sort_cols = list(map(column, [*partition_cols, *self.target.keys]))
        if self._fits_one_task(size_bytes):
            return df.coalesce(1).sortWithinPartitions(*sort_cols)
        # Salt with a row hash to spread null or skewed keys across several range partitions.
        salt = F.xxhash64(
            *(column(field.name) for field in df.schema if is_orderable(field.dataType))
        )
        task_count = [self._task_count(size_bytes)] if size_bytes else []
        return df.repartitionByRange(
            *task_count, *sort_cols, salt
        ).sortWithinPartitions(*sort_cols)

    def _fits_one_task(self, size_bytes: int | None) -> bool:
        return size_bytes is not None and self._task_count(size_bytes) == 1

    def _task_count(self, size_bytes: int) -> int:
        min_bytes, max_bytes = TASK_BYTES
        shuffle_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return max(
            1,
            min(shuffle_partitions, math.ceil(size_bytes / min_bytes)),
            math.ceil(size_bytes / max_bytes),
        )

    def _folder_name(self, partition_value: Column) -> Column:
        return escape_partition_value(partition_value)

    def _stored_rows(self, plan: SchemaPlan) -> DataFrame:
        return conform_to_schema(self._scan(plan.stored), plan.layout)

    def _scan(self, schema: StructType, files: Collection[str] = ()) -> DataFrame:
        reader = self._reader().schema(schema)
        paths = [escape_glob((self.folder / name).uri) for name in files]
        df = (
            reader.load(paths, basePath=self.folder.uri)
            if files
            else reader.load(escape_glob(self.folder.uri))
        )
        return self._description(schema).decoded(df)

    def _files_that_lose_rows(
        self, schema: StructType, strategy: ReplaceStrategy
    ) -> list[str]:
        """Return the relative paths of files with rows to replace. Collects no more than the scan already lists."""
        with_path_df = self._scan(schema).select(
            "*", F.col("_metadata.file_path").alias("_file")
        )
        file_rows = strategy.leaving(with_path_df).select("_file").distinct().collect()
        depth = len(self.target.folder_columns) + 1
        return [
            "/".join(Location.decoded(path).split("/")[-depth:])
            for (path,) in file_rows
        ]

    def _with_calendar(self, batch: DataFrame) -> DataFrame:
        if not self.target.calendar_column:
            return batch
        date = column(self.target.calendar_column).cast("date")
        return batch.withColumns(
            dict(
                zip(
                    DATE_PARTITION_COLUMNS,
                    (F.year(date), F.month(date), F.dayofmonth(date)),
                )
            )
        )

    def _description(self, schema: StructType) -> FolderLayout:
        return FolderLayout(
            schema, self.target.folder_columns, self.target.calendar_column
        )

    def _describe(
        self, staging_dir: Location, schema: StructType, files_tell: bool
    ) -> list[str]:
        """Write schema metadata files next to the data and return their names.

        `files_tell` is true if the schema can be inferred from any single data file.
        """
        self._description(schema).write_to(staging_dir)
        return [LAYOUT_FILE]

    def _is_described(self) -> bool:
        return (self.folder / LAYOUT_FILE).exists()

    def _stored_description(self) -> FolderLayout | None:
        if metadata := FolderLayout.of(self.folder):
            return metadata
        sample_file = (
            next(self.folder.data_files(), None) if self.folder.exists() else None
        )
        if sample_file is None:
            return None
        partition_cols = tuple(
            segment.partition("=")[0] for segment in sample_file.split("/")[:-1]
        )
        return FolderLayout(self._read_foreign().schema, partition_cols)
