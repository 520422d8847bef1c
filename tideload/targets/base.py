"""Pre-write validation and write mode semantics shared by all target types."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tideload.errors import SchemaMismatch, TargetMissing
from tideload.leases import LeaseCheck, lease
from tideload.operators import schema as layouts
from tideload.operators.schema import SchemaPlan
from tideload.operators.upsert import latest_by_key
from tideload.operators.watermarks import Watermark, filter_at_least
from tideload.plans.job import Target
from tideload.storage import Location


@dataclass(frozen=True)
class Commit:
    """A commit ID and pre-commit hook that let a caller coordinate its own state with a write.

    Attributes:
        id: Recorded with the data so that `has_commit` can later check whether the write was applied.
        when_staged: Called after all rows have been read and staged, before any become visible.
    """

    id: str | None = None
    when_staged: Callable[[], None] = lambda: None


class TargetStore(ABC):
    """Base class for a directory or table that batches are written to."""

    holds_nested_columns = False
    is_table = False

    def __init__(self, spark: SparkSession, target: Target):
        self.spark = spark
        self.target = target
        self._verify_lease: LeaseCheck | None = None

    @abstractmethod
    def layout(self) -> StructType | None:
        """Return the target's schema, or None if the target does not exist."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the target's current rows."""

    @abstractmethod
    def write(self, batch_df: DataFrame, plan: SchemaPlan, commit: Commit) -> None:
        """Atomically write an `accepted` batch. Must run in the same `exclusive` block that created the plan.

        Unless `writes_in_one_pass` is true, the batch must be deterministic across evaluations.
        """

    @abstractmethod
    def has_commit(self, commit_id: str) -> bool:
        """Return whether a write with this commit ID has been applied."""

    @abstractmethod
    def _undo_unfinished(self) -> None:
        """Roll back any incomplete write left by a crashed writer."""

    @abstractmethod
    def _leased_place(self) -> Location | None:
        """Return the location that identifies the target's lease, or None if the target isolates writers itself."""

    @contextmanager
    def exclusive(self) -> Iterator[LeaseCheck]:
        """Acquire a reentrant, exclusive lease and repair the target. Raise `Busy` if the lease is unavailable."""
        if self._verify_lease:
            yield self._verify_lease
            return
        location = self._leased_place()
        target = self.target
        with (
            lease(location, f"Target {target.label}", target.wait_s)
            if location
            else nullcontext(lambda: None)
        ) as verify_lease:
            self._undo_unfinished()
            self._verify_lease = verify_lease
            try:
                yield verify_lease
            finally:
                self._verify_lease = None

    def repair(self) -> None:
        """Roll back incomplete writes from crashed writers. An active writer's commit is never affected."""
        with self.exclusive():
            pass

    @property
    def writes_in_one_pass(self) -> bool:
        """Whether each row of a batch is read once, by the task that writes it."""
        return self.target.mode != "upsert" and not self.target.folder_columns

    def plan(self, schema: StructType, policy: str | None = None) -> SchemaPlan:
        """Validate a batch schema and plan any changes without applying them. `policy` overrides the target's policy."""
        target = self.target
        schema = layouts.normalize_schema(layouts.fields_by_name(schema).values())
        self._require_usable_columns(schema)
        existing_schema = (
            self.layout() if self.is_table or not target.replaces_everything else None
        )
        if existing_schema is None:
            if self.is_table and target.mode != "overwrite":
                raise TargetMissing(
                    f"Table {target.label} does not exist; create it, or run once with mode overwrite"
                )
            return SchemaPlan(None, schema)
        if target.replaces_everything:
            plan = SchemaPlan(
                None, schema, added=layouts.find_new_columns(existing_schema, schema)
            )
        else:
            plan = layouts.merge_schemas(existing_schema, schema, target.keep_types)
        layouts.enforce_policy(plan, policy or target.schema_evolution, target.label)
        return plan

    def read_from(self, col_name: str, lower_bound: Watermark) -> DataFrame:
        """Read the rows where `col_name` is greater than or equal to `lower_bound`."""
        return filter_at_least(self.read(), col_name, lower_bound.value)

    def accepted(self, batch_df: DataFrame) -> DataFrame:
        """Return the subset of a batch that the target accepts."""
        return batch_df

    def load(self, batch_df: DataFrame, commit_id: str | None = None) -> None:
        """Validate and write a batch. Replaying an already applied `commit_id` is a no-op."""
        with self.exclusive() as verify_lease:
            if commit_id is None or not self.has_commit(commit_id):
                plan = self.plan(batch_df.schema)
                self.write(
                    self.accepted(batch_df), plan, Commit(commit_id, verify_lease)
                )

    def _require_usable_columns(self, schema: StructType) -> None:
        target = self.target
        for name in target.folder_columns:
            layouts.get_field(schema, name, "folder column")
        if target.mode == "upsert":
            for name in target.keys:
                layouts.get_field(schema, name, "key column")
            for name in target.version_columns:
                layouts.get_field(schema, name, "order column")
        nested_cols = [
            field.name for field in schema if layouts.is_nested(field.dataType)
        ]
        if nested_cols and not self.holds_nested_columns:
            raise SchemaMismatch(
                f"A {target.type} target cannot hold the nested columns {nested_cols}"
            )

    def _reduced(self, df: DataFrame) -> DataFrame:
        """Deduplicate to the latest row per key for an upsert; otherwise return the batch unchanged."""
        target = self.target
        if target.mode != "upsert":
            return df
        return latest_by_key(df, target.keys, target.version_columns, target.null_keys)
