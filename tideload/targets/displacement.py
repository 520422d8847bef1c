"""Strategies for selecting the existing rows that a batch replaces."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField

from tideload.functions.columns import all_of, column
from tideload.operators.joins import fits_broadcast, total_bytes, with_join_strategy
from tideload.operators.upsert import filter_by_keys


class ReplaceStrategy(Protocol):
    """Splits existing rows into those to replace and those to retain."""

    def leaving(self, existing_df: DataFrame) -> DataFrame:
        """Return the rows that the batch replaces."""

    def staying(
        self, existing_df: DataFrame, single_partition: bool = False
    ) -> DataFrame:
        """Return the rows to retain. Set `single_partition` if the caller will coalesce them into one partition."""


class ReplaceByCondition:
    """Partial overwrite strategy that replaces rows matching a SQL condition."""

    def __init__(self, condition: str):
        self._condition = F.expr(condition)

    def leaving(self, existing_df: DataFrame) -> DataFrame:
        return existing_df.where(self._condition)

    def staying(
        self, existing_df: DataFrame, single_partition: bool = False
    ) -> DataFrame:
        return existing_df.where(~self._condition.eqNullSafe(True))


class ByKey:
    """Upsert strategy that replaces rows whose key is in `keys_df`. `key_stats` holds the `figures` aggregate results."""

    def __init__(
        self, keys_df: DataFrame, key_stats: Mapping[str, Any], null_keys: str
    ):
        self._keys = with_join_strategy(keys_df, key_stats["key_bytes"])
        self._is_broadcast = fits_broadcast(
            keys_df.sparkSession, key_stats["key_bytes"]
        )
        self._null_keys = null_keys
        self._spans = [
            column(name).between(
                key_stats[f"least_{index}"], key_stats[f"greatest_{index}"]
            )
            for index, name in enumerate(keys_df.columns)
            if f"least_{index}" in key_stats and null_keys != "match"
        ]

    @staticmethod
    def figures(key_fields: Sequence[StructField]) -> list[Column]:
        """Return the aggregates to collect while writing the batch: total key size and min/max key values."""
        min_max_exprs = [
            agg_fn(column(field.name)).alias(f"{prefix}_{index}")
            for index, field in enumerate(key_fields)
            if isinstance(field.dataType, (IntegralType, StringType))
            for prefix, agg_fn in (("least", F.min), ("greatest", F.max))
        ]
        return [total_bytes(key_fields).alias("key_bytes"), *min_max_exprs]

    def leaving(self, existing_df: DataFrame) -> DataFrame:
        # The min/max predicates are pushed down to the scan, so a batch of recent IDs skips older row groups.
        return filter_by_keys(
            existing_df.where(all_of(self._spans)), self._keys, "semi", self._null_keys
        )

    def staying(
        self, existing_df: DataFrame, single_partition: bool = False
    ) -> DataFrame:
        retained_df = filter_by_keys(existing_df, self._keys, "anti", self._null_keys)
        # A task that coalesces a shuffled join holds every partition's hash table in memory until it finishes.
        return (
            retained_df.repartition(1)
            if single_partition and not self._is_broadcast
            else retained_df
        )
