"""Running aggregates over groups that are too large for a single window partition.

Each group is split into blocks of consecutive rows, and windows run per block rather than over a whole group.
A carry-in row is prepended to each block with the aggregate of all preceding blocks. The ordering
column must be non-null and unique within a group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideload.frames import materialize

# `F.sum`, `F.min` or `F.max`: an aggregate that can be applied to its own partial results.
Aggregate = Callable[[str], Column]

# Each block spans 2^14 line numbers or sorted rows.
BLOCK_BITS = 14


def with_running_aggregate(
    rows: DataFrame,
    group: str,
    position: str,
    aggregate: Aggregate,
    value: Column,
    name: str,
) -> DataFrame:
    """Add the running `aggregate` of `value` within each group, up to and including the current row.

    `position` must number a group's rows with few gaps (e.g. line numbers), so blocks can be assigned without a sort.
    """
    blocked_df = rows.withColumns(
        {"_block": F.shiftright(position, BLOCK_BITS), name: value}
    )
    return _accumulate(blocked_df, [group], position, aggregate, name)


def with_ordered_running_aggregate(
    rows: DataFrame,
    groups: Sequence[str],
    order_by: str,
    aggregate: Aggregate,
    value: Column,
    name: str,
) -> DataFrame:
    """Like `with_running_aggregate`, but ordered by a column of any type or distribution.

    The rows are sorted and materialized to assign blocks.
    """
    block_id = F.shiftright(F.monotonically_increasing_id(), BLOCK_BITS)
    blocked_df = materialize(
        rows.orderBy(*groups, order_by).withColumn("_block", block_id)
    )
    return _accumulate(
        blocked_df.withColumn(name, value), groups, order_by, aggregate, name
    )


def _accumulate(
    df: DataFrame, groups: Sequence[str], order_by: str, aggregate: Aggregate, name: str
) -> DataFrame:
    carry_in_window = (
        Window.partitionBy(*groups)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    per_block_df = df.groupBy(*groups, "_block").agg(aggregate(name).alias(name))
    running_window = (
        Window.partitionBy("_block", *groups)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        df.unionByName(
            per_block_df.withColumn(name, aggregate(name).over(carry_in_window)),
            allowMissingColumns=True,
        )
        .withColumn(name, aggregate(name).over(running_window))
        .where(F.col(order_by).isNotNull())
        .drop("_block")
    )
