"""General-purpose column expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column `name`, even if the name contains dots or spaces."""
    return F.col(quoted(name))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def all_keys_not_null(keys: Iterable[str]) -> Column:
    """Return true where all key columns are non-null."""
    return all_of(column(key).isNotNull() for key in keys)


def case_when(cases: Iterable[tuple[Column, object]]) -> Column:
    """Build a CASE WHEN from (condition, value) pairs. Defaults to null unless `.otherwise` is chained."""
    (condition, value), *remaining_cases = cases
    return reduce(
        lambda acc, case: acc.when(*case), remaining_cases, F.when(condition, value)
    )


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(value) < float("inf"), value)


def percentage(part: Column, total: Column) -> Column:
    """Return 100 * part / total, rounded half up to two decimals using exact arithmetic, or null if total is 0."""
    basis_points = F.call_function(
        "div", part * 20000 + total, F.nullif(total, F.lit(0)) * 2
    )
    return (basis_points.cast("decimal(9,0)") / 100).cast("decimal(9,2)")
