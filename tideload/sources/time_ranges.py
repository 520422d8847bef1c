"""Parquet data skipping for timestamp filters that Spark cannot push down.

Spark pushes TIMESTAMP filters down to Parquet, but not filters on TIMESTAMP_NTZ or nanosecond columns. The reader
also accepts a predicate from its Hadoop configuration, and then uses statistics to skip row groups and pages as usual.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tideload.functions.text import from_text
from tideload.plans.job import Source
from tideload.sources.hints import ReadHints

MILLISECONDS = 10**3
MICROSECONDS = 10**6
NANOSECONDS = 10**9

_EPOCH = datetime(1970, 1, 1)
_INT_END, _LONG_END = 2**31, 2**63 - 1


@dataclass(frozen=True)
class TimeRange:
    """An inclusive range of `column` values from `first` to `last`. Also matches nulls when `first` is None."""

    column: str
    first: datetime | None = None
    last: datetime | None = None

    @classmethod
    def wanted_of(cls, source: Source, hints: ReadHints) -> TimeRange | None:
        """Return the hinted range, or None unless it has a time bound and the incremental key is a passthrough column."""
        if not source.incremental_key or not _is_passthrough_column(
            source.incremental_key, source
        ):
            return None
        start = _parse_datetime(hints.since and hints.since.value)
        end = _parse_datetime(hints.up_to)
        amount, _, unit = str(source.lookback_window or "0 days").partition(" ")
        if start and unit:
            start -= min(
                timedelta(**{unit.removesuffix("s") + "s": int(amount)}),
                start - datetime.min,
            )
        return cls(source.incremental_key, start, end) if start or end else None

    def holds(self, value: Column, data_type: DataType) -> Column:
        """Return a predicate that checks whether a timestamp, or any part of a date, falls within the range."""
        start, end = (
            from_text(F.lit(str(bound)), data_type) for bound in (self.first, self.last)
        )
        if self.first is None:
            return value.isNull() | (value <= end)
        return value >= start if self.last is None else value.between(start, end)

    def reader_options(
        self, spark: SparkSession, column_name: str, units: Iterable[int]
    ) -> dict[str, str]:
        """Build Parquet reader options that skip data outside the range, allowing for any of the timestamp `units`.

        Data without statistics is always read. So are nulls, because the column appears to be null in files that
        spell its name differently.
        """
        api = getattr(spark._jvm, "org.apache.parquet.filter2.predicate.FilterApi")
        long_col = api.longColumn(column_name)
        predicate = api.eq(long_col, None)
        for unit in units:
            low = _to_epoch_ticks(self.first or datetime.min, unit)
            high = _to_epoch_ticks(self.last or datetime.max, unit)
            # Py4J passes small numbers as Integer rather than Long, so widen such bounds past the 32-bit range.
            low = low if abs(low) > _INT_END else -_INT_END - 1
            high = high if abs(high) > _INT_END else _INT_END
            predicate = getattr(api, "or")(
                predicate,
                getattr(api, "and")(api.gtEq(long_col, low), api.ltEq(long_col, high)),
            )
        hadoop_conf = getattr(spark._jvm, "org.apache.hadoop.conf.Configuration")(False)
        input_format = getattr(
            spark._jvm, "org.apache.parquet.hadoop.ParquetInputFormat"
        )
        input_format.setFilterPredicate(hadoop_conf, predicate)
        return {
            input_format.FILTER_PREDICATE: hadoop_conf.get(
                input_format.FILTER_PREDICATE
            )
        }


def _to_epoch_ticks(timestamp: datetime, ticks_per_second: int) -> int:
    ticks = (
        (timestamp - _EPOCH)
        // timedelta(microseconds=1)
        * ticks_per_second
        // MICROSECONDS
    )
    return max(-_LONG_END, min(ticks, _LONG_END))


def _parse_datetime(value: object) -> datetime | None:
    """Parse an ISO date or timezone-naive timestamp, returning None for anything else."""
    is_naive_iso = re.fullmatch(
        r"\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d(\.\d{6})?)?", str(value)
    )
    try:
        return datetime.fromisoformat(str(value)) if is_naive_iso else None
    except ValueError:
        return None


def _is_passthrough_column(name: str, source: Source) -> bool:
    def is_passthrough(expression: str) -> bool:
        expression = expression.strip().strip("`").lower()
        return (
            expression == name.lower()
            or expression.startswith("*")
            and name.lower() not in expression
        )

    return not source.columns or any(map(is_passthrough, source.columns))
