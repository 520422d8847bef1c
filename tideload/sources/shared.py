"""Parse a CSV source once and cache it for all jobs that load it."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from tideload.frames import scoped_intermediates, scratch_tables
from tideload.plans.job import Source
from tideload.sources import read_source, apply_select_and_filter
from tideload.sources.hints import ReadHints

# Signature of `read_source` and of the drop-in replacement yielded by `shared_reader`.
SourceReader = Callable[[SparkSession, Source, ReadHints], DataFrame]


@dataclass
class _CachedCsv:
    """A CSV source's cached rows and the rejection reason for each skipped file, set by the first job to read it."""

    lock: Lock = field(default_factory=Lock)
    rows: DataFrame | None = None
    bad_files: dict[str, str] = field(default_factory=dict)


@contextmanager
def shared_reader(spark: SparkSession) -> Iterator[SourceReader]:
    """Yield a caching reader for jobs that load the same CSV files into several targets, sequentially or concurrently.

    Detecting CSV record boundaries, dialect and types takes several passes. The first job does this and materializes
    the typed rows until the context exits, so all jobs load the same snapshot of the files. Other source types are
    not cached.
    """
    cache: dict[str, _CachedCsv] = {}

    def read(session: SparkSession, source: Source, hints: ReadHints) -> DataFrame:
        if source.type != "csv":
            return read_source(session, source, hints)
        unfiltered_source = replace(source, columns=(), where=None)
        entry = cache.setdefault(
            repr((unfiltered_source, hints.stored, hints.keep_types)), _CachedCsv()
        )
        with entry.lock:
            if entry.rows is None:
                bad_files = {}
                with scoped_intermediates(session):
                    df = read_source(
                        session,
                        unfiltered_source,
                        replace(hints, on_bad_file=bad_files.__setitem__),
                    )
                    entry.rows, entry.bad_files = persist(df), bad_files
        for file_name, reason in entry.bad_files.items():
            hints.on_bad_file(file_name, reason)
        return apply_select_and_filter(entry.rows, source)

    with scratch_tables(spark) as persist:
        yield read
