"""Read Parquet files, directories and glob patterns."""

from __future__ import annotations

import io
import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from datetime import date, timedelta
from functools import partial, reduce

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    LongType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tideload.commits import settled
from tideload.errors import SourceMissing
from tideload.folders import FolderLayout
from tideload.frames import union_all
from tideload.functions.columns import column
from tideload.functions.text import from_epoch_microseconds
from tideload.operators.schema import (
    conform_to_schema,
    get_field,
    fields_by_name,
    merge_schemas,
)
from tideload.plans.job import DATE_PARTITION_COLUMNS, Source
from tideload.sources.hints import ReadHints
from tideload.sources.time_ranges import (
    MICROSECONDS,
    MILLISECONDS,
    NANOSECONDS,
    TimeRange,
)
from tideload.storage import Location, escape_glob, spark_uri

log = logging.getLogger(__name__)

_FOOTER_READ_PARALLELISM = 32
_FILE_COLUMNS = ("path", "modificationTime", "length", "content")


def read_parquet(
    spark: SparkSession, source: Source, hints: ReadHints = ReadHints()
) -> DataFrame:
    """Read a Parquet source, merging schemas by column name to keep columns that only some files have.

    Another job's target is read with its recorded schema, and its date partitions are pruned to the hinted range.
    """
    root = Location.of(spark, source.path)
    times = TimeRange.wanted_of(source, hints)
    with settled(root):
        folder_layout = (
            None if source.schema or source.mixed_layouts else FolderLayout.around(root)
        )
        schema = folder_layout.layout if folder_layout else source.schema
        pruning_kwargs = {
            "times": times,
            "folders": _build_date_partition_filter(folder_layout, times),
        }
        read = partial(
            read_files,
            spark,
            schema=schema,
            mixed_layouts=source.mixed_layouts,
            **pruning_kwargs,
        )
        if not source.days:
            df = read([spark_uri(source.path)])
        elif partitions := list_day_partitions(root, *source.day_range):
            df = read(
                [escape_glob(partition.uri) for partition in partitions],
                basePath=root.uri,
            )
        else:
            empty_df = read(
                [escape_glob(root.uri)], times=None, mergeSchema="false"
            ).limit(0)
            df = empty_df.withColumns(
                dict.fromkeys(DATE_PARTITION_COLUMNS, F.lit(None).cast("int"))
            )
    return (
        conform_to_schema(folder_layout.decoded(df), folder_layout.layout)
        if folder_layout
        else df
    )


def read_files(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType | str | None = None,
    mixed_layouts: bool = False,
    times: TimeRange | None = None,
    folders: Column | None = None,
    **options: str,
) -> DataFrame:
    """Read the files into one DataFrame using `schema` or their merged schema. `options` are passed to Spark's reader.

    Rows outside `times` may be skipped. `folders` is a partition filter that every row within `times` must satisfy.
    """
    options = {"mergeSchema": "true", **options}
    reader = spark.read.options(**options)
    if schema or not mixed_layouts:
        try:
            df = (reader.schema(schema) if schema else reader).parquet(*paths)
        except (Py4JJavaError, PySparkException) as error:
            if not any(
                cause in str(error)
                for cause in ("TIMESTAMP(NANOS", "CANNOT_MERGE_SCHEMAS")
            ):
                raise
            log.info(
                "The files disagree on a type or hold nanoseconds; reading them again layout by layout"
            )
        else:
            files = _FileGroup(spark, paths, options, df.schema)
            if not files.can_skip_by(times):
                return df
            is_single_inferred_file = not schema and len(df._jdf.inputFiles()) == 1
            return (
                files.skipping(times).rows()
                if is_single_inferred_file
                else files.within(times, folders)
            )

    groups = _group_files_by_schema(_FileGroup(spark, paths, options, StructType()))
    merged_schema = reduce(
        lambda acc, group: merge_schemas(acc, group.layout).layout, groups, StructType()
    )
    group_dfs = (
        group.within(times, folders) if group.can_skip_by(times) else group.rows()
        for group in groups
    )
    return union_all(
        conform_to_schema(group_df, merged_schema) for group_df in group_dfs
    )


def list_day_partitions(
    root: Location, start_date: date, end_date: date
) -> list[Location]:
    """List the `year=/month=/day=` partitions in an inclusive date range, without listing the files of other days."""
    days = [
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    ]
    date_prefixes = {
        (day.year, day.month, day.day)[:depth] for day in days for depth in (1, 2, 3)
    }
    partitions = [((), root)]
    for level in ("year", "month", "day"):
        children = [
            ((*values, int(child.name.partition("=")[2])), child)
            for values, folder in partitions
            for child in folder.glob(f"{level}=[0-9]*")
        ]
        partitions = [
            (values, folder) for values, folder in children if values in date_prefixes
        ]
    return [folder for _, folder in partitions]


def _build_date_partition_filter(
    folder_layout: FolderLayout | None, times: TimeRange | None
) -> Column | None:
    """Build a partition filter for DATE or TIMESTAMP_NTZ only: a TIMESTAMP's date depends on the writer's time zone."""
    if not (
        folder_layout
        and times
        and times.column.lower() == (folder_layout.calendar_column or "").lower()
    ):
        return None
    if get_field(folder_layout.layout, times.column).dataType not in (
        DateType(),
        TimestampNTZType(),
    ):
        return None
    return times.holds(F.make_date(*DATE_PARTITION_COLUMNS), DateType())


@dataclass(frozen=True)
class _FileGroup:
    """Files readable in a single scan. `nanosecond_times` columns are read as longs and truncated to microseconds."""

    spark: SparkSession
    paths: Sequence[str]
    options: Mapping[str, str]
    layout: StructType
    nanosecond_times: frozenset[str] = frozenset()

    def rows(self) -> DataFrame:
        long_fields = {
            name: StructField(name, LongType()) for name in self.nanosecond_times
        }
        read_schema = StructType(
            [long_fields.get(field.name, field) for field in self.layout]
        )
        df = (
            self.spark.read.options(**self.options)
            .schema(read_schema)
            .parquet(*self.paths)
        )
        return df.withColumns(
            {
                name: _nanos_to_timestamp(self.layout[name])
                for name in self.nanosecond_times
            }
        )

    def only(self, uris: Sequence[str]) -> _FileGroup:
        """Return a group restricted to `uris`, preserving the partition columns of the full group."""
        depth = Location.of(self.spark, self.paths[0]).uri.count("/") + 1
        roots = {"/".join(uri.split("/")[:depth]) for uri in uris}
        base_path_option = (
            {"basePath": min(roots)}
            if len(roots) == 1 and roots.isdisjoint(uris)
            else {}
        )
        return replace(
            self,
            paths=list(map(escape_glob, uris)),
            options={**base_path_option, **self.options},
        )

    def can_skip_by(self, times: TimeRange | None) -> bool:
        field = times and fields_by_name(self.layout).get(times.column.lower())
        return (
            bool(field)
            and field.dataType == TimestampNTZType()
            and "." not in field.name
        )

    def skipping(self, times: TimeRange) -> _FileGroup:
        """Return a copy configured to skip row groups and pages outside the time range."""
        name = get_field(self.layout, times.column).name
        units = (
            [NANOSECONDS]
            if name in self.nanosecond_times
            else [MILLISECONDS, MICROSECONDS]
        )
        return replace(
            self,
            options={**self.options, **times.reader_options(self.spark, name, units)},
        )

    def within(self, times: TimeRange, folders: Column | None) -> DataFrame:
        """Read the rows within a time range.

        Any filter that Spark pushes down later overrides the range predicate. The matching files are therefore
        found first by scanning only the time column, with each task skipping data using footer statistics.
        """
        field = get_field(self.layout, times.column)
        pushdown_group = self.skipping(times)
        predicate = times.holds(column(field.name), field.dataType) & F.lit(
            True if folders is None else folders
        )
        try:
            matching_files = (
                pushdown_group.rows()
                .where(predicate)
                .select("_metadata.file_path")
                .distinct()
                .collect()
            )
        except (Py4JJavaError, PySparkException) as error:
            if "FilterPredicate column" not in str(error):
                raise
            log.info(
                "Some files do not store %s in 64 bits, so none is skipped", field.name
            )
            return self.rows()
        if not matching_files:
            return self.rows().limit(0)
        return (
            pushdown_group.only([Location.decoded(uri) for (uri,) in matching_files])
            .rows()
            .where(predicate)
        )


def _group_files_by_schema(files: _FileGroup) -> list[_FileGroup]:
    """Group files by footer schema, ordering the groups by ascending column count regardless of file names.

    Spark's `mergeSchema` fails when a column is 32-bit in some files and 64-bit in others. Footers are read through
    Hadoop with the session's credentials, and Spark infers each group's schema from one of its files.
    """
    spark = files.spark
    listing_df = (
        spark.read.options(**files.options).format("binaryFile").load(list(files.paths))
    )
    file_sizes = {
        Location.decoded(uri): size
        for uri, size in listing_df.select("_metadata.file_path", "length").collect()
    }
    if not file_sizes:
        raise SourceMissing(f"No parquet files at {', '.join(files.paths)}")
    to_location = Location.of(spark, min(file_sizes)).at
    uris_by_schema = defaultdict(list)

    def read_schema_key(uri: str) -> str:
        return repr(_read_footer(to_location(uri), file_sizes[uri]).schema).partition(
            "\n"
        )[2]

    with ThreadPoolExecutor(_FOOTER_READ_PARALLELISM) as pool:
        for uri, schema_key in zip(file_sizes, pool.map(read_schema_key, file_sizes)):
            uris_by_schema[schema_key].append(uri)

    nanos_session = _create_nanos_as_long_session(spark)
    groups = []
    for uris in uris_by_schema.values():
        arrow_schema = _read_footer(
            to_location(uris[0]), file_sizes[uris[0]]
        ).schema.to_arrow_schema()
        spark_schema = nanos_session.read.parquet(escape_glob(uris[0])).schema
        nanos_types = {
            field.name: TimestampType() if field.type.tz else TimestampNTZType()
            for field in arrow_schema
            if pa.types.is_timestamp(field.type)
            and spark_schema[field.name].dataType == LongType()
        }
        fields = {
            field.name: StructField(
                field.name, nanos_types.get(field.name, field.dataType)
            )
            for field in spark_schema
        }
        fields |= {
            field.name: field
            for field in listing_df.schema
            if field.name not in (*_FILE_COLUMNS, *fields)
        }
        group = files if len(uris) == len(file_sizes) else files.only(uris)
        groups.append(
            replace(
                group,
                layout=StructType(list(fields.values())),
                nanosecond_times=frozenset(nanos_types),
            )
        )
    return sorted(groups, key=lambda group: (len(group.layout), group.layout.names))


def _read_footer(file: Location, file_size: int) -> pq.FileMetaData:
    footer_length = int.from_bytes(file.read_bytes(file_size - 8)[:4], "little")
    return pq.read_metadata(
        io.BytesIO(file.read_bytes(max(0, file_size - 8 - footer_length)))
    )


def _create_nanos_as_long_session(spark: SparkSession) -> SparkSession:
    """Create a session that can infer schemas with nanosecond timestamps, leaving the caller's config unchanged."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if name.startswith(("fs.", "spark.sql.parquet.")):
            session.conf.set(name, value)
    session.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
    return session


def _nanos_to_timestamp(field: StructField) -> Column:
    nanoseconds = column(field.name)
    microseconds = F.call_function(
        "div", nanoseconds - F.pmod(nanoseconds, 1000), F.lit(1000)
    )
    return (
        F.timestamp_micros(microseconds)
        if field.dataType == TimestampType()
        else from_epoch_microseconds(microseconds)
    )
