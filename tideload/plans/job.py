"""Configuration for load jobs. Each object is validated on construction, before any data is read."""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, fields, replace
from datetime import date
from typing import Any

from tideload.errors import InvalidJob

# Allowed setting values.
FILE_TYPES = ("parquet", "csv")
SERVER_TYPES = ("postgres", "snowflake")
DATABASE_TYPES = (*SERVER_TYPES, "database")
WRITE_MODES = ("overwrite", "append", "upsert")
SCHEMA_POLICIES = ("ignore", "fail", "evolve")
CODECS = ("zstd", "snappy", "gzip", "none")
NULL_KEY_RULES = ("add", "drop", "match")
BAD_FILE_RULES = ("fail", "skip")
MIN_PREVIEW_ROWS, MAX_PREVIEW_ROWS = 1, 100_000
NAME_CHARACTERS = "A-Za-z0-9_"

DEFAULT_WRITE_MODE = "append"
DEFAULT_SCHEMA_POLICY = "ignore"
DATE_PARTITION_COLUMNS = ("year", "month", "day")

_NAME_PATTERN = f"[{NAME_CHARACTERS}]+"
_TABLE_NAME_PATTERN = rf"{_NAME_PATTERN}(\.{_NAME_PATTERN}){{0,2}}"
_KEY_LIST_PATTERN = f"[{NAME_CHARACTERS}.]+(,[{NAME_CHARACTERS}.]+)*"
_LOOKBACK_PATTERN = r"[0-9]+(\.[0-9]+)?|[0-9]+ (second|minute|hour|day|week)s?"
_URI_CREDENTIALS_PATTERN = r"\w+://[^/:@]+:[^/@]+@"


def _require(condition: object, message: str) -> None:
    if not condition:
        raise InvalidJob(message)


def _require_choice(setting: str, value: object, choices: Collection[str]) -> None:
    _require(
        value in choices,
        f"Unknown {setting} {value!r}; choose from {', '.join(choices)}",
    )


def _require_path(path: str | None, label: str) -> None:
    _require(path, f"A {label} needs a path")
    _require(
        not re.match(_URI_CREDENTIALS_PATTERN, str(path)),
        f"Credentials belong to the session, not in a {label}'s path",
    )


def _parse_column_names(value: str | Sequence[str] | None) -> tuple[str, ...]:
    """Parse column names from a sequence or a comma-separated string."""
    if not value:
        return ()
    return (
        tuple(name.strip() for name in value.split(","))
        if isinstance(value, str)
        else tuple(value)
    )


def require_table_name(name: str) -> None:
    """Validate a table name. Names are interpolated into SQL unquoted, so only simple identifiers are allowed."""
    _require(
        re.fullmatch(_TABLE_NAME_PATTERN, name),
        f"Invalid table name {name!r}; use up to three pieces of ASCII letters, digits and underscores, "
        "with dots between",
    )


def require_preview_size(num_rows: int) -> None:
    _require(
        type(num_rows) is int and MIN_PREVIEW_ROWS <= num_rows <= MAX_PREVIEW_ROWS,
        f"sample_rows must be from {MIN_PREVIEW_ROWS} to {MAX_PREVIEW_ROWS}, not {num_rows!r}",
    )


def require_known_settings(settings_class: type, names: Collection[str]) -> None:
    unknown = sorted(set(names) - {setting.name for setting in fields(settings_class)})
    _require(
        not unknown, f"Unknown {settings_class.__name__} settings: {', '.join(unknown)}"
    )


@dataclass(frozen=True)
class Source:
    """Source configuration for a job.

    Attributes:
        type: `parquet`, `csv`, `postgres`, `snowflake`, `database` (a JDBC URL or `catalog:NAME`) or
            `query` (Spark SQL over `inputs` and the session's tables).
        path: A file, directory or glob pattern.
        conn: The database to connect to.
        object: The table or view, as `table`, `schema.table` or `database.schema.table`.
        query: A SQL query. Takes precedence over `object` and is pushed down for database sources.
        inputs: The sources that a `query` source can reference as tables.
        columns: SQL expressions to load instead of all columns.
        where: A SQL predicate on those columns, used to filter rows.
        incremental_key: The column whose maximum loaded value is saved as the watermark.
        lookback_window: How far behind the watermark to start: `3 days`, or a number for numeric keys.
        schema: The file schema as DDL. Skips schema inference.
        mixed_layouts: Whether the Parquet files are known to have conflicting column types. Skips detecting this.
        days: The first and last day to read from `year=/month=/day=` partitions.
        delimiter, header: The CSV dialect. Inferred if not set.
        multiline: Whether quoted CSV fields may contain line breaks.
        strict_quotes: Treat a quote inside an unquoted CSV field as an error (per RFC 4180), not a literal.
        bad_files: Whether to `fail` the run or `skip` the entire file when a CSV file has a malformed record.
        split_by: The partition column for database reads; defaults to the table's primary key. Its value
            must be immutable, or a row could be read twice or missed.
        connections: The maximum number of concurrent connections for the read.
    """

    type: str
    path: str | None = None
    conn: str | None = field(default=None, repr=False)
    object: str | None = None
    query: str | None = None
    inputs: Mapping[str, Source] = field(default_factory=dict)
    columns: Sequence[str] = ()
    where: str | None = None
    incremental_key: str | None = None
    lookback_window: str | None = None
    schema: str | None = None
    mixed_layouts: bool = False
    days: Sequence[date | str] = ()
    delimiter: str | None = None
    header: bool | None = None
    multiline: bool = True
    strict_quotes: bool = False
    bad_files: str = "fail"
    split_by: str | None = None
    connections: int = 16

    def __post_init__(self) -> None:
        _require_choice(
            "source type", self.type, (*FILE_TYPES, *DATABASE_TYPES, "query")
        )
        _require_choice("bad_files", self.bad_files, BAD_FILE_RULES)
        if self.type in FILE_TYPES:
            _require_path(self.path, f"{self.type} source")
            _require(
                not self.query,
                "To query files, name them as inputs of a source of type query",
            )
        elif self.type in DATABASE_TYPES:
            _require(self.conn, f"A {self.type} source needs a conn")
            _require(
                self.object or self.query,
                f"A {self.type} source needs an object or a query",
            )
        else:
            _require(self.query, "A query source needs a query")
        for name in filter(None, [self.object, *self.inputs]):
            require_table_name(name)
        if self.lookback_window is not None:
            _require(self.incremental_key, "lookback_window needs an incremental_key")
            _require(
                re.fullmatch(_LOOKBACK_PATTERN, str(self.lookback_window)),
                f"Invalid lookback_window {self.lookback_window!r}; give a number or a length such as '3 days'",
            )
        if self.days:
            _require(self.type == "parquet", "days applies to parquet sources only")
            start_date, end_date = self.day_range
            _require(
                start_date <= end_date,
                f"The first day {start_date} lies after the last day {end_date}",
            )
        _require(
            not isinstance(self.columns, str), "columns must be a list of expressions"
        )
        _require(self.connections >= 1, "connections must be at least 1")

    @property
    def day_range(self) -> tuple[date, date]:
        """The start and end dates parsed from `days`."""
        try:
            start_date, end_date = (date.fromisoformat(str(day)) for day in self.days)
        except ValueError:
            raise InvalidJob(
                f"days must be a first and a last day as yyyy-MM-dd, not {self.days!r}"
            ) from None
        return start_date, end_date


@dataclass(frozen=True)
class Target:
    """Target configuration and write options for a job.

    Attributes:
        type: `parquet`, `csv`, `postgres`, `snowflake` or `database` (a JDBC URL or `catalog:NAME`).
        path: The directory of a file target.
        conn, table: The database and table of a database target.
        mode: `overwrite`, `append` or `upsert`.
        compression: The Parquet codec.
        schema_evolution: The policy for new or widened source columns. `evolve` updates the target
            schema; `fail` and `ignore` both abort, so columns are never silently dropped.
        keep_types: Cast source values to the target's types instead of comparing types. The cast may
            lose precision, and in ANSI mode a value that does not fit fails the run.
        unique_key: The comma-separated columns on which an upsert matches rows.
        order_by: The columns that determine the latest version of a key; defaults to the incremental key.
        keep_newest: Discard an incoming row if the target has a newer row for the same key.
        null_keys: Whether rows with a null in the key are all inserted, dropped, or matched like any other.
        partition_by: The partition columns.
        calendar_column: The date or timestamp column used to derive `year=YYYY/month=MM/day=DD` partitions.
        replace_where: A SQL predicate that limits an overwrite to matching rows.
        connections: The maximum number of concurrent connections for a database write.
        wait_s: Seconds to wait for another run's lock on the target or job before raising `Busy`.
    """

    type: str
    path: str | None = None
    conn: str | None = field(default=None, repr=False)
    table: str | None = None
    mode: str = DEFAULT_WRITE_MODE
    compression: str = "zstd"
    schema_evolution: str = DEFAULT_SCHEMA_POLICY
    keep_types: bool = False
    unique_key: str | Sequence[str] | None = None
    order_by: str | Sequence[str] | None = None
    keep_newest: bool = False
    null_keys: str = "add"
    partition_by: str | Sequence[str] | None = None
    calendar_column: str | None = None
    replace_where: str | None = None
    connections: int = 16
    wait_s: float = 0.0

    def __post_init__(self) -> None:
        _require_choice("target type", self.type, (*FILE_TYPES, *DATABASE_TYPES))
        _require_choice("mode", self.mode, WRITE_MODES)
        _require_choice("compression", self.compression, (*CODECS, "uncompressed"))
        _require_choice("schema_evolution", self.schema_evolution, SCHEMA_POLICIES)
        _require_choice("null_keys", self.null_keys, NULL_KEY_RULES)
        if self.type in FILE_TYPES:
            _require_path(self.path, f"{self.type} target")
        else:
            _require(
                self.conn and self.table,
                f"A {self.type} target needs a conn and a table",
            )
            _require(
                not (self.folder_columns or self.replace_where),
                "Folders and replace_where need a file target",
            )
            require_table_name(self.table)
        if self.unique_key and isinstance(self.unique_key, str):
            _require(
                re.fullmatch(_KEY_LIST_PATTERN, self.unique_key),
                f"Invalid unique_key {self.unique_key!r}",
            )
        _require(self.keys or self.mode != "upsert", "An upsert needs a unique_key")
        _require(
            not self.replace_where or self.mode == "overwrite",
            "replace_where needs mode overwrite",
        )
        _require(self.connections >= 1, "connections must be at least 1")

    @property
    def keys(self) -> tuple[str, ...]:
        """The column names parsed from `unique_key`."""
        return _parse_column_names(self.unique_key)

    @property
    def version_columns(self) -> tuple[str, ...]:
        """The column names parsed from `order_by`."""
        return _parse_column_names(self.order_by)

    @property
    def folder_columns(self) -> tuple[str, ...]:
        """The partition columns, outermost first."""
        return (
            DATE_PARTITION_COLUMNS if self.calendar_column else ()
        ) + _parse_column_names(self.partition_by)

    @property
    def replaces_everything(self) -> bool:
        return self.mode == "overwrite" and not self.replace_where

    @property
    def label(self) -> str:
        """The target's display name for messages. Omits the connection string, which may contain a password."""
        return str(self.path if self.type in FILE_TYPES else self.table)


@dataclass(frozen=True)
class RunOptions:
    """Reporting and load options for a job. They can be overridden for a single run.

    Attributes:
        compute_counts: Report the number of rows in the batch.
        sample_data, sample_rows: Whether to report a preview, and how many rows it includes.
        compute_summary: Report a profile of every column.
        full_refresh, ignore_watermark: Load the entire source. The write mode is unchanged.
        schema_evolution: Overrides the target's schema evolution policy.
        up_to: An inclusive upper bound on the incremental key. Rows above it are deferred to a later run.
    """

    compute_counts: bool = True
    sample_data: bool = True
    sample_rows: int = 50
    compute_summary: bool = False
    full_refresh: bool = False
    ignore_watermark: bool = False
    schema_evolution: str | None = None
    up_to: str | None = None

    def __post_init__(self) -> None:
        require_preview_size(self.sample_rows)
        if self.schema_evolution is not None:
            _require_choice("schema_evolution", self.schema_evolution, SCHEMA_POLICIES)
        for flag in (
            setting.name
            for setting in fields(self)
            if isinstance(setting.default, bool)
        ):
            _require(
                isinstance(getattr(self, flag), bool), f"{flag} must be true or false"
            )

    def overridden(self, overrides: Mapping[str, Any]) -> RunOptions:
        require_known_settings(RunOptions, overrides)
        return replace(self, **overrides)

    @property
    def loads_everything(self) -> bool:
        return self.full_refresh or self.ignore_watermark


@dataclass(frozen=True)
class Job:
    """A load from one source to one target. Its watermark and run history are keyed by `name`."""

    name: str
    source: Source
    target: Target
    options: RunOptions = RunOptions()

    def __post_init__(self) -> None:
        _require(self.name, "A job needs a name")
        _require(
            self.source.lookback_window is None or self.target.mode != "append",
            "A lookback_window reads rows again, which mode append would double; use mode upsert",
        )

    @property
    def ordered_target(self) -> Target:
        """The target, with `order_by` defaulting to the incremental key."""
        key = self.source.incremental_key
        return (
            replace(self.target, order_by=[key])
            if key and not self.target.order_by
            else self.target
        )
