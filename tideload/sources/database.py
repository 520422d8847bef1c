"""Read database tables and queries."""

from __future__ import annotations

import math
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from tideload.databases import CatalogDatabase, JdbcDatabase, connect
from tideload.errors import SourceMissing
from tideload.operators.schema import get_field
from tideload.operators.watermarks import (
    Watermark,
    max_key_as_text,
    filter_at_most_or_null,
)
from tideload.plans.job import Source
from tideload.sources.query import as_subquery, run_query

MIN_ROWS_PER_CONNECTION = 100_000
_BUCKETS_PER_STEP = 256


def read_database(
    spark: SparkSession, source: Source, since: Watermark | None = None
) -> DataFrame:
    database = connect(spark, source.type, source.conn)
    if source.query:
        database.check_connection()
    elif not database.has_table(source.object):
        raise SourceMissing(f"Source table {source.object} does not exist")
    if isinstance(database, CatalogDatabase):
        return (
            run_query(spark, source.query, {})
            if source.query
            else database.read(source.object)
        )
    return _read_over_jdbc(database, source, since)


def _read_over_jdbc(
    database: JdbcDatabase, source: Source, since: Watermark | None
) -> DataFrame:
    """Read over parallel JDBC connections, using partitions of roughly equal size.

    The connections do not share a snapshot. If a row is updated after its partition was read and another
    connection picks up a later update, the watermark would skip that row permanently. The read is therefore
    capped at the maximum incremental key present before it starts, leaving newer changes for the next run.
    """
    relation = as_subquery(source.query) if source.query else source.object
    schema = database.read(relation).schema
    key = (
        get_field(schema, source.incremental_key, "incremental key")
        if source.incremental_key
        else None
    )
    watermark_predicate = _build_watermark_predicate(database, key, since)
    options = {}
    if key and isinstance(key.dataType, StringType):
        # Watermarks order strings by code point, but Spark's predicate pushdown would use the column's collation.
        relation = f"(SELECT * FROM {relation} WHERE {watermark_predicate}) newer_rows"
        key = None
        options = {"pushDownPredicate": "false"}

    candidates = _get_partition_column_candidates(database, source, schema)
    predicates = _build_partition_predicates(
        database, relation, candidates, source.connections, watermark_predicate
    )
    df = database.read(relation, predicates, **options)
    if not (key and predicates):
        return df
    key_name = database.dialect.quote(key.name)
    max_key_df = database.read(
        f"(SELECT MAX({key_name}) AS {key_name} FROM {relation}) newest"
    )
    upper_bound = max_key_df.agg(max_key_as_text(schema, key.name)).first()[0]
    return (
        df if upper_bound is None else filter_at_most_or_null(df, key.name, upper_bound)
    )


def _get_partition_column_candidates(
    database: JdbcDatabase, source: Source, schema: StructType
) -> list[StructField]:
    """Return candidate partition columns. They must be stable so concurrent updates cannot move rows between ranges."""
    if source.connections == 1:
        return []
    names = (
        [source.split_by]
        if source.split_by
        else [] if source.query else database.primary_key(source.object)
    )
    return [get_field(schema, name, "split_by column") for name in names]


def _build_watermark_predicate(
    database: JdbcDatabase, key: StructField | None, since: Watermark | None
) -> str:
    if not (key and since):
        return "1 = 1"
    name = database.dialect.quote(key.name)
    value = since.for_key(key.dataType).value
    if isinstance(key.dataType, StringType):
        return database.dialect.text_above(name, value) or "1 = 1"
    return f"{name} > {_to_sql_literal(database, value, key.dataType)}"


def _to_sql_literal(database: JdbcDatabase, value: str, data_type: DataType) -> str:
    return (
        value if isinstance(data_type, NumericType) else database.dialect.literal(value)
    )


class _HistogramBucket(NamedTuple):
    """Row count for the values from `low` to `high`, inclusive."""

    low: int
    high: int
    rows: int


class _RangePartitioning(NamedTuple):
    """A column's range partition boundaries and the row count of its largest partition."""

    largest: int
    name: str
    bounds: list[str]


def _build_partition_predicates(
    database: JdbcDatabase,
    relation: str,
    fields: list[StructField],
    max_partitions: int,
    condition: str,
) -> list[str]:
    """Build up to `max_partitions` disjoint predicates covering all rows, or none if one connection is enough.

    Range-partitions on the first column that splits the rows evenly, falling back to the least skewed one.
    """
    if not fields:
        return []
    row_count = int(
        database.fetch(f"SELECT COUNT(*) FROM {relation} WHERE {condition}")[0][0]
    )
    num_partitions = min(max_partitions, math.ceil(row_count / MIN_ROWS_PER_CONNECTION))
    if num_partitions <= 1:
        return []
    target_size = row_count / num_partitions
    candidates = []
    for field in fields:
        name = database.dialect.quote(field.name)
        if (
            isinstance(field.dataType, IntegralType)
            or getattr(field.dataType, "scale", None) == 0
        ):
            candidates.append(
                _partition_by_histogram(
                    name,
                    _build_histogram(
                        database, relation, name, condition, target_size / 4
                    ),
                    row_count,
                    target_size,
                )
            )
        else:
            candidates.append(
                _partition_by_rank(
                    database,
                    relation,
                    field,
                    condition,
                    row_count,
                    math.ceil(target_size),
                )
            )
        if candidates[-1].largest <= 1.5 * target_size:
            break
    _, name, bounds = min(candidates)
    if not bounds:
        return []
    inner_predicates = [
        f"{name} >= {low} AND {name} < {high}" for low, high in zip(bounds, bounds[1:])
    ]
    return [
        f"{name} < {bounds[0]} OR {name} IS NULL",
        *inner_predicates,
        f"{name} >= {bounds[-1]}",
    ]


def _partition_by_rank(
    database: JdbcDatabase,
    relation: str,
    field: StructField,
    condition: str,
    rows: int,
    share: int,
) -> _RangePartitioning:
    """Sort in the database and split at every `share`-th value, since strings and timestamps cannot be bucketed."""
    name = database.dialect.comparable(
        database.dialect.quote(field.name), field.dataType
    )
    ranked_sql = database.dialect.numbered(
        f"SELECT {name} AS v FROM {relation} WHERE {condition} AND {name} IS NOT NULL"
    )
    split_points = database.fetch(
        f"SELECT v, MIN(n) FROM ({ranked_sql}) ranked WHERE MOD(n - 1, {share}) = 0 GROUP BY v ORDER BY 2"
    )
    ranks = [0, *(int(rank) for _, rank in split_points[1:]), rows]
    max_size = max(high - low for low, high in zip(ranks, ranks[1:]))
    return _RangePartitioning(
        max_size,
        name,
        [
            _to_sql_literal(database, value, field.dataType)
            for value, _ in split_points[1:]
        ],
    )


def _build_histogram(
    database: JdbcDatabase, relation: str, name: str, condition: str, max_rows: float
) -> list[_HistogramBucket]:
    """Build a column's histogram as ascending buckets, each with at most `max_rows` rows or a single distinct value.

    Equal-width ranges between the minimum and maximum would skew nearly all rows into one task when ids have
    large gaps. Instead, the database counts the rows per bucket, and oversized buckets are split recursively.
    """

    def fetch_buckets(query: str) -> list[_HistogramBucket]:
        results = [row for row in database.fetch(query) if row[0] is not None]
        buckets = sorted(
            _HistogramBucket(*(int(Decimal(value)) for value in row)) for row in results
        )
        return [sub_bucket for bucket in buckets for sub_bucket in split_bucket(bucket)]

    def split_bucket(bucket: _HistogramBucket) -> list[_HistogramBucket]:
        if bucket.rows <= max_rows or bucket.low == bucket.high:
            return [bucket]
        width = (bucket.high - bucket.low) // _BUCKETS_PER_STEP + 1
        return fetch_buckets(
            f"SELECT MIN(v), MAX(v), COUNT(*) FROM (SELECT {name} AS v, FLOOR({name} / {width} - ({bucket.low // width}))"
            f" AS cell FROM {relation} WHERE {condition} AND {name} BETWEEN {bucket.low} AND {bucket.high}) cells"
            " GROUP BY cell"
        )

    return fetch_buckets(
        f"SELECT MIN({name}), MAX({name}), COUNT({name}) FROM {relation} WHERE {condition}"
    )


def _partition_by_histogram(
    name: str, buckets: list[_HistogramBucket], rows: int, share: float
) -> _RangePartitioning:
    """Group buckets into partitions of about `share` rows. Nulls are in no bucket and go to the first partition."""
    bounds = []
    sizes = [rows - sum(bucket.rows for bucket in buckets)]
    for bucket in buckets:
        if sum(sizes) >= share * len(sizes):
            bounds.append(str(bucket.low))
            sizes.append(0)
        sizes[-1] += bucket.rows
    return _RangePartitioning(max(sizes), name, bounds)
