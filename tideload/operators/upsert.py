"""Deduplication by key, upserts, upsert dry runs and key uniqueness checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tideload.frames import union_all
from tideload.functions.columns import all_of, column, all_keys_not_null, quoted
from tideload.operators.joins import would_be_broadcast
from tideload.operators.schema import get_field, is_orderable


def latest_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column] = (),
    null_keys: str = "add",
) -> DataFrame:
    """Return the latest row for each key according to `order_by`, with nulls ranked lowest.

    The remaining columns break ties, so the result does not depend on input order. `null_keys` controls
    rows with a null in their key: `add` keeps them all without deduplication, `drop` discards them, and
    `match` treats null as a regular key value.
    """
    keys = [get_field(df.schema, key, "key column").name for key in keys]
    if null_keys == "match":
        return _newest(df, keys, order_by)
    keys_not_null = all_keys_not_null(keys)
    latest_df = _newest(df.where(keys_not_null), keys, order_by)
    return (
        latest_df
        if null_keys == "drop"
        else latest_df.unionByName(df.where(~keys_not_null))
    )


def select_rows_to_upsert(
    stored: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    null_keys: str = "add",
) -> DataFrame:
    """Deduplicate the batch with `latest_by_key` and drop rows that have a newer stored version.

    Only the key and version columns of `stored` are read, in one scan. Both sides are partially aggregated to one
    version per key in each task, and the join reuses the partitioning of that aggregation.
    """
    null_policy = "match" if null_keys == "match" else "drop"
    versions_df = stored.select(*map(column, dict.fromkeys([*keys, *order_by])))
    latest_stored_df = latest_by_key(versions_df, keys, order_by, null_policy)
    batch_keys_df = _distinct_keys(batch, keys)
    # A broadcast semi join prunes stored rows before they are shuffled. A shuffle join would filter too late to help.
    if would_be_broadcast(batch_keys_df):
        latest_stored_df = filter_by_keys(
            latest_stored_df, batch_keys_df, "semi", null_keys
        )

    batch_version, stored_version = (
        F.struct(*_qualify_columns(alias, order_by)) for alias in ("rows", "rivals")
    )
    is_stale = _build_join_condition("rows", "rivals", keys, null_keys) & (
        batch_version < stored_version
    )
    latest_batch_df = latest_by_key(batch, keys, order_by, null_policy)
    upsert_df = latest_batch_df.alias("rows").join(
        latest_stored_df.hint("merge").alias("rivals"), is_stale, "anti"
    )
    return (
        upsert_df.unionByName(batch.where(~all_keys_not_null(keys)))
        if null_keys == "add"
        else upsert_df
    )


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, how: str, null_keys: str = "add"
) -> DataFrame:
    """Return the rows whose key is (`semi`) or is not (`anti`) in `keys_df`."""
    join_condition = _build_join_condition("rows", "wanted", keys_df.columns, null_keys)
    return df.alias("rows").join(keys_df.alias("wanted"), join_condition, how)


def merge(
    stored: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    *,
    keep_newest: bool = False,
    null_keys: str = "add",
) -> DataFrame:
    """Return the result of upserting `batch` into `stored`. Both must have the same columns.

    The latest batch row for a key replaces all stored rows with that key. With `keep_newest` it is
    discarded instead if a stored row is newer, so batches can arrive out of order.
    """
    if keep_newest:
        upsert_df = select_rows_to_upsert(stored, batch, keys, order_by, null_keys)
    else:
        upsert_df = latest_by_key(batch, keys, order_by, null_keys)
    return filter_by_keys(
        stored, _distinct_keys(upsert_df, keys), "anti", null_keys
    ).unionByName(upsert_df)


def dry_run_upsert(
    stored: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    compare_columns: Sequence[str],
    report_by: Sequence[str] = (),
) -> DataFrame:
    """Count the rows of `batch` by upsert outcome, grouped by `report_by` (a subset of the key columns).

    A row has a `null_key`, is `superseded` within the batch, or is the latest for its key. The latest row is
    `inserted` if its key is new, otherwise `unchanged` or `updated` depending on whether its `compare_columns`
    match the latest stored row.
    """
    payload = F.struct(*map(column, compare_columns))
    key_columns = [column(key) for key in keys]
    required_columns = [
        column(name) for name in dict.fromkeys([*keys, *order_by, *compare_columns])
    ]
    latest_batch_df = _newest(
        batch.select(*required_columns), keys, order_by, F.count("*").alias("_versions")
    )
    latest_stored_df = latest_by_key(
        stored.select(*required_columns), keys, order_by, null_keys="drop"
    )
    joined_df = latest_batch_df.select(
        *key_columns, "_versions", payload.alias("_new")
    ).join(
        latest_stored_df.select(*key_columns, payload.alias("_old")),
        _order_keys_for_sort(batch, keys),
        "left",
    )
    keys_not_null = all_keys_not_null(keys)
    version_count = F.col("_versions")
    is_unchanged = F.col("_new") == F.col("_old")
    return joined_df.groupBy(*map(column, report_by)).agg(
        F.count_if(keys_not_null & F.col("_old").isNull()).alias("inserted"),
        F.count_if(~is_unchanged).alias("updated"),
        F.count_if(is_unchanged).alias("unchanged"),
        F.zeroifnull(F.sum(F.when(keys_not_null, version_count - 1))).alias(
            "superseded"
        ),
        F.zeroifnull(F.sum(F.when(~keys_not_null, version_count))).alias("null_key"),
    )


def check_unique_keys(
    df: DataFrame, candidate_keys: Sequence[Sequence[str]]
) -> DataFrame:
    """Return one row per candidate key with its null-key row count and duplicate statistics for non-null keys."""

    def check_candidate(keys: Sequence[str]) -> DataFrame:
        keys_not_null = all_keys_not_null(keys)
        occurrences = F.col("_copies")
        key_counts_df = df.groupBy(*map(column, keys)).agg(
            F.count("*").alias("_copies")
        )
        return key_counts_df.agg(
            F.lit(",".join(keys)).alias("candidate"),
            F.zeroifnull(F.sum(F.when(~keys_not_null, occurrences))).alias("null_rows"),
            F.count_if(keys_not_null).alias("distinct_keys"),
            F.count_if(keys_not_null & (occurrences > 1)).alias("repeated_keys"),
            F.zeroifnull(F.max(F.when(keys_not_null, occurrences))).alias(
                "max_rows_per_key"
            ),
        )

    is_unique = (F.col("null_rows") == 0) & (F.col("repeated_keys") == 0)
    return union_all(map(check_candidate, candidate_keys)).withColumn(
        "is_unique", is_unique
    )


def _newest(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    *extra_aggs: Column,
) -> DataFrame:
    """Return the latest row per key, using an aggregation so hot keys are reduced map-side before the shuffle."""
    schema = df.schema
    order_columns = [
        get_field(schema, col, "order column").name if isinstance(col, str) else col
        for col in order_by
    ]
    key_and_order_names = [
        *keys,
        *(col for col in order_columns if isinstance(col, str)),
    ]
    tiebreak_fields = [
        field for field in schema if field.name not in key_and_order_names
    ]

    sort_columns = [*order_columns, *(field.name for field in tiebreak_fields)]
    values = [column(col) if isinstance(col, str) else col for col in sort_columns]
    version = F.struct(
        *[value.alias(f"_{index}") for index, value in enumerate(values)]
    )
    if all(is_orderable(field.dataType) for field in tiebreak_fields):
        latest = F.max(version)
    else:
        latest = F.max_by(
            version, F.struct(*values[: len(order_columns)], F.to_json(version))
        )

    grouped_df = df.groupBy(*map(column, _order_keys_for_sort(df, keys))).agg(
        latest.alias("_newest"), *extra_aggs
    )
    unpacked = {
        col: F.col(f"_newest._{index}")
        for index, col in enumerate(sort_columns)
        if isinstance(col, str)
    }
    output_columns = [
        unpacked[name].alias(name) if name in unpacked else column(name)
        for name in schema.names
    ]
    return grouped_df.select(*output_columns, *grouped_df.columns[len(keys) + 1 :])


def _order_keys_for_sort(df: DataFrame, keys: Sequence[str]) -> list[str]:
    """Put string keys last for speed: Spark sorts by an 8-byte prefix of the first key, which strings often share."""
    return sorted(
        keys, key=lambda key: isinstance(get_field(df.schema, key).dataType, StringType)
    )


def _qualify_columns(alias: str, names: Sequence[str]) -> list[Column]:
    return [F.col(f"{alias}.{quoted(name)}") for name in names]


def _build_join_condition(
    left_alias: str, right_alias: str, keys: Sequence[str], null_keys: str
) -> Column:
    key_pairs = zip(
        _qualify_columns(left_alias, keys), _qualify_columns(right_alias, keys)
    )
    return all_of(
        left.eqNullSafe(right) if null_keys == "match" else left == right
        for left, right in key_pairs
    )


def _distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.select(*map(column, keys)).distinct()
