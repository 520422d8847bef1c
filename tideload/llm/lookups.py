"""Join results to documents while minimizing shuffled text and keeping skewed groups distributed.

A `lookup` is a materialized table, so its size is cheap to compute. The size affects only the join strategy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideload.frames import Materializer
from tideload.operators.joins import salted_join, total_bytes

BROADCAST_BYTES = 16 << 20

# Maximum Bloom filter size in bits, packed 64 per row. With more than half this many IDs, false positives are too common.
FILTER_BITS = 1 << 25

# Groups above the row threshold are treated as skewed. Any group beyond the cap holds under 1/10,000 of all rows.
LARGE_GROUP_ROWS, MAX_LARGE_GROUPS = 256, 10_000


def get_unambiguous_texts(docs: DataFrame, keep: Materializer) -> DataFrame:
    """Return one (`doc_id`, `text`) row per ID, excluding null IDs and IDs with conflicting texts."""
    texts = docs.select(
        F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text")
    )
    texts = texts.where(F.col("doc_id").isNotNull())
    if _ids_are_unique(texts):
        return texts
    min_max_texts = texts.groupBy("doc_id").agg(
        F.min("text").alias("text"), F.max("text").alias("other")
    )
    return keep(min_max_texts.where(F.col("text") == F.col("other")).drop("other"))


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    how: str = "inner",
) -> DataFrame:
    """Use a broadcast join if `lookup` is small, otherwise a shuffle join that salts skewed keys by `doc_id`."""
    if _is_broadcastable(lookup):
        return rows.join(F.broadcast(lookup), list(keys), how)
    if "doc_id" in keys:
        return rows.join(lookup.hint("merge"), list(keys), how)
    return salted_join(rows, lookup, keys, ["doc_id"], how)


def join_to_documents(docs: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
    """Join on `doc_id` (`inner`, `left` or `left_anti`), avoiding a shuffle for most unmatched documents.

    Columns of `lookup` replace document columns with the same name.
    """
    docs = docs.drop(*(name for name in lookup.columns if name != "doc_id"))
    if _is_broadcastable(lookup):
        return docs.join(F.broadcast(lookup), "doc_id", how)
    candidates, unmatched = _split_by_bloom_filter(docs, lookup)
    joined = candidates.join(lookup.hint("merge"), "doc_id", how)
    return (
        joined
        if how == "inner"
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Deduplicate `docs` on `doc_id` and `text`, and drop the IDs found in the materialized table `excluded`."""
    deduplicated = (
        docs if _ids_are_unique(docs) else docs.dropDuplicates(["doc_id", "text"])
    )
    rows = deduplicated.select("doc_id", F.struct("*").alias("row"))
    return join_to_documents(rows, excluded.select("doc_id"), "left_anti").select(
        "row.*"
    )


def prefilter_by_id(docs: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return the documents whose ID is in `lookup`, plus possible false positives, without shuffling `docs`."""
    return _split_by_bloom_filter(docs, lookup)[0]


def find_skewed_groups(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the keys, `group_size` and extra `aggregates` of the skewed groups, with a broadcast hint."""
    aggregates = {"group_size": F.count("*"), **aggregates}
    groups = rows.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    skewed = (
        groups.where(F.col("group_size") > LARGE_GROUP_ROWS)
        .orderBy(F.desc("group_size"))
        .limit(MAX_LARGE_GROUPS)
    )
    return F.broadcast(
        rows.sparkSession.createDataFrame(skewed.toArrow(), skewed.schema)
    )


def with_group_size(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add `group_size` and extra per-group `aggregates` to each row of a materialized table. Keys must be non-null.

    Small groups use window functions. Skewed groups are aggregated and broadcast back, so their rows are not shuffled.
    """
    skewed, aggregates = find_skewed_groups(rows, keys, **aggregates), {
        "group_size": F.count("*"),
        **aggregates,
    }
    window_cols = {
        name: expr.over(Window.partitionBy(*keys)) for name, expr in aggregates.items()
    }
    return (
        rows.join(skewed, list(keys), "left_anti")
        .withColumns(window_cols)
        .unionByName(rows.join(skewed, list(keys)))
    )


def filter_duplicate_keys(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the rows of `with_group_size` whose keys occur more than once."""
    return with_group_size(rows, keys, **aggregates).where(F.col("group_size") > 1)


def _is_broadcastable(lookup: DataFrame) -> bool:
    return lookup.agg(total_bytes(lookup.schema)).first()[0] <= BROADCAST_BYTES


def _ids_are_unique(docs: DataFrame) -> bool:
    return docs.groupBy("doc_id").count().where(F.col("count") > 1).count() == 0


def _split_by_bloom_filter(
    docs: DataFrame, lookup: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `docs` into possible matches and definite non-matches using a broadcast Bloom filter of `lookup` IDs."""
    num_ids = lookup.count()
    if num_ids > FILTER_BITS // 2:
        return docs, docs.limit(0)
    bit_index = F.pmod(F.xxhash64(F.col("doc_id").cast("bigint")), F.lit(FILTER_BITS))
    word_index = F.shiftright(bit_index, 6)
    bit_offset = (bit_index % 64).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_offset)
    bit_set = lookup.select(word_index.alias("word"), mask.alias("bits"))
    if num_ids > FILTER_BITS // 64:
        bit_set = bit_set.groupBy("word").agg(F.bit_or("bits").alias("bits"))
    is_set = (word_index == bit_set["word"]) & (
        F.getbit(bit_set["bits"], bit_offset) == 1
    )
    return docs.join(F.broadcast(bit_set), is_set, "left_semi"), docs.join(
        F.broadcast(bit_set), is_set, "left_anti"
    )
