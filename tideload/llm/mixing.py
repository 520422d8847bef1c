"""Mix sources to target weights using Efraimidis-Spirakis sampling.

Each source first contributes as many full epochs as fit within its target. To fill the remainder, each document gets
a sampling key: an exponential random variate divided by its quality. Ordering by this key gives a weighted sample
without replacement, and documents are selected until their cumulative size reaches the remainder. The result is one
cutoff key per source, so the documents themselves are never shuffled.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideload.frames import materialize, scratch_tables
from tideload.functions.columns import finite_or_null
from tideload.llm.arrays import count_per_segment, flat_bytes, is_one_of
from tideload.llm.batches import Columns, with_arrow_columns
from tideload.llm.training import uniform_hash
from tideload.llm.words import WHITESPACE, mark_word_starts
from tideload.operators.joins import join_lookup

# Minimum sampling weight, used when quality is null, non-finite or below it. Such documents are sampled last.
MIN_QUALITY = 1e-9

# The logarithms of nearly all sampling keys lie within a range of this width.
_LOG_KEY_SPREAD = 8

RESULT_COLUMNS = ("size", "source_size", "target", "taken", "copies")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float | None = None,
    max_epochs: int = 3,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add `size` (words), the per-source `source_size` and `target`, `taken` (words) and `copies` to every document.

    `weights` has `source` and `weight` columns. `budget` is the total word count to allocate and defaults to the
    corpus size. Targets are capped at `max_epochs` times the source size, and the excess is redistributed to the other
    sources. A source's sampled word count is within half a document of its target. `quality` is a positive weight per
    document and defaults to the fraction of characters that are neither digits nor punctuation. The result is
    deterministic for a given `seed`.

    Null is treated as a regular source. Sources without a positive weight are not sampled, and multiple weights for
    one source are summed. Null texts and texts without words get zero copies. Duplicate rows each count; rows with
    the same ID and text share a sampling key, so either all or none of them are selected.
    """
    keyed_docs = _with_sampling_keys(docs, quality, seed)
    with scratch_tables(docs.sparkSession) as persist:
        keys = persist(
            keyed_docs.where(F.col("size") > 0).select("origin", "size", "key")
        )
        source_weights = weights.groupBy(_source_join_key()).agg(
            F.sum(finite_or_null(F.col("weight").cast("double"))).alias("weight")
        )
        sources = (
            keys.groupBy("origin")
            .agg(F.sum("size").alias("source_size"))
            .join(source_weights, "origin", "left")
        )
        sources = persist(
            sources.withColumn("weight", F.greatest("weight", F.lit(0.0)))
        )
        sources = persist(_with_targets(sources, budget, max_epochs))
        joined = join_lookup(
            keyed_docs,
            sources.join(_compute_cutoffs(keys, sources), "origin", "left"),
            ["origin"],
            ["key"],
        )

    is_sampled = F.coalesce(F.col("key") <= F.col("cutoff"), F.lit(False)).cast("int")
    copies = (
        F.when(F.col("size") > 0, F.col("epochs") + is_sampled).otherwise(0).cast("int")
    )
    passthrough_cols = [
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in RESULT_COLUMNS
    ]
    return joined.select(
        *passthrough_cols,
        "size",
        F.zeroifnull("source_size").alias("source_size"),
        F.zeroifnull("target").alias("target"),
        (copies * F.col("size")).alias("taken"),
        copies.alias("copies"),
    )


def sample_documents(docs: DataFrame, weights: DataFrame, **mix_kwargs) -> DataFrame:
    """Return each document unchanged, repeated once per copy assigned by `mix_sources` with `mix_kwargs`."""
    mixed = mix_sources(
        docs.withColumn("_document", F.struct("*")), weights, **mix_kwargs
    )
    repeated = mixed.select(
        "_document", F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    )
    return repeated.select("_document.*")


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign a weight to each source in `docs` by cycling through `pattern`, in code point order with nulls last."""
    sorted_sources = (
        docs.select("source").distinct().orderBy(F.asc_nulls_last("source"))
    )
    # Materialize so that both uses below see the same range partitions.
    partitioned = materialize(
        sorted_sources.withColumn("range", F.spark_partition_id())
    )
    partition_offset = F.sum("count").over(Window.orderBy("range")) - F.col("count")
    offsets = (
        partitioned.groupBy("range")
        .count()
        .select("range", partition_offset.alias("earlier"))
    )
    rank = (
        F.col("earlier")
        + F.row_number().over(
            Window.partitionBy("range").orderBy(F.asc_nulls_last("source"))
        )
        - 1
    )
    weight = F.lit([float(value) for value in pattern])[
        (rank % len(pattern)).cast("int")
    ]
    return partitioned.join(F.broadcast(offsets), "range").select(
        "source", weight.alias("weight")
    )


def _source_join_key() -> Column:
    """Return `source` as a null-safe join key. Nulls compare equal inside a struct."""
    return F.struct("source").alias("origin")


def _with_sampling_keys(
    docs: DataFrame, quality: Column | None, seed: int
) -> DataFrame:
    rows = docs.select(
        F.struct("*").alias("row"),
        _source_join_key(),
        "text",
        (-F.log(uniform_hash(F.lit(seed), "doc_id", "text"))).alias("draw"),
        F.lit(quality).cast("double").alias("given"),
    )
    scored = with_arrow_columns(
        rows, _compute_size_and_quality, "size bigint, plainness double"
    )
    weight = F.greatest(
        F.col("plainness") if quality is None else finite_or_null(F.col("given")),
        F.lit(MIN_QUALITY),
    )
    return scored.select("row", "origin", "size", (F.col("draw") / weight).alias("key"))


def _compute_size_and_quality(texts: pa.Array) -> Columns:
    data, offsets = flat_bytes(texts)
    word_counts = count_per_segment(
        mark_word_starts(~is_one_of(data, WHITESPACE), offsets), offsets
    )
    digit_punct_counts = count_per_segment(
        is_one_of(data, (string.digits + string.punctuation).encode()), offsets
    )
    return word_counts, 1 - digit_punct_counts / np.maximum(np.diff(offsets), 1)


def _with_targets(
    sources: DataFrame, budget: float | None, max_epochs: int
) -> DataFrame:
    """Add each source's `target`, number of full `epochs` and remainder (`rest`).

    Uses water-filling: the words allocated per unit of weight increase until no further source reaches its cap.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    max_target = size * max_epochs
    if budget is None:
        budget = sources.agg(F.zeroifnull(F.sum(size))).first()[0]
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= max_target
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, max_target)), F.sum(F.when(~is_capped, weight))
        ).first()
        next_words_per_weight = (
            (budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_words_per_weight <= words_per_weight:
            break
        words_per_weight = next_words_per_weight
    target = F.least(weight * words_per_weight, max_target.cast("double"))
    epochs = F.floor(target / size)
    return sources.withColumns(
        {"target": target, "epochs": epochs, "rest": target - epochs * size}
    )


def _compute_cutoffs(keys: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each source's cutoff: the key of the last document whose midpoint falls within the remainder (`rest`).

    A two-level prefix sum of sizes in key order avoids shuffling a whole source into one task. It runs first over the
    totals of key blocks, then over the documents in the boundary block, where the remainder is exhausted. Each level
    has about sqrt(n) rows per source, where n is the number of documents.
    """
    keys_with_block = keys.withColumn(
        "block",
        F.floor(F.log("key") * (math.isqrt(keys.count()) // _LOG_KEY_SPREAD + 1)),
    )
    blocks = keys_with_block.groupBy("origin", "block").agg(
        F.sum("size").alias("size"), F.max("key").alias("key")
    )
    blocks = _with_size_prefix_sum(blocks).join(
        sources.select("origin", "rest"), "origin"
    )
    remaining = F.col("rest") - F.col("before")
    full_blocks = blocks.where(remaining >= F.col("size"))
    boundary_blocks = blocks.where(
        (remaining > 0) & (remaining < F.col("size"))
    ).select("origin", "block", remaining.alias("rest"))

    boundary_keys = join_lookup(
        keys_with_block, boundary_blocks, ["origin", "block"], ["key"]
    ).where(F.col("rest").isNotNull())
    boundary_keys = _with_size_prefix_sum(
        boundary_keys.groupBy("origin", "rest", "key").agg(F.sum("size").alias("size"))
    )
    selected_keys = full_blocks.select("origin", "key").union(
        boundary_keys.where(remaining > F.col("size") / 2).select("origin", "key")
    )
    return selected_keys.groupBy("origin").agg(F.max("key").alias("cutoff"))


def _with_size_prefix_sum(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "before",
        F.sum("size").over(Window.partitionBy("origin").orderBy("key")) - F.col("size"),
    )
