"""Exact deduplication by progressive refinement: compare lengths, then prefix hashes, then full hashes.

Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to a single space.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideload.frames import materialize, scratch_tables, with_columns_evaluated_once
from tideload.llm.lookups import (
    get_unambiguous_texts,
    filter_duplicate_keys,
    join_to_documents,
    prefilter_by_id,
    exclude_documents,
)


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace to one space, treating null as empty. The regex skips single spaces."""
    return F.regexp_replace(
        F.coalesce(text, F.lit("")), r"[ \t-\r](?:[ \t-\r]+|(?<! ))", " "
    )


def find_exact_duplicates(docs: DataFrame, prefix_chars: int = 256) -> DataFrame:
    """Add `keep_id` (the smallest id in the duplicate group), `group_size` and `kept` to every document.

    Null and empty texts match each other, but not whitespace-only texts. Rows with the same id and text count once
    in `group_size`. A row with a null or ambiguous id forms its own group.
    """
    joined = join_to_documents(
        docs.drop("kept"), _find_duplicate_groups(docs, prefix_chars), "left"
    )
    keep_id = F.coalesce("keep_id", "doc_id")
    return joined.withColumns(
        {
            "keep_id": keep_id,
            "group_size": F.coalesce("group_size", F.lit(1)),
            "kept": keep_id.eqNullSafe(F.col("doc_id")),
        }
    )


def drop_exact_duplicates(docs: DataFrame, prefix_chars: int = 256) -> DataFrame:
    """Return the documents that `find_exact_duplicates` marks as kept, unchanged, with repeated rows deduplicated."""
    duplicates = _find_duplicate_groups(docs, prefix_chars)
    return exclude_documents(
        docs, duplicates.where(F.col("doc_id") != F.col("keep_id"))
    )


def _find_duplicate_groups(docs: DataFrame, prefix_chars: int) -> DataFrame:
    """Return `doc_id`, `keep_id` and `group_size` for each document that has a duplicate.

    The first scan computes each text's length and prefix hash. Only texts that match another on both are rescanned
    and hashed in full. Hashing happens map-side, so the text itself is never shuffled.
    """
    with scratch_tables(docs.sparkSession) as checkpoint:
        texts = get_unambiguous_texts(docs, checkpoint)
        candidates = checkpoint(
            with_columns_evaluated_once(
                texts, normal=normalize_whitespace(F.col("text"))
            ).select(
                "doc_id",
                F.octet_length("normal").alias("length"),
                F.xxhash64(F.substring("normal", 1, prefix_chars)).alias("prefix_hash"),
            )
        )
        for keys in (["length"], ["length", "prefix_hash"]):
            candidates = checkpoint(
                filter_duplicate_keys(candidates, keys).drop("group_size")
            )

        full_hash = F.unhex(F.sha2(normalize_whitespace(F.col("text")), 256)).alias(
            "full_hash"
        )
        hashed = prefilter_by_id(texts, candidates).select("doc_id", full_hash)
        groups = filter_duplicate_keys(
            checkpoint(hashed), ["full_hash"], keep_id=F.min("doc_id")
        )
        return materialize(groups.select("doc_id", "keep_id", "group_size"))
