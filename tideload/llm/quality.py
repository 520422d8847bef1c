"""Quality filtering using two fixed thresholds and an isolation forest that flags anomalous text statistics."""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideload.frames import scratch_tables
from tideload.llm.arrays import count_per_segment, flat_bytes, is_one_of, owners
from tideload.llm.batches import Columns, with_arrow_columns
from tideload.llm.isolation_forest import IsolationForest
from tideload.llm.lookups import prefilter_by_id
from tideload.llm.training import find_best_thresholds, deduplicate_labels, sample_rows
from tideload.llm.words import WHITESPACE, Words, split_words

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_capitals",
    "n_punctuation",
)
SYMBOLS = b"#*$%&|<>"

_STATISTICS_SCHEMA = ", ".join(f"{name} bigint" for name in STATISTICS)
_UTF8_CONTINUATION = bytes(range(0x80, 0xC0))

# Small enough for a chunk's hash tables to fit in the CPU cache.
_CHUNK_BYTES = 1 << 18


@dataclass(frozen=True)
class QualityModel:
    """A fitted model that rejects texts with an anomaly score at or above `threshold`."""

    forest: IsolationForest
    threshold: float


def with_rule_statistics(docs: DataFrame) -> DataFrame:
    """Add the `STATISTICS` columns, splitting words on ASCII whitespace. All values are 0 for a null text.

    `word_chars` counts code points in words; `n_symbols`, `n_capitals` and `n_punctuation` count ASCII characters.
    `n_dup_lines` counts non-blank lines that duplicate an earlier line.
    `n_repeat_words` counts words covered by a trigram that occurs more than once in the text.
    """
    return with_arrow_columns(
        docs, _compute_statistics, _STATISTICS_SCHEMA, portion=_CHUNK_BYTES
    )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    n_trees: int = 100,
    rows_per_tree: int = 256,
    false_positive_cost: float = 2.0,
    seed: int = 0,
) -> QualityModel:
    """Fit an isolation forest on at most `n_trees * rows_per_tree` documents and calibrate its threshold.

    Calibration uses all documents in `labels` (`doc_id`, and `quality` of 1 for good or 0 for bad). Rejecting a good
    document costs `false_positive_cost` times as much as keeping a bad one. Null labels are ignored, and conflicting
    labels resolve to bad. Unless both classes are present, the forest rejects nothing.
    """
    docs = docs.select("doc_id", "text")
    sample_size = n_trees * rows_per_tree
    with scratch_tables(docs.sparkSession) as persist:
        unique_labels = persist(deduplicate_labels(labels, F.col("quality") == 0))
        sample_ids = persist(
            sample_rows(
                docs.select(F.col("doc_id").cast("bigint")),
                sample_size,
                ["doc_id"],
                seed,
            )
        )
        filtered_docs = prefilter_by_id(
            docs, sample_ids.unionByName(unique_labels.select("doc_id"))
        )
        stats_df = persist(
            with_rule_statistics(filtered_docs).select(
                "doc_id", F.array(*STATISTICS).alias("statistics")
            )
        )

        sample = (
            stats_df.join(F.broadcast(sample_ids), "doc_id", "left_semi")
            .orderBy("doc_id", "statistics")
            .limit(sample_size)
        )
        features = _features_from_lists(sample.toArrow()["statistics"].combine_chunks())
        forest = IsolationForest.fit(features, n_trees, rows_per_tree, seed)

        labelled_df = stats_df.join(unique_labels.hint("merge"), "doc_id").withColumn(
            "group", F.lit("all")
        )
        scored_df = with_arrow_columns(
            labelled_df,
            lambda stats: [forest.anomaly_scores(_features_from_lists(stats))],
            "score double",
            ["statistics"],
        )
        best_thresholds = find_best_thresholds(
            scored_df, default=1.0, false_alarm_cost=false_positive_cost
        ).collect()
        return QualityModel(
            forest, best_thresholds[0].threshold if best_thresholds else 1.0
        )


def evaluate_quality(
    docs: DataFrame,
    model: QualityModel,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add the `STATISTICS` columns, `anomaly_score`, `base_failed` (too short or too repetitive) and `kept`.

    Both limits are inclusive. Null and empty texts fail the word count check. Rows are evaluated independently.
    """
    schema = f"{_STATISTICS_SCHEMA}, anomaly_score double"
    scored_df = with_arrow_columns(
        docs,
        partial(_compute_statistics_and_scores, forest=model.forest),
        schema,
        portion=_CHUNK_BYTES,
    )
    n_words = F.col("n_words")
    failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    return scored_df.withColumns(
        {
            "base_failed": failed,
            "kept": ~failed & (F.col("anomaly_score") < model.threshold),
        }
    )


def _compute_statistics_and_scores(texts: pa.Array, forest: IsolationForest) -> Columns:
    statistics = _compute_statistics(texts)
    return *statistics, forest.anomaly_scores(_compute_features(*statistics))


def _compute_features(
    words, chars, symbols, _dup_lines, repeat_words, capitals, punctuation
) -> np.ndarray:
    """Compute the isolation forest's ratio features.

    Length is excluded because long texts are rare but not low quality. Duplicate lines are excluded because they
    already count as repeated words.
    """
    pairs = [
        (chars, words),
        (repeat_words, words),
        (symbols, chars),
        (capitals, chars),
        (punctuation, chars),
    ]
    return np.stack(
        [numerator / np.maximum(denominator, 1) for numerator, denominator in pairs],
        axis=1,
    )


def _features_from_lists(statistics: pa.Array) -> np.ndarray:
    return _compute_features(
        *statistics.flatten().to_numpy().reshape(-1, len(STATISTICS)).T
    )


def _compute_statistics(texts: pa.Array) -> Columns:
    data, offsets = flat_bytes(texts)
    words = split_words(texts)

    def count_bytes(byte_values: bytes) -> np.ndarray:
        return count_per_segment(is_one_of(data, byte_values), offsets)

    return (
        words.counts,
        np.diff(offsets) - count_bytes(WHITESPACE + _UTF8_CONTINUATION),
        count_bytes(SYMBOLS),
        _count_duplicate_lines(split_words(texts, b"\n")),
        _count_repeated_trigram_words(words),
        count_bytes(string.ascii_uppercase.encode()),
        count_bytes(string.punctuation.encode()),
    )


def _count_duplicate_lines(lines: Words) -> np.ndarray:
    data, offsets = flat_bytes(lines.vocabulary)
    has_word = (
        count_per_segment(is_one_of(data, WHITESPACE), offsets) < np.diff(offsets)
    )[lines.ids]
    is_duplicate = pd.Index(owners(lines.counts) << 32 | lines.ids).duplicated()
    return count_per_segment(has_word & is_duplicate, lines.bounds)


def _count_repeated_trigram_words(words: Words) -> np.ndarray:
    """Count words in repeated trigrams. Factorizing the text index with each word in turn gives collision-free ids."""
    text_idx = owners(words.counts)
    starts = np.flatnonzero(text_idx[:-2] == text_idx[2:])
    trigram_ids = text_idx[starts]
    for offset in range(3):
        trigram_ids = pd.factorize(
            trigram_ids * len(words.vocabulary) + words.ids[starts + offset]
        )[0]
    repeated_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    covered = np.zeros(len(text_idx), bool)
    covered[repeated_starts[:, None] + np.arange(3)] = True
    return count_per_segment(covered, words.bounds)
