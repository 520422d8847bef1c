"""Queries that run each corpus operator on a directory of tables, with DuckDB reference SQL for some of them.

The directory contains `documents` (doc_id, text, lang, source), `labels` (doc_id, quality, toxic)
and `pages` (page_id, url).
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideload.frames import create_local_df
from tideload.llm.exact_dedup import find_exact_duplicates, normalize_whitespace
from tideload.llm.licenses import build_license_index, scan_licenses
from tideload.llm.lookups import join_lookup
from tideload.llm.mixing import mix_sources, assign_cyclic_weights
from tideload.llm.near_dedup import SimilarityConfig, find_near_duplicates
from tideload.llm.personal_data import find_personal_data, fit_tagger
from tideload.llm.personal_patterns import KINDS, Span
from tideload.llm.pieces import PieceModel, encode_pieces, load_piece_model
from tideload.llm.quality import fit_quality, evaluate_quality
from tideload.llm.repeated_spans import find_repeated_passages, remove_repeated_spans
from tideload.llm.toxicity import fit_toxicity, score_toxicity
from tideload.llm.url_filter import filter_urls
from tideload.queries.service import table

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "piece_bpe_32k.model"

# Each rule is (host, path, verdict).
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def is_held_out() -> Column:
    """Flag a deterministic 20% holdout set whose labels are excluded from training and reserved for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "labels").where(~is_held_out())


def load_tokenizer(spark: SparkSession, path: str | None = None) -> PieceModel:
    """Load the model at `path`, defaulting to `TOKENIZER_FILE` in the local `$TOKENIZER_DIR` directory."""
    return load_piece_model(
        spark,
        path or f"file://{Path(os.environ['TOKENIZER_DIR'], TOKENIZER_FILE).resolve()}",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the digest of its normalised text."""
    flagged_df = find_exact_duplicates(table(spark, data_dir, "documents"))
    digest = F.sha2(normalize_whitespace(F.col("text")), 256).alias("text_sha256")
    return flagged_df.select("doc_id", "keep_id", "group_size", "kept", digest)


EXACT_DUPLICATES_SQL = r"""
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = min(doc_id) OVER copies AS kept, sha256(normal) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS normal FROM documents)
WINDOW copies AS (PARTITION BY normal)
"""


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all copies of repeated spans of 400+ bytes and return removal counts and the remaining text's digest.

    Repeated passages of over 50 words are counted separately, since those under 400 bytes stay in the text.
    """
    docs = table(spark, data_dir, "documents")
    deduplicated_df = remove_repeated_spans(docs, min_length=400, keep_first=False)
    n_bytes = F.zeroifnull(F.octet_length("text")).cast("bigint")
    removal_stats = deduplicated_df.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("remaining_bytes")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("remaining_bytes", 256).alias("kept_sha256"),
    )
    n_words = F.aggregate(
        "passages",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    count_cols = {
        "n_passages": F.size("passages").cast("bigint"),
        "n_passage_words": n_words,
    }
    passage_stats = (
        find_repeated_passages(docs, min_words=51, keep_first=False)
        .withColumns(count_cols)
        .drop("passages")
    )
    return join_lookup(removal_stats, passage_stats, how="left").fillna(
        0, list(count_cols)
    )


def piece_ids(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's token ids and whether they decode to the original text."""
    encoded_df = encode_pieces(
        table(spark, data_dir, "documents"),
        load_tokenizer(spark, model_path),
        verify=True,
    )
    return encoded_df.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), "round_trip", "ids"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and its predictions at 0.5 and at the per-language threshold."""
    docs = table(spark, data_dir, "documents")
    scored_df = score_toxicity(
        docs, fit_toxicity(docs, load_training_labels(spark, data_dir))
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted,
        "threshold",
        "rejected",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component, using five-word shingles and a Jaccard threshold of 0.85."""
    flagged_df = find_near_duplicates(
        table(spark, data_dir, "documents"), SimilarityConfig(threshold=0.85)
    )
    return flagged_df.select("doc_id", "n_shingles", "component_id", "kept")


NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common.n >= 85 * (a.n + b.n - common.n)
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n
"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule statistics and whether it passes the fixed thresholds and the isolation forest."""
    docs = table(spark, data_dir, "documents")
    scored_df = evaluate_quality(
        docs, fit_quality(docs, load_training_labels(spark, data_dir))
    )
    stat_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return scored_df.select(
        "doc_id", *stat_cols, "base_failed", "kept", "anomaly_score"
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses that each document mentions or quotes."""
    docs = table(spark, data_dir, "documents")
    scanned_df = scan_licenses(docs, build_license_index(docs))
    return scanned_df.select(
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        "base_labels",
        "labels",
        "score",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of the regex matches, plus all spans formatted as `kind:start:end`."""

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("base_spans", lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def format_spans(spans_col: str) -> Column:
        return F.array_join(
            F.transform(
                spans_col,
                lambda span: F.concat_ws(":", *map(span.getField, Span._fields)),
            ),
            ",",
        )

    docs = table(spark, data_dir, "documents")
    return find_personal_data(docs, fit_tagger(docs)).select(
        "doc_id",
        *map(count_spans, KINDS),
        F.sha2(format_spans("base_spans"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed or blocked by `URL_RULES`."""
    rules = create_local_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return filter_urls(table(spark, data_dir, "pages"), rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


URL_VERDICTS_SQL = rf"""
WITH rules(rule_host, rule_path, verdict) AS (VALUES {", ".join(map(str, URL_RULES))}
), located AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages
), forms AS (
    SELECT page_id, true AS as_written, host, path FROM located
    UNION ALL
    SELECT page_id, false, regexp_replace(split_part(host, '@', -1), '\.?(:[0-9]*)?$', ''),
           coalesce(nullif(path, ''), '/')
    FROM located
), winners AS (
    SELECT page_id, CASE WHEN as_written THEN rule_host || rule_path END AS rule, verdict
    FROM forms JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY as_written DESC, length(rule_host || rule_path) DESC) = 1
)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict FROM located LEFT JOIN winners USING (page_id)
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a corpus-sized mix weighted by `SOURCE_WEIGHTS`."""
    docs = table(spark, data_dir, "documents")
    mix = mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return mix.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )
