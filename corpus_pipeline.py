"""Corpus preprocessing pipeline: filter toxic documents, deduplicate, mix sources, and tokenize.

Each stage takes the Spark session, the output of the previous stage, and the data directory, from which the first
stage reads `labels`. Every stage except the last preserves its input schema. See `tideload.llm` and each stage's
operator for how nulls, duplicate rows and empty tables are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideload.frames import materialize, scratch_tables
from tideload.llm.exact_dedup import drop_exact_duplicates
from tideload.llm.mixing import sample_documents, assign_cyclic_weights
from tideload.llm.near_dedup import SimilarityConfig, drop_near_duplicates
from tideload.llm.pieces import encode_pieces
from tideload.llm.queries import SOURCE_WEIGHTS, load_tokenizer, load_training_labels
from tideload.llm.toxicity import drop_toxic, fit_toxicity
from tideload.queries.service import table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that score below their language's toxicity threshold, or all if there is no training data."""
    return drop_toxic(docs, fit_toxicity(docs, load_training_labels(spark, sf_dir)))


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate on whitespace-normalised text, keeping the smallest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents at 80% five-word shingle similarity and keep the smallest id in each cluster.

    Documents with no words are always kept.
    """
    return drop_near_duplicates(docs, SimilarityConfig(threshold=0.8, shingle_words=5))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, using the input word count as the budget.

    A document that contains words appears at most three times.
    """
    return sample_documents(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and flag whether the token ids decode to the original text."""
    encoded_df = encode_pieces(docs, load_tokenizer(spark), verify=True)
    return encoded_df.select(
        "doc_id",
        "source",
        F.size("ids").cast("bigint").alias("n_tokens"),
        "round_trip",
        "ids",
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each stage's output is materialized as Parquet, and only the final output is retained.
    """
    docs = table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with scratch_tables(spark) as materialize_temp:
        for _, stage in intermediate_stages:
            docs = materialize_temp(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
