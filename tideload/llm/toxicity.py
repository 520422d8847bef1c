"""Toxicity filtering with a text-only CNN classifier and per-language rejection thresholds."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideload.frames import materialize, scratch_tables
from tideload.llm.batches import with_arrow_columns
from tideload.llm.lookups import prefilter_by_id
from tideload.llm.text_cnn import TextCnn, train_text_cnn
from tideload.llm.training import (
    find_best_thresholds,
    deduplicate_labels,
    sample_rows,
    limit_by_bytes,
)
from tideload.operators.joins import join_lookup

DEFAULT_THRESHOLD = 0.5

# A language's threshold shifts by 0.1 only if that avoids at least one error on its labelled documents.
_THRESHOLD_REGULARIZATION = 10.0


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier and its `thresholds`, with one (`lang`, `threshold`) row per labelled language."""

    network: TextCnn
    thresholds: DataFrame


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = 6000,
    sample_bytes: int = 24 << 20,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model on `labels` (`doc_id`, `toxic` 0 or 1) for a subset of `docs` (`doc_id`, `text`, `lang`).

    The network is trained on at most `sample_size` labelled texts, limited to `sample_bytes` in total. Thresholds are
    tuned on the scores of all labelled documents. Null labels and labels with no matching document are ignored;
    conflicting labels resolve to toxic. Unless both classes are present, the model rejects nothing.
    """
    docs = docs.select("doc_id", "text", "lang")
    with scratch_tables(docs.sparkSession) as keep:
        doc_labels = deduplicate_labels(labels, F.col("toxic") == 1)
        doc_labels = keep(
            doc_labels.join(
                docs.select("doc_id").distinct().hint("merge"), "doc_id", "left_semi"
            )
        )
        train_docs = docs.join(
            F.broadcast(sample_rows(doc_labels, sample_size, ["doc_id"], seed)),
            "doc_id",
        )
        train_docs = train_docs.groupBy("doc_id", "flagged").agg(
            F.max("text").alias("text")
        )
        sample = limit_by_bytes(train_docs, sample_bytes).toArrow()
        network = train_text_cnn(
            sample["text"].combine_chunks(), sample["flagged"].to_numpy(), seed=seed
        )

        scored = _with_score(prefilter_by_id(docs, doc_labels), network).join(
            doc_labels.hint("merge"), "doc_id"
        )
        thresholds = find_best_thresholds(
            scored.withColumnRenamed("lang", "group"),
            DEFAULT_THRESHOLD,
            _THRESHOLD_REGULARIZATION,
        )
        return ToxicityModel(
            network, materialize(thresholds.withColumnRenamed("group", "lang"))
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score` (0 to 1, based only on the text), the `threshold` for the row's `lang`, and `rejected`.

    Rows scoring at or above the threshold are rejected. Null or unlabelled languages use the default threshold. Null
    texts and texts with no words all get the same low score. Rows are scored independently, regardless of id.
    """
    scored = _with_score(docs.drop("threshold", "rejected"), model.network)
    joined = join_lookup(scored, model.thresholds, ["lang"], ["doc_id"])
    threshold = F.coalesce("threshold", F.lit(DEFAULT_THRESHOLD))
    return joined.select(
        scored["*"],
        threshold.alias("threshold"),
        (F.col("score") >= threshold).alias("rejected"),
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out the documents that `score_toxicity` rejects and return the rest unchanged."""
    scored = score_toxicity(
        docs.select("doc_id", "text", "lang", F.struct("*").alias("row")), model
    )
    return scored.where(~F.col("rejected")).select("row.*")


def _with_score(docs: DataFrame, network: TextCnn) -> DataFrame:
    return with_arrow_columns(
        docs, lambda texts: [network.scores(texts)], "score double"
    )
