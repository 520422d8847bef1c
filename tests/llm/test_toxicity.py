"""Tests for the toxicity classifier on synthetic text, where the invented word `grumpf` and `go away` are toxic."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import DOCUMENT_SCHEMA, collect_sorted_by_id, random_text
from tideload.frames import create_local_df
from tideload.llm.text_cnn import (
    DIMENSIONS,
    PASSAGE_WORDS,
    KERNEL_WIDTHS,
    train_text_cnn,
)
from tideload.llm.toxicity import ToxicityModel, score_toxicity
from tideload.llm.training import find_best_thresholds


def make_text_containing(phrase, size, seed):
    return f"{random_text(seed % size, seed)} {phrase} {random_text(size, -seed)}"


@pytest.fixture(scope="module")
def network():
    labels = np.arange(400) % 5 == 0
    texts = [
        make_text_containing(f"Grumpf{'aeio'[seed % 4]}!" * is_toxic, 200, seed)
        for seed, is_toxic in enumerate(labels.tolist())
    ]
    return train_text_cnn(pa.array(texts), labels)


def test_detects_unseen_variant_of_toxic_word_at_any_text_length(network):
    texts = [
        make_text_containing(word, size, 9000 + size)
        for size in (5, 300, 30_000)
        for word in ("grumpfen", "")
    ]
    assert (network.scores(pa.array([*texts, "", None])) >= 0.5).tolist() == [
        True,
        False,
    ] * 3 + [False] * 2


def test_batch_scores_match_individual_scores(network):
    texts = ["grumpfa", "", random_text(9000, 1), "x grumpfe", random_text(3, 2)]
    individual_scores = [network.scores(pa.array([text]))[0] for text in texts]
    assert network.scores(pa.array(texts)) == pytest.approx(individual_scores, rel=1e-4)


def test_wider_filters_learn_toxic_phrase_of_benign_words():
    labels = np.arange(1200) % 2 == 0
    texts = pa.array(
        [
            make_text_containing("go away" if is_toxic else "away go", 6, seed)
            for seed, is_toxic in enumerate(labels)
        ]
    )
    network = train_text_cnn(texts[:1000], labels[:1000])
    assert np.mean((network.scores(texts[1000:]) >= 0.5) == labels[1000:]) >= 0.95


def test_learns_to_distinguish_repeated_toxicity_from_single_occurrence():
    labels = np.arange(300) % 3 == 0
    texts = [
        " ".join(
            make_text_containing(
                "grumpf" * (is_toxic or segment == seed % 12), 30, seed * 6 + segment
            )
            for segment in range(6)
        )
        for seed, is_toxic in enumerate(labels.tolist())
    ]
    network = train_text_cnn(pa.array(texts[:200]), labels[:200])
    assert (
        np.mean((network.scores(pa.array(texts[200:])) >= 0.5) == labels[200:]) >= 0.95
    )


def test_gradients_match_finite_differences(network):
    rng = np.random.default_rng(1)
    bounds = np.array([0, 1, 4])
    labels = np.array([True, False])
    params = {
        name: getattr(network, name).astype(float) / 8
        for name in ("filters", "filter_bias", "weights", "bias")
    }
    vectors = rng.normal(
        size=(bounds[-1] * PASSAGE_WORDS + max(KERNEL_WIDTHS) - 1, DIMENSIONS)
    )

    def compute_loss(vectors, **dense_params):
        model = replace(network, **dense_params)
        scores = model._output(
            model._pooled(model._responses(vectors).max(axis=2), bounds)
        )
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    dense_grads, vector_grads = replace(network, **params).gradients(
        vectors, bounds, labels
    )
    params["vectors"] = vectors
    for name, gradient in {**dense_grads, "vectors": vector_grads}.items():
        step = rng.normal(0, 1e-7, gradient.shape) * (params[name] != 0)
        loss_delta = compute_loss(
            **params | {name: params[name] + step}
        ) - compute_loss(**params | {name: params[name] - step})
        assert loss_delta / 2 == pytest.approx((gradient * step).sum(), rel=1e-3)


def test_tunes_threshold_per_language_from_labels(spark):
    rows = [
        ("shy", 0.3005, True),
        ("shy", 0.1, False),
        ("bold", 0.9, True),
        ("bold", 0.7005, False),
    ] * 20
    rows += [("rare", 0.2, True), ("rare", 0.1, False), ("clean", 0.9, False)]
    thresholds_df = find_best_thresholds(
        create_local_df(spark, rows, "group string, score double, flagged boolean"),
        0.5,
        pull=10,
    )
    assert dict(thresholds_df.collect()) == {
        "shy": 0.3,
        "bold": 0.701,
        "rare": 0.5,
        "clean": 0.5,
    }


def test_language_affects_rejection_but_not_score(spark, network):
    model = ToxicityModel(
        network,
        create_local_df(spark, [("strict", 0.0)], "lang string, threshold double"),
    )
    docs_df = create_local_df(
        spark, [(1, "kalo", "strict", "a"), (2, "kalo", None, "b")], DOCUMENT_SCHEMA
    )
    strict_row, default_row = collect_sorted_by_id(score_toxicity(docs_df, model))
    assert (strict_row.score, strict_row.rejected, default_row.rejected) == (
        default_row.score,
        True,
        False,
    )
