"""Test the isolation forest, and the quality rule statistics against a pure Python reference."""

import random
import re
from collections import Counter

import numpy as np

from tests.llm.support import collect_sorted_by_id, make_corpus
from tideload.llm.isolation_forest import IsolationForest
from tideload.llm.quality import (
    STATISTICS,
    QualityModel,
    evaluate_quality,
    with_rule_statistics,
)

WORD = re.compile(r"[^ \t-\r]+")


def plain_statistics(text):
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_match_python_reference(spark):
    rng, fragments = random.Random(0), [
        "a",
        "b ",
        "b ",
        "é😀",
        " ",
        "\n",
        "\n",
        "\r",
        "#",
        "\xa0",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(2000)]
    rows = collect_sorted_by_id(with_rule_statistics(make_corpus(spark, texts)))
    assert [tuple(row[name] for name in STATISTICS[:5]) for row in rows] == list(
        map(plain_statistics, texts)
    )


def test_rule_thresholds_are_inclusive(spark):
    def make_text(n_distinct, n_repeated):
        return " ".join([*map(str, range(n_distinct)), *["x"] * n_repeated])

    lenient_model = QualityModel(
        IsolationForest.fit(np.empty((0, 5)), 1, 256), threshold=1.0
    )
    rows = collect_sorted_by_id(
        evaluate_quality(
            make_corpus(
                spark,
                [
                    make_text(50, 0),
                    make_text(49, 0),
                    make_text(30, 30),
                    make_text(30, 31),
                ],
            ),
            lenient_model,
        )
    )
    assert [row.kept for row in rows] == [True, False, True, False]


def test_forest_detects_outliers_in_any_feature_and_ignores_constant_features():
    features = np.column_stack(
        [np.random.default_rng(0).normal(size=(2000, 2)), np.ones(2000)]
    )
    forest = IsolationForest.fit(features, trees=100, rows_per_tree=256)
    inlier_score, *outlier_scores = forest.anomaly_scores(
        np.array([[0, 0, 1], [6, 0, 1], [0, -6, 1]])
    )
    assert inlier_score < 0.45 and min(outlier_scores) > 0.6
