"""Test the near-duplicate similarity join against a brute-force reference."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    collect_sorted_by_id,
    make_corpus,
    replace_random_words,
    random_text,
    words,
)
from tideload.frames import create_local_df, materialize
from tideload.llm import lookups
from tideload.llm.chosen_paths import ChosenPathForest
from tideload.llm.components import connected_components
from tideload.llm.near_dedup import SimilarityConfig, find_near_duplicates
from tideload.llm.shingles import ShingleSets


def shingles(text):
    tokens = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    return {
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, bool(tokens)))
    }


def components(n_nodes, edges):
    labels = list(range(n_nodes))
    for src, dst in edges:
        min_label, max_label = sorted([labels[src], labels[dst]])
        labels = [min_label if label == max_label else label for label in labels]
    return labels


def assert_matches_brute_force(spark, texts, config):
    shingle_sets = [shingles(text) for text in texts]
    threshold_pct = round(100 * config.threshold)
    edges = [
        (left_id, right_id)
        for left_id, left in enumerate(shingle_sets)
        for right_id, right in enumerate(shingle_sets[:left_id])
        if left and 100 * len(left & right) >= threshold_pct * len(left | right)
    ]
    rows = collect_sorted_by_id(find_near_duplicates(make_corpus(spark, texts), config))
    assert [row.n_shingles for row in rows] == list(map(len, shingle_sets))
    assert [row.component_id for row in rows] == components(len(texts), edges)
    assert all(row.kept == (row.doc_id == row.component_id) for row in rows)


def test_components_match_brute_force(spark):
    chain_words = words(400, 1)
    base_text = random_text(300, 2)
    chain = [
        " ".join(chain_words[start : start + 150])
        for start in (40, 0, 70, 20, 60, 10, 50, 30)
    ]
    at_threshold = [" ".join(words(104, 3)[:size]) for size in (104, 89)]
    below_threshold = [" ".join(words(104, 4)[:size]) for size in (104, 88)]
    short_texts = [
        None,
        "",
        " \n",
        "one two",
        "ONE\ttwo ",
        "one two three",
        "É",
        "é",
        "x " * 9,
        "x " * 5,
        "x " * 4,
    ]
    variants = [
        base_text,
        base_text.replace(" ", "\n"),
        *(
            replace_random_words(base_text, n_edits, n_edits)
            for n_edits in range(1, 12)
        ),
    ]
    assert_matches_brute_force(
        spark,
        chain + at_threshold + below_threshold + short_texts + variants,
        SimilarityConfig(0.85),
    )


def test_large_clusters_and_shared_passages_match_brute_force(
    spark, no_broadcast, monkeypatch
):
    """Use a small leaf size to exercise every code path for large nodes: blocks, deeper branching and tiling."""
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(lookups, "LARGE_GROUP_ROWS", 50)
    base_text = random_text(200, 1)
    passage = random_text(120, 2)
    variants = [
        replace_random_words(base_text, 1 + seed % 6, seed) for seed in range(150)
    ]
    shared_passage_texts = [
        f"{passage} {random_text(20 + seed % 7, seed // 2)}" for seed in range(150)
    ]
    texts = variants + shared_passage_texts
    random.Random(0).shuffle(texts)
    assert_matches_brute_force(spark, texts, SimilarityConfig(0.8, leaf_size=8))


@pytest.mark.parametrize("threshold, documents", [(0.8, 10**3), (0.85, 10**6)])
def test_forest_meets_target_recall_at_threshold(threshold, documents):
    forest = ChosenPathForest.for_recall(0.95, threshold, documents, leaf_size=256)
    n_pairs = 1000
    texts = [
        " ".join(words(104, seed)[:size])
        for seed in range(n_pairs)
        for size in (104, 4 + round(100 * threshold))
    ]
    signatures = ShingleSets.of(pa.array(texts), 5).signatures()
    rows, roots = np.divmod(np.arange(len(texts) * forest.trees), forest.trees)
    nodes, rows = forest.descend(roots + 1, rows, signatures, forest.depth)
    collided = [
        bool(set(nodes[rows == 2 * pair]) & set(nodes[rows == 2 * pair + 1]))
        for pair in range(n_pairs)
    ]
    assert np.mean(collided) >= 0.92


@pytest.mark.parametrize("links_per_task", [10, 1000])
def test_connected_components_on_chain_and_star_graphs(
    spark, monkeypatch, links_per_task
):
    monkeypatch.setattr("tideload.llm.components.LINKS_PER_TASK", links_per_task)
    chain_nodes = random.Random(1).sample(range(40), 40)
    edges = [
        *zip(chain_nodes, chain_nodes[1:]),
        *((90, leaf) for leaf in range(50, 90)),
    ]
    edges_df = create_local_df(
        spark,
        [(max(edge), min(edge)) for edge in edges],
        "doc_id bigint, component_id bigint",
    )
    expected = {
        doc_id: label
        for doc_id, label in enumerate(components(91, edges))
        if doc_id != label
    }
    assert dict(connected_components(edges_df, materialize).collect()) == expected


def test_config_rejects_out_of_range_threshold():
    with pytest.raises(ValueError):
        SimilarityConfig(threshold=0)
