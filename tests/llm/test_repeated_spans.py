"""Test suffix arrays and repeated span removal against brute-force references."""

import random
import re
import tracemalloc
from collections import Counter
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    collect_sorted_by_id,
    make_corpus,
    replace_random_words,
    random_text,
)
from tests.support import get_physical_plan
from tideload import frames
from tideload.llm import lookups, repeated_spans
from tideload.llm.repeated_spans import find_repeated_passages, remove_repeated_spans
from tideload.llm.suffixes import SuffixArray, longest_previous_factors


def brute_force(texts, length, keep_first):
    """Return the remaining bytes and the removed spans for each text."""
    encoded_texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        text[start : start + length]
        for text in encoded_texts
        for start in range(len(text) - length + 1)
    )
    seen, results = set(), []
    for text in encoded_texts:
        removed_mask = np.zeros(len(text) + 1, bool)
        for start in range(len(text) - length + 1):
            window = text[start : start + length]
            removed_mask[start : start + length] |= (
                window in seen if keep_first else window_counts[window] > 1
            )
            seen.add(window)
        spans = (
            np.flatnonzero(np.diff(removed_mask, prepend=False)).reshape(-1, 2).tolist()
        )
        results.append(
            (
                bytes(
                    byte
                    for byte, is_removed in zip(text, removed_mask)
                    if not is_removed
                ),
                spans,
            )
        )
    return results


def assert_matches_brute_force(spark, texts, length, keep_first):
    rows = collect_sorted_by_id(
        remove_repeated_spans(make_corpus(spark, texts), length, keep_first)
    )
    actual = [
        (bytes(row.remaining_bytes), [list(span) for span in row.spans]) for row in rows
    ]
    assert actual == brute_force(texts, length, keep_first)


def assert_passages_match_brute_force(spark, texts, length, keep_first):
    words_by_doc = [(text or "").encode().split() for text in texts]
    windows_by_doc = [
        list(zip(*(words[offset:] for offset in range(length))))
        for words in words_by_doc
    ]
    window_counts = Counter(window for windows in windows_by_doc for window in windows)
    seen = set()
    expected = []
    for doc_id, windows in enumerate(windows_by_doc):
        repeated_mask = np.zeros(len(windows) + length, bool)
        for start, window in enumerate(windows):
            repeated_mask[start : start + length] |= (
                window in seen if keep_first else window_counts[window] > 1
            )
            seen.add(window)
        if repeated_mask.any():
            expected.append(
                (
                    doc_id,
                    np.flatnonzero(np.diff(repeated_mask, prepend=False))
                    .reshape(-1, 2)
                    .tolist(),
                )
            )
    rows = collect_sorted_by_id(
        find_repeated_passages(make_corpus(spark, texts), length, keep_first)
    )
    assert [
        (row.doc_id, [list(passage) for passage in row.passages]) for row in rows
    ] == expected


@given(
    st.lists(st.sampled_from(b"\x00ab\xff"), min_size=8, max_size=60).map(bytes),
    st.integers(1, 8),
)
def test_longest_previous_factors(text, depth):
    suffix_array = SuffixArray(
        np.frombuffer(text, np.uint8), np.arange(len(text) - depth + 1)[::-1], depth
    )
    expected = [
        max(
            (
                len(commonprefix([text[start : start + depth], text[prev_start:]]))
                for prev_start in range(start)
            ),
            default=0,
        )
        for start in suffix_array.positions
    ]
    assert (
        longest_previous_factors(
            suffix_array.positions, suffix_array.common_prefixes()
        ).tolist()
        == expected
    )


@pytest.mark.parametrize("length, keep_first", [(400, False), (400, True), (33, True)])
def test_spans_match_brute_force(spark, length, keep_first):
    passage = random_text(150, 1)
    base_text = random_text(900, 2)
    at_threshold = "".join(random.Random(3).choices("abcdefgh", k=length))
    texts = [
        *(
            None,
            "",
            "short",
            base_text,
            base_text,
            replace_random_words(base_text, 4, 5),
            passage + random_text(40, 6) + passage,
        ),
        *(
            random_text(30 + seed, seed) + passage + random_text(seed, seed + 50)
            for seed in range(10, 16)
        ),
        *(
            f"1{at_threshold}2",
            f"3{at_threshold}4",
            f"5{at_threshold[::-1][1:]}6",
            f"7{at_threshold[::-1][1:]}8",
        ),
        *("a" * (length + 1), "b" * length, "ü😀" * 500, "\0" * 900),
        *(
            random_text(60, 7),
            random_text(60, 8),
            random_text(60, 7) + random_text(60, 8),
            random_text(60_000, 9) + passage,
        ),
    ]
    assert_matches_brute_force(spark, texts, length, keep_first)


@pytest.mark.parametrize("keep_first", [False, True])
def test_splitting_skewed_buckets_preserves_spans(spark, monkeypatch, keep_first):
    monkeypatch.setattr(repeated_spans, "BUCKET_VARIANTS", (6, 6))
    texts = [
        random_text(30, seed % 37)
        + random_text(40, 99)
        + random_text(30, 100 + seed % 41)
        for seed in range(60)
    ]
    texts += [
        replace_random_words(random_text(80, 98), 2, seed % 50) for seed in range(60)
    ] + ["ab" * size for size in range(60, 80)]
    assert_matches_brute_force(spark, texts, 100, keep_first)


@pytest.mark.parametrize("keep_first", [False, True])
def test_passages_match_brute_force(spark, keep_first):
    at_threshold = random_text(51, 1)
    too_short = random_text(50, 2)
    base_text = random_text(900, 3)
    texts = [
        *(
            None,
            "",
            " \n",
            "short",
            base_text,
            base_text,
            replace_random_words(base_text, 12, 4),
            f"{random_text(60, 5)} and {random_text(60, 5)}",
        ),
        *(
            at_threshold,
            f"1 {at_threshold} 2",
            at_threshold.replace(" ", " \n\t"),
            at_threshold.upper(),
            f"3 {too_short} 4",
            f"5 {too_short} 6",
        ),
        *("a " * 52, "b " * 51, "ü 😀 " * 300, "c" * 900),
        *(
            random_text(30, 7),
            random_text(30, 8),
            f"{random_text(30, 7)} {random_text(30, 8)}",
            f"{random_text(60_000, 9)} {at_threshold}",
        ),
    ]
    assert_passages_match_brute_force(spark, texts, 51, keep_first)


def test_splitting_skewed_buckets_preserves_passages(spark, monkeypatch):
    monkeypatch.setattr(repeated_spans, "BUCKET_VARIANTS", (6, 6))
    texts = [
        f"{random_text(30, seed % 37)} {random_text(40, 99)} {random_text(30, 100 + seed % 41)}"
        for seed in range(60)
    ]
    texts += [
        replace_random_words(random_text(160, 98), 2, seed % 50) for seed in range(60)
    ] + ["a b " * size for size in range(20, 40)]
    assert_passages_match_brute_force(spark, texts, 51, keep_first=False)


@pytest.mark.parametrize("texts", [[], [None, "", " "]])
def test_corpus_without_words_has_no_passages(spark, texts):
    assert find_repeated_passages(make_corpus(spark, texts)).collect() == []


def test_splitting_multibyte_character_yields_valid_utf8(spark):
    passage = random_text(100, 1)
    rows = collect_sorted_by_id(
        remove_repeated_spans(
            make_corpus(spark, [f"{passage}é one", f"{passage}è two"])
        )
    )
    assert [row.remaining_text for row in rows] == [f"{passage}é one", "� two"]


def test_spans_are_removed_without_python_udfs(spark):
    passage = random_text(100, 1)
    texts = [
        None,
        "",
        passage,
        "".join(f"{chr(0x400 + offset)}{passage}" for offset in range(60)) + "я end",
    ]
    result_df = remove_repeated_spans(make_corpus(spark, texts), keep_first=False)
    assert [bytes(row.remaining_bytes) for row in collect_sorted_by_id(result_df)] == [
        remaining for remaining, _ in brute_force(texts, 400, False)
    ]
    assert not re.search("EvalPython|InArrow|InPandas", get_physical_plan(result_df))


def test_small_tables_are_materialized_as_single_files(spark, monkeypatch):
    original_materialize = frames.materialize
    file_counts = []

    def materialize_and_count_files(df, path):
        materialized_df = original_materialize(df, path)
        file_counts.append(len(materialized_df.inputFiles()))
        return materialized_df

    monkeypatch.setattr(frames, "materialize", materialize_and_count_files)
    texts = [random_text(100, seed % 40) for seed in range(64)]
    rows = collect_sorted_by_id(
        remove_repeated_spans(make_corpus(spark, texts).repartition(16))
    )
    assert [bytes(row.remaining_bytes) for row in rows] == [
        remaining for remaining, _ in brute_force(texts, 400, True)
    ]
    assert set(file_counts) == {1}


def test_sort_keeps_single_copy_of_windows_in_memory():
    base_row = {"start": 0, "anchor": 300, "copies": 1, "slices": 1}
    rows = [
        {
            **base_row,
            "doc_id": seed,
            "content": random_text(200, seed % 200).encode()[:700],
        }
        for seed in range(300)
    ]
    batch = pa.RecordBatch.from_pylist(rows)
    tracemalloc.start()
    try:
        (doc_ids, *_), _ = repeated_spans._sort_and_match(
            batch, repeated_spans._BYTE, 400, True, 20
        )
        peak_bytes = (
            tracemalloc.get_traced_memory()[1] - tracemalloc.get_traced_memory()[0]
        )
    finally:
        tracemalloc.stop()
    assert doc_ids.to_pylist() == list(range(200, 300))
    assert peak_bytes < 1.5 * repeated_spans._SORT_BYTES


@pytest.mark.parametrize("keep_first", [False, True])
def test_finds_duplicates_in_large_and_small_buckets(spark, keep_first):
    passage = random_text(150, 1)
    texts = [passage] * (lookups.LARGE_GROUP_ROWS + 1) + [
        replace_random_words(passage, 2, seed % 30) for seed in range(40)
    ]
    assert_matches_brute_force(
        spark,
        [*texts, random_text(150, 2), random_text(150, 2), random_text(150, 3)],
        400,
        keep_first,
    )
