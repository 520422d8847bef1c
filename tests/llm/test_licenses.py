"""Test license scanning against a brute-force search over every word position."""

import random
import re

import pytest

from tests.llm.support import collect_sorted_by_id, make_corpus, random_text
from tideload.llm.license_templates import BASE_PHRASES, NOTICES, LicenseTemplate
from tideload.llm.licenses import build_license_index, scan_licenses


def run_license_scan(spark, texts):
    docs = make_corpus(spark, texts)
    return collect_sorted_by_id(scan_licenses(docs, build_license_index(docs)))


def plain_scan(text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
    )
    matches = [
        (start, phrase.label)
        for phrase in BASE_PHRASES
        for start in range(len(words))
        if words[start : start + len(phrase.text.split())] == phrase.text.split()
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(labels),
    )


def test_finds_base_phrases_at_any_position(spark):
    rng = random.Random(0)
    fragments = [
        "CC ",
        "by-",
        "all rights\n",
        "reserved.",
        "General Public ",
        "license_",
        "é",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(1500)]
    actual = [
        (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels)
        for row in run_license_scan(spark, texts)
    ]
    assert actual == list(map(plain_scan, texts))


def test_detects_every_notice_embedded_in_text(spark):
    rows = run_license_scan(
        spark,
        [
            f"{random_text(30, 1)} {notice.text.upper()} {random_text(30, 2)}"
            for notice in NOTICES
        ],
    )
    assert all(
        (notice.label, 30, 1.0) in row.matches for notice, row in zip(NOTICES, rows)
    )


def test_fuzzy_match_requires_key_phrases(spark):
    texts = [
        "Provided under Apache License 2.0",
        "Licensed under the Apache License, Version 1.1",
    ]
    fuzzy_match, *unmatched_rows = run_license_scan(
        spark, [*texts, "under the MIT", "License"]
    )
    assert fuzzy_match.labels == "apache-2.0" and 0.55 < fuzzy_match.score < 1
    assert [(row.labels, row.score) for row in unmatched_rows] == [("", 0.0)] * 3


def test_index_is_keyed_on_rarest_word_in_corpus(spark):
    index = build_license_index(
        make_corpus(spark, ["all reserved", "all reserved rights"]),
        [],
        [BASE_PHRASES[2]],
    )
    assert [index.vocabulary[word_id].as_py() for word_id in index.postings[0]] == [
        b"rights"
    ]


def test_rejects_key_phrase_missing_from_template(spark):
    with pytest.raises(ValueError, match="key phrase"):
        build_license_index(
            make_corpus(spark, []), [LicenseTemplate("x", "some words", ("others",))]
        )
