"""Test the PII tagger, and the PII patterns against reference regexes. All addresses and numbers are synthetic."""

import itertools
import random
import re
import tracemalloc
from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.support import collect_sorted_by_id, make_corpus, random_text
from tideload.frames import create_local_df
from tideload.llm import lstm_crf
from tideload.llm.lstm_crf import LstmCrf
from tideload.llm.personal_data import (
    _merge_spans,
    find_personal_data,
    fit_tagger,
    mask_personal_data,
)
from tideload.llm.personal_patterns import PATTERNS, Span, pattern_spans
from tideload.llm.span_tagger import CORE, tag_spans

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
}


@pytest.mark.parametrize("kind", REFERENCE_PATTERNS)
def test_optimised_patterns_match_reference_patterns(kind):
    text = "".join(
        random.Random(0).choices(
            ["1", "1.", "25.", "a", "_", "@", "@a.b", " ", "-"], k=50_000
        )
    )
    spans = [match.span() for match in PATTERNS[kind].finditer(text)]
    assert spans and spans == [
        match.span() for match in re.finditer(REFERENCE_PATTERNS[kind], text)
    ]


def test_matches_failing_validation_are_dropped_without_retry():
    valid = {
        "ip": "255.0.0001.9",
        "card": "4111-1111 1111 1111",
        "phone": "+1 (555) 555-0100",
    }
    assert [pattern_spans(text) for text in valid.values()] == [
        [(kind, 0, len(valid[kind]))] for kind in valid
    ]
    invalid = [
        "256.1.1.1.1",
        "4111111111111112",
        "9999 4111111111111111",
        "+1234 5678",
        "9" * 500_000 + ".1.1.1",
    ]
    assert list(map(pattern_spans, invalid)) == [[]] * 5


@pytest.fixture
def tiny():
    """Return a small double-precision model, two input windows, and all possible tag sequences for them."""
    model, rng = LstmCrf.untrained(
        symbols=5, tags=3, hidden=3, dimensions=3
    ), np.random.default_rng(1)
    model = LstmCrf(
        *(
            weights + rng.normal(0, 0.3, weights.shape)
            for weights in vars(model).values()
        )
    )
    return (
        model,
        rng.integers(5, size=(4, 2)),
        np.array(list(itertools.product(range(3), repeat=4))),
    )


def path_scores(model, symbols, paths):
    transition_scores = model.transitions[
        np.pad(paths, [(0, 0), (1, 0)])[:, :-1], paths
    ].sum(axis=1)
    return (
        model.emissions(symbols)[np.arange(len(symbols)), paths].sum(axis=1)
        + transition_scores[:, None]
    )


def test_decode_returns_highest_scoring_path(tiny):
    model, symbols, paths = tiny
    assert (
        model.decode(symbols).T.tolist()
        == paths[path_scores(model, symbols, paths).argmax(axis=0)].tolist()
    )


@pytest.mark.filterwarnings("error")
@pytest.mark.parametrize("spread, overflows", [(1, False), (3, False), (100, True)])
def test_viterbi_prefilter_never_skips_windows_with_spans(spread, overflows):
    rng = np.random.default_rng(4)
    scores = spread * rng.normal(np.linspace(-6, 1, 3000), 1, (60, 5, 3000)).astype(
        np.float32
    )
    transitions = spread * rng.normal(-0.5, 1, (5, 5)).astype(np.float32)
    scores[:, lstm_crf.OUTSIDE_TAG] = transitions[
        lstm_crf.OUTSIDE_TAG, lstm_crf.OUTSIDE_TAG
    ] = 0
    skipped = ~lstm_crf._may_hold_span(scores, transitions)
    has_span = lstm_crf._viterbi(scores, transitions).any(axis=0)
    assert has_span.any() and not (skipped & has_span).any()
    assert skipped.any() != overflows


def test_viterbi_prefilter_skips_most_windows_without_pii(tagger, monkeypatch):
    window_counts, viterbi = [], lstm_crf._viterbi
    monkeypatch.setattr(
        lstm_crf,
        "_viterbi",
        lambda scores, transitions: window_counts.append(scores.shape[2])
        or viterbi(scores, transitions),
    )
    text = f"call 415-555-0199 {random_text(5000, 1)}"
    assert ("phone", 5, 17) in tag_spans(tagger, [text])[0]
    assert 0 < sum(window_counts) < len(text) / CORE / 2


def test_inference_matches_training_scores_without_retaining_states():
    model = LstmCrf.untrained(symbols=20, tags=9, hidden=10, dimensions=6)
    symbols = np.random.default_rng(3).integers(20, size=(400, 64))
    tracemalloc.start()
    emissions, (_, peak_bytes) = (
        model.emissions(symbols),
        tracemalloc.get_traced_memory(),
    )
    tracemalloc.stop()
    assert np.array_equal(emissions, model._read_out(model._run(symbols)))
    assert peak_bytes < 1.5 * emissions.nbytes


def test_null_empty_and_duplicate_texts_are_tagged_independently(spark, tagger):
    phone_text = "call (415) 555-0132 now"
    docs = create_local_df(
        spark,
        [(1, None), (2, ""), (3, phone_text), (3, phone_text), (4, " ")],
        "doc_id int, text string",
    )
    rows = find_personal_data(docs.coalesce(1), tagger).orderBy("doc_id").collect()
    assert [list(map(tuple, row.spans)) for row in rows] == [
        [],
        [],
        [("phone", 5, 19)],
        [("phone", 5, 19)],
        [],
    ]


def test_gradients_match_finite_differences(tiny):
    model, symbols, paths = tiny

    def compute_loss(candidate_model):
        scores = path_scores(candidate_model, symbols, paths)
        return np.mean(np.log(np.exp(scores).sum(axis=0)) - scores[[17, 52], [0, 1]])

    for name, gradient in model.gradients(symbols, paths[[17, 52]].T).items():
        perturbation = np.random.default_rng(2).normal(0, 1e-7, gradient.shape)
        loss_delta = compute_loss(
            replace(model, **{name: getattr(model, name) + perturbation})
        ) - compute_loss(model)
        assert loss_delta == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        ), name


def test_tagger_recall_on_unseen_documents(tagger, small_dir):
    texts = pq.read_table(f"{small_dir}/documents.parquet")["text"].to_pylist()
    detected = [
        span in predicted
        for text, predicted in zip(texts, tag_spans(tagger, texts))
        for span in pattern_spans(text)
    ]
    assert len(detected) > 10 and np.mean(detected) >= 0.9


def test_span_crossing_window_boundary_is_not_split(tagger):
    starts = range(CORE - 20, CORE + 3)
    texts = [
        f"{random_text(200, 1)[: start - 2]}x 415-555-0199 {random_text(50, 2)}"
        for start in starts
    ]
    assert all(
        ("phone", start, start + 12) in spans
        for start, spans in zip(starts, tag_spans(tagger, texts))
    )


def test_tagger_detects_pii_missed_by_patterns_and_ignores_other_numbers(spark, tagger):
    masked_by_input = {
        "😀 mail ann@example.org or bo.12[at]mail.example.com now": "😀 mail <EMAIL> or <EMAIL> now",
        "call (415) 555-0132 or see 10[.]2[.]33[.]4 now": "call <PHONE> or see <IP> now",
        "cards 4111111111111111 4012888888881881 here": "cards <CARD> <CARD> here",
    }
    clean_texts = [
        random_text(5000, 1),
        "on 2024-01-15 12:30 version 2.0.1 cost 1,234,567.00 for order 4111111111111112",
    ]
    rows = collect_sorted_by_id(
        mask_personal_data(
            find_personal_data(
                make_corpus(spark, [*masked_by_input, *clean_texts]), tagger
            )
        )
    )
    assert [row.masked_text for row in rows] == [
        *masked_by_input.values(),
        *clean_texts,
    ]


@pytest.mark.parametrize(
    "kind, text, values",
    [
        ("email", "or bo.12[at]mail.example.com", ["bo.12[at]mail.example.com"]),
        (
            "email",
            "ann@example.org or bo at example dot com now",
            ["ann@example.org", "bo at example dot com"],
        ),
        (
            "email",
            "me at ann[at]example.org, bo @ example.com!",
            ["ann[at]example.org", "bo @ example.com"],
        ),
        (
            "card",
            "4111111111111111 4012888888881881",
            ["4111111111111111", "4012888888881881"],
        ),
        ("phone", "call (415) 555 0132 or", ["(415) 555 0132"]),
        ("phone", "12 345 678 901 234 567 890", []),
        ("card", "9999 4111 1111 1111 1111", []),
    ],
)
def test_overextended_span_is_trimmed_to_pii_values(kind, text, values):
    spans = _merge_spans(text, pattern_spans(text), [Span(kind, 0, len(text))])
    assert [text[start:end] for _, start, end in spans] == values


def test_tagger_trains_on_annotated_spans_and_ignores_invalid_ones(spark):
    spans = [("phone", 4, 16), None, ("name", 0, 3), ("phone", 5, 9999), (None, 1, 2)]
    rows = [
        (seed, f"tel 030/1234/{100 + seed} {random_text(40, seed)}", spans)
        for seed in range(20)
    ]
    schema = "doc_id int, text string, marks array<struct<kind: string, start: int, end: int>>"
    tagger = fit_tagger(create_local_df(spark, rows, schema), "marks")
    assert tag_spans(tagger, ["kalo mine 089/7654/321 pusa"]) == [[("phone", 10, 22)]]
