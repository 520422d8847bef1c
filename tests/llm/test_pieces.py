"""Test tokenization against the `sentencepiece` package and a reference Viterbi search."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import collect_sorted_by_id, make_corpus, random_text
from tideload.frames import create_local_df
from tideload.llm.pieces import PieceModel, decode_pieces, encode_pieces

TEXTS = [
    "",
    " ",
    "  two  spaces ",
    "a" + " " * 77 + "b",
    "<s>x</s>",
    "日本語🙂\0\t\r\n",
    "=" * 5000,
    random_text(500, 1),
]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text() | st.text("ab th\n.é▁0"), min_size=1))
def test_token_ids_match_sentencepiece(tokenizer, texts):
    assert tokenizer.encode(pa.array(texts)).to_pylist() == tokenizer.normalizer.encode(
        texts
    )


def test_encoding_of_concatenated_pieces_matches_sentencepiece(tokenizer):
    rng = random.Random(0)
    processor = tokenizer.normalizer
    texts = [
        processor.decode([rng.randrange(259, 32_000) for _ in range(50)])
        for _ in range(2000)
    ]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == processor.encode(texts)


def test_encode_decode_round_trip(spark, tokenizer):
    encoded_df = encode_pieces(make_corpus(spark, [None, *TEXTS]), tokenizer).drop(
        "text"
    )
    rows = collect_sorted_by_id(decode_pieces(encoded_df, tokenizer))
    assert [row.text for row in rows] == ["", *TEXTS]
    assert [row.ids for row in rows] == tokenizer.normalizer.encode(["", *TEXTS])


def test_lossy_encoding_fails_round_trip_check(spark, tokenizer):
    assert (
        not encode_pieces(make_corpus(spark, ["a▁b"]), tokenizer, verify=True)
        .first()
        .round_trip
    )


def test_decode_handles_null_special_and_invalid_ids(spark, tokenizer):
    id_lists = [
        None,
        [1, 2],
        [None],
        [-5],
        [10**6],
        [tokenizer.normalizer.piece_to_id("<0xE2>")],
    ]
    rows = collect_sorted_by_id(
        decode_pieces(
            create_local_df(
                spark, enumerate(id_lists), "doc_id int, ids array<bigint>"
            ),
            tokenizer,
        )
    )
    assert [row.text.strip() for row in rows] == ["", "", "⁇", "⁇", "⁇", "�"]


def test_unigram_encoding_selects_highest_scoring_path(tokenizer):
    processor = tokenizer.normalizer
    model = PieceModel(processor.serialized_model_proto(), unigram=True)
    piece_scores = {
        processor.id_to_piece(piece_id): processor.get_score(piece_id)
        for piece_id in range(259, 32_000)
    }
    for text in ["internationalisation of things", random_text(40, 2)]:
        normalised, best_scores = processor.normalize(text), [0.0]
        for end in range(1, len(normalised) + 1):
            best_scores.append(
                max(
                    best_scores[start] + piece_scores.get(normalised[start:end], -1e18)
                    for start in range(end)
                )
            )
        assert model.scores[
            model.encode(pa.array([text]))[0].as_py()
        ].sum() == pytest.approx(best_scores[-1], abs=0.5)
