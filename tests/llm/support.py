"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random

from tideload.frames import create_local_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

_SYLLABLES = ("ka", "lo", "mi", "ne", "pu", "ré", "sa", "ti", "vö", "zu", "an", "el")


def words(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def random_text(count: int, seed: int) -> str:
    return " ".join(words(count, seed))


def replace_random_words(text: str, n_replacements: int, seed: int) -> str:
    """Replace `n_replacements` randomly chosen words with unique placeholders."""
    rng, tokens = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(tokens)), n_replacements):
        tokens[index] = f"w{seed}x{index}"
    return " ".join(tokens)


def make_corpus(spark, texts):
    """Build a multi-partition documents DataFrame, using each text's index as its `doc_id`."""
    return create_local_df(
        spark,
        [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)],
        DOCUMENT_SCHEMA,
    ).coalesce(3)


def collect_sorted_by_id(df) -> list:
    return sorted(df.collect(), key=lambda row: row.doc_id)
