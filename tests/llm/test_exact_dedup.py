"""Test exact deduplication against a reference that groups directly by normalised text."""

import itertools
import re

from tests.llm.support import collect_sorted_by_id, make_corpus, random_text
from tideload.llm.exact_dedup import find_exact_duplicates


def test_duplicate_groups_match_brute_force_at_every_refinement_level(spark):
    whitespace_variants = [
        "".join(parts)
        for size in range(4)
        for parts in itertools.product("a \t\n\v\f\r\xa0", repeat=size)
    ]
    base_text = random_text(100, 1)
    texts = [
        None,
        *whitespace_variants,
        f"{base_text} a",
        f"{base_text} b",
        f"{base_text}\r\nb",
        f"x{base_text}",
        f"y{base_text}",
        *[base_text] * 600,
    ]
    normalised = [re.sub(r"[ \t-\r]+", " ", text or "") for text in texts]
    actual = [
        (row.keep_id, row.group_size, row.kept)
        for row in collect_sorted_by_id(
            find_exact_duplicates(make_corpus(spark, texts))
        )
    ]
    assert actual == [
        (
            normalised.index(text),
            normalised.count(text),
            normalised.index(text) == doc_id,
        )
        for doc_id, text in enumerate(normalised)
    ]
