"""Vectorized word tokenization for batches of texts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tideload.llm.arrays import (
    binary_array,
    counts_to_offsets,
    flat_bytes,
    hash_ranges,
    is_one_of,
    concat_ranges,
    translate_bytes,
)

WHITESPACE = b"\t\n\v\f\r "

# All ASCII characters except letters and digits. Non-ASCII characters are always treated as word characters.
NOT_ALPHANUMERIC = bytes(value for value in range(128) if not chr(value).isalnum())

_ASCII_LOWER_CASE = bytes(range(256)).lower()


@dataclass(frozen=True)
class Words:
    """A tokenized batch. The words of text `i` are `ids[bounds[i]:bounds[i + 1]]`, as indices into `vocabulary`."""

    ids: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.Array

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a hash of each vocabulary word that is stable across batches."""
        data, offsets = flat_bytes(self.vocabulary)
        return hash_ranges(data, offsets[:-1], offsets[1:]).view(np.uint64)

    def beginnings(self, prefix_lengths: Sequence[int]) -> np.ndarray:
        """Encode each vocabulary word's prefix of each length (up to 8 bytes) as an integer, or 0 if it is too short."""
        data, offsets = flat_bytes(self.vocabulary)
        packed_prefixes = sliding_window_view(np.pad(data, (0, 8)), 8)[
            offsets[:-1]
        ].view("<u8")
        masks = np.array(
            [(1 << 8 * length) - 1 for length in prefix_lengths], np.uint64
        )
        return (packed_prefixes & masks) * (np.diff(offsets)[:, None] >= prefix_lengths)

    def spaced(
        self, values: np.ndarray, pad_width: int, pad_value: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return `values[id]` for every word, padded before and after each text, and each text's start offset.

        The padding keeps a window that extends up to `pad_width` words past a text from overlapping another text.
        """
        starts = self.bounds + pad_width * np.arange(1, len(self.bounds) + 1)
        sequence = np.full(starts[-1], pad_value, values.dtype)
        sequence[concat_ranges(starts[:-1], self.counts)] = values[self.ids]
        return sequence, starts[:-1]


def split_words(
    texts: pa.Array, separators: bytes = WHITESPACE, lower: bool = False
) -> Words:
    """Tokenize texts into maximal runs of non-separator bytes. `lower` lowercases ASCII letters only."""
    data, offsets = flat_bytes(texts)
    word_mask = ~is_one_of(data, separators)
    starts = np.flatnonzero(mark_word_starts(word_mask, offsets))
    ends = (
        len(data)
        - np.flatnonzero(mark_word_starts(word_mask[::-1].copy(), len(data) - offsets))[
            ::-1
        ]
    )
    word_bytes = (
        translate_bytes(data[word_mask], _ASCII_LOWER_CASE)
        if lower
        else data[word_mask]
    )
    encoded = binary_array(
        word_bytes, counts_to_offsets(ends - starts)
    ).dictionary_encode()
    return Words(
        encoded.indices.to_numpy(), np.searchsorted(starts, offsets), encoded.dictionary
    )


def mark_word_starts(word_mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the first byte of each word, given a mask of word bytes and the text offsets."""
    follows_word_byte = np.concatenate([[False], word_mask])
    follows_word_byte[offsets] = False
    return word_mask & ~follows_word_byte[:-1]
