"""Word shingle sets, with MinHash signatures and exact intersection sizes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from tideload.llm.arrays import (
    GOLDEN_RATIO_64,
    counts_to_offsets,
    count_per_segment,
    owners,
    concat_ranges,
    run_offsets,
    mix64,
)
from tideload.llm.words import split_words

SIGNATURE_TOKENS = 128

_MATRIX_CELLS = 1 << 21


@dataclass(frozen=True)
class ShingleSets:
    """Sets of 64-bit shingle hashes. Set `i` is the sorted slice `hashes[bounds[i]:bounds[i + 1]]`."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> ShingleSets:
        """Build each text's set of lowercased `width`-word shingles.

        A text with fewer than `width` words has one shingle, and a text with no words has none.
        """
        words = split_words(texts, lower=True)
        sequence, starts = words.spaced(words.vocabulary_hashes(), width, 0)
        rolling_hashes = np.zeros(len(sequence) - width, np.uint64)
        for offset in range(width):
            rolling_hashes = (
                rolling_hashes * GOLDEN_RATIO_64
                + sequence[offset : offset + len(rolling_hashes)]
            )
        counts = np.maximum(words.counts - width + 1, words.counts > 0)
        hashes = mix64(rolling_hashes[concat_ranges(starts, counts)])
        offsets = counts_to_offsets(counts)
        for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
            hashes[start:end].sort()
        is_first = np.ones(len(hashes) + 1, bool)
        is_first[1:-1] = hashes[1:] != hashes[:-1]
        is_first[offsets] = True
        return cls(
            hashes[is_first[:-1]],
            counts_to_offsets(count_per_segment(is_first[:-1], offsets)),
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def between(self, start: int, stop: int) -> ShingleSets:
        offsets = self.bounds[start : stop + 1]
        return ShingleSets(self.hashes[offsets[0] : offsets[-1]], offsets - offsets[0])

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest of each set. Equal sets have equal digests."""
        return [
            xxhash.xxh3_128_digest(hashes)
            for hashes in np.split(self.hashes, self.bounds[1:-1])
        ]

    def signatures(self) -> np.ndarray:
        """Return a row of 16-bit MinHash tokens per set. The token match rate estimates the Jaccard similarity."""
        hashes = self.hashes.astype(np.uint32)
        non_empty = self.sizes > 0
        multipliers = (
            mix64(np.arange(1, SIGNATURE_TOKENS + 1, dtype=np.uint64)).astype(np.uint32)
            | 1
        )
        tokens = np.zeros((len(non_empty), SIGNATURE_TOKENS), np.uint16)
        permuted = np.empty_like(hashes)
        for i, multiplier in enumerate(multipliers):
            np.multiply(hashes, multiplier, out=permuted)
            tokens[non_empty, i] = np.minimum.reduceat(
                permuted, self.bounds[:-1][non_empty]
            )
        return tokens

    def intersections(self) -> np.ndarray:
        """Compute pairwise intersection sizes as the incidence matrix of shared shingles times its transpose."""
        num_sets = len(self.sizes)
        order = np.argsort(self.hashes, kind="stable")
        runs = run_offsets(self.hashes[order])
        doc_freqs = np.diff(runs)
        starts = runs[:-1][doc_freqs > 1]
        doc_freqs = doc_freqs[doc_freqs > 1]
        rows = owners(self.sizes)[order]

        overlaps = np.zeros((num_sets, num_sets), np.int64)
        step = max(1, _MATRIX_CELLS // num_sets)
        for chunk_start in range(0, len(starts), step):
            chunk = slice(chunk_start, chunk_start + step)
            incidence = np.zeros((num_sets, len(starts[chunk])), np.float32)
            incidence[
                rows[concat_ranges(starts[chunk], doc_freqs[chunk])],
                owners(doc_freqs[chunk]),
            ] = 1
            overlaps += (incidence @ incidence.T).astype(np.int64)
        np.fill_diagonal(overlaps, self.sizes)
        return overlaps
