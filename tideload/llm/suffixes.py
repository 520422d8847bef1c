"""Bounded-depth suffix arrays over the bytes of a single task."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_COMPARED_BYTES = 1 << 18


class SuffixArray:
    """The suffixes of `text` that begin at `starts`, sorted by their first `depth` bytes.

    `positions` holds their start offsets in sorted order. The text must have at least `depth` bytes from each start.
    """

    def __init__(self, text: np.ndarray, starts: np.ndarray, depth: int):
        prefixes = sliding_window_view(text, depth).view(f"S{depth}")[:, 0]
        # Each copied prefix takes `depth` bytes, so the unsorted copy is freed before the sorted one is allocated.
        self.depth = depth
        self.positions = starts[np.argsort(prefixes[starts], kind="stable")]
        self._heads = prefixes[self.positions]

    def between(
        self, lower: np.ndarray, upper: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first rank and the number of suffixes in each inclusive range, using binary search."""
        first_rank = np.searchsorted(self._heads, lower, "left")
        return first_rank, np.searchsorted(self._heads, upper, "right") - first_rank

    def common_prefixes(self) -> np.ndarray:
        """Return the longest common prefix (LCP) length of each suffix and its predecessor, capped at `depth` bytes."""
        prefixes = self._heads.view(np.uint8).reshape(-1, self.depth)
        lcp = np.zeros(len(prefixes), np.int64)
        step = max(1, _COMPARED_BYTES // self.depth)
        for start in range(1, len(prefixes), step):
            block = prefixes[start - 1 : start + step]
            mismatches = np.ones((len(block) - 1, self.depth + 1), bool)
            np.not_equal(block[1:], block[:-1], out=mismatches[:, :-1])
            lcp[start : start + step] = mismatches.argmax(axis=1)
        return lcp


def longest_previous_factors(positions: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return the length of each suffix's longest match at an earlier position, in suffix array order.

    That match is the nearest suffix with a smaller position on either side in the suffix array
    (Crochemore and Ilie, 2008). Negate the positions to get the longest match at a later position.
    """
    next_lcp = np.append(lcp[1:], 0)
    before = _lcp_with_previous_smaller(positions, lcp)
    after = _lcp_with_previous_smaller(positions[::-1], next_lcp[::-1])[::-1]
    return np.maximum(before, after)


def _lcp_with_previous_smaller(positions: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Compute each suffix's LCP with the nearest lower-ranked suffix at a smaller position, by pointer jumping.

    Invariant: `lengths[i]` is the LCP of the suffixes ranked `i` and `previous[i]`.
    """
    previous = np.arange(len(positions)) - 1
    lengths = lcp.copy()
    active = np.flatnonzero(lengths)
    while len(active):
        active = active[positions[previous[active]] > positions[active]]
        skipped = previous[active]
        lengths[active], previous[active] = (
            np.minimum(lengths[active], lengths[skipped]),
            previous[skipped],
        )
        active = active[lengths[active] > 0]
    return lengths
