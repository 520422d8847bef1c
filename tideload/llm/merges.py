"""Adjacency checks for the pieces of a BPE vocabulary.

A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair, re-encoded in isolation from
its characters, yields the same two pieces. Exactly one path through a text's piece lattice has this property, so the
BPE encoding can be found by edge relaxation, without applying merges at encoding time.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property

import numpy as np

from tideload.llm.arrays import GOLDEN_RATIO_64, counts_to_offsets, find_in_sorted

_MEMO_BITS = 20


class MergeRules:
    """The merge history of each piece: the sequence of states from its individual characters to the full piece.

    A state holds the first symbol, the last symbol and the rank of the next merge; lower ranks merge first.
    `formed` lists the pieces reachable by merging. IDs not in `pieces` may be adjacent to any piece.
    """

    def __init__(self, pieces: Mapping[str, int], scores: Sequence[float]):
        self.id_count = len(scores)
        ranks = {piece: -scores[piece_id] for piece, piece_id in pieces.items()}
        histories = {
            piece_id: _trace_merges(piece, pieces, ranks)
            for piece, piece_id in pieces.items()
        }
        self.formed = [
            piece for piece, piece_id in pieces.items() if histories[piece_id]
        ]

        all_histories = [
            histories.get(piece_id) or [(piece_id, piece_id, np.inf)]
            for piece_id in range(self.id_count)
        ]
        first_symbols, last_symbols, next_ranks = zip(
            *(state for history in all_histories for state in history)
        )
        self.first_symbol = np.array(first_symbols, np.int64)
        self.last_symbol = np.array(last_symbols, np.int64)
        self.next_rank = np.array(next_ranks, np.float32)
        self.first_state = counts_to_offsets(
            [len(history) for history in all_histories]
        )

        merges = sorted(
            (pieces[piece[:split]] * self.id_count + pieces[piece[split:]], rank)
            for piece, rank in ranks.items()
            for split in range(1, len(piece))
            if piece[:split] in pieces and piece[split:] in pieces
        )
        self.join_pairs = np.array([pair_key for pair_key, _ in merges], np.int64)
        self.join_ranks = np.array([*(rank for _, rank in merges), np.inf], np.float32)

    @cached_property
    def _memo(self) -> np.ndarray:
        """Direct-mapped cache of `2 * pair_key + result`, indexed by pair hash. Collisions evict the older entry."""
        return np.full(1 << _MEMO_BITS, -1, np.int64)

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each (left, right) pair of pieces can be adjacent in a BPE encoding."""
        pair_keys = left * self.id_count + right
        slots = (
            pair_keys.view(np.uint64) * GOLDEN_RATIO_64 >> np.uint64(64 - _MEMO_BITS)
        ).view(np.int64)
        cached = self._memo[slots]
        misses = np.flatnonzero(cached >> 1 != pair_keys)
        if len(misses):
            uncached_keys, inverse = np.unique(pair_keys[misses], return_inverse=True)
            is_valid = self._replay(*np.divmod(uncached_keys, self.id_count))
            self._memo[slots[misses]] = cached[misses] = (2 * uncached_keys + is_valid)[
                inverse
            ]
        return (cached & 1).astype(bool)

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both histories in rank order, leftmost first on ties. Return True where no merge spans the boundary."""
        is_valid = np.ones(len(left), bool)
        pending = np.arange(len(left))
        left = self.first_state[left]
        right = self.first_state[right]
        while len(pending):
            boundary_keys = (
                self.last_symbol[left] * self.id_count + self.first_symbol[right]
            )
            boundary_rank = self.join_ranks[
                find_in_sorted(self.join_pairs, boundary_keys)
            ]
            left_rank = self.next_rank[left]
            right_rank = self.next_rank[right]
            merged = (boundary_rank < left_rank) & (boundary_rank <= right_rank)
            is_valid[pending[merged]] = False
            active = ~merged & np.isfinite(np.minimum(left_rank, right_rank))
            pending = pending[active]
            left = (left + (left_rank <= right_rank))[active]
            right = (right + (left_rank > right_rank))[active]
        return is_valid


def _trace_merges(
    piece: str, ids: Mapping[str, int], ranks: Mapping[str, float]
) -> list[tuple[int, int, float]] | None:
    """Return the merge history of `piece`, or None if merging its characters does not produce it."""
    symbols, states = list(piece), []
    if not all(symbol in ids for symbol in symbols):
        return None
    while len(symbols) > 1:
        pair_ranks = [
            ranks.get(left + right, np.inf) for left, right in zip(symbols, symbols[1:])
        ]
        min_rank = min(pair_ranks)
        if min_rank == np.inf:
            return None
        states.append((ids[symbols[0]], ids[symbols[-1]], min_rank))
        merge_idx = pair_ranks.index(min_rank)
        symbols[merge_idx : merge_idx + 2] = [
            symbols[merge_idx] + symbols[merge_idx + 1]
        ]
    return [*states, (ids[piece], ids[piece], np.inf)]
