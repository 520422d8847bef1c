"""Build a lattice of the vocabulary pieces in a text using a suffix array, and find the best path through it."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import numpy as np

from tideload.llm.arrays import count_per_segment, owners, concat_ranges, run_offsets
from tideload.llm.suffixes import SuffixArray

# This byte never occurs in valid UTF-8, and sorts after every byte that does.
_SEPARATOR = 0xFF

# Scores transitions from previous piece ids to next piece ids. Disallowed transitions score negative infinity.
GainFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]


class PieceMatcher:
    """Tokenizes UTF-8 segments into `pieces`. Out-of-vocabulary characters fall back to the 256 `byte_ids`."""

    def __init__(self, pieces: Mapping[str, int], byte_ids: Sequence[int]):
        encoded_pieces = sorted(piece.encode() for piece in pieces)
        self.depth = max(map(len, encoded_pieces))
        self.ids = np.array([pieces[encoded.decode()] for encoded in encoded_pieces])
        self.lengths = np.array([len(encoded) for encoded in encoded_pieces])
        self.is_character = np.array(
            [len(encoded.decode()) == 1 for encoded in encoded_pieces]
        )
        self.lowest = np.array(encoded_pieces, f"S{self.depth}")
        self.highest = np.array(
            [
                encoded.ljust(self.depth, bytes([_SEPARATOR]))
                for encoded in encoded_pieces
            ]
        )
        self.byte_ids = np.array(byte_ids)

        self.can_cut = np.ones((256, 256), bool)
        self.can_cut[:, 0x80:0xC0] = False
        for prev_byte, next_byte in {
            pair for encoded in encoded_pieces for pair in zip(encoded, encoded[1:])
        }:
            self.can_cut[prev_byte, next_byte] = False

    def segment_bounds(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return offsets that split texts at character boundaries no piece spans, so segments encode independently."""
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self.can_cut.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def best_paths(
        self, data: np.ndarray, offsets: np.ndarray, gain: GainFunction
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated best-path piece ids and their count per segment. Segments must be non-empty."""
        sizes = np.diff(offsets)
        starts = offsets[:-1] + np.arange(len(sizes))
        text = np.full(len(data) + len(sizes) + self.depth, _SEPARATOR, np.uint8)
        positions = concat_ranges(starts, sizes)
        text[positions] = data
        edge_start, edge_length, edge_id = self._edges(text, positions)

        # Relax edges in order of their offset within the segment, so each step is vectorized across all segments.
        local_offset = np.zeros(len(text), np.min_scalar_type(sizes.max()))
        local_offset[positions] = positions - np.repeat(starts, sizes)
        edge_offset = local_offset[edge_start]
        order = np.argsort(edge_offset, kind="stable")
        edge_start, edge_end, edge_id = (
            edge_start[order],
            (edge_start + edge_length)[order],
            edge_id[order],
        )

        best_score = np.full(len(text), -np.inf)
        backpointer = np.full(len(text), -1)
        last_id = np.full(len(text), self.byte_ids[_SEPARATOR])
        best_score[starts] = 0
        steps = run_offsets(edge_offset[order]).tolist()
        for step in map(slice, steps, steps[1:]):
            start = edge_start[step]
            end = edge_end[step]
            piece_id = edge_id[step]
            score = best_score[start] + gain(last_id[start], piece_id)
            improved = np.flatnonzero(score > best_score[end])
            end = end[improved]
            best_score[end], backpointer[end], last_id[end] = (
                score[improved],
                start[improved],
                piece_id[improved],
            )

        on_path = np.zeros(len(text), bool)
        cursors = starts + sizes
        while len(cursors := cursors[backpointer[cursors] >= 0]):
            on_path[cursors] = True
            cursors = backpointer[cursors]
        return last_id[on_path], count_per_segment(
            on_path, np.append(starts, len(text))
        )

    def _edges(
        self, text: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, length and id of each piece match and each byte not covered by a single-character piece."""
        suffix_array = SuffixArray(text, positions, self.depth)
        first_match, counts = suffix_array.between(self.lowest, self.highest)
        piece_indices = owners(counts)
        starts = suffix_array.positions[concat_ranges(first_match, counts)]

        is_covered = np.zeros(len(text), bool)
        is_single_char = self.is_character[piece_indices]
        is_covered[
            concat_ranges(
                starts[is_single_char], self.lengths[piece_indices[is_single_char]]
            )
        ] = True
        uncovered = positions[~is_covered[positions]]
        lengths = np.append(self.lengths[piece_indices], np.ones_like(uncovered))
        return (
            np.append(starts, uncovered),
            lengths,
            np.append(self.ids[piece_indices], self.byte_ids[text[uncovered]]),
        )
