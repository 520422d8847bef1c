"""Random trees for a chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018).

Every document starts at the root of every tree. A node samples positions in the MinHash signature and routes each
document to one child per position, keyed by the document's token at that position. It samples `1 / threshold`
positions on average, so a pair at the threshold shares one child in expectation, while less similar pairs are
quickly separated.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass

import numpy as np

from tideload.llm.arrays import owners, concat_ranges, mix64
from tideload.llm.shingles import SIGNATURE_TOKENS

# Trees are deep enough to separate a corpus whose documents all have this similarity, e.g. due to boilerplate.
BACKGROUND_SIMILARITY = 0.5

# Levels to descend before node sizes are first counted. Enough to eliminate random collisions of 16-bit tokens.
FIRST_LEVELS = 3

# Levels to descend from an oversized node before node sizes are counted again.
LATER_LEVELS = 4


@dataclass(frozen=True)
class ChosenPathForest:
    """A forest of chosen-path trees. Pairs need `min_agreement` matching tokens to qualify for an exact check."""

    threshold: float
    trees: int
    depth: int
    min_agreement: int

    @classmethod
    def for_recall(
        cls, recall: float, threshold: float, num_docs: int, leaf_size: int
    ) -> ChosenPathForest:
        """Build the smallest forest that achieves `recall` for pairs exactly at the threshold and at maximum depth.

        The false negative rate is much lower for more similar pairs and in shallow nodes, which hold nearly all pairs.
        """
        levels = math.ceil(
            math.log(max(num_docs / leaf_size, 1), 1 / BACKGROUND_SIMILARITY)
        )
        depth = max(FIRST_LEVELS, levels)
        num_tokens = SIGNATURE_TOKENS
        match_counts = np.arange(num_tokens + 1)
        binomial_coeffs = np.array(
            [float(math.comb(num_tokens, count)) for count in match_counts]
        )
        pmf = (
            binomial_coeffs
            * threshold**match_counts
            * (1 - threshold) ** (num_tokens - match_counts)
        )
        min_agreement = int(np.searchsorted(np.cumsum(pmf), (1 - recall) / 1000))

        extra_child_prob, min_fanout = math.modf(1 / threshold)
        collision_prob = (match_counts >= min_agreement).astype(float)
        for _ in range(depth):
            miss_prob = 1 - collision_prob * match_counts / num_tokens
            collision_prob = 1 - miss_prob**min_fanout * (
                1 - extra_child_prob + extra_child_prob * miss_prob
            )
        num_trees = next(
            count
            for count in itertools.count(1)
            if pmf @ (1 - collision_prob) ** count <= 1 - recall
        )
        return cls(threshold, num_trees, depth, min_agreement)

    def later_steps(self) -> list[int]:
        """Return the number of levels to descend between node size counts, after the initial `FIRST_LEVELS`."""
        return [
            min(LATER_LEVELS, self.depth - level)
            for level in range(FIRST_LEVELS, self.depth, LATER_LEVELS)
        ]

    def descend(
        self,
        nodes: np.ndarray,
        doc_indices: np.ndarray,
        signatures: np.ndarray,
        levels: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Route each document `doc_indices[i]` down `levels` levels from `nodes[i]`, and return both updated arrays.

        A node's sampled positions depend only on its 64-bit id, so they are consistent across tasks.
        """
        nodes = nodes.view(np.uint64)
        for _ in range(levels):
            seeds = mix64(nodes)
            fanouts = (
                1 / self.threshold + (seeds >> np.uint64(11)) / 2.0**53
            ).astype(np.int64)
            draws = mix64(concat_ranges(seeds.view(np.int64), fanouts).view(np.uint64))
            doc_indices = doc_indices[owners(fanouts)]
            nodes = (
                draws
                ^ signatures[
                    doc_indices, (draws >> np.uint64(32)) % np.uint64(SIGNATURE_TOKENS)
                ]
            )
        return nodes.view(np.int64), doc_indices
