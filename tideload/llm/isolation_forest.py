"""Isolation forest anomaly detection (Liu, Ting and Zhou, 2008): outliers take fewer random splits to isolate."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class IsolationForest:
    """An isolation forest stored as arrays of shape (trees, nodes), in binary heap layout with the root at index 1.

    A row goes to the right child if its `feature` exceeds the node's `split`. Below a leaf, all rows go left,
    so `path_length` is always read from the last level.
    """

    feature: np.ndarray
    split: np.ndarray
    path_length: np.ndarray
    rows_per_tree: int

    @classmethod
    def fit(
        cls, sample: np.ndarray, trees: int, rows_per_tree: int, seed: int = 0
    ) -> IsolationForest:
        rng = np.random.default_rng(seed)
        rows_per_tree = min(rows_per_tree, len(sample))
        shape = (trees, 2 << _max_tree_depth(rows_per_tree))
        forest = cls(
            np.zeros(shape, np.int32),
            np.full(shape, np.inf),
            np.zeros(shape),
            rows_per_tree,
        )
        for tree in range(trees):
            forest._grow(
                tree,
                1,
                sample[rng.choice(len(sample), rows_per_tree, replace=False)],
                rng,
            )
        return forest

    def _grow(
        self, tree: int, node: int, rows: np.ndarray, rng: np.random.Generator
    ) -> None:
        depth = node.bit_length() - 1
        remaining_depth = _max_tree_depth(self.rows_per_tree) - depth
        splittable_features = np.flatnonzero((rows != rows[:1]).any(axis=0))
        if not remaining_depth or not len(splittable_features):
            self.path_length[tree, node << remaining_depth] = (
                depth + average_path_length(len(rows))
            )
            return
        feature = self.feature[tree, node] = splittable_features[
            rng.integers(len(splittable_features))
        ]
        split = self.split[tree, node] = rng.uniform(
            rows[:, feature].min(), rows[:, feature].max()
        )
        self._grow(tree, 2 * node, rows[rows[:, feature] <= split], rng)
        self._grow(tree, 2 * node + 1, rows[rows[:, feature] > split], rng)

    def anomaly_scores(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's anomaly score: close to 1 for outliers, and 0.5 or less for inliers."""
        if self.rows_per_tree < 2:
            return np.full(len(rows), 0.5)
        row_indices = np.arange(len(rows))
        total_path_length = np.zeros(len(rows))
        for feature, split, path_length in zip(
            self.feature, self.split, self.path_length
        ):
            node = np.ones(len(rows), np.int64)
            for _ in range(_max_tree_depth(self.rows_per_tree)):
                node = 2 * node + (rows[row_indices, feature[node]] > split[node])
            total_path_length += path_length[node]
        return 0.5 ** (
            total_path_length
            / len(self.feature)
            / average_path_length(self.rows_per_tree)
        )


def average_path_length(num_rows: int) -> float:
    """Return the expected number of random splits needed to isolate one of `num_rows` rows."""
    return 2 * sum(1 / count for count in range(2, num_rows + 1))


def _max_tree_depth(num_rows: int) -> int:
    return math.ceil(math.log2(max(num_rows, 1)))
