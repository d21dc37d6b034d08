"""Isolation forest (Liu, Ting and Zhou, 2008): anomalies take fewer random splits to isolate than inliers."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np


def expected_path_length(n_points: int) -> float:
    """Return the average number of random splits needed to isolate one of ``n_points`` points."""
    if n_points <= 2:
        return float(n_points == 2)
    return 2 * (math.log(n_points - 1) + np.euler_gamma) - 2 * (n_points - 1) / n_points


@dataclass(frozen=True)
class IsolationForest:
    """Complete binary trees, one per array row. The root is node 1; node ``i`` has children ``2i`` and ``2i + 1``.

    Split thresholds below a leaf are infinite, so every point descends to the last level. There,
    ``path_lengths`` stores the leaf's depth plus the expected path length for the points left in the leaf.
    """

    columns: np.ndarray
    splits: np.ndarray
    path_lengths: np.ndarray
    points_per_tree: int

    @classmethod
    def grow(
        cls, points: np.ndarray, n_trees: int, points_per_tree: int, seed: int
    ) -> IsolationForest:
        """Fit each tree on an independent random subsample of the points."""
        rng = np.random.default_rng(seed)
        sample_size = min(points_per_tree, len(points))
        shape = (n_trees, 2 ** math.ceil(math.log2(max(sample_size, 2))))
        forest = cls(
            np.zeros(shape, np.int64),
            np.full(shape, np.inf),
            np.zeros(shape),
            sample_size,
        )
        for tree in range(n_trees):
            forest._split(
                tree,
                1,
                points[rng.choice(len(points), sample_size, replace=False)],
                rng,
            )
        return forest

    @property
    def height(self) -> int:
        return self.splits.shape[1].bit_length() - 1

    def _split(
        self, tree: int, node: int, points: np.ndarray, rng: np.random.Generator
    ) -> None:
        depth = node.bit_length() - 1
        splittable_features = np.flatnonzero((points != points[:1]).any(axis=0))
        if depth == self.height or not len(splittable_features):
            leaf_idx = (node << self.height - depth) - 2**self.height
            self.path_lengths[tree, leaf_idx] = depth + expected_path_length(
                len(points)
            )
            return
        self.columns[tree, node] = feature = rng.choice(splittable_features)
        self.splits[tree, node] = threshold = rng.uniform(
            points[:, feature].min(), points[:, feature].max()
        )
        right_mask = points[:, feature] > threshold
        self._split(tree, 2 * node, points[~right_mask], rng)
        self._split(tree, 2 * node + 1, points[right_mask], rng)

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores: near 1 for anomalies, below 0.5 for inliers, 0.5 if fit on fewer than two points."""
        if self.points_per_tree < 2:
            return np.full(len(points), 0.5)
        trees = np.arange(len(self.splits))
        rows = np.arange(len(points))[:, None]
        nodes = np.ones((len(points), len(trees)), np.int64)
        for _ in range(self.height):
            nodes = 2 * nodes + (
                points[rows, self.columns[trees, nodes]] > self.splits[trees, nodes]
            )
        mean_path_length = self.path_lengths[trees, nodes - 2**self.height].mean(axis=1)
        return 2 ** (-mean_path_length / expected_path_length(self.points_per_tree))
