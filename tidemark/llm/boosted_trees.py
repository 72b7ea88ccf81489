"""Gradient-boosted decision trees for binary classification with monotonic constraints, stored as flat node arrays."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class TreeEnsemble(NamedTuple):
    """The nodes of all trees. A row goes ``left`` if its ``feature`` is at most ``threshold``; leaves point to themselves."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Predict log-odds with a level-by-level traversal, vectorized over all rows and trees."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            left_mask = (
                np.take_along_axis(features, self.feature[nodes], axis=1)
                <= self.threshold[nodes]
            )
            nodes = np.where(left_mask, self.left[nodes], self.right[nodes])
        return self.value[nodes].sum(axis=1)

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each row."""
        return _sigmoid(self.log_odds(features))


@dataclass(frozen=True)
class GradientBoosting:
    """Histogram-based second-order boosting with logistic loss (Chen and Guestrin, KDD 2016)."""

    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    bins: int = 64
    min_leaf_rows: int = 3
    penalty: float = 1.0

    def fit(
        self, features: np.ndarray, labels: np.ndarray, directions: Sequence[int]
    ) -> TreeEnsemble:
        """Fit an ensemble whose score is non-decreasing in features with direction 1 and non-increasing for -1.

        With an empty training set, the model predicts a probability of 0.5 for every row.
        """
        quantiles = np.arange(1, self.bins) / self.bins
        bin_edges = np.zeros((features.shape[1], len(quantiles)))
        if len(features):
            bin_edges = np.quantile(features, quantiles, axis=0).T
        binned = np.column_stack(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(bin_edges, features.T)
            ]
        )
        builder = _TreeBuilder(
            self,
            features,
            binned + self.bins * np.arange(len(bin_edges)),
            np.array(directions),
        )
        roots = [builder.add_tree(labels) for _ in range(self.trees)]
        return TreeEnsemble(
            *map(np.array, zip(*builder.nodes)), np.array(roots), self.depth
        )


class _TreeBuilder:
    """Appends trees to a shared node list and updates the log-odds of the training rows."""

    def __init__(
        self,
        settings: GradientBoosting,
        features: np.ndarray,
        cells: np.ndarray,
        directions: np.ndarray,
    ) -> None:
        self.nodes: list[tuple[int, float, int, int, float]] = []
        self._settings = settings
        self._features = features
        self._cells = cells
        self._directions = directions
        self._log_odds = np.zeros(len(features))

    def add_tree(self, labels: np.ndarray) -> int:
        probabilities = _sigmoid(self._log_odds)
        grad_stats = np.stack(
            [
                probabilities - labels,
                probabilities * (1 - probabilities),
                np.ones(len(probabilities)),
            ]
        )
        return self._grow(
            np.arange(len(probabilities)),
            grad_stats,
            self._settings.depth,
            -np.inf,
            np.inf,
        )

    def _grow(
        self,
        rows: np.ndarray,
        grad_stats: np.ndarray,
        depth: int,
        lower: float,
        upper: float,
    ) -> int:
        """Add a subtree with leaves bounded by ``lower`` and ``upper``. ``grad_stats`` holds gradients, Hessians and counts."""
        node_id = len(self.nodes)
        leaf_value = (
            self._settings.learning_rate
            * self._best_value(grad_stats.sum(axis=1), lower, upper)[0]
        )
        self.nodes.append((0, 0.0, node_id, node_id, leaf_value))
        split = self._best_split(rows, grad_stats, lower, upper) if depth else None
        if split is None:
            self._log_odds[rows] += leaf_value
            return node_id

        feature, left_mask, midpoint = split
        # Bound both children of a constrained split at the midpoint so that later splits preserve monotonicity.
        bounds = {
            0: [(lower, upper)] * 2,
            1: [(lower, midpoint), (midpoint, upper)],
            -1: [(midpoint, upper), (lower, midpoint)],
        }
        children = [
            self._grow(rows[mask], grad_stats[:, mask], depth - 1, *child_bounds)
            for mask, child_bounds in zip(
                (left_mask, ~left_mask), bounds[self._directions[feature]]
            )
        ]
        feature_values = self._features[rows, feature]
        self.nodes[node_id] = (
            feature,
            (feature_values[left_mask].max() + feature_values[~left_mask].min()) / 2,
            *children,
            0.0,
        )
        return node_id

    def _best_split(
        self, rows: np.ndarray, grad_stats: np.ndarray, lower: float, upper: float
    ) -> tuple[int, np.ndarray, float] | None:
        bin_indices = self._cells[rows]
        shape = (len(self._directions), self._settings.bins)
        histograms = [
            np.bincount(bin_indices.ravel(), np.repeat(stat, shape[0]), np.prod(shape))
            for stat in grad_stats
        ]
        left = np.reshape(histograms, (-1, *shape)).cumsum(axis=2)
        right = left[:, :, -1:] - left
        (left_value, left_loss), (right_value, right_loss) = (
            self._best_value(x, lower, upper) for x in (left, right)
        )
        is_valid_split = np.minimum(left[2], right[2]) >= max(
            self._settings.min_leaf_rows, 1
        )
        is_valid_split &= self._directions[:, None] * (right_value - left_value) >= 0
        loss = np.where(is_valid_split, left_loss + right_loss, np.inf)
        best_bin = int(loss.argmin())
        if (
            loss.flat[best_bin]
            >= self._best_value(grad_stats.sum(axis=1), lower, upper)[1] - 1e-9
        ):
            return None
        feature = best_bin // shape[1]
        return (
            feature,
            bin_indices[:, feature] <= best_bin,
            (left_value.flat[best_bin] + right_value.flat[best_bin]) / 2,
        )

    def _best_value(
        self, sums: np.ndarray, lower: float, upper: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the optimal leaf value within the bounds and the resulting change in loss."""
        gradient = sums[0]
        hessian = sums[1] + self._settings.penalty
        leaf_value = np.clip(-gradient / hessian, lower, upper)
        return leaf_value, gradient * leaf_value + hessian * leaf_value**2 / 2


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
