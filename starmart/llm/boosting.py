"""Gradient-boosted trees for binary classification with monotonic constraints.

Uses histogram-based splits and Newton steps on the logistic loss (Chen and Guestrin, KDD 2016).
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_BINS = 64
_RIDGE = 1.0
_MIN_LEAF_HESSIAN = 0.5


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0.0, -log_odds))


@dataclass(frozen=True)
class Forest:
    """Tree ensemble stored as flat node arrays. Both child indices of a leaf point to itself."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    bias: float

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict each row's positive-class probability, vectorised over rows and trees."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            feature_values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = np.where(
                feature_values <= self.threshold[nodes],
                self.left[nodes],
                self.right[nodes],
            )
        return sigmoid(self.bias + self.value[nodes].sum(axis=1))


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    monotonic_constraints: np.ndarray,
    trees: int = 80,
    max_depth: int = 4,
    learning_rate: float = 0.2,
) -> Forest:
    """Fit a boosted ensemble to 0/1 labels. With no training rows, it always predicts 0.5.

    `monotonic_constraints` has one entry per feature: 1 makes the probability non-decreasing in
    that feature, -1 makes it non-increasing, and 0 leaves it unconstrained.
    """
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    builder = _TreeBuilder(
        features, monotonic_constraints, learning_rate, np.full(len(labels), bias)
    )
    roots = [builder.add_tree(labels, max_depth) for _ in range(trees)]
    return Forest(*map(np.array, zip(*builder.nodes)), np.array(roots), max_depth, bias)


class _Node(NamedTuple):
    feature: int
    threshold: float
    left: int
    right: int
    value: float


class _TreeBuilder:
    """Builds trees in a shared node list and tracks the predicted log odds of each row."""

    def __init__(
        self,
        features: np.ndarray,
        monotonic_constraints: np.ndarray,
        learning_rate: float,
        log_odds: np.ndarray,
    ):
        self.nodes: list[_Node] = []
        self._directions = monotonic_constraints
        self._rate = learning_rate
        self._log_odds = log_odds
        self._cuts = [_compute_split_thresholds(column) for column in features.T]
        self._bins = np.array(
            [np.searchsorted(*pair) for pair in zip(self._cuts, features.T)]
        )

    def add_tree(self, labels: np.ndarray, max_depth: int) -> int:
        """Fit one tree to the current residuals and return its root index."""
        probabilities = sigmoid(self._log_odds)
        grad_hess = np.array(
            [probabilities - labels, probabilities * (1 - probabilities)]
        )
        return self._grow(
            grad_hess, np.arange(len(labels)), max_depth, (-np.inf, np.inf)
        )

    def _grow(
        self, grad_hess: np.ndarray, rows: np.ndarray, depth: int, bounds: tuple
    ) -> int:
        split = self._best_split(grad_hess[:, rows], rows, bounds) if depth else None
        if split is None:
            leaf_value = (
                self._rate
                * _compute_leaf_value_and_gain(grad_hess[:, rows].sum(axis=1), bounds)[
                    0
                ]
            )
            self._log_odds[rows] += leaf_value
            node = _Node(0, 0.0, len(self.nodes), len(self.nodes), leaf_value)
        else:
            feature, split_bin, midpoint = split
            # Preserve monotonicity by bounding the leaves of a constrained split at its midpoint.
            below = (bounds[0], midpoint)
            above = (midpoint, bounds[1])
            child_bounds = {1: (below, above), -1: (above, below), 0: (bounds, bounds)}
            left_bounds, right_bounds = child_bounds[self._directions[feature]]
            left_mask = self._bins[feature, rows] <= split_bin
            left = self._grow(grad_hess, rows[left_mask], depth - 1, left_bounds)
            right = self._grow(grad_hess, rows[~left_mask], depth - 1, right_bounds)
            node = _Node(feature, self._cuts[feature][split_bin], left, right, 0.0)
        self.nodes.append(node)
        return len(self.nodes) - 1

    def _best_split(
        self, grad_hess: np.ndarray, rows: np.ndarray, bounds: tuple
    ) -> tuple[int, int, float] | None:
        """Return the highest-gain split as (feature, bin, midpoint of child values), if any."""
        bins = self._bins[:, rows]
        sums = np.cumsum(
            [[np.bincount(b, weights, _BINS) for b in bins] for weights in grad_hess],
            axis=2,
        )
        left, parent = sums[:, :, :-1], sums[:, :, -1:]
        right = parent - left
        (left_value, left_gain), (right_value, right_gain) = (
            _compute_leaf_value_and_gain(left, bounds),
            _compute_leaf_value_and_gain(right, bounds),
        )
        is_valid = self._directions[:, None] * (right_value - left_value) >= 0
        is_valid &= np.minimum(left[1], right[1]) >= _MIN_LEAF_HESSIAN
        gains = np.where(
            is_valid,
            left_gain + right_gain - _compute_leaf_value_and_gain(parent, bounds)[1],
            0.0,
        )
        best = np.unravel_index(gains.argmax(), gains.shape)
        return (
            (*best, (left_value[best] + right_value[best]) / 2)
            if gains[best] > 1e-6
            else None
        )


def _compute_leaf_value_and_gain(
    sums: np.ndarray, bounds: tuple
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the optimal bounded leaf value and loss reduction from gradient and Hessian sums."""
    gradient, hessian = sums[0], sums[1] + _RIDGE
    value = np.clip(-gradient / hessian, *bounds)
    return value, -value * (gradient + hessian * value / 2)


def _compute_split_thresholds(column: np.ndarray) -> np.ndarray:
    quantiles = (
        np.unique(np.quantile(column, np.linspace(0, 1, _BINS)))
        if len(column)
        else column
    )
    return (quantiles[:-1] + quantiles[1:]) / 2
