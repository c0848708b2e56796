"""Cumulative-link ordinal regression (McCullagh, 1980) on sparse features.

A shared weight vector scores each row, and P(grade > k) = sigmoid(score - threshold[k]).
"""

from dataclasses import dataclass

import numpy as np

from starmart.llm.boosting import sigmoid


@dataclass(frozen=True)
class SparseRows:
    """Sparse matrix in coordinate (COO) format: the row, column and value of each nonzero entry."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product `X @ weights`."""
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_times(self, weights: np.ndarray) -> np.ndarray:
        """Return the transposed matrix-vector product `X.T @ weights`."""
        return np.bincount(
            self.columns, self.values * weights[self.rows], self.shape[1]
        )


@dataclass(frozen=True)
class OrdinalModel:
    """Ascending grades, increasing thresholds between adjacent grades, and shared weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def probabilities(self, features: SparseRows) -> np.ndarray:
        """Return the probability of each grade for each row."""
        return -np.diff(
            _cumulative_grade_probabilities(
                features.times(self.weights), self.thresholds
            ),
            axis=1,
        )


def fit_ordinal(
    features: SparseRows,
    grades: np.ndarray,
    ridge: float,
    lasso: float,
    steps: int = 400,
) -> OrdinalModel:
    """Maximise the penalised likelihood with Adam. With no training rows, always predict grade 0.

    Thresholds are parameterised as the first threshold and the log gaps, which keeps them ordered.
    """
    levels, ranks = np.unique(grades, return_inverse=True)
    n_features = features.shape[1]
    rows = np.arange(len(grades))
    if len(levels) < 2:
        return OrdinalModel(
            np.array([grades.max(initial=0)]), np.zeros(0), np.zeros(n_features)
        )

    def build_model(parameters: np.ndarray) -> OrdinalModel:
        weights, first_threshold, log_gaps = np.split(
            parameters, [n_features, n_features + 1]
        )
        return OrdinalModel(
            levels, np.cumsum([*first_threshold, *np.exp(log_gaps)]), weights
        )

    def compute_gradient(model: OrdinalModel) -> np.ndarray:
        cumulative_probs = _cumulative_grade_probabilities(
            features.times(model.weights), model.thresholds
        )
        p_at_least = cumulative_probs[rows, ranks]
        p_above = cumulative_probs[rows, ranks + 1]
        # Numerically stable loss gradients for the thresholds below and above each row's grade.
        gap_term = 1 / np.expm1(np.diff([-np.inf, *model.thresholds, np.inf]))[ranks]
        lower_grad = 1 - p_at_least + gap_term
        upper_grad = -p_above - gap_term
        threshold_grad = (
            np.bincount(ranks, lower_grad)[1:] + np.bincount(ranks, upper_grad)[:-1]
        )
        gap_grad = np.cumsum(threshold_grad[::-1])[::-1] * [
            1,
            *np.diff(model.thresholds),
        ]
        penalty_grad = ridge * model.weights + lasso * np.sign(model.weights)
        return np.concatenate(
            [
                penalty_grad - features.transposed_times(lower_grad + upper_grad),
                gap_grad,
            ]
        )

    parameters, first_moment, second_moment = np.zeros(
        (3, n_features + len(levels) - 1)
    )
    for step in range(steps):
        grad = compute_gradient(build_model(parameters))
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.95 * second_moment + 0.05 * grad**2
        parameters -= (
            0.3 * (1 - step / steps) * first_moment / (np.sqrt(second_moment) + 1e-9)
        )
    return build_model(parameters)


def _cumulative_grade_probabilities(
    scores: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Return P(grade >= k) for each score and grade k, with a trailing column of zeros."""
    return sigmoid(scores[:, None] - np.array([-np.inf, *thresholds, np.inf]))
