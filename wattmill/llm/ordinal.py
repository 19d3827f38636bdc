"""Cumulative-link ordinal regression (McCullagh, 1980) on sparse binary features.

A row's score is the sum of its feature weights, and P(grade > k) = sigmoid(score - threshold k).
All grades therefore share one set of weights and differ only in their ascending thresholds.
"""

from typing import NamedTuple

import numpy as np

from wattmill.llm.optimize import minimize

# Keeps the thresholds finite when a grade has no examples.
_THRESHOLD_RIDGE = 1e-3


class SparseBinaryMatrix(NamedTuple):
    """A binary matrix with ``n_rows`` rows, stored as the coordinates of its nonzeros (COO)."""

    rows: np.ndarray
    columns: np.ndarray
    n_rows: int

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return the sum of the active feature weights for each row."""
        return np.bincount(self.rows, weights[self.columns], self.n_rows).astype(float)


def exceedance_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return P(grade > k) for each score and every grade k except the highest."""
    return _sigmoid(scores[:, None] - thresholds)


def fit_ordinal(
    features: SparseBinaryMatrix,
    grades: np.ndarray,
    n_grades: int,
    penalties: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the weights and thresholds by penalized maximum likelihood.

    Weights are parameterized as squares to keep them non-negative. Each weight w adds an elastic
    net term, penalty * (w + w^2), which drives most weights to zero and spreads the rest across
    correlated features.
    """
    n_features = len(penalties)

    def unpack(params: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sqrt_weights = params[:n_features]
        spacing = params[n_features:]
        return (
            sqrt_weights,
            spacing,
            np.cumsum([spacing[0], *np.logaddexp(0, spacing[1:])]),
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        sqrt_weights, spacing, thresholds = unpack(params)
        cutpoints = np.array([-np.inf, *thresholds, np.inf])
        scores = features.scores(sqrt_weights**2)
        lower = cutpoints[grades] - scores
        upper = cutpoints[grades + 1] - scores
        # Avoid cancellation: sigmoid(a) - sigmoid(b) = sigmoid(a) sigmoid(-b) (1 - exp(b - a)).
        gap_factor = np.maximum(-np.expm1(lower - upper), 1e-300)
        loss = np.sum(
            np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(gap_factor)
        )
        grad_upper = -_sigmoid(-upper) - (1 / gap_factor - 1)
        grad_lower = _sigmoid(lower) + (1 / gap_factor - 1)

        grad_weights = np.bincount(
            features.columns, -(grad_upper + grad_lower)[features.rows], n_features
        )
        grad_thresholds = np.bincount(grades, grad_upper, n_grades)[:-1]
        grad_thresholds += np.bincount(grades, grad_lower, n_grades)[1:]
        grad_spacing = np.cumsum(grad_thresholds[::-1])[::-1] * [
            1,
            *_sigmoid(spacing[1:]),
        ]
        grad_sqrt_weights = (
            2 * sqrt_weights * (grad_weights + penalties * (1 + 2 * sqrt_weights**2))
        )
        return (
            loss
            + penalties @ (sqrt_weights**2 + sqrt_weights**4)
            + _THRESHOLD_RIDGE * spacing @ spacing,
            np.concatenate(
                [grad_sqrt_weights, grad_spacing + 2 * _THRESHOLD_RIDGE * spacing]
            ),
        )

    initial_params = np.concatenate([np.full(n_features, 0.1), np.ones(n_grades - 1)])
    sqrt_weights, _, thresholds = unpack(minimize(objective, initial_params))
    return sqrt_weights**2, thresholds


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
