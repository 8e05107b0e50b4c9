"""Logistic regression on high-dimensional sparse features, fitted with Newton-CG."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from fundloom.llm.arrays import sigmoid

_GRADIENT_TOLERANCE = 1e-4


class SparseFeatures(NamedTuple):
    """A sparse matrix in coordinate (COO) format. Duplicate entries for a cell are summed."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector with one weight per column."""
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_times(self, errors: np.ndarray) -> np.ndarray:
        """Multiply the transposed matrix by a vector with one value per row."""
        return np.bincount(self.columns, self.values * errors[self.rows], self.shape[1])


def fit_weights(
    features: SparseFeatures, labels: np.ndarray, l2_penalty: float, min_uses: int
) -> np.ndarray:
    """Fit weights that minimise the L2-regularised logistic loss. Empty input gives all zeros.

    Columns with fewer than ``min_uses`` entries get zero weight, as they would only overfit.
    """
    mask = np.bincount(features.columns)[features.columns] >= min_uses
    active_columns, columns = np.unique(features.columns[mask], return_inverse=True)
    pruned = SparseFeatures(
        features.rows[mask],
        columns,
        features.values[mask],
        (len(labels), len(active_columns)),
    )
    weights = np.zeros(features.shape[1])
    weights[active_columns] = _solve_newton(pruned, labels, l2_penalty)
    return weights


def _solve_newton(
    features: SparseFeatures, labels: np.ndarray, l2_penalty: float
) -> np.ndarray:
    def loss(weights: np.ndarray) -> float:
        log_odds = features.times(weights)
        return (
            np.sum(np.logaddexp(0, log_odds) - labels * log_odds)
            + l2_penalty * weights @ weights / 2
        )

    def apply_hessian(direction: np.ndarray) -> np.ndarray:
        scaled = probs * (1 - probs) * features.times(direction)
        return features.transposed_times(scaled) + l2_penalty * direction

    weights = np.zeros(features.shape[1])
    while True:
        probs = sigmoid(features.times(weights))
        gradient = features.transposed_times(probs - labels) + l2_penalty * weights
        if np.linalg.norm(gradient) < _GRADIENT_TOLERANCE:
            return weights
        step = _conjugate_gradients(apply_hessian, gradient)
        current_loss = loss(weights)
        while loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step


def _conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve ``matvec(x) = rhs`` to a relative residual norm of at most 0.1."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    while (residual_sq := residual @ residual) > 0.01 * (rhs @ rhs):
        product = matvec(direction)
        step_size = residual_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + residual @ residual / residual_sq * direction
    return solution
