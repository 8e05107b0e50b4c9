"""Small linear models fitted from aggregated cross products.

One aggregation reduces any number of rows to a Gram matrix with one row per feature, and only that
matrix is solved on the driver. Features are SQL expressions; the constant ``1D`` is the intercept.
"""

from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTERCEPT = "1D"
MAX_NEWTON_STEPS = 100


def weighted_sum(features: Sequence[str], coefficients: Sequence[float]) -> Column:
    """Return the linear combination of the features."""
    terms = (
        f"{float(c)!r}D * {x}" for x, c in zip(features, coefficients, strict=True)
    )
    return F.expr(" + ".join(terms))


def cross_products(features: Sequence[str], weight: str = "1D") -> Column:
    """Aggregate the weighted Gram matrix of the features as a flattened upper triangle."""
    sums = (
        f"sum({weight} * {x} * {y})"
        for x, y in combinations_with_replacement(features, 2)
    )
    return F.expr(f"array({', '.join(sums)})")


def to_symmetric_matrix(triangle: Sequence[float]) -> np.ndarray:
    """Expand the upper triangle from ``cross_products`` into a symmetric matrix."""
    size = int((2 * len(triangle)) ** 0.5)
    upper = np.zeros((size, size))
    upper[np.triu_indices(size)] = triangle
    return upper + np.triu(upper, 1).T


def solve_ridge(products: np.ndarray) -> np.ndarray:
    """Solve ridge regression (unit penalty) from cross products of (intercept, features, target)."""
    return np.linalg.solve(
        products[:-1, :-1] + _l2_penalty_matrix(len(products) - 1), products[:-1, -1]
    )


def fit_logistic(df: DataFrame, features: Sequence[str], label_col: str) -> np.ndarray:
    """Fit an L2-regularised logistic regression and return its coefficients, intercept first.

    The objective is the log loss plus half the sum of squared feature coefficients. Newton's method
    converges to full precision in a few passes over the data, whereas a quasi-Newton solver takes
    dozens. A step that increases the loss is halved.
    """
    terms = [INTERCEPT, *features]
    coefficients = np.zeros(len(terms))
    step = np.zeros(len(terms))
    prev_loss = prev_decrement = np.inf
    for _ in range(MAX_NEWTON_STEPS):
        loss, gradient, hessian = _logistic_objective(
            df, terms, label_col, coefficients + step
        )
        if loss > prev_loss * (1 + 1e-10):
            step = step / 2
            continue
        coefficients = coefficients + step
        step = -np.linalg.solve(hessian, gradient)
        # The squared Newton decrement over the loss estimates the next step's relative improvement.
        # Unlike the step size, it does not depend on the scale of the features.
        decrement = -(gradient @ step) / loss
        at_noise_floor = prev_decrement <= decrement < 1e-18
        if decrement < 1e-24 or at_noise_floor:
            return coefficients + step
        prev_loss, prev_decrement = loss, decrement
    raise ArithmeticError(
        f"the logistic model did not converge in {MAX_NEWTON_STEPS} steps"
    )


def fit_non_negative_lad(
    df: DataFrame,
    features: Sequence[str],
    target_col: str,
    tolerance: float = 1e-5,
    huber_delta: float = 0.01,
) -> np.ndarray:
    """Fit non-negative least absolute deviations by iteratively reweighted least squares (IRLS).

    Errors below ``huber_delta`` are penalised quadratically, which keeps the reweighting stable.
    This loss never increases, and iteration stops once its relative decrease is below ``tolerance``.
    """
    weights = np.full(len(features), 1 / len(features))
    prev_loss = np.inf
    while True:
        abs_error = F.abs(F.col(target_col) - weighted_sum(features, weights))
        weighted_df = df.withColumn(
            "_weight", 1 / F.greatest(abs_error, F.lit(huber_delta))
        )
        smoothed_loss = (
            F.sum(abs_error * abs_error * F.col("_weight") + 1 / F.col("_weight")) / 2
        )
        loss, triangle = weighted_df.select(
            smoothed_loss, cross_products([*features, target_col], "_weight")
        ).first()
        if loss is None or not loss < prev_loss * (1 - tolerance):
            return weights
        weights = _solve_non_negative(to_symmetric_matrix(triangle))
        prev_loss = loss


def _logistic_objective(
    df: DataFrame, terms: Sequence[str], label_col: str, coefficients: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the penalised loss, its gradient and its Hessian in one pass over the data."""
    loss, gradient, hessian = (
        df.withColumn("_z", weighted_sum(terms, coefficients))
        .withColumns(
            {"_p": F.expr("1 / (1 + exp(-_z))"), "_q": F.expr("1 / (1 + exp(_z))")}
        )
        .select(
            F.expr(
                f"sum(greatest(IF({label_col} = 1, -_z, _z), 0) + log1p(exp(-abs(_z))))"
            ),
            F.array(
                *(F.expr(f"sum(IF({label_col} = 1, -_q, _p) * {x})") for x in terms)
            ),
            cross_products(terms, "_p * _q"),
        )
        .first()
    )
    penalty = _l2_penalty_matrix(len(terms))
    l2_grad = penalty @ coefficients
    return (
        loss + coefficients @ l2_grad / 2,
        gradient + l2_grad,
        to_symmetric_matrix(hessian) + penalty,
    )


def _solve_non_negative(products: np.ndarray) -> np.ndarray:
    """Solve non-negative least squares by trying every feature subset. Only suits a few features."""
    gram = products[:-1, :-1]
    moments = products[:-1, -1]
    solutions = [np.zeros(len(moments))]
    for size in range(1, len(moments) + 1):
        for subset in map(list, combinations(range(len(moments)), size)):
            weights = np.zeros(len(moments))
            weights[subset] = np.linalg.lstsq(
                gram[np.ix_(subset, subset)], moments[subset]
            )[0]
            solutions.append(weights)
    feasible = (weights for weights in solutions if weights.min() >= 0)
    return min(feasible, key=lambda weights: weights @ (gram @ weights - 2 * moments))


def _l2_penalty_matrix(size: int) -> np.ndarray:
    return np.diag([0.0] + [1.0] * (size - 1))
