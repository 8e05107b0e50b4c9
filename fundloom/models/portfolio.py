"""Long-only minimum-variance portfolio, solved without materializing the fund covariance matrix.

A fund's covariance with the portfolio depends on the other funds only through the portfolio return
series, which has one value per date. Given that series, each optimal weight can be computed
independently. Newton's method finds the fixed point where the weights reproduce the series. Each
iteration is one pass over the funds, and the driver only solves a date-by-date linear system, whose
size is bounded by the calendar.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundloom.operators.vector_sums import Batches, tree_sum_partitions

SHRINKAGE = 0.9

_OUTPUT_FIELDS_SCHEMA = "weight double, portfolio_cov double, portfolio_vol double"


def min_variance_weights(funds: DataFrame, shrinkage: float = SHRINKAGE) -> DataFrame:
    """Replace the unit ``vector`` column with ``weight``, ``portfolio_cov`` and ``portfolio_vol``.

    The covariance of two funds is the product of their ``volatility`` values, the dot product of
    their vectors and ``shrinkage``, which must be below 1 for the solution to be unique.
    """
    if not 0 <= shrinkage < 1:
        raise ValueError(
            f"the shrinkage must be at least 0 and below 1, not {shrinkage}"
        )
    (n_dates,) = funds.select(F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    series, exposure, weight_sum, sum_sq_risk = _solve_min_variance(
        funds, n_dates, shrinkage
    )
    variance = shrinkage * exposure @ exposure + (1 - shrinkage) * sum_sq_risk

    def compute_weights(batches: Batches) -> Batches:
        for batch, vectors, volatility, risks in _iter_risk_exposures(
            batches, series, shrinkage
        ):
            covariance = volatility * (
                shrinkage * vectors @ exposure + (1 - shrinkage) * risks
            )
            outputs = (
                risks / volatility,
                covariance,
                np.full(len(batch), np.sqrt(variance)),
            )
            passthrough = batch.drop_columns("vector")
            names = [
                *passthrough.schema.names,
                *(field.split()[0] for field in _OUTPUT_FIELDS_SCHEMA.split(", ")),
            ]
            yield pa.record_batch(
                [*passthrough.columns, *(values / weight_sum for values in outputs)],
                names,
            )

    return funds.mapInArrow(
        compute_weights,
        f"{funds.drop('vector').schema.toDDL()}, {_OUTPUT_FIELDS_SCHEMA}",
    )


def _iter_risk_exposures(
    batches: Batches, series: np.ndarray, shrinkage: float
) -> Iterator[tuple]:
    """Yield each batch with its vectors, volatilities and risk exposures.

    A fund's risk exposure is its unnormalised optimal weight times its volatility.
    """
    for batch in batches:
        vectors = batch["vector"].flatten().to_numpy().reshape(len(batch), len(series))
        volatility = batch["volatility"].to_numpy()
        risks = np.maximum(1 / volatility - shrinkage * vectors @ series, 0) / (
            1 - shrinkage
        )
        yield batch, vectors, volatility, risks


def _solve_min_variance(funds: DataFrame, n_dates: int, shrinkage: float) -> tuple:
    """Solve the dual problem with Newton's method and a backtracking line search.

    Return the optimal series, the series implied by its weights, the sum of those weights and the
    sum of squared risk exposures.
    """

    def aggregate_stats(series: np.ndarray) -> list[np.ndarray]:
        def sum_partition(batches: Batches) -> np.ndarray:
            sums = np.zeros(length)
            for _, vectors, volatility, risks in _iter_risk_exposures(
                batches, series, shrinkage
            ):
                active = vectors[risks > 0]
                totals = [np.sum(risks / volatility), risks @ risks]
                sums += np.concatenate(
                    (totals, risks @ vectors, (active.T @ active).ravel())
                )
            return sums

        length = 2 + n_dates + n_dates**2
        return np.split(
            tree_sum_partitions(funds, sum_partition, length), [2, 2 + n_dates]
        )

    start = np.zeros(n_dates)
    step = np.zeros(n_dates)
    best_objective = np.inf
    while True:
        series = start + step
        (weight_sum, sum_sq_risk), exposure, gramian = aggregate_stats(series)
        # The dual objective is convex, so a step that does not decrease it has overshot.
        objective = shrinkage * series @ series + (1 - shrinkage) * sum_sq_risk
        stalled = best_objective < np.inf and np.linalg.norm(
            step
        ) <= 1e-12 * np.linalg.norm(series)
        if stalled or not np.linalg.norm(exposure - series) > 1e-10 * np.sqrt(
            objective
        ):
            return series, exposure, weight_sum, sum_sq_risk
        if objective >= best_objective:
            step = step / 2
            continue
        hessian = np.eye(n_dates) + shrinkage / (1 - shrinkage) * gramian.reshape(
            n_dates, -1
        )
        start = series
        step = np.linalg.solve(hessian, exposure - series)
        best_objective = objective
