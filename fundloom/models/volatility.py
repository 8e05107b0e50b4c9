"""Volatility forecasts: per-fund GARCH, and a blend of trailing volatilities fitted on all funds."""

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundloom.functions.numbers import TRADING_DAYS_PER_YEAR
from fundloom.models.linear import fit_non_negative_lad, weighted_sum
from fundloom.operators.returns import VOLATILITY_WINDOW_ROWS
from fundloom.operators.rolling import ticker_window
from fundloom.sources.tables import create_local_table

BLEND_INPUTS = ("vol_10d", "vol_20d", "vol_60d", "vol_so_far")

MIN_GARCH_RETURNS = 100

# GARCH parameters are grid-searched in steps of 0.01, subject to alpha + beta <= 0.99.
GARCH_PARAM_GRID = np.arange(100) / 100


def fit_garch(prices: DataFrame) -> DataFrame:
    """Fit a GARCH(1, 1) model with variance targeting to each ticker's log returns."""
    by_ticker = Window.partitionBy("ticker")
    has_min_returns = F.count("*").over(by_ticker) >= MIN_GARCH_RETURNS
    return (
        prices.select("ticker", "date", "log_ret_1d")
        .dropna()
        .withColumn(
            "eligible",
            has_min_returns & F.bool_or(F.col("log_ret_1d") != 0).over(by_ticker),
        )
        .where("eligible")
        .groupBy("ticker")
        .applyInPandas(
            _fit_ticker_garch,
            "ticker string, n_returns bigint, alpha double, beta double, log_likelihood double, "
            "next_vol double",
        )
    )


def _fit_ticker_garch(history: pd.DataFrame) -> pd.DataFrame:
    """Fit one ticker by exhaustive grid search, because the likelihood can have several local maxima.

    The variance is ``long_run_var + alpha * shock_sum``, where the exponentially decayed sum of
    shocks depends only on beta. The recursion therefore runs once per beta, and the search over
    alpha is vectorised.
    """
    squared_returns = history.sort_values("date")["log_ret_1d"].to_numpy() ** 2
    long_run_var = squared_returns.mean()
    shock_sums = np.zeros((len(squared_returns) + 1, len(GARCH_PARAM_GRID)))
    for day, shock in enumerate(squared_returns - long_run_var):
        shock_sums[day + 1] = shock + GARCH_PARAM_GRID * shock_sums[day]

    fits = []
    for index, (beta, shock_sum) in enumerate(zip(GARCH_PARAM_GRID, shock_sums.T)):
        alphas = GARCH_PARAM_GRID[: len(GARCH_PARAM_GRID) - index]
        variances = long_run_var + np.outer(alphas, shock_sum[:-1])
        log_likelihoods = -0.5 * (np.log(variances) + squared_returns / variances).sum(
            axis=1
        )
        alpha = alphas[log_likelihoods.argmax()]
        next_vol = np.sqrt(
            TRADING_DAYS_PER_YEAR * (long_run_var + alpha * shock_sum[-1])
        )
        fits.append(
            dict(
                alpha=alpha,
                beta=beta,
                log_likelihood=log_likelihoods.max(),
                next_vol=next_vol,
            )
        )
    best_fit = max(fits, key=lambda fit: fit["log_likelihood"])
    return pd.DataFrame(
        [
            {
                "ticker": history["ticker"].iat[0],
                "n_returns": len(squared_returns),
                **best_fit,
            }
        ]
    )


def build_volatility_examples(features: DataFrame) -> DataFrame:
    """Build examples from trailing volatilities, the fund's expanding mean and the ``realised`` label.

    Rows with a missing input are dropped.
    """
    window = ticker_window()
    derived_cols = {
        "vol_so_far": F.avg("vol_20d").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        "realised": F.lead("vol_20d", VOLATILITY_WINDOW_ROWS).over(window),
        "known_on": F.lead("date", VOLATILITY_WINDOW_ROWS).over(window),
    }
    examples = features.withColumns(derived_cols).select(
        "ticker", "date", *BLEND_INPUTS, "realised", "known_on"
    )
    return examples.dropna(subset=list(BLEND_INPUTS))


def fit_blend(examples: DataFrame, cutoff_date: dt.date) -> DataFrame:
    """Fit the input weights on labels known before ``cutoff_date``; use equal weights if none are.

    Minimising absolute error makes the fit robust to a few bad prices, and non-negative weights
    keep every forecast at or above zero.
    """
    training = examples.where(
        (F.col("known_on") < cutoff_date) & F.col("realised").isNotNull()
    )
    weights = fit_non_negative_lad(training, BLEND_INPUTS, "realised")
    return create_local_table(
        examples.sparkSession, zip(BLEND_INPUTS, weights), "input string, weight double"
    )


def predict_volatility(examples: DataFrame, blend: DataFrame) -> DataFrame:
    """Forecast the volatility of the next 20 rows."""
    weights = dict(blend.collect())
    forecast = weighted_sum(BLEND_INPUTS, [weights[name] for name in BLEND_INPUTS])
    return examples.select(
        "ticker", "date", "vol_20d", forecast.alias("forecast"), "realised"
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Compute the mean absolute error of the forecast and of the naive ``vol_20d`` baseline."""
    return forecasts.selectExpr(
        "count(realised) AS n_rows",
        "avg(abs(forecast - realised)) AS model_error",
        "avg(abs(vol_20d - realised)) AS naive_error",
    )
