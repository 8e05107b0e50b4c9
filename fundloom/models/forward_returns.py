"""Forward return models, pooled across all funds in the price and news panel.

To avoid look-ahead bias, a row is used for training only once its label is known, which is on the
date of the bar at the end of the label horizon rather than the row's own date.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundloom.functions.dates import month_start
from fundloom.models.linear import (
    INTERCEPT,
    to_symmetric_matrix,
    cross_products,
    fit_logistic,
    solve_ridge,
)
from fundloom.operators.returns import LABEL_HORIZON_ROWS
from fundloom.operators.rolling import ticker_window
from fundloom.sources.files import cached
from fundloom.sources.tables import create_local_table

RETURN_INPUTS = ("mom_5", "mom_20", "vol_20d", "dd_60d", "vol_z_20", "net_sentiment")
DIRECTION_INPUTS = ("mom_5", "vol_20d", "dd_60d", "trend_20_50_up", "net_sentiment")
MIN_TRAINING_ROWS = 100


def build_return_examples(panel_df: DataFrame) -> DataFrame:
    """Select rows with all return model features, using ``ret_fwd_5d`` as the label."""
    return _build_examples(
        panel_df, RETURN_INPUTS, F.col("ret_fwd_5d"), LABEL_HORIZON_ROWS
    )


def build_direction_examples(panel_df: DataFrame) -> DataFrame:
    """Select rows with all direction model features, using ``went_up`` as the label."""
    return _build_examples(
        panel_df, DIRECTION_INPUTS, F.expr("bigint(ret_fwd_1d > 0) AS went_up"), 1
    )


def fit_monthly_models(examples_df: DataFrame) -> DataFrame:
    """Fit one ridge model per month on all labels known before the start of that month.

    Cross products are additive, so a single pass over the data covers every month.
    """
    label_month = F.when(F.col("ret_fwd_5d").isNotNull(), month_start("known_on"))
    monthly_stats = (
        examples_df.groupBy(label_month.alias("label_month"))
        .agg(
            F.count("*").alias("n"),
            cross_products([INTERCEPT, *RETURN_INPUTS, "ret_fwd_5d"]).alias("products"),
            F.collect_set(month_start("date")).alias("months"),
        )
        .collect()
    )
    models = []
    for month in sorted({month for row in monthly_stats for month in row.months}):
        train_stats = [
            row for row in monthly_stats if row.label_month and row.label_month < month
        ]
        if (n_train := sum(row.n for row in train_stats)) >= MIN_TRAINING_ROWS:
            coefficients = solve_ridge(
                sum(to_symmetric_matrix(row.products) for row in train_stats)
            )
            models.append((month, n_train, *coefficients))
    schema = f"month date, n_train bigint, {_coefficient_schema(RETURN_INPUTS)}"
    return create_local_table(examples_df.sparkSession, models, schema)


def predict_returns(examples_df: DataFrame, models_df: DataFrame) -> DataFrame:
    """Predict each row's forward return with the model for its month."""
    return examples_df.join(
        F.broadcast(models_df), month_start("date") == F.col("month")
    ).select(
        "ticker",
        "date",
        "n_train",
        _score(RETURN_INPUTS).alias("predicted"),
        "ret_fwd_5d",
    )


def fit_direction_model(examples_df: DataFrame, cutoff_date: dt.date) -> DataFrame:
    """Fit a logistic regression on the labels known before ``cutoff_date``.

    Returns one row of coefficients, or no rows unless both classes are present.
    """
    labelled_df = examples_df.filter(
        (F.col("known_on") < cutoff_date) & F.col("went_up").isNotNull()
    )
    with cached(labelled_df.select(*DIRECTION_INPUTS, "went_up")) as train_df:
        (has_both_classes,) = train_df.selectExpr("min(went_up) < max(went_up)").first()
        models = (
            [fit_logistic(train_df, DIRECTION_INPUTS, "went_up")]
            if has_both_classes
            else []
        )
    return create_local_table(
        examples_df.sparkSession, models, _coefficient_schema(DIRECTION_INPUTS)
    )


def predict_direction(examples_df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Predict the probability of a positive next-bar return. Returns no rows without a model."""
    coefficients = model_df.select(F.struct("*")).scalar()
    return (
        examples_df.withColumn("model", coefficients)
        .filter("model IS NOT NULL")
        .select("*", "model.*")
        .select(
            "ticker",
            "date",
            (1 / (1 + F.exp(-_score(DIRECTION_INPUTS)))).alias("p_up"),
            "went_up",
        )
    )


def _build_examples(
    panel_df: DataFrame, features: tuple[str, ...], label: Column, horizon: int
) -> DataFrame:
    label_date = F.lead("date", horizon).over(ticker_window()).alias("known_on")
    examples_df = panel_df.select("ticker", "date", label_date, *features, label)
    return examples_df.fillna({"net_sentiment": 0.0}).dropna(subset=list(features))


def _coefficient_schema(features: tuple[str, ...]) -> str:
    return ", ".join(
        ["intercept double", *(f"coef_{name} double" for name in features)]
    )


def _score(features: tuple[str, ...]) -> Column:
    return F.expr(
        " + ".join(["intercept", *(f"coef_{name} * {name}" for name in features)])
    )
