"""Model training and inference jobs. Models shared by all funds are saved and then reloaded."""

import datetime as dt
import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundloom.functions.dates import as_day
from fundloom.functions.text import article_text
from fundloom.models import forward_returns, headline_classifier, regimes, volatility
from fundloom.operators import returns
from fundloom.operators.features import drawdown, momentum
from fundloom.plans.inputs import InputTables
from fundloom.sources.files import materialize
from fundloom.sources.outputs import OutputStore
from fundloom.sources.tables import repartition_small_scan

log = logging.getLogger(__name__)


def train_sentiment_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    split: dt.date | str = "2025-01-01",
) -> DataFrame:
    """Train a sentiment classifier on labelled articles published before ``split``; score the rest.

    The result keeps the annotated ``label`` alongside ``predicted`` so accuracy can be measured.
    """
    headlines = repartition_small_scan(
        InputTables(spark, data_dir).table("labeled_headlines"), "headline_id"
    )
    has_label = F.col("label").isin(*headline_classifier.LABELS)
    is_train = has_label & (F.col("published_on") < as_day(split))
    columns = (
        "headline_id",
        "label",
        article_text("title", "description").alias("text"),
    )
    train_df = headlines.filter(is_train).select(*columns)
    holdout_df = headlines.filter(~is_train.eqNullSafe(True)).select(*columns)

    model = headline_classifier.train_classifier(train_df)
    published = OutputStore(spark, store)["sentiment_classifier"].publish(model.save)
    predictions = headline_classifier.with_predictions(
        holdout_df, PipelineModel.load(published.path)
    )
    return predictions.drop("text")


def walk_forward_return_model(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Predict five-row forward returns with a ridge regression that is refitted every month.

    Each model trains only on labels known before its month, so all predictions are out of sample.
    """
    panel = InputTables(spark, data_dir).panel()
    examples = materialize(forward_returns.build_return_examples(panel), "examples")
    models = OutputStore(spark, store)["return_models"].save(
        forward_returns.fit_monthly_models(examples)
    )
    return forward_returns.predict_returns(examples, models)


def direction_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    split: dt.date | str = "2024-10-01",
) -> DataFrame:
    """Predict the probability that the fund's next bar is higher, for each bar from ``split`` on.

    A single logistic regression for all funds is fitted on data known before ``split`` and saved.
    """
    split = as_day(split)
    panel = InputTables(spark, data_dir).panel()
    examples = materialize(forward_returns.build_direction_examples(panel), "examples")
    fitted_model = forward_returns.fit_direction_model(examples, split)
    saved_model = OutputStore(spark, store)["direction_model"].save(fitted_model)
    return forward_returns.predict_direction(
        examples.filter(F.col("date") >= split), saved_model
    )


def volatility_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    split: dt.date | str = "2024-07-01",
) -> DataFrame:
    """Forecast each fund's 20-row forward volatility from ``split`` on, and save the errors."""
    split = as_day(split)
    outputs = OutputStore(spark, store)
    features = InputTables(spark, data_dir).features(returns.volatility())
    examples = materialize(volatility.build_volatility_examples(features), "examples")
    model = outputs["volatility_model"].save(volatility.fit_blend(examples, split))
    forecasts = volatility.predict_volatility(
        examples.filter(F.col("date") >= split), model
    )
    errors = (
        outputs["volatility_errors"].save(volatility.forecast_errors(forecasts)).first()
    )
    log.info(
        "mean absolute error: model %s, vol_20d %s",
        errors.model_error,
        errors.naive_error,
    )
    return forecasts


def garch_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH(1, 1) model to each fund's returns, and forecast the next day's volatility.

    The model captures volatility clustering: ``alpha`` measures the reaction to shocks, and
    ``beta`` their persistence.
    """
    return volatility.fit_garch(InputTables(spark, data_dir).features())


def risk_regimes(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Cluster all fund-days into four regimes by momentum, volatility and drawdown.

    Regime 0 is the least volatile. The scaling parameters and centroids are saved so that new days
    can be assigned. The within-cluster share of squared distance is also saved, and is flagged if
    no initialisation reduced it to 50% or less.
    """
    outputs = OutputStore(spark, store)
    features = InputTables(spark, data_dir).features(
        momentum(), returns.volatility(), drawdown()
    )
    fund_days = materialize(regimes.select_regime_inputs(features), "fund-days")
    scaled = regimes.standardise(
        fund_days, outputs["regime_scaling"].save(regimes.fit_scaling(fund_days))
    )
    clustered = regimes.with_regime(
        scaled, outputs["regime_centres"].save(regimes.fit_centroids(scaled))
    )
    within_share, is_poor_fit = (
        outputs["regime_fit"].save(regimes.within_cluster_share(clustered)).first()
    )
    log_level = logging.WARNING if is_poor_fit else logging.INFO
    log.log(
        log_level,
        "%.1f%% of the squared distance lies within the regimes",
        100 * within_share,
    )
    return clustered
