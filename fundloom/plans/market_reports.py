"""Reports on signals, risk and fund co-movement."""

from pyspark.sql import DataFrame, SparkSession

from fundloom.models.portfolio import SHRINKAGE, min_variance_weights
from fundloom.operators import comovement, risk, signals
from fundloom.operators.features import channel, drawdown, momentum, trend, volume
from fundloom.operators.neighbours import find_nearest_peers
from fundloom.operators.returns import simple_returns, volatility
from fundloom.operators.trend_search import select_best_trend_rules
from fundloom.plans.inputs import InputTables


def trend_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each consecutive run of a trend flag with its dates, length and return.

    Shows how long trends last and how they perform. ``is_open`` marks runs that are still ongoing.
    """
    return signals.find_flag_runs(InputTables(spark, data_dir).features(trend()))


def tune_trend_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each fund's best of 190 moving-average pairs every month, using only prior months.

    Compare its out-of-sample return with the 20/50 pair and buy-and-hold to see if tuning helps.
    """
    return select_best_trend_rules(InputTables(spark, data_dir).histories())


def signal_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each fund's forward returns by the value of each trend and breakout flag.

    A flag with similar results when off and on has no predictive value for that fund.
    """
    features = InputTables(spark, data_dir).features(
        simple_returns(), trend(), channel()
    )
    return signals.forward_returns_by_flag(features)


def momentum_quintile_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket funds into daily quintiles by 60-row momentum and average their forward returns.

    If momentum is predictive, quintile 5 outperforms quintile 1.
    """
    features = InputTables(spark, data_dir).features(simple_returns(), momentum())
    return signals.momentum_quintiles(features)


def feature_rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily cross-sectional rank correlation between each feature and forward returns.

    A feature is useful for fund selection if its correlation has a consistent sign over time.
    """
    feature_sets = (
        simple_returns(),
        momentum(),
        volatility(),
        drawdown(),
        volume(),
        channel(),
    )
    return signals.rank_correlations(
        InputTables(spark, data_dir).features(*feature_sets)
    )


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count advances, declines, trends and breakouts per day, and sum the dollar volume.

    Distinguishes broad market moves from those driven by a few funds.
    """
    features = InputTables(spark, data_dir).features(
        simple_returns(), trend(), channel(), volume()
    )
    return signals.breadth(features)


def risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise return, maximum drawdown, volatility and 5% daily tail risk per fund and year.

    Losses are reported as negative values.
    """
    return risk.yearly_risk_metrics(InputTables(spark, data_dir).features())


def drawdown_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each period that a fund spent below its all-time high.

    Each row has the peak, trough and recovery. The recovery is null while the drawdown is ongoing.
    """
    return risk.find_drawdown_periods(InputTables(spark, data_dir).bars())


def rolling_beta(
    spark: SparkSession, data_dir: str, *, benchmark: str = "ZORVA"
) -> DataFrame:
    """Compute each fund's 60-row rolling beta to a benchmark from log returns.

    A beta near 2 or 3 suggests a leveraged fund, and a negative beta suggests a hedge.
    """
    return risk.beta_to_benchmark(InputTables(spark, data_dir).features(), benchmark)


def approx_similar_funds(
    spark: SparkSession, data_dir: str, *, peers: int = 5
) -> DataFrame:
    """Find each fund's nearest neighbours by cosine similarity of centred log returns.

    Peers can serve as substitutes. The search is approximate and may miss a few, but the reported
    similarities are exact.
    """
    return find_nearest_peers(
        comovement.build_unit_vectors(InputTables(spark, data_dir).features()), peers
    )


def market_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's loading on the first principal component of all funds' returns.

    ``explained_share`` is the share of variance explained by this common factor.
    """
    return comovement.first_principal_component(
        comovement.build_unit_vectors(InputTables(spark, data_dir).features())
    )


def minimum_variance_portfolio(
    spark: SparkSession, data_dir: str, *, shrinkage: float = SHRINKAGE
) -> DataFrame:
    """Compute long-only minimum-variance portfolio weights over all funds.

    Sample correlations overstate how well funds hedge each other, so ``shrinkage`` scales them
    down. All held funds have the same ``portfolio_cov``, and zero-weight funds have a higher one.
    """
    unit_vectors = comovement.build_unit_vectors(
        InputTables(spark, data_dir).features()
    )
    return min_variance_weights(unit_vectors, shrinkage)
