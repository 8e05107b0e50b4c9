"""Reports on news sentiment and its relationship to prices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundloom.functions.text import article_text
from fundloom.operators import allocation, backtest, panel, sentiment
from fundloom.operators.features import (
    channel,
    compute_selected_features,
    drawdown,
    momentum,
    trend,
)
from fundloom.operators.keywords import with_keywords
from fundloom.operators.news import deduplicate_hits
from fundloom.operators.returns import simple_returns, volatility
from fundloom.plans.inputs import InputTables
from fundloom.sources.files import materialize
from fundloom.sources.schemas import BAR_KEY


def rolling_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each fund's news sentiment over the trailing 7 and 30 calendar days.

    This smooths daily noise. Articles are equally weighted, and only days with news are returned.
    """
    return sentiment.trailing_sentiment(InputTables(spark, data_dir).scored_articles())


def keyword_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each month's keywords by article count, with the sentiment of those articles.

    This shows which companies and themes drive the sentiment.
    """
    inputs = InputTables(spark, data_dir)
    tagged_df = with_keywords(
        deduplicate_hits(inputs.table("news_hits")), inputs.keywords()
    )
    return sentiment.sentiment_by_keyword(
        sentiment.with_sentiment(tagged_df, inputs.word_model())
    )


def media_sentiment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up article counts and sentiment per outlet and fund, per outlet, and overall.

    Comparing an outlet with the grand total row reveals a consistent positive or negative bias.
    """
    return sentiment.sentiment_by_outlet(InputTables(spark, data_dir).scored_articles())


def sentiment_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts of model predictions against manual labels for two decision rules.

    ``finbert_label`` ignores the neutral class; comparing it with the argmax class shows the cost.
    """
    inputs = InputTables(spark, data_dir)
    labeled_df = inputs.table("labeled_headlines").dropna(subset="label")
    scored_df = sentiment.with_sentiment(
        labeled_df, inputs.word_model(), article_text("title", "description")
    )
    return sentiment.confusion_counts(scored_df)


def point_in_time_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's news sentiment as of its close at 21:00 UTC.

    This uses fetch time rather than publication time, so it is safe for backtesting.
    """
    inputs = InputTables(spark, data_dir)
    return panel.with_point_in_time_news(
        inputs.table("daily_bars").select(*BAR_KEY), inputs.scored_articles()
    )


def sentiment_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each fund's news sentiment with its returns at shifts of -5 to +5 rows.

    Correlation at a positive shift means that news leads prices; at a negative shift, that news
    lags prices.
    """
    return panel.lead_lag_correlations(InputTables(spark, data_dir).panel())


def news_spike_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars with at least three times a fund's usual news volume, with their forward returns.

    ``excess_fwd_5d`` is the fund's five-row forward return minus the mean across all funds.
    """
    inputs = InputTables(spark, data_dir)
    return panel.find_news_spikes(inputs.panel(), inputs.features(simple_returns()))


def combined_trade_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine technical, sentiment and risk signals into daily long-only target weights.

    Weights use only data available at that day's close. Any unallocated weight is held as cash.
    """
    inputs = InputTables(spark, data_dir)
    bars_with_news = panel.with_point_in_time_news(
        inputs.table("daily_bars"), inputs.scored_articles()
    )
    features = compute_selected_features(
        bars_with_news, trend(), momentum(), volatility(), drawdown(), channel()
    )
    signals = materialize(allocation.compute_trade_signals(features), "signals")
    return allocation.with_target_weights(signals)


def backtest_signal_portfolios(
    spark: SparkSession, data_dir: str, *, cost: float = backtest.TRANSACTION_COST
) -> DataFrame:
    """Backtest three portfolios: all funds, uptrend only, and uptrend with non-negative sentiment.

    Each portfolio is rebalanced to equal weights at every close using point-in-time data, and pays
    ``cost`` on its turnover.
    """
    inputs = InputTables(spark, data_dir)
    bars = inputs.table("daily_bars")
    bars_with_news = panel.with_point_in_time_news(bars, inputs.scored_articles())
    features = compute_selected_features(bars_with_news, trend((20, 50), [(20, 50)]))
    is_uptrend = F.col("trend_20_50_up") == 1
    is_sentiment_non_negative = F.expr("coalesce(net_72h, 0) > -1e-9")
    strategies = {
        "all": F.lit(True),
        "trend": is_uptrend,
        "trend_news": is_uptrend & is_sentiment_non_negative,
    }
    return backtest.equal_weight_returns(
        features, bars.select("date"), strategies, cost
    )
