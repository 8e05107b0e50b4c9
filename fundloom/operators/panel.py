"""Combine prices and news into a panel dataset.

Articles are first aggregated to one row per ticker and day, then unioned with the ticker's bars
into a single timeline whose size is bounded by the number of calendar days. This avoids a range or
as-of join and lets the price features reuse the same partitioning.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundloom.functions.dates import to_utc_date
from fundloom.functions.numbers import safe_corr, ratio
from fundloom.operators.features import (
    compute_selected_features,
    drawdown,
    momentum,
    trend,
    volume,
)
from fundloom.operators.returns import simple_returns, volatility
from fundloom.operators.rolling import forward_fill, ticker_window
from fundloom.operators.sentiment import aggregate_daily_sentiment, net_score

PANEL_COLUMNS = (
    "ticker",
    "date",
    "log_ret_1d",
    "mom_5",
    "mom_20",
    "vol_20d",
    "dd_60d",
    "vol_z_20",
    "trend_20_50_up",
    "n_news",
    "label_sum",
    "net_sentiment",
    "ret_fwd_1d",
    "ret_fwd_5d",
)

# Market close hour in UTC, and the lookback window in days for recently fetched news.
MARKET_CLOSE_HOUR_UTC = 21
NEWS_LOOKBACK_DAYS = 3


def with_published_news(bars: DataFrame, scored_news: DataFrame) -> DataFrame:
    """Add ``n_news``, ``label_sum`` and ``net_sentiment`` to each bar, by publication date.

    News published on a day without a bar rolls forward to the ticker's next bar. News before the
    ticker's first bar or after its last is dropped.
    """
    bar_date = F.when(F.col("_is_bar"), F.col("date"))
    reverse_window = Window.partitionBy("ticker").orderBy(F.desc("date"))
    session_window = Window.partitionBy("ticker", "_session")
    timeline = _union_bars_and_news(
        bars, aggregate_daily_sentiment(scored_news)
    ).withColumns(
        {
            "_session": F.min(bar_date).over(reverse_window),
            "_listed": F.min(bar_date).over(Window.partitionBy("ticker")),
        }
    )
    session_totals = {
        name: F.coalesce(F.sum(name).over(session_window), F.lit(0))
        for name in ("n_news", "label_sum", "net_sum")
    }
    return (
        timeline.filter("date >= _listed")
        .withColumns(session_totals)
        .filter("_is_bar")
        .withColumn("net_sentiment", ratio("net_sum", "n_news"))
        .select(*bars.columns, "n_news", "label_sum", "net_sentiment")
    )


def with_point_in_time_news(bars: DataFrame, scored_news: DataFrame) -> DataFrame:
    """Add the latest article and the trailing 72-hour sentiment as of each bar's close.

    An article becomes available at its ``fetched_at``, so late arrivals cause no look-ahead bias.
    """
    close_offset = F.expr(
        f"INTERVAL {24 - MARKET_CLOSE_HOUR_UTC} HOURS - INTERVAL 1 MICROSECOND"
    )
    article_struct = F.struct(
        F.col("fetched_at").alias("last_fetched_at"),
        F.col("hit_id").alias("last_hit_id"),
        net_score().alias("last_net"),
    )
    available_date = to_utc_date(F.col("fetched_at") + close_offset)
    daily_news = scored_news.groupBy("ticker", available_date.alias("date")).agg(
        F.max(article_struct).alias("_latest"),
        F.count("*").alias("_n"),
        F.sum(net_score()).alias("_net"),
    )
    # Sort news before the bar of the same date so that the bar's window frame includes it.
    event_window = Window.partitionBy("ticker").orderBy("date", "_is_bar")
    day_window = Window.partitionBy("ticker").orderBy(F.unix_date("date"))
    lookback_window = day_window.rangeBetween(1 - NEWS_LOOKBACK_DAYS, 0)
    as_of_cols = {
        "_latest": forward_fill("_latest", event_window),
        "n_72h": F.coalesce(F.sum("_n").over(lookback_window), F.lit(0)),
        "net_72h": F.sum("_net").over(lookback_window)
        / F.sum("_n").over(lookback_window),
    }
    latest_cols = (f"_latest.last_{name}" for name in ("hit_id", "fetched_at", "net"))
    timeline = _union_bars_and_news(bars, daily_news).withColumns(as_of_cols)
    return timeline.filter("_is_bar").select(
        *bars.columns, *latest_cols, "n_72h", "net_72h"
    )


def build_price_news_panel(bars: DataFrame, scored_news: DataFrame) -> DataFrame:
    """Build the modelling table of selected features, published news and forward labels per bar."""
    trend_set = trend((20, 50), [(20, 50)])
    feature_sets = (
        simple_returns(),
        momentum((5, 20)),
        volatility([20]),
        drawdown(),
        volume(),
        trend_set,
    )
    return compute_selected_features(
        with_published_news(bars, scored_news), *feature_sets
    ).select(*PANEL_COLUMNS)


def lead_lag_correlations(
    panel: DataFrame, max_shift: int = 5, min_pairs: int = 10
) -> DataFrame:
    """Correlate each ticker's sentiment with its log return ``shift_rows`` ahead (or behind)."""
    series = ticker_window()
    shifted = [
        F.lead("log_ret_1d", offset).over(series)
        for offset in range(-max_shift, max_shift + 1)
    ]
    pairs = (
        panel.withColumn("shifted", F.array(*shifted))
        .select(
            "ticker",
            "net_sentiment",
            F.posexplode("shifted").alias("index", "log_return"),
        )
        .dropna()
    )
    return (
        pairs.groupBy("ticker", (F.col("index") - max_shift).alias("shift_rows"))
        .agg(
            F.count("*").alias("n_pairs"),
            safe_corr("net_sentiment", "log_return", min_deviation=1e-12).alias(
                "correlation"
            ),
        )
        .filter(F.col("n_pairs") >= min_pairs)
    )


def find_news_spikes(
    panel: DataFrame,
    prices: DataFrame,
    window_rows: int = 20,
    factor: int = 3,
    min_news: int = 5,
) -> DataFrame:
    """Return bars with at least ``factor`` times the baseline news count, and their excess return.

    The baseline is the mean over the preceding ``window_rows`` bars. The market return is averaged
    from ``prices`` so that the news is scored only once. It has one row per date and is broadcast.
    """
    trailing = ticker_window().rowsBetween(-window_rows, -1)
    trailing_total = F.when(
        F.count("*").over(trailing) == window_rows, F.sum("n_news").over(trailing)
    )
    market_returns = prices.groupBy("date").agg(
        F.avg("ret_fwd_5d").alias("market_fwd_5d")
    )
    return (
        panel.withColumn("earlier_news", trailing_total)
        .filter(
            f"n_news >= {min_news} AND n_news * {window_rows} >= earlier_news * {factor}"
        )
        .join(F.broadcast(market_returns), "date")
        .selectExpr(
            "ticker",
            "date",
            "n_news",
            f"earlier_news / {window_rows} AS baseline",
            "net_sentiment",
            "vol_z_20",
            "ret_fwd_5d",
            "market_fwd_5d",
            "ret_fwd_5d - market_fwd_5d AS excess_fwd_5d",
        )
    )


def _union_bars_and_news(bars: DataFrame, daily_news: DataFrame) -> DataFrame:
    return bars.withColumn("_is_bar", F.lit(True)).unionByName(
        daily_news.withColumn("_is_bar", F.lit(False)), allowMissingColumns=True
    )
