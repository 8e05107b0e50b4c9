"""Read-only reports on price files, the vendor feed and stored daily bars."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundloom.operators import explore, features, quality, returns
from fundloom.operators.adjustments import adjust_bars
from fundloom.operators.as_known import features_on_arrival
from fundloom.operators.bars import (
    build_bar_versions,
    clean_bars,
    is_mergeable,
    resample_monthly,
)
from fundloom.operators.rolling import FeatureSet, ticker_window
from fundloom.plans.inputs import InputTables
from fundloom.sources import wide_csv
from fundloom.sources.schemas import BAR_KEY


def validate_price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the status of each wide price file: ``ok``, or the first error that blocks loading.

    Run this before a build to see which files need to be downloaded again.
    """
    return wide_csv.build_file_report(InputTables(spark, data_dir).price_files())


def wide_prices_to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot every valid wide price file into typed, long-format bars.

    Duplicate dates and all-null bars are kept, with their ``file_id``, for downstream checks.
    """
    return wide_csv.to_long(InputTables(spark, data_dir).price_files())


def complete_date_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute returns for each series in a price file, on dates where all its series have one."""
    return explore.complete_case_returns(wide_prices_to_long(spark, data_dir))


def cumulative_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound each price file's returns into cumulative growth curves with a base of 1.

    Only dates with a return for every series in the file are used, so its curves can share a chart.
    """
    return explore.growth_of_one(complete_date_returns(spark, data_dir))


def bar_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of each vendor bar, with ``valid_from`` and ``valid_to``.

    This lets an analysis use point-in-time prices rather than later restatements.
    """
    return build_bar_versions(InputTables(spark, data_dir).table("bar_feed"))


def return_features(
    spark: SparkSession, data_dir: str, *, fill: bool = True
) -> DataFrame:
    """Add daily returns, forward labels and ``vol_20d`` to the daily bars.

    This computes the processed price table without storing it.
    """
    return returns.processed_prices(InputTables(spark, data_dir).histories(), fill)


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's forward-filled price, the date of that price and its staleness in rows.

    Simple returns use these prices, so a high ``stale_rows`` explains a run of zero returns.
    """
    filled = returns.with_forward_filled_price(InputTables(spark, data_dir).bars())
    return filled.select(*BAR_KEY, "filled_close", "price_date", "stale_rows")


def moving_average_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's 10-, 20-, 50- and 200-row moving averages and flag uptrends.

    A flag marks a state, not a crossover: it is 1 while the fast average is above the slow one.
    """
    return _build_feature_report(spark, data_dir, features.trend())


def momentum(spark: SparkSession, data_dir: str, *, fill: bool = True) -> DataFrame:
    """Compute each bar's price momentum over 5, 20 and 60 rows.

    With ``fill``, prices are forward-filled so that a missing bar does not produce a null result.
    """
    return _build_feature_report(spark, data_dir, features.momentum(fill=fill))


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vendor bar's features from the data available when it first arrived.

    Late and corrected bars cannot introduce look-ahead bias, so use these features for backtesting.
    ``n_revised`` counts the bars in a row's lookback that were later revised.
    """
    inputs = InputTables(spark, data_dir)
    feed_bars = clean_bars(inputs.table("bar_feed").filter(is_mergeable()))
    return features_on_arrival(inputs.bars(), feed_bars)


def volatility_and_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's annualised volatility over 10, 20 and 60 rows, and its drawdown.

    This is the current drawdown from the 60-row peak, not the maximum drawdown in that window.
    """
    return _build_feature_report(
        spark, data_dir, returns.volatility(), features.drawdown()
    )


def volume_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each bar's volume with the trailing 20 and 60 rows, and compute the traded value.

    The z-scores indicate unusual activity. In these columns ``vol`` means volume, not volatility.
    """
    return _build_feature_report(spark, data_dir, features.volume())


def channel_breakouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each price's position within its 20-row channel and flag breakouts.

    The channel bounds are inclusive, so a flat price series sets both flags.
    """
    return _build_feature_report(spark, data_dir, features.channel())


def exponential_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages, MACD and exponentially weighted volatility.

    These need no warm-up period and react faster than simple rolling windows. Only bars with a
    positive price are returned.
    """
    return features.compute_ewm_indicators(InputTables(spark, data_dir).histories())


def return_histogram(
    spark: SparkSession, data_dir: str, *, bins: int = 50
) -> DataFrame:
    """Count each fund's daily returns in equal-width bins across its own range.

    Empty bins are included, so the result can be plotted directly.
    """
    return explore.histogram(InputTables(spark, data_dir).prices(), bins=bins)


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate seven quantiles, from 1% to 99%, of all funds' daily returns in each month.

    Approximate quantiles show the tails of the distribution without sorting each month's returns.
    """
    return explore.monthly_return_quantiles(InputTables(spark, data_dir).prices())


def ticker_series(
    spark: SparkSession, data_dir: str, *, ticker: str = "UZORVA"
) -> DataFrame:
    """Return one fund's price, moving averages, daily return and volatility for charting.

    The ticker filter is pushed down to the scan, so no other fund's features are computed.
    """
    feature_sets = (
        features.trend((20, 50), ()),
        returns.simple_returns(),
        returns.volatility([20]),
    )
    series = (
        InputTables(spark, data_dir)
        .features(*feature_sets)
        .filter(F.col("ticker") == ticker)
    )
    row_pos = F.row_number().over(ticker_window()).cast("bigint").alias("row_pos")
    return series.select(
        "date", row_pos, "adj_close", "sma_20", "sma_50", "ret_1d", "vol_20d"
    )


def panel_preview(spark: SparkSession, data_dir: str, *, size: int = 5) -> DataFrame:
    """Return the first and last bars ordered by ticker and date, with the total row count."""
    bars = InputTables(spark, data_dir).bars().select(*BAR_KEY, "adj_close", "volume")
    return explore.preview(bars, BAR_KEY, size)


def missing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each fund's prices, measured in days on which other funds traded.

    Unlike a calendar gap check, this detects gaps made of all-null rows and ignores holidays.
    """
    return quality.find_price_gaps(InputTables(spark, data_dir).bars())


def suspect_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars with a non-positive or out-of-range price, a price jump or a stale quote.

    These bars have unique keys and few nulls, so they pass the standard data quality checks.
    """
    return quality.find_implausible_bars(InputTables(spark, data_dir).bars())


def monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the daily bars to one bar per fund and calendar month.

    ``ret_1m`` is null unless the fund also has a price in the previous calendar month.
    """
    return resample_monthly(InputTables(spark, data_dir).bars())


def adjust_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the stored bars to the vendor's adjusted price basis and label each adjustment.

    This makes them comparable with the feed and infers the underlying splits and distributions.
    """
    return adjust_bars(InputTables(spark, data_dir).bars())


def _build_feature_report(
    spark: SparkSession, data_dir: str, *sets: FeatureSet
) -> DataFrame:
    feature_columns = (name for feature_set in sets for name in feature_set.columns)
    return (
        InputTables(spark, data_dir).features(*sets).select(*BAR_KEY, *feature_columns)
    )
