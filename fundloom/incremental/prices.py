"""Incremental price tables that handle new, late and corrected vendor bars."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundloom.operators.bars import clean_bars, is_mergeable, latest_delivery_order
from fundloom.operators.features import (
    MAX_WINDOW_ROWS,
    channel,
    build_feature_table,
    momentum,
    trend,
)
from fundloom.operators.keys import first_per_key
from fundloom.operators.returns import (
    LABEL_HORIZON_ROWS,
    simple_returns,
    volatility,
    with_log_return,
)
from fundloom.operators.rolling import forward_fill, ticker_window, with_features
from fundloom.sources.files import materialize
from fundloom.sources.keyed_table import KeyedTable, AppendOnlyTable
from fundloom.sources.outputs import OutputStore
from fundloom.sources.schemas import BAR_COLUMNS, BAR_KEY, BAR_VALUES


class PriceHistory:
    """Maintain the bar history, its feature table and the quarantined feed records."""

    def __init__(self, store: OutputStore):
        self.bars = KeyedTable(
            store["price_history"], BAR_KEY, clustered_by=["date", "ticker"]
        )
        self.quarantine = AppendOnlyTable(store["quarantined_bars"], ["bar_id"])
        self.features = KeyedTable(store["feature_history"], BAR_KEY)

    def seed(self, bars: DataFrame) -> None:
        """Load the initial history if none exists. Feed records take precedence over it."""
        if not self.bars.version:
            null_metadata = ("bigint(NULL) AS bar_id", "timestamp(NULL) AS fetched_at")
            self.bars.upsert(clean_bars(bars).selectExpr(*BAR_COLUMNS, *null_metadata))

    def merge(self, feed: DataFrame) -> None:
        """Upsert the latest record for each bar, replacing the entire stored row."""
        self.quarantine.add(feed.filter(~is_mergeable()))
        incoming = clean_bars(feed.filter(is_mergeable()))
        existing = self.bars.rivals(incoming)
        # Any record with an ID or fetch time supersedes a seeded bar, so Parquet predicate
        # pushdown can skip the seeded bars.
        has_metadata = F.expr("bar_id IS NOT NULL OR fetched_at IS NOT NULL")
        if incoming.filter(~has_metadata).isEmpty():
            existing = existing.filter(has_metadata)
        self.bars.upsert(self.bars.winners(incoming, latest_delivery_order(), existing))

    def refresh_features(self) -> None:
        """Recompute the feature rows that may be affected by bars merged since the last refresh."""
        self.features.follow(self.bars, self._affected_features)

    def _affected_features(self, last_version: int) -> DataFrame:
        if not last_version:
            return build_feature_table(self.bars.read().select(*BAR_COLUMNS))
        incoming = self.bars.changes(last_version).select(*BAR_COLUMNS)
        # Materialize the tickers so Spark knows their size and can broadcast them if they fit.
        tickers = materialize(incoming.select("ticker").distinct(), "tickers")
        existing = self.bars.matching(tickers, as_of=last_version).select(*BAR_COLUMNS)
        merged = _upsert_bars(existing, incoming)
        return (
            build_feature_table(_mark_affected_rows(merged))
            .filter("_affected")
            .drop("_affected")
        )


def _upsert_bars(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert incoming bars into the existing ones, flagging new or modified bars as ``_changed``.

    Each incoming bar sorts just before the bar it replaces, so this step shares its shuffle and
    sort with the feature computation.
    """
    combined = (
        existing.withColumn("_delivered", F.lit(False))
        .unionByName(incoming.withColumn("_delivered", F.lit(True)))
        .repartition("ticker")
    )
    compare_cols = ("date", *BAR_VALUES)
    incoming_first = F.desc("_delivered")
    date_window = Window.partitionBy("ticker").orderBy("date", incoming_first)
    next_bar = F.struct(
        *(F.lead(name).over(date_window).alias(name) for name in compare_cols)
    )
    flagged = combined.withColumn(
        "_changed", F.col("_delivered") & (F.struct(*compare_cols) != next_bar)
    )
    return first_per_key(flagged, BAR_KEY, [incoming_first]).drop("_delivered")


def _mark_affected_rows(bars: DataFrame) -> DataFrame:
    """Flag rows that a ``_changed`` bar can affect, keeping only the range needed to recompute them.

    A changed bar affects the labels of the few rows before it. It affects rolling features for up
    to one window frame after the last row that its price could be forward-filled into.
    """
    date_window = ticker_window()
    ticker_partition = Window.partitionBy("ticker")
    row_num = F.col("_row")

    def last_row_where(condition: str) -> Column:
        return forward_fill(F.when(F.expr(condition), row_num), date_window)

    affects_features = (
        row_num - last_row_where("_last_change >= _last_price") < MAX_WINDOW_ROWS
    )
    affects_label = F.bool_or("_changed").over(
        date_window.rowsBetween(0, LABEL_HORIZON_ROWS)
    )
    first_change = F.min("_last_change").over(ticker_partition)
    is_before_lookback = row_num <= first_change - LABEL_HORIZON_ROWS - MAX_WINDOW_ROWS
    row_bounds = {
        "_from": F.max(
            F.when(is_before_lookback, F.col("_last_price")).otherwise(0)
        ).over(ticker_partition),
        "_to": F.max(F.when(F.col("_affected"), row_num)).over(ticker_partition)
        + LABEL_HORIZON_ROWS,
    }
    return (
        bars.withColumn("_row", F.row_number().over(date_window))
        .withColumn("_last_change", last_row_where("_changed"))
        .withColumn(
            "_last_price", F.coalesce(last_row_where("adj_close IS NOT NULL"), F.lit(0))
        )
        .withColumn("_affected", affects_features | affects_label)
        .withColumns(row_bounds)
        .filter("_row BETWEEN _from AND _to")
        .select(*BAR_COLUMNS, "_affected")
    )


class LatestFeatures:
    """Maintain one row per ticker with the features of its latest bar.

    The row also holds the state for the next batch: enough recent bars to fill the longest window
    frame, and the ticker's distinct dates. Bars are never deleted, so older ones are not needed.
    """

    RECENT_BARS = 50
    FEATURES = (
        "ret_1d",
        "vol_20d",
        "sma_20",
        "sma_50",
        "mom_20",
        "breakout_20d_high",
        "breakdown_20d_low",
    )

    def __init__(self, store: OutputStore):
        self._table = KeyedTable(store["latest_features"], ["ticker"])

    def read(self) -> DataFrame:
        """Return the current row for each ticker, without the state columns."""
        return self._table.read().drop("recent", "dates")

    def merge(self, feed: DataFrame) -> None:
        """Update the tickers that have records in this batch."""
        bar_cols = ("date", "close", "fetched_at", "bar_id")
        bars = feed.filter(is_mergeable()).select("ticker", *bar_cols)
        dates = bars.select(*BAR_KEY)
        if self._table.version:
            stored = self._table.matching(bars.select("ticker"))
            bars = bars.unionByName(stored.select("ticker", F.inline("recent")))
            dates = dates.unionByName(
                stored.select("ticker", F.explode("dates").alias("date"))
            )
        newest_first = F.sort_array(F.collect_list(F.struct(*bar_cols)), asc=False)
        deduplicated = first_per_key(bars, BAR_KEY, latest_delivery_order())
        prices = with_log_return(deduplicated.withColumn("adj_close", F.col("close")))
        feature_sets = (
            simple_returns(),
            volatility([20]),
            trend((20, 50), ()),
            momentum([20]),
            channel(),
        )
        latest = (
            with_features(prices, *feature_sets)
            .groupBy("ticker")
            .agg(
                F.max_by(F.struct(*self.FEATURES), "date").alias("features"),
                F.slice(newest_first, 1, self.RECENT_BARS).alias("recent"),
            )
        )
        ticker_dates = dates.groupBy("ticker").agg(
            F.sort_array(F.collect_set("date")).alias("dates")
        )
        self._table.upsert(
            latest.join(ticker_dates, "ticker").selectExpr(
                "ticker",
                "recent[0].date AS date",
                "recent[0].close AS close",
                "bigint(size(dates)) AS n_bars",
                "features.*",
                "recent",
                "dates",
            )
        )
