"""Clean and deduplicate vendor deliveries into one bar per ticker and date."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fundloom.errors import require_columns
from fundloom.functions.columns import quote_identifier
from fundloom.functions.dates import month_start
from fundloom.functions.numbers import finite_or_null, relative_change
from fundloom.operators.keys import first_per_key, lookup_join
from fundloom.operators.large_groups import Groups, apply_series_window, with_row_number
from fundloom.sources.schemas import BAR_COLUMNS, BAR_KEY, BAR_VALUES, FEED_VALUES


def has_bar_key() -> Column:
    """Check that a delivery has a non-null ticker and date."""
    return F.col("ticker").isNotNull() & F.col("date").isNotNull()


def is_mergeable() -> Column:
    """Check that a delivery has the ticker, date and finite close required to upsert a bar."""
    return has_bar_key() & finite_or_null("close").isNotNull()


def latest_delivery_order() -> list[Column]:
    """Return the sort order that ranks a bar's latest delivery first, with ties broken by ``bar_id``."""
    return [F.desc("fetched_at"), F.desc("bar_id")]


def move_columns_first(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Put the given columns first and keep all others after them."""
    return df.select(
        *columns,
        *(quote_identifier(name) for name in df.columns if name not in columns),
    )


def clean_bars(bars: DataFrame) -> DataFrame:
    """Normalise long-format bars to the standard schema, keeping any extra columns at the end.

    Column names are lower-cased with spaces replaced by underscores. Values are cast to double, with
    NaN and infinity replaced by null. A missing ``adj_close`` column defaults to ``close``.
    """
    bars = bars.toDF(*(name.lower().replace(" ", "_") for name in bars.columns))
    require_columns(bars, (*BAR_KEY, *FEED_VALUES))
    typed_cols = {
        name: finite_or_null(F.expr(f"double({name})")) for name in BAR_VALUES
    }
    if "adj_close" not in bars.columns:
        typed_cols["adj_close"] = typed_cols["close"]
    typed_cols.update(date=F.expr("date(date)"), ticker=F.expr("string(ticker)"))
    return move_columns_first(bars.withColumns(typed_cols), BAR_COLUMNS)


def get_latest_bars(feed: DataFrame) -> DataFrame:
    """Return the latest delivery of each bar, without merging values across deliveries."""
    return clean_bars(
        first_per_key(feed.filter(has_bar_key()), BAR_KEY, latest_delivery_order())
    )


def filter_to_universe(bars: DataFrame, funds: DataFrame) -> DataFrame:
    """Keep the bars of the given funds from ``start_date`` (inclusive) to ``end_date`` (exclusive)."""
    joined = lookup_join(bars, funds, ["ticker"], "inner")
    in_date_range = "date >= start_date AND (end_date IS NULL OR date < end_date)"
    return joined.filter(in_date_range).drop("start_date", "end_date")


def drop_empty_dates(bars: DataFrame) -> DataFrame:
    """Drop the dates on which all values are null for every ticker."""
    non_empty_dates = (
        bars.dropna(how="all", subset=BAR_VALUES).select("date").distinct()
    )
    return bars.join(F.broadcast(non_empty_dates), "date", "left_semi")


def build_bar_versions(feed: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each bar, with a validity interval for every version.

    A delivery starts a new version if its values differ from the previous delivery. Among deliveries
    with the same ``fetched_at``, the one with the highest ``bar_id`` is kept.
    """
    keyed_feed = feed.filter(has_bar_key())
    bar_groups = Groups.measure(keyed_feed, *BAR_KEY)
    deliveries = clean_bars(
        first_per_key(keyed_feed, [*BAR_KEY, "fetched_at"], [F.desc("bar_id")])
    )

    def flag_changes(df: DataFrame, window: WindowSpec) -> DataFrame:
        values = F.struct(*FEED_VALUES)
        return df.withColumn("changed", ~values.eqNullSafe(F.lag(values).over(window)))

    def with_valid_to(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn("valid_to", F.lead("valid_from").over(window))

    order_by = ["valid_from"]
    deliveries = deliveries.select(
        *BAR_KEY, *FEED_VALUES, F.col("fetched_at").alias("valid_from")
    )
    changes = apply_series_window(
        deliveries, bar_groups, order_by, flag_changes, before=1
    ).filter("changed")
    versions = apply_series_window(
        with_row_number(changes, bar_groups, order_by, "version"),
        bar_groups,
        order_by,
        with_valid_to,
        after=1,
    )
    return versions.select(
        *BAR_KEY, F.col("version").cast("int"), *FEED_VALUES, "valid_from", "valid_to"
    )


def resample_monthly(bars: DataFrame) -> DataFrame:
    """Aggregate cleaned daily bars to calendar months and add the month-over-month return."""

    def agg_non_null_by_date(agg_func, name: str) -> Column:
        return agg_func(name, F.when(F.col(name).isNotNull(), F.col("date"))).alias(
            name
        )

    monthly_bars = bars.groupBy("ticker", month_start("date").alias("month")).agg(
        agg_non_null_by_date(F.min_by, "open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        agg_non_null_by_date(F.max_by, "close"),
        agg_non_null_by_date(F.max_by, "adj_close"),
        F.sum("volume").alias("volume"),
        F.count("adj_close").alias("n_priced"),
    )
    window = Window.partitionBy("ticker").orderBy("month")
    is_consecutive = F.lag("month").over(window) == F.add_months("month", -1)
    monthly_return = relative_change("adj_close", F.lag("adj_close").over(window))
    return monthly_bars.withColumn("ret_1m", F.when(is_consecutive, monthly_return))
