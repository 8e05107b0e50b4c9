"""Point-in-time technical features, computed as of each bar's first arrival.

A late or corrected bar changes the rolling windows of neighbouring bars, so each arrival has its
own snapshot of the history. A ticker's arrival times divide the timeline into epochs, and only the
latest delivery of a bar in each epoch is ever visible. After deduplication, the row count is thus
bounded by the calendar, however often a bar is redelivered. Unchanged versions are also dropped,
so a vendor can safely resend the full history every day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundloom.functions.numbers import (
    annualise_volatility,
    exceeds_with_tolerance,
    finite_or_null,
    as_indicator,
    relative_change,
)
from fundloom.operators.bars import latest_delivery_order
from fundloom.operators.features import MAX_WINDOW_ROWS
from fundloom.operators.keys import first_per_key, lookup_join
from fundloom.sources.schemas import BAR_KEY

# Sentinel for open-ended versions; greater than the epoch of any arrival.
_MAX_EPOCH = 2**31 - 1


def features_on_arrival(history: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return ``known_at``, the features as of that time and ``n_revised`` for each delivered bar.

    Both inputs must contain cleaned bars. ``n_revised`` counts the bars up to the row's date that
    arrived later or have a different final price.

    A stored bar that no delivery has changed is always visible and final. Each arrival therefore
    scans only the ``touched`` versions for its counts, and only the most recent versions for its
    window frames.
    """
    validity_cols = ("date", "epoch", "until")
    arrival = F.struct("date", "epoch", "known_at", "n_final")
    is_touched = F.expr(f"epoch >= 0 OR until < {_MAX_EPOCH} OR date IS NULL")
    ticker_versions = (
        visible_versions(history, deliveries)
        .groupBy("ticker")
        .agg(
            F.sort_array(F.collect_list(F.struct(*validity_cols, "adj_close"))).alias(
                "versions"
            ),
            F.collect_list(
                F.when(is_touched, F.struct(*validity_cols, "is_final"))
            ).alias("touched"),
            F.collect_list(F.when(F.col("is_arrival"), arrival)).alias("arrivals"),
        )
    )
    is_latest_version = (
        f"v -> v.until = {_MAX_EPOCH} AND (v.date <= date OR v.date IS NULL)"
    )
    # Even if every skipped version is visible, enough remain for the longest window frame.
    n_skipped = F.greatest(F.col("n_bars") - MAX_WINDOW_ROWS, F.lit(0))
    recent_versions = F.slice("versions", n_skipped + 1, F.size("versions"))
    peak = F.when(
        F.size(F.array_compact(_last_n_prices(60))) >= 20,
        F.array_max(_last_n_prices(60)),
    )
    snapshots = (
        ticker_versions.select("ticker", "versions", "touched", F.inline("arrivals"))
        .withColumn("are_final", _known(F.col("touched"))["is_final"])
        .withColumn(
            "n_touched", F.expr(f"bigint(size(filter(touched, {is_latest_version})))")
        )
        .withColumn("n_bars", F.expr("n_final - n_touched + size(are_final)"))
        .withColumn("prices", _known(recent_versions)["adj_close"])
        .withColumn("logs", F.transform(_last_n_prices(21), lambda price: F.log(price)))
        .withColumn(
            "steps",
            F.expr("zip_with(slice(logs, 2, 20), slice(logs, 1, 20), (a, b) -> a - b)"),
        )
        .withColumn("drift", _array_sum(F.col("steps")) / 20)
        # ``finite_or_null`` and ``relative_change`` evaluate an argument twice, so project these first.
        .withColumns(
            {
                "peak": peak,
                "back_1": _forward_filled_price(1),
                "back_20": _forward_filled_price(20),
            }
        )
        .withColumns(
            {f"sma_{n_rows}": _full_window_mean(n_rows) for n_rows in (50, 200)}
        )
        .withColumns({name: finite_or_null(name) for name in ("sma_50", "sma_200")})
    )
    price = F.element_at("prices", -1)
    sum_sq_dev = _array_sum(
        F.transform("steps", lambda log_return: (log_return - F.col("drift")) ** 2)
    )
    return snapshots.select(
        *BAR_KEY,
        "known_at",
        "n_bars",
        price.alias("adj_close"),
        relative_change(price, "back_1").alias("ret_1d"),
        relative_change(price, "back_20").alias("mom_20"),
        F.when(
            F.size("prices") > 20, annualise_volatility(F.sqrt(sum_sq_dev / 19))
        ).alias("vol_20d"),
        relative_change(price, "peak").alias("dd_60d"),
        "sma_50",
        "sma_200",
        as_indicator(exceeds_with_tolerance("sma_50", "sma_200")).alias(
            "trend_50_200_up"
        ),
        F.expr("n_touched - size(array_remove(are_final, false)) AS n_revised"),
    )


def visible_versions(history: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return each price version visible to an arrival, valid for epochs [``epoch``, ``until``)."""
    deliveries = deliveries.select(*BAR_KEY, "adj_close", "fetched_at", "bar_id")
    first_arrivals = deliveries.groupBy(*BAR_KEY).agg(
        F.min("fetched_at").alias("known_at")
    )
    arrival_times = first_arrivals.groupBy("ticker").agg(
        F.sort_array(F.collect_set("known_at")).alias("times")
    )
    with_epoch = (
        lookup_join(deliveries, arrival_times, ["ticker"])
        .withColumn("epoch", _count_below(F.col("times"), F.col("fetched_at")))
        .withColumn("known_at", F.get("times", F.col("epoch")))
        .drop("times")
    )
    latest_per_epoch = first_per_key(
        with_epoch, [*BAR_KEY, "epoch"], latest_delivery_order()
    )
    stored = history.select(*BAR_KEY, "adj_close", F.lit(-1).alias("epoch"))

    bar_window = Window.partitionBy(*BAR_KEY).orderBy("epoch")
    full_window = bar_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    flag_cols = {
        "is_arrival": (F.col("epoch") >= 0)
        & (F.lag("epoch", default=-1).over(bar_window) < 0),
        "is_repeat": F.struct("adj_close").eqNullSafe(
            F.lag(F.struct("adj_close")).over(bar_window)
        ),
        "is_final": F.col("adj_close").eqNullSafe(
            F.last("adj_close").over(full_window)
        ),
    }
    version_cols = {
        "until": F.lead("epoch", default=_MAX_EPOCH).over(bar_window),
        "n_final": F.dense_rank().over(Window.partitionBy("ticker").orderBy("date")),
    }
    all_versions = latest_per_epoch.unionByName(
        stored, allowMissingColumns=True
    ).repartition("ticker")
    return (
        all_versions.withColumns(flag_cols)
        .filter("is_arrival OR NOT is_repeat")
        .withColumns(version_cols)
    )


def _known(versions: Column) -> Column:
    """Filter ``versions`` to those visible as of the current row's date and epoch."""
    date, epoch = F.col("date"), F.col("epoch")
    return F.filter(
        versions, lambda v: (v.date <= date) & (v.epoch <= epoch) & (epoch < v.until)
    )


def _count_below(sorted_values: Column, limit: Column) -> Column:
    """Count the elements of a sorted array that are less than ``limit``, using binary search."""

    def search_step(count: Column, bit: Column) -> Column:
        candidate = count + F.pow(2, bit).cast("int")
        return F.when(
            F.try_element_at(sorted_values, candidate) < limit, candidate
        ).otherwise(count)

    bits = F.sequence(F.length(F.bin(F.size(sorted_values))) - 1, F.lit(0))
    return F.aggregate(bits, F.lit(0), search_step)


def _last_n_prices(n_rows: int) -> Column:
    return F.slice(
        "prices", F.greatest(F.size("prices") - n_rows + 1, F.lit(1)), n_rows
    )


def _array_sum(values: Column) -> Column:
    """Return the sum of an array, or null if any element is null."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _full_window_mean(n_rows: int) -> Column:
    return F.when(
        F.size("prices") >= n_rows, _array_sum(_last_n_prices(n_rows)) / n_rows
    )


def _forward_filled_price(lag: int) -> Column:
    """Return the last non-null price as of ``lag`` visible bars earlier.

    The full history is scanned only if the price at that offset is missing.
    """
    visible_prices = _known(F.col("versions"))["adj_close"]
    earlier_prices = F.slice(
        visible_prices, 1, F.greatest(F.col("n_bars") - lag, F.lit(0))
    )
    return F.coalesce(
        F.try_element_at("prices", F.lit(-1 - lag)),
        F.try_element_at(F.array_compact(earlier_prices), F.lit(-1)),
    )
