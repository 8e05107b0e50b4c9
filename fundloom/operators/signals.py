"""Analysis of how well technical features predict forward returns.

Cross-sectional ranking uses ``large_groups``, because the number of rows per date grows with the
fund universe.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundloom.functions.numbers import safe_corr, as_indicator, relative_change
from fundloom.operators.features import CHANNEL_FLAGS, TREND_FLAGS
from fundloom.operators.large_groups import Groups, with_average_ranks, with_row_number
from fundloom.operators.rolling import global_date_window, ticker_window

RANKED_FEATURES = (
    "mom_5",
    "mom_20",
    "mom_60",
    "vol_20d",
    "dd_60d",
    "vol_z_20",
    "dist_to_20d_high",
)

# Values equal after rounding to RANK_DECIMALS tie. Correlations within EPSILON of zero become zero.
RANK_DECIMALS = 9
EPSILON = 1e-12


def find_flag_runs(
    features: DataFrame, flags: Sequence[str] = TREND_FLAGS
) -> DataFrame:
    """Return one row per run of consecutive rows where a flag is 1 (gaps and islands)."""
    window = ticker_window()
    numbered = features.withColumns(
        {
            "row": F.row_number().over(window),
            "is_last": F.lead("date").over(window).isNull(),
        }
    )
    active_flags = numbered.unpivot(
        ["ticker", "date", "adj_close", "row", "is_last"], list(flags), "flag", "value"
    ).filter("value = 1")
    active_row_number = F.row_number().over(
        Window.partitionBy("ticker", "flag").orderBy("row")
    )
    first_price = F.min_by("adj_close", "date")
    last_price = F.max_by("adj_close", "date")
    return (
        active_flags.withColumn("spell", F.col("row") - active_row_number)
        .groupBy("ticker", "flag", "spell")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count("*").alias("n_rows"),
            relative_change(last_price, first_price).alias("spell_return"),
            F.bool_or("is_last").alias("is_open"),
        )
        .drop("spell")
    )


def forward_returns_by_flag(
    features: DataFrame, flags: Sequence[str] = (*TREND_FLAGS, *CHANNEL_FLAGS)
) -> DataFrame:
    """Compute mean forward returns per ticker, flag and flag value."""
    label_cols = ["ret_fwd_1d", "ret_fwd_5d"]
    return (
        features.dropna(subset=label_cols)
        .unpivot(["ticker", *label_cols], list(flags), "flag", "flag_value")
        .groupBy("ticker", "flag", "flag_value")
        .agg(
            F.count("*").alias("n_rows"),
            F.avg("ret_fwd_1d").alias("mean_fwd_1d"),
            F.avg("ret_fwd_5d").alias("mean_fwd_5d"),
            F.avg(as_indicator(F.col("ret_fwd_5d") > 0)).alias("share_up"),
        )
    )


def momentum_quintiles(features: DataFrame) -> DataFrame:
    """Bucket each date's funds into ``mom_60`` quintiles and average their forward returns."""
    candidates = features.select("date", "ticker", "mom_60", "ret_fwd_5d").dropna(
        subset="mom_60"
    )
    ranked = with_row_number(
        candidates,
        Groups.measure(features, "date"),
        ["mom_60", "ticker"],
        "rank",
        size="n",
    )
    return ranked.groupBy(
        "date", F.expr("int(5 * (rank - 1) div n + 1)").alias("quintile")
    ).agg(
        F.count("*").alias("n_tickers"),
        F.avg("mom_60").alias("mean_mom_60"),
        F.avg("ret_fwd_5d").alias("mean_fwd_5d"),
    )


def rank_correlations(
    features: DataFrame, feature_cols: Sequence[str] = RANKED_FEATURES
) -> DataFrame:
    """Compute Spearman correlation with ``ret_fwd_5d`` per date and feature (at least 3 funds)."""
    date_groups = Groups.measure(features, "date")
    label = F.round("ret_fwd_5d", RANK_DECIMALS).alias("label")
    labelled = features.select("date", "ticker", label, *feature_cols).dropna(
        subset="label"
    )

    # Rank the label for all features at once, before unpivoting multiplies the row count.
    label_ranks = with_average_ranks(
        labelled,
        date_groups,
        "label",
        {f"rank_for_{name}": name for name in feature_cols},
    )
    stack_args = ", ".join(
        f"'{name}', {name}, rank_for_{name}" for name in feature_cols
    )
    stack_expr = (
        f"stack({len(feature_cols)}, {stack_args}) AS (feature, value, label_rank)"
    )
    unpivoted = (
        label_ranks.selectExpr("date", "ticker", stack_expr)
        .dropna(subset="value")
        .withColumn("value", F.round("value", RANK_DECIMALS))
    )
    ranks = with_average_ranks(
        unpivoted, date_groups.split_by("feature"), "value", {"value_rank": "value"}
    )
    rank_corr = F.col("rank_corr")
    return (
        ranks.groupBy("date", "feature")
        .agg(
            F.count("*").alias("n_tickers"),
            safe_corr("value_rank", "label_rank").alias("rank_corr"),
        )
        .filter("n_tickers >= 3")
        .withColumn(
            "rank_corr", F.when(F.abs(rank_corr) <= EPSILON, 0.0).otherwise(rank_corr)
        )
    )


def breadth(features: DataFrame) -> DataFrame:
    """Count advances, declines, trends and breakouts per date, and add the advance-decline line."""
    daily_stats = (
        features.filter(F.col("adj_close").isNotNull())
        .groupBy("date")
        .agg(
            F.count("*").alias("n_priced"),
            F.count_if(F.col("ret_1d") > 0).alias("n_up"),
            F.count_if(F.col("ret_1d") < 0).alias("n_down"),
            F.sum("trend_50_200_up").alias("n_trending"),
            F.sum("breakout_20d_high").alias("n_breakouts"),
            F.sum("breakdown_20d_low").alias("n_breakdowns"),
            F.coalesce(F.sum("dollar_vol"), F.lit(0.0)).alias("dollar_vol"),
        )
    )
    return daily_stats.withColumn(
        "advance_decline", F.sum(F.expr("n_up - n_down")).over(global_date_window())
    )
