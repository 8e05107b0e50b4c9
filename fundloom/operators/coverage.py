"""News coverage metrics: hit statistics per search query and distinct link counts per fund."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundloom.functions.dates import month_start, to_utc_date
from fundloom.operators.keys import first_per_key
from fundloom.operators.news import HIT_ORDER

# Link sketches have 2 ** 14 registers, for a standard error of about 0.8%.
HLL_PRECISION_BITS = 14


def hit_stats_by_query(hits: DataFrame) -> DataFrame:
    """Count hits, runs, links, exclusive links and deduplicated hits per ticker and query.

    A link is exclusive if no other query for the same ticker found it.
    """
    query_key = ["ticker", "query"]
    run_stats = (
        hits.groupBy(*query_key, "fetched_at")
        .agg(F.count_distinct("hit_id").alias("n_hits"))
        .select(*query_key, "n_hits", F.lit(1).alias("n_runs"))
    )
    first_hits = first_per_key(hits, [*query_key, "link"], HIT_ORDER)
    links = (
        hits.select(*query_key, "link")
        .dropna()
        .distinct()
        .withColumn("n_links", F.lit(1))
    )
    attribution = first_hits.groupBy("ticker", "link").agg(
        F.min_by("query", F.struct(*HIT_ORDER)).alias("query"),
        F.expr("int(count(link) = 1) AS n_exclusive"),
        F.lit(1).alias("n_kept"),
    )
    metric_cols = ("n_hits", "n_runs", "n_links", "n_exclusive", "n_kept")
    return (
        run_stats.unionByName(links, allowMissingColumns=True)
        .unionByName(attribution, allowMissingColumns=True)
        .groupBy(*query_key)
        .agg(*(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in metric_cols))
    )


def build_link_sketches(hits: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of links per ticker and UTC fetch month."""
    # Hash links first, because the sketch would ignore empty strings.
    return (
        hits.filter(F.col("link").isNotNull())
        .groupBy("ticker", month_start(to_utc_date("fetched_at")).alias("month"))
        .agg(F.hll_sketch_agg(F.xxhash64("link"), HLL_PRECISION_BITS).alias("sketch"))
    )


def estimate_distinct_links(sketches: DataFrame) -> DataFrame:
    """Estimate distinct links per ticker and month, per ticker, per month and overall."""
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_links")
    result = sketches.select(
        F.lit("ticker_month").alias("grain"),
        "ticker",
        "month",
        F.hll_sketch_estimate("sketch").alias("n_links"),
    )
    for grain, keys in {"ticker": ["ticker"], "month": ["month"], "all": []}.items():
        rollup = sketches.groupBy(*keys).agg(estimate, F.lit(grain).alias("grain"))
        result = result.unionByName(rollup, allowMissingColumns=True)
    return result
