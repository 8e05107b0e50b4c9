"""Market regimes: k-means clusters of all fund-days by momentum, volatility and drawdown."""

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundloom.sources.tables import create_local_table

# Maps each z-score column to the feature it is computed from.
REGIME_FEATURES = {"z_mom": "mom_20", "z_vol": "vol_20d", "z_dd": "dd_60d"}
N_REGIMES = 4

# k-means can converge to a poor local optimum. It is restarted with a new seed until no cluster is
# empty and the within-cluster sum of squares is at most this share of the total, or until this many
# consecutive restarts bring no improvement.
MAX_WITHIN_CLUSTER_SHARE = 0.5
MAX_STARTS_WITHOUT_IMPROVEMENT = 8


def select_regime_inputs(features: DataFrame) -> DataFrame:
    """Select the fund-days that have a positive price and all three features."""
    return (
        features.filter("adj_close > 0")
        .select("ticker", "date", *REGIME_FEATURES.values())
        .dropna()
    )


def fit_scaling(fund_days: DataFrame) -> DataFrame:
    """Compute the mean and population standard deviation of each feature."""
    moments = ", ".join(
        f"'{name}', avg({name}), stddev_pop({name})"
        for name in REGIME_FEATURES.values()
    )
    return fund_days.selectExpr(
        f"stack({len(REGIME_FEATURES)}, {moments}) AS (feature, mean, deviation)"
    )


def standardise(fund_days: DataFrame, scaling: DataFrame) -> DataFrame:
    """Replace the features with their z-scores; a constant feature maps to 0."""
    z_scores = {
        name: (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, mean, stddev in scaling.collect()
    }
    return fund_days.select(
        "ticker",
        "date",
        *(z_scores[name].alias(z_col) for z_col, name in REGIME_FEATURES.items()),
    )


def fit_centroids(points: DataFrame) -> DataFrame:
    """Fit one centroid per ``regime``, numbered by ascending mean volatility of the cluster."""
    (total_ss,) = points.select(
        F.sum(_squared_distance([0.0] * len(REGIME_FEATURES)))
    ).first()
    best_centroids, best_cost, seed, best_seed = [], math.inf, 0, 0
    while total_ss is not None and seed - best_seed <= MAX_STARTS_WITHOUT_IMPROVEMENT:
        cost, centroids = _run_kmeans(points, seed)
        if (-len(centroids), cost) < (-len(best_centroids), 0.999 * best_cost):
            best_centroids, best_cost, best_seed = centroids, cost, seed
        if cost == 0 or (
            len(centroids) == N_REGIMES and cost <= MAX_WITHIN_CLUSTER_SHARE * total_ss
        ):
            best_centroids = centroids
            break
        seed += 1
    rows = [(regime, *centroid) for regime, centroid in enumerate(best_centroids)]
    schema = "regime int, z_mom double, z_vol double, z_dd double"
    return create_local_table(points.sparkSession, rows, schema)


def with_regime(points: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add a ``regime`` column with the index of the nearest centroid."""
    return points.withColumn(
        "regime", _nearest_centroid([row[1:] for row in sorted(centroids.collect())])
    )


def within_cluster_share(clustered: DataFrame) -> DataFrame:
    """Return one row with the within-cluster share of the total sum of squares.

    ``above_half`` flags a share above ``MAX_WITHIN_CLUSTER_SHARE``.
    """
    total_ss = F.sum(_squared_distance([0.0] * len(REGIME_FEATURES)))
    within_ss = F.count("*") * sum(F.var_pop(z_col) for z_col in REGIME_FEATURES)
    regime_stats = clustered.groupBy("regime").agg(
        total_ss.alias("squares"), within_ss.alias("spread")
    )
    share = F.coalesce(F.try_divide(F.sum("spread"), F.sum("squares")), F.lit(0.0))
    exceeds_threshold = share > MAX_WITHIN_CLUSTER_SHARE
    return regime_stats.select(
        share.alias("share_within"), exceeds_threshold.alias("above_half")
    )


def _run_kmeans(points: DataFrame, seed: int) -> tuple[float, list[list[float]]]:
    """Return one run's training cost and non-empty clusters' centroids, by ascending volatility."""
    vectors = points.select(
        array_to_vector(F.array(*REGIME_FEATURES)).alias("features")
    )
    model = KMeans(k=N_REGIMES, initSteps=3, maxIter=200, tol=1e-3, seed=seed).fit(
        vectors
    )
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    cluster_vols = points.groupBy(_nearest_centroid(centroids).alias("cluster")).agg(
        F.avg("z_vol").alias("z_vol")
    )
    sorted_clusters = sorted(
        cluster_vols.collect(), key=lambda row: (row.z_vol, row.cluster)
    )
    return model.summary.trainingCost, [
        centroids[row.cluster] for row in sorted_clusters
    ]


def _squared_distance(centre: Sequence[float]) -> Column:
    return F.expr(
        " + ".join(
            f"pow({z_col} - ({float(coord)!r}D), 2)"
            for z_col, coord in zip(REGIME_FEATURES, centre)
        )
    )


def _nearest_centroid(centroids: Sequence[Sequence[float]]) -> Column:
    distances = F.array(*map(_squared_distance, centroids)).cast("array<double>")
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
