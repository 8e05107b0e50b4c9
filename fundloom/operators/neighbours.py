"""Approximate nearest neighbour search over unit vectors using an inverted file (IVF) index.

k-means partitions the funds into cells. Each fund probes the cells in rounds, nearest first,
doubling the number probed each time, and stops after a round in which no candidate comes close to
its current top k. Funds in dense clusters therefore stop early, while outliers continue to an
exhaustive search. Reported similarities are always exact.
"""

import logging
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from fundloom.operators.keys import top_n_per_key
from fundloom.sources.files import materialize

log = logging.getLogger(__name__)

# Cells hold about sqrt(n_funds) funds. This minimum average size justifies the shuffle per probe.
FUNDS_PER_CELL = 256

# Approximate number of funds on each side of a tile. Bounds the work per task for skewed cells.
FUNDS_PER_TILE = 2000

_PEER_SCHEMA = "ticker string, peer string, similarity double"


def find_nearest_peers(
    vectors: DataFrame,
    k: int = 5,
    cell_funds: int = FUNDS_PER_CELL,
    tile_funds: int = FUNDS_PER_TILE,
) -> DataFrame:
    """Return the ``k`` most similar other tickers for each ``ticker`` with a unit ``vector``."""
    n_funds, n_dates = vectors.selectExpr("count(*)", "max(size(vector))").first()
    centroids = _fit_centroids(
        vectors, min(math.isqrt(n_funds), n_funds // cell_funds), n_dates or 1
    )
    candidates = materialize(_assign_candidate_cells(vectors, centroids, k), "cells")

    def probe_cells(funds: DataFrame, cell_ranks: slice) -> DataFrame:
        queries = materialize(
            _assign_probe_cells(funds, centroids, cell_ranks), "visits"
        )
        log.info(
            "%d funds search their cells from number %d on",
            queries.count(),
            cell_ranks.start + 1,
        )
        pairs = _compare_in_tiles(queries, candidates, k, tile_funds)
        return materialize(_best(pairs, k), "peers")

    # Approximate standard deviation of the cosine similarity between unrelated vectors.
    margin = centroids.shape[1] ** -0.5
    pending = vectors
    n_probed = 2
    top_k = probe_cells(vectors, slice(0, 2))
    while n_probed < len(centroids) and not pending.isEmpty():
        new_peers = probe_cells(pending, slice(n_probed, 2 * n_probed))
        round_best = new_peers.where("peer_rank = 1").selectExpr(
            "ticker", "similarity AS challenge"
        )
        kth_peers = top_k.where(F.col("peer_rank") == k).join(round_best, "ticker")
        converged = kth_peers.where(F.col("challenge") < F.col("similarity") - margin)
        pending = materialize(
            pending.join(converged, "ticker", "left_anti"), "unsettled"
        )
        top_k = materialize(_best(top_k.union(new_peers), k), "peers")
        n_probed = 2 * n_probed
    return top_k.select("ticker", "peer", "peer_rank", "similarity")


def _fit_centroids(vectors: DataFrame, n_cells: int, n_dates: int) -> np.ndarray:
    if n_cells < 2:
        return np.zeros((1, n_dates))
    kmeans = KMeans(k=n_cells, initMode="random", tol=0.02, seed=0)
    model = kmeans.fit(vectors.select(array_to_vector("vector").alias("features")))
    centroids = np.array(model.clusterCenters())
    return centroids / np.linalg.norm(centroids, axis=1, keepdims=True).clip(min=1e-12)


def _assign_candidate_cells(
    vectors: DataFrame, centroids: np.ndarray, k: int
) -> DataFrame:
    """Assign each candidate peer to its nearest ``cell``.

    Ties are broken by ascending ticker, so among funds with identical vectors only the first
    ``k + 1`` can ever be reported. The remaining duplicates are dropped.
    """

    @F.pandas_udf("int")
    def nearest_cell(batch: pd.Series) -> pd.Series:
        return pd.Series(
            [cells[0] for cells in _rank_cells_by_distance(batch, centroids)]
        )

    hashed = vectors.withColumn("shape", F.xxhash64("vector"))
    candidates = top_n_per_key(hashed, ["shape"], ["ticker"], k + 1, "copy")
    return candidates.select("ticker", "vector", nearest_cell("vector").alias("cell"))


def _assign_probe_cells(
    funds: DataFrame, centroids: np.ndarray, cell_ranks: slice
) -> DataFrame:
    """Add the ``cells`` each fund probes: the ``cell_ranks`` slice of all cells, nearest first."""

    @F.pandas_udf("array<int>")
    def cells_to_probe(batch: pd.Series) -> pd.Series:
        return pd.Series(
            [
                cells[cell_ranks].tolist()
                for cells in _rank_cells_by_distance(batch, centroids)
            ]
        )

    return funds.withColumn("cells", cells_to_probe("vector"))


def _compare_in_tiles(
    queries: DataFrame, candidates: DataFrame, k: int, tile_funds: int
) -> DataFrame:
    """Shard each cell's queries and candidates, and find the top peers per tile (shard pair)."""
    probes = queries.select("ticker", "vector", F.explode("cells").alias("cell"))

    def count_shards(df: DataFrame, axis: str) -> DataFrame:
        return df.groupBy("cell").agg(
            F.ceil(F.count("*") / tile_funds).alias(f"n_{axis}s")
        )

    grid = F.broadcast(
        count_shards(probes, "row").join(count_shards(candidates, "column"), "cell")
    )

    def group_by_tile(df: DataFrame, shard_axis: str, replica_axis: str) -> GroupedData:
        return (
            df.join(grid, "cell")
            .selectExpr(
                "ticker",
                "vector",
                "cell",
                f"pmod(xxhash64(ticker), n_{shard_axis}s) AS tile_{shard_axis}",
                f"explode(sequence(0L, n_{replica_axis}s - 1)) AS tile_{replica_axis}",
            )
            .groupBy("cell", "tile_row", "tile_column")
        )

    tiles = group_by_tile(probes, "row", "column").cogroup(
        group_by_tile(candidates, "column", "row")
    )
    return tiles.applyInPandas(
        lambda left, right: _top_k_similar(left, right, k), _PEER_SCHEMA
    )


def _rank_cells_by_distance(
    vectors: pd.Series, centroids: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield all cell indices for each vector, nearest first, in chunks of up to 256 vectors."""
    for chunk in np.array_split(np.stack(vectors), len(vectors) // 256 + 1):
        yield from np.argsort(-(chunk @ centroids.T), axis=1, kind="stable")


def _top_k_similar(
    queries: pd.DataFrame, candidates: pd.DataFrame, k: int
) -> pd.DataFrame:
    """Return the ``k + 1`` most similar candidates per query, since one may be a self-match."""
    if queries.empty or candidates.empty:
        return pd.DataFrame(columns=["ticker", "peer", "similarity"])
    candidates = candidates.sort_values("ticker")
    similarities = np.stack(queries["vector"]) @ np.stack(candidates["vector"]).T
    top_indices = np.argsort(-similarities, axis=1, kind="stable")[:, : k + 1]
    return pd.DataFrame(
        {
            "ticker": queries["ticker"].to_numpy().repeat(top_indices.shape[1]),
            "peer": candidates["ticker"].to_numpy()[top_indices.ravel()],
            "similarity": np.take_along_axis(similarities, top_indices, axis=1)
            .ravel()
            .clip(-1, 1),
        }
    )


def _best(pairs: DataFrame, k: int) -> DataFrame:
    non_self_pairs = pairs.where("ticker != peer")
    return top_n_per_key(
        non_self_pairs, ["ticker"], [F.desc("similarity"), "peer"], k, "peer_rank"
    )
