"""Fund co-movement, computed from per-fund arrays of log returns with one element per date.

Array length is bounded by the number of dates, regardless of the number of funds.
"""

import math

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundloom.functions.numbers import annualise_volatility
from fundloom.operators.keys import lookup_join
from fundloom.operators.rolling import global_date_window, ticker_window
from fundloom.sources.files import materialize

MIN_RETURNS = 60

# Approximate number of cells (pairs x dates) that a task correlates per batch.
TILE_CELLS = 2_000_000

# Up to this many dates, the date-by-date Gramian is small enough to decompose on the driver.
MAX_GRAMIAN_DATES = 2048


def aligned_returns(prices: DataFrame) -> DataFrame:
    """Build a date-aligned ``returns`` array per ticker, with its count, mean and variance.

    Dates without a log return are null. Tickers with no log returns are omitted.
    """
    all_dates = global_date_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    calendar = (
        prices.select("date")
        .distinct()
        .withColumns(
            {
                "slot": F.row_number().over(global_date_window()),
                "slots": F.count("*").over(all_dates),
            }
        )
    )
    gap_size = F.col("slot") - F.lag("slot", default=0).over(ticker_window()) - 1
    series = (
        prices.where(F.col("log_ret_1d").isNotNull())
        .join(F.broadcast(calendar), "date")
        .withColumn("skipped", gap_size)
        .groupBy("ticker")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(slot, skipped, log_ret_1d))) AS entries"
            ),
            F.expr("int(max(slots) - max(slot)) AS trailing"),
            F.count("*").alias("n_returns"),
            F.avg("log_ret_1d").alias("mean"),
            F.var_pop("log_ret_1d").alias("variance"),
        )
    )
    padded = F.expr(
        "flatten(transform(entries, e -> array_repeat(NULL, e.skipped) || array(e.log_ret_1d)))"
        " || array_repeat(double(NULL), trailing)"
    )
    return series.select(
        "ticker", padded.alias("returns"), "n_returns", "mean", "variance"
    )


def build_unit_vectors(prices: DataFrame, min_returns: int = MIN_RETURNS) -> DataFrame:
    """Materialize a unit ``vector`` for each ticker with enough returns and non-zero variance.

    Returns are mean-centred and missing dates are filled with 0, so a dot product gives the cosine
    similarity. The result also includes ``n_returns`` and the annualised ``volatility``.
    """
    scaled = "transform(returns, r -> coalesce(r - mean, 0) / sqrt(n_returns * variance)) AS vector"
    eligible = aligned_returns(prices).where(
        f"n_returns >= {min_returns} AND variance > 0"
    )
    volatility = annualise_volatility(
        F.expr("sqrt(variance * n_returns / (n_returns - 1))")
    )
    vectors = eligible.select(
        "ticker", "n_returns", volatility.alias("volatility"), F.expr(scaled)
    )
    return materialize(vectors, "vectors")


def with_return_correlation(
    pairs: DataFrame,
    prices: DataFrame,
    min_days: int = 20,
    tile_cells: int = TILE_CELLS,
) -> DataFrame:
    """Add the return correlation over common dates to distinct ``ticker_a``, ``ticker_b`` pairs.

    Pairs are partitioned into tiles, and each series is shuffled once per tile that needs it.
    Joining the series directly to the pairs would shuffle it once per pair.
    """
    pairs_per_tile = tile_cells // (prices.select("date").distinct().count() + 1) + 1
    tiled = _assign_tiles(materialize(pairs, "pairs"), pairs_per_tile)
    tickers = tiled.selectExpr(
        "tile AS for_tile", "explode(array(ticker_a, ticker_b)) AS ticker"
    )
    series = tickers.distinct().join(
        aligned_returns(prices).select("ticker", "returns"), "ticker"
    )

    def correlate_tile(
        pairs_pdf: pd.DataFrame, series_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        n_days, correlation = _correlate_pairs(pairs_pdf, series_pdf)
        correlation[n_days < min_days] = np.nan
        return pairs_pdf.drop(columns="tile").assign(
            n_days=n_days, correlation=correlation
        )

    schema = f"{pairs.schema.toDDL()}, n_days bigint, correlation double"
    cogrouped = tiled.groupBy("tile").cogroup(series.groupBy("for_tile"))
    return cogrouped.applyInPandas(correlate_tile, schema)


def first_principal_component(
    vectors: DataFrame, max_gramian_dates: int = MAX_GRAMIAN_DATES
) -> DataFrame:
    """Compute the first principal component's fund loadings and explained variance ratio.

    The fund-by-fund matrix is never built. It has the same largest eigenvalue as the date-by-date
    Gramian, and projecting the funds onto the Gramian's leading eigenvector gives the loadings.
    """
    eigenvector = _leading_eigenvector(vectors, max_gramian_dates)
    weights = F.from_json(F.lit(str(eigenvector)), "array<double>")
    products = F.zip_with("vector", weights, lambda value, weight: value * weight)
    projected = vectors.select(
        "ticker", F.aggregate(products, F.lit(0.0), F.try_add).alias("score")
    )
    score_stats = projected.selectExpr("count(*)", "sum(score)", "sum(score * score)")
    n_funds, score_sum, eigenvalue = score_stats.first()
    scale = np.copysign(eigenvalue**-0.5, score_sum) if n_funds else 0.0
    return projected.select(
        "ticker",
        (F.col("score") * float(scale)).alias("loading"),
        F.lit(eigenvalue / n_funds if n_funds else 0.0).alias("explained_share"),
    )


def _assign_tiles(pairs: DataFrame, pairs_per_tile: int) -> DataFrame:
    """Add a ``tile`` by hashing both tickers into a grid and salting oversized blocks."""
    dim = math.isqrt(pairs.count() // pairs_per_tile) + 1
    block_id = F.expr(
        f"pmod(xxhash64(ticker_a), {dim}) * {dim} + pmod(xxhash64(ticker_b), {dim})"
    )
    blocked = pairs.withColumn("square", block_id)
    splits = blocked.groupBy("square").agg(
        F.ceil(F.count("*") / pairs_per_tile).alias("n_parts")
    )
    tile = F.expr(
        f"square + {dim * dim} * pmod(xxhash64(ticker_a, ticker_b), n_parts) AS tile"
    )
    return lookup_join(blocked, splits, ["square"]).select(*pairs.columns, tile)


def _correlate_pairs(
    pairs_pdf: pd.DataFrame, series_pdf: pd.DataFrame
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pair's common date count and correlation (NaN if either series is constant)."""
    stacked = np.stack(series_pdf["returns"]) if len(series_pdf) else np.empty((0, 1))
    # A ticker without returns gets index -1, which selects the appended all-NaN row.
    returns = np.pad(stacked, [(0, 1), (0, 0)], constant_values=np.nan)
    tickers = pd.Index(series_pdf["ticker"])
    x, y = (
        returns[tickers.get_indexer(pairs_pdf[side])]
        for side in ("ticker_a", "ticker_b")
    )
    mask = ~np.isnan(x + y)
    n_days = mask.sum(axis=1)

    # Subtract the value on the first common date so that a constant series is exactly zero.
    first_idx = mask.argmax(axis=1, keepdims=True)
    x, y = (
        np.where(mask, arr - np.take_along_axis(arr, first_idx, axis=1), 0)
        for arr in (x, y)
    )

    def comoment(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.einsum("ij,ij->i", a, b) - a.sum(axis=1) * b.sum(axis=1) / n_days

    with np.errstate(invalid="ignore"):
        return n_days, (comoment(x, y) / np.sqrt(comoment(x, x) * comoment(y, y))).clip(
            -1, 1
        )


def _leading_eigenvector(vectors: DataFrame, max_gramian_dates: int) -> list[float]:
    if vectors.isEmpty():
        return []
    rows = vectors.select(array_to_vector("vector").alias("row"))
    matrix = RowMatrix(MLUtils.convertVectorColumnsFromML(rows))
    if matrix.numCols() <= max_gramian_dates:
        return (
            np.linalg.eigh(matrix.computeGramianMatrix().toArray())
            .eigenvectors[:, -1]
            .tolist()
        )
    # Requesting several vectors widens the Lanczos basis, so close eigenvalues still converge.
    return matrix.computeSVD(min(10, matrix.numCols())).V.toArray()[:, 0].tolist()
