"""Test approximate and linear algebra results against brute-force references."""

import logging

import numpy as np
import pandas as pd
import pytest

from fundloom.operators.comovement import first_principal_component, build_unit_vectors
from fundloom.operators.coverage import estimate_distinct_links, build_link_sketches
from fundloom.operators.neighbours import find_nearest_peers
from fundloom.plans.inputs import InputTables
from fundloom.plans.market_reports import (
    approx_similar_funds,
    market_factor,
    minimum_variance_portfolio,
)
from fundloom.plans.price_reports import approx_return_quantiles
from fundloom.sources.tables import create_local_table
from tests.support import run_reference_sql, to_sorted_tuples, values


def exact_vectors(data_dir) -> pd.DataFrame:
    prices = run_reference_sql(data_dir, "return_features").to_pandas()
    returns = prices.pivot(index="ticker", columns="date", values="log_ret_1d")
    returns = returns[(returns.count(axis=1) >= 60) & (returns.nunique(axis=1) > 1)]
    centred = returns.sub(returns.mean(axis=1), axis=0).fillna(0)
    return centred.div(np.linalg.norm(centred, axis=1), axis=0)


def assert_valid_peers(result: pd.DataFrame, vectors: pd.DataFrame) -> None:
    cosines = vectors.to_numpy() @ vectors.to_numpy().T
    np.fill_diagonal(cosines, -np.inf)
    num_peers = min(5, len(vectors) - 1)
    result = result.sort_values(
        ["ticker", "similarity", "peer"], ascending=[True, False, True]
    )
    rows, columns = (
        vectors.index.get_indexer(result[side]) for side in ("ticker", "peer")
    )
    assert result["peer_rank"].tolist() == list(range(1, num_peers + 1)) * len(vectors)
    assert not result.duplicated(["ticker", "peer"]).any()
    np.testing.assert_allclose(result["similarity"], cosines[rows, columns], atol=1e-12)
    assert (
        np.mean(result["similarity"] >= np.sort(cosines)[rows, -num_peers] - 1e-9)
        >= 0.9
    )


def search(spark, matrix, **options):
    vectors = pd.DataFrame(
        matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    ).rename(index=str)
    rows = zip(vectors.index, vectors.to_numpy())
    vectors_df = create_local_table(spark, rows, "ticker string, vector array<double>")
    return find_nearest_peers(vectors_df, **options).toArrow().to_pandas(), vectors


def test_similar_funds_have_exact_similarities_and_high_recall(spark, data_dir):
    assert_valid_peers(
        approx_similar_funds(spark, data_dir).toArrow().to_pandas(),
        exact_vectors(data_dir),
    )


@pytest.mark.parametrize("shape", ["clustered", "noise", "a third are copies"])
def test_recall_is_high_across_data_distributions(spark, shape):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(1200, 80))
    if shape == "clustered":
        matrix += rng.normal(size=(25, 80))[rng.integers(25, size=1200)]
    elif shape == "a third are copies":
        matrix[:400] = matrix[0]
    tile_funds = 40 if shape == "clustered" else 500
    assert_valid_peers(*search(spark, matrix, cell_funds=30, tile_funds=tile_funds))


def test_search_depth_adapts_per_fund(spark, caplog):
    caplog.set_level(logging.INFO, "fundloom")
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(1200, 80))
    matrix[:1100] += 2 * rng.normal(size=(25, 80))[rng.integers(25, size=1100)]
    result, vectors = search(spark, matrix, cell_funds=30)
    assert_valid_peers(result, vectors)
    active_fund_counts = [
        record.args[0] for record in caplog.records if "search" in record.msg
    ]
    assert active_fund_counts[0] == 1200 and 0 < active_fund_counts[-1] <= 100

    outliers = result[result["ticker"].astype(int) >= 1100]
    fifth_best = np.sort(vectors.loc[outliers["ticker"]] @ vectors.T, axis=1)[:, -6]
    assert np.mean(outliers["similarity"] >= fifth_best - 1e-9) >= 0.9


@pytest.mark.parametrize("shrinkage", [0.9, 0.0])
def test_minimum_variance_portfolio_is_optimal(spark, data_dir, shrinkage):
    result = (
        minimum_variance_portfolio(spark, data_dir, shrinkage=shrinkage)
        .toArrow()
        .to_pandas()
    )
    result = result.set_index("ticker").sort_index()
    vectors = exact_vectors(data_dir)
    prices = run_reference_sql(data_dir, "return_features").to_pandas()
    returns = prices.groupby("ticker")["log_ret_1d"]
    volatility = (returns.std() * 252**0.5)[vectors.index].to_numpy()
    correlation = shrinkage * (vectors @ vectors.T) + (1 - shrinkage) * np.eye(
        len(vectors)
    )
    covariance = (correlation * np.outer(volatility, volatility)) @ result["weight"]
    variance = covariance @ result["weight"]
    assert result["n_returns"].equals(returns.count()[vectors.index])
    assert result["weight"].min() >= 0 and result["weight"].sum() == pytest.approx(1)
    np.testing.assert_allclose(result["volatility"], volatility)
    np.testing.assert_allclose(result["portfolio_cov"], covariance)
    np.testing.assert_allclose(result["portfolio_vol"], variance**0.5)
    assert covariance.min() >= 0.999999 * variance


def test_empty_input_returns_empty_portfolio(spark, empty_dir):
    assert minimum_variance_portfolio(spark, empty_dir).count() == 0


@pytest.mark.parametrize(
    "matrix", [[[1, 0], [-1, 0]], [[1, 1]] * 3, [[1, n] for n in range(7)]]
)
def test_small_universe_returns_available_peers(spark, matrix):
    assert_valid_peers(*search(spark, np.array(matrix, float)))


@pytest.mark.parametrize("max_gramian_dates", [2048, 0], ids=["gramian", "lanczos"])
def test_first_principal_component_is_leading_eigenvector(
    spark, data_dir, max_gramian_dates
):
    vectors = exact_vectors(data_dir)
    eigenvalues, eigenvectors = np.linalg.eigh(vectors @ vectors.T)
    expected = eigenvectors[:, -1] * np.sign(eigenvectors[:, -1].sum())
    factor_df = first_principal_component(
        build_unit_vectors(InputTables(spark, data_dir).prices()), max_gramian_dates
    )
    result = factor_df.toArrow().to_pandas().set_index("ticker").sort_index()
    assert result.index.equals(vectors.index)
    np.testing.assert_allclose(result["loading"], expected, atol=1e-8)
    np.testing.assert_allclose(
        result["explained_share"], eigenvalues[-1] / len(vectors)
    )


def test_approx_quantiles_are_observed_returns_within_rank_error_bound(spark, data_dir):
    prices = (
        run_reference_sql(data_dir, "return_features")
        .to_pandas()
        .dropna(subset="ret_1d")
    )
    prices_by_month = dict(
        list(prices.groupby(prices["date"].map(lambda date: date.replace(day=1))))
    )
    estimates = to_sorted_tuples(approx_return_quantiles(spark, data_dir))
    assert len(estimates) == 7 * len(prices_by_month)
    for month, percentile, count, estimate in estimates:
        ranks = (
            np.flatnonzero(np.sort(prices_by_month[month]["ret_1d"]) == estimate) + 1
        )
        assert count == len(prices_by_month[month])
        assert np.abs(ranks - count * percentile / 100).min() <= count / 1000 + 1


def test_merges_large_overlapping_sketches(spark):
    hits_df = spark.range(600_000).selectExpr(
        "string(id div 200000) AS ticker",
        "string(id % 300000) AS link",
        "now() AS fetched_at",
    )
    overall_df = estimate_distinct_links(build_link_sketches(hits_df)).where(
        "grain = 'all'"
    )
    assert values(overall_df, "n_links") == [pytest.approx(300_000, rel=0.03)]


@pytest.mark.parametrize(
    "job", [approx_similar_funds, market_factor, approx_return_quantiles]
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
