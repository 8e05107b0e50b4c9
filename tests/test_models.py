"""Validate fitted models against brute-force fits, optimality conditions and held-out accuracy."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from fundloom.models.forward_returns import DIRECTION_INPUTS, RETURN_INPUTS
from fundloom.models.linear import fit_logistic, fit_non_negative_lad
from fundloom.models.regimes import (
    REGIME_FEATURES,
    fit_centroids,
    within_cluster_share,
    with_regime,
)
from fundloom.plans import model_jobs
from fundloom.sources.outputs import OutputStore
from fundloom.sources.tables import create_local_table
from tests.support import (
    assert_same_rows,
    make_bar_rows,
    date_at,
    run_reference_sql,
    run_sql,
    to_sorted_tuples,
    write_tables,
)

KEY_COLUMNS = ["ticker", "date"]


def to_sorted_pandas(table) -> pd.DataFrame:
    return table.to_pandas(date_as_object=False).sort_values(
        KEY_COLUMNS, ignore_index=True
    )


def load_model_panel(data_dir, feature_cols, horizon) -> pd.DataFrame:
    panel = to_sorted_pandas(run_reference_sql(data_dir, "price_sentiment_panel"))
    panel = panel.assign(
        one=1.0, known_on=panel.groupby("ticker")["date"].shift(-horizon)
    )
    return panel.fillna({"net_sentiment": 0}).dropna(subset=list(feature_cols))


def logistic_gradient(design_matrix, labels, coefficients):
    probabilities = np.exp(-np.logaddexp(0, -design_matrix @ coefficients))
    return design_matrix.T @ (probabilities - labels) + [0, *coefficients[1:]]


def test_walk_forward_predictions_match_monthly_ridge_fits(spark, data_dir, store):
    panel = load_model_panel(data_dir, RETURN_INPUTS, 5)
    design_cols = ["one", *RETURN_INPUTS]
    monthly_predictions = []
    for month, month_rows in panel.groupby(panel["date"].dt.to_period("M")):
        train = panel[panel["known_on"] < month.start_time].dropna(subset="ret_fwd_5d")
        if len(train) >= 100:
            design_matrix = np.vstack([train[design_cols], np.eye(7)[1:]])
            coefficients = np.linalg.lstsq(
                design_matrix, [*train["ret_fwd_5d"], *[0] * 6]
            )[0]
            monthly_predictions.append(
                month_rows.assign(
                    n_train=len(train), predicted=month_rows[design_cols] @ coefficients
                )
            )

    result = to_sorted_pandas(
        model_jobs.walk_forward_return_model(spark, data_dir, store=store).toArrow()
    )
    expected = pd.concat(monthly_predictions).sort_values(
        KEY_COLUMNS, ignore_index=True
    )[result.columns]
    pd.testing.assert_frame_equal(result, expected, rtol=1e-8, atol=1e-11)
    assert OutputStore(spark, store)["return_models"].read().count() == len(
        monthly_predictions
    )


def test_direction_model_converges_and_predicts_with_stored_coefficients(
    spark, data_dir, store
):
    result = to_sorted_pandas(
        model_jobs.direction_classifier(spark, data_dir, store=store).toArrow()
    )
    coefficients = np.array(OutputStore(spark, store)["direction_model"].read().first())
    panel = load_model_panel(data_dir, DIRECTION_INPUTS, 1)
    design_cols = ["one", *DIRECTION_INPUTS]
    train = panel[panel["known_on"] < "2024-10-01"].dropna(subset="ret_fwd_1d")
    gradient = logistic_gradient(
        train[design_cols].to_numpy(), train["ret_fwd_1d"] > 0, coefficients
    )
    assert np.abs(gradient).max() < 1e-7

    holdout = panel[panel["date"] >= "2024-10-01"]
    np.testing.assert_array_equal(result[KEY_COLUMNS], holdout[KEY_COLUMNS])
    np.testing.assert_array_equal(
        result["went_up"], np.heaviside(holdout["ret_fwd_1d"], 0)
    )
    np.testing.assert_allclose(
        result["p_up"], 1 / (1 + np.exp(-holdout[design_cols] @ coefficients))
    )


@pytest.mark.parametrize("outliers", [{1e7: 1, -1e5: 0}, {1e10: 1}, {1e7: 0}])
def test_logistic_fit_converges_with_separable_classes_and_outliers(spark, outliers):
    labels = {float(x): int(x > 0) for x in range(-20, 21)} | outliers
    rows = [(1.0, x, label) for x, label in labels.items()]
    coefficients = fit_logistic(
        create_local_table(spark, rows, "one double, x double, y int"), ["x"], "y"
    )
    samples = np.array(rows)
    assert (
        np.abs(logistic_gradient(samples[:, :2], samples[:, 2], coefficients)).max()
        < 1e-7
    )


def test_direction_classifier_returns_no_rows_for_single_class(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, daily_bars=make_bar_rows("A", [1.0 + n for n in range(300)])
    )
    assert model_jobs.direction_classifier(spark, data_dir).collect() == []


def reference_garch(returns, alpha, beta):
    long_run_variance = np.mean(returns**2)
    variance, log_likelihood = long_run_variance, 0
    for ret in returns:
        log_likelihood = log_likelihood - (np.log(variance) + ret**2 / variance) / 2
        variance = (
            long_run_variance * (1 - alpha - beta) + alpha * ret**2 + beta * variance
        )
    return log_likelihood, np.sqrt(252 * variance)


def test_garch_likelihood_is_at_least_grid_search_maximum(spark, data_dir):
    returns = to_sorted_pandas(run_reference_sql(data_dir, "return_features")).dropna(
        subset="log_ret_1d"
    )
    returns_by_ticker = {
        t: r.to_numpy()
        for t, r in returns.groupby("ticker")["log_ret_1d"]
        if len(r) >= 100
    }
    param_grid = np.array([(a, b) for a in range(100) for b in range(100 - a)]).T / 100
    fits = to_sorted_tuples(model_jobs.garch_volatility(spark, data_dir))
    assert [fit[0] for fit in fits] == [
        ticker for ticker in returns_by_ticker if returns_by_ticker[ticker].any()
    ]
    for ticker, n_returns, alpha, beta, log_likelihood, next_vol in fits:
        assert n_returns == len(returns_by_ticker[ticker])
        assert min(alpha, beta) >= 0 and alpha + beta <= 0.99
        assert (log_likelihood, next_vol) == approx(
            reference_garch(returns_by_ticker[ticker], alpha, beta), rel=1e-9
        )
        assert (
            log_likelihood
            >= reference_garch(returns_by_ticker[ticker], *param_grid)[0].max() - 1e-6
        )


def test_volatility_forecast_beats_persistence_baseline(spark, sample_dir, store):
    result = to_sorted_pandas(
        model_jobs.volatility_forecast(spark, sample_dir, store=store).toArrow()
    )
    features = to_sorted_pandas(
        run_reference_sql(sample_dir, "build_technical_features")
    )
    features["realised"] = features.groupby("ticker")["vol_20d"].shift(-20)
    holdout = features[features["date"] >= "2024-07-01"].dropna(
        subset="vol_60d", ignore_index=True
    )
    observed_cols = [*KEY_COLUMNS, "vol_20d", "realised"]
    pd.testing.assert_frame_equal(result[observed_cols], holdout[observed_cols])

    mae = result[["forecast", "vol_20d"]].sub(result["realised"], axis=0).abs().mean()
    assert (result["forecast"] >= 0).all()
    assert mae["forecast"] < mae["vol_20d"]
    assert OutputStore(spark, store)["volatility_errors"].read().first()[1:] == approx(
        tuple(mae)
    )


def test_volatility_forecast_has_no_lookahead_bias(spark, awkward_dir, tmp_path):
    cutoff_filter = "date < '2024-09-01'"
    bars = run_sql(awkward_dir, f"FROM daily_bars WHERE {cutoff_filter}").to_pylist()
    truncated_dir = write_tables(tmp_path, daily_bars=bars)
    assert_same_rows(
        model_jobs.volatility_forecast(spark, truncated_dir).drop("realised"),
        model_jobs.volatility_forecast(spark, awkward_dir)
        .where(cutoff_filter)
        .drop("realised"),
    )


def test_regime_clusters_are_compact_converged_and_ordered_by_volatility(
    spark, data_dir
):
    result = to_sorted_pandas(model_jobs.risk_regimes(spark, data_dir).toArrow())
    features = to_sorted_pandas(run_reference_sql(data_dir, "build_technical_features"))
    unscaled = features.loc[
        features["adj_close"] > 0, list(REGIME_FEATURES.values())
    ].dropna()
    points = result[list(REGIME_FEATURES)].to_numpy()
    np.testing.assert_allclose(
        points, (unscaled - unscaled.mean()) / unscaled.std(ddof=0), atol=1e-9
    )

    centroids = result.groupby("regime")[list(REGIME_FEATURES)].mean()
    sq_distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[result.index, result["regime"]]
    assert (
        centroids.index.tolist() == [0, 1, 2, 3]
        and centroids["z_vol"].is_monotonic_increasing
    )
    assert np.mean(assigned_sq_distances == sq_distances.min(axis=1)) >= 0.99
    assert assigned_sq_distances.sum() <= (points**2).sum() / 2


@pytest.mark.parametrize("levels", [[0.0], [-1.0, 1.0], [0.0, 1e-3, 2e-3, 50.0]])
def test_few_distinct_points_get_separate_regimes(spark, levels):
    rows = [(0.0, level, 0.0) for level in levels + levels[:1] * 500]
    points_df = create_local_table(
        spark, rows, "z_mom double, z_vol double, z_dd double"
    )
    regimes_df = with_regime(points_df, fit_centroids(points_df)).distinct()
    assert to_sorted_tuples(regimes_df, "regime", "z_vol") == list(enumerate(levels))


def test_flags_within_cluster_variance_share_above_half(spark):
    samples = np.random.default_rng(0).normal(size=(600, 3))
    points_df = create_local_table(
        spark, samples / samples.std(axis=0), "z_mom double, z_vol double, z_dd double"
    )
    share, above_half = within_cluster_share(
        with_regime(points_df, fit_centroids(points_df))
    ).first()
    assert 0.5 < share < 0.54 and above_half


def test_lad_fit_minimises_absolute_error(spark):
    rng = np.random.default_rng(0)
    targets = rng.lognormal(1, 2, 501)
    train_df = create_local_table(
        spark, [(1.0, target) for target in targets], "x double, y double"
    )
    (weight,) = fit_non_negative_lad(train_df, ["x"], "y")
    assert np.abs(targets - weight).sum() == approx(
        np.abs(targets - np.median(targets)).sum(), 1e-4
    )


def test_sentiment_classifier_is_accurate_on_holdout(spark, sample_dir):
    result = (
        model_jobs.train_sentiment_classifier(spark, sample_dir).toArrow().to_pandas()
    )
    labeled = result.dropna(subset="label")
    assert np.mean(labeled["predicted"] == labeled["label"]) >= 0.85


def test_sentiment_classifier_scores_exactly_the_holdout_rows(spark, data_dir):
    result = (
        model_jobs.train_sentiment_classifier(spark, data_dir).toArrow().to_pandas()
    )
    train_filter = "label IN (-1, 0, 1) AND published_on < '2025-01-01'"
    holdout = run_sql(
        data_dir, f"FROM labeled_headlines WHERE ({train_filter}) IS NOT TRUE"
    )
    probabilities = result[["p_negative", "p_neutral", "p_positive"]].to_numpy()
    assert sorted(result["headline_id"]) == sorted(holdout["headline_id"].to_pylist())
    np.testing.assert_allclose(probabilities.sum(axis=1), 1)
    np.testing.assert_array_equal(result["predicted"], probabilities.argmax(axis=1) - 1)


def test_holdout_labels_do_not_leak_and_blank_text_is_neutral(spark, tmp_path):
    holdout_date = dt.date(2025, 1, 1)
    rows = [
        (date_at(0), "fine", 1),
        (date_at(0), "grim", -1),
        (holdout_date, " ", 1),
        *[(holdout_date, "Fine!", -1)] * 3,
    ]
    headlines = [
        (n, date, title, None, label) for n, (date, title, label) in enumerate(rows)
    ]
    data_dir = write_tables(tmp_path, labeled_headlines=headlines)
    blank_row, *text_rows = to_sorted_tuples(
        model_jobs.train_sentiment_classifier(spark, data_dir)
    )
    assert blank_row == (2, 1, 0, 0.0, 1.0, 0.0)
    assert len({row[2:] for row in text_rows}) == 1 and text_rows[0][2] == 1


@pytest.mark.parametrize(
    "job",
    [
        model_jobs.train_sentiment_classifier,
        model_jobs.walk_forward_return_model,
        model_jobs.direction_classifier,
        model_jobs.volatility_forecast,
        model_jobs.garch_volatility,
        model_jobs.risk_regimes,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
