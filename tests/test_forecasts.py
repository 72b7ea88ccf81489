"""Tests for the forecasting and clustering models. Forecasts are evaluated on holdout data."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, create_df, run_sql, sample_data_dir, tuples
from tidemark.operators import forecasting, segments
from tidemark.plans import forecasts, forecasts_sql
from tidemark.plans.forecasts import HOLDOUT_START
from tidemark.sources.inputs import read_panel


def perturb_prices_from(panel, start_date):
    factor = F.when(F.col("date") >= start_date, 1 + F.dayofmonth("date")).otherwise(1)
    return panel.withColumn("price", F.col("price") * factor)


def test_backtest_covers_every_holdout_return(spark, data_dir):
    result = forecasts.price_forecast_backtest(spark, data_dir).toArrow()
    assert_same_rows(
        result.drop_columns("forecast_price"),
        run_sql(forecasts_sql.BACKTEST_DAYS, data_dir),
    )
    assert np.isfinite(np.log(result["forecast_price"].to_numpy())).all()


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_backtest_beats_naive_baseline(spark, scale):
    result = (
        forecasts.price_forecast_backtest(spark, sample_data_dir(scale))
        .toArrow()
        .to_pandas()
    )
    model_mae, naive_mae = (
        np.log(
            result[["forecast_price", "previous_price"]].div(
                result.actual_price, axis=0
            )
        )
        .abs()
        .mean()
    )
    assert model_mae < 0.99 * naive_mae


def test_backtest_has_no_lookahead_bias(spark, awkward):
    panel = read_panel(spark, awkward)
    cutoff = date(2024, 1, 20)
    baseline_df, perturbed_df = (
        forecasting.backtest_next_day(prices, HOLDOUT_START)
        .where(F.col("date") <= cutoff)
        .drop("actual_price")
        for prices in (panel, perturb_prices_from(panel, cutoff))
    )
    assert_same_rows(baseline_df, perturbed_df)


def test_every_priced_coin_has_thirty_valid_prediction_intervals(spark, data_dir):
    result = forecasts.price_forecast_ahead(spark, data_dir).toArrow()
    assert_same_rows(
        result.select(["asset", "date"]), run_sql(forecasts_sql.FORECAST_DAYS, data_dir)
    )
    for lower, forecast, upper in tuples(
        result.select(["lower_price", "forecast_price", "upper_price"])
    ):
        assert 0 < lower <= forecast <= upper < np.inf


def test_prediction_interval_coverage_is_near_nominal(spark):
    panel = read_panel(spark, sample_data_dir("sf0.1"))
    as_of = date(2024, 1, 31)
    forecast_df = forecasting.forecast_prices(
        forecasting.choose_price_models(panel.where(F.col("date") <= as_of)), as_of
    )
    in_interval = F.col("price").between(
        F.col("lower_price") * (1 - 1e-9), F.col("upper_price") * (1 + 1e-9)
    )
    [(coverage,)] = tuples(
        forecast_df.join(panel.where("price > 0"), ["asset", "date"]).agg(
            F.avg(in_interval.cast("int"))
        )
    )
    assert 0.9 < coverage < 0.99


def test_selects_generating_model_and_forecast_matches_simulation(spark):
    params_by_model = {
        "random_walk": (0, 0, 0),
        "drift": (0.02, 0, 0),
        "momentum": (0, 0.5, 0),
        "mean_reverting": (0.3, 0, -0.3),
    }
    rng = np.random.default_rng(2)
    rows = []
    start = date(2023, 1, 1)
    for name, (drift, momentum, reversion) in params_by_model.items():
        log_price, log_return = 1.0, 0.0
        for day in range(400):
            log_return = (
                drift
                + momentum * log_return
                + reversion * log_price
                + rng.normal(0, 0.03)
            )
            log_price += log_return
            rows.append((name, start + timedelta(days=day), float(np.exp(log_price))))
    models = forecasting.choose_price_models(
        create_df(spark, rows, "asset string, date date, price double")
    )
    last_day_df = forecasting.forecast_prices(models, rows[-1][1]).where(
        "horizon_days = 30"
    )

    for coin in models.join(last_day_df.drop("model"), "asset").collect():
        assert coin.model == coin.asset
        log_prices = np.full(20_000, coin.last_level)
        log_returns = coin.last_return
        for _ in range(30):
            shocks = rng.normal(0, coin.error**0.5, len(log_prices))
            log_returns = (
                coin.drift
                + coin.momentum * log_returns
                + coin.reversion * log_prices
                + shocks
            )
            log_prices = log_prices + log_returns
        simulated = np.quantile(log_prices, [0.025, 0.5, 0.975])
        assert np.log(
            [coin.lower_price, coin.forecast_price, coin.upper_price]
        ) == pytest.approx(simulated, abs=0.02)


def test_short_history_uses_market_error_variance(spark):
    start = date(2024, 1, 1)
    log_prices = np.random.default_rng(3).normal(0, 0.004, size=(3, 300)).cumsum(axis=1)
    rows = [
        (f"c{coin}", start + timedelta(days=day), np.exp(log_price))
        for (coin, day), log_price in np.ndenumerate(log_prices)
    ]
    panel = create_df(
        spark, [*rows, ("new", start, 1.0)], "asset string, date date, price double"
    )
    new_coin = forecasting.choose_price_models(panel).where("asset = 'new'").first()
    assert (new_coin.model, new_coin.error**0.5) == (
        "random_walk",
        pytest.approx(0.004, rel=0.15),
    )


def test_volatility_forecasts_are_not_capped(spark):
    days = [date(2023, 6, 1) + timedelta(days=day) for day in range(260)]
    panel = create_df(
        spark,
        [("wild", day, 2.0**day.day) for day in days],
        "asset string, date date, price double",
    )
    result = tuples(forecasting.forecast_monthly_volatility(panel, HOLDOUT_START))
    assert [predicted for *_, predicted in result] == [pytest.approx(3, abs=0.2)] * 2


def test_kmeans_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(segments, "_MAX_ITERATIONS", 1)
    monkeypatch.setattr(segments, "_MAX_STARTS", 1)
    with pytest.raises(RuntimeError, match="did not settle"):
        segments.assign_kmeans_segments(
            spark.range(100).selectExpr("double(id) AS x"), ["x"], 4
        )


def test_volatility_is_predicted_for_every_observed_month(spark, data_dir):
    result = forecasts.volatility_forecast(spark, data_dir).toArrow()
    assert_same_rows(
        result.drop_columns("predicted_volatility"),
        run_sql(forecasts_sql.PREDICTED_MONTHS, data_dir),
    )
    assert all(
        0 <= predicted < np.inf
        for predicted in result["predicted_volatility"].to_pylist()
    )


def test_volatility_model_beats_median_baseline(spark):
    data_dir = sample_data_dir("sf0.1")
    result = forecasts.volatility_forecast(spark, data_dir).toArrow().to_pandas()
    [(median,)] = tuples(run_sql(forecasts_sql.MEDIAN_TRAINING_VOLATILITY, data_dir))
    errors = [
        (result.actual_volatility - pred).abs().mean()
        for pred in (result.predicted_volatility, median)
    ]
    assert errors[0] < 0.9 * errors[1]


def test_volatility_model_has_no_lookahead_bias(spark, awkward):
    panel = read_panel(spark, awkward)
    baseline_df, perturbed_df = (
        forecasting.forecast_monthly_volatility(prices, HOLDOUT_START).where(
            F.col("month_start") == HOLDOUT_START
        )
        for prices in (panel, perturb_prices_from(panel, HOLDOUT_START))
    )
    assert_same_rows(
        baseline_df.drop("actual_volatility"), perturbed_df.drop("actual_volatility")
    )


def test_coins_are_assigned_to_nearest_of_four_centroids(spark, data_dir):
    result = forecasts.coin_risk_clusters(spark, data_dir).toArrow()
    assert_same_rows(
        result.drop_columns("segment"), run_sql(forecasts_sql.RISK_PROFILES, data_dir)
    )
    if result.num_rows:
        coins = result.to_pandas()
        features = coins[list(segments.PROFILE_FEATURES)]
        standardized = (features - features.mean()) / features.std(ddof=0)
        centroids = standardized.groupby(coins.segment).mean()
        assert list(centroids.index) == [0, 1, 2, 3]
        nearest = np.linalg.norm(
            standardized.to_numpy()[:, None] - centroids.to_numpy(), axis=2
        ).argmin(axis=1)
        assert (nearest == coins.segment).mean() >= 0.99


@pytest.mark.parametrize(
    "values", [[3.0] * 5, [1.0, 1.0, 2.0], [0.0] * 50 + [1e-3, 2e-3, 900.0]]
)
def test_up_to_k_distinct_points_get_separate_segments(spark, values):
    df = create_df(
        spark, [(value, 0.1) for value in values], "x double, constant double"
    )
    assignments = set(
        tuples(
            segments.assign_kmeans_segments(df, ["x", "constant"], 4).select(
                "x", "segment"
            )
        )
    )
    assert (
        len(assignments)
        == len({segment for _, segment in assignments})
        == len(set(values))
    )
