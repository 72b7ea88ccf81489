"""Tests for the metric layer, using a panel small enough to verify by hand."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import pytest
from pytest import approx

from tests.support import (
    assert_same_rows,
    create_df,
    approx_value,
    sorted_tuples,
    tuples,
)
from tidemark.functions.periods import GRAINS
from tidemark.metrics import (
    COIN_METRICS,
    MARKET_METRICS,
    Basis,
    Fill,
    Market,
    TimeRange,
    coin_metrics,
    query_metrics,
)
from tidemark.operators.calendars import time_spine
from tidemark.plans.coin_reports import moving_average_daily
from tidemark.plans.market_reports import metric_query, volatility_report
from tidemark.sources.inputs import read_table
from tidemark.sources.schemas import ORDERED_COINS_SCHEMA

PANEL_SCHEMA = "asset string, date date, symbol string, name string, price double, market_cap double"
PRICES = {
    "alpha": {1: 10, 2: 20, 7: 30, 8: 40, 14: 100},
    "beta": dict.fromkeys([1, 2, 7, 8, 14], 5),
    # The anchor coin (alpha) has no row for January 3.
    "gamma": {3: 99, 7: 8, 8: 4, 14: 3},
}
BY_WEEK = ["metric_time__week"]


def january(day):
    return date(2024, 1, day)


@pytest.fixture(scope="module")
def market(spark):
    rows = [
        (
            asset,
            january(day),
            asset[0] if day < 8 else asset[0].upper(),
            None,
            float(price),
            100.0 * price,
        )
        for asset, prices in PRICES.items()
        for day, price in prices.items()
    ]
    return Market.anchored(
        create_df(spark, rows, PANEL_SCHEMA),
        create_df(spark, zip(PRICES, (3, 5, 9)), ORDERED_COINS_SCHEMA),
    )


def test_metric_definitions_match_catalog(spark, sample):
    scopes = dict.fromkeys(COIN_METRICS, "coin") | dict.fromkeys(
        MARKET_METRICS, "market"
    )
    assert (
        dict(
            tuples(
                read_table(spark, sample, "metric_catalog").select(
                    "metric", "metric_scope"
                )
            )
        )
        == scopes
    )


def test_weekly_coin_metrics(market):
    metrics = [
        "average_price_usd",
        "price_variance",
        "first_price_usd",
        "last_price_usd",
        "price_growth_rate",
    ]
    assert sorted_tuples(
        coin_metrics(market, metrics, "week", Fill.SPAN).select(
            "asset", "period", *metrics
        )
    ) == [
        ("alpha", january(1), 20, approx(200 / 3), 10, 20, 100),
        ("alpha", january(8), 70, 900, 25, 40, 60),
        ("beta", january(1), 5, 0, 5, 5, 0),
        ("beta", january(8), 5, 0, 5, 5, 0),
        ("gamma", january(1), 8, 0, 0, 8, 0),
        ("gamma", january(8), 3.5, 0.25, 6, 5, approx(-100 / 6)),
    ]


def test_min_includes_zero_but_argmin_excludes_it(market):
    metrics = ["min_price_volatility_all_coins", "coin_with_min_price_volatility"]
    result = query_metrics(market, metrics, BY_WEEK)
    assert sorted_tuples(result) == [(january(1), 0, "alpha"), (january(8), 0, "gamma")]


def test_time_spine_adds_empty_periods_where_all_coins_tie(spark, market):
    spine = TimeRange.of_spine(
        time_spine(spark, january(14), days_back=13, days_ahead=7)
    )
    metrics = [
        "coin_with_max_price_growth_rate",
        "coin_with_min_price_growth_rate",
        "max_price_all_coins",
    ]
    result = query_metrics(
        market, metrics, BY_WEEK, order_by=["-metric_time"], limit=2.9, time_range=spine
    )
    assert tuples(result) == [
        (january(15), "alpha", None, None),
        (january(8), "alpha", "gamma", 70),
    ]


def test_moving_average_window_uses_calendar_days(market):
    time_range = TimeRange(january(2), january(21))
    result = query_metrics(
        market,
        ["alpha_price_moving_average_7d"],
        ["metric_time"],
        time_range=time_range,
    )
    assert [mean for _, mean in sorted_tuples(result)] == [15] * 5 + [20, 30] + [
        35
    ] * 5 + [70] + [100] * 6 + [None]


def test_moving_average_metric_matches_daily_job(spark, awkward):
    metrics_df = coin_metrics(
        Market.read(spark, awkward), ["price_moving_average_7d"], "day", Fill.SPAN
    )
    expected = {
        (asset, day): mean
        for asset, day, mean, _ in tuples(moving_average_daily(spark, awkward))
    }
    for asset, day, mean in tuples(
        metrics_df.select("asset", "period", "price_moving_average_7d")
    ):
        assert mean == approx_value(expected.get((asset, day)), 1e-12)


def test_growth_rate_on_observed_basis(market):
    metrics = ["alpha_price_growth_rate", "gamma_price_growth_rate"]
    result = query_metrics(market, metrics, BY_WEEK, basis=Basis.OBSERVED)
    assert sorted_tuples(result) == [(january(1), 200, 0), (january(8), 150, -25)]


def test_anchor_coin_determines_included_dates(market):
    metrics = ["alpha_average_price_usd", "gamma_average_price_usd"]
    assert tuples(query_metrics(market, metrics)) == [(40, 5)]
    assert tuples(
        query_metrics(Market.on_all_dates(market.panel, market.universe), metrics)
    ) == [(40, 28.5)]
    gamma_anchored = Market.anchored(market.panel, market.universe, "gamma")
    assert tuples(query_metrics(gamma_anchored, metrics)) == [(approx(170 / 3), 28.5)]


def test_filter_does_not_change_calendar(market):
    assert tuples(
        query_metrics(market, ["max_price_all_coins"], where="price < 5")
    ) == [(3.5,)]


def test_growth_is_zero_without_time_dimension(market):
    metrics = ["alpha_first_price_usd", "alpha_last_price_usd", "max_price_growth_rate"]
    assert tuples(query_metrics(market, metrics, order_by=["-metric_time"])) == [
        (40, 40, 0)
    ]


def test_grouping_by_labels_and_nested_grains(market):
    group_by = ["symbol", "name", "metric_time__year", "metric_time__month"]
    result = query_metrics(
        market, ["alpha_last_price_usd"], group_by, order_by=["-alpha_last_price_usd"]
    )
    assert result.columns == [*group_by, "alpha_last_price_usd"]
    assert tuples(result) == [
        ("A", None, january(1), january(1), 70),
        ("a", None, january(1), january(1), 20),
    ]


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        ({"metrics": []}, "at least one"),
        ({"metrics": ["price_volatility"]}, "Unknown metric"),
        ({"metrics": [None]}, "Unknown metric"),
        ({"metrics": ["delta_price_volatility"]}, "no coin 'delta'"),
        ({"metrics": ["alpha_price_moving_average_7d"]}, "needs the dimension"),
        ({"group_by": ["metric_time__decade"]}, "Unknown dimension"),
        ({"group_by": ["symbol"]}, "no dimension"),
        ({"order_by": ["-min_price_all_coins"]}, "Cannot order"),
        ({"limit": -1}, "negative"),
    ],
)
def test_rejects_invalid_queries(market, arguments, complaint):
    with pytest.raises(ValueError, match=complaint):
        query_metrics(market, **{"metrics": ["max_price_all_coins"], **arguments})


@pytest.mark.parametrize("grain", GRAINS)
def test_limit_to_latest_periods_preserves_values(spark, awkward, grain):
    market = Market.read(spark, awkward)
    group_by = [f"metric_time__{grain}"]
    for metrics in (
        ["max_price_all_coins"],
        ["dust_price_moving_average_7d", "dust_first_price_usd"],
    ):
        all_periods = query_metrics(
            market, metrics, group_by, order_by=["-metric_time"]
        ).toArrow()
        latest_df = query_metrics(
            market,
            metrics,
            group_by,
            order_by=["-metric_time"],
            limit=all_periods.num_rows - 1,
        )
        assert_same_rows(latest_df, all_periods[:-1], ordered=True)


@pytest.mark.parametrize("grain", ["day", "week"])
def test_periods_are_filled_for_coin_without_rows_in_range(spark, awkward, grain):
    market = Market.read(spark, awkward)
    group_by = [f"metric_time__{grain}"]
    result = query_metrics(
        market,
        ["delisted_market_cap_volatility"],
        group_by,
        order_by=["-metric_time"],
        limit=3,
    )
    assert [value for _, value in tuples(result)] == [0, 0, 0]


def test_limit_to_latest_periods_is_pushed_down_as_date_filter(spark, awkward):
    plan = (
        volatility_report(spark, awkward, months=2)
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert ">= 2024-02-01" in plan


def test_plan_does_not_grow_with_coin_count(spark, sample):
    def count_operators(num_coins):
        names = [f"coin{i}" for i in range(num_coins)]
        metrics = [f"{name}_price_growth_rate" for name in names]
        universe = create_df(spark, zip(names, range(num_coins)), ORDERED_COINS_SCHEMA)
        result = query_metrics(
            replace(Market.read(spark, sample), universe=universe), metrics, BY_WEEK
        )
        plan = result._jdf.queryExecution().executedPlan().toString()
        assert "market_cap_usd" not in plan
        return [plan.count(operator) for operator in ("Join", "Exchange", "FileScan")]

    assert count_operators(3) == count_operators(60)


def test_metric_query_validates_coins_and_applies_filter(spark, awkward):
    with pytest.raises(ValueError, match="no coin 'zelkavar'"):
        metric_query(spark, awkward, ["zelkavar_last_price_usd"])
    filtered_df = metric_query(
        spark, awkward, ["max_price_all_coins"], [], where="asset = 'frozen'"
    )
    assert tuples(filtered_df) == [(approx(0.1),)]
