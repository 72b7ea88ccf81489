"""Compare all per-coin metrics with a pure Python reference across combinations of grain, time range and basis."""

from __future__ import annotations

import random
from datetime import date, timedelta
from itertools import groupby
from statistics import fmean, pstdev, pvariance

import pytest

from tests.support import create_df
from tidemark.functions.periods import GRAINS
from tidemark.metrics import COIN_METRICS, Basis, Fill, Market, TimeRange, coin_metrics
from tidemark.sources.schemas import ORDERED_COINS_SCHEMA

START = date(2023, 11, 20)
ACTIVE_DAYS = {
    "anchor": range(3, 80),
    "steady": range(90),
    "gone": range(15),
    "late": range(60, 90),
    "never": (),
}
PERIOD_START_BY_GRAIN = {
    "day": lambda day: day,
    "week": lambda day: day - timedelta(days=day.weekday()),
    "month": lambda day: date(day.year, day.month, 1),
    "quarter": lambda day: date(day.year, (day.month - 1) // 3 * 3 + 1, 1),
    "year": lambda day: date(day.year, 1, 1),
    "week_in_month": lambda day: max(
        day - timedelta(days=day.weekday()), date(day.year, day.month, 1)
    ),
}


def random_rows():
    rng = random.Random(6)
    return [
        (
            asset,
            START + timedelta(days=day),
            *(rng.choice([None, 0.0, *map(float, range(1, 9))]) for _ in range(2)),
        )
        for asset, days in ACTIVE_DAYS.items()
        for day in days
        if rng.random() < 0.8 and not (asset == "anchor" and 26 <= day <= 37)
    ]


def mean(values):
    return fmean(values) if values else None


def reference_statistics(series, period_start, period_end, basis):
    """Return one period's statistics for a coin's ``(date, value)`` pairs, keyed by statistic name."""

    def values_between(start, end):
        return [
            value for day, value in series if start <= day <= end and value is not None
        ]

    values = values_between(period_start, period_end)
    first = mean(values_between(date.min, period_start))
    last = mean(values_between(date.min, period_end))
    if basis is Basis.OBSERVED:
        first, last = mean(values[:1]), mean(values[-1:])
    return {
        "MEAN": mean(values),
        "MEAN_SQUARE": mean([value**2 for value in values]),
        "VARIANCE": pvariance(values) if values else None,
        "VOLATILITY": pstdev(values) / mean(values) if mean(values) else None,
        "OPENING_MOVING_AVERAGE": mean(
            values_between(period_start - timedelta(days=6), period_start)
        ),
        "FIRST": first,
        "LAST": last,
        "GROWTH": 100 * (last - first) / first if first else None,
    }


@pytest.mark.parametrize(
    ("grains", "start", "end", "basis"),
    [
        (GRAINS, None, None, Basis.EXPANDING_MEAN),
        (GRAINS, date(2023, 12, 30), date(2024, 1, 24), Basis.EXPANDING_MEAN),
        (GRAINS, date(2023, 9, 1), date(2024, 4, 2), Basis.OBSERVED),
        (["day"], date(2024, 1, 20), None, Basis.EXPANDING_MEAN),
        (["week"], date(2023, 12, 30), date(2024, 1, 24), Basis.OBSERVED),
        (["week_in_month"], None, None, Basis.EXPANDING_MEAN),
        (
            ["week_in_month", "year"],
            date(2023, 12, 2),
            date(2024, 1, 30),
            Basis.EXPANDING_MEAN,
        ),
        (["month"], None, date(2024, 1, 3), Basis.EXPANDING_MEAN),
    ],
)
def test_metrics_match_python_reference(spark, grains, start, end, basis):
    rows = random_rows()
    anchor_dates = {day for asset, day, *_ in rows if asset == "anchor"}
    report_dates = [START + timedelta(days=day) for day in range(-400, 500)]
    report_dates = [
        day for day in report_dates if (start or date.min) <= day <= (end or date.max)
    ]

    expected = {}
    for grain in grains:
        for period, (*days,) in groupby(report_dates, PERIOD_START_BY_GRAIN[grain]):
            if days[-1] < (start or min(anchor_dates)) or days[0] > (
                end or max(anchor_dates)
            ):
                continue
            for asset in ACTIVE_DAYS:
                asset_rows = [
                    row[1:]
                    for row in rows
                    if row[0] == asset and row[1] in anchor_dates
                ]
                for metric in COIN_METRICS.values():
                    series = [
                        (day, price if metric.figure == "price" else cap)
                        for day, price, cap in asset_rows
                    ]
                    value = reference_statistics(series, days[0], days[-1], basis)[
                        metric.statistic.name
                    ]
                    expected[asset, grain, period, metric.name] = (
                        metric.empty if value is None else value
                    )

    panel = create_df(
        spark, rows, "asset string, date date, price double, market_cap double"
    )
    market = Market.anchored(
        panel, create_df(spark, zip(ACTIVE_DAYS, range(9)), ORDERED_COINS_SCHEMA)
    )
    result = coin_metrics(
        market,
        list(COIN_METRICS),
        grains,
        Fill.SPAN,
        time_range=TimeRange(start, end),
        basis=basis,
    )
    actual = {
        (row.asset, row.grain, row.period, name): row[name]
        for row in result.collect()
        for name in COIN_METRICS
    }
    assert actual == pytest.approx(expected)
