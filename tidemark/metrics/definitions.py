"""Metric definitions. The coin is a column, so one definition applies to any number of coins."""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.arithmetic import round_for_ranking
from tidemark.functions.extremes import laggard, leader, nonzero_min

TIME_DIMENSION = "metric_time"
LABEL_DIMENSIONS = ("symbol", "name")


class Statistic(Enum):
    """The statistic that a per-coin metric computes from a measure within one period."""

    MEAN = auto()
    MEAN_SQUARE = auto()
    VARIANCE = auto()
    VOLATILITY = auto()
    OPENING_MOVING_AVERAGE = auto()
    CLOSING_MOVING_AVERAGE = auto()
    FIRST = auto()
    LAST = auto()
    GROWTH = auto()


class Basis(Enum):
    """How a period's first and last values, and therefore its growth rate, are computed."""

    # The cumulative mean of all values up to the period's first day, and up to its last day, inclusive.
    EXPANDING_MEAN = "expanding_mean"
    # The earliest and the latest value within the period.
    OBSERVED = "observed"


class Extreme(Enum):
    """How a market metric aggregates the per-coin values."""

    HIGHEST = auto()
    LOWEST = auto()
    LOWEST_NONZERO = auto()
    LEADER = auto()
    LAGGARD = auto()


@dataclass(frozen=True)
class CoinMetric:
    """A statistic of one panel measure, ``figure``. ``empty`` is the default when the statistic is undefined."""

    name: str
    statistic: Statistic
    figure: str
    empty: float | None = None

    @property
    def is_moving(self) -> bool:
        return self.statistic in (
            Statistic.OPENING_MOVING_AVERAGE,
            Statistic.CLOSING_MOVING_AVERAGE,
        )

    @property
    def compares_ends(self) -> bool:
        return self.statistic in (Statistic.FIRST, Statistic.LAST, Statistic.GROWTH)

    @property
    def is_cumulative(self) -> bool:
        """Whether the metric uses data from earlier periods, and so has a value even in an empty period."""
        return self.is_moving or self.compares_ends


@dataclass(frozen=True)
class MarketMetric:
    """The minimum or maximum of a per-coin metric across all coins, or the coin with that value."""

    name: str
    extreme: Extreme
    source: CoinMetric

    @property
    def names_a_coin(self) -> bool:
        return self.extreme in (Extreme.LEADER, Extreme.LAGGARD)

    def aggregate(self, null_as_zero: bool = False) -> Column:
        """Build the aggregate over ``asset``, ``ordinal`` and the source metric, breaking ties by lowest ordinal."""
        value = (
            F.zeroifnull(self.source.name) if null_as_zero else F.col(self.source.name)
        )
        if self.names_a_coin:
            agg_fn = leader if self.extreme is Extreme.LEADER else laggard
            return agg_fn(
                F.col("asset"), round_for_ranking(value), F.col("ordinal")
            ).alias(self.name)
        agg_fn = {
            Extreme.HIGHEST: F.max,
            Extreme.LOWEST: F.min,
            Extreme.LOWEST_NONZERO: nonzero_min,
        }[self.extreme]
        return agg_fn(value).alias(self.name)


COIN_METRICS = {
    metric.name: metric
    for metric in (
        CoinMetric("average_price_usd", Statistic.MEAN, "price"),
        CoinMetric("average_price_usd_sq", Statistic.MEAN_SQUARE, "price"),
        CoinMetric("price_variance", Statistic.VARIANCE, "price"),
        CoinMetric("price_volatility", Statistic.VOLATILITY, "price"),
        CoinMetric(
            "price_moving_average_7d", Statistic.OPENING_MOVING_AVERAGE, "price"
        ),
        CoinMetric("first_price_usd", Statistic.FIRST, "price", empty=0.0),
        CoinMetric("last_price_usd", Statistic.LAST, "price", empty=0.0),
        CoinMetric("price_growth_rate", Statistic.GROWTH, "price", empty=0.0),
        CoinMetric("average_market_cap_usd", Statistic.MEAN, "market_cap"),
        CoinMetric("average_market_cap_usd_sq", Statistic.MEAN_SQUARE, "market_cap"),
        CoinMetric("market_cap_variance", Statistic.VARIANCE, "market_cap"),
        CoinMetric(
            "market_cap_volatility", Statistic.VOLATILITY, "market_cap", empty=0.0
        ),
        CoinMetric("first_market_cap_usd", Statistic.FIRST, "market_cap", empty=0.0),
        CoinMetric("last_market_cap_usd", Statistic.LAST, "market_cap", empty=0.0),
        CoinMetric("market_cap_growth_rate", Statistic.GROWTH, "market_cap", empty=0.0),
    )
}

MARKET_METRICS = {
    name: MarketMetric(name, extreme, COIN_METRICS[source])
    for name, extreme, source in (
        ("max_price_all_coins", Extreme.HIGHEST, "average_price_usd"),
        ("min_price_all_coins", Extreme.LOWEST, "average_price_usd"),
        ("max_price_volatility_all_coins", Extreme.HIGHEST, "price_volatility"),
        ("min_price_volatility_all_coins", Extreme.LOWEST, "price_volatility"),
        ("coin_with_max_price_volatility", Extreme.LEADER, "price_volatility"),
        ("coin_with_min_price_volatility", Extreme.LAGGARD, "price_volatility"),
        ("max_price_growth_rate", Extreme.HIGHEST, "price_growth_rate"),
        ("min_price_growth_rate", Extreme.LOWEST, "price_growth_rate"),
        ("coin_with_max_price_growth_rate", Extreme.LEADER, "price_growth_rate"),
        ("coin_with_min_price_growth_rate", Extreme.LAGGARD, "price_growth_rate"),
        (
            "max_market_cap_volatility_all_coins",
            Extreme.HIGHEST,
            "market_cap_volatility",
        ),
        (
            "min_market_cap_volatility_all_coins",
            Extreme.LOWEST_NONZERO,
            "market_cap_volatility",
        ),
        (
            "coin_with_max_market_cap_volatility",
            Extreme.LEADER,
            "market_cap_volatility",
        ),
        (
            "coin_with_min_market_cap_volatility",
            Extreme.LAGGARD,
            "market_cap_volatility",
        ),
        ("max_market_cap_growth_rate", Extreme.HIGHEST, "market_cap_growth_rate"),
        ("min_market_cap_growth_rate", Extreme.LOWEST, "market_cap_growth_rate"),
        (
            "coin_with_max_market_cap_growth_rate",
            Extreme.LEADER,
            "market_cap_growth_rate",
        ),
        (
            "coin_with_min_market_cap_growth_rate",
            Extreme.LAGGARD,
            "market_cap_growth_rate",
        ),
    )
}
