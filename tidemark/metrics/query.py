"""Entry point for metric queries, supporting any mix of metrics with grouping, filtering, sorting and a limit."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.periods import (
    GRAINS,
    ALL_TIME_GRAIN,
    common_grain,
    period_start,
)
from tidemark.metrics.definitions import (
    COIN_METRICS,
    LABEL_DIMENSIONS,
    MARKET_METRICS,
    TIME_DIMENSION,
    Basis,
    CoinMetric,
    MarketMetric,
)
from tidemark.metrics.market import Market, TimeRange
from tidemark.metrics.per_coin import Fill, coin_metrics

# Maps each time dimension to its grain.
TIME_GRAINS = {TIME_DIMENSION: "day"} | {
    f"{TIME_DIMENSION}__{grain}": grain for grain in GRAINS
}

_MAX_LIMIT = 2**31 - 1


@dataclass(frozen=True)
class _CoinMetricRef:
    """A per-coin metric requested for one coin, as ``<asset>_<metric>``."""

    asset: str
    source: CoinMetric

    def aggregate(self, fill_empty: bool) -> Column:
        value = F.max(F.when(F.col("asset") == self.asset, F.col(self.source.name)))
        return F.coalesce(value, F.lit(self.source.empty if fill_empty else None))


def query_metrics(
    market: Market,
    metrics: Sequence[str],
    group_by: Sequence[str] = (),
    where: Column | str | None = None,
    order_by: Sequence[str] = (),
    limit: float | None = None,
    *,
    time_range: TimeRange = TimeRange(),
    basis: Basis = Basis.EXPANDING_MEAN,
    null_as_zero: bool = False,
) -> DataFrame:
    """Run a metric query. The result has one column per element of ``group_by`` and of ``metrics``.

    Args:
        metrics: Market metrics by name, and per-coin metrics as ``<asset>_<metric>``.
        group_by: ``metric_time`` with an optional grain, as in ``metric_time__month``; per-coin metrics also support
            ``symbol`` and ``name``. If empty, the result has one row. Periods with no calendar date appear only if a
            cumulative metric is requested. Weeks grouped with a month, quarter or year are split at its boundary.
        where: A filter on panel rows. It does not change the calendar.
        order_by: Result columns; a leading minus sorts descending, nulls come last, and ``metric_time`` refers to
            the time dimension at any grain. The grouping columns break ties.
        limit: The maximum number of rows to return after sorting. Fractional values are truncated.
        time_range: The date range to report on.
        basis: How the first and last values of a period are computed.
        null_as_zero: Treat null per-coin values as zero in market metrics.

    Raises:
        ValueError: If the metric list is empty, or a metric, dimension, sort key or limit is invalid.
    """
    metrics, group_by = list(dict.fromkeys(metrics)), list(dict.fromkeys(group_by))
    if not metrics:
        raise ValueError("A query needs at least one metric.")
    if limit is not None and not limit > -1:
        raise ValueError(f"The limit must not be negative, but is {limit}.")
    limit = None if limit is None else int(min(limit, _MAX_LIMIT))
    resolved_metrics = [_resolve_metric(name) for name in metrics]
    grain, labels = _parse_group_by(group_by, resolved_metrics)
    sort_keys = _sort_keys(order_by, group_by, metrics)
    coins = sorted(
        {
            metric.asset
            for metric in resolved_metrics
            if isinstance(metric, _CoinMetricRef)
        }
    )
    _validate_coins_in_universe(market, set(coins))

    if where is not None:
        market = market.where(where)
    if all(isinstance(metric, _CoinMetricRef) for metric in resolved_metrics):
        market = market.only(coins)
    sources = [metric.source for metric in resolved_metrics]
    fill = (
        Fill.NONE
        if labels
        else (
            Fill.SPAN if any(source.is_cumulative for source in sources) else Fill.DATED
        )
    )
    if (
        limit is not None
        and not labels
        and time_range.is_open
        and _is_time_descending(order_by, grain)
    ):
        # Push the limit down: older periods are not computed, and for non-cumulative metrics not even read.
        time_range = _latest_periods_range(
            market.calendar.periods(grain, with_empty=fill is Fill.SPAN), limit
        )
    per_coin_df = coin_metrics(market, sources, grain, fill, labels, time_range, basis)

    agg_exprs = [
        (
            metric.aggregate(null_as_zero)
            if isinstance(metric, MarketMetric)
            else metric.aggregate(fill_empty=not labels)
        )
        for metric in resolved_metrics
    ]
    group_keys = labels if grain == ALL_TIME_GRAIN else ["period", *labels]
    result_df = per_coin_df.groupBy(*group_keys).agg(
        *(expr.alias(f"_{i}") for i, expr in enumerate(agg_exprs))
    )
    if group_keys and (sort_keys or limit is not None):
        result_df = result_df.orderBy(
            *sort_keys, *(F.asc_nulls_last(key) for key in group_keys)
        )
    if limit is not None:
        result_df = result_df.limit(limit)
    return result_df.select(
        *map(_dimension_column, group_by),
        *(F.col(f"_{i}").alias(name) for i, name in enumerate(metrics)),
    )


def _resolve_metric(name: str) -> MarketMetric | _CoinMetricRef:
    if name in MARKET_METRICS:
        return MARKET_METRICS[name]
    for metric in COIN_METRICS.values():
        if str(name).endswith(f"_{metric.name}"):
            return _CoinMetricRef(name.removesuffix(f"_{metric.name}"), metric)
    raise ValueError(f"Unknown metric {name!r}.")


def _parse_group_by(
    group_by: Sequence[str], metrics: Sequence[MarketMetric | _CoinMetricRef]
) -> tuple[str, list[str]]:
    """Validate ``group_by`` and return its finest time grain and its label dimensions."""
    for name in group_by:
        if name not in TIME_GRAINS and name not in LABEL_DIMENSIONS:
            raise ValueError(
                f"Unknown dimension {name!r}; choose from {', '.join([*TIME_GRAINS, *LABEL_DIMENSIONS])}."
            )
    labels = [name for name in LABEL_DIMENSIONS if name in group_by]
    if labels and any(isinstance(metric, MarketMetric) for metric in metrics):
        raise ValueError(f"Metrics across coins have no dimension {labels[0]!r}.")
    grain = common_grain(
        [TIME_GRAINS[name] for name in group_by if name in TIME_GRAINS]
    )
    if grain == ALL_TIME_GRAIN and any(metric.source.is_moving for metric in metrics):
        raise ValueError(f"A moving average needs the dimension {TIME_DIMENSION!r}.")
    return grain, labels


def _sort_keys(
    order_by: Sequence[str], group_by: Sequence[str], metrics: Sequence[str]
) -> list[Column]:
    sortable = {name: _dimension_column(name) for name in group_by}
    sortable |= {name: F.col(f"_{i}") for i, name in enumerate(metrics)}
    # Clients routinely send this key. Without a time dimension there is only one period, so it is a no-op.
    sortable[TIME_DIMENSION] = (
        F.col("period") if TIME_GRAINS.keys() & set(group_by) else None
    )
    keys = []
    for key in order_by:
        name = str(key).removeprefix("-")
        if name not in sortable:
            raise ValueError(
                f"Cannot order by {key!r}, which is not a column of the result."
            )
        if sortable[name] is not None:
            keys.append(
                sortable[name].asc_nulls_last()
                if name == key
                else sortable[name].desc_nulls_last()
            )
    return keys


def _is_time_descending(order_by: Sequence[str], grain: str) -> bool:
    descending_time_keys = (f"-{TIME_DIMENSION}", f"-{TIME_DIMENSION}__{grain}")
    return (
        grain != ALL_TIME_GRAIN
        and bool(order_by)
        and order_by[0] in descending_time_keys
    )


def _latest_periods_range(periods: Sequence[date], count: int) -> TimeRange:
    return TimeRange(start=periods[-count] if 0 < count < len(periods) else None)


def _validate_coins_in_universe(market: Market, coins: set[str]) -> None:
    if coins and (
        unknown_coins := coins
        - {row.asset for row in market.only(sorted(coins)).universe.collect()}
    ):
        raise ValueError(
            f"Unknown metric: the universe has no coin {min(unknown_coins)!r}."
        )


def _dimension_column(name: str) -> Column:
    return (
        period_start(F.col("period"), TIME_GRAINS[name])
        if name in TIME_GRAINS
        else F.col(name)
    ).alias(name)
