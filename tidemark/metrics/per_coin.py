"""Compute per-coin metrics by period in two steps: partial aggregation and finalization.

Only the first step reads daily rows, in a single aggregation. Cumulative metrics then run over each coin's per-period
aggregates instead of a coin-by-day grid, and empty periods are filled after the last shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.arithmetic import percent_change
from tidemark.functions.periods import (
    GRAINS,
    SPLIT_WEEK_GRAINS,
    ALL_TIME_GRAIN,
    Grain,
    period_end,
    period_start,
)
from tidemark.functions.statistics import variance, volatility
from tidemark.metrics.definitions import COIN_METRICS, Basis, CoinMetric, Statistic
from tidemark.metrics.market import Market, TimeRange
from tidemark.operators.calendars import Calendar, fill_periods
from tidemark.operators.keyed import repartition_by_key
from tidemark.operators.panels import left_join_by_coin
from tidemark.operators.series import MOVING_AVERAGE_DAYS

# The largest relative error of one floating-point operation.
_UNIT_ROUNDOFF = 2.0**-53

# The period boundary at which each moving average is evaluated.
_MOVING_AVERAGE_BOUNDARIES = {
    Statistic.OPENING_MOVING_AVERAGE: "opening",
    Statistic.CLOSING_MOVING_AVERAGE: "closing",
}

# Partial aggregates for an expanding mean: the sum and count of all of a period's values, and up to its first day.
_SUM_AGGREGATES = ("sum", "count", "opening_sum", "opening_count")


class Fill(Enum):
    """The gap-filling strategy, which determines the coins and periods that get a row."""

    # Only the periods in which the coin has data.
    NONE = auto()
    # Every listed coin, in every period that contains a calendar date.
    DATED = auto()
    # Every listed coin, in every period spanned by the time range, which defaults to the calendar's bounds.
    SPAN = auto()


def coin_metrics(
    market: Market,
    metrics: Sequence[str | CoinMetric],
    grains: str | Sequence[str] = ALL_TIME_GRAIN,
    fill: Fill = Fill.NONE,
    dimensions: Sequence[str] = (),
    time_range: TimeRange = TimeRange(),
    basis: Basis = Basis.EXPANDING_MEAN,
) -> DataFrame:
    """Compute ``metrics`` for each listed coin, grain, combination of ``dimensions`` and period.

    The result also includes the coin's ``ordinal``, the ``period`` start date, and the number of ``days`` with a
    row. The query plan is the same for any number of coins.
    """
    metrics = list(
        dict.fromkeys(
            COIN_METRICS[metric] if isinstance(metric, str) else metric
            for metric in metrics
        )
    )
    grains = [grains] if isinstance(grains, str) else list(grains)
    if unknown := set(grains) - {*GRAINS, *SPLIT_WEEK_GRAINS, ALL_TIME_GRAIN}:
        raise ValueError(
            f"Unknown grain {unknown.pop()!r}; choose from {', '.join(GRAINS)}."
        )
    if dimensions and fill is not Fill.NONE:
        raise ValueError(
            "Empty periods can be filled only for whole coins, not by dimension."
        )
    grain, grain_cols = (
        (grains[0], []) if len(grains) == 1 else (F.col("grain"), ["grain"])
    )
    aggregator = MetricAggregator(
        metrics, ["asset", *grain_cols, *dimensions], grain, time_range, basis
    )

    daily_df = market.dated_rows()
    if time_range.end is not None:
        daily_df = daily_df.where(F.col("date") <= time_range.last_day)
    if time_range.start is not None and not any(
        metric.is_cumulative for metric in metrics
    ):
        daily_df = daily_df.where(F.col("date") >= time_range.first_day)

    if "day" in grains or len(grains) > 1:
        # Pre-aggregating would not reduce the row count, so shuffle once by coin and reuse that for all steps.
        daily_df = left_join_by_coin(
            market.universe, repartition_by_key(daily_df, "asset")
        )
        partials_df = aggregator.tally(
            daily_df.withColumn("grain", F.explode(F.lit(grains))), ["ordinal"]
        )
    else:
        partials_df = left_join_by_coin(market.universe, aggregator.tally(daily_df))

    fill_bounds = None if fill is Fill.NONE else market.ends(time_range)
    result_df = aggregator.finish(partials_df, fill_bounds, ["ordinal"]).withColumn(
        "grain", F.lit(grain)
    )
    if fill is Fill.NONE:
        return result_df.where("days > 0")
    return (
        result_df.where(overlaps_calendar(market.calendar, grain, F.col("period")))
        if fill is Fill.DATED
        else result_df
    )


def overlaps_calendar(calendar: Calendar, grain: Grain, period: Column) -> Column:
    """Return whether a period contains a calendar date. Always true for the all-time (null) period."""
    return period.isNull() | calendar.holds_any(
        period, through=period_end(period, grain)
    )


@dataclass(frozen=True)
class MetricAggregator:
    """Two-step aggregation of daily rows into ``metrics``, grouped by the ``series`` columns and period."""

    metrics: Sequence[CoinMetric]
    series: Sequence[str]
    grain: Grain
    time_range: TimeRange = TimeRange()
    basis: Basis = Basis.EXPANDING_MEAN

    def tally(
        self,
        df: DataFrame,
        constant_cols: Sequence[str] = (),
        averaged: Column | bool = True,
    ) -> DataFrame:
        """Compute partial aggregates of daily rows per series and period, preserving ``constant_cols``.

        Rows before the time range are assigned to its first period, where they affect only cumulative metrics. Moving
        averages are computed only for series where ``averaged`` is true.
        """
        time_range = self.time_range
        date = F.col("date")
        day = F.col("day")
        period = F.col("period")
        is_in_range = (
            date.isNotNull()
            if time_range.start is None
            else date >= time_range.first_day
        )

        # Explode each row over the following days so that a moving average becomes a plain grouped mean.
        has_moving_average = any(metric.is_moving for metric in self.metrics)
        offsets = F.when(
            F.lit(averaged), F.lit(list(range(MOVING_AVERAGE_DAYS)))
        ).otherwise(F.lit([0]))
        df = df.withColumn(
            "offset", F.explode(offsets) if has_moving_average else F.lit(0)
        )
        df = df.withColumns(
            {"day": F.date_add(date, "offset"), "is_own": F.col("offset") == 0}
        )
        df = df.withColumn(
            "period", period_start(time_range.not_before_start(day), self.grain)
        ).withColumns(
            {
                "opening": time_range.not_before_start(period),
                "closing": time_range.not_after_end(period_end(period, self.grain)),
                "in_range": F.col("is_own") & is_in_range,
            }
        )
        if has_moving_average:
            boundaries = {
                _MOVING_AVERAGE_BOUNDARIES[metric.statistic]
                for metric in self.metrics
                if metric.is_moving
            }
            df = df.where(F.col("is_own") | day.isin(*map(F.col, sorted(boundaries))))

        agg_exprs = {"days": F.count_if("in_range")}
        for metric in self.metrics:
            agg_exprs |= _partial_aggregates(metric, self.basis)
        grouped = df.groupBy(*self.series, *constant_cols, "period")
        return grouped.agg(*(expr.alias(name) for name, expr in agg_exprs.items()))

    def finish(
        self,
        partials_df: DataFrame,
        fill_bounds: tuple[Column, Column] | None = None,
        constant_cols: Sequence[str] = (),
    ) -> DataFrame:
        """Convert partial aggregates to metric values, filling empty periods within ``fill_bounds`` if given."""
        forward_fill = {}
        if self.basis is Basis.EXPANDING_MEAN:
            measures = sorted(
                {metric.figure for metric in self.metrics if metric.compares_ends}
            )
            partials_df = _with_expanding_means(partials_df, self.series, measures)
            forward_fill = {
                f"_{measure}_{end}": f"_{measure}_last"
                for measure in measures
                for end in ("first", "last")
            }
        if fill_bounds:
            partials_df = fill_periods(
                partials_df,
                self.series,
                self.grain,
                *fill_bounds,
                constant_cols,
                forward_fill,
            )
        metric_exprs = {
            metric.name: _finalize_metric(metric) for metric in self.metrics
        }
        result_df = partials_df.withColumns(
            {"days": F.zeroifnull("days"), **metric_exprs}
        )
        return result_df.drop(
            *(name for name in result_df.columns if name.startswith("_"))
        )


def _partial_aggregates(metric: CoinMetric, basis: Basis) -> dict[str, Column]:
    """Return a metric's aggregate expressions by name. Intermediate results are prefixed with an underscore."""
    measure, day = F.col(metric.figure), F.col("day")
    value = F.when(F.col("in_range"), measure)
    match metric.statistic:
        case Statistic.MEAN:
            return {metric.name: F.avg(value)}
        case Statistic.MEAN_SQUARE:
            return {metric.name: F.avg(value * value)}
        case Statistic.VARIANCE:
            return {metric.name: variance(value)}
        case Statistic.VOLATILITY:
            return {metric.name: volatility(value)}
    if metric.is_moving:
        return {
            metric.name: F.avg(
                F.when(
                    day == F.col(_MOVING_AVERAGE_BOUNDARIES[metric.statistic]), measure
                )
            )
        }
    if basis is Basis.OBSERVED:
        observation_date = F.when(value.isNotNull(), day)
        return {
            f"_{metric.figure}_first": F.min_by(value, observation_date),
            f"_{metric.figure}_last": F.max_by(value, observation_date),
        }
    original_value = F.when(F.col("is_own"), measure)
    opening_value = F.when(day > F.col("opening"), None).otherwise(original_value)
    agg_exprs = (
        F.sum(original_value),
        F.count(original_value),
        F.sum(opening_value),
        F.count(opening_value),
    )
    return {
        f"_{metric.figure}_{name}": expr
        for name, expr in zip(_SUM_AGGREGATES, agg_exprs)
    }


def _with_expanding_means(
    partials_df: DataFrame, series_keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Replace each measure's partial sums and counts with its expanding mean on the period's first and last day."""
    prior_window = (
        Window.partitionBy(*series_keys)
        .orderBy("period")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_totals, means = {}, {}
    for measure in measures:
        total, count, opening_total, opening_count = (
            F.zeroifnull(f"_{measure}_{name}") for name in _SUM_AGGREGATES
        )
        running_totals[f"_{measure}_earlier_sum"] = F.sum(total).over(prior_window)
        running_totals[f"_{measure}_earlier_count"] = F.sum(count).over(prior_window)
        prior_total = F.zeroifnull(f"_{measure}_earlier_sum")
        prior_count = F.zeroifnull(f"_{measure}_earlier_count")
        first = F.try_divide(prior_total + opening_total, prior_count + opening_count)
        last = F.try_divide(prior_total + total, prior_count + count)
        # Adding values equal to the mean can shift it by floating-point error, which must not count as growth.
        is_unchanged = F.abs(last - first) <= (count + 4) * _UNIT_ROUNDOFF * F.abs(
            first
        )
        means |= {
            f"_{measure}_first": first,
            f"_{measure}_last": F.when(is_unchanged, first).otherwise(last),
        }
    temp_cols = [
        *running_totals,
        *(f"_{measure}_{name}" for measure in measures for name in _SUM_AGGREGATES),
    ]
    return (
        partials_df.withColumns(running_totals).withColumns(means).drop(*temp_cols)
        if measures
        else partials_df
    )


def _finalize_metric(metric: CoinMetric) -> Column:
    value = F.col(metric.name)
    if metric.compares_ends:
        first = F.col(f"_{metric.figure}_first")
        last = F.col(f"_{metric.figure}_last")
        if metric.statistic is Statistic.GROWTH:
            value = percent_change(first, last)
        else:
            value = first if metric.statistic is Statistic.FIRST else last
    return value if metric.empty is None else F.coalesce(value, F.lit(metric.empty))
