"""Calendar period and epoch time functions, all independent of the session time zone.

A grain can be passed as a string or as a column, so that one query plan can handle several grains.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Collection
from datetime import date, timedelta

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

Grain = Column | str

_GRAIN_INTERVALS = {
    "day": (1, "DAY"),
    "week": (7, "DAY"),
    "month": (1, "MONTH"),
    "quarter": (3, "MONTH"),
    "year": (12, "MONTH"),
}

# Ordered from finest to coarsest.
GRAINS = tuple(_GRAIN_INTERVALS)

# Weeks do not nest in coarser periods. When grouping by both, each period is the intersection of the two.
SPLIT_WEEK_GRAINS = {
    f"week_in_{grain}": grain for grain in GRAINS[GRAINS.index("week") + 1 :]
}

# The grain of a result without a time key. Its only period is null.
ALL_TIME_GRAIN = "all"

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59.
_TIMESTAMP_RANGE = (-62_135_596_800, 253_402_300_799)


def period_start(day: Column, grain: Grain) -> Column:
    """Return the first day of the period containing ``day``. Weeks start on Monday."""
    return _dispatch_by_grain(
        grain,
        "date",
        lambda name: day if name == "day" else F.trunc(day, name),
        F.greatest,
    )


def period_start_date(day: date, grain: str) -> date:
    """Compute ``period_start`` for a Python date that is known before the query runs."""
    if grain in SPLIT_WEEK_GRAINS:
        return max(
            period_start_date(day, "week"),
            period_start_date(day, SPLIT_WEEK_GRAINS[grain]),
        )
    count, unit = _GRAIN_INTERVALS[grain]
    if unit == "DAY":
        return day - timedelta(days=day.weekday() % count)
    return day.replace(month=day.month - (day.month - 1) % count, day=1)


def period_end(day: Column, grain: Grain) -> Column:
    """Return the last day of the period containing ``day``."""

    def build_end_date(name: str) -> Column:
        (count, unit), start = _GRAIN_INTERVALS[name], period_start(day, name)
        return (
            F.date_add(start, count - 1)
            if unit == "DAY"
            else F.date_sub(F.add_months(start, count), 1)
        )

    return _dispatch_by_grain(grain, "date", build_end_date, F.least)


def period_starts(start: Column, last_day: Column, grain: Grain) -> Column:
    """Return the start dates of all periods from the one beginning on ``start`` to the one containing ``last_day``."""

    def build_start_dates(name: str) -> Column:
        return F.sequence(
            period_start(start, name),
            last_day,
            F.expr("INTERVAL {} {}".format(*_GRAIN_INTERVALS[name])),
        )

    def merge_start_dates(week_starts: Column, coarser_starts: Column) -> Column:
        return F.filter(
            F.sort_array(F.array_union(week_starts, coarser_starts)),
            lambda day: day >= start,
        )

    return F.when(
        start <= last_day,
        _dispatch_by_grain(grain, "array<date>", build_start_dates, merge_start_dates),
    )


def common_grain(grains: Collection[str]) -> str:
    """Return the grain of a result grouped by all of ``grains``."""
    finest, *coarser = sorted(set(grains), key=GRAINS.index) or [ALL_TIME_GRAIN]
    return f"week_in_{coarser[0]}" if finest == "week" and coarser else finest


def year_label(day: Column) -> Column:
    """Format the year as a string, such as ``2024``."""
    return F.year(day).cast("string")


def quarter_label(day: Column) -> Column:
    """Format the quarter as a string, such as ``2024Q1``."""
    return F.concat(year_label(day), F.lit("Q"), F.quarter(day).cast("string"))


def request_date(day: Column) -> Column:
    """Format a date as ``dd-MM-yyyy``, as the data provider requires."""
    return F.date_format(day, "dd-MM-yyyy")


def round_to_second(epoch_millis: Column) -> Column:
    """Round epoch milliseconds to a whole-second timestamp, half to even; null outside the years 1 to 9999."""
    seconds = F.rint(epoch_millis / 1000)
    return F.timestamp_seconds(
        F.when(seconds.between(*_TIMESTAMP_RANGE), seconds).cast("long")
    )


def time_bucket(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the number of whole ``bucket_seconds`` intervals between the epoch and ``timestamp``."""
    return F.floor(F.unix_seconds(timestamp) / bucket_seconds)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(timestamp, SECONDS_PER_DAY).cast("int"))


def utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(
        time_bucket(timestamp, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def coin_days() -> WindowSpec:
    """Return a window partitioned by coin and ordered by date, with ``rangeBetween`` offsets in calendar days.

    On a table with one row per coin and day, partition size is bounded by the number of calendar days.
    """
    return Window.partitionBy("asset").orderBy(F.unix_date("date"))


def _dispatch_by_grain(
    grain: Grain,
    result_type: str,
    build: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> Column:
    """Apply ``build`` to the grain name, dispatching per row if the grain is a column. Null for the all-time grain.

    For split-week grains, ``combine`` merges the expressions built for the week and for the coarser period.
    """
    cached_build = functools.cache(build)

    def build_for_grain(name: str) -> Column:
        return (
            combine(cached_build("week"), cached_build(SPLIT_WEEK_GRAINS[name]))
            if name in SPLIT_WEEK_GRAINS
            else cached_build(name)
        )

    if isinstance(grain, str):
        return (
            F.lit(None).cast(result_type)
            if grain == ALL_TIME_GRAIN
            else build_for_grain(grain)
        )
    return F.coalesce(
        *(
            F.when(grain == name, build_for_grain(name))
            for name in (*GRAINS, *SPLIT_WEEK_GRAINS)
        )
    )
