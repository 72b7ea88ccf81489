"""Metric calendars, gap filling for missing periods, and the time spine."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.periods import (
    ALL_TIME_GRAIN,
    Grain,
    period_start_date,
    period_start,
    period_starts,
)

SPINE_DAYS_BACK, SPINE_DAYS_AHEAD = 3_650, 30

_PRESENT_FLAG = b"\x01"


@dataclass(frozen=True)
class Calendar:
    """A set of dates, encoded as one flag byte per day from ``first`` to ``last``.

    Ten years take under 4 kB regardless of the number of coins, so a calendar is collected once and embedded in
    query plans as a literal. It then filters rows during the scan without a join.
    """

    first: date | None = None
    last: date | None = None
    flags: bytes = b""

    @classmethod
    def of(cls, df: DataFrame) -> Calendar:
        """Build a calendar from the distinct dates in ``df``."""
        return cls.of_days(df.agg(F.collect_set("date")).first()[0])

    @classmethod
    def of_days(cls, days: Collection[date]) -> Calendar:
        if not days:
            return cls()
        first, last = min(days), max(days)
        flags = bytearray((last - first).days + 1)
        for day in days:
            flags[(day - first).days] = ord(_PRESENT_FLAG)
        return cls(first, last, bytes(flags))

    @classmethod
    def of_anchor(cls, df: DataFrame, anchor: Column | str) -> Calendar:
        """Build a calendar from the dates on which the ``anchor`` coin has a row."""
        return cls.of(df.where(F.col("asset") == anchor))

    @property
    def first_day(self) -> Column:
        return F.lit(self.first).cast("date")

    @property
    def last_day(self) -> Column:
        return F.lit(self.last).cast("date")

    def periods(self, grain: str, with_empty: bool) -> list[date]:
        """Return the sorted start dates of non-empty periods; ``with_empty`` includes the empty ones in between."""
        days = (
            self.first + timedelta(days=offset)
            for offset, present in enumerate(self.flags)
            if present or with_empty
        )
        return sorted({period_start_date(day, grain) for day in days})

    def holds(self, day: Column) -> Column:
        """Return whether ``day`` is in the calendar."""
        flag = F.substring(F.lit(self.flags), F.datediff(day, self.first_day) + 1, 1)
        return day.between(self.first_day, self.last_day) & (
            flag == F.lit(_PRESENT_FLAG)
        )

    def holds_any(self, start: Column, through: Column) -> Column:
        """Return whether any date from ``start`` to ``through``, inclusive, is in the calendar."""
        lower_bound = F.greatest(start, self.first_day)
        flags = F.substring(
            F.lit(self.flags),
            F.datediff(lower_bound, self.first_day) + 1,
            F.datediff(through, lower_bound) + 1,
        )
        return F.contains(flags, F.lit(_PRESENT_FLAG))


def get_anchor_coin(coins: DataFrame) -> Column:
    """Return the first coin by ordinal as a scalar subquery, which Spark can push down into scan filters."""
    return coins.orderBy("ordinal").limit(1).select("asset").scalar()


def fill_periods(
    df: DataFrame,
    series_keys: Sequence[str],
    grain: Grain,
    first_day: Column,
    last_day: Column,
    constant_cols: Sequence[str] = (),
    forward_fill: Mapping[str, str] | None = None,
) -> DataFrame:
    """Fill gaps so each series has exactly one row per ``period`` from ``first_day`` to ``last_day``.

    Each row generates the missing periods up to the next row, which avoids a spine join. Generated rows keep
    ``series_keys`` and ``constant_cols``, each ``forward_fill`` column takes the last value of the source column it
    maps to, and all other columns are null. Pass a series with no data as a single row with a null period.
    """
    window = Window.partitionBy(*series_keys).orderBy("period")
    period = F.col("period")
    output_period = F.col("_slot")
    range_start = F.when(
        F.row_number().over(window) == 1, period_start(first_day, grain)
    ).otherwise(period)
    range_end = F.least(F.date_sub(F.lead(period).over(window), 1), last_day)
    ranges = df.withColumns({"_since": range_start, "_until": range_end})
    exploded = ranges.withColumn(
        "_slot", F.explode_outer(period_starts(F.col("_since"), F.col("_until"), grain))
    )
    exploded = exploded.where(output_period.isNotNull() | (grain == ALL_TIME_GRAIN))

    is_original, is_later, forward_fill = (
        output_period.eqNullSafe(period),
        output_period > period,
        forward_fill or {},
    )
    values = {
        name: F.when(is_original, F.col(name))
        for name in df.columns
        if name not in {*series_keys, *constant_cols, "period"}
    }
    values |= {
        name: values[name].when(is_later, F.col(source))
        for name, source in forward_fill.items()
    }
    return exploded.select(
        *series_keys, *constant_cols, output_period, *values.values()
    ).toDF(*series_keys, *constant_cols, "period", *values)


def time_spine(
    spark: SparkSession,
    as_of: Column | date,
    days_back: int = SPINE_DAYS_BACK,
    days_ahead: int = SPINE_DAYS_AHEAD,
) -> DataFrame:
    """Build a daily time spine around ``as_of``, with quarter start dates. A null ``as_of`` produces no rows."""
    offsets = spark.range(-days_back, days_ahead + 1, numPartitions=1)
    days = offsets.select(
        F.date_add(F.lit(as_of), F.col("id").cast("int")).alias("date_day")
    ).dropna()
    return days.withColumns(
        {
            "metric_time": F.col("date_day"),
            "almost_fiscal_quarter": F.trunc("date_day", "quarter"),
        }
    )
