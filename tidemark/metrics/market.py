"""Inputs for computing metrics: a price panel, an ordered universe of coins, and a calendar."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.calendars import (
    SPINE_DAYS_AHEAD,
    SPINE_DAYS_BACK,
    Calendar,
    get_anchor_coin,
)
from tidemark.sources.inputs import read_panel, read_table


@dataclass(frozen=True)
class TimeRange:
    """The inclusive date range of a result. Cumulative metrics still use data from before its start."""

    start: Column | date | None = None
    end: Column | date | None = None

    @classmethod
    def around(cls, as_of: date) -> TimeRange:
        """Return the date range that a time spine built on ``as_of`` would cover."""
        return cls(
            as_of - timedelta(days=SPINE_DAYS_BACK),
            as_of + timedelta(days=SPINE_DAYS_AHEAD),
        )

    @classmethod
    def of_spine(cls, spine_df: DataFrame) -> TimeRange:
        """Return the date range of a published time spine."""
        return cls(*spine_df.agg(F.min("date_day"), F.max("date_day")).first())

    @property
    def is_open(self) -> bool:
        return self.start is None and self.end is None

    @property
    def first_day(self) -> Column:
        return F.lit(self.start).cast("date")

    @property
    def last_day(self) -> Column:
        return F.lit(self.end).cast("date")

    def not_before_start(self, day: Column) -> Column:
        return day if self.start is None else F.greatest(day, self.first_day)

    def not_after_end(self, day: Column) -> Column:
        return day if self.end is None else F.least(day, self.last_day)


@dataclass(frozen=True)
class Market:
    """Market data. ``panel`` has one row per ``asset`` and ``date``; metrics use only dates in the ``calendar``."""

    panel: DataFrame
    universe: DataFrame
    calendar: Calendar

    @classmethod
    def anchored(
        cls, panel: DataFrame, universe: DataFrame, anchor: str | None = None
    ) -> Market:
        """Create a market whose calendar is the dates of the anchor coin, by default the first in the universe."""
        return cls(
            panel,
            universe,
            Calendar.of_anchor(
                panel, get_anchor_coin(universe) if anchor is None else anchor
            ),
        )

    @classmethod
    def on_all_dates(cls, panel: DataFrame, universe: DataFrame) -> Market:
        """Create a market without an anchor coin, using every date in the panel."""
        return cls(panel, universe, Calendar.of(panel))

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Market:
        """Load an anchored market from the ``daily_history`` and ``coin_universe`` tables in ``data_dir``."""
        return cls.anchored(
            read_panel(spark, data_dir), read_table(spark, data_dir, "coin_universe")
        )

    def where(self, condition: Column | str) -> Market:
        """Return a copy with the panel filtered by ``condition``. The calendar is unchanged."""
        return replace(self, panel=self.panel.where(condition))

    def only(self, assets: Sequence[str]) -> Market:
        """Return a copy restricted to the given coins. The calendar is unchanged."""
        asset_filter = F.col("asset").isin(list(assets))
        return replace(
            self,
            panel=self.panel.where(asset_filter),
            universe=self.universe.where(asset_filter),
        )

    def dated_rows(self) -> DataFrame:
        """Filter the panel to calendar dates. Unlisted coins are kept, as they are cheaper to drop once aggregated."""
        return self.panel.where(self.calendar.holds(F.col("date")))

    def ends(self, time_range: TimeRange = TimeRange()) -> tuple[Column, Column]:
        """Return the first and last day of a time range, falling back to the calendar for any missing bound."""
        first_day = (
            self.calendar.first_day
            if time_range.start is None
            else time_range.first_day
        )
        return first_day, (
            self.calendar.last_day if time_range.end is None else time_range.last_day
        )
