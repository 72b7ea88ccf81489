"""Sets of dates encoded as one bitmask per coin and month.

Existence checks (which days are stored, missing or new) need only these masks. Masks are aggregated map-side, so
nothing else is shuffled: up to thirty times fewer rows than there are keys, regardless of duplicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_day_bit(df: DataFrame) -> DataFrame:
    """Add each date's ``month`` and the ``bit`` that represents the date in that month's mask."""
    bit = F.call_function("shiftleft", F.lit(1), F.dayofmonth("date") - 1)
    return df.withColumns({"month": F.trunc("date", "month"), "bit": bit})


def in_mask(mask_col: str = "mask") -> Column:
    """Return whether the row's ``bit`` is set in ``mask_col``. A null mask is treated as empty."""
    return F.zeroifnull(mask_col).bitwiseAND(F.col("bit")) != 0


def mask_to_dates(mask: Column) -> Column:
    """Decode ``mask`` into an array of dates in the row's ``month``."""
    offsets = F.filter(
        F.sequence(F.lit(0), F.lit(30)), lambda offset: F.getbit(mask, offset) == 1
    )
    return F.transform(offsets, lambda offset: F.date_add("month", offset))


def mask_on_or_after(day: Column) -> Column:
    """Return a mask of the dates in the row's ``month`` on or after ``day``. A null ``day`` selects all dates."""
    earlier_days = F.least(F.greatest(F.datediff(day, "month"), F.lit(0)), F.lit(31))
    return F.call_function("shiftleft", F.lit(-1), earlier_days)


def build_day_masks(df: DataFrame, coin: str = "asset") -> DataFrame:
    """Aggregate ``df`` to one row per coin and ``month``, with a ``mask`` of the days present."""
    return with_day_bit(df).groupBy(coin, "month").agg(F.bit_or("bit").alias("mask"))


def flag_existing_days(
    df: DataFrame, target: DataFrame, coin: str = "asset"
) -> DataFrame:
    """Add an ``is_held`` flag for coin-days that exist in ``target``. Expects one row per coin and day in ``df``."""
    with_masks = with_day_bit(df).join(
        build_day_masks(target, coin), [coin, "month"], "left"
    )
    return with_masks.select(*df.columns, in_mask().alias("is_held"))


def exclude_existing_days(
    df: DataFrame, target: DataFrame, coin: str = "asset"
) -> DataFrame:
    """Drop coin-days that already exist in ``target``. Expects one row per coin and day in ``df``."""
    return flag_existing_days(df, target, coin).where("NOT is_held").drop("is_held")
