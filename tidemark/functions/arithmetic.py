"""Arithmetic expressions that behave the same with ANSI mode on or off."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Computed values that match to this many significant bits (about 12 decimal digits) rank as ties.
RANKING_PRECISION_BITS = 40


def safe_division(
    numerator: Column, denominator: Column, default: Column | float = 0.0
) -> Column:
    """Return the quotient, or ``default`` when the denominator is zero or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(default))


def percent_change(previous: Column, current: Column) -> Column:
    """Return the percent change from ``previous`` to ``current``, or null if either is null or ``previous`` is zero."""
    # Adding zero normalizes the -0.0 produced by an unchanged negative value to 0.0.
    return F.try_divide(100.0 * (current - previous), previous) + 0.0


def is_nonzero(value: Column) -> Column:
    """Return true for any non-null, nonzero value, including negative values."""
    return value.isNotNull() & (value != 0)


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null, evaluating ``value`` only once."""
    # x % inf is x when x is finite, and NaN otherwise.
    return F.nanvl(value % math.inf, F.lit(None))


def round_to_bits(value: Column, bits: int) -> Column:
    """Round to the nearest double with at most ``bits`` significant bits, using Veltkamp splitting."""
    scaled = value * (2.0 ** (53 - bits) + 1.0)
    return F.nanvl(scaled - (scaled - value), value)


def round_to_bits_sql(value: str, bits: int) -> str:
    """Return the SQL equivalent of ``round_to_bits``, for views and queries published as SQL text."""
    scaled = f"{value} * {2 ** (53 - bits) + 1}D"
    return f"nanvl({scaled} - ({scaled} - {value}), {value})"


def round_for_ranking(value: Column) -> Column:
    """Round a computed value to remove floating-point noise before ranking.

    The low-order bits depend on summation order, so they must not break ties between coins
    with otherwise equal values.
    """
    return round_to_bits(value, RANKING_PRECISION_BITS)
