"""Maximum and minimum values, and the corresponding coins (argmax and argmin).

Nulls are always ignored. Zeros count towards the maximum but are excluded from the minimum, because a zero usually
means that a coin has no data. Use the aggregates for long-format tables and the array functions for wide-format rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.arithmetic import is_nonzero


def leader(name: Column, value: Column, precedence: Column) -> Column:
    """Aggregate: return the name with the largest value. Ties go to the lowest ``precedence``."""
    return F.min_by(name, F.when(value.isNotNull(), F.struct(-value, precedence)))


def laggard(name: Column, value: Column, precedence: Column) -> Column:
    """Aggregate: return the name with the smallest non-zero value, or null. Ties go to the lowest ``precedence``."""
    return F.min_by(name, F.when(is_nonzero(value), F.struct(value, precedence)))


def nonzero_min(value: Column) -> Column:
    """Aggregate: return the smallest non-zero value, or 0 if there is none."""
    return F.coalesce(F.min(F.when(is_nonzero(value), value)), F.lit(0.0))


def greatest_coin(names: Column, values: Column) -> Column:
    """Return the name with the largest value, given two parallel arrays. Ties go to the first element."""
    return _name_at(names, values, F.array_max)


def least_coin(names: Column, values: Column) -> Column:
    """Return the name at the index of the smallest non-zero value, or null. Ties go to the first element."""
    return _name_at(names, values, _min_nonzero)


def nonzero_least(values: Column) -> Column:
    """Return the smallest non-zero element of an array, or 0 if there is none."""
    return F.coalesce(_min_nonzero(values), F.lit(0.0))


def greatest_named(*pairs: tuple[Column | str, Column]) -> Column:
    """Return the name of the ``(name, value)`` pair with the largest value. Ties go to the first pair."""
    return greatest_coin(
        F.array(*(F.lit(name) for name, _ in pairs)),
        F.array(*(value for _, value in pairs)),
    )


def _min_nonzero(values: Column) -> Column:
    return F.array_min(F.filter(values, is_nonzero))


def _name_at(
    names: Column, values: Column, selector: Callable[[Column], Column]
) -> Column:
    return F.get(names, F.array_position(values, selector(values)).cast("int") - 1)
