"""Helper functions for array columns."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def string_array_literal(values: Sequence[str]) -> Column:
    """Return an ``array<string>`` literal that keeps its type even when empty."""
    return F.lit(list(values)).cast("array<string>")


def array_distinct_by(items: Column, key: Callable[[Column], Column]) -> Column:
    """Deduplicate an array by key, keeping the first item for each non-null key in the original order.

    Duplicates are found by sorting, which takes O(n log n) time and needs no shuffle.
    """
    indexed = F.transform(
        items,
        lambda item, i: F.struct(
            key(item).alias("key"), i.alias("at"), item.alias("item")
        ),
    )
    sorted_by_key = F.sort_array(
        F.filter(indexed, lambda entry: entry["key"].isNotNull())
    )

    def null_if_duplicate(entry: Column, previous_key: Column) -> Column:
        return F.when(
            entry.isNotNull() & ~entry["key"].eqNullSafe(previous_key),
            entry.dropFields("key"),
        )

    deduplicated = bind(
        sorted_by_key,
        lambda entries: F.zip_with(
            entries, F.array_prepend(entries["key"], F.lit(None)), null_if_duplicate
        ),
    )
    return F.sort_array(F.array_compact(deduplicated))["item"]


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it several times."""
    return F.get(F.transform(F.array(value), func), 0)
