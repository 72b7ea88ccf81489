"""Coin ids, asset names and row keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches leading or trailing Unicode whitespace.
_OUTER_WHITESPACE_PATTERN = r"(?U)\A\s+|(?<!\s)\s+\z"


def asset_of(coin_id: Column) -> Column:
    """Convert a provider coin id to its warehouse asset name by replacing hyphens with underscores."""
    return F.replace(coin_id, F.lit("-"), F.lit("_"))


def split_coin_ids(text: Column) -> Column:
    """Split a user-supplied, comma-separated list into trimmed coin ids, dropping empty entries."""
    coin_ids = F.transform(
        F.split(text, ","),
        lambda token: F.regexp_replace(token, _OUTER_WHITESPACE_PATTERN, ""),
    )
    return F.array_remove(coin_ids, "")


def entity_key(coin_id: Column, day: Column) -> Column:
    """Build a snapshot's declared key, such as ``abc_2024-03-09``. A null id is treated as an empty string."""
    return F.concat_ws("", coin_id, F.lit("_"), day.cast("string"))
