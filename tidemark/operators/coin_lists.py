"""Parse user-entered coin lists and determine which days to download."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.arrays import array_distinct_by
from tidemark.functions.identifiers import asset_of, split_coin_ids
from tidemark.functions.periods import request_date
from tidemark.operators.day_sets import exclude_existing_days
from tidemark.operators.keyed import salted_join, repartition_by_key

# Number of days before its run date that a download covers.
LOOKBACK_DAYS = 365


def explode_coin_lists(coin_lists: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Return one row per list and coin, numbered from 1 in order of first occurrence.

    The ``carried`` columns are passed through. No shuffle is required.
    """
    coin_ids = array_distinct_by(split_coin_ids(F.col("coins")), asset_of)
    members = coin_lists.select(
        "list_id", *carried, F.posexplode(coin_ids).alias("at", "coin_id")
    )
    ordinal = (F.col("at") + 1).alias("ordinal")
    return members.select(
        "list_id",
        *carried,
        ordinal,
        "coin_id",
        asset_of(F.col("coin_id")).alias("asset"),
    )


def flag_known_coins(members: DataFrame, universe: DataFrame) -> DataFrame:
    """Add a ``known`` column to ``members`` indicating whether the coin is in ``universe``."""
    known_assets = universe.select("asset", F.lit(True).alias("known"))
    flagged = salted_join(
        members, known_assets, ["asset"], salt_by="list_id", how="left"
    )
    return flagged.select(*members.columns, F.col("known").isNotNull().alias("known"))


def get_expected_days(
    coin_lists: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return the distinct coin-days requested by any list.

    Each coin's overlapping date ranges are trimmed before exploding, so every day is generated only once, even for a
    coin that is on every list.
    """
    runs = coin_lists.select(
        F.explode(split_coin_ids(F.col("coins"))).alias("coin_id"), "run_date"
    ).distinct()
    previous_run_date = F.lag("run_date").over(
        Window.partitionBy("coin_id").orderBy("run_date")
    )
    range_start = F.greatest(
        F.date_sub("run_date", lookback_days), F.date_add(previous_run_date, 1)
    )
    runs = repartition_by_key(runs, "coin_id").withColumn("since", range_start)
    return runs.select(
        "coin_id", F.explode(F.sequence("since", "run_date")).alias("date")
    )


def get_stored_days(raw: DataFrame) -> DataFrame:
    """Return the ``coin_id`` and ``date`` of raw rows whose ``id`` matches the requested coin."""
    return raw.where(F.col("asset") == asset_of(F.col("id"))).select(
        F.col("id").alias("coin_id"), "date"
    )


def missing_days(expected: DataFrame, raw: DataFrame) -> DataFrame:
    """Return the expected coin-days that are not stored in ``raw``."""
    return exclude_existing_days(
        expected, get_stored_days(raw), coin="coin_id"
    ).withColumns(
        {
            "asset": asset_of(F.col("coin_id")),
            "request_date": request_date(F.col("date")),
        }
    )
