"""Market listings, either pulled from the data provider or derived from stored history.

A pull is one row with an array of entries. Arrays are processed within their row and duplicate deliveries are removed
afterwards, when only a few narrow rows per pull are left to shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.arithmetic import percent_change
from tidemark.functions.arrays import array_distinct_by
from tidemark.functions.extremes import greatest_coin, least_coin, nonzero_least
from tidemark.functions.statistics import mean_error_bound
from tidemark.operators.keyed import first_per_key, top_n_per_key
from tidemark.operators.series import CHANGE_DAYS
from tidemark.session import checkpoint_dataframe

TOP_COINS = 5

# Maps each listing column to its source field in the entry struct.
_LISTING_COLUMNS = {
    "coin_id": "id",
    "coin_name": "name",
    "current_price": "current_price",
    "market_cap": "market_cap",
    "price_change_7d": "price_change_percentage_7d",
}


def explode_listing_entries(pulls: DataFrame) -> DataFrame:
    """Explode pulls into one row per entry with a non-null coin ID. ``entry_no`` is its 1-based array position."""
    entries = pulls.select(
        "pull_id", "pulled_at", F.posexplode("entries").alias("at", "entry")
    )
    valid_entries = entries.where(F.col("entry.id").isNotNull())
    return valid_entries.select(
        "pull_id", (F.col("at") + 1).alias("entry_no"), "pulled_at", *_listing_columns()
    )


def get_top_coins_per_pull(pulls: DataFrame, count: int = TOP_COINS) -> DataFrame:
    """Return each pull's top ``count`` coins by market cap, using the first entry of any duplicated coin."""

    def market_cap_sort_key(entry: Column, index: Column) -> Column:
        return F.struct(
            entry["market_cap"].isNull(),
            -entry["market_cap"],
            index,
            entry.alias("entry"),
        )

    coins = array_distinct_by(F.col("entries"), lambda entry: entry["id"])
    top_entries = F.slice(
        F.sort_array(F.transform(coins, market_cap_sort_key)), 1, count
    )["entry"]
    ranked = pulls.select(
        "pull_id", "pulled_at", F.posexplode(top_entries).alias("at", "entry")
    )
    return ranked.select(
        "pull_id", (F.col("at") + 1).alias("place"), "pulled_at", *_listing_columns()
    ).distinct()


def compute_mean_change_by_name(listing: DataFrame) -> DataFrame:
    """Compute the mean 7-day change per coin name.

    ``is_leader`` flags every name tied for the highest mean, allowing for floating-point error.
    """
    change = F.col("price_change_7d")
    mean = F.col("coin_price_change_7d")
    error = F.col("error")
    aggregates = F.count("*").alias("listings"), F.avg(change).alias(
        "coin_price_change_7d"
    )
    stats = checkpoint_dataframe(
        listing.groupBy("coin_name").agg(
            *aggregates, mean_error_bound(change).alias("error")
        )
    )
    is_leader = mean + error >= stats.agg(F.max(mean - error)).scalar()
    return stats.withColumn("is_leader", F.coalesce(is_leader, F.lit(False))).drop(
        "error"
    )


def get_top_movers_per_pull(pulls: DataFrame) -> DataFrame:
    """Return each pull's highest 7-day change and its lowest non-zero one, with the corresponding coins."""
    coins = F.col("entries.id")
    changes = F.col("entries.price_change_percentage_7d")
    return pulls.select(
        "pull_id",
        F.array_max(changes).alias("greatest_change"),
        greatest_coin(coins, changes).alias("greatest_coin"),
        nonzero_least(changes).alias("nonzero_least_change"),
        least_coin(coins, changes).alias("least_coin"),
    ).distinct()


def latest_entries(entries: DataFrame) -> DataFrame:
    """Return each coin's entry from the latest pull that lists it."""
    return first_per_key(
        entries, ["coin_id"], F.desc("pulled_at"), F.desc("pull_id"), "entry_no"
    )


def get_top_assets(
    panel: DataFrame,
    as_of: date,
    scopes: Mapping[str, DataFrame | None],
    count: int = TOP_COINS,
) -> DataFrame:
    """Return the top ``count`` coins in each scope by their latest market cap on or before ``as_of``.

    ``scopes`` maps each scope name to its coins, or to None for all coins. A single aggregation over a few columns
    finds the top coins, and only their rows are then read in full.
    """
    history = panel.where(F.col("date") <= as_of)
    latest = history.groupBy("asset").agg(
        F.max("date").alias("latest"), F.max_by("market_cap", "date").alias("size")
    )
    order_by = (F.desc_nulls_last("size"), F.asc("asset"))

    def get_top_in_scope(scope: str, coins: DataFrame | None) -> DataFrame:
        candidates = (
            latest if coins is None else latest.join(coins, "asset", "left_semi")
        )
        return (
            candidates.orderBy(*order_by).limit(count).withColumn("scope", F.lit(scope))
        )

    top_assets = reduce(
        DataFrame.unionByName,
        (get_top_in_scope(scope, coins) for scope, coins in scopes.items()),
    )
    is_latest = F.col("date") == F.col("latest")
    is_baseline = F.col("date") == F.date_sub("latest", CHANGE_DAYS)
    top_asset_rows = history.join(F.broadcast(top_assets), "asset").where(
        is_latest | is_baseline
    )
    details = top_asset_rows.groupBy("scope", "asset", "size").agg(
        *(F.max_by(name, "date").alias(name) for name in ("id", "name", "price")),
        F.max(F.when(is_baseline, F.col("price"))).alias("earlier_price"),
    )
    return top_n_per_key(details, ["scope"], count, *order_by).select(
        "scope",
        "place",
        "asset",
        F.col("id").alias("coin_id"),
        F.col("name").alias("coin_name"),
        F.col("price").alias("current_price"),
        F.col("size").alias("market_cap"),
        percent_change(F.col("earlier_price"), F.col("price")).alias("price_change_7d"),
    )


def _listing_columns() -> list[Column]:
    return [
        F.col("entry")[field].alias(name) for name, field in _LISTING_COLUMNS.items()
    ]
