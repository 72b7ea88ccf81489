"""Build a reliable daily price by screening out bad values and merging multiple sources."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.arrays import bind
from tidemark.functions.identifiers import asset_of
from tidemark.functions.periods import coin_days, utc_date
from tidemark.functions.statistics import volatility
from tidemark.operators.keyed import first_per_key
from tidemark.sources.schemas import COIN_DAY_KEY


def flag_bad_prices(
    panel: DataFrame, radius_days: int = 3, factor: float = 10.0, min_prices: int = 3
) -> DataFrame:
    """Add a ``reason`` column that flags suspect prices as 'not_positive' or 'spike', and is otherwise null.

    A spike is above the rolling median times ``factor``, or below the median divided by ``factor``. The median covers
    the coin's positive prices within ``radius_days`` on either side, including the current row. Spike detection
    requires at least ``min_prices`` such prices.
    """

    def median(prices: Column) -> Column:
        lower, upper = (
            F.get(prices, F.shiftright(F.size(prices) - offset, 1)) for offset in (1, 0)
        )
        return F.when(F.size(prices) >= min_prices, lower / 2 + upper / 2)

    price = F.col("price")
    median_price = F.col("_typical")
    window_prices = F.collect_list(F.when(price > 0, price)).over(
        coin_days().rangeBetween(-radius_days, radius_days)
    )
    reason = F.when(price <= 0, "not_positive").when(
        (price > factor * median_price) | (price < median_price / factor), "spike"
    )
    with_median = panel.withColumn(
        "_typical", bind(F.sort_array(window_prices), median)
    )
    return with_median.withColumn("reason", reason).drop("_typical")


def summarise_price_screening(flagged: DataFrame) -> DataFrame:
    """Count accepted and rejected prices per coin and month, and compute volatility before and after screening."""
    price, reason = F.col("price"), F.col("reason")
    return (
        flagged.where(price.isNotNull())
        .groupBy("asset", F.trunc("date", "month").alias("month_start"))
        .agg(
            F.count_if(reason.isNull()).alias("kept"),
            F.count_if(reason == "not_positive").alias("not_positive"),
            F.count_if(reason == "spike").alias("spikes"),
            volatility(price).alias("volatility_before"),
            volatility(F.when(reason.isNull(), price)).alias("volatility_after"),
        )
    )


def get_opening_ticks(ticks: DataFrame) -> DataFrame:
    """Return the earliest tick with a positive price for each coin and UTC day."""
    return first_per_key(
        ticks.where(F.col("price") > 0).withColumn("date", utc_date(F.col("ts"))),
        COIN_DAY_KEY,
        "ts",
    )


def get_opening_entries(entries: DataFrame) -> DataFrame:
    """Return the first listing entry with a positive price for each coin and UTC day."""
    valid_entries = entries.withColumnRenamed("current_price", "price").where(
        F.col("price") > 0
    )
    keyed = valid_entries.withColumns(
        {"asset": asset_of(F.col("coin_id")), "date": utc_date(F.col("pulled_at"))}
    )
    return first_per_key(keyed, COIN_DAY_KEY, "pulled_at", "pull_id", "entry_no")


def merge_sources(panels: Mapping[str, DataFrame]) -> DataFrame:
    """Merge the positive prices in ``panels`` into one row per coin and day, giving earlier sources priority.

    Price and market cap both come from the first source with a positive price. The ``sources`` count and the lowest
    and highest prices show where the sources disagree.
    """
    ranked = (
        panel.where(F.col("price") > 0).select(
            *COIN_DAY_KEY, "price", "market_cap", F.lit(rank).alias("rank")
        )
        for rank, panel in enumerate(panels.values())
    )
    return (
        reduce(DataFrame.union, ranked)
        .groupBy(*COIN_DAY_KEY)
        .agg(
            F.get(F.lit(list(panels)), F.min("rank")).alias("source"),
            F.min_by("price", "rank").alias("price"),
            F.min_by("market_cap", "rank").alias("market_cap"),
            F.count("*").cast("int").alias("sources"),
            F.min("price").alias("low_price"),
            F.max("price").alias("high_price"),
        )
    )
