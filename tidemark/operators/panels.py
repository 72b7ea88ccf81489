"""Long-format panels with one row per coin and day."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.statistics import variance
from tidemark.operators.calendars import Calendar, get_anchor_coin, fill_periods


def long_panel(panel: DataFrame, universe: DataFrame) -> DataFrame:
    """Build the published long panel: all rows for coins in ``universe``, with ``asset`` renamed to ``token``."""
    universe_panel = panel.join(universe, "asset", "left_semi")
    return universe_panel.select(
        "date", F.col("asset").alias("token"), "price", "market_cap"
    )


def union_asset_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union a small number of per-coin tables, adding an ``asset`` column that identifies each row's coin."""
    if not tables:
        raise ValueError("There are no tables to stack.")
    tagged = (
        df.select(F.lit(asset).alias("asset"), "*") for asset, df in tables.items()
    )
    return reduce(DataFrame.unionByName, tagged)


def align_to_anchor(panel: DataFrame, universe: DataFrame) -> DataFrame:
    """Return one row per coin in ``universe`` and anchor date. Gaps get null measures and ``present`` set to false."""
    calendar = Calendar.of_anchor(panel, get_anchor_coin(universe))
    filtered = panel.where(calendar.holds(F.col("date")))
    measures = filtered.select(
        "asset",
        F.col("date").alias("period"),
        "price",
        "market_cap",
        F.lit(True).alias("present"),
    )
    universe_panel = left_join_by_coin(universe.select("asset"), measures)
    filled = fill_periods(
        universe_panel, ["asset"], "day", calendar.first_day, calendar.last_day
    )
    aligned = filled.where(calendar.holds(F.col("period"))).withColumnRenamed(
        "period", "date"
    )
    return aligned.withColumn("present", F.col("present").isNotNull())


def left_join_by_coin(coins: DataFrame, df: DataFrame) -> DataFrame:
    """Left join ``coins`` to ``df``. The sort-merge join leaves the result partitioned by coin for later steps."""
    return coins.join(df.hint("merge"), "asset", "left")


def yearly_stats(history: DataFrame) -> DataFrame:
    """Compute the row count and the mean and sample variance of price and market cap, per coin and year."""
    price = F.col("current_price_usd")
    market_cap = F.col("market_cap_usd")
    stats = history.groupBy("asset", F.year("date").alias("analysis_date")).agg(
        F.count("*").alias("record_count"),
        F.avg(price).alias("avg_current_price_usd"),
        variance(price, sample=True).alias("current_price_variance"),
        F.avg(market_cap).alias("avg_market_cap_usd"),
        variance(market_cap, sample=True).alias("market_cap_variance"),
    )
    return stats.orderBy("asset", "analysis_date")
