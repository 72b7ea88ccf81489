"""Market-wide reports: minimum and maximum price, volatility and growth, and the corresponding coins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.extremes import laggard, leader, nonzero_min
from tidemark.metrics import (
    MARKET_METRICS,
    Market,
    TimeRange,
    coin_metrics,
    query_metrics,
)
from tidemark.metrics.per_list import (
    PRICE_VOLATILITY_EXTREMES,
    volatility_extremes_by_list,
)
from tidemark.operators import coin_lists, history
from tidemark.operators.calendars import Calendar, get_anchor_coin
from tidemark.operators.fields import PRICE
from tidemark.session import checkpoint_dataframe, resolve_output_dir
from tidemark.settings import LARGE_COIN_METRICS, OVERVIEW_METRICS
from tidemark.sources.inputs import read_panel, read_table
from tidemark.sources.outputs import export
from tidemark.warehouse import Warehouse

_BY_MONTH = ("metric_time__month",)
_BY_WEEK = ("metric_time__week",)
_NEWEST_FIRST = ("-metric_time",)

_VOLATILITY_EXTREMES = (
    "max_market_cap_volatility_all_coins",
    "coin_with_max_market_cap_volatility",
    "min_market_cap_volatility_all_coins",
    "coin_with_min_market_cap_volatility",
    *PRICE_VOLATILITY_EXTREMES,
)


def volatility_report(
    spark: SparkSession, data_dir: str, months: int = 10
) -> DataFrame:
    """Return the most and least volatile coins, by price and by market cap, for each of the latest ``months``."""
    market = Market.read(spark, data_dir)
    return query_metrics(
        market, _VOLATILITY_EXTREMES, _BY_MONTH, order_by=_NEWEST_FIRST, limit=months
    )


def growth_report(spark: SparkSession, data_dir: str, weeks: int = 24) -> DataFrame:
    """Return the coins with the highest and lowest price growth rate for each of the latest ``weeks``."""
    metrics = [
        "coin_with_max_price_growth_rate",
        "max_price_growth_rate",
        "coin_with_min_price_growth_rate",
        "min_price_growth_rate",
    ]
    return query_metrics(
        Market.read(spark, data_dir),
        metrics,
        _BY_WEEK,
        order_by=_NEWEST_FIRST,
        limit=weeks,
    )


def metric_query(
    spark: SparkSession,
    data_dir: str,
    metrics: Sequence[str] = OVERVIEW_METRICS,
    group_by: Sequence[str] = _BY_WEEK,
    order_by: Sequence[str] = _NEWEST_FIRST,
    limit: float | None = 52.9,
    where: Column | str | None = None,
) -> DataFrame:
    """Run a metric query against ``data_dir``; defaults to the weekly overview of the last year."""
    return query_metrics(
        Market.read(spark, data_dir), metrics, group_by, where, order_by, limit
    )


def spine_metric_query(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    metrics: Sequence[str] = LARGE_COIN_METRICS,
    group_by: Sequence[str] = _BY_WEEK + _BY_MONTH,
    where: Column | str | None = "market_cap >= 100000000",
) -> DataFrame:
    """Publish the time spine and query metrics over its date range; defaults to large-cap coins by week and month."""
    latest_date = read_panel(spark, data_dir).agg(F.max("date")).scalar()
    time_range = TimeRange.of_spine(
        Warehouse(spark, out_dir).publish_time_spine(latest_date)
    )
    market = Market.read(spark, data_dir).where(F.col("date") >= time_range.first_day)
    return query_metrics(market, metrics, group_by, where, time_range=time_range)


def market_cap_growth_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coins with the highest and lowest market cap growth rate for each month."""
    metrics = [
        "max_market_cap_growth_rate",
        "coin_with_max_market_cap_growth_rate",
        "min_market_cap_growth_rate",
        "coin_with_min_market_cap_growth_rate",
    ]
    return query_metrics(Market.read(spark, data_dir), metrics, _BY_MONTH)


def metrics_without_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price and volatility extremes over the full history as a single row."""
    metrics = ["max_price_all_coins", "min_price_all_coins", *_VOLATILITY_EXTREMES]
    return query_metrics(Market.read(spark, data_dir), metrics)


def extremes_null_as_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly extremes, treating null per-coin values as zero to match legacy dashboards."""
    metrics = [
        "max_price_all_coins",
        "min_price_all_coins",
        "max_price_volatility_all_coins",
        "min_price_volatility_all_coins",
        "max_market_cap_volatility_all_coins",
    ]
    return query_metrics(
        Market.read(spark, data_dir), metrics, _BY_MONTH, null_as_zero=True
    )


def price_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's highest and lowest per-coin average price, and the number of coins with a price."""
    weekly_prices_df = coin_metrics(
        Market.read(spark, data_dir), ["average_price_usd"], "week"
    )
    return weekly_prices_df.groupBy(F.col("period").alias(*_BY_WEEK)).agg(
        MARKET_METRICS["max_price_all_coins"].aggregate(),
        MARKET_METRICS["min_price_all_coins"].aggregate(),
        F.count("average_price_usd").alias("priced_coins"),
    )


def volatility_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the monthly volatility extremes as ``volatility.json`` and ``volatility.csv``; return the CSV's rows."""
    metrics = [
        "max_price_volatility_all_coins",
        "min_price_volatility_all_coins",
        "max_market_cap_volatility_all_coins",
        "min_market_cap_volatility_all_coins",
    ]
    monthly_extremes_df = checkpoint_dataframe(
        query_metrics(
            Market.read(spark, data_dir), metrics, _BY_MONTH, order_by=_BY_MONTH
        )
    )
    export_dir = resolve_output_dir(spark, out_dir)
    export(monthly_extremes_df, f"{export_dir}/volatility.json", "json", replace=True)
    return export(
        monthly_extremes_df, f"{export_dir}/volatility.csv", "csv", replace=True
    )


def daily_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's largest and smallest coin in the universe by market cap. The minimum excludes zeros."""
    history_df = read_table(spark, data_dir, "daily_history").join(
        read_table(spark, data_dir, "coin_universe"), "asset"
    )
    coin = F.col("asset")
    market_cap = F.col("market_cap_usd")
    ordinal = F.col("ordinal")
    return history_df.groupBy("date").agg(
        F.max(market_cap).alias("max_market_cap"),
        leader(coin, market_cap, ordinal).alias("leader"),
        nonzero_min(market_cap).alias("min_market_cap"),
        laggard(coin, market_cap, ordinal).alias("laggard"),
    )


def raw_volatility_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's most and least volatile coins directly from raw JSON, for use without a typed history."""
    universe_df = read_table(spark, data_dir, "coin_universe")
    prices_df = history.extract_daily_measures(
        read_table(spark, data_dir, "raw_history"), {"price": PRICE}
    )
    calendar = Calendar.of_anchor(
        read_table(spark, data_dir, "raw_history"), get_anchor_coin(universe_df)
    )
    return query_metrics(
        Market(prices_df, universe_df, calendar), PRICE_VOLATILITY_EXTREMES, _BY_MONTH
    )


def list_volatility_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's most and least volatile coins per user list, aligned to the dates of the list's first coin."""
    members_df = coin_lists.explode_coin_lists(
        read_table(spark, data_dir, "coin_lists")
    )
    return volatility_extremes_by_list(
        members_df, read_panel(spark, data_dir)
    ).withColumnRenamed("month", *_BY_MONTH)
