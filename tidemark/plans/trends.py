"""Price and market cap trend jobs. Each runs over all coins and dates in the typed history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import series
from tidemark.sources.inputs import read_panel


def price_change_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage price change per coin and day, relative to exactly seven days earlier."""
    changes_df = series.compute_price_changes(read_panel(spark, data_dir))
    return changes_df.withColumnsRenamed(
        {"price": "current_price", "change": "price_change_7d"}
    )


def average_change_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean 7-day price change per coin and month, and flag each month's top performer."""
    return series.compute_monthly_mean_change(
        read_panel(spark, data_dir)
    ).withColumnRenamed("mean", "average_change_7d")


def price_change_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly quantiles of 7-day price changes. Unlike min and max, these are robust to a single outlier."""
    return series.compute_monthly_change_quantiles(
        read_panel(spark, data_dir), {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    )


def market_cap_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all coins by market cap for each day, including market share and 7-day rank change."""
    return series.rank_by_market_cap(read_panel(spark, data_dir))


def moving_average_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the days on which a coin's price crosses its own seven-day moving average."""
    return series.find_moving_average_crossings(
        read_panel(spark, data_dir)
    ).withColumnRenamed("mean", "price_moving_average_7d")


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's largest peak-to-trough price decline, a risk metric that complements volatility."""
    return series.compute_max_drawdowns(read_panel(spark, data_dir))


def price_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a log-linear price trend for every coin and quarter."""
    return series.fit_quarterly_trends(read_panel(spark, data_dir))
