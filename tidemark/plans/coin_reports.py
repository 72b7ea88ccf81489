"""Reports with one row per coin and period, aligned to the dates of the anchor coin (the first in the universe)."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.periods import GRAINS
from tidemark.metrics import Basis, Fill, Market, TimeRange, coin_metrics
from tidemark.metrics.definitions import TIME_DIMENSION, CoinMetric, Statistic
from tidemark.operators import series
from tidemark.operators.keyed import repartition_by_key
from tidemark.settings import AS_OF_DATE

_GROWTH_METRICS = (
    "first_price_usd",
    "last_price_usd",
    "price_growth_rate",
    "first_market_cap_usd",
    "last_market_cap_usd",
    "market_cap_growth_rate",
)


def coin_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly mean, mean square and population variance of each coin's price and market cap."""
    metrics = [
        "average_price_usd",
        "average_price_usd_sq",
        "average_market_cap_usd",
        "average_market_cap_usd_sq",
        "price_variance",
        "market_cap_variance",
    ]
    return _select_report_columns(
        coin_metrics(Market.read(spark, data_dir), metrics, "month", Fill.DATED),
        "month",
        metrics,
    )


def coin_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's weekly price and market cap volatility (standard deviation divided by mean)."""
    metrics = ["price_volatility", "market_cap_volatility"]
    return _select_report_columns(
        coin_metrics(Market.read(spark, data_dir), metrics, "week", Fill.DATED),
        "week",
        metrics,
    )


def coin_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the growth of each coin's cumulative mean price and market cap from month start to month end."""
    return _select_report_columns(
        coin_metrics(Market.read(spark, data_dir), _GROWTH_METRICS, "month", Fill.SPAN),
        "month",
        _GROWTH_METRICS,
    )


def coin_growth_observed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's price and market cap growth between the first and last observations of each week."""
    weekly_df = coin_metrics(
        Market.read(spark, data_dir),
        _GROWTH_METRICS,
        "week",
        Fill.SPAN,
        basis=Basis.OBSERVED,
    )
    return _select_report_columns(weekly_df, "week", _GROWTH_METRICS)


def expanding_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's cumulative mean price and market cap per calendar day, using 0 before its first value."""
    daily_df = coin_metrics(
        Market.read(spark, data_dir),
        ["last_price_usd", "last_market_cap_usd"],
        "day",
        Fill.SPAN,
    )
    return daily_df.select(
        "asset",
        F.col("period").alias(TIME_DIMENSION),
        F.col("last_price_usd").alias("cumulative_price_usd"),
        F.col("last_market_cap_usd").alias("cumulative_market_cap_usd"),
    )


def moving_average_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's trailing 7-day average price for every calendar day whose window contains a price."""
    market = Market.read(spark, data_dir)
    daily_df = series.compute_daily_moving_average(
        repartition_by_key(market.dated_rows(), "asset").join(market.universe, "asset")
    )
    moving_avg = F.col("mean").alias("price_moving_average_7d")
    return daily_df.select(
        "asset", F.col("date").alias(TIME_DIMENSION), moving_avg, "prices"
    )


def moving_average_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's 7-day moving average price on the first and last day of every month."""
    month_end_metric = CoinMetric(
        "month_end_average_7d", Statistic.CLOSING_MOVING_AVERAGE, "price"
    )
    monthly_df = coin_metrics(
        Market.read(spark, data_dir),
        ["price_moving_average_7d", month_end_metric],
        "month",
        Fill.SPAN,
    )
    return _select_report_columns(
        monthly_df, "month", ["price_moving_average_7d", month_end_metric.name]
    )


def spine_filled_prices(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF_DATE
) -> DataFrame:
    """Compute each coin's monthly mean price over the full time spine, zero-filling gaps and flagging them ``filled``."""
    market = Market.read(spark, data_dir)
    spine = TimeRange.around(as_of)
    monthly_df = coin_metrics(
        market, ["average_price_usd"], "month", Fill.SPAN, time_range=spine
    )
    avg_price = F.col("average_price_usd")
    filled_df = monthly_df.withColumns(
        {"average_price_usd": F.zeroifnull(avg_price), "filled": avg_price.isNull()}
    )
    return _select_report_columns(filled_df, "month", ["average_price_usd", "filled"])


def metrics_all_grains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's mean price, mean market cap and price volatility at every time grain in a single scan."""
    metrics = ["average_price_usd", "average_market_cap_usd", "price_volatility"]
    metrics_df = coin_metrics(Market.read(spark, data_dir), metrics, GRAINS)
    return metrics_df.select(
        "asset", "grain", F.col("period").alias(TIME_DIMENSION), "days", *metrics
    )


def metrics_by_symbol_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarterly metrics per coin, symbol and name. A new symbol or name starts a new cumulative mean."""
    metrics = ["average_price_usd", "average_market_cap_usd", "last_price_usd"]
    dimensions = ["symbol", "name"]
    quarterly_df = coin_metrics(
        Market.read(spark, data_dir), metrics, "quarter", dimensions=dimensions
    )
    return _select_report_columns(quarterly_df, "quarter", metrics, dimensions)


def metrics_filtered(
    spark: SparkSession,
    data_dir: str,
    where: str = "market_cap >= 1000000",
    start: date = date(2023, 7, 15),
    end: date = date(2024, 1, 15),
) -> DataFrame:
    """Compute monthly price metrics from ``start`` to ``end`` for rows matching the ``where`` predicate.

    The cumulative means still include matching rows before ``start``.
    """
    metrics = ["average_price_usd", "first_price_usd", "last_price_usd"]
    monthly_df = coin_metrics(
        Market.read(spark, data_dir).where(where),
        metrics,
        "month",
        time_range=TimeRange(start, end),
    )
    return _select_report_columns(monthly_df, "month", metrics)


def _select_report_columns(
    df: DataFrame, grain: str, value_cols: Sequence[str], dimensions: Sequence[str] = ()
) -> DataFrame:
    return df.select(
        "asset",
        *dimensions,
        F.col("period").alias(f"{TIME_DIMENSION}__{grain}"),
        *value_cols,
    )
