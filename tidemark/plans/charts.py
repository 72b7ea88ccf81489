"""Jobs over downloaded price charts, which may overlap and conflict. Deduplication keeps the earliest download."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import ticks
from tidemark.sources.inputs import read_table
from tidemark.sources.stored_table import by_utc_month
from tidemark.warehouse import Warehouse


def chart_ticks_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the ticks table: one price, market cap and volume per coin and second."""
    charts = read_table(spark, data_dir, "market_charts")
    return Warehouse(spark, out_dir).publish(
        ticks.extract_ticks(charts), "ticks", ticks.TICK_KEY, by_utc_month("ts")
    )


def tick_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ticks into OHLC and mean prices per coin and UTC day, so that charts can feed the panel."""
    return ticks.build_daily_bars(
        ticks.extract_priced_ticks(read_table(spark, data_dir, "market_charts"))
    )


def tick_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing 7-day mean price at every tick. Ticks may be irregularly spaced."""
    prices = ticks.extract_ticks(
        read_table(spark, data_dir, "market_charts"), ["price"]
    )
    return ticks.with_trailing_tick_mean(prices).withColumnRenamed(
        "mean", "price_moving_average_7d"
    )
