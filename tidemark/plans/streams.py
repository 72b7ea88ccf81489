"""Streaming jobs that use an input table's directory as their file source.

Each call processes the files that have arrived since the last call with the same ``out_dir``, stops, and returns its
output table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.inputs import read_table, read_table_stream, to_panel
from tidemark.streaming import market, metrics, responses
from tidemark.warehouse import Warehouse


def stream_typed_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse incoming snapshot responses into typed rows, one per valid response."""
    responses_stream = read_table_stream(spark, data_dir, "snapshot_responses")
    return responses.append_typed_responses(
        responses_stream, Warehouse(spark, out_dir).path("typed_responses")
    )


def stream_snapshot_dedupe(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate responses to exactly one row per (asset, date), regardless of how late they arrive."""
    responses_stream = read_table_stream(spark, data_dir, "snapshot_responses")
    return responses.append_deduplicated_prices(
        responses_stream, Warehouse(spark, out_dir).path("first_answers")
    )


def stream_history_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the latest response per (asset, date) into a price panel seeded from the typed history."""
    responses_stream = read_table_stream(spark, data_dir, "snapshot_responses")
    typed_df = read_table(spark, data_dir, "daily_history", missing_ok=True)
    return responses.upsert_current_panel(
        responses_stream, Warehouse(spark, out_dir).path("current_panel"), typed_df
    )


def stream_monthly_volatility(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update each coin's monthly average price and volatility as typed rows arrive."""
    panel_stream = to_panel(read_table_stream(spark, data_dir, "daily_history"))
    return metrics.upsert_monthly_volatility(
        panel_stream, Warehouse(spark, out_dir).path("monthly_volatility")
    )


def stream_moving_average(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update each coin's seven-day moving average as typed rows arrive, recomputing it after backfills."""
    panel_stream = to_panel(read_table_stream(spark, data_dir, "daily_history"))
    return metrics.upsert_moving_average(
        panel_stream, Warehouse(spark, out_dir).path("moving_averages")
    ).drop("price")


def stream_tick_hours(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate incoming charts into hourly price statistics, deduplicating ticks where charts overlap."""
    charts_stream = read_table_stream(spark, data_dir, "market_charts")
    return market.upsert_hourly_tick_stats(
        charts_stream, Warehouse(spark, out_dir).path("tick_hours")
    )


def stream_latest_listing(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the latest market listing entry for each coin from the stream of listing pulls."""
    pulls_stream = read_table_stream(spark, data_dir, "listing_pulls")
    return market.upsert_latest_listing(
        pulls_stream, Warehouse(spark, out_dir).path("latest_listing")
    )
