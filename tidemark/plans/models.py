"""Jobs that publish the warehouse's models: panels, the time spine and yearly statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import catalog
from tidemark.operators import history, listings, panels, prices, ticks, wide
from tidemark.session import resolve_output_dir
from tidemark.settings import CONFIGURED_COINS
from tidemark.sources.inputs import read_panel, read_table
from tidemark.sources.schemas import COIN_DAY_KEY
from tidemark.warehouse import Warehouse


def long_panel_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the long price panel: one row per date for each coin in the universe."""
    typed_df = read_table(spark, data_dir, "daily_history")
    universe_df = read_table(spark, data_dir, "coin_universe")
    return Warehouse(spark, out_dir).publish_long_panel(typed_df, universe_df)


def wide_panel_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    coins: Sequence[str] = CONFIGURED_COINS,
) -> DataFrame:
    """Rebuild the wide panel: one row per date of ``coins[0]``, with price and market cap columns for each coin."""
    return Warehouse(spark, out_dir).publish_wide_panel(
        read_table(spark, data_dir, "daily_history"), coins
    )


def wide_panel_incremental(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    coins: Sequence[str] = CONFIGURED_COINS,
) -> DataFrame:
    """Append dates after the wide panel's high-water mark directly from raw JSON, and return the full panel.

    A new panel is seeded from the typed history.
    """
    warehouse = Warehouse(spark, out_dir)
    warehouse.growing_wide_panel(coins).seed(
        wide.to_wide(read_panel(spark, data_dir), coins, wide.SHORT_SUFFIXES)
    )
    return warehouse.extend_wide_panel(
        coins, read_table(spark, data_dir, "raw_history")
    )


def aligned_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align all coins to the anchor coin's calendar, adding rows for gaps: a scalable long form of the wide panel."""
    return panels.align_to_anchor(
        read_panel(spark, data_dir), read_table(spark, data_dir, "coin_universe")
    )


def time_spine_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the daily ``time_spine``, from ten years before the latest typed date to thirty days after it."""
    latest_date = (
        read_table(spark, data_dir, "daily_history").agg(F.max("date")).scalar()
    )
    return Warehouse(spark, out_dir).publish_time_spine(latest_date)


def yearly_stats_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ``yearly_stats`` view: each coin's row count, means and sample variances per year."""
    return Warehouse.publish_yearly_stats(read_table(spark, data_dir, "daily_history"))


def catalog_publish(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: str = "tidemark",
) -> DataFrame:
    """Publish the typed history, its yearly statistics and the SQL helpers to a database; return a yearly overview."""
    catalog.publish(
        read_table(spark, data_dir, "daily_history"),
        database,
        f"{resolve_output_dir(spark, out_dir)}/catalog",
    )
    return catalog.yearly_overview(read_table(spark, data_dir, "watchlist"), database)


def price_sources_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild ``daily_prices`` by source priority (typed history, chart ticks, listings), recording each row's source."""
    ticks_df = ticks.extract_ticks(
        read_table(spark, data_dir, "market_charts"), ["price", "market_cap"]
    )
    sources = {
        "history": read_panel(spark, data_dir),
        "chart": prices.get_opening_ticks(ticks_df),
        "listing": prices.get_opening_entries(
            listings.explode_listing_entries(
                read_table(spark, data_dir, "listing_pulls")
            )
        ),
    }
    return Warehouse(spark, out_dir).publish(
        prices.merge_sources(sources), "daily_prices", COIN_DAY_KEY
    )


def coin_identity_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build validity intervals (SCD Type 2) for each coin's symbol and name, to track coins across renames."""
    return history.build_identity_spans(read_table(spark, data_dir, "daily_history"))
