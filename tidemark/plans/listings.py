"""Jobs that rank coins by market cap and price change."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import advice, listings
from tidemark.sources.inputs import read_panel, read_table
from tidemark.sources.outputs import overwrite_table
from tidemark.warehouse import Warehouse


def top_coins_listing(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the top five coins by market cap in each listing pull to the ``top_coins`` table."""
    top_coins_df = listings.get_top_coins_per_pull(
        read_table(spark, data_dir, "listing_pulls")
    )
    return overwrite_table(top_coins_df, Warehouse(spark, out_dir).path("top_coins"))


def listing_change_leader(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the 7-day price change per coin name over the top-five listings, and flag the highest."""
    return listings.compute_mean_change_by_name(
        listings.get_top_coins_per_pull(read_table(spark, data_dir, "listing_pulls"))
    )


def listing_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coins with the highest and the lowest non-zero 7-day price change in each listing pull."""
    return listings.get_top_movers_per_pull(
        read_table(spark, data_dir, "listing_pulls")
    )


def top_coins_as_of(
    spark: SparkSession, data_dir: str, as_of: date = date(2024, 2, 29)
) -> DataFrame:
    """Return the top five coins by market cap as of a date in the stored history, market-wide and on the watchlist."""
    scopes = {"all": None, "watchlist": read_table(spark, data_dir, "watchlist")}
    return listings.get_top_assets(read_panel(spark, data_dir), as_of, scopes)


def recommendation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest buying the previous week's best performer among each list's top five coins against holding all five."""
    return advice.backtest_best_mover(
        read_table(spark, data_dir, "coin_lists"), read_panel(spark, data_dir)
    )
