"""Data quality jobs: key uniqueness, load progress, price quality and cross-source reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.arithmetic import percent_change
from tidemark.functions.identifiers import asset_of
from tidemark.operators import audits, listings, prices, ticks
from tidemark.session import materialize
from tidemark.sources.inputs import read_panel, read_table
from tidemark.sources.schemas import COIN_DAY_KEY
from tidemark.warehouse import Warehouse


def entity_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate (id, date) entity keys in the raw history."""
    return audits.find_duplicate_entity_keys(read_table(spark, data_dir, "raw_history"))


def load_high_water(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each coin's high-water mark, pending raw days, and backfilled days an incremental load would skip."""
    return audits.compute_load_backlog(
        read_table(spark, data_dir, "raw_history"),
        read_table(spark, data_dir, "daily_history"),
    )


def raw_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw snapshots per coin and month, breaking down missing or invalid prices by reason."""
    return audits.profile_price_quality(read_table(spark, data_dir, "raw_history"))


def raw_typed_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report (asset, date) keys missing from the raw or typed history, or whose price was restated by over 1 percent."""
    raw_df = read_table(spark, data_dir, "raw_history")
    return audits.reconcile_prices(raw_df, read_table(spark, data_dir, "daily_history"))


def price_spike_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine non-positive prices and isolated spikes, and report their effect on each coin's monthly volatility.

    Writes the flagged rows and their reason to ``quarantined_prices``, and all rows to ``screened_history`` with the
    quarantined prices set to null.
    """
    flagged_df = materialize(prices.flag_bad_prices(read_panel(spark, data_dir)))
    warehouse = Warehouse(spark, out_dir)
    typed_df = flagged_df.withColumnsRenamed(
        {"price": "current_price_usd", "market_cap": "market_cap_usd"}
    )
    is_valid = F.isnull("reason")
    screened_df = typed_df.withColumn(
        "current_price_usd", F.when(is_valid, F.col("current_price_usd"))
    ).drop("reason")
    warehouse.side_by_side(
        lambda: warehouse.publish(
            typed_df.where(~is_valid), "quarantined_prices", COIN_DAY_KEY
        ),
        lambda: warehouse.publish(screened_df, "screened_history", COIN_DAY_KEY),
    )
    return prices.summarise_price_screening(flagged_df)


def chart_alignment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each chart's three arrays have matching timestamps, since tick extraction zips them by position."""
    return ticks.check_chart_alignment(read_table(spark, data_dir, "market_charts"))


def listing_tick_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each listing price with the coin's latest chart tick as of the pull time."""
    entries_df = listings.explode_listing_entries(
        read_table(spark, data_dir, "listing_pulls")
    )
    asset = asset_of(F.col("coin_id")).alias("asset")
    quotes_df = entries_df.select(
        "pull_id", "entry_no", "pulled_at", asset, "current_price"
    )
    ticks_df = ticks.extract_priced_ticks(read_table(spark, data_dir, "market_charts"))
    deviation = percent_change(F.col("tick_price"), F.col("current_price")).alias(
        "deviation_pct"
    )
    joined_df = ticks.with_latest_tick(
        quotes_df.distinct(), "pulled_at", ticks_df, salt_by="pull_id"
    )
    return joined_df.select(
        "pull_id", "entry_no", "asset", "tick_ts", "tick_price", deviation
    )
