"""Jobs that load the warehouse: responses into the raw history, and raw history into the typed history."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.arithmetic import safe_division
from tidemark.operators import audits, history, wide
from tidemark.operators.day_sets import flag_existing_days
from tidemark.operators.fields import (
    PANEL_FIELDS,
    PRICE,
    VOLUME,
    JsonField,
    extract_fields,
    explode_currency_quotes,
)
from tidemark.session import checkpoint_dataframe
from tidemark.settings import AS_OF_DATE
from tidemark.sources.inputs import read_landed_responses, read_table, table_path
from tidemark.sources.schemas import COIN_DAY_KEY, IDENTITY_COLUMNS, SECTION_COLUMNS
from tidemark.warehouse import Warehouse

# Alternative field mappings that extract euro prices and community metrics instead of the default fields.
EURO_FIELDS = {
    "current_price_eur": JsonField("market_data", "current_price.eur"),
    "total_volume_usd": VOLUME,
    "subscribers": JsonField("developer_data", "subscribers", "int"),
}
COMMUNITY_FIELDS = EURO_FIELDS | {
    "search_matches": JsonField("public_interest_stats", "search_matches", "int")
}


def warehouse_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    coins: Sequence[str] | None = None,
    as_of: date = AS_OF_DATE,
    landing_dir: str | None = None,
) -> DataFrame:
    """Ingest responses, refresh the panels, correlations, time spine and statistics, and return the long panel.

    A new warehouse is seeded from the history tables in ``data_dir``. ``coins`` selects the coins for the wide panel
    and the correlations, and defaults to the watchlist. ``landing_dir`` holds the downloader's JSON files; if omitted,
    responses are read from ``data_dir``. To resume an interrupted run, rerun with the same ``out_dir``.
    """
    warehouse = Warehouse(spark, out_dir)
    warehouse.side_by_side(
        lambda: warehouse.raw.seed(_read_initial_table(spark, data_dir, "raw_history")),
        lambda: warehouse.typed.seed(
            _read_initial_table(spark, data_dir, "daily_history")
        ),
    )
    coins = (
        wide.collect_ordered_assets(read_table(spark, data_dir, "watchlist"))
        if coins is None
        else coins
    )
    responses_df = _read_responses(spark, data_dir, landing_dir)
    return warehouse.refresh(
        responses_df, read_table(spark, data_dir, "coin_universe"), coins, as_of
    )


def snapshot_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Append responses with new (asset, date) keys to the raw history and return the inserted rows.

    ``landing_dir`` holds the downloader's JSON files; if omitted, responses are read from ``data_dir``. Invalid
    responses are written to the ``rejected_responses`` table with a rejection reason.
    """
    warehouse = Warehouse(spark, out_dir)
    responses_df = _read_responses(spark, data_dir, landing_dir)
    warehouse.raw.seed(_read_initial_table(spark, data_dir, "raw_history"))
    section_count = F.size(F.array_compact(F.array(*SECTION_COLUMNS)))
    return warehouse.ingest(responses_df).select(
        *COIN_DAY_KEY,
        "fetch_id",
        *IDENTITY_COLUMNS,
        *SECTION_COLUMNS,
        section_count.alias("sections"),
    )


def raw_history_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = AS_OF_DATE,
) -> DataFrame:
    """Upsert the latest responses into the raw history, since the provider can still revise today and yesterday.

    Returns every row of the merged table with its price, ``origin`` and source ID.
    """
    warehouse = Warehouse(spark, out_dir)
    warehouse.raw.seed(_read_initial_table(spark, data_dir, "raw_history"))
    merged_df = warehouse.upsert(
        read_table(spark, data_dir, "snapshot_responses"), as_of
    )
    return extract_fields(merged_df, {"price_usd": PRICE}).select(
        F.coalesce("origin", F.lit("kept")).alias("origin"),
        F.coalesce("fetch_id", "row_id").alias("source_id"),
        *COIN_DAY_KEY,
        *IDENTITY_COLUMNS,
        "price_usd",
    )


def raw_history_compact(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the raw history deduplicated to the first row per (asset, date), and report the keys that had duplicates.

    To compact a warehouse in place, pass its directory as both ``data_dir`` and ``out_dir``.
    """
    warehouse = Warehouse(spark, out_dir)
    warehouse.raw.recover()
    raw_df = spark.read.schema(warehouse.raw.schema).parquet(
        table_path(data_dir, "raw_history")
    )
    duplicates_df = checkpoint_dataframe(audits.find_duplicate_days(raw_df))
    warehouse.raw.replace_partitions(history.deduplicate_raw_history(raw_df))
    return (
        warehouse.raw.read()
        .select(*COIN_DAY_KEY, F.col("row_id").alias("kept_row_id"))
        .join(duplicates_df, COIN_DAY_KEY)
    )


def typed_history_full_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the typed daily history from the full raw history, as in an initial load."""
    typed_df = history.build_typed_history(read_table(spark, data_dir, "raw_history"))
    return Warehouse(spark, out_dir).typed.rebuild(typed_df)


def typed_history_incremental(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append raw days after each coin's high-water mark; return all typed rows, flagging new ones as ``added``."""
    warehouse = Warehouse(spark, out_dir)
    warehouse.typed.seed(_read_initial_table(spark, data_dir, "daily_history"))
    existing_df = warehouse.typed.read()
    added_df = warehouse.load_newer(read_table(spark, data_dir, "raw_history"))
    return _union_with_added_flag(existing_df, added_df)


def typed_history_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill raw days missing from the typed history; return them, flagged ``late`` if below the high-water mark."""
    warehouse = Warehouse(spark, out_dir)
    warehouse.typed.seed(_read_initial_table(spark, data_dir, "daily_history"))
    high_water_df = history.high_water(warehouse.typed.read())
    added_df = warehouse.load_missing(read_table(spark, data_dir, "raw_history"))
    is_late = F.coalesce(F.col("date") < F.col("high_water"), F.lit(False))
    return added_df.join(high_water_df, "asset", "left").select(
        *added_df.columns, is_late.alias("late")
    )


def custom_field_extract(
    spark: SparkSession,
    data_dir: str,
    fields: Mapping[str, JsonField | Column] = COMMUNITY_FIELDS,
) -> DataFrame:
    """Extract custom typed ``fields`` from every raw row instead of the five default fields."""
    return extract_fields(read_table(spark, data_dir, "raw_history"), fields)


def custom_field_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    fields: Mapping[str, JsonField | Column] = EURO_FIELDS,
) -> DataFrame:
    """Load a typed history of custom ``fields``; return all of its rows, flagging new ones as ``added``.

    The first load populates the ``custom_history`` table for the days present in the typed history. The second
    appends the raw days after each coin's high-water mark.
    """
    warehouse = Warehouse(spark, out_dir)
    raw_df = read_table(spark, data_dir, "raw_history")
    table_name = "custom_history"
    initial_load_df = flag_existing_days(
        history.deduplicate_raw_history(raw_df),
        _read_initial_table(spark, data_dir, "daily_history"),
    ).where("is_held")
    warehouse.load_fields(initial_load_df, fields, table_name)
    existing_df = warehouse.field_table(raw_df, fields, table_name).read()
    return _union_with_added_flag(
        existing_df, warehouse.load_fields(raw_df, fields, table_name)
    )


def currency_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode per-currency prices, market caps and volumes into one row per coin, date and currency."""
    return explode_currency_quotes(
        history.deduplicate_raw_history(read_table(spark, data_dir, "raw_history"))
    )


def volume_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's daily turnover (volume / market cap) and implied supply (market cap / price); 0 if undefined."""
    measures_df = history.extract_daily_measures(
        read_table(spark, data_dir, "raw_history"), {**PANEL_FIELDS, "volume": VOLUME}
    )
    return measures_df.select(
        *COIN_DAY_KEY,
        safe_division(F.col("volume"), F.col("market_cap")).alias("turnover"),
        safe_division(F.col("market_cap"), F.col("price")).alias("implied_supply"),
    )


def _union_with_added_flag(existing_df: DataFrame, added_df: DataFrame) -> DataFrame:
    return existing_df.withColumn("added", F.lit(False)).unionByName(
        added_df.withColumn("added", F.lit(True))
    )


def _read_responses(
    spark: SparkSession, data_dir: str, landing_dir: str | None
) -> DataFrame:
    if landing_dir is None:
        return read_table(spark, data_dir, "snapshot_responses")
    return read_landed_responses(spark, landing_dir)


def _read_initial_table(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read the seed data for a new warehouse table from ``data_dir``; return an empty DataFrame if it is missing."""
    return read_table(spark, data_dir, table_name, missing_ok=True)
