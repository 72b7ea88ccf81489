"""Streaming jobs for market charts and listing pulls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tidemark.functions.periods import utc_hour
from tidemark.operators.listings import latest_entries, explode_listing_entries
from tidemark.operators.ticks import deduplicate_points, explode_charts
from tidemark.sources.journaled_table import JournaledTable
from tidemark.sources.schemas import BIGINT, DOUBLE, INT, TEXT, TIMESTAMP, columns
from tidemark.sources.stored_table import StoredTable, by_utc_week
from tidemark.streaming.sinks import get_coin_bucket_partitioning, run_upsert_stream

_COIN_HOUR_KEY = ["asset", "hour_start"]
_POINT_SCHEMA = columns(ts=TIMESTAMP, price=DOUBLE, batch_id=BIGINT, position=INT)

HOURLY_TICK_STATS_SCHEMA = columns(
    asset=TEXT,
    hour_start=TIMESTAMP,
    ticks=BIGINT,
    mean_price=DOUBLE,
    low_price=DOUBLE,
    high_price=DOUBLE,
    points=ArrayType(_POINT_SCHEMA),
)

LATEST_LISTING_SCHEMA = columns(
    coin_id=TEXT,
    pull_id=BIGINT,
    pulled_at=TIMESTAMP,
    entry_no=INT,
    coin_name=TEXT,
    current_price=DOUBLE,
    market_cap=DOUBLE,
    price_change_7d=DOUBLE,
)


def upsert_hourly_tick_stats(charts_df: DataFrame, path: str) -> DataFrame:
    """Upsert hourly price statistics from overlapping charts, deduplicating points by coin and second.

    Each hourly row stores its deduplicated points (at most 3,600). This lets an earlier download that arrives late
    still replace a point, and ensures that statistics and points are updated in the same commit.
    """
    spark = charts_df.sparkSession
    table = StoredTable(
        spark,
        path,
        HOURLY_TICK_STATS_SCHEMA,
        _COIN_HOUR_KEY,
        [by_utc_week("hour_start"), get_coin_bucket_partitioning(spark, path)],
    )

    def merge_versions(versions_df: DataFrame) -> DataFrame:
        return _aggregate_hourly_stats(
            versions_df.select(*_COIN_HOUR_KEY, F.inline("points"))
        )

    single_point_columns = {
        "hour_start": utc_hour(F.col("ts")),
        "points": F.array(F.struct(*_POINT_SCHEMA.names)),
    }
    hourly_df = run_upsert_stream(
        explode_charts(charts_df, ["price"]).withColumns(single_point_columns),
        JournaledTable(table, merge_versions),
    )
    return hourly_df.where(F.col("ticks") > 0).drop("points")


def upsert_latest_listing(pulls_df: DataFrame, path: str) -> DataFrame:
    """Upsert one row per coin from the latest pull that lists it."""
    spark = pulls_df.sparkSession
    table = StoredTable(
        spark,
        path,
        LATEST_LISTING_SCHEMA,
        ["coin_id"],
        [get_coin_bucket_partitioning(spark, path, "coin_id")],
    )
    return run_upsert_stream(
        explode_listing_entries(pulls_df), JournaledTable(table, latest_entries)
    ).drop("entry_no")


def _aggregate_hourly_stats(points_df: DataFrame) -> DataFrame:
    return (
        deduplicate_points(points_df)
        .groupBy(*_COIN_HOUR_KEY)
        .agg(
            F.count("price").alias("ticks"),
            F.avg("price").alias("mean_price"),
            F.min("price").alias("low_price"),
            F.max("price").alias("high_price"),
            F.collect_list(F.struct(*_POINT_SCHEMA.names)).alias("points"),
        )
    )
