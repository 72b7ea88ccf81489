"""Streaming jobs for snapshot responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.fields import MARKET_CAP, PRICE
from tidemark.operators.keyed import first_per_key
from tidemark.operators.responses import parse_typed_snapshots
from tidemark.sources.journaled_table import JournaledTable
from tidemark.sources.schemas import BIGINT, COIN_DAY_KEY, DATE, DOUBLE, TEXT, columns
from tidemark.sources.stored_table import StoredTable, by_month
from tidemark.streaming.sinks import (
    get_coin_bucket_partitioning,
    run_append_stream,
    run_upsert_stream,
)

CURRENT_PANEL_SCHEMA = columns(
    asset=TEXT,
    date=DATE,
    fetch_id=BIGINT,
    current_price_usd=DOUBLE,
    market_cap_usd=DOUBLE,
)


def append_typed_responses(responses_df: DataFrame, path: str) -> DataFrame:
    """Append a typed row for each valid response. The query is stateless, so duplicates are not removed."""
    return run_append_stream(parse_typed_snapshots(responses_df), path)


def append_deduplicated_prices(
    responses_df: DataFrame, path: str, forget_after: str | None = None
) -> DataFrame:
    """Append one price per coin and day, taken from the first valid response to arrive.

    By default, deduplication state is kept indefinitely, at a few bytes per key. ``forget_after`` (e.g. ``"400 days"``)
    sets a watermark that bounds the state, at the cost of dropping dates that far behind the latest date seen.
    """
    snapshots_df = parse_typed_snapshots(responses_df, {"price_usd": PRICE})
    if forget_after is None:
        deduplicated_df = snapshots_df.dropDuplicates(COIN_DAY_KEY)
    else:
        timestamped_df = snapshots_df.withColumn(
            "day_start", F.col("date").cast("timestamp")
        )
        deduplicated_df = timestamped_df.withWatermark(
            "day_start", forget_after
        ).dropDuplicatesWithinWatermark(COIN_DAY_KEY)
    return run_append_stream(
        deduplicated_df.select(*COIN_DAY_KEY, "fetch_id", "price_usd"), path
    )


def upsert_current_panel(
    responses_df: DataFrame, path: str, initial_history_df: DataFrame | None = None
) -> DataFrame:
    """Upsert one row per coin and day from the valid response with the highest ``fetch_id``.

    A new table is seeded with ``initial_history_df``, if given. Responses always take precedence over seeded rows.
    """
    spark = responses_df.sparkSession
    table = StoredTable(
        spark,
        path,
        CURRENT_PANEL_SCHEMA,
        COIN_DAY_KEY,
        [by_month(), get_coin_bucket_partitioning(spark, path)],
    )
    if initial_history_df is not None:
        table.seed(initial_history_df)
    snapshots_df = parse_typed_snapshots(
        responses_df, {"current_price_usd": PRICE, "market_cap_usd": MARKET_CAP}
    )

    def get_latest_records(df: DataFrame) -> DataFrame:
        return first_per_key(df, COIN_DAY_KEY, F.desc_nulls_last("fetch_id"))

    return run_upsert_stream(
        snapshots_df.select(*CURRENT_PANEL_SCHEMA.names),
        JournaledTable(table, get_latest_records),
    )
