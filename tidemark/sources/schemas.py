"""Explicit schemas for the input tables. Schema inference is never used."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()


def columns(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


# Composite key shared by all daily tables.
COIN_DAY_KEY = ["asset", "date"]

# Snapshot fields that identify the coin, and nested sections stored as JSON strings.
IDENTITY_COLUMNS = ["id", "symbol", "name"]
SECTION_COLUMNS = ["market_data", "developer_data", "public_interest_stats"]

SNAPSHOT_RESPONSES_SCHEMA = columns(
    fetch_id=BIGINT,
    coin_id=TEXT,
    date=DATE,
    fetched_at=TIMESTAMP,
    status=INT,
    payload=TEXT,
)

RAW_HISTORY_SCHEMA = columns(
    row_id=BIGINT,
    asset=TEXT,
    date=DATE,
    **dict.fromkeys(IDENTITY_COLUMNS + SECTION_COLUMNS, TEXT),
)

DAILY_HISTORY_SCHEMA = columns(
    asset=TEXT,
    date=DATE,
    **dict.fromkeys(IDENTITY_COLUMNS, TEXT),
    current_price_usd=DOUBLE,
    market_cap_usd=DOUBLE,
    forks=INT,
    stars=INT,
    alexa_rank=INT,
)

MARKET_CHARTS_SCHEMA = columns(
    batch_id=BIGINT, asset=TEXT, prices=TEXT, market_caps=TEXT, total_volumes=TEXT
)

LISTING_ENTRY_SCHEMA = columns(
    **dict.fromkeys(IDENTITY_COLUMNS, TEXT),
    current_price=DOUBLE,
    market_cap=DOUBLE,
    price_change_percentage_7d=DOUBLE,
)
LISTING_PULLS_SCHEMA = columns(
    pull_id=BIGINT, pulled_at=TIMESTAMP, entries=ArrayType(LISTING_ENTRY_SCHEMA)
)

ORDERED_COINS_SCHEMA = columns(asset=TEXT, ordinal=BIGINT)

COIN_LISTS_SCHEMA = columns(list_id=BIGINT, run_date=DATE, coins=TEXT)

METRIC_REQUESTS_SCHEMA = columns(
    request_id=BIGINT,
    metrics=ArrayType(TEXT),
    group_by=ArrayType(TEXT),
    order_by=ArrayType(TEXT),
    row_limit=DOUBLE,
)

METRIC_CATALOG_SCHEMA = columns(
    metric=TEXT, metric_scope=TEXT, dimensions=ArrayType(TEXT)
)

INPUT_TABLE_SCHEMAS = {
    "snapshot_responses": SNAPSHOT_RESPONSES_SCHEMA,
    "raw_history": RAW_HISTORY_SCHEMA,
    "daily_history": DAILY_HISTORY_SCHEMA,
    "market_charts": MARKET_CHARTS_SCHEMA,
    "listing_pulls": LISTING_PULLS_SCHEMA,
    "coin_universe": ORDERED_COINS_SCHEMA,
    "watchlist": ORDERED_COINS_SCHEMA,
    "coin_lists": COIN_LISTS_SCHEMA,
    "metric_requests": METRIC_REQUESTS_SCHEMA,
    "metric_catalog": METRIC_CATALOG_SCHEMA,
}
