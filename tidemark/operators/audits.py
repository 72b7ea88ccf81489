"""Data quality checks on the raw history: gaps, duplicates, invalid prices, coverage and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.identifiers import entity_key
from tidemark.functions.json_text import JsonReader
from tidemark.functions.periods import coin_days, year_label
from tidemark.operators.day_sets import (
    build_day_masks,
    mask_to_dates,
    in_mask,
    with_day_bit,
)
from tidemark.operators.fields import PRICE
from tidemark.operators.history import extract_daily_measures, find_unloaded_days
from tidemark.sources.schemas import COIN_DAY_KEY, IDENTITY_COLUMNS, SECTION_COLUMNS

# Theta sketches retain 2**14 hashes: counts are exact up to that cardinality and within about 0.8% above it.
_SKETCH_BITS = 14


def find_date_gaps(raw: DataFrame) -> DataFrame:
    """Return the missing date ranges between each coin's first and last stored date."""
    mask = F.col("mask")
    has_next_day = F.shiftright(mask, 1)
    has_previous_day = F.shiftleft(mask, 1)
    # Only dates at the boundary of a consecutive range or a month can border a gap, so explode only those.
    boundary_dates = mask_to_dates(
        mask.bitwiseAND(F.bitwise_not(has_next_day.bitwiseAND(has_previous_day)))
    )
    days = with_day_bit(
        build_day_masks(raw).select(
            "asset",
            has_next_day.alias("followed"),
            F.explode(boundary_dates).alias("date"),
        )
    )
    days = days.withColumn("next_date", F.lead("date").over(coin_days())).where(
        ~in_mask("followed")
    )
    return days.select(
        "asset",
        F.date_add("date", 1).alias("gap_start"),
        F.date_sub("next_date", 1).alias("gap_end"),
        (F.datediff("next_date", "date") - 1).alias("missing_days"),
    ).where(F.col("missing_days") > 0)


def find_duplicate_entity_keys(raw: DataFrame) -> DataFrame:
    """Return the entity keys that appear in more than one row."""
    key_counts = raw.groupBy(F.coalesce("id", F.lit("")).alias("id"), "date").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("asset").alias("assets"),
        F.min("row_id").alias("first_row_id"),
    )
    key = entity_key(F.col("id"), F.col("date")).alias("entity_key")
    return key_counts.where(F.col("row_count") > 1).select(
        key, "row_count", "assets", "first_row_id"
    )


def find_duplicate_days(raw: DataFrame) -> DataFrame:
    """Return duplicated coin-days with their row count (``copies``) and distinct payload count (``versions``)."""
    # Compare hashes to avoid shuffling the JSON text.
    payload_hash = F.unhex(
        F.sha2(F.to_json(F.struct(*IDENTITY_COLUMNS, *SECTION_COLUMNS)), 256)
    )
    counts = raw.groupBy(*COIN_DAY_KEY).agg(
        F.count("*").alias("copies"), F.count_distinct(payload_hash).alias("versions")
    )
    return counts.where(F.col("copies") > 1)


def profile_price_quality(raw: DataFrame) -> DataFrame:
    """Count rows per coin and month, split into usable prices and the first quality check failed."""
    reader = JsonReader(PRICE.column, texts=[PRICE.path])
    failure_conditions = {
        "missing": F.col(PRICE.column).isNull(),
        "malformed": ~reader.is_valid,
        "no_price": reader.at(PRICE.path).isNull(),
        "not_numeric": F.col("price").isNull(),
        "not_positive": F.col("price") <= 0,
    }
    quality = F.coalesce(
        *(F.when(condition, name) for name, condition in failure_conditions.items()),
        F.lit("usable"),
    )
    classified = (
        reader.parse(raw)
        .withColumn("price", PRICE.read(reader))
        .withColumn("quality", quality)
    )
    counts = (
        F.count_if(F.col("quality") == name).alias(name)
        for name in [*failure_conditions, "usable"]
    )
    by_month = classified.groupBy(
        "asset", F.trunc("date", "month").alias("month_start")
    )
    return by_month.agg(F.count("*").alias("row_count"), *counts)


def compute_load_backlog(raw: DataFrame, history: DataFrame) -> DataFrame:
    """Count, per coin, the raw days an incremental load would add and the older unloaded days it would skip."""
    pending = F.sum(F.bit_count("beyond_mark"))
    unloaded = F.sum(F.bit_count("unloaded"))
    by_coin = find_unloaded_days(raw, history).groupBy("asset", "high_water")
    return by_coin.agg(
        F.max("raw_latest").alias("raw_latest"),
        pending.alias("pending_days"),
        (unloaded - pending).alias("skipped_days"),
    )


def reconcile_prices(
    raw: DataFrame, history: DataFrame, tolerance: float = 0.01
) -> DataFrame:
    """Return coin-days found in only one table or whose prices differ by over ``tolerance`` times the typed price."""
    from_raw = extract_daily_measures(raw, {"raw_price": PRICE}).withColumn(
        "in_raw", F.lit(True)
    )
    from_typed = history.withColumnRenamed(
        "current_price_usd", "typed_price"
    ).withColumn("in_typed", F.lit(True))
    raw_price = F.col("raw_price")
    typed_price = F.col("typed_price")
    finding = (
        F.when(F.col("in_typed").isNull(), "raw_only")
        .when(F.col("in_raw").isNull(), "typed_only")
        .when(raw_price.isNull() != typed_price.isNull(), "null_mismatch")
        .when(
            F.abs(raw_price - typed_price) > tolerance * F.abs(typed_price), "restated"
        )
    )
    compared = from_raw.join(from_typed, COIN_DAY_KEY, "full").withColumn(
        "finding", finding
    )
    return compared.where(F.col("finding").isNotNull()).select(
        *COIN_DAY_KEY, "finding", raw_price, typed_price
    )


def estimate_coverage(raw: DataFrame) -> DataFrame:
    """Return row counts and approximate distinct coin and coin-day counts per month, per year and overall.

    Sketches are built once per month and merged for the yearly and overall totals. A theta sketch depends only on
    the set of input values, so duplicate days do not affect the estimates.
    """
    key_hashes = {"coins": F.xxhash64("asset"), "coin_days": F.xxhash64(*COIN_DAY_KEY)}
    monthly_sketches = raw.groupBy(F.trunc("date", "month").alias("month")).agg(
        F.count("*").alias("row_count"),
        *(
            F.theta_sketch_agg(key_hash, _SKETCH_BITS).alias(name)
            for name, key_hash in key_hashes.items()
        ),
    )
    totals = [
        F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count"),
        *(
            F.theta_sketch_estimate(F.theta_union_agg(name, _SKETCH_BITS)).alias(name)
            for name in key_hashes
        ),
    ]
    labels = F.array(F.date_format("month", "yyyy-MM"), year_label(F.col("month")))
    by_period = (
        monthly_sketches.withColumn("period", F.explode(labels))
        .groupBy("period")
        .agg(*totals)
    )
    return by_period.unionByName(
        monthly_sketches.agg(F.lit("overall").alias("period"), *totals)
    )
