"""Build the typed daily history from raw snapshots, as a full or incremental load."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.periods import coin_days
from tidemark.operators.calendars import Calendar
from tidemark.operators.day_sets import (
    mask_on_or_after,
    mask_to_dates,
    flag_existing_days,
    in_mask,
    with_day_bit,
)
from tidemark.operators.fields import DEFAULT_FIELDS, JsonField, extract_fields
from tidemark.operators.keyed import first_per_key
from tidemark.session import checkpoint_dataframe
from tidemark.sources.schemas import COIN_DAY_KEY

MAX_BROADCAST_BYTES = 128 << 20

# Estimated size of a broadcast bitmask row, excluding the asset name.
_MASK_ROW_BYTES = 64


def deduplicate_raw_history(raw: DataFrame) -> DataFrame:
    """Deduplicate raw rows by coin and day, keeping the first stored row regardless of its contents."""
    return first_per_key(raw, COIN_DAY_KEY, "row_id")


def build_typed_history(
    raw: DataFrame, fields: Mapping[str, JsonField | Column] = DEFAULT_FIELDS
) -> DataFrame:
    """Return one typed row per coin and day. Fields are extracted first to avoid shuffling JSON text."""
    return deduplicate_raw_history(extract_fields(raw, fields)).drop("row_id")


def extract_daily_measures(
    raw: DataFrame, fields: Mapping[str, JsonField]
) -> DataFrame:
    """Return only the numeric ``fields`` of ``build_typed_history``.

    With only numeric values, deduplication can use a hash aggregation instead of a sort.
    """
    measures = (F.min_by(name, "row_id").alias(name) for name in fields)
    return extract_fields(raw, fields).groupBy(*COIN_DAY_KEY).agg(*measures)


def high_water(history: DataFrame) -> DataFrame:
    """Return each coin's high-water mark: its latest loaded date."""
    return history.groupBy("asset").agg(F.max("date").alias("high_water"))


def find_unloaded_days(raw: DataFrame, target: DataFrame) -> DataFrame:
    """Return bitmasks of the raw days missing from ``target``, for each coin and month in either table.

    ``unloaded`` covers all missing days. ``beyond_mark`` covers only those strictly after the coin's ``high_water``
    mark, its latest date in ``target``. The two are equal for a coin with no high-water mark.
    """
    all_keys = raw.select(*COIN_DAY_KEY, F.lit(True).alias("is_raw")).union(
        target.select(*COIN_DAY_KEY, F.lit(False))
    )
    is_raw = F.col("is_raw")
    bit = F.col("bit")
    day = F.col("date")
    raw_mask, loaded_mask = (
        F.bit_or(F.when(condition, bit).otherwise(0)) for condition in (is_raw, ~is_raw)
    )
    months = with_day_bit(all_keys).groupBy("asset", "month")
    months = months.agg(
        raw_mask.bitwiseAND(F.bitwise_not(loaded_mask)).alias("unloaded"),
        F.max(F.when(is_raw, day)).alias("raw_latest"),
        F.max(F.when(~is_raw, day)).alias("high_water"),
    ).withColumn("high_water", F.max("high_water").over(Window.partitionBy("asset")))
    return months.withColumn(
        "beyond_mark",
        F.col("unloaded").bitwiseAND(mask_on_or_after(F.date_add("high_water", 1))),
    )


def days_beyond_mark(
    raw: DataFrame, target: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Return the first stored raw row for each day after the coin's high-water mark in ``target``."""
    return _select_rows_by_mask(
        find_unloaded_days(raw, target).withColumnRenamed("beyond_mark", "mask"),
        raw,
        max_broadcast_bytes,
    )


def days_not_loaded(
    raw: DataFrame, target: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Return the first stored raw row for each coin and day missing from ``target``, regardless of age."""
    return _select_rows_by_mask(
        find_unloaded_days(raw, target).withColumnRenamed("unloaded", "mask"),
        raw,
        max_broadcast_bytes,
    )


def get_pending_upserts(
    snapshots: DataFrame, existing: DataFrame, revisable_from: date
) -> DataFrame:
    """Return the snapshots to upsert into the raw history, with ``origin`` set to 'inserted' or 'replaced'.

    The latest snapshot for a coin and day is inserted if that key does not exist, and replaces the existing rows if
    its date is on or after ``revisable_from``. Replacement requires a higher ``fetch_id``, so the merge is idempotent.
    """
    revisable = existing.where(F.col("date") >= revisable_from)
    existing_fetch_ids = revisable.groupBy(*COIN_DAY_KEY).agg(
        F.max("fetch_id").alias("held_fetch_id")
    )
    is_newer = F.col("held_fetch_id").isNull() | (
        F.col("fetch_id") > F.col("held_fetch_id")
    )
    origin = F.when(~F.col("is_held"), "inserted").when(
        is_newer & (F.col("date") >= revisable_from), "replaced"
    )
    latest = first_per_key(snapshots, COIN_DAY_KEY, F.desc("fetch_id"))
    candidates = flag_existing_days(
        latest.join(existing_fetch_ids, COIN_DAY_KEY, "left"), existing
    )
    return candidates.select(*snapshots.columns, origin.alias("origin")).where(
        F.col("origin").isNotNull()
    )


def with_next_row_ids(df: DataFrame, existing: DataFrame) -> DataFrame:
    """Assign unique ``row_id`` values above all existing ones. IDs may have gaps, which avoids counting rows.

    On overflow, IDs are assigned below the existing minimum instead. This does not affect deduplication, because a
    new row is the only one for its coin and day.
    """
    id_bounds = existing.agg(
        F.array(F.zeroifnull(F.min("row_id")), F.zeroifnull(F.max("row_id")))
    ).scalar()
    # Sort so that a task retried after executor loss assigns the same IDs.
    numbered = df.sortWithinPartitions(*COIN_DAY_KEY).withColumn(
        "row_id", F.monotonically_increasing_id() + 1
    )
    return numbered.withColumn(
        "row_id",
        F.coalesce(
            F.try_add(id_bounds[1], "row_id"), F.try_subtract(id_bounds[0], "row_id")
        ),
    )


def build_identity_spans(history: DataFrame) -> DataFrame:
    """Build SCD Type 2 validity intervals for each coin's symbol and name.

    ``valid_to`` is exclusive, and null for the current interval.
    """
    identity = F.struct("symbol", "name")
    named = history.where(F.col("symbol").isNotNull() | F.col("name").isNotNull())
    change_date = F.when(
        ~identity.eqNullSafe(F.lag(identity).over(coin_days())), F.col("date")
    )
    dated = named.withColumn("opens", change_date).withColumn(
        "valid_from", F.max("opens").over(coin_days())
    )
    spans = dated.groupBy(
        "asset", F.col("valid_from").alias("date"), "symbol", "name"
    ).agg(F.count("*").alias("days"))
    valid_to = F.lead("date").over(coin_days()).alias("valid_to")
    return spans.select(
        "asset", F.col("date").alias("valid_from"), valid_to, "symbol", "name", "days"
    )


def _select_rows_by_mask(
    masks: DataFrame, raw: DataFrame, max_broadcast_bytes: int
) -> DataFrame:
    """Return the first stored raw row for each coin and day set in ``masks``.

    If the masks fit in ``max_broadcast_bytes``, they are broadcast and only matching rows are shuffled. Otherwise all
    rows on the selected dates are shuffled once.
    """
    masks = checkpoint_dataframe(
        masks.select("asset", "month", "mask").where("mask != 0")
    )
    months = masks.groupBy("month").agg(
        mask_to_dates(F.bit_or("mask")).alias("dates"),
        F.sum(F.octet_length("asset") + _MASK_ROW_BYTES).alias("size"),
    )
    dates, estimated_bytes = months.agg(
        F.flatten(F.collect_list("dates")), F.zeroifnull(F.sum("size"))
    ).first()
    candidates = raw.where(Calendar.of_days(dates).holds(F.col("date")))
    if estimated_bytes <= max_broadcast_bytes:
        matched = (
            with_day_bit(candidates)
            .join(F.broadcast(masks), ["asset", "month"])
            .where(in_mask())
        )
        return deduplicate_raw_history(matched.select(*raw.columns))
    days = masks.select("asset", F.explode(mask_to_dates(F.col("mask"))).alias("date"))
    return (
        deduplicate_raw_history(candidates)
        .join(days.hint("merge"), COIN_DAY_KEY)
        .select(*raw.columns)
    )
