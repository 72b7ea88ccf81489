"""Replay download runs against landed responses to determine each run's skipped, stored and missing days.

Runs that request the same coin on the same date behave alike, so work is done per coin and run date and is bounded by
the number of dates. Only the counts are joined back to the runs, since a popular coin may have millions of them.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.identifiers import split_coin_ids
from tidemark.functions.periods import utc_date
from tidemark.operators.coin_lists import LOOKBACK_DAYS, get_stored_days
from tidemark.operators.day_sets import (
    exclude_existing_days,
    build_day_masks,
    mask_on_or_after,
    with_day_bit,
)
from tidemark.operators.keyed import first_per_key, salted_join
from tidemark.operators.responses import get_accepted_snapshots, validate_responses
from tidemark.session import materialize

_DAY = ["coin_id", "date"]
_RUN = ["coin_id", "run_date"]


class DownloadResult(NamedTuple):
    """The stored ``snapshots``, plus ``skipped``, ``stored`` and ``missing`` day counts per run and coin."""

    snapshots: DataFrame
    accounts: DataFrame


def replay_download_runs(
    runs: DataFrame,
    responses: DataFrame,
    raw: DataFrame,
    lookback_days: int = LOOKBACK_DAYS,
) -> DownloadResult:
    """Replay ``runs`` (``list_id``, ``run_date``, ``coins``) ordered by run date and list id.

    A run skips days already in ``raw`` or stored by an earlier run. For any other day it stores the first valid
    response fetched on or before its run date, or counts the day as missing if there is none.
    """
    coin_ids = F.array_distinct(split_coin_ids(F.col("coins")))
    requests = runs.select(
        "list_id", F.explode(coin_ids).alias("coin_id"), "run_date"
    ).distinct()
    coin_runs = materialize(
        requests.groupBy(*_RUN).agg(F.min("list_id").alias("first_list"))
    )
    valid_responses = validate_responses(responses).where(F.isnull("rejection"))
    valid_responses = materialize(
        valid_responses.withColumn("fetched_on", utc_date(F.col("fetched_at")))
    )
    already_ingested = valid_responses.join(
        raw.select("fetch_id").dropna(), "fetch_id", "left_semi"
    ).select(*_DAY)
    existing_days = get_stored_days(raw).union(already_ingested)

    candidates = exclude_existing_days(
        valid_responses.groupBy(*_DAY).agg(F.min("fetched_on").alias("fetched_on")),
        existing_days,
        coin="coin_id",
    )
    can_store = F.col("run_date").between(
        F.greatest("date", "fetched_on"), F.date_add("date", lookback_days)
    )
    new_days = (
        candidates.join(coin_runs, "coin_id")
        .where(can_store)
        .groupBy(*_DAY)
        .agg(F.min("run_date").alias("stored_on"))
    )
    new_days = materialize(new_days)
    first_responses = first_per_key(
        valid_responses.join(new_days, _DAY).where(
            F.col("fetched_on") <= F.col("stored_on")
        ),
        _DAY,
        "fetch_id",
    )

    new_masks = (
        with_day_bit(new_days)
        .groupBy("coin_id", "month", "stored_on")
        .agg(F.bit_or("bit").alias("mask"))
    )
    masks = build_day_masks(existing_days, "coin_id").unionByName(
        new_masks, allowMissingColumns=True
    )
    with_counts = salted_join(
        requests,
        _count_stored_days(coin_runs, masks, lookback_days),
        _RUN,
        salt_by="list_id",
    )
    stored = F.when(
        F.col("list_id") == F.col("first_list"), F.col("that_day")
    ).otherwise(0)
    day_counts = {
        "skipped": F.col("by_then") - stored,
        "stored": stored,
        "missing": lookback_days + 1 - F.col("by_then"),
    }
    run_stats = with_counts.select(
        "list_id",
        *_RUN,
        *(count.cast("int").alias(name) for name, count in day_counts.items()),
    )
    return DownloadResult(get_accepted_snapshots(first_responses), run_stats)


def _count_stored_days(
    coin_runs: DataFrame, masks: DataFrame, lookback_days: int
) -> DataFrame:
    """Count each coin's requested days stored as of each run date (``by_then``) and on that date (``that_day``)."""
    run_date = F.col("run_date")
    stored_on = F.col("stored_on")
    lookback_mask = mask_on_or_after(F.date_sub(run_date, lookback_days)).bitwiseXOR(
        mask_on_or_after(F.date_add(run_date, 1))
    )

    def count_days(condition: Column) -> Column:
        return F.zeroifnull(
            F.sum(
                F.when(condition, F.bit_count(lookback_mask.bitwiseAND(F.col("mask"))))
            )
        )

    by_run = coin_runs.join(masks, "coin_id", "left").groupBy(*coin_runs.columns)
    total_stored = count_days(stored_on.isNull() | (stored_on <= run_date))
    newly_stored = count_days(stored_on == run_date)
    return by_run.agg(total_stored.alias("by_then"), newly_stored.alias("that_day"))
