"""Jobs that plan downloads, summarise fetch outcomes and detect missing data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import audits, coin_lists, downloads, responses
from tidemark.sources.inputs import read_table
from tidemark.sources.outputs import overwrite_table
from tidemark.sources.schemas import COIN_LISTS_SCHEMA
from tidemark.warehouse import Warehouse


def coin_list_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse user-entered coin lists into ordered assets, and flag whether each coin is in the universe."""
    members_df = coin_lists.explode_coin_lists(
        read_table(spark, data_dir, "coin_lists")
    )
    return coin_lists.flag_known_coins(
        members_df, read_table(spark, data_dir, "coin_universe")
    )


def download_plan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the download plan: the past year's (coin, date) pairs that are requested by a list but not yet stored."""
    expected_df = coin_lists.get_expected_days(
        read_table(spark, data_dir, "coin_lists")
    )
    missing_df = coin_lists.missing_days(
        expected_df, read_table(spark, data_dir, "raw_history")
    )
    return overwrite_table(missing_df, Warehouse(spark, out_dir).path("download_plan"))


def download_runs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    coin_ids: Sequence[str] | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Replay the download runs against the landed responses, and count each coin's skipped, stored and missing days.

    Each coin list defines one run on its run date. If ``coin_ids`` is given, a single run dated ``as_of`` (default:
    today) is replayed instead. New snapshots are appended to the warehouse's raw history.
    """
    if coin_ids is None:
        runs_df = read_table(spark, data_dir, "coin_lists")
    else:
        runs_df = spark.createDataFrame(
            [(0, as_of or date.today(), ",".join(coin_ids))], COIN_LISTS_SCHEMA
        )
    warehouse = Warehouse(spark, out_dir)
    warehouse.raw.seed(read_table(spark, data_dir, "raw_history", missing_ok=True))
    result = downloads.replay_download_runs(
        runs_df, read_table(spark, data_dir, "snapshot_responses"), warehouse.raw.read()
    )
    warehouse.insert(result.snapshots)
    return result.accounts


def fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise download attempts per coin and date, reporting either success or the failure reason."""
    return responses.summarise_attempts(
        read_table(spark, data_dir, "snapshot_responses")
    )


def history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps in each coin's raw history as date ranges to backfill."""
    return audits.find_date_gaps(read_table(spark, data_dir, "raw_history"))


def download_coverage_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of coins and (coin, date) pairs in the raw history: per month, per year and overall."""
    return audits.estimate_coverage(read_table(spark, data_dir, "raw_history"))
