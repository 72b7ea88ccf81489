"""Compute the volatility report for many coin lists at once, each using the calendar of its first (anchor) coin."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.statistics import volatility
from tidemark.metrics.definitions import MARKET_METRICS
from tidemark.operators.day_sets import build_day_masks, in_mask, with_day_bit
from tidemark.operators.keyed import salted_join
from tidemark.session import checkpoint_dataframe

PRICE_VOLATILITY_EXTREMES = (
    "max_price_volatility_all_coins",
    "coin_with_max_price_volatility",
    "min_price_volatility_all_coins",
    "coin_with_min_price_volatility",
)


def volatility_extremes_by_list(members_df: DataFrame, panel: DataFrame) -> DataFrame:
    """Return the minimum and maximum price volatility per list and ``month``, with the corresponding coins.

    ``members_df`` has ``list_id``, ``asset`` and a 1-based ``ordinal``. Daily rows are never joined to lists.
    An anchor's dates in a month are encoded as a bitmask, and most anchors share a few masks, so a coin's volatility
    is computed once per month and mask, regardless of how many lists contain the coin.
    """
    anchors_df = members_df.where(F.col("ordinal") == 1).select("list_id", "asset")
    list_months_df = salted_join(
        anchors_df, build_day_masks(panel), ["asset"], salt_by="list_id"
    ).drop("asset")
    member_months_df = checkpoint_dataframe(
        members_df.select("list_id", "ordinal", "asset").join(list_months_df, "list_id")
    )

    key_cols = ["asset", "month", "mask"]
    distinct_keys_df = member_months_df.select(*key_cols).distinct()
    masked_df = distinct_keys_df.join(with_day_bit(panel), ["asset", "month"]).where(
        in_mask()
    )
    volatility_df = masked_df.groupBy(*key_cols).agg(
        volatility(F.col("price")).alias("price_volatility")
    )
    member_volatility_df = salted_join(
        member_months_df, volatility_df, key_cols, salt_by="list_id", how="left"
    )
    agg_exprs = (MARKET_METRICS[name].aggregate() for name in PRICE_VOLATILITY_EXTREMES)
    return member_volatility_df.groupBy("list_id", "month").agg(*agg_exprs)
