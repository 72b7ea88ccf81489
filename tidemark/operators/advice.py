"""Backtest buying the previous week's best-performing large-cap coin, for all users' coin lists at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.arithmetic import percent_change
from tidemark.functions.extremes import leader
from tidemark.functions.periods import coin_days
from tidemark.operators.coin_lists import explode_coin_lists
from tidemark.operators.keyed import salted_join, top_n_per_key
from tidemark.operators.listings import TOP_COINS
from tidemark.operators.series import lag_by_days

_DAYS_PER_WEEK = 7


def backtest_best_mover(
    coin_lists_df: DataFrame, panel: DataFrame, basket_size: int = TOP_COINS
) -> DataFrame:
    """Compute the ``pick`` and basket returns for each list and Monday at least a week before the list's run date.

    The basket is the list's largest coins by market cap, and the pick is its top gainer over the previous week. Both
    are held for a week; wealth is the cumulative product of the growth factors. Ties go to the coin listed first.
    """
    members_df = explode_coin_lists(coin_lists_df, carried=["run_date"])
    week_keys = ["list_id", "week_start"]
    candidates_df = salted_join(
        members_df, _get_monday_returns(panel), ["asset"], salt_by="list_id"
    )
    complete_weeks_df = candidates_df.where(
        F.datediff("run_date", "week_start") >= _DAYS_PER_WEEK
    )
    baskets_df = top_n_per_key(
        complete_weeks_df,
        week_keys,
        basket_size,
        F.desc_nulls_last("market_cap"),
        "ordinal",
    )

    pick_struct = F.struct(
        F.col("asset").alias("pick"),
        "price_change_7d",
        F.col("factor").alias("pick_factor"),
    )
    top_gainer = leader(pick_struct, F.col("price_change_7d"), F.col("ordinal")).alias(
        "best"
    )
    weekly_df = baskets_df.groupBy(*week_keys).agg(
        top_gainer, F.avg("factor").alias("basket_factor")
    )
    cumulative_window = Window.partitionBy("list_id").orderBy("week_start")
    wealth = {
        f"{holding}_wealth": F.product(f"{holding}_factor").over(cumulative_window)
        for holding in ("pick", "basket")
    }
    return weekly_df.select(*week_keys, "best.*", "basket_factor").withColumns(wealth)


def _get_monday_returns(panel: DataFrame) -> DataFrame:
    """Return each coin's trailing 7-day price change and forward growth ``factor`` on Mondays.

    The factor uses the last price within the next week. Mondays with no price a week earlier are excluded.
    """
    price = F.col("price")
    returns_df = panel.where(price > 0).select(
        "asset",
        F.col("date").alias("week_start"),
        "market_cap",
        percent_change(lag_by_days(price, _DAYS_PER_WEEK), price).alias(
            "price_change_7d"
        ),
        (F.last(price).over(coin_days().rangeBetween(0, _DAYS_PER_WEEK)) / price).alias(
            "factor"
        ),
    )
    return returns_df.where(
        (F.weekday("week_start") == 0) & F.col("price_change_7d").isNotNull()
    )
