"""Incremental metrics over a stream of panel rows. Assumes each (asset, date) key arrives once, in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.periods import coin_days
from tidemark.functions.statistics import volatility
from tidemark.operators.keyed import first_per_key, repartition_by_key
from tidemark.operators.series import MOVING_AVERAGE_DAYS, with_moving_average
from tidemark.sources.journaled_table import JournaledTable
from tidemark.sources.schemas import COIN_DAY_KEY, DATE, DOUBLE, INT, TEXT, columns
from tidemark.sources.stored_table import StoredTable, by_month
from tidemark.streaming.sinks import get_coin_bucket_partitioning, run_upsert_stream

MOVING_AVERAGES_SCHEMA = columns(
    asset=TEXT, date=DATE, price=DOUBLE, prices=INT, price_moving_average_7d=DOUBLE
)


def upsert_monthly_volatility(panel_df: DataFrame, path: str) -> DataFrame:
    """Upsert each coin's monthly mean price, price volatility and market cap volatility.

    The state store holds a few running moments per coin and month. Each micro-batch emits the months it changed,
    and the table keeps the version of each month with the highest day count.
    """
    key = ["asset", "metric_time__month"]
    monthly_df = panel_df.groupBy("asset", F.trunc("date", "month").alias(key[1])).agg(
        F.count("*").alias("days"),
        F.avg("price").alias("average_price_usd"),
        volatility(F.col("price")).alias("price_volatility"),
        F.zeroifnull(volatility(F.col("market_cap"))).alias("market_cap_volatility"),
    )
    spark = panel_df.sparkSession
    table = StoredTable(
        spark,
        path,
        monthly_df.schema.toNullable(),
        key,
        [by_month(key[1]), get_coin_bucket_partitioning(spark, path)],
    )
    return run_upsert_stream(
        monthly_df,
        JournaledTable(
            table, lambda versions_df: first_per_key(versions_df, key, F.desc("days"))
        ),
    )


def upsert_moving_average(panel_df: DataFrame, path: str) -> DataFrame:
    """Upsert each row's trailing seven-day average price, recomputing subsequent days when late data arrives.

    The table also stores the prices, so it serves as the job's state. A new row affects its own date and the next
    six days. The table keeps the version of each day with the highest price count.
    """
    spark = panel_df.sparkSession
    lookback_days = MOVING_AVERAGE_DAYS - 1
    base_table = StoredTable(
        spark,
        path,
        MOVING_AVERAGES_SCHEMA,
        COIN_DAY_KEY,
        [by_month(), get_coin_bucket_partitioning(spark, path)],
    )
    table = JournaledTable(
        base_table,
        lambda versions_df: first_per_key(versions_df, COIN_DAY_KEY, F.desc("prices")),
    )

    def recompute_affected_averages(batch_df: DataFrame) -> DataFrame:
        bounds_df = batch_df.withColumn(
            "date",
            F.explode(
                F.array(
                    F.date_sub("date", lookback_days), F.date_add("date", lookback_days)
                )
            ),
        )
        existing_df = table.read(base_table.partitions_of(bounds_df)).join(
            batch_df, "asset", "left_semi"
        )
        combined_df = batch_df.withColumn("is_new", F.lit(True)).union(
            existing_df.select(*batch_df.columns, F.lit(False))
        )
        prices_df = first_per_key(
            repartition_by_key(combined_df, "asset"), COIN_DAY_KEY, F.desc("is_new")
        )
        is_affected = F.bool_or("is_new").over(
            coin_days().rangeBetween(-lookback_days, 0)
        )
        updates_df = (
            with_moving_average(prices_df)
            .withColumn("is_reached", is_affected)
            .where("is_reached")
        )
        return updates_df.withColumnRenamed("mean", "price_moving_average_7d")

    return run_upsert_stream(
        panel_df.select(*COIN_DAY_KEY, "price"), table, recompute_affected_averages
    )
