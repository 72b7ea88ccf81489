"""Correlations of every coin with a few fixed reference series. See ``pair_search`` for all-pairs searches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.periods import quarter_label
from tidemark.functions.statistics import correlation_from_covariance, pearson
from tidemark.operators.calendars import get_anchor_coin
from tidemark.operators.keyed import repartition_by_key
from tidemark.operators.trailing import with_trailing_sums
from tidemark.session import materialize
from tidemark.sources.schemas import COIN_DAY_KEY

ACTIVITY_SIGNALS = ("forks", "stars", "alexa_rank")


def compute_benchmark_correlations(
    panel: DataFrame, benchmarks: DataFrame
) -> DataFrame:
    """Compute each coin's quarterly price correlation with each benchmark, along with the previous quarter's value.

    Benchmark prices are materialized first so Spark knows their size. If they can be broadcast, market prices are
    shuffled once, by coin, before the join fans them out. Otherwise the join shuffles both sides by date.
    """
    prices = _non_null_prices(panel)
    benchmark_prices = prices.join(benchmarks, "asset", "left_semi").toDF(
        "benchmark_coin", "date", "benchmark_price"
    )
    market_prices = repartition_by_key(prices, "asset").withColumn(
        "quarter", F.trunc("date", "quarter")
    )
    quarterly = (
        market_prices.join(materialize(benchmark_prices), "date")
        .groupBy("asset", "benchmark_coin", "quarter")
        .agg(
            F.count("*").alias("shared_days"),
            pearson(F.col("price"), F.col("benchmark_price")).alias("correlation"),
        )
    )
    quarterly = quarterly.where(
        (F.col("shared_days") >= 2) & (F.col("asset") != F.col("benchmark_coin"))
    )

    pair_window = Window.partitionBy("asset", "benchmark_coin").orderBy("quarter")
    is_consecutive = F.add_months(F.lag("quarter").over(pair_window), 3) == F.col(
        "quarter"
    )
    return quarterly.select(
        "asset",
        "benchmark_coin",
        quarter_label(F.col("quarter")).alias("time_period"),
        "shared_days",
        "correlation",
        F.when(is_consecutive, F.lag("correlation").over(pair_window)).alias(
            "previous_correlation"
        ),
    )


def compute_rolling_anchor_correlation(
    panel: DataFrame, universe: DataFrame, window_days: int = 30
) -> DataFrame:
    """Compute each universe coin's rolling price correlation with the anchor over ``window_days`` calendar days."""
    prices = _non_null_prices(panel)
    anchor = get_anchor_coin(universe)
    daily_anchor_prices = F.broadcast(
        prices.where(F.col("asset") == anchor).select("date", F.col("price").alias("y"))
    )
    other_prices = repartition_by_key(prices, "asset").join(
        universe.where(F.col("asset") != anchor), "asset"
    )
    paired_prices = other_prices.select(*COIN_DAY_KEY, F.col("price").alias("x")).join(
        daily_anchor_prices, "date"
    )

    x, y, n = F.col("x"), F.col("y"), F.col("n")
    terms = {
        "n": F.lit(1),
        "sum_x": x,
        "sum_y": y,
        "sum_xx": x * x,
        "sum_yy": y * y,
        "sum_xy": x * y,
    }
    sums = with_trailing_sums(
        paired_prices, F.unix_date("date"), window_days, terms, recentred=["x", "y"]
    )

    def co_moment(left: str, right: str) -> Column:
        return (
            F.col(f"sum_{left}{right}")
            - F.col(f"sum_{left}") * F.col(f"sum_{right}") / n
        )

    correlation = correlation_from_covariance(
        co_moment("x", "y"), F.sqrt(co_moment("x", "x")), F.sqrt(co_moment("y", "y"))
    )
    return sums.select(
        *COIN_DAY_KEY,
        n.cast("int").alias("shared_days"),
        correlation.alias("correlation"),
    )


def compute_signal_correlations(
    panel: DataFrame, signals: Sequence[str] = ACTIVITY_SIGNALS
) -> DataFrame:
    """Correlate price with each ``signals`` column per coin and year, omitting signals that have no values."""
    signal_stats = (
        F.struct(
            F.lit(signal).alias("signal"),
            F.count(signal).alias("shared_days"),
            pearson(F.col("price"), F.col(signal).cast("double")).alias("correlation"),
        )
        for signal in signals
    )
    by_year = panel.where(F.col("price").isNotNull()).groupBy(
        "asset", F.year("date").alias("year")
    )
    melted = by_year.agg(F.array(*signal_stats).alias("measured")).select(
        "asset", "year", F.inline("measured")
    )
    return melted.where(F.col("shared_days") > 0)


def _non_null_prices(panel: DataFrame) -> DataFrame:
    return panel.where(F.col("price").isNotNull()).select(*COIN_DAY_KEY, "price")
