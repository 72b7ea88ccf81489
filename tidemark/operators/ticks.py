"""Tick extraction from price charts, and tick-level transformations.

Ticks can be heavily skewed towards one coin, so they are partitioned by coin and time bucket, never by coin alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.arithmetic import finite
from tidemark.functions.json_text import parse_json_points
from tidemark.functions.periods import SECONDS_PER_DAY, round_to_second, utc_date
from tidemark.operators.keyed import first_per_key, salted_join
from tidemark.operators.trailing import with_trailing_sums
from tidemark.session import checkpoint_dataframe

# Maps each tick measure to the chart column that holds its JSON array.
CHART_ARRAYS = {
    "price": "prices",
    "market_cap": "market_caps",
    "total_volume": "total_volumes",
}

TICK_KEY = ["asset", "ts"]


def explode_charts(
    charts: DataFrame,
    measures: Sequence[str] = tuple(CHART_ARRAYS),
    drop_last: bool = True,
) -> DataFrame:
    """Explode charts into one row per point, with its ``batch_id`` and ``position``. Unused arrays are not read.

    ``measures`` are zipped by position and take their timestamp from the price array. A chart's last point is at the
    download time rather than a regular interval, and is dropped unless ``drop_last`` is false.
    """
    arrays = list(dict.fromkeys(["price", *measures]))
    points = (
        F.coalesce(parse_json_points(F.col(CHART_ARRAYS[name])), F.array()).alias(name)
        for name in arrays
    )
    length = F.greatest(F.size("price") - int(drop_last), F.lit(0))
    zipped = F.posexplode(F.slice(F.arrays_zip(*arrays), 1, length)).alias(
        "position", "point"
    )
    exploded = charts.select("asset", "batch_id", *points).select(
        "asset", "batch_id", zipped
    )
    return exploded.select(
        "asset",
        round_to_second(F.get("point.price", 0)).alias("ts"),
        *(finite(F.get(f"point.{name}", 1)).alias(name) for name in measures),
        "batch_id",
        "position",
    ).where(F.col("ts").isNotNull())


def deduplicate_points(points: DataFrame) -> DataFrame:
    """Deduplicate points by coin and second, keeping the earliest batch and then the earliest position."""
    return first_per_key(points, TICK_KEY, "batch_id", "position")


def extract_ticks(
    charts: DataFrame,
    measures: Sequence[str] = tuple(CHART_ARRAYS),
    drop_last: bool = True,
) -> DataFrame:
    """Extract deduplicated ticks from overlapping charts."""
    return deduplicate_points(explode_charts(charts, measures, drop_last)).select(
        *TICK_KEY, *measures
    )


def extract_priced_ticks(charts: DataFrame) -> DataFrame:
    """Extract deduplicated ticks, then drop null prices. A dropped tick is not replaced by one from a later batch."""
    return extract_ticks(charts, ["price"]).where(F.col("price").isNotNull())


def check_chart_alignment(charts: DataFrame) -> DataFrame:
    """Report each chart's array lengths and the number of price points whose timestamps differ across arrays."""
    timestamps = (
        F.transform(
            parse_json_points(F.col(array)), lambda point: F.get(point, 0)
        ).alias(name)
        for name, array in CHART_ARRAYS.items()
    )

    def is_misaligned(ts: Column, index: Column) -> Column:
        return ~F.coalesce(
            (ts == F.get("market_cap", index)) & (ts == F.get("total_volume", index)),
            F.lit(False),
        )

    counts = charts.select("batch_id", "asset", *timestamps).select(
        "batch_id",
        "asset",
        F.array_size("price").alias("price_points"),
        F.array_size("market_cap").alias("cap_points"),
        F.array_size("total_volume").alias("volume_points"),
        F.coalesce(F.array_size(F.filter("price", is_misaligned)), F.lit(0)).alias(
            "misaligned_points"
        ),
    )
    same_length = (F.col("price_points") == F.col("cap_points")) & (
        F.col("price_points") == F.col("volume_points")
    )
    is_aligned = F.coalesce(
        same_length & (F.col("misaligned_points") == 0), F.lit(False)
    )
    return counts.distinct().withColumn("aligned", is_aligned)


def build_daily_bars(ticks: DataFrame) -> DataFrame:
    """Aggregate ticks into open, high, low, close (OHLC) and mean prices per coin and UTC day."""
    return ticks.groupBy("asset", utc_date(F.col("ts")).alias("date")).agg(
        F.count("*").alias("ticks"),
        F.min_by("price", "ts").alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.max_by("price", "ts").alias("close_price"),
        F.avg("price").alias("mean_price"),
    )


def with_trailing_tick_mean(
    ticks: DataFrame, seconds: int = 7 * SECONDS_PER_DAY
) -> DataFrame:
    """Add the count (``prices``) and ``mean`` of each coin's prices over a trailing window of ``seconds`` seconds."""
    sum_exprs = {
        "prices": F.col("price").isNotNull().cast("int"),
        "total": F.col("price"),
    }
    sums = with_trailing_sums(ticks, F.unix_seconds("ts"), seconds, sum_exprs)
    return sums.select(
        *ticks.columns, "prices", F.try_divide("total", "prices").alias("mean")
    )


def with_latest_tick(
    df: DataFrame, time_column: str, ticks: DataFrame, salt_by: str
) -> DataFrame:
    """As-of join each row to its coin's latest tick at or before its time, adding ``tick_ts`` and ``tick_price``.

    Distinct lookup seconds are unioned with the ticks and forward-filled per coin and day. Lookups before a day's
    first tick fall back to the last tick of any earlier day, with no lookback limit. ``salt_by`` names the column
    that salts the join; it should vary among rows with the same coin and second.
    """
    keyed = df.withColumn("_second", F.timestamp_seconds(F.unix_seconds(time_column)))
    lookups = keyed.select("asset", "_second").distinct()
    tick_rows = ticks.select(
        "asset", F.col("ts").alias("_second"), F.struct("ts", "price").alias("tick")
    )
    timeline = tick_rows.unionByName(lookups, allowMissingColumns=True).withColumn(
        "day", utc_date(F.col("_second"))
    )
    # The timeline is read twice below, and checkpointing it is cheaper than parsing the charts again.
    timeline = checkpoint_dataframe(timeline)

    intraday_window = Window.partitionBy("asset", "day").orderBy("_second")
    same_day = timeline.withColumn(
        "same_day", F.max("tick").over(intraday_window)
    ).where(F.col("tick").isNull())
    daily_closes = timeline.groupBy("asset", "day").agg(F.max("tick").alias("closing"))
    prior_days_window = (
        Window.partitionBy("asset")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    fallbacks = daily_closes.select(
        "asset", "day", F.max("closing").over(prior_days_window).alias("earlier_day")
    )

    tick = F.coalesce("same_day", "earlier_day")
    latest_ticks = same_day.join(fallbacks, ["asset", "day"]).select(
        "asset",
        "_second",
        tick["ts"].alias("tick_ts"),
        tick["price"].alias("tick_price"),
    )
    joined = salted_join(keyed, latest_ticks, ["asset", "_second"], salt_by, how="left")
    return joined.select(*df.columns, "tick_ts", "tick_price")
