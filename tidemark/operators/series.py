"""Daily time series calculations per coin. Each needs one shuffle by coin, of only the required columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.arithmetic import percent_change
from tidemark.functions.periods import coin_days
from tidemark.functions.statistics import is_constant, mean_error_bound, pearson
from tidemark.operators.keyed import rank_and_share
from tidemark.session import checkpoint_dataframe
from tidemark.sources.schemas import COIN_DAY_KEY

CHANGE_DAYS = 7
MOVING_AVERAGE_DAYS = 7

# Relative tolerance within which a price counts as neither above nor below its moving average.
_CROSSING_MARGIN = 1e-10

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000


def lag_by_days(value: Column | str, days: int) -> Column:
    """Return the coin's value exactly ``days`` calendar days earlier, or null if it has no row for that date."""
    return F.max(value).over(coin_days().rangeBetween(-days, -days))


def compute_price_changes(panel: DataFrame, days: int = CHANGE_DAYS) -> DataFrame:
    """Return each row's ``price`` and its percent ``change`` from ``days`` calendar days earlier."""
    change = percent_change(lag_by_days("price", days), F.col("price"))
    return panel.select(*COIN_DAY_KEY, "price", change.alias("change"))


def compute_log_returns(panel: DataFrame) -> DataFrame:
    """Compute ``log_return`` for rows with a positive ``price``. It is null unless the previous day also has one."""
    is_consecutive = F.datediff("date", F.lag("date").over(coin_days())) == 1
    previous_price = F.when(is_consecutive, F.lag("price").over(coin_days()))
    prices = panel.where(F.col("price") > 0).select(
        *COIN_DAY_KEY, "price", previous_price.alias("previous_price")
    )
    return prices.withColumn(
        "log_return", F.log(F.col("price") / F.col("previous_price"))
    )


def with_moving_average(panel: DataFrame, days: int = MOVING_AVERAGE_DAYS) -> DataFrame:
    """Add the count (``prices``) and ``mean`` of each coin's prices over a trailing window of ``days`` days."""
    window = coin_days().rangeBetween(1 - days, 0)
    return panel.withColumns(
        {
            "prices": F.count("price").over(window).cast("int"),
            "mean": F.avg("price").over(window),
        }
    )


def compute_daily_moving_average(
    panel: DataFrame, days: int = MOVING_AVERAGE_DAYS
) -> DataFrame:
    """Apply ``with_moving_average`` to every calendar day whose window contains a price, including days with no row."""
    prices = panel.where(F.col("price").isNotNull()).select(*COIN_DAY_KEY, "price")
    fill_end = F.least(
        F.date_add("date", days - 1), F.date_sub(F.lead("date").over(coin_days()), 1)
    )
    exploded = prices.withColumn("reach", fill_end).withColumn(
        "day", F.explode(F.sequence("date", "reach"))
    )
    observed_price = F.when(F.col("day") == F.col("date"), F.col("price"))
    densified = exploded.select(
        "asset", F.col("day").alias("date"), observed_price.alias("price")
    )
    return with_moving_average(densified, days).drop("price")


def find_moving_average_crossings(
    panel: DataFrame, days: int = MOVING_AVERAGE_DAYS
) -> DataFrame:
    """Return the days on which a coin's price crosses its moving average, with the ``side`` it crosses to."""
    averages = with_moving_average(
        panel.where(F.col("price").isNotNull()).select(*COIN_DAY_KEY, "price"), days
    )
    deviation = F.col("price") - F.col("mean")
    signals = averages.where(F.abs(deviation) > _CROSSING_MARGIN * F.abs("mean"))
    signals = signals.withColumn(
        "side", F.when(deviation > 0, "above").otherwise("below")
    )
    crossings = signals.withColumn(
        "crossed", F.col("side") != F.lag("side").over(coin_days())
    ).where("crossed")
    return crossings.select(*COIN_DAY_KEY, "side", "price", "mean")


def compute_monthly_mean_change(panel: DataFrame) -> DataFrame:
    """Compute each coin's mean 7-day change per month, and flag each month's top coin with ``is_leader``.

    Means that are equal within their rounding error bounds count as tied. Ties are broken by ascending coin name.
    """
    change = F.col("change")
    mean = F.col("mean")
    error = F.col("error")
    aggs = (
        F.count("*").alias("changes"),
        F.avg(change).alias("mean"),
        mean_error_bound(change).alias("error"),
    )
    means = checkpoint_dataframe(
        _changes_by_month(panel).groupBy("asset", "month_start").agg(*aggs)
    )

    def join_monthly_best(df: DataFrame, agg_expr: Column) -> DataFrame:
        monthly_best = F.broadcast(
            df.groupBy("month_start").agg(agg_expr.alias("best"))
        )
        return means.join(monthly_best, "month_start")

    tied = join_monthly_best(means, F.max(mean - error)).where(
        mean + error >= F.col("best")
    )
    is_leader = (F.col("asset") == F.col("best")).alias("is_leader")
    return join_monthly_best(tied, F.min("asset")).select(
        *means.drop("error").columns, is_leader
    )


def compute_monthly_change_quantiles(
    panel: DataFrame, quantiles: dict[str, float]
) -> DataFrame:
    """Compute the monthly count and approximate named ``quantiles`` of 7-day changes across all coins."""
    estimates = F.percentile_approx(
        "change", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    quantile_columns = (estimates[i].alias(name) for i, name in enumerate(quantiles))
    return (
        _changes_by_month(panel)
        .groupBy("month_start")
        .agg(F.count("*").alias("changes"), *quantile_columns)
    )


def rank_by_market_cap(panel: DataFrame) -> DataFrame:
    """Compute the daily rank, market share and 7-day rank gain of each coin with a positive market cap."""
    caps = panel.where(F.col("market_cap") > 0).select(*COIN_DAY_KEY, "market_cap")
    rank = F.col("rank").cast("int")
    return rank_and_share(caps, "date", "market_cap", salt_by="asset").select(
        "date",
        "asset",
        rank.alias("cap_rank"),
        F.col("share").alias("market_share"),
        (lag_by_days(rank, CHANGE_DAYS) - rank).alias("rank_change_7d"),
    )


def compute_max_drawdowns(panel: DataFrame) -> DataFrame:
    """Compute each coin's maximum drawdown as a fraction of the peak, with the earliest peak and trough dates."""
    earliest_first = -F.unix_date("date")
    running_peak = F.max(F.struct("price", earliest_first, "date")).over(coin_days())
    peaks = panel.where(F.col("price") > 0).select(
        *COIN_DAY_KEY, "price", running_peak.alias("peak")
    )
    depth = (F.col("peak.price") - F.col("price")) / F.col("peak.price")
    drawdown = F.struct(
        depth.alias("depth"),
        earliest_first,
        F.col("peak.date").alias("peak_date"),
        "date",
    )
    max_drawdowns = peaks.groupBy("asset").agg(F.max(drawdown).alias("fall"))
    return max_drawdowns.select(
        "asset",
        F.col("fall.depth").alias("max_drawdown"),
        "fall.peak_date",
        F.col("fall.date").alias("trough_date"),
    )


def fit_quarterly_trends(panel: DataFrame, min_days: int = 3) -> DataFrame:
    """Fit a least-squares regression of log price on days since the quarter start, per coin and quarter."""
    prices = panel.where(F.col("price") > 0).withColumn(
        "quarter_start", F.trunc("date", "quarter")
    )
    points = prices.withColumns(
        {"t": F.datediff("date", "quarter_start").cast("double"), "y": F.log("price")}
    )
    t, y = F.col("t"), F.col("y")
    slope = F.when(is_constant(y), 0.0).otherwise(
        F.try_divide(F.covar_pop(t, y), F.var_pop(t))
    )
    fits = points.groupBy("asset", "quarter_start").agg(
        F.count("*").alias("days"),
        slope.alias("slope"),
        (F.avg(y) - slope * F.avg(t)).alias("intercept"),
        (pearson(t, y) ** 2).alias("r_squared"),
    )
    return fits.where(F.col("days") >= min_days)


def _changes_by_month(panel: DataFrame) -> DataFrame:
    changes = compute_price_changes(panel).where(F.col("change").isNotNull())
    return changes.select(
        "asset", F.trunc("date", "month").alias("month_start"), "change"
    )
