"""Price and volatility forecasting.

All models have closed-form least-squares solutions. Fitting one per coin is therefore a plain aggregation and
forecasting is a column expression, so the time series never leave the JVM.
"""

from __future__ import annotations

import sys
from datetime import date
from statistics import NormalDist

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.periods import coin_days
from tidemark.functions.statistics import volatility
from tidemark.operators.calendars import SPINE_DAYS_AHEAD
from tidemark.operators.series import compute_log_returns
from tidemark.session import checkpoint_dataframe
from tidemark.sources.schemas import COIN_DAY_KEY

# Default for ``max_return``. A larger absolute daily log return (here a factor of about 4.5) is treated as bad data
# and excluded from training, though its day is still forecast and scored. Pass infinity to train on all returns.
MAX_RETURN = 1.5

# Momentum is shrunk toward zero by a prior worth this many days, and its magnitude is capped below 1.
_MOMENTUM_PRIOR_DAYS = 20
_MAX_MOMENTUM = 0.95

# Each coin's error variance is shrunk toward the median coin's by a prior worth this many days.
_POOLED_DAYS = 2

# Dickey-Fuller critical value (1% level, with constant). A statistic below it indicates mean reversion.
_UNIT_ROOT_CRITICAL = -3.43

# Bound on forecast log prices, so that exponentiating them stays within the range of a double.
_MAX_LOG_PRICE = 700.0

# Volatility is modelled as log(volatility + offset), so the log is also defined for constant prices.
_VOLATILITY_OFFSET = 1e-4


def backtest_next_day(
    panel: DataFrame,
    test_from: date,
    min_returns: int = 60,
    max_return: float = MAX_RETURN,
) -> DataFrame:
    """Forecast next-day prices from ``test_from`` onward, using a per-coin model fitted on earlier dates.

    The predicted return is the previous return times the coin's momentum coefficient, which may be negative. After
    an outlier jump, the model predicts that the price reverts to its previous level.
    """
    returns = _with_lagged_returns(panel, max_return)
    is_training = F.col("date") < test_from
    is_valid_sample = is_training & F.col("is_plausible")
    log_return = F.col("log_return")
    lagged_return = F.col("return_1")
    coin_window = Window.partitionBy("asset")
    sum_terms = {
        "products": log_return * lagged_return,
        "squares": lagged_return * lagged_return,
        "pairs": F.lit(1),
    }
    fitted = returns.withColumns(
        {
            "training_returns": F.count(F.when(is_training, log_return)).over(
                coin_window
            ),
            **{
                name: F.sum(F.when(is_valid_sample, term)).over(coin_window)
                for name, term in sum_terms.items()
            },
        }
    )
    momentum = _shrink_momentum(F.try_divide("products", "squares"), F.col("pairs"))
    follows_outlier = _is_jump(lagged_return, max_return) & ~_is_jump(
        F.col("return_2"), max_return
    )
    expected_return = F.when(follows_outlier, -lagged_return).when(
        ~_is_jump(lagged_return, max_return), momentum * lagged_return
    )
    test_set = fitted.where(
        ~is_training
        & log_return.isNotNull()
        & (F.col("training_returns") >= min_returns)
    )
    forecast = _price_from_log(
        F.log("previous_price") + F.zeroifnull(expected_return)
    ).alias("forecast_price")
    return test_set.select(
        *COIN_DAY_KEY, "previous_price", F.col("price").alias("actual_price"), forecast
    )


def choose_price_models(panel: DataFrame, max_return: float = MAX_RETURN) -> DataFrame:
    """Return the best of four log-price models and its initial forecast state for each coin with a price.

    Each model expresses the daily return as ``drift + momentum * previous return + reversion * previous log price``.
    'random_walk' uses no terms, 'drift' and 'momentum' use one each, and 'mean_reverting' uses drift and reversion.
    The model with the lowest Bayesian information criterion is selected; mean reversion must also pass a unit-root
    test. Error variances are shrunk toward the median coin's, so short histories get roughly the market's
    uncertainty and long histories keep their own.
    """
    num_days, mean, mean_square, momentum, reversion = map(
        F.col, ("days", "mean", "square", "carry", "pull")
    )
    moments = checkpoint_dataframe(_compute_return_moments(panel, max_return))
    prior_variance = (
        moments.agg(F.percentile_approx(mean_square, 0.5)).first()[0] or 0.0
    )

    def shrink_variance(mse: Column) -> Column:
        return (
            num_days * F.greatest(mse, F.lit(0.0)) + _POOLED_DAYS * prior_variance
        ) / (num_days + _POOLED_DAYS)

    reversion_mse = shrink_variance(
        F.col("spread") - reversion * reversion * F.col("level_spread")
    )
    is_stationary = reversion * F.sqrt(
        num_days * F.col("level_spread")
    ) < _UNIT_ROOT_CRITICAL * F.sqrt(reversion_mse)
    best_model = F.least(
        _model_struct("random_walk", shrink_variance(mean_square)),
        _model_struct("drift", shrink_variance(F.col("spread")), drift=mean),
        F.when(
            momentum.isNotNull(),
            _model_struct(
                "momentum",
                shrink_variance(mean_square - momentum * F.col("product")),
                momentum=_shrink_momentum(momentum, num_days),
            ),
        ),
        F.when(
            is_stationary & (reversion > -2),
            _model_struct(
                "mean_reverting",
                reversion_mse,
                drift=mean - reversion * F.col("level_mean"),
                reversion=reversion,
            ),
        ),
    )
    selected = moments.withColumn("best", best_model)
    return selected.select(
        "asset", "last_date", "last_level", "last_return", "best.*"
    ).drop("criterion")


def forecast_prices(
    models: DataFrame,
    as_of: Column | date,
    days_ahead: int = SPINE_DAYS_AHEAD,
    confidence: float = 0.95,
) -> DataFrame:
    """Forecast each coin's daily median price and ``confidence`` interval for ``days_ahead`` days after ``as_of``.

    ``horizon_days`` is measured from the coin's last price, so coins with stale data get wide intervals.
    """
    future = models.withColumn(
        "ahead", F.explode(F.sequence(F.lit(1), F.lit(days_ahead)))
    )
    future = future.withColumn("date", F.date_add(F.lit(as_of), "ahead"))
    future = future.withColumn("horizon_days", F.datediff("date", "last_date")).where(
        "horizon_days > 0"
    )
    steps = F.col("horizon_days")
    momentum = F.col("momentum")
    persistence = 1 + F.col("reversion")

    def geometric_sum(ratio: Column) -> Column:
        """Return 1 + ratio + ratio^2 + ..., with one term per forecast step."""
        return F.coalesce(F.try_divide(1 - ratio**steps, 1 - ratio), steps)

    log_price = persistence**steps * F.col("last_level") + F.col(
        "drift"
    ) * geometric_sum(persistence)
    log_price += F.col("last_return") * momentum * geometric_sum(momentum)
    momentum_variance_factor = (
        steps
        - 2 * momentum * geometric_sum(momentum)
        + momentum**2 * geometric_sum(momentum**2)
    ) / (1 - momentum) ** 2
    variance_factor = F.when(momentum == 0, geometric_sum(persistence**2)).otherwise(
        momentum_variance_factor
    )
    margin = NormalDist().inv_cdf((1 + confidence) / 2) * F.sqrt(
        F.col("error") * variance_factor
    )
    return future.withColumns({"level": log_price, "margin": margin}).select(
        *COIN_DAY_KEY,
        "horizon_days",
        "model",
        _price_from_log(F.col("level")).alias("forecast_price"),
        _price_from_log(F.col("level") - F.col("margin")).alias("lower_price"),
        _price_from_log(F.col("level") + F.col("margin")).alias("upper_price"),
    )


def forecast_monthly_volatility(
    panel: DataFrame,
    test_from: date,
    min_days: int = 10,
    max_return: float = MAX_RETURN,
) -> DataFrame:
    """Forecast each coin's volatility for every month from ``test_from`` onward, using the preceding months.

    A single log-linear regression is fitted across all coins. Its features are last month's volatility, last month's
    mean absolute daily return and the coin's long-run mean absolute daily return. Spark aggregates the normal
    equations; only that small system is solved on the driver.
    """
    abs_return = F.when(~_is_jump(F.col("log_return"), max_return), F.abs("log_return"))
    monthly = compute_log_returns(panel).groupBy(
        "asset", F.trunc("date", "month").alias("date")
    )
    monthly = monthly.agg(
        F.count("*").alias("days"),
        volatility(F.col("price")).alias("actual"),
        F.avg(abs_return).alias("move"),
    )
    log_metrics = {
        "level": _log_volatility(F.col("actual")),
        "pace": _log_volatility(F.coalesce("move", "actual")),
    }
    monthly = monthly.where(F.col("days") >= min_days).withColumns(log_metrics)

    history_window = coin_days().rowsBetween(Window.unboundedPreceding, -1)
    lag_features = (F.lag(name).over(coin_days()) for name in log_metrics)
    features = F.array(*lag_features, F.avg("pace").over(history_window), F.lit(1.0))
    is_consecutive = F.add_months(F.lag("date").over(coin_days()), 1) == F.col("date")
    samples = monthly.select(
        *COIN_DAY_KEY,
        "actual",
        "level",
        features.alias("inputs"),
        is_consecutive.alias("follows_on"),
    )
    samples = checkpoint_dataframe(samples.where("follows_on"))

    # The prior is a naive forecast: volatility stays the same as in the previous month.
    weights = _fit_ridge(
        samples.where(F.last_day("date") < test_from),
        "inputs",
        "level",
        prior=np.array([1.0, 0, 0, 0]),
    )
    predicted = F.exp(
        sum(float(weight) * F.col("inputs")[i] for i, weight in enumerate(weights))
    )
    return samples.where(F.col("date") >= test_from).select(
        "asset",
        F.col("date").alias("month_start"),
        F.col("actual").alias("actual_volatility"),
        F.greatest(predicted - _VOLATILITY_OFFSET, F.lit(0.0)).alias(
            "predicted_volatility"
        ),
    )


def _compute_return_moments(panel: DataFrame, max_return: float) -> DataFrame:
    """Compute each coin's latest state and the moments needed to fit the price models."""
    is_valid_sample = F.col("is_plausible")
    log_return = F.when(is_valid_sample, F.col("log_return"))
    lagged_return = F.when(is_valid_sample, F.col("return_1"))
    lagged_log_price = F.when(is_valid_sample, F.log("previous_price"))
    is_outlier = _is_jump(F.col("log_return"), max_return) & ~_is_jump(
        F.col("return_1"), max_return
    )
    cleaned_price = F.when(is_outlier, F.col("previous_price")).otherwise(
        F.col("price")
    )
    by_coin = _with_lagged_returns(panel, max_return).groupBy("asset")
    return by_coin.agg(
        F.max("date").alias("last_date"),
        F.log(F.max_by(cleaned_price, "date")).alias("last_level"),
        F.zeroifnull(F.max_by(log_return, "date")).alias("last_return"),
        F.count(log_return).alias("days"),
        F.avg(log_return).alias("mean"),
        F.var_pop(log_return).alias("spread"),
        F.avg(log_return * log_return).alias("square"),
        F.avg(log_return * lagged_return).alias("product"),
        F.try_divide(
            F.avg(log_return * lagged_return), F.avg(lagged_return * lagged_return)
        ).alias("carry"),
        F.avg(lagged_log_price).alias("level_mean"),
        F.var_pop(lagged_log_price).alias("level_spread"),
        F.try_divide(
            F.covar_pop(log_return, lagged_log_price), F.var_pop(lagged_log_price)
        ).alias("pull"),
    )


def _model_struct(name: str, mse: Column, **terms: Column) -> Column:
    """Pack a fitted model and its mean squared error into a struct that sorts by information criterion."""
    num_days = F.col("days")
    criterion = num_days * F.log(F.greatest(mse, F.lit(sys.float_info.min))) + len(
        terms
    ) * F.log(num_days + _POOLED_DAYS)
    coefficients = (
        terms.get(term, F.lit(0.0)).alias(term)
        for term in ("drift", "momentum", "reversion")
    )
    return F.struct(
        criterion.alias("criterion"),
        F.lit(name).alias("model"),
        mse.alias("error"),
        *coefficients,
    )


def _fit_ridge(
    samples: DataFrame, features_col: str, target_col: str, prior: np.ndarray
) -> np.ndarray:
    """Fit ridge regression weights, regularized toward ``prior`` with a penalty worth about one sample."""
    num_features = len(prior)
    terms = [*(F.col(features_col)[i] for i in range(num_features)), F.col(target_col)]
    sums = samples.agg(
        *(
            F.zeroifnull(F.sum(left * right))
            for left in terms[:num_features]
            for right in terms
        )
    ).first()
    moments = np.array(sums).reshape(num_features, num_features + 1)
    return np.linalg.solve(
        moments[:, :num_features] + np.eye(num_features),
        moments[:, num_features] + prior,
    )


def _with_lagged_returns(panel: DataFrame, max_return: float) -> DataFrame:
    """Compute log returns and two lags, flagging rows whose current and previous returns are within ``max_return``."""
    lags = {
        f"return_{lag}": F.lag("log_return", lag).over(coin_days()) for lag in (1, 2)
    }
    is_plausible = (F.abs("log_return") <= max_return) & (
        F.abs("return_1") <= max_return
    )
    return (
        compute_log_returns(panel)
        .withColumns(lags)
        .withColumn("is_plausible", is_plausible)
    )


def _is_jump(log_return: Column, max_return: float) -> Column:
    return F.coalesce(F.abs(log_return) > max_return, F.lit(False))


def _shrink_momentum(estimate: Column, num_days: Column) -> Column:
    return _clamp(
        F.zeroifnull(estimate * num_days / (num_days + _MOMENTUM_PRIOR_DAYS)),
        -_MAX_MOMENTUM,
        _MAX_MOMENTUM,
    )


def _price_from_log(log_price: Column) -> Column:
    return F.exp(_clamp(log_price, -_MAX_LOG_PRICE, _MAX_LOG_PRICE))


def _log_volatility(value: Column) -> Column:
    return F.log(value + _VOLATILITY_OFFSET)


def _clamp(value: Column, lower: float, upper: float) -> Column:
    return F.greatest(F.least(value, F.lit(upper)), F.lit(lower))
