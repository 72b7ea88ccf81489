"""Jobs that train forecasting and clustering models on the typed history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import forecasting, segments
from tidemark.sources.inputs import read_panel

# Train/test split: models are trained on data before this date and evaluated on the rest.
HOLDOUT_START = date(2024, 1, 1)


def price_forecast_backtest(
    spark: SparkSession, data_dir: str, test_from: date = HOLDOUT_START
) -> DataFrame:
    """Train a model per coin and return its next-day forecasts with the actual prices for the holdout period."""
    return forecasting.backtest_next_day(read_panel(spark, data_dir), test_from)


def price_forecast_ahead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast prices for the 30 days after the latest date in the typed history, with 95% prediction intervals.

    For each coin with price data, the model that best fits its history is selected and named in the ``model`` column.
    """
    panel_df = read_panel(spark, data_dir)
    return forecasting.forecast_prices(
        forecasting.choose_price_models(panel_df), panel_df.agg(F.max("date")).scalar()
    )


def volatility_forecast(
    spark: SparkSession, data_dir: str, test_from: date = HOLDOUT_START
) -> DataFrame:
    """Train one model across all coins to predict next month's price volatility, and apply it to the holdout months."""
    return forecasting.forecast_monthly_volatility(
        read_panel(spark, data_dir), test_from
    )


def coin_risk_clusters(
    spark: SparkSession, data_dir: str, num_clusters: int = 4
) -> DataFrame:
    """Cluster coins by return, risk and market cap using k-means."""
    profiles_df = segments.compute_risk_profiles(read_panel(spark, data_dir))
    return segments.assign_kmeans_segments(
        profiles_df, segments.PROFILE_FEATURES, num_clusters
    )
