"""Segment coins by return, risk and market cap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.statistics import is_constant
from tidemark.operators.series import compute_log_returns
from tidemark.session import checkpoint_dataframe

PROFILE_FEATURES = ("mean_return", "return_stddev", "log_cap")

_MAX_ITERATIONS = 200
_MAX_STARTS = 5


def compute_risk_profiles(panel: DataFrame, min_returns: int = 30) -> DataFrame:
    """Compute each coin's daily log return mean and standard deviation, and the log of its mean positive market cap."""
    return_stats = (
        compute_log_returns(panel)
        .groupBy("asset")
        .agg(
            F.count("log_return").alias("returns"),
            F.avg("log_return").alias("mean_return"),
            F.stddev_pop("log_return").alias("return_stddev"),
        )
    )
    log_caps = (
        panel.where(F.col("market_cap") > 0)
        .groupBy("asset")
        .agg(F.log(F.avg("market_cap")).alias("log_cap"))
    )
    return (
        return_stats.where(F.col("returns") >= min_returns)
        .join(log_caps, "asset")
        .select("asset", *PROFILE_FEATURES)
    )


def assign_kmeans_segments(
    rows: DataFrame, features: Sequence[str], num_segments: int, seed: int = 0
) -> DataFrame:
    """Assign each row a ``segment`` number by running k-means on the standardised ``features``."""
    rows = checkpoint_dataframe(rows)
    stddevs = (
        F.when(~is_constant(F.col(name)), F.stddev_pop(name)) for name in features
    )
    summary = rows.agg(
        F.array(*map(F.avg, features)), F.array(*stddevs), F.count_distinct(*features)
    )
    means, stddevs, distinct_points = summary.first()
    num_segments = min(num_segments, distinct_points)
    if num_segments < 2:
        return rows.withColumn("segment", F.lit(0))

    z_scores = [
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, mean, stddev in zip(features, means, stddevs)
    ]
    points = rows.withColumn("features", array_to_vector(F.array(*z_scores)))
    kmeans = KMeans(k=num_segments, maxIter=_MAX_ITERATIONS, predictionCol="segment")
    # A poor initialisation occasionally leaves a cluster empty. Retry with a new seed and more initialisation steps.
    for attempt in range(_MAX_STARTS):
        model = kmeans.setSeed(seed + attempt).setInitSteps(2 + 2 * attempt).fit(points)
        if all(model.summary.clusterSizes) and model.summary.numIter < _MAX_ITERATIONS:
            return model.transform(points).drop("features")
    raise RuntimeError(
        f"All {_MAX_STARTS} starts of k-means left a segment empty or did not settle; try another seed."
    )
