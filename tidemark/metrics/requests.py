"""Validate a table of submitted metric queries against the declared metrics, using joins instead of a loop."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.keyed import first_per_key, salted_join

# Captures a dimension name without its suffix (the last double underscore and everything after it).
_SUFFIX_PATTERN = r"(?s)\A(.*)__.*"


def list_declared_metrics(catalog_df: DataFrame, universe: DataFrame) -> DataFrame:
    """Return every queryable metric name as ``label``, with its ``metric``, ``dimensions`` and ``asset`` if any."""
    scope = F.col("metric_scope")
    market_df = catalog_df.where(scope == "market").select(
        F.col("metric").alias("label"), "metric", "dimensions"
    )
    coin_metrics = (
        catalog_df.where(scope == "coin")
        .agg(F.collect_list(F.struct("metric", "dimensions")))
        .scalar()
    )
    coin_df = universe.select("asset", F.inline(coin_metrics)).withColumn(
        "label", F.concat_ws("_", "asset", "metric")
    )
    declared_df = market_df.unionByName(coin_df, allowMissingColumns=True)
    # Deduplicate by label: a coin called "max" would otherwise collide with the name of a market metric.
    return first_per_key(declared_df, ["label"], F.asc_nulls_first("asset"))


def validate_requests(requests_df: DataFrame, declared_df: DataFrame) -> DataFrame:
    """Return each request with its ``status``, error counts, an integer ``row_limit``, and its metrics as ``wanted``.

    The status is 'ERROR' if the request has no metrics, or groups by a dimension that one of them does not support.
    An unknown metric supports no dimensions, but is not an error by itself.
    """
    limit = F.when(F.col("row_limit") < 2.0**63, F.col("row_limit")).try_cast("bigint")
    resolved_df = _explode_requested_metrics(requests_df, declared_df).withColumn(
        "row_limit", limit
    )
    has_metric = F.col("position").isNotNull()
    invalid_pair_count = F.when(
        has_metric, F.size(F.filter("group_by", _is_unsupported_dimension))
    ).otherwise(0)
    validated_df = resolved_df.groupBy(
        "request_id", "group_by", "order_by", "row_limit"
    ).agg(
        F.sum(invalid_pair_count).cast("int").alias("invalid_pairs"),
        F.count_if(has_metric & F.col("metric").isNull())
        .cast("int")
        .alias("unknown_metrics"),
        F.count_if(has_metric).alias("mentions"),
        F.sort_array(
            F.collect_list(F.struct("position", "label", "asset", "metric"))
        ).alias("wanted"),
    )
    is_invalid = (F.col("mentions") == 0) | (F.col("invalid_pairs") > 0)
    return validated_df.withColumn(
        "status", F.when(is_invalid, "ERROR").otherwise("CREATED")
    ).drop("mentions")


def get_request_errors(requests_df: DataFrame, declared_df: DataFrame) -> DataFrame:
    """Return validation errors: one row per incompatible metric and dimension pair, with the valid dimensions.

    Both are numbered from 1 in request order. A request without metrics gets one row, with both numbers set to 0.
    """
    has_metric = F.col("position").isNotNull()
    group_by = F.when(has_metric, F.col("group_by")).otherwise(F.array(F.lit(None)))
    pairs_df = _explode_requested_metrics(requests_df, declared_df).select(
        "*", F.posexplode(group_by).alias("at", "dimension")
    )
    reason = (
        F.when(~has_metric, "no_metrics")
        .when(F.isnull("metric"), "unknown_metric")
        .otherwise("invalid_dimension")
    )
    return pairs_df.where(_is_unsupported_dimension(F.col("dimension"))).select(
        "request_id",
        F.coalesce(F.col("position") + 1, F.lit(0)).alias("metric_no"),
        (F.col("at") + has_metric.cast("int")).alias("dimension_no"),
        F.col("label").alias("metric"),
        "dimension",
        reason.alias("reason"),
        F.when(has_metric, F.coalesce("dimensions", F.array())).alias(
            "valid_dimensions"
        ),
    )


def _explode_requested_metrics(
    requests_df: DataFrame, declared_df: DataFrame
) -> DataFrame:
    """Explode each request's metrics and left join their declarations. A request without any gets one row of nulls."""
    requests_df = requests_df.withColumns(
        {name: F.coalesce(name, F.array()) for name in ("group_by", "order_by")}
    )
    exploded_df = requests_df.select(
        "*", F.posexplode_outer("metrics").alias("position", "label")
    ).drop("metrics")
    return salted_join(
        exploded_df, declared_df, ["label"], salt_by="request_id", how="left"
    )


def _is_unsupported_dimension(dimension: Column) -> Column:
    candidate_names = F.array(
        dimension, F.regexp_replace(dimension, _SUFFIX_PATTERN, "$1")
    )
    return ~F.coalesce(F.arrays_overlap("dimensions", candidate_names), F.lit(False))
