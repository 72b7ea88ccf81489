"""Jobs that validate and execute metric queries submitted by clients."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.metrics import Market
from tidemark.metrics.answers import execute_requests, prepare_requests
from tidemark.metrics.requests import (
    validate_requests,
    list_declared_metrics,
    get_request_errors,
)
from tidemark.session import checkpoint_dataframe, resolve_output_dir
from tidemark.sources.inputs import read_table
from tidemark.sources.outputs import export


def metric_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every metric name that clients can request, with its coin and the dimensions it can be grouped by."""
    return list_declared_metrics(
        read_table(spark, data_dir, "metric_catalog"),
        read_table(spark, data_dir, "coin_universe"),
    )


def metric_requests_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each submitted query against the declared metrics and their dimensions."""
    return _load_validated_requests(spark, data_dir).select(
        "request_id", "status", "invalid_pairs", "unknown_metrics", "row_limit"
    )


def metric_request_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why queries were rejected: each invalid metric and dimension pair, with the valid dimensions."""
    return get_request_errors(
        read_table(spark, data_dir, "metric_requests"), metric_listing(spark, data_dir)
    )


def metric_requests_answer(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Execute all valid submitted queries in one run, each with its own metrics, grouping, order and limit.

    Writes and returns ``answers.json``: ``request_id``, ``row_no`` and the result ``row`` as a JSON object. A query
    that cannot be executed produces a single row with ``row_no`` 0 and the reason in ``refusal``.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    market = Market.read(spark, data_dir)
    requests = checkpoint_dataframe(
        prepare_requests(_load_validated_requests(spark, data_dir), market.calendar)
    )
    return export(
        execute_requests(requests, market),
        f"{output_dir}/answers.json",
        "json",
        replace=True,
    )


def _load_validated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_requests(
        read_table(spark, data_dir, "metric_requests"), metric_listing(spark, data_dir)
    )
