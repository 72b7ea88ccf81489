"""Tests that sketch-based jobs stay within their error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from tests.support import run_sql, sorted_tuples
from tidemark.operators.audits import estimate_coverage
from tidemark.plans.common_sql import CHANGES, trunc_date
from tidemark.plans.downloads import download_coverage_approx
from tidemark.plans.downloads_sql import EXACT_DOWNLOAD_COVERAGE
from tidemark.plans.trends import price_change_quantiles_approx


def test_approx_coverage_is_within_tolerance(spark, data_dir):
    exact_rows = sorted_tuples(run_sql(EXACT_DOWNLOAD_COVERAGE, data_dir))
    for estimated, exact in zip(
        sorted_tuples(download_coverage_approx(spark, data_dir)),
        exact_rows,
        strict=True,
    ):
        assert estimated[:2] == exact[:2]
        assert estimated[2:] == pytest.approx(exact[2:], rel=0.03)


def test_duplicate_rows_do_not_affect_coverage_estimates(spark):
    date_col = F.date_add(
        F.lit("2023-12-01").cast("date"), (F.col("id") % 50).cast("int")
    )
    raw_df = spark.range(1_500_000).select(
        F.floor(F.col("id") / 50).cast("string").alias("asset"), date_col.alias("date")
    )
    baseline = sorted_tuples(estimate_coverage(raw_df).drop("row_count"))
    with_duplicates = sorted_tuples(
        estimate_coverage(
            raw_df.where("asset LIKE '%7'").union(raw_df.coalesce(3))
        ).drop("row_count")
    )
    assert baseline == with_duplicates
    assert baseline[-1] == (
        "overall",
        pytest.approx(30_000, rel=0.03),
        pytest.approx(1_500_000, rel=0.03),
    )


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    sorted_changes_sql = f"""
        WITH {CHANGES}
        SELECT {trunc_date("month")}, list(change ORDER BY change) FROM changes WHERE change IS NOT NULL GROUP BY ALL
    """
    actual = sorted_tuples(price_change_quantiles_approx(spark, data_dir))
    expected = sorted_tuples(run_sql(sorted_changes_sql, data_dir))
    for (month, count, *estimates), (expected_month, changes) in zip(
        actual, expected, strict=True
    ):
        assert (month, count) == (expected_month, len(changes))
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.05, 0.5, 0.95), estimates):
            min_rank = bisect_left(changes, estimate) + 1
            max_rank = bisect_right(changes, estimate)
            tolerance = 0.01 * count + 1
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * count <= max_rank + tolerance
