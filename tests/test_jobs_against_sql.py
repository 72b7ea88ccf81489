"""Compare each job with its reference SQL, where it has one, on sample data, edge-case rows and empty tables."""

from __future__ import annotations

import importlib
from concurrent.futures import ThreadPoolExecutor
from importlib.util import find_spec

import pytest

from tests.support import assert_same_rows, run_sql
from tidemark.cli import available_jobs

JOBS = available_jobs()

SQL_STATEMENTS = {
    name: statement
    for name, job in JOBS.items()
    if find_spec(f"{job.__module__}_sql")
    and (
        statement := getattr(
            importlib.import_module(f"{job.__module__}_sql"), name.upper(), None
        )
    )
}

ORDERED_JOBS = {
    "volatility_report",
    "growth_report",
    "metric_query",
    "yearly_stats_view",
}

# These jobs reference specific coins, so they raise if those coins are missing from the universe.
COIN_FILTERED_JOBS = {"metric_query", "spine_metric_query"}

# Physical plan operators that do not scale to large inputs.
FORBIDDEN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def runs(spark, request):
    """Yield a data directory and futures of each job's rows and plan. Small jobs mostly wait, so run concurrently."""
    data_dir = request.getfixturevalue(request.param)

    def run_job(name):
        result = JOBS[name](spark, data_dir)
        return result.toArrow(), result._jdf.queryExecution().executedPlan().toString()

    with ThreadPoolExecutor(4) as pool:
        yield data_dir, {
            name: pool.submit(run_job, name) for name in _selected_job_names(request)
        }


def _selected_job_names(request):
    module_tests = (
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    )
    return dict.fromkeys(item.callspec.params["name"] for item in module_tests)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_job_matches_reference_sql(runs, empty, name):
    data_dir, futures = runs
    if data_dir == empty and name in COIN_FILTERED_JOBS:
        with pytest.raises(ValueError, match="the universe has no coin"):
            futures[name].result()
        return
    rows, plan = futures[name].result()
    assert_same_rows(
        rows, run_sql(SQL_STATEMENTS[name], data_dir), ordered=name in ORDERED_JOBS
    )
    assert not [operator for operator in FORBIDDEN_OPERATORS if operator in plan]


def test_only_approximate_model_and_nondeterministic_jobs_lack_reference_sql():
    assert JOBS.keys() - SQL_STATEMENTS.keys() == {
        "coin_risk_clusters",
        "correlated_pairs_approx",
        "download_coverage_approx",
        "market_factor_loadings",
        "metric_requests_answer",
        "price_change_quantiles_approx",
        "price_forecast_ahead",
        "price_forecast_backtest",
        "stream_snapshot_dedupe",
        "volatility_forecast",
    }
