from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession


@pytest.fixture
def jvm_only(spark: SparkSession) -> Iterator[None]:
    """Fail the test if a physical plan contains a Python operator, Cartesian product or nested loop join."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_recent_queries(count: int) -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        queries = status_store.executionsList(
            max(status_store.executionsCount() - count, 0), count
        )
        return [queries.apply(i) for i in range(queries.size())]

    baseline_id = max(
        (query.executionId() for query in get_recent_queries(1)), default=-1
    )
    yield
    plans = [
        query.physicalPlanDescription()
        for query in get_recent_queries(100)
        if query.executionId() > baseline_id
    ]
    assert plans
    for operator in (
        "EvalPython",
        "InArrow",
        "InPandas",
        "CartesianProduct",
        "NestedLoopJoin",
    ):
        assert not any(operator in plan for plan in plans)
