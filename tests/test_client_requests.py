from __future__ import annotations

import json
from collections import defaultdict
from datetime import date
from itertools import product

from tests.support import append_input_file, approx_value, run_sql, tuples
from tidemark.metrics import Market, query_metrics
from tidemark.plans.client_requests import metric_requests_answer
from tidemark.sources.inputs import read_table


def run(spark, data_dir, out_dir):
    results, rejections = defaultdict(list), {}
    for request_id, row_no, row, rejection_reason in sorted(
        tuples(metric_requests_answer(spark, data_dir, str(out_dir)))
    ):
        if rejection_reason:
            rejections[request_id] = rejection_reason
        else:
            results[request_id].append(json.loads(row))
        assert row_no == len(results.get(request_id, []))
    return results, rejections


def test_batch_results_match_individual_queries(spark, awkward, tmp_path):
    results, rejections = run(spark, awkward, tmp_path)
    assert rejections == {
        **dict.fromkeys([0, 1, 3, 5], "invalid_request"),
        **dict.fromkeys([2, 4], "unknown_metric"),
        **dict.fromkeys([6, 11], "unknown_dimension"),
        8: "negative_limit",
        10: "needs_time_dimension",
    }
    assert not rejections.keys() & results.keys()

    market = Market.read(spark, awkward)
    for request_id, metrics, group_by, order_by, limit in tuples(
        read_table(spark, awkward, "metric_requests")
    ):
        if request_id not in rejections:
            expected_df = query_metrics(
                market,
                metrics,
                group_by or [],
                order_by=order_by or ["metric_time"],
                limit=limit,
            )
            for actual, row in zip(
                results[request_id], tuples(expected_df), strict=True
            ):
                assert list(actual) == expected_df.columns
                expected = [
                    str(value) if isinstance(value, date) else approx_value(value, 1e-7)
                    for value in row
                ]
                assert list(actual.values()) == expected, request_id


def test_every_request_is_answered_or_rejected(spark, sample, tmp_path):
    results, rejections = run(spark, sample, tmp_path)
    for request_id, *_, limit in tuples(read_table(spark, sample, "metric_requests")):
        assert (request_id in results) == (request_id not in rejections and limit != 0)
        assert limit is None or len(results.get(request_id, [])) <= limit


def test_limit_returns_first_rows_of_full_result(spark, awkward, tmp_path):
    sort_orders = [
        [None, "-metric_time"],
        ["unknown", "-metric_time"],
        ["-metric_time__day"],
        ["-metric_time__year"],
    ]
    groupings = [
        ["metric_time"],
        ["metric_time__month"],
        ["metric_time__week", "metric_time__year"],
    ]
    requests = [
        (["max_price_all_coins"], *options)
        for options in product(groupings, sort_orders, [None, 2.0, 2.5])
    ]
    append_input_file(
        tmp_path,
        "metric_requests",
        [(i, *request) for i, request in enumerate(requests)],
    )
    for name in ("metric_catalog", "daily_history", "coin_universe"):
        append_input_file(tmp_path, name, run_sql(f"FROM {name}", awkward))
    results, rejections = run(spark, str(tmp_path), tmp_path / "out")
    assert not rejections
    assert all(
        results[i][:2] == results[i + 1] == results[i + 2] != []
        for i in range(0, len(requests), 3)
    )
    assert [row["metric_time__month"] for row in results[3 * len(sort_orders) + 1]] == [
        "2024-03-01",
        "2024-02-01",
    ]


def test_no_requests(spark, empty, tmp_path):
    assert run(spark, empty, tmp_path) == ({}, {})
