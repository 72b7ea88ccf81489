from __future__ import annotations

import statistics
from datetime import date, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import create_df, sorted_tuples, tuples
from tidemark.functions import periods
from tidemark.functions.arithmetic import (
    percent_change,
    safe_division,
    round_for_ranking,
)
from tidemark.functions.arrays import array_distinct_by
from tidemark.functions.extremes import (
    greatest_coin,
    greatest_named,
    least_coin,
    nonzero_least,
)
from tidemark.functions.identifiers import entity_key, split_coin_ids
from tidemark.functions.sql_functions import register_sql_functions
from tidemark.functions.statistics import pearson, variance, volatility

EXTREMES_CASES = [
    ([1.0, 2.0, 2.0, None], ("b", "a", 1.0)),
    ([0.0, None, -2.0, 3.0], ("d", "c", -2.0)),
    ([-0.0, 0.0, None, None], ("a", None, 0.0)),
    ([None] * 4, (None, None, 0.0)),
    ([], (None, None, 0.0)),
    (None, (None, None, 0.0)),
]


def test_array_extremes_in_column_api_and_sql(spark):
    df = create_df(
        spark,
        [(list("abcd"), values) for values, _ in EXTREMES_CASES],
        "n array<string>, v array<double>",
    )
    names, values = F.col("n"), F.col("v")
    expected = [expected_row for _, expected_row in EXTREMES_CASES]
    extremes = (
        greatest_coin(names, values),
        least_coin(names, values),
        nonzero_least(values),
    )
    assert tuples(df.select(*extremes)) == expected
    register_sql_functions(spark)
    assert (
        tuples(
            df.selectExpr("greatest_coin(n, v)", "least_coin(n, v)", "nonzero_least(v)")
        )
        == expected
    )


def test_greatest_named_breaks_ties_by_argument_order(spark):
    pairs = [
        ("a", F.lit(1.0)),
        ("b", F.lit(2.0)),
        ("c", F.lit(2.0)),
        ("d", F.lit(None)),
    ]
    assert tuples(spark.range(1).select(greatest_named(*pairs))) == [("b",)]


def test_division_handles_zero_denominator_and_nulls(spark):
    df = create_df(
        spark, [(6.0, -3.0), (1.0, 0.0), (None, 2.0), (2.0, None)], "a double, b double"
    )
    register_sql_functions(spark)
    a, b = F.col("a"), F.col("b")
    result = df.select(
        safe_division(a, b, 9.0), F.expr("safe_division(a, b, 9)"), percent_change(b, a)
    )
    assert tuples(result) == [(-2.0, -2.0, -300.0)] + [(9.0, 9.0, None)] * 3


def test_round_for_ranking_removes_floating_point_noise(spark):
    df = create_df(
        spark, [(0.1 + 0.2,), (0.3,), (0.30000000001,), (1.7e308,)], "v double"
    )
    noisy, clean, larger, huge = tuples(df.select(round_for_ranking(F.col("v"))))
    assert noisy == clean < larger < huge


@pytest.mark.parametrize(
    "base", [1e12, 2.0**40, 2.0**40 + 2**16, 2.0**40 + 2**15, -3e14, 0.5]
)
def test_variance_is_numerically_stable_for_large_values(spark, base):
    values = [base + i * i % 7 - 2 for i in range(31)]
    df = create_df(
        spark, [(value,) for value in [*values, None]], "v double"
    ).repartition(5)
    [actual] = tuples(df.agg(variance(F.col("v")), variance(F.col("v"), sample=True)))
    assert actual == pytest.approx(
        (statistics.pvariance(values), statistics.variance(values)), rel=1e-8
    )


def test_constant_values_have_exactly_zero_variance_across_partitions(spark):
    df = create_df(
        spark, [(0.1, float(i)) for i in range(50)], "v double, w double"
    ).repartition(7)
    v = F.col("v")
    assert tuples(df.agg(variance(v), volatility(v), pearson(v, F.col("w")))) == [
        (0.0, 0.0, None)
    ]
    assert tuples(
        df.limit(1).agg(variance(v), variance(v, sample=True), volatility(v - v))
    ) == [(0.0, None, None)]


@given(
    st.lists(st.floats(0.01, 1e6), min_size=1, max_size=30),
    st.sampled_from([1e-10, 3.0, 1e9]),
)
def test_volatility_is_scale_invariant(spark, values, factor):
    df = create_df(spark, [(value,) for value in values], "v double")
    [(unscaled, scaled)] = tuples(
        df.agg(volatility(F.col("v")), volatility(F.col("v") * factor))
    )
    expected = statistics.pstdev(values) / statistics.mean(values)
    assert (unscaled, scaled) == pytest.approx((expected, expected), abs=1e-12)


@given(st.lists(st.lists(st.none() | st.text("aAb", max_size=2)), min_size=1))
def test_array_distinct_by_keeps_first_occurrences_in_order(spark, lists):
    df = create_df(spark, [(items,) for items in lists], "items array<string>")
    for items, (actual,) in zip(
        lists,
        tuples(df.select(array_distinct_by(F.col("items"), F.lower))),
        strict=True,
    ):
        first_by_key = {}
        for item in items:
            if item is not None:
                first_by_key.setdefault(item.lower(), item)
        assert actual == list(first_by_key.values())


def test_identifiers(spark):
    day = F.lit(date(2024, 3, 9))
    raw_ids = F.lit(" a-b ,, c d \t,\n")
    result = spark.range(1).select(
        split_coin_ids(raw_ids), entity_key(F.lit(None), day), periods.request_date(day)
    )
    assert tuples(result) == [(["a-b", "c d"], "_2024-03-09", "09-03-2024")]


def test_period_boundaries_for_leap_day(spark):
    grains = create_df(
        spark,
        [(grain,) for grain in (*periods.GRAINS, periods.ALL_TIME_GRAIN)],
        "grain string",
    )
    start = periods.period_start(F.lit(date(2024, 2, 29)), F.col("grain"))
    assert sorted_tuples(
        grains.select("grain", start, periods.period_end(start, F.col("grain")))
    ) == [
        ("all", None, None),
        ("day", date(2024, 2, 29), date(2024, 2, 29)),
        ("month", date(2024, 2, 1), date(2024, 2, 29)),
        ("quarter", date(2024, 1, 1), date(2024, 3, 31)),
        ("week", date(2024, 2, 26), date(2024, 3, 3)),
        ("year", date(2024, 1, 1), date(2024, 12, 31)),
    ]


def test_round_to_second_rounds_half_to_even(spark):
    df = create_df(
        spark,
        [(500.0,), (1500.0,), (2501.0,), (-1500.0,), (1e30,), (None,)],
        "ms double",
    )
    assert [
        timestamp
        for (timestamp,) in tuples(df.select(periods.round_to_second(F.col("ms"))))
    ] == [
        datetime(1970, 1, 1, 0, 0, 0),
        datetime(1970, 1, 1, 0, 0, 2),
        datetime(1970, 1, 1, 0, 0, 3),
        datetime(1969, 12, 31, 23, 59, 58),
        None,
        None,
    ]
