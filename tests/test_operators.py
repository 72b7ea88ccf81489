"""Tests for operator options and data skew handling that the job inputs do not exercise."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_same_rows, create_df, session_settings, sorted_tuples
from tidemark.operators import history, ticks, wide
from tidemark.operators.keyed import first_per_key, rank_and_share, salted_join
from tidemark.sources.inputs import read_table
from tidemark.sources.schemas import MARKET_CHARTS_SCHEMA


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame in which a third of the rows share one key."""
    return spark.range(6_000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, 500).otherwise(F.col("id") % 1_000)
    )


@pytest.fixture
def shuffles_kept(spark):
    """Disable auto-broadcast joins and AQE partition coalescing so small tables are planned like large ones."""
    no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with session_settings(
        spark,
        no_broadcast_conf | {"spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        yield


def max_partition_fraction(df):
    sizes = [
        size for _, size in sorted_tuples(df.groupBy(F.spark_partition_id()).count())
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join_and_reduces_skew(
    spark, lopsided, shuffles_kept, how
):
    lookup_df = spark.range(1_800).select(
        (F.col("id") % 900).alias("key"), F.col("id").alias("found")
    )
    salted_df = salted_join(lopsided, lookup_df, ["key"], "id", how)
    unsalted_df = lopsided.join(lookup_df, "key", how)
    assert_same_rows(salted_df, unsalted_df)
    assert (
        max_partition_fraction(salted_df) < 0.25 < max_partition_fraction(unsalted_df)
    )


def test_ranking_spreads_single_group_across_partitions_despite_ties(
    lopsided, shuffles_kept
):
    df = lopsided.select(
        "id", (F.col("id") < 0).alias("group"), (F.col("key") + 0.5).alias("value")
    )
    window = Window.partitionBy("group")
    rank = F.rank().over(window.orderBy(F.desc("value"))).cast("long")
    expected = df.withColumns(
        {"rank": rank, "share": F.col("value") / F.sum("value").over(window)}
    )
    ranked_df = rank_and_share(df, "group", "value", "id")
    assert_same_rows(ranked_df, expected)
    assert max_partition_fraction(ranked_df) < 0.33


def test_first_per_key_deduplicates_before_shuffle(lopsided):
    plan = (
        first_per_key(lopsided, ["key"], F.desc("id"))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.index("Exchange") < plan.index("Partial")


@pytest.mark.parametrize("pending", [history.days_beyond_mark, history.days_not_loaded])
def test_backlog_over_broadcast_threshold_returns_same_rows(spark, awkward, pending):
    raw_df = read_table(spark, awkward, "raw_history")
    target_df = read_table(spark, awkward, "daily_history")
    shuffled_df = pending(raw_df, target_df, max_broadcast_bytes=0)
    assert (
        "Broadcast" not in shuffled_df._jdf.queryExecution().executedPlan().toString()
    )
    assert sorted_tuples(shuffled_df) == sorted_tuples(pending(raw_df, target_df))


@pytest.mark.parametrize(
    "mark", [date(2023, 12, 31), date(2024, 1, 1), date(2024, 1, 30), date(2024, 1, 31)]
)
def test_high_water_mark_at_month_boundary(spark, mark):
    days = [date(2023, 12, 29) + timedelta(days=i) for i in range(36)]
    raw_df = create_df(
        spark,
        [(i, "a", day) for i, day in enumerate(days)],
        "row_id bigint, asset string, date date",
    )
    pending_df = history.days_beyond_mark(
        raw_df, create_df(spark, [("a", mark)], "asset string, date date")
    )
    assert [day for *_, day in sorted_tuples(pending_df)] == [
        day for day in days if day > mark
    ]


def test_extract_ticks_optionally_keeps_last_point(spark):
    prices = "[[1704067200000,1.0],[1704067200400,2.0],[1704067201500,3.0],[1704153600000,4.0]]"
    charts = create_df(
        spark, [(1, "a", prices, "[[0,10.0],[0,20.0]]", None)], MARKET_CHARTS_SCHEMA
    )
    expected = [
        ("a", datetime(2024, 1, 1), 1.0, 10.0, None),
        ("a", datetime(2024, 1, 1, 0, 0, 2), 3.0, None, None),
        ("a", datetime(2024, 1, 2), 4.0, None, None),
    ]
    assert sorted_tuples(ticks.extract_ticks(charts, drop_last=False)) == expected
    assert sorted_tuples(ticks.extract_ticks(charts)) == expected[:2]


@pytest.fixture
def foreign_table(spark):
    rows = [
        ("2023-12-31", 1, 0.0, 9.0),
        ("n/a", 2, None, 9.0),
        ("2024-01-01", 3, 3.0, 9.0),
        ("2024-02-30", 5, -1.0, 9.0),
    ]
    return create_df(spark, rows, "date string, a int, b double, c double").toDF(
        "date", "x.y_usd", "X.Y_usd", "x.y_eur"
    )


def test_unpivot_preserves_nulls(foreign_table):
    long_df = wide.to_long(foreign_table.where("date = 'n/a'"), "_usd")
    assert sorted_tuples(long_df) == [("n/a", "X.Y", None), ("n/a", "x.y", 2.0)]
    assert wide.to_long(foreign_table, "_jpy").isEmpty()


def test_row_extremes(foreign_table):
    assert sorted_tuples(wide.compute_row_extremes(foreign_table, "_usd")) == [
        ("2023-12-31", 1.0, "x.y", 0.0, 1.0, "x.y"),
        ("2024-01-01", 3.0, "x.y", 3.0, 3.0, "x.y"),
        ("2024-02-30", 5.0, "x.y", -1.0, -1.0, "X.Y"),
        ("n/a", 2.0, "x.y", 2.0, 2.0, "x.y"),
    ]


def test_unparseable_dates_contribute_only_to_overall_correlation(foreign_table):
    matrix = wide.correlate_columns(foreign_table, "_usd", ["overall", "yearly"])
    assert matrix.count() == 4 * 3
    pair_df = matrix.where("coin1 = 'X.Y_usd' AND coin2 = 'x.y_usd'").select(
        "time_period", "correlation"
    )
    assert sorted_tuples(pair_df) == [
        ("2023", None),
        ("2024", None),
        ("overall", pytest.approx(-0.2401922)),
    ]


def test_wide_panel_includes_only_dates_of_first_coin(spark):
    day1, day2 = date(2024, 1, 1), date(2024, 1, 2)
    rows = [("a", day1, None, None), ("b", day1, 1.0, 2.0), ("b", day2, 3.0, 4.0)]
    panel = create_df(
        spark, rows, "asset string, date date, price double, market_cap double"
    )
    assert sorted_tuples(wide.to_wide(panel, ["a", "b", "a", "c"])) == [
        (day1, None, None, 1.0, 2.0, None, None)
    ]
