"""Test jobs on small synthetic inputs against hand-calculated results."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pytest import approx

from tests.support import create_df, sorted_tuples, tuples, write_data_folder
from tidemark.operators import series
from tidemark.operators.fields import JsonField
from tidemark.operators.listings import compute_mean_change_by_name
from tidemark.plans import downloads, listings, loads, models, quality
from tidemark.sources.inputs import read_table


def january(day):
    return date(2024, 1, day)


def january_evening(day):
    return datetime(2024, 1, day, 23, 30, tzinfo=UTC)


def history(asset, prices_by_day):
    return [
        (asset, january(day), None, None, None, price)
        for day, price in prices_by_day.items()
    ]


def test_download_runs_deduplicate_days_and_ignore_later_fetches(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path / "data",
        coin_lists=[
            (9, january(5), "a-b"),
            (2, january(9), " a-b, a-b"),
            (3, january(9), "a-b,A-B"),
        ],
        raw_history=[
            (1, "a_b", january(1), "a-b"),
            (2, "a_b", january(2), "another id"),
        ],
        snapshot_responses=[
            (10, "a-b", january(1), january_evening(5), 200, "{}"),
            (11, "a-b", january(2), january_evening(6), 200, "{}"),
            (12, "a-b", january(2), january_evening(5), 200, '{"market_data": {}}'),
            (13, "a-b", january(3), january_evening(6), 200, "{}"),
            (14, "a-b", january(4), january_evening(5), 429, "{}"),
        ],
    )
    out_dir = str(tmp_path / "out")
    assert sorted_tuples(
        downloads.download_runs(spark, data_dir, out_dir).drop("run_date")
    ) == [
        (2, "a-b", 2, 1, 363),
        (3, "A-B", 0, 0, 366),
        (3, "a-b", 3, 0, 363),
        (9, "a-b", 1, 1, 364),
    ]
    rerun_df = downloads.download_runs(
        spark, data_dir, out_dir, ["a-b"], as_of=date(2025, 1, 1)
    )
    assert tuples(rerun_df) == [(0, "a-b", date(2025, 1, 1), 2, 0, 364)]
    stored_df = spark.read.parquet(f"{out_dir}/raw_history.parquet").where(
        "fetch_id IS NOT NULL"
    )
    assert sorted_tuples(stored_df.select("fetch_id", "market_data")) == [
        (12, None),
        (13, None),
    ]


def test_custom_field_load_is_idempotent_and_does_not_backfill(spark, tmp_path):
    raw_rows = [
        (day, "a", january(day), None, None, None, f'{{"rank": "{day}.5"}}')
        for day in (1, 2, 3)
    ]
    data_dir = write_data_folder(
        tmp_path / "data", raw_history=raw_rows, daily_history=history("a", {2: 1.0})
    )
    for is_first_call in (True, False):
        fields = {"rank": JsonField("market_data", "rank", "int")}
        result = loads.custom_field_load(
            spark, data_dir, str(tmp_path / "out"), fields
        ).select("date", "rank", "added")
        assert sorted_tuples(result) == [
            (january(2), 2, False),
            (january(3), 4, is_first_call),
        ]


def test_invalid_prices_are_quarantined_and_set_to_null(spark, tmp_path):
    prices = {1: 1.0, 2: 100.0, 3: 3.0, 4: 0.0, 5: None, 20: 1.0, 21: 500.0}
    data_dir = write_data_folder(tmp_path / "data", daily_history=history("a", prices))
    out_dir = str(tmp_path / "out")
    assert tuples(quality.price_spike_quarantine(spark, data_dir, out_dir))[0][:5] == (
        "a",
        january(1),
        4,
        1,
        1,
    )
    quarantined_df = spark.read.parquet(f"{out_dir}/quarantined_prices.parquet").select(
        "current_price_usd", "reason"
    )
    assert sorted(tuples(quarantined_df)) == [(0.0, "not_positive"), (100.0, "spike")]
    screened_df = spark.read.parquet(f"{out_dir}/screened_history.parquet").orderBy(
        "date"
    )
    assert screened_df.toArrow()["current_price_usd"].to_pylist() == [
        1.0,
        None,
        3.0,
        None,
        None,
        1.0,
        500.0,
    ]
    assert set(read_table(spark, data_dir, "daily_history").columns) <= set(
        screened_df.columns
    )


def test_price_source_precedence_is_history_then_charts_then_listings(spark, tmp_path):
    points = [
        [1_000 * (january_evening(day).timestamp() + price), price]
        for day in (1, 2)
        for price in (0, 2, 9)
    ]
    data_dir = write_data_folder(
        tmp_path,
        daily_history=history("a_b", {1: 1.0, 2: 0.0}),
        market_charts=[(1, "a_b", str(points))],
        listing_pulls=[
            (
                day,
                january_evening(day),
                [{"id": "a-b", "current_price": 3.0, "market_cap": 7.0}],
            )
            for day in (2, 3)
        ],
    )
    assert sorted_tuples(models.price_sources_merge(spark, data_dir).drop("asset")) == [
        (january(1), "history", 1.0, None, 2, 1.0, 2.0),
        (january(2), "chart", 2.0, None, 2, 2.0, 3.0),
        (january(3), "listing", 3.0, 7.0, 1, 3.0, 3.0),
    ]


def test_backtest_buys_prior_week_top_performer_each_monday(spark, tmp_path):
    prices = history("a", {1: 1.0, 8: 2.0, 15: 1.0, 22: 9.0}) + history(
        "b", {1: 4.0, 8: 4.0, 15: 6.0, 17: 12.0}
    )
    data_dir = write_data_folder(
        tmp_path, daily_history=prices, coin_lists=[(1, january(28), "a,b")]
    )
    assert sorted_tuples(
        listings.recommendation_backtest(spark, data_dir).drop("list_id")
    ) == [
        (january(8), "a", 100.0, 0.5, 1.0, 0.5, 1.0),
        (january(15), "b", 50.0, 2.0, 5.5, approx(1.0), approx(5.5)),
    ]


def test_leaders_tie_only_within_rounding_error(spark):
    def get_leaders(changes):
        means_df = compute_mean_change_by_name(
            create_df(spark, changes, "coin_name string, price_change_7d double")
        )
        return sorted(
            name for (name,) in tuples(means_df.where("is_leader").select("coin_name"))
        )

    assert get_leaders([("a", 5.0), ("b", 5.000000000001)]) == ["b"]
    assert get_leaders([("a", 0.1), ("a", 0.2), ("b", 0.15)]) == ["a", "b"]

    prices = [
        ("a", january(8), 1.05),
        ("b", january(8), 1.05 + 1e-14),
        ("a", january(1), 1.0),
        ("b", january(1), 1.0),
    ]
    monthly_df = series.compute_monthly_mean_change(
        create_df(spark, prices, "asset string, date date, price double")
    )
    assert tuples(monthly_df.where("is_leader").select("asset")) == [("b",)]
