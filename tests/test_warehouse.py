"""Test warehouse loads, idempotency and crash recovery using synthetic responses."""

from __future__ import annotations

import json
from datetime import UTC, date, datetime

import pytest

from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    append_input_file,
    create_df,
    run_sql,
    sorted_tuples,
    stop_at_move,
    tuples,
    write_data_folder,
)
from tidemark.operators.fields import PRICE, extract_fields
from tidemark.operators.history import build_typed_history
from tidemark.plans import loads, models, streams
from tidemark.plans.common_sql import TYPED_RAW
from tidemark.plans.loads_sql import RAW_HISTORY_COMPACT, TYPED_HISTORY_FULL_LOAD
from tidemark.sources.inputs import read_table
from tidemark.sources.schemas import ORDERED_COINS_SCHEMA, SNAPSHOT_RESPONSES_SCHEMA
from tidemark.warehouse import Warehouse

MODELS = ["daily_history", "long_panel", "wide_panel", "correlations", "time_spine"]


def make_response(fetch_id, coin_id, day, price, status=200):
    payload = json.dumps(
        {"id": coin_id, "market_data": {"current_price": {"usd": price}}}
    )
    return fetch_id, coin_id, day, datetime(2024, 3, 1, tzinfo=UTC), status, payload


def create_january_responses(spark, first_fetch_id, price, **days_by_coin):
    coin_days = [
        (coin, date(2024, 1, day))
        for coin, days in days_by_coin.items()
        for day in days
    ]
    rows = [
        make_response(first_fetch_id + i, coin, day, price)
        for i, (coin, day) in enumerate(coin_days)
    ]
    return create_df(spark, rows, SNAPSHOT_RESPONSES_SCHEMA)


def collect_asset_days(df):
    return [
        (asset, day.day) for asset, day in sorted_tuples(df.select("asset", "date"))
    ]


@pytest.fixture
def warehouse(spark, tmp_path):
    """Create a warehouse with raw and typed history for alpha on January 1, 3 and 4."""
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.ingest(create_january_responses(spark, 0, 1.0, alpha=[1, 3, 4]))
    warehouse.load_newer()
    return warehouse


@pytest.fixture
def second_download(spark):
    return create_january_responses(spark, 100, 2.0, alpha=[1, 2, 3, 4, 5], beta=[1])


def test_only_backfill_fills_gaps_below_high_water_mark(warehouse, second_download):
    assert collect_asset_days(warehouse.ingest(second_download)) == [
        ("alpha", 2),
        ("alpha", 5),
        ("beta", 1),
    ]
    assert collect_asset_days(warehouse.load_newer()) == [("alpha", 5), ("beta", 1)]
    assert collect_asset_days(warehouse.load_newer()) == []
    assert collect_asset_days(warehouse.load_missing()) == [("alpha", 2)]
    assert (
        collect_asset_days(warehouse.ingest(second_download))
        == collect_asset_days(warehouse.load_missing())
        == []
    )
    assert_same_rows(
        warehouse.typed.read(),
        build_typed_history(warehouse.raw.read().drop("fetch_id", "origin")),
    )


def test_upsert_replaces_only_revisable_days(warehouse, second_download):
    merged = sorted_tuples(warehouse.upsert(second_download, as_of=date(2024, 1, 5)))
    prices = extract_fields(warehouse.raw.read(), {"price": PRICE}).orderBy(
        "asset", "date"
    )
    assert tuples(prices.select("price", "origin")) == [
        (1.0, "inserted"),
        (2.0, "inserted"),
        (1.0, "inserted"),
        (2.0, "replaced"),
        (2.0, "inserted"),
        (2.0, "inserted"),
    ]
    id_price_pairs = tuples(prices.orderBy("row_id").select("row_id", "price"))
    assert len(dict(id_price_pairs)) == 6
    assert [price for _, price in id_price_pairs] == [1.0] * 2 + [2.0] * 4
    assert (
        sorted_tuples(warehouse.upsert(second_download, as_of=date(2024, 1, 5)))
        == merged
    )


def test_rejected_responses_are_quarantined_with_reason(spark, tmp_path, empty):
    day = date(2024, 1, 1)
    landing_dir = tmp_path / "landing"
    rows = [
        make_response(i, "a-b", day, 1.0, status)
        for i, status in enumerate([None, 429, 503, 200, 200])
    ]
    records = [dict(zip(SNAPSHOT_RESPONSES_SCHEMA.names, row)) for row in rows]
    records[3]["payload"] = "[]"
    landing_dir.mkdir()
    lines = [json.dumps(record, default=str) for record in records * 2]
    malformed_lines = ["not a JSON line", "[]", '{"foreign": 1}']

    for num_malformed, expected in enumerate([[("a_b", 4, 1)], []], 2):
        (landing_dir / "download.json").write_text(
            "\n".join([*lines, "", *malformed_lines[:num_malformed]])
        )
        inserted_df = loads.snapshot_ingest(
            spark, empty, str(tmp_path / "out"), str(landing_dir)
        )
        assert tuples(inserted_df.select("asset", "fetch_id", "sections")) == expected
    rejected = Warehouse(spark, str(tmp_path / "out")).rejected.read()
    reasons = ["no_response", "throttled", "http_error", "bad_payload"]
    assert sorted_tuples(rejected.select("fetch_id", "rejection")) == [
        *enumerate(reasons),
        *[(None, "unreadable")] * 3,
    ]
    assert sorted_tuples(
        rejected.where("fetch_id IS NULL").select("payload")
    ) == sorted(zip(malformed_lines))


def test_refresh_recovers_from_crash_at_any_commit(spark, tmp_path):
    days = [date(2024, 1, 30), date(2024, 1, 31), date(2024, 2, 1)]
    rows = [
        make_response(10 * i + len(coin), coin, day, i + 1.0)
        for i, day in enumerate(days)
        for coin in ("a", "bb")
    ]
    args = (
        create_df(spark, rows, SNAPSHOT_RESPONSES_SCHEMA),
        create_df(spark, [("a", 1)], ORDERED_COINS_SCHEMA),
        ["a", "bb"],
        days[-1],
    )
    baseline = Warehouse(spark, str(tmp_path / "steady"))
    interrupted = Warehouse(spark, str(tmp_path / "troubled"))
    baseline.refresh(*args)

    # Each attempt completes one more move. The two tables each need three: two monthly partitions and a marker.
    for _ in range(5):
        with stop_at_move(1), pytest.raises(SimulatedCrash):
            interrupted.refresh(*args)
    for _ in range(2):
        assert interrupted.refresh(*args).count() == 3
        assert_same_rows(
            interrupted.raw.read().drop("row_id"), baseline.raw.read().drop("row_id")
        )
        for model in MODELS:
            assert_same_rows(
                spark.read.parquet(interrupted.path(model)),
                spark.read.parquet(baseline.path(model)),
            )
    assert tuples(spark.sql("SELECT asset, record_count FROM yearly_stats")) == [
        ("a", 3),
        ("bb", 3),
    ]


def test_incremental_load_without_target_falls_back_to_full_load(
    spark, awkward, tmp_path
):
    append_input_file(tmp_path, "raw_history", run_sql("FROM raw_history", awkward))
    loaded_df = loads.typed_history_incremental(spark, str(tmp_path))
    assert_same_rows(
        loaded_df.where("added").drop("added"),
        run_sql(TYPED_HISTORY_FULL_LOAD, awkward),
    )


def test_warehouse_can_be_used_as_data_dir(spark, awkward, tmp_path):
    typed_df = loads.typed_history_full_load(spark, awkward, str(tmp_path))
    assert_same_rows(read_table(spark, str(tmp_path), "daily_history"), typed_df)
    assert (
        streams.stream_moving_average(spark, str(tmp_path)).count() == typed_df.count()
    )


def test_incremental_wide_panel_is_idempotent(spark, awkward, tmp_path):
    args = spark, awkward, str(tmp_path), ["quorvane", "dot.`tick`", "never_traded"]
    first_result = models.wide_panel_incremental(*args).toArrow()
    assert first_result["dot.`tick`_price"].null_count < first_result.num_rows
    assert_same_rows(models.wide_panel_incremental(*args), first_result)


def test_in_place_compaction_is_idempotent(spark, awkward, tmp_path):
    data_dir = str(tmp_path)
    raw_df = read_table(spark, awkward, "raw_history")
    Warehouse(spark, data_dir).raw.seed(raw_df)
    assert_same_rows(
        loads.raw_history_compact(spark, data_dir, data_dir),
        run_sql(RAW_HISTORY_COMPACT, awkward),
    )
    assert loads.raw_history_compact(spark, data_dir, data_dir).isEmpty()
    expected = run_sql(f"WITH {TYPED_RAW} FROM first_raw", awkward)
    assert sorted_tuples(read_table(spark, data_dir, "raw_history")) == sorted_tuples(
        expected
    )


def test_load_rejects_target_with_incompatible_layout(spark, tmp_path):
    data_dir = write_data_folder(tmp_path, daily_history=[("a", date(2024, 1, 1))])
    with pytest.raises(ValueError, match="another layout"):
        loads.typed_history_incremental(spark, data_dir, data_dir)
