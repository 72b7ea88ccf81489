"""Test that streams match batch results regardless of arrival order, restarts and crashes."""

from __future__ import annotations

import os
from datetime import date

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_same_rows,
    append_input_file,
    run_sql,
    stop_at_move,
    tuples,
)
from tidemark.plans import streams, streams_sql
from tidemark.sources.inputs import read_file_stream, table_path
from tidemark.sources.schemas import SNAPSHOT_RESPONSES_SCHEMA
from tidemark.streaming.responses import append_deduplicated_prices
from tidemark.streaming.sinks import get_coin_bucket_partitioning

# (job name, source table, target table)
UPSERT_STREAMS = [
    ("stream_history_upsert", "snapshot_responses", "current_panel"),
    ("stream_monthly_volatility", "daily_history", "monthly_volatility"),
    ("stream_moving_average", "daily_history", "moving_averages"),
    ("stream_tick_hours", "market_charts", "tick_hours"),
    ("stream_latest_listing", "listing_pulls", "latest_listing"),
]


def split_into_batches(data_dir, table, num_batches=3):
    rows = run_sql(f"FROM {table}", data_dir)
    return [
        rows.take(idx)
        for idx in np.array_split(
            np.random.default_rng(1).permutation(rows.num_rows), num_batches
        )
    ]


@pytest.mark.parametrize(("name", "table", "kept"), UPSERT_STREAMS)
def test_upsert_stream_handles_out_of_order_data_and_crash(
    spark, awkward, tmp_path, name, table, kept
):
    landing_dir = str(tmp_path / "landing")
    out_dir = str(tmp_path / "out")
    job = getattr(streams, name)
    get_coin_bucket_partitioning(spark, table_path(out_dir, kept), buckets=3)
    if table != "daily_history":
        append_input_file(
            landing_dir, "daily_history", run_sql("FROM daily_history", awkward)
        )
    first_batch, second_batch, third_batch = split_into_batches(awkward, table)

    append_input_file(landing_dir, table, first_batch)
    job(spark, landing_dir, out_dir)
    append_input_file(landing_dir, table, second_batch)
    # The batch is merged, but the stream crashes before checkpointing it, so it is replayed on restart.
    with stop_at_move(0), pytest.raises(StreamingQueryException):
        job(spark, landing_dir, out_dir)
    append_input_file(landing_dir, table, third_batch)
    assert_same_rows(
        job(spark, landing_dir, out_dir),
        run_sql(getattr(streams_sql, name.upper()), awkward),
    )
    assert len({path.name for path in (tmp_path / "out").rglob("bucket=*")}) > 1


def test_small_backfill_across_all_months_writes_only_backfilled_rows(
    spark, sample, tmp_path
):
    landing_dir = str(tmp_path / "landing")
    out_dir = tmp_path / "out"
    append_input_file(
        landing_dir, "daily_history", run_sql("FROM daily_history", sample)
    )
    append_input_file(landing_dir, "snapshot_responses", [])
    streams.stream_history_upsert(spark, landing_dir, str(out_dir))
    files_before = set(out_dir.rglob("part-*.parquet"))

    backfill = [
        (month, "brumvik", date(2023, month, 5), None, 200, "{}")
        for month in range(1, 13)
    ]
    append_input_file(landing_dir, "snapshot_responses", backfill)
    current_df = streams.stream_history_upsert(spark, landing_dir, str(out_dir))
    assert_same_rows(
        current_df, run_sql(streams_sql.STREAM_HISTORY_UPSERT, landing_dir)
    )
    assert [
        pq.read_metadata(path).num_rows
        for path in set(out_dir.rglob("part-*.parquet")) ^ files_before
    ] == [12]


def test_typed_history_processes_each_file_exactly_once(spark, awkward, tmp_path):
    landing_dir = str(tmp_path / "landing")
    out_dir = str(tmp_path / "out")
    for batch in split_into_batches(awkward, "snapshot_responses"):
        append_input_file(landing_dir, "snapshot_responses", batch)
        streams.stream_typed_history(spark, landing_dir, out_dir)
    rerun_df = streams.stream_typed_history(spark, landing_dir, out_dir)
    assert_same_rows(rerun_df, run_sql(streams_sql.STREAM_TYPED_HISTORY, awkward))


def test_processes_files_with_old_modification_times(spark, tmp_path):
    for fetch_id in range(3):
        append_input_file(
            tmp_path,
            "snapshot_responses",
            [(fetch_id, "a", date(2024, 1, 1), None, 200, "{}")],
        )
        if fetch_id:
            os.utime(
                tmp_path
                / "snapshot_responses.parquet"
                / f"delivery-{fetch_id}.parquet",
                (1e9, 1e9),
            )
        assert (
            streams.stream_typed_history(
                spark, str(tmp_path), str(tmp_path / "out")
            ).count()
            == fetch_id + 1
        )


def test_deduplication_keeps_one_immutable_row_per_coin_day(spark, data_dir, tmp_path):
    landing_dir = str(tmp_path / "landing")
    out_dir = str(tmp_path / "out")
    current_rows = []
    for batch in split_into_batches(data_dir, "snapshot_responses"):
        append_input_file(landing_dir, "snapshot_responses", batch)
        previous_rows, current_rows = current_rows, tuples(
            streams.stream_snapshot_dedupe(spark, landing_dir, out_dir)
        )
        assert set(previous_rows) <= set(current_rows)
    accepted_rows = set(tuples(run_sql(streams_sql.ACCEPTED_ANSWERS, data_dir)))
    assert set(current_rows) <= accepted_rows
    assert sorted(row[:2] for row in current_rows) == sorted(
        {row[:2] for row in accepted_rows}
    )


def test_deduplication_drops_only_late_rows_older_than_watermark(spark, tmp_path):
    today = date(2024, 3, 13)
    backfill = date(2023, 3, 14)
    too_old = date(2022, 1, 1)
    for fetch_id, days in enumerate([[today], [today, backfill, too_old]]):
        append_input_file(
            tmp_path,
            "snapshot_responses",
            [(fetch_id, "a", day, None, 200, "{}") for day in days],
        )
        stream_df = read_file_stream(
            spark, table_path(tmp_path, "snapshot_responses"), SNAPSHOT_RESPONSES_SCHEMA
        )
        deduplicated_df = append_deduplicated_prices(
            stream_df, str(tmp_path / "answers"), forget_after="400 days"
        )
    assert sorted(tuples(deduplicated_df.select("date", "fetch_id"))) == [
        (backfill, 1),
        (today, 0),
    ]


def test_backfill_updates_moving_average_in_next_month(spark, tmp_path):
    for day, price in [
        (date(2024, 2, 2), 30.0),
        (date(2024, 1, 30), 10.0),
        (date(2024, 2, 5), 50.0),
    ]:
        append_input_file(
            tmp_path,
            "daily_history",
            [{"asset": "a", "date": day, "current_price_usd": price}],
        )
        averages = streams.stream_moving_average(
            spark, str(tmp_path), str(tmp_path / "out")
        )
    assert [row[2:] for row in sorted(tuples(averages))] == [
        (1, 10.0),
        (2, 20.0),
        (3, 30.0),
    ]
