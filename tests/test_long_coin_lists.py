"""Test that jobs scale to a watchlist of hundreds of coins."""

from __future__ import annotations

from datetime import date

import numpy as np
import pytest

from tests.support import tuples, write_data_folder
from tidemark.operators import wide
from tidemark.plans import correlations, loads, models
from tidemark.sources.coin_tables import union_coin_tables, write_coin_tables
from tidemark.sources.inputs import read_table

COINS = [f"c{i:03}" for i in range(600)]
PRICES = np.random.default_rng(1).uniform(1, 2, size=(len(COINS), 4))


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    history = [
        {
            "asset": COINS[coin],
            "date": date(2024, 1, 1 + day),
            "current_price_usd": price,
        }
        for (coin, day), price in np.ndenumerate(PRICES)
    ]
    return write_data_folder(
        tmp_path_factory.mktemp("long_list"),
        daily_history=history,
        raw_history=[(1, COINS[0], date(2024, 1, 5)), (2, COINS[-1], date(2024, 1, 5))],
        watchlist=list(zip(COINS, range(len(COINS)))),
    )


def test_warehouse_refresh_writes_all_columns_and_pairs(spark, folder, tmp_path):
    loads.warehouse_refresh(spark, folder, str(tmp_path))
    overall_df = spark.read.parquet(str(tmp_path / "correlations.parquet")).where(
        "time_period_type = 'overall'"
    )
    actual = (
        overall_df.toArrow()
        .sort_by([("coin1", "ascending"), ("coin2", "ascending")])["correlation"]
        .to_numpy()
    )
    assert np.allclose(actual, np.corrcoef(PRICES).ravel())

    panel = spark.read.parquet(str(tmp_path / "wide_panel.parquet")).where(
        "date = DATE '2024-01-01'"
    )
    assert tuples(wide.to_long(panel).drop("date")) == list(zip(COINS, PRICES[:, 0]))
    assert (
        wide.compute_row_extremes(panel, wide.PRICE_SUFFIX).first().greatest_coin
        == COINS[PRICES[:, 0].argmax()]
    )


def test_incremental_wide_panel_includes_all_coins(spark, folder):
    assert models.wide_panel_incremental(
        spark, folder, coins=COINS
    ).toArrow().shape == (5, 1 + 2 * len(COINS))


def test_watchlist_correlations_use_every_coin_as_benchmark(spark, folder):
    assert correlations.market_watchlist_correlations(spark, folder).count() == len(
        COINS
    ) * (len(COINS) - 1)


def test_union_includes_last_coin_table(spark, folder, tmp_path):
    write_coin_tables(read_table(spark, folder, "raw_history"), str(tmp_path))
    union_df = union_coin_tables(str(tmp_path), read_table(spark, folder, "watchlist"))
    assert sorted(tuples(union_df.select("asset"))) == [(COINS[0],), (COINS[-1],)]
