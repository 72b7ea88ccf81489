"""Test tiled and LSH correlation searches against brute-force pairwise comparison."""

from __future__ import annotations

from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    create_df,
    run_sql,
    sample_data_dir,
    session_settings,
    sorted_tuples,
    tuples,
)
from tidemark.operators import pair_hashing, pair_search, tile_math, tiles
from tidemark.operators.coin_lists import explode_coin_lists
from tidemark.operators.components import connected_components
from tidemark.operators.market_factor import compute_market_factor
from tidemark.plans import correlations, correlations_sql
from tidemark.plans.common_sql import RETURNS
from tidemark.sources.inputs import read_panel, read_table


def create_panel_from_returns(spark, returns):
    """Create a price panel from a matrix of daily log returns (one row per coin) starting on October 1."""
    prices = np.exp(np.column_stack([np.zeros(len(returns)), returns]).cumsum(axis=1))
    days = [date(2023, 9, 30) + timedelta(days=i) for i in range(prices.shape[1])]
    rows = [
        (f"c{coin:04}", days[i], price) for (coin, i), price in np.ndenumerate(prices)
    ]
    return create_df(spark, rows, "asset string, date date, price double")


def test_results_do_not_depend_on_block_size(spark, awkward):
    panel = read_panel(spark, awkward)
    members = explode_coin_lists(read_table(spark, awkward, "coin_lists"))
    for result, reference_sql in [
        (
            pair_search.find_top_peers(panel, block_size=3),
            correlations_sql.TOP_CORRELATED_PEERS,
        ),
        (
            pair_search.find_comovement_clusters(panel, block_size=2),
            correlations_sql.CORRELATION_CLUSTERS,
        ),
        (
            pair_hashing.find_correlated_pairs_by_quarter(panel, block_size=2),
            correlations_sql.ALL_CORRELATED_PAIRS,
        ),
        (
            pair_search.correlate_within_lists(members, panel, block_size=2),
            correlations_sql.LIST_CORRELATIONS,
        ),
    ]:
        assert_same_rows(result, run_sql(reference_sql, awkward))


@pytest.mark.parametrize("high", [0, 1])
def test_chunked_tile_emits_each_pair_once(monkeypatch, high):
    rng = np.random.default_rng(8)
    matrix = rng.normal(size=(40, 30))
    matrix[
        (np.arange(30) < rng.integers(0, 31, size=(40, 1)))
        | (rng.random(matrix.shape) < 0.1)
    ] = np.nan
    blocks = np.arange(40) % (high + 1)
    days = [np.flatnonzero(~np.isnan(row)) for row in matrix]
    series = {
        "days": days,
        "values": [row[observed_days] for row, observed_days in zip(matrix, days)],
    }
    tile = pa.table(
        {
            "asset": np.arange(40),
            "block": blocks,
            "low": [0] * 40,
            "high": [high] * 40,
            **series,
        }
    )

    monkeypatch.setattr(tile_math, "WORKING_CELLS", 130)
    actual = sorted_tuples(
        tile_math.build_pair_table(
            tile, tile_math.iter_tile_pairs(tile, 3, lambda *_: True)
        )
    )
    expected = pd.DataFrame(matrix.T).corr(min_periods=3)
    pairs = [
        (a, b) for a, b in combinations(range(40), 2) if blocks[a] + blocks[b] == high
    ]
    assert [row[:2] for row in actual] == pairs
    for a, b, shared_days, correlation in actual:
        assert shared_days == (~np.isnan(matrix[a] + matrix[b])).sum()
        assert correlation == (
            None if np.isnan(expected[a][b]) else pytest.approx(expected[a][b])
        )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_lsh_has_high_recall_and_exact_correlations(spark, scale):
    actual = correlations.correlated_pairs_approx(
        spark, sample_data_dir(scale)
    ).toArrow()
    expected = run_sql(correlations_sql.ALL_CORRELATED_PAIRS, sample_data_dir(scale))
    keys = actual.column_names[:3]
    assert actual.num_rows >= 0.97 * expected.num_rows
    assert_same_rows(
        actual, expected.join(actual.select(keys), keys, join_type="left semi")
    )


def test_lsh_handles_tiny_and_empty_markets(spark, empty):
    masks = pair_hashing.build_band_masks(
        buckets=0.01, differing=0.2, recall=0.99, seed=0
    )
    assert len(masks) > 20
    assert {(mask % 2**64).bit_count() for mask in masks} == {8}
    assert correlations.correlated_pairs_approx(spark, empty).isEmpty()


def test_prunes_duplicate_and_non_overlapping_series(spark, monkeypatch):
    def spy_map_tiles(series, *args):
        def count_rows(tile):
            return pa.table({"rows": [len(tile)]})

        tile_sizes.append(
            tiles.map_tiles(series, [], count_rows, "rows bigint")
            .toArrow()["rows"]
            .to_pylist()
        )
        return tiles.map_tiles(series, *args)

    # Four cohorts of 20 series, with 15 copies of each series. Unpruned, 60 blocks of 20 would produce 1,830 tiles.
    returns = np.repeat(
        np.random.default_rng(6).normal(0, 0.03, size=(80, 70)), 15, axis=0
    )
    tile_sizes = []
    cohort = F.expr("int(substring(asset, 2)) div 300").cast("int")
    panel = create_panel_from_returns(spark, returns).withColumn(
        "date", F.date_add("date", 100 * cohort)
    )
    monkeypatch.setattr(pair_search, "map_tiles", spy_map_tiles)

    clusters = pair_search.find_comovement_clusters(panel, block_size=20)
    assert sorted_tuples(clusters) == [
        (f"c{coin:04}", f"c{coin - coin % 15:04}", 15) for coin in range(1_200)
    ]
    peers = pair_search.find_top_peers(panel, count=1, block_size=40).select(
        "asset", "peer"
    )
    assert sorted_tuples(peers) == [
        (f"c{i:04}", f"c{i - i % 15 + (i % 15 == 0):04}") for i in range(1_200)
    ]
    assert tile_sizes == [[20] * 4, [40] * 4]


def test_lsh_has_high_recall_near_threshold(spark):
    rng = np.random.default_rng(3)
    returns = np.repeat(rng.normal(size=(300, 92)), 2, axis=0) + 0.31 * rng.normal(
        size=(600, 92)
    )
    panel = create_panel_from_returns(spark, 0.03 * returns).where(
        "xxhash64(asset, date) % 30 != 0"
    )

    prices = (
        panel.toPandas()
        .pivot(index="date", columns="asset", values="price")
        .sort_index()
    )
    matrix = np.log(prices).diff().corr(min_periods=75)
    expected = {
        (a, b): r
        for a, row in matrix.iterrows()
        for b, r in row[row >= 0.9].items()
        if a < b
    }

    actual = tuples(
        pair_hashing.find_correlated_pairs_by_quarter(
            panel, bucket_size=20, block_size=16
        )
    )
    assert len(expected) > 150
    assert len({row[:2] for row in actual}) == len(actual) >= 0.97 * len(expected)
    assert all(
        correlation == pytest.approx(expected[a, b])
        for a, b, _, _, correlation in actual
    )


def test_handles_large_group_of_identical_series(spark):
    returns = np.random.default_rng(4).normal(0, 0.03, size=(900, 70))
    returns[::3] = returns[0]
    panel = create_panel_from_returns(spark, returns)
    clusters = (
        pair_search.find_comovement_clusters(panel).groupBy("cluster_size").count()
    )
    assert sorted_tuples(clusters) == [(1, 600), (300, 300)]
    peers = pair_search.find_top_peers(panel).where("asset = 'c0006'").orderBy("place")
    assert [peer for (peer,) in tuples(peers.select("peer"))] == [
        "c0000",
        "c0003",
        "c0009",
        "c0012",
        "c0015",
    ]


def collect_components(spark, edges):
    # With batches this small, no task sees a whole chain, which exercises the star contraction steps.
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        return sorted_tuples(
            connected_components(create_df(spark, edges, "node int, neighbour int"))
        )


def test_long_chain_forms_one_component(spark):
    nodes = np.random.default_rng(5).permutation(200).tolist()
    assert collect_components(spark, zip(nodes, nodes[1:])) == [
        (node, 0) for node in range(200)
    ]


@settings(max_examples=5)
@given(
    st.lists(
        st.tuples(st.integers(0, 60), st.integers(0, 60)), min_size=30, max_size=50
    )
)
def test_components_match_disjoint_set_reference(spark, edges):
    components = {}
    for a, b in (edge for edge in edges if edge[0] != edge[1]):
        merged = components.get(a, {a}) | components.get(b, {b})
        components |= dict.fromkeys(merged, merged)
    assert collect_components(spark, edges) == sorted(
        (node, min(members)) for node, members in components.items()
    )


@pytest.mark.parametrize(
    ("folder", "basis_cells"),
    [("sample", 1 << 22), ("awkward", 1 << 22), ("awkward", 4_500)],
)
def test_market_factor_matches_top_eigenvector(spark, request, folder, basis_cells):
    data_dir = request.getfixturevalue(folder)
    returns = run_sql(f"WITH {RETURNS} FROM returns", data_dir).to_pandas()
    returns = returns.pivot(index="date", columns="asset", values="value")
    returns = returns.loc[:, (returns.count() >= 30) & (returns.min() < returns.max())]
    z_scores = ((returns - returns.mean()) / returns.std(ddof=0)).fillna(0)
    eigenvalues, eigenvectors = np.linalg.eigh(z_scores.T @ z_scores)
    loadings = pd.Series(
        eigenvectors[:, -1] * np.sign(eigenvectors[:, -1].sum()), returns.columns
    )

    assert sorted_tuples(
        compute_market_factor(read_panel(spark, data_dir), max_basis_cells=basis_cells)
    ) == [
        (
            asset,
            count,
            pytest.approx(loadings[asset], abs=1e-8),
            pytest.approx(eigenvalues[-1] / eigenvalues.sum()),
        )
        for asset, count in returns.count().sort_index().items()
    ]


def test_empty_market_has_no_factor_loadings(spark, empty):
    assert correlations.market_factor_loadings(spark, empty).isEmpty()
