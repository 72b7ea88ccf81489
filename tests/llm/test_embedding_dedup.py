from __future__ import annotations

import math

import numpy as np
import pytest

from tests.llm.support import with_conflicting_columns
from tests.support import (
    assert_same_rows,
    append_input_file,
    create_df,
    run_sql,
    tuples,
)
from tidemark.llm import circles, jobs, jobs_sql
from tidemark.llm.cap_filters import SphericalCapFilters, ProductCodes
from tidemark.llm.embedding_dedup import find_near_duplicate_vectors

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_vectors(rng, vectors, cosine):
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = unit(orthogonal - vectors * np.vecdot(orthogonal, vectors)[..., None])
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_list_decoding_matches_brute_force_filter_search():
    codes = ProductCodes(SphericalCapFilters(words=6), 20)
    vectors = unit(np.random.default_rng(0).normal(size=(300, 20)))
    dot_products = vectors @ np.column_stack(
        [codes.direction(filter_id) for filter_id in range(len(codes))]
    )
    matches = set(zip(*codes.passed(vectors)))
    assert len(matches) > 1_000
    assert (
        set(zip(*np.nonzero(dot_products > codes.calibration.height + 1e-6))) <= matches
    )
    assert matches <= set(
        zip(*np.nonzero(dot_products > codes.calibration.height - 1e-6))
    )


@pytest.mark.parametrize("dimensions", [2, 64, 300])
def test_pairs_at_the_threshold_share_a_filter(dimensions):
    rng = np.random.default_rng(1)
    codes = ProductCodes(SphericalCapFilters(), dimensions)
    vectors = unit(
        rng.normal(size=(1_000, dimensions)) * np.geomspace(1, 1e-3, dimensions)
    )
    base_matches, near_matches, far_matches = (
        set(zip(*codes.passed(rotate_vectors(rng, vectors, cosine))))
        for cosine in (1, 0.98, 0)
    )
    assert len({row for row, _ in base_matches & near_matches}) >= 998
    assert len({row for row, _ in base_matches & far_matches}) <= 1


def test_clusters_chains_duplicates_and_edge_cases_match_brute_force(spark, tmp_path):
    rng = np.random.default_rng(2)
    base_vectors = unit(rng.normal(size=(150, 32)))
    cluster = rotate_vectors(
        rng,
        np.tile(base_vectors[0], (150, 1)),
        rng.uniform(0.985, 0.9995, size=(150, 1)),
    )
    chain = [base_vectors[1]]
    for _ in range(30):
        chain.append(rotate_vectors(rng, chain[-1], 0.985))
    near_threshold = rotate_vectors(
        rng, base_vectors, rng.choice([0.979999, 0.980001], size=(150, 1))
    )
    duplicates = [*cluster[:20], *cluster[:5], *(3 * base_vectors[:9])]
    rows = [
        (vector.tolist(), 1)
        for vector in [*base_vectors, *near_threshold, *cluster, *chain, *duplicates]
    ]
    rows += [
        (vector.tolist(), label)
        for vector in base_vectors[:5]
        for label in (2, None, None)
    ]
    rows += 2 * [
        (edge_case, 1)
        for edge_case in (
            None,
            [],
            [0.0, -0.0],
            [1.0, None],
            [1.0, math.nan],
            [1.0, math.inf],
            [1.0, 2.0],
        )
    ]
    vectors = create_df(
        spark,
        [(int(i) - 99, *row) for i, row in zip(rng.permutation(len(rows)), rows)],
        VECTORS_SCHEMA,
    )

    append_input_file(tmp_path, "embeddings", vectors.toArrow())
    expected = run_sql(jobs_sql.EMBEDDING_DUPLICATES, str(tmp_path))
    assert_same_rows(jobs.embedding_duplicates(spark, str(tmp_path)), expected)
    assert_same_rows(find_near_duplicate_vectors(vectors, block_rows=16), expected)


def test_dense_cluster_is_counted_without_pairwise_comparisons(spark, monkeypatch):
    def fail_on_compare(left, right):
        raise AssertionError("No tile is needed.")

    map_all_tiles = circles.map_all_tiles
    rng = np.random.default_rng(3)
    monkeypatch.setattr(
        circles,
        "map_all_tiles",
        lambda *args: map_all_tiles(*args[:2], fail_on_compare, args[3]),
    )
    cluster = rotate_vectors(
        rng, np.tile(unit(rng.normal(size=16)), (3_000, 1)), 0.9999
    )
    result = find_near_duplicate_vectors(
        create_df(
            spark,
            [(i, vector.tolist(), 0) for i, vector in enumerate(cluster)],
            VECTORS_SCHEMA,
        )
    )
    assert sorted(tuples(result)) == [(i, 2_999, 0, i == 0) for i in range(3_000)]


def test_job_matches_brute_force(spark, sample):
    assert_same_rows(
        jobs.embedding_duplicates(spark, sample),
        run_sql(jobs_sql.EMBEDDING_DUPLICATES, sample),
    )


def test_handles_extreme_norms_duplicate_ids_null_ids_and_conflicting_columns(spark):
    rows = [
        (None, [1.0, 1.0], 0),
        (1, [1e300, 1e300], 0),
        (1, [1e300, 1e300], 0),
        (1, None, 0),
        (2, [1e-300] * 2, 0),
    ]
    vectors = with_conflicting_columns(
        create_df(
            spark,
            [*rows, (3, [-1.0, -1.0], 0), (4, [1.0, 1.0, 0.0], 0)],
            VECTORS_SCHEMA,
        )
    )
    expected = [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True), (4, 0, 4, True)]
    assert sorted(tuples(find_near_duplicate_vectors(vectors))) == expected


def test_handles_empty_input(spark):
    assert find_near_duplicate_vectors(create_df(spark, [], VECTORS_SCHEMA)).isEmpty()
