from __future__ import annotations

import random
import string
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    reference_connected_components,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, create_df, run_sql, tuples
from tidemark.llm import circles, jobs, jobs_sql
from tidemark.llm.minhash import MinHash, find_near_duplicate_groups

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text):
    tokens = words((text or "").translate(ASCII_LOWERCASE_TABLE))
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))} - {()}


def brute_force_duplicate_groups(texts, threshold_pct):
    shingle_sets = list(map(shingles, texts))
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and (100 + threshold_pct) * len(a & b) >= threshold_pct * (len(a) + len(b))
    ]
    group_ids = reference_connected_components(range(len(texts)), edges)
    return [
        (i, len(shingle_set), group_ids[i], group_ids[i] == i)
        for i, shingle_set in enumerate(shingle_sets)
    ]


def apply_word_edits(rng, tokens, n_edits):
    edited = list(tokens)
    for pos in rng.sample(range(len(tokens)), n_edits):
        edited[pos] = f"x{rng.random()}"
    return " ".join(edited)


def test_job_matches_brute_force(spark, sample):
    assert_same_rows(
        jobs.document_duplicates(spark, sample),
        run_sql(jobs_sql.DOCUMENT_DUPLICATES, sample),
    )


@pytest.mark.parametrize("block_rows", [circles.BLOCK_ROWS, 8])
def test_clusters_chains_and_edge_cases_match_brute_force(spark, block_rows):
    rng = random.Random(1)
    cluster_words = random_words(rng, 150)
    chain_words = random_words(rng, 400)
    long_doc_words = random_words(rng, 200_000)
    texts = [apply_word_edits(rng, cluster_words, rng.randrange(5)) for _ in range(120)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)]
    texts += [" ".join(random_words(rng, rng.randrange(60))) for _ in range(60)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "Two\nwords",
        "É",
        "é",
        "a a a a a",
        "a a a a a a",
        "a a a a",
    ]
    # The third long text starts like the other two but has a different suffix.
    texts += [
        " ".join(long_doc_words),
        apply_word_edits(rng, long_doc_words, 2_000),
        " ".join(long_doc_words[:150_000] + random_words(rng, 50_000)),
    ]
    rng.shuffle(texts)
    result = find_near_duplicate_groups(
        documents(spark, texts), MinHash(0.85), block_rows
    )
    assert sorted(tuples(result)) == brute_force_duplicate_groups(texts, 85)


def test_links_pairs_at_threshold_but_not_below(spark):
    rng = random.Random(2)
    base_docs = [
        [f"{word}{i}" for i, word in enumerate(random_words(rng, 104))]
        for _ in range(200)
    ]
    texts = [
        " ".join(tokens)
        for i, base in enumerate(base_docs)
        for tokens in (base, base[: 89 - i % 2])
    ]
    result = sorted(
        tuples(find_near_duplicate_groups(documents(spark, texts), MinHash(0.85)))
    )
    assert [is_kept for *_, is_kept in result] == [True, False, True, True] * 100


@pytest.mark.parametrize("bits", [1, 2, 8])
def test_similarity_estimates_correct_for_hash_collisions(bits):
    minhash = MinHash(bits=bits)
    rng = random.Random(3)
    for overlap, similarity in [(0, 0.0), (104, 1 / 3), (184, 180 / 220)]:
        base_docs = [random_words(rng, 408) for _ in range(200)]
        batches = (
            [" ".join(base[start : start + 204]) for base in base_docs]
            for start in (0, 204 - overlap)
        )
        left, right = (
            pa.concat_arrays(list(minhash.sketch([pa.array(batch)]))).field("signature")
            for batch in batches
        )
        assert len(left[0].as_py()) == bits * minhash.permutations // 8
        assert minhash.estimates(left, right).diagonal().mean() == pytest.approx(
            similarity, abs=0.015
        )


def test_links_cluster_in_one_pass_when_outlier_has_smallest_id_in_bucket(spark):
    def compare_payloads(left, right):
        assert right is left or left.to_pylist() == ["stranger"]
        assert len(right) < 200
        return np.equal.outer(left.to_pylist(), right.to_pylist())

    candidates = circles.candidate_groups_from_buckets(
        spark.range(3_000).selectExpr("7 AS bucket", "id AS node")
    )
    candidates = candidates.selectExpr(
        "*", "if(node = 0, 'stranger', 'crowd') AS payload"
    )
    nodes, neighbours = zip(
        *tuples(
            circles.link_candidate_groups(candidates, compare_payloads, block_rows=100)
        )
    )
    assert sorted([*nodes, *set(neighbours)]) == list(range(1, 3_000))


def test_intersection_sizes_when_input_exceeds_matrix_cell_limit(monkeypatch):
    monkeypatch.setattr(circles, "_MATRIX_CELLS", 40)
    rng = np.random.default_rng(4)
    sets = [np.unique(rng.integers(0, 50, size)) for size in rng.integers(0, 40, 12)]
    assert circles.intersection_sizes(sets[:5], sets[5:]).tolist() == [
        [len({*a} & {*b}) for b in sets[5:]] for a in sets[:5]
    ]


def test_handles_duplicate_ids_null_ids_and_conflicting_columns(spark):
    rows = [
        (None, "a b"),
        (-7, "a b"),
        (-7, "a b"),
        (2, None),
        (2, "z"),
        (2, "a b"),
        (2**63 - 1, "z"),
    ]
    docs = with_conflicting_columns(create_df(spark, rows, "doc_id long, text string"))
    expected = [(-7, 1, -7, True), (2, 1, -7, False), (2**63 - 1, 1, 2**63 - 1, True)]
    assert sorted(tuples(find_near_duplicate_groups(docs))) == expected


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "settings",
    [{"threshold": 0}, {"bits": 0}, {"permutations": 100}, {"threshold": 0.01}],
)
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        MinHash(**settings)
