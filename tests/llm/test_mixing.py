from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    with_conflicting_columns,
    words,
)
from tests.support import append_input_file, create_df, session_settings, tuples
from tidemark.llm import jobs
from tidemark.llm.mix_schedule import Schedule, allocate_capped_targets, permute
from tidemark.llm.mixing import mix_sources

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def rows():
    """Documents of ``doc_id:position`` words. One source has over a third of the words, and one document is very long."""
    rng = random.Random(1)
    sources = rng.choices(
        ["Z", "big", "é", "\uffff", "\U0001f600", "", None],
        [1, 30, 12, 15, 1, 15, 3],
        k=300,
    )
    lengths = [20_000, *(rng.randrange(200) for _ in sources[1:])]
    texts = [
        " ".join(f"{doc_id}:{i}" for i in range(length))
        for doc_id, length in enumerate(lengths)
    ]
    return [*zip(range(300), texts, sources), (300, None, "hollow")]


def reference_capped_targets(sizes, weights):
    capped = set()
    while True:
        remaining = sum(sizes.values()) - sum(3 * sizes[source] for source in capped)
        total_weight = sum(weights[source] for source in sizes.keys() - capped)
        targets = {
            src: (
                3 * sizes[src]
                if src in capped
                else remaining * weights[src] / total_weight
            )
            for src in sizes
        }
        if not (
            over_cap := {
                source for source in sizes if targets[source] > 3 * sizes[source]
            }
        ):
            return targets
        capped |= over_cap


def test_source_mix_meets_capped_targets(spark, rows, tmp_path):
    rows = [*rows, *((400 + i, text, "odd") for i, text in enumerate(EDGE_CASE_TEXTS))]
    append_input_file(
        tmp_path, "documents", create_df(spark, rows, DOCUMENTS_SCHEMA).toArrow()
    )
    sizes, sampled_counts = Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += len(words(text))
    targets = reference_capped_targets(
        sizes, dict(zip([*sorted(sizes.keys() - {None}), None], [5, 2, 1] * 3))
    )
    assert (
        1
        < sum(targets[source] == 3 * sizes[source] for source in sizes)
        < len(sizes) - 1
    )

    for (doc_id, text, source), actual in zip(
        rows, sorted(tuples(jobs.source_mix(spark, str(tmp_path)))), strict=True
    ):
        assert actual[:4] == (
            doc_id,
            len(words(text)),
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert 0 <= actual[4] <= 3 * len(words(text))
        sampled_counts[source] += actual[4]
    assert sampled_counts == pytest.approx(targets, abs=0.5)


def test_shard_tokens_match_usage_and_documents(spark, rows, tmp_path):
    mix = mix_sources(
        create_df(spark, rows, DOCUMENTS_SCHEMA),
        (5, 2, 1),
        block_length=64,
        shard_blocks=100,
    )
    mix.write_shards(str(tmp_path / "shards"))
    blocks = sorted(
        tuples(
            spark.read.parquet(str(tmp_path / "shards")).select(
                "shard", "slot", "source", "tokens"
            )
        )
    )
    assert [block[:2] for block in blocks] == [
        divmod(i, 100) for i in range(len(blocks))
    ]
    assert (
        max(
            Counter(
                source for *_, source, tokens in blocks if len(tokens) != 64
            ).values()
        )
        <= 3
    )

    for *_, source, tokens in blocks:
        positions = [tuple(map(int, token.split(":"))) for token in tokens]
        assert {rows[doc_id][2] for doc_id, _ in positions} == {source}
        assert all(
            curr in ((prev[0], prev[1] + 1), (curr[0], 0))
            for prev, curr in zip(positions, positions[1:])
        )
    token_counts = Counter(token for *_, tokens in blocks for token in tokens)
    assert max(token_counts.values()) == 3
    assert token_counts == Counter(
        word
        for (text,) in tuples(mix.documents().select("text"))
        for word in words(text)
    )
    usage = dict(tuples(mix.usage().where("taken > 0").select("doc_id", "taken")))
    assert usage == Counter(
        int(token.split(":")[0]) for token in token_counts.elements()
    )


def test_mix_depends_on_seed_but_not_partitioning(spark, rows):
    def collect_spans(docs_df, seed):
        return sorted(
            tuples(
                mix_sources(
                    docs_df, (5, 2, 1), block_length=64, shard_blocks=100, seed=seed
                ).spans
            )
        )

    docs_df = create_df(spark, rows, DOCUMENTS_SCHEMA)
    baseline_spans = collect_spans(docs_df, 0)
    reseeded_spans = collect_spans(docs_df, 1)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.initialPartitionNum": "3"}
    ):
        assert (
            collect_spans(docs_df.repartition(5), 0) == baseline_spans != reseeded_spans
        )


def test_mixes_token_ids_with_named_weights(spark):
    rows = [
        (1, "a", list(range(100))),
        (2, "b", list(range(100))),
        (3, "c", [7]),
        (4, "a", None),
    ]
    docs_df = create_df(spark, rows, "doc_id long, source string, ids array<int>")
    mix = mix_sources(
        docs_df,
        {"a": 3, "b": 1, "absent": 9},
        share=80 / 201,
        tokens=F.col("ids"),
        block_length=10,
    )
    assert sorted(tuples(mix.usage().select("doc_id", "taken"))) == [
        (1, 60),
        (2, 20),
        (3, 0),
        (4, 0),
    ]
    assert all(
        ids == list(range(ids[0], ids[0] + 10))
        for (ids,) in tuples(mix.blocks().select("tokens"))
    )


@pytest.mark.parametrize("count", [1, 2, 3, 16, 17, 1_000])
def test_each_key_selects_a_permutation(count):
    orders = [
        permute(np.arange(count), np.full(count, count), np.full(count, key, np.uint64))
        for key in (1, 2**63)
    ]
    assert [sorted(order) for order in orders] == [list(range(count))] * 2
    assert count < 16 or np.mean(orders[0] == orders[1]) < 0.3


def test_source_counts_vary_by_shard_and_sum_to_quotas():
    schedule = Schedule(
        np.array([40_000, 5_000]), np.array([30_000, 10_000]), 1, 100, 0
    )
    counts = np.array(
        [
            np.bincount(schedule.slots(shard)["source_no"])
            for shard in range(schedule.shards())
        ]
    )
    assert counts.sum(axis=0).tolist() == [30_000, 10_000]
    assert set(counts.sum(axis=1)) == {100}
    assert 3 < counts[:, 0].std() < 8


def test_large_schedule_supports_random_access_to_shards():
    schedule = Schedule(
        np.array([10**13, 10**12]), np.array([8 * 10**12, 2 * 10**12]), 1_024, 8_192, 0
    )
    slots = schedule.slots(schedule.shards() - 2)
    assert np.mean(slots["source_no"]) == pytest.approx(0.2, abs=0.03)
    assert set(slots["epoch"][slots["source_no"] == 1]) == {1}


def test_targets_stay_capped_when_total_exceeds_capacity():
    assert allocate_capped_targets([10, 20, 5], [1, 1, 0], 1_000, 2) == [20, 40, 0]


def test_handles_duplicate_ids_null_ids_and_conflicting_columns(spark):
    rows = [(None, "a", "s"), (1, " a b\n", "s"), (1, " a b\n", "s"), (1, "c", "t")]
    mix = mix_sources(
        with_conflicting_columns(
            create_df(spark, rows, f"{DOCUMENTS_SCHEMA}, tokens string, EPOCH string")
        ),
        [1],
    )
    assert tuples(mix.documents().select("doc_id", "text", "epoch")) == [
        (1, " a b\n", 0)
    ]
    assert tuples(mix.blocks()) == [(0, 0, "s", ["a", "b"])]
    assert_extra_columns_preserved(mix.documents())


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_input_without_tokens_produces_no_blocks(spark, rows):
    mix = mix_sources(create_df(spark, rows, DOCUMENTS_SCHEMA), [1])
    assert tuples(mix.usage().select("doc_id", "target", "taken")) == [
        (1, 0.0, 0)
    ] * len(rows)
    assert mix.blocks().isEmpty()
