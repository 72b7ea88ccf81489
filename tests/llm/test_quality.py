from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    random_words,
    with_conflicting_columns,
    words,
)
from tests.support import append_input_file, create_df, sample_data_dir, tuples
from tidemark.llm import jobs
from tidemark.llm.boosted_trees import GradientBoosting
from tidemark.llm.inputs import read_corpus_table
from tidemark.llm.quality import score_quality, train_quality_model

LABELS_SCHEMA = "doc_id long, quality int"


def counted_by_hand(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(tokens) < 20 or 100 * len(repeated_positions) > 30 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_document_quality_counts_full_text_and_applies_only_base_rules_without_labels(
    spark, tmp_path
):
    rng = random.Random(1)
    phrase = [f"r{i}" for i in range(15)]
    filler = [f"o{i}" for i in range(70)]
    texts = [
        "".join(rng.choices(["a ", "a ", "b#\t", "é<\n", "\n", "\r"], k=length))
        for length in range(300)
    ]
    texts += [
        " ".join(tokens)
        for tokens in (
            filler[:19],
            filler[:20],
            phrase + filler + phrase,
            phrase + filler[1:] + phrase,
        )
    ]
    texts += [*EDGE_CASE_TEXTS, " ".join(phrase + random_words(rng, 300_000) + phrase)]
    append_input_file(tmp_path, "documents", documents(spark, texts).toArrow())
    append_input_file(tmp_path, "labels", create_df(spark, [], LABELS_SCHEMA).toArrow())
    expected = [
        (doc_id, *counts, not counts[-1], 0.5)
        for doc_id, counts in enumerate(map(counted_by_hand, texts))
    ]
    assert sorted(tuples(jobs.document_quality(spark, str(tmp_path)))) == expected


def test_holdout_predictions_match_labels(spark):
    docs_df, labels_df = (
        read_corpus_table(spark, sample_data_dir("sf0.1"), name)
        for name in ("documents", "labels")
    )
    model = train_quality_model(
        docs_df, labels_df.where("doc_id % 2 = 0"), max_examples=1_000
    )
    holdout_df = score_quality(
        docs_df.join(labels_df.where("doc_id % 2 = 1"), "doc_id"), model
    ).where("NOT base_failed")
    confusion_matrix = Counter(tuples(holdout_df.select("quality", "kept")))
    assert confusion_matrix[1, True] > 200 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 50 * confusion_matrix[0, True]


def test_gradient_boosting_learns_feature_interaction():
    features = np.random.default_rng(2).uniform(size=(4_000, 3))
    labels = (features[:, 0] > 0.3) == (features[:, 1] > 0.6)
    model = GradientBoosting().fit(features[:2_000], labels[:2_000], [0, 0, 0])
    assert np.mean((model.probability(features[2_000:]) > 0.5) == labels[2_000:]) > 0.97


def test_monotonic_constraints_hold_on_non_monotonic_labels():
    rng = np.random.default_rng(3)
    features = rng.uniform(size=(2_000, 3))
    labels = (
        np.sin(12 * features).sum(axis=1)
        + 3 * (features[:, 0] - features[:, 1])
        + rng.normal(size=2_000)
        > 0
    )
    constrained, unconstrained = (
        GradientBoosting().fit(features, labels, directions)
        for directions in ([1, -1, 0], [0, 0, 0])
    )
    for step in ([0.07, 0, 0], [0, -0.07, 0]):
        deltas = [
            model.log_odds(features + step) - model.log_odds(features)
            for model in (constrained, unconstrained)
        ]
        assert deltas[1].min() < -0.1 < -1e-12 < deltas[0].min()
        assert deltas[0].mean() > 0.1


def test_training_ignores_partitioning_duplicates_and_invalid_labels(spark, sample):
    docs_df, labels_df = (
        read_corpus_table(spark, sample, name) for name in ("documents", "labels")
    )
    invalid_df = create_df(spark, [(None, 1), (5, None), (-1, 0)], LABELS_SCHEMA)
    noisy_df = labels_df.union(labels_df).unionByName(
        invalid_df, allowMissingColumns=True
    )
    expected = train_quality_model(docs_df, labels_df, max_examples=200)
    actual = train_quality_model(
        with_conflicting_columns(docs_df.union(docs_df).repartition(5)),
        noisy_df,
        max_examples=200,
    )
    assert all(map(np.array_equal, expected, actual))


def test_handles_duplicates_null_ids_conflicting_columns_and_empty_input(spark):
    model = train_quality_model(
        documents(spark, []), create_df(spark, [], LABELS_SCHEMA)
    )
    valid_text = " ".join(random_words(random.Random(4), 40))
    docs_df = create_df(
        spark,
        [(None, valid_text), (1, None), (1, None)],
        "doc_id long, text string, KEPT string, n_words string",
    )
    scored_df = score_quality(with_conflicting_columns(docs_df), model)
    assert tuples(scored_df.select("doc_id", "n_words", "kept")) == [
        (None, 40, True),
        (1, 0, False),
        (1, 0, False),
    ]
    assert_extra_columns_preserved(scored_df)
    assert score_quality(documents(spark, []), model).toArrow().num_rows == 0


def test_rejects_constraint_on_unknown_feature(spark):
    with pytest.raises(ValueError, match="constrained"):
        train_quality_model(
            documents(spark, []),
            create_df(spark, [], LABELS_SCHEMA),
            directions={"wit": 1},
        )
