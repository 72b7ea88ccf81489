"""Document quality filtering with two heuristic rules and gradient-boosted trees over full-text statistics."""

from __future__ import annotations

import string
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.boosted_trees import GradientBoosting, TreeEnsemble
from tidemark.llm.texts import (
    HashedWords,
    mix64,
    rebatch_texts,
    utf8_bytes,
    with_computed_columns,
)

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

# The ASCII characters that each of these statistics counts.
_CHARACTER_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_punctuation": string.punctuation,
    "n_full_stops": ".",
}
STATISTICS = (
    "n_words",
    "word_chars",
    "n_distinct_words",
    "n_repeat_words",
    "n_word_lines",
    "n_dup_lines",
    *_CHARACTER_CLASSES,
)

# Each feature is a (numerator, denominator) pair of statistics. A denominator of None means the raw value.
FEATURES = {
    "length": ("n_words", None),
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_word_lines"),
    "variety": ("n_distinct_words", "n_words"),
    "full_stops": ("n_full_stops", "n_words"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_word_lines"),
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "digits": ("n_digits", "word_chars"),
    "punctuation": ("n_punctuation", "word_chars"),
}

# Higher values of these features must never raise the score, even if noisy labels suggest otherwise.
MONOTONE_CONSTRAINTS = dict.fromkeys(
    [
        "repeated_words",
        "repeated_lines",
        "symbols",
        "capitals",
        "digits",
        "punctuation",
    ],
    -1,
)

_STATISTICS_SCHEMA = ", ".join(f"{name} long" for name in STATISTICS)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    directions: Mapping[str, int] = MONOTONE_CONSTRAINTS,
    estimator: GradientBoosting = GradientBoosting(),
) -> TreeEnsemble:
    """Train the quality classifier on ``labels`` (``doc_id``, ``quality`` 0 or 1).

    At most ``max_examples`` labelled documents are sampled by id hash, which bounds both the broadcast labels and the
    statistics collected to the driver. Null labels are ignored, and a document with conflicting labels is treated as
    low quality. ``directions`` sets monotone constraints on ``FEATURES``: increasing (1) or decreasing (-1). With no
    training examples every document scores 0.5, so only the heuristic rules reject documents.
    """
    if not directions.keys() <= FEATURES.keys():
        raise ValueError(
            f"Only these features can be constrained: {', '.join(FEATURES)}."
        )
    resolved_labels = (
        labels.where(F.col("quality").isNotNull())
        .groupBy("doc_id")
        .agg((F.min("quality") > 0).alias("good"))
    )
    matched_labels = resolved_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    examples = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")

    def compute_statistics(arrays: Iterator[pa.Array]) -> Iterator[pa.StructArray]:
        return (
            pa.record_batch(text_statistics(texts)).to_struct_array()
            for texts in rebatch_texts(arrays)
        )

    example_stats = with_computed_columns(
        examples, "text", compute_statistics, _STATISTICS_SCHEMA
    )
    deduplicated = example_stats.groupBy("doc_id").agg(
        F.min(F.struct("good", *STATISTICS)).alias("example")
    )
    table = deduplicated.select("doc_id", "example.*").toArrow().sort_by("doc_id")
    features = build_feature_matrix(
        {name: table[name].to_numpy() for name in STATISTICS}
    )
    return estimator.fit(
        features,
        table["good"].to_numpy(),
        [directions.get(name, 0) for name in FEATURES],
    )


def score_quality(
    docs: DataFrame, model: TreeEnsemble, min_score: float = 0.5
) -> DataFrame:
    """Add the ``STATISTICS`` columns, the model's ``quality_score``, ``base_failed`` and ``kept`` to ``docs``.

    The heuristic rules reject texts with fewer than 20 words or more than 30% of their words in repeated 8-grams.
    Other texts are kept if they score at least ``min_score``. Null text is treated as empty. Rows are scored
    independently, without a shuffle, so duplicate rows and null ids pass through. Existing columns are preserved
    unless an output column has the same name.
    """

    def score_batches(arrays: Iterator[pa.Array]) -> Iterator[pa.StructArray]:
        for statistics in map(text_statistics, rebatch_texts(arrays)):
            scores = {
                "quality_score": model.probability(build_feature_matrix(statistics))
            }
            yield pa.record_batch(statistics | scores).to_struct_array()

    scored = with_computed_columns(
        docs, "text", score_batches, f"{_STATISTICS_SCHEMA}, quality_score double"
    )
    failed = _fails_heuristic_rules()
    return scored.withColumns(
        {"base_failed": failed, "kept": ~failed & (F.col("quality_score") >= min_score)}
    )


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the ``STATISTICS`` for each text. ``texts`` must not contain nulls."""
    words, (data, offsets) = HashedWords.of(texts), utf8_bytes(texts)
    byte_counts = np.stack(
        [
            np.bincount(text_bytes, minlength=256)
            for text_bytes in np.split(data, offsets[1:-1])
        ]
    )

    def count_chars(characters: str) -> np.ndarray:
        return byte_counts[:, list(characters.encode())].sum(axis=1)

    n_word_lines, n_distinct_lines = _count_lines(texts)
    return {
        "n_words": words.counts,
        "word_chars": pc.utf8_length(texts).to_numpy() - count_chars(string.whitespace),
        "n_distinct_words": _count_distinct(words.hashes, words.counts),
        "n_repeat_words": _count_repeated_words(words),
        "n_word_lines": n_word_lines,
        "n_dup_lines": n_word_lines - n_distinct_lines,
        **{
            name: count_chars(characters)
            for name, characters in _CHARACTER_CLASSES.items()
        },
    }


def build_feature_matrix(statistics: Mapping[str, np.ndarray]) -> np.ndarray:
    """Build a matrix with one row of ``FEATURES`` per document."""
    ratios = (
        statistics[num] / np.maximum(statistics.get(denom, 1), 1)
        for num, denom in FEATURES.values()
    )
    return np.column_stack(list(ratios))


def _fails_heuristic_rules() -> Column:
    n_words = F.col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    has_word = pc.binary_length(pc.ascii_ltrim_whitespace(lines)).to_numpy() > 0
    counts = np.bincount(
        pc.list_parent_indices(lines_per_text).to_numpy()[has_word],
        minlength=len(texts),
    )
    return counts, _count_distinct(
        lines.dictionary_encode().indices.to_numpy()[has_word], counts
    )


def _count_distinct(values: np.ndarray, group_sizes: np.ndarray) -> np.ndarray:
    changes = [
        np.count_nonzero(np.diff(np.sort(group)))
        for group in np.split(values, np.cumsum(group_sizes)[:-1])
    ]
    return np.array(changes, np.int64) + (group_sizes > 0)


def _count_repeated_words(words: HashedWords) -> np.ndarray:
    """Count the words in each text that belong to an n-gram repeated within that text."""
    hashes, starts = words.windows(REPEAT_WINDOW)
    keys = (
        hashes
        ^ mix64(np.arange(len(words.counts), dtype=np.uint64))[words.rows[starts]]
    )
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    repeat_starts = starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    is_repeated = np.zeros(len(words.hashes), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[repeat_starts + offset] = True
    return np.bincount(words.rows[is_repeated], minlength=len(words.counts))
