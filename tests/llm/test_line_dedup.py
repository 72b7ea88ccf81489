from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    random_words,
    with_conflicting_columns,
    words,
)
from tests.support import create_df, tuples
from tidemark.llm.line_dedup import _is_within_edit_distance, dedupe_lines


def within(left, right, max_edits):
    if abs(len(left) - len(right)) > max_edits:
        return False
    prefix_len = next(
        (pos for pos, (a, b) in enumerate(zip(left, right)) if a != b), None
    )
    if prefix_len is None:
        return True
    edit_offsets = (1, 1), (1, 0), (0, 1)
    return max_edits > 0 and any(
        within(left[prefix_len + i :], right[prefix_len + j :], max_edits - 1)
        for i, j in edit_offsets
    )


def brute_force_dedupe_lines(texts, max_edits, min_chars):
    seen, results = set(), []
    for doc_id, text in enumerate(texts):
        lines = [] if text is None else text.split("\n")
        retained_lines = []
        for line in lines:
            fuzzy_matches = (
                min(len(line), len(other)) >= min_chars
                and within(line, other, max_edits)
                for other in seen
            )
            if not words(line) or not (line in seen or any(fuzzy_matches)):
                retained_lines.append(line)
            if words(line):
                seen.add(line)
        results.append(
            (
                doc_id,
                None if text is None else "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return results


def apply_char_edits(rng, line, n_edits):
    for _ in range(n_edits):
        pos = rng.choice([0, len(line), len(line) // 2, rng.randrange(len(line) + 1)])
        line = (
            line[:pos]
            + rng.choice(["", "x", "é", "\U0001f600", " "])
            + line[pos + rng.randrange(2) :]
        )
    return line


@pytest.mark.parametrize(("max_edits", "min_chars"), [(0, 20), (1, 20), (1, 0), (2, 6)])
def test_random_edits_match_brute_force(spark, jvm_only, max_edits, min_chars):
    rng = random.Random(max_edits)
    base_lines = [
        " ".join(random_words(rng, 30))[:length] for length in range(1, 75)
    ] + ["a" * 33, "ab" * 24]
    lines = (
        apply_char_edits(rng, rng.choice(base_lines), rng.randrange(4))
        for _ in range(10_000)
    )
    texts = [
        "\n".join(next(lines) for _ in range(rng.randrange(9))) for _ in range(150)
    ] + EDGE_CASE_TEXTS * 2
    result = dedupe_lines(documents(spark, texts), max_edits, min_chars)
    assert sorted(tuples(result)) == brute_force_dedupe_lines(
        texts, max_edits, min_chars
    )


def test_detects_single_edit_at_every_position(spark):
    rng, texts = random.Random(5), []
    for length in (31, 32, 48, 49, 625):
        for pos in range(length + 1):
            for inserted, n_deleted in [("#", 0), ("", 1), ("#", 1)]:
                line = "".join(rng.choices("abcdefgh", k=length))
                texts.append(f"{line}\n{line[:pos]}{inserted}{line[pos + n_deleted :]}")
    result = sorted(tuples(dedupe_lines(documents(spark, texts))))
    assert [text for _, text, *_ in result] == [text.split("\n")[0] for text in texts]


def test_handles_long_lines_and_large_line_counts(spark):
    long_line = " ".join(random_words(random.Random(6), 50_000))
    one_edit, two_edits = (
        f"{long_line[:200_000]}#{long_line[200_000:]}",
        f"{long_line[:-9]}#{long_line[-9:]}#",
    )
    texts = [
        long_line,
        one_edit,
        two_edits,
        "\n".join(f"row {i % 30_000}" for i in range(60_000)),
    ]
    result = dedupe_lines(documents(spark, texts)).orderBy("doc_id")
    assert tuples(result.select("n_lines", "n_removed_lines")) == [
        (1, 0),
        (1, 1),
        (1, 0),
        (60_000, 30_000),
    ]


def test_deduplicates_thousands_of_lines_sharing_one_variant(spark):
    texts = [f"visitors of this page so far: {chr(0x4E00 + i)}" for i in range(5_000)]
    assert tuples(
        dedupe_lines(documents(spark, texts)).where("text != ''").select("doc_id")
    ) == [(0,)]


def test_edit_distance_check_matches_reference(spark):
    rng = random.Random(7)
    base_lines = ["".join(rng.choices("ab", k=rng.randrange(12))) for _ in range(1_000)]
    pairs = [(line, apply_char_edits(rng, line, 3)) for line in base_lines]
    result = create_df(spark, pairs, "one string, other string").select(
        _is_within_edit_distance(F.col("one"), F.col("other"), 2)
    )
    assert tuples(result) == [(within(*pair, 2),) for pair in pairs]


def test_handles_duplicate_ids_null_ids_and_conflicting_columns(spark):
    rows = [(None, "a"), (1, "a\nb"), (1, "a\nb"), (1, "z"), (-2, "b"), (3, "z")]
    result = dedupe_lines(
        with_conflicting_columns(
            create_df(spark, rows, "doc_id long, text string, N_LINES string")
        )
    )
    assert sorted(tuples(result.select("doc_id", "text", "n_lines"))) == [
        (-2, "b", 1),
        (1, "a", 2),
        (3, "z", 1),
    ]
    assert_extra_columns_preserved(result)


def test_handles_empty_input(spark):
    assert dedupe_lines(documents(spark, [])).isEmpty()
