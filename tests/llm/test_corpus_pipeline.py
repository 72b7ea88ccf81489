from __future__ import annotations

import random
from collections import Counter

import pytest
import sentencepiece

import corpus_pipeline
from tests.llm.support import (
    read_corpus_arrow_table,
    random_words,
    with_conflicting_columns,
    words,
)
from tests.support import (
    SimulatedCrash,
    append_input_file,
    create_df,
    sorted_tuples,
    tuples,
)
from tidemark.llm import jobs
from tidemark.llm.inputs import read_corpus_table, tokenizer_path
from tidemark.session import materialize

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
STAGES = dict(corpus_pipeline.STAGES)


def test_every_stage_takes_effect(spark, sample, tmp_path):
    original_docs = read_corpus_arrow_table(sample, "documents").sort_by("doc_id")
    good_ids = {
        row["doc_id"]
        for row in read_corpus_arrow_table(sample, "labels").to_pylist()
        if row["quality"]
    }
    good_doc = next(
        row
        for row in original_docs.to_pylist()
        if row["doc_id"] in good_ids and row["text"].count("\n") > 5
    )
    # The rewrapped copy shares no lines with the original, so only near-duplicate detection can remove it.
    duplicates = [
        good_doc | {"doc_id": 10**6},
        good_doc | {"doc_id": 10**6 + 1, "text": " ".join(words(good_doc["text"]))},
    ]
    append_input_file(tmp_path, "documents", original_docs)
    append_input_file(
        tmp_path, "documents", create_df(spark, duplicates, DOCUMENTS_SCHEMA).toArrow()
    )
    append_input_file(tmp_path, "labels", read_corpus_arrow_table(sample, "labels"))

    docs = read_corpus_table(spark, str(tmp_path), "documents")
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, str(tmp_path)))
        assert docs.schema == create_df(spark, [], DOCUMENTS_SCHEMA).schema
        stage_outputs.append(tuples(docs))
    _, line_deduped, near_deduped, mixed = stage_outputs
    filtered_ids, line_deduped_ids, near_deduped_ids, mixed_ids = (
        {row[0] for row in rows} for rows in stage_outputs
    )

    assert filtered_ids == {
        row[0]
        for row in tuples(jobs.document_quality(spark, str(tmp_path)).where("kept"))
    }
    assert len(filtered_ids & good_ids) > 0.95 * len(good_ids)
    assert filtered_ids > line_deduped_ids > near_deduped_ids > mixed_ids
    assert (10**6 in filtered_ids - line_deduped_ids) and (
        10**6 + 1 in line_deduped_ids - near_deduped_ids
    )
    assert (
        max(
            Counter(
                line
                for row in line_deduped
                for line in row[1].split("\n")
                if words(line)
            ).values()
        )
        == 1
    )
    assert all(row[4] == len(row[1]) for row in line_deduped + mixed)
    assert 1 < max(Counter(row[0] for row in mixed).values()) <= 3
    n_words_before, n_words_after = (
        sum(len(words(row[1])) for row in rows) for rows in (near_deduped, mixed)
    )
    assert n_words_after == pytest.approx(n_words_before, abs=10)

    reference_tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=tokenizer_path(jobs.PIECE_MODEL)
    )
    encoded = corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "ids")
    assert sorted(tuples(encoded)) == sorted(
        (row[0], reference_tokenizer.encode(row[1])) for row in mixed
    )


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_rules", [1, 1, 2, None]),
        ("line_dedup", [1, 3, 4]),
        ("minhash_near_dedup", [1, 3, 4]),
        ("source_mixing", [1, 2]),
        ("sentencepiece_encoding", [1, 1, 2, 3, 4, None]),
    ],
)
def test_each_stage_handles_nulls_duplicates_long_texts_and_conflicting_columns(
    spark, tmp_path, name, kept
):
    long_text = " ".join(random_words(random.Random(1), 50_000))
    rows = [
        (1, long_text),
        (1, long_text),
        (2, long_text),
        (3, None),
        (4, ""),
        (None, long_text),
    ]
    docs = create_df(spark, rows, f"{DOCUMENTS_SCHEMA}, kept string")
    append_input_file(
        tmp_path,
        "labels",
        create_df(spark, [(1, 1), (2, None)], "doc_id long, quality int").toArrow(),
    )
    result = STAGES[name](spark, with_conflicting_columns(docs), str(tmp_path))
    assert [row[0] for row in sorted_tuples(result)] == kept


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    input_counts = []

    def halve_documents(spark, docs, sf_dir):
        input_counts.append(docs.count())
        if len(input_counts) == 2:
            raise SimulatedCrash
        return docs.where(docs["doc_id"] < input_counts[-1] // 2)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", halve_documents), ("second", halve_documents)],
    )
    append_input_file(
        tmp_path,
        "documents",
        create_df(spark, zip(range(8)), DOCUMENTS_SCHEMA).toArrow(),
    )
    dirs = str(tmp_path), str(tmp_path / "work")
    with pytest.raises(SimulatedCrash):
        corpus_pipeline.run(spark, *dirs)
    assert sorted_tuples(corpus_pipeline.run(spark, *dirs).select("doc_id")) == [
        (0,),
        (1,),
    ]
    assert input_counts == [8, 4, 4]


def test_handles_empty_corpus(spark, sample, tmp_path):
    for name in ("documents", "labels"):
        append_input_file(tmp_path, name, read_corpus_arrow_table(sample, name)[:0])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
