"""Tests for license detection. All notices, authors and projects are fictional."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    random_words,
    read_texts_by_id,
    with_conflicting_columns,
)
from tests.support import create_df, tuples
from tidemark.llm import jobs
from tidemark.llm.license_notices import generate_training_paragraphs
from tidemark.llm.licenses import (
    scan_licenses,
    train_default_license_model,
    train_license_model,
)


@pytest.fixture(scope="module")
def model(spark):
    return train_default_license_model(spark)


def detect_license_families(spark, model, texts, **options):
    scanned = scan_licenses(documents(spark, texts), model, **options).orderBy("doc_id")
    return [",".join(families) for (families,) in tuples(scanned.select("licenses"))]


def test_job_detects_all_notices_without_false_positives(spark, sample, jvm_only):
    family_by_keyword = {
        "MIT Lic": "MIT",
        "Apache": "Apache",
        "GNU": "GPL",
        "CC BY-NC": "CC-BY-NC",
        "All rights": "proprietary",
    }
    expected = {
        doc_id: ",".join(
            sorted(
                {
                    family_by_keyword[keyword]
                    for keyword in re.findall("|".join(family_by_keyword), text)
                }
            )
        )
        for doc_id, text in read_texts_by_id(sample).items()
    }
    assert (
        dict(tuples(jobs.document_licenses(spark, sample).select("doc_id", "licenses")))
        == expected
    )


def test_classifies_unseen_notice_wordings(spark, model):
    notices = {
        "Frobnicator is open source, released under the MIT license by its makers.": "MIT",
        '# Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file': "Apache",
        "Copyright 2011 Quux Ltd. All rights reserved. Licensed under the Apache License 2.0": "Apache",
        "// SPDX-License-Identifier: LGPL-2.1-or-later": "LGPL",
        "The server is distributed under the terms of the GNU Affero General Public License v3.": "AGPL",
        "THIS PROGRAM IS LICENSED UNDER THE GNU GENERAL PUBLIC LICENSE, VERSION 2": "GPL",
        "Photo by A. Nobody, licensed under CC BY-SA 2.0": "CC-BY-SA",
        "Except where noted, content is licensed under CC BY 4.0.": "CC-BY",
        "© 1999 Quux Ltd — all rights reserved worldwide": "proprietary",
        "Released under the Zork License.": "",
        "Licensed under the European Union Public License, version 1.2.": "",
        "An Apache helicopter flew over MIT, and the public was not amused.": "",
        "GPL": "",
    }
    assert dict(zip(notices, detect_license_families(spark, model, notices))) == notices


def test_model_is_accurate_and_calibrated_on_held_out_paragraphs(spark, model):
    held_out = sorted(
        set(generate_training_paragraphs(seed=1)) - set(generate_training_paragraphs())
    )
    paragraphs = create_df(
        spark,
        [(i, *row) for i, row in enumerate(held_out)],
        "at int, family string, paragraph string",
    )
    families, scores = zip(
        *tuples(model.scores(paragraphs, ["at", "family"]).select("family", "scores"))
    )
    exp_scores = np.exp(np.array(scores) / model.temperature)
    accuracy = np.mean(np.array(model.classes)[exp_scores.argmax(axis=1)] == families)
    assert accuracy > 0.97
    assert np.mean(exp_scores.max(axis=1) / exp_scores.sum(axis=1)) == pytest.approx(
        accuracy, abs=0.015
    )


def test_scans_all_paragraphs_of_edge_case_and_long_texts(spark, model):
    filler = " ".join(random_words(random.Random(1), 100_000))
    long_text = (
        f"All rights reserved.\n{filler}\n\n{filler} Released under the MIT License."
    )
    assert detect_license_families(spark, model, [*EDGE_CASE_TEXTS, long_text]) == [
        ""
    ] * len(EDGE_CASE_TEXTS) + ["MIT,proprietary"]


def test_detects_line_wrapped_notice_with_custom_separator(spark, model):
    header = " * Redistribution and use in\n * source and binary forms, with\n * or without modification, are permitted"
    assert detect_license_families(
        spark, model, [f"{header}\n\nint x;"], separator=r"\n\s*\n"
    ) == ["BSD"]


def test_handles_duplicate_ids_null_ids_conflicting_columns_and_empty_input(
    spark, model
):
    rows = [
        (None, "Licensed under MIT."),
        *[(1, "a\nAll rights reserved.")] * 2,
        (1, None),
    ]
    scanned = scan_licenses(
        with_conflicting_columns(create_df(spark, rows, "doc_id long, text string")),
        model,
    )
    assert tuples(
        scanned.select("doc_id", "findings.paragraph_no", "findings.similarity")
    ) == [(1, [1], [1.0])]
    assert_extra_columns_preserved(scanned, replaced=["findings"])
    assert detect_license_families(spark, model, []) == []


def test_training_requires_known_and_unknown_examples(spark):
    examples = create_df(
        spark, [("MIT", "Licensed under MIT.")], "family string, paragraph string"
    )
    with pytest.raises(ValueError, match="unknown"):
        train_license_model(examples, examples)
