from __future__ import annotations

import json
import pickle
import random
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    read_texts_by_id,
    with_conflicting_columns,
)
from tests.support import create_df, tuples
from tidemark.llm import jobs
from tidemark.llm.inputs import tokenizer_path
from tidemark.llm.pre_tokens import PreTokenizer
from tidemark.llm.token_counts import count_tokens


def reference_token_counts(tokenizer_name, texts):
    texts = {doc_id: text or "" for doc_id, text in sorted(texts.items())}
    encoded = Tokenizer.from_file(tokenizer_path(tokenizer_name)).encode_batch(
        list(texts.values()), add_special_tokens=False
    )
    return [
        (doc_id, len(text.encode()), len(ids))
        for (doc_id, text), ids in zip(texts.items(), encoded)
    ]


def test_document_token_counts_match_reference(spark, sample):
    expected = [
        (*row, row[2] > 2_048)
        for row in reference_token_counts(
            jobs.COUNTING_TOKENIZER, read_texts_by_id(sample)
        )
    ]
    assert sorted(tuples(jobs.document_token_counts(spark, sample))) == expected


@pytest.mark.parametrize(
    ("name", "broadcast"), [(jobs.COUNTING_TOKENIZER, 0), ("byte_bpe_50k.json", 50)]
)
def test_counts_match_reference_for_edge_case_and_long_texts(spark, name, broadcast):
    rng = random.Random(1)
    fragments = [
        *"      \n\t\r'.,07aBÉΣİß価の\u0301\u00a0\u0085\u2003\u3000\u1680\x1c\x00",
        "\U0001f600",
    ]
    fragments += [
        "'s",
        "'LL",
        "word",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "<|",
        "|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(5_000)]
    texts += [
        *EDGE_CASE_TEXTS,
        " ".join(random_words(rng, 150_000)),
        "".join(random_words(rng, 20_000)),
    ]
    counts_df = count_tokens(documents(spark, texts), tokenizer_path(name), broadcast)
    assert sorted(tuples(counts_df)) == reference_token_counts(
        name, dict(enumerate(texts))
    )


@pytest.mark.parametrize(
    "changes",
    [
        {},
        {"normalizer": {"type": "NFD"}},
        {"pre_tokenizer": {"type": "WhitespaceSplit"}},
        {
            "normalizer": None,
            "pre_tokenizer": {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
            },
        },
    ],
)
def test_pre_tokenizer_matches_reference_on_unicode_text(changes):
    config_json = json.dumps(
        json.loads(Path(tokenizer_path(jobs.COUNTING_TOKENIZER)).read_bytes()) | changes
    )
    pre_tokenizer = PreTokenizer(config_json.encode())
    reference = Tokenizer.from_str(config_json)
    text = "".join(
        random.Random(2).choices(
            [*map(chr, range(0x20, 0x560)), *"    ab.\n" * 100], k=200_000
        )
    )
    normalized = (
        reference.normalizer.normalize_str(text) if reference.normalizer else text
    )
    expected = [
        pre_token
        for pre_token, _ in reference.pre_tokenizer.pre_tokenize_str(normalized)
    ]
    assert (
        pre_tokenizer.split(pre_tokenizer.stretches(pa.array([text]))[0])
        .flatten()
        .to_pylist()
        == expected
    )


@pytest.mark.parametrize("name", [jobs.COUNTING_TOKENIZER, "byte_bpe_50k.json"])
def test_pre_tokenizer_pickles_without_vocabulary(name):
    pre_tokenizer = PreTokenizer(Path(tokenizer_path(name)).read_bytes())
    texts = pa.array(EDGE_CASE_TEXTS[1:])
    serialized = pickle.dumps(pre_tokenizer)
    assert len(serialized) < 50_000
    assert pickle.loads(serialized).split(texts) == pre_tokenizer.split(texts)


@pytest.mark.parametrize("name", [jobs.COUNTING_TOKENIZER, "byte_bpe_50k.json"])
def test_text_without_spaces_is_split_on_newlines(name):
    pre_tokenizer = PreTokenizer(Path(tokenizer_path(name)).read_bytes())
    text = "価格の変化。\nЦЕНА\n1234\nの\n" * 1_000
    chunks = pre_tokenizer.stretches(pa.array([text]))[0]
    assert max(map(len, chunks.to_pylist())) <= 7
    assert (
        pre_tokenizer.split(chunks).flatten()
        == pre_tokenizer.split(pa.array([text])).flatten()
    )


def test_chunking_preserves_punctuation_and_newline_pre_token():
    config = json.loads(Path(tokenizer_path("byte_bpe_50k.json")).read_bytes())
    pattern = {"Regex": r" ?\w+| ?[^\s\w]+\n*|\s+(?!\S)|\s+"}
    config["pre_tokenizer"] = {
        "type": "Split",
        "pattern": pattern,
        "behavior": "Isolated",
        "invert": False,
    }
    pre_tokenizer = PreTokenizer(json.dumps(config).encode())
    chunks = pre_tokenizer.stretches(pa.array(["done!\nnext"]))[0]
    assert pre_tokenizer.split(chunks).flatten().to_pylist() == ["done", "!\n", "next"]


def test_rejects_tokenizer_without_pre_tokenizer():
    config = json.loads(Path(tokenizer_path(jobs.COUNTING_TOKENIZER)).read_bytes())
    with pytest.raises(ValueError, match="pre-tokens"):
        PreTokenizer(json.dumps(config | {"pre_tokenizer": None}).encode())


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        (
            [(None, "a"), (1, "a b"), (1, "a b"), (1, "z"), (2, None)],
            [(1, 3, 2), (2, 0, 0)],
        ),
        ([], []),
    ],
)
def test_handles_duplicate_ids_null_ids_conflicting_columns_and_empty_input(
    spark, rows, expected
):
    docs_df = with_conflicting_columns(
        create_df(spark, rows, "doc_id long, text string, pre_token string")
    )
    assert (
        sorted(tuples(count_tokens(docs_df, tokenizer_path(jobs.COUNTING_TOKENIZER))))
        == expected
    )
