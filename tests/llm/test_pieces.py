from __future__ import annotations

import random
import struct
from pathlib import Path

import pytest
import sentencepiece
from tokenizers import normalizers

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
from tidemark.llm.inputs import tokenizer_path
from tidemark.llm.piece_model import PieceModel
from tidemark.llm.pieces import PieceCodec, decode_pieces, encode_pieces

TEXT_FRAGMENTS = [
    *"aabn  \n\t=-.0é価▁",
    "an",
    "the",
    "    ",
    "\U0001f9ea",
    "\u0301",
    "\x00",
    "<s>",
    "<unk>",
    "<0x41>",
]


@pytest.fixture(scope="module")
def model_path():
    return tokenizer_path(jobs.PIECE_MODEL)


@pytest.fixture(scope="module")
def original(model_path):
    return sentencepiece.SentencePieceProcessor(model_file=model_path)


def random_texts(count):
    rng = random.Random(1)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(30))) for _ in range(count)
    ]


def encode_varint(value):
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + encode_varint(value >> 7)
    )


def field(number, value):
    if isinstance(value, bytes):
        return encode_varint(8 * number + 2) + encode_varint(len(value)) + value
    if isinstance(value, float):
        return encode_varint(8 * number + 5) + struct.pack("<f", value)
    return encode_varint(8 * number) + encode_varint(value)


def build_unigram_model(
    byte_fallback, add_dummy_prefix=True, remove_extra_whitespaces=False, more_pieces=()
):
    """Build a small serialized SentencePiece unigram model with synthetic scores."""
    rng = random.Random(2)
    pieces = [("<unk>", 0.0, 2), ("<s>", 0.0, 3), *more_pieces]
    pieces += [(f"<0x{byte:02X}>", 0.0, 6) for byte in range(256 * byte_fallback)]
    texts = [*"▁abnthe<>x041", "▁a", "an", "ban", "nab", "▁the", "he", "▁b"]
    pieces += [(text, rng.uniform(-9, -3), 1) for text in texts]
    pieces_proto = b"".join(
        field(1, field(1, text.encode()) + field(2, score) + field(3, kind))
        for text, score, kind in pieces
    )
    normalizer = (
        field(1, b"identity")
        + field(3, add_dummy_prefix)
        + field(4, remove_extra_whitespaces)
    )
    return (
        pieces_proto
        + field(2, field(3, 1) + field(35, byte_fallback))
        + field(3, normalizer)
    )


def test_codec_matches_sentencepiece_encoding_and_decoding(model_path, original):
    codec = PieceCodec(Path(model_path).read_bytes())
    runs = [
        f"{affix}{unit * count}{affix}"
        for unit in (" ", "a", "=", "ab")
        for count in range(70)
        for affix in ("", "x")
    ]
    texts = random_texts(20_000) + runs
    encoded = codec.encode(texts)
    assert encoded.to_pylist() == original.encode(texts)
    assert codec.decode(encoded) == original.decode(encoded.to_pylist())


@pytest.mark.parametrize(
    "options",
    [(True,), (False,), (True, False), (True, True, True), (False, False, True)],
)
def test_unigram_encoding_matches_sentencepiece(options):
    model_proto = build_unigram_model(*options)
    texts = random_texts(5_000)
    expected = sentencepiece.SentencePieceProcessor(model_proto=model_proto).encode(
        texts
    )
    assert PieceCodec(model_proto).encode(texts).to_pylist() == expected


@pytest.mark.parametrize(
    "options",
    [None, (True,), (False,), (True, False), (True, True, True), (False, False, True)],
)
def test_chunking_at_safe_boundaries_preserves_token_ids(
    model_path, options, monkeypatch
):
    model_proto = (
        build_unigram_model(*options) if options else Path(model_path).read_bytes()
    )
    short_texts = random_texts(6_000)
    codec = PieceCodec(model_proto)
    texts = ["".join(short_texts[i : i + 6]) for i in range(0, len(short_texts), 6)]
    monkeypatch.setattr("tidemark.llm.pieces._PART_CHARACTERS", 8)
    monkeypatch.setattr("tidemark.llm.pieces._SLICE_BYTES", 50)
    encoded = codec.encode(texts)
    assert encoded.to_pylist() == sentencepiece.SentencePieceProcessor(
        model_proto=model_proto
    ).encode(texts)
    assert all(map(codec.agrees, texts, encoded))
    assert not codec.agrees(texts[0] + texts[1], encoded[0])


@pytest.mark.parametrize("unit", ["価格の変化。", "word\n", "1,2;", "a  b\t"])
def test_long_text_without_single_spaces_is_encoded_in_chunks(
    model_path, original, unit
):
    codec = PieceCodec(Path(model_path).read_bytes())
    text = unit * 20_000
    assert max(len(chunk) for _, chunk in codec._parts(text, 1_000)) < 1_020
    assert codec.encode([text]).to_pylist() == [original.encode(text)]


def test_rejects_invalid_or_unsupported_models(monkeypatch):
    for model_proto in (
        b"",
        build_unigram_model(True)[:-1],
        build_unigram_model(True, more_pieces=[("<sep>", 0.0, 4)]),
    ):
        with pytest.raises(ValueError):
            PieceCodec(model_proto)
    monkeypatch.setattr(PieceModel, "_normalizer", lambda model: None)
    with pytest.raises(ValueError, match="disagrees"):
        PieceCodec(build_unigram_model(True))


def test_precompiled_normalizer_matches_sentencepiece_with_small_chunk_size(
    monkeypatch,
):
    monkeypatch.setattr("tidemark.llm.pieces._PART_CHARACTERS", 8)
    normalizer = sentencepiece.SentencePieceNormalizer(
        rule_name="nmt_nfkc", escape_whitespaces=True
    )
    model_proto = build_unigram_model(True) + field(
        3, normalizer.serialized_normalizer_spec() + field(3, True) + field(4, True)
    )
    texts = [
        "ｔｈｅ\tﬁrst  ①\n",
        " ㎏ of \N{NO-BREAK SPACE}banana ",
        "e\N{COMBINING ACUTE ACCENT}",
        "\x01",
    ]
    texts.append("".join(random.Random(4).choices([*texts, *"banｂａｎ "], k=5_000)))
    expected = sentencepiece.SentencePieceProcessor(model_proto=model_proto).encode(
        texts
    )
    assert PieceCodec(model_proto).encode(texts).to_pylist() == expected


def test_encoded_documents_match_sentencepiece(spark, sample, original):
    expected = sorted(
        (doc_id, original.encode(text))
        for doc_id, text in read_texts_by_id(sample).items()
    )
    actual = jobs.encoded_documents(spark, sample).toArrow()
    assert sorted(tuples(actual.drop_columns("parity"))) == [
        (doc_id, len(ids), True, ids) for doc_id, ids in expected
    ]
    assert set(actual["parity"].to_pylist()) == {True}


def test_parity_check_flags_every_incorrect_encoding(spark, model_path, monkeypatch):
    original_normalizer = PieceModel._normalizer

    # Inject a fault: replace a letter that appears in none of the probe texts, so the model still passes validation.
    def faulty_normalizer(model):
        return normalizers.Sequence(
            [normalizers.Replace("q", "k"), original_normalizer(model)]
        )

    monkeypatch.setattr(PieceModel, "_normalizer", faulty_normalizer)
    texts = [f"{word} {number}" for number in range(50) for word in ("quote", "price")]
    actual = tuples(
        encode_pieces(documents(spark, texts), model_path).select("text", "parity")
    )
    assert actual == [(text, "q" not in text) for text in texts]


def test_edge_case_and_long_texts_round_trip(spark, model_path, original):
    rng = random.Random(3)
    long_text = "".join(
        word + rng.choice([" ", " ", "  ", "\n"]) for word in random_words(rng, 200_000)
    )
    texts = [*EDGE_CASE_TEXTS, long_text, "end"]
    encoded_df = encode_pieces(
        documents(spark, texts).coalesce(1), f"file://{model_path}", verify_every=1
    )
    actual = tuples(
        decode_pieces(encoded_df.drop("text"), model_path).select(
            "text", "ids", "round_trip", "parity"
        )
    )
    assert actual == [
        (text or "", original.encode(text or ""), True, True) for text in texts
    ]


def test_decode_skips_control_null_and_out_of_range_ids(spark, model_path, original):
    ids_df = create_df(
        spark,
        [([1, *original.encode("a b"), None, -1, 10**6, 2],), (None,), ([],)],
        "ids array<int>",
    )
    assert tuples(decode_pieces(ids_df, model_path).select("text")) == [
        ("a b",),
        ("",),
        ("",),
    ]


def test_handles_space_marker_duplicates_null_ids_conflicting_columns_and_empty_input(
    spark, model_path
):
    docs_df = create_df(
        spark,
        [(None, "a▁b"), (1, None), (1, None)],
        "doc_id long, text string, IDS string",
    )
    encoded_df = encode_pieces(with_conflicting_columns(docs_df), model_path)
    assert tuples(encoded_df.select("doc_id", "n_tokens", "round_trip")) == [
        (None, 2, False),
        (1, 0, True),
        (1, 0, True),
    ]
    assert_extra_columns_preserved(encoded_df)
    assert encode_pieces(documents(spark, []), model_path).toArrow().num_rows == 0
