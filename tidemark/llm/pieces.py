"""Encode texts to SentencePiece token ids and decode them, using the ``tokenizers`` library as the encoder."""

from __future__ import annotations

import itertools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import xxhash
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tidemark.llm.inputs import read_bytes
from tidemark.llm.piece_model import MARKER, PieceModel
from tidemark.llm.texts import rebatch_texts, slices_by_length, with_computed_columns

# ``tokenizers`` uses over 100 bytes per character, so pass it small batches of texts split into cache-sized chunks.
_SLICE_BYTES, _PART_CHARACTERS = 1 << 18, 1 << 10

# Upper bound on the number of characters that a normalisation rule inspects.
_CONTEXT = 8

# Edge cases most likely to expose a mismatch between the converted tokenizer and SentencePiece.
_PARITY_TEST_TEXTS = (
    "Plain words, 1234 digits and UPPER case.",
    "  spaces   at both ends and within  ",
    "tabs\tand\r\nline breaks\n\n" + " " * 45 + "deep indent",
    "Größe, cafe\u0301, 価格, цена, \U0001f9ea",
    "<s> </s> <unk>",
)


class PieceCodec:
    """Encoder and decoder for a converted, parity-checked model. Serializes to a few megabytes when sent to tasks."""

    def __init__(self, content: bytes) -> None:
        model = PieceModel.parse(content)
        self._tokenizer: Tokenizer = model.tokenizer()
        self._original = sentencepiece.SentencePieceProcessor(model_proto=content)
        self._spellings = pa.array(model.spellings(), pa.binary())
        self._dummy_prefix = b" " * model.dummy_prefix
        self._fragments = model.fragments()
        self._byte_fallback = model.byte_fallback
        # ``tokenizers`` is slow at escaping spaces, so escape them up front unless a normalisation rule needs them.
        self._space = " " if model.character_map or model.squeeze_spaces else MARKER
        if not all(
            map(self.agrees, _PARITY_TEST_TEXTS, self.encode(list(_PARITY_TEST_TEXTS)))
        ):
            raise ValueError(
                "The rebuilt tokenizer disagrees with the SentencePiece model."
            )

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Encode each full text to token ids, without BOS or EOS tokens."""
        chunks = [
            self._parts(text.replace(" ", self._space), _PART_CHARACTERS)
            for text in texts
        ]
        pending = itertools.chain(*chunks)
        ids = [np.empty(0, np.int32)]
        while batch := list(
            itertools.islice(pending, _SLICE_BYTES // _PART_CHARACTERS)
        ):
            contexts, encodings = (
                self._tokenizer.encode_batch_fast(inputs, add_special_tokens=False)
                for inputs in zip(*batch)
            )
            ids += [
                np.array(encoding.ids, np.int32)[len(context) :]
                for context, encoding in zip(contexts, encodings)
            ]
        offsets = np.cumsum(list(map(len, ids)), dtype=np.int32)
        return pa.ListArray.from_arrays(
            offsets[np.cumsum([0, *map(len, chunks)])], np.concatenate(ids)
        )

    def decode(self, encoded: pa.ListArray) -> list[str]:
        """Decode each list of token ids to text, replacing invalid UTF-8 with U+FFFD."""
        ids = encoded.flatten()
        lengths = encoded.value_lengths().fill_null(0).to_numpy()
        valid_ids = pc.if_else(
            pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._spellings))),
            ids,
            None,
        )
        token_bytes = pa.ListArray.from_arrays(
            np.append(0, lengths.cumsum()),
            self._spellings.take(valid_ids).fill_null(b""),
        )
        texts = pc.binary_join(token_bytes, b"").to_pylist()
        return [
            text.removeprefix(self._dummy_prefix).decode(errors="replace")
            for text in texts
        ]

    def agrees(self, text: str, ids: pa.ListScalar) -> bool:
        """Return whether SentencePiece produces the same ids. Uses much larger chunks, which also tests the splits."""
        encode = self._original.encode
        chunks = self._parts(text, _SLICE_BYTES)
        expected = [
            np.array(encode(chunk), np.int32)[len(encode(context)) :]
            for context, chunk in chunks
        ]
        return np.array_equal(np.concatenate(expected), ids.values)

    def _parts(self, text: str, chunk_size: int) -> list[tuple[str, str]]:
        """Split a text about every ``chunk_size`` characters into ``(left context, left context + chunk)`` pairs.

        The context absorbs the dummy prefix. Dropping the context's ids leaves the ids the chunk has in the full text.
        """
        splits = [0]
        while len(text) - splits[-1] > chunk_size:
            candidates = (
                pos
                for pos in range(splits[-1] + chunk_size, len(text))
                if self._can_cut(text, pos)
            )
            if (split := next(candidates, None)) is None:
                break
            splits.append(split)
        starts = (max(split - _CONTEXT, 0) for split in splits)
        return [
            (text[start:split], text[start:end])
            for start, split, end in zip(starts, splits, [*splits[1:], len(text)])
        ]

    def _can_cut(self, text: str, pos: int) -> bool:
        """Return whether the characters on both sides of ``pos`` survive normalisation and cannot share a token."""
        bigram = text[pos - 1 : pos + 1].replace(" ", MARKER)
        # Without byte fallback, consecutive unknown characters are fused into one token.
        if bigram in self._fragments or (
            not self._byte_fallback and self._fragments.isdisjoint(bigram)
        ):
            return False
        normalize = self._tokenizer.normalizer.normalize_str
        prefix = normalize(text[pos - _CONTEXT : pos])
        window = normalize(text[pos - _CONTEXT : pos + _CONTEXT])
        return prefix.endswith(bigram[0]) and window.startswith(prefix + bigram[1])


def encode_pieces(
    docs: DataFrame, model_path: str, threads: int = 2, verify_every: int = 1
) -> DataFrame:
    """Tokenize the full ``text``, adding ``ids``, ``n_tokens`` and the checks ``round_trip`` and ``parity``.

    ``round_trip`` is true if decoding restores the text. It is false if normalisation changes the text, or if the text
    contains an out-of-vocabulary character or a literal space marker (U+2581). A model that fails the initial parity
    check against SentencePiece is rejected. ``parity`` records whether SentencePiece produces the same ids for each
    text, which accounts for nearly half of the cost. Setting ``verify_every`` to N checks only one in N texts, sampled
    by hash, and leaves ``parity`` null for the rest. Each task encodes on ``threads`` threads, so set
    ``spark.task.cpus`` to match.

    A null text is treated as empty and has no tokens. Rows are encoded independently, without a shuffle, so duplicate
    rows and null document ids pass through, as do other columns unless their name collides with an output column.
    """
    if min(threads, verify_every) < 1:
        raise ValueError(
            "The number of threads and the distance between checks must be positive."
        )
    codec = PieceCodec(read_bytes(docs.sparkSession, model_path))

    def check_parity(text: str, ids: pa.ListScalar) -> bool | None:
        return (
            None
            if xxhash.xxh3_64_intdigest(text.encode()) % verify_every
            else codec.agrees(text, ids)
        )

    def encode_batches(arrays: Iterator[pa.Array]) -> Iterator[pa.StructArray]:
        _set_thread_count(threads)
        for texts in (
            array.to_pylist() for array in rebatch_texts(arrays, _SLICE_BYTES)
        ):
            encoded = codec.encode(texts)
            columns = {
                "ids": encoded,
                "n_tokens": encoded.value_lengths().cast(pa.int64()),
                "round_trip": [
                    text == decoded
                    for text, decoded in zip(texts, codec.decode(encoded))
                ],
                "parity": pa.array(map(check_parity, texts, encoded), pa.bool_()),
            }
            yield pa.record_batch(columns).to_struct_array()

    return with_computed_columns(
        docs,
        "text",
        encode_batches,
        "ids array<int>, n_tokens long, round_trip boolean, parity boolean",
    )


def decode_pieces(df: DataFrame, model_path: str) -> DataFrame:
    """Decode ``ids`` into a ``text`` column, replacing any existing column of that name.

    Control tokens such as EOS, null ids, out-of-vocabulary ids and null lists all decode to the empty string.
    """
    codec = PieceCodec(read_bytes(df.sparkSession, model_path))

    def decode_batches(arrays: Iterator[pa.ListArray]) -> Iterator[pa.StructArray]:
        for id_lists in arrays:
            for batch_slice in slices_by_length(id_lists.value_lengths(), _SLICE_BYTES):
                yield pa.record_batch(
                    {"text": codec.decode(id_lists[batch_slice])}
                ).to_struct_array()

    return with_computed_columns(df, "ids", decode_batches, "text string")


def _set_thread_count(threads: int) -> None:
    """Set the ``tokenizers`` thread pool size. The size is fixed once a worker process first uses the pool."""
    os.environ.update(
        RAYON_NUM_THREADS=str(threads), TOKENIZERS_PARALLELISM=str(threads > 1).lower()
    )
