"""Parse a SentencePiece model file and convert it to a Hugging Face ``tokenizers`` tokenizer."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from tokenizers import Regex, Tokenizer, models, normalizers

MARKER, _UNKNOWN_SURFACE = "▁", " ⁇ "

# Field numbers and enum values from the published SentencePiece protobuf schema.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_KIND = 1, 2, 3
_ALGORITHM = 3
_MARKER_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_NORMAL = 1
_UNKNOWN = 2
_USER_DEFINED = 4
_UNUSED = 5
_BYTE = 6
_UNIGRAM, _BPE = 1, 2
_VARINT, _FIXED_BYTES = 0, {1: 8, 5: 4}


class Piece(NamedTuple):
    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    """Vocabulary and encoding settings of a SentencePiece model. A piece's token id is its index in ``pieces``."""

    pieces: list[Piece]
    algorithm: int
    byte_fallback: bool
    character_map: bytes
    dummy_prefix: bool
    squeeze_spaces: bool

    @classmethod
    def parse(cls, content: bytes) -> PieceModel:
        """Parse a unigram or BPE model. Raise ``ValueError`` if it uses features that cannot be converted exactly."""
        fields = list(_iter_protobuf_fields(content))
        trainer, normalizer = (
            dict(_iter_protobuf_fields(dict(fields).get(spec, b"")))
            for spec in (_TRAINER, _NORMALIZER)
        )
        pieces = [
            _parse_piece(message)
            for field_number, message in fields
            if field_number == _PIECES
        ]
        algorithm = trainer.get(_ALGORITHM, _UNIGRAM)
        kinds = {piece.kind for piece in pieces}
        if algorithm not in (_UNIGRAM, _BPE) or _UNKNOWN not in kinds:
            raise ValueError("This is no unigram or BPE SentencePiece model.")
        if (
            kinds & {_USER_DEFINED, _UNUSED}
            or trainer.get(_MARKER_AS_SUFFIX)
            or not normalizer.get(_ESCAPE_SPACES, 1)
        ):
            raise ValueError(
                "User-defined or unused pieces and spaces not marked as a prefix are not supported."
            )
        return cls(
            pieces,
            algorithm,
            bool(trainer.get(_BYTE_FALLBACK)),
            normalizer.get(_CHARACTER_MAP, b""),
            bool(normalizer.get(_DUMMY_PREFIX, 1)),
            bool(normalizer.get(_SQUEEZE_SPACES, 1)),
        )

    def fragments(self) -> frozenset[str]:
        """Return all single-character pieces and all character bigrams that occur within a piece."""
        texts = [piece.text for piece in self.pieces if piece.kind == _NORMAL]
        return frozenset(
            text[pos : pos + 2]
            for text in texts
            for pos in range(max(len(text) - 1, 1))
        )

    def spellings(self) -> list[bytes]:
        """Return the UTF-8 bytes that each token id decodes to. Control pieces such as ``<s>`` map to empty bytes."""

        def to_bytes(piece: Piece) -> bytes:
            if piece.kind == _BYTE:
                return bytes.fromhex(piece.text.strip("<>").removeprefix("0x"))
            return (
                {_NORMAL: piece.text.replace(MARKER, " "), _UNKNOWN: _UNKNOWN_SURFACE}
                .get(piece.kind, "")
                .encode()
            )

        return list(map(to_bytes, self.pieces))

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer that produces the model's ids. It treats control pieces such as ``<s>`` as plain text."""
        # Normalised text never contains a space, so padding special pieces with spaces prevents them from matching.
        tokens = [
            piece.text if piece.kind in (_NORMAL, _BYTE) else f" {piece.text} "
            for piece in self.pieces
        ]
        unk_id = [piece.kind for piece in self.pieces].index(_UNKNOWN)
        tokenizer = Tokenizer(
            self._bpe(tokens, unk_id)
            if self.algorithm == _BPE
            else self._unigram(tokens, unk_id)
        )
        tokenizer.normalizer = self._normalizer()
        return tokenizer

    def _normalizer(self) -> normalizers.Normalizer:
        steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.squeeze_spaces:
            steps.append(normalizers.Replace(Regex(r"\A +|(?<= ) +"), ""))
        if self.dummy_prefix:
            steps.append(normalizers.Prepend(MARKER))
        steps.append(normalizers.Replace(" ", MARKER))
        if self.squeeze_spaces:
            steps.append(normalizers.Replace(Regex(rf"{MARKER}+\z"), ""))
        return normalizers.Sequence(steps)

    def _unigram(self, tokens: list[str], unk_id: int) -> models.Unigram:
        # Score byte pieces below any other tokenization of their names, so the literal text "<0x41>" never matches one.
        byte_score = len("<0x41>") * min(piece.score for piece in self.pieces) - 1
        scores = [
            byte_score if piece.kind == _BYTE else piece.score for piece in self.pieces
        ]
        return models.Unigram(list(zip(tokens, scores)), unk_id, self.byte_fallback)

    def _bpe(self, tokens: list[str], unk_id: int) -> models.BPE:
        """Build a BPE model, deriving the merges from the vocabulary because the model file does not store them.

        Any two pieces that concatenate to a third form a merge, ranked by that piece's score. SentencePiece breaks
        ties by taking the leftmost merge, which is the one with the longer left side.
        """
        scores = {
            piece.text: piece.score for piece in self.pieces if piece.kind == _NORMAL
        }
        splits = (
            (text[:pos], text[pos:]) for text in scores for pos in range(1, len(text))
        )
        merges = [
            (left, right)
            for left, right in splits
            if left in scores and right in scores
        ]
        merges.sort(key=lambda merge: (-scores["".join(merge)], -len(merge[0])))
        vocab = {token: token_id for token_id, token in enumerate(tokens)}
        return models.BPE(
            vocab,
            merges,
            unk_token=tokens[unk_id],
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )


def _parse_piece(message: bytes) -> Piece:
    fields = dict(_iter_protobuf_fields(message))
    (score,) = struct.unpack("<f", fields.get(_PIECE_SCORE, bytes(4)))
    return Piece(fields[_PIECE_TEXT].decode(), score, fields.get(_PIECE_KIND, _NORMAL))


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for each field of a protobuf message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        value, pos = (
            (_FIXED_BYTES[wire_type], pos)
            if wire_type in _FIXED_BYTES
            else _read_varint(message, pos)
        )
        if wire_type != _VARINT:
            value, pos = message[pos : pos + value], pos + value
        yield field_number, value
    if pos > len(message):
        raise ValueError("The model file is cut short.")


def _read_varint(message: bytes, start: int) -> tuple[int, int]:
    value = 0
    for pos in range(start, len(message)):
        value |= (message[pos] & 0x7F) << 7 * (pos - start)
        if message[pos] < 0x80:
            return value, pos + 1
    raise ValueError("The model file is cut short.")
