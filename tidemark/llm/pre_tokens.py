"""Pre-tokenization and subword tokenization for a ``tokenizers`` file, exposed as two separate steps."""

from __future__ import annotations

import functools
import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tidemark.llm.texts import utf8_bytes

# Sentinel for any special token, which always counts as one piece. Real pre-tokens are never empty.
_SPECIAL = ""

# Letters in the Latin, Greek and Cyrillic Unicode blocks.
_LETTERS = list(filter(str.isalpha, map(chr, range(0x530))))

_NEVER_MATCH_PATTERN = r"[^\s\S]"
_WORD_TERMINATORS = b".,;:!?\n"

_PARITY_TEST_TEXT = "It's  a PROBE, of 1234 cafe\N{COMBINING ACUTE ACCENT}s;\n\tΟΔΟΣ ΟΔΟΣ 価格 ...   is done?!\n\nyes\n no: 1. "


def count_pieces(content: bytes, pre_tokens: Iterable[str]) -> list[int]:
    """Return the number of subword pieces in each pre-token, using the tokenizer serialized in ``content``."""
    tokenize = _load_tokenizer(content).model.tokenize
    return [
        1 if pre_token == _SPECIAL else len(tokenize(pre_token))
        for pre_token in pre_tokens
    ]


class PreTokenizer:
    """A tokenizer's vocabulary-independent steps, which serialize to only a few kilobytes per task.

    Raises ``ValueError`` if text cannot be split at word boundaries without changing its tokenization.
    """

    def __init__(self, content: bytes) -> None:
        tokenizer = _load_tokenizer(content)
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        if not self._pre_tokenizer:
            raise ValueError("This tokenizer has no pre-tokens.")
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        special_tokens = sorted(
            (token.content for token in added_tokens), key=len, reverse=True
        )
        self._special = re.compile(
            "|".join(map(re.escape, special_tokens)) or _NEVER_MATCH_PATTERN
        )
        self._word_ends = np.isin(np.arange(256), list(_WORD_TERMINATORS)) & (
            len(self._split_one("a,")) == 2
        )
        newline_is_boundary = self._split_one("!\n") == self._split_one(
            "!"
        ) + self._split_one("\n")
        self._gaps = np.isin(
            np.arange(256), list(b" \n" if newline_is_boundary else b" ")
        )
        self._spellings = self._letter_spellings()
        letters = "".join(map(chr, self._spellings)).strip()
        self._plain_word = f"^ [{letters}]+$" if letters else _NEVER_MATCH_PATTERN

        test_text = _PARITY_TEST_TEXT + "".join(
            f"a {token} b{token}c {token.upper()} " for token in special_tokens
        )
        pre_tokens = (
            self.split(self.stretches(pa.array([test_text]))[0]).flatten().to_pylist()
        )
        if sum(count_pieces(content, pre_tokens)) != len(
            tokenizer.encode(test_text, add_special_tokens=False)
        ):
            raise ValueError(
                "This tokenizer's pre-tokens cannot be counted one by one."
            )

    def stretches(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts at word boundaries that no pre-token crosses. Return the segments and their row indices."""
        data, offsets = utf8_bytes(texts)
        byte = data[3:]
        prev_byte = data[2:-1]
        lead_byte = data[:-3]
        is_boundary = np.zeros(len(data) + 1, bool)
        # Never split after non-ASCII whitespace: two bytes led by C2, three led by E1 or E2, or E3 80 80.
        after_unicode_space = (
            (data[1:-2] == 0xC2)
            | (lead_byte == 0xE1)
            | (lead_byte == 0xE2)
            | ((lead_byte == 0xE3) & (prev_byte == 0x80))
        )
        after_word = (prev_byte > 0x20) & ~after_unicode_space
        after_letter = (prev_byte >= ord("a")) & (prev_byte <= ord("z"))
        is_boundary[3:-1] = (after_word & self._gaps[byte]) | (
            after_letter & self._word_ends[byte]
        )
        is_boundary[offsets] = True
        starts = np.flatnonzero(is_boundary)
        segments = pa.LargeStringArray.from_buffers(
            len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data)
        )
        return segments, np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets))
        )

    def split(self, texts: pa.Array) -> pa.ListArray:
        """Pre-tokenize each text, with a vectorized fast path for a space followed by a single plain word."""
        is_plain = pc.match_substring_regex(texts, self._plain_word).to_numpy(
            zero_copy_only=False
        )
        translated = (
            utf8_bytes(texts.filter(is_plain))[0]
            .tobytes()
            .decode()
            .translate(self._spellings)
        )
        words = pc.split_pattern(translated, "\0").values[1:]
        plain = pa.ListArray.from_arrays(np.arange(len(words) + 1), words)
        fallback = pa.array(
            map(
                self._split_one, texts.filter(~is_plain).to_numpy(zero_copy_only=False)
            ),
            plain.type,
        )
        indices = (
            np.where(is_plain, is_plain.cumsum(), len(plain) + (~is_plain).cumsum()) - 1
        )
        return pa.concat_arrays([plain, fallback]).take(indices)

    def _split_one(self, text: str) -> list[str]:
        normalizer = self._normalizer
        pre_tokenize = self._pre_tokenizer.pre_tokenize_str
        pre_tokens = []
        for part in self._special.split(text):
            pre_tokens += [
                token
                for token, _ in pre_tokenize(
                    normalizer.normalize_str(part) if normalizer else part
                )
            ]
            pre_tokens.append(_SPECIAL)
        return pre_tokens[:-1]

    def _letter_spellings(self) -> dict[int, str]:
        """Build a translation table that maps letters and a word's leading space to their pre-tokenized forms.

        The table is built by probing the tokenizer and only includes letters that never split a word. It is empty if
        the tokenizer splits even plain words, for example at uppercase letters.
        """
        prefix = "".join(self._split_one(" a")).removesuffix("a")
        table = {}
        for letter in _LETTERS:
            encoded = "".join(self._split_one(f" {letter}")).removeprefix(prefix)
            if encoded and self._split_one(f" {letter}a{letter}{letter}a{letter}") == [
                f"{prefix}{encoded}a{encoded}{encoded}a{encoded}"
            ]:
                table[ord(letter)] = encoded
        return table | {ord(" "): f"\0{prefix}"} if ord("A") in table else {}


@functools.lru_cache(maxsize=1)
def _load_tokenizer(content: bytes) -> Tokenizer:
    """Load a tokenizer without truncation or padding. Cached to build the vocabulary once per worker, not per task."""
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer
