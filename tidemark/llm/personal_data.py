"""Detect personal data (PII) by anchor expansion.

A single Aho-Corasick pass finds every anchor in a text: at-signs, URI schemes, digits and keywords. Small parsers run
only at those anchors, scanning left and right for the span boundaries, so run time is linear for any input.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tidemark.llm import span_parsers
from tidemark.llm.texts import rebatch_texts, with_computed_columns

# These kinds are detected by format alone. The others require a URI scheme, a keyword or a prefix.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "address", "handle", "account", "secret")

# Each entry is (parser, kind it detects, lowercase anchors that trigger it).
_ANCHORS = (
    (span_parsers.email, "email", ["@"]),
    (span_parsers.ip_address, "ip", [f"{digit}." for digit in string.digits]),
    (span_parsers.card, "card", list(string.digits)),
    (span_parsers.phone, "phone", [f"+{digit}" for digit in string.digits]),
    (span_parsers.web_address, "address", ["://"]),
    (
        span_parsers.contact_address,
        "address",
        ["mailto:", "tel:", "sms:", "sip:", "xmpp:", "skype:", "bitcoin:"],
    ),
    (span_parsers.handle, "handle", ["@"]),
    (span_parsers.bank_account, "account", ["iban"]),
    (
        span_parsers.account_number,
        "account",
        ["account", "acct", "routing", "passport", "ssn", "customer"],
    ),
    (
        span_parsers.assigned_secret,
        "secret",
        ["password", "passwd", "secret", "token", "api_key", "apikey"],
    ),
    (span_parsers.access_key, "secret", ["akia", "ghp_", "gho_", "sk_live_"]),
)

_SPANS_SCHEMA = "spans array<struct<kind: string, start: long, end: long>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)

Span = tuple[str, int, int]


def find_personal_data(docs: DataFrame, redact: bool = False) -> DataFrame:
    """Add a ``spans`` column with the ``kind``, ``start`` and ``end`` of each PII match in the full ``text``.

    Offsets are zero-based, in code points, and end-exclusive. Spans are sorted in ``KINDS`` order, then by start.
    Spans from one parser never overlap: the leftmost match is used, and a candidate that fails validation is not
    retried as a shorter match. Spans of different kinds may overlap. If ``redact`` is set, each span is replaced with
    ``<KIND>`` in ``text``.

    A null or empty text has no spans and is left unchanged. Rows are scanned independently, without a shuffle, so
    duplicate rows and null ids pass through, as do other columns unless they are named ``spans``.
    """

    def scan_batches(arrays: Iterator[pa.Array]) -> Iterator[pa.StructArray]:
        automaton = build_anchor_automaton()
        for texts in rebatch_texts(arrays, keep_nulls=True):
            originals, lowercased = texts.to_pylist(), pc.ascii_lower(texts).to_pylist()
            spans = [
                find_spans(text, text_lower, automaton) if text else []
                for text, text_lower in zip(originals, lowercased)
            ]
            columns = {"spans": pa.array(spans, _SPANS_ARROW_TYPE)}
            if redact:
                columns["text"] = pa.array(
                    map(_redact_spans, originals, spans), pa.string()
                )
            yield pa.record_batch(columns).to_struct_array()

    return with_computed_columns(
        docs,
        "text",
        scan_batches,
        f"{_SPANS_SCHEMA}, text string" if redact else _SPANS_SCHEMA,
    )


def build_anchor_automaton() -> ahocorasick.Automaton:
    """Build an automaton that maps each anchor to its length and its (parser, index in ``KINDS``) pairs."""
    parsers_by_anchor = defaultdict(list)
    for parser, kind, anchors in _ANCHORS:
        for anchor in anchors:
            parsers_by_anchor[anchor].append((parser, KINDS.index(kind)))
    automaton = ahocorasick.Automaton()
    for anchor, parsers in parsers_by_anchor.items():
        automaton.add_word(anchor, (len(anchor), parsers))
    automaton.make_automaton()
    return automaton


def find_spans(
    text: str, text_lower: str, automaton: ahocorasick.Automaton
) -> list[Span]:
    """Return the valid PII spans in ``text``. ``text_lower`` is the same text after ASCII lowercasing."""
    spans, min_starts = set(), defaultdict(int)
    for last_pos, (length, parsers) in automaton.iter(text_lower):
        start = last_pos + 1 - length
        for parser, kind_index in parsers:
            if start >= min_starts[parser] and (
                candidate := parser(text, start, last_pos + 1, min_starts[parser])
            ):
                min_starts[parser] = candidate.end
                if candidate.valid:
                    spans.add((kind_index, candidate.start, candidate.end))
    return [(KINDS[kind_index], start, end) for kind_index, start, end in sorted(spans)]


def _redact_spans(text: str | None, spans: list[Span]) -> str | None:
    """Replace spans with ``<KIND>`` placeholders. Overlapping spans are merged and use the earliest span's kind."""
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]]) if spans else text
