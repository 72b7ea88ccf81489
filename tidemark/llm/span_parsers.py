"""Parsers that expand an anchor match into the surrounding PII span and validate it.

Each parser takes the text, the anchor's start and end offsets, and ``floor``, the offset up to which earlier spans of
the same type have consumed the text. It returns the consumed span, or None if there is no match. No parser backtracks.
"""

from __future__ import annotations

import string
from typing import NamedTuple

_DIGITS = frozenset(string.digits)
_UPPERCASE_AND_DIGITS = _DIGITS | set(string.ascii_uppercase)
_ALPHANUMERIC = _DIGITS | set(string.ascii_letters)
_NAME_CHARS = _ALPHANUMERIC | {"_"}
_DOMAIN_LABEL_CHARS = _ALPHANUMERIC | {"-"}
_EMAIL_LOCAL_CHARS = _ALPHANUMERIC | set("._%+-")
_PHONE_CHARS = _DIGITS | set(" ().-")
_URI_CHARS = _ALPHANUMERIC | set("-._~:/?#@!$&*+,;=%")
_SECRET_CHARS = _ALPHANUMERIC | set("-._~/+=!@#$%^&*")
_HANDLE_BOUNDARY_CHARS = frozenset(string.whitespace + "([\"'")
_QUOTING, _AFTER_CUE = frozenset(" \t\"'"), frozenset(" \t:=#.")

# Substrings that mark a URL as personally identifying.
_PERSONAL_URI_MARKERS = (
    "@",
    "/~",
    "/user/",
    "/users/",
    "/profile/",
    "email=",
    "user=",
    "token=",
    "session=",
    "password=",
)

# Words that may appear between a keyword and its value.
_FILLER_WORDS = ("number", "no", "nr", "id", "is")


class SpanMatch(NamedTuple):
    start: int
    end: int
    valid: bool


def email(text: str, start: int, end: int, floor: int) -> SpanMatch | None:
    """Parse an email address around ``@``: a local part and a domain with at least two labels."""
    span_start, (span_end, n_labels) = _scan_backward(
        text, start, _EMAIL_LOCAL_CHARS, floor
    ), _scan_groups(text, end, _DOMAIN_LABEL_CHARS, ".")
    return (
        SpanMatch(span_start, span_end, True)
        if span_start < start and n_labels > 1
        else None
    )


def ip_address(text: str, start: int, end: int, floor: int) -> SpanMatch | None:
    """Parse an IPv4 address around a digit and a dot. Valid if no octet exceeds 255."""
    span_start = _scan_backward(text, start, _DIGITS, floor)
    span_end, n_octets = _scan_groups(text, span_start, _DIGITS, ".", most=4)
    if n_octets < 4:
        return None
    octets = [
        octet.lstrip("0").zfill(3) for octet in text[span_start:span_end].split(".")
    ]
    return SpanMatch(
        span_start,
        span_end,
        all(len(octet) == 3 and octet <= "255" for octet in octets),
    )


def card(text: str, start: int, end: int, floor: int) -> SpanMatch:
    """Parse a card number, allowing single spaces or hyphens. Valid with 13 to 19 digits that pass the Luhn check."""
    span_end, _ = _scan_groups(text, start, _DIGITS, " -")
    digits = text[start:span_end].replace(" ", "").replace("-", "")
    weighted = (
        sum(divmod(int(digit) * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(digits))
    )
    return SpanMatch(
        start, span_end, 13 <= len(digits) <= 19 and sum(weighted) % 10 == 0
    )


def phone(text: str, start: int, end: int, floor: int) -> SpanMatch:
    """Parse a phone number from ``+`` and a digit, allowing spaces and ``().-``. Valid with 9 to 15 digits."""
    number = text[start : _scan_forward(text, end, _PHONE_CHARS)].rstrip(" ().-")
    return SpanMatch(
        start, start + len(number), 9 <= sum(map(_DIGITS.__contains__, number)) <= 15
    )


def web_address(text: str, start: int, end: int, floor: int) -> SpanMatch:
    """Parse a URL around ``://``. Valid if it contains userinfo, a profile path or an identifying parameter."""
    span_start = _scan_backward(text, start, _ALPHANUMERIC, floor)
    uri_body = _extract_uri(text, end).lower()
    return SpanMatch(
        span_start,
        end + len(uri_body),
        span_start < start
        and any(marker in uri_body for marker in _PERSONAL_URI_MARKERS),
    )


def contact_address(text: str, start: int, end: int, floor: int) -> SpanMatch | None:
    """Parse a contact URI starting at a scheme such as ``tel:``."""
    if _is_preceded_by(text, start, _ALPHANUMERIC):
        return None
    uri_body = _extract_uri(text, end)
    return SpanMatch(start, end + len(uri_body), len(uri_body) >= 3)


def handle(text: str, start: int, end: int, floor: int) -> SpanMatch | None:
    """Parse a handle from a leading ``@``. Valid with 3 to 30 characters, unless it looks like a function call."""
    if start and not _is_preceded_by(text, start, _HANDLE_BOUNDARY_CHARS):
        return None
    span_end, _ = _scan_groups(text, end, _NAME_CHARS, ".")
    return SpanMatch(
        start,
        span_end,
        3 <= span_end - end <= 30
        and text[end] not in _DIGITS
        and not text.startswith("(", span_end),
    )


def bank_account(text: str, start: int, end: int, floor: int) -> SpanMatch | None:
    """Parse the longest sequence of groups after "IBAN" that has 15 to 34 characters and a valid mod-97 checksum."""
    span_start = pos = _find_value_start(text, end)
    iban, longest_match = "", None
    while len(iban) < 34 and (
        group := text[pos : _scan_forward(text, pos, _UPPERCASE_AND_DIGITS, pos + 35)]
    ):
        iban, pos = iban + group, pos + len(group)
        if 15 <= len(iban) <= 34 and iban[:2].isalpha() and iban[2:4].isdigit():
            if (
                int(
                    "".join(
                        str(int(character, 36)) for character in iban[4:] + iban[:4]
                    )
                )
                % 97
                == 1
            ):
                longest_match = SpanMatch(span_start, pos, True)
        pos += text.startswith(" ", pos)
    return longest_match


def account_number(text: str, start: int, end: int, floor: int) -> SpanMatch | None:
    """Parse an id after a keyword such as "account" or "passport". Valid with 6 to 20 digits and up to 4 letters."""
    if _is_preceded_by(text, start, _ALPHANUMERIC):
        return None
    span_start = _find_value_start(text, end)
    span_end, _ = _scan_groups(text, span_start, _UPPERCASE_AND_DIGITS, "-")
    identifier = text[span_start:span_end].replace("-", "")
    n_digits = sum(map(_DIGITS.__contains__, identifier))
    ends_at_boundary = text[span_end : span_end + 1] not in _ALPHANUMERIC
    return SpanMatch(
        span_start,
        span_end,
        ends_at_boundary and 6 <= n_digits <= 20 and len(identifier) - n_digits <= 4,
    )


def assigned_secret(text: str, start: int, end: int, floor: int) -> SpanMatch | None:
    """Parse the value assigned with ``:`` or ``=`` to a keyword such as "password".

    Valid if it has at least six characters and does not look like a word in ordinary prose.
    """
    operator_pos = _scan_forward(text, end, _QUOTING)
    if not text.startswith((":", "="), operator_pos):
        return None
    span_start = _scan_forward(text, operator_pos + 1, _QUOTING)
    value = text[span_start : _scan_forward(text, span_start, _SECRET_CHARS)].rstrip(
        "."
    )
    return SpanMatch(
        span_start,
        span_start + len(value),
        len(value) >= 6 and (not value.isalpha() or text[span_start - 1] in "=\"'"),
    )


def access_key(text: str, start: int, end: int, floor: int) -> SpanMatch | None:
    """Parse an access key starting at its issuer prefix.

    Valid if at least 16 characters follow the prefix, including an uppercase letter or a digit.
    """
    if _is_preceded_by(text, start, _ALPHANUMERIC):
        return None
    span_end = _scan_forward(text, end, _NAME_CHARS)
    body = text[end:span_end]
    return SpanMatch(
        start, span_end, len(body) >= 16 and not _UPPERCASE_AND_DIGITS.isdisjoint(body)
    )


def _scan_forward(
    text: str, pos: int, allowed: frozenset[str], stop: int | None = None
) -> int:
    stop = len(text) if stop is None else min(stop, len(text))
    while pos < stop and text[pos] in allowed:
        pos += 1
    return pos


def _scan_backward(text: str, pos: int, allowed: frozenset[str], floor: int) -> int:
    while pos > floor and text[pos - 1] in allowed:
        pos -= 1
    return pos


def _is_preceded_by(text: str, pos: int, characters: frozenset[str]) -> bool:
    return pos > 0 and text[pos - 1] in characters


def _scan_groups(
    text: str,
    pos: int,
    allowed: frozenset[str],
    separators: str,
    most: int | None = None,
) -> tuple[int, int]:
    """Scan groups of ``allowed`` characters joined by single separators. Return the end offset and group count."""
    span_end, count = pos, 0
    while count != most and (end := _scan_forward(text, pos, allowed)) > pos:
        span_end, count, pos = end, count + 1, end + 1
        if end == len(text) or text[end] not in separators:
            break
    return span_end, count


def _extract_uri(text: str, pos: int) -> str:
    return text[pos : _scan_forward(text, pos, _URI_CHARS)].rstrip(".,;:!?")


def _find_value_start(text: str, pos: int) -> int:
    pos = _scan_forward(text, pos, _AFTER_CUE)
    for filler in _FILLER_WORDS:
        end = pos + len(filler)
        if text[pos:end].lower() == filler and text[end : end + 1] in _AFTER_CUE:
            pos = _scan_forward(text, end, _AFTER_CUE)
    return pos
