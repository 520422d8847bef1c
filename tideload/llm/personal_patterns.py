"""Regex patterns and validators for email addresses, IP addresses, card numbers and phone numbers."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import regex

# `(*SKIP)` skips runs in which no match can start, keeping the search linear-time on any input.
PATTERNS = {
    "email": regex.compile(
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
    ),
    "ip": regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]+){3}"),
    "card": regex.compile(r"[0-9](?:[ -]?[0-9])+"),
    "phone": regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
KINDS = tuple(PATTERNS)

_DIGIT = regex.compile("[0-9]")
_OBFUSCATED_AT = regex.compile(r" ?[\[(]at[\])] ?| at | @ ", regex.IGNORECASE)
_OBFUSCATED_DOT = regex.compile(r" ?[\[(](?:dot|\.)[\])] ?| dot ", regex.IGNORECASE)
_GROUPED_DIGITS = regex.compile(r"\+[0-9]+|[+(]?[0-9]+(?:[ ()./-]{1,2}[0-9]+){2,}")
_DATE = regex.compile(
    r"[0-9]{4}-[01][0-9]-[0-3][0-9]\b|[0-3]?[0-9][./][0-3]?[0-9][./][0-9]{4}\b"
)

# Adjacent digit groups form one word, so no value is extracted from a longer number. Card-length groups stay separate.
_WORD = regex.compile(r"(?:\S|(?<=[0-9)])(?<![0-9]{13}) (?=[0-9(])(?![0-9]{13}))+")

# Maximum words in a value within a longer span: enough for an email obfuscated with one "at" and five "dot"s.
_MAX_VALUE_WORDS = 13


class Span(NamedTuple):
    """A labelled text span. Offsets are in code points and `end` is exclusive."""

    kind: str
    start: int
    end: int


def pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches for each kind, excluding those that fail validation."""
    return [
        Span(kind, *match.span())
        for kind, pattern in PATTERNS.items()
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if _passes_check(kind, match.group())
    ]


def is_plausible(text: str, span: Span) -> bool:
    """Return whether a candidate span lies on word boundaries and is valid for its kind after deobfuscation."""
    kind, start, end = span
    if any(
        0 < pos < len(text) and text[pos - 1 : pos + 1].isalnum()
        for pos in (start, end)
    ):
        return False
    value = _OBFUSCATED_DOT.sub(".", _OBFUSCATED_AT.sub("@", text[start:end]))
    if kind == "phone":
        well_formed = _GROUPED_DIGITS.fullmatch(value) and not (
            _DATE.match(value) or PATTERNS["ip"].fullmatch(value)
        )
    else:
        well_formed = PATTERNS[kind].fullmatch(
            value.replace(".", " ") if kind == "card" else value
        )
    return bool(well_formed) and _passes_check(kind, value)


def find_plausible_subspans(text: str, span: Span) -> Iterator[Span]:
    """Yield the span if it is plausible, otherwise its leftmost-longest plausible word sequences."""
    if is_plausible(text, span):
        yield span
        return
    words = list(_WORD.finditer(text, span.start, span.end))
    last_end = span.start
    ends = [word.start() + len(word.group().rstrip(".,;:!?")) for word in words]
    for i, word in enumerate(words):
        candidates = (
            Span(span.kind, word.start(), end)
            for end in reversed(ends[i : i + _MAX_VALUE_WORDS])
        )
        if word.start() >= last_end and (
            subspan := next((c for c in candidates if is_plausible(text, c)), None)
        ):
            yield subspan
            last_end = subspan.end


def _passes_check(kind: str, value: str) -> bool:
    if kind == "email":
        return True
    if kind == "ip":
        octets = [octet.lstrip("0") or "0" for octet in value.split(".")]
        return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
    digits = _DIGIT.findall(value)
    if kind == "phone":
        return 9 <= len(digits) <= 15
    return 13 <= len(digits) <= 19 and _passes_luhn(digits)


def _passes_luhn(digits: list[str]) -> bool:
    return (
        sum(
            sum(divmod(int(digit) << pos % 2, 10))
            for pos, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )
