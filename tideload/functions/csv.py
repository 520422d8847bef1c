"""Column expressions for splitting CSV records into fields."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tideload.functions.columns import case_when
from tideload.functions.text import full_match

# Supported delimiters, in tie-breaking order.
DELIMITERS = {"comma": ",", "semicolon": ";", "pipe": "|", "tab": "\t"}

# Contents of a double-quoted field. Possessive quantifiers keep Java's regex matcher iterative at any input length.
QUOTED_TEXT = '[^"]*+(?:""[^"]*+)*+'


def _escape_regex(text: str) -> str:
    return "".join(rf"\x{{{ord(char):x}}}" for char in text)


def any_of_pattern(literals: Sequence[str]) -> str:
    return f"(?:{'|'.join(map(_escape_regex, literals))})"


def _up_to_pattern(terminators: Sequence[str]) -> str:
    if all(len(terminator) == 1 for terminator in terminators):
        return f"[^{_escape_regex(''.join(terminators))}]*+"
    return rf"(?:(?!{any_of_pattern(terminators)})[\s\S])*+"


@dataclass(frozen=True)
class Quoting:
    """CSV quote and escape characters. Defaults follow RFC 4180.

    If `is_lenient` is set, a quote that does not start a field is treated as a literal, as in `5" disk`.
    """

    quote: str = '"'
    escape: str = '"'
    is_lenient: bool = False

    def field_pattern(self, *delimiters: str) -> str:
        quote = _escape_regex(self.quote)
        escape = _escape_regex(self.escape)
        plain = f"[^{quote}{escape}]*+"
        escaped = quote * 2 if self.escape == self.quote else rf"{escape}[\s\S]"
        terminators = [*delimiters, "\r", "\n"]
        unquoted = (
            f"(?!{quote}){_up_to_pattern(terminators)}"
            if self.is_lenient
            else _up_to_pattern([*terminators, self.quote])
        )
        return f"{quote}{plain}(?:{escaped}{plain})*+{quote}|{unquoted}"


RFC_4180 = Quoting()
LENIENT = Quoting(is_lenient=True)


def count_occurrences(text: Column, substring: str) -> Column:
    removed_bytes = F.octet_length(text) - F.octet_length(
        F.replace(text, F.lit(substring))
    )
    size = len(substring.encode())
    return removed_bytes if size == 1 else (removed_bytes / size).cast("int")


def blank_quoted_fields(text: Column, delimiters: Sequence[str]) -> Column:
    """Replace quoted fields with empty strings in a record that uses any of the given delimiters."""
    quoted_pattern = rf'(?:\A|(?<={any_of_pattern(delimiters)}))"{QUOTED_TEXT}"'
    return F.when(
        text.contains('"'), F.regexp_replace(text, quoted_pattern, "")
    ).otherwise(text)


def most_frequent_delimiter(text: Column) -> Column:
    """Return the name of the most frequent delimiter, including occurrences inside quotes."""
    counts = {
        name: count_occurrences(text, delimiter)
        for name, delimiter in DELIMITERS.items()
    }
    max_count = F.greatest(*counts.values())
    return case_when((count == max_count, name) for name, count in counts.items())


def split_fields(
    text: Column, delimiter: str, quoting: Quoting | None = RFC_4180
) -> Column:
    """Split a record into raw fields, preserving quotes. Return null if the quoting is malformed.

    If `quoting` is None, quotes are treated as literal characters.
    """
    simple_split = F.split(
        text, "".join(char if char.isalnum() else "\\" + char for char in delimiter), -1
    )
    if quoting is None:
        return simple_split
    field_pattern = quoting.field_pattern(delimiter)
    separator = _escape_regex(delimiter)
    is_plain = ~(
        text.contains(quoting.quote) | text.contains("\n") | text.contains("\r")
    )
    return F.when(is_plain, simple_split).when(
        full_match(text, f"(?:{field_pattern})(?:{separator}(?:{field_pattern}))*+"),
        F.regexp_extract_all(
            F.concat(text, F.lit(delimiter)), F.lit(f"({field_pattern}){separator}"), 1
        ),
    )


def split_record(
    text: Column, delimiter_name: Column, quoting: Quoting | None = RFC_4180
) -> Column:
    """Apply `split_fields` with a per-row delimiter."""
    return case_when(
        (delimiter_name == name, split_fields(text, delimiter, quoting))
        for name, delimiter in DELIMITERS.items()
    )


def unquote_field(field: Column, quoting: Quoting | None = RFC_4180) -> Column:
    """Unquote and unescape a field. An empty, unquoted field becomes null."""
    if quoting is None:
        return F.when(field != "", field)
    content = field.substr(F.lit(2), F.length(field) - 2)
    if quoting.escape == quoting.quote:
        unescaped = F.replace(content, F.lit(quoting.quote * 2), F.lit(quoting.quote))
    else:
        escape = _escape_regex(quoting.escape)
        unescaped = F.regexp_replace(
            content, f"{escape}([{_escape_regex(quoting.quote)}{escape}])", "$1"
        )
    return F.when(field.startswith(quoting.quote), unescaped).when(field != "", field)
