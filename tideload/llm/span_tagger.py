"""Character-level tagging of personal data (PII) spans over overlapping windows."""

from __future__ import annotations

import random
import re
import string
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tideload.llm.arrays import counts_to_offsets, concat_ranges
from tideload.llm.lstm_crf import OUTSIDE_TAG, LstmCrf
from tideload.llm.personal_patterns import KINDS, Span

# Only the tags in a window's core are kept. The margins overlap the adjacent cores and only provide context.
CORE, MARGIN = 384, 24

HIDDEN_UNITS, DIMENSIONS = 10, 6

# The input vocabulary. Symbol 0 is padding, and 1 is any unlisted character. The letters of "at" and "dot" each
# get their own symbol; all other letters share one symbol, as do all digits.
_SYMBOL_GROUPS = (
    *(
        "aA",
        "tT",
        "dD",
        "oO",
        "".join(sorted(set(string.ascii_letters) - set("aAtTdDoO"))),
    ),
    *(
        string.digits,
        " ",
        "\t\n\v\f\r",
        "@",
        ".",
        "-",
        "+",
        "_%",
        "/",
        ":",
        ",",
        "([",
        ")]",
    ),
)
_SYMBOLS = np.array(
    [
        next(
            (
                symbol
                for symbol, group in enumerate(_SYMBOL_GROUPS, 2)
                if chr(code) in group
            ),
            1,
        )
        for code in range(129)
    ],
    np.uint8,
)

_WINDOWS_PER_BATCH = 1024
_TRAINING_WINDOW, _TRAINING_BATCH = 72, 48

# Numeric formats that are not PII: dates, times, versions, amounts and codes. Each 9 is a placeholder for any digit.
_HARD_NEGATIVE_TEMPLATES = (
    *(
        "9999-99-99",
        "99/99/9999",
        "99.99.9999",
        "9999-99-99 99:99",
        "99:99:99",
        "9.9",
        "v9.99.9",
        "9999",
        "99",
    ),
    *(
        "9,999,999.99",
        "999.99",
        "99%",
        "(9999)",
        "9999-9999",
        "999999999",
        "a9f99e9c999b9d99f999a9",
    ),
)

_EMAIL_OBFUSCATIONS = (
    (" at ", " dot "),
    ("[at]", "."),
    (" [at] ", " [dot] "),
    ("(at)", "(dot)"),
    (" @ ", "."),
)

Example = tuple[str, Sequence[Span]]


def tag_spans(network: LstmCrf, texts: Sequence[str]) -> list[list[Span]]:
    """Predict the PII spans of each text. Every character is in the core of exactly one window.

    Windows are decoded independently. Their core tags are concatenated into one sequence per text before spans are
    extracted, so spans that cross a window boundary are neither split nor duplicated.
    """
    lengths = np.array([len(text) for text in texts])
    window_counts = -(-lengths // CORE)
    starts = CORE * counts_to_offsets(window_counts + 1) + MARGIN
    symbols = np.zeros(starts[-1], np.uint8)
    for start, text in zip(starts, texts):
        symbols[start : start + len(text)] = _encode_symbols(text)

    tags = np.full(len(symbols), OUTSIDE_TAG, np.uint8)
    cores = concat_ranges(starts[:-1] // CORE, window_counts)
    for batch_start in range(0, len(cores), _WINDOWS_PER_BATCH):
        batch_cores = cores[batch_start : batch_start + _WINDOWS_PER_BATCH]
        windows = sliding_window_view(symbols, CORE + 2 * MARGIN)[batch_cores * CORE]
        tags[MARGIN:].reshape(-1, CORE)[batch_cores] = network.decode(windows.T.copy())[
            MARGIN:-MARGIN
        ].T
    return [
        _decode_spans(tags[start : start + length])
        for start, length in zip(starts, lengths)
    ]


def train_tagger(
    examples: Sequence[Example], steps: int = 400, seed: int = 0
) -> LstmCrf:
    """Train a tagger on fully annotated texts. If no example has a span, the network tags nothing."""
    network = LstmCrf.untrained(
        len(_SYMBOL_GROUPS) + 2, 1 + 2 * len(KINDS), HIDDEN_UNITS, DIMENSIONS, seed
    )
    network.tag_bias[OUTSIDE_TAG] = 2
    if any(spans for _, spans in examples):
        network.train(_generate_training_batches(examples, random.Random(seed)), steps)
    else:
        network.readout[:] = 0
    return network


def _encode_symbols(text: str) -> np.ndarray:
    return _SYMBOLS.take(np.frombuffer(text.encode("utf-32-le"), np.int32), mode="clip")


def _encode_example(text: str, spans: Sequence[Span]) -> np.ndarray:
    """Encode a text as a row of symbols and a row of BIO tags. Kind `k` uses `2k + 1` for B and `2k + 2` for I."""
    tags = np.full(len(text), OUTSIDE_TAG, np.uint8)
    for kind, start, end in spans:
        tags[start:end] = 2 * KINDS.index(kind) + 2
        tags[start] -= 1
    return np.stack([_encode_symbols(text), tags])


def _decode_spans(tags: np.ndarray) -> list[Span]:
    if not tags.any():
        return []
    kinds = (np.append(tags, OUTSIDE_TAG) + 1) // 2
    offsets = np.flatnonzero(
        (np.diff(kinds, prepend=0) != 0) | np.append(tags % 2 == 1, False)
    ).tolist()
    return [
        Span(KINDS[kinds[start] - 1], start, end)
        for start, end in zip(offsets, offsets[1:])
        if kinds[start]
    ]


def _generate_training_batches(
    examples: Sequence[Example], rng: random.Random
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of labelled windows indefinitely, inserting one or two PII values or hard negatives into most."""
    padding = np.zeros((2, _TRAINING_WINDOW), np.uint8)
    values_by_kind = defaultdict(list)
    encoded_examples = [
        np.hstack([padding, _encode_example(text, spans), padding])
        for text, spans in examples
    ]
    for text, spans in examples:
        for kind, start, end in spans:
            values_by_kind[kind].append(text[start:end])
    kinds = sorted(values_by_kind)

    def sample_insertion() -> np.ndarray:
        text, spans = "", []
        for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 2, 2])):
            text += " "
            if rng.random() < 0.25:
                text += re.sub(
                    "9",
                    lambda _: rng.choice(string.digits),
                    rng.choice(_HARD_NEGATIVE_TEMPLATES),
                )
            else:
                kind = rng.choice(kinds)
                value = _augment_value(kind, rng.choice(values_by_kind[kind]), rng)
                spans.append(Span(kind, len(text), len(text) + len(value)))
                text += value
            text += rng.choice(["", "", "", "", ".", ",", "!", "%"])
        return _encode_example(text + " ", spans)

    def sample_window() -> np.ndarray:
        context = rng.choice(encoded_examples)
        insertion = sample_insertion()
        pos = rng.randint(_TRAINING_WINDOW, context.shape[1] - _TRAINING_WINDOW)
        if context[1, pos] != OUTSIDE_TAG:
            insertion = insertion[:, :0]
        prefix_length = rng.randint(0, max(0, _TRAINING_WINDOW - insertion.shape[1]))
        parts = [
            context[:, pos - prefix_length : pos],
            insertion,
            context[:, pos : pos + _TRAINING_WINDOW],
        ]
        return np.hstack(parts)[:, :_TRAINING_WINDOW]

    while True:
        yield tuple(np.stack([sample_window() for _ in range(_TRAINING_BATCH)], axis=2))


def _augment_value(kind: str, value: str, rng: random.Random) -> str:
    """Rewrite the value half the time in a format the regexes miss. Email digits may also be dropped or replaced."""
    if kind == "email" and rng.random() < 0.7:
        value = re.sub(r"(?<=.)(\.?)[0-9]+", rng.choice(["", r"\1son"]), value)
    if rng.random() < 0.5:
        return value
    if kind == "email":
        at, dot = rng.choice(_EMAIL_OBFUSCATIONS)
        name, _, host = value.rpartition("@")
        return f"{name}{at}{host.replace('.', dot)}" if name else value
    if kind == "ip":
        return value.replace(".", "[.]")
    digits = re.sub("[^0-9]", "", value)
    separator = rng.choice(" -.")
    if kind == "card":
        return (
            separator.join(digits[i : i + 4] for i in range(0, len(digits), 4)) or value
        )
    area = digits[-10:-7]
    exchange = digits[-7:-4]
    line = digits[-4:]
    return rng.choice(
        [
            f"({area}) {exchange}-{line}",
            separator.join([area, exchange, line]),
            f"+{digits}",
        ]
    )
