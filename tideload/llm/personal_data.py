"""PII detection and masking using regex patterns, plus a character-level BiLSTM-CRF for values they miss."""

from __future__ import annotations

import bisect
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideload.llm.arrays import count_per_segment, flat_bytes, is_one_of
from tideload.llm.batches import Columns, with_arrow_columns
from tideload.llm.lstm_crf import LstmCrf
from tideload.llm.personal_patterns import (
    KINDS,
    Span,
    pattern_spans,
    find_plausible_subspans,
)
from tideload.llm.span_tagger import tag_spans, train_tagger
from tideload.llm.training import sample_rows, limit_by_bytes

_SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"


def fit_tagger(
    docs: DataFrame,
    spans: str | None = None,
    sample_size: int = 4000,
    sample_bytes: int = 16 << 20,
    seed: int = 0,
) -> LstmCrf:
    """Train the tagger on a sample limited to `sample_size` documents and `sample_bytes` total bytes.

    `spans` names a column of labelled spans, as structs of kind, start and end. If omitted, the regex patterns label
    the sample. Training data is augmented with obfuscated values, such as `name at host dot org`. Spans that are null,
    empty, out of bounds or of an unknown kind are ignored. With no valid spans, the tagger detects nothing.
    """
    spans_col = (
        (F.col(spans) if spans else F.lit(None)).cast(_SPANS_TYPE).alias("spans")
    )
    sample = sample_rows(
        docs.select("doc_id", "text", spans_col), sample_size, ["doc_id", "text"], seed
    )
    sample = limit_by_bytes(sample, sample_bytes).toArrow()
    texts = _decode_texts(sample["text"].combine_chunks())
    labels = (
        map(_filter_valid_spans, texts, sample["spans"].to_pylist())
        if spans
        else map(pattern_spans, texts)
    )
    return train_tagger(list(zip(texts, labels)), seed=seed)


def find_personal_data(docs: DataFrame, tagger: LstmCrf) -> DataFrame:
    """Add `base_spans` (regex matches) and `spans` (regex matches plus tagger predictions).

    Offsets are in code points, and spans are sorted by kind (email, ip, card, phone), then start. The tagger scans
    the full text. A predicted span is added if it overlaps no base span and passes validation for its kind, such as
    the Luhn check. Predictions that include neighbouring words are first trimmed to the values they contain. Null or
    empty texts have no spans. Rows are processed independently.
    """
    return with_arrow_columns(
        docs,
        partial(_spans, tagger=tagger),
        f"base_spans {_SPANS_TYPE}, spans {_SPANS_TYPE}",
    )


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Add `masked_text`: `text` with `spans` replaced by placeholders like `<EMAIL>`. Overlapping spans are merged."""
    return with_arrow_columns(
        docs, _mask_spans, "masked_text string", ["text", "spans"]
    )


def _decode_texts(texts: pa.Array) -> list[str]:
    return [
        text.decode(errors="replace")
        for text in texts.cast(pa.binary()).fill_null(b"").to_pylist()
    ]


def _filter_valid_spans(text: str, spans: list[dict | None] | None) -> list[Span]:
    non_null_spans = (
        Span(**span) for span in spans or () if span and None not in span.values()
    )
    return [
        span
        for span in non_null_spans
        if span.kind in KINDS and 0 <= span.start < span.end <= len(text)
    ]


def _spans(batch: pa.Array, tagger: LstmCrf) -> Columns:
    data, offsets = flat_bytes(batch)
    texts = _decode_texts(batch)
    trigger_char_counts = count_per_segment(is_one_of(data, b"@0123456789"), offsets)
    base = [
        pattern_spans(text) if count else []
        for text, count in zip(texts, trigger_char_counts)
    ]
    return base, list(map(_merge_spans, texts, base, tag_spans(tagger, texts)))


def _merge_spans(text: str, base: list[Span], tagged: list[Span]) -> list[Span]:
    starts = sorted(span.start for span in base)
    ends = sorted(span.end for span in base)
    candidates = (
        subspan for span in tagged for subspan in find_plausible_subspans(text, span)
    )
    new_spans = [
        span
        for span in candidates
        if bisect.bisect_left(starts, span.end) == bisect.bisect_right(ends, span.start)
    ]
    return sorted(
        base + new_spans, key=lambda span: (KINDS.index(span.kind), span.start)
    )


def _mask_spans(texts: pa.Array, spans: pa.Array) -> Columns:
    masked = []
    for text, row_spans in zip(_decode_texts(texts), spans.to_pylist()):
        parts, last_end = [], 0
        for kind, start, end in sorted(
            _filter_valid_spans(text, row_spans), key=lambda span: span.start
        ):
            if start >= last_end:
                parts += [text[last_end:start], f"<{kind.upper()}>"]
            last_end = max(last_end, end)
        masked.append("".join(parts) + text[last_end:])
    return [masked]
