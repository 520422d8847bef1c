"""License detection using a positional inverted index of rare tokens.

One pass over the corpus computes the inverse document frequency (IDF) of each template word. The index stores
(template, position) postings only for each template's rarest words. A scan looks up those words in a text, and each
posting yields a candidate start position for its template. Each candidate is scored by matching the remaining
template words at their relative positions, and its key phrases must match exactly.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideload.llm.arrays import owners, concat_ranges
from tideload.llm.batches import Columns, with_arrow_columns, flat_map
from tideload.llm.license_templates import BASE_PHRASES, NOTICES, LicenseTemplate
from tideload.llm.words import NOT_ALPHANUMERIC, Words, split_words

# Maximum offset of a notice word from its template position, to tolerate inserted and deleted words.
ALIGNMENT_SLACK = 4

_SCHEMA = (
    "n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, "
    "score double, matches array<struct<label: string, word: bigint, score: double>>"
)
_CANDIDATE_BATCH_SIZE = 1 << 14


@dataclass(frozen=True)
class _EncodedTemplate:
    """A template encoded as word IDs. `phrases` holds the key phrases as slices of `words`."""

    label: str
    is_base: bool
    words: np.ndarray
    phrases: tuple[slice, ...]
    slack: int

    def coverage(
        self, sequence: np.ndarray, starts: np.ndarray, idf: np.ndarray
    ) -> np.ndarray:
        """Return the IDF-weighted fraction of the template matched at each start, or 0 if a key phrase is missing."""
        shifted_starts = starts[:, None] + np.arange(-self.slack, self.slack + 1)
        is_match = (
            sliding_window_view(sequence, len(self.words))[shifted_starts] == self.words
        )
        has_phrases = np.logical_and.reduce(
            [is_match[..., phrase].all(axis=2).any(axis=1) for phrase in self.phrases]
        )
        weights = idf[self.words]
        return has_phrases * (1 - ~is_match.any(axis=1) @ weights / weights.sum())


@dataclass(frozen=True)
class LicenseIndex:
    """An inverted index of license templates, whose size is independent of the corpus.

    `postings` has three rows (word ID, entry ID and position) and is sorted by word ID.
    """

    vocabulary: pa.Array
    idf: np.ndarray
    entries: tuple[_EncodedTemplate, ...]
    postings: np.ndarray

    def matches(
        self, words: Words, min_score: float
    ) -> Iterator[tuple[int, int, _EncodedTemplate, float]]:
        """Yield (text index, start word position, template, score) for every match in a batch."""
        padding = max(len(entry.words) for entry in self.entries) + ALIGNMENT_SLACK
        sequence, text_starts = words.spaced(
            _lookup_word_ids(self.vocabulary, words), padding, -1
        )
        posting_words, posting_entries, posting_positions = self.postings
        hits = np.flatnonzero(np.isin(sequence, posting_words, kind="table"))
        posting_starts = np.searchsorted(posting_words, sequence[hits])
        counts = (
            np.searchsorted(posting_words, sequence[hits], "right") - posting_starts
        )
        hits = hits[owners(counts)]
        posting_idx = concat_ranges(posting_starts, counts)
        hit_text_ids = np.searchsorted(text_starts, hits, "right") - 1
        candidates = np.unique(
            np.stack(
                [
                    posting_entries[posting_idx],
                    hit_text_ids,
                    hits - posting_positions[posting_idx],
                ]
            ),
            axis=1,
        )

        for offset in range(0, candidates.shape[1], _CANDIDATE_BATCH_SIZE):
            entry_ids, text_ids, starts = candidates[
                :, offset : offset + _CANDIDATE_BATCH_SIZE
            ]
            for entry_id in np.unique(entry_ids):
                entry, indices = self.entries[entry_id], np.flatnonzero(
                    entry_ids == entry_id
                )
                scores = entry.coverage(sequence, starts[indices], self.idf)
                indices = indices[scores >= min_score]
                scores = scores[scores >= min_score]
                positions = np.maximum(
                    starts[indices] - text_starts[text_ids[indices]], 0
                )
                for text_id, position, score in zip(
                    text_ids[indices].tolist(), positions.tolist(), scores.tolist()
                ):
                    yield text_id, position, entry, score


def build_license_index(
    docs: DataFrame,
    notices: Sequence[LicenseTemplate] = NOTICES,
    base_phrases: Sequence[LicenseTemplate] = BASE_PHRASES,
) -> LicenseIndex:
    """Index the templates by their rarest words, using document frequencies computed over all of `docs`.

    The rarest word of each key phrase is indexed. A match must contain every key phrase, so no match is missed.
    """
    templates = [*base_phrases, *notices]
    vocabulary = _tokenize(
        pa.array([template.text for template in templates])
    ).vocabulary
    entries = [
        _encode_template(template, i < len(base_phrases), vocabulary)
        for i, template in enumerate(templates)
    ]

    batch_counts = flat_map(
        docs.select("text"),
        partial(_count_document_frequencies, vocabulary=vocabulary),
        "word int, texts bigint",
    )
    doc_freq = np.zeros(len(vocabulary) + 1)
    for word_id, doc_count in (
        batch_counts.groupBy("word").agg(F.sum("texts")).collect()
    ):
        doc_freq[word_id] = doc_count
    idf = np.log((doc_freq[-1] + 2) / (doc_freq[:-1] + 1))

    postings = {
        (entry.words[position], entry_id, position)
        for entry_id, entry in enumerate(entries)
        for position in (
            phrase.start + idf[entry.words[phrase]].argmax() for phrase in entry.phrases
        )
    }
    return LicenseIndex(vocabulary, idf, tuple(entries), np.array(sorted(postings)).T)


def scan_licenses(
    docs: DataFrame, index: LicenseIndex, min_score: float = 0.55
) -> DataFrame:
    """Add license match columns to each document. Words are alphanumeric runs, and positions are zero-based.

    `n_base` counts base phrase matches, `first_word` and `last_word` are their minimum and maximum start positions,
    and `base_labels` lists their labels. `labels` also includes matched notices; both are sorted and comma-separated.
    `matches` holds the top-scoring match per label, with ties broken by earliest position. A match's score is the
    IDF-weighted fraction of the template matched, and the document's `score` is the maximum. Texts without a match,
    including null and empty ones, get empty labels, null positions and a score of 0. Rows are scanned independently.
    """
    if not 0 < min_score <= 1:
        raise ValueError("min_score must be above 0 and at most 1")
    return with_arrow_columns(
        docs, partial(_scan, index=index, min_score=min_score), _SCHEMA
    )


def _scan(texts: pa.Array, index: LicenseIndex, min_score: float) -> Columns:
    words = _tokenize(texts)
    matches_by_text = [[] for _ in range(len(texts))]
    for text_id, *match in index.matches(words, min_score):
        matches_by_text[text_id].append(match)
    return words.counts, *map(list, zip(*map(_summarize_matches, matches_by_text)))


def _summarize_matches(matches: list[tuple[int, _EncodedTemplate, float]]) -> tuple:
    base_positions = [position for position, entry, _ in matches if entry.is_base]
    base_labels = {entry.label for _, entry, _ in matches if entry.is_base}
    sorted_matches = sorted(matches, key=lambda match: (match[2], -match[0]))
    best_by_label = {
        entry.label: (entry.label, position, score)
        for position, entry, score in sorted_matches
    }
    return (
        len(base_positions),
        min(base_positions, default=None),
        max(base_positions, default=None),
        ",".join(sorted(base_labels)),
        ",".join(sorted(best_by_label)),
        max((score for _, _, score in matches), default=0.0),
        sorted(best_by_label.values()),
    )


def _tokenize(texts: pa.Array) -> Words:
    return split_words(texts, NOT_ALPHANUMERIC, lower=True)


def _lookup_word_ids(vocabulary: pa.Array, words: Words) -> np.ndarray:
    """Return the index in `vocabulary` of each distinct word in the batch, or -1 if it is out of vocabulary."""
    return pc.index_in(words.vocabulary, value_set=vocabulary).fill_null(-1).to_numpy()


def _encode_template(
    template: LicenseTemplate, is_base: bool, vocabulary: pa.Array
) -> _EncodedTemplate:
    tokenized = _tokenize(
        pa.array([template.text, *(template.key_phrases or [template.text])])
    )
    word_ids, *phrases = np.split(
        _lookup_word_ids(vocabulary, tokenized)[tokenized.ids], tokenized.bounds[1:-1]
    )
    phrase_spans = []
    for phrase in phrases:
        spans = (
            slice(start, start + len(phrase))
            for start in range(len(word_ids))
            if len(phrase)
        )
        phrase_spans.append(
            next(
                (span for span in spans if np.array_equal(word_ids[span], phrase)), None
            )
        )
    if None in phrase_spans:
        raise ValueError(
            f"A key phrase of {template.label} is empty or not in its text"
        )
    return _EncodedTemplate(
        template.label,
        is_base,
        word_ids,
        tuple(phrase_spans),
        ALIGNMENT_SLACK if template.key_phrases else 0,
    )


def _count_document_frequencies(
    batch: pa.RecordBatch, vocabulary: pa.Array
) -> Iterator[Columns]:
    """Yield each word's document frequency in the batch, plus the total document count under word ID -1."""
    words = _tokenize(batch["text"])
    word_ids = _lookup_word_ids(vocabulary, words)[words.ids]
    positions = np.flatnonzero(word_ids >= 0)
    doc_word_keys = np.unique(
        np.searchsorted(words.bounds, positions, "right") * len(vocabulary)
        + word_ids[positions]
    )
    unique_word_ids, doc_counts = np.unique(
        doc_word_keys % len(vocabulary), return_counts=True
    )
    yield np.append(unique_word_ids, -1), np.append(doc_counts, len(batch))
