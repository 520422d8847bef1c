"""Remove long repeated substrings using suffix arrays and longest previous factor (LPF) arrays.

A suffix array of the whole corpus does not fit on one machine. Only suffixes with the same first `min_length`
bytes (their window) need to be colocated, so suffixes are bucketed by window content:

1. Each window is anchored at its minimizer, the position with the smallest hash. Equal windows have the same minimizer.
   Adjacent windows that share an anchor form a segment, whose bucket is the hash of the bytes starting at the anchor.
2. A segment alone in its bucket has no repeats. Identical segments are deduplicated into one variant with a count.
3. Tasks build suffix arrays over whole buckets. A window has an earlier occurrence if and only if its LPF is at
   least `min_length`.
4. Skewed buckets are salted and sorted in slices. Only the first occurrence of each window in a slice goes on to the
   next pass, split into narrower segments, which have more common bytes to hash and so produce smaller buckets.

The same algorithm finds repeated passages at the word level, with a 64-bit hash of each word in place of each byte.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideload.frames import (
    Materializer,
    cached,
    materialize,
    scratch_tables,
    union_all,
    with_columns_evaluated_once,
)
from tideload.llm.arrays import (
    GOLDEN_RATIO_64,
    flat_bytes,
    hash_ranges,
    owners,
    concat_ranges,
    run_offsets,
)
from tideload.llm.batches import Columns, flat_map, flat_map_groups
from tideload.llm.lookups import (
    get_unambiguous_texts,
    join_to_documents,
    join_lookup,
    find_skewed_groups,
    prefilter_by_id,
    with_group_size,
)
from tideload.llm.suffixes import SuffixArray, longest_previous_factors
from tideload.llm.words import split_words

# A bucket is skewed if it has more variants than the average task. That threshold is clamped to this range.
BUCKET_VARIANTS = (256, 16_384)

# Batch sizes for segmenting text and for sorting windows, chosen to keep a task's arrays close to the CPU cache size.
_CHUNK_BYTES = 1 << 18
_SORT_BYTES = 1 << 24

_SPAN_COLUMNS = ("doc_id", "start", "end")


def remove_repeated_spans(
    docs: DataFrame, min_length: int = 400, keep_first: bool = True
) -> DataFrame:
    """Add the `spans` from `find_repeated_spans` and the text with those spans removed.

    `remaining_bytes` is exact. In `remaining_text`, partially removed characters become U+FFFD. Both are empty for
    null text. Nothing is removed from texts shorter than `min_length` or from rows with a null or ambiguous id.
    Duplicate rows count as one document, not as repeats of each other.
    """
    spans = find_repeated_spans(docs, min_length, keep_first)
    with_spans = join_to_documents(
        docs.drop("remaining_bytes", "remaining_text"), spans, "left"
    )
    with_spans = with_spans.withColumn("spans", F.coalesce("spans", F.array()))
    stripped = with_columns_evaluated_once(
        with_spans, remaining_bytes=_strip_spans(F.col("text"), F.col("spans"))
    )
    return stripped.withColumn(
        "remaining_text", F.make_valid_utf8(F.col("remaining_bytes").cast("string"))
    )


def find_repeated_spans(
    docs: DataFrame, min_length: int = 400, keep_first: bool = True
) -> DataFrame:
    """Return `doc_id` and `spans` (maximal UTF-8 byte ranges, `end` exclusive) for documents with repeats.

    A byte is in a span if it is part of a `min_length`-byte substring that also occurs earlier, in the same text or
    under a smaller id. If `keep_first` is false, later occurrences count too, so every copy is reported.
    Occurrences may overlap.
    """
    if min_length < 32:
        raise ValueError("min_length must be at least 32")
    return _find_repeats(docs, _BYTE, min_length, keep_first)


def find_repeated_passages(
    docs: DataFrame, min_words: int = 51, keep_first: bool = True
) -> DataFrame:
    """Return `doc_id` and `passages` (maximal word ranges, zero-based, `end` exclusive) for documents with repeats.

    Like `find_repeated_spans`, but matches `min_words` consecutive words, regardless of their byte length or the
    whitespace between them.
    """
    if min_words < 32:
        raise ValueError("min_words must be at least 32")
    return _find_repeats(docs, _WORD, min_words, keep_first).withColumnRenamed(
        "spans", "passages"
    )


class _TokenUnit(NamedTuple):
    """The unit of lengths and positions: a function that flattens texts to tokens and offsets, and the token dtype."""

    flatten: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    dtype: type


def _flatten_word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts)
    return words.vocabulary_hashes()[words.ids], words.bounds


_BYTE = _TokenUnit(flat_bytes, np.uint8)
_WORD = _TokenUnit(_flatten_word_hashes, np.uint64)


def _find_repeats(
    docs: DataFrame, unit: _TokenUnit, length: int, keep_first: bool
) -> DataFrame:
    with scratch_tables(docs.sparkSession) as keep:
        texts = get_unambiguous_texts(docs, keep)
        segments = _find_candidate_segments(texts, unit, length, keep)
        variant_spans = _matches(
            segments.where("is_first"), texts, unit, length, keep_first, keep
        )
        # Later copies need no sorting: all their windows match the variant that represents them in the suffix arrays.
        duplicate_spans = segments.where(~F.col("is_first")).select(*_SPAN_COLUMNS)
        return materialize(_merge_spans(union_all([*variant_spans, duplicate_spans])))


def _find_candidate_segments(
    texts: DataFrame, unit: _TokenUnit, length: int, keep: Materializer
) -> DataFrame:
    """Return segments that share a bucket, with their number of identical `copies` and an `is_first` flag."""
    schema = (
        "bucket bigint, digest bigint, doc_id bigint, start int, end int, anchor int"
    )
    segments = flat_map(
        texts,
        partial(_split_into_segments, unit=unit, length=length),
        schema,
        portion=_CHUNK_BYTES,
    )
    variant_keys = ["bucket", "digest"]
    position = F.struct("doc_id", "start")
    with cached(segments, StorageLevel.DISK_ONLY):
        skewed_keys = find_skewed_groups(segments, ["bucket"])
        skewed = with_group_size(
            segments.join(skewed_keys, "bucket", "left_semi"),
            variant_keys,
            first=F.min(position),
        )

        # Shuffling by bucket also colocates identical segments, so both window specs share one shuffle.
        by_bucket = Window.partitionBy("bucket")
        by_variant = Window.partitionBy(*variant_keys)
        unskewed = segments.join(skewed_keys, "bucket", "left_anti").withColumn(
            "group_size", F.count("*").over(by_bucket)
        )
        variant_stats = {
            "group_size": F.count("*").over(by_variant),
            "first": F.min(position).over(by_variant),
        }
        counted = (
            unskewed.where(F.col("group_size") > 1)
            .withColumns(variant_stats)
            .unionByName(skewed)
        )
        counted = counted.withColumn(
            "is_first", position == F.col("first")
        ).withColumnRenamed("group_size", "copies")
        return _materialize_compacted(counted.drop("digest", "first"), keep)


def _materialize_compacted(rows: DataFrame, keep: Materializer) -> DataFrame:
    """Repartition and materialize `rows` so the file count depends on data size, not on the upstream task count.

    Without Hadoop's native library, an executor forks several processes for each local file it writes. Each one
    briefly reports the executor's full memory usage, which process-tree memory monitors then double-count.
    """
    return keep(rows.repartition("doc_id"))


def _matches(
    variants: DataFrame,
    texts: DataFrame,
    unit: _TokenUnit,
    length: int,
    keep_first: bool,
    keep: Materializer,
) -> Iterator[DataFrame]:
    """Yield the spans found by each suffix array pass, until no skewed buckets remain."""
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    limit = int(np.clip(variants.count() / num_partitions, *BUCKET_VARIANTS))
    pending = _with_content(variants, texts, unit)
    schema = (
        "doc_id bigint, start int, end int, bucket bigint, anchor int, content binary"
    )
    for width in itertools.chain([math.isqrt(length)], itertools.repeat(1)):
        skewed = (
            variants.groupBy("bucket")
            .agg(F.ceil(F.count("*") / limit).alias("slices"))
            .where("slices > 1")
        )
        salted = join_lookup(pending, keep(skewed), ["bucket"], "left").fillna(
            1, "slices"
        )
        salted = salted.withColumn(
            "slice",
            F.xxhash64("bucket", F.pmod(F.xxhash64("doc_id", "start"), "slices")),
        )
        match_fn = partial(
            _sort_and_match,
            unit=unit,
            length=length,
            keep_first=keep_first,
            width=width,
        )
        results = _materialize_compacted(
            flat_map_groups(
                salted, "slice", [], match_fn, schema, "content", _CHUNK_BYTES
            ),
            keep,
        )
        yield results.where(F.col("bucket").isNull()).select(*_SPAN_COLUMNS)
        variants = pending = results.where(F.col("bucket").isNotNull()).withColumn(
            "copies", F.lit(1)
        )
        if not variants.count():
            return


class _Segments(NamedTuple):
    """Runs of consecutive windows: the start positions of the first and last window, and their shared anchor."""

    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray

    def where(self, selector: np.ndarray) -> _Segments:
        return _Segments(
            self.first[selector], self.last[selector], self.anchor[selector]
        )

    def windows(self) -> np.ndarray:
        return concat_ranges(self.first, self.last - self.first + 1)

    def marked(self, mask: np.ndarray) -> _Segments:
        """Return the runs of windows whose start positions are set in `mask`."""
        first, end = np.flatnonzero(np.diff(mask, prepend=False)).reshape(-1, 2).T
        return _Segments(
            first, end - 1, self.anchor[np.searchsorted(self.first, first, "right") - 1]
        )

    def narrowed(self, width: int) -> tuple[_Segments, np.ndarray]:
        """Split into bins at each multiple of `width` before the anchor; return the subsegments and their bin ids.

        Equal windows start at the same distance from their anchors, so they get the same bin id.
        """
        nearest_bin = (self.anchor - self.last) // width
        counts = (self.anchor - self.first) // width - nearest_bin + 1
        (first, last, anchor), bin_ids = self.where(owners(counts)), concat_ranges(
            nearest_bin, counts
        )
        bin_last = anchor - bin_ids * width
        return (
            _Segments(
                np.maximum(first, bin_last - width + 1),
                np.minimum(last, bin_last),
                anchor,
            ),
            bin_ids,
        )


def _split_into_segments(
    batch: pa.RecordBatch, unit: _TokenUnit, length: int
) -> Iterator[Columns]:
    tokens, offsets = unit.flatten(batch["text"])
    key_length = length // 4
    first, last, anchor = _segment_by_minimizer(
        tokens, offsets, length, length - key_length + 1
    )
    row = np.searchsorted(offsets, first, "right") - 1
    bucket = hash_ranges(tokens, anchor, anchor + key_length)
    digest = hash_ranges(tokens, first, last + length)
    yield bucket, digest, batch["doc_id"].take(row), *(
        pos - offsets[row] for pos in (first, last + length, anchor)
    )


def _segment_by_minimizer(
    tokens: np.ndarray, offsets: np.ndarray, length: int, choices: int
) -> _Segments:
    """Group windows by minimizer: the leftmost 8-byte gram with the smallest hash in the first `choices` positions."""
    if len(tokens) < length:
        return _Segments(*np.empty((3, 0), np.int64))
    position_mask = np.uint64(0xFFFFFFFF)
    grams = np.ndarray(
        len(tokens) - 7 // tokens.itemsize, "<u8", tokens, strides=tokens.itemsize
    )
    minimizers = (grams * GOLDEN_RATIO_64 & ~position_mask) | np.arange(
        len(grams), dtype=np.uint64
    )
    covered = 1
    while covered < choices:
        step = min(covered, choices - covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered = covered + step

    boundaries = np.union1d(run_offsets(minimizers), offsets)
    text_end = offsets[np.searchsorted(offsets, boundaries[:-1], "right")]
    first = boundaries[:-1]
    last = np.minimum(boundaries[1:] - 1, text_end - length)
    first, last = first[first <= last], last[first <= last]
    return _Segments(first, last, (minimizers[first] & position_mask).astype(np.int64))


def _with_content(variants: DataFrame, texts: DataFrame, unit: _TokenUnit) -> DataFrame:
    """Add each variant's bytes as `content`. Each text is joined once, however many variants it contains."""
    fields = F.struct("bucket", "copies", "start", "end", "anchor")
    variants_by_doc = variants.groupBy("doc_id").agg(
        F.collect_list(fields).alias("variants")
    )
    joined = prefilter_by_id(texts, variants).join(
        variants_by_doc.hint("merge"), "doc_id"
    )
    schema = "doc_id bigint, bucket bigint, copies bigint, start int, anchor int, content binary"
    return flat_map(joined, partial(_extract_variant_content, unit=unit), schema)


def _extract_variant_content(
    batch: pa.RecordBatch, unit: _TokenUnit
) -> Iterator[Columns]:
    tokens, offsets = unit.flatten(batch["text"])
    row = owners(batch["variants"].value_lengths().to_numpy())
    bucket, copies, start, end, anchor = (
        field.to_numpy() for field in batch["variants"].flatten().flatten()
    )
    content = _slice_bytes(tokens, offsets[row] + start, offsets[row] + end)
    yield batch["doc_id"].take(row), bucket, copies, start, anchor, content


def _slice_bytes(
    tokens: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> list[bytes]:
    buffer = tokens.tobytes()
    itemsize = tokens.itemsize
    return [
        buffer[start:end]
        for start, end in zip((starts * itemsize).tolist(), (ends * itemsize).tolist())
    ]


def _sort_and_match(
    batch: pa.RecordBatch, unit: _TokenUnit, length: int, keep_first: bool, width: int
) -> Iterator[Columns]:
    """Yield the repeated spans in a batch of variants (null bucket), then the rebucketed segments for the next pass."""
    batch = batch.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    content, offsets = flat_bytes(batch["content"])
    tokens = content.view(unit.dtype)
    offsets, depth = offsets // tokens.itemsize, length * tokens.itemsize
    shift = batch["start"].to_numpy() - offsets[:-1]
    segments = _Segments(
        offsets[:-1], offsets[1:] - length, batch["anchor"].to_numpy() - shift
    )

    def to_doc_positions(runs: _Segments) -> Columns:
        row = np.searchsorted(offsets, runs.first, "right") - 1
        batch_positions = runs.first, runs.last + length, runs.anchor
        return batch["doc_id"].take(row), *(pos + shift[row] for pos in batch_positions)

    has_earlier, has_later, is_skewed = np.zeros((3, len(tokens)), bool)
    for windows in _partition_windows(segments, length, depth):
        positions, lcp = _sort_windows(tokens, windows, depth)
        has_earlier[positions] = longest_previous_factors(positions, lcp) >= depth
        if not keep_first:
            has_later[positions] = longest_previous_factors(-positions, lcp) >= depth
    has_later[segments.where(batch["copies"].to_numpy() > 1).windows()] = True
    *spans, _ = to_doc_positions(
        segments.marked(has_earlier if keep_first else has_earlier | has_later)
    )
    yield *spans, *[pa.nulls(len(spans[0]))] * 3

    is_skewed[segments.where(batch["slices"].to_numpy() > 1).windows()] = True
    subsegments, bin_ids = segments.marked(is_skewed & ~has_earlier).narrowed(width)
    common_start = subsegments.anchor - bin_ids * width
    buckets = hash_ranges(tokens, common_start, common_start + length - width + 1)
    *spans, anchor = to_doc_positions(subsegments)
    yield *spans, buckets, anchor, _slice_bytes(
        tokens, subsegments.first, subsegments.last + length
    )


def _sort_windows(
    tokens: np.ndarray, windows: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted windows and their LCP array. Their copied bytes are freed before the next group is sorted."""
    suffix_array = SuffixArray(tokens.view(np.uint8), windows * tokens.itemsize, depth)
    return suffix_array.positions // tokens.itemsize, suffix_array.common_prefixes()


def _partition_windows(
    pieces: _Segments, length: int, window_bytes: int
) -> Iterator[np.ndarray]:
    """Partition window start positions into groups small enough to sort, keeping equal windows together."""
    num_groups = math.ceil(
        (pieces.last - pieces.first + 1).sum() * window_bytes / _SORT_BYTES
    )
    subsegments, bin_ids = pieces.narrowed(math.ceil(length / num_groups))
    return (
        subsegments.where(bin_ids == bin_id).windows() for bin_id in np.unique(bin_ids)
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping spans and return one row per document."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True)).cast("int")
    )
    runs = flagged.withColumn("run", F.sum("opens").over(doc_window)).groupBy(
        "doc_id", "run"
    )
    runs = runs.agg(
        F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias("span")
    )
    return runs.groupBy("doc_id").agg(
        F.sort_array(F.collect_list("span")).alias("spans")
    )


def _strip_spans(text: Column, spans: Column) -> Column:
    """Return the bytes outside the sorted spans. Runs row by row in the JVM to avoid copying text batches to Python."""
    text_bytes = F.coalesce(text, F.lit("")).cast("binary")
    starts = F.concat(F.array(F.lit(0)), spans["end"])

    def concat_gaps(data: Column) -> Column:
        def extract_gap(start: Column, index: Column) -> Column:
            end = F.coalesce(F.get(spans, index)["start"], F.length(data))
            return F.substring(data, start + 1, end - start).cast("string")

        # Only strings can be concatenated in one step. The casts preserve all bytes, even of partial characters.
        return F.concat_ws("", F.transform(starts, extract_gap)).cast("binary")

    # Passing the text as a lambda argument casts it to binary once instead of once per gap.
    return F.when(F.size(spans) == 0, text_bytes).otherwise(
        F.transform(F.array(text_bytes), concat_gaps)[0]
    )
