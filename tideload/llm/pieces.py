"""SentencePiece encoding and decoding using suffix-array matching.

Each task normalises a batch of texts and splits it into segments that no piece crosses. The distinct segments are
concatenated and indexed by a suffix array. Binary search finds each piece's occurrences, and these lattice edges are
sorted by position and relaxed. The `sentencepiece` package is only used to load the model and normalise text.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from tideload.llm.arrays import (
    binary_array,
    counts_to_offsets,
    flat_bytes,
    chunk_by_weight,
)
from tideload.llm.batches import Columns, with_arrow_columns
from tideload.llm.lattice import PieceMatcher
from tideload.llm.merges import MergeRules
from tideload.storage import Location

# SentencePiece's whitespace marker. This module replaces it with a literal space in pieces and texts.
SPACE_MARK = "▁"

# Larger batches gain more from segment deduplication. The lattice is built in chunks that fit in the CPU cache.
_BATCH_BYTES = 1 << 23
_LATTICE_BYTES = 1 << 18


class PieceModel:
    """A SentencePiece model with byte fallback and no user-defined symbols.

    Encodes with BPE by default, or with the highest-scoring lattice path if `unigram` is set.
    """

    def __init__(self, serialized: bytes, unigram: bool = False):
        model = self.normalizer = SentencePieceProcessor(model_proto=serialized)
        ids = range(model.get_piece_size())
        byte_ids = [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
        if not all(map(model.is_byte, byte_ids)):
            raise ValueError("The model must have byte fallback")
        special_ids = {
            piece_id
            for predicate in (model.is_control, model.is_unknown)
            for piece_id in ids
            if predicate(piece_id)
        }
        piece_texts = [
            model.id_to_piece(piece_id).replace(SPACE_MARK, " ") for piece_id in ids
        ]
        piece_to_id = {
            piece_texts[piece_id]: piece_id
            for piece_id in sorted(set(ids) - special_ids - set(byte_ids))
        }

        self.scores = np.array([model.get_score(piece_id) for piece_id in ids])
        self.merges = None if unigram else MergeRules(piece_to_id, self.scores.tolist())
        usable_pieces = piece_to_id if unigram else self.merges.formed
        self.matcher = PieceMatcher(
            {piece: piece_to_id[piece] for piece in usable_pieces}, byte_ids
        )
        self.adds_space = model.normalize("a").startswith(SPACE_MARK)

        surfaces = {
            piece_id: piece.encode() for piece_id, piece in enumerate(piece_texts)
        }
        surfaces |= {
            piece_id: bytes([value]) for value, piece_id in enumerate(byte_ids)
        }
        surfaces |= {
            piece_id: model.decode([piece_id]).encode() for piece_id in special_ids
        }
        self.surfaces = pa.array(surfaces.values(), pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        data, offsets = flat_bytes(self._normalized(texts))
        segment_offsets = self.matcher.segment_bounds(data, offsets)
        segments = binary_array(data, segment_offsets).dictionary_encode()
        encoded = self._encode_segments(segments.dictionary).take(segments.indices)
        return pa.ListArray.from_arrays(
            encoded.offsets.take(np.searchsorted(segment_offsets, offsets)),
            encoded.values,
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode ids to bytes. The result is not valid UTF-8 if the ids are truncated mid-character."""
        flat_ids = pc.cast(ids.flatten(), pa.int64()).fill_null(-1).to_numpy()
        flat_ids = np.where(
            (flat_ids < 0) | (flat_ids >= len(self.surfaces)),
            self.normalizer.unk_id(),
            flat_ids,
        )
        data, offsets = flat_bytes(self.surfaces.take(flat_ids))
        texts = binary_array(
            data,
            offsets[counts_to_offsets(ids.value_lengths().fill_null(0).to_numpy())],
        )
        if not self.adds_space:
            return texts
        return pc.if_else(
            pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, b""), texts
        )

    def _normalized(self, texts: pa.Array) -> pa.Array:
        space_mark = SPACE_MARK.encode()
        raw_texts = texts.cast(pa.binary()).fill_null(b"").to_pylist()
        return pa.array(
            [
                text and self.normalizer.normalize(text).replace(space_mark, b" ")
                for text in raw_texts
            ],
            pa.binary(),
        )

    def _encode_segments(self, segments: pa.Array) -> pa.Array:
        encoded = [pa.array([], pa.list_(pa.int32()))]
        for chunk in chunk_by_weight(
            pc.binary_length(segments).to_numpy(), _LATTICE_BYTES
        ):
            ids, counts = self.matcher.best_paths(
                *flat_bytes(segments[chunk]), self._gain
            )
            encoded.append(
                pa.ListArray.from_arrays(
                    counts_to_offsets(counts), ids.astype(np.int32)
                )
            )
        return pa.concat_arrays(encoded)

    def _gain(self, previous_ids: np.ndarray, piece_ids: np.ndarray) -> np.ndarray:
        if self.merges is None:
            return self.scores[piece_ids]
        return np.where(self.merges.stay_apart(previous_ids, piece_ids), 0, -np.inf)


def load_piece_model(
    spark: SparkSession, path: str, unigram: bool = False
) -> PieceModel:
    """Load a `.model` file from any file system the session supports. Executors do not need access to it."""
    return PieceModel(Location.of(spark, path).read_bytes(), unigram)


def encode_pieces(
    docs: DataFrame, model: PieceModel, verify: bool = False
) -> DataFrame:
    """Add each text's token `ids`, which are empty for null or empty texts. Rows are encoded independently.

    Control symbols such as `<s>` are treated as plain text. With `verify`, `round_trip` indicates whether the ids
    decode to the original text. It is false if normalisation changes the text or the text contains `SPACE_MARK`.
    """
    schema = "ids array<int>, round_trip boolean" if verify else "ids array<int>"
    return with_arrow_columns(
        docs,
        partial(_encode_batch, model=model, verify=verify),
        schema,
        portion=_BATCH_BYTES,
    )


def decode_pieces(df: DataFrame, model: PieceModel) -> DataFrame:
    """Add the `text` decoded from each row's `ids`. A null array decodes to an empty string.

    Control ids are skipped, null and out-of-range ids decode to the unknown token, and invalid UTF-8 becomes U+FFFD.
    """

    def decode_batch(ids: pa.Array) -> Columns:
        return [
            [text.decode(errors="replace") for text in model.decode(ids).to_pylist()]
        ]

    return with_arrow_columns(df, decode_batch, "text string", ["ids"], portion=1 << 20)


def _encode_batch(texts: pa.Array, model: PieceModel, verify: bool) -> Columns:
    ids = model.encode(texts)
    if not verify:
        return [ids]
    return ids, pc.equal(
        model.decode(ids), texts.cast(pa.large_binary()).fill_null(b"")
    )
