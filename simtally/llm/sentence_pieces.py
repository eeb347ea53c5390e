"""Encode text to SentencePiece token IDs and decode it back.

Encoding is a Viterbi search driven by :class:`PieceAutomaton`. Text is split between any two bytes
that are never adjacent within a piece. No piece can cross these boundaries, so the segments (mostly
words) can be encoded independently with the same result. Each task encodes a distinct segment once
and reuses the result. Neither encoding nor decoding requires a shuffle.
"""

from __future__ import annotations

import math
import os
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from simtally.llm.arrays import (
    SLICE_BYTES,
    TextBuffer,
    to_binary_array,
    to_list_array,
    slice_batches,
)
from simtally.llm.piece_automaton import PieceAutomaton

_DEFAULT_MODEL = "piece_bpe_32k.model"
_SPACE_MARK = "\u2581"
_FALLBACK_PENALTY = 10.0
_CACHE_MAX_ENTRIES = 1 << 18
_CACHE_MAX_KEY_BYTES = 64
_DECODE_BATCH_ROWS = 256


@dataclass(frozen=True)
class Vocabulary:
    """Mappings from ID to surface bytes for decoding and from piece to (ID, score) for encoding."""

    surfaces: list[bytes]
    pieces: dict[bytes, tuple[int, float]]
    leading_space: bool

    @classmethod
    def load(cls, path: str | os.PathLike | None = None) -> Vocabulary:
        """Read a model file, by default ``piece_bpe_32k.model`` in the folder ``$TOKENIZER_DIR``.

        The model must be lossless: it has byte pieces and does not normalize. A unigram model is
        searched by its own log probabilities. A BPE model has only merge ranks, which become log
        probabilities by Zipf's law; its divisions are valid but not always those of merging.
        """
        path = os.fspath(
            path or os.path.join(os.environ["TOKENIZER_DIR"], _DEFAULT_MODEL)
        )
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        surfaces, scores, byte_ids = [], {}, []
        for piece_id in range(len(model)):
            piece = model.id_to_piece(piece_id)
            if model.is_byte(piece_id):
                surfaces.append(bytes([int(piece[1:-1], 16)]))
                byte_ids.append(piece_id)
            elif model.is_control(piece_id) or model.is_unknown(piece_id):
                surfaces.append(model.decode([piece_id]).encode())
            else:
                surfaces.append(piece.replace(_SPACE_MARK, " ").encode())
                if not model.is_unused(piece_id):
                    scores[piece_id] = model.get_score(piece_id)

        probe = "\ufb01  A\t"
        normalized = model.normalize(probe).replace(_SPACE_MARK, " ")
        if len(byte_ids) != 256 or normalized.removeprefix(" ") != probe:
            raise ValueError(
                f"{path} loses text: it normalizes it or has no byte pieces"
            )

        if all(score.is_integer() for score in scores.values()):
            ranked_ids = sorted(scores, key=scores.get, reverse=True)
            harmonic = sum(1 / rank for rank in range(1, len(ranked_ids) + 1))
            scores = {
                id_: -math.log(rank * harmonic)
                for rank, id_ in enumerate(ranked_ids, 1)
            }
        fallback = dict.fromkeys(
            byte_ids, min(scores.values(), default=0) - _FALLBACK_PENALTY
        )
        pieces = {
            surfaces[id_]: (id_, score) for id_, score in (fallback | scores).items()
        }
        return cls(surfaces, pieces, normalized != probe)


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each row of ``docs``, returning ``doc_id, piece_ids, n_pieces, round_trip``.

    ``round_trip`` is true if decoding the IDs reproduces the text exactly. Out-of-vocabulary
    characters and the literal space marker U+2581 use byte fallback; control pieces are never
    emitted. Null and empty texts have no pieces. Other columns of ``docs`` are ignored.
    """
    joinable = np.zeros((256, 256), bool)
    for first, second in {
        pair for piece in vocabulary.pieces for pair in pairwise(piece)
    }:
        joinable[first, second] = True
    automaton = tuple(PieceAutomaton.build(vocabulary.pieces))
    encode_partition = partial(
        _encode_batches,
        docs.sparkSession.sparkContext.broadcast(automaton),
        joinable.ravel(),
        _Decoder.of(vocabulary),
    )
    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        encode_partition,
        "doc_id long, piece_ids array<int>, n_pieces long, round_trip boolean",
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``doc_id, piece_ids`` rows into ``doc_id, text``.

    Null or empty arrays decode to an empty string. Null IDs and control pieces are skipped, invalid
    UTF-8 is replaced with U+FFFD, and an ID outside the vocabulary raises an error.
    """
    decoded = encoded.select(col("doc_id").cast("long"), "piece_ids").mapInArrow(
        partial(_decode_batches, _Decoder.of(vocabulary)), "doc_id long, text binary"
    )
    return decoded.withColumn("text", make_valid_utf8(col("text").cast("string")))


@dataclass(frozen=True)
class _Decoder:
    surfaces: pa.Array
    leading_space: bool

    @classmethod
    def of(cls, vocabulary: Vocabulary) -> _Decoder:
        return cls(
            pa.array(vocabulary.surfaces, pa.large_binary()), vocabulary.leading_space
        )

    def __call__(self, piece_ids: pa.ListArray) -> list[bytes]:
        pieces = TextBuffer.of(self.surfaces.take(piece_ids.flatten()))
        ends = pieces.offsets[
            np.cumsum(piece_ids.value_lengths().fill_null(0))
        ].tolist()
        data = pieces.data.tobytes()
        prefix = b" " * self.leading_space
        return [
            data[start:end].removeprefix(prefix) for start, end in pairwise([0, *ends])
        ]


def _decode_batches(
    decoder: _Decoder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _DECODE_BATCH_ROWS):
            rows = batch.slice(start, _DECODE_BATCH_ROWS)
            yield pa.record_batch(
                {"doc_id": rows["doc_id"], "text": decoder(rows["piece_ids"])}
            )


def _encode_batches(
    tables: Broadcast,
    joinable: np.ndarray,
    decoder: _Decoder,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    automaton = PieceAutomaton(*tables.value)

    def encode_uncached(segment: bytes) -> bytes:
        return array("i", automaton.best_pieces(segment)).tobytes()

    encode_cached = lru_cache(_CACHE_MAX_ENTRIES)(encode_uncached)

    def encode_segment(segment: bytes) -> bytes:
        return (
            encode_cached(segment)
            if len(segment) <= _CACHE_MAX_KEY_BYTES
            else encode_uncached(segment)
        )

    for batch in slice_batches(batches, max_bytes=2 * SLICE_BYTES):
        texts = TextBuffer.of(batch["text"])
        piece_ids = _encode(
            _add_leading_space(texts) if decoder.leading_space else texts,
            joinable,
            encode_segment,
        )
        originals = to_binary_array(texts.data, texts.offsets).to_pylist()
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "piece_ids": piece_ids,
                "n_pieces": piece_ids.value_lengths().cast(pa.int64()),
                "round_trip": [
                    decoded == text
                    for decoded, text in zip(decoder(piece_ids), originals)
                ],
            }
        )


def _add_leading_space(texts: TextBuffer) -> TextBuffer:
    """Prepend a space to each non-empty text."""
    starts = texts.offsets[:-1][texts.lengths > 0]
    shifts = np.searchsorted(starts, texts.offsets)
    return TextBuffer(np.insert(texts.data, starts, ord(" ")), texts.offsets + shifts)


def _encode(
    texts: TextBuffer, joinable: np.ndarray, encode_segment: Callable
) -> pa.ListArray:
    is_boundary = np.ones(len(texts.data) + 1, bool)
    is_boundary[1:-1] = ~joinable[
        texts.data[:-1].astype(np.uint16) << 8 | texts.data[1:]
    ]
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    segments = to_binary_array(texts.data, boundaries).dictionary_encode()
    encoded = pa.array(
        map(encode_segment, segments.dictionary.to_pylist()), pa.large_binary()
    )
    packed_ids = TextBuffer.of(encoded.take(segments.indices))
    byte_offsets = packed_ids.offsets[np.searchsorted(boundaries, texts.offsets)]
    return to_list_array(packed_ids.data.view(np.int32), byte_offsets // 4)
