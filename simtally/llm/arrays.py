"""NumPy utilities for Arrow record batches: byte views, word tokenization and 64-bit hashing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Process text in slices small enough to stay in the CPU cache.
SLICE_BYTES = 1 << 20
ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_ROW_OVERHEAD_BYTES = 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finalizer."""
    values = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    values ^= values >> np.uint64(31)
    return values


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hashes into one order-sensitive hash."""
    return mix64(first * ODD_MULTIPLIER + second)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its segment: ``[2, 3]`` gives ``[0, 1, 0, 1, 2]``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row in any column."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask


def is_duplicated(keys: np.ndarray) -> np.ndarray:
    """Return a mask of the keys that occur more than once."""
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(~is_run_start(keys[order]))
    mask = np.zeros(len(keys), bool)
    mask[order[duplicate_indices]] = mask[order[duplicate_indices - 1]] = True
    return mask


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from the slices of ``values`` between consecutive offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Like :func:`to_list_array`, but store each slice as raw bytes that Spark does not decode."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``max_bytes`` in a text column."""
    for batch in batches:
        offsets = lengths_to_offsets(
            TextBuffer.of(batch[column]).lengths + _ROW_OVERHEAD_BYTES
        )[:-1]
        slice_starts = np.flatnonzero(is_run_start(offsets // max_bytes)).tolist()
        for start, end in pairwise([*slice_starts, batch.num_rows]):
            yield batch.slice(start, end - start)


def iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield each row of the batches as a dict."""
    for batch in batches:
        rows_per_slice = max(1, batch.num_rows * SLICE_BYTES // max(batch.nbytes, 1))
        for start in range(0, batch.num_rows, rows_per_slice):
            yield from batch.slice(start, rows_per_slice).to_pylist()


@dataclass(frozen=True)
class Spans:
    """Ordered byte ranges in a text buffer. ``rows`` holds the row index of each span."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray


@dataclass(frozen=True)
class TextBuffer:
    """A contiguous byte buffer of concatenated texts, with the offsets of their boundaries."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> TextBuffer:
        """Create a view of a string or binary column, treating nulls as empty."""
        column = column.cast(pa.large_binary())
        if column.null_count:
            column = column.fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(data, offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def lowered(self) -> TextBuffer:
        """Return a copy with ASCII letters lowercased."""
        is_upper = (self.data - np.uint8(ord("A"))) < 26
        return TextBuffer(
            self.data + is_upper.view(np.uint8) * np.uint8(32), self.offsets
        )

    def in_word(self) -> np.ndarray:
        """Return a mask of the non-whitespace bytes."""
        return (self.data != ord(" ")) & ((self.data - np.uint8(ord("\t"))) > 4)

    def words(self) -> Spans:
        return self.runs(self.in_word())

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of bytes selected by ``mask``, split at text boundaries."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.offsets] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        runs_per_text = np.diff(np.searchsorted(starts, self.offsets))
        rows = np.repeat(np.arange(len(self)), runs_per_text)
        return Spans(starts, np.flatnonzero(mask & ~continues_run[1:]) + 1, rows)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def eights(self) -> np.ndarray:
        """Return the 8-byte sliding window at each byte offset as a little-endian uint64."""
        padded = np.concatenate((self.data, np.zeros(8, np.uint8)))
        return np.ndarray(len(self.data), "<u8", padded, strides=(1,))

    def hashes(self, spans: Spans) -> np.ndarray:
        """Return a 64-bit hash of each span's content. Spans must not be empty."""
        windows = self.eights()
        lengths = spans.ends - spans.starts

        def hash_blocks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            unused_bits = (8 * (8 - np.minimum(remaining, 8))).view(np.uint64)
            return mix64(
                mix64(windows[starts] << unused_bits) + remaining.view(np.uint64)
            )

        hashes = hash_blocks(spans.starts, lengths)
        long_spans = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_spans] - 1) // 8
        span_ids = np.repeat(long_spans, tail_counts)
        offsets = 8 * (segment_positions(tail_counts) + 1)
        tail_hashes = hash_blocks(
            spans.starts[span_ids] + offsets, lengths[span_ids] - offsets
        )
        hashes[long_spans] += np.add.reduceat(
            tail_hashes, lengths_to_offsets(tail_counts)[:-1]
        )
        return hashes


def hash_lowercase_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and row index of every word in a text column, after ASCII lowercasing."""
    texts = TextBuffer.of(column).lowered()
    words = texts.words()
    return texts.hashes(words), words.rows


def hash_ngrams(
    hashes: np.ndarray, rows: np.ndarray, pattern: tuple[int, ...]
) -> tuple[np.ndarray, np.ndarray]:
    """Hash the n-grams within each row, using the word offsets in ``pattern``.

    ``(0, 1, 2)`` gives trigrams and ``(0, 2)`` gives skip-bigrams. Returns the hashes and the
    index of each n-gram's first word.
    """
    count = max(len(hashes) - pattern[-1], 0)
    combined = hashes[:count]
    for offset in pattern[1:]:
        combined = combine_hashes(
            combined + np.uint64(offset), hashes[offset : offset + count]
        )
    ngram_starts = np.flatnonzero(rows[:count] == rows[pattern[-1] :])
    return combined[ngram_starts], ngram_starts
