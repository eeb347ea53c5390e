"""Remove substrings that occur more than once in a corpus, using suffix arrays.

A *window* is ``min_bytes`` consecutive bytes of a text. An index of all windows would not fit on a
single machine, so the corpus is partitioned in a way that co-locates identical windows:

1. Each window selects an *anchor*, a substring determined only by its content. Adjacent windows
   usually share an anchor and form a *segment*, which is less than two windows long.
2. Identical windows have identical anchors, so only segments with a duplicated anchor are shuffled.
   Identical segments are deduplicated and indexed once, with their occurrence count.
3. Tasks pack whole anchor groups into blocks and build each block's Burrows-Wheeler transform
   (BWT), LCP array and suffix array column by column (:mod:`simtally.llm.collection_bwt`). This
   index identifies the duplicate windows.

Skewed anchors, which have too many segments for one block, are repartitioned using longer anchors.
Word-level duplicates are found the same way, after encoding each word as a fixed-width code.
"""

from __future__ import annotations

import io
import tempfile
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count_if,
    floor,
    isnotnull,
    isnull,
    lit,
    struct,
)

from simtally.llm.arrays import (
    ODD_MULTIPLIER,
    Spans,
    TextBuffer,
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    iter_records,
    slice_batches,
    is_run_start,
)
from simtally.llm.collection_bwt import SYMBOL_BYTES, build_index
from simtally.llm.scratch import ScratchSpace
from simtally.operators.joins import skew_aware_join, plan_salting

_WINDOWS_PER_CHUNK = 1 << 16
_BLOCK_BYTES = 1 << 18
_CODE_BYTES = 4
_SEGMENT_KEYS = ["anchor", "digest"]
_MATCH_SCHEMA = "anchor long, digest long, first long, last long"


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 400, max_segments: int = 500
) -> DataFrame:
    """Remove duplicate substrings, returning ``doc_id, n_bytes, spans, kept`` for each document.

    A byte of the UTF-8 text is removed if it lies in a substring of ``min_bytes`` that also occurs
    at another position, in the same document or another. Every occurrence is removed. ``spans``
    lists the maximal removed ranges as ``start, end``, and ``kept`` is the remaining text, as
    binary because a range can split a multi-byte character. Null text is treated as empty, other
    columns are ignored, and duplicate rows count as duplicate text. ``max_segments`` limits the
    distinct segments per anchor in one task and does not affect the result.
    """
    if min_bytes < 2 * SYMBOL_BYTES:
        raise ValueError(f"min_bytes must be at least {2 * SYMBOL_BYTES}")
    scratch = ScratchSpace(docs.sparkSession, "repeats")
    docs = docs.filter(isnotnull("doc_id"))
    data = col("text").cast("binary").alias("data")
    texts = docs.select(col("doc_id").cast("long").alias("owner"), data)
    division = _SegmentationConfig.coarsest(min_bytes, max_segments)
    windows = _find_duplicate_windows(
        texts.withColumn("copies", lit(1)), division, scratch
    )
    ranges = windows.groupBy("owner").agg(
        collect_list(struct("first", "last")).alias("ranges")
    )
    return texts.join(ranges, "owner", "left").mapInArrow(
        partial(_remove_ranges, min_bytes),
        "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary",
    )


def find_duplicate_word_spans(
    docs: DataFrame, min_words: int = 51, max_segments: int = 500
) -> DataFrame:
    """Return each maximal span of duplicated words as ``doc_id, start, end``, in word offsets.

    A word is duplicated if it lies in a sequence of ``min_words`` that also occurs at another
    position, regardless of byte length or whitespace. Words are compared by 32-bit hashes, so two
    sequences that differ in a single word collide with a probability of about one in four billion.
    The input and ``max_segments`` are handled as in :func:`remove_duplicate_substrings`.
    """
    if min_words * _CODE_BYTES < 2 * SYMBOL_BYTES:
        raise ValueError(
            f"min_words must be at least {2 * SYMBOL_BYTES // _CODE_BYTES}"
        )
    scratch = ScratchSpace(docs.sparkSession, "word-repeats")
    texts = scratch.store(
        docs.filter(isnotnull("doc_id"))
        .select(col("doc_id").cast("long").alias("owner"), "text")
        .mapInArrow(_encode_words, "owner long, data binary")
    )
    division = _SegmentationConfig.coarsest(min_words * _CODE_BYTES, max_segments)
    windows = _find_duplicate_windows(
        texts.withColumn("copies", lit(1)), division, scratch
    )
    scratch.release(texts)

    # Only windows aligned to a code boundary correspond to word sequences.
    first_word = ceil(col("first") / _CODE_BYTES)
    last_word = floor(col("last") / _CODE_BYTES)
    ranges = windows.filter(first_word <= last_word).select(
        col("owner").alias("doc_id"),
        first_word.alias("start"),
        (last_word + min_words).alias("end"),
    )
    return _merge_ranges(ranges)


def _encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        texts = TextBuffer.of(batch["text"])
        words = texts.words()
        codes = texts.hashes(words).astype(f"<u{_CODE_BYTES}")
        word_offsets = np.searchsorted(words.starts, texts.offsets)
        yield pa.record_batch(
            {"owner": batch["owner"], "data": to_binary_array(codes, word_offsets)}
        )


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``doc_id, start, end`` ranges within each document."""
    window_spec = Window.partitionBy("doc_id").orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges.withColumn("opens", col("start") > prev_max_end)
        .withColumn("run", count_if("opens").over(window_spec))
        .groupBy("doc_id", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )


@dataclass(frozen=True)
class _SegmentationConfig:
    window_bytes: int
    anchor_bytes: int
    max_segments: int

    @classmethod
    def coarsest(cls, window_bytes: int, max_segments: int) -> _SegmentationConfig:
        return cls(window_bytes, max(window_bytes // 4, SYMBOL_BYTES), max_segments)

    @property
    def choices(self) -> int:
        """The number of possible anchor start positions within a window."""
        return self.window_bytes - self.anchor_bytes + 1

    def finer(self) -> _SegmentationConfig:
        return replace(self, anchor_bytes=self.window_bytes - self.choices // 8)


def _find_duplicate_windows(
    texts: DataFrame, division: _SegmentationConfig, scratch: ScratchSpace
) -> DataFrame:
    """Return duplicate window ranges ``owner, first, last`` for texts ``owner, data, copies``."""
    owner_type = texts.schema["owner"].dataType.simpleString()
    segments = scratch.store(
        texts.mapInArrow(
            partial(_segment_batches, division),
            f"owner {owner_type}, start long, windows long, repeats long, copies long,"
            "anchor_at long, anchor long, digest long",
        )
    )
    anchor_counts = segments.groupBy("anchor").agg(F.sum("copies").alias("total"))
    duplicate_anchors = scratch.store(
        anchor_counts.filter(col("total") > 1).select("anchor")
    )
    candidates = scratch.store(skew_aware_join(segments, duplicate_anchors, "anchor"))
    distinct_segments = scratch.store(
        candidates.groupBy(*_SEGMENT_KEYS, "windows", "anchor_at")
        .agg(
            F.sum("copies").alias("copies"),
            F.min(struct("owner", "start")).alias("one"),
        )
        .select(*_SEGMENT_KEYS, "windows", "anchor_at", "copies", "one.*")
    )
    scratch.release(segments, duplicate_anchors)

    matches = scratch.store(
        _search_segments(texts, distinct_segments, division, scratch)
    )
    last_repeat_offset = (col("repeats") - 1) * col("windows")
    windows = scratch.store(
        plan_salting(_SEGMENT_KEYS, candidates)
        .join(candidates, matches)
        .select(
            "owner",
            (col("start") + col("first")).alias("first"),
            (col("start") + col("last") + last_repeat_offset).alias("last"),
        )
    )
    scratch.release(candidates, distinct_segments, matches)
    return windows


def _search_segments(
    texts: DataFrame,
    distinct_segments: DataFrame,
    division: _SegmentationConfig,
    scratch: ScratchSpace,
) -> DataFrame:
    """Fetch and index the distinct segments, and return the duplicate window ranges in each."""
    request = struct(*_SEGMENT_KEYS, "anchor_at", "copies", "start", "windows")
    requests = distinct_segments.groupBy("owner").agg(
        collect_list(request).alias("requests")
    )
    segment_data = (
        texts.join(requests, "owner")
        .select("data", "requests")
        .mapInArrow(
            partial(_fetch_segments, division.window_bytes),
            "anchor long, digest long, anchor_at long, copies long, data binary",
        )
    )

    def find_matches(df: DataFrame) -> DataFrame:
        index_partition = partial(
            _index_blocks, division.window_bytes, _file_opener(scratch.folder)
        )
        return (
            df.repartition("anchor")
            .sortWithinPartitions("anchor")
            .mapInArrow(index_partition, _MATCH_SCHEMA)
        )

    segment_counts = distinct_segments.groupBy("anchor").count()
    skewed_anchors = scratch.store(
        segment_counts.filter(col("count") > division.max_segments)
    )
    # An anchor that spans the whole window has only one distinct segment.
    if division.choices == 1 or skewed_anchors.isEmpty():
        return find_matches(segment_data)

    segment_data = scratch.store(segment_data)
    flagged_segments = skew_aware_join(segment_data, skewed_anchors, "anchor", "left")
    skewed_segments = flagged_segments.filter(isnotnull("count")).select(
        struct(*_SEGMENT_KEYS).alias("owner"), "data", "copies"
    )
    skewed_matches = _find_duplicate_windows(
        scratch.store(skewed_segments), division.finer(), scratch
    )
    unskewed_matches = find_matches(
        flagged_segments.filter(isnull("count")).drop("count")
    )
    return unskewed_matches.unionByName(
        skewed_matches.select("owner.*", "first", "last")
    )


def _file_opener(folder: str) -> Callable[[], BinaryIO]:
    """Return a temp file factory for the shared folder, using memory if it is not mounted."""
    location = urlparse(folder)
    if location.scheme in ("", "file"):
        return partial(tempfile.TemporaryFile, dir=location.path)
    return io.BytesIO


def _segment_batches(
    division: _SegmentationConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "data"):
        texts = TextBuffer.of(batch["data"])
        if texts.lengths.max() < division.window_bytes:
            continue
        segments, anchors = _find_segments(texts, division)
        data, byte_ends = (
            memoryview(texts.data),
            segments.ends + division.window_bytes - 1,
        )
        ranges = zip(segments.starts.tolist(), byte_ends.tolist())
        digests = np.array(
            [xxhash.xxh3_64_intdigest(data[start:end]) for start, end in ranges],
            np.uint64,
        )

        # Periodic text produces runs of identical segments, so collapse each run into one row.
        run_starts = np.flatnonzero(is_run_start(segments.rows, digests))
        run_lengths = np.diff(run_starts, append=len(digests))
        rows = segments.rows[run_starts]
        starts = segments.starts[run_starts]
        anchors = anchors[run_starts]
        anchor_hashes = texts.hashes(
            Spans(anchors, anchors + division.anchor_bytes, rows)
        )
        yield pa.record_batch(
            {
                "owner": batch["owner"].take(rows),
                "start": starts - texts.offsets[rows],
                "windows": segments.ends[run_starts] - starts,
                "repeats": run_lengths,
                "copies": run_lengths * batch["copies"].to_numpy()[rows],
                "anchor_at": anchors - starts,
                "anchor": anchor_hashes.view(np.int64),
                "digest": digests[run_starts].view(np.int64),
            }
        )


def _find_segments(
    texts: TextBuffer, division: _SegmentationConfig
) -> tuple[Spans, np.ndarray]:
    """Return the runs of window starts that share an anchor, and each run's anchor position."""
    change_points, anchors = _minimizers(texts.eights(), division.choices)
    start_limits = np.maximum(
        texts.offsets[1:] - division.window_bytes + 1, texts.offsets[:-1]
    )
    boundaries = np.unique(np.concatenate((change_points, texts.offsets, start_limits)))
    rows = np.searchsorted(texts.offsets, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] < start_limits[rows]
    runs = Spans(boundaries[:-1][in_bounds], boundaries[1:][in_bounds], rows[in_bounds])
    return runs, anchors[np.searchsorted(change_points, runs.starts, "right") - 1]


def _minimizers(values: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Find the leftmost value with the smallest hash in each sliding window of ``width`` values.

    Returns the window starts at which the minimizer changes, and the new minimizer's position.
    """
    change_points = []
    positions = []
    position_mask = np.uint64(0xFFFFFFFF)
    for start in range(0, len(values) - width + 1, _WINDOWS_PER_CHUNK):
        minima = (
            values[start : start + _WINDOWS_PER_CHUNK + width - 1] * ODD_MULTIPLIER
            & ~position_mask
        )
        minima |= np.arange(start, start + len(minima), dtype=np.uint64)
        covered = 1
        while covered < width:
            step = min(covered, width - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        run_starts = np.flatnonzero(is_run_start(minima))
        change_points.append(start + run_starts)
        positions.append((minima[run_starts] & position_mask).view(np.int64))
    change_points = np.concatenate(change_points)
    positions = np.concatenate(positions)
    return change_points[is_run_start(positions)], positions[is_run_start(positions)]


def _fetch_segments(
    window_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "data"):
        texts = TextBuffer.of(batch["data"])
        requests = pa.RecordBatch.from_struct_array(batch["requests"].flatten())
        text_starts = np.repeat(texts.offsets[:-1], batch["requests"].value_lengths())
        starts = text_starts + requests["start"]
        ends, data = (
            starts + requests["windows"] + window_bytes - 1,
            texts.data.tobytes(),
        )
        segment_data = pa.array(
            [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
        )
        yield requests.drop_columns(["start", "windows"]).append_column(
            "data", segment_data
        )


def _index_blocks(
    window_bytes: int,
    open_file: Callable[[], BinaryIO],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    block, size = [], 0
    for _, anchor_group in groupby(iter_records(batches), itemgetter("anchor")):
        for segment in anchor_group:
            block.append(segment)
            size += len(segment["data"])
        if size >= _BLOCK_BYTES:
            yield _find_duplicates_in_block(block, window_bytes, open_file)
            block, size = [], 0
    if block:
        yield _find_duplicates_in_block(block, window_bytes, open_file)


def _find_duplicates_in_block(
    block: list[dict], window_bytes: int, open_file: Callable[[], BinaryIO]
) -> pa.RecordBatch:
    """Index a block of segments and return the ranges of windows that occur more than once."""

    def get_column(name: str) -> np.ndarray:
        return np.array([segment[name] for segment in block])

    # Pad to align anchors to symbol boundaries, so identical windows split into the same symbols.
    sizes = np.array([len(segment["data"]) for segment in block])
    left_pad = -get_column("anchor_at") % SYMBOL_BYTES
    right_pad = -(left_pad + sizes) % SYMBOL_BYTES
    offsets = lengths_to_offsets(left_pad + sizes + right_pad)
    starts = offsets[:-1] + left_pad
    padded = TextBuffer(np.zeros(offsets[-1], np.uint8), offsets)
    content = b"".join(segment["data"] for segment in block)
    padded.data[_coverage_mask(starts, starts + sizes, offsets[-1])] = np.frombuffer(
        content, np.uint8
    )
    symbols = padded.data.view(">u8").astype(np.uint64)
    lengths = padded.lengths // SYMBOL_BYTES
    index = build_index(symbols, lengths, open_file)

    is_window_start = _coverage_mask(
        starts, starts + sizes - window_bytes + 1, offsets[-1]
    )
    copies = np.repeat(get_column("copies"), lengths)[index.suffixes]
    duplicate_mask = np.zeros(offsets[-1], bool)
    for prefix_len in range(SYMBOL_BYTES):
        # For a window starting `prefix_len` bytes before a suffix, read those bytes from the BWT.
        entries = np.flatnonzero(
            is_window_start[SYMBOL_BYTES * index.suffixes - prefix_len]
        )
        lcp_intervals = np.cumsum(index.lcp < window_bytes - prefix_len)[entries]
        prefixes = index.bwt[entries] & np.uint64((1 << 8 * prefix_len) - 1)
        order = np.lexsort((prefixes, lcp_intervals))
        entries = entries[order]
        window_ids = np.cumsum(is_run_start(lcp_intervals[order], prefixes[order]))
        is_duplicate = np.bincount(window_ids, copies[entries])[window_ids] > 1
        duplicate_mask[
            SYMBOL_BYTES * index.suffixes[entries[is_duplicate]] - prefix_len
        ] = True

    runs = padded.runs(duplicate_mask)
    return pa.record_batch(
        {
            "anchor": get_column("anchor")[runs.rows],
            "digest": get_column("digest")[runs.rows],
            "first": runs.starts - starts[runs.rows],
            "last": runs.ends - 1 - starts[runs.rows],
        }
    )


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` that is true within the sorted, disjoint ranges."""
    boundaries = np.concatenate(([0], np.column_stack((starts, ends)).ravel(), [size]))
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 1, np.diff(boundaries))


def _remove_ranges(
    window_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "data"):
        texts = TextBuffer.of(batch["data"])
        ranges = batch["ranges"].flatten()
        rows = np.repeat(
            np.arange(len(texts)), batch["ranges"].value_lengths().fill_null(0)
        )
        starts = np.sort(texts.offsets[rows] + ranges.field("first").to_numpy())
        ends = (
            np.sort(texts.offsets[rows] + ranges.field("last").to_numpy())
            + window_bytes
        )
        is_span_start = is_run_start(rows) | (starts > np.roll(ends, 1))
        rows = rows[is_span_start]
        starts = starts[is_span_start]
        ends = ends[np.roll(is_span_start, -1)]

        span_offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        bounds = [starts - texts.offsets[rows], ends - texts.offsets[rows]]
        remaining_data = texts.data[~_coverage_mask(starts, ends, len(texts.data))]
        yield pa.record_batch(
            {
                "doc_id": batch["owner"],
                "n_bytes": texts.lengths,
                "spans": to_list_array(
                    pa.StructArray.from_arrays(bounds, ["start", "end"]), span_offsets
                ),
                "kept": to_binary_array(
                    remaining_data,
                    texts.offsets - lengths_to_offsets(ends - starts)[span_offsets],
                ),
            }
        )
