"""Quality filter that rejects text whose compression ratio is out of range for prose.

Repeated words and lines are highly compressible, while encoded or random data barely compresses.
The ratio for prose depends on its length, so the band of accepted ratios does too. Fixed-size
chunks are also checked, since a repetitive half and a random half average to a normal ratio.

The fixed bands are wide enough for any script. Both text and chunk bands are narrowed using corpus
statistics. Texts are scanned once, and only their metrics are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from operator import add

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    count,
    explode,
    floor,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log2,
    median,
    sort_array,
    transform,
    when,
    xxhash64,
)

from simtally.llm.arrays import (
    TextBuffer,
    combine_hashes,
    hash_ngrams,
    is_duplicated,
    to_list_array,
    lengths_to_offsets,
    slice_batches,
    segment_positions,
)
from simtally.operators.joins import skew_aware_join
from simtally.sources.files import materialize

_METRICS_SCHEMA = """
    doc_id long, peers long, n_words long, word_chars long, n_symbols long, n_dup_lines long,
    n_repeat_words long, n_bytes long, ratio double, lowest_ratio double, highest_ratio double,
    chunk_ratios array<float>, lowest_chunk_ratio double, highest_chunk_ratio double
"""
_SYMBOLS = b"#*$%&|<>"
# Fixed zstd overhead (frame header and first block header), excluded from compression ratios.
_FRAME_BYTES = 9
_CLASSES_PER_DOUBLING = 4
_SCALE_COLUMNS = ("text_scale", "chunk_scale")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the quality filter.

    Each entry in ``bands`` is a length in bytes with the minimum and maximum accepted ratio of
    compressed to original size. Bounds for other lengths are interpolated over log length. At most
    ``max_bad_share`` of a text's bytes may be in chunks outside their band.

    Text and chunk bands are narrowed to ``typical_range`` times the peer group's typical text or
    chunk ratio, taken from the nearest length classes covering ``min_peer_lengths`` distinct
    lengths. Groups with fewer in total fall back to corpus-wide statistics. If the corpus also has
    fewer, the bands move towards the typical range in proportion to its distinct length count.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    bands: tuple[tuple[int, float, float], ...] = (
        (32, 0.00, 1.00),
        (128, 0.30, 0.98),
        (256, 0.30, 0.89),
        (1024, 0.25, 0.75),
        (4096, 0.20, 0.68),
        (65536, 0.14, 0.62),
        (1048576, 0.10, 0.60),
    )
    chunk_bytes: int = 1024
    max_bad_share: float = 0.3
    typical_range: tuple[float, float] = (0.9, 1.25)
    min_peer_lengths: int = 20
    level: int = 3

    def band(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the lower and upper compression ratio bounds for the given text lengths."""
        knots, lower, upper = np.transpose(self.bands)
        log_lengths = np.log(np.maximum(lengths, 1))
        knots = np.log(knots)
        return np.interp(log_lengths, knots, lower), np.interp(
            log_lengths, knots, upper
        )


def judge_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    peers: Column | str | None = None,
) -> DataFrame:
    """Return quality metrics, ``base_failed``, ``kept`` and ``reason`` for each row of ``docs``.

    ``word_chars`` counts the code points in words and ``n_symbols`` the characters ``#*$%&|<>``.
    ``n_dup_lines`` counts lines that contain a word and duplicate an earlier line.
    ``n_repeat_words`` counts the words in repeated trigrams. A text fails the base rules if it is
    too short or mostly repeated trigrams. ``reason`` names the first failed rule. Null and empty
    texts have all counts 0 and ratio 1, and fail as too short. Texts are compared within the groups
    defined by ``peers``, such as language, or with the whole corpus by default. Other columns of
    ``docs`` are ignored.
    """
    peer_key = xxhash64(lit(0) if peers is None else peers).alias("peers")
    texts = docs.select(col("doc_id").cast("long"), peer_key, "text")
    length_class = floor(_CLASSES_PER_DOUBLING * log2("n_bytes"))
    metrics = materialize(
        texts.mapInArrow(partial(_compute_metrics, rules), _METRICS_SCHEMA)
        .withColumn("length_class", length_class)
        .withColumn("peer_class", xxhash64("peers", "length_class"))
    )

    too_short = col("n_words") < rules.min_words
    too_many_repeats = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    bad_share = col("repetitive_share") + col("incompressible_share")
    reason = (
        when(too_short, "too_short")
        .when(too_many_repeats, "repeated_words")
        .when(col("ratio") < col("lowest_ratio"), "repetitive")
        .when(col("ratio") > col("highest_ratio"), "incompressible")
        .when(bad_share > rules.max_bad_share, "bad_chunks")
    )
    text_band = col("lowest_ratio"), col("highest_ratio")
    chunk_band = col("lowest_chunk_ratio"), col("highest_chunk_ratio")
    chunk_median = get(
        sort_array("chunk_ratios"), (F.size("chunk_ratios") / 2).cast("int")
    )
    inliers = (
        metrics.withColumns(_out_of_band_shares(chunk_band, rules.chunk_bytes))
        .filter(reason.isNull())
        .withColumn("text_scale", col("ratio") / _band_midpoint(text_band))
        .withColumn("chunk_scale", chunk_median / _band_midpoint(chunk_band))
    )
    scales = materialize(_typical_scales(inliers, rules.min_peer_lengths))
    lower, upper = _narrow_band(text_band, "text_scale", rules)
    return (
        skew_aware_join(metrics, scales, "peer_class", "left")
        .withColumns({"lowest_ratio": lower, "highest_ratio": upper})
        .withColumns(
            _out_of_band_shares(
                _narrow_band(chunk_band, "chunk_scale", rules), rules.chunk_bytes
            )
        )
        .drop("peers", "length_class", "chunk_ratios", *chunk_band, *scales.columns)
        .withColumns(
            {
                "base_failed": too_short | too_many_repeats,
                "kept": reason.isNull(),
                "reason": reason,
            }
        )
    )


def _out_of_band_shares(
    band: tuple[Column, Column], chunk_bytes: int
) -> dict[str, Column]:
    """Return the fractions of a text's bytes in chunks below and above ``band``."""

    def byte_share(predicate: Callable[[Column], Column]) -> Column:
        def matching_bytes(ratio: Column, index: Column) -> Column:
            size = least(col("n_bytes") - index * chunk_bytes, lit(chunk_bytes))
            return when(predicate(ratio), size).otherwise(0)

        total = aggregate(transform("chunk_ratios", matching_bytes), lit(0.0), add)
        return total / greatest("n_bytes", lit(1))

    return {
        "repetitive_share": byte_share(lambda ratio: ratio < band[0]),
        "incompressible_share": byte_share(lambda ratio: ratio > band[1]),
    }


def _band_midpoint(band: tuple[Column, Column]) -> Column:
    return (band[0] + band[1]) / 2


def _narrow_band(
    band: tuple[Column, Column], scale_col: str, rules: QualityRules
) -> tuple[Column, Column]:
    lower, upper = band
    target_lower, target_upper = (
        factor * col(scale_col) * _band_midpoint(band) for factor in rules.typical_range
    )
    weight = least(col("votes") / rules.min_peer_lengths, lit(1.0))
    return (
        greatest(lower, lower + weight * (target_lower - lower)),
        least(upper, upper + weight * (target_upper - upper)),
    )


def _typical_scales(inliers: DataFrame, min_samples: int) -> DataFrame:
    """Return the typical scales and their sample count (``votes``) for each ``peer_class``.

    A scale is a ratio normalized by the midpoint of its fixed band. This removes most of the length
    effect, making length classes comparable. Each distinct length counts as one sample so that a
    large group of duplicates cannot dominate the baseline.
    """
    # A null key marks the corpus-wide group; a hashed peer key is never null.
    class_stats = (
        inliers.withColumn("peers", explode(array("peers", lit(None))))
        .groupBy("peers", "length_class", "n_bytes")
        .agg(
            *(
                avg(col(name).cast("decimal(9, 6)")).alias(name)
                for name in _SCALE_COLUMNS
            )
        )
        .groupBy("peers", "length_class")
        .agg(
            count("*").alias("votes"),
            *(median(name).alias(name) for name in _SCALE_COLUMNS),
        )
    )
    pooled = materialize(
        class_stats.groupBy("peers").applyInArrow(
            lambda group: _pool_length_classes(group, min_samples), class_stats.schema
        )
    )
    peer_stats = pooled.filter(isnotnull("peers"))
    corpus_stats = pooled.filter(isnull("peers")).drop("peers")
    is_sparse = col("votes") < min_samples
    fallback_stats = (
        peer_stats.filter(is_sparse)
        .drop("votes", *_SCALE_COLUMNS)
        .join(broadcast(corpus_stats), "length_class")
    )
    return (
        peer_stats.filter(~is_sparse)
        .unionByName(fallback_stats)
        .select(
            xxhash64("peers", "length_class").alias("peer_class"),
            "votes",
            *_SCALE_COLUMNS,
        )
    )


def _pool_length_classes(class_stats: pa.Table, min_samples: int) -> pa.Table:
    """Pool each length class in a peer group with its neighbors until it has enough samples."""
    length_classes = class_stats["length_class"].to_numpy()
    counts = class_stats["votes"].to_numpy()
    medians = np.column_stack([class_stats[name].to_numpy() for name in _SCALE_COLUMNS])
    totals, scales = [], []
    for length_class in length_classes:
        distances = np.abs(length_classes - length_class)
        for radius in np.unique(distances):
            weights = np.minimum(counts, min_samples) * (distances <= radius)
            if weights.sum() >= min_samples:
                break
        totals.append(weights.sum())
        scales.append(np.median(medians.repeat(weights, axis=0), axis=0))
    return pa.table(
        {
            "peers": class_stats["peers"],
            "length_class": length_classes,
            "votes": totals,
            **dict(zip(_SCALE_COLUMNS, np.transpose(scales))),
        }
    )


def _compute_metrics(
    rules: QualityRules, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    compressor = zstandard.ZstdCompressor(level=rules.level, write_content_size=False)
    for batch in slice_batches(batches):
        texts = TextBuffer.of(batch["text"])
        metrics = _base_counts(texts) | _compression_metrics(texts, rules, compressor)
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "peers": batch["peers"], **metrics}
        )


def _base_counts(texts: TextBuffer) -> dict[str, np.ndarray]:
    count_per_text = partial(np.bincount, minlength=len(texts))
    in_word = texts.in_word()
    words = texts.runs(in_word)

    trigrams, starts = hash_ngrams(texts.hashes(words), words.rows, (0, 1, 2))
    repeat_starts = starts[
        is_duplicated(combine_hashes(trigrams, words.rows[starts].view(np.uint64)))
    ]
    in_repeat = np.zeros(len(words.rows), bool)
    in_repeat[repeat_starts[:, None] + np.arange(3)] = True

    lines = texts.runs(texts.data != ord("\n"))
    is_dup_line = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    line_keys = combine_hashes(texts.hashes(lines), lines.rows.view(np.uint64))
    is_dup_line[np.unique(line_keys, return_index=True)[1]] = False

    is_continuation_byte = texts.data >> 6 == 0b10
    return {
        "n_words": count_per_text(words.rows),
        "word_chars": texts.lengths - texts.count(~in_word | is_continuation_byte),
        "n_symbols": texts.count(
            np.logical_or.reduce([texts.data == byte for byte in _SYMBOLS])
        ),
        "n_dup_lines": count_per_text(lines.rows[is_dup_line]),
        "n_repeat_words": count_per_text(words.rows[in_repeat]),
    }


def _compression_metrics(
    texts: TextBuffer, rules: QualityRules, compressor: zstandard.ZstdCompressor
) -> dict[str, np.ndarray | pa.Array]:
    data = memoryview(texts.data)
    lengths = texts.lengths

    def compute_ratios(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        ranges = zip(starts.tolist(), (starts + sizes).tolist())
        compressed = np.array(
            [len(compressor.compress(data[start:end])) for start, end in ranges]
        )
        return np.where(
            sizes > 0, (compressed - _FRAME_BYTES) / np.maximum(sizes, 1), 1.0
        )

    n_chunks = -(-lengths // rules.chunk_bytes)
    rows = np.repeat(np.arange(len(texts)), n_chunks)
    # The last chunk overlaps the previous one to stay full size, so a text's chunks share one band.
    sizes = np.minimum(lengths, rules.chunk_bytes)
    chunk_offsets = np.minimum(
        segment_positions(n_chunks) * rules.chunk_bytes, (lengths - sizes)[rows]
    )
    chunk_ratios = compute_ratios(texts.offsets[rows] + chunk_offsets, sizes[rows])

    lower, upper = rules.band(lengths)
    chunk_lower, chunk_upper = rules.band(sizes)
    return {
        "n_bytes": lengths,
        "ratio": compute_ratios(texts.offsets[:-1], lengths),
        "lowest_ratio": lower,
        "highest_ratio": upper,
        "chunk_ratios": to_list_array(
            chunk_ratios.astype(np.float32), lengths_to_offsets(n_chunks)
        ),
        "lowest_chunk_ratio": chunk_lower,
        "highest_chunk_ratio": chunk_upper,
    }
