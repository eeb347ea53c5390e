"""Shingle sets, MinHash signatures, LSH bands and odd sketches.

An odd sketch (Mitzenmacher, Pagh and Pham, "Efficient Estimation for High Similarities using Odd
Sketches", 2014) flips one bit for each MinHash sample. Samples that two texts share cancel in the
XOR of their sketches, so its popcount reflects only the few samples in which they differ.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from simtally.llm.arrays import (
    hash_ngrams,
    hash_lowercase_words,
    mix64,
    lengths_to_offsets,
    is_run_start,
)

_SHINGLES_PER_CHUNK = 512
# Maximum LSH false negative rate for a pair exactly at the similarity threshold.
_MISS_PROBABILITY = 1e-5
# Sketch filter tolerance in standard deviations, giving an even lower false negative rate.
_SKETCH_DEVIATIONS = 4.5


@dataclass(frozen=True)
class Similarity:
    """Near-duplicate criterion: shingle sets with a Jaccard similarity of at least ``percent``."""

    shingle_words: int = 5
    percent: int = 80
    samples: int = 240
    sketch_words: int = 8

    def __post_init__(self) -> None:
        sizes = (self.shingle_words, self.samples, self.sketch_words)
        if not 0 < self.percent <= 100 or min(sizes) < 1:
            raise ValueError("percent must be from 1 to 100, and all sizes positive")

    @property
    def sketch_bits(self) -> int:
        return 64 * self.sketch_words

    @property
    def band_samples(self) -> int:
        """The largest LSH band width that meets the false negative target at the threshold."""

        def miss_probability(width: int) -> float:
            return (1 - (self.percent / 100) ** width) ** (self.samples // width)

        widths = range(1, self.samples + 1)
        return max(
            (width for width in widths if miss_probability(width) <= _MISS_PROBABILITY),
            default=1,
        )

    @property
    def lowest_estimate(self) -> float:
        """The lower confidence bound on the estimated similarity of a pair at the threshold."""
        threshold = self.percent / 100
        bits = self.sketch_bits
        flips = 2 * self.samples * (1 - threshold)
        minhash_var = threshold * (1 - threshold) / self.samples
        sketch_var = (bits / 4 * math.expm1(4 * flips / bits) - flips) / (
            2 * self.samples
        ) ** 2
        return threshold - _SKETCH_DEVIATIONS * math.sqrt(minhash_var + sketch_var)

    @property
    def max_differing_bits(self) -> int:
        """The largest Hamming distance whose :meth:`estimate` reaches :attr:`lowest_estimate`."""
        estimates = self.estimate(np.arange(self.sketch_bits + 1))
        return int(np.flatnonzero(estimates >= self.lowest_estimate)[-1])

    def estimate(self, hamming_distance: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from the Hamming distance between two sketches."""
        parity_bias = np.maximum(1 - 2 * hamming_distance / self.sketch_bits, 1e-300)
        return np.maximum(
            1 + self.sketch_bits / (4 * self.samples) * np.log(parity_bias), 0
        )

    def links(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the exact Jaccard similarity of two shingle sets meets the threshold."""
        merged = np.sort(np.concatenate((left, right)))
        intersection_size = np.count_nonzero(merged[1:] == merged[:-1])
        return 100 * intersection_size >= self.percent * (
            len(merged) - intersection_size
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct shingle hashes.

        A text with fewer than ``shingle_words`` words, but at least one, forms a single shingle.
        """
        hashes, rows = hash_lowercase_words(texts)
        shingles, shingle_starts = hash_ngrams(
            hashes, rows, tuple(range(self.shingle_words))
        )
        word_offsets = lengths_to_offsets(np.bincount(rows, minlength=len(texts)))
        shingle_offsets = np.searchsorted(shingle_starts, word_offsets)
        sets = []
        for row in range(len(texts)):
            start, end = word_offsets[row : row + 2]
            if 0 < end - start < self.shingle_words:
                row_shingles, _ = hash_ngrams(
                    hashes[start:end], rows[start:end], tuple(range(end - start))
                )
            else:
                row_shingles = np.sort(
                    shingles[shingle_offsets[row] : shingle_offsets[row + 1]]
                )
            sets.append(row_shingles[is_run_start(row_shingles)])
        return sets

    def minhashes(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return each set's MinHash signature, hashing every minimum with its sample ID."""
        sample_ids = np.arange(1, self.samples + 1, dtype=np.uint64)
        multipliers = mix64(sample_ids).astype(np.uint32)[:, None] | np.uint32(1)
        minima = np.full((len(sets), self.samples), np.iinfo(np.uint32).max, np.uint32)
        for row, shingles in zip(minima, sets):
            values = shingles.astype(np.uint32)
            for start in range(0, len(values), _SHINGLES_PER_CHUNK):
                permuted = multipliers * values[start : start + _SHINGLES_PER_CHUNK]
                np.minimum(row, permuted.min(axis=1), out=row)
        return mix64(sample_ids << np.uint64(32) | minima)

    def bands(self, minhashes: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per band for each signature."""
        width = self.band_samples
        truncated = minhashes[:, : self.samples // width * width]
        return truncated.reshape(len(truncated), -1, width).sum(axis=2).view(np.int64)

    def sketches(self, minhashes: np.ndarray) -> np.ndarray:
        """Return each signature's odd sketch, packed into 64-bit words."""
        n_rows, bits = len(minhashes), self.sketch_bits
        flips = (minhashes % np.uint64(bits)).view(np.int64) + bits * np.arange(n_rows)[
            :, None
        ]
        parities = np.bincount(flips.ravel(), minlength=n_rows * bits) & 1
        return np.packbits(parities.astype(bool)).view(np.int64).reshape(n_rows, -1)
