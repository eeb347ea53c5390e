"""Burrows-Wheeler transform (BWT), LCP array and suffix array for a collection of short strings.

The arrays are built column by column, as in Bauer, Cox, Rosone and Sciortino, "Lightweight LCP
Construction for Next-Generation Sequencing Datasets" (2012). Step ``j`` inserts every string's
suffix of ``j`` symbols. Its position is derived from the string's previous insertion by the
last-to-first (LF) mapping, so suffixes are never compared. Between steps, the three arrays are
stored in files that are only read and written sequentially.

Each step rewrites the arrays, so the cost per symbol grows with string length. Using 8-byte symbols
reduces the work by a factor of 64; longest common prefix (LCP) lengths are still reported in bytes.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

from simtally.llm.arrays import lengths_to_offsets

SYMBOL_BYTES = 8
_END_MARKER = 0
_POSITION_BITS = 32
_BYTE_LIMITS = np.array([1 << 8 * width for width in range(SYMBOL_BYTES)], np.uint64)


@dataclass(frozen=True)
class CollectionIndex:
    """An index with one entry per non-empty suffix, in sorted order.

    ``suffixes`` is its offset in the concatenated symbols, ``bwt`` the preceding symbol (0 at the
    start of a string), and ``lcp`` the byte length of its common prefix with the previous entry.
    """

    suffixes: np.ndarray
    bwt: np.ndarray
    lcp: np.ndarray


class _DoubleBufferedArray:
    """An array backed by two files that swap roles on every write."""

    def __init__(self, files: list[BinaryIO], values: np.ndarray) -> None:
        self._files, self._dtype = files, values.dtype
        self.write(values)

    def write(self, values: np.ndarray) -> None:
        self._files.reverse()
        self._files[0].seek(0)
        self._files[0].write(values)
        self._length = len(values)

    def read(self) -> np.ndarray:
        values = np.empty(self._length, self._dtype)
        self._files[0].seek(0)
        self._files[0].readinto(values)
        return values

    def merged(
        self, is_old: np.ndarray, positions: np.ndarray, new_values: np.ndarray | int
    ) -> np.ndarray:
        """Return an array with the stored values at ``is_old`` and new values at ``positions``."""
        values = np.empty(len(is_old), self._dtype)
        values[is_old], values[positions] = self.read(), new_values
        return values


def build_index(
    symbols: np.ndarray, lengths: np.ndarray, open_file: Callable[[], BinaryIO]
) -> CollectionIndex:
    """Index concatenated strings of unsigned 64-bit symbols. All strings must be non-empty."""
    alphabet, codes = np.unique(symbols, return_inverse=True)
    alphabet = np.insert(alphabet, _END_MARKER, 0)
    codes = codes.astype(np.uint32) + 1
    offsets = lengths_to_offsets(lengths)
    num_strings = len(lengths)

    with ExitStack() as stack:

        def store_array(values: np.ndarray) -> _DoubleBufferedArray:
            return _DoubleBufferedArray(
                [stack.enter_context(open_file()) for _ in range(2)], values
            )

        # The empty suffixes sort first, in input order.
        positions, starts, cursors = np.arange(num_strings), offsets[:-1], offsets[1:]
        bwt = store_array(codes[cursors - 1])
        suffixes = store_array(cursors.astype(np.uint32))
        lcp = store_array(
            np.zeros(num_strings, np.min_scalar_type(SYMBOL_BYTES * int(lengths.max())))
        )

        while len(cursors):
            cursors = cursors - 1
            first_column = _first_column(bwt.read())
            ranks = np.searchsorted(
                first_column, _pack_occurrences(codes[cursors], positions)
            )
            positions = num_strings + ranks
            is_old = np.ones(num_strings + len(first_column), bool)
            is_old[positions] = False

            # Each insertion updates the LCP of the inserted entry and of its successor.
            changed_ranks = np.flatnonzero(
                ~is_old[num_strings:] | ~is_old[num_strings - 1 : -1]
            )
            new_lcp = lcp.merged(is_old, positions, 0)
            new_lcp[num_strings + changed_ranks] = _compute_lcp(
                changed_ranks, first_column, lcp.read(), alphabet
            )
            lcp.write(new_lcp)

            is_active = cursors > starts
            prev_codes = np.where(is_active, codes[cursors - 1], _END_MARKER)
            bwt.write(bwt.merged(is_old, positions, prev_codes))
            suffixes.write(suffixes.merged(is_old, positions, cursors))
            positions, starts, cursors = (
                positions[is_active],
                starts[is_active],
                cursors[is_active],
            )

        return CollectionIndex(
            suffixes.read()[num_strings:].astype(np.int64),
            alphabet[bwt.read()[num_strings:]],
            lcp.read()[num_strings:].astype(np.int64),
        )


def _pack_occurrences(codes: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return codes.astype(np.int64) << _POSITION_BITS | positions


def _first_column(bwt: np.ndarray) -> np.ndarray:
    """Return the BWT's sorted (symbol, position) pairs; entry ``k`` starts the ``k``-th suffix."""
    occurrences = np.sort(_pack_occurrences(bwt, np.arange(len(bwt))))
    return occurrences[np.count_nonzero(bwt == _END_MARKER) :]


def _compute_lcp(
    ranks: np.ndarray,
    first_column: np.ndarray,
    old_lcp: np.ndarray,
    alphabet: np.ndarray,
) -> np.ndarray:
    """Return each suffix's LCP with its predecessor, in bytes, for the given ascending ranks."""
    code, position = np.divmod(first_column[ranks], 1 << _POSITION_BITS)
    prev_code, prev_position = np.divmod(first_column[ranks - 1], 1 << _POSITION_BITS)
    unmatched_bytes = np.searchsorted(
        _BYTE_LIMITS, alphabet[code] ^ alphabet[prev_code], "right"
    )
    lcp = np.where(ranks > 0, SYMBOL_BYTES - unmatched_bytes, 0)

    # If the first symbols match, add the range minimum of the old LCP between the remaining suffixes.
    # Processing the ranges in descending order keeps reduceat from scanning the gaps between them.
    matches = np.flatnonzero(lcp == SYMBOL_BYTES)
    matches = matches[np.argsort(-prev_position[matches])]
    bounds = np.column_stack((prev_position[matches], position[matches])).ravel() + 1
    lcp[matches] += np.minimum.reduceat(np.pad(old_lcp, (0, 1)), bounds)[::2]
    return lcp
