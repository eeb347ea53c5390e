"""A counting quotient filter over 64-bit fingerprints, built and read in bulk.

The layout follows Pandey et al., "A General-Purpose Counting Filter" (2017). The leading bits of a
fingerprint (the quotient) index its home slot, and only the remainder is stored. Remainders with
the same quotient form a sorted run that starts at the home slot or right after the previous run.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from simtally.llm.arrays import lengths_to_offsets, is_run_start, segment_positions

_HEADER = "<BQ"
_MAX_LOAD = 0.95


@dataclass(frozen=True)
class CountingQuotientFilter:
    """A multiset of fingerprints. Full remainders are stored, so merging is lossless.

    ``occupieds`` marks the home slots that have a run and ``runends`` the last slot of each run. A
    remainder that occurs more than once is followed by a slot with its count, marked in
    ``counters``.
    """

    quotient_bits: int
    occupieds: np.ndarray
    runends: np.ndarray
    counters: np.ndarray
    slots: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray) -> CountingQuotientFilter:
        """Build a filter that counts the given unsigned fingerprints."""
        return cls._of_sorted(*np.unique(fingerprints, return_counts=True))

    @classmethod
    def merge(cls, filters: Iterable[CountingQuotientFilter]) -> CountingQuotientFilter:
        """Merge filters of any size, summing the counts for each fingerprint."""
        fingerprints, counts = map(
            np.concatenate, zip(*(cqf.items() for cqf in filters))
        )
        # Each filter's items are already sorted, so the stable sort only has to merge the runs.
        order = np.argsort(fingerprints, kind="stable")
        starts = np.flatnonzero(is_run_start(fingerprints[order]))
        return cls._of_sorted(
            fingerprints[order[starts]], np.add.reduceat(counts[order], starts)
        )

    @classmethod
    def _of_sorted(
        cls, fingerprints: np.ndarray, counts: np.ndarray
    ) -> CountingQuotientFilter:
        has_counter = counts > 1
        packed_offsets = lengths_to_offsets(1 + has_counter)
        quotient_bits = max(int(packed_offsets[-1] / _MAX_LOAD).bit_length(), 1)
        remainder_bits = 64 - quotient_bits
        quotients = (fingerprints >> np.uint64(remainder_bits)).astype(np.int64)
        positions = (
            np.maximum.accumulate(quotients - packed_offsets[:-1]) + packed_offsets[:-1]
        )

        size = max(1 << quotient_bits, int(positions.max(initial=0)) + 2)
        (occupieds, runends, counters), slots = np.zeros((3, size), bool), np.zeros(
            size, np.uint64
        )
        slots[positions] = fingerprints & np.uint64((1 << remainder_bits) - 1)
        slots[positions[has_counter] + 1] = counts[has_counter]
        counters[positions[has_counter] + 1] = True
        occupieds[quotients] = True
        runends[(positions + has_counter)[np.roll(is_run_start(quotients), -1)]] = True
        return cls(quotient_bits, occupieds, runends, counters, slots)

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the fingerprints in ascending order, and their counts."""
        home_slots = np.flatnonzero(self.occupieds)
        ends = np.flatnonzero(self.runends) + 1
        starts = np.maximum(home_slots, np.concatenate(([0], ends))[:-1])
        used_slots = np.repeat(starts, ends - starts) + segment_positions(ends - starts)
        quotients = np.repeat(home_slots, ends - starts).astype(np.uint64)
        is_counter = self.counters[used_slots]
        values = self.slots[used_slots]
        counts = np.where(np.roll(is_counter, -1), np.roll(values, -1), 1).astype(
            np.int64
        )
        fingerprints = quotients << np.uint64(64 - self.quotient_bits) | values
        return fingerprints[~is_counter], counts[~is_counter]

    def to_bytes(self) -> bytes:
        """Serialize the filter using three flag bits and one byte-aligned remainder per slot."""
        flags = np.packbits([self.occupieds, self.runends, self.counters])
        slots = self.slots.astype("<u8").view(np.uint8).reshape(-1, 8)
        header = struct.pack(_HEADER, self.quotient_bits, len(slots))
        return (
            header
            + slots[:, : _slot_bytes(self.quotient_bits)].tobytes()
            + flags.tobytes()
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> CountingQuotientFilter:
        quotient_bits, size = struct.unpack_from(_HEADER, data)
        width = _slot_bytes(quotient_bits)
        body = np.frombuffer(data, np.uint8, offset=struct.calcsize(_HEADER))
        slots = np.zeros((size, 8), np.uint8)
        slots[:, :width] = body[: size * width].reshape(size, width)
        flags = (
            np.unpackbits(body[size * width :], count=3 * size)
            .reshape(3, size)
            .view(bool)
        )
        return cls(quotient_bits, *flags, slots.view("<u8").ravel())


def _slot_bytes(quotient_bits: int) -> int:
    return 8 - quotient_bits // 8
