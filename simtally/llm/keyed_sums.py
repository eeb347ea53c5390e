"""Sum counts by key across a table of blocks and return to each block the totals for its keys.

Equivalent to a ``groupBy(key).sum()`` joined back to its input, for inputs with a million keys per
row. Keys are shuffled as arrays, and totals are returned in the same order without their keys, at a
fraction of the size and runtime of one row per key. Each block emits a key once, avoiding key skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from simtally.llm.arrays import TextBuffer, to_binary_array, iter_records, is_run_start

Contribution = Callable[[dict], tuple[np.ndarray, list[np.ndarray]]]
Derivation = Callable[[np.ndarray, np.ndarray], np.ndarray]

_KEY_BYTES = 8


def pack_ints(values: np.ndarray | list[np.ndarray]) -> bytes:
    """Split an integer array, or several of equal length, into byte planes and compress them."""
    ints = np.ascontiguousarray(values).astype("<u8", copy=False).reshape(-1, 1)
    byte_width = max(1, (int(ints.max(initial=0)).bit_length() + 7) // 8)
    planes = np.concatenate(
        [ints.view(np.uint8)[:, index] for index in range(byte_width)]
    )
    return bytes([byte_width]) + zstandard.compress(planes, 1)


def unpack_ints(data: bytes | None, num_rows: int | None = None) -> np.ndarray:
    """Decode :func:`pack_ints` output, into ``num_rows`` rows if given. Null decodes as empty."""
    data = data or pack_ints([])
    planes = np.frombuffer(zstandard.decompress(data[1:]), np.uint8).reshape(
        data[0], -1
    )
    int_bytes = np.zeros((planes.shape[1], 8), np.uint8)
    for index, plane in enumerate(planes):
        int_bytes[:, index] = plane
    return int_bytes.view("<i8").reshape((num_rows, -1) if num_rows else -1)


@dataclass(frozen=True)
class KeyedSums:
    """Sum-by-key aggregation over ``shards`` key ranges. No count or total may exceed ``largest``."""

    shards: int
    largest: int

    def of(
        self,
        blocks: DataFrame,
        count_fn: Contribution,
        derive_fn: Derivation | None = None,
    ) -> DataFrame:
        """Return one row per block that has keys: ``block, totals, owned, owned_totals``.

        ``count_fn`` maps a row of ``blocks`` to ascending, uniformly distributed 64-bit keys and
        their count arrays. ``totals`` packs the sums of each array across all blocks, followed by
        the values ``derive_fn`` computes from the keys and sums. Each key is *owned* by exactly one
        of the blocks that emit it; ``owned`` packs the ownership flags, and ``owned_totals`` sums
        the totals of the owned keys.
        """
        return (
            blocks.mapInArrow(
                lambda batches: self._send(batches, count_fn),
                "shard long, block long, keys binary, counts binary",
            )
            .groupBy("shard")
            .applyInArrow(
                lambda shard_rows: self._add_up(shard_rows, derive_fn),
                "shard long, block long, totals binary, owned binary",
            )
            .groupBy("block")
            .applyInArrow(
                lambda block_rows: self._receive(block_rows),
                "block long, totals binary, owned binary, owned_totals array<long>",
            )
        )

    @property
    def _dtype(self) -> type:
        return np.int32 if self.largest <= np.iinfo(np.int32).max else np.int64

    def _send(
        self, batches: Iterator[pa.RecordBatch], count_fn: Contribution
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_records(batches):
            keys, counts = count_fn(block)
            shard_ids = ((keys >> np.uint64(33)).view(np.int64) * self.shards) >> 31
            shard_starts = np.flatnonzero(is_run_start(shard_ids))
            offsets = np.append(shard_starts, len(keys))
            yield pa.record_batch(
                {
                    "shard": shard_ids[shard_starts],
                    "block": np.full(len(shard_starts), block["block"]),
                    "keys": to_binary_array(keys, offsets),
                    "counts": to_binary_array(
                        np.array(counts, self._dtype).T, offsets * len(counts)
                    ),
                }
            )

    def _add_up(self, shard_rows: pa.Table, derive_fn: Derivation | None) -> pa.Table:
        # Sort so that key ownership is independent of shuffle order, which can change on task retry.
        shard_rows = shard_rows.sort_by("block")
        key_buffer = TextBuffer.of(shard_rows["keys"].combine_chunks())
        keys = key_buffer.data.view(np.uint64)
        counts = _concat_binary_column(shard_rows, "counts", self._dtype).reshape(
            len(keys), -1
        )

        order = np.argsort(keys)
        is_first = is_run_start(keys[order])
        run_starts = np.flatnonzero(is_first)
        ranks = np.empty(len(keys), np.int64)
        ranks[order] = np.cumsum(is_first) - 1
        sums = np.add.reduceat(counts.take(order, axis=0), run_starts)
        if derive_fn:
            sums = np.column_stack((sums, derive_fn(keys[order[run_starts]], sums.T)))

        # Assign each key to the first block that emits it at or after a key-derived offset, which
        # balances ownership across blocks.
        distance = (np.arange(len(keys)) - keys.view(np.int64) % len(keys)) % len(keys)
        is_owned = distance == np.minimum.reduceat(distance[order], run_starts)[ranks]
        totals = sums.astype(self._dtype).take(ranks, axis=0)
        offsets = key_buffer.offsets // _KEY_BYTES
        return pa.table(
            {
                "shard": shard_rows["shard"],
                "block": shard_rows["block"],
                "totals": to_binary_array(totals, offsets * totals.shape[1]),
                "owned": to_binary_array(is_owned, offsets),
            }
        )

    def _receive(self, block_rows: pa.Table) -> pa.Table:
        block_rows = block_rows.sort_by("shard")
        is_owned = _concat_binary_column(block_rows, "owned", np.bool_)
        totals = (
            _concat_binary_column(block_rows, "totals", self._dtype)
            .reshape(len(is_owned), -1)
            .T
        )
        return pa.table(
            {
                "block": block_rows["block"][:1],
                "totals": [pack_ints(totals)],
                "owned": [pack_ints(is_owned)],
                "owned_totals": [totals[:, is_owned].sum(axis=1, dtype=np.int64)],
            }
        )


def grand_totals(sums: DataFrame, num_totals: int) -> list[int]:
    """Sum the totals in a :meth:`KeyedSums.of` result over all distinct keys."""
    row = sums.agg(
        *(F.sum(col("owned_totals")[index]) for index in range(num_totals))
    ).first()
    return [total or 0 for total in row]


def _concat_binary_column(table: pa.Table, column_name: str, dtype: type) -> np.ndarray:
    return TextBuffer.of(table[column_name].combine_chunks()).data.view(dtype)
