"""Fault-tolerant Parquet tables with atomic, idempotent batch writes.

Plain Parquet has no transactions, so each batch is written to its own folder and committed with a
marker file. An interrupted write is invisible to readers and is overwritten by the next attempt,
and a replayed batch is stored only once. Each table supports one writer at a time.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, date_from_unix_date, lit, unix_date
from pyspark.sql.types import StructType

from simtally.functions.dates import month_start
from simtally.operators.joins import split_by_keys
from simtally.sources.files import find_files, replace_table, write_text

_BATCH_MARKER_PREFIX = "_BATCH_"


class BatchTable:
    """A table of committed batches."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = partition_by

    def batches(self) -> dict[int, str]:
        """Return a mapping of committed batch IDs to folder names, in ascending ID order."""
        markers = find_files(self.spark, self.folder, f"part=*/{_BATCH_MARKER_PREFIX}*")
        commits = (path.split("/")[-2:] for path in markers)
        return dict(
            sorted(
                (int(marker.removeprefix(_BATCH_MARKER_PREFIX)), part)
                for part, marker in commits
            )
        )

    def last_batch(self) -> int:
        """Return the latest committed batch ID, or -1 if there is none."""
        return max(self.batches(), default=-1)

    def write(self, rows: DataFrame, batch_id: int, needed_from: int = 0) -> None:
        """Commit ``rows`` as a batch, unless that batch is already committed.

        Reuses the folder of an interrupted write or a batch before ``needed_from`` when possible.
        """
        committed = self.batches()
        if batch_id in committed:
            # A stateful stream saves its state only when the batch is computed.
            rows.write.format("noop").mode("overwrite").save()
            return
        folders = {
            path.split("/")[-1]
            for path in find_files(self.spark, self.folder, "part=*")
        }
        in_use = {
            part
            for committed_id, part in committed.items()
            if committed_id >= needed_from
        }
        part = min(folders - in_use, default=f"part={batch_id}")
        replace_table(rows.to(self.schema), f"{self.folder}/{part}", *self.partition_by)
        write_text(
            self.spark, f"{self.folder}/{part}/{_BATCH_MARKER_PREFIX}{batch_id}", ""
        )

    def read(self, first: int = 0, last: int | None = None) -> DataFrame:
        """Read committed batches from ``first`` to ``last`` inclusive. Defaults to all batches."""
        paths = [
            f"{self.folder}/{part}"
            for batch_id, part in self.batches().items()
            if batch_id >= first and (last is None or batch_id <= last)
        ]
        if not paths:
            return self.spark.createDataFrame([], self.schema).limit(0)
        df = (
            self.spark.read.schema(self.schema)
            .option("basePath", self.folder)
            .parquet(*paths)
        )
        return df.select(*self.schema.names)


def prune_to_dates(df: DataFrame, date_column: str, days: DataFrame) -> DataFrame:
    """Prune a table partitioned by the ``month_start`` of ``date_column`` to the dates in ``days``.

    Partitions for other months are not read, and row groups outside the date range are skipped.
    """
    bounds = (unix_date(agg_func(days[0])) for agg_func in (F.min, F.max))
    months, *bounds = days.agg(
        collect_set(month_start(days[0]).cast("string")), *bounds
    ).first()
    in_range = col(date_column).between(
        *(date_from_unix_date(lit(day)) for day in bounds)
    )
    return df.filter(col("month_start").cast("string").isin(months) & in_range)


class SnapshotTable:
    """A table replaced by each batch. Readers see the old version until the new one commits."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType | str):
        self._versions = BatchTable(spark, folder, schema)

    def last_batch(self) -> int:
        """Return the batch ID of the current version, or -1 if there is none."""
        return self._versions.last_batch()

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Commit ``rows`` as the current version. They may be derived from the previous version."""
        self._versions.write(rows, batch_id, needed_from=self.last_batch())

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Read the current version, or version ``batch_id`` if it is one of the latest two."""
        version = self.last_batch() if batch_id is None else batch_id
        return self._versions.read(version, version)


class UpsertTable:
    """A keyed merge-on-read table whose upsert cost scales with batch size, not table size.

    ``merge`` maps each non-key column to an aggregate over the rows of a key. Aggregates must be
    associative and commutative, like sum or max. Batches are appended on write and merged on read.
    Every ``compact_every`` batches, they are compacted into a base table and their folders are
    reused. List the most selective of the ``keys`` first: base rows that match no pending batch on
    that key are passed through without a shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        keys: Sequence[str],
        merge: Mapping[str, Column],
        compact_every: int = 16,
    ):
        self._keys = keys
        self._aggregates = [aggregate.alias(name) for name, aggregate in merge.items()]
        self._compact_every = compact_every
        self._base = SnapshotTable(spark, f"{folder}/base", schema)
        self._changes = BatchTable(spark, f"{folder}/changes", schema)

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert a batch into the table, unless it is already committed."""
        base_batch_id = self._base.last_batch()
        # Retain compacted batches for one more cycle so in-flight reads can finish.
        self._changes.write(
            self._merge(rows), batch_id, base_batch_id + 1 - self._compact_every
        )
        if batch_id - base_batch_id >= self._compact_every:
            self._base.write(self.read(), batch_id)

    def read(self) -> DataFrame:
        """Return the merged table, with one row per key."""
        base_batch_id = self._base.last_batch()
        pending_ids = [
            batch_id for batch_id in self._changes.batches() if batch_id > base_batch_id
        ]
        if not pending_ids:
            return self._base.read(base_batch_id)
        changes = self._changes.read(pending_ids[0], pending_ids[-1])
        if base_batch_id < 0:
            return changes if len(pending_ids) == 1 else self._merge(changes)
        matched_df, unmatched_df = split_by_keys(
            self._base.read(base_batch_id), changes, self._keys[0]
        )
        return unmatched_df.union(self._merge(matched_df.union(changes)))

    def _merge(self, rows: DataFrame) -> DataFrame:
        return (
            rows.groupBy(*self._keys)
            .agg(*self._aggregates)
            .select(self._changes.schema.names)
        )
