"""Skew-aware joins on SIM ids that minimize shuffling.

Default and invalid ids can account for a third of a table. Adaptive query execution cannot fix
this skew: it cannot split the right side of a left join, or a join whose other side is an aggregate.
:func:`plan_salting` detects hot keys, and :class:`SaltingPlan` distributes their rows across tasks.
:func:`prefilter_by_ids` drops rows of a large table that cannot match before the shuffle.
:func:`ensure_shuffle_partitions` scales the partition count with the size of a lookup.
These optimizations affect only the execution plan, never the join result.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    when,
    xxhash64,
)

from simtally.operators.frames import with_pushdown_barrier, union_all
from simtally.session import get_shuffle_partitions
from simtally.sources.files import materialize_with_conf

_CELL_COLUMN = "join_cell"

# Each default can be overridden with the session setting ``spark.simtally.join.<name>``.
_DEFAULTS = {
    # Maximum number of ids to broadcast, as 8-byte hashes, to prefilter the other side of a join.
    # Larger sets use a Bloom filter of at most this many 8-byte words.
    "broadcastIds": 4_000_000,
    # Fraction of rows sampled to estimate key frequencies.
    "sampleFraction": 0.01,
    # A key is salted if it would produce more than this many joined rows in one task.
    "rowsPerTask": 100_000,
    # Target ids per shuffle partition in a lookup, even if that exceeds the session's partition count.
    "idsPerTask": 250_000,
}
# Keys outside the top thousand each account for under 0.1% of the work and are not salted.
_MAX_SPLIT_KEYS = 1000
_CELLS_PER_PARTITION = 4
# Rows that are only counted are pre-aggregated if their key fills this fraction of a task.
_PREAGGREGATE_SHARE = 0.01
# Each key sets one bit per word in a single Bloom filter block. The false positive rate is about
# 1 in 300 at the maximum bits per key, and 1 in 6 at the minimum.
_WORDS_PER_BLOCK = 4
_BITS_PER_BLOCK = 64 * _WORDS_PER_BLOCK
_MOST_BITS_PER_KEY, _LEAST_BITS_PER_KEY = 16, 4
_NULL_KEY = ""
_LEFT, _RIGHT = 0, 1


def _get_join_setting(spark: SparkSession, name: str) -> float:
    return float(spark.conf.get(f"spark.simtally.join.{name}", str(_DEFAULTS[name])))


def can_broadcast_keys(spark: SparkSession, key_count: int) -> bool:
    """Return whether ``key_count`` is within the broadcast limit."""
    return key_count <= _get_join_setting(spark, "broadcastIds")


def _bloom_filter_block_count(spark: SparkSession, key_count: int) -> int:
    """Return the Bloom filter size in blocks, or 0 if a useful one is too large to broadcast."""
    max_blocks = int(_get_join_setting(spark, "broadcastIds")) // _WORDS_PER_BLOCK
    if key_count * _LEAST_BITS_PER_KEY > max_blocks * _BITS_PER_BLOCK:
        return 0
    return min(max_blocks, math.ceil(key_count * _MOST_BITS_PER_KEY / _BITS_PER_BLOCK))


def can_split_by_keys(spark: SparkSession, key_count: int) -> bool:
    """Return whether :func:`split_by_keys` can filter on ``key_count`` keys."""
    return (
        can_broadcast_keys(spark, key_count)
        or _bloom_filter_block_count(spark, key_count) > 0
    )


def split_by_keys(
    df: DataFrame, keys_df: DataFrame, key: str, key_count: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match ``keys_df`` and rows that cannot.

    If ``keys_df`` is small, its hashed keys are broadcast to filter the scan. Larger key sets use
    a Bloom filter, which admits some false positives. If that is also too large, every row is a
    candidate and filtering is left to the downstream shuffle. Pass ``key_count`` if the row count
    of ``keys_df`` is already known.
    """
    spark = df.sparkSession
    key_count = keys_df.count() if key_count is None else key_count
    if not can_split_by_keys(spark, key_count):
        return df, df.filter(lit(False))
    if not can_broadcast_keys(spark, key_count):
        return _split_by_bloom_filter(
            df, keys_df, key, _bloom_filter_block_count(spark, key_count)
        )
    hashes = broadcast(keys_df.select(xxhash64(key).alias("wanted_hash")))
    hash_matches = xxhash64(key) == col("wanted_hash")
    return df.join(hashes, hash_matches, "left_semi"), df.join(
        hashes, hash_matches, "left_anti"
    )


def _split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str, num_blocks: int
) -> tuple[DataFrame, DataFrame]:
    """Implement :func:`split_by_keys` with a Bloom filter stored as one row per block."""
    key_hash = col("key_hash")
    one = lit(1).cast("long")
    block = shiftrightunsigned(key_hash, 6 * _WORDS_PER_BLOCK) % num_blocks
    bit_masks = {
        f"wanted_bits_{word}": call_function(
            "shiftleft", one, shiftright(key_hash, 6 * word).bitwiseAND(63).cast("int")
        )
        for word in range(_WORDS_PER_BLOCK)
    }
    bloom_filter = broadcast(
        keys_df.select(xxhash64(key).alias("key_hash"))
        .groupBy(block.alias("wanted_block"))
        .agg(*(bit_or(mask).alias(name) for name, mask in bit_masks.items()))
    )
    might_contain = block == col("wanted_block")
    for name, mask in bit_masks.items():
        might_contain &= col(name).bitwiseAND(mask) != 0
    hashed_df = with_pushdown_barrier(df, "key_hash", xxhash64(key))
    return (
        hashed_df.join(bloom_filter, might_contain, "left_semi").drop("key_hash"),
        hashed_df.join(bloom_filter, might_contain, "left_anti").drop("key_hash"),
    )


def prefilter_by_ids(
    df: DataFrame, ids_df: DataFrame, id_count: int | None = None
) -> DataFrame:
    """Keep rows whose id may be in ``ids_df``. A monthly feed matches very little of a master."""
    return split_by_keys(df, ids_df, "sim_no", id_count)[0]


def ensure_shuffle_partitions(lookup_result: DataFrame, id_count: int) -> DataFrame:
    """Ensure that a lookup of ``id_count`` ids runs with enough shuffle partitions.

    If the session has too few, ``lookup_result`` is eagerly materialized with more. Repartitioning
    is no substitute: before an aggregate, it sends every row of a hot id to one task without
    partial aggregation.
    """
    spark = lookup_result.sparkSession
    num_partitions = math.ceil(id_count / _get_join_setting(spark, "idsPerTask"))
    if num_partitions <= get_shuffle_partitions(spark):
        return lookup_result
    return materialize_with_conf(
        lookup_result,
        {
            "spark.sql.shuffle.partitions": str(num_partitions),
            # Spark coalesces partitions by compressed size, but ids are much larger in memory.
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    )


def _join_key_string(columns: Sequence[str]) -> Column:
    """Build a space-delimited join key. Markets, dates and cleaned ids never contain spaces."""
    parts = (part for name in columns for part in (col(name).cast("string"), lit(" ")))
    return coalesce(concat(*parts), lit(_NULL_KEY))


@dataclass(frozen=True)
class SaltingPlan:
    """Salting strategy for the hot keys of an equi-join.

    Each hot key has a grid of ``(left buckets, right buckets)``. A left row is assigned to one grid
    row and replicated across its columns; a right row is assigned to one grid column and replicated
    across its rows. Every pair therefore matches in exactly one cell, whose number is added to the
    shuffle key as the salt. All other keys use salt 0.

    ``multiplies`` indicates that some hot key has many right rows, so the join fans out.
    ``left_rows`` is the exact row count of the left side at planning time, if it was counted.
    """

    on: Sequence[str]
    grids: Mapping[str, tuple[int, int]] = field(default_factory=dict)
    multiplies: bool = False
    left_rows: int = 0

    def join(self, left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
        """Perform an ``inner`` or ``left`` join, salting the hot keys.

        For the keys in ``left``, ``right`` must still contain the rows it had at planning time.
        """
        if how not in ("inner", "left"):
            raise ValueError(f"Only inner and left joins can be spread, not {how}")
        if not self.grids:
            return left.join(right, list(self.on), how)
        keys = self.join_keys()
        salted_left = self.left(left)
        if self.multiplies:
            # A small input fans out to many rows, so Spark must not coalesce these partitions.
            salted_left = salted_left.repartition(
                get_shuffle_partitions(left.sparkSession), *keys
            )
        joined = salted_left.join(
            self.right(right).withColumn("matched", lit(True)), keys, how
        )
        # Keys split on the right are known to have right rows, so drop their unmatched replicas.
        replicated_keys = [
            key for key, (_, right_buckets) in self.grids.items() if right_buckets > 1
        ]
        if replicated_keys:
            joined = joined.filter(
                col("matched").isNotNull()
                | ~_join_key_string(self.on).isin(replicated_keys)
            )
        return joined.drop(_CELL_COLUMN, "matched")

    def join_keys(self, on: Sequence[str] | None = None) -> list[str]:
        """Return the join columns for the outputs of :meth:`left` and :meth:`right`."""
        return [*(on or self.on), *([_CELL_COLUMN] if self.grids else [])]

    def left(self, df: DataFrame, on: Sequence[str] | None = None) -> DataFrame:
        """Salt the left side. Pass ``on`` if its key columns are named differently."""
        if not self.grids:
            return df
        key = _join_key_string(on or self.on)
        width = self._slices(key, _RIGHT)
        first_salt = self._slice_of(df, key, _LEFT) * width
        return self._with_cells(df, key, sequence(first_salt, first_salt + width - 1))

    def right(self, df: DataFrame) -> DataFrame:
        """Salt the right side."""
        if not self.grids:
            return df
        key = _join_key_string(self.on)
        height = self._slices(key, _LEFT)
        width = self._slices(key, _RIGHT)
        first_salt = self._slice_of(df, key, _RIGHT)
        return self._with_cells(
            df, key, sequence(first_salt, height * width - 1, width)
        )

    def is_heavy(self) -> Column:
        """Return a predicate that matches rows with a hot key."""
        return _join_key_string(self.on).isin(list(self.grids))

    def _slices(self, key: Column, side: int) -> Column:
        bucket_counts = [grid[side] for grid in self.grids.values()]
        return map_from_arrays(lit(list(self.grids)), lit(bucket_counts))[key]

    def _slice_of(self, df: DataFrame, key: Column, side: int) -> Column:
        if all(grid[side] == 1 for grid in self.grids.values()):
            return lit(0)
        # Avoid random salts: a retried task must assign every row to the same bucket. Hashing the
        # partition id spreads exact duplicates across buckets.
        return pmod(F.hash(spark_partition_id(), *df.columns), self._slices(key, side))

    def _with_cells(self, df: DataFrame, key: Column, salts: Column) -> DataFrame:
        is_hot = key.isin(list(self.grids))
        return df.withColumn(
            _CELL_COLUMN, explode(when(is_hot, salts).otherwise(lit([0])))
        )


def plan_salting(
    on: Sequence[str],
    left: DataFrame,
    right: DataFrame | None = None,
    task_share: float = 1.0,
    count_left: bool = True,
) -> SaltingPlan:
    """Plan salting for keys estimated to exceed ``task_share`` of the per-task row limit.

    A single job samples the keys and, if ``count_left`` is set, counts ``left``. Pass the plain
    scans underlying the join inputs. Omit ``right`` if it has been reduced to a few rows per key.
    """
    spark = left.sparkSession
    is_left = col("is_left")
    key = col("key")
    fraction = _get_join_setting(spark, "sampleFraction")
    rows_per_task = max(_get_join_setting(spark, "rowsPerTask") * task_share, 1)
    samples = [
        df.sample(fraction, seed=0).select(
            _join_key_string(on).alias("key"), lit(is_left_side).alias("is_left")
        )
        for df, is_left_side in ((left, True), (right, False))
        if df is not None
    ]
    # The empty projection is counted from file footers and ends up in the null-key group.
    key_stats = (
        union_all([*samples, left.select()] if count_left else samples)
        .filter(key.isNull() | is_left | (key != _NULL_KEY))
        .groupBy(key)
        .agg(
            count("*").alias("rows"),
            greatest(count_if(is_left) / fraction, lit(1)).alias("left_rows"),
            greatest(count_if(~is_left) / fraction, lit(1)).alias("right_rows"),
        )
        .withColumn("pairs", col("left_rows") * col("right_rows"))
        .filter(key.isNull() | (col("pairs") > rows_per_task))
        .orderBy(key.isNotNull(), desc("pairs"), key)
        .take(_MAX_SPLIT_KEYS + 1)
    )
    hot_key_stats = [row for row in key_stats if row.key is not None]
    max_cells = _CELLS_PER_PARTITION * get_shuffle_partitions(spark)
    grids = {
        row.key: _choose_grid_shape(
            row.left_rows, row.right_rows, min(row.pairs / rows_per_task, max_cells)
        )
        for row in hot_key_stats
    }
    left_rows = sum(row.rows for row in key_stats if row.key is None)
    return SaltingPlan(
        on, grids, any(row.right_rows > 1 for row in hot_key_stats), left_rows
    )


def sum_counts(df: DataFrame, count_cols: Sequence[str]) -> DataFrame:
    """Sum ``count_cols``, grouping by all other columns."""
    keys = [name for name in df.columns if name not in count_cols]
    return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in count_cols))


def find_hot_keys(df: DataFrame, key: str) -> SaltingPlan:
    """Find keys frequent enough to benefit from aggregation before a shuffle."""
    return plan_salting([key], df, task_share=_PREAGGREGATE_SHARE, count_left=False)


def pre_aggregate_hot_keys(
    df: DataFrame, key: str, count_cols: Sequence[str]
) -> DataFrame:
    """Apply :func:`sum_counts` to hot keys only, so rows that would not shrink skip the shuffle."""
    salting_plan = find_hot_keys(df, key)
    if not salting_plan.grids:
        return df
    df = with_pushdown_barrier(df, key, col(key))
    is_hot = salting_plan.is_heavy()
    return df.filter(~is_hot).unionByName(sum_counts(df.filter(is_hot), count_cols))


def skew_aware_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a lookup table with one or a few rows per key."""
    return plan_salting([key], df).join(df, lookup_df, how)


def _choose_grid_shape(
    left_rows: float, right_rows: float, num_cells: float
) -> tuple[int, int]:
    """Choose a grid of about ``num_cells`` cells, keeping cells square to minimize replication."""
    height = math.ceil(
        min(math.sqrt(num_cells * left_rows / right_rows), num_cells, left_rows)
    )
    return height, math.ceil(min(num_cells / height, right_rows))
