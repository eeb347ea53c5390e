"""Find runs in ordered data (gaps and islands) without sorting a large group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    getbit,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    sequence,
    struct,
    when,
)

from simtally.operators.joins import plan_salting


def _find_run_candidates(
    df: DataFrame, keys: Sequence[str], number_col: str, min_length: int
) -> DataFrame:
    """Deduplicate the numbers and prune most of those too isolated to be in a run.

    Numbers are packed into 64-bit bitmaps. A bitmap with fewer than ``min_length`` bits set and
    neither boundary bit set cannot be part of a run. This prunes nearly all of them before sorting.
    """
    bit_index = pmod(number_col, lit(64)).cast("int")
    bitmap = col("bits")
    return (
        df.groupBy(*keys, (col(number_col) - bit_index).alias("word"))
        .agg(
            bit_or(call_function("shiftleft", lit(1).cast("long"), bit_index)).alias(
                "bits"
            )
        )
        .filter(
            (bit_count(bitmap) >= min_length)
            | (bitmap.bitwiseAND(1) == 1)
            | (bitmap < 0)
        )
        .withColumn("bit", explode(sequence(lit(0), lit(63))))
        .filter(getbit(bitmap, "bit") == 1)
        .select(*keys, (col("word") + col("bit")).alias(number_col))
    )


def find_consecutive_runs(
    df: DataFrame,
    keys: Sequence[str],
    number_col: str,
    min_length: int,
    block_size: int = 100_000,
) -> DataFrame:
    """Return maximal runs of consecutive numbers per key as ``first``, ``last`` and ``length``.

    Numbers are partitioned into blocks, and runs are found within each block. Only runs that touch
    a block boundary can span blocks, so only those few are then merged per key.
    """
    block, offset = col("block"), col("offset")
    candidates = (
        _find_run_candidates(df, keys, number_col, min_length)
        .withColumn("offset", pmod(number_col, lit(block_size)))
        .withColumn("block", col(number_col) - offset)
    )

    # Consecutive numbers increase with their rank, so offset - rank is constant within a run.
    rank = row_number().over(Window.partitionBy(block, *keys).orderBy(offset))
    block_runs = (
        candidates.withColumn("piece", offset - rank)
        .groupBy(*keys, block, "piece")
        .agg(
            (block + F.min(offset)).alias("first"),
            count("*").alias("length"),
            ((F.min(offset) == 0) | (F.max(offset) == block_size - 1)).alias("at_edge"),
        )
        .filter(col("at_edge") | (col("length") >= min_length))
        .withColumn("block", when(~col("at_edge"), block))
    )

    cumulative_length = F.sum("length").over(
        Window.partitionBy(*keys, block).orderBy("first")
    )
    return (
        block_runs.withColumn("run", col("first") + col("length") - cumulative_length)
        .groupBy(*keys, block, "run")
        .agg(F.min("first").alias("first"), F.sum("length").alias("length"))
        .filter(col("length") >= min_length)
        .select(
            *keys, "first", (col("first") + col("length") - 1).alias("last"), "length"
        )
    )


def build_value_versions(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    block_size: int = 100_000,
) -> DataFrame:
    """Build SCD Type 2 history: one row per key and run of equal values, using null-safe equality.

    ``order`` is an integer column that is unique per key. The result has ``version_no``, ``value``,
    ``valid_from`` and ``valid_to`` (the start of the next version). Regular keys use one window
    partition each. Hot keys are processed in blocks of ``block_size`` consecutive ``order`` values.
    """
    df = df.select(*keys, col(order).alias("valid_from"), struct(value).alias("state"))
    salting_plan = plan_salting(keys, df)
    if salting_plan.grids:
        versions = _versions(df.filter(~salting_plan.is_heavy()), keys).unionByName(
            _build_versions_by_block(
                df.filter(salting_plan.is_heavy()), keys, block_size
            )
        )
    else:
        versions = _versions(df, keys)
    return versions.select(
        *keys, "version_no", f"state.{value}", "valid_from", "valid_to"
    )


def _versions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("valid_from")
    return (
        df.withColumn("before", lag("state").over(window))
        .filter(~col("state").eqNullSafe(col("before")))
        .select(
            *keys,
            row_number().over(window).alias("version_no"),
            "state",
            "valid_from",
            lead("valid_from").over(window).alias("valid_to"),
        )
    )


def _build_versions_by_block(
    df: DataFrame, keys: Sequence[str], block_size: int
) -> DataFrame:
    """Build versions per block, then merge across boundaries using a one-row summary per block."""
    block_keys = [*keys, "block"]
    block_versions = _versions(
        df.withColumn("block", expr(f"valid_from DIV {block_size}")), block_keys
    )

    version_no = col("version_no")
    block_window = Window.partitionBy(*keys).orderBy("block")
    later_blocks_window = Window.partitionBy(*keys).orderBy(desc("block"))
    later_blocks_window = later_blocks_window.rowsBetween(Window.unboundedPreceding, -1)
    is_continuation = col("continues")
    new_version_count = col("versions") - is_continuation.cast("int")
    first_new_start = when(is_continuation, col("second_start")).otherwise(
        col("first_start")
    )
    block_summaries = (
        block_versions.groupBy(*block_keys)
        .agg(
            count("*").alias("versions"),
            min_by("state", version_no).alias("first_state"),
            max_by("state", version_no).alias("last_state"),
            F.min("valid_from").alias("first_start"),
            F.min("valid_to").alias("second_start"),
        )
        .withColumn(
            "continues",
            col("first_state").eqNullSafe(lag("last_state").over(block_window)),
        )
        .select(
            *block_keys,
            is_continuation,
            (F.sum(new_version_count).over(block_window) - col("versions")).alias(
                "shift"
            ),
            F.min(first_new_start).over(later_blocks_window).alias("next_start"),
        )
    )
    return (
        block_versions.join(block_summaries, block_keys)
        .filter((version_no > 1) | ~is_continuation)
        .select(
            *keys,
            (version_no + col("shift")).cast("int").alias("version_no"),
            "state",
            "valid_from",
            coalesce("valid_to", "next_start").alias("valid_to"),
        )
    )
