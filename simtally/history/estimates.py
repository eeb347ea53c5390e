"""Sketch-based estimates that scan the history tables once and avoid shuffling SIM ids."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    datediff,
    desc,
    explode,
    floor,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    map_from_entries,
    pmod,
    size,
    spark_partition_id,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    transform,
    unix_date,
    when,
    xxhash64,
)

from simtally.functions.dates import month_start
from simtally.functions.measures import total
from simtally.history.lifecycle import card_activations, dates_per_card
from simtally.operators.enrichment import drop_missing_ids
from simtally.operators.frames import union_all, append_null_row
from simtally.settings import MARKETS
from simtally.sources.files import Folder, resolve_output_folder, replace_table
from simtally.sources.tables import Source, Tables

# Sketches of 2^14 entries have a standard error of 0.8%.
_SKETCH_BITS = 14
_MERGE_GROUPS = 64
# A frequent-items sketch of this size has a per-id error of at most 0.022% of the row count.
_TRACKED_IDS = 10_000
_HOT_ID_MIN_SHARE = 0.001


def _aggregate_sketches(
    rows: DataFrame,
    keys: Sequence[str],
    sketch_agg: Column,
    merge: Callable[[str], Column],
) -> DataFrame:
    """Compute a ``sketch`` and a row count (``rows``) per key.

    Each input partition produces one sketch per key. With low-cardinality keys a single task would
    have to merge them all, so the aggregation runs in two stages.
    """
    return (
        rows.withColumn("merge_group", pmod(spark_partition_id(), lit(_MERGE_GROUPS)))
        .groupBy(*keys, "merge_group")
        .agg(sketch_agg.alias("sketch"), count("*").alias("rows"))
        .groupBy(*keys)
        .agg(merge("sketch").alias("sketch"), F.sum("rows").alias("rows"))
    )


def _hashed_activations(tables: Tables) -> DataFrame:
    """Return activations for all markets with ids as 64-bit hashes, which are cheaper to sketch."""
    return card_activations(tables.history(*MARKETS)).withColumn(
        "sim_no", xxhash64("sim_no")
    )


def roll_up_sketches(monthly_sketches: DataFrame) -> DataFrame:
    """Estimate distinct SIMs per month, per market and overall using only the monthly sketches."""
    return (
        append_null_row(monthly_sketches)
        .rollup("market", "month_start")
        .agg(
            total("activations").alias("activations"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_sims"),
            grouping("market").alias("overall"),
        )
        .filter(col("market").isNotNull() | (col("overall") == 1))
        .drop("overall")
    )


def approx_distinct_sims(
    spark: SparkSession, source: Source, output: Folder | None = None
) -> DataFrame:
    """Estimate distinct activated SIMs per market and month, with totals.

    Writes one HyperLogLog sketch per market and month to ``<output>/monthly_sketches``. These can
    later be merged for any set of months or markets without rescanning the history tables.
    """
    history = _hashed_activations(Tables.open(spark, source))
    monthly_sketches = _aggregate_sketches(
        history.withColumn("month_start", month_start("activation_date")),
        ["market", "month_start"],
        hll_sketch_agg("sim_no", _SKETCH_BITS),
        hll_union_agg,
    ).withColumnRenamed("rows", "activations")
    path = f"{resolve_output_folder(spark, output, 'sketches')}/monthly_sketches"
    return roll_up_sketches(replace_table(monthly_sketches, path))


def approx_rolling_sims(
    spark: SparkSession, source: Source, days: int = 90
) -> DataFrame:
    """Estimate distinct SIMs over a trailing window of ``days`` days for each activation date.

    Dates are bucketed into blocks of that length. Each window is a prefix of one block plus a
    suffix of the previous block, both computed as cumulative unions. Each daily sketch is therefore
    merged twice, rather than once for every window that contains it.
    """
    epoch_day = unix_date("activation_date")
    daily_sketches = (
        _hashed_activations(Tables.open(spark, source))
        .groupBy("market", "activation_date")
        .agg(
            hll_sketch_agg("sim_no", _SKETCH_BITS).alias("sketch"),
            count("*").alias("rows"),
        )
        .withColumn("carried", explode(lit([False, True])))
        .withColumn("block", floor(epoch_day / days) + col("carried").cast("int"))
        .withColumn("offset", pmod(epoch_day, lit(days)))
    )
    is_carryover = col("carried")
    by_block = Window.partitionBy("market", "block")
    prefix_window = by_block.orderBy("offset")
    suffix_window = by_block.orderBy(desc("offset")).rangeBetween(
        Window.unboundedPreceding, -1
    )

    def aggregate_prefix_suffix(
        merge: Callable[[Column], Column], name: str
    ) -> tuple[Column, Column]:
        return (
            merge(when(~is_carryover, col(name))).over(prefix_window),
            merge(when(is_carryover, col(name))).over(suffix_window),
        )

    prefix_count, suffix_count = aggregate_prefix_suffix(F.sum, "rows")
    prefix, suffix = aggregate_prefix_suffix(hll_union_agg, "sketch")
    rolling_sketch = when(suffix_count.isNull(), prefix).otherwise(
        hll_union(prefix, suffix)
    )
    return (
        daily_sketches.select(
            "market",
            "activation_date",
            is_carryover,
            (prefix_count + coalesce(suffix_count, lit(0))).alias("activations"),
            hll_sketch_estimate(rolling_sketch).alias("approx_sims"),
        )
        .filter(~is_carryover)
        .drop("carried")
    )


def approx_reactivation_gaps(
    spark: SparkSession,
    source: Source,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Compute percentiles of the number of days between consecutive activations of a SIM.

    Gaps are whole days, so their histogram is exact and as compact as a quantile sketch.
    """
    dates = col("dates")
    gaps = transform(
        F.slice(dates, 2, size(dates)), lambda day, i: datediff(day, dates[i])
    )
    by_market = Window.partitionBy("market")
    count_sum = F.sum("count")
    return (
        dates_per_card(Tables.open(spark, source).history(*MARKETS))
        .select("market", explode(gaps).alias("gap_days"))
        .groupBy("market", "gap_days")
        .count()
        .withColumn("gap_count", count_sum.over(by_market))
        .withColumn("rank", count_sum.over(by_market.orderBy("gap_days")))
        .withColumn("percentile_no", explode(lit(list(percentiles))))
        .filter(col("rank") * 100 >= col("gap_count") * col("percentile_no"))
        .groupBy("market", "percentile_no", "gap_count")
        .agg(F.min("gap_days").alias("gap_days"))
    )


def approx_hot_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Find ids in over 0.1% of a history table's rows, which indicate placeholders or bad data.

    The sketch never underestimates a count, so there are no false negatives.
    """
    history = (
        Tables.open(spark, source).history(*MARKETS).filter(col("sim_no").isNotNull())
    )
    sketches = _aggregate_sketches(
        history,
        ["market"],
        call_function("approx_top_k_accumulate", col("sim_no"), lit(_TRACKED_IDS)),
        lambda sketch: call_function(
            "approx_top_k_combine", col(sketch), lit(_TRACKED_IDS)
        ),
    )
    top_k = call_function("approx_top_k_estimate", col("sketch"), lit(_TRACKED_IDS))
    return (
        sketches.select("market", "rows", inline(top_k).alias("sim_no", "approx_rows"))
        .filter(col("approx_rows") > col("rows") * _HOT_ID_MIN_SHARE)
        .select("market", "sim_no", col("rows").alias("id_rows"), "approx_rows")
    )


def approx_master_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the SIM id overlap between each history table and each master table.

    Low overlap within a market suggests an incomplete load; high overlap across markets suggests
    swapped tables.
    """
    tables = Tables.open(spark, source)
    inputs = {"history": tables.history(*MARKETS), "master": tables.master(*MARKETS)}
    ids = union_all(
        rows.select(concat("market", lit(f"_{table_type}")).alias("source"), "sim_no")
        for table_type, rows in inputs.items()
    )
    sketches = _aggregate_sketches(
        drop_missing_ids(ids),
        ["source"],
        theta_sketch_agg("sim_no", _SKETCH_BITS),
        lambda sketch: theta_union_agg(sketch, _SKETCH_BITS),
    ).agg(map_from_entries(collect_list(struct("source", "sketch"))).alias("six"))

    def estimate_distinct(sketch: Column) -> Column:
        return coalesce(theta_sketch_estimate(sketch), lit(0))

    def estimate_overlap(history_market: str, master_market: str) -> Column:
        history = col("six")[f"{history_market}_history"]
        master = col("six")[f"{master_market}_master"]
        return struct(
            lit(history_market).alias("history_market"),
            lit(master_market).alias("master_market"),
            estimate_distinct(history).alias("approx_history_sims"),
            estimate_distinct(master).alias("approx_master_sims"),
            estimate_distinct(theta_intersection(history, master)).alias(
                "approx_shared_sims"
            ),
        )

    overlaps = [estimate_overlap(*pair) for pair in product(MARKETS, MARKETS)]
    return sketches.select(inline(array(overlaps)))
