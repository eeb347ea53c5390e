"""SIM lifecycle analytics: issued stock, individual and bulk activations, and reactivations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    explode,
    get,
    left,
    length,
    lit,
    months_between,
    posexplode,
    sort_array,
    substring,
)

from simtally.functions.dates import month_start
from simtally.functions.ids import extract_card_digits, drop_last_char, has_sim_id
from simtally.functions.text import category_or_unknown
from simtally.operators.enrichment import CARD_KEYS, drop_missing_ids, last_loaded
from simtally.operators.frames import with_pushdown_barrier, union_all
from simtally.operators.runs import find_consecutive_runs
from simtally.settings import EU, MARKETS, SECONDARY_MARKETS
from simtally.sources.tables import Source, Tables

# Serials have up to 19 digits. Subtracting this fits them in a long, much faster than a decimal.
_SERIAL_SHIFT = 10**18


def card_activations(history: DataFrame) -> DataFrame:
    """Filter the history to rows with an activation date and a non-empty SIM id."""
    return drop_missing_ids(history.filter(col("activation_date").isNotNull()))


def dates_per_card(
    history: DataFrame,
    day: Column | str = "activation_date",
    card: Sequence[str] = CARD_KEYS,
) -> DataFrame:
    """Collect each SIM's distinct activation dates into a sorted ``dates`` array.

    The array size is bounded by the date range regardless of the SIM's row count, and dates are
    deduplicated before the shuffle.
    """
    dates = sort_array(collect_set(day))
    return card_activations(history).groupBy(*card).agg(dates.alias("dates"))


def new_vs_repeat_activations(spark: SparkSession, source: Source) -> DataFrame:
    """Count new SIMs, reactivations, same-day duplicates and missing ids per market and month."""
    history = (
        Tables.open(spark, source).history(*MARKETS).dropna(subset="activation_date")
    )
    rows = history.select(
        "market", "activation_date", has_sim_id("sim_no").alias("has_card")
    )
    # Only each SIM's distinct dates are shuffled by id. Raw rows are just counted per month.
    sim_dates = dates_per_card(history).select(
        "market", posexplode("dates").alias("earlier_days", "activation_date")
    )
    return (
        union_all([rows, sim_dates])
        .groupBy("market", month_start("activation_date").alias("month_start"))
        .agg(
            count("has_card").alias("gross_rows"),
            count_if(~col("has_card")).alias("unidentified_rows"),
            count_if(col("earlier_days") == 0).alias("new_sims"),
            count_if(col("earlier_days") > 0).alias("reactivations"),
            (count_if("has_card") - count("earlier_days")).alias("duplicate_rows"),
        )
    )


def reactivation_cohorts(spark: SparkSession, source: Source) -> DataFrame:
    """Group SIMs into cohorts by first activation month and count those activated in each month."""
    history = Tables.open(spark, source).history(*MARKETS)
    cohort_keys = ("market", "cohort_month")
    return (
        dates_per_card(history, month_start("activation_date"))
        .withColumn("cohort_month", get("dates", 0))
        .withColumn("month", explode("dates"))
        .withColumn("months_since", months_between("month", "cohort_month").cast("int"))
        .groupBy(*cohort_keys, "months_since")
        .agg(count("*").alias("active_sims"))
        .withColumn(
            "cohort_size", F.max("active_sims").over(Window.partitionBy(*cohort_keys))
        )
        .withColumn("active_share", col("active_sims") / col("cohort_size"))
    )


def unactivated_stock(spark: SparkSession, source: Source) -> DataFrame:
    """Count the SIMs in each master table that were never activated, by country.

    An EU SIM counts in every country it is listed under. A USA or THA SIM counts only in its latest
    country, and also matches history ids that have an extra trailing check digit.
    """
    tables = Tables.open(spark, source)
    sim_no = col("sim_no")
    primary_master = (
        drop_missing_ids(tables.master(EU))
        .select(*CARD_KEYS, category_or_unknown("country").alias("country"))
        .distinct()
    )
    secondary_master = (
        drop_missing_ids(tables.master(*SECONDARY_MARKETS))
        .groupBy(*CARD_KEYS)
        .agg(category_or_unknown(last_loaded()["country"]).alias("country"))
    )
    history_id_variants = tables.history(*SECONDARY_MARKETS).withColumn(
        "sim_no", explode(array(sim_no, drop_last_char(sim_no)))
    )

    def flag_activated(
        master: DataFrame, history: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        activated = (
            history.select(join_keys).distinct().withColumn("activated", lit(True))
        )
        return master.join(activated, join_keys, "left")

    return (
        flag_activated(primary_master, tables.history(EU), ["sim_no"])
        .unionByName(
            flag_activated(secondary_master, history_id_variants, list(CARD_KEYS))
        )
        .groupBy("market", "country")
        .agg(
            count("*").alias("listed_sims"),
            count_if(col("activated").isNull()).alias("unactivated_sims"),
        )
        .withColumn("unactivated_share", col("unactivated_sims") / col("listed_sims"))
    )


def bulk_activation_runs(
    spark: SparkSession, source: Source, min_length: int = 5
) -> DataFrame:
    """Detect bulk activations: runs of consecutive SIM serials activated on the same day.

    A SIM's serial is its ICCID without the check digit.
    """
    keys = ["market", "activation_date"]
    digits = col("digits")
    history = Tables.open(spark, source).history(*MARKETS)
    serial_prefix = left(digits, length(digits) - 2).cast("long")
    serial = (serial_prefix - _SERIAL_SHIFT // 10) * 10 + substring(digits, -2, 1).cast(
        "long"
    )
    serials = (
        with_pushdown_barrier(history, "digits", extract_card_digits(col("sim_no")))
        .filter(digits.isNotNull() & col("activation_date").isNotNull())
        .select(*keys, serial.alias("serial"))
    )

    def restore_serial(shifted_col: str) -> Column:
        return (col(shifted_col).cast("decimal(20)") + _SERIAL_SHIFT).cast("string")

    return find_consecutive_runs(serials, keys, "serial", min_length).select(
        *keys,
        restore_serial("first").alias("first_serial"),
        restore_serial("last").alias("last_serial"),
        col("length").alias("run_length"),
    )
