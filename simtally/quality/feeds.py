"""Row-level and ID-level data quality checks for the feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bool_or,
    col,
    count,
    count_distinct,
    datediff,
    explode,
    lit,
    map_from_arrays,
    struct,
    when,
)

from simtally.functions.dates import month_start
from simtally.functions.ids import check_digit_verdict
from simtally.operators.enrichment import (
    CARD_KEYS,
    drop_missing_ids,
    look_up_exact_and_short_ids,
)
from simtally.operators.frames import cached, union_all
from simtally.operators.period import find_period
from simtally.plans.secondary import resolved_feeds
from simtally.settings import EU, MARKETS, SECONDARY_MARKETS
from simtally.sources.files import Folder, resolve_output_folder, replace_table
from simtally.sources.tables import Source, Tables

# Bit flags for where an ID was found: its market's master, or a history row with a date.
_LISTED, _BOOKED = 1, 2


def validate_feed_rows(tables: Tables) -> DataFrame:
    """Return every feed row with its raw values and a status: the first failed check, or ``ok``."""
    feeds_df = tables.feed(*MARKETS)
    period = find_period(tables.feed(EU))
    has_date = col("activation_date").isNotNull()
    lookup_df = union_all(
        [
            tables.master(*MARKETS).select(*CARD_KEYS, lit(_LISTED).alias("bit")),
            tables.history(*SECONDARY_MARKETS)
            .filter(has_date)
            .select(*CARD_KEYS, lit(_BOOKED).alias("bit")),
        ]
    )
    # Use a bitmask: Spark would prune a struct differently for the exact and truncated ID lookups,
    # and so scan the tables twice.
    joined_df = look_up_exact_and_short_ids(feeds_df, lookup_df, bit_or("bit"))

    def has_flag(column_name: str, flag: int) -> Column:
        return col(column_name).bitwiseAND(flag).eqNullSafe(flag)

    is_primary = col("market") == EU
    in_report_month = month_start("activation_date") == lit(
        period and period.current_start
    )
    in_master = has_flag("exact_hit", _LISTED) | (
        ~is_primary & has_flag("short_hit", _LISTED)
    )
    status = (
        when(col("sim_no").isNull(), "missing_id")
        .when(col("sim_no") == "", "empty_id")
        .when(is_primary & ~has_date, "bad_date")
        .when(is_primary & ~in_report_month, "other_month")
        .when(~in_master, "not_in_master")
        .when(~is_primary & ~has_flag("exact_hit", _BOOKED), "no_history")
        .otherwise("ok")
    )
    return joined_df.select(*feeds_df.columns, status.alias("status"))


def feed_validation(
    spark: SparkSession, source: Source, output: Folder | None = None
) -> DataFrame:
    """Split the feeds into an ``accepted`` table and a ``quarantine`` table with failure reasons.

    A row is quarantined if the report cannot attribute it: it has no ID, no date in the report
    month (EU), no master row, or no dated booking (USA, THA). Returns every written row's status.
    """
    folder = resolve_output_folder(spark, output, "validation")
    is_valid = col("status") == "ok"
    with cached(validate_feed_rows(Tables.open(spark, source))) as validated_df:
        accepted_df = replace_table(validated_df.filter(is_valid), f"{folder}/accepted")
        quarantine_df = replace_table(
            validated_df.filter(~is_valid), f"{folder}/quarantine"
        )
    return accepted_df.unionByName(quarantine_df).select(
        "market", "row_id", "sim_no", "status"
    )


def repeated_feed_sims(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate IDs within each feed, which the report counts more than once."""
    feeds_df = Tables.open(spark, source).feed(*MARKETS)
    distinct_dates = when(col("market") == EU, count_distinct("activation_date"))
    return (
        feeds_df.filter(col("sim_no").isNotNull())
        .groupBy(*CARD_KEYS)
        .agg(
            count("*").alias("feed_rows"),
            count_distinct("iccid").alias("spellings"),
            distinct_dates.alias("distinct_dates"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .filter(col("feed_rows") > 1)
    )


def late_row_restatement(spark: SparkSession, source: Source) -> DataFrame:
    """Track how late-arriving rows increase each daily EU count, to show when it stabilizes."""
    date_window = Window.partitionBy("activation_date")
    added_rows_sum = F.sum("added_rows")
    running_total = added_rows_sum.over(date_window.orderBy("received_date"))
    return (
        Tables.open(spark, source)
        .feed(EU)
        .filter(col("activation_date").isNotNull())
        .groupBy(
            "activation_date", col("received_at").cast("date").alias("received_date")
        )
        .agg(count("*").alias("added_rows"))
        .select(
            "activation_date",
            "received_date",
            datediff("received_date", "activation_date").alias("days_late"),
            "added_rows",
            running_total.alias("known_rows"),
            (running_total / added_rows_sum.over(date_window)).alias("known_share"),
        )
    )


def check_digit_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count USA and THA feed rows by match type and Luhn check result.

    The fallback lookup assumes that the digit it drops is a check digit. Many invalid IDs among
    the fallback matches indicate that it is masking typos instead.
    """
    return (
        resolved_feeds(Tables.open(spark, source))
        .groupBy(
            "market", "match_kind", check_digit_verdict(col("sim_no")).alias("verdict")
        )
        .agg(
            count("*").alias("feed_rows"),
            count_distinct("sim_no").alias("distinct_ids"),
        )
    )


def misfiled_sims(spark: SparkSession, source: Source) -> DataFrame:
    """Return feed rows whose SIM is only in other markets' masters, once per matching market."""
    tables = Tables.open(spark, source)
    feeds_df = drop_missing_ids(tables.feed(*MARKETS).select("row_id", *CARD_KEYS))
    masters_df = drop_missing_ids(tables.master(*MARKETS).select(*CARD_KEYS))
    market_flags = struct(
        *(bool_or(col("market") == market).alias(market) for market in MARKETS)
    )

    def get_match_kind(market: str) -> Column:
        exact_match = col("exact_hit")[market]
        fallback_match = col("short_hit")[market]
        return when(exact_match, "exact").when(fallback_match, "fallback")

    match_by_market = map_from_arrays(
        lit(list(MARKETS)), array(*map(get_match_kind, MARKETS))
    )
    return (
        look_up_exact_and_short_ids(feeds_df, masters_df, market_flags, on=["sim_no"])
        .filter(match_by_market[col("market")].isNull())
        .select(
            "market",
            "row_id",
            "sim_no",
            explode(match_by_market).alias("known_in", "match_kind"),
        )
        .filter(col("match_kind").isNotNull())
        .select("market", "row_id", "known_in", "sim_no", "match_kind")
    )
