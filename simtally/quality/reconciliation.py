"""Reconciliation checks for source tables and report totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    dayofmonth,
    length,
    lit,
    struct,
    when,
)

from simtally.functions.ids import clean_id
from simtally.functions.measures import total
from simtally.operators.enrichment import with_segment
from simtally.operators.frames import union_all, append_null_row
from simtally.operators.joins import prefilter_by_ids
from simtally.operators.period import find_period
from simtally.settings import EU
from simtally.sources.tables import FEEDS, HISTORIES, MASTERS, Source, Tables


def totals_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row reconciling the three grand totals of an EU report, which rarely match.

    The daily total counts dated feed rows before the join. The country total counts joined non-VCAS
    rows that have a country. The by-day total counts joined non-VCAS rows up to the cutoff day.
    """
    tables = Tables.open(spark, source)
    feed = tables.feed(EU)
    period = find_period(feed)
    master_counts = (
        with_segment(
            prefilter_by_ids(tables.master(EU), feed), tables.settings.segment_label
        )
        .groupBy("sim_no")
        .agg(
            count("*").alias("pairs"),
            count_if("is_vcas").alias("vcas"),
            count_if(~col("is_vcas") & col("country").isNull()).alias("no_country"),
        )
    )
    joined_df = (
        feed.groupBy("sim_no", "activation_date")
        .agg(count("*").alias("rows"))
        .join(master_counts, "sim_no", "left")
        .fillna({"pairs": 1, "vcas": 0, "no_country": 1})
    )

    def weighted_sum(per_row: Column) -> Column:
        return total(col("rows") * per_row)

    day = dayofmonth("activation_date")
    primary_count = col("pairs") - col("vcas")
    is_past_cutoff = day > lit(period and period.cutoff_day)
    return joined_df.agg(
        total("rows").alias("feed_rows"),
        weighted_sum(when(day.isNotNull(), 1)).alias("daily_total"),
        weighted_sum(col("pairs") - 1).alias("extra_rows"),
        weighted_sum(col("vcas")).alias("vcas_rows"),
        weighted_sum(primary_count).alias("primary_rows"),
        weighted_sum(col("no_country")).alias("no_country_rows"),
        weighted_sum(when(day.isNull(), primary_count)).alias("undated_rows"),
        weighted_sum(when(is_past_cutoff, primary_count)).alias("past_cutoff_rows"),
    ).selectExpr(
        "*",
        "primary_rows - no_country_rows AS country_total",
        "primary_rows - undated_rows - past_cutoff_rows AS by_day_total",
    )


def feed_history_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Return IDs that differ between this month's EU feed and history, with the mismatch type."""
    tables = Tables.open(spark, source)
    feed = tables.feed(EU)
    period = find_period(feed)
    if period is None:
        current_feed = current_history = feed.limit(0)
    else:
        current_feed = feed.filter(col("activation_date") >= period.current_start)
        current_history = tables.history(EU, days=period.current_days)
    combined_df = union_all(
        [
            current_feed.select("sim_no", col("activation_date").alias("feed_date")),
            current_history.select(
                "sim_no", col("activation_date").alias("history_date")
            ),
        ]
    )
    status = (
        when(col("history_rows") == 0, "feed_only")
        .when(col("feed_rows") == 0, "history_only")
        .when(col("feed_rows") != col("history_rows"), "count_differs")
        .when(col("feed_date") != col("history_date"), "date_differs")
    )
    return (
        combined_df.filter(col("sim_no").isNotNull())
        .groupBy("sim_no")
        .agg(
            count("feed_date").alias("feed_rows"),
            count("history_date").alias("history_rows"),
            F.min("feed_date").alias("feed_date"),
            F.min("history_date").alias("history_date"),
        )
        .withColumn("status", status)
        .filter(col("status").isNotNull())
        .select(
            "sim_no", "status", "feed_rows", "history_rows", "feed_date", "history_date"
        )
    )


def _select_raw_ids(table_name: str, raw_df: DataFrame) -> DataFrame:
    """Select raw IDs, adding an uncounted null row so empty tables still appear in the profile."""
    raw_id = col("iccid" if table_name in FEEDS else "sim_no").cast("string")
    ids = raw_df.select(raw_id.alias("raw_id"), lit(1).alias("rows"))
    return append_null_row(ids).withColumn("source_table", lit(table_name))


def source_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the nine sources: missing, dirty and distinct ID counts, and the most frequent ID.

    Run this before a report. A dominant ID is almost always a default value rather than a card.
    """
    raw_tables = Tables.open(spark, source).raws([*FEEDS, *MASTERS, *HISTORIES])
    ids = union_all(
        _select_raw_ids(name, raw_df) for name, raw_df in raw_tables.items()
    )
    raw_id = col("raw_id")
    sim_no = col("sim_no")
    rows = col("rows")
    id_stats = (
        ids.withColumn("sim_no", clean_id(raw_id))
        .groupBy("source_table", "sim_no")
        .agg(
            count(rows).alias("rows"),
            count_if(raw_id != sim_no).alias("changed"),
            F.max(length(raw_id)).alias("longest"),
        )
    )
    top_id = F.min(
        when(sim_no.isNotNull(), struct((-rows).alias("rank"), sim_no, rows))
    )
    return id_stats.groupBy("source_table").agg(
        total(rows).alias("row_count"),
        total(when(sim_no.isNull(), rows)).alias("null_ids"),
        total(when(sim_no == "", rows)).alias("empty_ids"),
        total("changed").alias("changed_ids"),
        count(sim_no).alias("distinct_ids"),
        F.max("longest").alias("longest_id"),
        top_id["sim_no"].alias("top_id"),
        top_id["rows"].alias("top_id_rows"),
    )
