"""Streaming counts by date, hour and country, and the year-over-year country comparison."""

from __future__ import annotations

import calendar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from simtally.functions.dates import hour_start
from simtally.functions.ids import has_sim_id
from simtally.operators.enrichment import CARD_KEYS
from simtally.operators.joins import prefilter_by_ids
from simtally.operators.period import Period, find_period, filter_through_cutoff
from simtally.operators.summaries import compare_by_country, union_periods
from simtally.plans.primary import count_with_master
from simtally.settings import EU, MARKETS, SECONDARY_MARKETS
from simtally.sources.batch_tables import UpsertTable, SnapshotTable
from simtally.sources.files import Folder
from simtally.sources.tables import Tables
from simtally.streaming.lookups import prune_primary_master, load_secondary_bookings
from simtally.streaming.runner import StreamJob, StreamOptions

_COUNTRY_DAY_KEYS = ("activation_date", "country")
_COUNTS_SCHEMA = "activation_date date, country string, activations bigint"
_COMPARISON_SCHEMA = (
    "row_no int, report_date date, country string, current_count bigint, prior_count bigint, "
    "gap bigint, pct_change double"
)


def _upsert_running_totals(
    spark: SparkSession, job: StreamJob, totals: DataFrame, keys: list[str]
) -> DataFrame:
    """Upsert a streaming aggregate whose values never decrease, so the maximum is the latest."""
    merge_exprs = {name: F.max(name) for name in totals.columns if name not in keys}
    schema = totals.schema.toNullable()
    table = UpsertTable(spark, f"{job.output}/totals", schema, keys, merge_exprs)
    job.run(totals, table.write)
    return table.read()


def stream_daily_summary(
    spark: SparkSession,
    source: Folder,
    output: Folder | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Count EU feed rows by activation date. Late rows update the count for their own date."""
    job = StreamJob(spark, source, output, options, stateful=True)
    daily_counts = (
        job.feed(EU)
        .filter(col("activation_date").isNotNull())
        .groupBy("activation_date")
        .agg(
            count("*").alias("activations"), F.max("received_at").alias("last_received")
        )
    )
    return _upsert_running_totals(spark, job, daily_counts, ["activation_date"])


def stream_feed_quality_windows(
    spark: SparkSession,
    source: Folder,
    output: Folder | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Count total and invalid rows by market and hour received, to detect bad uploads early."""
    job = StreamJob(spark, source, output, options, stateful=True)
    has_invalid_id = ~has_sim_id("sim_no")
    has_invalid_date = (col("market") == EU) & col("activation_date").isNull()
    hourly_counts = (
        job.feed(*MARKETS)
        .groupBy("market", hour_start("received_at").alias("hour_start"))
        .agg(
            count("*").alias("feed_rows"),
            count_if(has_invalid_id).alias("bad_ids"),
            count_if(has_invalid_date).alias("bad_dates"),
            count_if(has_invalid_id | has_invalid_date).alias("bad_rows"),
        )
    )
    totals = _upsert_running_totals(spark, job, hourly_counts, ["market", "hour_start"])
    return totals.withColumn("bad_share", col("bad_rows") / col("feed_rows")).drop(
        "bad_rows"
    )


def stream_market_counts(
    spark: SparkSession,
    source: Folder,
    output: Folder | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Count USA and THA activations by date and country, as input for the crosstabs."""
    job = StreamJob(spark, source, output, options)
    table = UpsertTable(
        spark,
        f"{job.output}/counts",
        f"market string, {_COUNTS_SCHEMA}",
        keys=[*_COUNTRY_DAY_KEYS, "market"],
        merge={"activations": F.sum("activations")},
    )

    def process_batch(feed: DataFrame, batch_id: int) -> None:
        bookings = prefilter_by_ids(load_secondary_bookings(job, feed), feed)
        joined_df = feed.groupBy(*CARD_KEYS).count().join(bookings, list(CARD_KEYS))
        table.write(
            joined_df.withColumn("activations", col("count") * col("bookings")),
            batch_id,
        )

    job.run(job.feed(*SECONDARY_MARKETS).select("market", "sim_no"), process_batch)
    return table.read()


def _count_by_country_day(tables: Tables, rows: DataFrame) -> DataFrame:
    """Count EU rows by country and date.

    VCAS rows get a null country but keep their date, which is needed to find the reporting period.
    """
    weighted_df = rows.select("sim_no", "activation_date", lit(1).alias("activations"))
    return count_with_master(tables, weighted_df, ("activations",)).select(
        when(~col("is_vcas"), col("country")).alias("country"),
        "activation_date",
        "activations",
    )


def _get_prior_year_month_counts(
    job: StreamJob, tables: Tables, period: Period
) -> DataFrame:
    """Return counts for the full prior-year month, persisted once to avoid rereading history."""
    snapshot = SnapshotTable(job.spark, f"{job.output}/prior_month", _COUNTS_SCHEMA)
    start = period.prior_start
    year_month = start.year * 100 + start.month
    if snapshot.last_batch() != year_month:
        end = start.replace(day=calendar.monthrange(start.year, start.month)[1])
        prior_df = _count_by_country_day(tables, tables.history(EU, days=(start, end)))
        counts = prior_df.groupBy(*_COUNTRY_DAY_KEYS).agg(
            F.sum("activations").alias("activations")
        )
        snapshot.write(counts, year_month)
    return snapshot.read()


def stream_country_yoy(
    spark: SparkSession,
    source: Folder,
    output: Folder | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain the EU year-over-year country comparison over all rows received so far.

    The result is empty until a row with an activation date arrives.
    """
    job = StreamJob(spark, source, output, options)
    merge_exprs = {"activations": F.sum("activations")}
    current_table = UpsertTable(
        spark, f"{job.output}/current", _COUNTS_SCHEMA, _COUNTRY_DAY_KEYS, merge_exprs
    )
    comparison_table = SnapshotTable(
        spark, f"{job.output}/comparison", _COMPARISON_SCHEMA
    )

    def process_batch(feed: DataFrame, batch_id: int) -> None:
        current_table.write(
            _count_by_country_day(prune_primary_master(job, feed), feed), batch_id
        )
        current_df = current_table.read()
        if period := find_period(current_df):
            prior_df = filter_through_cutoff(
                _get_prior_year_month_counts(job, job.static_tables(), period), period
            )
            yoy_df = compare_by_country(
                union_periods(current_df, prior_df, "activations"), period
            )
            report_df = yoy_df.withColumn("report_date", lit(period.report_date))
            comparison_table.write(report_df, batch_id)

    job.run(job.feed(EU).select("sim_no", "activation_date"), process_batch)
    return comparison_table.read()
