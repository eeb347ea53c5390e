"""Report publishing jobs. Each is idempotent: a rerun overwrites its previous output."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from simtally.operators.frames import cached
from simtally.operators.period import Period, find_period, require_period
from simtally.operators.summaries import summarize_by_date
from simtally.plans.ingest import land_feeds, with_workbook_folder
from simtally.plans.primary import join_feed_with_master
from simtally.plans.report import build_primary_details, report_tables
from simtally.settings import EU
from simtally.sources.files import Folder, resolve_output_folder
from simtally.sources.report_store import ReportStore
from simtally.sources.tables import FEEDS, HISTORIES, MASTERS, Source, Tables


def with_feeds_received_by(tables: Tables, cutoff: datetime | str | None) -> Tables:
    """Return ``tables`` without the feed rows received after ``cutoff``, if one is given."""
    if cutoff is None:
        return tables
    within_cutoff = col("received_at") <= lit(str(cutoff)).cast("timestamp_ntz")
    feed_loaders = {
        name: partial(
            lambda feed_name: tables.raw(feed_name).filter(within_cutoff), name
        )
        for name in FEEDS
    }
    return tables.replacing(feed_loaders)


def publish_report(tables: Tables, period: Period, store: ReportStore) -> None:
    """Build and publish the ten report tables, validating all input columns before any write."""
    tables.raws([*FEEDS, *MASTERS, *HISTORIES])
    with report_tables(tables, period) as report:
        store.publish(period, report)


def mtd_report_publish(
    spark: SparkSession, source: Source, output: Folder | None = None
) -> DataFrame:
    """Publish all ten month-to-date tables to ``<output>/report_date=<date>``.

    Nothing is written if a column is missing or the EU feed has no valid date. Returns one row per
    published table, with counts computed from the written files.
    """
    tables = Tables.open(spark, source)
    period = require_period(tables.feed(EU))
    store = ReportStore(spark, resolve_output_folder(spark, output, "reports"))
    publish_report(tables, period, store)
    return store.inventory(period.report_date)


def mtd_report_from_workbooks(
    spark: SparkSession,
    source: Source,
    output: Folder | None = None,
    workbook_folder: Folder | None = None,
) -> DataFrame:
    """Run the end-to-end pipeline from workbooks, masters and histories to the published report.

    The ingested feeds, file log and rejected-file log are written to ``<output>/ingest``.
    """
    tables = with_workbook_folder(Tables.open(spark, source), workbook_folder)
    folder = resolve_output_folder(spark, output, "reports")
    feeds, _ = land_feeds(tables, f"{folder}/ingest")
    return mtd_report_publish(spark, tables.replacing(feeds), folder)


def interim_report_publish(
    spark: SparkSession,
    source: Source,
    output: Folder | None = None,
    received_by: datetime | str | None = None,
) -> DataFrame:
    """Publish only the EU details and daily counts, using rows received up to ``received_by``.

    No history is read, so the job is cheap to rerun as late data arrives. A rerun overwrites the
    report for the same date; if no row has a date, nothing is published. Use a separate output
    folder from the full reports. Returns one row per table for every report in the folder.
    """
    tables = with_feeds_received_by(Tables.open(spark, source), received_by)
    store = ReportStore(spark, resolve_output_folder(spark, output, "reports"))
    feed_df = tables.feed(EU)
    if period := find_period(feed_df):
        with cached(join_feed_with_master(tables)) as joined_df:
            report = build_primary_details(joined_df) | {
                "daily_summary": summarize_by_date(feed_df)
            }
            store.publish(period, report)
    return store.inventory().select("report_date", "table_name", "row_count")
