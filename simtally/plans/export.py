"""Export the report as CSV files for spreadsheet users."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    collect_set,
    count,
    count_distinct,
    lit,
    max_by,
    min_by,
    size,
)

from simtally.operators.crosstab import drop_empty_unknown_column
from simtally.operators.frames import cached, union_all
from simtally.operators.period import NoReportDateError, find_period, require_period
from simtally.plans.primary import join_feed_with_master
from simtally.plans.publish import publish_report, with_feeds_received_by
from simtally.plans.report import (
    build_primary_details,
    build_secondary_details,
    build_summary_tables,
)
from simtally.plans.secondary import join_feeds_with_bookings
from simtally.session import parallel_map
from simtally.settings import EU, SECONDARY_MARKETS
from simtally.sources.files import Folder, find_files, resolve_output_folder
from simtally.sources.report_store import Report, ReportStore, find_total_column
from simtally.sources.tables import Source, Tables
from simtally.sources.text_files import (
    read_csv,
    read_exported_lines,
    write_csv,
    write_summary_csv,
)

DETAIL_COLUMNS = ("sim_no", "ga_date", "country")
_EXPORT_SUMMARY_SCHEMA = (
    "report_date date, table_name string, file_stamp string, headings string, row_count bigint, "
    "activations bigint"
)


def _export_table(name: str, df: DataFrame, folder: str) -> None:
    """Write a table as CSV: three columns for details, sorted with display headers for summaries."""
    if "row_no" not in df.columns:
        write_csv(df.select(*DETAIL_COLUMNS), f"{folder}/{name}")
    else:
        write_summary_csv(_prepare_summary_for_export(name, df), f"{folder}/{name}")


def _prepare_summary_for_export(name: str, summary_df: DataFrame) -> DataFrame:
    return (
        drop_empty_unknown_column(summary_df)
        if name == "market_pivot_fixed"
        else summary_df
    )


def get_export_folder(store: ReportStore, report: Report) -> str:
    """Return the path of a report's CSV export folder."""
    return f"{store.root}/exports/activation_report_{report.labels['file_stamp']}"


def dated_report_export(
    spark: SparkSession,
    source: Source,
    output: Folder | None = None,
    received_by: datetime | str | None = None,
    report_date: date | str | None = None,
) -> DataFrame:
    """Publish the report and export its ten tables as CSV to a date-stamped folder.

    Only feed rows received up to ``received_by`` are included; if none has a date, nothing is
    written. If ``report_date`` is given, that date's stored report is re-exported without reading
    the inputs. Reports and exports for other dates are preserved. Returns one row per exported
    table across all dates, read back from the CSV files.
    """
    store = ReportStore(spark, resolve_output_folder(spark, output, "reports"))
    if report_date is None:
        tables = with_feeds_received_by(Tables.open(spark, source), received_by)
        if period := find_period(tables.feed(EU)):
            publish_report(tables, period, store)
            report_date = period.report_date
    if report_date is not None:
        report = store.read(date.fromisoformat(str(report_date)))
        if report is None:
            raise NoReportDateError(
                f"No report of {report_date} is stored in {store.root}"
            )
        folder = get_export_folder(store, report)
        parallel_map(
            spark, lambda item: _export_table(*item, folder), report.tables.items()
        )

    stats_dfs = [
        _read_export_stats(stored_report, name, get_export_folder(store, stored_report))
        for stored_report in filter(None, map(store.read, store.dates()))
        for name in stored_report.tables
        if find_files(spark, get_export_folder(store, stored_report), name)
    ]
    return (
        union_all(stats_dfs)
        if stats_dfs
        else spark.createDataFrame([], _EXPORT_SUMMARY_SCHEMA)
    )


def _read_export_stats(report: Report, name: str, folder: str) -> DataFrame:
    df, path = report.tables[name], f"{folder}/{name}"
    if "row_no" in df.columns:
        columns = _prepare_summary_for_export(name, df).columns[1:]
        grand_total = max_by("cells", "line_no")[
            columns.index(find_total_column(df))
        ].cast("long")
    else:
        columns, grand_total = DETAIL_COLUMNS, None
    lines_df = read_exported_lines(df.sparkSession, path, len(columns))
    row_count = count("*") - size(collect_set("file"))
    return lines_df.agg(
        lit(report.report_date).alias("report_date"),
        lit(name).alias("table_name"),
        lit(report.labels["file_stamp"]).alias("file_stamp"),
        array_join(min_by("cells", "line_no"), "|").alias("headings"),
        row_count.alias("row_count"),
        (row_count if grand_total is None else grand_total).alias("activations"),
    )


def detail_text_export(
    spark: SparkSession, source: Source, output: Folder | None = None
) -> DataFrame:
    """Export the four detail tables as CSV without publishing a report.

    Returns control totals per table and country, computed by reading the files back.
    """
    tables = Tables.open(spark, source)
    folder = resolve_output_folder(spark, output, "export")
    primary_df = join_feed_with_master(tables)
    secondary_df = join_feeds_with_bookings(tables, *SECONDARY_MARKETS)
    with cached(primary_df), cached(secondary_df):
        details = build_primary_details(primary_df) | build_secondary_details(
            secondary_df
        )

        def export_detail(name: str) -> DataFrame:
            _export_table(name, details[name], folder)
            csv_df = read_csv(spark, f"{folder}/{name}", DETAIL_COLUMNS)
            return csv_df.withColumn("table_name", lit(name))

        exported_df = union_all(parallel_map(spark, export_detail, details))
    return exported_df.groupBy("table_name", "country").agg(
        count("*").alias("row_count"),
        count_distinct("sim_no").alias("distinct_ids"),
        count("ga_date").alias("dated_rows"),
    )


def summary_text_export(
    spark: SparkSession, source: Source, output: Folder | None = None
) -> DataFrame:
    """Export the six summaries as sorted CSV files with display headers.

    Returns each table's row count, header line and total line, read back from the files.
    """
    tables = Tables.open(spark, source)
    folder = resolve_output_folder(spark, output, "export")
    summaries = build_summary_tables(tables, require_period(tables.feed(EU)))

    def export_summary(name: str) -> DataFrame:
        summary_df = _prepare_summary_for_export(name, summaries[name])
        write_summary_csv(summary_df, f"{folder}/{name}")
        lines_df = read_exported_lines(
            spark, f"{folder}/{name}", len(summary_df.columns) - 1
        )
        return lines_df.withColumn("table_name", lit(name))

    line = array_join("cells", " | ")
    return (
        union_all(parallel_map(spark, export_summary, summaries))
        .groupBy("table_name")
        .agg(
            (count("*") - 1).alias("row_count"),
            min_by(line, "line_no").alias("heading_line"),
            max_by(line, "line_no").alias("total_line"),
        )
    )
