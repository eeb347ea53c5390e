"""Store reports by date as Parquet tables under ``<root>/report_date=<date>/<table>``."""

from __future__ import annotations

import json
import os
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, max_by
from pyspark.sql.types import StructType

from simtally.operators.frames import union_all
from simtally.operators.period import Period
from simtally.session import parallel_map
from simtally.sources.files import (
    Folder,
    find_files,
    read_text,
    replace_table,
    write_text,
)

_MANIFEST = "manifest.json"
_DATE_PREFIX = "report_date="
_STAGING_FOLDER = "_standby"
_TOTAL_COLUMNS = ("grand_total", "current_count", "activations")
_INVENTORY_SCHEMA = (
    "table_name string, report_date date, row_count bigint, activations bigint"
)


@dataclass(frozen=True)
class Report:
    """A published report with its tables and period labels, such as ``current_label``."""

    report_date: date
    labels: Mapping[str, str]
    tables: Mapping[str, DataFrame]


class ReportStore:
    """Publishes reports and reads them back.

    A report is committed by populating its ``manifest.json`` as the final step. A rerun first
    writes all tables to the date's hidden ``_standby`` staging folder, then copies them into place.
    Readers fall back to the staged report during the copy. A complete report therefore stays
    readable if a rerun fails at any point, and recovery only requires running it again. Only one
    run at a time may publish a given date.
    """

    def __init__(self, spark: SparkSession, root: Folder):
        self.spark = spark
        self.root = os.fspath(root)

    def folder(self, report_date: date) -> str:
        """Return the folder path for a report date."""
        return f"{self.root}/{_DATE_PREFIX}{report_date.isoformat()}"

    def publish(self, period: Period, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite only the report for the period's date, even if the new tables are empty."""
        folder = self.folder(period.report_date)
        if self._read(folder, period.report_date):
            tables = self._write(f"{folder}/{_STAGING_FOLDER}", period, tables)
        self._write(folder, period, tables)

    def read(self, report_date: date) -> Report | None:
        """Return the report for a date, or None if none has been committed."""
        folder = self.folder(report_date)
        return self._read(folder, report_date) or self._read(
            f"{folder}/{_STAGING_FOLDER}", report_date
        )

    def dates(self) -> list[date]:
        """Return all report dates in ascending order, including those of incomplete reports."""
        folders = find_files(self.spark, self.root, f"{_DATE_PREFIX}????-??-??")
        return sorted(date.fromisoformat(path.rpartition("=")[2]) for path in folders)

    def inventory(self, *report_dates: date) -> DataFrame:
        """Return one row of counts per stored table for the given reports. Defaults to all reports.

        ``activations`` is the row count of a detail table or the grand total of a summary table.
        """
        reports = filter(None, map(self.read, report_dates or self.dates()))
        stats = [
            _compute_table_stats(name, report.report_date, table)
            for report in reports
            for name, table in report.tables.items()
        ]
        return (
            union_all(stats)
            if stats
            else self.spark.createDataFrame([], _INVENTORY_SCHEMA)
        )

    def _write(
        self, folder: str, period: Period, tables: Mapping[str, DataFrame]
    ) -> dict[str, DataFrame]:
        write_text(self.spark, f"{folder}/{_MANIFEST}", "")
        stored_tables = parallel_map(
            self.spark,
            lambda name: replace_table(tables[name], f"{folder}/{name}"),
            tables,
        )
        manifest = {
            "period": asdict(period),
            "tables": {
                name: table.schema.jsonValue() for name, table in tables.items()
            },
        }
        write_text(
            self.spark,
            f"{folder}/{_MANIFEST}",
            json.dumps(manifest, default=str, indent=1),
        )
        return dict(zip(tables, stored_tables))

    def _read(self, folder: str, report_date: date) -> Report | None:
        try:
            manifest = json.loads(read_text(self.spark, f"{folder}/{_MANIFEST}") or "")
        except json.JSONDecodeError:
            return None
        tables = {
            name: self.spark.read.schema(StructType.fromJson(schema)).parquet(
                f"{folder}/{name}"
            )
            for name, schema in manifest["tables"].items()
        }
        return Report(report_date, manifest["period"], tables)


def find_total_column(table: DataFrame) -> str | None:
    """Return the column holding a summary table's activation total, or None for a detail table."""
    return next((name for name in _TOTAL_COLUMNS if name in table.columns), None)


def _compute_table_stats(
    table_name: str, report_date: date, table: DataFrame
) -> DataFrame:
    total_column = find_total_column(table)
    return table.agg(
        lit(table_name).alias("table_name"),
        lit(report_date).alias("report_date"),
        count("*").alias("row_count"),
        (max_by(total_column, "row_no") if total_column else count("*")).alias(
            "activations"
        ),
    )
