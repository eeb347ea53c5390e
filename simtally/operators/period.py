"""The reporting period, derived from the feed's latest date rather than the system clock."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_format,
    dayofmonth,
    format_string,
    raise_error,
)

from simtally.functions.dates import month_start, format_month, year_earlier

_NO_REPORT_DATE = "The EU feed has no valid date, so there is no period to report on"


class NoReportDateError(ValueError):
    """Raised when the feed contains no valid date."""


@dataclass(frozen=True)
class Period:
    """The month-to-date range and the same range in the prior year. Bounds are inclusive."""

    report_date: date
    cutoff_day: int
    current_start: date
    prior_start: date
    prior_end: date
    current_label: str
    prior_label: str
    file_stamp: str
    current_month: str
    prior_month: str

    @property
    def current_days(self) -> tuple[date, date]:
        return self.current_start, self.report_date

    @property
    def prior_days(self) -> tuple[date, date]:
        return self.prior_start, self.prior_end


def _derive_period_fields(report_date_df: DataFrame) -> DataFrame:
    """Derive the fields of :class:`Period` from ``report_date``."""
    report_date = col("report_date")
    prior_end = year_earlier(report_date)
    cutoff_day = dayofmonth(report_date)

    def format_label(end_date: Column) -> Column:
        return format_string("%s (1-%d)", format_month(end_date), cutoff_day)

    return report_date_df.select(
        report_date,
        cutoff_day.alias("cutoff_day"),
        month_start(report_date).alias("current_start"),
        month_start(prior_end).alias("prior_start"),
        prior_end.alias("prior_end"),
        format_label(report_date).alias("current_label"),
        format_label(prior_end).alias("prior_label"),
        date_format(report_date, "dd.MM.yyyy").alias("file_stamp"),
        format_month(report_date).alias("current_month"),
        format_month(prior_end).alias("prior_month"),
    )


def build_period_table(feed: DataFrame) -> DataFrame:
    """Return the period as a one-row DataFrame. Evaluation fails if the feed has no valid date."""
    latest_date = coalesce(F.max("activation_date"), raise_error(_NO_REPORT_DATE))
    return _derive_period_fields(feed.agg(latest_date.alias("report_date")))


def find_period(feed: DataFrame) -> Period | None:
    """Collect the period for use in predicate pushdown. Return None if there is no valid date."""
    row = _derive_period_fields(
        feed.agg(F.max("activation_date").alias("report_date"))
    ).first()
    return Period(**row.asDict()) if row.report_date else None


def require_period(feed: DataFrame) -> Period:
    """Like :func:`find_period`, but raise :class:`NoReportDateError` if there is no period."""
    period = find_period(feed)
    if period is None:
        raise NoReportDateError(_NO_REPORT_DATE)
    return period


def filter_through_cutoff(df: DataFrame, period: Period) -> DataFrame:
    """Add ``day_no`` (day of month) and keep dated rows on or before the cutoff day."""
    with_day_no = df.withColumn("day_no", dayofmonth("activation_date"))
    return with_day_no.filter(col("day_no") <= period.cutoff_day)
