"""Parse, format and shift dates, independently of the session time zone and ANSI mode."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    coalesce,
    date_format,
    dayofmonth,
    hour,
    lit,
    make_timestamp_ntz,
    month,
    regexp_replace,
    substring,
    trunc,
    try_to_date,
    when,
    year,
)

_YEAR = r"(?!0000)\d{4}"
_ISO_DATE = rf"\A{_YEAR}-\d\d-\d\d(?: (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"
_MONTH_FIRST_DATE = rf"\A(\d\d?)/(\d\d?)/({_YEAR})\z"


def feed_date(text: Column, extra_formats: Sequence[str] = ()) -> Column:
    """Parse a date in ``yyyy-MM-dd``, ``yyyy-MM-dd HH:mm:ss`` or ``M/d/yyyy`` format.

    Falls back to ``extra_formats``, then to null. The format is validated first because a plain
    cast is too lenient: it accepts padding and trailing text, and parses the spreadsheet serial
    date ``45717`` as a year.
    """
    iso = when(text.rlike(_ISO_DATE), substring(text, 1, 10)).when(
        text.rlike(_MONTH_FIRST_DATE),
        regexp_replace(text, _MONTH_FIRST_DATE, "$3-$1-$2"),
    )
    return coalesce(
        iso.try_cast("date"), *(try_to_date(text, fmt) for fmt in extra_formats)
    )


def show_date(day: Column | str) -> Column:
    """Format a date for the report as ``dd-MM-yyyy``."""
    return date_format(day, "dd-MM-yyyy")


def format_month(day: Column | str) -> Column:
    """Format a date as a report month label, such as ``Mar-25``."""
    return date_format(day, "MMM-yy")


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def year_earlier(day: Column | str) -> Column:
    """Subtract one year from a date; 29 February becomes 28 February."""
    return add_months(day, -12)


def hour_start(moment: Column | str) -> Column:
    """Truncate a timestamp to the hour. Avoids ``date_trunc``, which uses the session time zone."""
    zero = lit(0)
    return make_timestamp_ntz(
        year(moment), month(moment), dayofmonth(moment), hour(moment), zero, zero
    )
