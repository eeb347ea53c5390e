"""Summary tables: counts per key with a grand total, and period-over-period comparisons.

A summary is a wide table that starts with ``row_no`` and a label column. Each count column stores
its display heading in column metadata, so column names stay stable from month to month.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, col, get, grouping, lit, posexplode, row_number

from simtally.functions.dates import show_date
from simtally.functions.measures import as_count, label_or_total, percent_change, total
from simtally.operators.frames import union_all, append_null_row
from simtally.operators.period import Period, filter_through_cutoff

PERIOD_COUNT_COLUMNS = ("current_count", "prior_count")


def with_headings(df: DataFrame, column_headings: Mapping[str, str]) -> DataFrame:
    """Store display headings in column metadata, which is preserved in Parquet files."""
    return df.select(
        [
            df[index].alias(name, metadata={"heading": column_headings.get(name, name)})
            for index, name in enumerate(df.columns)
        ]
    )


def headings(df: DataFrame) -> dict[str, str]:
    """Return each column's display heading, defaulting to the column name."""
    return {
        field.name: field.metadata.get("heading", field.name) for field in df.schema
    }


def count_with_total(df: DataFrame, key: str, count_cols: Sequence[str]) -> DataFrame:
    """Sum ``count_cols`` per ``key`` and overall in one pass. ``is_total`` flags the grand total.

    Rows with a null key are excluded. The total row is present even for empty input.
    """
    has_key = col(key).isNotNull()
    return (
        append_null_row(df.filter(has_key).select(key, *count_cols))
        .rollup(key)
        .agg(
            (grouping(key) == 1).alias("is_total"),
            *(total(as_count(col(name))).alias(name) for name in count_cols),
        )
        .filter(col("is_total") | has_key)
    )


def row_no(*order_by: Column | str) -> Column:
    """Number summary rows, total last. Use only on tables with one row per date or country."""
    return row_number().over(Window.orderBy("is_total", *order_by)).alias("row_no")


def union_periods(
    current: DataFrame, prior: DataFrame, weight: str | None = None
) -> DataFrame:
    """Union two periods so that summing by any key gives both counts, with 0 for a missing side.

    Equivalent to a full outer join of two aggregates, but needs only one aggregation. Each row
    contributes 1, or the value of its ``weight`` column.
    """
    count = col(weight) if weight else lit(1)
    zero = lit(0)
    combined = union_all(
        [
            current.withColumns({"current_count": count, "prior_count": zero}),
            prior.withColumns({"current_count": zero, "prior_count": count}),
        ]
    )
    return combined.drop(weight) if weight else combined


def sum_period_counts() -> list[Column]:
    """Return sum expressions for the count columns added by :func:`union_periods`."""
    return [total(name).alias(name) for name in PERIOD_COUNT_COLUMNS]


def with_change_metrics(counts: DataFrame) -> DataFrame:
    """Add ``gap`` and ``pct_change``. On total rows, the latter is intentionally a ratio of sums."""
    gap = col("current_count") - col("prior_count")
    return counts.withColumns(
        {"gap": gap, "pct_change": percent_change(gap, col("prior_count"))}
    )


def summarize_by_date(df: DataFrame, weight: str | None = None) -> DataFrame:
    """Count activations per ``activation_date`` in chronological order, with a grand total."""
    weighted = df.withColumn("activations", col(weight) if weight else lit(1))
    summary = count_with_total(weighted, "activation_date", ["activations"]).select(
        row_no("activation_date"),
        label_or_total(show_date("activation_date"), col("is_total")).alias("ga_date"),
        "activations",
    )
    return with_headings(summary, {"ga_date": "Date", "activations": "Count"})


def compare_by_country(df: DataFrame, period: Period) -> DataFrame:
    """Compare the two periods by country, largest decline first, with a grand total."""
    comparison = with_change_metrics(
        count_with_total(df, "country", PERIOD_COUNT_COLUMNS)
    ).select(
        row_no("gap", "country"),
        label_or_total(col("country"), col("is_total")).alias("country"),
        *PERIOD_COUNT_COLUMNS,
        "gap",
        "pct_change",
    )
    display_headings = (
        "Country",
        period.current_label,
        period.prior_label,
        "Gap",
        "% Change",
    )
    return with_headings(
        comparison, dict(zip(comparison.columns[1:], display_headings))
    )


def compare_by_day(df: DataFrame, period: Period) -> DataFrame:
    """Compare the two periods by day of month through the cutoff, with a grand total."""
    daily_counts = count_with_total(
        filter_through_cutoff(df, period), "day_no", PERIOD_COUNT_COLUMNS
    )
    comparison = with_change_metrics(daily_counts).select(
        row_no("day_no"),
        label_or_total(col("day_no"), col("is_total")).alias("day_label"),
        *PERIOD_COUNT_COLUMNS,
        col("gap").alias("diff"),
    )
    display_headings = ("Day", period.current_month, period.prior_month, "Diff")
    return with_headings(
        comparison, dict(zip(comparison.columns[1:], display_headings))
    )


def unpivot_counts(summary: DataFrame) -> DataFrame:
    """Unpivot a summary or cross-tab into one row per count cell, including nulls."""
    _, label_col, *measure_cols = summary.columns
    column_headings = headings(summary)
    cells = summary.select(
        "row_no",
        col(label_col).alias("row_label"),
        posexplode(array([f"`{name}`" for name in measure_cols])).alias(
            "position", "cell_value"
        ),
    )
    return cells.select(
        "row_no",
        "row_label",
        (col("position") + 1).alias("col_no"),
        get(lit([column_headings[name] for name in measure_cols]), "position").alias(
            "measure"
        ),
        "cell_value",
    )
