"""Date-by-country cross-tabs with a total row and a total column.

The input is pre-aggregated: one row per ``activation_date`` and ``country`` with its
``activations``. Its size depends on the number of dates and countries, not on feed volume.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    grouping,
    lit,
    transform,
    when,
)

from simtally.functions.dates import show_date
from simtally.functions.measures import null_if_zero, label_or_total, total
from simtally.operators.frames import append_null_row
from simtally.operators.summaries import headings, row_no, with_headings
from simtally.settings import GRAND_TOTAL, UNKNOWN

_FIXED_COLUMNS = ("row_no", "ga_date", "grand_total")
_SPECIAL_NAMES = {"": "blank_country", "unknown": "unknown_country"}
_ALL_COUNTRIES = -1


def listed_countries(countries: Iterable[str]) -> list[str]:
    """Append ``Unknown`` to the configured countries and deduplicate, preserving order."""
    return list(dict.fromkeys([*countries, UNKNOWN]))


def observed_countries(counts_df: DataFrame) -> list[str]:
    """Return the distinct countries in code point order, including those from undated rows.

    They become pivot columns, so their number must not exceed ``spark.sql.pivotMaxValues``.
    """
    max_values = int(counts_df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    country_rows = (
        counts_df.select("country").distinct().orderBy("country").take(max_values + 1)
    )
    if len(country_rows) > max_values:
        raise ValueError(
            f"The cross-tab would have over {max_values} country columns. "
            "Clean the master's countries or raise spark.sql.pivotMaxValues."
        )
    return [row.country for row in country_rows]


def column_names(countries: Iterable[str]) -> list[str]:
    """Return a snake_case column name per country, adding a numeric suffix on collisions."""
    names = dict.fromkeys(_FIXED_COLUMNS)
    for country in countries:
        base_name = "_".join(
            "".join(c if c.isalnum() else " " for c in country.casefold()).split()
        )
        name = base_name = _SPECIAL_NAMES.get(base_name, base_name)
        suffix = 1
        while name in names:
            suffix += 1
            name = f"{base_name}_{suffix}"
        names[name] = None
    return list(names)[len(_FIXED_COLUMNS) :]


def _with_margins(counts_df: DataFrame, countries: Sequence[str]) -> DataFrame:
    """Compute cells and totals in long format, keyed by country ``position`` (0 if unlisted)."""
    position = array_position(
        lit(list(countries)).cast("array<string>"), col("country")
    )
    indexed_df = counts_df.filter(col("activation_date").isNotNull()).select(
        "activation_date",
        position.alias("position"),
        when(position > 0, col("activations")).alias("activations"),
    )
    return (
        append_null_row(indexed_df)
        .cube("activation_date", "position")
        .agg(
            (grouping("activation_date") == 1).alias("is_total"),
            when(grouping("position") == 1, _ALL_COUNTRIES).alias("margin"),
            total("activations").alias("activations"),
        )
        .filter(col("is_total") | col("activation_date").isNotNull())
        .withColumn("position", coalesce("margin", "position"))
    )


def crosstab(counts_df: DataFrame, countries: Sequence[str]) -> DataFrame:
    """Pivot to one row per date and one column per listed country, with row and column totals.

    Unlisted countries are excluded from all cells and totals, but a date that has only unlisted
    countries keeps its row. Rows with a null date are ignored.
    """
    is_total = col("is_total")
    # Pivot on positions: countries that differ only by case would produce ambiguous columns.
    positions = range(1, len(countries) + 1)
    cells = array([str(position) for position in positions]).cast("array<bigint>")
    pivoted_df = (
        _with_margins(counts_df, countries)
        .repartition("activation_date")
        .groupBy("is_total", "activation_date")
        .pivot("position", [*positions, _ALL_COUNTRIES])
        .sum("activations")
        .select(
            row_no("activation_date"),
            label_or_total(show_date("activation_date"), is_total).alias("ga_date"),
            transform(cells, lambda cell: null_if_zero(cell, is_total)).alias("cells"),
            col(str(_ALL_COUNTRIES)).alias("grand_total"),
        )
    )
    names = column_names(countries)
    country_exprs = (f"cells[{index}] AS `{name}`" for index, name in enumerate(names))
    return with_headings(
        pivoted_df.selectExpr("row_no", "ga_date", *country_exprs, "grand_total"),
        {"ga_date": "Date", **dict(zip(names, countries)), "grand_total": GRAND_TOTAL},
    )


def drop_empty_unknown_column(df: DataFrame) -> DataFrame:
    """Drop the ``Unknown`` column if empty. Fixed cross-tabs always include it for a stable schema."""
    name = next(name for name, header in headings(df).items() if header == UNKNOWN)
    return df.drop(name) if df.filter(col(name) > 0).isEmpty() else df
