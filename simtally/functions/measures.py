"""Column expressions for aggregating, comparing and formatting counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, rint, try_divide, when

from simtally.settings import GRAND_TOTAL


def total(count: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(count), lit(0))


def as_count(cell: Column) -> Column:
    """Cast a cell to long, treating blanks and non-integer strings as 0."""
    return coalesce(cell.try_cast("long"), lit(0))


def percent_change(delta: Column, prior: Column) -> Column:
    """Return ``delta`` as a percentage of ``prior`` to two decimal places, or 0 if ``prior`` is 0.

    The double is scaled and rounded half to even. ``round`` and ``bround`` use its decimal
    representation and break ties differently. Adding zero normalizes ``-0.0`` to ``0.0``.
    """
    percent = coalesce(try_divide(delta, prior) * 100, lit(0.0))
    return rint(percent * 100) / 100 + 0.0


def null_if_zero(count: Column, is_total: Column) -> Column:
    """Replace zero counts in a crosstab with null, except in totals."""
    return when(count != 0, count).when(is_total, 0)


def label_or_total(label: Column, is_total: Column) -> Column:
    """Return a summary row's label: its grouping key, or ``Grand Total`` for the total row."""
    return when(is_total, GRAND_TOTAL).otherwise(label.cast("string"))
