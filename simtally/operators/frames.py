"""General-purpose DataFrame utilities."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def append_null_row(rows: DataFrame) -> DataFrame:
    """Append an all-null row so that a rollup or cube still has a total when ``rows`` is empty."""
    return union_all([rows, rows.sparkSession.range(0, 1, numPartitions=1).select()])


def with_pushdown_barrier(rows: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add an expensive column and block predicate pushdown for filters on it.

    Spark pushes a filter down by inlining the expression, which is then evaluated twice. Filters
    on a generator's output cannot be pushed below it, and this one yields exactly one value.
    """
    return rows.withColumn(col_name, explode(array(expr)))


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. Unknown sizes are very large."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
