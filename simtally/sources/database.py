"""Read the master and history tables from a relational database through JDBC.

If a database has no Spark dialect that handles timestamps, Spark converts them using the JVM's
calendar. Run the JVMs in UTC, and expect timestamps before 1582 to shift by several days.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime, time, timedelta
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from simtally.operators.conform import find_column
from simtally.settings import Settings
from simtally.sources.tables import DateRange, Tables

# Candidate columns for range-partitioned reads, in priority order.
_RANGE_COLUMNS = ("activation_date", "load_seq", "sim_no")
# Placeholder dates such as 1970-01-01 would skew the range, putting all real rows in one partition.
_MIN_VALID_DATES = {"date": "1971-01-01", "timestamp_ntz": "1971-01-01 00:00:00"}


def _to_sql_literal(value: object) -> str:
    quoted = "'" + str(value).replace("'", "''") + "'"
    return quoted if isinstance(value, str | date) else str(value)


def compute_partition_bounds(lower, upper, num_partitions: int) -> list:
    """Return the distinct boundaries that evenly split a numeric, date or timestamp range."""
    return sorted(
        {
            lower + (upper - lower) * i // num_partitions
            for i in range(1, num_partitions)
        }
    )


def build_range_predicates(column: str, bounds: Sequence) -> list[str] | None:
    """Build partition predicates from ascending ``bounds``. Each can use an index on ``column``.

    The first and last partitions are open-ended, and the first also includes nulls. Spark's JDBC
    partition options do the same, but do not support strings or timestamps without a time zone.
    """
    if not bounds:
        return None
    bounds = list(map(_to_sql_literal, bounds))
    inner = [
        f"{column} >= {start} AND {column} < {end}" for start, end in pairwise(bounds)
    ]
    return [
        f"{column} IS NULL OR {column} < {bounds[0]}",
        *inner,
        f"{column} >= {bounds[-1]}",
    ]


@dataclass(frozen=True)
class Database:
    """Caller-supplied JDBC connection settings. The library hardcodes no connection details.

    Attributes:
        url: The JDBC URL. The JDBC driver jar must be on Spark's classpath.
        options: Additional options for Spark's JDBC source, such as ``user`` and ``password``.
        table_names: Overrides for the default table names, such as ``eu_master``.
        connections: The number of partitions to read in parallel per table.
        divide_by: The column or SQL expression used to range-partition each table. Defaults to
            the date, load order or ID column, in that order. It should be indexed.
        quote: The database's identifier quote character.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    table_names: Mapping[str, str] = field(default_factory=dict)
    connections: int = 8
    divide_by: Mapping[str, str] = field(default_factory=dict)
    quote: str = '"'

    def tables(self, spark: SparkSession, settings: Settings = Settings()) -> Tables:
        """Return the database as a job source, with column pruning and date filter pushdown."""
        read = partial(self.read, spark)
        return Tables(spark, read, settings, load_days=read)

    def read(
        self, spark: SparkSession, name: str, days: DateRange | None = None
    ) -> DataFrame:
        """Read a full table. For a history, pass the ``days`` to be kept to partition by them."""
        return self._scan(
            spark, self.table_names.get(name, name), self.predicates(spark, name, days)
        )

    def predicates(
        self, spark: SparkSession, name: str, days: DateRange | None = None
    ) -> list[str] | None:
        """Return the partition predicates. Every row, even with nulls, matches exactly one."""
        table = self.table_names.get(name, name)
        if (column := self.divide_by.get(name)) is None:
            columns = self._scan(spark, table).columns
            index = find_column(columns, _RANGE_COLUMNS)
            column = (
                None if index is None else f"{self.quote}{columns[index]}{self.quote}"
            )
        if column is None or self.connections <= 1:
            return None

        ((_, dtype),) = self._query(
            spark, f"SELECT {column} AS cut FROM {table}"
        ).dtypes
        if dtype == "string":
            return build_range_predicates(
                column, list(self._quantiles(spark, table, column))
            )
        if days and dtype in _MIN_VALID_DATES:
            bounds = [days[0], days[1] + timedelta(days=1)]
            bounds = (
                bounds
                if dtype == "date"
                else [datetime.combine(day, time()) for day in bounds]
            )
        else:
            where_clause = (
                f" WHERE {column} >= '{_MIN_VALID_DATES[dtype]}'"
                if dtype in _MIN_VALID_DATES
                else ""
            )
            query = f"SELECT MIN({column}) AS lowest, MAX({column}) AS highest FROM {table}{where_clause}"
            bounds = self._query(spark, query).first()
        if bounds[0] is None:
            return None
        return build_range_predicates(
            column, compute_partition_bounds(*bounds, self.connections)
        )

    def _quantiles(self, spark: SparkSession, table: str, column: str) -> Iterator[str]:
        """Yield the quantile boundaries of a string column by paging through it once in order.

        Equal-width ranges would be skewed, because IDs share a common prefix.
        """
        (row_count,) = self._query(
            spark, f"SELECT COUNT({column}) AS filled FROM {table}"
        ).first()
        # Some databases treat a backslash in a literal as an escape, so skip values containing one.
        predicate, skipped = f"{column} IS NOT NULL", 0
        while row_count > self.connections:
            offset_sql = f"OFFSET {row_count // self.connections + skipped} ROWS FETCH NEXT 1 ROW ONLY"
            query = f"SELECT {column} AS cut FROM {table} WHERE {predicate} ORDER BY 1 {offset_sql}"
            if (row := self._query(spark, query).first()) is None:
                return
            skipped = skipped + 1 if "\\" in row[0] else 0
            if not skipped:
                predicate = f"{column} > {_to_sql_literal(row[0])}"
                yield row[0]

    def _query(self, spark: SparkSession, statement: str) -> DataFrame:
        return self._scan(spark, f"({statement}) answer")

    def _scan(
        self, spark: SparkSession, table: str, predicates: list[str] | None = None
    ) -> DataFrame:
        properties = {
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
            **self.options,
        }
        return spark.read.jdbc(
            self.url, table, predicates=predicates, properties=properties
        )
