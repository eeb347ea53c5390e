"""Centralized loading, column validation and cleaning for the nine input tables."""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, lit

from simtally.functions.dates import feed_date
from simtally.functions.ids import clean_id
from simtally.operators.conform import conform_columns
from simtally.operators.frames import union_all
from simtally.session import parallel_map
from simtally.settings import EU, MARKETS, Settings

WORKBOOKS = "feed_workbooks"
OUTLET_WORKBOOKS = "outlet_workbooks"
# Start and end dates, both inclusive.
DateRange = tuple[date, date]


def table_name(market: str, kind: str) -> str:
    """Return the name of a market's ``feed``, ``master`` or ``history`` table, e.g. ``eu_feed``."""
    return f"{market.lower()}_{kind}"


FEEDS = tuple(table_name(market, "feed") for market in MARKETS)
MASTERS = tuple(table_name(market, "master") for market in MARKETS)
HISTORIES = tuple(table_name(market, "history") for market in MARKETS)


def get_table_path(folder: str | os.PathLike, name: str) -> str:
    """Return a table's Parquet path under ``folder``. It may be a file or a directory."""
    return f"{os.fspath(folder)}/{name}.parquet"


def clean_feed(raw: DataFrame, market: str, settings: Settings) -> DataFrame:
    """Add ``market``, the cleaned ``sim_no`` and ``activation_date`` (null for non-EU rows)."""
    if market != EU:
        date_col = lit(None).cast("date")
    elif dict(raw.dtypes)["ga_date"].startswith(("date", "timestamp")):
        date_col = col("ga_date").cast("date")
    else:
        date_col = feed_date(col("ga_date").cast("string"), settings.extra_date_formats)
    return raw.withColumns(
        {
            "market": lit(market),
            "sim_no": clean_id(col("iccid")),
            "activation_date": date_col,
        }
    )


def clean_master(raw: DataFrame, market: str) -> DataFrame:
    """Add ``market``, clean ``sim_no`` and add a null ``load_seq`` if the column is missing."""
    columns = {"market": lit(market), "sim_no": clean_id(col("sim_no"))}
    if "load_seq" not in raw.columns:
        columns["load_seq"] = lit(None).cast("long")
    return raw.withColumns(columns)


def clean_history(raw: DataFrame, market: str) -> DataFrame:
    """Add ``market``, clean ``sim_no`` and cast ``activation_date`` to a date."""
    return raw.select(
        lit(market).alias("market"),
        clean_id(col("sim_no")).alias("sim_no"),
        col("activation_date").cast("date").alias("activation_date"),
    )


def _filter_date_range(raw: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Filter to an inclusive date range, using the column's native type for predicate pushdown."""
    date_col = col("activation_date")
    data_type = raw.schema["activation_date"].dataType
    lower = lit(start_date).cast(data_type)
    upper = date_add(lit(end_date), 1).cast(data_type)
    return raw.filter((date_col >= lower) & (date_col < upper))


class Tables:
    """Source-agnostic access to the feed, master and history tables of the three markets.

    Args:
        spark: The Spark session.
        load: Loads a table by name, e.g. ``eu_feed``. Called lazily, once for each table
            that a job uses.
        settings: Accepted column headers, the segment and the fixed crosstab's columns.
        facts: The materialized activation facts, if available. Analyses read these instead of
            recomputing the join between the history and master tables.
        load_days: Like ``load``, but for a date range of a history table. Database sources use
            the range to partition the read. The result may include dates outside the range.
    """

    def __init__(
        self,
        spark: SparkSession,
        load: Callable[[str], DataFrame],
        settings: Settings = Settings(),
        facts: DataFrame | None = None,
        load_days: Callable[[str, DateRange], DataFrame] | None = None,
    ):
        self.spark = spark
        self.settings = settings
        self.facts = facts
        self._load = load
        self._load_days = load_days
        self._opened: dict[str, DataFrame] = {}
        self._cleaned: dict[str, DataFrame] = {}

    @classmethod
    def open(
        cls, spark: SparkSession, source: Source, settings: Settings = Settings()
    ) -> Tables:
        """Open a Parquet folder or DataFrame mapping. Return a ``Tables`` instance unchanged."""
        if isinstance(source, Tables):
            return source
        if isinstance(source, Mapping):
            return cls(spark, source.__getitem__, settings)
        return cls(
            spark,
            lambda name: spark.read.parquet(get_table_path(source, name)),
            settings,
        )

    def replacing(
        self, overrides: Mapping[str, DataFrame | Callable[[], DataFrame]]
    ) -> Tables:
        """Return a copy with the given table overrides. Callables are evaluated lazily."""

        def load(name: str) -> DataFrame:
            if name not in overrides:
                return self.raw(name)
            return overrides[name]() if callable(overrides[name]) else overrides[name]

        def load_days(name: str, days: DateRange) -> DataFrame:
            return load(name) if name in overrides else self._load_days(name, days)

        return Tables(
            self.spark, load, self.settings, self.facts, self._load_days and load_days
        )

    def with_facts(self, facts: DataFrame | None) -> Tables:
        """Return a copy that uses the given materialized facts, or no facts if ``None``."""
        return Tables(self.spark, self.raw, self.settings, facts, self._load_days)

    def raw(self, name: str) -> DataFrame:
        """Return a table with canonical column names and unmodified values."""
        if name not in self._opened:
            self._opened[name] = conform_columns(
                self._load(name), *self._columns_of(name), name
            )
        return self._opened[name]

    def has_opened(self, *names: str) -> bool:
        """Return whether any of the named tables has been loaded."""
        return any(name in self._opened for name in names)

    def raws(self, names: Sequence[str]) -> dict[str, DataFrame]:
        """Return raw tables by name, listing their files and reading their schemas in parallel."""
        unopened = [name for name in names if name not in self._opened]
        if len(unopened) > 1:
            parallel_map(self.spark, self.raw, unopened)
        return {name: self.raw(name) for name in names}

    def feed(self, *markets: str) -> DataFrame:
        """Return the union of the markets' cleaned feed tables; see :func:`clean_feed`."""
        return self._stack("feed", markets, partial(clean_feed, settings=self.settings))

    def master(self, *markets: str) -> DataFrame:
        """Return the union of the markets' cleaned master tables; see :func:`clean_master`."""
        return self._stack("master", markets, clean_master)

    def history(self, *markets: str, days: DateRange | None = None) -> DataFrame:
        """Return the union of the markets' history tables, pushing down any ``days`` filter."""
        if days is None:
            return self._stack("history", markets, clean_history)
        return union_all(
            clean_history(self._raw_days(table_name(market, "history"), days), market)
            for market in markets
        )

    def market(self, *markets: str) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the markets' feed, master and history tables, loading them in parallel."""
        self.raws(
            [
                table_name(m, kind)
                for m in markets
                for kind in ("feed", "master", "history")
            ]
        )
        return self.feed(*markets), self.master(*markets), self.history(*markets)

    def _raw_days(self, name: str, days: DateRange) -> DataFrame:
        if self._load_days is None:
            return _filter_date_range(self.raw(name), *days)
        partitioned_df = conform_columns(
            self._load_days(name, days), *self._columns_of(name), name
        )
        return _filter_date_range(partitioned_df, *days)

    def _stack(
        self,
        kind: str,
        markets: Sequence[str],
        clean_fn: Callable[[DataFrame, str], DataFrame],
    ) -> DataFrame:
        raw_tables = self.raws([table_name(market, kind) for market in markets])
        for (name, raw), market in zip(raw_tables.items(), markets):
            if name not in self._cleaned:
                self._cleaned[name] = clean_fn(raw, market)
        return union_all(self._cleaned[name] for name in raw_tables)

    def _columns_of(self, name: str) -> tuple[dict[str, Sequence[str]], Sequence[str]]:
        """Return a table's required columns with their accepted aliases, and optional columns."""
        if name in FEEDS:
            required = {"iccid": (*self.settings.id_headers, "iccid")}
            if name == table_name(EU, "feed"):
                required["ga_date"] = (*self.settings.date_headers, "ga_date")
            return required, ("row_id", "received_at")
        if name == table_name(EU, "master"):
            columns, optional = ("sim_no", "country", "group_name"), ()
        elif name in MASTERS:
            columns, optional = ("sim_no", "country"), ("load_seq",)
        elif name in HISTORIES:
            columns, optional = ("sim_no", "activation_date"), ()
        elif name == WORKBOOKS:
            columns, optional = ("file_id", "file_name", "received_at", "xlsx"), (
                "path",
            )
        elif name == OUTLET_WORKBOOKS:
            columns = ("file_id", "outlet_id", "file_name", "received_at", "xlsx")
            optional = ("path",)
        else:
            raise KeyError(f"There is no input table named {name}")
        return {column: (column,) for column in columns}, optional


Source = str | os.PathLike | Mapping[str, DataFrame] | Tables
