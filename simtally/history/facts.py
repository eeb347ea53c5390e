"""Activation fact table: dated history rows for all markets, enriched with country and segment."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_distinct, lit

from simtally.functions.dates import month_start
from simtally.functions.text import category_or_unknown
from simtally.operators.enrichment import resolve_countries
from simtally.operators.joins import split_by_keys, sum_counts
from simtally.plans.primary import count_with_master
from simtally.session import run_concurrently
from simtally.settings import EU, SECONDARY_MARKETS
from simtally.sources.batch_tables import BatchTable
from simtally.sources.files import (
    Folder,
    materialize,
    resolve_output_folder,
    read_text,
    replace_table,
    write_text,
)
from simtally.sources.tables import HISTORIES, MASTERS, Source, Tables

SERIES_KEYS = ("market", "country")

_BUILT = "_BUILT"
_STORED_SCHEMA = (
    "sim_no string, activation_date date, country string, is_vcas boolean, activations bigint, "
    "market string, month_start date"
)


def primary_history_pairs(tables: Tables, selective: bool = False) -> DataFrame:
    """Join dated EU history rows to the master table; ``activations`` counts identical matches."""
    history = tables.history(EU).filter(col("activation_date").isNotNull())
    rows = history.select("sim_no", "activation_date", lit(1).alias("activations"))
    return count_with_master(tables, rows, ("activations",), selective)


def activation_facts(tables: Tables, selective: bool = False) -> DataFrame:
    """Return the fact table. Rows are weighted, so sum ``activations`` instead of counting rows.

    Counting rules differ by market: an EU row counts once per matching master row, a USA or THA
    row exactly once. Countries are trimmed and default to ``Unknown``. Set ``selective`` when the
    history matches only a small fraction of the master rows, to avoid shuffling the rest.
    """
    if tables.facts is not None:
        return tables.facts
    tables.raws([*MASTERS, *HISTORIES])
    history = tables.history(*SECONDARY_MARKETS).filter(
        col("activation_date").isNotNull()
    )
    joined, resolved = run_concurrently(
        tables.spark,
        lambda: primary_history_pairs(tables, selective),
        lambda: resolve_countries(
            history, tables.master(*SECONDARY_MARKETS), selective
        ),
    )
    primary = joined.withColumns(
        {"market": lit(EU), "country": category_or_unknown("country")}
    )
    secondary = resolved.withColumns({"is_vcas": lit(False), "activations": lit(1)})
    columns = (
        "sim_no",
        "activation_date",
        "country",
        "is_vcas",
        "activations",
        "market",
    )
    facts = primary.select(*columns).union(secondary.select(*columns))
    return facts.withColumn("month_start", month_start("activation_date"))


def has_facts(spark: SparkSession, folder: Folder) -> bool:
    """Return whether :func:`history_facts_build` has finished writing to ``folder``."""
    return read_text(spark, f"{os.fspath(folder)}/facts/{_BUILT}") is not None


def fact_changes(spark: SparkSession, folder: Folder) -> BatchTable:
    """Return the refresh changelog for the facts in ``folder``. Negative counts are retractions.

    The changelog is stored inside the fact table's directory, so a full rebuild clears it.
    """
    path = f"{os.fspath(folder)}/facts/_changes"
    return BatchTable(spark, path, f"{_STORED_SCHEMA}, change string")


def read_base_facts(spark: SparkSession, folder: Folder) -> DataFrame:
    """Read the base snapshot that :func:`history_facts_build` wrote to ``folder``."""
    return spark.read.schema(_STORED_SCHEMA).parquet(f"{os.fspath(folder)}/facts")


def read_current_facts(spark: SparkSession, folder: Folder) -> DataFrame:
    """Read the :func:`history_facts_build` snapshot in ``folder`` and apply its changelog."""
    base_facts = read_base_facts(spark, folder)
    changelog = fact_changes(spark, folder)
    if not changelog.batches():
        return base_facts
    changes = changelog.read().drop("change")
    activations = col("activations")
    affected, unaffected = split_by_keys(
        base_facts.unionByName(changes), changes.filter(activations < 0), "sim_no"
    )
    return unaffected.unionByName(
        sum_counts(affected, ["activations"]).filter(activations > 0)
    )


def with_stored_facts(tables: Tables, folder: Folder) -> Tables:
    """Return ``tables`` with the fact table loaded from ``folder``."""
    return tables.with_facts(read_current_facts(tables.spark, folder))


def daily_counts(tables: Tables) -> DataFrame:
    """Sum activations per market, country and date. Output grows with dates, not input rows."""
    return materialize(
        activation_facts(tables)
        .groupBy(*SERIES_KEYS, "activation_date")
        .agg(F.sum("activations").alias("activations"))
    )


def daily_series(tables: Tables) -> DataFrame:
    """Return :func:`daily_counts` joined with each market's ``latest_date``."""
    daily = daily_counts(tables)
    latest_dates = daily.groupBy("market").agg(
        F.max("activation_date").alias("latest_date")
    )
    return daily.join(broadcast(latest_dates), "market")


def history_facts_build(
    spark: SparkSession, source: Source, output: Folder | None = None
) -> DataFrame:
    """Write the fact table to ``<output>/facts``, partitioned by market and month.

    Returns monthly control totals computed from the written table.
    """
    partition_cols = ("market", "month_start")
    # Rebalance to keep the file count per month low while still splitting very large months.
    facts = activation_facts(Tables.open(spark, source)).hint(
        "rebalance", *partition_cols
    )
    path = f"{resolve_output_folder(spark, output, 'facts')}/facts"
    stored_facts = replace_table(facts, path, *partition_cols)
    write_text(spark, f"{path}/{_BUILT}", "")
    return stored_facts.groupBy(*partition_cols, "country", "is_vcas").agg(
        F.sum("activations").alias("activations"),
        count_distinct("sim_no").alias("distinct_sims"),
    )
