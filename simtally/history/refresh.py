"""Incrementally refresh stored activation facts without rescanning the history tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)

from simtally.functions.ids import drop_last_char
from simtally.functions.measures import total
from simtally.history.facts import (
    activation_facts,
    read_base_facts,
    fact_changes,
    has_facts,
    history_facts_build,
    read_current_facts,
)
from simtally.operators.enrichment import resolve_countries
from simtally.operators.frames import union_all
from simtally.operators.joins import split_by_keys
from simtally.session import parallel_map, run_concurrently
from simtally.settings import MARKETS, SECONDARY_MARKETS
from simtally.sources.files import Folder, materialize, resolve_output_folder
from simtally.sources.tables import HISTORIES, Source, Tables, table_name

_LOADED_MASTERS = tuple(table_name(market, "master") for market in SECONDARY_MARKETS)


def history_facts_refresh(
    spark: SparkSession,
    source: Source,
    output: Folder | None = None,
    new_rows: Source | None = None,
) -> DataFrame:
    """Apply new bookings and master loads to the facts in ``output`` and summarize the changes.

    ``new_rows`` holds the incremental rows of the three history tables and the USA and THA masters.
    ``source`` holds the tables without those rows; its histories are read only for the initial
    build. A new master row can reassign existing facts to another country. Changes are committed
    atomically, keyed by a checksum of the new rows, so the refresh is idempotent and safe to retry
    after an interruption.

    Returns fact counts (before, added, moved and after) per market, month and country.
    """
    tables = Tables.open(spark, source)
    folder = resolve_output_folder(spark, output, "facts")
    if not has_facts(spark, folder):
        history_facts_build(spark, tables, folder)
    if new_rows is None:
        increment = Tables(spark, lambda name: tables.raw(name).limit(0))
    else:
        increment = _materialize_new_rows(Tables.open(spark, new_rows, tables.settings))

    masters = {
        name: union_all([tables.raw(name), increment.raw(name)])
        for name in _LOADED_MASTERS
    }
    inputs = tables.replacing(masters | increment.raws(HISTORIES)).with_facts(None)
    change_log = fact_changes(spark, folder)
    refresh_id = _compute_checksum(increment)
    if refresh_id not in change_log.batches():
        added, moved = run_concurrently(
            spark,
            lambda: activation_facts(inputs, selective=True).withColumn(
                "change", lit("added")
            ),
            lambda: _build_country_restatements(
                read_current_facts(spark, folder), increment, inputs
            ),
        )
        change_log.write(added.unionByName(moved).hint("rebalance"), refresh_id)

    def sum_activations(change_type: str | None) -> Column:
        return total(when(col("change").eqNullSafe(change_type), col("activations")))

    net_change = sum(map(sum_activations, ("added", "moved_in", "moved_out")))
    # Reversal rows cancel the original facts in the sums, so no join on id is needed.
    stored_facts = [read_base_facts(spark, folder), change_log.read().drop("change")]
    return (
        union_all([*stored_facts, change_log.read(refresh_id, refresh_id)])
        .groupBy("market", "month_start", "country")
        .agg(
            (sum_activations(None) - net_change).alias("facts_before"),
            sum_activations("added").alias("added"),
            sum_activations("moved_in").alias("moved_in"),
            (-sum_activations("moved_out")).alias("moved_out"),
            sum_activations(None).alias("facts_after"),
            count("change").alias("changes"),
        )
        .filter((col("facts_after") > 0) | (col("changes") > 0))
        .drop("changes")
    )


def _materialize_new_rows(increment: Tables) -> Tables:
    """Materialize the new rows, since many steps reuse them and they may be costly to extract."""
    dfs = increment.raws([*HISTORIES, *_LOADED_MASTERS])
    return increment.replacing(
        dict(zip(dfs, parallel_map(increment.spark, materialize, dfs.values())))
    )


def _compute_checksum(increment: Tables) -> int:
    """Return an order-independent checksum of the new rows."""
    rows = union_all(
        [increment.history(*MARKETS), increment.master(*SECONDARY_MARKETS)]
    )
    row_hash = xxhash64(to_json(struct("*"))).cast("decimal(20)")
    return int(rows.agg(total(row_hash)).first()[0]) % 2**63


def _build_country_restatements(
    facts: DataFrame, increment: Tables, current: Tables
) -> DataFrame:
    """Return a reversal row and a restated row for each existing fact whose country changed."""
    new_master_rows = increment.master(*SECONDARY_MARKETS)
    short_id = drop_last_char("sim_no")
    # Equal ids are still equal after truncation, so one pass covers exact and truncated matches.
    join_keys = new_master_rows.select(
        explode(array("sim_no", short_id)).alias("short_id")
    )
    existing = facts.filter(col("market").isin(*SECONDARY_MARKETS)).withColumn(
        "short_id", short_id
    )
    matched, _ = split_by_keys(
        existing, join_keys, "short_id", 2 * new_master_rows.count()
    )
    affected = materialize(
        matched.drop("short_id").withColumnRenamed("country", "old_country")
    )

    def build_entry(change_type: str, country_col: str, sign: int) -> Column:
        delta = (sign * col("activations")).alias("activations")
        return struct(
            lit(change_type).alias("change"), col(country_col).alias("country"), delta
        )

    entries = array(
        build_entry("moved_out", "old_country", -1),
        build_entry("moved_in", "country", 1),
    )
    return (
        resolve_countries(affected, current.master(*SECONDARY_MARKETS))
        .filter(col("country") != col("old_country"))
        .select(*facts.drop("country", "activations").columns, inline(entries))
    )
