"""USA and THA report tables: details and date-by-country crosstabs.

These feeds contain only IDs. Dates are looked up by exact ID in the market's full history.
Countries are looked up in its master by exact ID, falling back to the ID without its check digit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, count, explode, lit, when

from simtally.functions.dates import show_date
from simtally.functions.measures import total
from simtally.operators.crosstab import crosstab, listed_countries, observed_countries
from simtally.operators.enrichment import (
    CARD_KEYS,
    count_by_history_date,
    join_history_dates,
    last_loaded,
    resolve_countries,
)
from simtally.operators.frames import union_all
from simtally.operators.summaries import unpivot_counts
from simtally.settings import SECONDARY_MARKETS, THA, UNKNOWN, USA
from simtally.sources.files import (
    Folder,
    materialize,
    resolve_output_folder,
    replace_table,
)
from simtally.sources.tables import Source, Tables


def resolved_feeds(tables: Tables) -> DataFrame:
    """Return every USA and THA feed row with its ``match_kind`` and ``country``."""
    feeds_df = tables.feed(*SECONDARY_MARKETS).select("market", "row_id", "sim_no")
    return resolve_countries(feeds_df, tables.master(*SECONDARY_MARKETS))


def join_feeds_with_bookings(tables: Tables, *markets: str) -> DataFrame:
    """Join the given markets' feeds to their booking history and resolve each row's country."""
    feed_df, master_df, history_df = tables.market(*markets)
    # Keep row_id if present so salting can distribute the otherwise identical rows of a hot key.
    feed_ids_df = feed_df.drop("iccid", "received_at", "activation_date")
    return join_history_dates(feed_ids_df, master_df, history_df).drop("row_id")


def select_market_detail_columns(pairs: DataFrame) -> DataFrame:
    """Select the output columns of :func:`market_detail`."""
    return pairs.select(
        "market",
        col("sim_no").alias("feed_sim_no"),
        when(col("booked"), col("sim_no")).alias("sim_no"),
        show_date("activation_date").alias("ga_date"),
        "country",
    )


def count_market_activations(tables: Tables, *markets: str) -> DataFrame:
    """Count the rows of :func:`market_detail` by market, date and country."""
    return count_by_history_date(*tables.market(*markets))


def filter_by_market(rows: DataFrame, market: str) -> DataFrame:
    """Filter to one market and drop the ``market`` column."""
    return rows.filter(col("market") == market).drop("market")


def build_fixed_crosstab(tables: Tables, counts: DataFrame) -> DataFrame:
    """Pivot on the configured countries, always including an ``Unknown`` column."""
    return crosstab(counts, listed_countries(tables.settings.fixed_countries))


def build_dynamic_crosstab(counts: DataFrame) -> DataFrame:
    """Pivot on the observed countries. ``counts`` is read twice, so materialize it first."""
    return crosstab(counts, observed_countries(counts))


def last_wins_lookup(spark: SparkSession, source: Source) -> DataFrame:
    """Return each USA and THA SIM's current country from its most recently loaded master row."""
    masters_df = Tables.open(spark, source).master(*SECONDARY_MARKETS)
    return (
        masters_df.filter(col("sim_no").isNotNull())
        .groupBy(*CARD_KEYS)
        .agg(last_loaded().alias("last"), count("*").alias("master_rows"))
        .select(*CARD_KEYS, "last.country", "last.load_seq", "master_rows")
    )


def fallback_lookup(spark: SparkSession, source: Source) -> DataFrame:
    """Return each USA and THA feed row's country and whether the exact or truncated ID matched."""
    return resolved_feeds(Tables.open(spark, source))


def market_detail(spark: SparkSession, source: Source) -> DataFrame:
    """Return USA and THA activations, joining each feed row to all history rows with the same ID.

    ``sim_no`` is the ID in the history, so it is null for a SIM that was never booked.
    ``feed_sim_no`` keeps these unmatched rows traceable.
    """
    return select_market_detail_columns(
        join_feeds_with_bookings(Tables.open(spark, source), *SECONDARY_MARKETS)
    )


def market_pivot_fixed(spark: SparkSession, source: Source) -> DataFrame:
    """Pivot USA activations by date and configured country; cells and totals exclude all others."""
    tables = Tables.open(spark, source)
    return build_fixed_crosstab(tables, count_market_activations(tables, USA))


def market_pivot_dynamic(
    spark: SparkSession, source: Source, output: Folder | None = None
) -> DataFrame:
    """Pivot THA activations by date and observed country.

    Writes the wide table, whose schema depends on the data, to ``output``. Returns its cells in
    long format, so the result has a stable schema.
    """
    counts = materialize(count_market_activations(Tables.open(spark, source), THA))
    path = f"{resolve_output_folder(spark, output, 'crosstab')}/market_pivot_dynamic"
    return unpivot_counts(replace_table(build_dynamic_crosstab(counts), path)).select(
        "row_no",
        "col_no",
        col("row_label").alias("ga_date"),
        col("measure").alias("country"),
        col("cell_value").alias("activations"),
    )


def align_categories(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the countries in USA activations with the fixed crosstab columns.

    A null ``col_no`` marks a country whose activations are silently excluded from the crosstab.
    """
    tables = Tables.open(spark, source)
    configured_countries = list(tables.settings.fixed_countries)
    configured_df = spark.range(0, 1, numPartitions=1).select(
        explode(lit(configured_countries).cast("array<string>")).alias("country")
    )
    country = col("country")
    has_date = col("activation_date").isNotNull()
    has_column = country.isin(configured_countries) | (
        (country == UNKNOWN) & (col("dated_rows") > 0)
    )
    position = array_position(
        lit(listed_countries(configured_countries)), country
    ).cast("int")
    return (
        union_all([count_market_activations(tables, USA), configured_df])
        .groupBy(country)
        .agg(
            total(when(has_date, col("activations"))).alias("dated_rows"),
            total(when(~has_date, col("activations"))).alias("undated_rows"),
        )
        .select(
            country,
            when(has_column, position).alias("col_no"),
            "dated_rows",
            "undated_rows",
        )
    )
