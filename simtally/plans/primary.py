"""EU report tables: details, daily counts and year-over-year comparisons.

The feed is assumed to cover the current month, so it is not filtered by date. Both years are
classified using the current master. The VCAS segment is reported separately and excluded from the
comparisons; SIMs missing from the master are treated as non-VCAS.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from simtally.functions.dates import show_date
from simtally.operators.enrichment import (
    ACTIVATION_KEYS,
    in_segment,
    outside_segment,
    left_join_counts_on_id,
    left_join_on_id,
    with_segment,
)
from simtally.operators.frames import union_all
from simtally.operators.joins import prefilter_by_ids, plan_salting
from simtally.operators.period import Period, build_period_table, require_period
from simtally.operators.summaries import (
    PERIOD_COUNT_COLUMNS,
    compare_by_country,
    compare_by_day,
    union_periods,
    summarize_by_date,
)
from simtally.session import run_concurrently
from simtally.settings import EU
from simtally.sources.files import materialize
from simtally.sources.tables import Source, Tables

_MASTER_COLUMNS = ("sim_no", "country", "group_name")


def join_with_master(tables: Tables, rows: DataFrame) -> DataFrame:
    """Left join EU activations to every master row with the same ID, adding country and segment."""
    joined_df = left_join_on_id(rows, tables.master(EU).select(*_MASTER_COLUMNS))
    return with_segment(joined_df, tables.settings.segment_label).drop(
        "group_name", "group_label"
    )


def count_with_master(
    tables: Tables, rows: DataFrame, counts: tuple[str, ...], selective: bool = True
) -> DataFrame:
    """Like :func:`join_with_master`, but aggregated: ``counts`` columns hold joined row counts."""
    joined_df = left_join_counts_on_id(
        rows, tables.master(EU).select(*_MASTER_COLUMNS), counts, selective
    )
    return with_segment(joined_df, tables.settings.segment_label)


def get_comparison_period(tables: Tables) -> Period:
    """Return the reporting period, opening the master concurrently as comparisons need it next."""
    period, _ = run_concurrently(
        tables.spark, lambda: require_period(tables.feed(EU)), lambda: tables.master(EU)
    )
    return period


def count_current_and_prior(
    tables: Tables, period: Period, dated: bool = True
) -> DataFrame:
    """Count current and prior-year activations, adding country and segment in one master join.

    Pass ``dated=False`` if dates are not needed, so each ID is joined to the master only once.
    """
    columns = ACTIVATION_KEYS if dated else ("sim_no",)
    current_df = tables.feed(EU).select(*columns)
    prior_df = tables.history(EU, days=period.prior_days).select(*columns)
    return count_with_master(
        tables, union_periods(current_df, prior_df), PERIOD_COUNT_COLUMNS
    )


def get_details_with_prior_counts(tables: Tables, period: Period) -> DataFrame:
    """Like :func:`count_current_and_prior`, but keep feed rows unaggregated for detail tables."""
    feed_df = tables.feed(EU).select(*ACTIVATION_KEYS)
    prior_df = tables.history(EU, days=period.prior_days)
    master_df = tables.master(EU).select(*_MASTER_COLUMNS)
    activations_df = union_periods(
        feed_df.withColumn("count", lit(1)),
        prior_df.groupBy(*ACTIVATION_KEYS).count(),
        weight="count",
    )
    filtered_master_df = prefilter_by_ids(master_df, union_all([feed_df, prior_df]))
    joined_df = plan_salting(["sim_no"], feed_df, master_df).join(
        activations_df, filtered_master_df, "left"
    )
    return with_segment(joined_df, tables.settings.segment_label).select(
        *ACTIVATION_KEYS, "country", "is_vcas", *PERIOD_COUNT_COLUMNS
    )


def select_detail_columns(rows: DataFrame) -> DataFrame:
    """Select the three columns common to all detail tables."""
    return rows.select(
        "sim_no", show_date("activation_date").alias("ga_date"), "country"
    )


def join_feed_with_master(tables: Tables) -> DataFrame:
    """Join the EU feed to the master, producing the rows for both EU detail tables."""
    return join_with_master(tables, tables.feed(EU).select(*ACTIVATION_KEYS))


def reporting_period(spark: SparkSession, source: Source) -> DataFrame:
    """Return the report date, the matching prior-year date range and their labels."""
    return build_period_table(Tables.open(spark, source).feed(EU)).drop(
        "current_month", "prior_month"
    )


def prior_year_scan(spark: SparkSession, source: Source) -> DataFrame:
    """Read EU history for the prior-year period, pushing the date filter down to the source."""
    tables = Tables.open(spark, source)
    period = require_period(tables.feed(EU))
    return tables.history(EU, days=period.prior_days).select(*ACTIVATION_KEYS)


def enrich_master(spark: SparkSession, source: Source) -> DataFrame:
    """Left join each EU feed row to all master rows with the same ID.

    ``master_rows`` is the match count: 0 means unmatched (no country), 2 or more means fan-out.
    """
    tables = Tables.open(spark, source)
    feed_df = tables.feed(EU).select("row_id", *ACTIVATION_KEYS)
    master_df = tables.master(EU).select(*_MASTER_COLUMNS, lit(True).alias("listed"))
    joined_df = materialize(left_join_on_id(feed_df, master_df))
    # A window partitioned by feed row would send all master rows of a hot key to one task.
    match_counts_df = joined_df.groupBy("row_id").agg(
        count("listed").alias("master_rows")
    )
    enriched_df = plan_salting(["row_id"], joined_df).join(joined_df, match_counts_df)
    return with_segment(enriched_df, tables.settings.segment_label).select(
        *feed_df.columns, "country", "group_label", "master_rows"
    )


def primary_detail(spark: SparkSession, source: Source) -> DataFrame:
    """Return EU activations outside the VCAS segment, with the country as stored in the master."""
    return select_detail_columns(
        outside_segment(join_feed_with_master(Tables.open(spark, source)))
    )


def segment_detail(spark: SparkSession, source: Source) -> DataFrame:
    """Return EU activations in the VCAS segment, with the country as stored in the master."""
    return select_detail_columns(
        in_segment(join_feed_with_master(Tables.open(spark, source)))
    )


def daily_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Count EU feed rows per date before the master join, so VCAS rows are included."""
    return summarize_by_date(Tables.open(spark, source).feed(EU))


def segment_daily_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Count VCAS segment activations per date."""
    tables = Tables.open(spark, source)
    feed_df = tables.feed(EU).select(*ACTIVATION_KEYS, lit(1).alias("activations"))
    counts_df = count_with_master(tables, feed_df, ("activations",))
    return summarize_by_date(in_segment(counts_df), "activations")


def country_yoy(spark: SparkSession, source: Source) -> DataFrame:
    """Compare EU activations by country with the same period last year.

    Includes feed rows without a date and excludes rows without a country.
    """
    tables = Tables.open(spark, source)
    period = get_comparison_period(tables)
    return compare_by_country(
        outside_segment(count_current_and_prior(tables, period, dated=False)), period
    )


def daily_yoy(spark: SparkSession, source: Source) -> DataFrame:
    """Compare EU activations by day of month with the same period last year.

    Includes rows without a country. Excludes rows without a date and days after the cutoff.
    """
    tables = Tables.open(spark, source)
    period = get_comparison_period(tables)
    return compare_by_day(
        outside_segment(count_current_and_prior(tables, period)), period
    )
