"""Assemble the ten tables of the month-to-date report, joining each large table only once."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from simtally.operators.enrichment import in_segment, outside_segment
from simtally.operators.frames import cached
from simtally.operators.period import Period
from simtally.operators.summaries import (
    compare_by_country,
    compare_by_day,
    sum_period_counts,
    summarize_by_date,
)
from simtally.plans.primary import (
    select_detail_columns,
    count_current_and_prior,
    get_details_with_prior_counts,
)
from simtally.plans.secondary import (
    select_market_detail_columns,
    build_dynamic_crosstab,
    build_fixed_crosstab,
    count_market_activations,
    join_feeds_with_bookings,
    filter_by_market,
)
from simtally.session import run_concurrently
from simtally.settings import EU, SECONDARY_MARKETS, THA, USA
from simtally.sources.files import materialize
from simtally.sources.tables import Tables, table_name


def build_primary_details(joined_df: DataFrame) -> dict[str, DataFrame]:
    """Return the two EU detail tables by name, built from the feed joined to the master."""
    return {
        "primary_detail": select_detail_columns(outside_segment(joined_df)),
        "segment_detail": select_detail_columns(in_segment(joined_df)),
    }


def build_secondary_details(joined_df: DataFrame) -> dict[str, DataFrame]:
    """Return the USA and THA detail tables by name, built from the feeds joined to history."""
    details_df = select_market_detail_columns(joined_df)
    return {
        table_name(market, "detail"): filter_by_market(details_df, market)
        for market in SECONDARY_MARKETS
    }


def build_primary_summaries(
    tables: Tables, period: Period, joined_df: DataFrame
) -> dict[str, DataFrame]:
    """Return the four EU summaries by name. ``joined_df`` covers both years and is read once."""
    counts_df = materialize(
        joined_df.groupBy("activation_date", "country", "is_vcas").agg(
            *sum_period_counts()
        )
    )
    current_counts_df = counts_df.filter(col("current_count") > 0)
    return {
        "country_yoy": compare_by_country(outside_segment(counts_df), period),
        "daily_summary": summarize_by_date(tables.feed(EU)),
        "segment_daily_summary": summarize_by_date(
            in_segment(current_counts_df), "current_count"
        ),
        "daily_yoy": compare_by_day(outside_segment(counts_df), period),
    }


def build_secondary_summaries(
    tables: Tables, counts_df: DataFrame
) -> dict[str, DataFrame]:
    """Return both crosstabs by name. ``counts_df`` (per market, date and country) is read once."""
    counts_df = materialize(counts_df)
    return {
        "market_pivot_fixed": build_fixed_crosstab(
            tables, filter_by_market(counts_df, USA)
        ),
        "market_pivot_dynamic": build_dynamic_crosstab(
            filter_by_market(counts_df, THA)
        ),
    }


@contextmanager
def report_tables(tables: Tables, period: Period) -> Iterator[dict[str, DataFrame]]:
    """Yield all ten tables by name. Details and summaries share cached joins within the context."""
    primary_df, secondary_df = run_concurrently(
        tables.spark,
        lambda: get_details_with_prior_counts(tables, period),
        lambda: join_feeds_with_bookings(tables, *SECONDARY_MARKETS),
    )
    with cached(primary_df), cached(secondary_df):
        counts_df = secondary_df.groupBy("market", "activation_date", "country").agg(
            count("*").alias("activations")
        )
        primary_summaries, crosstabs = run_concurrently(
            tables.spark,
            lambda: build_primary_summaries(tables, period, primary_df),
            lambda: build_secondary_summaries(tables, counts_df),
        )
        current_df = primary_df.filter(col("current_count") > 0)
        yield build_primary_details(current_df) | build_secondary_details(
            secondary_df
        ) | primary_summaries | crosstabs


def build_summary_tables(tables: Tables, period: Period) -> dict[str, DataFrame]:
    """Return the six summaries by name, skipping the row-level joins that only details need."""
    primary_summaries, crosstabs = run_concurrently(
        tables.spark,
        lambda: build_primary_summaries(
            tables, period, count_current_and_prior(tables, period)
        ),
        lambda: build_secondary_summaries(
            tables, count_market_activations(tables, *SECONDARY_MARKETS)
        ),
    )
    return primary_summaries | crosstabs
