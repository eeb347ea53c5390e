"""Year-over-year comparisons that supplement the main report."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    grouping,
    lit,
    map_from_entries,
    sequence,
    struct,
    when,
)

from simtally.functions.measures import total
from simtally.operators.enrichment import (
    CARD_KEYS,
    drop_missing_ids,
    outside_segment,
    resolve_countries,
)
from simtally.operators.frames import append_null_row
from simtally.operators.period import require_period, filter_through_cutoff
from simtally.operators.summaries import (
    PERIOD_COUNT_COLUMNS,
    union_periods,
    sum_period_counts,
    with_change_metrics,
)
from simtally.plans.primary import count_current_and_prior, count_with_master
from simtally.settings import EU, SECONDARY_MARKETS, UNKNOWN
from simtally.sources.files import materialize
from simtally.sources.tables import Source, Tables


def group_country_yoy(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the EU year-over-year gap by sales group and country, including VCAS and subtotals."""
    tables = Tables.open(spark, source)
    counts = count_current_and_prior(
        tables, require_period(tables.feed(EU)), dated=False
    )
    labelled = counts.filter(col("country").isNotNull()).select(
        coalesce("group_label", lit(UNKNOWN)).alias("group_label"),
        "country",
        *PERIOD_COUNT_COLUMNS,
    )
    row_kind = (
        when(grouping("group_label") == 1, "total")
        .when(grouping("country") == 1, "subtotal")
        .otherwise("detail")
    )
    return with_change_metrics(
        append_null_row(labelled)
        .rollup("group_label", "country")
        .agg(row_kind.alias("row_kind"), *sum_period_counts())
        .filter(col("group_label").isNotNull() | (col("row_kind") == "total"))
        .select("row_kind", "group_label", "country", *PERIOD_COUNT_COLUMNS)
    )


def mtd_running_pace(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each EU country's daily month-to-date running total with the prior year's."""
    tables = Tables.open(spark, source)
    period = require_period(tables.feed(EU))
    counts = filter_through_cutoff(
        outside_segment(count_current_and_prior(tables, period)), period
    )
    map_entry = struct("day_no", struct(*PERIOD_COUNT_COLUMNS))
    day_spine = (
        counts.filter(col("country").isNotNull())
        .groupBy("country", "day_no")
        .agg(*sum_period_counts())
        .groupBy("country")
        .agg(map_from_entries(collect_list(map_entry)).alias("by_day"))
        .withColumn("day_no", explode(sequence(lit(1), lit(period.cutoff_day))))
    )
    daily_counts = col("by_day")[col("day_no")]
    running_window = Window.partitionBy("country").orderBy("day_no")
    return (
        day_spine.select(
            "country",
            "day_no",
            *(
                coalesce(daily_counts[name], lit(0)).alias(name)
                for name in PERIOD_COUNT_COLUMNS
            ),
        )
        .withColumn("current_running", F.sum("current_count").over(running_window))
        .withColumn("prior_running", F.sum("prior_count").over(running_window))
        .withColumn("running_gap", col("current_running") - col("prior_running"))
    )


def weekday_aligned_yoy(spark: SparkSession, source: Source) -> DataFrame:
    """Measure the calendar effect on each EU country's year-over-year gap.

    The same dates fall on different weekdays in the prior year. ``aligned_count`` uses the dates
    exactly 52 weeks earlier instead, and ``calendar_effect`` is the part of the gap this removes.
    """
    tables = Tables.open(spark, source)
    period = require_period(tables.feed(EU))
    aligned_days = [day - timedelta(weeks=52) for day in period.current_days]
    bounds = [*aligned_days, *period.prior_days]
    activations = union_periods(
        tables.feed(EU), tables.history(EU, days=(min(bounds), max(bounds)))
    )
    activation_date = col("activation_date")
    prior_count = col("prior_count")
    counts = count_with_master(
        tables,
        activations.select("sim_no", activation_date, *PERIOD_COUNT_COLUMNS),
        PERIOD_COUNT_COLUMNS,
    )
    return (
        outside_segment(counts)
        .filter(col("country").isNotNull())
        .groupBy("country")
        .agg(
            total("current_count").alias("current_count"),
            total(when(activation_date.between(*period.prior_days), prior_count)).alias(
                "prior_count"
            ),
            total(when(activation_date.between(*aligned_days), prior_count)).alias(
                "aligned_count"
            ),
        )
        .selectExpr(
            "*",
            "current_count - prior_count AS gap",
            "current_count - aligned_count AS aligned_gap",
            "aligned_count - prior_count AS calendar_effect",
        )
    )


def distinct_card_yoy(spark: SparkSession, source: Source) -> DataFrame:
    """Compare distinct card counts by EU country, using only dates within the period.

    Re-sent rows, duplicate master rows and a default id all inflate the report. Counting each card
    once per year and country shows whether a reported gap is real or caused by duplicates.
    """
    tables = Tables.open(spark, source)
    period = require_period(tables.feed(EU))
    current = tables.feed(EU).filter(col("activation_date") >= period.current_start)
    activations = union_periods(current, tables.history(EU, days=period.prior_days))
    counts = count_with_master(
        tables,
        drop_missing_ids(activations.select("sim_no", *PERIOD_COUNT_COLUMNS)),
        PERIOD_COUNT_COLUMNS,
    )
    return with_change_metrics(
        outside_segment(counts)
        .filter(col("country").isNotNull())
        .groupBy("sim_no", "country")
        .agg(
            *(
                F.max((col(name) > 0).cast("int")).alias(name)
                for name in PERIOD_COUNT_COLUMNS
            )
        )
        .groupBy("country")
        .agg(*sum_period_counts())
    )


def secondary_country_yoy(spark: SparkSession, source: Source) -> DataFrame:
    """Compare USA and THA year over year by country, using the EU feed's reporting period.

    Current counts come from the feed, with each row counted once per booking of its id in the
    period. Prior-year counts come directly from the history table.
    """
    tables = Tables.open(spark, source)
    period = require_period(tables.feed(EU))
    bookings = union_periods(
        tables.history(*SECONDARY_MARKETS, days=period.current_days),
        tables.history(*SECONDARY_MARKETS, days=period.prior_days),
    )
    feed_keys = tables.feed(*SECONDARY_MARKETS).select(
        *CARD_KEYS, lit(True).alias("in_feed")
    )
    card_counts = materialize(
        bookings.unionByName(
            feed_keys.filter(col("sim_no").isNotNull()), allowMissingColumns=True
        )
        .groupBy(*CARD_KEYS)
        .agg(*sum_period_counts(), count("in_feed").alias("feed_rows"))
        .withColumn("current_count", col("current_count") * col("feed_rows"))
        .filter(col("current_count") + col("prior_count") > 0)
        .drop("feed_rows")
    )
    with_country = resolve_countries(card_counts, tables.master(*SECONDARY_MARKETS))
    return with_change_metrics(
        with_country.groupBy("market", "country").agg(*sum_period_counts())
    )
