"""Show how the report normalizes raw input: cleaned ids, parsed dates and sales group labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, dayofmonth, month, year

from simtally.functions.dates import show_date
from simtally.functions.ids import drop_last_char
from simtally.operators.enrichment import with_segment
from simtally.settings import EU, MARKETS
from simtally.sources.tables import Source, Tables


def normalize_id(spark: SparkSession, source: Source) -> DataFrame:
    """Return each feed row's join keys: the cleaned id and a fallback without the check digit."""
    feeds = Tables.open(spark, source).feed(*MARKETS)
    return feeds.select(
        "market", "row_id", "sim_no", drop_last_char("sim_no").alias("fallback_id")
    )


def parse_date(spark: SparkSession, source: Source) -> DataFrame:
    """Return each EU feed row's date, formatted and split into parts. Invalid dates yield nulls."""
    activation_date = col("activation_date")
    return (
        Tables.open(spark, source)
        .feed(EU)
        .select(
            "row_id",
            activation_date,
            show_date(activation_date).alias("shown_date"),
            year(activation_date).alias("year_no"),
            month(activation_date).alias("month_no"),
            dayofmonth(activation_date).alias("day_no"),
        )
    )


def normalize_label(spark: SparkSession, source: Source) -> DataFrame:
    """Return each raw sales group name with its normalized label, VCAS flag and row count."""
    tables = Tables.open(spark, source)
    group_counts = (
        tables.master(EU).groupBy("group_name").agg(count("*").alias("master_rows"))
    )
    return with_segment(group_counts, tables.settings.segment_label).select(
        "group_name", "group_label", "is_vcas", "master_rows"
    )
