"""Daily, monthly and year-over-year activation trends by country."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    collect_list,
    date_add,
    dayofmonth,
    explode,
    get,
    least,
    lit,
    row_number,
    sequence,
    sort_array,
    when,
    year,
)

from simtally.functions.dates import month_start
from simtally.history.facts import (
    SERIES_KEYS,
    activation_facts,
    daily_series,
    primary_history_pairs,
)
from simtally.operators.summaries import (
    PERIOD_COUNT_COLUMNS,
    union_periods,
    sum_period_counts,
    with_change_metrics,
)
from simtally.sources.files import materialize
from simtally.sources.tables import Source, Tables

_BASELINE_WEEKS = 8


def _expand_yoy_periods(daily_counts: DataFrame) -> DataFrame:
    """Emit each daily count as current in its own ``month_start`` and as prior one year later."""
    month = month_start("activation_date")
    return union_periods(
        daily_counts.withColumn("month_start", month),
        daily_counts.withColumn("month_start", add_months(month, 12)),
        weight="activations",
    )


def country_yoy_backfill(spark: SparkSession, source: Source) -> DataFrame:
    """Backfill the EU year-over-year country comparison for every date in the history.

    The history is joined to the master only once. Each daily count then fans out to the report
    dates (at most 31) whose month-to-date period includes it.
    """
    non_vcas_country = when(~col("is_vcas"), col("country")).alias("country")
    daily_counts = materialize(
        primary_history_pairs(Tables.open(spark, source))
        .groupBy("activation_date", non_vcas_country)
        .agg(F.sum("activations").alias("activations"))
    )
    report_dates = daily_counts.select(
        col("activation_date").alias("report_date"),
        month_start("activation_date").alias("month_start"),
    ).distinct()
    return with_change_metrics(
        _expand_yoy_periods(daily_counts.filter(col("country").isNotNull()))
        .join(report_dates, "month_start")
        .filter(dayofmonth("activation_date") <= dayofmonth("report_date"))
        .groupBy("report_date", "country")
        .agg(*sum_period_counts())
    )


def monthly_country_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly activations per country with prior month, prior year, YTD and market share."""
    month = col("month_start")
    activations = F.sum("activations")
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("month_no")
    ytd_window = Window.partitionBy(*SERIES_KEYS, year(month)).orderBy(month)
    market_total = activations.over(Window.partitionBy("market", month))

    def lag_activations(months: int) -> Column:
        return coalesce(
            activations.over(series_window.rangeBetween(-months, -months)), lit(0)
        )

    return (
        activation_facts(Tables.open(spark, source))
        .groupBy(*SERIES_KEYS, month)
        .agg(activations.alias("activations"))
        .withColumn("month_no", year(month) * 12 + F.month(month))
        .select(
            *SERIES_KEYS,
            month,
            "activations",
            lag_activations(1).alias("previous_month"),
            lag_activations(12).alias("prior_year"),
            activations.over(ytd_window).alias("year_to_date"),
            (col("activations") / market_total).alias("market_share"),
        )
    )


def top_country_movers(
    spark: SparkSession, source: Source, places: int = 3
) -> DataFrame:
    """Rank the countries with the largest year-over-year gains and losses per market and month.

    The latest, partial month is compared with the same days of the prior year. Months where the
    market has no data for one of the two years are excluded.
    """
    day = col("activation_date")
    latest_date = col("latest_date")
    month = col("month_start")
    is_comparable = (month != month_start(latest_date)) | (
        dayofmonth(day) <= dayofmonth(latest_date)
    )
    market_window = Window.partitionBy("market", month)
    gap = col("gap")
    rank_window = Window.partitionBy("market", month, "direction").orderBy(
        F.abs(gap).desc(), "country"
    )
    monthly_counts = (
        _expand_yoy_periods(daily_series(Tables.open(spark, source)))
        .groupBy(*SERIES_KEYS, month)
        .agg(
            *(
                F.sum(col(name) * is_comparable.cast("int")).alias(name)
                for name in PERIOD_COUNT_COLUMNS
            ),
            *(F.max(name).alias(f"peak_{name}") for name in PERIOD_COUNT_COLUMNS),
        )
        .withColumn(
            "has_both_years",
            least(
                *(
                    F.max(f"peak_{name}").over(market_window)
                    for name in PERIOD_COUNT_COLUMNS
                )
            )
            > 0,
        )
    )
    return (
        with_change_metrics(monthly_counts)
        .filter(col("has_both_years") & (gap != 0))
        .withColumn("direction", when(gap > 0, "gain").otherwise("loss"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= places)
        .select(
            "market", month, "direction", "place", "country", *PERIOD_COUNT_COLUMNS, gap
        )
    )


def daily_volume_outliers(
    spark: SparkSession, source: Source, factor: float = 2.0, min_difference: int = 5
) -> DataFrame:
    """Find days when a country's activations spiked or dropped against its median for that weekday.

    The median covers the previous eight weeks. Each count is exploded to the later dates whose
    baseline includes it, so days with no activations are also checked without a date spine.
    """
    week_offset = col("weeks_later")
    count = col("activations")
    expected = col("expected")
    daily_baselines = (
        daily_series(Tables.open(spark, source))
        .repartition(*SERIES_KEYS)
        .withColumn("weeks_later", explode(sequence(lit(0), lit(_BASELINE_WEEKS))))
        .withColumn("activation_date", date_add("activation_date", week_offset * 7))
        .filter(col("activation_date") <= col("latest_date"))
        .groupBy(*SERIES_KEYS, "activation_date")
        .agg(
            F.sum(when(week_offset == 0, count).otherwise(0)).alias("activations"),
            sort_array(collect_list(when(week_offset > 0, count)), asc=False).alias(
                "baseline"
            ),
        )
    )
    # The baseline is sorted in descending order, so missing weeks act as trailing zeros.
    median_high, median_low = (
        coalesce(get("baseline", index), lit(0))
        for index in (_BASELINE_WEEKS // 2 - 1, _BASELINE_WEEKS // 2)
    )
    direction = when(count > expected * factor, "spike").when(
        count < expected / factor, "drop"
    )
    return (
        daily_baselines.withColumn("expected", (median_high + median_low) / 2)
        .filter(
            (expected > 0)
            & (F.abs(count - expected) >= min_difference)
            & direction.isNotNull()
        )
        .select(
            *SERIES_KEYS,
            "activation_date",
            count,
            expected,
            direction.alias("direction"),
        )
    )
