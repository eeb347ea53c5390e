"""Time series models of each country's daily volume.

Spark aggregates the histories to one count per market, country and day. Each series is bounded in
size by the date range, and is fitted independently within a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    date_from_unix_date,
    sort_array,
    struct,
    unix_date,
    when,
)

from simtally.history.facts import SERIES_KEYS, daily_counts
from simtally.models import seasonal
from simtally.models.seasonal import DailySeries
from simtally.sources.tables import Source, Tables

# Pickle the module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(seasonal)


def _fit_per_series(
    tables: Tables,
    fit: Callable[[DailySeries, DailySeries], Iterable[tuple]],
    result: str,
) -> DataFrame:
    """Call ``fit`` with each country's series and the total series of its market."""
    daily_df = daily_counts(tables).withColumn("day", unix_date("activation_date"))

    def build_series(col_name: str, *keys: str) -> DataFrame:
        entries = sort_array(collect_list(struct("day", "activations")))
        totals_df = daily_df.groupBy(*keys, "day").agg(
            F.sum("activations").alias("activations")
        )
        return totals_df.groupBy(*keys).agg(
            array(entries.day, entries.activations).alias(col_name)
        )

    def fit_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                if fitted := list(fit(DailySeries(*row.own), DailySeries(*row.whole))):
                    yield pd.DataFrame(
                        [(row.market, row.country, *values) for values in fitted]
                    )

    # Fitting is CPU-heavy relative to the data size, so set the partition count explicitly.
    return (
        build_series("own", *SERIES_KEYS)
        .repartition(tables.spark.sparkContext.defaultParallelism, *SERIES_KEYS)
        .join(broadcast(build_series("whole", "market")), "market")
        .mapInPandas(fit_batches, f"market string, country string, {result}")
    )


def daily_volume_forecast(
    spark: SparkSession, source: Source, horizon: int = 28
) -> DataFrame:
    """Backtest each country's last ``horizon`` days, returning forecast and actual counts."""

    def fit(series: DailySeries, market: DailySeries) -> Iterable[tuple]:
        start = market.days[-1] - horizon + 1
        if series.days[0] >= start:
            return []
        actual = series.between(start, market.days[-1]).astype("int64")
        return zip(
            range(start, start + horizon),
            actual,
            series.forecast(market, start - 1, horizon),
        )

    schema = "forecast_date int, actual_count bigint, predicted_count double"
    forecasts_df = _fit_per_series(Tables.open(spark, source), fit, schema)
    return forecasts_df.withColumn(
        "forecast_date", date_from_unix_date("forecast_date")
    )


def month_end_projection(
    spark: SparkSession, source: Source, test_months: int = 6
) -> DataFrame:
    """Project each country's month-end total as month-to-date plus a forecast of the remaining days.

    Previous months are backtested from the same day of the month, without look-ahead, so that
    ``actual_count`` can be used to assess the projection's accuracy.
    """

    def fit(series: DailySeries, market: DailySeries) -> Iterable[tuple]:
        latest_month = np.datetime64(int(market.days[-1]), "D").astype("datetime64[M]")
        month_starts = (
            (latest_month + np.arange(-test_months, 2))
            .astype("datetime64[D]")
            .astype(int)
        )
        days_elapsed = market.days[-1] - month_starts[-2]
        for start, end in zip(month_starts[:-1], month_starts[1:] - 1):
            cutoff = min(start + days_elapsed, end)
            if mtd_count := int(series.between(start, cutoff).sum()):
                projected_count = (
                    mtd_count + series.forecast(market, cutoff, end - cutoff).sum()
                )
                actual_count = int(series.between(start, end).sum())
                yield start, mtd_count, actual_count, projected_count, start < month_starts[
                    -2
                ]

    schema = "start int, mtd_count bigint, whole bigint, projected_count double, is_past boolean"
    return _fit_per_series(Tables.open(spark, source), fit, schema).select(
        *SERIES_KEYS,
        date_from_unix_date("start").alias("month_start"),
        "mtd_count",
        when(col("is_past"), col("whole")).alias("actual_count"),
        "projected_count",
    )


def volume_level_shifts(
    spark: SparkSession, source: Source, min_ratio: float = 1.5
) -> DataFrame:
    """Detect persistent level shifts in each country's volume: a launch, withdrawal, rise or fall.

    Levels are activations per day, and ``score`` is the significance in standard deviations. A
    shift is reported once it has persisted for twelve weeks. Each recorded period of a market is
    searched separately, so its start and end are not mistaken for a launch or withdrawal, even if
    placeholder or mistyped dates fall outside it.
    """

    def fit(series: DailySeries, market: DailySeries) -> Iterable[tuple]:
        for period in seasonal.find_recorded_periods(market.days):
            first, last = market.without_stray_ends(*period)
            for day, *metrics in seasonal.detect_level_shifts(
                series.between(first, last), min_ratio
            ):
                yield first + day, *metrics

    schema = "day int, level_before double, level_after double, score double"
    before = col("level_before")
    after = col("level_after")
    kind = (
        when(before < after / 20, "launch")
        .when(after < before / 20, "withdrawal")
        .when(after > before, "rise")
        .otherwise("fall")
    )
    return _fit_per_series(Tables.open(spark, source), fit, schema).select(
        *SERIES_KEYS,
        date_from_unix_date("day").alias("shift_date"),
        kind.alias("kind"),
        before,
        after,
        "score",
    )
