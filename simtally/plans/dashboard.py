"""Build five summaries as one long-format table without pivoting them first.

Each count is mapped to an *entry* of section, row, column and value. A single aggregation computes
both the cell values and the column totals, so there is no limit on the number of countries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    col,
    collect_list,
    date_from_unix_date,
    dayofmonth,
    explode,
    inline,
    last,
    lit,
    map_from_entries,
    map_keys,
    posexplode,
    row_number,
    sort_array,
    struct,
    unix_date,
    when,
)

from simtally.functions.dates import show_date
from simtally.functions.measures import label_or_total
from simtally.operators.crosstab import listed_countries
from simtally.operators.frames import union_all
from simtally.plans.primary import count_current_and_prior, get_comparison_period
from simtally.plans.secondary import count_market_activations
from simtally.session import run_concurrently
from simtally.settings import EU, GRAND_TOTAL, SECONDARY_MARKETS, USA
from simtally.sources.tables import Source, Tables

SECTIONS = (
    "daily_summary",
    "daily_yoy",
    "segment_daily_summary",
    "market_pivot_fixed",
    "market_pivot_dynamic",
)
_DAILY, _BY_DAY, _SEGMENT, _FIXED, _DYNAMIC = range(1, len(SECTIONS) + 1)
# Rows sort by epoch day or day of month, and columns by position and header. Totals sort last.
_TOTAL_POSITION = 2**31 - 1
_COUNT_MEASURE = "Count"


def summary_dashboard(spark: SparkSession, source: Source) -> DataFrame:
    """Return five summaries in long format, with one row per cell and its display header."""
    tables = Tables.open(spark, source)
    entry_dfs = run_concurrently(
        spark,
        lambda: _build_primary_entries(tables),
        lambda: _build_crosstab_entries(tables),
    )
    cell = struct(struct("place", "measure"), "value")
    section_window = Window.partitionBy("section_no").orderBy("row")
    full_section_window = section_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    section_no = col("section_no")
    row = col("row")
    label = when(section_no == _BY_DAY, row.cast("string"))
    label = label.otherwise(show_date(date_from_unix_date(row)))
    return (
        union_all(entry_dfs)
        .withColumn("row", explode(array_compact(array(row, lit(_TOTAL_POSITION)))))
        .groupBy(section_no, row, "place", "measure")
        .agg(F.sum("value").alias("value"))
        .repartition(section_no)
        .groupBy(section_no, row)
        .agg(map_from_entries(sort_array(collect_list(cell))).alias("cells"))
        .withColumn("row_no", row_number().over(section_window))
        # Take the column list from the total row, which has a cell in every column of its section.
        .withColumn("columns", last(map_keys("cells")).over(full_section_window))
        .select("*", posexplode("columns").alias("position", "column"))
        .select(
            section_no,
            lit(list(SECTIONS))[section_no - 1].alias("section"),
            "row_no",
            label_or_total(label, row == _TOTAL_POSITION).alias("row_label"),
            (col("position") + 1).alias("col_no"),
            "column.measure",
            col("cells")[col("column")].alias("cell_value"),
        )
    )


def _build_entry(
    section: Column | int,
    row: Column | None,
    position: Column | int,
    measure: Column | str,
    value: Column,
) -> Column:
    """Build an entry struct. A null row only declares the column; null values are dropped later."""
    return struct(
        lit(section).alias("section_no"),
        lit(row).cast("int").alias("row"),
        lit(position).cast("int").alias("place"),
        lit(measure).alias("measure"),
        value.cast("long").alias("value"),
    )


def _explode_entries(rows: DataFrame, *entries: Column) -> DataFrame:
    return rows.select(inline(array(*entries))).filter(col("value").isNotNull())


def _build_placeholder_entries(
    spark: SparkSession, *columns: tuple[int, int, str]
) -> DataFrame:
    placeholders = (
        _build_entry(section, None, position, name, lit(0))
        for section, position, name in columns
    )
    return _explode_entries(spark.range(0, 1, numPartitions=1), *placeholders)


def _build_primary_entries(tables: Tables) -> DataFrame:
    period = get_comparison_period(tables)
    epoch_day = unix_date("activation_date")
    day_of_month = dayofmonth("activation_date")
    current = col("current_count")
    prior = col("prior_count")
    in_segment = col("is_vcas")
    in_comparison = ~in_segment & (day_of_month <= period.cutoff_day)
    yoy_measures = {
        period.current_month: current,
        period.prior_month: prior,
        "Diff": current - prior,
    }
    in_segment_summary = in_segment & epoch_day.isNotNull() & (current > 0)
    return union_all(
        [
            _explode_entries(
                tables.feed(EU),
                _build_entry(
                    _DAILY, epoch_day, 0, _COUNT_MEASURE, when(epoch_day.isNotNull(), 1)
                ),
            ),
            _explode_entries(
                count_current_and_prior(tables, period),
                _build_entry(
                    _SEGMENT,
                    epoch_day,
                    0,
                    _COUNT_MEASURE,
                    when(in_segment_summary, current),
                ),
                *(
                    _build_entry(
                        _BY_DAY,
                        day_of_month,
                        position,
                        name,
                        when(in_comparison, yoy_measures[name]),
                    )
                    for position, name in enumerate(yoy_measures)
                ),
            ),
            _build_placeholder_entries(
                tables.spark,
                *((section, 0, _COUNT_MEASURE) for section in (_DAILY, _SEGMENT)),
                *(
                    (_BY_DAY, position, name)
                    for position, name in enumerate(yoy_measures)
                ),
            ),
        ]
    )


def _build_crosstab_entries(tables: Tables) -> DataFrame:
    """Build the entries for the fixed and dynamic crosstabs.

    The fixed crosstab includes ``Unknown`` only if it has a row with a date. The dynamic crosstab
    includes every observed country.
    """
    configured_countries = tables.settings.fixed_countries
    fixed_columns = listed_countries(configured_countries)
    country = col("country")
    epoch_day = unix_date("activation_date")
    is_fixed = col("market") == USA
    section = when(is_fixed, _FIXED).otherwise(_DYNAMIC)
    position = when(is_fixed, array_position(lit(fixed_columns), country)).otherwise(1)
    activation_count = when(epoch_day.isNotNull() & (position > 0), col("activations"))
    return _explode_entries(
        count_market_activations(tables, *SECONDARY_MARKETS),
        _build_entry(
            section, epoch_day, position, country, activation_count.when(~is_fixed, 0)
        ),
        _build_entry(
            section,
            epoch_day,
            _TOTAL_POSITION,
            GRAND_TOTAL,
            activation_count.otherwise(0),
        ),
    ).union(
        _build_placeholder_entries(
            tables.spark,
            *(
                (section_no, _TOTAL_POSITION, GRAND_TOTAL)
                for section_no in (_FIXED, _DYNAMIC)
            ),
            *(
                (_FIXED, fixed_columns.index(name) + 1, name)
                for name in configured_countries
            ),
        )
    )
