"""Test report tables against hand-computed results on small datasets."""

from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException

from simtally import Settings, Tables
from simtally.operators.crosstab import column_names, observed_countries
from simtally.operators.period import NoReportDateError
from simtally.operators.summaries import headings
from simtally.plans import primary, secondary
from simtally.quality.reconciliation import totals_reconciliation
from tests.support import bag, collect_ordered, session_conf

TOTAL = "Grand Total"
FEED_SCHEMA = "ICCID string, `Ga Date` string"
TIMESTAMP_FEED_SCHEMA = "ICCID string, DATE timestamp_ntz"


@pytest.fixture(scope="module")
def eu(spark):
    feed_rows = [
        ("'008901", "2025-03-01"),
        ("89 02", "2025-03-01"),
        (None, "2025-03-01"),
        ("8903F", "2025-03-02"),
        ('"8904"', "2025-03-02"),
        ("8904", "2025-03-03"),
        ("8905", "2025-03-03"),
        ("8906", "pending"),
        ("8907", "2025-03-03"),
    ]
    master_rows = [
        ("8901", "Peru", "retail"),
        ("8902", "Peru", None),
        ("08903f", "Ghana", "retail"),
        ("8904", "Peru", "tls - vcas"),
        ("8906", "Peru", "retail"),
        ("8907", "Ghana", "retail"),
        ("8907", "India", "retail"),
        ("8801", "Peru", "retail"),
        ("8802", "Chile", "retail"),
        ("8803", "Chile", "retail"),
        ("8804", "Ghana", "TLS_VCAS"),
        ("8805", "Ghana", "retail"),
    ]
    prior_year_activations = [
        ("8801", 1),
        ("8802", 1),
        ("8805", 1),
        ("8804", 2),
        ("8802", 3),
        ("8803", 3),
        ("8805", 3),
        ("8805", 3),
        ("8899", 3),
        ("8801", 4),
    ]
    history_rows = [
        (sim_no, date(2024, 3, day)) for sim_no, day in prior_year_activations
    ]
    history_rows += [("8801", date(2024, 2, 1)), ("8801", date(2023, 3, 1))]
    create_df = spark.createDataFrame
    return {
        "eu_feed": create_df(feed_rows, FEED_SCHEMA),
        "eu_master": create_df(
            master_rows, "sim_no string, country string, group_name string"
        ),
        "eu_history": create_df(history_rows, "sim_no string, activation_date date"),
    }


@pytest.fixture(scope="module")
def abroad(spark):
    """Return identical USA and THA tables, configured with a short list of fixed countries."""
    feed_rows = [
        (sim_no,)
        for sim_no in ("7001", "70029", "70039", "7004", "70051", "7006", "7007")
    ]
    master_rows = [
        ("7001", "Peru", 1),
        ("7002", " Ghana ", 2),
        ("7003", "Peru", 3),
        ("7004", "Peru", 4),
        ("07004", "Chile", 5),
        ("70051", None, 6),
        ("7005", "Peru", 7),
        ("7006", "Vietnam", 8),
    ]
    march_activations = [
        ("7001", 1),
        ("70029", 1),
        ("7003", 1),
        ("7007", 1),
        ("7004", 2),
        ("70051", 2),
    ]
    history_rows = [
        (sim_no, date(2025, 3, day))
        for sim_no, day in [*march_activations, ("7006", 3)]
    ]
    history_rows.append(("7004", date(2025, 2, 28)))
    dfs = {
        "feed": spark.createDataFrame(feed_rows, "SIM_NO string"),
        "master": spark.createDataFrame(
            master_rows, "sim_no string, country string, load_seq long"
        ),
        "history": spark.createDataFrame(
            history_rows, "sim_no string, activation_date date"
        ),
    }
    tables = {
        f"{market}_{kind}": df for market in ("usa", "tha") for kind, df in dfs.items()
    }
    countries = ("Peru", "Ghana", "Chile", "India", "Peru")
    return Tables.open(spark, tables, Settings(fixed_countries=countries))


def test_primary_detail_keeps_unmatched_rows_and_fans_out_on_duplicate_keys(spark, eu):
    assert bag(primary.primary_detail(spark, eu)) == bag(
        [
            ("8901", "01-03-2025", "Peru"),
            ("8902", "01-03-2025", "Peru"),
            (None, "01-03-2025", None),
            ("8903f", "02-03-2025", "Ghana"),
            ("8905", "03-03-2025", None),
            ("8906", None, "Peru"),
            ("8907", "03-03-2025", "Ghana"),
            ("8907", "03-03-2025", "India"),
        ]
    )


def test_segment_detail(spark, eu):
    expected = [("8904", "02-03-2025", "Peru"), ("8904", "03-03-2025", "Peru")]
    assert bag(primary.segment_detail(spark, eu)) == bag(expected)


def test_country_yoy(spark, eu):
    yoy_df = primary.country_yoy(spark, eu)
    assert collect_ordered(yoy_df) == [
        ("Chile", 0, 3, -3, -100.0),
        ("Ghana", 2, 3, -1, -33.33),
        ("India", 1, 0, 1, 0.0),
        ("Peru", 3, 1, 2, 200.0),
        (TOTAL, 6, 7, -1, -14.29),
    ]
    expected_headings = ["Country", "Mar-25 (1-3)", "Mar-24 (1-3)", "Gap", "% Change"]
    assert list(headings(yoy_df).values())[1:] == expected_headings


def test_daily_tables(spark, eu):
    assert collect_ordered(primary.daily_summary(spark, eu)) == [
        ("01-03-2025", 3),
        ("02-03-2025", 2),
        ("03-03-2025", 3),
        (TOTAL, 8),
    ]
    assert collect_ordered(primary.segment_daily_summary(spark, eu)) == [
        ("02-03-2025", 1),
        ("03-03-2025", 1),
        (TOTAL, 2),
    ]
    assert collect_ordered(primary.daily_yoy(spark, eu)) == [
        ("1", 3, 3, 0),
        ("2", 1, 0, 1),
        ("3", 3, 5, -2),
        (TOTAL, 7, 8, -1),
    ]


def test_reconciliation_matches_all_three_totals(spark, eu):
    totals = totals_reconciliation(spark, eu).first()
    assert (totals.country_total, totals.daily_total, totals.by_day_total) == (6, 8, 7)
    assert (
        totals.feed_rows + totals.extra_rows == totals.vcas_rows + totals.primary_rows
    )


def test_empty_segment_still_has_total_row(spark, eu):
    tables = Tables.open(spark, eu, Settings(segment_label="web shop"))
    assert collect_ordered(primary.segment_daily_summary(spark, tables)) == [(TOTAL, 0)]


def test_daily_yoy_includes_earlier_months_up_to_cutoff_day(spark, eu):
    rows = [("1", day) for day in ("2025-02-02", "2025-02-20", "2025-03-03")]
    feed_df = spark.createDataFrame(rows, FEED_SCHEMA)
    history_df = eu["eu_history"].limit(0)
    yoy_df = primary.daily_yoy(
        spark, eu | {"eu_feed": feed_df, "eu_history": history_df}
    )
    assert collect_ordered(yoy_df) == [("2", 1, 0, 1), ("3", 1, 0, 1), (TOTAL, 2, 0, 2)]


@pytest.mark.parametrize(
    "report_date, year", [("2024-02-29", 2023), ("2025-02-28", 2024)]
)
def test_prior_year_period_handles_leap_day_boundaries(spark, report_date, year):
    timestamp_parts = [(1, 31, 23), (2, 1, 0), (2, 28, 23), (3, 1, 0)]
    timestamps = [datetime(year, *parts) for parts in timestamp_parts] + [
        datetime(2024, 2, 29),
        None,
    ]
    tables = {
        "eu_feed": spark.createDataFrame([("1", report_date)], FEED_SCHEMA),
        "eu_history": spark.createDataFrame(
            [("1", ts) for ts in timestamps],
            "sim_no string, activation_date timestamp_ntz",
        ),
    }
    expected = [("1", date(year, 2, 1)), ("1", date(year, 2, 28))]
    assert bag(primary.prior_year_scan(spark, tables)) == bag(expected)
    assert primary.reporting_period(spark, tables).first().prior_end == date(
        year, 2, 28
    )


def test_feed_dates_accept_timestamps_and_configured_formats(spark):
    timestamp_df = spark.createDataFrame(
        [("1", datetime(2025, 3, 2, 0, 0, 0, 5))], TIMESTAMP_FEED_SCHEMA
    )
    custom_format_df = spark.createDataFrame(
        [("1", "02.03.2025"), ("1", "30.02.2025")], FEED_SCHEMA
    )
    for feed_df in (timestamp_df, custom_format_df):
        tables = Tables.open(
            spark, {"eu_feed": feed_df}, Settings(extra_date_formats=("dd.MM.yyyy",))
        )
        assert collect_ordered(primary.daily_summary(spark, tables)) == [
            ("02-03-2025", 1),
            (TOTAL, 1),
        ]


def test_feed_without_valid_dates_has_no_reporting_period(spark, eu):
    tables = eu | {"eu_feed": spark.createDataFrame([("1", "pending")], FEED_SCHEMA)}
    with pytest.raises(NoReportDateError):
        primary.country_yoy(spark, tables)
    with pytest.raises(PySparkException, match="no valid date"):
        primary.reporting_period(spark, tables).collect()
    assert collect_ordered(primary.daily_summary(spark, tables)) == [(TOTAL, 0)]


def test_market_detail(spark, abroad):
    usa_df = secondary.filter_by_market(secondary.market_detail(spark, abroad), "USA")
    assert bag(usa_df) == bag(
        [
            ("7001", "7001", "01-03-2025", "Peru"),
            ("70029", "70029", "01-03-2025", "Ghana"),
            ("70039", None, None, "Peru"),
            ("7004", "7004", "28-02-2025", "Chile"),
            ("7004", "7004", "02-03-2025", "Chile"),
            ("70051", "70051", "02-03-2025", "Unknown"),
            ("7006", "7006", "03-03-2025", "Vietnam"),
            ("7007", "7007", "01-03-2025", "Unknown"),
        ]
    )


def test_lookup_uses_max_country_when_master_lacks_load_seq(spark, abroad):
    tables = abroad.replacing({"usa_master": abroad.raw("usa_master").drop("load_seq")})
    lookup_df = secondary.last_wins_lookup(spark, tables).filter("sim_no = '7004'")
    assert bag(lookup_df.select("market", "country")) == bag(
        [("USA", "Peru"), ("THA", "Chile")]
    )


def test_fixed_crosstab_excludes_unlisted_countries_but_keeps_their_dates(
    spark, abroad
):
    pivot_df = secondary.market_pivot_fixed(spark, abroad)
    assert pivot_df.columns[2:] == [
        "peru",
        "ghana",
        "chile",
        "india",
        "unknown_country",
        "grand_total",
    ]
    assert collect_ordered(pivot_df) == [
        ("28-02-2025", None, None, 1, None, None, 1),
        ("01-03-2025", 1, 1, None, None, 1, 3),
        ("02-03-2025", None, None, 1, None, 1, 2),
        ("03-03-2025", None, None, None, None, None, 0),
        (TOTAL, 1, 1, 2, 0, 2, 6),
    ]


def test_dynamic_crosstab_is_stored_in_wide_format(spark, abroad, tmp_path):
    long_df = secondary.market_pivot_dynamic(spark, abroad, tmp_path)
    pivot_df = spark.read.parquet(str(tmp_path / "market_pivot_dynamic"))
    expected_headings = ["Date", "Chile", "Ghana", "Peru", "Unknown", "Vietnam", TOTAL]
    assert list(headings(pivot_df).values())[1:] == expected_headings
    assert collect_ordered(pivot_df) == [
        ("28-02-2025", 1, None, None, None, None, 1),
        ("01-03-2025", None, 1, 1, 1, None, 3),
        ("02-03-2025", 1, None, None, 1, None, 2),
        ("03-03-2025", None, None, None, None, 1, 1),
        (TOTAL, 2, 1, 1, 2, 1, 7),
    ]
    assert long_df.count() == 5 * 6


def test_each_country_spelling_gets_unique_column_name():
    countries = ["", "?", "PERU", "Peru", "Peru 2", "St. Lucia", "Grand Total"]
    assert column_names(countries) == [
        "blank_country",
        "blank_country_2",
        "peru",
        "peru_2",
        "peru_2_2",
        "st_lucia",
        "grand_total_2",
    ]


def test_exceeding_pivot_max_values_raises_instead_of_dropping_countries(spark, abroad):
    with session_conf(spark, {"spark.sql.pivotMaxValues": "2"}):
        with pytest.raises(ValueError, match="over 2 country columns"):
            observed_countries(abroad.master("THA"))
