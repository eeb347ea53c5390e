"""Test report publishing, reruns, failure recovery and exports."""

import csv
import io
import re
from datetime import date, datetime
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, lit, pmod

from simtally import Tables
from simtally.history.facts import (
    activation_facts,
    history_facts_build,
    read_current_facts,
    with_stored_facts,
)
from simtally.history.merge import history_merge_feed, merged_history
from simtally.history.refresh import history_facts_refresh
from simtally.history.trends import monthly_country_trend
from simtally.operators.conform import MissingColumnError
from simtally.operators.joins import sum_counts
from simtally.operators.period import NoReportDateError, require_period
from simtally.operators.summaries import headings
from simtally.plans import export, publish, secondary
from simtally.quality.feeds import feed_validation
from simtally.sources import batch_tables, files, report_store
from simtally.sources.report_store import ReportStore
from simtally.sources.tables import HISTORIES
from simtally.sources.text_files import read_csv, write_csv
from tests.support import (
    LARGE_SCALE_CONF,
    assert_matches_definition,
    bag,
    executed_plans,
    collect_ordered,
    session_conf,
    write_tables,
)

REPORT_DATE = date(2025, 3, 9)


@pytest.fixture(scope="module")
def store(spark, awkward_dir, tmp_path_factory):
    """Return a report store to which the same report was published twice."""
    report_dir = tmp_path_factory.mktemp("reports")
    for _ in range(2):
        publish.mtd_report_publish(spark, awkward_dir, report_dir)
    return ReportStore(spark, report_dir)


def test_secondary_market_details_are_published_separately(store, awkward_dir):
    tables = store.read(REPORT_DATE).tables
    usa_df = tables["usa_detail"].selectExpr("'USA' AS market", "*")
    tha_df = tables["tha_detail"].selectExpr("'THA' AS market", "*")
    assert_matches_definition(
        secondary.market_detail, usa_df.union(tha_df), awkward_dir
    )


def test_labels_and_row_order_are_stored(store):
    report = store.read(REPORT_DATE)
    assert len(report.tables) == 10
    assert report.labels["file_stamp"] == "09.03.2025"
    assert report.labels["prior_label"] == "Mar-24 (1-9)"
    assert headings(report.tables["daily_yoy"])["current_count"] == "Mar-25"
    for name, df in report.tables.items():
        if "row_no" in df.columns:
            row_numbers = pq.read_table(f"{store.folder(REPORT_DATE)}/{name}")[
                "row_no"
            ].to_pylist()
            assert row_numbers == list(range(1, len(row_numbers) + 1))


def test_exported_summaries_match_published_tables(spark, store, awkward_dir, tmp_path):
    exported = export.summary_text_export(spark, awkward_dir, tmp_path).collect()
    assert len(exported) == 6
    for name, row_count, heading_line, total_line in exported:
        df = store.read(REPORT_DATE).tables[name]
        expected = [list(headings(df).values())[1:]]
        expected += [
            ["" if cell is None else str(cell) for cell in row]
            for row in collect_ordered(df)
        ]
        (csv_path,) = (tmp_path / name).glob("*.csv")
        with csv_path.open(newline="", encoding="utf-8") as csv_file:
            assert list(csv.reader(csv_file)) == expected
        assert row_count == len(expected) - 1
        assert (heading_line, total_line) == (
            " | ".join(expected[0]),
            " | ".join(expected[-1]),
        )


def test_invalid_input_publishes_nothing(spark, awkward_dir, tmp_path):
    tables = Tables.open(spark, awkward_dir)
    missing_column = tables.replacing(
        {"tha_history": tables.raw("tha_history").drop("sim_no")}
    )
    with pytest.raises(MissingColumnError, match="tha_history lacks the column sim_no"):
        publish.mtd_report_publish(spark, missing_column, tmp_path)
    missing_dates = tables.replacing(
        {"eu_feed": tables.raw("eu_feed").filter("ga_date = 'pending'")}
    )
    with pytest.raises(NoReportDateError):
        publish.mtd_report_publish(spark, missing_dates, tmp_path)
    assert not list(tmp_path.iterdir())


def test_rerun_overwrites_only_its_report_date(spark, tmp_path):
    feed_rows = [
        (1, "1", "to follow", datetime(2025, 3, 1, 6)),
        (2, "1", "2025-03-01", datetime(2025, 3, 1, 18)),
        (3, "1", "2025-03-02", datetime(2025, 3, 2, 18)),
        (4, "2", "2025-03-01", datetime(2025, 3, 2, 19)),
    ]
    initial_dir = write_tables(
        tmp_path / "first", eu_feed=feed_rows, eu_master=[("1", "Peru", "TLS_VCAS")]
    )
    regrouped_dir = write_tables(tmp_path / "regrouped", eu_feed=feed_rows)

    def run_publish(source_dir, received_by):
        inventory_df = publish.interim_report_publish(
            spark, source_dir, tmp_path / "out", received_by
        )
        return [
            (row.report_date.day, row.row_count)
            for row in sorted(inventory_df.collect())
        ]

    assert run_publish(initial_dir, "2025-03-01 12:00") == []
    assert run_publish(initial_dir, "2025-03-01 18:00") == [(1, 2), (1, 0), (1, 2)]
    assert run_publish(initial_dir, datetime(2025, 3, 2, 18))[3:] == [
        (2, 3),
        (2, 0),
        (2, 3),
    ]
    assert run_publish(regrouped_dir, None) == [
        (1, 2),
        (1, 0),
        (1, 2),
        (2, 3),
        (2, 4),
        (2, 0),
    ]


def test_interrupted_publish_never_exposes_partial_report(
    spark, awkward_dir, tmp_path, monkeypatch
):
    store = ReportStore(spark, tmp_path)
    df = spark.range(3)
    period = require_period(Tables.open(spark, awkward_dir).feed("EU"))
    failing_df = df.filter(assert_true(col("id") < 2, "stopped").isNull())

    def get_counts_after_failed_publish(table_b_df):
        with pytest.raises(Exception, match="stopped"):
            store.publish(period, {"a": df.limit(1), "b": table_b_df})
        return [row.row_count for row in sorted(store.inventory().collect())]

    def fail_during_copy(table, path):
        assert "_standby" in path or path.endswith("a"), "stopped"
        return files.replace_table(table, path)

    assert get_counts_after_failed_publish(failing_df) == []
    store.publish(period, {"a": df, "b": df})
    assert get_counts_after_failed_publish(failing_df) == [3, 3]
    with monkeypatch.context() as patch:
        patch.setattr(report_store, "replace_table", fail_during_copy)
        assert get_counts_after_failed_publish(df.limit(2)) == [1, 2]
    assert get_counts_after_failed_publish(failing_df) == [1, 2]

    store.publish(period, {"a": df.limit(0), "b": df})
    assert bag(store.inventory()) == bag(
        [("a", REPORT_DATE, 0, 0), ("b", REPORT_DATE, 3, 3)]
    )


def test_exports_stored_report_without_source_tables(spark, store):
    exported_df = export.dated_report_export(
        spark, {}, store.root, report_date="2025-03-09"
    )
    assert bag(exported_df.select(store.inventory().columns)) == bag(store.inventory())
    for row in exported_df.collect():
        export_dir = Path(
            store.root, "exports/activation_report_09.03.2025", row.table_name
        )
        csv_texts = [
            path.read_text(encoding="utf-8") for path in export_dir.glob("*.csv")
        ]
        parsed_files = [list(csv.reader(io.StringIO(text))) for text in csv_texts]
        assert {"|".join(records[0]) for records in parsed_files} == {row.headings}
        assert sum(len(records) - 1 for records in parsed_files) == row.row_count
    with pytest.raises(NoReportDateError, match="No report of 2025-03-10"):
        export.dated_report_export(spark, {}, store.root, report_date="2025-03-10")


def test_exports_are_retained_per_date_and_include_empty_tables(spark, tmp_path):
    feed_rows = [
        (day, "1", f"2025-03-0{day}", datetime(2025, 3, day, 18)) for day in (1, 2)
    ]
    source_dir = write_tables(tmp_path / "in", eu_feed=feed_rows)

    def run_export(received_by):
        rows = export.dated_report_export(
            spark, source_dir, tmp_path / "out", received_by
        ).collect()
        return {(row.file_stamp, row.table_name): row[3:] for row in rows}

    assert run_export("2025-03-01 12:00") == {}
    first_exports = run_export("2025-03-01 18:00")
    all_exports = run_export(None)
    assert (
        len(first_exports) == 10
        and len(all_exports) == 20
        and first_exports.items() < all_exports.items()
    )
    assert all_exports["02.03.2025", "daily_yoy"] == ("Day|Mar-25|Mar-24|Diff", 3, 2)
    assert all_exports["02.03.2025", "usa_detail"] == ("sim_no|ga_date|country", 0, 0)
    assert all_exports["02.03.2025", "market_pivot_fixed"][0].endswith(
        "|Chile|Grand Total"
    )


def test_csv_round_trip_is_lossless(spark, tmp_path):
    # Synthetic values covering CSV reader and writer edge cases.
    values = [
        None,
        "",
        " ",
        "89999000000000000011",
        "007",
        '"',
        '""',
        'a"b',
        '"a"',
        '",',
        "a,b",
        ",",
        "\\",
        '\\"',
        " padded\t",
        "#note",
        "\n",
        "a\r\nb",
        "\r",
        "São Tomé",
        "ไทย😀",
        "null",
        "\\N",
        "\ufeffx",
        "\0x",
        "sim_no",
    ]
    rows = [(left, right, left) for left, right in product(values, repeat=2)] * 2
    columns = export.DETAIL_COLUMNS
    df = spark.createDataFrame(rows, ", ".join(f"{name} string" for name in columns))
    write_csv(df, str(tmp_path / "rows"))
    assert bag(read_csv(spark, str(tmp_path / "rows"), columns)) == bag(rows)
    write_csv(df.limit(0), str(tmp_path / "rows"))
    assert read_csv(spark, str(tmp_path / "rows"), columns).isEmpty()


def test_quarantine_preserves_raw_values(spark, awkward_dir, tmp_path):
    feed_validation(spark, awkward_dir, tmp_path)
    accepted_df = spark.read.parquet(str(tmp_path / "accepted"))
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert accepted_df.filter("status != 'ok'").isEmpty()
    assert quarantine_df.filter("status = 'ok'").isEmpty()
    feed_df = spark.read.parquet(str(awkward_dir / "eu_feed.parquet"))
    assert bag(
        accepted_df.union(quarantine_df).filter("market = 'EU'").select(feed_df.columns)
    ) == bag(feed_df)


def test_analyses_run_on_stored_facts_without_source_tables(
    spark, awkward_dir, tmp_path
):
    history_facts_build(spark, awkward_dir, tmp_path)
    assert (tmp_path / "facts/market=THA/month_start=2025-03-01").is_dir()
    facts_only = with_stored_facts(Tables.open(spark, {}), tmp_path)
    trend_df = monthly_country_trend(spark, facts_only)
    assert_matches_definition(monthly_country_trend, trend_df, awkward_dir)

    smaller_dir = write_tables(
        tmp_path / "smaller", usa_history=[("1", date(2020, 5, 5))]
    )
    with session_conf(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        rebuilt_df = history_facts_build(spark, smaller_dir, tmp_path)
    assert bag(rebuilt_df) == bag([("USA", date(2020, 5, 1), "Unknown", False, 1, 1)])


def test_incremental_merge_matches_full_merge_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    tables = Tables.open(spark, awkward_dir)
    history_merge_feed(spark, tables, tmp_path / "whole")
    for predicate in ("row_id < 600", "row_id > 300"):
        batch = tables.replacing({"eu_feed": tables.raw("eu_feed").filter(predicate)})
        history_merge_feed(spark, batch, tmp_path / "pieces")
    rerun_df = history_merge_feed(spark, tables, tmp_path / "pieces")
    assert rerun_df.filter("inserted_rows > 0").isEmpty()
    full, incremental = (
        merged_history(spark, str(tmp_path / name)) for name in ("whole", "pieces")
    )
    assert bag(incremental.read()) == bag(full.read())


@pytest.mark.parametrize("conf", [{}, LARGE_SCALE_CONF], ids=["small", "huge"])
def test_incremental_refresh_matches_full_rebuild(
    spark, awkward_dir, tmp_path, monkeypatch, conf
):
    tables = Tables.open(spark, awkward_dir)
    masters = tables.raws(["usa_master", "tha_master"])

    def select_buckets(names, *buckets):
        return {
            n: tables.raw(n).filter(pmod(F.hash("*"), lit(3)).isin(*buckets))
            for n in names
        }

    def refresh(bucket):
        existing_masters = select_buckets(masters, *range(bucket)) | tables.raws(
            ["eu_master"]
        )
        return history_facts_refresh(
            spark,
            existing_masters,
            tmp_path,
            select_buckets([*masters, *HISTORIES], bucket),
        ).collect()

    history_facts_build(
        spark, tables.replacing(select_buckets([*masters, *HISTORIES], 0)), tmp_path
    )
    with session_conf(spark, conf):
        with monkeypatch.context() as patch, pytest.raises(TypeError):
            patch.setattr(batch_tables, "write_text", None)
            refresh(1)
        first_changes = refresh(1)
        second_changes = refresh(2)
        assert bag(refresh(2)) == bag(second_changes)
        rebuilt_df = sum_counts(activation_facts(tables), ["activations"])
        assert bag(
            sum_counts(read_current_facts(spark, tmp_path), ["activations"])
        ) == bag(rebuilt_df)
    assert (
        sum(row.moved_in for row in second_changes)
        == sum(row.moved_out for row in second_changes)
        > 0
    )
    assert bag(
        (*row[:3], row.facts_after) for row in first_changes if row.facts_after
    ) == bag(row[:4] for row in second_changes if row.facts_before)


def test_refresh_scans_fact_ids_once_and_avoids_full_master_shuffle(spark, tmp_path):
    day, month = date(2025, 3, 4), date(2025, 3, 1)
    eu_master = [("91", "Spain", "")]
    usa_master = [(1, "71", "Peru"), (2, "715", "Chile")]
    initial_dir = write_tables(
        tmp_path / "old",
        eu_master=eu_master,
        usa_master=usa_master[:1],
        usa_history=[("715", day)],
    )
    increment_dir = write_tables(
        tmp_path / "new", usa_master=usa_master[1:], eu_history=[("91", day)]
    )
    history_facts_build(spark, initial_dir, tmp_path)
    with executed_plans(spark) as plans:
        changes = bag(
            history_facts_refresh(spark, initial_dir, tmp_path, increment_dir)
        )
    assert changes == bag(
        [
            ("EU", month, "Spain", 0, 1, 0, 0, 1),
            ("USA", month, "Peru", 1, 0, 0, 1, 0),
            ("USA", month, "Chile", 0, 0, 1, 0, 1),
        ]
    )
    fact_id_scan_pattern = r"Location: .*/facts]\n(?:P.*\n)*ReadSchema: struct<sim_no"
    assert (
        sum(bool(re.search(fact_id_scan_pattern, plan_text)) for plan_text in plans)
        == 1
    )
    assert [
        "LeftSemi" in plan_text
        for plan_text in plans
        if "eu_master.parquet" in plan_text
    ] == [True]

    updated_dir = write_tables(
        tmp_path / "later", eu_master=eu_master, usa_master=usa_master
    )
    assert bag(history_facts_refresh(spark, updated_dir, tmp_path)) == bag(
        [
            ("EU", month, "Spain", 1, 0, 0, 0, 1),
            ("USA", month, "Chile", 1, 0, 0, 0, 1),
        ]
    )
