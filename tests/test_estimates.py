"""Check that sketch estimates are within 5% or 2 of the exact counts, whichever is larger."""

from datetime import date, timedelta

import pytest

from simtally.history import estimates
from tests.support import bag, run_sql, write_tables

CARD_ROWS = (
    "(SELECT * FROM histories WHERE sim_no <> '' AND activation_date IS NOT NULL)"
)


@pytest.fixture(params=["awkward", "sf0.1"])
def folder(request, awkward_dir, data_dir):
    """Return the dataset directory. The largest sample has enough IDs to saturate the sketches."""
    return awkward_dir if request.param == "awkward" else data_dir / request.param


def assert_last_column_is_close(estimated, exact):
    assert len(estimated) == len(exact)
    actual = {tuple(row[:-1]): row[-1] for row in estimated}
    assert actual == pytest.approx(
        {row[:-1]: row[-1] for row in exact}, rel=0.05, abs=2
    )


def test_approx_distinct_sims_rolls_up_stored_sketches(spark, folder, tmp_path):
    exact = run_sql(
        folder,
        f"""
        SELECT market, date_trunc('month', activation_date)::DATE AS month_start,
               count(*), count(DISTINCT sim_no)
        FROM {CARD_ROWS} GROUP BY ROLLUP (market, month_start)""",
    )
    estimated_df = estimates.approx_distinct_sims(spark, folder, tmp_path)
    assert all(str(tmp_path) in file for file in estimated_df.inputFiles())
    assert_last_column_is_close(estimated_df.collect(), exact)


def test_approx_rolling_sims_is_within_tolerance(spark, folder):
    exact = run_sql(
        folder,
        f"""
        SELECT DISTINCT market, activation_date,
               count(*) OVER recent, count(DISTINCT sim_no) OVER recent
        FROM {CARD_ROWS}
        WINDOW recent AS (
            PARTITION BY market ORDER BY activation_date RANGE INTERVAL 89 DAYS PRECEDING
        )""",
    )
    assert_last_column_is_close(
        estimates.approx_rolling_sims(spark, folder).collect(), exact
    )


def test_rolling_window_spans_exact_number_of_days(spark, tmp_path):
    days = [date(1969, 12, 25) + timedelta(days=offset) for offset in range(15)]
    source_dir = write_tables(tmp_path, usa_history=[(f"1{day}", day) for day in days])
    expected = [
        ("USA", day, min(n, 4), min(n, 4)) for n, day in enumerate(days, start=1)
    ]
    assert bag(estimates.approx_rolling_sims(spark, source_dir, days=4)) == bag(
        expected
    )


def test_approx_hot_ids_finds_heavy_hitters(spark, folder):
    exact = run_sql(
        folder,
        """
        SELECT market, sim_no, sum(count(*)) OVER (PARTITION BY market) AS id_rows, count(*) AS n
        FROM histories WHERE sim_no IS NOT NULL
        GROUP BY market, sim_no QUALIFY n >= id_rows * 0.0005""",
    )
    exact_counts = {row[:3]: row[3] for row in exact}
    actual = {
        tuple(row[:3]): row[3]
        for row in estimates.approx_hot_ids(spark, folder).collect()
    }
    assert {
        key for key, count in exact_counts.items() if count > key[2] * 0.001
    } <= set(actual)
    for key, count in actual.items():
        assert abs(count - exact_counts[key]) <= key[2] * 0.0005


def test_approx_master_coverage_is_within_tolerance(spark, folder):
    def get_ids_by_market(table):
        query = f"SELECT market, list(sim_no) FROM {table} WHERE sim_no <> '' GROUP BY market"
        return {market: set(ids) for market, ids in run_sql(folder, query)}

    histories = get_ids_by_market("histories")
    masters = get_ids_by_market("masters")
    rows = estimates.approx_master_coverage(spark, folder).collect()
    assert len({row[:2] for row in rows}) == len(rows) == 9
    for row in rows:
        history_ids = histories[row.history_market]
        master_ids = masters[row.master_market]
        assert row[2:4] == pytest.approx(
            (len(history_ids), len(master_ids)), rel=0.05, abs=2
        )
        tolerance = max(2, 0.05 * len(history_ids | master_ids))
        assert row.approx_shared_sims == pytest.approx(
            len(history_ids & master_ids), abs=tolerance
        )
