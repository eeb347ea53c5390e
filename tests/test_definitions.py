"""Check that each job with a SQL definition matches that definition's schema and rows."""

from datetime import datetime

import pytest

from simtally.definitions import sql_definition
from simtally.jobs import JOBS
from tests.support import (
    LARGE_SCALE_CONF,
    assert_matches_definition,
    run_in_threads,
    session_conf,
    write_tables,
)
from tests.workbook_files import make_feed_workbook, make_upload_rows


def run_and_verify_job(spark, source_dir, name):
    job = JOBS[name]
    result_df = job(spark, source_dir)
    if sql_definition(job):
        assert_matches_definition(job, result_df, source_dir)
    else:
        result_df.collect()


@pytest.fixture(scope="module")
def on_sample_tables(spark, data_dir):
    job_names = [name for name, job in JOBS.items() if sql_definition(job)]
    return run_in_threads(
        lambda name: run_and_verify_job(spark, data_dir / "sf0.01", name), job_names
    )


@pytest.fixture(scope="module")
def on_awkward_tables(spark, awkward_dir):
    with session_conf(spark, LARGE_SCALE_CONF):
        return run_in_threads(
            lambda name: run_and_verify_job(spark, awkward_dir, name), JOBS
        )


@pytest.fixture(scope="module")
def on_empty_tables(spark, tmp_path_factory):
    source_dir = write_tables(
        tmp_path_factory.mktemp("empty"),
        eu_feed=[(1, None, "2024-02-29", datetime(2024, 3, 1))],
        feed_workbooks=make_upload_rows(make_feed_workbook([(None, "2024-02-29")])),
    )
    return run_in_threads(
        lambda name: run_and_verify_job(spark, source_dir, name), JOBS
    )


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if sql_definition(job)]
)
def test_job_on_sample_tables(on_sample_tables, name):
    on_sample_tables[name].result()


@pytest.mark.parametrize("name", JOBS)
def test_job_on_edge_case_tables_with_large_scale_conf(on_awkward_tables, name):
    on_awkward_tables[name].result()


@pytest.mark.parametrize("name", JOBS)
def test_job_on_tables_with_only_a_report_date(on_empty_tables, name):
    on_empty_tables[name].result()


def test_dashboard_countries_are_not_limited_by_pivot_max_values(spark, awkward_dir):
    with session_conf(spark, {"spark.sql.pivotMaxValues": "5"}):
        run_and_verify_job(spark, awkward_dir, "summary_dashboard")
