"""Test the command-line interface."""

import pytest

from simtally import cli
from simtally.jobs import JOBS
from tests.support import assert_matches_definition, bag
from tests.workbook_files import make_feed_workbook


def run(spark, *args):
    cli.run(spark, cli.parse_arguments([str(arg) for arg in args]))


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.parse_arguments(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_reads_settings_from_config_file(spark, awkward_dir, tmp_path, capsys):
    config_path = tmp_path / "site.toml"
    config_path.write_text('[settings]\nfixed_countries = ["St. Lucia", "Peru"]\n')
    run(spark, "market_pivot_fixed", "--tables", awkward_dir, "--config", config_path)
    assert "|ga_date|st_lucia|peru|unknown_country|" in capsys.readouterr().out.replace(
        " ", ""
    )


def test_exposes_numeric_parameters_as_options(spark, awkward_dir, tmp_path):
    run(
        spark,
        "audit_sample",
        "--tables",
        awkward_dir,
        "--size",
        2,
        "--result",
        tmp_path,
    )
    result_df = spark.read.parquet(str(tmp_path / "audit_sample.parquet"))
    assert {row.draw_no for row in result_df.collect()} == {1, 2}


def test_streaming_job_processes_all_available_data(spark, awkward_dir, tmp_path):
    job_name = "stream_feed_dedup"
    run(
        spark,
        job_name,
        "--tables",
        awkward_dir,
        "--output",
        tmp_path / "out",
        "--result",
        tmp_path,
    )
    result_df = spark.read.parquet(str(tmp_path / f"{job_name}.parquet"))
    assert_matches_definition(JOBS[job_name], result_df, awkward_dir)


def test_missing_source_error_includes_table_name(spark):
    with pytest.raises(cli.UsageError, match="reads the table eu_feed"):
        run(spark, "daily_summary")


def test_reads_password_from_environment(tmp_path, monkeypatch):
    # The URL and credentials are dummy test values.
    config_path = tmp_path / "site.toml"
    config_path.write_text(
        '[database]\nurl = "jdbc:postgresql://db.example.org/cards"\n'
        'password_variable = "CARDS_PASSWORD"\noptions = { user = "reports" }\n'
    )
    with pytest.raises(cli.UsageError, match="CARDS_PASSWORD"):
        cli.read_config(config_path)
    monkeypatch.setenv("CARDS_PASSWORD", "sesame")
    assert cli.read_config(config_path)[1].options == {
        "user": "reports",
        "password": "sesame",
    }


def test_workbooks_are_ingested_as_feeds_or_rejected(
    spark, awkward_dir, tmp_path, caplog
):
    (tmp_path / "uploads").mkdir()
    (tmp_path / "uploads/a.xlsx").write_bytes(
        make_feed_workbook([("1", "2025-03-02"), (None, "x")])
    )
    (tmp_path / "uploads/empty.xlsx").touch()
    options = (
        "--tables",
        awkward_dir,
        "--workbooks",
        tmp_path / "uploads",
        "--result",
        tmp_path,
    )
    run(spark, "feed_validation", *options, "--output", tmp_path / "out")
    statuses_df = spark.read.parquet(str(tmp_path / "feed_validation.parquet")).select(
        "status"
    )
    assert bag(statuses_df) == bag([("not_in_master",), ("missing_id",)])
    assert (
        f"1 uploads were rejected; see {tmp_path}/out/ingest/rejected_files"
        in caplog.text
    )
    with pytest.raises(cli.UsageError, match="reads no feed"):
        run(spark, "unactivated_stock", *options)
    with pytest.raises(SystemExit):
        run(spark, "stream_feed_dedup", *options, "--output", tmp_path / "out")
