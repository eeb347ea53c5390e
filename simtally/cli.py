"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import inspect
import os
import tomllib
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from simtally.history.facts import with_stored_facts
from simtally.jobs import JOBS
from simtally.operators.conform import MissingColumnError
from simtally.operators.period import NoReportDateError
from simtally.plans.ingest import with_feeds_from_workbooks, with_workbook_folder
from simtally.session import build_session
from simtally.settings import Settings
from simtally.sources.database import Database
from simtally.sources.files import replace_table
from simtally.sources.tables import (
    HISTORIES,
    MASTERS,
    OUTLET_WORKBOOKS,
    WORKBOOKS,
    Tables,
    get_table_path,
)
from simtally.streaming import uploads
from simtally.streaming.runner import StreamOptions


class UsageError(ValueError):
    """Raised when the arguments or configuration are incomplete or invalid for the job."""


def _add_job_subcommand(subparsers, name: str, job: Callable) -> None:
    description = inspect.getdoc(job).replace("``", "")
    subparser = subparsers.add_parser(
        name,
        help=description.splitlines()[0].replace("%", "%%"),
        description=description,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parameters = inspect.signature(job).parameters
    add_arg = subparser.add_argument
    is_streaming = "options" in parameters
    add_arg(
        "--tables",
        metavar="DIR",
        required=is_streaming,
        help="folder of <table>.parquet",
    )
    if not is_streaming or job.__module__ == uploads.__name__:
        add_arg(
            "--workbooks",
            metavar="DIR",
            help="take the feeds from the uploads in this folder",
        )
    add_arg("--config", metavar="FILE", help="TOML file with [settings] and [database]")
    add_arg(
        "--result",
        metavar="DIR",
        help="write the result to DIR/<job>.parquet, not the screen",
    )
    add_arg(
        "--master", help="Spark master, such as local[8]; leave out under spark-submit"
    )
    if "output" in parameters:
        add_arg(
            "--output", metavar="DIR", required=True, help="folder for the job's tables"
        )
    if is_streaming:
        add_arg(
            "--interval",
            help="keep running and look for files this often, e.g. '5 minutes'",
        )
        add_arg(
            "--files-per-batch",
            type=int,
            metavar="N",
            help="most new files per micro-batch",
        )
        add_arg(
            "--read-only",
            action="store_true",
            help="only return the table stored so far",
        )
    else:
        add_arg(
            "--facts",
            metavar="DIR",
            help="read the facts that history_facts_build wrote here",
        )
    if "received_by" in parameters:
        add_arg(
            "--received-by",
            metavar="TIME",
            help="ignore later rows, e.g. '2025-03-18 06:00'",
        )
    if "report_date" in parameters:
        add_arg(
            "--report-date",
            metavar="DATE",
            help="only export the report stored for this date",
        )
    if "new_rows" in parameters:
        add_arg(
            "--new-rows",
            metavar="DIR",
            required=True,
            help="folder of tables with the new rows",
        )
    for parameter in parameters.values():
        if type(parameter.default) in (int, float):
            flag = f"--{parameter.name.replace('_', '-')}"
            default = parameter.default
            add_arg(
                flag, type=type(default), default=default, help=f"default: {default}"
            )


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse command-line arguments. A job's numeric parameters become subcommand options."""
    parser = argparse.ArgumentParser(
        prog="simtally", description="SIM activation reporting."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        _add_job_subcommand(subparsers, name, job)
    return parser.parse_args(argv)


def read_config(path: str | None) -> tuple[Settings, Database | None]:
    """Load the settings and optional database configuration from a TOML file.

    To keep the password out of the file, ``password_variable`` names its environment variable.
    """
    config = tomllib.loads(Path(path).read_text(encoding="utf-8")) if path else {}
    settings = Settings(
        **{
            name: tuple(value) if isinstance(value, list) else value
            for name, value in config.get("settings", {}).items()
        }
    )
    if "database" not in config:
        return settings, None
    db_config = config["database"]
    if env_var := db_config.pop("password_variable", None):
        if env_var not in os.environ:
            raise UsageError(
                f"The database password is expected in ${env_var}, which is not set"
            )
        db_config.setdefault("options", {})["password"] = os.environ[env_var]
    return settings, Database(**db_config)


def _load_tables(spark: SparkSession, args: argparse.Namespace) -> Tables:
    settings, database = read_config(args.config)

    def load_table(name: str) -> DataFrame:
        if database and name in MASTERS + HISTORIES:
            return database.read(spark, name)
        if not args.tables:
            raise UsageError(
                f"{args.job} reads the table {name}; say where it is with --tables"
            )
        return spark.read.parquet(get_table_path(args.tables, name))

    tables = with_workbook_folder(Tables(spark, load_table, settings), args.workbooks)
    return with_stored_facts(tables, args.facts) if args.facts else tables


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the job selected by ``args`` and write or display its result."""
    job = JOBS[args.job]
    parameters = inspect.signature(job).parameters
    job_kwargs = {
        name: value for name, value in vars(args).items() if name in parameters
    }
    workbook_dir = getattr(args, "workbooks", None)
    if "options" in parameters:
        settings, _ = read_config(args.config)
        options = StreamOptions(
            args.interval, args.files_per_batch, workbook_dir, settings, args.read_only
        )
        result = job(spark, args.tables, options=options, **job_kwargs)
    else:
        source = tables = _load_tables(spark, args)
        if workbook_dir:
            output_dir = job_kwargs.get("output") or args.result
            source = with_feeds_from_workbooks(
                tables, output_dir and f"{output_dir}/ingest"
            )
        result = job(spark, source, **job_kwargs)
        if workbook_dir and not tables.has_opened(WORKBOOKS, OUTLET_WORKBOOKS):
            raise UsageError(
                f"{args.job} reads no feed, so --workbooks has no effect on it"
            )
    if args.result:
        replace_table(result, get_table_path(args.result, args.job))
    else:
        result.show(200, truncate=60)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the ``simtally`` CLI. Exit with a one-line message and status 1 on invalid input."""
    args = parse_arguments(argv)
    spark = build_session(args.master)
    try:
        run(spark, args)
    except (MissingColumnError, NoReportDateError, UsageError) as exc:
        raise SystemExit(f"simtally: {exc}") from exc
    finally:
        spark.stop()
