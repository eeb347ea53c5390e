"""Trace feed data quality issues back to the uploaded files and the outlets that sent them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)

from simtally.functions.ids import has_sim_id
from simtally.functions.measures import total
from simtally.operators.frames import union_all
from simtally.operators.joins import plan_salting
from simtally.plans.ingest import (
    ingest_files,
    land_feeds,
    with_lineage,
    with_workbook_folder,
)
from simtally.quality.feeds import validate_feed_rows
from simtally.settings import EU
from simtally.sources.files import (
    Folder,
    materialize,
    resolve_output_folder,
    replace_table,
)
from simtally.sources.tables import OUTLET_WORKBOOKS, WORKBOOKS, Source, Tables
from simtally.sources.workbooks import IngestResult, clean_rows


def workbook_feed_landing(
    spark: SparkSession,
    source: Source,
    output: Folder | None = None,
    workbook_folder: Folder | None = None,
) -> DataFrame:
    """Ingest uploaded workbooks into the three feed tables and validate every file and row.

    Writes to ``output``: ``eu_feed``, ``usa_feed`` and ``tha_feed`` (valid input for any job),
    ``file_log``, and ``doubtful_rows`` (rows that failed validation, with their file, cells and
    status). Failed rows also remain in the feeds. A rerun overwrites all of these tables.
    Returns the lineage and status of every stored row.
    """
    tables = with_workbook_folder(Tables.open(spark, source), workbook_folder)
    folder = resolve_output_folder(spark, output, "feeds")
    feeds, file_log = land_feeds(tables, folder)
    validated_df = materialize(
        with_lineage(validate_feed_rows(tables.replacing(feeds)), file_log)
    )
    replace_table(validated_df.filter(col("status") != "ok"), f"{folder}/doubtful_rows")
    return validated_df.select(
        "market",
        "file_id",
        "row_no",
        "row_id",
        "file_name",
        "received_at",
        "sim_no",
        "status",
    )


def _parse_uploads(tables: Tables, table_name: str) -> IngestResult:
    rows, files = ingest_files(
        tables, table_name, resolve_output_folder(tables.spark, None, "ingest")
    )
    return IngestResult(clean_rows(rows, tables.settings), files)


def _find_duplicate_files(uploads: IngestResult) -> DataFrame:
    """Find files whose cleaned rows match those of an earlier file, ignoring row order."""
    row_hash = xxhash64(to_json(struct("sheet", "sim_no", "activation_date")))
    keys = ["repeated_rows", "fingerprint"]
    files = materialize(
        uploads.rows.groupBy("file_id")
        .agg(
            count("*").alias(keys[0]),
            F.sum(row_hash.cast("decimal(20)")).alias(keys[1]),
        )
        .join(uploads.files, "file_id")
    )
    earliest_file = F.min(struct("received_at", "file_id", "file_name")).alias(
        "original"
    )
    return (
        plan_salting(keys, files)
        .join(files, files.groupBy(keys).agg(earliest_file))
        .filter(col("file_id") != col("original.file_id"))
    )


def duplicate_uploads(spark: SparkSession, source: Source) -> DataFrame:
    """Find accepted workbooks that duplicate an earlier one and are double-counted in the report.

    Files are compared by their cleaned rows, ignoring order, so a duplicate is detected even if it
    was renamed, sorted or saved by another program. Files without rows are never duplicates. The
    original is the earliest file received, with ties broken by the lowest ``file_id``.
    """
    return _find_duplicate_files(
        _parse_uploads(Tables.open(spark, source), WORKBOOKS)
    ).select(
        "file_id",
        col("original.file_id").alias("original_file_id"),
        "repeated_rows",
        "file_name",
        col("original.file_name").alias("original_file_name"),
    )


def outlet_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize rejected files, re-sent files, invalid rows and reporting delay per outlet.

    Null outlet IDs form one group. A file is re-sent if it duplicates an earlier file from any
    outlet, as in :func:`duplicate_uploads`. A row is invalid if it has no ID, or is on the EU sheet
    and has no valid date. ``activations`` counts valid rows, deduplicated by sheet, ID and date.
    ``mean_days_late`` averages the days from each EU activation to the outlet's first file
    containing it. Re-sending a file therefore affects neither metric.
    """
    uploads = _parse_uploads(Tables.open(spark, source), OUTLET_WORKBOOKS)
    is_valid = has_sim_id("sim_no") & (
        (col("sheet") != EU) | isnotnull("activation_date")
    )
    activation_stats = (
        uploads.rows.groupBy("outlet_id", "sheet", "sim_no", "activation_date")
        .agg(
            count("*").alias("rows"),
            F.min("received_at").cast("date").alias("first_sent"),
        )
        .select(
            "outlet_id",
            "rows",
            is_valid.alias("sound"),
            when(is_valid, datediff("first_sent", "activation_date")).alias(
                "days_late"
            ),
        )
    )
    resent_files = _find_duplicate_files(uploads).select(
        "outlet_id", lit(True).alias("resent")
    )
    return (
        union_all(
            [
                uploads.files.select("outlet_id", "accepted"),
                resent_files,
                activation_stats,
            ]
        )
        .groupBy("outlet_id")
        .agg(
            count("accepted").alias("files"),
            count_if(~col("accepted")).alias("rejected_files"),
            count("resent").alias("resent_files"),
            total("rows").alias("sent_rows"),
            total(when(~col("sound"), col("rows"))).alias("faulty_rows"),
            count_if("sound").alias("activations"),
            avg("days_late").alias("mean_days_late"),
        )
    )
