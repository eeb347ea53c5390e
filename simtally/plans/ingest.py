"""Ingest uploaded workbooks into feed tables and snapshot the database tables."""

from __future__ import annotations

import logging
from functools import cache, partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, expr, lit

from simtally.operators.frames import union_all
from simtally.operators.ranking import with_rank
from simtally.session import parallel_map
from simtally.settings import EU, MARKETS
from simtally.sources.files import (
    Folder,
    is_stored_at,
    resolve_output_folder,
    replace_table,
)
from simtally.sources.tables import (
    FEEDS,
    HISTORIES,
    MASTERS,
    OUTLET_WORKBOOKS,
    WORKBOOKS,
    Source,
    Tables,
    table_name,
    get_table_path,
)
from simtally.sources.upload_folder import UploadFolder
from simtally.sources.workbooks import IngestResult, ingesting, detect_sheet_layouts

_LOG = logging.getLogger(__name__)
# row_id = file_no * _ROW_IDS_PER_FILE + row_no, where row_no is the row number within the sheet.
_ROW_IDS_PER_FILE = 10_000_000


def with_workbook_folder(
    tables: Tables, folder: Folder | None, id_pattern: str | None = None
) -> Tables:
    """Return ``tables`` with the workbooks read from ``folder``, if one is given."""
    if folder is None:
        return tables
    read_files = UploadFolder(tables.spark, folder, id_pattern).read
    return tables.replacing({WORKBOOKS: read_files, OUTLET_WORKBOOKS: read_files})


def with_feeds_from_workbooks(tables: Tables, output: Folder | None = None) -> Tables:
    """Return ``tables`` with the workbooks lazily ingested into ``output`` on first feed access."""
    ingest_lock = Lock()

    @cache
    def ingest_feeds() -> dict[str, DataFrame]:
        folder = resolve_output_folder(tables.spark, output, "feeds")
        feeds, file_log = land_feeds(tables, folder)
        if rejected_count := file_log.filter(~col("accepted")).count():
            _LOG.warning(
                "%d uploads were rejected; see %s/rejected_files",
                rejected_count,
                folder,
            )
        return feeds

    def get_feed(name: str) -> DataFrame:
        with ingest_lock:
            return ingest_feeds()[name]

    return tables.replacing({name: partial(get_feed, name) for name in FEEDS})


def ingest_files(tables: Tables, name: str, folder: str) -> IngestResult:
    """Write the raw rows from a table of workbooks to ``feed_rows``, along with the file logs."""
    with ingesting(tables.raw(name), tables.settings) as result:
        rows_df = replace_table(result.rows, f"{folder}/feed_rows", "sheet")
        return IngestResult(rows_df, _write_file_logs(result.files, folder))


def _write_file_logs(files: DataFrame, folder: str) -> DataFrame:
    """Write every file's status to ``file_log`` and the rejected subset to ``rejected_files``."""
    logs = {
        "file_log": files,
        "rejected_files": files.filter(~col("accepted")).drop("accepted"),
    }

    def write_log(name: str) -> DataFrame:
        return replace_table(logs[name].hint("rebalance"), f"{folder}/{name}")

    return parallel_map(files.sparkSession, write_log, logs)[0]


def land_feeds(tables: Tables, folder: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """Write workbook rows to the three feed tables. Return the feeds by name and the file log.

    ``row_id`` is ordered by ``received_at``, then ``file_id``, then row number within the sheet.
    """
    with ingesting(tables.raw(WORKBOOKS), tables.settings) as result:
        ranked_files_df = with_rank(result.files, "file_no", "received_at", "file_id")
        file_log = _write_file_logs(ranked_files_df, folder)
        row_id = (col("file_no") * _ROW_IDS_PER_FILE + col("row_no")).alias("row_id")
        rows_df = result.rows.join(file_log.select("file_id", "file_no"), "file_id")

        def write_feed(market: str) -> DataFrame:
            data_columns = ("iccid", "ga_date") if market == EU else ("iccid",)
            feed_df = rows_df.filter(col("sheet") == market).select(
                row_id, *data_columns, "received_at"
            )
            return replace_table(
                feed_df, get_table_path(folder, table_name(market, "feed"))
            )

        return (
            dict(zip(FEEDS, parallel_map(tables.spark, write_feed, MARKETS))),
            file_log,
        )


def with_lineage(rows: DataFrame, file_log: DataFrame) -> DataFrame:
    """Add the source ``file_id``, ``file_name``, ``path`` and ``row_no`` for each ``row_id``."""
    file_no = expr(f"row_id DIV {_ROW_IDS_PER_FILE}")
    row_no = (col("row_id") % _ROW_IDS_PER_FILE).cast("int")
    files_df = file_log.select("file_no", "file_id", "file_name", "path")
    decoded_df = rows.withColumns({"file_no": file_no, "row_no": row_no})
    return decoded_df.join(files_df, "file_no").drop("file_no")


def conform_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ID and date columns, or a rejection reason, per upload and required sheet."""
    tables = Tables.open(spark, source)
    return detect_sheet_layouts(tables.raw(WORKBOOKS), tables.settings)


def workbook_ingest(
    spark: SparkSession,
    source: Source,
    output: Folder | None = None,
    workbook_folder: Folder | None = None,
) -> DataFrame:
    """Load the workbooks into one raw feed table with file, sheet and row lineage.

    Reads from ``workbook_folder`` if given, otherwise from the ``feed_workbooks`` table. Writes
    ``feed_rows``, ``file_log`` (each file's ID, path and status) and ``rejected_files`` (with
    rejection reasons). An invalid file never fails the job. Returns the written rows.
    """
    tables = with_workbook_folder(Tables.open(spark, source), workbook_folder)
    rows_df, _ = ingest_files(
        tables, WORKBOOKS, resolve_output_folder(spark, output, "ingest")
    )
    return rows_df.select("file_id", "sheet", "row_no", "iccid", "ga_date")


def database_extract(
    spark: SparkSession, source: Source, output: Folder | None = None
) -> DataFrame:
    """Copy the six master and history tables unchanged, so reports run on a stable snapshot.

    ``source`` is usually ``Database(...).tables(spark)``. All columns are validated before any
    write. ``output`` can be used as the source for any job, and a rerun overwrites its tables.
    Returns snapshot statistics for reconciliation against the source database.
    """
    source_tables = Tables.open(spark, source).raws([*MASTERS, *HISTORIES])
    folder = resolve_output_folder(spark, output, "snapshot")
    for name, df in source_tables.items():
        if is_stored_at(df, get_table_path(folder, name)):
            raise ValueError(
                f"The snapshot would overwrite its own source, {name} in {folder}"
            )

    def snapshot_table(name: str) -> DataFrame:
        return _profile_copy(
            name, replace_table(source_tables[name], get_table_path(folder, name))
        )

    return union_all(parallel_map(spark, snapshot_table, source_tables))


def _profile_copy(name: str, copy: DataFrame) -> DataFrame:
    activation_date = (col("activation_date") if name in HISTORIES else lit(None)).cast(
        "date"
    )
    return copy.agg(
        lit(name).alias("source_table"),
        count("*").alias("row_count"),
        count_if(col("sim_no").isNull()).alias("null_ids"),
        count_distinct("sim_no").alias("raw_ids"),
        F.min(activation_date).alias("first_date"),
        F.max(activation_date).alias("last_date"),
    )
