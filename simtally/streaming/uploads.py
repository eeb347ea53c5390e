"""Streaming ingestion of uploaded workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from simtally.functions.dates import feed_date
from simtally.operators.frames import union_all
from simtally.operators.joins import skew_aware_join
from simtally.settings import MARKETS
from simtally.sources.batch_tables import BatchTable, UpsertTable
from simtally.sources.files import Folder
from simtally.sources.tables import OUTLET_WORKBOOKS, WORKBOOKS
from simtally.sources.workbooks import clean_rows, ingesting
from simtally.streaming.runner import StreamJob, StreamOptions

_FEED_ROWS_SCHEMA = (
    "file_id bigint, sheet string, row_no int, iccid string, ga_date string, "
    "received_at timestamp_ntz"
)
_FILE_LOG_SCHEMA = (
    "file_id bigint, file_name string, path string, received_at timestamp_ntz, accepted boolean, "
    "reason string"
)
_CURRENT_FILES_SCHEMA = (
    "sender string, outlet_id bigint, file_id bigint, received_at timestamp_ntz, "
    "rows array<struct<sheet: string, row_no: int, sim_no: string, activation_date: date>>"
)


def stream_workbook_ingest(
    spark: SparkSession,
    source: Folder,
    output: Folder | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Append each new workbook's rows to ``feed_rows`` once, and log its status in ``file_log``.

    Returns one row per file with its acceptance flag, row counts per market and latest feed date.
    """
    job = StreamJob(spark, source, output, options)
    feed_rows = BatchTable(spark, f"{job.output}/feed_rows", _FEED_ROWS_SCHEMA)
    file_log = BatchTable(spark, f"{job.output}/file_log", _FILE_LOG_SCHEMA)

    def write_batch(workbooks_df: DataFrame, batch_id: int) -> None:
        with ingesting(workbooks_df, options.settings) as ingested:
            feed_rows.write(ingested.rows, batch_id)
            file_log.write(ingested.files.hint("rebalance"), batch_id)

    job.run_on_workbooks(WORKBOOKS, write_batch)
    parsed_date = feed_date(col("ga_date"), options.settings.extra_date_formats)
    return (
        union_all([file_log.read(), feed_rows.read()])
        .groupBy("file_id")
        .agg(
            bool_or("accepted").alias("accepted"),
            *(count_if(col("sheet") == m).alias(f"{m.lower()}_rows") for m in MARKETS),
            F.max(parsed_date).alias("latest_date"),
        )
    )


def open_outlet_file_log(spark: SparkSession, output: Folder) -> UpsertTable:
    """Open the :func:`stream_outlet_supersession` log of current, replaced and rejected files."""
    schema = f"{_FILE_LOG_SCHEMA}, outlet_id bigint, sender string, status string"
    keys = [
        "file_id",
        "file_name",
        "path",
        "received_at",
        "accepted",
        "reason",
        "outlet_id",
        "sender",
    ]
    # The only transition is "current" to "replaced", which sorts higher, so max gives the latest.
    return UpsertTable(
        spark, f"{output}/file_log", schema, keys, {"status": F.max("status")}
    )


def stream_outlet_supersession(
    spark: SparkSession,
    source: Folder,
    output: Folder | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Maintain a month-to-date feed by upserting each outlet's latest accepted file.

    The latest file is chosen by ``received_at``, then by highest ``file_id``, regardless of
    processing order and even if it is empty. Files with no outlet are keyed by ``file_id``. Each
    outlet's rows are stored as a single record, so the feed never shows two of its files at once.
    """
    job = StreamJob(spark, source, output, options)
    recency = struct("received_at", "file_id")
    is_accepted = col("accepted")
    latest_aggs = {
        name: max_by(name, recency)
        for name in ("outlet_id", "file_id", "received_at", "rows")
    }
    feed = UpsertTable(
        spark, f"{job.output}/feed", _CURRENT_FILES_SCHEMA, ["sender"], latest_aggs
    )
    file_log = open_outlet_file_log(spark, job.output)
    sender_key = coalesce(
        concat(lit("outlet "), "outlet_id"), concat(lit("file "), "file_id")
    )
    status = when(~is_accepted, "rejected").when(recency < col("latest"), "replaced")

    def write_batch(workbooks_df: DataFrame, batch_id: int) -> None:
        with ingesting(workbooks_df, options.settings) as ingested:
            files_df = ingested.files.withColumn("sender", sender_key)
            row_struct = struct("sheet", "row_no", "sim_no", "activation_date")
            rows_by_file = clean_rows(ingested.rows, options.settings).groupBy(
                "file_id"
            )
            contents_df = rows_by_file.agg(collect_list(row_struct).alias("rows"))
            feed.write(
                files_df.filter(is_accepted).join(contents_df, "file_id", "left"),
                batch_id,
            )

            current_df = (
                file_log.read().filter(col("status") == "current").drop("status")
            )
            candidates_df = files_df.unionByName(
                current_df.join(files_df.select("sender").distinct(), "sender")
            )
            latest_df = (
                candidates_df.filter(is_accepted)
                .groupBy("sender")
                .agg(F.max(recency).alias("latest"))
            )
            joined_df = skew_aware_join(candidates_df, latest_df, "sender", "left")
            file_log.write(
                joined_df.withColumn("status", status.otherwise("current")), batch_id
            )

    job.run_on_workbooks(OUTLET_WORKBOOKS, write_batch)
    return feed.read().select("outlet_id", "file_id", inline("rows"))
