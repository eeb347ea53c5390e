"""Shared streaming job infrastructure: source schemas, checkpointing and output locations."""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from simtally.operators.frames import union_all
from simtally.session import copy_session, get_shuffle_partitions
from simtally.settings import EU, Settings
from simtally.sources.files import (
    Folder,
    escape_glob,
    resolve_hadoop_path,
    resolve_output_folder,
)
from simtally.sources.tables import (
    OUTLET_WORKBOOKS,
    WORKBOOKS,
    Tables,
    clean_feed,
    clean_history,
    clean_master,
    table_name,
)
from simtally.sources.upload_folder import LISTING_SCHEMA, UploadFolder

_FILES_SCHEMA = (
    "file_id bigint, file_name string, received_at timestamp_ntz, xlsx binary"
)
SCHEMAS = {
    "eu_feed": "row_id bigint, iccid string, ga_date string, received_at timestamp_ntz",
    "usa_feed": "row_id bigint, iccid string, received_at timestamp_ntz",
    "tha_feed": "row_id bigint, iccid string, received_at timestamp_ntz",
    "usa_master": "load_seq bigint, sim_no string, country string",
    "tha_master": "load_seq bigint, sim_no string, country string",
    "eu_history": "sim_no string, activation_date date",
    WORKBOOKS: _FILES_SCHEMA,
    OUTLET_WORKBOOKS: f"{_FILES_SCHEMA}, outlet_id bigint",
}
# State is keyed only by date or hour, and each state partition writes a file in every batch.
_STATE_PARTITIONS = 4

BatchWriter = Callable[[DataFrame, int], None]


def _create_streaming_session(spark: SparkSession) -> SparkSession:
    """Copy the session and cap its shuffle partitions, which set the number of state partitions."""
    n_partitions = min(get_shuffle_partitions(spark), _STATE_PARTITIONS)
    return copy_session(spark, {"spark.sql.shuffle.partitions": str(n_partitions)})


@dataclass(frozen=True)
class StreamOptions:
    """Runtime options for a streaming job.

    Attributes:
        interval: Processing-time trigger interval, such as ``5 minutes``. If unset, the job
            processes all available files and then stops.
        files_per_batch: Maximum number of new files per table in each micro-batch.
        workbook_folder: Folder to read workbooks from instead of the workbook table.
        settings: Accepted column headers and the segment.
        read_only: Skip ingestion and only return the stored table. Safe to use while the same
            job is running elsewhere.
        on_start: Callback that receives the running query, to monitor or stop it.
    """

    interval: str | None = None
    files_per_batch: int | None = None
    workbook_folder: Folder | None = None
    settings: Settings = Settings()
    read_only: bool = False
    on_start: Callable[[StreamingQuery], None] | None = None


class StreamJob:
    """A streaming job that processes new Parquet files as they arrive in a folder of tables.

    A ``stateful`` job runs an aggregation in update mode, so its batches contain only changed rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Folder,
        output: Folder | None,
        options: StreamOptions,
        stateful: bool = False,
    ):
        self.spark = _create_streaming_session(spark) if stateful else spark
        self.stateful = stateful
        self.source = os.fspath(source)
        self.output = resolve_output_folder(spark, output, "stream")
        self.options = options

    def static_tables(self) -> Tables:
        """Open the static tables. Call this in each batch to pick up a refreshed snapshot."""
        return Tables.open(self.spark, self.source, self.options.settings)

    def feed(self, *markets: str) -> DataFrame:
        """Return the union of the given markets' cleaned feeds as a stream."""
        return union_all(
            clean_feed(
                self._read(table_name(market, "feed")), market, self.options.settings
            )
            for market in markets
        )

    def master(self, *markets: str) -> DataFrame:
        """Return the union of the given markets' cleaned master tables as a stream."""
        return union_all(
            clean_master(self._read(table_name(market, "master")), market)
            for market in markets
        )

    def primary_history(self) -> DataFrame:
        """Return the cleaned EU history as a stream."""
        return clean_history(self._read(table_name(EU, "history")), EU)

    def run(self, stream_df: DataFrame, write_batch: BatchWriter) -> None:
        """Call ``write_batch`` on each micro-batch. The last batch may be replayed on restart."""
        if self.options.workbook_folder is not None:
            raise ValueError("This job streams tables, not a folder of workbooks")
        self._run(stream_df, write_batch)

    def run_on_workbooks(self, name: str, write_batch: BatchWriter) -> None:
        """Like :meth:`run`, but read the workbook folder if set, otherwise the table ``name``.

        New files in the folder are recorded in the ``arrivals`` table, which Spark then streams.
        """
        if self.options.workbook_folder is None:
            return self._run(self._read(name), write_batch)
        uploads = UploadFolder(self.spark, self.options.workbook_folder)
        arrivals_path = f"{self.output}/arrivals"
        max_files = self.options.files_per_batch
        file_system, hadoop_path = resolve_hadoop_path(self.spark, arrivals_path)
        file_system.mkdirs(hadoop_path)

        def record_new_files() -> None:
            recorded_df = self.spark.read.schema(LISTING_SCHEMA).parquet(arrivals_path)
            new_df = (
                uploads.listing()
                .join(recorded_df, "file_id", "left_anti")
                .hint("rebalance")
            )
            if not new_df.isEmpty():
                new_df.write.option("maxRecordsPerFile", max_files or 0).parquet(
                    arrivals_path, "append"
                )

        reader = self.spark.readStream.options(
            **({"maxFilesPerTrigger": 1} if max_files else {})
        )
        return self._run(
            reader.schema(LISTING_SCHEMA).parquet(arrivals_path),
            lambda listing_df, batch_id: write_batch(
                uploads.read(listing_df), batch_id
            ),
            record_new_files,
        )

    def _run(
        self,
        stream_df: DataFrame,
        write_batch: BatchWriter,
        poll: Callable[[], None] = lambda: None,
    ) -> None:
        if self.options.read_only:
            return
        interval = self.options.interval
        poll_delay = (
            interval
            and self.spark.range(1).select(expr(f"INTERVAL {interval}")).first()[0]
        )
        poll()
        query = (
            stream_df.writeStream.outputMode("update" if self.stateful else "append")
            .foreachBatch(write_batch)
            .option("checkpointLocation", f"{self.output}/checkpoint")
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
            .start()
        )
        try:
            if self.options.on_start:
                self.options.on_start(query)
            while poll_delay and not query.awaitTermination(poll_delay.total_seconds()):
                poll()
            query.awaitTermination()
        finally:
            query.stop()

    def _read(self, name: str) -> DataFrame:
        max_files = self.options.files_per_batch
        reader = self.spark.readStream.options(
            **({"maxFilesPerTrigger": max_files} if max_files else {})
        )
        # The braces turn the path into a glob, which can match a single file as well as a folder.
        return reader.schema(SCHEMAS[name]).parquet(
            f"{escape_glob(self.source)}/{{{name}.parquet}}"
        )
