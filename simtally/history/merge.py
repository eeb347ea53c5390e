"""Maintain a copy of the EU history, merging in activations that appear only in the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from simtally.functions.dates import month_start
from simtally.operators.enrichment import ACTIVATION_KEYS
from simtally.operators.frames import union_all
from simtally.settings import EU
from simtally.sources.batch_tables import BatchTable, prune_to_dates
from simtally.sources.files import Folder, resolve_output_folder
from simtally.sources.tables import Source, Tables


def merged_history(spark: SparkSession, folder: str) -> BatchTable:
    """Return the target table. Batch 0 is the initial history; each merge appends one batch."""
    schema = "sim_no string, activation_date date, month_start date"
    return BatchTable(
        spark, f"{folder}/merged_history", schema, partition_by=["month_start"]
    )


def _rebalance_by_month(rows: DataFrame) -> DataFrame:
    with_month = rows.select(
        *ACTIVATION_KEYS, month_start("activation_date").alias("month_start")
    )
    return with_month.hint("rebalance", "month_start")


def merge_feed(target: BatchTable, feed: DataFrame) -> int:
    """Insert the feed's distinct (id, date) pairs missing from the target; return the new batch id.

    Reads only the month partitions present in the feed and never rewrites existing data.
    """
    incoming = feed.select(*ACTIVATION_KEYS).dropna()
    feed_dates = incoming.select("activation_date")
    existing = prune_to_dates(target.read(), "activation_date", feed_dates).select(
        *ACTIVATION_KEYS
    )
    new_rows = incoming.distinct().join(
        existing.distinct(), list(ACTIVATION_KEYS), "left_anti"
    )
    batch_id = target.last_batch() + 1
    target.write(_rebalance_by_month(new_rows), batch_id)
    return batch_id


def history_merge_feed(
    spark: SparkSession, source: Source, output: Folder | None = None
) -> DataFrame:
    """Merge the EU feed into the history copy in ``output``, creating the copy if needed.

    The merge is idempotent. Returns row counts per date before and after the merge.
    """
    tables = Tables.open(spark, source)
    target = merged_history(spark, resolve_output_folder(spark, output, "history"))
    if target.last_batch() < 0:
        target.write(_rebalance_by_month(tables.history(EU)), 0)
    batch_id = merge_feed(target, tables.feed(EU))
    merged_rows = union_all(
        [
            target.read(last=batch_id - 1),
            target.read(batch_id, batch_id).withColumn("inserted", lit(True)),
        ]
    )
    return merged_rows.groupBy("activation_date").agg(
        count_if(col("inserted").isNull()).alias("rows_before"),
        count("inserted").alias("inserted_rows"),
        count("*").alias("rows_after"),
    )
