"""Global row numbering that scales to tables of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, row_number, spark_partition_id

from simtally.sources.files import materialize


def with_rank(df: DataFrame, rank_col: str, *order_by: Column | str) -> DataFrame:
    """Add a 1-based global row number. ``order_by`` must not produce ties.

    An unpartitioned window would sort all rows in one task. Instead, rows are numbered within
    range partitions, and only the running total of partition sizes is computed in a single task.
    """
    # Range boundaries are sampled, so materialize to give both reads the same partitioning.
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("range", spark_partition_id())
    )
    offset = F.sum("count").over(Window.orderBy("range")) - col("count")
    range_offsets = (
        partitioned.groupBy("range").count().select("range", offset.alias("earlier"))
    )
    local_rank = row_number().over(Window.partitionBy("range").orderBy(*order_by))
    return partitioned.join(broadcast(range_offsets), "range").select(
        *df.columns, (col("earlier") + local_rank).alias(rank_col)
    )
