"""Stratified sampling for manual audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import broadcast, col, count, lit, row_number, xxhash64

from simtally.plans.secondary import resolved_feeds
from simtally.sources.files import materialize
from simtally.sources.tables import Source, Tables

_STRATUM_KEYS = ["market", "match_kind"]


def audit_sample(
    spark: SparkSession, source: Source, size: int = 25, seed: int = 0
) -> DataFrame:
    """Sample up to ``size`` USA and THA country lookups per market and match kind.

    Selecting the rows with the smallest seeded hashes gives a uniform sample that is deterministic
    regardless of partitioning or row order. Each task shuffles only its local top-N rows.
    """
    lookups_df = materialize(resolved_feeds(Tables.open(spark, source)))
    stratum_counts_df = lookups_df.groupBy(_STRATUM_KEYS).agg(
        count("*").alias("stratum_rows")
    )
    stratum_window = Window.partitionBy(_STRATUM_KEYS)
    row_hash = xxhash64(lit(seed), "market", "row_id")
    return (
        lookups_df.withColumn(
            "luck", row_number().over(stratum_window.orderBy(row_hash, "row_id"))
        )
        .filter(col("luck") <= size)
        .withColumn("draw_no", row_number().over(stratum_window.orderBy("row_id")))
        .join(
            broadcast(stratum_counts_df), _STRATUM_KEYS
        )  # At most six rows to broadcast.
        .select(
            *_STRATUM_KEYS, "draw_no", "row_id", "sim_no", "country", "stratum_rows"
        )
    )
