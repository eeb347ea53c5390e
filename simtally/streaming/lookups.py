"""Static lookup tables for streaming jobs, built once per snapshot instead of once per batch.

Each lookup is cleaned, aggregated and partitioned into hash buckets by SIM ID, so a batch reads
only the buckets for its own IDs. A lookup is rebuilt when the files of its source tables change.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, collect_set, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from simtally.functions.measures import total
from simtally.operators.enrichment import resolve_countries
from simtally.operators.joins import pre_aggregate_hot_keys
from simtally.settings import EU, SECONDARY_MARKETS
from simtally.sources.files import read_text, replace_table, write_text
from simtally.sources.tables import Tables, table_name, get_table_path
from simtally.streaming.runner import StreamJob

_BUCKET_BYTES = 16 << 20


def prune_primary_master(job: StreamJob, rows: DataFrame) -> Tables:
    """Return the static tables with the EU master pruned to the buckets needed by ``rows``."""
    name = table_name(EU, "master")
    schema = "sim_no string, country string, group_name string"
    master = _load_lookup_buckets(
        job, name, schema, [name], lambda tables: tables.master(EU), rows
    )
    return job.static_tables().replacing({name: master})


def load_secondary_bookings(job: StreamJob, rows: DataFrame) -> DataFrame:
    """Load dated USA and THA ``bookings``, with country, for the buckets needed by ``rows``."""

    def build_lookup(tables: Tables) -> DataFrame:
        dated_df = (
            tables.history(*SECONDARY_MARKETS).dropna().withColumn("bookings", lit(1))
        )
        counts_df = pre_aggregate_hot_keys(dated_df, "sim_no", ["bookings"])
        return resolve_countries(
            counts_df, tables.master(*SECONDARY_MARKETS), selective=False
        )

    source_tables = [
        table_name(market, kind)
        for market in SECONDARY_MARKETS
        for kind in ("master", "history")
    ]
    schema = "market string, sim_no string, activation_date date, country string, bookings bigint"
    return _load_lookup_buckets(
        job, "secondary_bookings", schema, source_tables, build_lookup, rows
    )


def _load_lookup_buckets(
    job: StreamJob,
    name: str,
    schema: str,
    source_tables: Sequence[str],
    build_lookup: Callable[[Tables], DataFrame],
    wanted: DataFrame,
) -> DataFrame:
    spark = job.spark
    path = f"{job.output}/lookups/{name}"
    source_paths = [get_table_path(job.source, table) for table in source_tables]
    files_df = spark.read.load(source_paths, "binaryFile", recursiveFileLookup=True)
    fingerprint = bit_xor(xxhash64("path", "length", "modificationTime"))
    snapshot, total_bytes = files_df.agg(fingerprint, total("length")).first()
    n_buckets = 1 + total_bytes // _BUCKET_BYTES
    bucket = pmod(F.hash("sim_no"), lit(n_buckets))
    marker = f"{snapshot} in {n_buckets} buckets"

    stored_schema = StructType.fromDDL(f"{schema}, bucket int")
    if read_text(spark, f"{path}/_SNAPSHOT") != marker:
        lookup_df = (
            build_lookup(job.static_tables())
            .withColumn("bucket", bucket)
            .to(stored_schema)
        )
        replace_table(lookup_df.hint("rebalance", "bucket"), path, "bucket")
        write_text(spark, f"{path}/_SNAPSHOT", marker)
    (required_buckets,) = wanted.agg(collect_set(bucket)).first()
    stored_df = spark.read.schema(stored_schema).parquet(path)
    return stored_df.filter(col("bucket").isin(required_buckets)).drop("bucket")
