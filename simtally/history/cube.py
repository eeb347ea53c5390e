"""Dashboard counts for every combination of market, country, month and segment."""

from __future__ import annotations

from itertools import compress, product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    sha2,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
)

from simtally.functions.measures import total
from simtally.history.facts import activation_facts
from simtally.operators.frames import append_null_row
from simtally.operators.joins import find_hot_keys
from simtally.settings import MARKETS
from simtally.sources.tables import Source, Tables

DIMENSIONS = ("market", "country", "month_start", "is_vcas")


def activation_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Count activations and exact distinct SIMs for all 16 grouping sets. Null means all values.

    Distinct counts are not additive, so a plain cube would shuffle every id 16 times. SIMs with
    the same activation counts in the same cube cells share a signature, and most SIMs have only
    one activation. SIMs are therefore counted per signature first, and only the signatures are
    expanded. Each hot key gets its own signature and is aggregated per cell in the same shuffle.
    """
    tables = Tables.open(spark, source)
    ids = tables.history(*MARKETS) if tables.facts is None else tables.facts
    is_hot = find_hot_keys(ids, "sim_no").is_heavy()
    cell = struct(*DIMENSIONS, "activations")
    signatures = (
        activation_facts(tables)
        .groupBy("sim_no", when(is_hot, struct(*DIMENSIONS)).alias("own"))
        .agg(
            sort_array(collect_list(when(~is_hot, cell))).alias("cells"),
            F.sum("activations").alias("activations"),
        )
        .select("sim_no", "own.*", "activations", "cells")
        .groupBy(
            when(is_hot, array(cell)).otherwise(col("cells")).alias("cells"),
            when(is_hot, struct("sim_no")).alias("frequent_id"),
        )
        .agg(count("*").alias("owners"), count("sim_no").alias("cards"))
        .withColumn("footprint", coalesce(to_json("frequent_id"), to_json("cells")))
        .withColumn("footprint", unhex(sha2("footprint", 256)))
        .select("footprint", "owners", "cards", inline("cells"))
    )
    grouping_sets = [
        ["footprint", *compress(DIMENSIONS, mask)]
        for mask in product((True, False), repeat=len(DIMENSIONS))
    ]
    per_signature = signatures.groupingSets(
        grouping_sets, "footprint", *DIMENSIONS
    ).agg(
        F.sum(col("activations") * col("owners")).alias("activations"),
        F.max("cards").alias("cards"),
    )
    return (
        append_null_row(per_signature)
        .groupBy(*DIMENSIONS)
        .agg(
            total("activations").alias("activations"),
            total("cards").alias("distinct_sims"),
        )
    )
