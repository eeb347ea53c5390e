"""Master table quality checks: duplicate cards, country changes and inconsistent spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    length,
    lower,
    min_by,
    size,
    struct,
)

from simtally.functions.text import trim_whitespace
from simtally.operators.enrichment import CARD_KEYS, with_segment
from simtally.operators.graphs import connected_components
from simtally.operators.neighbours import one_edit_pairs
from simtally.operators.runs import build_value_versions
from simtally.settings import MARKETS, SECONDARY_MARKETS
from simtally.sources.files import materialize
from simtally.sources.tables import Source, Tables

# Shorter names that are one letter apart, like Iran and Iraq, are usually different countries.
_MIN_LENGTH_FOR_TYPOS = 5


def master_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find cards with duplicate master rows and report whether those rows conflict.

    In the EU, duplicates fan out the card's ``feed_rows`` in the join. Other markets use the most
    recently loaded row.
    """
    tables = Tables.open(spark, source)
    masters = with_segment(tables.master(*MARKETS), tables.settings.segment_label)
    row_count = count("*")
    duplicates = (
        masters.filter(col("sim_no").isNotNull())
        .groupBy(*CARD_KEYS)
        .agg(
            row_count.alias("master_rows"),
            size(collect_set(struct("country"))).cast("long").alias("countries"),
            count_if("is_vcas").between(1, row_count - 1).alias("segment_conflict"),
        )
        .filter(col("master_rows") > 1)
    )
    feed_counts = (
        tables.feed(*MARKETS).groupBy(*CARD_KEYS).agg(count("*").alias("feed_rows"))
    )
    return duplicates.join(feed_counts, list(CARD_KEYS), "left").fillna(
        {"feed_rows": 0}
    )


def master_country_versions(spark: SparkSession, source: Source) -> DataFrame:
    """Return each USA and THA card's country history in load order to explain report changes."""
    masters = Tables.open(spark, source).master(*SECONDARY_MARKETS)
    versions = build_value_versions(
        masters.filter(col("sim_no").isNotNull()),
        CARD_KEYS,
        order="load_seq",
        value="country",
    )
    return versions.withColumnsRenamed({"valid_from": "from_seq", "valid_to": "to_seq"})


def country_spelling_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster spelling variants that split one country across multiple report rows.

    Spellings are linked if they differ only in case and surrounding whitespace, or by a single
    character. The most frequent spelling in each cluster is suggested. Results need manual review,
    since distinct countries such as Gambia and Zambia are also linked.
    """
    spellings = materialize(
        Tables.open(spark, source)
        .master(*MARKETS)
        .groupBy("country")
        .agg(count("*").alias("master_rows"))
        .withColumn("node", lower(trim_whitespace("country")))
    ).filter(col("node") != "")
    names = spellings.select("node").filter(length("node") >= _MIN_LENGTH_FOR_TYPOS)
    edges = (
        one_edit_pairs(names, names)
        .filter(col("edit_kind") != "swapped")
        .drop("edit_kind")
    )
    members = spellings.join(connected_components(edges), "node", "left").select(
        "country", "master_rows", coalesce("root", "node").alias("cluster")
    )
    clusters = members.groupBy("cluster").agg(
        min_by("country", struct(-col("master_rows"), "country")).alias("suggested"),
        count("*").alias("cluster_size"),
    )
    return members.join(clusters, "cluster").drop("cluster")
