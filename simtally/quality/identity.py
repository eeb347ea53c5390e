"""Identify SIM IDs that refer to the same card and suggest matches for unmatched IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    explode_outer,
    left,
    lit,
    struct,
    substring_index,
    when,
)

from simtally.functions.ids import drop_last_char
from simtally.functions.text import category_or_unknown
from simtally.operators.enrichment import CARD_KEYS, drop_missing_ids, last_loaded
from simtally.operators.frames import union_all
from simtally.operators.graphs import find_tree_roots
from simtally.operators.joins import prefilter_by_ids, plan_salting
from simtally.operators.neighbours import distinct_lengths, one_edit_pairs
from simtally.plans.secondary import resolved_feeds
from simtally.settings import EU, MARKETS, SECONDARY_MARKETS
from simtally.sources.files import materialize
from simtally.sources.tables import Source, Tables

# Valid characters in a cleaned ID.
_ID_CHARACTERS = "0123456789f"


def unmatched_id_suggestions(spark: SparkSession, source: Source) -> DataFrame:
    """Suggest all master IDs at edit distance 1 from each EU feed ID missing from the master.

    A suggestion with ``candidates`` equal to 1 is unambiguous and usually safe to apply.
    """
    tables = Tables.open(spark, source)
    feed_ids = drop_missing_ids(tables.feed(EU).select("sim_no"))
    master_ids = drop_missing_ids(tables.master(EU).select("sim_no"))
    filtered_master_ids = prefilter_by_ids(master_ids, feed_ids)
    unmatched_ids = materialize(
        union_all([feed_ids, filtered_master_ids.withColumn("listed", lit(True))])
        .groupBy("sim_no")
        .agg(count("listed").alias("listings"))
        .filter(col("listings") == 0)
        .select("sim_no")
    )
    return one_edit_pairs(unmatched_ids, master_ids, _ID_CHARACTERS).select(
        col("probe").alias("feed_sim_no"),
        col("target").alias("master_sim_no"),
        "edit_kind",
        count("*").over(Window.partitionBy("probe")).alias("candidates"),
    )


def longest_prefix_lookup(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve unmatched USA and THA rows by longest prefix match against the master IDs.

    This handles IDs with a trailing filler character or comment. Prefixes are generated only for
    ID lengths present in the masters, so even a very long ID needs only a few lookups.
    """
    tables = Tables.open(spark, source)
    masters = tables.master(*SECONDARY_MARKETS)
    id_length = F.length("feed_id")
    prefix_lengths = F.filter(
        "lengths", lambda length: length.between(1, id_length - 2)
    )
    prefixes = materialize(
        resolved_feeds(tables)
        .filter(col("sim_no").isNotNull() & (col("match_kind") == "none"))
        .withColumns(
            {"feed_id": col("sim_no"), "lengths": distinct_lengths(masters, "sim_no")}
        )
        .select(
            "market", "row_id", "feed_id", explode_outer(prefix_lengths).alias("length")
        )
        .withColumn("sim_no", left("feed_id", col("length")))
    )
    salting_plan = plan_salting(CARD_KEYS, prefixes)
    filtered_masters = prefilter_by_ids(masters, prefixes, salting_plan.left_rows)
    latest_cards = filtered_masters.groupBy(*CARD_KEYS).agg(last_loaded().alias("card"))
    prefix_match = when(
        col("card").isNotNull(), struct("length", "sim_no", "card.country")
    )
    dropped_chars = id_length - col("best.length")
    return (
        salting_plan.join(prefixes, latest_cards, "left")
        .groupBy("market", "row_id", "feed_id")
        .agg(F.max(prefix_match).alias("best"))
        .select(
            "market",
            "row_id",
            col("feed_id").alias("sim_no"),
            col("best.sim_no").alias("matched_id"),
            dropped_chars.alias("dropped_chars"),
            category_or_unknown("best.country").alias("country"),
        )
    )


def sim_id_families(spark: SparkSession, source: Source) -> DataFrame:
    """Group each market's IDs into families linked transitively by one appended character.

    A family of two or three is a single card with and without its check digit and filler. A larger
    family indicates a truncated ID that can make the fallback lookup match the wrong card.
    """
    source_dfs = Tables.open(spark, source).market(*MARKETS)
    cards = drop_missing_ids(union_all(df.select(*CARD_KEYS) for df in source_dfs))
    # Cleaned IDs contain no spaces, so the space-separated market and ID form a unique node key.
    nodes = cards.select(concat_ws(" ", *CARD_KEYS).alias("node")).distinct()
    edges = nodes.withColumn("parent", drop_last_char("node")).join(
        nodes.toDF("parent"), "parent"
    )
    members = find_tree_roots(edges.select("node", "parent"))

    families = members.groupBy("root").agg((count("*") + 1).alias("family_size"))
    roots = families.withColumns({"node": col("root"), "steps": lit(0)})
    return (
        plan_salting(["root"], members)
        .join(members, families)
        .unionByName(roots)
        .select(
            substring_index("node", " ", 1).alias("market"),
            substring_index("node", " ", -1).alias("sim_no"),
            substring_index("root", " ", -1).alias("family_id"),
            "family_size",
            col("steps").alias("link_steps"),
        )
    )
