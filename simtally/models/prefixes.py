"""Predict a card's label from the labels of cards that share its ICCID prefixes.

An ICCID's leading digits identify the issuer and product line, and its later digits the batch. The
model counts labels for prefixes of several lengths. Predictions use hierarchical smoothing: from
shortest to longest, each prefix updates the estimate, weighted by its card count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    explode_outer,
    left,
    lit,
    map_from_arrays,
    sort_array,
    struct,
    transform,
    when,
)

from simtally.operators.joins import SaltingPlan, plan_salting
from simtally.sources.files import materialize

_PREFIX_LENGTHS = (0, 7, 8, 9, 16)
# Smoothing strength: the weight of the parent prefix's estimate, as a pseudo-count of cards.
_PRIOR_CARDS = 2.0


def _explode_prefixes(id_col: str) -> Column:
    prefixes = (left(id_col, lit(length)) for length in _PREFIX_LENGTHS)
    return explode(array_distinct(array(*prefixes))).alias("prefix")


def _count_labels(train_df: DataFrame) -> DataFrame:
    ranked_labels = sort_array(collect_list(struct("cards", "label")), asc=False)
    return (
        train_df.groupBy(
            left("sim_no", lit(max(_PREFIX_LENGTHS))).alias("longest"), "label"
        )
        .count()
        .select(_explode_prefixes("longest"), "label", "count")
        .groupBy("prefix", "label")
        .agg(F.sum("count").alias("cards"))
        .groupBy("prefix")
        .agg(F.sum("cards").alias("cards"), ranked_labels.alias("ranked"))
    )


def _join_top_label_counts(
    targets_df: DataFrame, model_df: DataFrame, salting: SaltingPlan
) -> DataFrame:
    """Join targets to the model, keeping only labels that rank first for one of a card's prefixes.

    Short prefixes contain almost every label, so this avoids copying the full list to each card.
    """
    top_labels_df = model_df.select("prefix", col("ranked")[0]["label"].alias("leader"))
    entries_df = model_df.select("prefix", "cards", explode("ranked").alias("entry"))
    counts_df = entries_df.withColumn("leader", col("entry.label"))
    candidates_df = (
        salting.join(targets_df, top_labels_df, "left")
        .groupBy("sim_no", "label")
        .agg(collect_set("leader").alias("leaders"))
        .select("sim_no", "label", explode_outer("leaders").alias("leader"))
        .select("*", _explode_prefixes("sim_no"))
    )
    ranked_labels = sort_array(collect_list("entry"), asc=False)
    return (
        salting.left(candidates_df)
        .join(salting.right(counts_df), [*salting.join_keys(), "leader"], "left")
        .repartition("sim_no")
        .groupBy("sim_no", "label", "prefix")
        .agg(F.max("cards").alias("cards"), ranked_labels.alias("ranked"))
    )


def with_evidence(cards_df: DataFrame, target_label: Column | None = None) -> DataFrame:
    """Return the target cards from ``(sim_no, label, is_target)`` rows, adding ``evidence``.

    Evidence comes only from labelled non-target cards, so a target's own label is held out for
    evaluation. It contains the per-prefix counts of ``target_label`` if given, or else those that
    :func:`likeliest_label` needs, so its size is independent of label cardinality.
    """
    cards_df = materialize(cards_df)
    model_df = _count_labels(
        cards_df.filter(~col("is_target") & col("label").isNotNull())
    )
    targets_df = cards_df.filter("is_target").select(
        "sim_no", "label", _explode_prefixes("sim_no")
    )
    prefix_stats = when(col("cards") > 0, struct(F.length("prefix"), "cards", "ranked"))
    salting = plan_salting(["prefix"], targets_df)
    if target_label is None:
        stats_df = _join_top_label_counts(targets_df, materialize(model_df), salting)
    else:
        target_counts = F.filter("ranked", lambda entry: entry["label"] == target_label)
        stats_df = salting.join(
            targets_df, model_df.withColumn("ranked", target_counts), "left"
        )
    evidence = sort_array(collect_list(prefix_stats))
    return stats_df.groupBy("sim_no", "label").agg(evidence.alias("evidence"))


def probability_of(label: Column, prior: float = 0.0) -> Column:
    """Return the probability of ``label`` given ``evidence``, or ``prior`` if there is none."""

    def update_probability(acc: Column, stats: Column) -> Column:
        label_count = map_from_arrays(
            stats["ranked"]["label"], stats["ranked"]["cards"]
        )[label]
        smoothed_count = coalesce(label_count, lit(0)) + acc * _PRIOR_CARDS
        return smoothed_count / (stats["cards"] + _PRIOR_CARDS)

    return aggregate("evidence", lit(prior), update_probability)


def likeliest_label() -> Column:
    """Return the top ``(probability, label)`` given ``evidence``, or null if there is none."""

    def score_top_label(stats: Column) -> Column:
        label = stats["ranked"][0]["label"]
        return struct(probability_of(label).alias("probability"), label.alias("label"))

    return array_max(transform("evidence", score_top_label))
