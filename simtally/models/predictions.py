"""Card-level predictions for the EU market. Each result includes the ground truth where known."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    get,
    lit,
    when,
)

from simtally.functions.measures import total
from simtally.functions.text import trim_whitespace
from simtally.history.lifecycle import dates_per_card
from simtally.models.prefixes import likeliest_label, probability_of, with_evidence
from simtally.operators.enrichment import drop_missing_ids, with_segment
from simtally.operators.frames import union_all
from simtally.settings import EU, UNKNOWN
from simtally.sources.files import materialize
from simtally.sources.tables import Source, Tables

# Smoothing strength: the weight of the global reactivation rate, as a pseudo-count of cards.
_PRIOR_CARDS = 30


def _cards_to_predict(
    tables: Tables,
    row_label: Column,
    label_agg: Column,
    target_label: Column | None = None,
) -> DataFrame:
    """Return the EU feed's cards with their prefix evidence; see :func:`with_evidence`.

    ``row_label`` labels a single master row, and ``label_agg`` aggregates those labels per card.
    """
    master_df = with_segment(tables.master(EU), tables.settings.segment_label)
    combined_df = union_all(
        [
            master_df.select("sim_no", row_label.alias("answer")),
            tables.feed(EU).select("sim_no", lit(True).alias("in_feed")),
        ]
    )
    is_target = (count("in_feed") > 0).alias("is_target")
    cards_df = (
        drop_missing_ids(combined_df)
        .groupBy("sim_no")
        .agg(label_agg.alias("label"), is_target)
    )
    return with_evidence(cards_df, target_label)


def country_imputation(spark: SparkSession, source: Source) -> DataFrame:
    """Impute each EU feed card's country from its SIM number, to cover cards the comparison drops.

    ``known_country`` is set when the master has exactly one distinct valid country for the card.
    """
    valid_country = when(~col("answer").isin("", UNKNOWN), col("answer"))
    unique_country = when(
        F.min(valid_country) == F.max(valid_country), F.min(valid_country)
    )
    return (
        _cards_to_predict(
            Tables.open(spark, source), trim_whitespace("country"), unique_country
        )
        .withColumn("guess", likeliest_label())
        .select(
            "sim_no",
            col("label").alias("known_country"),
            col("guess.label").alias("predicted_country"),
            coalesce("guess.probability", lit(0.0)).alias("confidence"),
        )
    )


def vcas_scoring(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the probability that each EU feed card is VCAS, using only its SIM number.

    The report treats cards without a sales group as non-VCAS. The score shows which of them may
    be misclassified.
    """
    row_label = when(col("group_name").isNotNull(), col("is_vcas"))
    vcas = lit(True)
    return _cards_to_predict(
        Tables.open(spark, source), row_label, bool_or("answer"), vcas
    ).select(
        "sim_no",
        col("label").alias("known_vcas"),
        probability_of(vcas, prior=0.5).alias("vcas_probability"),
    )


def reactivation_propensity(
    spark: SparkSession, source: Source, days: int = 180
) -> DataFrame:
    """Estimate the probability that each recently activated EU card reactivates within ``days``.

    The estimate is the rate of the card's sales group, smoothed towards the global rate for small
    groups. Cards at least ``2 * days`` days old form the training set, and all newer cards are
    scored. ``reactivated`` is the observed outcome, or null while the observation window is open.
    """
    tables = Tables.open(spark, source)
    groups_df = (
        with_segment(tables.master(EU), tables.settings.segment_label)
        .groupBy("sim_no")
        .agg(F.min("group_label").alias("group_label"))
    )
    first_date = get("dates", 0)
    second_date = get("dates", 1)
    cards_df = materialize(
        dates_per_card(tables.history(EU), card=["sim_no"])
        .join(groups_df, "sim_no", "left")
        .select(
            "sim_no",
            "group_label",
            first_date.alias("first_date"),
            array_max("dates").alias("last_date"),
            coalesce(datediff(second_date, first_date) <= days, lit(False)).alias(
                "reactivated"
            ),
        )
    )
    cohorts_df = materialize(
        cards_df.groupBy("group_label", "first_date").agg(
            count("*").alias("size"),
            count_if("reactivated").alias("returns"),
            F.max("last_date").alias("last_date"),
        )
    )
    age = datediff(lit(cohorts_df.agg(F.max("last_date")).first()[0]), "first_date")
    train_df = cohorts_df.filter(age >= 2 * days)
    num_reactivated = total("returns")
    num_cards = total("size")
    global_rate = train_df.agg((num_reactivated + 0.5) / (num_cards + 1)).first()[0]
    smoothed_rate = (num_reactivated + global_rate * _PRIOR_CARDS) / (
        num_cards + _PRIOR_CARDS
    )
    # Materialize the rates so that Spark knows their size and can choose a broadcast or shuffle join.
    rates_df = materialize(
        train_df.groupBy("group_label").agg(smoothed_rate.alias("rate"))
    )
    return (
        cards_df.filter(age < 2 * days)
        .join(rates_df, "group_label", "left")
        .select(
            "sim_no",
            "first_date",
            when(age >= days, col("reactivated")).alias("reactivated"),
            coalesce("rate", lit(global_rate)).alias("probability"),
        )
    )
