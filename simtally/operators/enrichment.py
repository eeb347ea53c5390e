"""Enrich activation rows with country, sales group and date by joining on the cleaned id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, struct, when

from simtally.functions.ids import drop_last_char, has_sim_id
from simtally.functions.text import canonical_label, category_or_unknown, matches_label
from simtally.operators.frames import with_pushdown_barrier
from simtally.operators.joins import (
    can_split_by_keys,
    ensure_shuffle_partitions,
    prefilter_by_ids,
    plan_salting,
    sum_counts,
    pre_aggregate_hot_keys,
)
from simtally.session import run_concurrently
from simtally.sources.files import materialize

# Key columns that identify a card, and those that identify an activation within a market.
CARD_KEYS = ("market", "sim_no")
ACTIVATION_KEYS = ("sim_no", "activation_date")


def drop_missing_ids(rows: DataFrame) -> DataFrame:
    """Drop rows whose ``sim_no`` is null or empty."""
    return with_pushdown_barrier(rows, "sim_no", col("sim_no")).filter(
        has_sim_id("sim_no")
    )


def left_join_on_id(rows: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Left join ``rows`` to a much larger ``lookup_df`` on ``sim_no``.

    Duplicate keys on either side fan out, and unmatched rows are kept once, with nulls.
    """
    salting = plan_salting(["sim_no"], rows, lookup_df)
    return salting.join(
        rows, prefilter_by_ids(lookup_df, rows, salting.left_rows), "left"
    )


def left_join_counts_on_id(
    rows: DataFrame,
    lookup_df: DataFrame,
    count_cols: Sequence[str],
    selective: bool = True,
) -> DataFrame:
    """Like :func:`left_join_on_id`, but pre-aggregated for callers that only need counts.

    Duplicate rows of a hot key are aggregated on both sides, and ``count_cols`` are multiplied by
    the number of identical matches. An id with a billion activations and a million lookup rows thus
    yields one row per date. Set ``selective`` to false if ``rows`` match most of ``lookup_df``.
    """
    if selective:
        counts_df = materialize(sum_counts(rows, count_cols))
        matches_df = _preaggregate_matches(lookup_df, counts_df)
    else:
        counts_df, matches_df = run_concurrently(
            rows.sparkSession,
            lambda: pre_aggregate_hot_keys(rows, "sim_no", count_cols),
            lambda: _preaggregate_matches(lookup_df, None),
        )
    joined_df = counts_df.join(matches_df, "sim_no", "left")
    return joined_df.withColumns(
        {name: _multiply_by_match_count(name) for name in count_cols}
    ).drop("partners")


def _preaggregate_matches(lookup_df: DataFrame, keys_df: DataFrame | None) -> DataFrame:
    """Pre-aggregate the rows that may match ``keys_df``, with their row count in ``partners``."""
    matches_df = lookup_df.filter(isnotnull("sim_no")).withColumn("partners", lit(1))
    if keys_df is not None and can_split_by_keys(
        lookup_df.sparkSession, num_keys := keys_df.count()
    ):
        return sum_counts(prefilter_by_ids(matches_df, keys_df, num_keys), ["partners"])
    return pre_aggregate_hot_keys(matches_df, "sim_no", ["partners"])


def _multiply_by_match_count(count_col: str) -> Column:
    return col(count_col).cast("long") * coalesce("partners", lit(1))


def with_segment(rows: DataFrame, segment_label: str) -> DataFrame:
    """Add ``group_label`` (the normalized ``group_name``) and a non-null ``is_vcas`` flag."""
    return rows.withColumns(
        {
            "group_label": canonical_label("group_name"),
            "is_vcas": matches_label("group_name", segment_label),
        }
    )


def in_segment(rows: DataFrame) -> DataFrame:
    """Filter to rows in the VCAS segment."""
    return rows.filter("is_vcas")


def outside_segment(rows: DataFrame) -> DataFrame:
    """Filter to non-VCAS rows, including those with no group or no matching master row."""
    return rows.filter(~col("is_vcas"))


def last_loaded() -> Column:
    """Aggregate a card's master rows to the most recently loaded ``(load_seq, country)``.

    The latest row is used even if its country is null. If the master has no load order, the maximum
    country is used, which keeps the result independent of partitioning and row order.
    """
    return F.max(struct("load_seq", "country"))


def look_up_exact_and_short_ids(
    rows: DataFrame,
    lookup_df: DataFrame,
    agg_expr: Column,
    on: Sequence[str] = CARD_KEYS,
    selective: bool = True,
) -> DataFrame:
    """Look up each row by its exact id (``exact_hit``) and by its truncated id (``short_hit``).

    A hit is ``agg_expr``, a non-null aggregate, over the matching rows of ``lookup_df``, so rows
    never fan out. ``lookup_df`` is shuffled once: both joins reuse the same aggregate, already
    partitioned by join key. Set ``selective`` to false if ``rows`` match most of ``lookup_df``.
    """
    short_id = drop_last_char("sim_no")
    # Unlike an explode, a union lets the planning job clean only the ids that it samples.
    keys_df = rows.select(*on).union(rows.withColumn("sim_no", short_id).select(*on))
    salting = plan_salting(on, keys_df, count_left=selective)
    candidates_df = (
        prefilter_by_ids(lookup_df, keys_df, salting.left_rows)
        if selective
        else lookup_df
    )
    exact_lookup_df = (
        salting.right(candidates_df.filter(col("sim_no").isNotNull()))
        .groupBy(salting.join_keys())
        .agg(agg_expr.alias("exact_hit"))
    )
    short_lookup_df = exact_lookup_df.withColumnsRenamed(
        {"sim_no": "short_id", "exact_hit": "short_hit"}
    )
    short_keys = ["short_id" if name == "sim_no" else name for name in on]

    exact_joined_df = salting.left(rows).join(
        exact_lookup_df, salting.join_keys(), "left"
    )
    result_df = (
        salting.left(exact_joined_df.withColumn("short_id", short_id), short_keys)
        .join(short_lookup_df, salting.join_keys(short_keys), "left")
        .select(*rows.columns, "exact_hit", "short_hit")
    )
    return (
        ensure_shuffle_partitions(result_df, salting.left_rows)
        if selective
        else result_df
    )


def resolve_countries(
    rows: DataFrame, master_df: DataFrame, selective: bool = True
) -> DataFrame:
    """Add ``country`` and ``match_kind`` from a master that may store ids without a check digit.

    The exact id is tried first. An exact match with a null country resolves to ``Unknown`` and
    does not fall back, because the truncated id could belong to another card.
    """
    exact = col("exact_hit")
    short = col("short_hit")
    kind = (
        when(exact.isNotNull(), "exact")
        .when(short.isNotNull(), "fallback")
        .otherwise("none")
    )
    return look_up_exact_and_short_ids(
        rows, master_df, last_loaded(), selective=selective
    ).select(
        *rows.columns,
        kind.alias("match_kind"),
        category_or_unknown(coalesce(exact, short)["country"]).alias("country"),
    )


def join_history_dates(
    feed_df: DataFrame, master_df: DataFrame, history_df: DataFrame
) -> DataFrame:
    """Resolve each feed row's country and left join its history records on the exact id.

    Feed rows with no history are kept once, with null ``booked`` and ``activation_date``.
    """
    salting, resolved_df = run_concurrently(
        feed_df.sparkSession,
        lambda: plan_salting(CARD_KEYS, feed_df, history_df),
        lambda: resolve_countries(feed_df, master_df),
    )
    matches_df = prefilter_by_ids(history_df, feed_df, salting.left_rows).withColumn(
        "booked", lit(True)
    )
    return salting.join(resolved_df, matches_df, "left")


def count_by_history_date(
    feed_df: DataFrame, master_df: DataFrame, history_df: DataFrame
) -> DataFrame:
    """Count the rows of :func:`join_history_dates` by market, date and country, avoiding its fan-out.

    The feed is aggregated to one row per id, and each history record adds that id's feed row count.
    """
    resolved_df, matches_df = run_concurrently(
        feed_df.sparkSession,
        lambda: resolve_countries(feed_df.select(*CARD_KEYS), master_df),
        lambda: _preaggregate_matches(history_df, feed_df),
    )
    return (
        resolved_df.groupBy(*CARD_KEYS, "country")
        .agg(count("*").alias("feed_rows"))
        .join(matches_df, list(CARD_KEYS), "left")
        .groupBy("market", "activation_date", "country")
        .agg(F.sum(_multiply_by_match_count("feed_rows")).alias("activations"))
    )
