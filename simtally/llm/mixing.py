"""Mix sources to target weights by upsampling and downsampling their documents.

Sizes are summed per source to derive its target size and sampling rate. Each document is emitted
``floor(rate)`` times, plus once more if a hash of its ID falls below the fractional part of the
rate. Sampling is deterministic across reruns and task retries, and no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    isnull,
    least,
    lit,
    map_from_arrays,
    nvl2,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from simtally.functions.measures import total
from simtally.operators.joins import skew_aware_join
from simtally.operators.ranking import with_rank
from simtally.sources.files import materialize

# Each source row holds four numbers, so a broadcast at this limit is tens of megabytes.
_BROADCAST_SOURCES = 1_000_000

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class Mixture:
    """Configuration for mixing sources.

    ``weights`` maps sources to weights; unlisted sources get weight 0. It may instead be a sequence
    that is cycled over the sources in code point order, nulls last. The sources share a total of
    ``budget`` times the corpus size. Each target is capped at ``max_repeats`` times its source's
    size, and the excess is redistributed to the other sources by weight.
    """

    weights: Weights = (1, 2, 3)
    budget: float = 1.0
    max_repeats: float = 3.0
    seed: int = 0

    def __post_init__(self) -> None:
        values = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not values or min(*values, self.budget, self.max_repeats) < 0:
            raise ValueError(
                "A mixture needs weights, and none of its numbers may be negative"
            )


def word_count(text: Column | str = "text") -> Column:
    """Return the number of words in a text, or 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def compute_source_targets(
    docs: DataFrame, mixture: Mixture, size: Column
) -> DataFrame:
    """Return one row per source: ``source, source_size, weight, target, rate``.

    Null is treated as its own source. A source of size 0 has a target and rate of 0.
    """
    sources = docs.groupBy("source").agg(
        coalesce(F.sum(size), lit(0)).alias("source_size")
    )
    sources = _with_weights(materialize(sources), mixture.weights)
    weight = col("weight")
    cap = col("source_size") * float(mixture.max_repeats)

    # Capping some sources raises the target per unit weight for the rest, so iterate until stable.
    target_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = cap < weight * target_per_weight
        num_capped, corpus_size, capped_size, uncapped_weight = sources.agg(
            count_if(is_capped),
            total("source_size"),
            total(when(is_capped, cap)),
            total(when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            break
        target_per_weight = (
            mixture.budget * corpus_size - capped_size
        ) / uncapped_weight
        prev_num_capped = num_capped

    target = least(cap, weight * target_per_weight)
    rate = coalesce(try_divide(target, "source_size"), lit(0.0))
    return sources.withColumns({"target": target, "rate": rate})


def compute_copy_counts(
    docs: DataFrame, mixture: Mixture = Mixture(), size: Column | None = None
) -> DataFrame:
    """Return one row per row of ``docs``: ``document, source_size, target, copies``.

    ``document`` holds the input row as a struct to avoid column name collisions. ``docs`` must have
    a ``source`` column. ``size`` measures a document and defaults to its word count. Duplicate rows
    are each counted and get the same number of copies.
    """
    targets = compute_source_targets(
        docs, mixture, word_count() if size is None else size
    )
    join_key = xxhash64("source", isnull("source")).alias("source_key")
    rates = targets.select(join_key, "source_size", "target", "rate")
    keyed_docs = docs.select(struct("*").alias("document"), join_key)
    if targets.count() <= _BROADCAST_SOURCES:
        docs_with_rates = keyed_docs.join(broadcast(rates), "source_key")
    else:
        docs_with_rates = skew_aware_join(keyed_docs, rates, "source_key")

    uniform_hash = (
        shiftrightunsigned(xxhash64(lit(mixture.seed), "document.doc_id"), 11) / 2.0**53
    )
    base_copies = floor("rate")
    copies = base_copies + (uniform_hash < col("rate") - base_copies).cast("long")
    return docs_with_rates.select(
        "document", "source_size", "target", copies.alias("copies")
    )


def mix_sources(
    docs: DataFrame, mixture: Mixture = Mixture(), size: Column | None = None
) -> DataFrame:
    """Return the rows of ``docs``, unchanged and replicated per :func:`compute_copy_counts`."""
    copies = array_repeat(lit(True), col("copies").cast("int"))
    replicated = compute_copy_counts(docs, mixture, size).select(
        "document", explode(copies)
    )
    return replicated.select("document.*")


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    source = col("source")
    if isinstance(weights, Mapping):
        weight_map = {
            name: float(weight) for name, weight in weights.items() if name is not None
        }
        names = lit(list(weight_map)).cast("array<string>")
        values = lit(list(weight_map.values()))
        mapped_weight = coalesce(map_from_arrays(names, values)[source], lit(0.0))
        return sources.withColumn(
            "weight", nvl2(source, mapped_weight, lit(weights.get(None, 0)))
        )
    weight_cycle = lit([float(weight) for weight in weights])
    ranked = with_rank(sources, "rank", source.asc_nulls_last())
    weight = weight_cycle[((col("rank") - 1) % len(weights)).cast("int")]
    return materialize(ranked.select(*sources.columns, weight.alias("weight")))
