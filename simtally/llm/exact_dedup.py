"""Find exact duplicates with counting quotient filters and verify them byte by byte.

Each partition counts its fingerprints in filters, one per shard of the fingerprint space. The
filters are merged per shard, and texts are compared only for documents whose fingerprint occurs
more than once. A duplicate group occupies two filter slots regardless of its size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    broadcast,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    min_by,
    replace,
    sha2,
    struct,
    xxhash64,
)

from simtally.llm.arrays import is_run_start
from simtally.llm.quotient_filter import CountingQuotientFilter
from simtally.llm.scratch import ScratchSpace
from simtally.operators.joins import can_broadcast_keys, skew_aware_join
from simtally.session import get_shuffle_partitions
from simtally.sources.files import materialize

_FINGERPRINTS_PER_SHARD = 1_000_000


def without_white_space(text: Column) -> Column:
    """Remove ASCII whitespace (space and U+0009 to U+000D) from the text."""
    for character in " \t\n\v\f\r":
        text = replace(text, lit(character))
    return text


def find_exact_duplicates(
    docs: DataFrame,
    normalize: Callable[[Column], Column] = without_white_space,
    fingerprint: Callable[[Column], Column] = xxhash64,
) -> DataFrame:
    """Return one row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Documents are duplicates if their texts are identical after ``normalize``, so null and blank
    texts form one group. Each group keeps the longest original text, with ties broken by the
    smallest ``doc_id``. ``text_sha256`` is the digest of the normalized text. ``fingerprint`` must
    return a long; collisions affect performance but not correctness. Other columns of ``docs`` are
    ignored, and repeated input rows are counted and returned once per occurrence.
    """
    scratch = ScratchSpace(docs.sparkSession, "exact-copies")
    docs = docs.filter(isnotnull("doc_id"))
    texts = docs.select("doc_id", coalesce("text", lit("")).alias("text"))

    def add_fingerprint(df: DataFrame) -> DataFrame:
        length = F.length("text").alias("length")
        content = normalize(col("text"))
        normalized = df.select("doc_id", length, content.alias("content"))
        return normalized.withColumn("fingerprint", fingerprint(col("content")))

    text_sha256 = sha2("content", 256).alias("text_sha256")
    digests = scratch.store(
        add_fingerprint(texts).select("doc_id", "fingerprint", text_sha256)
    )
    duplicate_fingerprints = scratch.store(
        _find_duplicate_fingerprints(digests.select("fingerprint"))
    )
    candidate_digests = skew_aware_join(digests, duplicate_fingerprints, "fingerprint")
    candidates = scratch.store(
        add_fingerprint(texts.join(candidate_digests, "doc_id", "left_semi"))
    )
    groups = scratch.store(
        candidates.groupBy("fingerprint", col("content").alias("group_content")).agg(
            min_by("doc_id", struct(-col("length"), "doc_id")).alias("keep_id"),
            count("*").alias("group_size"),
        )
    )
    verified = scratch.store(
        skew_aware_join(candidates, groups, "fingerprint")
        .filter(col("content") == col("group_content"))
        .select("doc_id", "keep_id", "group_size")
        .distinct()
    )
    scratch.release(duplicate_fingerprints, candidates, groups)

    keep_id = coalesce("keep_id", "doc_id")
    return digests.join(verified, "doc_id", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (keep_id == col("doc_id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_copies(docs: DataFrame, **options) -> DataFrame:
    """Deduplicate ``docs`` using :func:`find_exact_duplicates`, preserving all columns."""
    return select_kept_documents(docs, find_exact_duplicates(docs, **options))


def select_kept_documents(docs: DataFrame, dedup_results: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each ``doc_id`` marked as ``kept`` in ``dedup_results``.

    Texts are shuffled only if there are too many dropped ids to broadcast, or if rows repeat.
    """
    docs = docs.filter(isnotnull("doc_id"))
    row_count = count("*").alias("rows")
    flagged_ids = materialize(
        dedup_results.groupBy(col("doc_id").alias("judged_id"))
        .agg(bool_and("kept").alias("kept"), row_count)
        .filter(~col("kept") | (col("rows") > 1))
    )
    dropped_ids = flagged_ids.filter(~col("kept")).select("judged_id")
    if can_broadcast_keys(docs.sparkSession, dropped_ids.count()):
        dropped_ids = broadcast(dropped_ids)
    remaining = docs.join(
        dropped_ids, col("doc_id") == dropped_ids["judged_id"], "left_anti"
    )
    return (
        remaining
        if flagged_ids.filter("kept").isEmpty()
        else remaining.dropDuplicates(["doc_id"])
    )


def _find_duplicate_fingerprints(fingerprints: DataFrame) -> DataFrame:
    min_shards = fingerprints.count() // _FINGERPRINTS_PER_SHARD
    shards = max(get_shuffle_partitions(fingerprints.sparkSession), min_shards)
    return (
        fingerprints.mapInArrow(
            partial(_build_filters, shards), "shard long, filter binary"
        )
        .groupBy("shard")
        .applyInArrow(_merge_filters, "fingerprint long")
    )


def _build_filters(
    shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = [batch["fingerprint"].to_numpy() for batch in batches if batch.num_rows]
    if not chunks:
        return
    fingerprints = np.concatenate(chunks).view(np.uint64)
    shard_ids = (fingerprints % np.uint64(shards)).astype(np.int64)
    order = np.argsort(shard_ids)
    shard_starts = np.flatnonzero(is_run_start(shard_ids[order]))
    parts = np.split(fingerprints[order], shard_starts[1:])
    filters = [CountingQuotientFilter.of(part).to_bytes() for part in parts]
    yield pa.record_batch({"shard": shard_ids[order[shard_starts]], "filter": filters})


def _merge_filters(shard: pa.Table) -> pa.Table:
    filters = map(CountingQuotientFilter.from_bytes, shard["filter"].to_pylist())
    fingerprints, counts = CountingQuotientFilter.merge(filters).items()
    return pa.table({"fingerprint": fingerprints[counts > 1].view(np.int64)})
