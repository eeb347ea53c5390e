"""Cluster near-duplicates using MinHash LSH, odd sketch filtering and exact set verification.

A bucket may hold a third of the corpus, so its pairs are never enumerated. Identical shingle sets
are deduplicated first. Each bucket member is then compared with a single pivot, which connects most
of a duplicate cluster in linear time. Only buckets that still span several components are searched
exhaustively, and only across components. All comparisons run in *tiles* (pairs of bounded-size
blocks), and each tile returns only the links that merge components. The search is never truncated.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    size,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from simtally.llm.arrays import to_list_array, lengths_to_offsets, slice_batches
from simtally.llm.exact_dedup import select_kept_documents
from simtally.llm.odd_sketches import Similarity
from simtally.llm.scratch import ScratchSpace
from simtally.operators.graphs import connected_components
from simtally.operators.joins import skew_aware_join, plan_salting, split_by_keys

# Approximate shingles per block. Each document adds a fixed overhead of 1,000 shingles.
_BLOCK_SHINGLES = 1_000_000
_DOCUMENT_SHINGLES = 1_000
# Buckets with at least this many documents outside their largest component are pruned first, and
# components of at least this size get dedicated blocks.
_CROWD = 200
_OUTPUT_ROWS = 1000

_REQUEST_SCHEMA = pa.schema(
    {
        "tile": pa.int64(),
        "doc_id": pa.int64(),
        "component": pa.int64(),
        "partners": pa.list_(pa.int64()),
    }
)
_LINK_SCHEMA = pa.schema({"node": pa.int64(), "root": pa.int64()})


def near_copies(docs: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id, n_shingles, component_id, kept`` per document.

    Shingles are built from ASCII-lowercased words. ``component_id`` is the smallest ``doc_id`` in
    the connected component, and that document is kept. Every link is verified on the full shingle
    sets; the false negative rate is about 1 in 100,000 at the threshold and far lower above it.
    Null texts and texts without words have no shingles and match nothing. Other columns of
    ``docs`` are ignored, and duplicate input rows are preserved in the output.
    """
    scratch = ScratchSpace(docs.sparkSession, "near-copies")
    docs = docs.where(isnotnull("doc_id"))
    texts = docs.select(col("doc_id").cast("long"), "text")
    signatures = _compute_signatures(texts, similarity, scratch)
    nodes = scratch.store(signatures.select("doc_id", "n_shingles", "node"))
    distinct_signatures = signatures.where(
        (col("n_shingles") > 0) & (col("node") == col("doc_id"))
    )
    candidates = scratch.store(_find_candidate_documents(distinct_signatures, scratch))
    scratch.release(signatures)
    texts = scratch.store(
        _with_texts(candidates.select("doc_id"), texts).dropDuplicates(["doc_id"])
    )

    link_finder = _LinkFinder(similarity, scratch, candidates, texts)
    components = connected_components(link_finder.links_to_pivots())
    if (remaining_links := link_finder.remaining_links(components)) is not None:
        components = _merge_components(
            components, connected_components(remaining_links)
        )

    component_id = coalesce("root", "node")
    assignments = skew_aware_join(nodes, components, "node", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == col("doc_id")).alias("kept"),
    )
    return scratch.supersede(assignments)


def drop_near_copies(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the rows of ``docs`` kept by :func:`near_copies`, deduplicated, with all columns."""
    return select_kept_documents(docs, near_copies(docs, similarity))


def _compute_signatures(
    texts: DataFrame, similarity: Similarity, scratch: ScratchSpace
) -> DataFrame:
    """Compute ``buckets``, ``sketch`` and ``node`` (the smallest ID with the same shingle set)."""
    raw_signatures = scratch.store(
        texts.mapInArrow(
            partial(_compute_signature_batches, similarity),
            "doc_id long, n_shingles long, digest string, buckets array<long>, sketch array<long>",
        )
    )
    duplicate_sets = scratch.store(
        raw_signatures.where(col("n_shingles") > 0)
        .groupBy("digest")
        .agg(F.min("doc_id").alias("node"), count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    with_nodes = skew_aware_join(raw_signatures, duplicate_sets, "digest", "left").drop(
        "digest", "copies"
    )
    signatures = scratch.store(
        with_nodes.withColumn("node", coalesce("node", "doc_id"))
    )
    scratch.release(raw_signatures, duplicate_sets)
    return signatures


def _merge_components(components: DataFrame, merged_roots: DataFrame) -> DataFrame:
    """Update component assignments with the root merges in ``merged_roots``."""
    remapped = skew_aware_join(
        components, merged_roots.toDF("root", "new_root"), "root", "left"
    )
    return merged_roots.union(remapped.select("node", coalesce("new_root", "root")))


def _with_texts(rows: DataFrame, texts: DataFrame) -> DataFrame:
    """Join texts on ``doc_id``. If ``rows`` is small, unmatched texts are not shuffled."""
    return rows.join(split_by_keys(texts, rows, "doc_id")[0], "doc_id")


def _explode_buckets(docs: DataFrame, *columns: Column | str) -> DataFrame:
    return docs.select(explode("buckets").alias("bucket"), *columns)


def _find_candidate_documents(
    signatures: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return documents that share ``buckets`` with others. ``home`` is the largest such bucket."""
    members = _explode_buckets(signatures, "doc_id")
    shared_buckets = scratch.store(
        members.groupBy("bucket").count().where(col("count") > 1)
    )
    return (
        skew_aware_join(members, shared_buckets, "bucket")
        .groupBy("doc_id")
        .agg(
            collect_set("bucket").alias("buckets"),
            max_by("bucket", struct("count", "bucket")).alias("home"),
        )
        .join(signatures.select("doc_id", "n_shingles", "sketch"), "doc_id")
        .dropDuplicates(["doc_id"])
    )


class _LinkFinder:
    """Two-pass search for near-duplicate links among documents that share buckets."""

    def __init__(
        self,
        similarity: Similarity,
        scratch: ScratchSpace,
        candidates: DataFrame,
        texts: DataFrame,
    ) -> None:
        self.similarity = similarity
        self.store = scratch.store
        self.suspects, self.texts = candidates, texts

    def links_to_pivots(self) -> DataFrame:
        """Compare each document with one pivot per bucket, chosen independently for each band."""
        member = struct("doc_id", "block", "sketch").alias("member")
        members = _explode_buckets(self._in_blocks(self.suspects), member)
        pivot_order = xxhash64("bucket", "member.doc_id")
        pivots = self.store(
            members.groupBy("bucket").agg(min_by("member", pivot_order).alias("pivot"))
        )
        member, pivot = col("member"), col("pivot")
        hamming_distance = sum(
            bit_count(member.sketch[index].bitwiseXOR(pivot.sketch[index]))
            for index in range(self.similarity.sketch_words)
        )
        endpoints = array(
            struct(member.doc_id.alias("doc_id"), pivot.doc_id.alias("partner")),
            struct(pivot.doc_id.alias("doc_id"), lit(None).alias("partner")),
        )
        return self._confirmed(
            skew_aware_join(members, pivots, "bucket")
            .where(member.doc_id != pivot.doc_id)
            .where(hamming_distance <= self.similarity.max_differing_bits)
            .select(_tile_key(member.block, pivot.block), inline(endpoints))
            .groupBy("tile", "doc_id")
            .agg(
                col("doc_id").alias("component"),
                collect_set("partner").alias("partners"),
            )
        )

    def remaining_links(self, components: DataFrame) -> DataFrame | None:
        """Return links between components that share a bucket, or None if there are none."""
        with_components = self.suspects.join(
            components, col("doc_id") == col("node"), "left"
        )
        component = coalesce("root", "doc_id").alias("component")
        members = self._in_mixed_buckets(
            _explode_buckets(with_components, "doc_id", component)
        )
        is_hot_bucket = col("size") - col("leaders") >= _CROWD
        if not members.where(is_hot_bucket).isEmpty():
            members = self._in_mixed_buckets(
                self._without_bystanders(members, is_hot_bucket)
            )
        if members.isEmpty():
            return None

        # A large component gets dedicated blocks, which need not be compared with each other. The
        # other documents in its buckets share blocks, so the component is replicated to few tiles.
        group_key = xxhash64("leading", ~col("outsider") & (col("leaders") >= _CROWD))
        docs = self._in_blocks(
            members.groupBy("doc_id", "component")
            .agg(
                collect_set("bucket").alias("buckets"),
                max_by(group_key, struct("size", "bucket")).alias("home"),
            )
            .join(self.suspects.select("doc_id", "n_shingles", "sketch"), "doc_id")
        )
        tiled_docs = (
            docs.join(
                self._tiles(members.join(docs.select("doc_id", "block"), "doc_id")),
                "block",
            )
            .where(arrays_overlap("buckets", "tile_buckets"))
            .select("tile", "block", "doc_id", "component", "sketch")
        )
        find_candidates = partial(
            _find_tile_candidates, self.similarity.max_differing_bits
        )
        links = self._confirmed(
            _apply_per_tile(tiled_docs, find_candidates, _REQUEST_SCHEMA)
        )
        return None if links.isEmpty() else links

    def _in_blocks(self, docs: DataFrame) -> DataFrame:
        """Add a ``block`` column, packing documents with the same ``home`` into the fewest blocks."""
        size_in_blocks = F.sum(col("n_shingles") + _DOCUMENT_SHINGLES) / _BLOCK_SHINGLES
        block_counts = docs.groupBy("home").agg(ceil(size_in_blocks).alias("blocks"))
        large_groups = self.store(block_counts.where(col("blocks") > 1))
        salt = pmod(xxhash64("doc_id"), "blocks")
        with_block_counts = skew_aware_join(docs, large_groups, "home", "left")
        return self.store(with_block_counts.withColumn("block", xxhash64("home", salt)))

    def _in_mixed_buckets(self, members: DataFrame) -> DataFrame:
        """Return members of multi-component buckets, flagging those not in the largest component."""
        members = members.select("bucket", "doc_id", "component")
        mixed_buckets = self.store(
            members.groupBy("bucket", "component")
            .count()
            .groupBy("bucket")
            .agg(
                F.sum("count").alias("size"),
                F.max("count").alias("leaders"),
                max_by("component", struct("count", "component")).alias("leading"),
            )
            .where(col("leaders") < col("size"))
        )
        outside_largest = col("component") != col("leading")
        return self.store(
            skew_aware_join(members, mixed_buckets, "bucket").withColumn(
                "outsider", outside_largest
            )
        )

    def _without_bystanders(
        self, members: DataFrame, is_hot_bucket: Column
    ) -> DataFrame:
        """Prune documents from hot buckets if they provably cannot match another component there.

        Boilerplate fills buckets with texts that share nothing else. A text can only reach the
        similarity threshold if at least that fraction of its shingles occurs in other components.
        """
        hot_bucket_docs = (
            members.where(is_hot_bucket).select("doc_id", "component").distinct()
        )
        shingle_sets = _with_texts(hot_bucket_docs, self.texts).mapInArrow(
            partial(_compute_shingle_batches, self.similarity),
            "doc_id long, component long, shingles array<long>",
        )
        with_sizes = self.store(shingle_sets).withColumn(
            "n", size("shingles").cast("long")
        )
        shingles = with_sizes.select(
            "doc_id", "component", "n", explode("shingles").alias("hash")
        )
        shared_shingles = self.store(
            shingles.groupBy("hash")
            .agg((F.min("component") < F.max("component")).alias("common"))
            .where("common")
        )
        candidates = (
            skew_aware_join(shingles.drop("component"), shared_shingles, "hash")
            .groupBy("doc_id", "n")
            .count()
            .where(100 * col("count") >= self.similarity.percent * col("n"))
        )
        candidate_members = members.where(is_hot_bucket).join(
            candidates, "doc_id", "left_semi"
        )
        return self.store(members.where(~is_hot_bucket).unionByName(candidate_members))

    def _tiles(self, members: DataFrame) -> DataFrame:
        """Return ``tile, block, tile_buckets`` for the block pairs to compare.

        A block with an ``outsider`` member is paired with every block in that bucket.
        """
        bucket_blocks = self.store(
            members.groupBy("bucket", "block").agg(F.max("outsider").alias("open"))
        )
        left_blocks = bucket_blocks.where("open").select(
            "bucket", col("block").alias("visitor")
        )
        right_blocks = bucket_blocks.select("bucket", col("block").alias("host"))
        block_pairs = plan_salting(["bucket"], left_blocks, right_blocks).join(
            left_blocks, right_blocks
        )
        blocks = explode(array("visitor", "host")).alias("block")
        return (
            block_pairs.select(_tile_key("visitor", "host"), blocks, "bucket")
            .groupBy("tile", "block")
            .agg(collect_set("bucket").alias("tile_buckets"))
        )

    def _confirmed(self, candidates: DataFrame) -> DataFrame:
        candidates = _with_texts(self.store(candidates), self.texts)
        return self.store(
            _apply_per_tile(
                candidates,
                partial(_verify_tile_candidates, self.similarity),
                _LINK_SCHEMA,
            )
        )


def _tile_key(left: Column | str, right: Column | str) -> Column:
    return xxhash64(least(left, right), greatest(left, right)).alias("tile")


def _apply_per_tile(
    rows: DataFrame, tile_fn: Callable[[list[dict]], Iterator[dict]], schema: pa.Schema
) -> DataFrame:
    """Apply ``tile_fn`` to each tile's rows. Most tiles are tiny, so they share Arrow batches."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tiles = groupby(_rows_with_arrays(batches), itemgetter("tile"))
        results = (result for _, tile in tiles for result in tile_fn(list(tile)))
        while chunk := list(islice(results, _OUTPUT_ROWS)):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    sorted_rows = rows.repartition("tile").sortWithinPartitions("tile", "doc_id")
    return sorted_rows.mapInArrow(process_partition, from_arrow_schema(schema))


def _rows_with_arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    def column_to_list(column: pa.Array) -> list:
        if pa.types.is_list(column.type):
            return list(column.to_numpy(zero_copy_only=False))
        return column.to_pylist()

    for batch in batches:
        for row in zip(*map(column_to_list, batch.columns)):
            yield dict(zip(batch.schema.names, row))


def _find_tile_candidates(max_differing_bits: int, docs: list[dict]) -> Iterator[dict]:
    """Return a tile's documents whose sketch is within the Hamming limit of another component's."""
    left = [doc for doc in docs if doc["block"] == docs[0]["block"]]
    right = [doc for doc in docs if doc["block"] != docs[0]["block"]] or left

    def get_column_arrays(name: str) -> tuple[np.ndarray, np.ndarray]:
        return (
            np.array([doc[name] for doc in left]).T,
            np.array([doc[name] for doc in right]).T,
        )

    hamming_distances = np.zeros((len(left), len(right)), np.uint32)
    for left_bits, right_bits in zip(*get_column_arrays("sketch")):
        hamming_distances += np.bitwise_count(
            np.bitwise_xor.outer(left_bits, right_bits).view(np.uint64)
        )
    is_candidate = (hamming_distances <= max_differing_bits) & np.not_equal.outer(
        *get_column_arrays("component")
    )
    if right is left:
        is_candidate = np.triu(is_candidate)

    right_ids = get_column_arrays("doc_id")[1]
    neighbors = dict.fromkeys(right_ids[is_candidate.any(axis=0)].tolist(), ())
    neighbors |= {
        doc["doc_id"]: right_ids[mask]
        for doc, mask in zip(left, is_candidate)
        if mask.any()
    }
    return (
        doc | {"partners": neighbors[doc["doc_id"]]}
        for doc in docs
        if doc["doc_id"] in neighbors
    )


def _verify_tile_candidates(similarity: Similarity, docs: list[dict]) -> Iterator[dict]:
    """Verify candidate pairs on their full shingle sets, skipping pairs already connected."""
    shingle_sets = similarity.shingle_sets(
        pa.array([doc["text"] for doc in docs], pa.large_string())
    )
    docs_by_id = {
        doc["doc_id"]: doc | {"shingles": shingles}
        for doc, shingles in zip(docs, shingle_sets)
    }
    parents = {doc["component"]: doc["component"] for doc in docs}

    def find_root(node: int) -> int:
        while parents[node] != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for doc in docs_by_id.values():
        for neighbor in map(docs_by_id.get, doc["partners"].tolist()):
            min_root, max_root = sorted(
                (find_root(doc["component"]), find_root(neighbor["component"]))
            )
            if min_root != max_root and similarity.links(
                doc["shingles"], neighbor["shingles"]
            ):
                parents[max_root] = min_root
    return (
        {"node": node, "root": find_root(node)}
        for node in parents
        if find_root(node) != node
    )


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _compute_signature_batches(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        shingle_sets = similarity.shingle_sets(batch["text"])
        minhashes = similarity.minhashes(shingle_sets)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "digest": [
                    hashlib.blake2b(shingles, digest_size=16).hexdigest()
                    for shingles in shingle_sets
                ],
                "buckets": _matrix_to_list_array(similarity.bands(minhashes)),
                "sketch": _matrix_to_list_array(similarity.sketches(minhashes)),
            }
        )


def _compute_shingle_batches(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        shingle_sets = similarity.shingle_sets(batch["text"])
        shingles = to_list_array(
            np.concatenate(shingle_sets).view(np.int64),
            lengths_to_offsets(list(map(len, shingle_sets))),
        )
        yield batch.drop_columns("text").append_column("shingles", shingles)
