"""Train a toxicity classifier on labelled documents and use it to score a corpus.

Features are hashed word unigrams, bigrams and skip-grams. FTRL-proximal runs in parallel on shards
of the training set, and the shards' accumulators are averaged after each epoch (McDonald et al.,
"Distributed Training Strategies for the Structured Perceptron", 2010). L1 regularization keeps the
model sparse, so scoring is a single pass with a small broadcast and no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    count_if,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from simtally.llm.arrays import (
    TextBuffer,
    hash_ngrams,
    to_list_array,
    slice_batches,
    is_run_start,
)
from simtally.llm.ftrl import Ftrl, sigmoid
from simtally.llm.scratch import ScratchSpace
from simtally.operators.frames import cached

# Relative word offsets for each feature type: unigrams, bigrams and skip-grams.
_NGRAM_PATTERNS = ((0,), (0, 1), (0, 2))
_COORDINATES_PER_ROW = 1 << 15


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings for the toxicity classifier.

    At most ``max_examples`` labelled documents are used, sampled by a hash of their ids. The
    vocabulary is every feature found in two or more toxic examples; a single example is not enough
    to overcome the default L1 penalty. Hashes are 64 bits wide, so even a long non-toxic text is
    very unlikely to match a weighted feature through a hash collision.
    """

    max_examples: int = 100_000
    examples_per_shard: int = 10_000
    passes: int = 6
    ftrl: Ftrl = Ftrl()


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse logistic model: feature hashes, their non-zero weights and a log-odds offset."""

    features: np.ndarray
    weights: np.ndarray
    offset: float

    def score(self, spark: SparkSession, text: Column | str = "text") -> Column:
        """Return the probability that the whole text is toxic. Null is scored as empty text."""
        broadcast_model = spark.sparkContext.broadcast((self.features, self.weights))
        offset = self.offset

        def score_texts(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            features, weights = broadcast_model.value
            index = pd.Index(features)
            for batch in slice_batches(
                pa.record_batch({"text": column}) for column in columns
            ):
                rows, coordinates = _feature_coordinates(batch["text"], index)
                margins = offset + np.bincount(
                    rows, weights[coordinates], batch.num_rows
                )
                yield pa.array(sigmoid(margins))

        return arrow_udf(score_texts, "double")(text)


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the documents labelled 0 or 1 in ``labels`` (``doc_id, toxic``).

    Null labels and labels with no matching document are ignored; conflicting labels resolve to
    toxic. With no toxic examples, the model classifies everything as non-toxic. Features are
    extracted from ``text`` only.
    """
    scratch = ScratchSpace(docs.sparkSession, "toxicity")
    sampled_labels = broadcast(_sample_labels(labels, config.max_examples))
    examples = scratch.store(
        docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    )
    num_examples, num_toxic = examples.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    offset = math.log((num_toxic + 0.5) / (num_examples - num_toxic + 1))
    features = _shared_features(examples.where(col("label") == 1))
    weights = np.zeros(0)
    if len(features):
        weights = _fit(examples, num_examples, features, offset, config, scratch)
    scratch.release(examples)
    return ToxicityModel(features[weights != 0], weights[weights != 0], offset)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving duplicates and all columns."""
    return docs.where(model.score(docs.sparkSession) < threshold)


def _sample_labels(labels: DataFrame, limit: int) -> DataFrame:
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).where(
        col("toxic").isin(0, 1)
    )
    sample_key = shiftrightunsigned(xxhash64("doc_id"), 11) / 2.0**53
    # Downsample first so that the row count in the final sort stays close to the limit.
    downsampled = valid_labels.where(sample_key * valid_labels.count() < 2 * limit)
    deduplicated = downsampled.groupBy("doc_id").agg(F.max("toxic").alias("label"))
    return deduplicated.orderBy(sample_key).limit(limit)


def _shared_features(examples: DataFrame) -> np.ndarray:
    vocabulary = (
        examples.select("text")
        .mapInArrow(_count_features, "feature long, texts long")
        .groupBy("feature")
        .agg(F.sum("texts").alias("texts"))
        .where(col("texts") > 1)
        .select("feature")
    )
    return np.sort(vocabulary.toArrow()["feature"].to_numpy())


def _fit(
    examples: DataFrame,
    num_examples: int,
    features: np.ndarray,
    offset: float,
    config: TrainingConfig,
    scratch: ScratchSpace,
) -> np.ndarray:
    sc = examples.sparkSession.sparkContext
    num_shards = math.ceil(num_examples / config.examples_per_shard)
    encoded = (
        examples.select(xxhash64("doc_id").alias("draw"), "label", "text")
        .mapInArrow(
            partial(_encode_features, sc.broadcast(features)),
            "draw long, label int, coordinates array<int>",
        )
        .repartitionById(num_shards, pmod("draw", lit(num_shards)).cast("int"))
        .sortWithinPartitions("draw")
    )
    sums = np.zeros((2, len(features)))
    with cached(encoded):
        for _ in range(config.passes):
            broadcast_sums = sc.broadcast(sums)
            train_partition = partial(_train_epoch, config.ftrl, offset, broadcast_sums)
            shard_sums = scratch.store(
                encoded.mapInArrow(train_partition, "first long, sums binary")
            )
            sums = _average_shard_sums(shard_sums, len(features))
            broadcast_sums.destroy()
            scratch.release(shard_sums)
    return config.ftrl.weights(*sums)


def _average_shard_sums(shard_sums: DataFrame, num_features: int) -> np.ndarray:
    """Average the FTRL accumulators across shards, collecting one partition at a time."""
    totals = np.zeros((2, num_features))
    num_shards = 0
    for chunk_start, sums in shard_sums.toLocalIterator(prefetchPartitions=True):
        chunk = np.frombuffer(sums, np.float32).reshape(2, -1)
        totals[:, chunk_start : chunk_start + _COORDINATES_PER_ROW] += chunk
        num_shards += chunk_start == 0
    return totals / num_shards


def _extract_features(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield hashes and row indices for each feature type. Words exclude ASCII punctuation."""
    texts = TextBuffer.of(column).lowered()
    is_letter = texts.data - np.uint8(ord("a")) < 26
    is_digit = texts.data - np.uint8(ord("0")) < 10
    words = texts.runs(is_letter | is_digit | (texts.data >= 0x80))
    word_hashes = texts.hashes(words)
    for pattern in _NGRAM_PATTERNS:
        ngram_hashes, ngram_starts = hash_ngrams(word_hashes, words.rows, pattern)
        yield ngram_hashes.view(np.int64), words.rows[ngram_starts]
    # Add a constant intercept feature to every text.
    yield np.zeros(len(texts), np.int64), np.arange(len(texts))


def _feature_coordinates(
    column: pa.Array, index: pd.Index
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct (row, feature position) pairs for the features found in ``index``."""
    pairs = []
    for hashes, rows in _extract_features(column):
        positions = index.get_indexer(hashes)
        matches = np.flatnonzero(positions >= 0)
        pairs.append(rows[matches] << 32 | positions[matches])
    pairs = np.sort(np.concatenate(pairs))
    return np.divmod(pairs[is_run_start(pairs)], 1 << 32)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        hashes, rows = map(np.concatenate, zip(*_extract_features(batch["text"])))
        by_feature = pa.table({"feature": hashes, "row": rows}).group_by(
            "feature", use_threads=False
        )
        doc_frequencies = by_feature.aggregate([("row", "count_distinct")])
        yield from doc_frequencies.rename_columns(["feature", "texts"]).to_batches()


def _encode_features(
    features: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    index = pd.Index(features.value)
    for batch in slice_batches(batches):
        rows, coordinates = _feature_coordinates(batch["text"], index)
        offsets = np.searchsorted(rows, np.arange(batch.num_rows + 1))
        coordinate_lists = to_list_array(coordinates.astype(np.int32), offsets)
        yield batch.select(["draw", "label"]).append_column(
            "coordinates", coordinate_lists
        )


def _train_epoch(
    ftrl: Ftrl, offset: float, start: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    z, n = start.value.copy()
    for batch in batches:
        coordinates = (
            indices.values.to_numpy().astype(np.intp)
            for indices in batch["coordinates"]
        )
        ftrl.learn(z, n, offset, zip(coordinates, batch["label"].to_pylist()))
    # Emit float32 so that summing in float64 is exact and independent of shard order.
    sums = np.array([z, n], np.float32)
    for chunk_start in range(0, len(z), _COORDINATES_PER_ROW):
        chunk = sums[:, chunk_start : chunk_start + _COORDINATES_PER_ROW]
        yield pa.record_batch({"first": [chunk_start], "sums": [chunk.tobytes()]})
