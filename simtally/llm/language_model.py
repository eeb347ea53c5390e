"""Score texts with a hierarchical Pitman-Yor language model trained on the corpus itself.

The model follows Teh, "A Hierarchical Bayesian Language Model based on Pitman-Yor Processes"
(2006). In Chinese restaurant process terms, each context word has a restaurant whose dishes are the
words that follow it. Each table adds a customer to the shared root (unigram) restaurant, whose base
distribution is uniform over the vocabulary plus one unknown word. Seating arrangements are drawn by
Gibbs sampling, and predictive probabilities are averaged over the final sweeps.

Every training token is counted, and neither words nor bigrams are ever collected or broadcast. The
corpus is stored as blocks of token IDs. Each block samples table counts for the repeated bigrams it
owns, and each sweep ends with one exchange of per-word totals (:mod:`simtally.llm.keyed_sums`).
Singletons always have exactly one table, so they are excluded from the sweeps.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit

from simtally.functions.measures import total
from simtally.llm.arrays import (
    combine_hashes,
    hash_lowercase_words,
    lengths_to_offsets,
    iter_records,
    slice_batches,
    is_run_start,
)
from simtally.llm.keyed_sums import KeyedSums, grand_totals, pack_ints, unpack_ints
from simtally.llm.scratch import ScratchSpace
from simtally.llm.seating import RestaurantPrior, sample_gamma, derive_seeds

# Hash of the end-of-text token, which is also the context of the next text's first word.
_END_TOKEN = 0
_PAIRS_PER_CHUNK = 1 << 18
_OPENNESS, _WORD_SHARE, _TABLES = range(3)
_BLOCK_SCHEMA = (
    "block long, n_tokens long, documents binary, words binary, tokens binary"
)
_SEATING_SCHEMA = (
    "block long, words binary, other_words binary, owned_counts binary, dishes binary"
)
_SCORE_SCHEMA = """
    doc_id long, learned boolean, n_tokens long, n_known long, train_tokens long,
    base_score double, score double
"""


@dataclass(frozen=True)
class PitmanYor:
    """Priors for both model levels, and the number of burn-in and averaged Gibbs sweeps.

    ``block_tokens`` controls task memory (about 100 bytes per token) and does not affect scores.
    """

    contexts: RestaurantPrior = RestaurantPrior(discount=0.8, concentration=10.0)
    root: RestaurantPrior = RestaurantPrior(discount=0.7, concentration=10.0)
    burn_in: int = 4
    samples: int = 3
    seed: int = 0
    block_tokens: int = 1_000_000

    def __post_init__(self) -> None:
        if min(self.samples - 1, self.burn_in, self.seed) < 0:
            raise ValueError(
                "samples must be positive, and burn_in and seed not negative"
            )


def score_texts(
    docs: DataFrame, learn: Column | None = None, model: PitmanYor = PitmanYor()
) -> DataFrame:
    """Train on the rows where ``learn`` is true (all rows by default) and score every row.

    Tokens are the ASCII-lowercased words plus one end token; a null or empty text has only the end
    token. Returns ``doc_id, learned, n_tokens, n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability under an add-one smoothed unigram model),
    ``score`` (log10 probability under ``model``) and ``perplexity``. Other columns are ignored, and
    duplicate rows are each counted. With no training data, all scores are 0. Words are identified
    by 64-bit hashes. Scores do not depend on how ``docs`` is partitioned.
    """
    scratch = ScratchSpace(docs.sparkSession, "language-model")
    docs = docs.filter(isnotnull("doc_id"))
    is_training = lit(True) if learn is None else coalesce(learn, lit(False))
    texts = docs.select(
        col("doc_id").cast("long"), is_training.alias("learned"), "text"
    )
    blocks = scratch.store(
        texts.mapInArrow(partial(_make_blocks, model.block_tokens), _BLOCK_SCHEMA)
    )
    sums = KeyedSums(*blocks.agg(F.count("*"), total("n_tokens")).first())

    bigram_counts = scratch.store(sums.of(blocks, _count_bigrams))
    word_counts = scratch.store(
        sums.of(blocks, _count_words, _known_and_singleton_flags)
    )
    train_tokens, vocab_size, num_singletons = grand_totals(word_counts, 3)
    sampler_inputs = scratch.store(
        _join_on_block(blocks, word=word_counts, pair=bigram_counts).mapInArrow(
            _build_sampler_inputs, _SEATING_SCHEMA
        )
    )
    initial_sweep = _Sweep(model, 0, vocab_size, train_tokens, vocab_size)
    sweeps, sweep_totals = _run_gibbs_sampler(
        sampler_inputs, initial_sweep, num_singletons, sums, scratch
    )
    scratch.release(sampler_inputs)

    scoring_inputs = _join_on_block(
        blocks, word=word_counts, pair=bigram_counts, **sweep_totals
    )
    scores = scratch.supersede(
        scoring_inputs.mapInArrow(
            partial(_score_blocks, sweeps, train_tokens), _SCORE_SCHEMA
        )
    )
    return scores.withColumn("perplexity", F.pow(10.0, -col("score") / col("n_tokens")))


def _join_on_block(blocks: DataFrame, **dfs_by_prefix: DataFrame) -> DataFrame:
    """Left-join DataFrames with one row per block, prefixing their columns with the keyword name.

    A block that emitted no keys has no row in the keyed sums, so its joined columns are null.
    """
    for prefix, df in dfs_by_prefix.items():
        renames = {name: f"{prefix}_{name}" for name in df.columns if name != "block"}
        blocks = blocks.join(df.withColumnsRenamed(renames), "block", "left")
    return blocks


def _run_gibbs_sampler(
    inputs: DataFrame,
    sweep: _Sweep,
    num_singletons: int,
    sums: KeyedSums,
    scratch: ScratchSpace,
) -> tuple[list[_Sweep], dict[str, DataFrame]]:
    """Run the Gibbs sampler and return the last ``samples + 1`` sweeps and their totals."""
    model, sweeps, sweep_totals = sweep.model, [], []
    for iteration in range(1, model.burn_in + model.samples + 2):
        # Totals for other_words are only needed for scoring, so skip them during burn-in.
        sweep_inputs = (
            inputs if iteration > model.burn_in else inputs.drop("other_words")
        )
        sweep_inputs = (
            _join_on_block(sweep_inputs, last=sweep_totals[-1])
            if sweep_totals
            else sweep_inputs
        )
        sweep_totals.append(
            scratch.store(sums.of(sweep_inputs, sweep.reseat, sweep.reseat_root))
        )
        _, customers, tables = (
            count + num_singletons for count in grand_totals(sweep_totals[-1], 3)
        )
        sweeps.append(
            sweep := _Sweep(model, iteration, sweep.known_words, customers, tables)
        )
        # Retain one extra sweep: each sample's table counts are redrawn from the previous totals.
        if len(sweep_totals) > model.samples + 1:
            scratch.release(sweep_totals.pop(0))
    return sweeps[-len(sweep_totals) :], {
        f"sweep{index}": totals for index, totals in enumerate(sweep_totals)
    }


@dataclass(frozen=True)
class _Sweep:
    """Global sampler state after ``number`` sweeps; 0 is the initial state.

    The remaining state is three *totals* per word: the table count in its context restaurant, and
    its customer and table counts in the root restaurant.
    """

    model: PitmanYor
    number: int
    known_words: int
    root_customers: int
    root_tables: int

    def reseat(self, block: dict) -> tuple[np.ndarray, list[np.ndarray]]:
        """Resample table counts for a block's owned bigrams and sum them by context and by word."""
        words = _block_vocabulary(block)
        other_words = np.frombuffer(block.get("other_words", b""), np.uint64)
        keys = np.sort(np.concatenate((words, other_words)))
        word_indices = np.searchsorted(keys, words)
        context_ids, word_ids, customers = unpack_ints(block["dishes"], 3)
        if self.number:
            totals = _clamp_totals(block["last_totals"])
            totals = (
                totals[:, word_indices] if self.number > self.model.burn_in else totals
            )
            tables = self.next_tables(words, totals)(context_ids, word_ids, customers)
        else:
            tables = np.ceil(customers**self.model.contexts.discount)

        # For both contexts and words: tables = occurrences - customers joining an existing table.
        excess_customers = [
            np.bincount(ids, customers - tables, len(words))
            for ids in (context_ids, word_ids)
        ]
        counts = np.zeros((2, len(keys)), np.int64)
        counts[:, word_indices] = unpack_ints(block["owned_counts"]) - excess_customers
        return keys, list(counts)

    def reseat_root(self, words: np.ndarray, sums: np.ndarray) -> np.ndarray:
        """Resample root table counts given the updated context-level table counts."""
        root_prior = self.model.root
        seed = self._seeds(np.ones(1, np.uint64), _OPENNESS)
        weight = root_prior.draw_openness(np.array([self.root_tables]), seed) / (
            self.known_words + 1
        )
        customers = np.maximum(sums[1], 1)
        return root_prior.draw_tables(
            customers, weight.repeat(len(words)), self._seeds(words, _TABLES)
        )

    def next_tables(
        self, words: np.ndarray, totals: np.ndarray
    ) -> Callable[..., np.ndarray]:
        """Return a function that samples bigram table counts for the next sweep."""
        context_prior = self.model.contexts
        context_weights = context_prior.draw_openness(
            totals[0], self._seeds(words, _OPENNESS)
        )
        word_weights = (
            sample_gamma(self._root_mass(totals), self._seeds(words, _WORD_SHARE))
            / self._root_size
        )
        word_seeds = self._seeds(~words, _TABLES)

        def sample_tables(
            context_ids: np.ndarray, word_ids: np.ndarray, customers: np.ndarray
        ) -> np.ndarray:
            seeds = combine_hashes(words[context_ids], word_seeds[word_ids])
            return context_prior.draw_tables(
                customers, context_weights[context_ids] * word_weights[word_ids], seeds
            )

        return sample_tables

    def root_probabilities(self, totals: np.ndarray) -> np.ndarray:
        return self._root_mass(totals) / self._root_size

    @property
    def _root_size(self) -> float:
        return self.root_customers + self.model.root.concentration

    def _root_mass(self, totals: np.ndarray) -> np.ndarray:
        uniform_probability = 1 / (self.known_words + 1)
        return self.model.root.mass(
            totals[1], totals[2], self.root_tables, uniform_probability
        )

    def _seeds(self, keys: np.ndarray, stream_id: int) -> np.ndarray:
        return combine_hashes(
            keys,
            derive_seeds(
                np.zeros(1, np.uint64), self.model.seed, self.number, stream_id
            ),
        )


def _block_vocabulary(block: dict) -> np.ndarray:
    """Return the sorted hashes of a block's distinct words. Token IDs index into this array."""
    return np.frombuffer(block["words"], np.uint64)


def _clamp_totals(packed_totals: bytes | None) -> np.ndarray:
    """Unpack a sweep's totals, clamped to at least 1. Only bigram hash collisions give less."""
    return np.maximum(unpack_ints(packed_totals, 3), 1)


def _factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct hash, in ascending hash order, and every hash's dense rank."""
    order = np.argsort(hashes)
    is_first = is_run_start(hashes[order])
    ranks = np.empty(len(hashes), np.int32)
    ranks[order] = np.cumsum(is_first, dtype=np.int32) - 1
    return order[is_first], ranks


class _Bigrams:
    """A block's distinct (context, word) bigrams and the bigram index of each token."""

    def __init__(self, block: dict) -> None:
        tokens = unpack_ints(block["tokens"]).astype(np.int32)
        hashes = _block_vocabulary(block)[tokens]
        hashes = combine_hashes(np.roll(hashes, 1), hashes)
        indices, self.of_token = _factorize_hashes(hashes)
        self.hashes = hashes[indices]
        self.context = tokens[indices - 1]
        self.word = tokens[indices]


def _training_token_mask(block: dict) -> np.ndarray:
    _, is_training, lengths = unpack_ints(block["documents"], 3)
    return np.repeat(is_training > 0, lengths)


def _make_blocks(
    block_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    block_id, doc_metadata, hashes = TaskContext.get().partitionId() << 32, [], []

    def build_block() -> pa.RecordBatch:
        token_hashes = np.concatenate(hashes)
        unique_indices, token_ids = _factorize_hashes(token_hashes)
        return pa.record_batch(
            {
                "block": [block_id],
                "n_tokens": [len(token_hashes)],
                "documents": [pack_ints(np.hstack(doc_metadata))],
                "words": [token_hashes[unique_indices].tobytes()],
                "tokens": [pack_ints(token_ids)],
            }
        )

    for batch in slice_batches(batches):
        words, row_indices = hash_lowercase_words(batch["text"])
        lengths = np.bincount(row_indices, minlength=batch.num_rows)
        hashes.append(np.insert(words, np.cumsum(lengths), _END_TOKEN))
        doc_metadata.append(
            np.array([batch["doc_id"], batch["learned"], lengths + 1], np.int64)
        )
        if sum(map(len, hashes)) >= block_tokens:
            yield build_block()
            block_id, doc_metadata, hashes = block_id + 1, [], []
    if hashes:
        yield build_block()


def _count_words(block: dict) -> tuple[np.ndarray, list[np.ndarray]]:
    words = _block_vocabulary(block)
    tokens = unpack_ints(block["tokens"])
    return words, [
        np.bincount(tokens[_training_token_mask(block)], minlength=len(words))
    ]


def _count_bigrams(block: dict) -> tuple[np.ndarray, list[np.ndarray]]:
    bigrams = _Bigrams(block)
    train_bigram_ids = bigrams.of_token[_training_token_mask(block)]
    return bigrams.hashes, [
        np.bincount(train_bigram_ids, minlength=len(bigrams.hashes))
    ]


def _known_and_singleton_flags(_: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.column_stack((counts[0] > 0, counts[0] == 1))


def _word_counts(block: dict) -> np.ndarray:
    return unpack_ints(block["word_totals"], 3)[0]


def _build_sampler_inputs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Extract the repeated words and bigrams each block owns and reindex them for the sampler."""
    for block in iter_records(batches):
        bigrams = _Bigrams(block)
        bigram_counts = unpack_ints(block["pair_totals"])
        owned_indices = np.flatnonzero(
            (bigram_counts > 1) & (unpack_ints(block["pair_owned"]) > 0)
        )
        bigram_tokens = np.array(
            [bigrams.context[owned_indices], bigrams.word[owned_indices]]
        )
        counts = _word_counts(block)
        owned_counts = counts * unpack_ints(block["word_owned"])
        vocab_mask = owned_counts > 1
        vocab_mask[bigram_tokens] = True
        yield pa.record_batch(
            {
                "block": [block["block"]],
                "words": [_block_vocabulary(block)[vocab_mask].tobytes()],
                "other_words": [
                    _block_vocabulary(block)[(counts > 1) & ~vocab_mask].tobytes()
                ],
                "owned_counts": [pack_ints(owned_counts[vocab_mask])],
                "dishes": [
                    pack_ints(
                        [
                            *(np.cumsum(vocab_mask)[bigram_tokens] - 1),
                            bigram_counts[owned_indices],
                        ]
                    )
                ],
            }
        )


def _score_blocks(
    sweeps: list[_Sweep], train_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_records(batches):
        bigrams = _Bigrams(block)
        counts = _word_counts(block)
        doc_ids, is_training, lengths = unpack_ints(block["documents"], 3)
        unigram_probabilities = (counts + 1) / (
            train_tokens + sweeps[0].known_words + 1
        )
        log_probabilities = np.log10(
            _mean_probabilities(block, bigrams, counts, sweeps)
        )
        doc_starts = lengths_to_offsets(lengths)[:-1]
        tokens = bigrams.word[bigrams.of_token]
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "learned": is_training > 0,
                "n_tokens": lengths,
                "n_known": np.add.reduceat(
                    (counts > 0)[tokens], doc_starts, dtype=np.int64
                ),
                "train_tokens": np.full(len(doc_ids), train_tokens),
                "base_score": np.add.reduceat(
                    np.log10(unigram_probabilities)[tokens], doc_starts
                ),
                "score": np.add.reduceat(
                    log_probabilities[bigrams.of_token], doc_starts
                ),
            }
        )


def _mean_probabilities(
    block: dict, bigrams: _Bigrams, word_counts: np.ndarray, sweeps: list[_Sweep]
) -> np.ndarray:
    """Return P(word | context) for each bigram, averaged over the Gibbs samples."""

    def get_sweep_totals(index: int) -> np.ndarray:
        totals = np.tile(word_counts, (3, 1))
        totals[:, word_counts > 1] = _clamp_totals(block[f"sweep{index}_totals"])
        return totals

    context_prior = sweeps[0].model.contexts
    bigram_counts = unpack_ints(block["pair_totals"])
    mass = np.zeros(len(bigram_counts))
    for index, sweep in enumerate(sweeps[1:]):
        sample_tables = sweeps[index].next_tables(
            _block_vocabulary(block), get_sweep_totals(index)
        )
        totals = get_sweep_totals(index + 1)
        root_probabilities = sweep.root_probabilities(totals)
        for start in range(0, len(mass), _PAIRS_PER_CHUNK):
            chunk = slice(start, start + _PAIRS_PER_CHUNK)
            context_ids = bigrams.context[chunk]
            word_ids = bigrams.word[chunk]
            customers = bigram_counts[chunk]
            tables = np.minimum(customers, 1)
            repeated = np.flatnonzero(customers > 1)
            tables[repeated] = sample_tables(
                context_ids[repeated], word_ids[repeated], customers[repeated]
            )
            mass[chunk] += context_prior.mass(
                customers, tables, totals[0][context_ids], root_probabilities[word_ids]
            )
    # A context's customer count equals the number of occurrences of its word.
    mass /= ((word_counts + context_prior.concentration) * (len(sweeps) - 1))[
        bigrams.context
    ]
    return mass
