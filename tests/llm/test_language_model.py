"""Test Gibbs sampling against exact distributions, and the model on counts and held-out text."""

import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from simtally.llm.arrays import mix64
from simtally.llm.keyed_sums import KeyedSums, grand_totals, pack_ints, unpack_ints
from simtally.llm.language_model import PitmanYor, score_texts
from simtally.llm.seating import RestaurantPrior, sample_gamma, derive_seeds
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, make_documents_df, words

SEEDS = mix64(np.arange(1, 40_001))
RESTAURANTS = RestaurantPrior(discount=0.6, concentration=2.0)
FAST_PITMAN_YOR = PitmanYor(burn_in=1, samples=2)


def brute_force_seating_weights(customers, discount):
    """Enumerate all Chinese restaurant process seatings and sum their weights by table count."""
    seatings = [()]
    for _ in range(customers):
        joined = [
            (*s[:k], s[k] + 1, *s[k + 1 :]) for s in seatings for k in range(len(s))
        ]
        seatings = joined + [(*seating, 1) for seating in seatings]
    weights = np.zeros(customers + 1)
    for sizes in seatings:
        weights[len(sizes)] += math.prod(
            k - discount for size in sizes for k in range(1, size)
        )
    return weights


def frequencies(samples, n_bins):
    return np.bincount(samples, minlength=n_bins) / len(samples)


def test_packed_ints_round_trip():
    values = np.array([[0, 1, 255], [256, 2**40, -7]])
    assert (unpack_ints(pack_ints(values), 2) == values).all()
    assert unpack_ints(pack_ints(values[:, :0]), 2).shape == (2, 0)


@pytest.mark.parametrize("shape", [0.05, 0.7, 3, 1e6])
def test_gamma_samples_have_expected_mean_and_variance(shape):
    samples = sample_gamma(np.full(len(SEEDS), shape), SEEDS)
    assert samples.mean() == pytest.approx(shape, abs=4 * math.sqrt(shape / len(SEEDS)))
    assert samples.var() == pytest.approx(shape, rel=0.2)


def test_gibbs_sweeps_converge_to_table_count_posterior():
    customers, parent_prob = 7, 0.3
    table_counts = np.ones(len(SEEDS), np.int64)
    for sweep in range(12):
        weights = parent_prob * RESTAURANTS.draw_openness(
            table_counts, derive_seeds(SEEDS, sweep, 0)
        )
        table_counts = RESTAURANTS.draw_tables(
            np.full(len(SEEDS), customers), weights, derive_seeds(SEEDS, sweep, 1)
        )
    new_table_weights = [
        math.prod((2.0 + 0.6 * k) * parent_prob for k in range(count))
        for count in range(8)
    ]
    posterior = brute_force_seating_weights(customers, 0.6) * new_table_weights
    assert frequencies(table_counts, 8) == pytest.approx(
        posterior / posterior.sum(), abs=0.01
    )


@pytest.mark.parametrize("customers", [65, 600])
@pytest.mark.parametrize("weight", [0.01, 2, 30, 1000])
def test_large_count_approximation_is_close_to_exact_distribution(customers, weight):
    counts = np.arange(customers + 1)
    logits = RESTAURANTS.log_stirling(customers)[customers] + counts * np.log(weight)
    exact_pmf = np.exp(logits - np.logaddexp.reduce(logits))
    mean = exact_pmf @ counts
    samples = RESTAURANTS.draw_tables(
        np.full(len(SEEDS), customers), np.full(len(SEEDS), weight), SEEDS
    )
    assert samples.mean() == pytest.approx(mean, rel=0.03)
    assert samples.std() == pytest.approx(
        math.sqrt(exact_pmf @ (counts - mean) ** 2), rel=0.15
    )


def generate_markov_text(seed, n_words):
    """Generate text from a 60-word Markov chain in which each word has three successors."""
    rng, state, tokens = random.Random(seed), 0, []
    for _ in range(n_words):
        state = (7 * state + rng.choice([1, 2, 11])) % 60
        tokens.append(f"W{state}")
    return " ".join(tokens)


@pytest.fixture(scope="module")
def texts():
    shuffled = generate_markov_text(0, 200).split()
    random.Random(0).shuffle(shuffled)
    held_out = [generate_markov_text(0, 200), " ".join(shuffled), "never seen W1", None]
    return [
        *held_out,
        *EDGE_CASE_TEXTS,
        generate_markov_text(1, 50_000),
        *(generate_markov_text(seed, 40) for seed in range(2, 60)),
    ]


@pytest.fixture(scope="module")
def scores(spark, texts):
    return collect_by_id(
        score_texts(
            make_documents_df(spark, texts), col("doc_id") >= 4, FAST_PITMAN_YOR
        )
    )


def test_counts_and_base_scores_match_brute_force(texts, scores):
    tokenized_docs = [[*words(text, lower=True), None] for text in texts]
    counts = Counter(token for tokens in tokenized_docs[4:] for token in tokens)
    assert len(scores) == len(texts)
    for doc_id, tokens in enumerate(tokenized_docs):
        base_score = sum(
            math.log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
            for token in tokens
        )
        n_in_vocab = sum(token in counts for token in tokens)
        assert scores[doc_id][:5] == (
            doc_id,
            doc_id >= 4,
            len(tokens),
            n_in_vocab,
            counts.total(),
        )
        assert scores[doc_id].base_score == pytest.approx(base_score)
        assert -math.inf < scores[doc_id].score < 0


def test_held_out_perplexity_is_close_to_source_and_depends_on_word_order(scores):
    assert 2.8 < scores[0].perplexity < 3.3
    assert scores[1].base_score == pytest.approx(scores[0].base_score)
    assert scores[1].perplexity > 100


def test_scores_do_not_depend_on_partitioning_or_block_size(spark, texts, scores):
    docs = make_documents_df(spark, texts).repartition(7)
    rescored = collect_by_id(
        score_texts(docs, col("doc_id") >= 4, replace(FAST_PITMAN_YOR, block_tokens=1))
    )
    assert [rescored[doc_id].score for doc_id in scores] == pytest.approx(
        [row.score for row in scores.values()]
    )


def test_text_probabilities_sum_to_one(spark):
    # With a vocabulary of one word plus the unknown token, texts of up to twelve words cover nearly
    # all of the probability mass.
    current_texts, all_texts = [""], []
    for _ in range(13):
        all_texts += current_texts
        current_texts = [
            f"{text} {word}" for text in current_texts for word in ("a", "unknown")
        ]
    training = [(-1, "a")] * 70 + [(-2, "")] * 90 + [(-3, "a a")] * 9
    scored_df = score_texts(
        make_documents_df(spark, training + list(enumerate(all_texts))),
        col("doc_id") < 0,
        FAST_PITMAN_YOR,
    )
    rows = scored_df.collect()
    assert len(rows) == len(training) + len(all_texts) and rows[0].train_tokens == 257
    assert sum(10**row.score for row in rows if not row.learned) == pytest.approx(
        1, abs=1e-4
    )


def test_empty_training_set_and_empty_input(spark):
    model = PitmanYor(burn_in=0, samples=1)
    (row,) = score_texts(
        make_documents_df(spark, ["some words"]), lit(None), model
    ).collect()
    assert row == (0, False, 3, 0, 0, 0.0, 0.0, 1.0)
    assert score_texts(make_documents_df(spark, []), model=model).collect() == []


def test_keys_differing_by_one_bit_are_summed_separately(spark):
    keys = np.array([0, *(1 << bit for bit in range(64))], np.uint64)
    counts = np.arange(1, len(keys) + 1)
    sums_df = KeyedSums(1, 1000).of(
        spark.range(2).toDF("block"), lambda _: (keys, [counts])
    )
    assert [unpack_ints(row.totals).tolist() for row in sums_df.collect()] == [
        (2 * counts).tolist()
    ] * 2
    assert grand_totals(sums_df, 1) == [2 * counts.sum()]
