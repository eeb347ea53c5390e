"""Test Odd Sketches, and check near-duplicate detection against an all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from simtally.llm import near_dedup
from simtally.llm.near_dedup import drop_near_copies, near_copies
from simtally.llm.odd_sketches import Similarity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    mutate_text,
    generate_text,
    words,
)
from tests.support import LARGE_SCALE_CONF, bag, session_conf


def brute_force_clusters(texts, shingle_size):
    shingle_sets = [
        {
            tuple(tokens[start : start + shingle_size])
            for start in range(max(len(tokens) - shingle_size, 0) + bool(tokens))
        }
        for tokens in (words(text, lower=True) for text in texts)
    ]
    component_ids = list(range(len(texts)))
    for (left_id, left), (right_id, right) in combinations(enumerate(shingle_sets), 2):
        shared = len(left & right)
        if shared and 100 * shared >= 80 * (len(left) + len(right) - shared):
            min_root, max_root = sorted(
                (component_ids[left_id], component_ids[right_id])
            )
            component_ids = [
                min_root if root == max_root else root for root in component_ids
            ]
    return [
        (doc_id, len(shingle_sets[doc_id]), root, root == doc_id)
        for doc_id, root in enumerate(component_ids)
    ]


def make_numbered_words(start, stop):
    return " ".join(f"w{index}" for index in range(start, stop))


def sample_minhash_pairs(similarity, shared, trials=400):
    """Return MinHash signatures for random set pairs with Jaccard similarity ``shared / 200``."""
    pools = np.random.default_rng(shared).integers(0, 2**64, (trials, 200), np.uint64)
    set_size = (200 + shared) // 2
    return [
        similarity.minhashes(list(side))
        for side in (pools[:, :set_size], pools[:, -set_size:])
    ]


@pytest.mark.parametrize("shared, spread", [(160, 0.04), (180, 0.03), (196, 0.012)])
def test_sketches_estimate_high_similarity_accurately_without_false_negatives(
    shared, spread
):
    similarity = Similarity()
    left, right = sample_minhash_pairs(similarity, shared)
    xor = (similarity.sketches(left) ^ similarity.sketches(right)).view(np.uint64)
    hamming_distances = np.bitwise_count(xor).sum(axis=1)
    estimates = similarity.estimate(hamming_distances)
    assert (
        estimates.mean() == pytest.approx(shared / 200, abs=0.005)
        and estimates.std() < spread
    )
    assert hamming_distances.max() <= similarity.max_differing_bits
    assert (similarity.bands(left) == similarity.bands(right)).any(axis=1).all()


def test_sketches_filter_out_dissimilar_pairs():
    similarity = Similarity()
    left, right = map(similarity.sketches, sample_minhash_pairs(similarity, 60))
    hamming_distances = np.bitwise_count((left ^ right).view(np.uint64)).sum(axis=1)
    assert hamming_distances.min() > similarity.max_differing_bits


def test_edge_case_texts_transitive_matches_and_threshold_boundary(spark):
    long_text = generate_text(1, 60_000)
    chain = [
        make_numbered_words(1000 + 8 * step, 1100 + 8 * step)
        for step in (3, 0, 5, 1, 4, 2)
    ]
    at_threshold = [make_numbered_words(0, 103), make_numbered_words(0, 83)]
    below_threshold = [make_numbered_words(200, 303), make_numbered_words(200, 282)]
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        mutate_text(long_text, 1, 500).upper(),
        *chain,
        *at_threshold,
        *below_threshold,
    ]
    expected = brute_force_clusters(texts, 4)
    assert [row[3] for row in expected[-10:]] == [
        True,
        *[False] * 5,
        True,
        False,
        True,
        True,
    ]
    assert bag(
        near_copies(make_documents_df(spark, texts), Similarity(shingle_words=4))
    ) == bag(expected)


@pytest.mark.parametrize("pivots_help", [True, False])
def test_skewed_lsh_buckets_have_no_false_negatives(spark, monkeypatch, pivots_help):
    monkeypatch.setattr(near_dedup, "_BLOCK_SHINGLES", 20_000)
    monkeypatch.setattr(near_dedup, "_CROWD", 10)
    if not pivots_help:
        empty_edges_df = spark.createDataFrame([], "node long, root long")
        monkeypatch.setattr(
            near_dedup._LinkFinder, "links_to_pivots", lambda _: empty_edges_df
        )
    base_text = generate_text(2, 200)
    shared_prefix = generate_text(3, 160)
    texts = [mutate_text(base_text, seed, seed % 7) for seed in range(150)]
    texts += [
        f"{shared_prefix} {generate_text(100 + seed, 15 + seed)}" for seed in range(80)
    ]
    texts += [mutate_text(text, seed, 2) for seed, text in enumerate(texts[-10:])]
    random.Random(0).shuffle(texts)
    expected = brute_force_clusters(texts, 5)
    assert 50 < sum(row[3] for row in expected) < 150
    with session_conf(
        spark, LARGE_SCALE_CONF | {"spark.simtally.join.rowsPerTask": "60"}
    ):
        assert bag(near_copies(make_documents_df(spark, texts))) == bag(expected)


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text(4, 300)
    docs = make_documents_df(
        spark,
        [(5, text), (5, text), (9, mutate_text(text, 0, 1)), (-2, None), (-1, None)],
    )
    assert bag(drop_near_copies(docs)) == bag(docs.filter("doc_id != 9").distinct())


def test_empty_input(spark):
    assert near_copies(make_documents_df(spark, [])).collect() == []
