"""Test FTRL against its per-coordinate update rule, and the classifier on held-out texts.

The "toxic" words here are synthetic placeholders.
"""

import math
import random

import numpy as np
import pytest

from simtally.llm.ftrl import Ftrl
from simtally.llm.toxicity import TrainingConfig, drop_toxic, train_toxicity
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import bag

# The toxic patterns are a unigram, a bigram and a skip-gram. The same words reordered are non-toxic.
TOXIC = ["Zorgul!", "blip frob", "quux {} wug"]
HARMLESS = ["fine", "frob blip", "wug {} quux"]
TRAINING_CONFIG = TrainingConfig(examples_per_shard=500, passes=4)
TRAIN_SIZE = 1500


def make_example_text(doc_id):
    phrase = (HARMLESS if doc_id % 4 else TOXIC)[doc_id // 4 % 3].format(f"x{doc_id}")
    return f"{generate_text(doc_id, 5 + doc_id % 40)} {phrase} {generate_text(-doc_id - 1, 10)}"


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def collect_scores(model, docs):
    return dict(docs.select("doc_id", model.score(docs.sparkSession)).collect())


@pytest.fixture(scope="module")
def docs(spark):
    return make_documents_df(
        spark, [make_example_text(doc_id) for doc_id in range(TRAIN_SIZE + 400)]
    )


@pytest.fixture(scope="module")
def known(spark):
    rows = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(TRAIN_SIZE)]
    return labels(spark, [*rows, (0, 0), (1, None), (None, 1), (-5, 1)])


@pytest.fixture(scope="module")
def model(docs, known):
    return train_toxicity(docs, known, TRAINING_CONFIG)


def test_ftrl_update_matches_reference():
    rng = random.Random(0)
    ftrl = Ftrl(alpha=0.5, beta=1, l1=0.8, l1_noise=0, l2=0.1)
    examples = [
        (features := rng.sample(range(8), 3), int(0 in features)) for _ in range(200)
    ]
    z, n = [0.0] * 8, [0.0] * 8
    for features, label in examples:
        thresholded_z = {
            i: z[i] - math.copysign(0.8, z[i]) if abs(z[i]) > 0.8 else 0
            for i in features
        }
        weights = {
            i: -thresholded_z[i] / ((1 + math.sqrt(n[i])) / 0.5 + 0.1) for i in features
        }
        gradient = 1 / (1 + math.exp(-sum(weights.values()))) - label
        for i in features:
            z[i] += (
                gradient
                - (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])) / 0.5 * weights[i]
            )
            n[i] += gradient**2
    accumulators = np.zeros((2, 8))
    ftrl.learn(
        *accumulators,
        0.0,
        ((np.array(features), label) for features, label in examples),
    )
    assert accumulators == pytest.approx(np.array([z, n]))


def test_model_is_sparse_and_accurate_on_held_out_texts(docs, model):
    held_out_scores = collect_scores(model, docs.filter(f"doc_id >= {TRAIN_SIZE}"))
    assert (
        np.mean(
            [
                (score >= 0.5) == (doc_id % 4 == 0)
                for doc_id, score in held_out_scores.items()
            ]
        )
        > 0.99
    )
    assert len(model.weights) < 100


def test_model_is_independent_of_partitioning(docs, known, model):
    retrained = train_toxicity(
        docs.repartition(7), known.repartition(2), TRAINING_CONFIG
    )
    assert (retrained.features == model.features).all() and (
        retrained.weights == model.weights
    ).all()


def test_scores_full_text_and_preserves_non_toxic_rows(spark, model):
    long_text = generate_text(9, 200_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        (1, None),
        (-1, f"{long_text} ZORGUL, blip frob"),
    ]
    docs = make_documents_df(spark, texts)
    scores = collect_scores(model, docs)
    assert scores[0] == scores[2] == scores[3] and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert bag(drop_toxic(docs, model)) == bag(docs.filter("doc_id >= 0"))


def test_learns_rare_toxic_word_despite_many_more_frequent_features(spark):
    filler = " ".join(f"w{i}" for i in range(90_000))
    toxic_texts = [filler] * 11 + [
        f"{generate_text(seed, 10)} zorgul" for seed in range(10)
    ]
    texts = toxic_texts + [generate_text(seed, 10) for seed in range(10, 200)]
    labels_df = labels(
        spark,
        [(doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(len(texts))],
    )
    model = train_toxicity(make_documents_df(spark, texts), labels_df)
    scores = collect_scores(
        model,
        make_documents_df(
            spark, [generate_text(200, 10), f"{generate_text(200, 10)} zorgul"]
        ),
    )
    assert scores[0] < 0.5 <= scores[1]


def test_training_sample_is_capped_at_max_examples(spark, docs):
    all_toxic_df = labels(spark, [(doc_id, 1) for doc_id in range(TRAIN_SIZE)])
    model = train_toxicity(
        docs, all_toxic_df, TrainingConfig(max_examples=50, passes=1)
    )
    assert model.offset == math.log(50.5)


@pytest.mark.parametrize("texts", [[], ["some words", None]])
def test_drops_no_rows_without_toxic_examples(spark, texts):
    docs = make_documents_df(spark, texts)
    assert bag(drop_toxic(docs, train_toxicity(docs, labels(spark, [(7, 1)])))) == bag(
        docs
    )
