"""Test source targets against iterative reallocation, and copy counts against sampling rates."""

import math
import random
from collections import Counter, defaultdict

import pytest

from simtally.llm import mixing
from simtally.llm.mixing import (
    Mixture,
    mix_sources,
    compute_copy_counts,
    compute_source_targets,
    word_count,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, words
from tests.support import LARGE_SCALE_CONF, bag, session_conf

DOCUMENTS_BY_SOURCE = {
    "web": 4000,
    "Z": 900,
    "": 30,
    "é": 260,
    "😀": 5,
    "￮": 700,
    None: 1200,
}


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(0)
    sources = list(Counter(DOCUMENTS_BY_SOURCE).elements())
    texts = [
        *EDGE_CASE_TEXTS,
        *("word " * rng.randint(1, 20) for _ in sources[len(EDGE_CASE_TEXTS) :]),
    ]
    return make_documents_df(spark, [*texts, None, " "], [*sources, "blank", "blank"])


def compute_expected_targets(sizes, weights):
    targets = {}
    while True:
        remaining = [source for source in sizes if source not in targets]
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(
            map(weights.get, remaining)
        )
        capped = {
            source: 3 * sizes[source]
            for source in remaining
            if scale * weights[source] > 3 * sizes[source]
        }
        if not capped:
            return targets | {source: scale * weights[source] for source in remaining}
        targets |= capped


def test_sampled_source_sizes_are_close_to_targets(docs):
    docs_by_source = defaultdict(list)
    for row in compute_copy_counts(docs).collect():
        docs_by_source[row.document.source].append((len(words(row.document.text)), row))
    sizes = {
        source: sum(size for size, _ in group)
        for source, group in docs_by_source.items()
    }
    sorted_sources = [*sorted(filter(lambda source: source is not None, sizes)), None]
    targets = compute_expected_targets(
        sizes, {source: 1 + index % 3 for index, source in enumerate(sorted_sources)}
    )
    assert sum(map(len, docs_by_source.values())) == docs.count()
    assert (
        2
        < sum(targets[source] == 3 * sizes[source] for source in sizes)
        < len(sizes) - 2
    )

    for source, group in docs_by_source.items():
        rate = targets[source] / (sizes[source] or 1)
        assert {row.source_size for _, row in group} == {sizes[source]}
        assert [row.target for _, row in group] == pytest.approx(
            [targets[source]] * len(group)
        )
        assert {row.copies for _, row in group} <= {math.floor(rate), math.ceil(rate)}
        stddev = math.sqrt(
            rate % 1 * (1 - rate % 1) * sum(size**2 for size, _ in group)
        )
        assert (
            abs(sum(size * row.copies for size, row in group) - targets[source])
            <= 4 * stddev
        )


def test_mix_depends_on_seed_but_not_partitioning_or_join_strategy(
    spark, docs, monkeypatch
):
    expected = +Counter(
        {tuple(row.document): row.copies for row in compute_copy_counts(docs).collect()}
    )
    assert bag(mix_sources(docs)) == expected != bag(mix_sources(docs, Mixture(seed=1)))
    monkeypatch.setattr(mixing, "_BROADCAST_SOURCES", 0)
    with session_conf(spark, LARGE_SCALE_CONF):
        assert bag(mix_sources(docs.repartition(5))) == expected


def test_targets_with_named_weights_and_budget_exceeding_caps(spark):
    docs = make_documents_df(
        spark,
        ["a b", "a " * 100_000, "a b c", "a"],
        ["small", "large", None, "unnamed"],
    )

    def collect_targets(**options):
        targets_df = compute_source_targets(
            docs, Mixture({"small": 1, "large": 4, None: 1}, **options), word_count()
        )
        return {row.source: row.target for row in targets_df.collect()}

    assert collect_targets() == {"small": 6, "large": 99_991, None: 9, "unnamed": 0}
    assert collect_targets(budget=9, max_repeats=2) == {
        "small": 4,
        "large": 200_000,
        None: 6,
        "unnamed": 0,
    }


def test_duplicate_rows_and_empty_input(spark):
    docs = make_documents_df(spark, [(1, "a b")] * 2)
    assert bag(mix_sources(docs, Mixture(budget=2))) == bag(docs.union(docs))
    assert mix_sources(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("weights", [(), {}, (1, -1)])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="weights"):
        Mixture(weights)
