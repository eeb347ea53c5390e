"""Test the distributed algorithms against brute-force implementations."""

import random
from itertools import groupby, product

import pytest

from simtally.operators.graphs import connected_components, find_tree_roots
from simtally.operators.neighbours import one_edit_pairs
from simtally.operators.runs import find_consecutive_runs, build_value_versions
from tests.support import LARGE_SCALE_CONF, bag, session_conf


def classify_edit(probe, target):
    def get_deletions(text):
        return {text[:index] + text[index + 1 :] for index in range(len(text))}

    if len(probe) != len(target):
        return (
            "extra"
            if target in get_deletions(probe)
            else "missing" if probe in get_deletions(target) else None
        )
    mismatches = [index for index in range(len(probe)) if probe[index] != target[index]]
    if len(mismatches) == 1:
        return "changed"
    if (
        len(mismatches) == 2
        and mismatches[1] - mismatches[0] == 1
        and sorted(probe) == sorted(target)
    ):
        return "swapped"
    return None


@pytest.mark.parametrize("common", ["", "01"])
def test_one_edit_pairs(spark, common):
    rng = random.Random(1)
    words = [
        "".join(rng.choices("00111😀 \0", k=rng.randint(1, 5))) for _ in range(260)
    ]
    long_word = "01x" * 400
    probes = [*words[:100], long_word]
    targets = [*words[60:], long_word[:700] + long_word[701:]]
    expected = {(*pair, classify_edit(*pair)) for pair in product(probes, targets)}
    actual_df = one_edit_pairs(
        spark.createDataFrame(probes, "string"),
        spark.createDataFrame(targets, "string"),
        common,
    )
    assert bag(actual_df) == bag(row for row in expected if row[2])


def test_connected_components(spark):
    rng = random.Random(2)
    nodes = [f"n{number}" for number in rng.sample(range(1000), 200)]
    chain = nodes[:60]
    star = nodes[60:120]
    other_nodes = nodes[120:]
    edges = [*zip(chain, chain[1:]), *((star[7], leaf) for leaf in star)]
    edges += [tuple(rng.choices(other_nodes, k=2)) for _ in range(45)] + edges[:3]

    roots = {node: node for node in nodes}
    for _, (src, dst) in product(nodes, edges):
        roots[src] = roots[dst] = min(roots[src], roots[dst])
    with session_conf(spark, LARGE_SCALE_CONF):
        actual_df = connected_components(
            spark.createDataFrame(edges, "a string, b string")
        )
        assert bag(actual_df) == bag(
            item for item in roots.items() if item[0] != item[1]
        )


def test_find_tree_roots(spark):
    parents = {node: node - 1 for node in range(1, 40)}
    parents |= {node: 100 for node in range(101, 170)} | {200: 5, 201: 150}

    def walk_to_root(node):
        root, depth = node, 0
        while root in parents:
            root, depth = parents[root], depth + 1
        return node, root, depth

    with session_conf(spark, LARGE_SCALE_CONF):
        actual_df = find_tree_roots(
            spark.createDataFrame(parents.items(), "node int, parent int")
        )
        assert bag(actual_df) == bag(map(walk_to_root, parents))


@pytest.mark.parametrize("block_size", [1, 4, 1000])
def test_consecutive_runs_span_block_boundaries(spark, block_size):
    rng = random.Random(3)
    rows = [(key, rng.randrange(-60, 60)) for key in "ab" for _ in range(230)]
    rows += [
        ("a", number)
        for number in (126, 127, 128, 191, 192, 193, 300, 301, 400, 401, 402)
    ]
    rows += [("b", number) for number in (-193, -192, -191, 127, 128, *range(250, 400))]
    expected = []
    for key in "ab":
        numbers = sorted({number for row_key, number in rows if row_key == key})
        for _, run in groupby(enumerate(numbers), lambda item: item[1] - item[0]):
            run = [number for _, number in run]
            expected += [(key, run[0], run[-1], len(run))] * (len(run) >= 3)
    df = spark.createDataFrame(rows, "key string, number long")
    assert bag(find_consecutive_runs(df, ["key"], "number", 3, block_size)) == bag(
        expected
    )


@pytest.mark.parametrize("block_size", [1, 7, 10_000])
def test_skewed_key_versions_are_merged_across_blocks(spark, block_size):
    rng = random.Random(4)
    rows = [
        (
            rng.choice("aaaaaaaabbbbcdefgh"),
            position,
            rng.choice([None, None, "x", "x", "x", "X"]),
        )
        for position in rng.sample(range(-200, 300), 300)
    ]
    expected = []
    for key, key_rows in groupby(sorted(rows), lambda row: row[0]):
        starts = [next(run) for _, run in groupby(key_rows, lambda row: row[2])]
        ends = [row[1] for row in starts[1:]] + [None]
        for version, ((_, start, value), end) in enumerate(zip(starts, ends), start=1):
            expected.append((key, version, value, start, end))
    df = spark.createDataFrame(rows, "key string, position long, value string")
    with session_conf(spark, LARGE_SCALE_CONF):
        assert bag(
            build_value_versions(df, ["key"], "position", "value", block_size)
        ) == bag(expected)
