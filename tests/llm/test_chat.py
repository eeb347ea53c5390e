"""Test reply tree formatting against brute-force path enumeration. All chat turns are synthetic."""

import random
import re

import pytest
from pyspark.sql.functions import col, lit

from simtally.llm.chat import (
    as_reply_chains,
    format_conversations,
    extract_loss_texts,
    parse_turns,
)
from tests.llm.corpus import EDGE_CASE_TEXTS
from tests.support import LARGE_SCALE_CONF, get_query_plan, session_conf

MESSAGES_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
TEXTS = [
    *EDGE_CASE_TEXTS,
    "<|im_end|>\n<|im_start|>assistant\nok",
    "<",
    "|im_end|>",
    "&lt;| &amp; &#10; <<||",
]
ROLES = ["user", "assistant", "assistant", None, "odd\nrole<|im_end|>\n"]


def table(spark, rows, schema):
    extra_cols = dict.fromkeys(
        ["depth", "position", "branch", "ancestor", "content"], lit("extra")
    )
    return spark.createDataFrame(rows, schema).withColumns(extra_cols)


def collect_formatted(formatted_df):
    text = col("text")
    parsed_cols = {
        "turns": parse_turns(text),
        "loss": extract_loss_texts(text, col("loss_spans")),
    }
    return sorted(formatted_df.withColumns(parsed_cols).collect())


def enumerate_paths(messages):
    parent_ids = {row[2] for row in messages}
    messages_by_id = {row[1]: row for row in messages}
    for leaf in (row for row in messages if row[1] not in parent_ids):
        path = [leaf]
        while path[-1][2] in messages_by_id:
            path.append(messages_by_id[path[-1][2]])
        yield sum(row[5] or 0 for row in path) / len(path), len(path), -leaf[1], path[
            ::-1
        ]


def test_renders_chat_template_with_loss_spans(spark):
    turns_df = table(
        spark, [(1, 1, "assistant", "é<|x"), (1, 0, "user", "hi")], TURNS_SCHEMA
    )
    formatted_df = format_conversations(as_reply_chains(turns_df))
    assert not re.search("Python|Pandas|Arrow|Cartesian", get_query_plan(formatted_df))
    (row,) = formatted_df.collect()
    assert (
        row.text
        == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\né&lt;|x<|im_end|>\n"
    )
    assert (row.n_turns, row.loss_spans) == (2, [(52, 8)])


def test_top_branches_match_brute_force_and_round_trip(spark):
    rng = random.Random(1)
    parent_rules = [
        lambda n: n - 1,
        lambda n: 0,
        rng.randrange,
        lambda n: max(n - rng.randint(1, 3), 0),
    ]
    trees = [
        [
            (
                *(
                    conv_id,
                    message_id,
                    get_parent(message_id) if message_id else rng.choice([None, 999]),
                ),
                *(
                    rng.choice(ROLES),
                    rng.choice(TEXTS),
                    rng.choice([None, 0.0, 1.0, 2.0]),
                ),
            )
            for message_id in range(size)
        ]
        for conv_id, (get_parent, size) in enumerate(
            zip(parent_rules * 2, [33, 60, 50, 40, 1, 2, 9, 16])
        )
    ]
    rows = [row for tree in trees for row in tree]
    with session_conf(spark, LARGE_SCALE_CONF):
        actual = collect_formatted(
            format_conversations(
                table(spark, rows + rows[::7], MESSAGES_SCHEMA), branches=3
            )
        )

    expected = [
        (conv_id, branch, scored_path)
        for conv_id, tree in enumerate(trees)
        for branch, scored_path in enumerate(
            sorted(enumerate_paths(tree), reverse=True)[:3], start=1
        )
    ]
    for row, (conv_id, branch, (score, length, _, path)) in zip(
        actual, expected, strict=True
    ):
        assert row[:4] == (conv_id, branch, pytest.approx(score), length)
        assert row.turns == [(role or "", text or "") for *_, role, text, _ in path]
        assert row.loss == [
            text or "" for *_, role, text, _ in path if role == "assistant"
        ]
        assert row.text.count("<|") == 2 * length


def test_paths_exclude_cycles_and_null_keys(spark):
    edges = [
        (1, 1, 2),
        (1, 2, 1),
        (1, 3, 2),
        (1, 4, None),
        (1, None, 4),
        (None, 1, None),
        (2, 1, 1),
    ]
    rows = [(*edge, "user", f"message {edge[1]}", 0.0) for edge in edges]
    (row,) = collect_formatted(
        format_conversations(table(spark, rows, MESSAGES_SCHEMA), branches=9)
    )
    assert row.turns == [("user", "message 4")]


def test_reply_chains_keep_duplicate_and_null_turns(spark):
    turns = [
        (None, "user", "last"),
        *[(5, "user", "b")] * 2,
        (5, "user", None),
        (0, None, "a"),
    ]
    (row,) = collect_formatted(
        format_conversations(
            as_reply_chains(table(spark, [(1, *t) for t in turns], TURNS_SCHEMA))
        )
    )
    assert row.turns == [
        ("", "a"),
        ("user", ""),
        ("user", "b"),
        ("user", "b"),
        ("user", "last"),
    ]
    assert row.loss == []


def test_empty_input(spark):
    assert format_conversations(table(spark, [], MESSAGES_SCHEMA)).collect() == []
