"""Convert reply trees into training conversations using only DataFrame operations.

A *messages* table has ``conv_id, message_id, parent_id, role, text, score``. Ancestors are resolved
by pointer doubling, so a tree of depth ``n`` takes ``log2(n)`` self-joins. This yields the length
and score of every root-to-leaf path. The top paths are then expanded using the same ancestor tables
before the texts are joined in. A task only ever holds a completed path, never a whole tree.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    inline,
    isnotnull,
    isnull,
    lit,
    nullif,
    octet_length,
    replace,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from simtally.llm.scratch import ScratchSpace
from simtally.operators.joins import plan_salting

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
# Replacements applied within a turn, in order. Every special token starts with "<|".
_TEXT_ESCAPES = (("&", "&amp;"), ("<|", "&lt;|"))
_ROLE_ESCAPES = (*_TEXT_ESCAPES, ("\n", "&#10;"))
_MESSAGE_KEYS = ["conv_id", "message_id"]
_BRANCH_KEYS = ["conv_id", "branch"]
_PATH_COLUMNS = [*_BRANCH_KEYS, "path_score"]


def as_reply_chains(turns: DataFrame) -> DataFrame:
    """Convert ``conv_id, turn, role, text`` rows to messages, each replying to the previous turn.

    Duplicate rows are kept. Null turns sort last, and ties are broken by role, then text.
    """
    role = coalesce("role", lit(""))
    text = coalesce("text", lit(""))
    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), role, text
    )
    row_number = F.row_number().over(turn_window)
    return turns.select(
        "conv_id",
        row_number.alias("message_id"),
        nullif(row_number - 1, lit(0)).alias("parent_id"),
        "role",
        "text",
        lit(0.0).alias("score"),
    )


def format_conversations(
    messages: DataFrame, branches: int = 1, loss_roles: Sequence[str] = ("assistant",)
) -> DataFrame:
    """Return each tree's top paths as ``conv_id, branch, path_score, n_turns, text, loss_spans``.

    ``branch`` ranks root-to-leaf paths by highest mean score, then longest path, then leaf id.
    A turn is ``<|im_start|>role\\ntext<|im_end|>\\n``, with embedded special tokens escaped.
    ``loss_spans`` holds the ``start`` and ``length``, in UTF-8 bytes, of texts from ``loss_roles``.

    Null roles and texts default to empty, and null scores to 0. A message with a null or missing
    parent is a root. Messages with a null key, and those in or below a cycle, are dropped. Messages
    are deduplicated by key, keeping the highest score. Other columns are ignored.
    """
    scratch = ScratchSpace(messages.sparkSession, "reply-trees")
    content = struct(
        coalesce(col("score").cast("double"), lit(0.0)).alias("score"),
        "parent_id",
        coalesce("role", lit("")).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    deduped = scratch.store(
        messages.dropna(subset=_MESSAGE_KEYS)
        .groupBy(*_MESSAGE_KEYS)
        .agg(F.max(content).alias("content"))
        .select(*_MESSAGE_KEYS, "content.*")
    )
    ancestor_tables = _build_ancestor_tables(deduped, scratch)
    paths = _expand_paths(
        _select_top_leaves(deduped, ancestor_tables[-1], branches), ancestor_tables[:-1]
    )
    return _render_conversations(paths.join(deduped, _MESSAGE_KEYS), loss_roles)


def parse_turns(text: Column) -> Column:
    """Parse a formatted conversation back into its ``role, text`` pairs."""

    def parse_turn(turn: Column) -> Column:
        parts = split(substr(turn, lit(len(TURN_START) + 1)), "\n", 2)
        role = _unescape(parts[0], _ROLE_ESCAPES)
        content = _unescape(parts[1], _TEXT_ESCAPES)
        return struct(role.alias("role"), content.alias("text"))

    return transform(array_remove(split(text, re.escape(TURN_END)), ""), parse_turn)


def extract_loss_texts(text: Column, loss_spans: Column) -> Column:
    """Extract and unescape the texts covered by a formatted conversation's loss spans."""

    def extract_spans(data: Column) -> Column:
        segments = transform(
            loss_spans, lambda span: data.substr(span.start + 1, span["length"])
        )
        return transform(
            segments, lambda segment: _unescape(segment.cast("string"), _TEXT_ESCAPES)
        )

    # Passing the bytes through a lambda encodes the text once rather than once per span.
    return transform(array(text.cast("binary")), extract_spans)[0]


def _build_ancestor_tables(
    messages: DataFrame, scratch: ScratchSpace
) -> list[DataFrame]:
    """Build tables where level ``k`` has ``depth`` and ``total`` score for up to ``2 ** k`` messages.

    ``ancestor`` is the next message above that path segment, or null once it includes the root.
    """
    ancestor = col("ancestor")
    ancestor_tables = []
    unresolved_count = None
    ancestors = messages.select(
        *_MESSAGE_KEYS,
        col("parent_id").alias("ancestor"),
        lit(1).alias("depth"),
        col("score").alias("total"),
    )
    while True:
        # These tables compress so well that Spark would broadcast even large ones without the hint.
        ancestor_tables.append(ancestors := scratch.store(ancestors).hint("merge"))
        unresolved = ancestors.filter(ancestor.isNotNull())
        # Each join resolves some messages to their root, so no progress means only cycles remain.
        previous_count = unresolved_count
        unresolved_count = unresolved.count()
        if unresolved_count in (0, previous_count):
            return ancestor_tables
        lookup = ancestors.select(
            "conv_id",
            col("message_id").alias("ancestor"),
            struct("ancestor", "depth", "total").alias("above"),
        )
        joined = plan_salting(["conv_id", "ancestor"], unresolved).join(
            unresolved, lookup, "left"
        )
        ancestors = ancestors.filter(ancestor.isNull()).unionByName(
            joined.select(
                *_MESSAGE_KEYS,
                "above.ancestor",
                (col("depth") + coalesce("above.depth", lit(0))).alias("depth"),
                (col("total") + coalesce("above.total", lit(0.0))).alias("total"),
            )
        )


def _select_top_leaves(
    messages: DataFrame, root_paths: DataFrame, branches: int
) -> DataFrame:
    parents = messages.select(
        "conv_id", col("parent_id").alias("message_id")
    ).distinct()
    rank_window = Window.partitionBy("conv_id").orderBy(
        desc("path_score"), desc("depth"), "message_id"
    )
    # Spark applies the rank limit within each partition before shuffling a tree's leaves.
    return (
        root_paths.filter(isnull("ancestor"))
        .join(parents, _MESSAGE_KEYS, "left_anti")
        .withColumn("path_score", col("total") / col("depth"))
        .withColumn("branch", F.row_number().over(rank_window))
        .filter(col("branch") <= branches)
        .select(*_PATH_COLUMNS, "message_id", (col("depth") - 1).alias("position"))
    )


def _expand_paths(leaves: DataFrame, ancestor_tables: list[DataFrame]) -> DataFrame:
    """Expand each leaf to its full path. Each join adds the midpoints between known messages."""
    paths = leaves
    for level, ancestors in reversed(list(enumerate(ancestor_tables))):
        jump_pointers = ancestors.filter(isnotnull("ancestor")).select(
            *_MESSAGE_KEYS, "ancestor"
        )
        ancestor = struct(
            col("ancestor").alias("message_id"),
            (col("position") - 2**level).alias("position"),
        )
        paths = (
            paths.join(jump_pointers, _MESSAGE_KEYS, "left")
            .select(
                *_PATH_COLUMNS,
                inline(array(struct("message_id", "position"), ancestor)),
            )
            .filter(col("position") >= 0)
        )
    return paths


def _render_conversations(turns: DataFrame, loss_roles: Sequence[str]) -> DataFrame:
    header = concat(lit(TURN_START), _escape(col("role"), _ROLE_ESCAPES), lit("\n"))
    rendered_turns = turns.select(
        *_PATH_COLUMNS,
        "position",
        col("role").isin(list(loss_roles)).alias("in_loss"),
        octet_length(header).alias("head_bytes"),
        concat(header, _escape(col("text"), _TEXT_ESCAPES), lit(TURN_END)).alias(
            "turn"
        ),
    )
    turn_bytes = octet_length("turn")
    end = (
        F.sum(turn_bytes)
        .over(Window.partitionBy(*_BRANCH_KEYS).orderBy("position"))
        .cast("int")
    )
    span = struct(
        (end - turn_bytes + col("head_bytes")).alias("start"),
        (turn_bytes - col("head_bytes") - len(TURN_END)).alias("length"),
    )
    sorted_turns = sort_array(collect_list(struct("position", "turn")))
    return (
        rendered_turns.withColumn("span", when(col("in_loss"), span))
        .groupBy(*_BRANCH_KEYS)
        .agg(
            F.max("path_score").alias("path_score"),
            count("*").alias("n_turns"),
            array_join(sorted_turns.turn, "").alias("text"),
            sort_array(collect_list("span")).alias("loss_spans"),
        )
    )


def _escape(text: Column, escapes: Sequence[tuple[str, str]]) -> Column:
    return reduce(lambda acc, pair: replace(acc, *map(lit, pair)), escapes, text)


def _unescape(text: Column, escapes: Sequence[tuple[str, str]]) -> Column:
    return _escape(text, [(escaped, plain) for plain, escaped in reversed(escapes)])
