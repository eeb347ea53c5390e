"""Find all string pairs at edit distance 1 using an equi-join.

Blocking on a shared half would pair up entire batches of cards, since their ids differ only in the
last digits. Instead, the single-edit variants of each probe are generated and looked up, so each
string joins only to its true neighbours.

An inserted or substituted character is either from the common alphabet or a wildcard. Each target
is keyed by its own value, plus one variant for each character outside that alphabet, with that
character replaced by the wildcard. The result is exact for any text, and a master of ordinary ids
still has only one key per id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrays_overlap,
    col,
    collect_set,
    concat,
    explode,
    inline,
    left,
    lit,
    ltrim,
    reverse,
    sequence,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from simtally.session import get_shuffle_partitions

_WILDCARD = "\0"


def distinct_lengths(df: DataFrame, column: str) -> Column:
    """Return a column's distinct string lengths as an array. The longest string bounds its size."""
    return df.agg(collect_set(F.length(column))).scalar()


def _splice(
    text: Column, offset: Column, delete_count: int, replacement: Column
) -> Column:
    """Replace ``delete_count`` characters of ``text``, starting at the zero-based ``offset``."""
    return concat(
        left(text, offset), replacement, substr(text, offset + delete_count + 1)
    )


def _probe_keys(probes: DataFrame, target_lengths: Column, alphabet: str) -> DataFrame:
    probe = col("probe")
    offset = col("keep")
    length = F.length("probe")
    char = substr(probe, offset + 1, lit(1))
    next_char = substr(probe, offset + 2, lit(1))
    candidate_chars = lit([*alphabet, _WILDCARD])

    def build_edit_keys(
        kind: str, delete_count: int, replacements: Column, length_delta: int
    ) -> Column:
        """Build the keys for one edit kind at this offset, if a target has the resulting length."""
        keys = transform(
            replacements,
            lambda chars: xxhash64(_splice(probe, offset, delete_count, chars)),
        )
        can_match = (offset + delete_count <= length) & array_contains(
            "lengths", length + length_delta
        )
        return struct(lit(kind).alias("edit_kind"), when(can_match, keys).alias("keys"))

    edits = array(
        build_edit_keys("extra", 1, lit([""]), -1),
        build_edit_keys("missing", 0, candidate_chars, 1),
        build_edit_keys("changed", 1, candidate_chars, 0),
        build_edit_keys("swapped", 2, array(concat(next_char, char)), 0),
    )
    return (
        probes.withColumn("lengths", target_lengths)
        .filter(arrays_overlap("lengths", sequence(length - 1, length + 1)))
        .withColumn("keep", explode(sequence(lit(0), length)))
        .select(probe, offset, inline(edits))
        .select(probe, offset, "edit_kind", explode("keys").alias("key"))
    )


def _target_keys(targets: DataFrame, alphabet: str) -> DataFrame:
    target = col("target")
    wildcard_offsets = F.filter(
        sequence(lit(0), F.length(target) - 1),
        lambda offset: ~lit(alphabet).contains(substr(target, offset + 1, lit(1))),
    )
    wildcard = lit(_WILDCARD)
    wildcard_keys = transform(
        wildcard_offsets, lambda offset: xxhash64(_splice(target, offset, 1, wildcard))
    )
    exact_key = array(xxhash64(target))
    keys = when(ltrim(target, lit(alphabet)) == "", exact_key).otherwise(
        concat(exact_key, wildcard_keys)
    )
    return targets.select(target, explode(keys).alias("key"))


def one_edit_pairs(
    probes: DataFrame, targets: DataFrame, alphabet: str = ""
) -> DataFrame:
    """Return distinct ``(probe, target, edit_kind)`` rows for strings exactly one edit apart.

    ``probes`` and ``targets`` each have one column of non-empty strings. ``probes`` should be the
    smaller side. ``edit_kind`` describes the probe relative to the target: it has an
    ``extra``, ``missing`` or ``changed`` character, or two adjacent characters ``swapped``.
    """
    # Each probe explodes into hundreds of keys, which Spark's size estimates miss. Set the
    # partition count explicitly and prevent a broadcast join.
    probes = probes.toDF("probe").repartition(
        get_shuffle_partitions(probes.sparkSession), "probe"
    )
    targets = targets.toDF("target")
    probe_keys = _probe_keys(
        probes, distinct_lengths(targets, "target"), alphabet
    ).hint("merge")
    target_keys = _target_keys(targets.distinct(), alphabet)

    # Verify each edit against the original strings to rule out hash collisions.
    probe = col("probe")
    target = col("target")
    offset = col("keep")
    target_char = substr(target, offset + 1, lit(1))
    kind = col("edit_kind")
    edited = (
        when(kind == "extra", _splice(probe, offset, 1, lit("")))
        .when(kind == "missing", _splice(probe, offset, 0, target_char))
        .when(kind == "changed", _splice(probe, offset, 1, target_char))
        .otherwise(
            _splice(probe, offset, 2, reverse(substr(probe, offset + 1, lit(2))))
        )
    )
    return (
        probe_keys.join(target_keys, "key")
        .filter((probe != target) & (edited == target))
        .select(probe, target, kind)
        .distinct()
    )
