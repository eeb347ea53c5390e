"""Test counting quotient filters and the exact deduplication built on them."""

import hashlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import xxhash64

from simtally.llm.exact_dedup import drop_exact_copies, find_exact_duplicates
from simtally.llm.quotient_filter import CountingQuotientFilter
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text, words
from tests.support import LARGE_SCALE_CONF, bag, session_conf

# Values at both ends of the range produce long runs, and runs that overflow the last home slot.
fingerprints = (
    st.integers(0, 5) | st.integers(2**64 - 6, 2**64 - 1) | st.integers(0, 2**64 - 1)
)


@given(st.lists(st.lists(fingerprints, max_size=60), min_size=1, max_size=4))
def test_filter_merge_is_lossless(partitions):
    serialized = [
        CountingQuotientFilter.of(np.array(part, np.uint64)).to_bytes()
        for part in partitions
    ]
    values, counts = CountingQuotientFilter.merge(
        map(CountingQuotientFilter.from_bytes, serialized)
    ).items()
    assert list(zip(values.tolist(), counts.tolist())) == sorted(
        Counter(sum(partitions, [])).items()
    )


def test_large_filter_stores_only_remainders_and_uses_two_slots_for_hot_key():
    values = np.random.default_rng(0).integers(0, 2**64, 60_000, np.uint64)
    cqf = CountingQuotientFilter.of(
        np.concatenate((values, np.repeat(values[0], 10**6)))
    )
    assert np.count_nonzero(cqf.slots) == len(values) + 1
    assert len(cqf.to_bytes()) < 8 * len(values)
    decoded, counts = CountingQuotientFilter.from_bytes(cqf.to_bytes()).items()
    assert (decoded == np.sort(values)).all() and counts[
        decoded == values[0]
    ] == 10**6 + 1


@pytest.mark.parametrize(
    "fingerprint",
    [xxhash64, lambda text: xxhash64(text) % 3],
    ids=["usual", "colliding"],
)
def test_duplicate_groups_match_brute_force(spark, fingerprint):
    long_text = generate_text(1, 100_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text.replace(" ", "\n"),
        long_text + "x",
        "é é",
        "éé  ",
        *["hot", "h ot"] * 40,
    ]
    contents = [b"".join(words(text)) for text in texts]
    expected = []
    for doc_id, content in enumerate(contents):
        group = [
            other_id for other_id, other in enumerate(contents) if other == content
        ]
        canonical_id = min(
            group, key=lambda other_id: (-len(texts[other_id] or ""), other_id)
        )
        expected.append(
            (
                doc_id,
                canonical_id,
                len(group),
                canonical_id == doc_id,
                hashlib.sha256(content).hexdigest(),
            )
        )
    with session_conf(spark, LARGE_SCALE_CONF):
        assert bag(
            find_exact_duplicates(
                make_documents_df(spark, texts), fingerprint=fingerprint
            )
        ) == bag(expected)


def test_removes_duplicates_and_preserves_columns(spark):
    docs = make_documents_df(
        spark, [(1, "a"), (1, "a"), (2, "b c"), (3, "bc"), (3, "bc")]
    )
    assert bag(drop_exact_copies(docs)) == bag(docs.filter("doc_id < 3").distinct())


def test_empty_input(spark):
    assert find_exact_duplicates(make_documents_df(spark, [])).collect() == []
