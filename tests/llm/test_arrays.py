"""Test NumPy tokenization and hashing against a regex reference tokenizer."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from simtally.llm.arrays import (
    hash_ngrams,
    is_duplicated,
    hash_lowercase_words,
    slice_batches,
)
from tests.llm.corpus import words

texts = st.lists(
    st.none() | st.text(" \t\r\x0eaAb\0é😀", max_size=40), min_size=1, max_size=8
)


def assert_same_equivalence_classes(hashes, values):
    assert len(hashes) == len(values)
    assert len(set(hashes)) == len(set(values)) == len(set(zip(hashes, values)))


@given(texts)
def test_word_hashes_match_iff_words_match(texts):
    hashes, row_indices = hash_lowercase_words(
        pa.array(["skipped", *texts], pa.string())[1:]
    )
    expected = [
        (row, word)
        for row, text in enumerate(texts)
        for word in words(text, lower=True)
    ]
    assert row_indices.tolist() == [row for row, _ in expected]
    assert_same_equivalence_classes(hashes.tolist(), [word for _, word in expected])


def test_long_word_hash_depends_on_every_byte():
    variants = ["x" * index + "y" + "x" * (40 - index) for index in range(41)]
    variants += ["\0" * length for length in range(1, 20)]
    assert len(set(hash_lowercase_words(pa.array(variants))[0])) == len(variants)


@given(texts, st.sampled_from([(0,), (0, 1), (0, 2), (0, 1, 2, 3)]))
def test_ngrams_do_not_cross_document_boundaries(texts, offsets):
    hashes, _ = hash_ngrams(
        *hash_lowercase_words(pa.array(texts, pa.string())), offsets
    )
    expected = [
        tuple(tokens[start + offset] for offset in offsets)
        for tokens in (words(text, lower=True) for text in texts)
        for start in range(len(tokens) - offsets[-1])
    ]
    assert_same_equivalence_classes(hashes.tolist(), expected)


@given(st.lists(st.integers(0, 9)))
def test_flags_duplicate_keys(keys):
    assert is_duplicated(np.array(keys)).tolist() == [
        keys.count(key) > 1 for key in keys
    ]


def test_slice_batches_preserves_all_rows():
    batch = pa.record_batch({"text": ["a" * 100, None, "b" * 900, *["c" * 100] * 5]})
    slices = list(slice_batches([batch[:0], batch], max_bytes=300))
    assert len(slices) > 2 and pa.concat_batches(slices) == batch
