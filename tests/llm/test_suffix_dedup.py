"""Test the column-wise BWT index against sorted suffixes, and deduplication against brute force."""

import io
import random
from collections import Counter
from hashlib import sha256
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from simtally.llm.collection_bwt import build_index
from simtally.llm.queries import repeated_passages
from simtally.llm.suffix_dedup import (
    find_duplicate_word_spans,
    remove_duplicate_substrings,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    mutate_text,
    generate_text,
    words,
)
from tests.support import LARGE_SCALE_CONF, session_conf

symbols = st.sampled_from([0, 1, 256, 257, 1 << 56, 2**64 - 1])


@settings(deadline=None)
@given(st.lists(st.lists(symbols, min_size=1, max_size=40), min_size=1, max_size=6))
def test_index_matches_sorted_suffixes(strings):
    entries, offset = [], 0
    for string in strings:
        for start in range(len(string)):
            suffix = b"".join(symbol.to_bytes(8) for symbol in string[start:])
            entries.append((suffix, offset + start, string[start - 1] if start else 0))
        offset += len(string)
    suffixes, positions, preceding_symbols = zip(*sorted(entries))

    lengths = np.array(list(map(len, strings)))
    index = build_index(np.array(sum(strings, []), np.uint64), lengths, io.BytesIO)
    assert index.suffixes.tolist() == list(positions)
    assert index.bwt.tolist() == list(preceding_symbols)
    assert index.lcp.tolist() == [
        len(commonprefix(pair)) for pair in zip((b"", *suffixes), suffixes)
    ]


def assert_equals_brute_force(spark, texts, size, **options):
    encoded_texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[i : i + size]
        for data in encoded_texts
        for i in range(len(data) - size + 1)
    )
    rows = collect_by_id(
        remove_duplicate_substrings(make_documents_df(spark, texts), size, **options)
    )
    assert len(rows) == len(texts)
    for doc_id, data in enumerate(encoded_texts):
        duplicate_mask = np.zeros(len(data), bool)
        for i in range(len(data) - size + 1):
            if window_counts[data[i : i + size]] > 1:
                duplicate_mask[i : i + size] = True
        runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(data)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        retained_bytes = np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes()
        assert rows[doc_id] == (
            doc_id,
            len(data),
            [(run[0], run[-1] + 1) for run in runs],
            retained_bytes,
        )


def test_removes_duplicate_substrings_of_at_least_400_bytes(spark):
    passage = generate_text(1, 200).replace("ü", "u")
    long_text = generate_text(2, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"{marker}{passage[:400]}{marker}" for marker in "12"),
        *(f"{marker}{passage[500:899]}{marker}" for marker in "34"),
        *(passage[900:1150], passage[1150:1400], passage[900:1400]),
        *(long_text, mutate_text(long_text, 0, 300), long_text[70_000:71_000]),
        *(
            f"{generate_text(3, 90)} between {generate_text(3, 90)}",
            "ab" * 201,
            "cd" * 200,
        ),
        *(
            "é" + "😀ü" * 3 + generate_text(4, 80) + "é",
            "©" + "😀ü" * 3 + generate_text(4, 80) + "è",
        ),
        *[generate_text(5, 100)] * 30,
    ]
    assert_equals_brute_force(spark, texts, 400)


def test_audit_measures_passages_in_bytes_not_words(spark, tmp_path):
    # Synthetic data: 80 words in 399 bytes, and 40 words in 400 bytes.
    many_words = " ".join(f"a{i:03}" for i in range(80))
    few_words = " ".join(f"ü{i:07}" for i in range(40)) + "."
    texts = [
        f"{marker}{passage}{marker}"
        for passage in (many_words, few_words)
        for marker in "xy"
    ]
    make_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_by_id(repeated_passages(spark, tmp_path)) == {
        0: (0, 401, 0, 0, sha256(texts[0].encode()).hexdigest(), 78),
        1: (1, 401, 0, 0, sha256(texts[1].encode()).hexdigest(), 78),
        2: (2, 402, 400, 1, sha256(b"xx").hexdigest(), 0),
        3: (3, 402, 400, 1, sha256(b"yy").hexdigest(), 0),
    }


def test_audit_reports_passages_over_50_words_below_removal_threshold(spark, tmp_path):
    # Synthetic data: passages of 51 and 50 words, each with two different separators.
    passages = [
        [f"{letter}{n}" for n in range(size)] for letter, size in (("a", 51), ("b", 50))
    ]
    texts = [
        separator.join(passage) for passage in passages for separator in (" ", "\r\n")
    ] + [None]
    make_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    audit_df = repeated_passages(spark, tmp_path).select(
        "doc_id", "n_removed", "n_passage_words"
    )
    assert sorted(audit_df.collect()) == [
        (0, 0, 51),
        (1, 0, 51),
        (2, 0, 0),
        (3, 0, 0),
        (4, 0, 0),
    ]


@pytest.mark.parametrize("size, max_segments", [(16, 2000), (37, 3)])
def test_handles_skewed_anchors_from_two_letter_alphabet(spark, size, max_segments):
    rng = random.Random(size)
    texts = [
        "".join(rng.choices("\0a", (size // 8, 1), k=rng.randrange(200)))
        for _ in range(120)
    ]
    texts += [text[rng.randrange(30) :] + "a" for text in texts[:30]] + texts[:5]
    with session_conf(spark, LARGE_SCALE_CONF):
        assert_equals_brute_force(spark, texts, size, max_segments=max_segments)


def test_duplicate_rows_count_as_duplicate_text(spark):
    rows = remove_duplicate_substrings(
        make_documents_df(spark, [(7, generate_text(6, 100))] * 2)
    ).collect()
    assert [(row.doc_id, row.kept) for row in rows] == [(7, b"")] * 2


def test_substring_dedup_handles_empty_input(spark):
    assert remove_duplicate_substrings(make_documents_df(spark, [])).collect() == []


def test_rejects_windows_shorter_than_two_symbols(spark):
    with pytest.raises(ValueError, match="at least 16"):
        remove_duplicate_substrings(make_documents_df(spark, []), 15)


def assert_words_equal_brute_force(spark, texts, size, **options):
    tokenized_texts = [tuple(words(text)) for text in texts]
    window_counts = Counter(
        tokens[i : i + size]
        for tokens in tokenized_texts
        for i in range(len(tokens) - size + 1)
    )
    expected = []
    for doc_id, tokens in enumerate(tokenized_texts):
        duplicate_mask = np.zeros(len(tokens), bool)
        for i in range(len(tokens) - size + 1):
            if window_counts[tokens[i : i + size]] > 1:
                duplicate_mask[i : i + size] = True
        runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(tokens)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        expected += [(doc_id, run[0], run[-1] + 1) for run in runs]
    assert (
        sorted(
            find_duplicate_word_spans(
                make_documents_df(spark, texts), size, **options
            ).collect()
        )
        == expected
    )


def test_finds_duplicate_spans_of_at_least_51_words(spark):
    passage = generate_text(1, 300).split()
    long_text = generate_text(2, 30_000)
    spans = [
        (0, 51),
        (51, 102),
        (0, 102),
        *[(110, 160)] * 2,
        (200, 230),
        (230, 260),
        (200, 260),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(passage[start:end]) for start, end in spans),
        *("\t\n".join(passage[:51]), " ".join(passage[:51]).upper()),
        *(long_text, mutate_text(long_text, 0, 300), long_text[70_000:71_000]),
        *(
            f"{generate_text(3, 60)} between {generate_text(3, 60)}",
            "p " * 51,
            "q " * 52,
            "r s " * 400,
        ),
        *[generate_text(5, 100)] * 30,
    ]
    assert_words_equal_brute_force(spark, texts, 51)


def test_handles_skewed_anchors_from_two_word_vocabulary(spark):
    rng = random.Random(12)
    texts = [" ".join(rng.choices(("a", "bü"), k=rng.randrange(60))) for _ in range(60)]
    with session_conf(spark, LARGE_SCALE_CONF):
        assert_words_equal_brute_force(spark, texts + texts[:3], 12, max_segments=20)


def test_word_spans_count_duplicate_rows_and_ignore_null_ids(spark):
    rows = [
        (7, generate_text(6, 60)),
        (7, generate_text(6, 60)),
        (8, generate_text(7, 60)),
        (None, generate_text(7, 60)),
    ]
    assert find_duplicate_word_spans(make_documents_df(spark, rows)).collect() == [
        (7, 0, 60)
    ]


def test_empty_input_has_no_duplicate_word_spans(spark):
    assert find_duplicate_word_spans(make_documents_df(spark, [])).collect() == []


def test_rejects_windows_shorter_than_four_words(spark):
    with pytest.raises(ValueError, match="at least 4"):
        find_duplicate_word_spans(make_documents_df(spark, []), 3)
