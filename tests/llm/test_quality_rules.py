"""Test quality metrics against plain Python, and thresholds on prose and synthetic low-quality text."""

import base64
import inspect
import random
import string
from collections import Counter

import pytest

from simtally.llm import near_dedup, suffix_dedup
from simtally.llm.quality_rules import judge_quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
    words,
)


def compute_base_counts(text):
    tokens = words(text)
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in (text or "").split("\n") if words(line)]
    return {
        "n_words": len(tokens),
        "word_chars": len(b"".join(tokens).decode()),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(tokens) < 50
        or 100 * len(repeated_positions) > 50 * len(tokens),
    }


def generate_encoded_noise(size):
    data = base64.b64encode(random.Random(size).randbytes(size)).decode()
    return " ".join(data[start : start + 30] for start in range(0, size, 30))


def generate_repetitive_text(count):
    return " ".join(f"the-very-same-long-stretch-of-text-{i}" for i in range(count))


def test_counts_match_brute_force(spark):
    rng = random.Random(0)
    unique_words = [f"w{i}" for i in range(51)]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 200_000),
        " ".join(unique_words[:49]),
        " ".join(unique_words[:50]),
    ]
    texts += [" ".join(unique_words[:count] + ["r"] * 50) for count in (49, 50)]
    texts += [
        "".join(rng.choices("ab é\n\r#", k=rng.randrange(300))) for _ in range(200)
    ]
    rows = collect_by_id(judge_quality(make_documents_df(spark, texts)))
    for doc_id, text in enumerate(texts):
        expected = compute_base_counts(text)
        assert {name: rows[doc_id][name] for name in expected} == expected
        assert not (rows[doc_id].kept and rows[doc_id].base_failed)
    assert (rows[0].ratio, rows[0].kept, rows[0].reason) == (1.0, False, "too_short")


def test_keeps_short_and_long_prose_and_rejects_low_quality_text(spark):
    cases = [
        (generate_text(length, length), None)
        for length in (50, 130, 1000, 20_000, 300_000)
    ]
    cases += [(inspect.getdoc(module), None) for module in (near_dedup, suffix_dedup)]
    cases += [
        (f"{generate_text(2, 2000)} {generate_encoded_noise(1500)}", None),
        (generate_repetitive_text(60), "repetitive"),
        (generate_repetitive_text(5000), "repetitive"),
        (generate_encoded_noise(1800), "incompressible"),
        (generate_encoded_noise(200_000), "incompressible"),
        (
            f"{generate_repetitive_text(300)} {generate_encoded_noise(10_000)}",
            "bad_chunks",
        ),
        ("buy it now " * 40, "repeated_words"),
    ]
    rows = collect_by_id(
        judge_quality(make_documents_df(spark, [text for text, _ in cases]))
    )
    assert [
        (rows[doc_id].reason, rows[doc_id].kept) for doc_id in range(len(cases))
    ] == [(reason, reason is None) for _, reason in cases]


def test_thresholds_adapt_to_peer_group_without_bias_from_duplicates(spark):
    def generate_padded_text(seed):
        return generate_text(seed, 400).replace(" ", "##### ")[: 2100 + seed % 300]

    prose_texts = [generate_text(seed, 500)[: 2100 + seed] for seed in range(200)]
    texts = [
        *prose_texts,
        *[generate_padded_text(0)] * 500,
        *map(generate_padded_text, range(200)),
    ]
    sources = ["prose"] * 700 + [None] * 200
    rows = collect_by_id(
        judge_quality(make_documents_df(spark, texts, sources), peers="source")
    )
    reasons = [rows[doc_id].reason for doc_id in range(len(texts))]
    assert reasons == [None] * 200 + ["repetitive"] * 500 + [None] * 200


@pytest.mark.parametrize("common", [40, 1500])
def test_rejects_long_or_rare_source_low_quality_text_at_any_corpus_size(spark, common):
    # Prose with padded words: synthetic low-quality text that passes the base rules and fixed thresholds.
    def generate_padded_text(seed, length):
        return generate_text(seed, length).replace(" ", "### ")

    cases = [
        (generate_text(seed, int(100 * 30 ** (seed / common))), "en", None)
        for seed in range(common)
    ]
    cases += [
        (generate_text(-1, 6000), "en", None),
        (generate_padded_text(-2, 6000), "en", "repetitive"),
    ]
    cases += [
        (generate_text(-3, 300), "rare", None),
        (generate_padded_text(-4, 300), "rare", "repetitive"),
    ]
    cases += [(generate_padded_text(-5, 200), "alone", "repetitive")]
    texts, sources, reasons = map(list, zip(*cases))
    rows = collect_by_id(
        judge_quality(make_documents_df(spark, texts, sources), peers="source")
    )
    assert [rows[doc_id].reason for doc_id in range(len(cases))] == reasons


def test_chunks_are_checked_against_peer_group_compression_ratio(spark):
    # Synthetic text: padded words, then random letters. Both halves pass the fixed chunk thresholds.
    letters = "".join(random.Random(0).choices(string.ascii_letters + " " * 12, k=1024))
    padded = (
        generate_text(0, 200)
        .replace(" ", "######## ")
        .encode()[:1024]
        .decode(errors="ignore")
    )
    texts = [
        padded + letters,
        *(generate_text(seed, 200 + seed) for seed in range(1, 60)),
    ]
    rows = collect_by_id(judge_quality(make_documents_df(spark, texts)))
    assert [rows[doc_id].reason for doc_id in range(60)] == ["bad_chunks"] + [None] * 59
    assert (rows[0].repetitive_share, rows[0].incompressible_share) == (0.5, 0.5)


def test_handles_duplicate_rows_and_empty_input(spark):
    first, second = judge_quality(
        make_documents_df(spark, [(1, generate_text(3, 80))] * 2).coalesce(1)
    ).collect()
    assert first == second and first.kept
    assert judge_quality(make_documents_df(spark, [])).collect() == []
