"""Test Viterbi segmentation against brute force and SentencePiece, and check lossless round trips."""

import os
import random
import struct

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from simtally.llm.piece_automaton import PieceAutomaton
from simtally.llm.sentence_pieces import Vocabulary, decode, encode
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
)
from tests.support import bag

TEXTS = [
    *EDGE_CASE_TEXTS,
    "  two  spaces   ",
    "<s></s><unk><0x41>",
    "\U0010ffff�",
    generate_text(1, 50_000),
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


def compute_best_score(pieces, data):
    best_scores = [0.0]
    for end in range(1, len(data) + 1):
        starts = (
            start for start in range(max(end - 50, 0), end) if data[start:end] in pieces
        )
        best_scores.append(
            max(best_scores[start] + pieces[data[start:end]][1] for start in starts)
        )
    return best_scores[-1]


def write_model_file(path, scores, byte_pieces=True):
    """Write a synthetic unigram model in the SentencePiece protobuf format."""

    def encode_message(field_number, body):
        return bytes([field_number << 3 | 2, len(body)]) + body

    def encode_piece(text, score, piece_type):
        return encode_message(
            1,
            encode_message(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    normal_type, unknown_type, byte_type = 1, 2, 6
    pieces = [
        encode_piece("<unk>", 0, unknown_type),
        *(encode_piece(*item, normal_type) for item in scores.items()),
    ]
    pieces += [
        encode_piece(f"<0x{value:02X}>", 0, byte_type)
        for value in range(256 * byte_pieces)
    ]
    byte_fallback = encode_message(2, bytes([0x98, 2, byte_pieces]))
    preserve_whitespace = encode_message(3, b"\x20\0")
    path.write_bytes(b"".join([*pieces, byte_fallback, preserve_whitespace]))
    return str(path)


@settings(deadline=None)
@given(
    st.dictionaries(
        st.text("abc", min_size=1, max_size=5), st.integers(-9, -1), max_size=25
    ),
    st.text("abcd", max_size=30),
)
def test_automaton_finds_optimal_segmentation(scores, text):
    scores = {bytes([value]): -20 for value in range(256)} | {
        k.encode(): v for k, v in scores.items()
    }
    pieces = {
        piece: (piece_id, score)
        for piece_id, (piece, score) in enumerate(scores.items())
    }
    segmentation = [
        list(pieces)[piece_id]
        for piece_id in PieceAutomaton.build(pieces).best_pieces(text.encode())
    ]
    assert b"".join(segmentation) == text.encode()
    assert sum(map(scores.get, segmentation)) == compute_best_score(
        pieces, text.encode()
    )


def test_round_trip_is_lossless_with_spark_and_sentencepiece_decoders(
    spark, vocabulary
):
    encoded_df = encode(make_documents_df(spark, TEXTS), vocabulary)
    assert bag(decode(encoded_df, vocabulary)) == bag(
        enumerate(text or "" for text in TEXTS)
    )
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    for doc_id, row in collect_by_id(encoded_df).items():
        assert row.round_trip and row.n_pieces == len(row.piece_ids)
        assert processor.decode(row.piece_ids or [processor.bos_id()]) == (
            TEXTS[doc_id] or ""
        )
        assert not any(
            processor.is_control(piece_id) or processor.is_unknown(piece_id)
            for piece_id in row.piece_ids
        )
    assert row.n_pieces < 1.05 * len(processor.encode(TEXTS[doc_id]))


def test_chunked_search_matches_best_full_text_score(spark, vocabulary):
    texts = [
        generate_text(2, 200),
        "if (a[0] != b)\n        return 汉字😀;  // ...---",
        "a" * 300,
    ]
    scores = dict(vocabulary.pieces.values())
    for doc_id, row in collect_by_id(
        encode(make_documents_df(spark, texts), vocabulary)
    ).items():
        best_score = compute_best_score(vocabulary.pieces, f" {texts[doc_id]}".encode())
        assert sum(map(scores.get, row.piece_ids)) == pytest.approx(best_score)


def test_unigram_model_ids_match_sentencepiece(spark, tmp_path):
    rng = random.Random(3)
    source = generate_text(3, 300).replace(" ", "▁")
    pieces = {
        source[start : start + rng.randint(1, 6)] for start in range(len(source))
    } | set(source)
    path = write_model_file(
        tmp_path / "unigram.model",
        {piece: rng.uniform(-9, -2) for piece in sorted(pieces)},
    )
    texts = [generate_text(seed, 30) + " 汉!" for seed in range(20)]
    rows = collect_by_id(encode(make_documents_df(spark, texts), Vocabulary.load(path)))
    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    assert [rows[doc_id].piece_ids for doc_id in range(20)] == processor.encode(texts)


def test_rejects_lossy_model(tmp_path):
    with pytest.raises(ValueError, match="loses text"):
        Vocabulary.load(
            write_model_file(tmp_path / "lossy.model", {"a": -1.5}, byte_pieces=False)
        )


def test_decode_handles_nulls_control_ids_and_invalid_utf8(spark, vocabulary):
    letter_id = vocabulary.pieces[b"a"][0]
    lead_byte_id = vocabulary.pieces[b"\xc3"][0]
    rows = [
        (0, None),
        (1, []),
        (2, [1, letter_id, None, 2]),
        (3, [lead_byte_id, letter_id]),
    ]
    encoded_df = spark.createDataFrame(rows, "doc_id long, piece_ids array<int>")
    assert bag(decode(encoded_df, vocabulary)) == bag(
        [(0, ""), (1, ""), (2, "a"), (3, "�a")]
    )


def test_handles_duplicate_rows_and_empty_input(spark, vocabulary):
    first, second = encode(
        make_documents_df(spark, [(1, "twice")] * 2), vocabulary
    ).collect()
    assert first == second
    assert (
        decode(encode(make_documents_df(spark, []), vocabulary), vocabulary).collect()
        == []
    )
