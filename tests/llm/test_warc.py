"""Test WARC round trips and corruption reporting. All pages and malformed records are synthetic."""

import hashlib
import io
import random
import struct

import pytest
import zstandard
from pyspark.sql.functions import lit

from simtally.llm.warc import parse_page_id, read_archives, write_archives
from simtally.llm.warc_format import (
    labelled_sha1,
    read_archive,
    serialize_record,
    write_archive,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text
from tests.support import LARGE_SCALE_CONF, bag, session_conf

FIELDS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:test:1>",
    "WARC-Date": "2025-03-01T00:00:00Z",
    "WARC-Target-URI": "http://example.org/",
    "WARC-Block-Digest": labelled_sha1(b"body"),
}
VALID_RECORD = serialize_record(FIELDS, b"body")


def make_pages_df(spark, rows):
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return df.withColumns(
        dict.fromkeys(["payload", "digest", "refers_to"], lit("extra"))
    )


def read(data):
    return list(read_archive(io.BytesIO(data), len(data)))


@pytest.fixture(scope="module")
def archive():
    fields = dict(list(FIELDS.items())[:-1])
    stream = io.BytesIO()
    write_archive(
        stream,
        (
            serialize_record(fields, generate_text(seed, 60).encode())
            for seed in range(60)
        ),
        3,
    )
    return stream.getvalue()


def test_pages_round_trip_and_revisit_records_refer_to_last_duplicate(spark, tmp_path):
    htmls = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\n\r\n",
        generate_text(1, 300_000),
        *["é" * 500, "x" * 999] * 30,
    ]
    urls = [
        None,
        "http://example.org/a b\r\nWARC-Type: x",
        *["http://example.org/é"] * len(htmls),
    ]
    output_dir = tmp_path / "crawl [1] 100%"
    with session_conf(spark, LARGE_SCALE_CONF):
        pages_df = make_pages_df(spark, list(zip(range(-3, len(htmls)), urls, htmls)))
        assert write_archives(pages_df, output_dir) == len(htmls)

    expected, last_duplicate_id = [], len(htmls) - 5
    for page_id, html in enumerate(htmls, start=-3):
        payload = (html or "").encode()
        is_revisit = html == "é" * 500 and page_id != last_duplicate_id
        record_values = (
            ("revisit", last_duplicate_id, None)
            if is_revisit
            else ("response", None, payload)
        )
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha1(payload).hexdigest(),
                *record_values,
                None,
            )
        )
    records_df = read_archives(spark, output_dir)
    columns = (
        "payload_bytes",
        "payload_sha1",
        "record_type",
        parse_page_id("refers_to"),
        "payload",
    )
    assert bag(
        records_df.select(parse_page_id("record_id"), *columns, "problem")
    ) == bag(expected)
    assert {row.target_uri for row in records_df.collect()} == {
        "about:blank",
        "http://example.org/a%20b%0D%0AWARC-Type:%20x",
        "http://example.org/é",
    }
    with pytest.raises(FileExistsError):
        write_archives(pages_df, output_dir)


@pytest.mark.parametrize(
    "rows", [[], [(1, "u", "x" * 2000)] * 2 + [(2, "u", "x" * 2000)]]
)
def test_handles_duplicate_rows_and_empty_input(spark, tmp_path, rows):
    write_archives(make_pages_df(spark, rows), tmp_path / "out")
    records_df = read_archives(spark, tmp_path / "out", payloads=False)
    actual_df = records_df.select(parse_page_id("record_id"), "record_type", "payload")
    assert bag(actual_df) == bag(
        (row[0], "revisit" if row[0] == 1 else "response", None) for row in rows
    )


def test_reads_hidden_archives_and_reports_corruption_as_row(spark, archive, tmp_path):
    (tmp_path / ".old").mkdir()
    (tmp_path / ".old/_cut.warc.zst").write_bytes(archive[:-5])
    (tmp_path / "_half.unfinished").write_bytes(archive)
    problems = bag(read_archives(spark, tmp_path).select("problem"))
    assert problems == {(None,): 59, ("the frame is cut off",): 1}


def test_archive_has_dictionary_followed_by_independent_frames(archive):
    magic, size = struct.unpack_from("<II", archive)
    dictionary = zstandard.decompress(archive[8 : 8 + size])
    record = read(archive)[41]
    frame = archive[record.offset : record.offset + record.length]
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    assert magic == 0x184D2A5D and generate_text(
        41, 60
    ).encode() in decompressor.decompress(frame)

    uncompressed_dict_frame = struct.pack("<II", magic, len(dictionary)) + dictionary
    extension_frame = struct.pack("<II", 0x184D2A51, 2) + b"xx"
    assert (
        read(uncompressed_dict_frame + extension_frame + frame)[0].payload
        == record.payload
    )
    assert "Dictionary" in read(frame)[0].problem


def test_accepts_header_variants_from_other_writers():
    hex_digest = b"SHA-256:" + hashlib.sha256(b"body").hexdigest().encode()
    content = VALID_RECORD.replace(
        b"WARC/1.1", b"WARC/1.0\r\nnote: one\r\n\ttwo\r\nNote:three"
    )
    (record,) = read(
        zstandard.compress(content.replace(labelled_sha1(b"body").encode(), hex_digest))
    )
    assert (record.problem, record.fields["note"], record.payload) == (
        None,
        "one two, three",
        b"body",
    )


@pytest.mark.parametrize(
    "content, problem",
    [
        (VALID_RECORD.replace(b"WARC/1.1", b"WARC/9"), "version"),
        (VALID_RECORD.replace(b"WARC-Date:", b"WARC-Date"), "no field"),
        (VALID_RECORD.replace(b"WARC-Record-ID", b"X"), "warc-record-id is missing"),
        (VALID_RECORD.replace(b"WARC-Target-URI", b"X"), "warc-target-uri is missing"),
        (VALID_RECORD.replace(b"resource", b"revisit"), "warc-profile is missing"),
        (VALID_RECORD.replace(b"2025-03-01T", b"today "), "no date"),
        (
            VALID_RECORD.replace(b"Length: 4", b"Length: 5"),
            "content-length is 5, not 4",
        ),
        (VALID_RECORD.replace(b"Length: 4", b"Length: -4"), "no number"),
        (VALID_RECORD.replace(b"body", b"bodY"), "does not match"),
        (VALID_RECORD.replace(b"sha1:", b"sha1:!"), "unreadable"),
        (VALID_RECORD[:-2], "two line ends"),
        (VALID_RECORD + VALID_RECORD, "content-length is 4"),
        (b"", "header does not end"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_malformed_record_and_reads_adjacent_records(content, problem):
    before, malformed, after = read(
        b"".join(map(zstandard.compress, (VALID_RECORD, content, VALID_RECORD)))
    )
    assert before.payload == after.payload == b"body" and problem in malformed.problem


def test_flipped_byte_or_truncation_loses_only_one_record(archive):
    rng = random.Random(0)
    original_records = read(archive)
    for _ in range(200):
        corrupted = bytearray(archive)
        corrupted[rng.randrange(original_records[0].offset, len(archive))] ^= 0xFF
        records = read(bytes(corrupted))
        assert (
            sum(record in original_records for record in records)
            == len(original_records) - 1
        )
        assert all(record in original_records or record.problem for record in records)
    assert [record.problem for record in read(archive[:-5])[-2:]] == [
        None,
        "the frame is cut off",
    ]
