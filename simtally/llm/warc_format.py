"""Serialize and parse the Zstandard-compressed WARC file format.

A file consists of an optional skippable frame containing a dictionary (which may itself be
compressed), followed by one Zstandard frame per record. A record consists of a version line, header
fields, a blank line, a content block of ``Content-Length`` bytes and two CRLFs.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from itertools import chain
from typing import BinaryIO

import zstandard

# Magic numbers for data frames, the 16 skippable frame variants, and the dictionary variant.
_FRAME_MAGIC = struct.pack("<I", 0xFD2FB528)
_SKIPPABLE_MAGICS = frozenset(
    struct.pack("<I", 0x184D2A50 + variant) for variant in range(16)
)
_DICTIONARY_MAGIC = struct.pack("<I", 0x184D2A5D)

# Header fields required for every record, and additional fields required by record type.
_REQUIRED_FIELDS = ("warc-record-id", "content-length", "warc-date", "warc-type")
_REQUIRED_FIELDS_BY_TYPE = {
    "request": ("warc-target-uri",),
    "response": ("warc-target-uri",),
    "resource": ("warc-target-uri",),
    "revisit": ("warc-target-uri", "warc-profile"),
}
_FIELD_NAME = re.compile(r"[\w!#$%&'*+.^`|~-]+", re.ASCII)
_DATE = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?")
_HTTP_LENGTH = re.compile(rb"\r\ncontent-length: *(\d{1,18})\b", re.IGNORECASE)
_BLANK_LINE = b"\r\n\r\n"

_DICTIONARY_BYTES = 1 << 15
_TRAINING_BYTES = 1 << 20
_SCAN_BYTES = 1 << 16


class CorruptRecordError(ValueError):
    """Raised when a frame or its record is malformed. The message gives the reason."""


@dataclass(frozen=True)
class Record:
    """The parse result for a byte range: a valid record, or an error message in ``problem``."""

    offset: int
    length: int
    fields: Mapping[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    payload_bytes: int | None = None
    payload_sha1: str | None = None
    problem: str | None = None


def serialize_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialize header fields and a content block as a WARC record, adding ``Content-Length``."""
    lines = [
        "WARC/1.1",
        *map(": ".join, fields.items()),
        f"Content-Length: {len(block)}",
    ]
    return b"".join(("\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE))


def labelled_sha1(data: bytes) -> str:
    """Return the SHA-1 digest in the conventional WARC format, ``sha1:<base32>``."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def write_archive(stream: BinaryIO, records: Iterable[bytes], level: int) -> int:
    """Write the records and return their count. The dictionary is trained on the first records."""
    records = iter(records)
    sample = []
    sample_bytes = 0
    while sample_bytes < _TRAINING_BYTES and (record := next(records, None)):
        sample.append(record)
        sample_bytes += len(record)
    try:
        dictionary = zstandard.train_dictionary(
            _DICTIONARY_BYTES, sample, k=256, d=8, level=level
        )
    except zstandard.ZstdError:
        # Too few records to train on. The format allows a file without a dictionary.
        dictionary = None
    else:
        dictionary.precompute_compress(level=level)
        compressed_dict = zstandard.compress(dictionary.as_bytes())
        stream.write(
            _DICTIONARY_MAGIC
            + struct.pack("<I", len(compressed_dict))
            + compressed_dict
        )

    compressor = zstandard.ZstdCompressor(level, dictionary, write_checksum=True)
    num_written = 0
    for num_written, record in enumerate(chain(sample, records), 1):
        stream.write(compressor.compress(record))
    return num_written


def read_archive(stream: BinaryIO, size: int) -> Iterator[Record]:
    """Yield the records in a seekable file, resuming at the next frame after corrupt data."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while offset < size:
        try:
            frame = _read_frame(stream, size - offset)
            if offset == 0 and frame.startswith(_DICTIONARY_MAGIC):
                decompressor = zstandard.ZstdDecompressor(_load_dictionary(frame[8:]))
            elif frame.startswith(_FRAME_MAGIC):
                yield _parse_record(
                    offset, len(frame), _decompress(decompressor, frame)
                )
            offset += len(frame)
        except (CorruptRecordError, zstandard.ZstdError) as error:
            next_offset = _seek_frame(stream, offset + 1, size)
            yield Record(offset, next_offset - offset, problem=str(error))
            offset = next_offset


def _read_frame(stream: BinaryIO, available_bytes: int) -> bytes:
    """Read exactly one frame, using its block headers to find where it ends."""
    frame = bytearray()

    def read_bytes(count: int) -> bytes:
        if len(frame) + count > available_bytes:
            raise CorruptRecordError("the frame is cut off")
        frame.extend(data := stream.read(count))
        return data

    magic = read_bytes(4)
    if magic in _SKIPPABLE_MAGICS:
        read_bytes(int.from_bytes(read_bytes(4), "little"))
        return bytes(frame)
    if magic != _FRAME_MAGIC:
        raise CorruptRecordError("no frame starts here")

    has_checksum = read_bytes(1)[0] & 0b100
    read_bytes(zstandard.frame_header_size(bytes(frame)) - len(frame))
    is_last_block = False
    while not is_last_block:
        header = int.from_bytes(read_bytes(3), "little")
        is_last_block = header & 1
        is_rle_block = header >> 1 & 0b11 == 1
        read_bytes(1 if is_rle_block else header >> 3)
    read_bytes(4 if has_checksum else 0)
    return bytes(frame)


def _seek_frame(stream: BinaryIO, start: int, size: int) -> int:
    """Seek to the next data frame's magic number, or EOF if there is none, and return the offset."""
    for offset in range(start, size, _SCAN_BYTES):
        stream.seek(offset)
        magic_index = stream.read(_SCAN_BYTES + len(_FRAME_MAGIC) - 1).find(
            _FRAME_MAGIC
        )
        if magic_index >= 0:
            return stream.seek(offset + magic_index)
    return stream.seek(size)


def _decompress(decompressor: zstandard.ZstdDecompressor, frame: bytes) -> bytes:
    reader = decompressor.decompressobj()
    content = reader.decompress(frame)
    if not reader.eof:
        raise CorruptRecordError("the frame is incomplete")
    return content


def _load_dictionary(content: bytes) -> zstandard.ZstdCompressionDict:
    if content.startswith(_FRAME_MAGIC):
        content = _decompress(zstandard.ZstdDecompressor(), content)
    return zstandard.ZstdCompressionDict(content)


def _parse_record(offset: int, length: int, content: bytes) -> Record:
    header, separator, body = content.partition(_BLANK_LINE)
    if not separator:
        raise CorruptRecordError("the header does not end")
    fields = _parse_fields(header)
    block = body.removesuffix(_BLANK_LINE)
    if len(block) == len(body):
        raise CorruptRecordError("the record does not end with two line ends")
    if not re.fullmatch(r"[0-9]{1,18}", fields["content-length"]):
        raise CorruptRecordError("content-length is no number")
    if int(fields["content-length"]) != len(block):
        raise CorruptRecordError(
            f"content-length is {fields['content-length']}, not {len(block)}"
        )
    _verify_digest(fields, "warc-block-digest", block)

    http_headers, payload = b"", block
    if fields.get("content-type", "").startswith("application/http"):
        http_headers, _, payload = block.partition(_BLANK_LINE)
    if fields["warc-type"] != "revisit":
        sha1 = (
            _verify_digest(fields, "warc-payload-digest", payload)
            or hashlib.sha1(payload).hexdigest()
        )
        return Record(offset, length, fields, payload, len(payload), sha1)

    # Revisit records omit the payload, so read its digest and length from the headers.
    algorithm, digest = _parse_digest(fields, "warc-payload-digest")
    length_match = _HTTP_LENGTH.search(http_headers)
    sha1 = digest.hex() if algorithm == "sha1" else None
    return Record(
        offset, length, fields, None, length_match and int(length_match[1]), sha1
    )


def _parse_fields(header: bytes) -> dict[str, str]:
    """Parse header fields, keyed by lowercase name. Values of repeated fields are comma-joined."""
    text = header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    version, *lines = text.split("\r\n")
    if version not in ("WARC/1.0", "WARC/1.1"):
        raise CorruptRecordError("the version line is not WARC/1.0 or WARC/1.1")
    fields: dict[str, str] = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if not colon or not _FIELD_NAME.fullmatch(name):
            raise CorruptRecordError("a header line is no field")
        name, value = name.lower(), value.strip(" \t")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    for name in _REQUIRED_FIELDS + _REQUIRED_FIELDS_BY_TYPE.get(
        fields.get("warc-type"), ()
    ):
        if not fields.get(name):
            raise CorruptRecordError(f"{name} is missing")
    if not _DATE.fullmatch(fields["warc-date"]):
        raise CorruptRecordError("warc-date is no date")
    return fields


def _parse_digest(fields: Mapping[str, str], name: str) -> tuple[str | None, bytes]:
    """Parse a hex or base32 digest as (algorithm, bytes); algorithm is None if absent or unknown."""
    label, _, value = fields.get(name, "").partition(":")
    algorithm = label.lower().replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None, b""
    try:
        if len(value.rstrip("=")) == 2 * hashlib.new(algorithm).digest_size:
            return algorithm, bytes.fromhex(value)
        return algorithm, base64.b32decode(
            value + "=" * (-len(value) % 8), casefold=True
        )
    except ValueError as error:
        raise CorruptRecordError(f"{name} is unreadable") from error


def _verify_digest(fields: Mapping[str, str], name: str, data: bytes) -> str | None:
    """Verify a digest field if present, and return its hex value if it is a SHA-1."""
    algorithm, digest = _parse_digest(fields, name)
    if algorithm and hashlib.new(algorithm, data).digest() != digest:
        raise CorruptRecordError(f"{name} does not match")
    return digest.hex() if algorithm == "sha1" else None
