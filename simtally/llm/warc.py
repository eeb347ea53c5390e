"""Write web pages as Zstandard-compressed WARC files, and read those files into a DataFrame.

Tasks stream files through Arrow's file systems (mounted folders, HDFS, S3, GCS, Azure), buffering
one batch of records at a time regardless of file size. Each file is read by a single task.
"""

from __future__ import annotations

import io
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    isnotnull,
    length,
    lit,
    regexp_extract,
    sha2,
)
from pyspark.sql.pandas.types import from_arrow_schema

from simtally.llm.arrays import SLICE_BYTES, iter_records
from simtally.llm.scratch import ScratchSpace
from simtally.llm.warc_format import (
    labelled_sha1,
    read_archive,
    serialize_record,
    write_archive,
)
from simtally.operators.joins import skew_aware_join
from simtally.sources.files import Folder, find_files, resolve_hadoop_path, qualify_path
from simtally.sources.task_files import list_files, resolve_filesystem

_SUFFIX = ".warc.zst"
_BYTES_PER_TASK = 128 << 20
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_INVALID_FIELD_CHARS = re.compile(r"[\x00-\x20\x7f]")
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "target_uri": pa.string(),
        "date": pa.string(),
        "refers_to": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_sha1": pa.string(),
        "payload": pa.binary(),
        "problem": pa.string(),
    }
)


def read_archives(
    spark: SparkSession, folder: Folder, payloads: bool = True
) -> DataFrame:
    """Recursively read the ``.warc.zst`` files in a folder, returning one row per record.

    ``path``, ``offset`` and ``length`` locate the record's frame. ``payload`` is its content block
    without HTTP headers, or null if ``payloads`` is false. Revisit records have no payload but
    still report ``payload_bytes`` and ``payload_sha1``. Frame checksums, required fields, lengths
    and digests are all validated. Corrupt data never fails the job: each corrupt byte range
    produces a row with the error message in ``problem``.
    """
    uri = qualify_path(spark, folder)
    files = list_files(uri).filter(pc.ends_with(pc.field("path"), _SUFFIX))
    partitions_by_size = (pc.sum(files["bytes"]).as_py() or 0) // _BYTES_PER_TASK
    num_partitions = max(
        min(len(files), max(spark.sparkContext.defaultParallelism, partitions_by_size)),
        1,
    )
    return (
        spark.createDataFrame(files)
        .select(concat(lit(f"{uri}/"), "path").alias("path"))
        .repartition(num_partitions)
        .mapInArrow(partial(_read_files, payloads), from_arrow_schema(_RECORD_SCHEMA))
    )


def write_archives(
    pages: DataFrame,
    folder: Folder,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    level: int = 3,
) -> int:
    """Write one record per ``page_id, url, html`` row and return the number of records written.

    Pages with identical html of at least ``min_revisit_bytes`` are deduplicated: the one with the
    largest ``page_id`` is written as a response record and the rest as revisit records. Null html
    becomes an empty payload, and a null or empty URL becomes ``about:blank``. Other columns are
    ignored. The folder must not already contain archives. Each task writes one temporary file and
    renames it on completion, so task retries do not create duplicates.
    """
    spark, folder = pages.sparkSession, str(folder)
    if find_files(spark, folder, f"*{_SUFFIX}"):
        raise FileExistsError(f"{folder} already holds archives")
    file_system, location = resolve_hadoop_path(spark, folder)
    file_system.mkdirs(location)

    payload = coalesce("html", lit("")).cast("binary")
    captures = pages.where(isnotnull("page_id")).select(
        "page_id", "url", payload.alias("payload")
    )
    scratch = ScratchSpace(spark, "revisits")
    digests = scratch.store(
        captures.where(length("payload") >= min_revisit_bytes).select(
            "page_id", sha2("payload", 256).alias("digest")
        )
    )
    canonical_pages = scratch.store(
        digests.groupBy("digest")
        .agg(F.max("page_id").alias("refers_to"), count("*").alias("pages"))
        .where(col("pages") > 1)
    )
    revisits = (
        skew_aware_join(digests, canonical_pages, "digest")
        .where(col("page_id") != col("refers_to"))
        .groupBy("page_id")
        .agg(F.max("refers_to").alias("refers_to"))
    )

    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(_write_file, qualify_path(spark, folder), date, level)
    record_counts = captures.join(revisits, "page_id", "left").mapInArrow(
        write_partition, "records long"
    )
    num_written = record_counts.agg(F.sum("records")).first()[0]
    scratch.release(digests, canonical_pages)
    return num_written or 0


def parse_page_id(record_id: Column | str) -> Column:
    """Extract the page id from a :func:`write_archives` record id, or null for any other id."""
    return regexp_extract(record_id, r"^<urn:page:(-?\d+):", 1).try_cast("long")


def _build_page_record(date: str, page: dict) -> bytes:
    url = _INVALID_FIELD_CHARS.sub(
        lambda match: quote(match[0]), page["url"] or "about:blank"
    )
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<urn:page:{page['page_id']}:{date}>",
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": labelled_sha1(page["payload"]),
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = _HTTP_HEAD % len(page["payload"])
    if page["refers_to"] is None:
        return serialize_record(fields, http_headers + page["payload"])
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": f"<urn:page:{page['refers_to']}:{date}>",
    }
    return serialize_record(fields | revisit_fields, http_headers)


def _write_file(
    folder: str, date: str, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = iter_records(batches)
    first_page = next(pages, None)
    if first_page is None:
        return
    file_system, path = resolve_filesystem(folder)
    temp_path = f"{path}/_{uuid.uuid4().hex}.unfinished"
    with file_system.open_output_stream(temp_path, None, SLICE_BYTES) as stream:
        num_written = write_archive(
            stream,
            map(partial(_build_page_record, date), chain([first_page], pages)),
            level,
        )
    file_system.move(
        temp_path, f"{path}/part-{TaskContext.get().partitionId():06d}{_SUFFIX}"
    )
    yield pa.record_batch({"records": [num_written]})


def _read_files(
    payloads: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for row in chain.from_iterable(
        _read_file(file["path"], payloads) for file in iter_records(batches)
    ):
        rows.append(row)
        buffered_bytes += row["length"] + len(row["payload"] or b"")
        if buffered_bytes >= 4 * SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
            rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _read_file(path: str, payloads: bool) -> Iterator[dict]:
    file_system, location = resolve_filesystem(path)
    with file_system.open_input_file(location) as file:
        for record in read_archive(io.BufferedReader(file, SLICE_BYTES), file.size()):
            yield {
                "path": path,
                "offset": record.offset,
                "length": record.length,
                "record_id": record.fields.get("warc-record-id"),
                "record_type": record.fields.get("warc-type"),
                "target_uri": record.fields.get("warc-target-uri"),
                "date": record.fields.get("warc-date"),
                "refers_to": record.fields.get("warc-refers-to"),
                "payload_bytes": record.payload_bytes,
                "payload_sha1": record.payload_sha1,
                "payload": record.payload if payloads else None,
                "problem": record.problem,
            }
