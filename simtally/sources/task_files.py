"""List and read files with Arrow, which works on executors and does not skip hidden files.

Arrow supports mounted directories, HDFS, S3, GCS and Azure.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LISTING_SCHEMA = pa.schema(
    {"path": pa.string(), "bytes": pa.int64(), "modified": pa.timestamp("us", "UTC")}
)
_BATCH_BYTES = 16 << 20


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified Hadoop path (not percent-encoded) to an Arrow filesystem and path."""
    scheme, _, rest = uri.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )


def list_files(folder_uri: str) -> pa.Table:
    """List files recursively, returning their relative ``path``, ``bytes`` and ``modified``."""
    file_system, folder = resolve_filesystem(folder_uri)
    files = [
        {
            "path": info.path[len(folder) :].lstrip("/"),
            "bytes": info.size,
            "modified": info.mtime,
        }
        for info in file_system.get_file_info(fs.FileSelector(folder, recursive=True))
        if info.is_file
    ]
    return pa.Table.from_pylist(files, _LISTING_SCHEMA)


def with_contents(
    folder_uri: str, column: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Append the bytes of each ``path``, or null if the file is missing. Used by ``mapInArrow``."""
    file_system, folder = resolve_filesystem(folder_uri)

    def read_file(path: str) -> bytes | None:
        try:
            with file_system.open_input_file(f"{folder}/{path}") as file:
                return file.read()
        except FileNotFoundError:
            return None

    for batch in batches:
        contents, buffered_bytes = [], 0
        for end, path in enumerate(batch["path"].to_pylist(), start=1):
            contents.append(read_file(path))
            buffered_bytes += len(contents[-1] or b"")
            if buffered_bytes >= _BATCH_BYTES or end == batch.num_rows:
                batch_slice = batch[end - len(contents) : end]
                yield batch_slice.append_column(column, pa.array(contents, pa.binary()))
                contents, buffered_bytes = [], 0
