"""Utilities for shared folders and small marker files on any file system configured for Spark."""

from __future__ import annotations

import itertools
import os
import re
import tempfile
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from simtally.session import copy_session

Folder = str | os.PathLike


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder that all executors share, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may go without the setting; it gets a temporary folder.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        context.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="simtally-"))
    return context.getCheckpointDir()


def resolve_output_folder(
    spark: SparkSession, folder: Folder | None, prefix: str
) -> str:
    """Return ``folder`` if given, otherwise a unique path under the shared checkpoint folder."""
    if folder is not None:
        return os.fspath(folder)
    return f"{get_checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to the shared checkpoint folder, so they survive executor loss.

    Writing truncates the lineage like ``checkpoint()``. The result is also compressed, supports
    column pruning, and gives the optimizer its actual size, not an estimate inflated by joins.
    """
    return replace_table(rows, resolve_output_folder(rows.sparkSession, None, "step"))


def materialize_with_conf(rows: DataFrame, conf: Mapping[str, str]) -> DataFrame:
    """Like :func:`materialize`, with ``conf`` overrides isolated from other jobs in the session."""
    spark = rows.sparkSession
    view = f"step_{uuid.uuid4().hex}"
    path = resolve_output_folder(spark, None, "step")
    database = spark.conf.get("spark.sql.globalTempDatabase")
    rows.createGlobalTempView(view)
    try:
        replace_table(copy_session(spark, conf).table(f"{database}.{view}"), path)
    finally:
        spark.catalog.dropGlobalTempView(view)
    return spark.read.schema(rows.schema).parquet(path)


class IntermediateTables:
    """Manages the intermediate tables of one algorithm run in a dedicated folder.

    Like :func:`materialize`, but tables can be deleted once later steps have been stored.
    """

    def __init__(self, spark: SparkSession, prefix: str):
        self.spark = spark
        self.folder = resolve_output_folder(spark, None, prefix)
        self._numbers = itertools.count(1)
        self._paths: dict[DataFrame, str] = {}

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` and return the stored table."""
        path = f"{self.folder}/step-{next(self._numbers)}"
        rows.write.parquet(path, compression="zstd")
        table = self.spark.read.schema(rows.schema).parquet(path)
        self._paths[table] = path
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete tables created by :meth:`store`."""
        for table in tables:
            file_system, hadoop_path = resolve_hadoop_path(
                self.spark, self._paths.pop(table)
            )
            file_system.delete(hadoop_path, True)

    def supersede(self, rows: DataFrame) -> DataFrame:
        """Store ``rows``, then delete all previously stored tables."""
        previous_tables = list(self._paths)
        table = self.store(rows)
        self.release(*previous_tables)
        return table


def replace_table(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite the entire Parquet table at ``path`` with ``rows`` and return the stored table."""
    # Force static overwrite: dynamic mode would leave stale partitions absent from the new data.
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: Folder) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, hadoop_path = resolve_hadoop_path(spark, os.fspath(path))
    return file_system.makeQualified(hadoop_path).toString()


def is_stored_at(table: DataFrame, path: str) -> bool:
    """Return whether ``table`` is read from ``path``, so overwriting that path would destroy it."""
    spark = table.sparkSession
    files = table._jdf.inputFiles()
    if len(files) == 0:
        return False
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    first_file = spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(files[0]))
    target = file_system.makeQualified(hadoop_path)
    return f"{first_file.toString()}/".startswith(f"{target.toString()}/")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or replace a small text file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def find_files(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths under ``folder`` that match a glob pattern."""
    file_system, hadoop_path = resolve_hadoop_path(
        spark, f"{escape_glob(folder)}/{pattern}"
    )
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]
