"""Expose an upload folder as a DataFrame with one row per file.

Spark's built-in file sources skip empty files and names that start with a dot or an underscore, so
those uploads would be dropped without a validation result. This module lists every file and reads
the contents on the executors instead.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    regexp_extract,
    substring_index,
    xxhash64,
)
from pyspark.sql.types import BinaryType, StructField, StructType

from simtally.sources.files import Folder, qualify_path
from simtally.sources.task_files import list_files, with_contents

LISTING_SCHEMA = "file_id bigint, outlet_id bigint, file_name string, received_at timestamp_ntz, path string"


class UploadFolder:
    """Recursive file source that includes every file, regardless of name, size or extension."""

    def __init__(
        self, spark: SparkSession, folder: Folder, id_pattern: str | None = None
    ):
        self.spark = spark
        self.uri = qualify_path(spark, folder)
        self.id_pattern = id_pattern

    def listing(self) -> DataFrame:
        """List the folder's current files, with the columns of :data:`LISTING_SCHEMA`.

        ``file_id`` is a hash of the path, size and modification time, so an overwritten file counts
        as a new upload. If ``id_pattern`` is set and its first regex group captures a number from
        the file name, that number is used instead. ``outlet_id`` is the name of the top-level
        subfolder, if numeric.
        """
        name = substring_index("path", "/", -1)
        file_id = xxhash64("path", "bytes", "modified")
        if self.id_pattern:
            file_id = coalesce(
                regexp_extract(name, self.id_pattern, 1).try_cast("long"), file_id
            )
        return self.spark.createDataFrame(list_files(self.uri)).select(
            file_id.alias("file_id"),
            regexp_extract("path", r"^(\d+)/", 1).try_cast("long").alias("outlet_id"),
            name.alias("file_name"),
            col("modified").cast("timestamp_ntz").alias("received_at"),
            "path",
        )

    def read(self, files: DataFrame | None = None) -> DataFrame:
        """Add file contents as ``xlsx`` to the given listing rows, defaulting to all files."""
        files = self.listing() if files is None else files
        schema = StructType([*files.schema, StructField("xlsx", BinaryType())])
        partitioned_df = files.repartition(
            self.spark.sparkContext.defaultParallelism, "file_id"
        )
        return partitioned_df.mapInArrow(
            partial(with_contents, self.uri, "xlsx"), schema
        )
