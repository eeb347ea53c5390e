"""Read and write spreadsheet-compatible CSV files that round-trip losslessly.

Nulls are written as empty fields and empty strings as ``""``. Quotes are escaped by doubling, and
leading and trailing whitespace is preserved.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, monotonically_increasing_id
from pyspark.sql.types import StringType, StructField, StructType

from simtally.operators.summaries import headings
from simtally.sources.xlsx import MAX_ROWS

_CSV_OPTIONS = {
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str, header: bool = True) -> None:
    """Overwrite ``path`` with CSV files that each fit Excel's row limit, including the header."""
    options = {**_CSV_OPTIONS, "header": header, "maxRecordsPerFile": MAX_ROWS - 1}
    df.write.mode("overwrite").options(**options).csv(path)


def read_csv(
    spark: SparkSession, path: str, columns: Sequence[str], header: bool = True
) -> DataFrame:
    """Read files written by :func:`write_csv`, with all columns as strings."""
    schema = StructType([StructField(name, StringType()) for name in columns])
    # Spark reads any value equal to nullValue as null, which by default includes a quoted "".
    # Use a random sentinel so that only unquoted empty fields become null.
    options = {
        **_CSV_OPTIONS,
        "multiLine": True,
        "mode": "FAILFAST",
        "nullValue": uuid.uuid4().hex,
    }
    return spark.read.schema(schema).options(**options, header=header).csv(path)


def write_summary_csv(summary: DataFrame, path: str) -> None:
    """Write a summary as a single CSV file with display headers, sorted by ``row_no``.

    The headers are written as the first data row because some would collide as column names.
    """
    headers = headings(summary.drop("row_no"))
    header_df = summary.sparkSession.range(0, 1, numPartitions=1).select(
        "id", *map(lit, headers.values())
    )
    body_df = summary.selectExpr(
        "row_no", *(f"string(`{name}`) AS `{name}`" for name in headers)
    )
    sorted_df = body_df.union(header_df).repartition(1).sortWithinPartitions("row_no")
    write_csv(sorted_df.drop("row_no"), path, header=False)


def read_exported_lines(spark: SparkSession, path: str, num_columns: int) -> DataFrame:
    """Read exported rows and headers as ``file``, an increasing ``line_no`` and ``cells``."""
    columns = [f"c{index}" for index in range(num_columns)]
    return read_csv(spark, path, columns, header=False).select(
        col("_metadata.file_name").alias("file"),
        monotonically_increasing_id().alias("line_no"),
        array(columns).alias("cells"),
    )
