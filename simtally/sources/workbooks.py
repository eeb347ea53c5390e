"""Parse uploaded workbooks into feed rows.

The input DataFrame has the columns ``file_id``, ``file_name``, ``received_at`` and ``xlsx``, and
optionally ``path`` and ``outlet_id``. It can come from an ``UploadFolder`` or any table that stores
the binary file contents.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat_ws,
    get,
    inline,
    length,
    lit,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from simtally.functions.dates import feed_date
from simtally.functions.ids import clean_id
from simtally.operators.conform import find_column_in_row
from simtally.operators.frames import cached, estimated_bytes
from simtally.settings import EU, MARKETS, Settings
from simtally.sources import xlsx

# Pickle the parser module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(xlsx)

# Parsing is expensive per byte, so use much smaller partitions than a regular scan would.
_BYTES_PER_TASK = 256 << 10
_SCAN_BYTES_PER_TASK = 128 << 20


class IngestResult(NamedTuple):
    """Raw feed rows from the accepted files, and a validation result for every file."""

    rows: DataFrame
    files: DataFrame


def _parse_workbooks(
    files: DataFrame, settings: Settings, with_rows: bool
) -> DataFrame:
    def normalize(header: str) -> str:
        return "".join(filter(str.isalnum, header.upper()))

    # A loose header match prunes most columns before they reach the JVM for final matching.
    candidates = set(map(normalize, (*settings.id_headers, *settings.date_headers)))
    options = {
        "wanted": MARKETS,
        "keep": lambda text: normalize(text) in candidates,
        "with_rows": with_rows,
    }
    size = estimated_bytes(files)
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    # Files with a path come from an upload folder and were repartitioned before being read.
    if "path" not in files.columns and size < parallelism * _SCAN_BYTES_PER_TASK:
        files = files.repartition(
            min(parallelism, 1 + size // _BYTES_PER_TASK), "file_id"
        )
    schema = StructType(
        [*files.drop("xlsx").schema, *StructType.fromDDL(xlsx.BLOCK_FIELDS)]
    )
    return files.mapInArrow(partial(xlsx.unpack, **options), schema)


def _detect_layout(sheet: str, settings: Settings) -> Column:
    """Build a struct with a sheet's validation status and its ID and date columns."""
    headers = col("headers")
    sheet_headers = headers[sheet]
    id_column = find_column_in_row(sheet_headers, settings.id_headers)
    status = (
        when(headers.isNull(), "unreadable")
        .when(sheet_headers.isNull(), "no_sheet")
        .when(id_column.isNull(), "no_id_column")
    )
    date_column = lit(None).cast("int")
    if sheet == EU:
        date_column = find_column_in_row(sheet_headers, settings.date_headers)
        status = status.when(date_column.isNull(), "no_date_column")
    return struct(
        lit(sheet).alias("sheet"),
        status.otherwise("ok").alias("status"),
        sheet_headers[id_column].alias("id_header"),
        id_column.alias("id_column"),
        sheet_headers[date_column].alias("date_header"),
        date_column.alias("date_column"),
    )


def _detect_market_layouts(settings: Settings) -> Column:
    return array(*(_detect_layout(sheet, settings) for sheet in MARKETS))


def detect_sheet_layouts(
    files: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Return one row per file and required sheet, with its status and its ID and date columns."""
    return _parse_workbooks(files, settings, with_rows=False).select(
        "file_id", inline(_detect_market_layouts(settings))
    )


@contextmanager
def ingesting(
    files: DataFrame, settings: Settings = Settings()
) -> Iterator[IngestResult]:
    """Parse ``files`` once and yield the feed rows and per-file validation results.

    Write both results inside the ``with`` block, while the parsed data is cached. Each file is
    accepted or rejected as a whole, so a report never includes only some of an upload's markets.
    """
    errors = transform(
        F.filter("layouts", lambda layout: layout["status"] != "ok"),
        lambda layout: concat_ws(": ", layout["sheet"], layout["status"]),
    )
    sheet_layout = get(
        F.filter("layouts", lambda layout: layout["sheet"] == col("sheet")), 0
    )
    projected_rows = transform(
        "rows",
        lambda row: struct(
            row["row_no"].alias("row_no"),
            row["cells"][col("layout.id_column")].alias("iccid"),
            row["cells"][col("layout.date_column")].alias("ga_date"),
        ),
    )
    is_accepted = F.size("problems") == 0
    rejection_reason = (
        when(col("bytes") == 0, "empty")
        .when(col("headers").isNull(), "unreadable")
        .when(~is_accepted, array_join("problems", ", "))
    )
    outlet_cols = ["outlet_id"] if "outlet_id" in files.columns else []
    path = col("path") if "path" in files.columns else col("file_name").alias("path")
    blocks = (
        _parse_workbooks(
            files.withColumn("bytes", length("xlsx")), settings, with_rows=True
        )
        .withColumn("layouts", _detect_market_layouts(settings))
        .withColumns({"problems": errors, "layout": sheet_layout})
        .select(
            *("file_id", *outlet_cols, "file_name", path, "received_at", "sheet"),
            is_accepted.alias("accepted"),
            rejection_reason.alias("reason"),
            when(is_accepted, projected_rows).alias("rows"),
        )
    )
    with cached(blocks):
        yield IngestResult(
            rows=blocks.select(
                "file_id", "sheet", inline("rows"), "received_at", *outlet_cols
            ),
            files=blocks.filter(col("sheet").isNull()).drop("sheet", "rows"),
        )


def clean_rows(df: DataFrame, settings: Settings) -> DataFrame:
    """Add the cleaned ``sim_no`` and the parsed ``activation_date`` (null for non-EU rows)."""
    return df.withColumns(
        {
            "sim_no": clean_id(col("iccid")),
            "activation_date": feed_date(col("ga_date"), settings.extra_date_formats),
        }
    )
