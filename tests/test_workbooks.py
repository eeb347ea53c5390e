"""Tests for workbook parsing and ingestion. All files, including corrupt ones, are synthetic."""

import io
import random
import re
import zipfile
from collections import Counter
from datetime import date, datetime, timedelta
from xml.dom import minidom

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from simtally.plans.ingest import conform_columns, workbook_ingest
from simtally.plans.publish import mtd_report_from_workbooks, mtd_report_publish
from simtally.sources.xlsx import read_sheets, unpack
from simtally.streaming.runner import StreamOptions
from simtally.streaming.uploads import stream_workbook_ingest
from tests.awkward import generate_edge_case_tables
from tests.support import assert_matches_definition, bag, write_tables
from tests.workbook_files import (
    RawCell,
    make_feed_workbook,
    make_upload_rows,
    make_workbook,
)

VALID_WORKBOOK = make_feed_workbook(
    [("8901", "2025-03-02"), ("8902", "3/4/2025")], usa=["7001"]
)


@pytest.mark.parametrize(
    "cell, text",
    [
        (" a & <b>\t\r\x1f", " a & <b>\t\r\x1f"),
        (
            RawCell(
                't="inlineStr"',
                "<is><r><t>8</t></r><r><t>9</t></r><rPh><t>x</t></rPh></is>",
            ),
            "89",
        ),
        (RawCell("", "<v>89999000000000000011</v>"), "89999000000000000011"),
        (RawCell('s="1"', "<v>45717</v>"), "2025-03-01 00:00:00"),
        (RawCell('s="2"', "<v>45717.49999999</v>"), "2025-03-01 12:00:00"),
        (RawCell('s="2"', "<v>45717.999999</v>"), "2025-03-02 00:00:00"),
        (RawCell('s="1"', "<v>59</v>"), "1900-02-28 00:00:00"),
        (RawCell('s="1"', "<v>8999900000000000001</v>"), "8999900000000000001"),
        (RawCell('s="3"', "<v>45717</v>"), "45717"),
        (RawCell('t="str" s="1"', "<f>A1&amp;B1</f><v>45717</v>"), "45717"),
        (RawCell('t="d"', "<v>2025-03-01T08:00:00Z</v>"), "2025-03-01 08:00:00"),
        (RawCell('s="1"'), None),
        ("", None),
    ],
)
def test_cells_are_parsed_as_strings(cell, text):
    expected = {1: {1: text}} if text else {}
    assert read_sheets(make_workbook({"EU": [[cell]]}), ["EU"]) == {"EU": expected}


def test_supports_1904_date_system():
    content = make_workbook({"EU": [[RawCell('s="1"', "<v>1.5</v>")]]}, from_1904=True)
    assert read_sheets(content, ["EU"])["EU"] == {1: {1: "1904-01-02 12:00:00"}}


@pytest.mark.parametrize("shared", [True, False])
@pytest.mark.parametrize("addresses", [True, False])
def test_parsing_is_independent_of_cell_storage_format(shared, addresses):
    sheets = {"Notes": [["x"]], "EU": [["a", None, "c"], [], [None] * 27 + ["far"]]}
    content = make_workbook(sheets, shared, addresses)
    assert read_sheets(content, ["EU", "USA"]) == {
        "EU": {1: {1: "a", 3: "c"}, 3: {28: "far"}}
    }


def test_corrupt_files_do_not_fail_the_task():
    rng, corrupt_files = random.Random(6), []
    for _ in range(3000):
        content = bytearray(VALID_WORKBOOK)
        for _ in range(rng.randint(1, 3)):
            content[rng.randrange(len(content))] = rng.choice(
                [0, 12, 14, 255, rng.randrange(256)]
            )
        corrupt_files.append(bytes(content))
    batch = pa.record_batch(
        {"file_id": range(len(corrupt_files)), "xlsx": corrupt_files}
    )
    results = pa.Table.from_batches(
        unpack([batch], ["EU", "USA", "THA"], with_rows=False)
    )
    assert len(corrupt_files) == results.num_rows > results["headers"].null_count > 0


def test_columns_are_resolved_by_header(spark, tmp_path):
    ambiguous_sheets = {
        "THA": [["msisdn"]],
        "EU": [["Date", "SIM_NO", "iccid", None, " Icc-Id", "ga date", "DATE"]],
        "usa": [["ICCID"]],
    }
    incomplete_sheets = {
        "EU": [["ICCID"]],
        "USA": [["sim no", "DATE"]],
        "THA": [[], ["ICCID"]],
    }
    files = make_upload_rows(
        make_workbook(ambiguous_sheets),
        make_workbook(incomplete_sheets),
        VALID_WORKBOOK[:-40],
    )
    assert bag(
        conform_columns(spark, write_tables(tmp_path, feed_workbooks=files))
    ) == bag(
        [
            (1, "EU", "ok", " Icc-Id", 5, "ga date", 6),
            (1, "USA", "no_sheet", None, None, None, None),
            (1, "THA", "no_id_column", None, None, None, None),
            (2, "EU", "no_date_column", "ICCID", 1, None, None),
            (2, "USA", "ok", "sim no", 1, None, None),
            (2, "THA", "no_id_column", None, None, None, None),
            *(
                (3, sheet, "unreadable", None, None, None, None)
                for sheet in ("EU", "USA", "THA")
            ),
        ]
    )


def test_ingest_keeps_raw_rows_and_lists_rejected_files(spark, tmp_path):
    sheets = {
        "EU": [
            ["note", "DATE", "ICCID"],
            [None, "x", " 01"],
            [],
            ["only a note"],
            [RawCell('s="1"')],
        ],
        "USA": [["ICCID", "DATE"], ["7", "2025-03-01"], ["7"]],
        "THA": [["ICCID"]],
    }
    corrupt_workbook = bytearray(VALID_WORKBOOK)
    corrupt_workbook[60] ^= 0xFF
    workbook_without_tha = make_workbook({name: sheets[name] for name in ("EU", "USA")})
    files = make_upload_rows(
        make_workbook(sheets),
        workbook_without_tha,
        b"ICCID;GA_DATE",
        bytes(corrupt_workbook),
    )
    source = write_tables(tmp_path / "in", feed_workbooks=files)

    assert bag(workbook_ingest(spark, source, tmp_path / "out")) == bag(
        [
            (1, "EU", 2, " 01", "x"),
            (1, "EU", 4, None, None),
            (1, "USA", 2, "7", None),
            (1, "USA", 3, "7", None),
        ]
    )
    rejected_df = spark.read.parquet(str(tmp_path / "out/rejected_files"))
    assert bag(rejected_df.select("file_id", "reason")) == bag(
        [(2, "THA: no_sheet"), (3, "unreadable"), (4, "unreadable")]
    )


def test_large_sheet_is_fully_ingested(spark, tmp_path):
    iccids = [str(number) for number in range(2, 25_002)]
    source = write_tables(
        tmp_path, feed_workbooks=make_upload_rows(make_feed_workbook(tha=iccids))
    )
    ingested_df = workbook_ingest(spark, source).select("row_no", "iccid")
    assert bag(ingested_df) == bag((int(iccid), iccid) for iccid in iccids)


def test_report_from_workbooks_matches_report_from_landed_tables(
    spark, awkward_dir, tmp_path
):
    tables = generate_edge_case_tables()
    upload_dir = tmp_path / "uploads" / "outlet é"
    upload_dir.mkdir(parents=True)
    for part in range(3):
        # Cells cannot hold empty strings, so use a space, which normalizes to the same ID. The row
        # number prevents otherwise empty rows from being skipped.
        sheets = {
            market.upper(): [("row", "ICCID", "GA_DATE")]
            + [
                (
                    str(row[0]),
                    " " if row[1] == "" else row[1],
                    row[2] if market == "eu" else None,
                )
                for row in tables[f"{market}_feed"][part::3]
            ]
            for market in ("tha", "eu", "usa")
        }
        (upload_dir / f"MTD ({part}).xlsx").write_bytes(make_workbook(sheets))
    (upload_dir / "cut off.XLSX").write_bytes(VALID_WORKBOOK[:200])
    (upload_dir / "notes.txt").write_text("not an upload")

    output = tmp_path / "reports"
    published_df = mtd_report_from_workbooks(
        spark, awkward_dir, output, tmp_path / "uploads"
    )
    assert_matches_definition(mtd_report_publish, published_df, awkward_dir)
    rejected_df = spark.read.parquet(str(output / "ingest/rejected_files"))
    assert sorted(row.file_name for row in rejected_df.collect()) == [
        "cut off.XLSX",
        "notes.txt",
    ]


@pytest.mark.parametrize("streamed", [False, True])
def test_every_uploaded_file_is_logged(spark, tmp_path, streamed):
    # old.xls starts with the magic bytes of the legacy binary Excel format.
    files = {
        "_march.xlsx": (VALID_WORKBOOK, None),
        ".hidden/_outlet [7] 100%/no extension": (VALID_WORKBOOK, None),
        "copy.xlsx.gz": (VALID_WORKBOOK, None),
        "empty.xlsx": (b"", "empty"),
        "old.xls": (b"\xd0\xcf\x11\xe0" + bytes(600), "unreadable"),
    }
    upload_dir = tmp_path / "my uploads"
    output = tmp_path / "out"
    for path, (content, _) in files.items():
        (upload_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (upload_dir / path).write_bytes(content)
    if streamed:
        stream_workbook_ingest(
            spark, tmp_path, output, StreamOptions(workbook_folder=upload_dir)
        )
    else:
        workbook_ingest(spark, {}, output, upload_dir)
    log_df, feed_df = (
        spark.read.parquet(str(output / name)) for name in ("file_log", "feed_rows")
    )
    assert bag(log_df.select("path", "reason")) == bag(
        (path, reason) for path, (_, reason) in files.items()
    )
    assert bag(feed_df.join(log_df, "file_id").select("path")) == bag(
        (path,) for path in list(files)[:3] * 3
    )


def parse_reference_cells(content, type_counts):
    """Yield workbook cells using an independent parser, counting cell types in ``type_counts``."""
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(source, tag):
        if isinstance(source, str):
            source = minidom.parseString(
                archive.read(source) if source in archive.namelist() else "<x/>"
            )
        return source.getElementsByTagNameNS("*", tag)

    def get_text(element, tag):
        parts = (
            part
            for part in find_elements(element, tag)
            if part.parentNode.localName != "rPh"
        )
        return "".join(node.data for part in parts for node in part.childNodes)

    shared_strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    custom_formats = find_elements("xl/styles.xml", "numFmt")
    styles = find_elements("xl/styles.xml", "cellXfs")
    format_codes = {
        fmt.getAttribute("numFmtId"): fmt.getAttribute("formatCode")
        for fmt in custom_formats
    }
    format_ids = [
        style.getAttribute("numFmtId")
        for group in styles
        for style in find_elements(group, "xf")
    ]
    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    for sheet in find_elements("xl/workbook.xml", "sheet"):
        for cell in find_elements(
            "xl/" + targets[sheet.getAttribute("r:id")].removeprefix("/xl/"), "c"
        ):
            cell_type = cell.getAttribute("t") or "n"
            value = get_text(cell, "v") or get_text(cell, "t")
            format_id = format_ids[int(cell.getAttribute("s") or 0)]
            if cell_type == "s":
                value = shared_strings[int(value)]
            elif (
                value
                and cell_type == "n"
                and (
                    14 <= int(format_id) <= 22
                    or "yy" in format_codes.get(format_id, "")
                )
            ):
                seconds = round(float(value) * 86_400)
                cell_type = "date"
                value = str(datetime(1899, 12, 30) + timedelta(seconds=seconds))
            if value:
                type_counts[cell_type] += 1
                column_letter, row_no = re.fullmatch(
                    r"([A-Z])(\d+)", cell.getAttribute("r")
                ).groups()
                yield sheet.getAttribute("name"), int(row_no), ord(
                    column_letter
                ) - 64, value


def test_sample_workbooks_match_reference_parser(data_dir):
    type_counts = Counter()
    markets = ["EU", "USA", "THA"]
    for content in pq.read_table(data_dir / "sf0.01/feed_workbooks.parquet")[
        "xlsx"
    ].to_pylist():
        if zipfile.is_zipfile(io.BytesIO(content)) and (
            cells := set(parse_reference_cells(content, type_counts))
        ):
            assert {cell for cell in cells if cell[0] in markets} == {
                (name, row_no, *cell)
                for name, sheet in read_sheets(content, markets).items()
                for row_no, row in sheet.items()
                for cell in row.items()
            }
    assert (
        min(type_counts[cell_type] for cell_type in ("s", "inlineStr", "n", "date"))
        > 10
    )


def test_stream_ingests_each_file_exactly_once(spark, tmp_path):
    upload_dir = tmp_path / "uploads"
    upload_dir.mkdir()

    def ingest(**files):
        for name, content in files.items():
            (upload_dir / f"{name}.xlsx").write_bytes(content)
        options = StreamOptions(workbook_folder=upload_dir, files_per_batch=1)
        log_df = stream_workbook_ingest(spark, tmp_path, tmp_path / "out", options)
        return bag(log_df.drop("file_id"))

    accepted_row = (True, 2, 1, 0, date(2025, 3, 4))
    rejected_row = (False, 0, 0, 0, None)
    assert ingest(first=VALID_WORKBOOK, broken=VALID_WORKBOOK[:99]) == bag(
        [accepted_row, rejected_row]
    )
    assert ingest() == bag([accepted_row, rejected_row])
    assert ingest(again=VALID_WORKBOOK) == bag(
        [accepted_row, accepted_row, rejected_row]
    )
