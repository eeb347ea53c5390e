"""Parse XLSX workbooks into rows of string cells on Spark executors.

Spark has no built-in Excel source, so this step runs in Python and is limited to parsing. Column
detection, file validation and cleaning all use Spark expressions; see ``workbooks``.
"""

from __future__ import annotations

import io
import lzma
import posixpath
import re
import zipfile
import zlib
from collections.abc import Callable, Iterator, Sequence
from datetime import datetime, timedelta
from xml.etree import ElementTree

import pyarrow as pa

BLOCK_FIELDS = (
    "headers map<string, map<int, string>>, sheet string, "
    "rows array<struct<row_no: int, cells: map<int, string>>>"
)
_CELLS_TYPE = pa.map_(pa.int32(), pa.string())
_BLOCK_TYPES = {
    "headers": pa.map_(pa.string(), _CELLS_TYPE),
    "sheet": pa.string(),
    "rows": pa.list_(pa.struct([("row_no", pa.int32()), ("cells", _CELLS_TYPE)])),
}
_ROWS_PER_BLOCK = 10_000

# Worksheet size limits and built-in date/time number format IDs (ECMA-376).
MAX_ROWS, _MAX_COLUMNS = 1_048_576, 16_384
_DATE_FORMAT_IDS = {
    *range(14, 23),
    *range(27, 37),
    *range(45, 48),
    *range(50, 59),
    *range(71, 82),
}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_ESCAPED_CHARACTER = re.compile(r"_x(00[01][0-9A-Fa-f]|005[Ff])_")

# Exceptions raised when reading a truncated, encrypted or corrupt file.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

Sheet = dict[int, dict[int, str]]
ColumnFilter = Callable[[str], bool]


def _iter_elements(archive: zipfile.ZipFile, part: str | None, tag: str) -> Iterator:
    """Stream the elements of an XML part that match ``tag``, ignoring namespaces."""
    if part is None:
        return
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return a part's relationship targets, keyed by both ID and type (e.g. ``styles``)."""
    folder, name = posixpath.split(part)
    rels = {}
    for rel in _iter_elements(
        archive, posixpath.join(folder, "_rels", f"{name}.rels"), "Relationship"
    ):
        target = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        rels[rel.attrib["Id"]] = rels[posixpath.basename(rel.attrib["Type"])] = target
    return rels


def _get_namespace(element: ElementTree.Element) -> str:
    """Return a tag's ``{namespace}`` prefix. Qualified lookups are much faster than wildcards."""
    return element.tag[: element.tag.find("}") + 1]


def _extract_text(string: ElementTree.Element) -> str:
    """Extract the text of a plain or rich-text string, excluding phonetic guides."""
    namespace = _get_namespace(string)
    runs = [string, *string.findall(f"{namespace}r")]
    text = "".join([run.findtext(f"{namespace}t", "") for run in runs])
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _read_date_styles(archive: zipfile.ZipFile, part: str | None) -> set[str]:
    """Return the indices of the cell styles that use a date or time format."""
    date_styles = set()
    for stylesheet in _iter_elements(archive, part, "styleSheet"):
        is_date = dict.fromkeys(_DATE_FORMAT_IDS, True)
        for custom_format in stylesheet.findall("{*}numFmts/{*}numFmt"):
            code = _FORMAT_LITERALS.sub("", custom_format.attrib["formatCode"]).lower()
            is_date[int(custom_format.attrib["numFmtId"])] = any(
                token in code for token in "dmyhs"
            )
        for index, style in enumerate(stylesheet.findall("{*}cellXfs/{*}xf")):
            if is_date.get(int(style.get("numFmtId", 0))):
                date_styles.add(str(index))
    return date_styles


def _format_date_serial(serial: str, date1904: bool) -> str:
    """Format an Excel date serial as ``yyyy-MM-dd HH:mm:ss``. Return invalid values unchanged."""
    try:
        days = float(serial)
        # The 1900 date system includes a nonexistent leap day, 29 February 1900 (serial 60).
        epoch = (
            datetime(1904, 1, 1) if date1904 else datetime(1899, 12, 30 + (days < 60))
        )
        return (epoch + timedelta(seconds=round(days * 86_400))).isoformat(" ")
    except (OverflowError, ValueError):
        return serial


def _parse_column_number(cell_ref: str) -> int:
    """Return the 1-based column number of a cell reference such as ``AB12``."""
    column_no = 0
    for letter in cell_ref.rstrip("0123456789"):
        column_no = column_no * 26 + int(letter, 36) - 9
    return column_no


def read_sheets(
    content: bytes,
    wanted: Sequence[str],
    keep: ColumnFilter | None = None,
    with_rows: bool = True,
) -> dict[str, Sheet]:
    """Read the non-empty cells of each ``wanted`` sheet present, keyed by row and column number.

    Data rows include only columns whose header passes ``keep``. If ``with_rows`` is false, only the
    header row is returned. Excluded cells are still parsed so that corruption is detected.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        book_part = _read_relationships(archive, "")["officeDocument"]
        book = ElementTree.fromstring(archive.read(book_part))
        rels = _read_relationships(archive, book_part)
        if book.find("{*}sheets") is None:
            raise ValueError("The file is an office document, but no workbook")
        shared_strings = [
            _extract_text(item)
            for item in _iter_elements(archive, rels.get("sharedStrings"), "si")
        ]
        date_styles = _read_date_styles(archive, rels.get("styles"))
        date1904 = any(
            p.get("date1904") in ("1", "true") for p in book.findall("{*}workbookPr")
        )

        def read_cell_text(cell: ElementTree.Element, namespace: str) -> str | None:
            cell_type = cell.get("t", "n")
            raw_value = cell.findtext(f"{namespace}v")
            if cell_type == "inlineStr":
                return "".join(map(_extract_text, cell.findall(f"{namespace}is")))
            if raw_value and cell_type == "s":
                return shared_strings[int(raw_value)]
            if raw_value and cell_type == "d":
                return datetime.fromisoformat(raw_value).strftime("%Y-%m-%d %H:%M:%S")
            if raw_value and cell_type == "n" and cell.get("s", "0") in date_styles:
                return _format_date_serial(raw_value, date1904)
            return raw_value

        def read_sheet(entry: ElementTree.Element) -> Sheet:
            attributes = {
                name.rpartition("}")[2]: value for name, value in entry.items()
            }
            sheet, row_no, selected_columns = {}, 0, set()
            for row in _iter_elements(archive, rels[attributes["id"]], "row"):
                row_no = int(row.get("r", row_no + 1))
                column_no = 0
                namespace, cells = _get_namespace(row), {}
                for cell in row.findall(f"{namespace}c"):
                    column_no = _parse_column_number(cell.get("r", "")) or column_no + 1
                    if not (0 < row_no <= MAX_ROWS and 0 < column_no <= _MAX_COLUMNS):
                        raise ValueError("A cell lies outside the sheet")
                    if text := read_cell_text(cell, namespace):
                        cells[column_no] = text
                if keep and row_no == 1:
                    selected_columns |= {
                        col for col, header in cells.items() if keep(header)
                    }
                if cells and (with_rows or row_no == 1):
                    row_columns = (
                        selected_columns & cells.keys()
                        if keep and row_no > 1
                        else cells
                    )
                    sheet.setdefault(row_no, {}).update(
                        (col, cells[col]) for col in row_columns
                    )
            return sheet

        entries = book.findall("{*}sheets/{*}sheet")
        return {
            e.get("name"): read_sheet(e) for e in entries if e.get("name") in wanted
        }


def _iter_blocks(content: bytes, wanted: Sequence[str], **options) -> Iterator[dict]:
    try:
        sheets = read_sheets(content, wanted, **options)
    except _CORRUPT_FILE_ERRORS:
        yield {"headers": None, "sheet": None, "rows": []}
        return
    headers = {name: sheet.pop(1, {}) for name, sheet in sheets.items()}
    yield {"headers": headers, "sheet": None, "rows": []}
    for name, sheet in sheets.items():
        rows = list(sheet.items())
        for start in range(0, len(rows), _ROWS_PER_BLOCK):
            yield {
                "headers": headers,
                "sheet": name,
                "rows": rows[start : start + _ROWS_PER_BLOCK],
            }


def unpack(
    batches: Iterator[pa.RecordBatch], wanted: Sequence[str], **options
) -> Iterator[pa.RecordBatch]:
    """Replace the ``xlsx`` column with the parsed :data:`BLOCK_FIELDS`. Used by ``mapInArrow``.

    Each file produces one record with a null ``sheet``, then one per block of rows. Every record
    includes the headers of all ``wanted`` sheets (null if the file is unreadable), so validation
    needs no shuffle. Each task parses one workbook at a time. ``options`` are passed to
    :func:`read_sheets`.
    """
    for batch in batches:
        metadata = batch.drop_columns("xlsx")
        schema = pa.schema([*metadata.schema, *_BLOCK_TYPES.items()])
        buffer, buffered_rows = [], 0
        for file_metadata, content in zip(metadata.to_pylist(), batch["xlsx"]):
            for block in _iter_blocks(content.as_py() or b"", wanted, **options):
                buffer.append(file_metadata | block)
                buffered_rows += 1 + len(block["rows"])
                if buffered_rows >= _ROWS_PER_BLOCK:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, buffered_rows = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)
