"""Build minimal .xlsx workbooks for tests."""

import io
import re
import zipfile
from datetime import datetime
from typing import NamedTuple
from xml.sax.saxutils import escape

_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

# Style 1 is a built-in date format, 2 is a custom date format, and 3 is a number format whose
# literal text contains date pattern letters.
_STYLES_XML = (
    '<numFmts><numFmt numFmtId="164" formatCode="dd\\-mm\\-yyyy"/>'
    '<numFmt numFmtId="165" formatCode="[Red]0 &quot;days&quot;"/></numFmts>'
    '<cellStyleXfs><xf numFmtId="14"/></cellStyleXfs><cellXfs>'
    '<xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>'
)


class RawCell(NamedTuple):
    """A cell defined by its raw XML attributes and content."""

    attributes: str
    content: str = ""


def _build_text_xml(value):
    escaped = re.sub(
        r"[\x00-\x08\x0b-\x1f]", lambda match: f"_x{ord(match[0]):04X}_", escape(value)
    )
    return f'<t xml:space="preserve">{escaped}</t>'


def _build_relationships_xml(targets):
    relationships = (
        f'<Relationship Id="r{index}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for index, (rel_type, target) in enumerate(targets)
    )
    return (
        f'<Relationships xmlns="{_PACKAGE_NS}">{"".join(relationships)}</Relationships>'
    )


def make_workbook(sheets, shared=True, addresses=True, from_1904=False):
    """Build .xlsx bytes from a mapping of sheet name to rows of str, None or :class:`RawCell`."""
    shared_strings = []

    def build_cell_xml(value, column, row_no):
        column_letters = (chr(64 + column // 26) if column > 25 else "") + chr(
            65 + column % 26
        )
        address = f'r="{column_letters}{row_no}"' if addresses else ""
        if value is None:
            return "" if addresses else "<c/>"
        if isinstance(value, RawCell):
            return f"<c {address} {value.attributes}>{value.content}</c>"
        if not shared:
            return f'<c {address} t="inlineStr"><is>{_build_text_xml(value)}</is></c>'
        shared_strings.append(f"<si>{_build_text_xml(value)}</si>")
        return f'<c {address} t="s"><v>{len(shared_strings) - 1}</v></c>'

    def build_row_xml(values, row_no):
        cells = "".join(
            build_cell_xml(value, column, row_no) for column, value in enumerate(values)
        )
        return (
            f'<row r="{row_no}">{cells}</row>' if addresses else f"<row>{cells}</row>"
        )

    parts, sheets_xml = {}, ""
    for index, (name, rows) in enumerate(sheets.items()):
        rows_xml = "".join(
            build_row_xml(values, row_no) for row_no, values in enumerate(rows, start=1)
        )
        parts[f"xl/tabs/{9 - index}.xml"] = (
            f'<worksheet xmlns="{_MAIN_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
        )
        sheets_xml += f'<sheet name="{name}" sheetId="{index + 1}" r:id="r{index}"/>'
    targets = [("worksheet", f"/{part}") for part in parts]
    parts |= {
        "_rels/.rels": _build_relationships_xml(
            [("officeDocument", "xl/workbook.xml")]
        ),
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(
            [*targets, ("styles", "styles.xml"), ("sharedStrings", "strings.xml")]
        ),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_RELATIONSHIPS_NS}">'
            f'<workbookPr date1904="{int(from_1904)}"/><sheets>{sheets_xml}</sheets></workbook>'
        ),
        "xl/styles.xml": f'<styleSheet xmlns="{_MAIN_NS}">{_STYLES_XML}</styleSheet>',
        "xl/strings.xml": f'<sst xmlns="{_MAIN_NS}">{"".join(shared_strings)}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def make_feed_workbook(eu=(), usa=(), tha=(), **options):
    """Build a valid feed workbook from (ICCID, date) pairs for EU and ICCIDs for USA and THA."""
    sheets = {
        "EU": [("ICCID", "GA_DATE"), *eu],
        "USA": [(value,) for value in ("ICCID", *usa)],
        "THA": [(value,) for value in ("sim no", *tha)],
    }
    return make_workbook(sheets, **options)


def make_upload_rows(*files):
    """Build ``feed_workbooks`` rows with file IDs starting at 1."""
    return [
        (file_id, "février (final).xlsx", datetime(2025, 3, 1), content)
        for file_id, content in enumerate(files, start=1)
    ]
