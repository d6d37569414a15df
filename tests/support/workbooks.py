"""Helpers for building minimal XLSX workbooks."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Sequence
from datetime import datetime, timedelta
from xml.sax.saxutils import escape

_SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_CELL_STYLES_XML = '<cellXfs><xf numFmtId="0"/><xf numFmtId="22"/></cellXfs>'


def build_workbook_from_xml(
    rows_xml: str,
    shared_strings_xml: str = "",
    styles_xml: str = _CELL_STYLES_XML,
    options_xml: str = "",
) -> bytes:
    """Build a workbook whose first sheet contains ``rows_xml`` but is stored after the second sheet in the archive."""
    targets = [
        ("worksheet", "worksheets/sheet1.xml"),
        ("worksheet", "/xl/worksheets/sheet2.xml"),
    ]
    targets += [("sharedStrings", "sharedStrings.xml"), ("styles", "styles.xml")]
    relationships_xml = "".join(
        f'<Relationship Id="r{n}" Type="{_RELATIONSHIPS_NAMESPACE}/{rel_type}" Target="{target}"/>'
        for n, (rel_type, target) in enumerate(targets)
    )
    second_sheet_xml = '<row r="1"><c r="A1"><v>9</v></c></row>'
    sheets_xml = '<sheets><sheet name="Data" sheetId="2" r:id="r1"/><sheet name="Notes" sheetId="1" r:id="r0"/></sheets>'
    parts = {
        "workbook.xml": f'<workbook {_SPREADSHEET_XMLNS} xmlns:r="{_RELATIONSHIPS_NAMESPACE}">{options_xml}{sheets_xml}</workbook>',
        "_rels/workbook.xml.rels": f"<Relationships>{relationships_xml}</Relationships>",
        "worksheets/sheet1.xml": f"<worksheet {_SPREADSHEET_XMLNS}><sheetData>{second_sheet_xml}</sheetData></worksheet>",
        "worksheets/sheet2.xml": f"<worksheet {_SPREADSHEET_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>",
        "sharedStrings.xml": f"<sst {_SPREADSHEET_XMLNS}>{shared_strings_xml}</sst>",
        "styles.xml": f"<styleSheet {_SPREADSHEET_XMLNS}>{styles_xml}</styleSheet>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(f"xl/{name}", xml)
    return buffer.getvalue()


def build_workbook(rows: Sequence[Sequence[str | int | datetime | None]]) -> bytes:
    """Build a workbook with shared strings in even rows and inline strings in odd rows. None cells are omitted."""
    row_elements, shared_strings = [], []
    for row_no, row in enumerate(rows, 1):
        cells = []
        for column, value in enumerate(row):
            column_letters = ("" if column < 26 else chr(64 + column // 26)) + chr(
                65 + column % 26
            )
            tag_prefix = f'<c r="{column_letters}{row_no}"'
            if isinstance(value, datetime):
                cells.append(
                    f'{tag_prefix} s="1"><v>{(value - datetime(1899, 12, 30)) / timedelta(days=1)}</v></c>'
                )
            elif isinstance(value, int):
                cells.append(f"{tag_prefix}><v>{value}</v></c>")
            elif value is not None and row_no % 2:
                cells.append(
                    f'{tag_prefix} t="inlineStr"><is><t>{escape(value)}</t></is></c>'
                )
            elif value is not None:
                cells.append(f'{tag_prefix} t="s"><v>{len(shared_strings)}</v></c>')
                shared_strings.append(f"<si><t>{escape(value)}</t></si>")
        if cells:
            row_elements.append(f'<row r="{row_no}">{"".join(cells)}</row>')
    return build_workbook_from_xml("".join(row_elements), "".join(shared_strings))
