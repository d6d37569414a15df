"""Excel report export, with separate workbooks per upload so that senders only receive their own findings.

Spark expressions build each row's XML and a shuffle groups the rows by workbook. Python tasks only zip the result.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterable, Iterator, Mapping
from itertools import groupby, islice
from operator import itemgetter
from xml.sax.saxutils import escape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from sparkintake.functions.text import escape_markup, truncate_text
from sparkintake.operators.skew import slice_id
from sparkintake.storage import Folder, open_in_task, publish_in_task

ROWS_PER_WORKBOOK = 100_000
# A cell is limited to 32,767 UTF-16 code units, and a character takes at most two.
CHARACTERS_PER_CELL = 16_000

_TEXT_CELL = '<c t="inlineStr"><is><t xml:space="preserve">%s</t></is></c>'
_NUMBER_CELL = "<c><v>%s</v></c>"
# Characters that are invalid in XML are escaped as _xHHHH_, as is any underscore that would start such a sequence.
_NEEDS_ESCAPE = re.compile(
    r"[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4})"
)

# Package parts that the Office Open XML standard requires for a single-sheet workbook.
_OOXML_BASE_URI = "http://schemas.openxmlformats.org"
_SHEET_NAMESPACE = f"{_OOXML_BASE_URI}/spreadsheetml/2006/main"
_RELATIONSHIPS_NAMESPACE = f"{_OOXML_BASE_URI}/officeDocument/2006/relationships"
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats"
_RELATIONSHIP_TEMPLATE = (
    f'<Relationships xmlns="{_OOXML_BASE_URI}/package/2006/relationships">'
    f'<Relationship Id="rId1" Type="{_RELATIONSHIPS_NAMESPACE}/%s" Target="%s"/></Relationships>'
)
_SHEET_PART = "xl/worksheets/sheet1.xml"
_STATIC_PARTS = {
    "[Content_Types].xml": (
        f'<Types xmlns="{_OOXML_BASE_URI}/package/2006/content-types">'
        f'<Default Extension="rels" ContentType="{_CONTENT_TYPE_PREFIX}-package.relationships+xml"/>'
        '<Override PartName="/xl/workbook.xml"'
        f' ContentType="{_CONTENT_TYPE_PREFIX}-officedocument.spreadsheetml.sheet.main+xml"/>'
        f'<Override PartName="/{_SHEET_PART}"'
        f' ContentType="{_CONTENT_TYPE_PREFIX}-officedocument.spreadsheetml.worksheet+xml"/></Types>'
    ),
    "_rels/.rels": _RELATIONSHIP_TEMPLATE % ("officeDocument", "xl/workbook.xml"),
    "xl/workbook.xml": (
        f'<workbook xmlns="{_SHEET_NAMESPACE}" xmlns:r="{_RELATIONSHIPS_NAMESPACE}">'
        '<sheets><sheet name="Report" sheetId="1" r:id="rId1"/></sheets></workbook>'
    ),
    "xl/_rels/workbook.xml.rels": _RELATIONSHIP_TEMPLATE
    % ("worksheet", "worksheets/sheet1.xml"),
}


def to_workbooks(
    report_df: DataFrame,
    headers: Mapping[str, str],
    folder: str,
    dynamic_columns: tuple[str, str] | None = None,
) -> DataFrame:
    """Lazily write a report to ``<upload_id>_<first line>.xlsx`` files. Saving the returned listing triggers the write.

    ``headers`` maps the columns to export to their header labels. The first column is a line number, used to sort rows
    and split large uploads across files and tasks. The last is text, which overflows into additional cells if it is too
    long for one. The listing has each file's ``upload_id``, ``first_line``, ``n_entries`` and ``location``.
    ``dynamic_columns`` names two array columns, holding the headers and values of extra columns that vary by upload.
    """
    spark = report_df.sparkSession
    output_folder = Folder(spark, folder)
    output_folder.create()
    uri = output_folder.uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, written_files = open_in_task(uri), []
        rows = (row for batch in batches for row in batch.to_pylist())
        for (upload_id, _), slice_rows in groupby(
            rows, itemgetter("upload_id", "slice")
        ):
            while sheet_rows := list(islice(slice_rows, ROWS_PER_WORKBOOK)):
                name = f"{upload_id}_{sheet_rows[0]['line']}.xlsx"
                publish_in_task(
                    filesystem,
                    name,
                    [
                        _build_xlsx(
                            [
                                sheet_rows[0]["header"],
                                *map(itemgetter("cells"), sheet_rows),
                            ]
                        )
                    ],
                )
                written_files.append(
                    (upload_id, sheet_rows[0]["line"], len(sheet_rows), f"{uri}/{name}")
                )
        if written_files:
            yield pa.record_batch(
                list(zip(*written_files)),
                names=["upload_id", "first_line", "n_entries", "location"],
            )

    *columns, last_column = headers
    dynamic_headers, dynamic_cells = (
        map(_array_cells_xml, dynamic_columns)
        if dynamic_columns
        else (F.lit(""), F.lit(""))
    )
    *header_cells, last_header_cell = (
        F.lit(_TEXT_CELL % escape(label)) for label in headers.values()
    )
    row_xml = F.concat(
        *(_cell_xml(report_df, name) for name in columns),
        dynamic_cells,
        _overflow_cells_xml(F.col(last_column)),
    )
    header_xml = F.concat(*header_cells, dynamic_headers, last_header_cell)
    line_column = columns[0]
    return (
        report_df.select(
            "upload_id",
            F.col(line_column).alias("line"),
            row_xml.alias("cells"),
            header_xml.alias("header"),
        )
        .withColumn("slice", slice_id(spark, "line"))
        .repartition("upload_id", "slice")
        .sortWithinPartitions("upload_id", "line", "cells")
        .mapInArrow(
            write_partition,
            "upload_id bigint, first_line bigint, n_entries bigint, location string",
        )
    )


def _cell_xml(report_df: DataFrame, name: str) -> Column:
    is_numeric = isinstance(report_df.schema[name].dataType, NumericType)
    cell_xml = (
        _fill_template(_NUMBER_CELL, F.col(name).cast("string"))
        if is_numeric
        else _text_cell_xml(F.col(name))
    )
    return F.coalesce(cell_xml, F.lit("<c/>"))


def _array_cells_xml(name: str) -> Column:
    def to_cell_xml(text: Column) -> Column:
        return F.coalesce(
            _text_cell_xml(truncate_text(text, CHARACTERS_PER_CELL)), F.lit("<c/>")
        )

    return F.concat_ws("", F.transform(name, to_cell_xml))


def _overflow_cells_xml(text: Column) -> Column:
    chunks = F.regexp_extract_all(text, F.lit(f"(?s)(.{{1,{CHARACTERS_PER_CELL}}})"))
    return F.concat_ws("", F.transform(chunks, _text_cell_xml))


def _text_cell_xml(text: Column) -> Column:
    return _fill_template(_TEXT_CELL, escape_markup(text))


def _fill_template(template: str, content: Column) -> Column:
    prefix, suffix = template.split("%s")
    return F.concat(F.lit(prefix), content, F.lit(suffix))


def _build_xlsx(rows: Iterable[str]) -> bytes:
    sheet_data = "".join(
        f'<row r="{row_number}">{cells}</row>'
        for row_number, cells in enumerate(rows, 1)
    )
    sheet_data = _NEEDS_ESCAPE.sub(lambda match: f"_x{ord(match[0]):04X}_", sheet_data)
    sheet_xml = f'<worksheet xmlns="{_SHEET_NAMESPACE}"><sheetData>{sheet_data}</sheetData></worksheet>'
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in _STATIC_PARTS.items():
            archive.writestr(name, text)
        archive.writestr(_SHEET_PART, sheet_xml, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()
