"""Reader for the first sheet of each workbook in a landing folder.

A workbook is a zip archive and is not splittable, but the format limits a sheet to about a million rows. Files are
distributed across Spark tasks, which emit the non-empty rows; all further processing uses DataFrames.
"""

from __future__ import annotations

import io
import lzma
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from sparkintake.storage import open_in_task

BYTES_PER_BATCH = 4 * 1024 * 1024

# XLSX sheet limits, and the IDs of the built-in date and time number formats.
_MAX_ROWS, _MAX_COLUMNS = 1_048_576, 16_384
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}

# Exceptions a corrupt file can raise. Parsing happens in memory, so none of these indicates a storage failure.
_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    OSError,
    EOFError,
    RuntimeError,
)
_CORRUPT_WORKBOOK_ERRORS = (
    *_ARCHIVE_ERRORS,
    ElementTree.ParseError,
    LookupError,
    ValueError,
    OverflowError,
)

_ROW_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "place": pa.int64(),
        "n_skipped": pa.int64(),
        "cells": pa.list_(pa.string()),
    }
)


def read_sheets(files: DataFrame, folder_uri: str, num_partitions: int) -> DataFrame:
    """Read the non-empty rows of each workbook in ``files``, with its ``file_name`` as their ``source``.

    Each row has its index ``place`` (0 for the header), the count ``n_skipped`` of empty rows directly before it, and
    its ``cells`` up to the last non-empty one. Rows are emitted as they are parsed, so a corrupt file is signalled by
    a final row with a null ``place``.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system = open_in_task(folder_uri)
        buffer = []
        buffer_bytes = 0
        for name in (
            name for batch in batches for name in batch["file_name"].to_pylist()
        ):
            with file_system.open_input_file(name) as file:
                content = file.read()
            for row in _read_rows_or_error_marker(content):
                buffer.append(dict(zip(_ROW_SCHEMA.names, (name, *row))))
                buffer_bytes += sum(len(cell or "") + 8 for cell in row[-1]) + 100
                if buffer_bytes >= BYTES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(buffer, _ROW_SCHEMA)
                    buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, _ROW_SCHEMA)

    file_names_df = (
        files.select("file_name").repartition(num_partitions, "file_name").distinct()
    )
    return file_names_df.mapInArrow(read_partition, from_arrow_schema(_ROW_SCHEMA))


def add_sheet_metadata(
    rows: DataFrame, files: DataFrame, num_partitions: int
) -> DataFrame:
    """Add each workbook's header (``first_row``), ``width`` and ``n_lines``; null if it is corrupt or has no header."""
    sheet_stats = rows.groupBy("source").agg(
        F.expr("count(place) = count(*) AS is_whole"),
        F.expr("max(place) + 1 AS n_lines"),
    )
    # Join the headers in, because aggregating their cells would make Spark sort all rows.
    headers = rows.where("place = 0").join(
        sheet_stats.where("is_whole").hint("shuffle_hash"), "source"
    )
    sheet_metadata = headers.selectExpr(
        "source AS file_name", "n_lines", "cells AS first_row"
    )
    # Force a shuffle hash join: headers compress so well that Spark would underestimate their size and broadcast them.
    return (
        files.repartition(num_partitions, "file_name")
        .join(
            sheet_metadata.repartition(num_partitions, "file_name").hint(
                "shuffle_hash"
            ),
            "file_name",
            "left",
        )
        .withColumn("width", F.array_size("first_row"))
    )


def fill_missing_rows(rows: DataFrame) -> DataFrame:
    """Return all data rows with a ``line_no``, restoring empty rows and padding ``cells`` to the joined ``width``."""
    numbered_df = rows.where("place > 0").withColumn(
        "line_no", F.expr("explode(sequence(place - n_skipped, place))")
    )
    filled_df = numbered_df.withColumn(
        "cells", F.expr("IF(line_no = place, cells, array())")
    )
    return filled_df.withColumn(
        "cells",
        F.expr("concat(cells, array_repeat(string(NULL), width - size(cells)))"),
    )


def _read_rows_or_error_marker(
    content: bytes,
) -> Iterator[tuple[int | None, int, list[str | None]]]:
    try:
        yield from _Workbook(content).rows()
    except _CORRUPT_WORKBOOK_ERRORS:
        yield None, 0, []


class _Workbook:
    def __init__(self, content: bytes):
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        workbook = self._parse("xl/workbook.xml")
        namespace = workbook.tag.removesuffix("workbook")
        self._tag = {name: namespace + name for name in ("row", "v", "t", "rPh")}
        parts = {}
        for relationship in self._parse("xl/_rels/workbook.xml.rels"):
            path = posixpath.normpath(
                posixpath.join("/xl", relationship.attrib["Target"])
            ).lstrip("/")
            parts[relationship.get("Id")] = parts[
                posixpath.basename(relationship.get("Type", ""))
            ] = path
        first_sheet = {
            name.rpartition("}")[2]: value
            for name, value in workbook.findall("{*}sheets/{*}sheet")[0].items()
        }
        self._sheet = parts[first_sheet["id"]]
        self._texts = (
            list(map(self._text, self._parse(parts["sharedStrings"])))
            if "sharedStrings" in parts
            else []
        )
        self._date_styles = (
            _date_styles(self._parse(parts["styles"])) if "styles" in parts else set()
        )
        uses_1904_epoch = any(
            props.get("date1904") in ("1", "true")
            for props in workbook.findall("{*}workbookPr")
        )
        self._day_zero = (
            datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)
        )

    def rows(self) -> Iterator[tuple[int, int, list[str | None]]]:
        """Yield non-empty rows (see ``read_sheets``) truncated to the header width, or nothing if there is no header."""
        non_empty_rows = self._filled_rows()
        prev_row_number, header = next(non_empty_rows, (None, None))
        if prev_row_number != 1:
            return
        width = max(header) + 1
        yield 0, 0, list(map(header.get, range(width)))
        for row_number, cells in non_empty_rows:
            yield row_number - 1, row_number - prev_row_number - 1, list(
                map(cells.get, range(min(max(cells) + 1, width)))
            )
            prev_row_number = row_number

    def _parse(self, part: str) -> ElementTree.Element:
        return ElementTree.fromstring(self._archive.read(part))

    def _filled_rows(self) -> Iterator[tuple[int, dict[int, str]]]:
        prev_row_number, row_tag = 0, self._tag["row"]
        for _, row in ElementTree.iterparse(self._archive.open(self._sheet)):
            if row.tag != row_tag:
                continue
            row_number = int(row.get("r", prev_row_number + 1))
            column_index = -1
            cells = {}
            for cell in row:
                column_index = (
                    _parse_column_index(cell_ref)
                    if (cell_ref := cell.get("r"))
                    else column_index + 1
                )
                if value := self._value(cell):
                    cells[column_index] = value
            if (
                not prev_row_number < row_number <= _MAX_ROWS
                or max(cells, default=0) >= _MAX_COLUMNS
            ):
                raise ValueError("a cell lies outside the sheet")
            prev_row_number = row_number
            row.clear()
            if cells:
                yield row_number, cells

    def _value(self, cell: ElementTree.Element) -> str | None:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            return self._text(cell)
        raw_value = cell.findtext(self._tag["v"])
        if raw_value and cell_type == "s":
            return self._texts[int(raw_value)]
        if (
            raw_value
            and cell_type == "n"
            and int(cell.get("s", 0)) in self._date_styles
        ):
            try:
                return (
                    self._day_zero
                    + timedelta(seconds=(float(raw_value) * 86_400 + 0.5) // 1)
                ).isoformat(sep=" ")
            except (OverflowError, ValueError):
                return raw_value
        return raw_value

    def _text(self, element: ElementTree.Element) -> str:
        """Concatenate a string's rich text runs, excluding phonetic runs."""
        for phonetic_run in element.iter(self._tag["rPh"]):
            phonetic_run.clear()
        return "".join([node.text or "" for node in element.iter(self._tag["t"])])


def _parse_column_index(cell_ref: str) -> int:
    column_number = 0
    for letter in cell_ref.rstrip("0123456789"):
        column_number = column_number * 26 + ord(letter) - ord("A") + 1
    return column_number - 1


def _date_styles(styles: ElementTree.Element) -> set[int]:
    is_date_format = dict.fromkeys(_DATE_FORMAT_IDS, True)
    for custom_format in styles.findall("{*}numFmts/{*}numFmt"):
        without_literals = re.sub(
            r'"[^"]*"|\[[^\]]*\]|[\\_*].', "", custom_format.get("formatCode", "")
        )
        is_date_format[int(custom_format.attrib["numFmtId"])] = bool(
            re.search("[dmyhs]", without_literals, re.IGNORECASE)
        )
    cell_styles = enumerate(styles.findall("{*}cellXfs/{*}xf"))
    return {
        index
        for index, style in cell_styles
        if is_date_format.get(int(style.get("numFmtId", 0)))
    }
