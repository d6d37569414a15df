"""Delimited line parsing and other string helpers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = ";"

# Contents of a quoted cell: any text, with embedded quotes escaped by doubling.
QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
QUOTED_CELL = rf'"{QUOTED_TEXT}"(?={SEPARATOR}|\z)'

_MARKUP_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "\r": "&#13;"}


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier, so it can safely contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def is_blank(cell: Column) -> Column:
    """Check whether a cell is null or empty. Values are not trimmed, so whitespace is not blank."""
    return cell.isNull() | (cell == "")


def map_lookup(mapping: Mapping[str | int, str], key: Column) -> Column:
    """Look up ``key`` in a small literal map, returning null if it is missing."""
    return F.try_element_at(
        F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values()))), key
    )


def extension(file_name: Column) -> Column:
    """Return the text after the last dot with its case preserved, or '' if there is no dot."""
    return F.when(
        file_name.contains("."), F.substring_index(file_name, ".", -1)
    ).otherwise("")


def split_cells(line: Column) -> Column:
    """Split a line into cells. Cells fully enclosed in double quotes are unquoted; any other quote is literal.

    Spark's CSV parser is not used because it needs the column count in advance, reads '' as null, and lets an
    unmatched quote, such as an inch mark, consume the following cells.
    """

    def unquote(cell: Column) -> Column:
        content = F.substring(cell, 2, F.length(cell) - 2)
        is_quoted = cell.startswith('"') & cell.rlike(rf'^"{QUOTED_TEXT}"\z')
        return F.when(is_quoted, F.replace(content, F.lit('""'), F.lit('"'))).otherwise(
            cell
        )

    unquoted_cells = F.transform(_split_raw_cells(line), unquote)
    return F.when(line.contains('"'), unquoted_cells).otherwise(
        F.split(line, SEPARATOR)
    )


def _split_raw_cells(line: Column) -> Column:
    cell_pattern = F.lit(f"{SEPARATOR}({QUOTED_CELL}|[^{SEPARATOR}]*+)")
    return F.regexp_extract_all(F.concat(F.lit(SEPARATOR), line), cell_pattern)


def truncate_text(text: Column, max_length: int) -> Column:
    """Truncate text for display, replacing anything beyond ``max_length`` characters with '...'."""
    return F.when(
        F.length(text) > max_length,
        F.concat(F.substring(text, 1, max_length), F.lit("...")),
    ).otherwise(text)


def escape_markup(text: Column) -> Column:
    """Escape text for use in HTML or XML."""
    for character, entity in _MARKUP_ESCAPES.items():
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text
