"""Pure-Python reference implementations of cell parsing, validation rules and file readers."""

from __future__ import annotations

import calendar
import io
import re
import zipfile
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal, localcontext
from xml.etree import ElementTree

_TRIM_CHARS = "".join(map(chr, range(0x21)))


def _number(cell: str) -> str:
    return cell.replace(".", "").strip(_TRIM_CHARS)


def integer_of(cell: str) -> int | None:
    match = re.fullmatch("([+-]?)([0-9]*)(,[0-9]*)?", _number(cell))
    if not match or not (match[2] or match[3]):
        return None
    value = int(f"{match[1]}0{match[2]}")
    return value if -(2**31) <= value < 2**31 else None


def parse_decimal(cell: str) -> Decimal | None:
    match = re.fullmatch("[+-]?([0-9]*),?([0-9]*)([eE][+-]?[0-9]+)?", _number(cell))
    return (
        Decimal(match[0].replace(",", "."))
        if match and (match[1] or match[2])
        else None
    )


def decimal_of(cell: str) -> Decimal | None:
    number = parse_decimal(cell)
    if number is None or number.copy_abs() >= Decimal("9999999999999999.995"):
        return None
    with localcontext(prec=100):
        return number.quantize(Decimal("0.01"), ROUND_HALF_UP)


def _validate_date(year: int, month: int, day: int) -> tuple[int, int, int] | None:
    is_valid = (
        1 <= month <= 12
        and 1 <= day <= calendar.monthrange(2000 + year % 400, month)[1]
    )
    return (year, month, day) if is_valid else None


def day_of_date(cell: str) -> tuple[int, int, int] | None:
    match = re.fullmatch("([0-9]{2})/([0-9]{2})/([0-9]{1,5})", cell)
    return _validate_date(*map(int, match.groups()[::-1])) if match else None


def day_of_timestamp(cell: str) -> tuple[int, int, int] | None:
    if re.sub("[0-9]", "9", cell) != "9999-99-99 99:99:99":
        return None
    year, month, day, hour, minute, second = map(int, re.split("[- :]", cell))
    return (
        _validate_date(year, month, day)
        if hour < 24 and minute < 60 and second < 60
        else None
    )


def get_finding_code(
    rule: dict, cell: str | None, person_type: str | None
) -> str | None:
    name = rule["rule_name"]
    parameter = rule["parameter"] or ""
    if name not in ("IsNull", "IsTipo", "ValoresIn", "IsCNPJCliente"):
        return None
    if not cell:
        return "NULL_VALUE" if name == "IsNull" or rule["required"] == 1 else None
    if name == "ValoresIn":
        return (
            "NOT_IN_DOMAIN" if parameter and cell not in parameter.split(", ") else None
        )
    if name == "IsCNPJCliente":
        valid_length_type_pairs = [(14, "PJ"), (14, None), (11, "PF"), (11, None)]
        return (
            None
            if (sum(char not in "./-" for char in cell), person_type)
            in valid_length_type_pairs
            else "BAD_TAX_ID"
        )
    return _get_type_error_code(parameter, cell) if name == "IsTipo" else None


def _get_type_error_code(parameter: str, cell: str) -> str | None:
    date_parser = {
        "Data;dd/MM/yyyy": day_of_date,
        "Data;yyyy-MM-dd HH:mm:ss": day_of_timestamp,
    }.get(parameter)
    if date_parser:
        parsed_date = date_parser(cell)
        if parsed_date is None:
            return "DATE_FORMAT"
        return (
            "DATE_TOO_OLD"
            if parsed_date <= (2022, 1, 1)
            else "DATE_IN_FUTURE" if parsed_date >= (2025, 4, 6) else None
        )
    if parameter == "Inteiro" and integer_of(cell) is None:
        return "NOT_INTEGER"
    if parameter == "Float" and decimal_of(cell) is None:
        return "NOT_DECIMAL"
    return (
        "TEXT_TOO_LONG"
        if re.fullmatch("Texto[0-9]+", parameter) and len(cell) > int(parameter[5:])
        else None
    )


def is_utf8(content: bytes) -> bool:
    return content.decode(errors="ignore").encode() == content


def decode(content: bytes) -> tuple[str, list[str]]:
    """Return a file's detected encoding and decoded lines."""
    if is_utf8(content):
        encoding = "ascii" if content.isascii() else "utf-8"
        text = content.decode("utf-8-sig")
    else:
        encoding = "windows-1252"
        text = "".join(
            bytes([byte]).decode("cp1252", "ignore") or chr(byte) for byte in content
        )
    lines = text.replace("\r\n", "\n").replace("\r", "\n").split("\n")
    return encoding, lines if lines[-1] else lines[:-1]


def parse_records(text: str) -> list[list[str]]:
    """Parse semicolon-delimited records from text with LF line endings."""
    records, cells, start = [], [], 0
    text += "\n"
    while start < len(text):
        end = _find_quoted_field_end(text, start)
        if end:
            cells.append(text[start + 1 : end - 1].replace('""', '"'))
        else:
            end = next(pos for pos in range(start, len(text)) if text[pos] in ";\n")
            cells.append(text[start:end])
        if text[end] == "\n":
            records.append(cells)
            cells = []
        start = end + 1
    return records


def _find_quoted_field_end(text: str, start: int) -> int | None:
    pos = start + 1
    while text[start] == '"' and pos < len(text):
        if text[pos : pos + 2] == '""':
            pos += 2
        elif text[pos] == '"':
            return pos + 1 if text[pos + 1] in ";\n" else None
        else:
            pos += 1
    return None


def read_first_sheet(content: bytes) -> list[list[str | None]]:
    """Return the header and data rows of a workbook's first sheet, or an empty list if it is unreadable."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return []

    def find_elements(part: str, xpath: str) -> list[ElementTree.Element]:
        return ElementTree.fromstring(
            archive.read("xl/" + part.removeprefix("/xl/"))
        ).findall(xpath)

    rel_id = next(
        value
        for name, value in find_elements("workbook.xml", ".//{*}sheet")[0].items()
        if name.endswith("}id")
    )
    sheet_part = next(
        rel.get("Target")
        for rel in find_elements("_rels/workbook.xml.rels", "*")
        if rel.get("Id") == rel_id
    )
    shared_strings = [
        "".join(item.itertext()) for item in find_elements("sharedStrings.xml", "*")
    ]
    format_ids = [
        style.get("numFmtId") for style in find_elements("styles.xml", "{*}cellXfs/*")
    ]
    cell_values = {}
    for cell in find_elements(sheet_part, ".//{*}c"):
        value = "".join(cell.itertext())
        if cell.get("t") == "s":
            value = shared_strings[int(value)]
        elif format_ids[int(cell.get("s", 0))] != "0":
            value = str(
                datetime(1899, 12, 30)
                + timedelta(seconds=int(Decimal(value) * 86400 + Decimal("0.5")))
            )
        column_letters, row_no = re.fullmatch(
            "([A-Z]+)([0-9]+)", cell.get("r")
        ).groups()
        if value:
            cell_values[
                int(row_no),
                sum(
                    (ord(letter) - 64) * 26**n
                    for n, letter in enumerate(column_letters[::-1])
                ),
            ] = value
    width = max((column for row, column in cell_values if row == 1), default=0)
    height = max(row for row, _ in cell_values) if width else 0
    return [
        [cell_values.get((row + 1, column + 1)) for column in range(width)]
        for row in range(height)
    ]
