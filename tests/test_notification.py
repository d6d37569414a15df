"""Tests for sender notifications: report workbook round trips and the outbox."""

from __future__ import annotations

import re
import zipfile
from urllib.parse import urlparse
from xml.etree import ElementTree

from sparkintake.operators.skew import SLICE_SETTING
from sparkintake.plans.validation import validate_landing
from sparkintake.queries import cell_rules_sql, reporting, reporting_sql
from sparkintake.sinks import workbook_files
from sparkintake.sinks.report_folder import ReportFolder
from sparkintake.sources.deliveries import build_expected_files, read_deliveries
from sparkintake.sources.tables import SCHEMAS
from tests.support import golden
from tests.support.helpers import (
    assert_same_rows,
    create_df,
    collect_rows,
    parametrize_query,
    settings,
    query_export,
)


def read_sheet_rows(location: str) -> list[list[str | None]]:
    """Read the rows of a workbook, padding any that are shorter than the first row with None."""
    sheet = ElementTree.fromstring(
        zipfile.ZipFile(urlparse(location).path).read("xl/worksheets/sheet1.xml")
    )
    rows = [[get_cell_text(cell) for cell in row] for row in sheet.findall(".//{*}row")]
    return [row + [None] * (len(rows[0]) - len(row)) for row in rows]


def get_cell_text(cell: ElementTree.Element) -> str | None:
    return (
        re.sub(
            "_x([0-9A-F]{4})_",
            lambda match: chr(int(match[1], 16)),
            "".join(cell.itertext()),
        )
        or None
    )


def as_cell(value: object) -> str | None:
    return None if value in (None, "") else str(value)


@parametrize_query(reporting.report_workbooks)
def test_workbooks_match_report_entries_per_upload(result, export):
    actual = []
    for upload_id, report, first_line, n_entries, location in collect_rows(result):
        _, *entries = read_sheet_rows(location)
        line_numbers = [int(entry[0]) for entry in entries]
        assert (line_numbers[0], len(line_numbers), line_numbers) == (
            first_line,
            n_entries,
            sorted(line_numbers),
        )
        if report == "duplicate_keys":
            entries = [
                [first_line_no, n_rows, key]
                for first_line_no, n_rows, *_, key in entries
            ]
        actual += [(upload_id, report, *entry) for entry in entries]

    report_queries = {
        "detail": ("line_no, column_name, code, value", cell_rules_sql.APPLY_RULESET),
        "grouped": (
            "split(lines, ',')[1], column_name, code, n_rows, lines, value",
            reporting_sql.VIOLATION_GROUPS,
        ),
        "duplicate_keys": (
            "first_line, n_rows, key_value",
            reporting_sql.DUPLICATE_KEYS,
        ),
    }
    expected = [
        (upload_id, report, *map(as_cell, entry))
        for report, (columns, query) in report_queries.items()
        for upload_id, *entry in query_export(
            export, f"SELECT upload_id, {columns} FROM ({query})"
        )
    ]
    assert_same_rows(actual, expected)


def test_special_characters_round_trip_and_large_upload_is_split(
    spark, tmp_path, monkeypatch
):
    texts = [
        "<b>&amp;</b>",
        ' "padded" ',
        "a\r\nb\tc",
        "=SUM(A1)",
        "%s ]]>",
        "ação 🧾",
        None,
    ]
    report_df = create_df(
        spark,
        [(1, *entry) for entry in enumerate(texts)],
        "upload_id bigint, line bigint, text string",
    )
    monkeypatch.setattr(workbook_files, "ROWS_PER_WORKBOOK", 3)
    with settings(spark, {SLICE_SETTING: "5"}):
        files = sorted(
            collect_rows(
                workbook_files.to_workbooks(
                    report_df, {"line": "Nº", "text": "<Text>"}, str(tmp_path)
                )
            )
        )

    assert [(first_line, n_entries) for _, first_line, n_entries, _ in files] == [
        (0, 3),
        (3, 2),
        (5, 2),
    ]
    sheets = [read_sheet_rows(location) for *_, location in files]
    assert [sheet[0] for sheet in sheets] == [["Nº", "<Text>"]] * 3
    assert [text for sheet in sheets for _, text in sheet[1:]] == texts

    queue_df = create_df(
        spark, [(1, "Acme", "billing", "1_0.xlsx")], SCHEMAS["import_queue"]
    )
    deliveries = read_deliveries(
        build_expected_files(
            queue_df.withColumn("file_name", queue_df.stored_name), []
        ),
        str(tmp_path),
    )
    assert_same_rows(
        deliveries.data_rows().select("line_no", "cells"), enumerate(sheets[0][1:], 1)
    )


def test_control_characters_and_literal_escape_sequences_round_trip(spark, tmp_path):
    text = "\x00\x1b _x0041_ _x0042\x01"
    report_df = create_df(
        spark, [(1, 2, text)], "upload_id bigint, line bigint, text string"
    )
    manifest_df = workbook_files.to_workbooks(
        report_df, {"line": "Line", "text": "Text"}, str(tmp_path)
    )
    assert read_sheet_rows(manifest_df.first().location)[1] == ["2", text]


def test_text_over_cell_limit_is_split_across_cells(spark, tmp_path):
    text = "🧾&\n" * 12_000
    report_df = create_df(
        spark, [(1, 2, text)], "upload_id bigint, line bigint, text string"
    )
    manifest_df = workbook_files.to_workbooks(
        report_df, {"line": "Line", "text": "Text"}, str(tmp_path)
    )
    _, (_, *chunks) = read_sheet_rows(manifest_df.first().location)
    assert "".join(chunks) == text
    assert all(len(chunk.encode("utf-16-le")) <= 2 * 32_767 for chunk in chunks)


def test_validation_writes_outbox_message_for_every_file(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    files = {
        "1.csv": golden.CSV_TEXT,
        "2.csv": golden.CSV_TEXT.splitlines()[0],
        "3.other": golden.CSV_TEXT,
    }
    files["4.csv"] = "preço"
    for name, text in files.items():
        (landing_dir / name).write_bytes(
            text.encode("cp1252" if name == "4.csv" else "utf-8")
        )
    queue_df = create_df(
        spark,
        [(int(name[0]), "Acme", "billing", name) for name in files],
        SCHEMAS["import_queue"],
    )
    reports = ReportFolder(str(tmp_path / "reports"), "today", outbox=True)
    validate_landing(
        queue_df, [golden.FEED], golden.RULEBOOK, str(landing_dir), reports
    )

    html = dict(
        collect_rows(
            spark.read.parquet(reports.locations["outbox"]).select("upload_id", "html")
        )
    )
    assert "<td>abc</td><td>3</td><td>4, 9, 10</td>" in html[1]
    assert "<td>DUPLICATE_KEY</td><td>1002</td><td>3</td><td>3, ...</td>" in html[1]
    assert "passed all checks" in html[2]
    assert "BAD_EXTENSION" in html[3] and "The extension is 'other'" in html[3]
    assert (
        "encoded as windows-1252. Save it as utf-8" in html[4]
        and "it lacks: invoice_no." in html[4]
    )
    assert re.search(r"to \d+ characters", html[1]) and re.search(
        r"spelled exactly: \w+, \w+", html[1]
    )
    assert "in the format dd/MM/yyyy." in html[1]

    attachments_df = spark.read.parquet(reports.locations["workbooks"])
    expected = [(1, "detail", 20), (1, "grouped", 17), (1, "duplicate_keys", 1)]
    assert_same_rows(
        attachments_df.select("upload_id", "report", "n_entries"), expected
    )
    locations = dict(collect_rows(attachments_df.select("report", "location")))
    assert all(location in html[1] for location in locations.values())
    header, entry = read_sheet_rows(locations["duplicate_keys"])
    assert (header, entry) == (
        ["First line", "Rows", "invoice_no", "Key"],
        ["3", "3", "1002", "1002"],
    )
