"""Tests for reading files from a landing folder. All corrupt files are synthetic test data."""

from __future__ import annotations

import random
import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from sparkintake.catalog.model import Feed
from sparkintake.operators.columns import conform_to_slots
from sparkintake.operators.skew import SLICE_SETTING
from sparkintake.plans.validation import validate_landing
from sparkintake.sinks import text_copies
from sparkintake.sinks.report_folder import ReportFolder
from sparkintake.sources import deliveries, text_files, workbooks
from sparkintake.sources.records import assemble_records
from sparkintake.sources.tables import SCHEMAS
from tests.support import golden, plain_values
from tests.support.helpers import (
    assert_same_rows,
    create_df,
    plan_of,
    collect_rows,
    saved_frames,
    settings,
)
from tests.support.workbooks import build_workbook_from_xml, build_workbook


def stage_uploads(spark, folder, files: dict[str, bytes]):
    """Write files named ``<upload_id>.<extension>`` to a folder and return the matching import queue."""
    folder.mkdir()
    for name, content in files.items():
        (folder / name).write_bytes(content)
    return create_df(
        spark,
        [(int(name.split(".")[0]), "Acme", "billing", name) for name in files],
        SCHEMAS["import_queue"],
    )


def read(spark, folder, files, split=True):
    return deliveries.read_deliveries(
        deliveries.build_expected_files(stage_uploads(spark, folder, files), []),
        str(folder),
        split,
    )


@pytest.mark.parametrize("block_bytes", [1, 5, 64])
def test_lines_and_utf8_copies_are_independent_of_block_size(
    spark, tmp_path, monkeypatch, block_bytes
):
    rng = random.Random(block_bytes)
    text = "".join(
        rng.choices(["\n", "\r", "\r\n", "ação", "﻿", ";", "x" * 20], k=70)
    ).encode()
    long_files = {
        "1.csv": text,
        "2.csv": b"\xef\xbb\xbf" + text + b"\r",
        "3.csv": text + b"\x80",
    }
    long_files["4.csv"] = b"one long line" * 40
    files = {
        **long_files,
        "5.csv": b"",
        "6.csv": b"\xef\xbb\xbf",
        "7.csv": b"\xef\xbb\xbf\n\xe7",
    }
    monkeypatch.setattr(text_files, "FILES_PER_SCAN", 4)
    with settings(
        spark,
        {
            text_files.BLOCK_SIZE_CONFIG_KEY: str(block_bytes),
            "spark.sql.files.maxPartitionNum": "7",
        },
    ):
        delivered = read(
            spark, tmp_path / "landing [folder] ç+%20*", files, split=False
        )

    assert delivered.blocks.groupBy("upload_id").count().where("count > 4").count() == 3
    lines = {
        int(name[0]): plain_values.decode(content)[1] for name, content in files.items()
    }
    expected = [
        (upload_id, *line)
        for upload_id in lines
        for line in enumerate(lines[upload_id], 1)
    ]
    assert_same_rows(delivered.lines().select("upload_id", "line_no", "text"), expected)

    text_copies.write_utf8_copies(
        delivered.files, delivered.lines(), str(tmp_path / "copies")
    )
    copies = {
        int(path.stem): path.read_bytes().decode().split("\n")[:-1]
        for path in (tmp_path / "copies").iterdir()
    }
    assert copies == lines


@pytest.mark.parametrize("n_files", [40, 160])
def test_file_metadata_partitions_scale_with_file_count(
    spark, tmp_path, monkeypatch, n_files
):
    monkeypatch.setattr("sparkintake.session._MOST_TASK_BYTES", 320 * 1024)
    workbook = build_workbook([["a", "b"], [1, 2]])
    files = dict(
        (f"{n}.csv", b"a;b\n1;2") if n % 4 else (f"{n}.xlsx", workbook)
        for n in range(n_files)
    )
    with settings(
        spark, {"spark.sql.shuffle.partitions": "1"}
    ), saved_frames() as saved_dfs:
        metadata_df = read(spark, tmp_path / "landing", files).files
        partition_counts = re.findall(
            r"hashpartitioning\((?:file_name|upload_id)#\w+, (\d+)\)",
            plan_of(saved_dfs[-1]),
        )

    assert set(map(int, partition_counts)) == {n_files // 10}
    assert (
        max(
            n for _, n in collect_rows(metadata_df.groupBy(F.input_file_name()).count())
        )
        <= 20
    )
    assert_same_rows(
        metadata_df.select("upload_id", "header", "n_lines"),
        [(n, ["a", "b"], 1) for n in range(n_files)],
    )


def test_blocks_get_column_positions_without_sorting_headers_again(spark, tmp_path):
    files = {
        "1.csv": b"c;a\n" + b"3;1\n" * 9,
        "2.xlsx": build_workbook([["b", "a"], [2, 1]]),
        "3.csv": b"",
    }
    queue_df = stage_uploads(spark, tmp_path / "landing", files)
    uploads_df = deliveries.build_expected_files(
        queue_df, [Feed("Acme", "billing", {0: "a", 1: "b", 2: "c"})]
    )
    with settings(
        spark, {text_files.BLOCK_SIZE_CONFIG_KEY: "10"}
    ), saved_frames() as saved_dfs:
        blocks_df = (
            deliveries.read_deliveries(uploads_df, str(tmp_path / "landing"))
            .matched_by_name()
            .blocks
        )

    sort_inputs = re.findall(
        r"\) Sort\b.*\nInput \[\d+\]: (.*)", plan_of(saved_dfs[-1])
    )
    assert sort_inputs and not re.search(r"\b(header|first_row)#", "".join(sort_inputs))
    expected = [
        (1, block, None if block else ["c", "a"], [(0, 1), (2, 0)])
        for block in (0, 10, 20, 30)
    ]
    expected += [(2, 0, ["b", "a"], [(0, 1), (1, 0)]), (3, 0, None, None)]
    assert_same_rows(
        blocks_df.select("upload_id", "block", "header", "positions"), expected
    )


@pytest.mark.parametrize("slice_rows", [1, 2, 1000])
def test_assemble_records_matches_reference_parser(spark, slice_rows):
    rng = random.Random(slice_rows)
    texts = ["".join(chars) for chars in product('a;"\n', repeat=7)]
    texts += [
        "".join(rng.choices(['"', '";"', '""', ";", "\n", "\n", "a"], k=80))
        for _ in range(300)
    ]
    lines = [
        (upload_id, *line)
        for upload_id, text in enumerate(texts)
        for line in enumerate(text.split("\n"), 1)
    ]
    expected = [
        (n, *record)
        for n, text in enumerate(texts)
        for record in enumerate(plain_values.parse_records(text), 1)
    ]
    with settings(spark, {SLICE_SETTING: str(slice_rows)}):
        records_df = assemble_records(
            create_df(spark, lines, "upload_id bigint, line_no bigint, text string")
        )
        assert_same_rows(records_df.select("upload_id", "record_no", "cells"), expected)


def test_every_windows_1252_byte_decodes(spark, tmp_path):
    content = bytes(range(256)) * 2
    lines_df = read(spark, tmp_path / "in", {"1.csv": content}, split=False).lines()
    assert_same_rows(
        lines_df.select("line_no", "text"),
        enumerate(plain_values.decode(content)[1], 1),
    )


def test_invalid_utf8_byte_in_last_block_changes_header_encoding(spark, tmp_path):
    content = "Preço;Nº\r\n".encode() + b"1;2\r\n" * 50
    with settings(spark, {text_files.BLOCK_SIZE_CONFIG_KEY: "16"}):
        delivered = read(
            spark, tmp_path / "in", {"1.csv": content, "2.csv": content + b"\x80;3"}
        )
    metadata_df = delivered.files.select(
        "upload_id", "encoding", "first_invalid_line", "header", "n_lines"
    )
    expected = [
        (1, "utf-8", None, ["Preço", "Nº"], 50),
        (2, "windows-1252", 52, ["PreÃ§o", "NÂº"], 51),
    ]
    assert_same_rows(metadata_df, expected)


def test_files_of_unselected_uploads_are_not_read(spark, tmp_path):
    queue_df = stage_uploads(
        spark,
        tmp_path / "in",
        {f"{upload_id}.csv": b"a\nb" for upload_id in range(1, 6)},
    )
    (tmp_path / "in" / "notes.csv").write_bytes(b"stray")
    uploads_df = deliveries.build_expected_files(
        queue_df.where("upload_id IN (2, 3, 5)"), []
    )
    delivered = deliveries.read_deliveries(uploads_df, str(tmp_path / "in"))
    assert_same_rows(delivered.blocks.select("upload_id"), [(2,), (3,), (5,)])

    (tmp_path / "in" / "3.csv").unlink()
    for filtered in (
        delivered.where("upload_id <> 3"),
        delivered.of(queue_df.where("upload_id <> 3")),
    ):
        assert_same_rows(
            filtered.data_rows().select("upload_id", "line_no"), [(2, 2), (5, 2)]
        )


def test_files_modified_during_read_are_skipped_without_affecting_others(
    spark, tmp_path, monkeypatch
):
    original_save_lines = text_files.save_lines

    def save_lines_with_file_changes(*args):
        (tmp_path / "in" / "1.csv").write_bytes(b"a\nb\nc")
        (tmp_path / "in" / "2.csv").unlink(missing_ok=True)
        lines = original_save_lines(*args)
        (tmp_path / "in" / "3.csv").write_bytes(b"a")
        return lines

    monkeypatch.setattr(text_files, "save_lines", save_lines_with_file_changes)
    delivered = read(
        spark,
        tmp_path / "in",
        {f"{upload_id}.csv": b"a\nb" for upload_id in range(1, 5)},
    )
    assert collect_rows(delivered.files.select("upload_id")) == [(4,)]
    assert collect_rows(delivered.data_rows().select("upload_id", "cells")) == [
        (4, ["b"])
    ]


def test_large_header_is_not_duplicated_across_blocks(spark, tmp_path):
    files = {"1.csv": b"x" * 8_000_000 + b"\ny" * 400_000, "2.csv": b"a\nb"}
    with settings(spark, {text_files.BLOCK_SIZE_CONFIG_KEY: "200k"}):
        delivered = read(spark, tmp_path / "in", files)
    assert delivered.blocks.selectExpr(
        "count(*) > 4", "sum(length(header[0]))"
    ).first() == (True, 8_000_001)
    assert_same_rows(
        delivered.data_rows().groupBy("upload_id").max("line_no"),
        [(1, 400_001), (2, 2)],
    )


def test_header_extraction_avoids_sort_aggregate(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(text_files, "FILES_PER_SCAN", 3)
    files = {f"{n}.csv": f"z{n};y".encode() + b"\na;b" * n for n in range(1, 7)}
    with settings(
        spark, {"spark.sql.files.maxPartitionNum": "1"}
    ), saved_frames() as saved_dfs:
        delivered = read(spark, tmp_path / "in", files)
    assert saved_dfs and not any("SortAggregate" in plan_of(df) for df in saved_dfs)
    expected = [(n, [f"z{n}", "y"], n) for n in range(1, 7)]
    assert_same_rows(delivered.files.select("upload_id", "header", "n_lines"), expected)


def test_bom_is_decoded_as_text_in_windows_1252_file(spark, tmp_path):
    content = '\ufeff"ç;1";b\n'.encode() + b"\x80;2;3"
    delivered = read(spark, tmp_path / "in", {"1.csv": content, "2.csv": content[:-5]})
    assert_same_rows(
        delivered.files.select("header"), [(['ï»¿"Ã§', '1"', "b"],), (["ç;1", "b"],)]
    )
    assert collect_rows(delivered.data_rows().select("cells")) == [(["€", "2", "3"],)]


def test_sparse_sheet_does_not_materialize_empty_rows(spark, tmp_path):
    sheet_xml = '<row r="1"><c r="XFD1"><v>1</v></c></row><row r="1048576"><c r="A1048576"><v>2</v></c></row>'
    delivered = read(
        spark, tmp_path / "in", {"1.xlsx": build_workbook_from_xml(sheet_xml)}
    )
    assert_same_rows(delivered.sheet_rows.selectExpr("size(cells)"), [(16_384,), (1,)])
    assert collect_rows(delivered.files.select("width", "n_lines")) == [
        (16_384, 1_048_575)
    ]


@pytest.mark.parametrize(
    ("layout", "slots"),
    [
        ({0: "a", 1: "b", 2: "a"}, ("1", "2", "1")),
        ({0: "a", 1: "b", 2: "c"}, ("1", "2", "3")),
        ({0: "a", 2: "b", 3: "c"}, ("1", None, "2")),
    ],
)
def test_header_identical_to_layout_is_still_matched_by_name(
    spark, tmp_path, layout, slots
):
    queue_df = stage_uploads(
        spark,
        tmp_path / "in",
        {"1.csv": ";".join(layout.values()).encode() + b"\n1;2;3"},
    )
    uploads_df = deliveries.build_expected_files(
        queue_df, [Feed("Acme", "billing", layout)]
    )
    rows_df = (
        deliveries.read_deliveries(uploads_df, str(tmp_path / "in"))
        .matched_by_name()
        .data_rows()
    )
    assert collect_rows(conform_to_slots(rows_df, ["x", "y", "z"])) == [(1, 2, *slots)]


def test_sheet_row_numbers_are_preserved_across_blocks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(workbooks, "BYTES_PER_BATCH", 300)
    tables = {
        size: [[f"row {row_no}"] for row_no in range(size + 1)] for size in (2, 3, 7)
    }
    delivered = read(
        spark,
        tmp_path / "in",
        {f"{size}.xlsx": build_workbook(table) for size, table in tables.items()},
    )
    expected = [
        (size, *row)
        for size, table in tables.items()
        for row in enumerate(table[1:], 1)
    ]
    assert_same_rows(
        delivered.data_rows().select("upload_id", "line_no", "cells"), expected
    )
    assert_same_rows(
        delivered.files.select("upload_id", "n_lines"), zip(tables, tables)
    )


def test_parses_workbook_cell_types_and_flags_unreadable_files(spark, tmp_path):
    shared_strings_xml = (
        "<si><r><t>Ri</t></r><r><t>ch </t></r><rPh><t>hint</t></rPh></si><si><t/></si>"
    )
    styles_xml = (
        '<numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy"/>'
        '<numFmt numFmtId="165" formatCode="[Red]0 &quot;dias&quot;"/>'
        '</numFmts><cellXfs><xf numFmtId="0"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>'
    )
    sheet_xml = (
        '<row><c t="s"><v>0</v></c><c/><c t="str"><f>A1</f><v>calc</v></c><c t="s"><v>1</v></c></row>'
        '<row r="3"><c r="A3" s="1"><v>1.999999</v></c><c r="C3" s="2"><v>1.50</v></c><c r="AB3"><v>5</v></c></row>'
        '<row r="4"><c r="B4" s="1"><v>1e12</v></c><c t="e"><v>#N/A</v></c></row><row r="9"><c r="A9" s="1"/></row>'
    )
    files = {
        "1.xlsx": build_workbook_from_xml(
            sheet_xml, shared_strings_xml, styles_xml, '<workbookPr date1904="1"/>'
        )
    }
    files["2.xlsx"] = build_workbook_from_xml(
        sheet_xml + "<row>", shared_strings_xml, styles_xml
    )
    files |= {
        "3.xlsx": build_workbook_from_xml(sheet_xml),
        "4.xlsx": b"",
        "5.xlsx": b"a;b\n",
        "6.xlsx": build_workbook([["only header"]]),
    }
    delivered = read(spark, tmp_path / "in", files)

    headers = {1: ["Rich ", None, "calc"], 6: ["only header"]}
    metadata_df = delivered.files.select("upload_id", "readable", "header")
    assert_same_rows(
        metadata_df,
        [
            (upload_id, upload_id in headers, headers.get(upload_id))
            for upload_id in range(1, 7)
        ],
    )
    expected_rows = [
        [None, None, None],
        ["1904-01-03 00:00:00", None, "1.50"],
        [None, "1e12", "#N/A"],
    ]
    assert_same_rows(
        delivered.data_rows().select("line_no", "cells"), enumerate(expected_rows, 1)
    )


def test_corrupt_workbook_does_not_fail_other_files(spark, tmp_path):
    workbook = build_workbook(golden.CSV_ROWS)
    corrupt_files = {
        f"{offset}.xlsx": workbook[:offset] + b"\xff\x0c" + workbook[offset + 2 :]
        for offset in range(1, len(workbook), 3)
    }
    delivered = read(spark, tmp_path / "in", {"0.xlsx": workbook, **corrupt_files})
    assert delivered.files.count() == len(corrupt_files) + 1
    assert_same_rows(
        delivered.files.select("readable", "n_lines").distinct(),
        [(True, 9), (False, None)],
    )


def test_file_variants_produce_same_findings_and_variant_specific_faults(
    spark, tmp_path
):
    def build_csv(column_indices):
        return "".join(
            ";".join([*row, "extra"][index] for index in column_indices) + "\n"
            for row in golden.CSV_ROWS
        ).encode()

    files = {
        "1.csv": golden.CSV_TEXT.encode(),
        "2.csv": golden.CSV_TEXT.replace("\n", "\r\n")
        .replace("Ana", '"A;na"')
        .encode("utf-8-sig"),
        "3.csv": golden.CSV_TEXT.encode("cp1252"),
        "4.csv": build_csv([7, 6, 5, 4, 3, 2, 1, 0]),
        "5.csv": golden.CSV_TEXT.encode() + b"short\n;;;;;;;long\n",
        "6.csv": build_csv([1, 2, 3, 4, 6]),
        "7.xlsx": build_workbook(golden.CSV_ROWS),
        "8.other": golden.CSV_TEXT.encode(),
        "9.csv": golden.CSV_TEXT.splitlines()[0].encode(),
    }
    queue_df = stage_uploads(spark, tmp_path / "in", files)
    reports = ReportFolder(str(tmp_path / "reports"), "stamp")
    validation = validate_landing(
        queue_df, [golden.FEED], golden.RULEBOOK, str(tmp_path / "in"), reports
    )

    expected = [
        (upload_id, *finding)
        for upload_id in range(1, 6)
        for finding in golden.EXPECTED_VIOLATIONS
    ]
    expected += [
        (6, *finding)
        for finding in golden.EXPECTED_VIOLATIONS
        if finding[1] not in ("invoice_no", "amount")
    ]
    # Sheet data rows are numbered from 1, and an empty person type is read as null, which allows either tax ID type.
    expected += [
        (7, line_no - 1, *rest)
        for line_no, *rest in golden.EXPECTED_VIOLATIONS
        if (line_no, rest[0]) != (7, "tax_id")
    ]
    assert_same_rows(
        validation.reports.detail.select("upload_id", "line_no", "column_name", "code"),
        expected,
    )

    expected_faults = [
        (3, "WRONG_ENCODING", None, 1),
        (5, "RAGGED_LINE", None, 2),
        (8, "BAD_EXTENSION", None, 1),
    ]
    expected_faults += [
        (6, "MISSING_COLUMN", "invoice_no", 1),
        (6, "MISSING_COLUMN", "amount", 1),
        (6, "KEY_NOT_SENT", None, 1),
    ]
    assert_same_rows(validation.faults, expected_faults)
    digest_df = spark.read.parquet(reports.locations["digest"])
    assert collect_rows(
        digest_df.where("verdict = 'pass'").select("upload_id", "summary")
    ) == [(9, "")]
    summary = digest_df.where("upload_id = 3").first().summary
    assert summary.startswith("WRONG_ENCODING=1; DUPLICATE_KEY=1; invoice_no:IsNull=1")
