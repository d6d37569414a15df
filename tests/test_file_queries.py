"""Compare queries over delivered files with a plain Python reference that reads and validates each file separately."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

from sparkintake.queries import control_sql, files, jobs, streams
from sparkintake.queries.export_sql import PENDING, with_ctes
from tests.support import plain_values
from tests.support.helpers import assert_same_rows, parametrize_query, query_export
from tests.support.plain_uploads import (
    Upload,
    get_pre_split_uploads,
    get_delivered_uploads,
    parse_file,
    count_duplicate_keys,
    parse_slot,
)


def decode_csv_uploads(export):
    return [
        (upload, *plain_values.decode(upload.content))
        for upload in get_delivered_uploads(export)
        if upload.is_csv
    ]


def get_readable_uploads(export):
    return [upload for upload in get_delivered_uploads(export) if upload.grid]


def flatten_cells(uploads):
    return [
        (
            u.id,
            line_no,
            position,
            u.grid.header[position] if u.grid.header else u.layout.get(position),
            value,
        )
        for u in uploads
        for line_no, cells in u.grid.rows.items()
        for position, value in enumerate(cells)
    ]


@parametrize_query(files.line_numbers)
def test_line_numbers(result, export):
    expected = [
        (u.id, *line)
        for u, _, lines in decode_csv_uploads(export)
        for line in enumerate(lines, 1)
    ]
    assert_same_rows(result, expected)


@parametrize_query(files.csv_scan_header)
def test_csv_scan_header(result, export):
    expected = flatten_cells(
        u for u in get_readable_uploads(export) if u.is_csv and u.grid.header
    )
    assert_same_rows(result, expected)


@parametrize_query(files.csv_scan_headerless)
def test_csv_scan_headerless(result, export):
    expected = flatten_cells(
        u for u in get_readable_uploads(export) if not u.grid.header
    )
    assert_same_rows(result, expected)


@parametrize_query(files.xlsx_scan)
def test_xlsx_scan(result, export):
    assert_same_rows(
        result, flatten_cells(u for u in get_readable_uploads(export) if u.is_workbook)
    )


@parametrize_query(files.csv_scan_inferred)
def test_csv_scan_inferred(result, export):
    def profile_column(cells):
        values = [cell.strip(" ") for cell in cells if cell]
        patterns = {
            "bigint": "[+-]?[0-9]{1,18}",
            "double": r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?",
        }
        for data_type, pattern in patterns.items():
            if values and all(re.fullmatch(pattern, value) for value in values):
                return (
                    data_type,
                    len(values),
                    min(map(float, values)),
                    max(map(float, values)),
                )
        return "string", len(values), None, None

    expected = [
        (
            u.id,
            position,
            u.grid.header and u.grid.header[position],
            *profile_column(u.grid.column(position)),
        )
        for u in get_readable_uploads(export)
        for position in range(u.grid.width)
        if u.is_csv
    ]
    assert_same_rows(result, expected)


@parametrize_query(files.csv_scan_multiline)
def test_csv_scan_multiline(result, export):
    expected = []
    for upload, _, lines in decode_csv_uploads(export):
        end = 0
        for record_no, cells in enumerate(
            plain_values.parse_records("\n".join(lines)) if lines else [], 1
        ):
            start = end + 1
            end = end + 1 + "".join(cells).count("\n")
            expected.append(
                (
                    upload.id,
                    record_no,
                    start,
                    end,
                    len(cells),
                    next((c for c in cells if "\n" in c), None),
                )
            )
    assert_same_rows(result, expected)


@parametrize_query(files.charset_scan)
def test_charset_scan(result, export):
    expected = [
        (
            u.id,
            encoding,
            char,
            count,
            next(line_no for line_no, line in enumerate(lines, 1) if char in line),
        )
        for u, encoding, lines in decode_csv_uploads(export)
        for char, count in Counter("".join(lines)).items()
        if not char.isascii()
    ]
    assert_same_rows(result, expected)


@parametrize_query(files.charset_transcode)
def test_charset_transcode(result, export):
    expected = []
    for upload, encoding, lines in decode_csv_uploads(export):
        utf8_bytes = "".join(f"{line}\n" for line in lines).encode()
        expected.append(
            (
                upload.id,
                encoding,
                len(lines),
                len(utf8_bytes),
                hashlib.sha256(utf8_bytes).hexdigest(),
            )
        )
    assert_same_rows(result, expected)


@parametrize_query(files.conform_by_name)
def test_conform_by_name(result, export):
    expected = [
        (
            u.id,
            line_no,
            *(cells[u.sent[slot]] if slot in u.sent else None for slot in range(30)),
        )
        for u in get_readable_uploads(export)
        if u.grid.header and u.entry["file_type"] == "billing"
        for line_no, cells in u.grid.rows.items()
    ]
    assert_same_rows(result, expected)


@parametrize_query(files.conform_by_position)
def test_conform_by_position(result, export):
    expected = []
    for upload in (u for u in get_delivered_uploads(export) if u.catalog_grid):
        grid = upload.catalog_grid
        is_renamed = grid.width == len(upload.catalog["header"])
        names = (
            upload.catalog["header"]
            if is_renamed
            else grid.header or [f"_c{n}" for n in range(grid.width)]
        )
        for position, name in enumerate(names):
            non_empty = [cell for cell in grid.column(position) if cell]
            expected.append(
                (
                    upload.id,
                    position,
                    name,
                    is_renamed,
                    len(non_empty),
                    non_empty[0] if non_empty else None,
                )
            )
    assert_same_rows(result, expected)


@parametrize_query(files.violation_detail)
def test_violation_detail(result, export):
    expected = [
        (
            u.id,
            u.entry["stored_name"],
            line_no,
            rule["rule_id"],
            rule["rule_name"],
            rule["column_name"],
            value,
            code,
        )
        for u in get_readable_uploads(export) + get_pre_split_uploads(export)
        for line_no, rule, value, code in u.findings
    ]
    assert_same_rows(result, expected)


@parametrize_query(files.encoding_audit)
def test_encoding_audit(result, export):
    expected = [
        (
            u.id,
            encoding,
            u.content.startswith(b"\xef\xbb\xbf"),
            u.setting("IsEncoding"),
            u.has_wrong_encoding,
            next(
                (
                    n
                    for n, line in enumerate(u.content.splitlines(), 1)
                    if not plain_values.is_utf8(line)
                ),
                None,
            ),
        )
        for u, encoding, _ in decode_csv_uploads(export)
    ]
    assert_same_rows(result, expected)


@parametrize_query(files.missing_columns)
def test_missing_columns(result, export):
    expected = [
        (u.id, f"_c{slot}", name)
        for u in get_readable_uploads(export)
        for slot, name in u.layout.items()
        if u.grid.header and name not in u.grid.header
    ]
    assert_same_rows(result, expected)


@parametrize_query(files.key_columns_check)
def test_key_columns_check(result, export):
    expected = [
        (
            u.id,
            ", ".join(u.layout.get(parse_slot(entry), entry) for entry in u.unsent_key),
            len(u.unsent_key),
        )
        for u in get_readable_uploads(export)
        if u.unsent_key
    ]
    assert_same_rows(result, expected)


@parametrize_query(files.column_count_check)
def test_column_count_check(result, export):
    expected = []
    for u in get_readable_uploads(export):
        if u.catalog and len(u.catalog["header"]) != u.grid.width:
            expected.append(
                (u.id, 1, "COLUMN_COUNT", len(u.catalog["header"]), u.grid.width)
            )
        ragged = u.grid.lines.keys() - u.grid.rows.keys()
        expected += [
            (u.id, line_no, "RAGGED_LINE", u.grid.width, len(u.grid.lines[line_no]))
            for line_no in ragged
        ]
    assert_same_rows(result, expected)


@parametrize_query(files.header_drift)
def test_header_drift(result, export):
    expected, latest_by_feed = [], {}
    for upload in (u for u in get_readable_uploads(export) if u.grid.header):
        names = [name or "" for name in upload.grid.header]
        prev_id, prev_names = latest_by_feed.get(upload.feed, (None, names))
        if names != prev_names:
            added, removed = (
                "; ".join(sorted(set(a) - set(b)))
                for a, b in ((names, prev_names), (prev_names, names))
            )
            expected.append(
                (
                    upload.id,
                    prev_id,
                    *upload.feed,
                    added,
                    removed,
                    set(names) == set(prev_names),
                )
            )
        latest_by_feed[upload.feed] = upload.id, names
    assert_same_rows(result, expected)


@parametrize_query(jobs.validate_files)
def test_validate_files(result, export):
    def count_errors(u: Upload) -> dict:
        if not u.grid:
            return {("UNREADABLE" if u.is_accepted else "BAD_EXTENSION", None): 1}
        counts = Counter((code, rule["column_name"]) for _, rule, _, code in u.findings)
        counts.update(
            ("MISSING_COLUMN", name)
            for slot, name in u.layout.items()
            if slot not in u.sent
        )
        counts["WRONG_ENCODING", None] = int(u.has_wrong_encoding)
        counts["RAGGED_LINE", None] = u.grid.n_ragged
        counts["KEY_NOT_SENT", None] = len(u.unsent_key)
        counts["DUPLICATE_KEY", None] = u.n_repeated_keys
        return +counts or {("OK", None): 0}

    expected = [
        (u.id, *error, n)
        for u in get_delivered_uploads(export)
        for error, n in count_errors(u).items()
    ]
    assert_same_rows(result, expected)


@parametrize_query(jobs.process_pending_deliveries)
def test_process_pending_deliveries(result, export):
    pending_ids = {
        row[0]
        for row in query_export(
            export, with_ctes(PENDING) + "SELECT upload_id FROM pending"
        )
    }
    active_feeds = set(
        query_export(export, "SELECT client, file_type FROM feeds WHERE active = 1")
    )
    invalid_feeds = {
        row[:2] for row in query_export(export, control_sql.RULE_SETTINGS_CHECK)
    }

    def get_expected_outcome(u: Upload) -> tuple:
        early_failures = {
            "settings": u.feed in invalid_feeds,
            "format": not u.is_accepted,
            "read": not u.grid or u.grid.n_ragged,
        }
        if any(early_failures.values()):
            return (
                "Erro",
                next(stage for stage, failed in early_failures.items() if failed),
                None,
                None,
                None,
                0,
            )
        stage = u.failed_load_stage
        counts = (len(u.grid.rows), len(u.findings), u.n_repeated_keys)
        return (
            ("Erro", stage, *counts, 0)
            if stage
            else ("Concluido", None, *counts, len(u.transformed))
        )

    expected = [
        (u.id, *u.feed, *get_expected_outcome(u))
        for u in get_delivered_uploads(export)
        if u.id in pending_ids and u.feed in active_feeds
    ]
    assert_same_rows(result, expected)


@parametrize_query(jobs.check_files_by_catalog)
def test_check_files_by_catalog(result, export):
    def get_expected_outcome(u: Upload) -> tuple:
        layout, name = u.catalog, u.entry["stored_name"]
        extension = name.rpartition(".")[2].lower() if "." in name else ""
        if not layout or extension != layout["extension"].lower():
            return "BAD_EXTENSION" if layout else "NO_LAYOUT", None, None
        grid = parse_file(u.content, extension == "xlsx", layout["has_header"] == 1)
        if not grid:
            return "UNREADABLE", None, None
        declared_encoding = extension != "xlsx" and (layout["encoding"] or "").lower()
        failures = {
            "WRONG_ENCODING": declared_encoding
            and plain_values.decode(u.content)[0] not in ("ascii", declared_encoding),
            "COLUMN_COUNT": grid.width != len(layout["header"]) or grid.n_ragged,
            "MISSING_COLUMN": grid.header and set(layout["header"]) - set(grid.header),
            "KEY_NOT_SENT": set(layout["key_columns"]) - set(layout["header"]),
        }
        if any(failures.values()):
            return next(code for code, failed in failures.items() if failed), None, None
        n_duplicates = sum(
            count_duplicate_keys(
                grid, [layout["header"].index(name) for name in layout["key_columns"]]
            )
        )
        return "DUPLICATE_KEY" if n_duplicates else "OK", len(grid.rows), n_duplicates

    queued_uploads = [
        u
        for u in get_delivered_uploads(export)
        if u.entry["status"] in ("NaoIniciado", "NaFila")
    ]
    expected = [
        (u.id, u.catalog and u.catalog["layout_id"], *get_expected_outcome(u))
        for u in queued_uploads
    ]
    assert_same_rows(result, expected)


@parametrize_query(jobs.validate_files_by_catalog)
def test_validate_files_by_catalog(result, export):
    expected = []
    for u in get_delivered_uploads(export):
        if u.catalog_grid and u.catalog_grid.width == len(names := u.catalog["header"]):
            for rule in (
                binding
                for binding in u.catalog["bindings"]
                if binding["column_name"] in names
            ):
                for line_no, cells in u.catalog_grid.rows.items():
                    value = cells[names.index(rule["column_name"])]
                    if code := plain_values.get_finding_code(
                        rule, value, cells[29] if len(cells) > 29 else None
                    ):
                        expected.append(
                            (
                                u.id,
                                line_no,
                                rule["binding_id"],
                                rule["column_name"],
                                value,
                                code,
                            )
                        )
    assert_same_rows(result, expected)


@parametrize_query(streams.incremental_ingest)
def test_incremental_ingest(result, export):
    def get_expected_outcome(u: Upload) -> tuple:
        if not u.grid:
            return (
                "UNREADABLE" if u.is_accepted else "BAD_EXTENSION",
                None,
                None,
                None,
                None,
            )
        return (
            "READ",
            len(u.grid.rows),
            u.grid.n_ragged,
            len(u.findings),
            len({finding[0] for finding in u.findings}),
        )

    assert_same_rows(
        result,
        [(u.id, *get_expected_outcome(u)) for u in get_delivered_uploads(export)],
    )
