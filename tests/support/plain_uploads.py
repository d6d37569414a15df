"""An export as plain Python objects, one per upload, each read, checked and transformed by itself."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from functools import cache, cached_property

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from sparkintake.vocabulary import BILLING_COLUMNS
from tests.support import plain_values


def parse_slot(text: str | None) -> int | None:
    return int(text[2:]) if re.fullmatch("_c[0-9]+", text or "") else None


@dataclass
class ParsedFile:
    """A file as read: its header, if any, and its other lines by number."""

    width: int
    header: list | None
    lines: dict[int, list]

    @cached_property
    def rows(self) -> dict[int, list]:
        return {
            line_no: cells
            for line_no, cells in self.lines.items()
            if len(cells) == self.width
        }

    @property
    def n_ragged(self) -> int:
        return len(self.lines) - len(self.rows)

    def column(self, position: int) -> list:
        return [cells[position] for cells in self.rows.values()]


def parse_file(
    content: bytes, is_workbook: bool, has_header: bool
) -> ParsedFile | None:
    if is_workbook:
        table = plain_values.read_first_sheet(content)
        return (
            ParsedFile(len(table[0]), table[0], dict(enumerate(table[1:], 1)))
            if table
            else None
        )
    lines = dict(
        enumerate(
            (
                plain_values.parse_records(line)[0]
                for line in plain_values.decode(content)[1]
            ),
            1,
        )
    )
    return (
        ParsedFile(len(lines[1]), lines.pop(1) if has_header else None, lines)
        if lines
        else None
    )


@dataclass
class Upload:
    id: int
    entry: dict
    rules: list[dict]
    load: dict
    catalog: dict | None
    content: bytes | None
    split_rows: dict[int, list]

    @property
    def feed(self) -> tuple:
        return self.entry["client"], self.entry["file_type"]

    @property
    def is_csv(self) -> bool:
        return self.entry["stored_name"].endswith((".csv", ".CSV"))

    @property
    def is_workbook(self) -> bool:
        return self.entry["stored_name"].endswith(".xlsx")

    @property
    def is_accepted(self) -> bool:
        return self.is_csv or self.is_workbook

    def setting(self, name: str) -> str | None:
        return next(
            (
                rule["parameter"] or None
                for rule in self.rules
                if rule["rule_name"] == name
            ),
            None,
        )

    def listed(self, name: str, separator: str) -> list[str]:
        return (
            list(dict.fromkeys(self.setting(name).split(separator)))
            if self.setting(name)
            else []
        )

    @cached_property
    def layout(self) -> dict[int, str]:
        named = [
            rule
            for rule in self.rules
            if parse_slot(rule["slot"]) is not None and rule["column_name"] is not None
        ]
        return {
            parse_slot(rule["slot"]): rule["column_name"] for rule in reversed(named)
        }

    @cached_property
    def grid(self) -> ParsedFile | None:
        if self.content is None:
            return ParsedFile(len(BILLING_COLUMNS), None, self.split_rows)
        has_header = self.setting("IsHeader") != "False"
        return (
            parse_file(self.content, self.is_workbook, has_header)
            if self.is_accepted
            else None
        )

    @cached_property
    def catalog_grid(self) -> ParsedFile | None:
        is_read = self.catalog and self.is_accepted
        return (
            parse_file(self.content, self.is_workbook, self.catalog["has_header"] == 1)
            if is_read
            else None
        )

    @cached_property
    def sent(self) -> dict[int, int]:
        header = self.grid.header
        if header is None:
            return {slot: slot for slot in range(self.grid.width)}
        return {
            slot: header.index(name)
            for slot, name in self.layout.items()
            if name in header
        }

    @property
    def has_wrong_encoding(self) -> bool:
        declared = self.setting("IsEncoding")
        return bool(self.is_csv and declared) and plain_values.decode(self.content)[
            0
        ] not in ("ascii", declared)

    @cached_property
    def findings(self) -> list[tuple[int, dict, str | None, str]]:
        placed = [
            (rule, self.sent.get(parse_slot(rule["slot"]))) for rule in self.rules
        ]
        return [
            (line_no, rule, cells[place], code)
            for line_no, cells in self.grid.rows.items()
            for rule, place in placed
            if place is not None
            and (
                code := plain_values.get_finding_code(
                    rule, cells[place], self._person_type(cells)
                )
            )
        ]

    def _person_type(self, cells: list[str | None]) -> str | None:
        return cells[self.sent[29]] if 29 in self.sent else None

    @property
    def unsent_key(self) -> list[str]:
        return [
            entry
            for entry in self.listed("IsChaveMD5", ", ")
            if parse_slot(entry) not in self.sent
        ]

    @property
    def n_repeated_keys(self) -> int:
        places = (
            []
            if self.unsent_key
            else [
                self.sent[parse_slot(entry)]
                for entry in self.listed("IsChaveMD5", ", ")
            ]
        )
        return len(count_duplicate_keys(self.grid, places))

    @cached_property
    def transformed(self) -> pa.Table | None:
        """The stored query's result on this upload alone, run in DuckDB; None if it cannot run."""
        columns = {
            name: self.sent[slot]
            for slot, name in self.layout.items()
            if slot in self.sent
        }
        view = {
            name: pa.array(self.grid.column(place), pa.string())
            for name, place in columns.items()
        }
        connection = duckdb.default_connection()
        connection.register(
            "viewdelta",
            pa.table({**view, "Linha": pa.array(list(self.grid.rows), pa.int64())}),
        )
        try:
            result = pa.table(
                connection.sql(
                    (self.load.get("transform_sql") or "?").replace("`", '"')
                )
            )
        except duckdb.Error:
            return None
        return result.select(
            [name for name in result.column_names if name not in ("Linha", "linha_")]
        )

    @property
    def mandatory_blanks(self) -> dict[str, int | None]:
        """The number of blanks in each mandatory column that has any, and None for each absent one."""
        given = self.transformed.to_pydict()
        counts = {
            name: (
                sum(value in (None, "") for value in given[name])
                if name in given
                else None
            )
            for name in self.listed("ColunasObrigatoriasTabela", ",")
        }
        return {name: count for name, count in counts.items() if count != 0}

    @property
    def failed_load_stage(self) -> str | None:
        if not self.load.get("target_table") or self.transformed is None:
            return "transform"
        return "load" if self.mandatory_blanks else None


def count_duplicate_keys(grid: ParsedFile, places: list[int]) -> list[int]:
    counts = Counter(
        tuple(cells[place] for place in places) for cells in grid.rows.values()
    )
    return [count for count in counts.values() if count > 1 and places]


def get_delivered_uploads(export: str) -> list[Upload]:
    return [upload for upload in _load_uploads(export) if upload.content is not None]


def get_pre_split_uploads(export: str) -> list[Upload]:
    return [upload for upload in _load_uploads(export) if upload.split_rows]


def _table(export: str, name: str) -> list[dict]:
    table = pq.read_table(f"{export}/{name}.parquet")
    return table.sort_by(table.column_names[0]).to_pylist()


def _group_by_feed(rows: list[dict]) -> dict[tuple, list[dict]]:
    grouped = defaultdict(list)
    for row in rows:
        grouped[row["client"], row["file_type"]].append(row)
    return grouped


def _load_catalog_layouts(export: str) -> dict[tuple, dict]:
    names = {row["name_id"]: row["name"] for row in _table(export, "catalog_names")}
    types = {
        row["rule_type_id"]: row["rule_name"]
        for row in _table(export, "rule_types")
        if row["active"] == 1
    }
    bindings = [
        {**row, "rule_name": types.get(row["rule_type_id"])}
        for row in _table(export, "layout_rules")
    ]
    layouts = []
    for row in _table(export, "layouts"):
        named = {
            kind: names.get(row[f"{kind}_id"])
            for kind in ("client", "file_type", "extension")
        }
        lists = {
            column: row[column].split(",") if row[column] else []
            for column in ("header", "key_columns")
        }
        if row["active"] == 1 and None not in named.values():
            own = [
                binding
                for binding in bindings
                if binding["layout_id"] == row["layout_id"]
            ]
            layouts.append({**row, **named, **lists, "bindings": own})
    return {
        feed: rivals[0]
        for feed, rivals in _group_by_feed(layouts).items()
        if len(rivals) == 1
    }


@cache
def _load_uploads(export: str) -> list[Upload]:
    rules = _group_by_feed(_table(export, "feed_rules"))
    loads = _group_by_feed(_table(export, "load_settings"))
    layouts = _load_catalog_layouts(export)
    contents = {
        row["upload_id"]: row["content"] for row in _table(export, "delivered_files")
    }
    split_rows = defaultdict(dict)
    for row in _table(export, "billing_rows"):
        split_rows[row["upload_id"]][row["line_no"]] = [
            row[name] for name in BILLING_COLUMNS
        ]

    def upload(entry: dict) -> Upload:
        feed = (entry["client"], entry["file_type"])
        number = entry["upload_id"]
        load = loads[feed][0] if loads[feed] else {}
        return Upload(
            number,
            entry,
            rules[feed],
            load,
            layouts.get(feed),
            contents.get(number),
            split_rows[number],
        )

    return [upload(entry) for entry in _table(export, "import_queue")]
