"""A small export of edge-case rows and files. All data, including tax IDs and corrupted text, is synthetic."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from sparkintake.vocabulary import BILLING_COLUMNS
from tests.support.helpers import write_export
from tests.support.workbooks import build_workbook

BOM = b"\xef\xbb\xbf"
START_TIME = datetime(2024, 9, 28, 23, 50)

# Source column names used by the feeds. The second-to-last name is a duplicate.
COLUMN_NAMES = [
    "Nº Nota",
    "Série",
    "Item {n}",
    "Emissão.dia",
    *(f"Col {slot}" for slot in range(4, 28)),
    "Col 27",
    "Pessoa",
]

VALID_ROW = {
    **{
        name: "X" * (slot // 6) + "7" * (slot % 6) + "x"
        for slot, name in enumerate(BILLING_COLUMNS)
    },
    "issue_date": "05/03/2025",
    "posted_at": "2025-03-05 10:00:00",
    "operation": "VENDA",
    "customer_name": "Padaria São João €",
    "tax_id": "11.222.333/0001-81",
    "quantity": "1.200",
    "amount": "1.234,56",
    "person_type": "PJ",
}
EDGE_CASE_CELLS = {
    "invoice_no": ["", None, "01", "1 ", "1|2", "<null>"],
    "item_no": ["", None, "01", "1,9", "x", "2|1"],
    "issue_date": [
        "",
        "01/01/2022",
        "02/01/2022",
        "05/04/2025",
        "06/04/2025",
        "31/02/2024",
        "05/03/24",
        "5/3/2025",
    ],
    "posted_at": [
        None,
        "2025-03-05",
        "2025-03-05T10:00:00",
        "2025-03-05 24:00:00",
        "2024-09-29 03:00:00.75",
    ],
    "operation": ["venda", "30,60", "D'OR", " ", "BRINDE"],
    "customer_name": [
        "",
        None,
        " ",
        "NULL",
        "a\u0301" * 10,
        "\U0001f600" * 18,
        '<b>"A", \\B</b>',
        "y" * 60,
        "a;b",
    ],
    "tax_id": [
        "",
        "111.444.777-35",
        "111.444.777-36",
        "ABCDEFGHIJK",
        "00000000000000",
        "123",
    ],
    "quantity": [
        "12,7",
        "12.50",
        " 12 ",
        "-2147483648",
        "2147483648",
        "1e3",
        ",",
        "-",
        None,
    ],
    "amount": [
        "",
        "1,005",
        "-0,005",
        "1e3",
        "15E-3",
        "NaN",
        ",",
        "12.50",
        "9999999999999999,99",
        "99999999999999999",
    ],
    "remarks": ['forma 8"', "two\nlines", '"', "\\"],
    "person_type": ["PF", "pj", "", None],
}

_TRANSFORM_SELECT = (
    "SELECT Linha, `Nº Nota` AS invoice_no, length(`Item {n}`) AS item_no, `Col 11` AS customer_name,\r\n"
    " CAST(length(`Col 25`) AS decimal(18,2)) AS amount"
)
_CELL_RULES = [
    ("IsNull", 0, None, 0),
    ("IsTipo", 0, "Texto1", 1),
    ("IsTipo", 2, "Inteiro", 1),
    ("IsTipo", 3, "Data;dd/MM/yyyy", 1),
    ("IsTipo", 5, "Data;yyyy-MM-dd HH:mm:ss", 0),
    ("ValoresIn", 6, "VENDA, 30,60, D'OR", 0),
    ("IsTipo", 11, "Texto18", 1),
    ("IsCNPJCliente", 12, None, 1),
    ("IsTipo", 21, "Inteiro", 0),
    ("IsTipo", 25, "Float", 1),
    ("IsTipo", 25, "Float", 1),
]
_INVALID_RULES = [
    ("IsCEP", "_c15", "Col 15", None, 1),
    ("IsNull", "c13", "Col 13", None, 1),
    ("IsNull", "_c30", "Extra", None, 1),
    ("IsTipo", "_c21", "Other name", "inteiro", 1),
    ("IsTipo", "_c3", None, None, 2),
    ("ValoresIn", "_c6", "Col 6", "", None),
]
# Client, encoding, header flag, key columns, mandatory columns, transform SQL and target table of each billing feed.
_FEEDS = [
    (
        "Acme",
        "utf-8",
        "True",
        "_c0, _c2",
        "invoice_no",
        f"{_TRANSFORM_SELECT} FROM viewdelta",
        "billing_final",
    ),
    (
        "Béta",
        "windows-1252",
        "False",
        "_c2, _c0, _c2",
        "amount,amount",
        f"{_TRANSFORM_SELECT}, `Col 16` AS channel, Linha - 1 AS linha_ FROM viewdelta WHERE `Col 6` <> 'BRINDE'",
        "billing_final",
    ),
    (
        "Cara",
        "windows-1252",
        "True",
        "_c0",
        "invoice_no, amount",
        f"WITH v AS ({_TRANSFORM_SELECT} FROM viewdelta) FROM v SELECT *",
        "../x",
    ),
    (
        "Dado",
        "ansi",
        "",
        "_c0, lote, _c30, lote",
        "",
        "SELECT unknown FROM viewdelta",
        "billing_final",
    ),
    (
        "Elo",
        "utf-8",
        "True",
        "_c0, _c2",
        "item_no",
        f"{_TRANSFORM_SELECT} FROM viewdelta",
        "",
    ),
]


def write_edge_case_export(folder: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    files = _files(rng)
    uploads = [(client, "billing", name) for client, name, _ in files]
    uploads[-1] = uploads[-2] = ("Acme", None, "untyped.csv")
    clients = ["Acme"] * 4 + ["Béta", "Béta", "Cara", "Dado", "Elo", "Nobody"]
    uploads += [
        (
            clients[n % 10],
            None if n % 13 == 0 else "billing",
            rng.choice(["a.csv", "a.csv ", f"{n}.csv"]),
        )
        for n in range(40)
    ]
    queue = [
        _generate_queue_row(rng, upload_id, *upload, len(files))
        for upload_id, upload in enumerate(uploads, 1)
    ]
    orphan_upload_id = len(queue) + 1

    billing_rows = [
        {"upload_id": upload_id, "line_no": line_no + line_no // 9, **row}
        for upload_id in range(len(files) + 1, orphan_upload_id + 1)
        for line_no, row in enumerate(
            _generate_rows(rng, rng.choice([1, 3, 25]), rng.choice([0, 0, 0.3])), 2
        )
    ]
    billing_rows += [
        {
            "upload_id": len(files) + 2,
            "line_no": line_no,
            **VALID_ROW,
            "invoice_no": "",
            "order_no": str(line_no),
        }
        for line_no in range(100, 1130)
    ]
    return write_export(
        folder,
        import_queue=queue,
        delivered_files=[
            (upload_id, START_TIME + timedelta(days=rng.randrange(90)), content)
            for upload_id, content in [
                *enumerate((file[2] for file in files), 1),
                (orphan_upload_id + 1, b"a;b\n"),
            ]
        ],
        billing_rows=rng.sample(billing_rows, len(billing_rows)),
        billing_final=_generate_final_rows(rng, queue[len(files) :]),
        status_updates=_generate_status_updates(rng, orphan_upload_id),
        **_build_flat_tables(),
        **_build_catalog_tables(),
    )


def _generate_rows(rng: random.Random, count: int, edge_case_rate: float) -> list[dict]:
    start = rng.randrange(1, 9)
    rows = [
        {
            **VALID_ROW,
            "invoice_no": str(start + n // 20),
            "item_no": str(n % 20 + start),
        }
        for n in range(count)
    ]
    for row in rows:
        row.update(
            {
                name: rng.choice(values)
                for name, values in EDGE_CASE_CELLS.items()
                if rng.random() < edge_case_rate
            }
        )
    return rows + (rows[:2] if edge_case_rate else [])


def _files(rng: random.Random) -> list[tuple[str, str, bytes]]:
    def make_table(
        edge_case_rate: float, header: bool = True, columns=range(30)
    ) -> list[list]:
        rows = [COLUMN_NAMES] * header + [
            list(row.values()) for row in _generate_rows(rng, 12, edge_case_rate)
        ]
        return [[row[column] for column in columns] for row in rows]

    def to_csv(
        rows: list[list], line_sep: str = "\n", keep_newlines: bool = False
    ) -> str:
        def format_cell(cell: str | None) -> str:
            cell = (cell or "") if keep_newlines else (cell or "").replace("\n", " ")
            return (
                '"' + cell.replace('"', '""') + '"'
                if ";" in cell or "\n" in cell or cell == '"'
                else cell
            )

        return line_sep.join(";".join(map(format_cell, row)) for row in rows) + line_sep

    def encode_cp1252(content: str) -> bytes:
        return content.encode("cp1252", "replace")

    clean_csv = to_csv(make_table(0))
    sparse_rows = make_table(0.2)
    sparse_rows[0][7], sparse_rows[3], sparse_rows[4][5], sparse_rows[4][21] = (
        None,
        [],
        datetime(2025, 3, 1, 23, 59, 59, 600_000),
        7,
    )
    return [
        ("Acme", "clean.csv", clean_csv.encode()),
        ("Acme", "again.CSV", clean_csv.encode()),
        ("Acme", "dirty.csv", BOM + to_csv(make_table(0.3), "\r\n").encode()),
        ("Acme", "old mac.v2.csv", to_csv(make_table(0.3), "\r").encode()[:-1]),
        ("Acme", "marked but ansi.csv", BOM + encode_cp1252(clean_csv)),
        (
            "Acme",
            "late bad byte.csv",
            clean_csv.encode() + b";" * 29 + b"\x81\x80\x00\n",
        ),
        (
            "Acme",
            "reordered.csv",
            to_csv(make_table(0.2, columns=[*range(29, -1, -1), 0])).encode(),
        ),
        (
            "Acme",
            "no person.csv",
            to_csv(make_table(0.2, columns=range(1, 29))).encode(),
        ),
        (
            "Acme",
            "no unused.csv",
            to_csv(make_table(0, columns=[0, 2, 11, 25])).encode(),
        ),
        (
            "Acme",
            "breaks.csv",
            to_csv(make_table(0.6), "\r\n", keep_newlines=True).encode() + b"\r\n\r\n",
        ),
        ("Acme", "commas.csv", clean_csv.replace(";", ",").encode()),
        ("Acme", "header only.csv", to_csv([COLUMN_NAMES]).encode()),
        ("Acme", "empty.csv", b""),
        ("Acme", "only a mark.csv", BOM),
        ("Acme", "one line end.csv", b"\n"),
        ("Acme", "book.xlsx", build_workbook(make_table(0))),
        ("Acme", "gaps.xlsx", build_workbook([*sparse_rows, [], [""]])),
        ("Acme", "cut off.xlsx", build_workbook(make_table(0))[:-40]),
        ("Acme", "no header.xlsx", build_workbook([[], ["a"]])),
        ("Acme", "not zipped.gz", clean_csv.encode()),
        ("Acme", "../csv", clean_csv.encode()),
        ("Acme", "mixed case.Csv", to_csv(make_table(0.1)).encode()),
        ("Béta", "clean.csv", encode_cp1252(to_csv(make_table(0, header=False)))),
        (
            "Béta",
            "dirty.csv",
            encode_cp1252(to_csv(make_table(0.3, header=False), "\r\n")),
        ),
        (
            "Béta",
            "narrow.csv",
            encode_cp1252(to_csv(make_table(0.3, header=False, columns=range(2)))),
        ),
        (
            "Béta",
            "marked ascii.csv",
            BOM + to_csv(make_table(0, header=False)).encode("ascii", "replace"),
        ),
        ("Béta", "book.xlsx", build_workbook(make_table(0.3))),
        ("Béta", "plain.txt", encode_cp1252(to_csv(make_table(0.3, header=False)))),
        ("Béta", "utf.TXT", to_csv(make_table(0, header=False)).encode()),
        ("Cara", "clean.csv", encode_cp1252(clean_csv)),
        ("Cara", "book.XLSX", build_workbook(make_table(0))),
        (
            "Cara",
            "book.xlsx",
            build_workbook(make_table(0.3, columns=[1, *range(1, 30)])),
        ),
        ("Dado", "dirty.csv", to_csv(make_table(0.3)).encode()),
        ("Elo", "clean.csv", clean_csv.encode()),
        ("Nobody", "quotes.csv", b'a;"b\n";"\n"x;y\n"open;z\nplain ""\nend";"\n'),
        ("Acme", "untyped.csv", b"a;b\n 1 ;1.5e3\n-2; \n"),
        ("Acme", "untyped.csv", b"a;b\n 1 ;1.5e3\n-2; \n"),
    ]


def _generate_queue_row(
    rng: random.Random,
    upload_id: int,
    client: str,
    file_type: str | None,
    stored_name: str,
    n_files: int,
) -> dict:
    statuses = ["NaoIniciado"] * 5 + [
        "NaFila",
        "Homologando",
        "Processando",
        "Processando",
        "Concluido",
        "Erro",
        None,
    ]
    has_file = upload_id <= n_files
    return {
        "upload_id": upload_id,
        "client": client,
        "file_type": file_type,
        "stored_name": stored_name,
        "original_name": rng.choice([None, "março <1>\n.csv"]),
        "status": "NaoIniciado" if has_file else rng.choice(statuses),
        "active": 1 if has_file else rng.choice([1, 1, 1, 1, 0, None]),
        "uploaded_at": START_TIME + timedelta(days=rng.randrange(6)),
        "job_name": "earlier",
        "last_run_at": rng.choice([None, START_TIME + timedelta(hours=3)]),
    }


def _generate_final_rows(rng: random.Random, uploads: list[dict]) -> list[dict]:
    rows = [
        {
            "client": upload["client"],
            "invoice_no": rng.choice([None, "1", "2", "3", "5", "8"]),
            "item_no": rng.choice([None, 3, 5, 8]),
            "issue_date": date(2025, 3, 5),
            "amount": rng.choice([None, Decimal("-1.05"), Decimal("20.00")]),
            "source_file": rng.choice([upload["stored_name"]] * 5 + ["unknown.csv"]),
            "loaded_at": START_TIME + timedelta(days=rng.choice([0, 3])),
        }
        for upload in uploads
        for _ in range(rng.randrange(6))
    ]
    return rows + rows[::3]


def _generate_status_updates(rng: random.Random, last_upload_id: int) -> list[tuple]:
    updates = []
    for update_id in range(1, 160):
        changed_at = START_TIME + timedelta(
            hours=rng.randrange(6), seconds=rng.choice([0, 0, 0.75, 600.5])
        )
        received_at = changed_at + timedelta(
            seconds=rng.choice([-5, 3600, 3601, 3_000_000])
        )
        status = rng.choice(["Homologando", "Processando", "Concluido", "Erro"])
        upload_id = last_upload_id - rng.choice([1, rng.randrange(40)])
        updates.append(
            (
                update_id,
                upload_id,
                status,
                changed_at,
                received_at,
                "intake",
                rng.choice([None, "poll"]),
            )
        )
    two_hours_before_run = datetime(2025, 3, 6, 7)
    return [
        *updates,
        *updates[::7],
        (200, 1, "Processando", two_hours_before_run, two_hours_before_run),
    ]


def _build_flat_tables() -> dict[str, list[tuple]]:
    rules, load_settings = [], []
    for client, encoding, header, key, mandatory, transform, target in _FEEDS:
        feed_rules = [
            ("IsEncoding", "Encoding", "Encoding", encoding, 0),
            ("IsHeader", "Header", "Header", header, 0),
        ]
        feed_rules += [
            ("IsChaveMD5", None, None, key, 0),
            ("ColunasObrigatoriasTabela", None, None, mandatory, None),
        ]
        feed_rules += [("IsTipo", "_c29", None, "Texto2", 1)]
        feed_rules += [
            (name, f"_c{slot}", COLUMN_NAMES[slot], *rule_args)
            for name, slot, *rule_args in _CELL_RULES
        ]
        feed_rules += [
            ("IsTipo", f"_c{slot}", name, "Texto99999999999", 0)
            for slot, name in enumerate(COLUMN_NAMES)
            if slot != 9
        ]
        feed_rules += [
            ("IsChaveMD5", None, None, "_c1", 0),
            ("IsHeader", None, None, "False", 0),
        ]
        rules += [
            (client, "billing", *rule)
            for rule in feed_rules + (_INVALID_RULES if client == "Dado" else [])
        ]
        load_settings.append((client, "billing", transform, target))
    load_settings += [
        ("Acme", "billing", "SELECT 1 AS one FROM viewdelta", "ignored"),
        ("Fado", "billing", None, None),
    ]
    feeds = [(feed[0], "billing", 1) for feed in _FEEDS] + [
        ("Acme", "billing", 0),
        ("Nobody", "billing", None),
    ]
    tables = {
        "feed_rules": rules,
        "load_settings": load_settings,
        "feeds": feeds + [("Fado", "billing", 1)] * 2,
    }
    return {
        name: [(row_id, *row) for row_id, row in enumerate(rows, 1)][::-1]
        for name, rows in tables.items()
    }


def _build_catalog_tables() -> dict[str, list[tuple]]:
    names = ["Acme", "Béta", "Cara", "Dado", "Elo", "billing", "CSV", "txt", "xlsx"]
    header = ",".join(COLUMN_NAMES)
    rule_types = [
        ("IsNull", 1),
        ("IsTipo", 1),
        ("ValoresIn", 0),
        ("IsCNPJCliente", 1),
        ("IsCEP", 1),
    ]
    type_id_by_name = {name: type_id for type_id, (name, _) in enumerate(rule_types)}
    bindings = [
        (layout_id, type_id_by_name[name], COLUMN_NAMES[slot], parameter, 1 - required)
        for layout_id in (1, 2, 3, 4, None)
        for name, slot, parameter, required in _CELL_RULES[1:]
    ]
    bindings += [(1, 1, "Col 27", "Inteiro", 1), (1, 0, "Unknown", None, 1)]
    bindings += [(1, 4, "Série", None, 1), (1, 0, None, None, 1)]
    return {
        "catalog_names": [(name_id, "any", name) for name_id, name in enumerate(names)],
        "rule_types": [
            (type_id, *rule_type) for type_id, rule_type in enumerate(rule_types)
        ],
        "layout_rules": [
            (binding_id, *binding) for binding_id, binding in enumerate(bindings)
        ],
        "layouts": [
            (1, 0, 5, 6, "UTF-8", 1, header, "Nº Nota,Item {n}", 1),
            (2, 1, 5, 7, "Windows-1252", None, header, "Item {n}", 1),
            (3, 2, 5, 8, "", 0, header, "Nº Nota, Série", 1),
            (4, 3, 5, 6, None, 1, header, None, 1),
            (5, 3, 5, 6, None, 1, header, None, 1),
            (6, 4, 5, 6, None, 1, None, "", 1),
            (7, 0, 5, 99, None, 1, "a", None, 1),
            (8, 0, 5, 6, None, 1, "a", None, None),
        ],
    }
