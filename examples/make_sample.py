"""Create a sample feed with three input files in a new folder for trying out the jobs. All data is synthetic."""

from __future__ import annotations

import argparse
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

FEED = {"client": "Acme", "file_type": "billing"}

# Each entry is (rule_name, slot, column_name, parameter).
RULES = [
    ("IsEncoding", None, None, "utf-8"),
    ("IsHeader", None, None, "True"),
    ("IsChaveMD5", None, None, "_c0"),
    ("ColunasObrigatoriasTabela", None, None, "invoice_no"),
    ("IsNull", "_c0", "Nota", None),
    ("IsTipo", "_c1", "Emissão", "Data;dd/MM/yyyy"),
    ("IsTipo", "_c2", "Valor", "Float"),
]

TRANSFORM = """
SELECT Nota AS invoice_no,
       try_to_date(`Emissão`, 'dd/MM/yyyy') AS issue_date,
       try_cast(translate(Valor, ',.', '.') AS DECIMAL(18, 2)) AS amount
FROM viewdelta
"""

FILES = {
    "clean.csv": "Nota;Emissão;Valor\n1;03/02/2025;1.250,00\n2;04/02/2025;80,50\n".encode(),
    "bad cells.csv": "Valor;Nota;Emissão\nR$ 10;3;31/02/2025\n5,00;3;05/02/2025\n".encode(
        "cp1252"
    ),
    "cut off.csv": "Nota;Emissão;Valor\n4;06/02/2025;7,00\n5;06/".encode(),
}


def make_sample(folder: Path) -> None:
    true_flag = pa.scalar(1, pa.int32())
    rule_columns = ("rule_name", "slot", "column_name", "parameter")
    tables = {
        "feeds": [{"feed_id": 1, **FEED, "active": true_flag}],
        "feed_rules": [
            {
                "rule_id": rule_id,
                **FEED,
                **dict(zip(rule_columns, rule)),
                "required": true_flag,
            }
            for rule_id, rule in enumerate(RULES, 1)
        ],
        "load_settings": [
            {
                "setting_id": 1,
                **FEED,
                "transform_sql": TRANSFORM,
                "target_table": "invoices",
            }
        ],
        "import_queue": [
            {
                "upload_id": upload_id,
                **FEED,
                "stored_name": name,
                "status": "NaoIniciado",
                "active": true_flag,
            }
            for upload_id, name in enumerate(FILES, 1)
        ],
    }
    (folder / "tables").mkdir(parents=True)
    for name, rows in tables.items():
        pq.write_table(
            pa.Table.from_pylist(rows), folder / "tables" / f"{name}.parquet"
        )
    (folder / "landing").mkdir()
    for upload_id, content in enumerate(FILES.values(), 1):
        (folder / "landing" / f"{upload_id}.csv").write_bytes(content)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("folder", type=Path)
    make_sample(parser.parse_args().folder)
