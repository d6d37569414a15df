"""A hand-written billing file with known violations. All names and tax IDs are synthetic."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sparkintake.catalog.model import Feed, KeyColumn, Rule
from sparkintake.operators.checks import Rulebook
from tests.support.helpers import create_df

CSV_TEXT = """\
invoice_no;customer_name;person_type;tax_id;quantity;amount;issue_date
1001;Padaria São João;PJ;12.345.678/0001-90;1.200;1.234,56;05/03/2025
1002;Ana;PF;123.456.789-01;12,7;12.50;02/01/2022
1002;;PF;12.345.678/0001-90;abc;R$ 10;01/01/2022
1003;Distribuidora Horizonte Azul;pj;12.345.678/0001-90;3.000.000.000;;2025-03-05
1004; ;PF;ABCDEFGHIJK;;1e3;06/04/2025
;Bia;;123.456.789-01;-5;0,005;05/03/25
1005;Caio;PJ;;7;10;31/02/2025
1006;Dora;PF;123.456.789-01;abc;10;05/04/2025
1002;Eva;PF;123.456.789-01;abc;10;
"""
CSV_ROWS = [line.split(";") for line in CSV_TEXT.splitlines()]

# The rule name, parameter and required flag of each column.
CHECKS = [
    ("IsNull", None, True),
    ("IsTipo", "Texto20", True),
    ("ValoresIn", "PF, PJ", False),
    ("IsCNPJCliente", None, True),
    ("IsTipo", "Inteiro", False),
    ("IsTipo", "Float", True),
    ("IsTipo", "Data;dd/MM/yyyy", True),
]
FEED = Feed(
    "Acme",
    "billing",
    layout=dict(enumerate(CSV_ROWS[0])),
    rules=[
        Rule(slot, name, slot, CSV_ROWS[0][slot], *rest)
        for slot, (name, *rest) in enumerate(CHECKS)
    ],
    key=[KeyColumn(0, "invoice_no")],
    encoding="utf-8",
)
RULEBOOK = Rulebook(date(2025, 3, 6), person_type_slot=2)

EXPECTED_VIOLATIONS = [
    (4, "customer_name", "NULL_VALUE"),
    (4, "tax_id", "BAD_TAX_ID"),
    (4, "quantity", "NOT_INTEGER"),
    (4, "amount", "NOT_DECIMAL"),
    (4, "issue_date", "DATE_TOO_OLD"),
    (5, "customer_name", "TEXT_TOO_LONG"),
    (5, "person_type", "NOT_IN_DOMAIN"),
    (5, "tax_id", "BAD_TAX_ID"),
    (5, "quantity", "NOT_INTEGER"),
    (5, "amount", "NULL_VALUE"),
    (5, "issue_date", "DATE_FORMAT"),
    (6, "issue_date", "DATE_IN_FUTURE"),
    (7, "invoice_no", "NULL_VALUE"),
    (7, "tax_id", "BAD_TAX_ID"),
    (7, "issue_date", "DATE_TOO_OLD"),
    (8, "tax_id", "NULL_VALUE"),
    (8, "issue_date", "DATE_FORMAT"),
    (9, "quantity", "NOT_INTEGER"),
    (10, "quantity", "NOT_INTEGER"),
    (10, "issue_date", "NULL_VALUE"),
]


def split_rows(spark: SparkSession) -> DataFrame:
    slot_schema = ", ".join(f"_c{slot} string" for slot in FEED.layout)
    rows = [
        (1, line_no, FEED.client, FEED.file_type, *cells)
        for line_no, cells in enumerate(CSV_ROWS[1:], 2)
    ]
    return create_df(
        spark,
        rows,
        f"upload_id bigint, line_no bigint, client string, file_type string, {slot_schema}",
    )
