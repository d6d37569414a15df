"""Tests that compare query results and side outputs on a small export with hand-written expected rows."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from sparkintake.queries import control, files, history, jobs, preparation, profiling
from sparkintake.sinks.table import Table
from tests.support.helpers import assert_same_rows, write_export


def timestamp_at(hour: int) -> datetime:
    return datetime(2025, 3, 1, hour)


def make_row(upload_id: int, line_no: int, invoice_no: str, amount: str) -> dict:
    return {
        "upload_id": upload_id,
        "line_no": line_no,
        "invoice_no": invoice_no,
        "item_no": "1",
        "amount": amount,
    }


@pytest.fixture(scope="module")
def tiny(tmp_path_factory) -> str:
    """Write an export where Acme uploads a.csv twice plus two other files, Bolt has invalid SQL and Cork has no load settings."""
    uploads = [
        ("Acme", "a.csv"),
        ("Acme", "a.csv"),
        ("Acme", "b.csv"),
        ("Acme", "c.xlsx"),
        ("Bolt", "a.csv"),
    ]
    promote_sql = """INSERT INTO billing_final (client, invoice_no, amount, source_file, loaded_at)\r
        SELECT 'Acme; Inc', string(int(invoice_no)), amount, source_file, loaded_at FROM billing_finaldiaria;;"""
    return write_export(
        tmp_path_factory.mktemp("tiny"),
        import_queue=[
            (
                upload_id,
                client,
                "billing",
                name,
                None,
                None,
                "Concluido" if upload_id == 1 else "NaoIniciado",
                1,
                timestamp_at(upload_id),
            )
            for upload_id, (client, name) in enumerate([*uploads, ("Cork", "a.csv")], 1)
        ],
        feed_rules=[
            (1, "Acme", "billing", "IsNull", "_c0", "No", None, 1),
            (2, "Acme", "billing", "IsTipo", "_c25", "Sum", "Float", 0),
        ],
        load_settings=[
            (
                1,
                "Acme",
                "billing",
                "SELECT No AS invoice_no, int(Sum) AS amount FROM viewdelta",
                "billing_final",
            ),
            (2, "Bolt", "billing", "SELECT absent FROM viewdelta", "billing_final"),
        ],
        load_scripts=[(1, "TRUNCATE TABLE billing_finaldiaria", promote_sql)],
        billing_rows=[
            *(
                make_row(1, 2, "1", "oops"),
                make_row(1, 3, "2", "5"),
                make_row(2, 2, "1", "7"),
                make_row(2, 3, "3", "8"),
            ),
            *(
                make_row(3, 2, "x", "9"),
                make_row(5, 2, "1", "1"),
                make_row(6, 2, "1", "1"),
            ),
        ],
        billing_final=[
            {
                "client": "Acme",
                "source_file": "b.csv",
                "amount": Decimal(3),
                "loaded_at": timestamp_at(9),
            }
        ],
        delivered_files=[(4, timestamp_at(4), b"made up, and no workbook")],
        status_updates=[
            (1, 1, "Homologando", timestamp_at(1), timestamp_at(1)),
            (2, 1, "Concluido", timestamp_at(3), timestamp_at(3)),
        ],
    )


@pytest.fixture
def saved(spark, tmp_path, monkeypatch):
    """Redirect query outputs to ``tmp_path`` and return a function that finds an output folder by path suffix."""
    monkeypatch.setattr(
        jobs.Export, "new_folder", lambda _, label: str(tmp_path / label)
    )
    return lambda pattern: str(next(tmp_path.glob(f"**/{pattern}")))


def test_gated_load_reports_reasons_for_blocked_uploads(spark, tiny, saved):
    loaded_df = jobs.gated_load(spark, tiny).select(
        "invoice_no", "amount", "source_file"
    )
    assert_same_rows(
        loaded_df, [("1", 7, "a.csv"), ("3", 8, "a.csv"), ("x", 9, "b.csv")]
    )
    assert_same_rows(
        spark.read.parquet(saved("held_back/run=*")),
        [(5, "NO_RULES=1"), (6, "NO_RULES=1")],
    )


def test_failed_feeds_and_uploads_are_reported(spark, tiny, saved):
    assert_same_rows(
        preparation.sql_transform(spark, tiny).select("upload_id", "amount"),
        [(2, 7), (2, 8), (3, 9)],
    )
    failures_df = spark.read.parquet(saved("failed_transforms/run=*"))
    error_classes_df = failures_df.selectExpr(
        "client", "upload_id", "regexp_extract(reason, '([A-Z_]+)')"
    )
    assert_same_rows(
        error_classes_df,
        [("Acme", 1, "CAST_INVALID_INPUT"), ("Bolt", None, "UNRESOLVED_COLUMN")],
    )


def test_unreadable_workbooks_are_listed(spark, tiny, saved):
    assert files.xlsx_scan(spark, tiny).isEmpty()
    assert_same_rows(spark.read.parquet(saved("unreadable/run=*")), [(4, "c.xlsx")])


def test_suggested_rules_are_saved_as_rule_rows(spark, tiny, saved):
    profiling.suggest_rules(spark, tiny)
    rules_df = Table(spark, saved("suggested_rules")).read().where("client = 'Acme'")
    expected = [
        ("_c0", "invoice_no", "Texto1"),
        ("_c2", "item_no", "Inteiro"),
        ("_c25", "amount", "Texto4"),
    ]
    assert_same_rows(
        rules_df.drop("rule_id", "client", "file_type"),
        [("IsTipo", *rule, 1) for rule in expected],
    )


def test_sample_is_saved_with_findings(spark, tiny, saved):
    rates_df = profiling.sampled_violation_rates(spark, tiny).select(
        "client", "n_sampled", "bad_share"
    )
    assert_same_rows(rates_df, [("Acme", 5, 0.2), ("Bolt", 1, 0.0), ("Cork", 1, 0.0)])
    invalid_df = spark.read.parquet(saved("sample/run=*")).where("size(findings) > 0")
    assert_same_rows(
        invalid_df.select("upload_id", "amount", "findings.code"),
        [(1, "oops", ["NOT_DECIMAL"])],
    )


def test_resent_file_is_compared_with_previous_upload(spark, tiny):
    changes_df = history.resend_row_changes(spark, tiny).select(
        "upload_id", "invoice_no", "change"
    )
    assert_same_rows(
        changes_df, [(2, "1", "changed"), (2, "2", "removed"), (2, "3", "added")]
    )
    assert_same_rows(
        history.resend_fix_report(spark, tiny).select("upload_id", "n_fixed", "n_new"),
        [(2, 1, 0)],
    )


def test_stage_durations_and_load_reconciliation(spark, tiny):
    durations_df = control.stage_durations(spark, tiny)
    assert_same_rows(
        durations_df,
        [("Acme", "Homologando", "Concluido", 1, 7200.0, 7200, 7200, 7200)],
    )
    mismatches_df = (
        control.load_reconciliation(spark, tiny)
        .where("verdict <> 'OK'")
        .select("source_file", "verdict")
    )
    assert_same_rows(mismatches_df, [("a.csv", "NOT_LOADED"), ("b.csv", "LEFTOVER")])
