"""Queries that compare uploads with each other and with the final table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkintake.operators import history
from sparkintake.operators.rules import find_violations
from sparkintake.queries.export import Export
from sparkintake.vocabulary import BILLING_COLUMNS, UPSERT_KEY

_INVOICE_LINE_KEY = ["invoice_no", "item_no"]


def resend_row_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the invoice lines that each re-sent file added, removed or changed."""
    export = Export(spark, folder)
    resend_pairs = history.pair_resent_uploads(export.having_rows())
    return history.row_changes(
        export["billing_rows"], resend_pairs, _INVOICE_LINE_KEY, BILLING_COLUMNS
    )


def resend_fix_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the fixed, remaining and new rule violations for each re-sent file."""
    export = Export(spark, folder)
    resend_pairs = history.pair_resent_uploads(export.having_rows())
    paired_rows = export.rows(export.queue.join(resend_pairs, "upload_id", "left_semi"))
    violations = find_violations(
        paired_rows, export.feeds(), export.rulebook, keep=_INVOICE_LINE_KEY
    )
    return history.fix_report(violations, resend_pairs, _INVOICE_LINE_KEY)


def cross_file_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find pending invoice lines whose key also appears in another pending file or in the final table."""
    export = Export(spark, folder)
    return history.find_key_conflicts(
        export.pending_typed_rows(), export["billing_final"], UPSERT_KEY
    )


def identical_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Find files that are exact duplicates of an earlier delivery from the same feed."""
    export = Export(spark, folder)
    return history.find_duplicate_files(export["delivered_files"], export.queue)


def overlapping_upload_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group uploads that share invoice lines and so must be loaded or reprocessed together, in order."""
    export = Export(spark, folder)
    keyed_rows = export.rows().where("invoice_no <> '' AND item_no <> ''")
    return history.overlap_groups(keyed_rows, export.having_rows(), UPSERT_KEY)
