"""Queries that report on validation findings and duplicate keys in the billing rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkintake.catalog.model import with_feed_settings
from sparkintake.operators import keys, reports
from sparkintake.operators.digest import compose_messages, digest, build_workbook_notes
from sparkintake.operators.quality import monthly_quality
from sparkintake.operators.rules import find_violations
from sparkintake.plans.notification import save_workbooks
from sparkintake.plans.validation import validate_rows, save_manifest
from sparkintake.queries.export import Export


def violation_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count violations by upload, column and rule."""
    return reports.count_findings(Export(spark, folder).findings())


def violation_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group findings by column and invalid value, listing every line that contains the value."""
    return reports.group_findings(Export(spark, folder).findings())


def violation_line_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Collapse findings into ranges of consecutive lines, so an entirely invalid column produces a single row."""
    return reports.compute_line_ranges(Export(spark, folder).findings())


def violation_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first five invalid values per check and the first five duplicate keys, truncated for messages."""
    export = Export(spark, folder)
    rows_df, feeds = export.rows(), export.feeds()
    duplicates_df = keys.find_duplicate_key_rows(keys.with_key(rows_df, feeds))
    return reports.sample_findings(
        find_violations(rows_df, feeds, export.rulebook), duplicates_df
    ).drop("column_name")


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return each key that is duplicated within an upload, with its first line number and row count."""
    export = Export(spark, folder)
    return keys.find_duplicate_keys(keys.with_key(export.rows(), export.feeds())).drop(
        "key_cells"
    )


def duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return every row whose key is duplicated within its upload, including the first occurrence."""
    export = Export(spark, folder)
    duplicates_df = keys.find_duplicate_key_rows(
        keys.with_key(export.rows(), export.feeds())
    )
    return duplicates_df.select(
        "upload_id",
        "line_no",
        "key_value",
        "n_rows",
        "customer_name",
        "product_code",
        "amount",
    )


def file_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each upload's pass/fail verdict, with a violation count for every failed check."""
    export = Export(spark, folder)
    rows_df, feeds = export.rows(), export.feeds()
    duplicate_keys_df = keys.find_duplicate_keys(keys.with_key(rows_df, feeds))
    return digest(
        export.having_rows(),
        find_violations(rows_df, feeds, export.rulebook),
        duplicate_keys_df,
    )


def sender_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Build the subject and HTML body of the email that tells each upload's sender the verdict and what to fix."""
    export = Export(spark, folder)
    rows_df = export.rows()
    feeds = export.feeds()
    report_folder = export.new_reports()
    saved_reports = validate_rows(rows_df, feeds, export.rulebook, report_folder)
    workbooks_df = save_workbooks(
        saved_reports.by_kind, with_feed_settings(export.queue, feeds), report_folder
    )
    samples_df = reports.sample_findings(
        saved_reports.detail,
        keys.find_duplicate_key_rows(keys.with_key(rows_df, feeds)),
    )
    digests_df = digest(
        export.having_rows(), saved_reports.detail, saved_reports.duplicate_keys
    )
    return compose_messages(
        digests_df, samples_df, feeds, build_workbook_notes(workbooks_df)
    )


def feed_quality_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Return each feed's invalid row rate and most frequent violation code by month."""
    export = Export(spark, folder)
    return monthly_quality(export.having_rows(), export.findings())


def report_export(spark: SparkSession, folder: str) -> DataFrame:
    """Save the detail, grouped and duplicate-key reports under the run timestamp and return a per-upload manifest."""
    export = Export(spark, folder)
    report_folder = export.new_reports()
    saved_reports = validate_rows(
        export.rows(), export.feeds(), export.rulebook, report_folder
    )
    return save_manifest(export.having_rows(), saved_reports, report_folder)


def report_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Write each upload's reports as workbooks for its sender, and list the files written."""
    export = Export(spark, folder)
    feeds = export.feeds()
    report_folder = export.new_reports()
    saved_reports = validate_rows(export.rows(), feeds, export.rulebook, report_folder)
    return save_workbooks(
        saved_reports.by_kind, with_feed_settings(export.queue, feeds), report_folder
    )
