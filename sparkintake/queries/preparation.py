"""Queries for the transformation steps between validation and loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparkintake.functions.values import truncate_to_seconds
from sparkintake.operators import prepare, transform
from sparkintake.queries.export import Export
from sparkintake.vocabulary import BILLING_COLUMNS, FEED_KEY

# Output schema of the billing transforms.
_TRANSFORMED_BILLING_SCHEMA = (
    "invoice_no string, item_no int, issue_date date, customer_name string, tax_id string, person_type string,"
    " product_code string, quantity int, amount decimal(18,2), channel string"
)

# A whole-file transform: duplicate invoice lines are deduplicated, keeping the last occurrence in the file.
# Ranks use counts per amount in buckets of 100,000 cents, so the file-wide window only sees one row per bucket.
INVOICE_TOTALS = """
WITH latest AS (
    SELECT invoice_no, max_by(product_code, Linha) AS product_code, max_by(amount, Linha) AS amount, count(*) AS n_sent
    FROM viewdelta
    GROUP BY invoice_no, item_no
),
invoices AS (
    SELECT invoice_no, count(*) AS n_items, count(DISTINCT product_code) AS n_products, sum(amount) AS total_amount,
           sum(n_sent) AS n_sent
    FROM latest
    GROUP BY invoice_no
),
amounts AS (
    SELECT total_amount, floor(total_amount / 1000) AS slice, count(*) AS n, sum(n_sent) AS n_sent
    FROM invoices
    GROUP BY total_amount
),
slices AS (
    SELECT slice, sum(sum(n)) OVER (ORDER BY slice DESC NULLS LAST) - sum(n) AS n_above,
           sum(sum(n_sent)) OVER () AS n_file_rows
    FROM amounts
    GROUP BY slice
),
ranks AS (
    SELECT total_amount, n_file_rows,
           1 + n_above + sum(n) OVER (PARTITION BY amounts.slice ORDER BY total_amount DESC) - n AS amount_rank
    FROM amounts JOIN slices ON amounts.slice <=> slices.slice
)
SELECT invoice_no, n_items, n_products, invoices.total_amount, amount_rank, n_file_rows
FROM invoices JOIN ranks ON invoices.total_amount <=> ranks.total_amount
"""


def restore_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return each billing row as a JSON record with its feed's original column names, as seen by the transform."""
    export = Export(spark, folder)
    return prepare.to_json_records(export.rows(), export.feeds())


def sql_transform(spark: SparkSession, folder: str) -> DataFrame:
    """Apply each feed's stored SQL to its billing rows. Failed feeds and uploads are written to a report."""
    export = Export(spark, folder)
    schema = StructType.fromDDL(_TRANSFORMED_BILLING_SCHEMA)
    branches, rejected_feeds_df = transform.plan_branches(
        spark, export.feeds(with_loads=True)
    )
    transformed_df, failures_df = transform.transform_all(
        export.rows(), branches, schema
    )
    _report_failures(export, failures_df, rejected_feeds_df)
    return transformed_df.select("upload_id", *schema.names)


def whole_file_transform(
    spark: SparkSession, folder: str, query: str = INVOICE_TOTALS
) -> DataFrame:
    """Run a single-file query on each upload separately. The default query totals and ranks invoices."""
    export = Export(spark, folder)
    typed_df = prepare.cast_billing_rows(export.rows(), export.run).withColumnRenamed(
        "source_file", "stored_name"
    )
    result_df, failures_df = transform.transform_each_file(
        typed_df, query, [c for c in typed_df.columns if c in BILLING_COLUMNS]
    )
    _report_failures(export, failures_df)
    return result_df.drop("source_line", "client", "source_file")


def empty_to_null(spark: SparkSession, folder: str) -> DataFrame:
    """Return the transformed billing rows as they are stored, with empty strings converted to null."""
    return prepare.blank_to_null(sql_transform(spark, folder))


def audit_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Add the source file and load time to every billing row, and convert empty strings to null."""
    export = Export(spark, folder)
    rows_df = export.rows(how="left")
    selected_df = rows_df.selectExpr(
        "upload_id", "line_no", *BILLING_COLUMNS, "stored_name AS source_file"
    )
    return prepare.with_audit_columns(selected_df, export.run)


def normalize_load_time(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize posting and load times for the warehouse: truncated to seconds, and null if unparseable."""
    export = Export(spark, folder)
    posted_df = export["billing_rows"].select(
        "upload_id",
        "line_no",
        truncate_to_seconds(F.col("posted_at")).alias("posted_at"),
    )
    return prepare.with_load_time(posted_df, export.run)


def target_columns_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find uploads that cannot be loaded because their transform output is missing a mandatory column."""
    return _find_mandatory_column_errors(Export(spark, folder), are_absent=True).select(
        "upload_id", "column_name", "n_rows"
    )


def target_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Find uploads that cannot be loaded because a mandatory column is blank in at least one transformed row."""
    return _find_mandatory_column_errors(Export(spark, folder), are_absent=False).drop(
        "is_absent"
    )


def _find_mandatory_column_errors(export: Export, are_absent: bool) -> DataFrame:
    """Find mandatory columns that are missing (if ``are_absent``) or that contain blanks (otherwise).

    Only branches that can produce the requested type of error need to be transformed.
    """

    def needs_check(branch: transform.Branch) -> bool:
        mandatory_columns = (name for feed in branch.feeds for name in feed.mandatory)
        return any(
            (name not in branch.transform.columns) == are_absent
            for name in mandatory_columns
        )

    feeds_to_check = [feed for feed in export.feeds(with_loads=True) if feed.mandatory]
    all_branches, rejected_feeds_df = transform.plan_branches(
        export.spark, feeds_to_check
    )
    branches = list(filter(needs_check, all_branches))
    transformed_df, failures_df = transform.transform_all(export.rows(), branches)
    _report_failures(export, failures_df, rejected_feeds_df)
    checked_df = prepare.check_mandatory(
        export.having_rows().join(failures_df, "upload_id", "left_anti"),
        transformed_df,
        branches,
    )
    return checked_df.selectExpr("upload_id", "inline(faults)", "n_rows").where(
        F.col("is_absent") == are_absent
    )


def _report_failures(
    export: Export, failures_df: DataFrame, rejected_feeds_df: DataFrame | None = None
) -> None:
    """Save each failed upload with its feed and reason. Feeds whose query fails analysis have a null ``upload_id``."""
    report_df = failures_df.join(export.queue, "upload_id").select(
        *FEED_KEY, "upload_id", "reason"
    )
    report_df = (
        report_df
        if rejected_feeds_df is None
        else report_df.unionByName(rejected_feeds_df, allowMissingColumns=True)
    )
    export.new_reports().save("failed_transforms", report_df)
