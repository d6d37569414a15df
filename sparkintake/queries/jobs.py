"""End-to-end validation and load jobs that run on an export and write to new scratch folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkintake.operators.prepare import cast_billing_rows
from sparkintake.operators.queue import get_pending_uploads, get_waiting_uploads
from sparkintake.plans import by_catalog, gates
from sparkintake.plans.loading import load_and_record
from sparkintake.plans.pending import process_pending
from sparkintake.plans.validation import validate_landing
from sparkintake.queries.export import Export
from sparkintake.sinks.warehouse import Warehouse
from sparkintake.storage import materialize
from sparkintake.vocabulary import BILLING_COLUMNS, FEED_KEY


def process_pending_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Run the main job: validate, report on, transform and load the pending files of all active feeds."""
    export = Export(spark, folder)
    landing_path = export.land_files(get_pending_uploads(export.queue))
    warehouse = Warehouse(spark, export.new_folder("warehouse"))
    return process_pending(
        export, landing_path, export.new_reports(), warehouse, export.run
    ).drop("reason")


def validate_files(spark: SparkSession, folder: str) -> DataFrame:
    """Validate every delivered file from its raw bytes, write the reports, and return error counts per file."""
    export = Export(spark, folder)
    landing_path = export.land_files()
    reports = export.new_reports()
    return validate_landing(
        export.queue, export.feeds(), export.rulebook, landing_path, reports
    ).problem_counts()


def check_files_by_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each waiting file's structure against the normalised catalog, stopping at its first error."""
    export = Export(spark, folder)
    landing_path = export.land_files(get_waiting_uploads(export.queue))
    return by_catalog.check_waiting_files(
        export.queue, export.catalog_feeds(), landing_path, export.new_reports()
    )


def validate_files_by_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the normalised catalog's cell rules to the delivered files and return every invalid cell."""
    export = Export(spark, folder)
    feeds = export.catalog_feeds(with_rules=True)
    deliveries = by_catalog.read_catalog_files(export.queue, feeds, export.land_files())
    return by_catalog.validate_cells(
        deliveries, feeds, export.rulebook, export.new_reports()
    )


def load_files(spark: SparkSession, folder: str) -> DataFrame:
    """Transform the billing rows per feed, load them into empty target tables, and return each upload's outcome."""
    export = Export(spark, folder)
    uploads = export.having_rows().select(
        "upload_id", *FEED_KEY, "n_rows", F.lit(len(BILLING_COLUMNS)).alias("width")
    )
    warehouse = Warehouse(spark, export.new_folder("warehouse"))
    feeds = export.feeds(with_loads=True)
    outcomes = load_and_record(
        materialize(uploads, "uploads"), export.rows(), feeds, warehouse, export.run
    )
    return outcomes.select(
        "upload_id",
        "client",
        "status",
        "failed_stage",
        "n_rows",
        "n_loaded",
        "total_amount",
    )


def gated_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the pending uploads that pass every check. No rows are loaded from an upload that fails one."""
    export = Export(spark, folder)
    pending = materialize(
        export.having_rows(get_pending_uploads(export.queue)), "pending"
    )
    rows = export.rows(pending)
    reports = export.new_reports()
    valid_rows = gates.filter_valid_uploads(
        pending, rows, export.feeds(), export.rulebook, reports
    )
    return export.new_table("loaded").append(cast_billing_rows(valid_rows, export.run))


def quarantine_bad_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Route each billing row to an accepted table or to a quarantine table with its rejection reasons."""
    export = Export(spark, folder)
    rows = export.rows(how="left")
    routed_rows = gates.quarantine_rows(
        rows,
        BILLING_COLUMNS,
        export.feeds(),
        export.rulebook,
        export.new_folder("divided"),
    )
    return routed_rows.select(
        "upload_id", "line_no", "invoice_no", "destination", "n_findings", "reasons"
    )
