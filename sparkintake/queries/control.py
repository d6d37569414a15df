"""Queries on the control tables, the import queue and its status log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkintake.catalog import flat, normalised
from sparkintake.operators import queue
from sparkintake.queries.export import Export


def layout_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Return active catalog layouts with their client, file type and extension IDs resolved to names."""
    export = Export(spark, folder)
    return normalised.active_layouts(export["layouts"], export["catalog_names"])


def rule_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the active catalog rules for each active layout."""
    export = Export(spark, folder)
    return normalised.active_bindings(
        export["layout_rules"], export["rule_types"], export["layouts"]
    )


def active_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Return each active feed with its transform, target table and staging table."""
    export = Export(spark, folder)
    return flat.with_load_settings(export["feeds"], export["load_settings"])


def rule_settings_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find configuration errors in the flat rules before they are applied to any file."""
    export = Export(spark, folder)
    return flat.validate_feed_rules(export["feed_rules"], export["feeds"])


def latest_pending_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest billing upload per client and file name, if it is active and not started."""
    pending = queue.filter_by_feed(
        queue.get_pending_uploads(Export(spark, folder).queue), file_type="billing"
    )
    return pending.select(
        "upload_id", "client", "stored_name", "original_name", "folder", "uploaded_at"
    )


def queued_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return all billing uploads that are queued or not started."""
    waiting = queue.filter_by_feed(
        queue.get_waiting_uploads(Export(spark, folder).queue), file_type="billing"
    )
    return waiting.select(
        "upload_id", "client", "stored_name", "status", "active", "uploaded_at"
    )


def file_status(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the status log into the queue, write it, and return each upload's current status and last run."""
    export = Export(spark, folder)
    updated = export.new_table("import_queue").overwrite(
        queue.apply_updates(export.queue, export["status_updates"])
    )
    return updated.select(
        "upload_id",
        "status",
        "job_name",
        "trigger_name",
        "workspace",
        "last_run_at",
        "applied",
    )


def stage_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute duration statistics per client and status transition."""
    export = Export(spark, folder)
    return queue.compute_status_durations(export["status_updates"], export.queue)


def stuck_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Find uploads that have been validating or loading for over two hours. Polling will not retry these."""
    export = Export(spark, folder)
    return queue.find_stuck_uploads(
        export["status_updates"], export.queue, export.run.local_time
    )


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each billing file's queue status with its rows in the final table."""
    export = Export(spark, folder)
    return queue.reconcile_loads(
        queue.filter_by_feed(export.queue, file_type="billing"), export["billing_final"]
    )
