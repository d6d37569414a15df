"""Evaluate corrected load settings by running the main job, requeuing failed uploads and running it again."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from sparkintake.operators.queue import get_latest_uploads
from sparkintake.plans.pending import process_pending
from sparkintake.queries.export import Export
from sparkintake.sinks.status_log import requeue_failed
from sparkintake.sinks.warehouse import Warehouse
from sparkintake.vocabulary import FAILED, FEED_KEY, NOT_STARTED


def process_and_retry(export: Export, initial_settings_df: DataFrame) -> DataFrame:
    """Run with ``initial_settings_df``, requeue every failed upload, and rerun with the export's own load settings.

    Return each upload processed by either run, with its first and last outcome and final row count in the target tables.
    """
    landing = export.land_files(
        get_latest_uploads(export.queue).where(
            f"status IN ('{NOT_STARTED}', '{FAILED}')"
        )
    )
    report_folder = export.new_reports()
    warehouse = Warehouse(export.spark, export.new_folder("warehouse"))
    base_tables = {
        name: export[name] for name in ("feeds", "feed_rules", "import_queue")
    }
    first_run_df = process_pending(
        base_tables | {"load_settings": initial_settings_df},
        landing,
        report_folder,
        warehouse,
        export.run,
    )
    requeue_failed(export.queue, warehouse.status_log, export.run)
    retry_df = process_pending(export, landing, report_folder, warehouse, export.run)

    target_tables = map(
        warehouse.table,
        {feed.load.target_table for feed in export.feeds(with_loads=True)} - {None},
    )
    loaded_dfs = (
        table.read().select("upload_id") for table in target_tables if table.exists()
    )
    row_counts_df = (
        reduce(
            DataFrame.union, loaded_dfs, first_run_df.select("upload_id").where("false")
        )
        .groupBy("upload_id")
        .count()
    )
    join_keys = ["upload_id", *FEED_KEY]
    return (
        first_run_df.selectExpr(*join_keys, "struct(status, failed_stage) AS first")
        .join(
            retry_df.selectExpr(*join_keys, "struct(status, failed_stage) AS second"),
            join_keys,
            "full",
        )
        .join(row_counts_df, "upload_id", "left")
        .selectExpr(
            *join_keys,
            "first.status AS first_status",
            "first.failed_stage AS first_failed_stage",
            "int(first IS NOT NULL) + int(second IS NOT NULL) AS n_attempts",
            "coalesce(second, first).status AS status",
            "coalesce(second, first).failed_stage AS failed_stage",
            "coalesce(count, 0) AS n_loaded",
        )
    )
