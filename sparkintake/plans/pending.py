"""The main job: validate, report on, transform and load every pending delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkintake.catalog.flat import active_feed_names, read_feeds, validate_feed_rules
from sparkintake.operators.checks import Rulebook
from sparkintake.operators.queue import get_pending_uploads
from sparkintake.plans.loading import final_status, load_uploads
from sparkintake.plans.scripted import Destination, load_with_scripts
from sparkintake.plans.validation import check_ragged_lines, validate_deliveries
from sparkintake.run import Run
from sparkintake.session import run_concurrently
from sparkintake.sinks.report_folder import ReportFolder
from sparkintake.sinks.status_log import record_status, merge_outcomes
from sparkintake.sinks.warehouse import Warehouse
from sparkintake.sources.deliveries import build_expected_files, read_deliveries
from sparkintake.sources.tables import TableSource
from sparkintake.storage import materialize
from sparkintake.vocabulary import DONE, FAILED, FEED_KEY, LOADING, VALIDATING

_PRE_LOAD_FAILED_STAGE = """CASE WHEN bad_settings THEN 'settings'
                                 WHEN kind IS NULL THEN 'format'
                                 WHEN NOT readable OR n_ragged > 0 THEN 'read' END"""


def process_pending(
    tables: TableSource,
    landing: str,
    report_folder: ReportFolder,
    warehouse: Warehouse,
    run: Run,
    rulebook: Rulebook | None = None,
    destination: Destination | None = None,
) -> DataFrame:
    """Validate and load the pending files of all active feeds in one batch, and return each file's outcome.

    Failures are isolated per file and reported in ``failed_stage``: 'settings' (invalid feed rules), 'format'
    (extension), 'read' (unreadable or ragged), 'transform' or 'load' (mandatory columns). Rule violations, duplicate keys
    and a wrong encoding are reported but do not block a load. An upload whose file has not landed yet stays pending.

    The job is idempotent. Finished files are skipped, and files from an interrupted run are resumed without loading
    any row twice. Use ``requeue_failed`` to retry failed files.

    If ``destination`` is given, rows are loaded there by each feed's own scripts instead of into the warehouse tables.
    There is then no way to tell whether an interrupted run promoted its rows, so its uploads stay marked as loading.
    """
    rulebook = rulebook or Rulebook(run.day)
    feeds = read_feeds(tables["feed_rules"], tables["load_settings"])
    status_log = warehouse.status_log

    terminal_statuses = (
        (DONE, FAILED) if destination is None else (LOADING, DONE, FAILED)
    )
    pending = get_pending_uploads(
        merge_outcomes(tables["import_queue"], status_log, terminal_statuses)
    )
    expected_files = build_expected_files(
        pending.join(active_feed_names(tables["feeds"]), FEED_KEY, "left_semi"), feeds
    )
    deliveries = read_deliveries(
        _skip_misconfigured_feeds(expected_files, tables, rulebook), landing
    ).matched_by_name()
    record_status(status_log, deliveries.files, VALIDATING, run)
    files = check_ragged_lines(deliveries, report_folder).withColumn(
        "early_failure", F.expr(_PRE_LOAD_FAILED_STAGE)
    )

    def load_valid_files() -> DataFrame:
        valid_files = files.where("early_failure IS NULL").select(
            "upload_id", *FEED_KEY, "width", "positions"
        )
        valid_files = materialize(valid_files, "sound")
        record_status(status_log, valid_files, LOADING, run)
        rows = deliveries.of(valid_files).data_rows()
        if destination is None:
            return load_uploads(valid_files, rows, feeds, warehouse, run)
        return load_with_scripts(valid_files, rows, feeds, destination, run)

    # Cell and key checks never block a load, so validation and loading can run concurrently.
    validation, load_results = run_concurrently(
        warehouse.spark,
        lambda: validate_deliveries(deliveries, feeds, rulebook, report_folder, files),
        load_valid_files,
    )
    outcomes = report_folder.save(
        "outcomes", _build_outcomes(files, validation.digest, load_results)
    )
    record_status(status_log, outcomes, F.col("status"), run)
    return outcomes


def _build_outcomes(
    files: DataFrame, digest: DataFrame, load_results: DataFrame
) -> DataFrame:
    count_columns = ("n_rows", "n_findings", "n_duplicate_keys")
    return (
        files.join(
            digest.select("upload_id", "n_findings", "n_duplicate_keys"), "upload_id"
        )
        .join(
            load_results.select("upload_id", "failed_stage", "n_loaded", "reason"),
            "upload_id",
            "left",
        )
        .withColumn("failed_stage", F.coalesce("early_failure", "failed_stage"))
        .withColumn("status", final_status())
        .selectExpr(
            "upload_id",
            *FEED_KEY,
            "status",
            "failed_stage",
            *(
                f"IF(early_failure IS NULL, {column}, NULL) AS {column}"
                for column in count_columns
            ),
            "coalesce(n_loaded, 0) AS n_loaded",
            "reason",
        )
    )


def _skip_misconfigured_feeds(
    files: DataFrame, tables: TableSource, rulebook: Rulebook
) -> DataFrame:
    """Flag the files of feeds with invalid settings, and set their ``kind`` to null so they are not read."""
    config_errors = validate_feed_rules(
        tables["feed_rules"], tables["feeds"], dict(rulebook.custom_checks)
    )
    misconfigured_feeds = config_errors.selectExpr(
        *FEED_KEY, "true AS bad_settings"
    ).distinct()
    return files.join(misconfigured_feeds, FEED_KEY, "left").withColumn(
        "kind", F.expr("IF(bad_settings, NULL, kind)")
    )
