"""Validate deliveries against the flat rules and save the reports."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkintake.catalog.model import Feed
from sparkintake.functions.text import map_lookup
from sparkintake.operators import structure
from sparkintake.operators.checks import Rulebook
from sparkintake.operators.digest import digest
from sparkintake.operators.keys import DUPLICATE_KEY, find_duplicate_keys, with_key
from sparkintake.operators.reports import group_findings
from sparkintake.operators.rules import find_violations
from sparkintake.plans.notification import save_outbox
from sparkintake.session import run_concurrently
from sparkintake.sinks.report_folder import ReportFolder
from sparkintake.sources.deliveries import (
    Deliveries,
    build_expected_files,
    read_deliveries,
)
from sparkintake.storage import materialize


@dataclass(frozen=True)
class RowReports:
    """Saved row-level validation reports. Each field is named after its report's folder."""

    detail: DataFrame
    grouped: DataFrame
    duplicate_keys: DataFrame

    @property
    def by_kind(self) -> dict[str, DataFrame]:
        return {
            "detail": self.detail,
            "grouped": self.grouped,
            "duplicate_keys": self.duplicate_keys,
        }


@dataclass(frozen=True)
class ValidationResult:
    """File validation results. ``files`` holds the row counts and ``faults`` holds the structural errors."""

    files: DataFrame
    faults: DataFrame
    reports: RowReports
    digest: DataFrame

    def problem_counts(self) -> DataFrame:
        """Count errors by upload, code and column name. A file with no errors gets one row with code OK."""
        files_with_duplicates = self.digest.where("n_duplicate_keys > 0")
        valid_files = self.digest.where("verdict = 'pass'")
        return (
            self.reports.detail.groupBy("upload_id", "code", "column_name")
            .agg(F.count("*").alias("n"))
            .union(self.faults)
            .union(
                files_with_duplicates.selectExpr(
                    "upload_id", f"'{DUPLICATE_KEY}'", "NULL", "n_duplicate_keys"
                )
            )
            .union(
                valid_files.selectExpr("upload_id", f"'{structure.OK}'", "NULL", "0")
            )
        )


def validate_rows(
    rows: DataFrame,
    feeds: Sequence[Feed],
    config: Rulebook,
    report_folder: ReportFolder,
) -> RowReports:
    """Validate the cells and keys of feed rows and save the three reports. Rules run only once, for the detail report."""

    def save_cell_reports() -> tuple[DataFrame, DataFrame]:
        detail = report_folder.save("detail", find_violations(rows, feeds, config))
        return detail, report_folder.save("grouped", group_findings(detail))

    (detail, grouped), duplicate_keys = run_concurrently(
        rows.sparkSession,
        save_cell_reports,
        lambda: report_folder.save(
            "duplicate_keys", find_duplicate_keys(with_key(rows, feeds))
        ),
    )
    return RowReports(detail, grouped, duplicate_keys)


def save_manifest(
    uploads: DataFrame, reports: RowReports, report_folder: ReportFolder
) -> DataFrame:
    """Save the location and entry count of each upload's reports. The duplicate key report is omitted when empty."""
    # A group that spans several chunks counts as one entry.
    reports_by_type = {
        **reports.by_kind,
        "grouped": reports.grouped.where("chunk_no = 1"),
    }
    entries = [
        report.selectExpr("upload_id", f"'{report_type}' AS report", "1 AS n")
        for report_type, report in reports_by_type.items()
    ]
    default_entries = uploads.selectExpr(
        "upload_id", "explode(array('detail', 'grouped')) AS report", "0 AS n"
    )
    manifest = (
        reduce(DataFrame.union, entries, default_entries)
        .groupBy("upload_id", "report", F.lit(report_folder.stamp).alias("run_stamp"))
        .agg(F.sum("n").alias("n_entries"))
        .withColumn("location", map_lookup(report_folder.locations, F.col("report")))
    )
    return report_folder.save("manifest", manifest)


def check_ragged_lines(
    deliveries: Deliveries, report_folder: ReportFolder
) -> DataFrame:
    """Save the ragged lines report, and return the files with the counts added by ``with_row_counts``."""
    ragged_lines = deliveries.ragged_lines().select(
        "upload_id", "line_no", "width", "n_cells"
    )
    return structure.with_row_counts(
        deliveries.files, report_folder.save("ragged_lines", ragged_lines)
    )


def validate_deliveries(
    deliveries: Deliveries,
    feeds: Sequence[Feed],
    config: Rulebook,
    report_folder: ReportFolder,
    files_with_counts: DataFrame | None = None,
) -> ValidationResult:
    """Validate the structure, keys and cells of ``matched_by_name`` deliveries, and save all reports and a digest.

    If ``check_ragged_lines`` has already been run, pass its result as ``files_with_counts``.
    """

    def check_structure() -> tuple[DataFrame, DataFrame]:
        files = (
            check_ragged_lines(deliveries, report_folder)
            if files_with_counts is None
            else files_with_counts
        )
        return files, materialize(structure.count_structure_errors(files), "faults")

    reports, (files, structure_errors) = run_concurrently(
        deliveries.blocks.sparkSession,
        lambda: validate_rows(deliveries.data_rows(), feeds, config, report_folder),
        check_structure,
    )
    digests = report_folder.save(
        "digest",
        digest(
            deliveries.files, reports.detail, reports.duplicate_keys, structure_errors
        ),
    )
    if report_folder.outbox:
        save_outbox(files, digests, reports.by_kind, feeds, report_folder)
    return ValidationResult(files, structure_errors, reports, digests)


def validate_landing(
    queue: DataFrame,
    feeds: Sequence[Feed],
    config: Rulebook,
    landing_dir: str,
    report_folder: ReportFolder,
) -> ValidationResult:
    """Validate every upload in ``queue`` that has a file in ``landing_dir``, without loading any data."""
    deliveries = read_deliveries(
        build_expected_files(queue, feeds), landing_dir
    ).matched_by_name()
    return validate_deliveries(deliveries, feeds, config, report_folder)
