"""Sender notifications: per-upload report workbooks and an outbox of messages."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkintake.catalog.model import Feed
from sparkintake.operators.digest import compose_messages, build_workbook_notes
from sparkintake.operators.reports import sample_from_reports
from sparkintake.operators.skew import skew_safe_join, slice_id
from sparkintake.operators.structure import build_structure_hints
from sparkintake.sinks.report_folder import ReportFolder
from sparkintake.sinks.workbook_files import to_workbooks

# The columns of each report that are shown to senders, mapped to their workbook headers.
WORKBOOK_HEADINGS = {
    "detail": {
        "line_no": "Line",
        "column_name": "Column",
        "code": "Problem",
        "value": "Value",
    },
    "grouped": {
        "first_line": "First line",
        "column_name": "Column",
        "code": "Problem",
        "n_rows": "Rows",
        "lines": "Lines",
        "value": "Value",
    },
    "duplicate_keys": {
        "first_line": "First line",
        "n_rows": "Rows",
        "key_value": "Key",
    },
}
_DYNAMIC_COLUMNS = {"duplicate_keys": ("key_names", "key_cells")}


def save_workbooks(
    reports: Mapping[str, DataFrame], uploads: DataFrame, report_folder: ReportFolder
) -> DataFrame:
    """Write each upload's reports as workbooks, then save and return an index of the workbooks by ``report``.

    ``uploads`` must include the ``with_feed_settings`` columns, so duplicate keys appear under the feed's column names.
    """
    # Key each chunk of a large group by its own first line, so the chunks are distributed across workbooks.
    chunk_first_line = F.substring_index("lines", ",", 1).cast("bigint")
    reports = {
        **reports,
        "grouped": reports["grouped"].withColumn("first_line", chunk_first_line),
    }
    key_names = uploads.selectExpr("upload_id", "key_columns.name AS key_names")
    salt = slice_id(uploads.sparkSession, "first_line")
    reports["duplicate_keys"] = skew_safe_join(
        reports["duplicate_keys"], key_names, slices=salt
    )

    def export_report(report_type: str) -> DataFrame:
        location = report_folder.claim(
            reports[report_type].sparkSession, f"{report_type}_xlsx"
        )
        workbooks = to_workbooks(
            reports[report_type],
            WORKBOOK_HEADINGS[report_type],
            location,
            _DYNAMIC_COLUMNS.get(report_type),
        )
        return workbooks.select(
            "upload_id",
            F.lit(report_type).alias("report"),
            "first_line",
            "n_entries",
            "location",
        )

    return report_folder.save(
        "workbooks", reduce(DataFrame.union, map(export_report, WORKBOOK_HEADINGS))
    )


def save_outbox(
    files: DataFrame,
    digests: DataFrame,
    reports: Mapping[str, DataFrame],
    feeds: Sequence[Feed],
    report_folder: ReportFolder,
) -> DataFrame:
    """Save one message per file for a mail service to send. Attachments are listed in the ``workbooks`` report."""
    notes = build_structure_hints(files).union(
        build_workbook_notes(save_workbooks(reports, files, report_folder))
    )
    samples = sample_from_reports(reports["grouped"], reports["duplicate_keys"])
    return report_folder.save(
        "outbox", compose_messages(digests, samples, feeds, notes)
    )
