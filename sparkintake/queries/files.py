"""Queries that read delivered files from a landing folder or validate their structure."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sparkintake.catalog.model import Feed
from sparkintake.operators import columns, structure
from sparkintake.operators.history import header_changes
from sparkintake.operators.rules import find_violations
from sparkintake.plans import by_catalog
from sparkintake.queries.export import Export
from sparkintake.sinks.text_copies import write_utf8_copies
from sparkintake.sources.deliveries import (
    CSV,
    WORKBOOK,
    build_expected_files,
    kind_by_extension,
    read_deliveries,
)
from sparkintake.sources.records import assemble_records
from sparkintake.vocabulary import BILLING_COLUMNS

_HAS_HEADER = f"kind = '{WORKBOOK}' OR coalesce(has_header, true)"
_CELL_COLUMNS = ("upload_id", "line_no", "position", "column_name", "value")


def line_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the decoded lines of each CSV file with their physical line numbers."""
    uploads, landing_path = _copy_to_landing(Export(spark, folder), [CSV])
    return (
        read_deliveries(uploads, landing_path, split=False)
        .lines()
        .select("upload_id", "line_no", "text")
    )


def csv_scan_header(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cells of CSV files that have a header, taking column names from the header."""
    export = Export(spark, folder)
    uploads, landing_path = _copy_to_landing(export, [CSV], export.feeds())
    return (
        read_deliveries(uploads.where(_HAS_HEADER), landing_path)
        .named_cells()
        .select(*_CELL_COLUMNS)
    )


def csv_scan_headerless(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cells of headerless CSV files, taking column names from the feed's layout."""
    export = Export(spark, folder)
    uploads, landing_path = _copy_to_landing(export, [CSV], export.feeds())
    return (
        read_deliveries(uploads.where("NOT has_header"), landing_path)
        .named_by_layout()
        .named_cells()
        .select(*_CELL_COLUMNS)
    )


def csv_scan_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """Return the type and value range that schema inference would find for each column of each CSV file."""
    export = Export(spark, folder)
    deliveries = read_deliveries(*_copy_to_landing(export, [CSV], export.feeds()))
    return columns.infer_types(deliveries.files, deliveries.data_cells())


def csv_scan_multiline(spark: SparkSession, folder: str) -> DataFrame:
    """Parse CSV files with multiline quoted cells, write the records, and return a summary of each record."""
    export = Export(spark, folder)
    deliveries = read_deliveries(*_copy_to_landing(export, [CSV]), split=False)
    records = export.new_table("records").append(assemble_records(deliveries.lines()))
    return records.selectExpr(
        "upload_id",
        "record_no",
        "first_line",
        "last_line",
        "size(cells) AS n_cells",
        r"IF(last_line > first_line, get(filter(cells, cell -> contains(cell, '\n')), 0), NULL) AS multiline_cell",
    )


def charset_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Decode each CSV file using its detected encoding and list its non-ASCII characters."""
    uploads, landing_path = _copy_to_landing(Export(spark, folder), [CSV])
    return columns.find_non_ascii_characters(
        read_deliveries(uploads, landing_path, split=False).lines()
    )


def charset_transcode(spark: SparkSession, folder: str) -> DataFrame:
    """Write a UTF-8 copy of each CSV file and return the detected encoding and the copy's size and SHA-256."""
    export = Export(spark, folder)
    deliveries = read_deliveries(*_copy_to_landing(export, [CSV]), split=False)
    copies = write_utf8_copies(
        deliveries.files, deliveries.lines(), export.new_folder("utf8-copies")
    )
    return deliveries.files.select("upload_id", "encoding").join(copies, "upload_id")


def xlsx_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cells of each workbook's first sheet. Unreadable workbooks are listed in a separate report."""
    export = Export(spark, folder)
    deliveries = read_deliveries(*_copy_to_landing(export, [WORKBOOK]))
    export.new_reports().save(
        "unreadable",
        deliveries.files.where("NOT readable").select("upload_id", "stored_name"),
    )
    return deliveries.named_cells().select(*_CELL_COLUMNS)


def conform_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Write the billing files that have a header to a single table, matching columns by name."""
    export = Export(spark, folder)
    uploads, landing_path = _copy_to_landing(export, [CSV, WORKBOOK], export.feeds())
    deliveries = read_deliveries(
        uploads.where("file_type = 'billing'").where(_HAS_HEADER), landing_path
    )
    conformed = columns.conform_to_slots(
        deliveries.matched_by_name().data_rows(), BILLING_COLUMNS
    )
    return export.new_table("conformed").append(conformed)


def conform_by_position(spark: SparkSession, folder: str) -> DataFrame:
    """Write files with their catalog layout's column names where column counts match, and describe all columns."""
    export = Export(spark, folder)
    feeds = export.catalog_feeds()
    deliveries = by_catalog.read_catalog_files(export.queue, feeds, export.land_files())
    by_catalog.write_renamed_rows(deliveries, feeds, export.new_folder("renamed"))
    return columns.name_by_position(deliveries.files, deliveries.data_cells())


def violation_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Union the rule violations from delivered files and pre-parsed rows into one report with source file names."""
    export = Export(spark, folder)
    feeds = export.feeds()
    file_rows = (
        read_deliveries(*_copy_to_landing(export, [CSV, WORKBOOK], feeds))
        .matched_by_name()
        .data_rows()
    )
    file_violations = find_violations(
        file_rows, feeds, export.rulebook, keep=["stored_name"]
    )
    row_violations = find_violations(
        export.rows(), feeds, export.rulebook, keep=["stored_name"]
    )
    return file_violations.union(row_violations).selectExpr(
        "upload_id",
        "stored_name AS source_file",
        "line_no",
        "rule_id",
        "rule_name",
        "column_name",
        "value",
        "code",
    )


def file_format_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each delivered file's extension is supported and matches its catalog layout."""
    export = Export(spark, folder)
    delivered_uploads = export.queue.join(
        export["delivered_files"], "upload_id", "left_semi"
    )
    return structure.check_formats(
        build_expected_files(delivered_uploads, export.catalog_feeds())
    )


def encoding_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each CSV file's detected encoding with its feed's declared encoding."""
    return structure.audit_encodings(_read_file_metadata(Export(spark, folder), [CSV]))


def missing_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Find the layout columns missing from each file's header."""
    return structure.find_missing_columns(
        _read_file_metadata(Export(spark, folder), [CSV, WORKBOOK]).where("has_header")
    )


def key_columns_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find the key columns missing from each file, without which its key cannot be validated."""
    return structure.find_missing_key_columns(
        _read_file_metadata(Export(spark, folder), [CSV, WORKBOOK])
    )


def column_count_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find column count mismatches between each file and its catalog layout, and between each line and its file."""
    export = Export(spark, folder)
    deliveries = read_deliveries(
        *_copy_to_landing(export, [CSV, WORKBOOK], export.catalog_feeds())
    )
    return structure.find_width_mismatches(deliveries.files, deliveries.ragged_lines())


def header_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Find the deliveries that changed a feed's header, with the columns added and removed."""
    return header_changes(_read_file_metadata(Export(spark, folder), [CSV, WORKBOOK]))


def _copy_to_landing(
    export: Export, file_kinds: Sequence[str], feeds: Sequence[Feed] = ()
) -> tuple[DataFrame, str]:
    """Copy files of the given kinds to a landing folder. Return their ``build_expected_files`` result and the path."""
    uploads = export.queue.where(kind_by_extension().isin(*file_kinds))
    return build_expected_files(uploads, feeds), export.land_files(uploads)


def _read_file_metadata(export: Export, file_kinds: Sequence[str]) -> DataFrame:
    return (
        read_deliveries(*_copy_to_landing(export, file_kinds, export.feeds()))
        .matched_by_name()
        .files
    )
