"""Read uploaded files from a landing folder, handling mixed formats, encodings and headers.

Each file is read and parsed once into a materialized table of rows. A second, small table holds per-block file metadata
and supplies each row's line number and feed. All validations, reports and loads derive from these two tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkintake.catalog.model import Feed, with_feed_settings
from sparkintake.functions.text import extension, map_lookup
from sparkintake.operators.skew import with_join_hint, skew_safe_join
from sparkintake.session import run_concurrently, compute_task_count
from sparkintake.sources import landing, text_files, workbooks
from sparkintake.storage import Folder, materialize

CSV = "csv"
WORKBOOK = "workbook"
_IS_CSV = f"kind = '{CSV}'"
_IS_WORKBOOK = f"kind = '{WORKBOOK}'"

# Maps each supported extension (case-sensitive) to its file format.
KIND_BY_EXTENSION = {"csv": CSV, "CSV": CSV, "xlsx": WORKBOOK}

# Approximate per-byte cost of reading zipped XML relative to plain text.
_WORKBOOK_COST_FACTOR = 10

# Sort memory for one file's layout and header. On-disk size is a poor estimate, since most files repeat the same values.
_METADATA_BYTES = 32 * 1024

# Maps each layout slot to the index of its first occurrence in the header. Null means that slots map by position, as in
# the common case where the header matches the layout exactly and has no duplicate names.
_HEADER_POSITIONS = """
    CASE WHEN header IS NULL THEN NULL
         WHEN header = layout.name AND array_max(layout.slot) < size(array_distinct(header)) THEN NULL
         ELSE map_filter(
             map_from_entries(transform(coalesce(layout, array()),
                                        entry -> (entry.slot, int(array_position(header, entry.name)) - 1))),
             (slot, place) -> place >= 0) END"""


@dataclass(frozen=True)
class Deliveries:
    """The files found for a set of uploads. ``blocks`` repeats each file's metadata, except its header, per block."""

    blocks: DataFrame
    text_lines: DataFrame
    sheet_rows: DataFrame | None

    @property
    def files(self) -> DataFrame:
        """One row per file found, with its upload columns and file metadata.

        The metadata columns are ``n_bytes``, ``readable``, ``encoding``, ``has_bom``, ``first_invalid_line``, ``width``,
        ``header`` (null if there is none) and ``n_lines``, which excludes the header.
        """
        return self.blocks.where("block = 0").drop(
            "source", "block", "shift", "marked_row"
        )

    def where(self, condition: Column | str) -> Deliveries:
        """Filter files by a condition, which may reference any column of ``files`` except ``header``."""
        return replace(self, blocks=self.blocks.where(condition))

    def of(self, uploads_df: DataFrame) -> Deliveries:
        """Filter to the files of the given uploads."""
        return replace(
            self, blocks=self.blocks.join(uploads_df, "upload_id", "left_semi")
        )

    def matched_by_name(self) -> Deliveries:
        """Resolve each file's layout slots by header name. By default, a file's Nth column maps to slot N."""
        return replace(
            self, blocks=self.blocks.withColumnRenamed("header_positions", "positions")
        )

    def named_by_layout(self) -> Deliveries:
        """Use the layout's column names as the header of headerless files, with null for slots not in the layout."""
        layout_names_sql = (
            "transform(sequence(0, width - 1), slot -> map_from_entries(layout)[slot])"
        )
        return replace(
            self,
            blocks=self.blocks.withColumn(
                "header", F.expr(f"coalesce(header, {layout_names_sql})")
            ),
        )

    def lines(self) -> DataFrame:
        """Return all lines of CSV files read with ``split=False``, with file metadata, ``line_no`` and ``text``."""
        return self._numbered_lines().withColumn("text", text_files.decode_cells()[0])

    def data_rows(self) -> DataFrame:
        """Return the non-header lines and sheet rows whose column count matches their file's, with their ``cells``."""
        columns = [*self.files.drop("header").columns, "line_no", "cells"]
        lines_df = self._numbered_lines().where(
            "line_no > int(has_header) AND (n_cells = width OR line_no = 1)"
        )
        csv_rows_df = lines_df.withColumn("cells", text_files.decode_cells()).select(
            *columns
        )
        if self.sheet_rows is None:
            return csv_rows_df
        workbooks_df = self.files.where(f"readable AND {_IS_WORKBOOK}").withColumn(
            "source", F.col("file_name")
        )
        return csv_rows_df.union(
            workbooks.fill_missing_rows(
                _join_metadata(self.sheet_rows, workbooks_df, ["source"])
            ).select(*columns)
        )

    def ragged_lines(self) -> DataFrame:
        """Return the lines whose column count differs from their file's, with their ``n_cells``."""
        return self._numbered_lines().where("line_no > 1 AND n_cells <> width")

    def data_cells(self) -> DataFrame:
        """Explode the data rows into one row per cell, with its ``position`` and ``value``."""
        return self.data_rows().selectExpr(
            "*", "posexplode(cells) AS (position, value)"
        )

    def named_cells(self) -> DataFrame:
        """Return ``data_cells`` with each cell's header name as ``column_name``."""
        rows_df = skew_safe_join(
            self.data_rows(), self.files.select("upload_id", "header")
        )
        cells_df = rows_df.selectExpr("*", "posexplode(cells) AS (position, value)")
        return cells_df.withColumn("column_name", F.get("header", "position"))

    def _numbered_lines(self) -> DataFrame:
        lines_df = _join_metadata(self.text_lines, self.blocks, ["source", "block"])
        return lines_df.withColumn("line_no", F.expr("place + shift"))


def _join_metadata(
    rows_df: DataFrame, metadata_df: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Join rows to their block or sheet metadata. Blocks and sheets are bounded in size, so a shuffle has no hot keys."""
    return rows_df.join(with_join_hint(metadata_df.drop("header")), join_keys)


def kind_by_extension() -> Column:
    """Return an upload's file format based on its ``stored_name``, or null if the extension is unsupported."""
    return map_lookup(KIND_BY_EXTENSION, extension(F.col("stored_name")))


def build_expected_files(uploads_df: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Prepare queue rows for ``read_deliveries`` by adding ``file_name``, ``kind`` and the feed settings."""
    file_name = (
        "file_name"
        if "file_name" in uploads_df.columns
        else landing.landing_file_name().alias("file_name")
    )
    files_df = uploads_df.select(
        "upload_id", "client", "file_type", "stored_name", "original_name", file_name
    )
    return with_feed_settings(files_df, feeds).withColumn("kind", kind_by_extension())


def read_deliveries(
    uploads_df: DataFrame, folder: str, split: bool = True
) -> Deliveries:
    """Read the files from ``build_expected_files`` and materialize their rows and metadata, so they are never reopened.

    Uploads with no file in the landing folder are excluded, and files with a null ``kind`` are not read. A file that is
    replaced or deleted during the read is also excluded, deferring it to the next run without affecting other files.
    If ``split`` is false, lines are not split into cells, and only ``Deliveries.lines`` and the encodings are usable.
    """
    uri = Folder(uploads_df.sparkSession, folder).uri
    landed_df = materialize(landing.find_landed(uploads_df, uri), "landed")
    while True:
        try:
            return _read_landed_files(landed_df, uri, split)
        except (PySparkException, Py4JJavaError):
            unchanged_df = materialize(
                landing.filter_unchanged_files(landed_df, uri), "landed"
            )
            if unchanged_df.count() == landed_df.count():
                raise
            landed_df = unchanged_df


def _read_landed_files(landed_df: DataFrame, uri: str, split: bool) -> Deliveries:
    spark = landed_df.sparkSession

    def materialize_lines() -> tuple[DataFrame, DataFrame]:
        file_name_rows = (
            landed_df.where(f"{_IS_CSV} AND n_bytes > 0")
            .select("file_name")
            .distinct()
            .toLocalIterator()
        )
        return text_files.save_lines(
            spark, uri, (row.file_name for row in file_name_rows), split
        )

    def materialize_sheets() -> DataFrame | None:
        workbooks_df = landed_df.where(_IS_WORKBOOK)
        if (n_bytes := workbooks_df.agg(F.sum("n_bytes")).first()[0]) is None:
            return None
        return materialize(
            workbooks.read_sheets(
                workbooks_df,
                uri,
                compute_task_count(spark, n_bytes * _WORKBOOK_COST_FACTOR),
            ),
            "sheets",
        )

    (lines_df, summaries_df), sheets_df = run_concurrently(
        spark, materialize_lines, materialize_sheets
    )
    unchanged_df = landing.filter_unchanged_files(landed_df, uri)
    n_tasks = compute_task_count(spark, landed_df.count() * _METADATA_BYTES)
    metadata_dfs = [
        text_files.build_block_metadata(
            summaries_df, unchanged_df.where(_IS_CSV), uri, n_tasks
        ),
        landed_df.where("kind IS NULL"),
    ]
    if sheets_df is not None:
        metadata_dfs.append(
            workbooks.add_sheet_metadata(
                sheets_df, unchanged_df.where(_IS_WORKBOOK), n_tasks
            )
        )
    blocks_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), metadata_dfs
    )
    return Deliveries(
        materialize(_with_headers(blocks_df.fillna(0, ["block"])), "blocks"),
        lines_df,
        sheets_df,
    )


def _with_headers(blocks_df: DataFrame) -> DataFrame:
    """Derive header metadata from ``first_row``, present on all blocks of a file. Unreadable files have null ``width``."""
    return (
        blocks_df.withColumn(
            "has_header", F.expr(f"kind <=> '{WORKBOOK}' OR coalesce(has_header, true)")
        )
        .withColumns(
            {
                "readable": F.expr("width IS NOT NULL"),
                "header": F.expr("IF(has_header, first_row, NULL)"),
                "n_lines": F.expr(
                    "IF(width IS NOT NULL, n_lines - int(has_header), NULL)"
                ),
            }
        )
        .withColumn("header_positions", F.expr(_HEADER_POSITIONS))
        .withColumn("header", F.expr("IF(block = 0, header, NULL)"))
        .drop("first_row")
    )
