"""Jobs driven by the normalised catalog, which maps file columns to names by position."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkintake.catalog.model import Feed
from sparkintake.operators import structure
from sparkintake.operators.checks import Rulebook
from sparkintake.operators.columns import conform_to_slots
from sparkintake.operators.keys import DUPLICATE_KEY, find_duplicate_key_rows, with_key
from sparkintake.operators.queue import filter_by_feed, get_waiting_uploads
from sparkintake.operators.reports import build_detail_report
from sparkintake.operators.rules import find_violations
from sparkintake.session import run_concurrently
from sparkintake.sinks.report_folder import ReportFolder
from sparkintake.sources.deliveries import (
    CSV,
    WORKBOOK,
    Deliveries,
    build_expected_files,
    read_deliveries,
)
from sparkintake.storage import materialize, split_by_column, save

_WIDTH_MATCHES_LAYOUT = "width = size(layout)"


def check_waiting_files(
    queue: DataFrame,
    feeds: Sequence[Feed],
    landing_dir: str,
    report_folder: ReportFolder,
    client: str | None = None,
    file_type: str | None = None,
) -> DataFrame:
    """Return the first structural error (or OK) for each waiting file, and save the rows with duplicate keys."""
    uploads = build_expected_files(
        filter_by_feed(get_waiting_uploads(queue), client, file_type), feeds
    )
    file_format = F.when(F.lower("expected_extension") == "xlsx", WORKBOOK).otherwise(
        CSV
    )
    deliveries = read_deliveries(
        uploads.withColumn(
            "kind", F.when(structure.has_expected_extension(), file_format)
        ),
        landing_dir,
    )

    files = structure.with_row_counts(deliveries.files, deliveries.ragged_lines())
    files = files.select(
        "upload_id",
        "layout_id",
        "n_rows",
        structure.first_catalog_error().alias("fault"),
    )
    files = materialize(files, "checked")
    rows = deliveries.of(files.where("fault IS NULL")).data_rows()
    duplicate_rows = find_duplicate_key_rows(with_key(rows, feeds))
    duplicate_rows = duplicate_rows.select(
        "upload_id", "line_no", "key_value", "n_rows", "cells"
    )
    duplicate_counts = (
        report_folder.save("duplicate_rows", duplicate_rows)
        .groupBy("upload_id")
        .count()
    )
    return files.join(duplicate_counts, "upload_id", "left").selectExpr(
        "upload_id",
        "layout_id",
        f"coalesce(fault, IF(count > 0, '{DUPLICATE_KEY}', '{structure.OK}')) AS result",
        "IF(fault IS NULL, n_rows, NULL) AS n_rows",
        "IF(fault IS NULL, coalesce(count, 0), NULL) AS n_duplicate_rows",
    )


def read_catalog_files(
    queue: DataFrame, feeds: Sequence[Feed], landing_dir: str
) -> Deliveries:
    """Read the files of the feeds that have a catalog layout."""
    return read_deliveries(
        build_expected_files(queue, feeds).where("layout_id IS NOT NULL"), landing_dir
    )


def validate_cells(
    deliveries: Deliveries,
    feeds: Sequence[Feed],
    config: Rulebook,
    report_folder: ReportFolder,
) -> DataFrame:
    """Save and return the catalog rule violations for files whose column count matches their layout."""
    violations = find_violations(
        deliveries.where(_WIDTH_MATCHES_LAYOUT).data_rows(), feeds, config
    )
    return report_folder.save(
        "detail",
        build_detail_report(violations).withColumnRenamed("rule_id", "binding_id"),
    )


def write_renamed_rows(
    deliveries: Deliveries, feeds: Sequence[Feed], output_dir: str
) -> None:
    """Write one ``layout_<id>`` table per layout, using the files whose column count matches that layout."""
    rows = (
        deliveries.where(_WIDTH_MATCHES_LAYOUT)
        .data_rows()
        .select("upload_id", "line_no", "cells", "layout_id")
    )
    rows_by_layout = split_by_column(
        rows, "layout_id", (feed.layout_id for feed in feeds)
    )

    def write_layout(feed: Feed) -> None:
        save(
            conform_to_slots(
                rows_by_layout[feed.layout_id], _unique_column_names(feed)
            ),
            f"{output_dir}/layout_{feed.layout_id}",
        )

    run_concurrently(
        rows.sparkSession, *(partial(write_layout, feed) for feed in feeds)
    )


def _unique_column_names(feed: Feed) -> list[str]:
    """Return the layout's column names, suffixing empty or duplicate ones with their position for a valid schema."""
    used_names = {"", "upload_id", "line_no"}
    names = []
    for slot, name in sorted(feed.layout.items()):
        while name.lower() in used_names:
            name = f"{name}_{slot}"
        used_names.add(name.lower())
        names.append(name)
    return names
