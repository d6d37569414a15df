"""Access to an export of the intake tables, with helpers that build common query inputs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame

from sparkintake.catalog.flat import read_feeds
from sparkintake.catalog.model import Feed
from sparkintake.catalog.normalised import (
    active_bindings,
    active_layouts,
    read_catalog_feeds,
)
from sparkintake.operators.checks import Rulebook
from sparkintake.operators.prepare import cast_billing_rows
from sparkintake.operators.queue import get_pending_uploads
from sparkintake.operators.rules import find_violations
from sparkintake.operators.skew import (
    with_join_hint,
    skew_safe_join,
    filter_by_id_range,
)
from sparkintake.operators.slots import with_slot_columns
from sparkintake.run import Run
from sparkintake.sinks.report_folder import ReportFolder
from sparkintake.sinks.table import Table
from sparkintake.sources.landing import land
from sparkintake.sources.tables import Tables
from sparkintake.storage import materialize, new_scratch_path
from sparkintake.vocabulary import BILLING_COLUMNS, FEED_KEY

# Queries are evaluated as of the export time, so their results do not depend on the current date.
RUN_TIME_SETTING = "spark.sparkintake.runTime"
DEFAULT_RUN_TIME = "2025-03-06T12:00:00.750+00:00"


class Export(Tables):
    @cached_property
    def run(self) -> Run:
        return Run(
            datetime.fromisoformat(
                self.spark.conf.get(RUN_TIME_SETTING, DEFAULT_RUN_TIME)
            )
        )

    @property
    def rulebook(self) -> Rulebook:
        return Rulebook(self.run.day)

    @property
    def queue(self) -> DataFrame:
        return self["import_queue"]

    def feeds(self, with_loads: bool = False) -> list[Feed]:
        return read_feeds(
            self["feed_rules"], self["load_settings"] if with_loads else None
        )

    def catalog_feeds(self, with_rules: bool = False) -> list[Feed]:
        bindings = (
            active_bindings(self["layout_rules"], self["rule_types"], self["layouts"])
            if with_rules
            else None
        )
        return read_catalog_feeds(
            active_layouts(self["layouts"], self["catalog_names"]), bindings
        )

    def having_rows(self, uploads: DataFrame | None = None) -> DataFrame:
        """Filter ``uploads`` (default: the whole queue) to those with billing rows and add the count as ``n_rows``."""
        row_counts = (
            self["billing_rows"]
            .groupBy("upload_id")
            .count()
            .withColumnRenamed("count", "n_rows")
        )
        return (self.queue if uploads is None else uploads).join(
            row_counts, "upload_id"
        )

    def rows(self, uploads: DataFrame | None = None, how: str = "inner") -> DataFrame:
        """Return the billing rows of ``uploads`` (default: the whole queue) as feed rows with their ``stored_name``.

        If given, ``uploads`` is materialized first, so its actual size determines the join strategy and its
        ID range prunes the scan.
        """
        if uploads is None:
            return self.as_feed_rows(self["billing_rows"], how=how)
        selected_uploads = materialize(
            uploads.select("upload_id", *FEED_KEY, "stored_name"), "chosen"
        )
        return self.as_feed_rows(
            filter_by_id_range(self["billing_rows"], selected_uploads), selected_uploads
        )

    def as_feed_rows(
        self,
        billing_rows: DataFrame,
        uploads: DataFrame | None = None,
        how: str = "inner",
    ) -> DataFrame:
        upload_metadata = (self.queue if uploads is None else uploads).select(
            "upload_id", *FEED_KEY, "stored_name"
        )
        return with_slot_columns(
            skew_safe_join(billing_rows, upload_metadata, how), BILLING_COLUMNS
        )

    def findings(self, *extra_columns: str) -> DataFrame:
        return find_violations(self.rows(), self.feeds(), self.rulebook, extra_columns)

    def pending_typed_rows(self) -> DataFrame:
        return cast_billing_rows(self.rows(get_pending_uploads(self.queue)), self.run)

    def land_files(self, uploads: DataFrame | None = None) -> str:
        """Write the files of ``uploads`` (default: the whole queue) to a new landing folder and return its path."""
        folder = self.new_folder("landing")
        file_names = (self.queue if uploads is None else uploads).select(
            "upload_id", "stored_name"
        )
        land(
            self["delivered_files"].join(with_join_hint(file_names), "upload_id"),
            folder,
        )
        return folder

    def new_folder(self, label: str) -> str:
        return new_scratch_path(self.spark, label)

    def new_table(self, label: str, key: Sequence[str] = ()) -> Table:
        return Table(self.spark, self.new_folder(label), key)

    def new_reports(self) -> ReportFolder:
        return ReportFolder(self.new_folder("reports"), self.run.stamp)

    def copy_of_final(self, key: Sequence[str] = ()) -> Table:
        table = self.new_table("billing_final", key)
        table.append(self["billing_final"])
        return table
