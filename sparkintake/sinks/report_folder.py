"""Output directory for the reports of a run."""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import chain, count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkintake.sinks.csv_files import write_csv
from sparkintake.storage import Folder, save


@dataclass
class ReportFolder:
    """Writes each kind of report to ``<root>/<kind>/run=<stamp>`` and records the path in ``locations``.

    Existing reports are never overwritten: a rerun with the same stamp writes to ``<stamp>_2`` and so on.
    If ``csv_copies`` is set, each report is also exported as CSV to ``<root>/<kind>_csv``. If ``outbox`` is set,
    validation also writes the output to be returned to the senders.
    """

    root: str
    stamp: str
    csv_copies: bool = False
    outbox: bool = False
    locations: dict[str, str] = field(default_factory=dict, init=False)

    def claim(self, spark: SparkSession, kind: str) -> str:
        """Record and return an unused output path for this run's report of the given kind."""
        kind_folder = Folder(spark, f"{self.root}/{kind}")
        candidates = chain(
            [f"run={self.stamp}"],
            (f"run={self.stamp}_{attempt}" for attempt in count(2)),
        )
        self.locations[kind] = next(
            f"{self.root}/{kind}/{name}"
            for name in candidates
            if not kind_folder.holds(name)
        )
        return self.locations[kind]

    def save(self, kind: str, report_df: DataFrame) -> DataFrame:
        """Write a report, preserving its schema even if it is empty, and return it read back from storage."""
        saved_df = save(report_df, self.claim(report_df.sparkSession, kind))
        if self.csv_copies:
            json_columns = {
                name: F.to_json(name)
                for name, data_type in saved_df.dtypes
                if data_type.startswith("array")
            }
            write_csv(
                saved_df.withColumns(json_columns),
                self.claim(report_df.sparkSession, f"{kind}_csv"),
            )
        return saved_df
