"""Tables written by load jobs, stored under a common root directory."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import SparkSession

from sparkintake.sinks.table import Table
from sparkintake.vocabulary import STAGING_SUFFIX


@dataclass(frozen=True)
class Warehouse:
    spark: SparkSession
    root: str

    @property
    def status_log(self) -> Table:
        return Table(self.spark, f"{self.root}/status_updates")

    def table(self, name: str) -> Table:
        return self._named("tables", name)

    def staging(self, target_table: str) -> Table:
        """Return the staging table. It shares the target's data folder, so its files can be promoted without copying."""
        return self._named(
            "staging",
            target_table + STAGING_SUFFIX,
            self.table(target_table).data_folder,
        )

    def snapshot(self, target_table: str) -> Table:
        return self._named("snapshots", target_table)

    def _named(
        self, namespace: str, name: str, data_folder: str | None = None
    ) -> Table:
        # Table names come from a control table, so escape them to prevent path traversal.
        escaped_name = re.sub(
            "[^A-Za-z0-9_]|^_", lambda match: f"-{ord(match[0]):x}-", name
        )
        return Table(
            self.spark,
            f"{self.root}/{namespace}/{escaped_name}",
            data_folder=data_folder,
        )
