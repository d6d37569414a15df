"""Database connection settings for a deployment, read from a TOML file.

Each ``[[source]]`` maps intake table names to SQL queries. ``[destination]`` is the database that feed scripts load
rows into, and ``[status]`` is the database that receives status changes. All three are optional. Each takes a JDBC
``url`` and optional ``properties`` and ``max_connections``. ``${NAME}`` in a URL or property expands to that
environment variable, which keeps passwords out of the file; use ``$$`` for a literal dollar sign. A destination's
``audit_names`` overrides the column names for ``client``, ``source_file`` and ``loaded_at``.
"""

from __future__ import annotations

import os
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from pathlib import Path
from string import Template
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from sparkintake.sinks.status_log import sync_status_to_database
from sparkintake.sinks.table import Table
from sparkintake.sources.database import Database
from sparkintake.sources.tables import read_from_database


@dataclass(frozen=True)
class Connections:
    spark: SparkSession
    settings: Mapping[str, Any] = field(default_factory=dict, repr=False)

    def __post_init__(self):
        if unknown_sections := self.settings.keys() - {
            "source",
            "destination",
            "status",
        }:
            raise ValueError(
                f"unknown sections in the connection settings: {sorted(unknown_sections)}"
            )

    @classmethod
    def from_file(cls, spark: SparkSession, path: str) -> Connections:
        return cls(spark, tomllib.loads(Path(path).read_text(encoding="utf-8")))

    @property
    def destination(self) -> Database | None:
        return (
            self._database(self.settings["destination"])
            if "destination" in self.settings
            else None
        )

    def read(self, name: str) -> DataFrame | None:
        """Read an intake table from the first source that defines it, or return None if no source does."""
        for source in self.settings.get("source", []):
            if name in source["tables"]:
                return read_from_database(
                    self._database(source), name, source["tables"][name]
                )
        return None

    def report(self, status_log: Table) -> None:
        """Sync ``status_log`` to the status database, if one is configured."""
        if status_config := self.settings.get("status"):
            sync_status_to_database(
                status_log,
                self._database(status_config),
                status_config["table"],
                status_config.get("script"),
            )

    def _database(self, section: Mapping[str, Any]) -> Database:
        properties = {
            name: _expand_env_vars(str(value))
            for name, value in section.get("properties", {}).items()
        }
        max_connections = section.get("max_connections", Database.max_connections)
        audit_names = section.get("audit_names", {})
        return Database(
            self.spark,
            _expand_env_vars(section["url"]),
            properties,
            max_connections,
            audit_names=audit_names,
        )


def _expand_env_vars(text: str) -> str:
    return Template(text).substitute(os.environ)
