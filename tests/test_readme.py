"""Tests that the README examples run and that it lists every registered query."""

from __future__ import annotations

import re
import tomllib
from pathlib import Path

from sparkintake.connections import Connections
from sparkintake.queries.registry import QUERIES
from tests.support.helpers import assert_same_rows

README = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")


def extract_code_example(language: str) -> str:
    return re.search(f"```{language}\n(.*?)```", README, re.DOTALL)[1]


def test_library_example_reports_both_violations(spark):
    namespace = {}
    exec(extract_code_example("python"), namespace)
    assert_same_rows(
        namespace["findings"].select("line_no", "code"),
        [(3, "NOT_DECIMAL"), (3, "NO_MATCH")],
    )


def test_database_example_reads_password_from_environment(spark, monkeypatch):
    # Dummy password, used only in this test.
    monkeypatch.setenv("WAREHOUSE_PASSWORD", "made-up")
    destination = Connections(
        spark, tomllib.loads(extract_code_example("toml"))
    ).destination
    assert (destination.properties["password"], destination.max_connections) == (
        "made-up",
        16,
    )
    assert "made-up" not in repr(destination)


def test_every_query_is_listed():
    assert [name for name in QUERIES if f"`{name}`" not in README] == []
