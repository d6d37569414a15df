"""Read the normalised catalog: ``layouts``, ``layout_rules``, ``rule_types`` and ``catalog_names``."""

from __future__ import annotations

from collections import defaultdict
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkintake.catalog.model import Feed, KeyColumn, Rule, read_control_rows
from sparkintake.vocabulary import FEED_KEY


def active_layouts(layouts: DataFrame, catalog_names: DataFrame) -> DataFrame:
    """Return active layouts with ids resolved to names. ``n_active`` > 1 means the feed has conflicting layouts."""
    resolved_df = layouts.where("active = 1")
    for column in (*FEED_KEY, "extension"):
        resolved_df = resolved_df.join(
            catalog_names.selectExpr(f"name_id AS {column}_id", f"name AS {column}"),
            f"{column}_id",
        )
    n_active = F.count("*").over(Window.partitionBy(*FEED_KEY)).alias("n_active")
    return resolved_df.select(
        "layout_id",
        *FEED_KEY,
        "extension",
        "encoding",
        "has_header",
        "header",
        "key_columns",
        n_active,
    )


def active_bindings(
    layout_rules: DataFrame, rule_types: DataFrame, layouts: DataFrame
) -> DataFrame:
    """Return the rule bindings whose layout and rule type are both active."""
    return (
        layout_rules.join(layouts.where("active = 1"), "layout_id", "left_semi")
        .join(rule_types.where("active = 1"), "rule_type_id")
        .select(
            "binding_id",
            "layout_id",
            "rule_type_id",
            "rule_name",
            "column_name",
            "parameter",
            "required",
        )
    )


def read_catalog_feeds(
    layouts: DataFrame, bindings: DataFrame | None = None
) -> list[Feed]:
    """Build a ``Feed`` for each feed with exactly one row in ``active_layouts``. Slots are positions in the header."""
    bindings_by_layout = defaultdict(list)
    for binding in (
        [] if bindings is None else read_control_rows(bindings, "binding_id")
    ):
        bindings_by_layout[binding["layout_id"]].append(binding)
    unambiguous_layouts = read_control_rows(layouts.where("n_active = 1"), "layout_id")
    return [
        _build_feed(layout, bindings_by_layout[layout["layout_id"]])
        for layout in unambiguous_layouts
    ]


def _split_names(names_csv: str | None) -> list[str]:
    return names_csv.split(",") if names_csv else []


def _build_feed(layout: dict[str, Any], bindings: list[dict[str, Any]]) -> Feed:
    column_names = _split_names(layout["header"])
    slot_by_name = {name: column_names.index(name) for name in column_names}
    rules = tuple(
        Rule(
            row["binding_id"],
            row["rule_name"],
            slot,
            row["column_name"],
            row["parameter"],
            row["required"] == 1,
        )
        for row in bindings
        if (slot := slot_by_name.get(row["column_name"])) is not None
    )
    return Feed(
        layout["client"],
        layout["file_type"],
        layout=dict(enumerate(column_names)),
        rules=rules,
        key=tuple(
            KeyColumn(slot_by_name.get(name), name)
            for name in _split_names(layout["key_columns"])
        ),
        encoding=(layout["encoding"] or "").lower() or None,
        has_header=layout["has_header"] == 1,
        layout_id=layout["layout_id"],
        extension=layout["extension"],
    )
