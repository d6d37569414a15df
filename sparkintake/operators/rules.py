"""Validate rows against each feed's cell-level rules in a single scan, without a shuffle.

Rules are broadcast as data and joined to rows on the feed key. The query plan therefore has one branch per
check type, regardless of the number of feeds and rules.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import lru_cache
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkintake import vocabulary as words
from sparkintake.catalog.model import FEED_FIELDS, Feed, Rule, broadcast_table
from sparkintake.functions.text import is_blank
from sparkintake.functions.values import SIMPLE_NUMBER_PATTERN
from sparkintake.operators.checks import BUILT_IN_CHECKS, Cell, Rulebook
from sparkintake.operators.slots import SlotAccess, with_cells
from sparkintake.vocabulary import FEED_KEY

NULL_VALUE = "NULL_VALUE"

_MAX_TEXT_LENGTH = 2**31 - 1
_RULE_FIELDS = {
    "rule_id": pa.int64(),
    "rule_name": pa.string(),
    "slot": pa.int32(),
    "column_name": pa.string(),
    "parameter": pa.string(),
    "required": pa.bool_(),
    "max_length": pa.int32(),
    "allowed": pa.map_(pa.string(), pa.bool_()),
    "is_numeric": pa.bool_(),
}
_RULE_SET_FIELDS = {**FEED_FIELDS, "rules": pa.list_(pa.struct(_RULE_FIELDS))}
_REPORTED_FIELDS = (
    "rule.rule_id",
    "rule.rule_name",
    "rule.slot",
    "rule.column_name",
    "rule.parameter",
)


def find_violations(
    df: DataFrame, feeds: Sequence[Feed], rulebook: Rulebook, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one violation per feed row and failed rule. Unknown rules and rules on missing slots are skipped.

    The output columns are ``upload_id``, ``line_no``, the row's ``keep`` columns, ``rule_id``, ``rule_name``,
    ``slot``, ``column_name``, ``parameter``, ``value`` (the raw cell value) and ``code``.
    """
    slots = SlotAccess.of(df)
    cell, needs_check, error_code = _build_cell_checks(
        rulebook, _get_rule_names(feeds), slots
    )
    return (
        _join_rules(df, feeds, rulebook, cell.neighbours_read, "inner")
        .selectExpr(
            "upload_id", "line_no", *keep, *slots.columns, "explode(rules) AS rule"
        )
        .withColumn("value", slots.cell(F.col("rule.slot")))
        .where(needs_check)
        .select("upload_id", "line_no", *keep, *_REPORTED_FIELDS, "value", error_code)
    )


def with_row_findings(
    df: DataFrame, feeds: Sequence[Feed], rulebook: Rulebook
) -> DataFrame:
    """Add ``findings`` to every feed row: a sorted, possibly empty array of ``(slot, code, rule_id)`` violations.

    The checks run per row, using higher-order functions. This is slower than ``find_violations``, but joining that
    function's output back would shuffle every row with all of its cells.
    """
    slots, referenced_slots = SlotAccess.of(df), set()

    def build_cell(rule: Column) -> Cell:
        return Cell(slots.cell(rule["slot"]), rule, rulebook, slots, referenced_slots)

    def evaluate_rule(rule: Column) -> Column:
        error_code = _failure_code(build_cell(rule), _get_rule_names(feeds))
        return F.struct(
            rule["slot"].alias("slot"),
            error_code.alias("code"),
            rule["rule_id"].alias("rule_id"),
        )

    results = F.transform(
        F.filter("rules", lambda rule: _needs_check(build_cell(rule))), evaluate_rule
    )
    findings = F.sort_array(
        F.filter(results, lambda result: result["code"].isNotNull())
    )
    return _join_rules(df, feeds, rulebook, referenced_slots, "left").select(
        *df.columns, F.coalesce(findings, F.array()).alias("findings")
    )


def get_known_rules(feed: Feed, rulebook: Rulebook) -> list[Rule]:
    checks = rulebook.checks
    return [rule for rule in feed.rules if rule.rule_name in checks]


def max_length(rule: Rule) -> int | None:
    """Return the maximum length allowed by a text type rule, or None for any other rule."""
    match = re.fullmatch(f"{words.TEXT_TYPE}([0-9]+)", rule.parameter or "")
    return (
        min(int(match[1]), _MAX_TEXT_LENGTH)
        if match and rule.rule_name == words.TYPE_RULE
        else None
    )


def is_numeric(rule: Rule) -> bool:
    return rule.rule_name == words.TYPE_RULE and rule.parameter in (
        words.INTEGER_TYPE,
        words.DECIMAL_TYPE,
    )


def keep_required_checks(feeds: Sequence[Feed]) -> list[Feed]:
    """Return copies of the feeds with their rules reduced to required-value checks."""
    return [
        replace(
            feed,
            rules=[
                replace(rule, rule_name=words.REQUIRED_RULE)
                for rule in feed.rules
                if _requires_value(rule)
            ],
        )
        for feed in feeds
    ]


def keep_value_checks(
    feeds: Sequence[Feed], predicate: Callable[[Rule], bool]
) -> list[Feed]:
    """Return copies of the feeds with only the rules matching ``predicate``, each with ``required`` set to False."""
    return [
        replace(
            feed,
            rules=[
                replace(rule, required=False) for rule in feed.rules if predicate(rule)
            ],
        )
        for feed in feeds
    ]


def _requires_value(rule: Rule) -> bool:
    return rule.rule_name == words.REQUIRED_RULE or (
        rule.required and rule.rule_name in BUILT_IN_CHECKS
    )


def _parse_rule(rule: Rule) -> dict[str, Any]:
    """Convert a rule to a record, parsing its parameter once up front instead of once per cell."""
    has_allowed_values = rule.rule_name == words.DOMAIN_RULE and rule.parameter
    is_required_rule = rule.rule_name == words.REQUIRED_RULE
    return {
        **vars(rule),
        "required": rule.required or is_required_rule,
        "max_length": _MAX_TEXT_LENGTH if is_required_rule else max_length(rule),
        "allowed": (
            {value: True for value in rule.parameter.split(", ") if value}
            if has_allowed_values
            else None
        ),
        "is_numeric": is_numeric(rule),
    }


def _join_rules(
    df: DataFrame,
    feeds: Sequence[Feed],
    rulebook: Rulebook,
    referenced_slots: set[int],
    how: str,
) -> DataFrame:
    """Join feed rows to their feed's ``rules``, and add the ``cells`` that those rules and their checks read.

    The rules are joined as a single array. Joining one row per rule would rebuild ``cells`` for every rule.
    """
    feed_rules = [
        (feed, rules) for feed in feeds if (rules := get_known_rules(feed, rulebook))
    ]
    rule_sets = [
        {**feed.identity, "rules": list(map(_parse_rule, rules))}
        for feed, rules in feed_rules
    ]
    slots_read = referenced_slots | {
        rule.slot for _, rules in feed_rules for rule in rules
    }
    return with_cells(df, slots_read).join(
        broadcast_table(df.sparkSession, rule_sets, _RULE_SET_FIELDS), FEED_KEY, how
    )


def _get_rule_names(feeds: Sequence[Feed]) -> frozenset[str]:
    return frozenset(rule.rule_name for feed in feeds for rule in feed.rules)


@lru_cache(maxsize=32)
def _build_cell_checks(
    rulebook: Rulebook, rule_names: frozenset[str], slots: SlotAccess
) -> tuple[Cell, Column, Column]:
    """Build the cell, ``_needs_check`` filter and error code generator for rows with ``rule`` and ``value`` columns."""
    cell = Cell(F.col("value"), F.col("rule"), rulebook, slots, set())
    # Exploding the split yields one row for an error code and none for a null, which drops the valid cells.
    # A filter would duplicate every check expression, making the generated code too large for the JVM to compile.
    error_code = F.explode(F.split(_failure_code(cell, rule_names), ";", 1)).alias(
        "code"
    )
    return cell, _needs_check(cell), error_code


def _needs_check(cell: Cell) -> Column:
    """Return whether a cell is present and fails the cheap fast-path tests. Most cells pass and skip the full check."""
    rule, value = cell.rule, cell.value
    # Byte length is an upper bound on character length.
    has_valid_length = F.octet_length(value).between(
        rule["required"].cast("int"), rule["max_length"]
    )
    passes_fast_path = (
        F.when(rule["max_length"].isNotNull(), has_valid_length)
        .when(rule["is_numeric"], value.rlike(SIMPLE_NUMBER_PATTERN))
        .otherwise(F.try_element_at(rule["allowed"], value))
    )
    return ~passes_fast_path.eqNullSafe(True) & cell.slots.is_sent(
        rule["slot"], F.size("cells")
    )


def _failure_code(cell: Cell, rule_names: frozenset[str]) -> Column:
    """Return a cell's error code, or null if it passes its rule. Only the checks in ``rule_names`` are included."""
    error_code = F.when(is_blank(cell.value), F.when(cell.rule["required"], NULL_VALUE))
    for rule_name, check in cell.rulebook.checks.items():
        if rule_name in rule_names:
            error_code = error_code.when(
                cell.rule["rule_name"] == rule_name, check(cell)
            )
    return error_code
