"""Queries that list cell-level rule violations in the billing data."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkintake import vocabulary as words
from sparkintake.catalog.model import Feed, Rule
from sparkintake.operators import quality
from sparkintake.operators.checks import tax_id_digits
from sparkintake.operators.reports import build_detail_report
from sparkintake.operators.rules import (
    find_violations,
    max_length,
    keep_required_checks,
    keep_value_checks,
)
from sparkintake.operators.slots import with_slot_columns
from sparkintake.queries.export import Export


def apply_ruleset(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cell rule violations of all feeds, each with its line, rule, value and code."""
    return build_detail_report(Export(spark, folder).findings())


def rule_required(spark: SparkSession, folder: str) -> DataFrame:
    """Return required cells that are null or an empty string."""
    export = Export(spark, folder)
    feeds = keep_required_checks(export.feeds())
    return build_detail_report(find_violations(export.rows(), feeds, export.rulebook))


def rule_integer(spark: SparkSession, folder: str) -> DataFrame:
    """Return non-empty cells in integer columns that are not valid 32-bit integers."""
    return _find_invalid_values(
        Export(spark, folder), _type_rule_predicate(words.INTEGER_TYPE)
    )


def rule_decimal(spark: SparkSession, folder: str) -> DataFrame:
    """Return non-empty cells in decimal columns that are not valid amounts."""
    return _find_invalid_values(
        Export(spark, folder), _type_rule_predicate(words.DECIMAL_TYPE)
    )


def rule_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return dates that are malformed or too far in the past or future."""
    return _find_invalid_values(
        Export(spark, folder), _type_rule_predicate(words.DATE_TYPE)
    )


def rule_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Return timestamps that are malformed or whose date is too far in the past or future."""
    return _find_invalid_values(
        Export(spark, folder), _type_rule_predicate(words.TIMESTAMP_TYPE)
    )


def rule_max_length(spark: SparkSession, folder: str) -> DataFrame:
    """Return text values that exceed their column's maximum length in characters."""
    return _find_invalid_values(
        Export(spark, folder), lambda rule: max_length(rule) is not None
    )


def rule_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Return non-empty cells that are not in their column's list of allowed values."""
    return _find_invalid_values(
        Export(spark, folder), lambda rule: rule.rule_name == words.DOMAIN_RULE
    )


def rule_tax_id(spark: SparkSession, folder: str) -> DataFrame:
    """Return tax ids whose length does not match the row's person type."""
    return _find_invalid_values(
        Export(spark, folder), lambda rule: rule.rule_name == words.TAX_ID_RULE
    )


def custom_rule_check_digits(spark: SparkSession, folder: str) -> DataFrame:
    """Return invalid tax ids in all billing rows, using a check digit rule registered by name as a custom check."""
    export = Export(spark, folder)
    config = export.rulebook.register("CheckDigits", tax_id_digits)
    catch_all_feed = Feed(
        "any", "billing", rules=[Rule(1, "CheckDigits", slot=0, column_name="tax_id")]
    )
    rows = export["billing_rows"]
    rows = with_slot_columns(rows, ["tax_id"]).withColumns(
        {name: F.lit(value) for name, value in catch_all_feed.identity.items()}
    )
    return find_violations(rows, [catch_all_feed], config).select(
        "upload_id", "line_no", "value", "code"
    )


def silent_number_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return numbers that pass validation but would be loaded as a different value, such as 12.50 as 1250."""
    export = Export(spark, folder)
    return quality.find_silent_changes(export.rows(), export.feeds(), export.rulebook)


def rule_change_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Return the violations that migrating from the flat rules to the normalised catalog would add or remove."""
    export = Export(spark, folder)
    return quality.compare_rules(
        export.rows(),
        export.feeds(),
        export.catalog_feeds(with_rules=True),
        export.rulebook,
    )


def _type_rule_predicate(parameter: str) -> Callable[[Rule], bool]:
    return (
        lambda rule: rule.rule_name == words.TYPE_RULE and rule.parameter == parameter
    )


def _find_invalid_values(
    export: Export, predicate: Callable[[Rule], bool]
) -> DataFrame:
    feeds = keep_value_checks(export.feeds(), predicate)
    return build_detail_report(find_violations(export.rows(), feeds, export.rulebook))
