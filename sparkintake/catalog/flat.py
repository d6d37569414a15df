"""Read and validate the flat control tables: ``feeds``, ``feed_rules`` and ``load_settings``."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Collection
from dataclasses import fields
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkintake import vocabulary as words
from sparkintake.catalog.model import (
    Feed,
    KeyColumn,
    LoadSettings,
    Rule,
    read_control_rows,
)
from sparkintake.vocabulary import FEED_KEY

# Settings required for every active feed, mapped to the error code reported when one is missing.
_REQUIRED_SETTINGS = {
    words.ENCODING_SETTING: "NO_ENCODING",
    words.HEADER_SETTING: "NO_HEADER",
    words.MANDATORY_SETTING: "NO_MANDATORY",
}


def slot_number(slot: str | None) -> int | None:
    """Parse the column index N from ``_cN``. Return None for any other value."""
    match = re.fullmatch(words.SLOT_PATTERN, slot or "")
    return int(match[1]) if match else None


def read_feeds(
    feed_rules: DataFrame, load_settings: DataFrame | None = None
) -> list[Feed]:
    """Build one ``Feed`` per client and file type. For duplicate column names or settings, use the lowest id."""
    rules_by_feed = defaultdict(list)
    for row in read_control_rows(feed_rules, "rule_id"):
        rules_by_feed[row["client"], row["file_type"]].append(row)
    settings_by_feed = {}
    for row in (
        [] if load_settings is None else read_control_rows(load_settings, "setting_id")
    ):
        settings = LoadSettings(
            **{
                field.name: row.get(field.name) or field.default
                for field in fields(LoadSettings)
            }
        )
        settings_by_feed.setdefault((row["client"], row["file_type"]), settings)
    return [
        _build_feed(*key, rules_by_feed[key], settings_by_feed.get(key, LoadSettings()))
        for key in sorted({*rules_by_feed, *settings_by_feed})
    ]


def _build_feed(
    client: str, file_type: str, rows: list[dict[str, Any]], load_settings: LoadSettings
) -> Feed:
    first_row_by_rule, layout, rules = {}, {}, []
    for row in rows:
        first_row_by_rule.setdefault(row["rule_name"], row)
        slot = slot_number(row["slot"])
        if slot is not None and row["column_name"] is not None:
            layout.setdefault(slot, row["column_name"])
        if slot is not None and row["rule_name"] not in words.SETTINGS:
            required = row["required"] == 1
            rules.append(
                Rule(
                    row["rule_id"],
                    row["rule_name"],
                    slot,
                    row["column_name"],
                    row["parameter"],
                    required,
                )
            )

    def get_setting(name: str) -> str | None:
        return first_row_by_rule.get(name, {}).get("parameter") or None

    def split_setting(name: str, separator: str) -> list[str]:
        return get_setting(name).split(separator) if get_setting(name) else []

    key_slots = [
        (entry, slot_number(entry)) for entry in split_setting(words.KEY_SETTING, ", ")
    ]
    return Feed(
        client,
        file_type,
        layout=layout,
        rules=tuple(rules),
        key=tuple(
            KeyColumn(slot, layout.get(slot, entry)) for entry, slot in key_slots
        ),
        key_rule_id=first_row_by_rule.get(words.KEY_SETTING, {}).get("rule_id"),
        encoding=get_setting(words.ENCODING_SETTING),
        has_header=get_setting(words.HEADER_SETTING) != "False",
        mandatory=tuple(dict.fromkeys(split_setting(words.MANDATORY_SETTING, ","))),
        load=load_settings,
    )


def with_load_scripts(load_settings: DataFrame, load_scripts: DataFrame) -> DataFrame:
    """Fill null script columns in ``load_settings`` from the separate ``load_scripts`` table."""
    scripts_df = load_scripts.selectExpr(
        "setting_id", "struct(pre_load_sql, promotion_sql) AS stored"
    )
    script_columns = {
        name: F.coalesce(name, f"stored.{name}")
        for name in ("pre_load_sql", "promotion_sql")
    }
    return (
        load_settings.join(scripts_df, "setting_id", "left")
        .withColumns(script_columns)
        .drop("stored")
    )


def active_feed_names(feeds: DataFrame) -> DataFrame:
    """Return the distinct client and file type pairs with at least one active registration."""
    return feeds.where("active = 1").select(*FEED_KEY).distinct()


def with_load_settings(feeds: DataFrame, load_settings: DataFrame) -> DataFrame:
    """Join each active feed registration to its lowest-id load settings and the count of matching settings rows."""
    settings_df = load_settings.groupBy(*FEED_KEY).agg(
        F.count("*").alias("n_settings"),
        F.min_by(
            F.struct("setting_id", "target_table", "transform_sql"), "setting_id"
        ).alias("chosen"),
    )
    return (
        feeds.where("active = 1")
        .join(settings_df, FEED_KEY, "left")
        .select(
            "feed_id",
            *FEED_KEY,
            F.coalesce("n_settings", F.lit(0)).alias("n_settings"),
            "chosen.setting_id",
            "chosen.target_table",
            F.concat("chosen.target_table", F.lit(words.STAGING_SUFFIX)).alias(
                "staging_table"
            ),
            "chosen.transform_sql",
        )
    )


def validate_feed_rules(
    feed_rules: DataFrame, feeds: DataFrame, custom_rules: Collection[str] = ()
) -> DataFrame:
    """Return each invalid rule's first error, plus required settings missing from active feeds (null ``rule_id``)."""
    rule_errors_df = feed_rules.select(
        *FEED_KEY, "rule_id", _first_rule_error(custom_rules).alias("problem")
    )
    required_settings = F.create_map(
        *(F.lit(value) for entry in _REQUIRED_SETTINGS.items() for value in entry)
    )
    missing_settings_df = (
        active_feed_names(feeds)
        .select(*FEED_KEY, F.explode(required_settings).alias("rule_name", "problem"))
        .join(feed_rules, [*FEED_KEY, "rule_name"], "left_anti")
        .drop("rule_name")
    )
    return rule_errors_df.where("problem IS NOT NULL").unionByName(
        missing_settings_df, allowMissingColumns=True
    )


def _first_rule_error(custom_rules: Collection[str]) -> Column:
    name = F.col("rule_name")
    parameter = F.coalesce("parameter", F.lit(""))
    rules_with_flag = [
        words.TYPE_RULE,
        words.DOMAIN_RULE,
        words.TAX_ID_RULE,
        *custom_rules,
    ]
    cell_rules = [words.REQUIRED_RULE, *rules_with_flag]
    fixed_types = [
        words.INTEGER_TYPE,
        words.DECIMAL_TYPE,
        words.DATE_TYPE,
        words.TIMESTAMP_TYPE,
    ]
    is_valid_parameter = (
        F.when(
            name == words.TYPE_RULE,
            parameter.isin(fixed_types)
            | parameter.rlike(rf"^{words.TEXT_TYPE}[0-9]+\z"),
        )
        .when(
            name == words.ENCODING_SETTING,
            parameter.isin(words.UTF_8, words.WINDOWS_1252),
        )
        .when(name == words.HEADER_SETTING, parameter.isin("True", "False"))
        .when(
            name.isin(words.DOMAIN_RULE, words.KEY_SETTING, words.MANDATORY_SETTING),
            parameter != "",
        )
        .otherwise(True)
    )
    has_valid_slot = F.coalesce("slot", F.lit("")).rlike(rf"^{words.SLOT_PATTERN}\z")
    return (
        F.when(~name.isin(*cell_rules, *words.SETTINGS), "UNKNOWN_RULE")
        .when(name.isin(cell_rules) & ~has_valid_slot, "BAD_SLOT")
        .when(~is_valid_parameter, "BAD_PARAMETER")
        .when(
            name.isin(rules_with_flag)
            & F.expr("required IS NULL OR required NOT IN (0, 1)"),
            "BAD_FLAG",
        )
    )
