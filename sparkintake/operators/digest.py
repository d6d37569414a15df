"""Per-upload validation summaries, and the notification emails that report them to the sender."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkintake.catalog.model import Feed, Rule, broadcast_table
from sparkintake.functions.text import escape_markup, map_lookup
from sparkintake.operators.keys import DUPLICATE_KEY
from sparkintake.operators.rules import NULL_VALUE
from sparkintake.vocabulary import REQUIRED_RULE, TEXT_TYPE, TYPE_RULE

_UPLOAD_COLUMNS = ["upload_id", "client", "file_type", "stored_name", "original_name"]
_REQUIREMENT_FIELDS = {"rule_id": pa.int64(), "demand": pa.string()}

# Sort order of the summary sections.
_STRUCTURE, _KEY, _CELLS = range(3)

# Advice shown to the sender for each error code. {} is replaced with the rule's format, length or allowed values.
ADVICE = {
    DUPLICATE_KEY: "Each key may occur only once in a file.",
    NULL_VALUE: "This column must be filled.",
    "NOT_INTEGER": "Write a whole number, such as 1.200.",
    "NOT_DECIMAL": "Write an amount without a currency sign, such as 1.234,56.",
    "DATE_FORMAT": "Write a real day in the format {}.",
    "DATE_TOO_OLD": "The date lies before the period that is loaded. Check its year.",
    "DATE_IN_FUTURE": "The date lies a month or more ahead.",
    "TEXT_TOO_LONG": "Shorten the text to {} characters.",
    "NOT_IN_DOMAIN": "Use one of these values, spelled exactly: {}.",
    "BAD_TAX_ID": "A CPF has 11 digits and person type PF. A CNPJ has 14 and type PJ.",
}


def digest(
    uploads: DataFrame,
    findings: DataFrame,
    duplicate_keys: DataFrame,
    structure_errors: DataFrame | None = None,
) -> DataFrame:
    """Return one row per upload with its ``verdict``, totals, and a ``summary`` with one count per failed check.

    ``duplicate_keys`` comes from ``find_duplicate_keys`` and ``structure_errors`` from ``count_structure_errors``. The
    summary lists structure errors first, then duplicate keys, then cell rules ordered by id.
    """
    cell_entries = (
        findings.withColumn("filled", F.col("code") != NULL_VALUE)
        .groupBy("upload_id", "rule_id", "rule_name", "slot", "column_name", "filled")
        .count()
        .selectExpr(
            "upload_id",
            f"{_CELLS} AS part",
            "rule_id",
            "filled",
            f"concat(coalesce(column_name, '_c' || slot), ':', IF(filled, rule_name, '{REQUIRED_RULE}')) AS label",
            "count AS n",
        )
    )
    key_entries = duplicate_keys.groupBy("upload_id").agg(F.count("*").alias("n"))
    key_entries = key_entries.selectExpr(
        "*", f"{_KEY} AS part", f"'{DUPLICATE_KEY}' AS label"
    )
    entries = cell_entries.unionByName(key_entries, allowMissingColumns=True)
    if structure_errors is not None:
        label = F.concat_ws(":", "column_name", "code").alias("label")
        structure_entries = structure_errors.select(
            "upload_id", F.lit(_STRUCTURE).alias("part"), label, "n"
        )
        entries = entries.unionByName(structure_entries, allowMissingColumns=True)

    totals = entries.groupBy("upload_id").agg(
        F.expr(f"sum(n) FILTER (WHERE part = {_KEY}) AS n_duplicate_keys"),
        F.expr(f"sum(n) FILTER (WHERE part = {_CELLS}) AS n_findings"),
        F.expr(
            "sort_array(collect_list(struct(part, rule_id, filled, label || '=' || n AS text))).text AS texts"
        ),
    )
    return uploads.join(totals, "upload_id", "left").selectExpr(
        *_UPLOAD_COLUMNS,
        "IF(texts IS NULL, 'pass', 'fail') AS verdict",
        "coalesce(n_duplicate_keys, 0) AS n_duplicate_keys",
        "coalesce(n_findings, 0) AS n_findings",
        "concat_ws('; ', texts) AS summary",
    )


def build_workbook_notes(workbooks: DataFrame) -> DataFrame:
    """Build a ``note`` for each workbook that describes its contents and location."""
    note = F.format_string(
        "The %s report from line %s on: %s", "report", "first_line", "location"
    )
    return workbooks.select("upload_id", note.alias("note"))


def compose_messages(
    digests: DataFrame, samples: DataFrame, feeds: Sequence[Feed], notes: DataFrame
) -> DataFrame:
    """Build an email ``subject`` and ``html`` body per digest, for an outbox table consumed by a mail service.

    ``samples`` comes from ``sample_findings``, and ``notes`` holds additional text per upload. Sender-provided text is
    HTML-escaped in the body and stripped of line breaks in the subject.
    """
    headings = {
        "column_name": "Column",
        "code": "Problem",
        "value": "Value",
        "n_rows": "Rows",
        "lines": "Lines",
    }
    headings["advice"] = "What to do"
    requirements = [
        {"rule_id": rule.rule_id, "demand": _format_requirement(rule)}
        for feed in feeds
        for rule in feed.rules
    ]
    samples = samples.join(
        broadcast_table(samples.sparkSession, requirements, _REQUIREMENT_FIELDS),
        "rule_id",
        "left",
    )
    advice = F.replace(
        map_lookup(ADVICE, F.col("code")), F.lit("{}"), F.coalesce("demand", F.lit(""))
    )
    samples = samples.withColumn("advice", advice)
    note_items = F.concat_ws(
        "", F.sort_array(F.collect_list(_html_element("li", _escape_column("note"))))
    )
    digests = digests.join(
        notes.groupBy("upload_id").agg(note_items.alias("notes")), "upload_id", "left"
    )
    table_row = _html_element(
        "tr", *(_html_element("td", _escape_column(column)) for column in headings)
    )
    sortable_row = F.struct(
        F.col("code") != DUPLICATE_KEY, "rule_id", "first_line", table_row.alias("html")
    )
    table_rows = F.concat_ws("", F.sort_array(F.collect_list(sortable_row))["html"])
    tables = samples.groupBy("upload_id").agg(table_rows.alias("rows"))

    heading_row = F.lit(
        "<tr>"
        + "".join(f"<th>{heading}</th>" for heading in headings.values())
        + "</tr>"
    )
    file_name = F.coalesce("original_name", "stored_name")
    outcome = F.when(F.col("verdict") == "pass", " passed all checks.").otherwise(
        " failed these checks: "
    )
    subject = F.format_string(
        "Data quality %s: %s, %s",
        "verdict",
        F.concat_ws(" ", "client", "file_type"),
        file_name,
    )
    return digests.join(tables, "upload_id", "left").select(
        "upload_id",
        "client",
        "verdict",
        F.regexp_replace(subject, r"[\r\n]+", " ").alias("subject"),
        F.concat_ws(
            "",
            _html_element(
                "p",
                F.lit("The file "),
                _html_element("b", _escape_column(file_name)),
                outcome,
                _escape_column("summary"),
            ),
            _html_element("ul", F.col("notes")),
            _html_element("table", heading_row, F.col("rows")),
        ).alias("html"),
    )


def _format_requirement(rule: Rule) -> str:
    """Return a rule's parameter without its type name prefix."""
    parameter = rule.parameter or ""
    return (
        parameter.removeprefix(TEXT_TYPE).rpartition(";")[2]
        if rule.rule_name == TYPE_RULE
        else parameter
    )


def _escape_column(column: Column | str) -> Column:
    return escape_markup(F.concat_ws("", column))


def _html_element(tag: str, *content: Column) -> Column:
    return F.concat(F.lit(f"<{tag}>"), *content, F.lit(f"</{tag}>"))
