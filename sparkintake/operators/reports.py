"""Build reports from findings: counts, line numbers grouped by value, line ranges and samples.

An entirely blank column produces a group as large as its upload, so line numbers are collected per slice to limit skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkintake.functions.text import truncate_text
from sparkintake.operators.keys import DUPLICATE_KEY
from sparkintake.operators.rules import NULL_VALUE
from sparkintake.operators.skew import slice_id
from sparkintake.storage import materialize

LINES_PER_CHUNK = 1000
SAMPLES_PER_CHECK = 5
SAMPLE_TEXT_LENGTH = 50

_CHECK_KEY = ["upload_id", "rule_id", "column_name", "code"]


def build_detail_report(findings: DataFrame) -> DataFrame:
    return findings.select(
        "upload_id", "line_no", "rule_id", "column_name", "value", "code"
    )


def count_findings(findings: DataFrame) -> DataFrame:
    """Count the failing rows per upload, rule and code."""
    by_check = findings.groupBy(
        "upload_id", "rule_id", "code", "column_name", "rule_name"
    )
    return by_check.agg(F.count("*").alias("n_rows"))


def group_findings(
    findings: DataFrame, lines_per_chunk: int = LINES_PER_CHUNK
) -> DataFrame:
    """List the line numbers for each rule and invalid value in ascending order, in chunks of ``lines_per_chunk``."""
    group_columns = [*_CHECK_KEY, "value"]
    slices = materialize(
        _collect_lines_by_slice(findings, group_columns), "line-slices"
    )
    # The window processes only one row per slice, without the line number arrays.
    group_window = Window.partitionBy("_group")
    slice_offsets = slices.select(
        "_group",
        "slice",
        (
            F.sum(F.size("lines")).over(group_window.orderBy("slice")) - F.size("lines")
        ).alias("lines_before"),
        F.sum(F.size("lines")).over(group_window).alias("n_rows"),
        F.min(F.get("lines", 0)).over(group_window).alias("first_line"),
    )
    return (
        slices.join(slice_offsets, ["_group", "slice"])
        .selectExpr(
            "_group.*",
            "first_line",
            "n_rows",
            "lines_before",
            "posexplode(lines) AS (place, line_no)",
        )
        .withColumn(
            "chunk_no", F.expr(f"int((lines_before + place) div {lines_per_chunk}) + 1")
        )
        .groupBy(*group_columns, "first_line", "n_rows", "chunk_no")
        .agg(
            F.expr(_format_line_numbers_sql("sort_array(collect_list(line_no))")).alias(
                "lines"
            )
        )
        .select(
            "upload_id",
            "rule_id",
            "first_line",
            "chunk_no",
            "column_name",
            "code",
            "value",
            "n_rows",
            "lines",
        )
    )


def compute_line_ranges(findings: DataFrame) -> DataFrame:
    """Merge consecutive lines with the same rule and code into maximal ranges (gaps and islands)."""
    spark = findings.sparkSession
    slice_window = Window.partitionBy(*_CHECK_KEY, "slice").orderBy("line_no")
    partial_ranges = (
        findings.withColumn("slice", slice_id(spark))
        .withColumn("run", F.col("line_no") - F.row_number().over(slice_window))
        .groupBy(*_CHECK_KEY, "slice", "run")
        .agg(
            F.min("line_no").alias("first_line"),
            F.max("line_no").alias("last_line"),
            F.count("*").alias("n_rows"),
        )
    )
    # Only ranges at a slice boundary can continue into another slice, so only those share a window partition.
    is_interior = slice_id(spark, "(first_line - 1)") == slice_id(
        spark, "(last_line + 1)"
    )
    cross_slice_window = Window.partitionBy(*_CHECK_KEY, "alone").orderBy("first_line")
    return (
        partial_ranges.withColumn("alone", F.when(is_interior, F.col("first_line")))
        .withColumn(
            "run", F.col("last_line") - F.sum("n_rows").over(cross_slice_window)
        )
        .groupBy(*_CHECK_KEY, "alone", "run")
        .agg(
            F.min("first_line").alias("first_line"),
            F.max("last_line").alias("last_line"),
            F.sum("n_rows").alias("n_rows"),
        )
        .select(
            "upload_id",
            "rule_id",
            "first_line",
            "last_line",
            "column_name",
            "code",
            "n_rows",
        )
    )


def sample_findings(
    findings: DataFrame,
    duplicate_rows: DataFrame,
    samples_per_check: int = SAMPLES_PER_CHECK,
    max_text_length: int = SAMPLE_TEXT_LENGTH,
) -> DataFrame:
    """Return the first few invalid values per check and the first few duplicate keys, truncated to fit in a message.

    A rule's blank cells count as one check and its other findings as another. Counts include all rows with the value.
    """
    duplicate_findings = duplicate_rows.selectExpr(
        "upload_id",
        "line_no",
        "key_rule_id AS rule_id",
        f"'{DUPLICATE_KEY}' AS code",
        "key_value AS value",
        "key_cells",
    )
    all_findings = build_detail_report(findings).unionByName(
        duplicate_findings, allowMissingColumns=True
    )
    # Each line number takes at least three characters with its separator, so this many exceed the truncation limit.
    max_lines = max_text_length // 3 + 2
    group_window = Window.partitionBy("_group")
    groups = (
        _collect_lines_by_slice(all_findings, [*_CHECK_KEY, "value", "key_cells"])
        .selectExpr(
            "_group",
            "slice",
            "size(lines) AS n_rows",
            f"slice(lines, 1, {max_lines}) AS lines",
        )
        .withColumn(
            "lines",
            F.when(
                F.row_number().over(group_window.orderBy("slice")) <= max_lines,
                F.col("lines"),
            ),
        )
        .groupBy("_group")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.expr("sort_array(flatten(collect_list(lines))) AS lines"),
        )
        .selectExpr(
            "_group.*",
            "n_rows",
            "lines[0] AS first_line",
            f"{_format_line_numbers_sql('lines')} AS lines",
        )
    )
    return _top_n_per_check(groups, samples_per_check, max_text_length)


def sample_from_reports(
    grouped_findings: DataFrame, duplicate_keys: DataFrame
) -> DataFrame:
    """Like ``sample_findings``, but uses saved reports instead of rows. A duplicate key lists only its first line."""
    duplicate_groups = duplicate_keys.selectExpr(
        "upload_id",
        "first_line",
        "n_rows",
        f"'{DUPLICATE_KEY}' AS code",
        "key_value AS value",
        "first_line || ', ...' AS lines",
    )
    groups = grouped_findings.where("chunk_no = 1").unionByName(
        duplicate_groups, allowMissingColumns=True
    )
    return _top_n_per_check(groups, SAMPLES_PER_CHECK, SAMPLE_TEXT_LENGTH)


def _top_n_per_check(
    groups: DataFrame, samples_per_check: int, max_text_length: int
) -> DataFrame:
    """Keep the first ``samples_per_check`` groups of each check and truncate their text.

    Spark also applies the ``row_number`` limit before the shuffle, so each window partition stays small.
    """
    check_window = Window.partitionBy(
        "upload_id", "rule_id", F.col("code") == NULL_VALUE
    ).orderBy("first_line")
    return (
        groups.withColumn("sample_no", F.row_number().over(check_window))
        .where(f"sample_no <= {samples_per_check}")
        .withColumns(
            {
                name: truncate_text(F.col(name), max_text_length)
                for name in ("value", "lines")
            }
        )
        .select(
            "upload_id",
            "rule_id",
            "first_line",
            "sample_no",
            "column_name",
            "code",
            "value",
            "n_rows",
            "lines",
        )
    )


def _format_line_numbers_sql(line_numbers: str) -> str:
    return f"array_join(CAST({line_numbers} AS ARRAY<STRING>), ', ')"


def _collect_lines_by_slice(findings: DataFrame, group_columns: list[str]) -> DataFrame:
    return (
        findings.groupBy(*group_columns, slice_id(findings.sparkSession).alias("slice"))
        .agg(F.sort_array(F.collect_list("line_no")).alias("lines"))
        .select(F.struct(*group_columns).alias("_group"), "slice", "lines")
    )
