"""Data quality analysis: monthly trends, silent numeric changes, and the impact of rule changes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkintake import vocabulary as words
from sparkintake.catalog.model import Feed, materialize_feed_summary
from sparkintake.functions import values
from sparkintake.operators.checks import Cell, Rulebook
from sparkintake.operators.rules import find_violations, is_numeric, get_known_rules
from sparkintake.operators.slots import slot_label
from sparkintake.vocabulary import FEED_KEY

_OLD, _NEW = 1, 2
_SILENT_CHANGE = "SilentChange"
_PLAIN_AMOUNT = r"^[0-9]++(?:,[0-9]{0,2}+)?\z"


def monthly_quality(uploads: DataFrame, findings: DataFrame) -> DataFrame:
    """Aggregate upload and finding totals by feed and month of ``uploaded_at``. ``uploads`` must have ``n_rows``."""
    # Count each invalid row once, under its lowest code.
    counts_by_code = (
        findings.groupBy("upload_id", "line_no")
        .agg(F.expr("sort_array(collect_list(code)) AS codes"))
        .selectExpr("upload_id", "posexplode(codes) AS (place, code)")
        .groupBy("upload_id", "code")
        .agg(
            F.count("*").alias("n_findings"),
            F.expr("count_if(place = 0) AS n_bad_rows"),
        )
    )
    group_columns = [*FEED_KEY, "upload_month"]
    # Likewise, count each upload once, under its lowest code or under null if it has no findings.
    return (
        uploads.withColumn("upload_month", F.expr("trunc(date(uploaded_at), 'MONTH')"))
        .join(counts_by_code, "upload_id", "left")
        .withColumn(
            "is_first",
            F.row_number().over(Window.partitionBy("upload_id").orderBy("code")) == 1,
        )
        .groupBy(*group_columns, "code")
        .agg(
            F.expr("count_if(is_first) AS n_uploads"),
            F.expr("sum(IF(is_first, n_rows, 0)) AS n_rows"),
            F.expr("coalesce(sum(n_bad_rows), 0) AS n_bad_rows"),
            F.expr("coalesce(sum(n_findings), 0) AS n_findings"),
        )
        .groupBy(*group_columns)
        .agg(
            F.sum("n_uploads").alias("n_uploads"),
            F.expr("sum(IF(code IS NULL, n_uploads, 0)) AS n_clean_uploads"),
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_bad_rows").alias("n_bad_rows"),
            F.sum("n_findings").alias("n_findings"),
            F.expr("sum(n_bad_rows) / sum(n_rows) AS bad_share"),
            F.expr("min(struct(-n_findings, code)).code AS top_code"),
        )
    )


def find_silent_changes(
    rows: DataFrame, feeds: Sequence[Feed], config: Rulebook
) -> DataFrame:
    """Find numbers that pass validation but parse to a likely unintended value (``read_as``), with the ``reason``."""

    def with_silent_change_rules(feed: Feed) -> Feed:
        numeric_rules = filter(is_numeric, feed.rules)
        return replace(
            feed,
            rules=[
                replace(rule, rule_name=_SILENT_CHANGE, required=False)
                for rule in numeric_rules
            ],
        )

    candidates = find_violations(
        rows,
        list(map(with_silent_change_rules, feeds)),
        config.register(_SILENT_CHANGE, _change_reason),
    )
    value = F.col("value")
    parsed_integer = values.integer_value(value).cast(values.AMOUNT_TYPE)
    parsed_value = F.when(
        F.col("parameter") == words.INTEGER_TYPE, parsed_integer
    ).otherwise(values.decimal_value(value))
    return (
        candidates.withColumn("read_as", parsed_value)
        .where("read_as IS NOT NULL")
        .selectExpr(
            "upload_id",
            "line_no",
            "rule_id",
            "column_name",
            "value",
            "read_as",
            "code AS reason",
        )
    )


def _change_reason(cell: Cell) -> Column:
    return (
        F.when(values.has_misplaced_dot(cell.value), "MISPLACED_DOT")
        .when(
            cell.parameter == words.INTEGER_TYPE,
            F.when(cell.value.rlike(",0*+[1-9]"), "FRACTION_CUT"),
        )
        .when(
            ~cell.value.rlike(_PLAIN_AMOUNT),
            F.when(values.decimal_places(cell.value) > 2, "ROUNDED"),
        )
    )


def compare_rules(
    rows: DataFrame,
    old_feeds: Sequence[Feed],
    new_feeds: Sequence[Feed],
    config: Rulebook,
) -> DataFrame:
    """Count the cells flagged by both rule sets or by only one, per feed in ``new_feeds``, slot and code.

    Both sets are evaluated in a single scan, and a rule they share is evaluated once.
    """
    old_feeds_by_key = {(feed.client, feed.file_type): feed for feed in old_feeds}

    def merge_rule_versions(feed: Feed) -> Feed:
        version_masks = {}
        for version_bit, feed_version in (
            (_OLD, old_feeds_by_key.get((feed.client, feed.file_type))),
            (_NEW, feed),
        ):
            for rule in get_known_rules(feed_version, config) if feed_version else []:
                normalized_rule = replace(rule, rule_id=0, column_name=None)
                version_masks[normalized_rule] = (
                    version_masks.get(normalized_rule, 0) | version_bit
                )
        return replace(
            feed,
            rules=[
                replace(normalized_rule, rule_id=mask)
                for normalized_rule, mask in version_masks.items()
            ],
        )

    return (
        find_violations(
            rows, list(map(merge_rule_versions, new_feeds)), config, keep=FEED_KEY
        )
        .groupBy(*FEED_KEY, "slot", "code", "upload_id", "line_no")
        .agg(F.bit_or("rule_id").alias("sides"))
        .groupBy(*FEED_KEY, slot_label(F.col("slot")).alias("slot"), "code")
        .agg(
            F.expr(f"count_if(sides = {_OLD | _NEW}) AS n_both"),
            F.expr(f"count_if(sides = {_OLD}) AS n_old_only"),
            F.expr(f"count_if(sides = {_NEW}) AS n_new_only"),
        )
    )


def sample_per_feed(rows: DataFrame, sample_size: int, seed: int = 0) -> DataFrame:
    """Sample exactly ``sample_size`` rows per feed, or all rows if it has fewer, and add the feed's ``n_rows``.

    Uses bottom-k sampling on a hash of ``upload_id`` and ``line_no``. A first pass counts hashes by bit length to find
    an upper bound for the sampled hashes, so only about twice ``sample_size`` rows per feed are ranked, regardless of
    the feed's size.
    """
    hashed_rows = rows.withColumns(
        {
            "_feed": F.struct(*FEED_KEY),
            "_ticket": F.expr(
                f"shiftrightunsigned(xxhash64({seed}, upload_id, line_no), 1)"
            ),
        }
    ).withColumn("_bits", F.expr("int(log2(_ticket + 1D))"))
    feed_window = Window.partitionBy("_feed")
    thresholds = (
        hashed_rows.groupBy("_feed", "_bits")
        .count()
        .withColumn(
            "n_below",
            F.sum("count").over(feed_window.orderBy("_bits")) - F.col("count"),
        )
        .groupBy("_feed")
        .agg(
            F.sum("count").alias("n_rows"),
            F.expr(f"max(_bits) FILTER (WHERE n_below < {sample_size}) AS _reach"),
        )
    )
    return (
        hashed_rows.join(materialize_feed_summary(thresholds), "_feed")
        .where("_bits <= _reach")
        .withColumn(
            "_rank",
            F.row_number().over(feed_window.orderBy("_ticket", "upload_id", "line_no")),
        )
        .where(f"_rank <= {sample_size}")
        .selectExpr(*rows.columns, "n_rows")
    )
