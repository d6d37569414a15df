"""Data quality gates that reject whole uploads or quarantine individual rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkintake.catalog.model import FEED_FIELDS, Feed, broadcast_table
from sparkintake.operators.checks import Rulebook
from sparkintake.operators.keys import DUPLICATE_KEY, find_duplicate_keys, with_key
from sparkintake.operators.rules import (
    find_violations,
    get_known_rules,
    with_row_findings,
)
from sparkintake.operators.skew import skew_safe_join
from sparkintake.sinks.report_folder import ReportFolder
from sparkintake.vocabulary import FEED_KEY

NO_RULES = "NO_RULES"
UNLISTED = "UNLISTED"


def filter_valid_uploads(
    uploads: DataFrame,
    rows: DataFrame,
    feeds: Sequence[Feed],
    config: Rulebook,
    report_folder: ReportFolder,
) -> DataFrame:
    """Return the feed rows of uploads that pass every check. Save rejected uploads and their reasons as ``held_back``.

    An upload whose feed has no cell rules is also rejected, because it cannot be validated.
    """
    feeds_with_rules = [
        feed.identity for feed in feeds if get_known_rules(feed, config)
    ]
    uploads_without_rules = uploads.join(
        broadcast_table(rows.sparkSession, feeds_with_rules, FEED_FIELDS),
        FEED_KEY,
        "left_anti",
    )
    errors = (
        find_violations(rows, feeds, config)
        .select("upload_id", "code")
        .union(
            find_duplicate_keys(with_key(rows, feeds)).select(
                "upload_id", F.lit(DUPLICATE_KEY)
            )
        )
        .union(uploads_without_rules.select("upload_id", F.lit(NO_RULES)))
    )
    reasons = F.expr(
        "array_join(sort_array(collect_list(code || '=' || count)), ', ') AS reasons"
    )
    rejected_uploads = (
        errors.groupBy("upload_id", "code").count().groupBy("upload_id").agg(reasons)
    )
    return skew_safe_join(
        rows,
        report_folder.save("held_back", rejected_uploads).select("upload_id"),
        "left_anti",
    )


def quarantine_rows(
    rows: DataFrame,
    columns: Sequence[str],
    feeds: Sequence[Feed],
    config: Rulebook,
    output_dir: str,
) -> DataFrame:
    """Write each feed row, with its ``columns`` unchanged, to one of two partitions, and read both back.

    Rows with a violation or a null client go to ``<output_dir>/destination=quarantine`` with their ``reasons``; the rest
    go to ``<output_dir>/destination=accepted``. A single write produces both partitions, so no row can be lost.
    """
    reasons_sql = """array_join(transform(array_distinct(transform(findings, f -> (f.slot, f.code))),
                                             f -> '_c' || f.slot || ':' || f.code), ', ')"""
    classified_rows = with_row_findings(rows, feeds, config).selectExpr(
        "upload_id",
        "line_no",
        *columns,
        "bigint(size(findings)) AS n_findings",
        f"CASE WHEN client IS NULL THEN '{UNLISTED}' WHEN size(findings) > 0 THEN {reasons_sql} END AS reasons",
        "IF(client IS NULL OR size(findings) > 0, 'quarantine', 'accepted') AS destination",
    )
    classified_rows.write.partitionBy("destination").parquet(output_dir)
    return rows.sparkSession.read.schema(classified_rows.schema).parquet(output_dir)
