"""Cross-upload comparisons: re-sent files, duplicate files, header changes and overlapping invoice lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkintake.operators.components import connected_components
from sparkintake.operators.skew import (
    skew_safe_join,
    with_running_total,
    slice_id,
    with_previous_row,
)
from sparkintake.storage import materialize
from sparkintake.vocabulary import FEED_KEY

_PAIR_KEY = ["later_id", "previous_upload_id"]


def pair_resent_uploads(uploads: DataFrame) -> DataFrame:
    """Pair each upload with the previous upload that has the same client and stored name.

    Each pair is keyed by ``later_id`` and ``previous_upload_id``, and has two rows, one per ``upload_id``.
    """
    with_previous = with_previous_row(
        uploads, ["client", "stored_name"], order=["upload_id"], carry=["upload_id"]
    )
    resent_uploads = with_previous.where("previous IS NOT NULL")
    pairs = resent_uploads.selectExpr(
        "upload_id AS later_id", "previous.upload_id AS previous_upload_id"
    )
    return materialize(
        pairs.withColumn("upload_id", F.explode(F.array(*_PAIR_KEY))), "resend-pairs"
    )


def row_changes(
    rows: DataFrame, pairs: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the rows added, removed or changed by the later upload of each pair. Duplicate keys use their first row.

    The two versions are compared in one aggregation instead of a join, so a skewed placeholder key is reduced map-side
    before the shuffle.
    """
    versions = (
        skew_safe_join(rows, pairs)
        .withColumn("row", F.struct("line_no", F.array(*columns).alias("cells")))
        .groupBy(*_PAIR_KEY, *key)
        .agg(
            F.expr("min(row) FILTER (WHERE upload_id = later_id) AS later"),
            F.expr("min(row) FILTER (WHERE upload_id <> later_id) AS earlier"),
        )
        .where("NOT later.cells <=> earlier.cells")
    )
    changed_columns = F.filter(
        F.lit(list(columns)),
        lambda _, index: ~F.get("later.cells", index).eqNullSafe(
            F.get("earlier.cells", index)
        ),
    )
    return versions.select(
        F.col("later_id").alias("upload_id"),
        "previous_upload_id",
        *key,
        F.expr(
            "CASE WHEN earlier IS NULL THEN 'added' WHEN later IS NULL THEN 'removed' ELSE 'changed' END AS change"
        ),
        "later.line_no",
        F.col("earlier.line_no").alias("previous_line_no"),
        F.when(
            F.isnotnull("later") & F.isnotnull("earlier"),
            F.array_join(changed_columns, ", "),
        ).alias("changed_columns"),
    )


def fix_report(findings: DataFrame, pairs: DataFrame, key: Sequence[str]) -> DataFrame:
    """Count the fixed, remaining and new findings of each pair. Findings are matched on row key, rule and code."""
    counts = (
        skew_safe_join(findings, pairs)
        .groupBy(*_PAIR_KEY, *key, "rule_id", "code")
        .agg(
            F.expr("bool_or(upload_id = later_id) AS after"),
            F.expr("bool_or(upload_id <> later_id) AS before"),
        )
        .groupBy(*_PAIR_KEY)
        .agg(
            F.expr("count_if(NOT after) AS n_fixed"),
            F.expr("count_if(before AND after) AS n_remaining"),
            F.expr("count_if(NOT before) AS n_new"),
        )
    )
    all_pairs = pairs.where("upload_id = later_id").select(*_PAIR_KEY)
    return (
        all_pairs.join(counts, _PAIR_KEY, "left")
        .fillna(0)
        .withColumnRenamed("later_id", "upload_id")
    )


def find_key_conflicts(
    incoming: DataFrame, target: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the incoming keys that appear in multiple uploads or already exist in the target table."""
    incoming_counts = (
        incoming.dropna(subset=list(key))
        .groupBy(*key, "upload_id")
        .count()
        .groupBy(*key)
        .agg(
            F.count("*").alias("n_uploads"),
            F.sum("count").alias("n_rows"),
            F.min("upload_id").alias("first_upload_id"),
            F.max("upload_id").alias("last_upload_id"),
        )
    )
    loaded_counts = target.groupBy(*key).agg(F.count("*").alias("n_loaded"))
    return (
        incoming_counts.join(loaded_counts, list(key), "left")
        .fillna(0, ["n_loaded"])
        .where("n_uploads > 1 OR n_loaded > 0")
    )


def find_duplicate_files(files: DataFrame, queue: DataFrame) -> DataFrame:
    """Return non-empty files that are byte-identical to an earlier file of the same feed.

    Only SHA-256 digests are shuffled, not file contents.
    """
    digests = files.selectExpr(
        "upload_id",
        "bigint(length(content)) AS n_bytes",
        "sha2(content, 256) AS digest",
    )
    queued_files = digests.join(queue, "upload_id").withColumn(
        "print", F.struct(*FEED_KEY, "n_bytes", "digest")
    )
    fingerprints = materialize(
        queued_files.where("n_bytes > 0").select("upload_id", "stored_name", "print"),
        "prints",
    )
    originals = (
        fingerprints.groupBy("print")
        .agg(
            F.expr("min(struct(upload_id, stored_name)) AS original"),
            F.count("*").alias("n_files"),
        )
        .where("n_files > 1")
    )
    return (
        skew_safe_join(
            fingerprints,
            originals,
            on=["print"],
            slices=slice_id(files.sparkSession, "upload_id"),
        )
        .where("upload_id > original.upload_id")
        .selectExpr(
            "upload_id",
            "original.upload_id AS first_upload_id",
            "print.n_bytes",
            "stored_name = original.stored_name AS same_name",
        )
    )


def header_changes(files: DataFrame) -> DataFrame:
    """Return files whose header differs from the feed's previous file, with the column names added and removed."""
    headers = files.where("header IS NOT NULL").selectExpr(
        "upload_id", *FEED_KEY, "transform(header, name -> coalesce(name, '')) AS names"
    )
    return (
        with_previous_row(headers, FEED_KEY, ["upload_id"], ["upload_id", "names"])
        .where("names <> previous.names")
        .withColumn("added", F.array_except("names", "previous.names"))
        .withColumn("removed", F.array_except("previous.names", "names"))
        .selectExpr(
            "upload_id",
            "previous.upload_id AS previous_upload_id",
            *FEED_KEY,
            "array_join(sort_array(added), '; ') AS added",
            "array_join(sort_array(removed), '; ') AS removed",
            "size(added) + size(removed) = 0 AS same_names",
        )
    )


def overlap_groups(
    rows: DataFrame, uploads: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Group ``uploads`` that share a ``key`` value, directly or transitively, and assign a load order in each group.

    Uploads that share a value each get an edge to the lowest of their ids, connecting them without a pairwise join.
    """
    upload_keys = materialize(rows.select(*key, "upload_id").distinct(), "holders")
    shared_keys = (
        upload_keys.groupBy(*key)
        .agg(F.min("upload_id").alias("lower"), F.count("*").alias("n"))
        .where("n > 1")
    )
    overlaps = skew_safe_join(
        upload_keys,
        shared_keys,
        on=key,
        slices=slice_id(rows.sparkSession, "upload_id"),
    )
    edges = overlaps.where("upload_id > lower").selectExpr("upload_id AS node", "lower")
    roots = connected_components(edges).withColumnRenamed("node", "upload_id")
    members = uploads.join(roots, "upload_id", "left").selectExpr(
        "upload_id", "coalesce(lower, upload_id) AS group_id"
    )
    ranked = with_running_total(
        materialize(members, "members"), ["group_id"], "upload_id", F.lit(1)
    )
    return ranked.selectExpr(
        "upload_id", "group_id", "total AS group_size", "running AS load_order"
    )
