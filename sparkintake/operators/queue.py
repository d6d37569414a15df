"""Operations on the import queue and its status update log."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkintake import vocabulary as words
from sparkintake.functions.values import timestamp_ntz_literal
from sparkintake.operators.skew import (
    compute_distribution,
    percentile,
    with_previous_row,
)

_LAST_RUN_COLUMNS = ("status", "job_name", "trigger_name", "workspace")


def _latest_upload_ids(queue: DataFrame) -> DataFrame:
    return (
        queue.groupBy("client", "stored_name")
        .agg(F.max("upload_id").alias("upload_id"))
        .select("upload_id")
    )


def get_latest_uploads(queue: DataFrame) -> DataFrame:
    """Return the most recently registered upload for each client and stored name."""
    return queue.join(_latest_upload_ids(queue), "upload_id", "left_semi")


def get_pending_uploads(queue: DataFrame) -> DataFrame:
    """Return the latest uploads that are active and not started.

    A newer upload supersedes an older one even if the newer one is finished or inactive.
    """
    return get_latest_uploads(queue).where(
        f"status = '{words.NOT_STARTED}' AND active = 1"
    )


def get_interrupted_uploads(queue: DataFrame) -> DataFrame:
    """Return the latest uploads that an interrupted run left in the validating or loading status."""
    return get_latest_uploads(queue).where(
        F.col("status").isin(words.VALIDATING, words.LOADING)
    )


def get_waiting_uploads(queue: DataFrame) -> DataFrame:
    """Return uploads that are queued or not started, including inactive and superseded ones."""
    return queue.where(F.col("status").isin(words.NOT_STARTED, words.QUEUED))


def filter_by_feed(
    uploads: DataFrame, client: str | None = None, file_type: str | None = None
) -> DataFrame:
    """Filter uploads by client, file type or both."""
    for column, value in {"client": client, "file_type": file_type}.items():
        uploads = uploads if value is None else uploads.where(F.col(column) == value)
    return uploads


def latest_update(*columns: str) -> Column:
    """Return an aggregate that selects the latest update as a struct, by ``changed_at`` and then ``update_id``."""
    return F.max(F.struct("changed_at", "update_id", *columns))


def apply_updates(
    queue: DataFrame, updates: DataFrame, override_condition: str = "false"
) -> DataFrame:
    """Merge each upload's latest update into the queue, unless the queue already records a later run.

    Rows that match the SQL predicate ``override_condition`` are updated regardless.
    ``applied`` flags the updated rows. The merge is idempotent.
    """
    latest_updates = updates.groupBy("upload_id").agg(
        latest_update(*_LAST_RUN_COLUMNS).alias("latest")
    )
    column_mapping = {
        **{column: column for column in _LAST_RUN_COLUMNS},
        "last_run_at": "changed_at",
    }
    update_condition = f"last_run_at IS NULL OR last_run_at <= latest.changed_at OR {override_condition}"
    return (
        queue.join(latest_updates, "upload_id", "left")
        .withColumn(
            "applied", F.expr(f"latest IS NOT NULL AND ({update_condition}) IS TRUE")
        )
        .withColumns(
            {
                target: F.expr(f"IF(applied, latest.{source}, {target})")
                for target, source in column_mapping.items()
            }
        )
        .drop("latest")
    )


def compute_status_durations(updates: DataFrame, queue: DataFrame) -> DataFrame:
    """Compute the count and duration statistics, in seconds, for each client and status transition."""
    distinct_updates = updates.select(
        "upload_id", "changed_at", "update_id", "status"
    ).distinct()
    epoch_hour = F.expr(
        "(changed_at - TIMESTAMP_NTZ '1970-01-01 00:00:00') div INTERVAL 1 HOUR"
    )
    group_columns = ["client", "from_status", "to_status"]
    transitions = (
        with_previous_row(
            distinct_updates,
            ["upload_id"],
            ["changed_at", "update_id"],
            ["changed_at", "status"],
            epoch_hour,
        )
        .where("previous IS NOT NULL")
        .join(queue.select("upload_id", "client"), "upload_id")
        .selectExpr(
            "client",
            "previous.status AS from_status",
            "status AS to_status",
            "(changed_at - previous.changed_at) div INTERVAL 1 SECOND AS seconds",
        )
    )
    return (
        compute_distribution(transitions, group_columns, "seconds")
        .groupBy(*group_columns)
        .agg(
            F.sum("n").alias("n_steps"),
            F.expr("sum(seconds * n) / sum(n) AS mean_seconds"),
            percentile("seconds", 50).alias("p50_seconds"),
            percentile("seconds", 95).alias("p95_seconds"),
            F.max("seconds").alias("max_seconds"),
        )
    )


def find_stuck_uploads(
    updates: DataFrame,
    queue: DataFrame,
    now: datetime,
    timeout: timedelta = timedelta(hours=2),
) -> DataFrame:
    """Find uploads whose latest update has a validating or loading status and is older than ``timeout``."""
    upload_states = updates.groupBy("upload_id").agg(
        latest_update("status").alias("latest"),
        F.expr(
            f"count(DISTINCT IF(status = '{words.VALIDATING}', update_id, NULL)) AS n_attempts"
        ),
    )
    is_in_progress = F.col("latest.status").isin(words.VALIDATING, words.LOADING)
    return (
        upload_states.where(
            is_in_progress
            & (F.col("latest.changed_at") < timestamp_ntz_literal(now - timeout))
        )
        .join(queue.select("upload_id", "client", "stored_name"), "upload_id", "left")
        .join(
            _latest_upload_ids(queue).withColumn("is_newest", F.lit(True)),
            "upload_id",
            "left",
        )
        .selectExpr(
            "upload_id",
            "client",
            "stored_name",
            "latest.status",
            "latest.changed_at AS stuck_since",
            "n_attempts",
            "client IS NOT NULL AND is_newest IS NULL AS superseded",
        )
    )


def reconcile_loads(uploads: DataFrame, final_table: DataFrame) -> DataFrame:
    """Reconcile the loads recorded in the queue against the final table, per client and file name."""
    expected = uploads.groupBy("client", F.col("stored_name").alias("source_file")).agg(
        F.count("*").alias("n_uploads"),
        F.expr(f"count_if(status = '{words.DONE}') AS n_done"),
    )
    actual = final_table.groupBy("client", "source_file").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("loaded_at").alias("n_loads"),
        F.sum("amount").alias("total_amount"),
    )
    verdict_sql = """CASE WHEN n_uploads = 0 THEN 'UNKNOWN_FILE'
                      WHEN n_done > 0 AND n_rows = 0 THEN 'NOT_LOADED'
                      WHEN n_done = 0 AND n_rows > 0 THEN 'LEFTOVER'
                      WHEN n_loads > n_done THEN 'RELOADED'
                      ELSE 'OK' END"""
    return (
        expected.join(actual, ["client", "source_file"], "full")
        .fillna(0, ["n_uploads", "n_done", "n_rows", "n_loads"])
        .withColumn("verdict", F.expr(verdict_sql))
    )
