"""Append-only log of the status changes that jobs make to each upload."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkintake.functions.values import timestamp_ntz_literal
from sparkintake.operators.queue import apply_updates, get_latest_uploads
from sparkintake.run import Run
from sparkintake.sinks.table import Table
from sparkintake.sources.database import Database
from sparkintake.storage import materialize
from sparkintake.vocabulary import DONE, FAILED, FEED_KEY, NOT_STARTED

# Limits small-file overhead: every run appends a few small parts, and every later run has to open them all.
MAX_PARTS_BEFORE_COMPACTION = 32

# Each commit gets its own ID range, so new IDs can be generated without scanning the log. Each task has 2 ** 33 IDs.
_MAX_WRITERS = 64
_IDS_PER_CHANGE = _MAX_WRITERS << 33


def record_status(
    log: Table, uploads_df: DataFrame, status: Column | str, run: Run
) -> None:
    """Append one status update per upload, using the ``status_updates`` schema.

    All updates in a run use its start time as their timestamp. Update IDs increase across appends to preserve order.
    """
    batch_id = log.last_batch + 1
    run_timestamp = timestamp_ntz_literal(run.local_time)
    log.append(
        uploads_df.coalesce(_MAX_WRITERS).select(
            (F.monotonically_increasing_id() + (batch_id + 1) * _IDS_PER_CHANGE).alias(
                "update_id"
            ),
            "upload_id",
            F.lit(status).alias("status"),
            run_timestamp.alias("changed_at"),
            run_timestamp.alias("received_at"),
            F.lit(run.job_name).alias("job_name"),
            F.lit(run.trigger_name).alias("trigger_name"),
            F.lit(run.workspace).alias("workspace"),
        ),
        batch_id,
    )
    log.compact(MAX_PARTS_BEFORE_COMPACTION)


def merge_outcomes(
    queue_df: DataFrame, log: Table, statuses: Sequence[str] = (DONE, FAILED)
) -> DataFrame:
    """Return the queue with the terminal ``statuses`` and requeue events from ``log`` applied.

    In-progress updates are ignored. Uploads marked as failed in the queue take the logged status regardless of timestamp.
    """
    if not log.exists():
        return queue_df
    return apply_updates(
        queue_df,
        log.read().where(F.col("status").isin(NOT_STARTED, *statuses)),
        f"status = '{FAILED}'",
    )


def requeue_failed(
    queue_df: DataFrame, log: Table, run: Run, feeds: DataFrame | None = None
) -> DataFrame:
    """Reset the latest uploads that are active and failed to pending, and return them. Optionally filter by ``feeds``."""
    failed_df = get_latest_uploads(merge_outcomes(queue_df, log)).where(
        f"status = '{FAILED}' AND active = 1"
    )
    selected_df = (
        failed_df if feeds is None else failed_df.join(feeds, FEED_KEY, "left_semi")
    )
    requeued_df = materialize(selected_df.select("upload_id", *FEED_KEY), "requeued")
    record_status(log, requeued_df, NOT_STARTED, run)
    return requeued_df


def sync_status_to_database(
    log: Table, database: Database, table_name: str, post_sync_sql: str | None = None
) -> None:
    """Append missing updates to a database table, then run ``post_sync_sql``, e.g. to merge them into a queue table.

    The table must only contain updates from this log. Updates that an interrupted run missed are sent by the next run.
    """
    synced_ids_df = database.read(
        f"SELECT update_id FROM {table_name}", split_by="update_id"
    ).toDF("update_id")
    database.append(
        materialize(log.read().join(synced_ids_df, "update_id", "left_anti"), "unsent"),
        table_name,
    )
    if post_sync_sql:
        database.execute(post_sync_sql)
