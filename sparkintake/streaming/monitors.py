"""Streaming aggregations over feed rows and status updates.

Each function processes all available input, stores its result and checkpoint in ``state_dir``, and returns the result.
No watermark is set, because late rows must always be counted. State keyed by invoice line or update therefore grows
without bound, and is kept in RocksDB unless the session configures another state store.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkintake.catalog.model import Feed
from sparkintake.operators.checks import Rulebook
from sparkintake.operators.queue import latest_update
from sparkintake.operators.rules import find_violations
from sparkintake.operators.skew import skew_safe_join, slice_id
from sparkintake.streaming.runner import StreamingAggregateStore
from sparkintake.vocabulary import DONE, FAILED, FEED_KEY, VALIDATING

_UPLOAD_ID_RANGE_EXPRS = (
    "min(upload_id) AS first_upload_id",
    "max(upload_id) AS last_upload_id",
)


def count_violations(
    stream: DataFrame, feeds: Sequence[Feed], config: Rulebook, state_dir: str
) -> DataFrame:
    """Count the violations in a stream of feed rows by rule and code."""
    counts = (
        find_violations(stream, feeds, config, keep=FEED_KEY)
        .groupBy("rule_id", "code", *FEED_KEY, "column_name")
        .agg(F.count("*").alias("n_findings"), *map(F.expr, _UPLOAD_ID_RANGE_EXPRS))
    )
    return StreamingAggregateStore(
        stream.sparkSession, state_dir, ["rule_id", "code"]
    ).follow(counts)


def monitor_duplicate_keys(
    stream: DataFrame, key_columns: Sequence[str], state_dir: str
) -> DataFrame:
    """Return the keys that occur more than once in a stream, across all uploads and micro-batches."""
    counts = stream.groupBy(*key_columns).agg(
        F.count("*").alias("n_rows"), *map(F.expr, _UPLOAD_ID_RANGE_EXPRS)
    )
    return StreamingAggregateStore(stream.sparkSession, state_dir, key_columns).follow(
        counts.where("n_rows > 1")
    )


def track_status(updates: DataFrame, state_dir: str) -> DataFrame:
    """Track each upload's latest status, tolerating late, duplicate and out-of-order updates."""
    latest_status = (
        updates.dropDuplicates(["update_id"])
        .groupBy("upload_id")
        .agg(
            latest_update("status", "trigger_name").alias("latest"),
            F.count("*").alias("n_updates"),
            F.expr(f"count_if(status = '{FAILED}') AS n_errors"),
        )
        .select(
            "upload_id",
            "latest.status",
            "latest.changed_at",
            "latest.trigger_name",
            "n_updates",
            "n_errors",
        )
    )
    return StreamingAggregateStore(
        updates.sparkSession, state_dir, ["upload_id"]
    ).follow(latest_status)


def count_status_by_hour(
    updates: DataFrame, queue: DataFrame, state_dir: str
) -> DataFrame:
    """Count status updates per client and event-time hour, along with how many arrived more than an hour late."""
    hour_start = F.expr(
        "CAST(date(changed_at) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour(changed_at)) AS hour_start"
    )
    salt = slice_id(updates.sparkSession, "update_id")
    counts = (
        skew_safe_join(
            updates.dropDuplicates(["update_id"]),
            queue.select("upload_id", "client"),
            slices=salt,
        )
        .groupBy("client", hour_start)
        .agg(
            F.count("*").alias("n_updates"),
            F.expr(f"count_if(status = '{VALIDATING}') AS n_started"),
            F.expr(f"count_if(status = '{DONE}') AS n_done"),
            F.expr(f"count_if(status = '{FAILED}') AS n_failed"),
            F.expr("count_if(received_at > changed_at + INTERVAL 1 HOUR) AS n_late"),
        )
    )
    return StreamingAggregateStore(
        updates.sparkSession, state_dir, ["client", "hour_start"]
    ).follow(counts)
