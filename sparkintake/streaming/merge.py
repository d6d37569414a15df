"""Streaming upsert of typed rows into a final table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sparkintake.plans.final_table import deduplicate_and_split_null_keys
from sparkintake.session import run_concurrently
from sparkintake.sinks.table import ROW_ID, Table
from sparkintake.storage import materialize
from sparkintake.streaming.runner import process_available_batches


def merge_stream(
    stream: DataFrame,
    key_columns: Sequence[str],
    target: Table,
    rejects: Table,
    checkpoint_dir: str,
) -> None:
    """Upsert ``stream`` into ``target`` by ``key_columns``, and append rows with a null key column to ``rejects``.

    For each key, the row with the highest ``(upload_id, line_no)`` is kept, regardless of arrival order. If
    ``key_columns`` is the table's bucketing key, a micro-batch reads and rewrites only the affected buckets.
    """
    key_columns = list(key_columns)

    def upsert(latest_df: DataFrame, batch_id: int) -> None:
        if not target.exists():
            target.append(latest_df, batch_id)
        elif not target.has_batch(batch_id):
            latest_df = materialize(latest_df, "winners")
            candidates_df = target.read_with_row_ids(near=latest_df)
            existing_df = candidates_df.selectExpr(
                *key_columns, "(upload_id, line_no) AS stored_place", ROW_ID
            )
            upserts_df = latest_df.join(existing_df, key_columns, "left").where(
                "coalesce(stored_place < (upload_id, line_no), true)"
            )
            upserts_df = materialize(upserts_df, "newer")
            target.replace(
                upserts_df.where("stored_place IS NOT NULL"),
                upserts_df.select(*latest_df.columns),
                batch_id,
            )

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_df, null_key_df = deduplicate_and_split_null_keys(batch_df, key_columns)
        reject_jobs = (
            []
            if rejects.has_batch(batch_id)
            else [lambda: rejects.append(null_key_df, batch_id)]
        )
        run_concurrently(
            batch_df.sparkSession, lambda: upsert(latest_df, batch_id), *reject_jobs
        )

    process_available_batches(stream, checkpoint_dir, handle_batch)
