"""Load strategies and repair jobs for writing typed rows to a target table.

Each job updates the table in a single atomic commit, so an interruption leaves either the old version or the new one.
Incoming rows have the table's columns plus the lineage columns ``upload_id`` and ``line_no``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkintake.functions.values import timestamp_ntz_literal
from sparkintake.operators.prepare import cast_billing_rows
from sparkintake.operators.queue import get_interrupted_uploads
from sparkintake.operators.skew import skew_safe_join, filter_by_id_range
from sparkintake.run import Run
from sparkintake.session import run_concurrently
from sparkintake.sinks.status_log import record_status, merge_outcomes
from sparkintake.sinks.table import ROW_ID, Table
from sparkintake.storage import materialize
from sparkintake.vocabulary import DONE

FILE_KEY = ["client", "source_file"]
_ROW_ORDER_COLUMNS = ["upload_id", "line_no"]


def _count_by_file(rows: DataFrame, name: str) -> DataFrame:
    return rows.groupBy(*FILE_KEY).agg(F.count("*").alias(name))


def _totals_by_file(rows: DataFrame, name: str) -> DataFrame:
    return rows.groupBy(*FILE_KEY).agg(
        F.count("*").alias(name), F.sum("amount").alias("total_amount")
    )


def _join_table_rows(
    target: Table, lookup: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join the table's rows, with row ids, to a lookup that is unique on ``on``. Hot keys are salted by data file."""
    target_rows = target.read_with_row_ids(
        near=None if how == "left" else lookup.select(*on)
    )
    return skew_safe_join(
        target_rows, lookup, how, on, slices=F.hash(f"{ROW_ID}.file_name")
    )


def load_through_staging(
    target: Table, staging: Table, incoming: DataFrame
) -> DataFrame:
    """Overwrite ``staging`` and append it to ``target``. Return the before, staged and after row counts per file."""
    existing_rows = target.read()
    staged_rows = staging.overwrite(incoming.drop(*_ROW_ORDER_COLUMNS))
    target.append(staged_rows)
    return (
        _totals_by_file(target.read(), "n_after")
        .join(_count_by_file(existing_rows, "n_before"), FILE_KEY, "left")
        .join(_count_by_file(staged_rows, "n_staged"), FILE_KEY, "left")
        .fillna(0, ["n_before", "n_staged"])
        .select(*FILE_KEY, "n_before", "n_staged", "n_after", "total_amount")
    )


def deduplicate_and_split_null_keys(
    incoming: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the latest row per key (ordered by upload, then line) and the rows with a null in any key column."""
    has_null_key = F.expr(" OR ".join(f"{name} IS NULL" for name in key))
    value_columns = [
        name for name in incoming.columns if name not in (*key, *_ROW_ORDER_COLUMNS)
    ]
    latest_rows = (
        incoming.where(~has_null_key)
        .groupBy(*key)
        .agg(F.max(F.struct(*_ROW_ORDER_COLUMNS, *value_columns)).alias("last"))
    )
    return latest_rows.select(*key, "last.*").select(*incoming.columns), incoming.where(
        has_null_key
    )


def upsert(
    target: Table, rejects: Table, incoming: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Upsert the latest incoming row for each key, replacing all target rows that match it.

    Rows with a null key column are appended to ``rejects`` unless already there. Returns the table with each row's ``action``.
    """
    latest_rows, null_key_rows = deduplicate_and_split_null_keys(
        materialize(incoming, "incoming"), key
    )
    if rejects.exists():
        null_key_rows = null_key_rows.join(
            rejects.read(), _ROW_ORDER_COLUMNS, "left_anti"
        )
    latest_rows, _ = run_concurrently(
        target.spark,
        lambda: materialize(latest_rows.drop(*_ROW_ORDER_COLUMNS), "winners"),
        lambda: rejects.append(null_key_rows),
    )
    matched_rows = _join_table_rows(target, latest_rows.select(*key), key, "left_semi")
    matched_rows = materialize(matched_rows.select(ROW_ID, *key), "replaced")
    target.replace(matched_rows, latest_rows)
    actions = (
        latest_rows.selectExpr(*key, "false AS was_there")
        .union(matched_rows.selectExpr(*key, "true"))
        .groupBy(*key)
        .agg(F.expr("IF(bool_or(was_there), 'updated', 'inserted') AS action"))
    )
    merged = _join_table_rows(target, actions, key, "left")
    return merged.selectExpr(*target.schema.names, "coalesce(action, 'kept') AS action")


def replace_files(target: Table, uploads: DataFrame, incoming: DataFrame) -> DataFrame:
    """Replace the target rows matching each upload's client and file name with ``incoming``. Return totals per file."""
    file_keys = uploads.selectExpr("client", "stored_name AS source_file", "upload_id")
    rows_to_delete = materialize(
        _join_table_rows(target, file_keys, FILE_KEY, "left_semi").select(
            ROW_ID, *FILE_KEY
        ),
        "removed",
    )
    target.replace(rows_to_delete, incoming.drop(*_ROW_ORDER_COLUMNS))
    return (
        _totals_by_file(target.read(), "n_rows")
        .join(file_keys, FILE_KEY, "left")
        .join(_count_by_file(rows_to_delete, "n_removed"), FILE_KEY, "left")
        .selectExpr(
            *FILE_KEY,
            "upload_id",
            "coalesce(n_removed, 0) AS n_removed",
            "n_rows",
            "total_amount",
        )
    )


def resume_uploads(
    target: Table,
    status_log: Table,
    queue: DataFrame,
    billing_rows: DataFrame,
    run: Run,
) -> DataFrame:
    """Reload the uploads that an interrupted run left partially loaded, and mark them done only after the commit.

    Rows for the same file that were loaded since the upload arrived count as a partial load and are replaced by the
    full upload. This includes rows written by this job, so it is idempotent and safe to restart.
    """
    interrupted_uploads = get_interrupted_uploads(merge_outcomes(queue, status_log))
    uploads = interrupted_uploads.join(
        billing_rows.select("upload_id").distinct(), "upload_id", "left_semi"
    )
    uploads = materialize(
        uploads.select("upload_id", "client", "stored_name", "uploaded_at"),
        "interrupted",
    )
    incoming = cast_billing_rows(
        skew_safe_join(filter_by_id_range(billing_rows, uploads), uploads), run
    )

    files = uploads.withColumnRenamed("stored_name", "source_file")
    is_partial_load = F.expr("loaded_at >= uploaded_at") | (
        F.col("loaded_at") == timestamp_ntz_literal(run.local_time)
    )
    partial_load_rows = _join_table_rows(target, files, FILE_KEY, "inner").where(
        is_partial_load
    )
    rows_to_delete = materialize(
        partial_load_rows.select(ROW_ID, *FILE_KEY), "leftovers"
    )
    target.replace(rows_to_delete, incoming.drop(*_ROW_ORDER_COLUMNS))
    record_status(status_log, files, DONE, run)
    return (
        files.join(_totals_by_file(target.read(), "n_final"), FILE_KEY)
        .join(_count_by_file(incoming, "n_loaded"), FILE_KEY)
        .join(_count_by_file(rows_to_delete, "n_removed"), FILE_KEY, "left")
        .fillna(0, ["n_removed"])
        .selectExpr(
            "upload_id",
            *FILE_KEY,
            "n_removed",
            "n_loaded",
            "n_final",
            "total_amount",
            f"'{DONE}' AS status",
        )
    )


def deduplicate_loads(target: Table, archive: Table) -> DataFrame:
    """Keep only the latest load of each file and drop exact duplicates. Deleted rows are appended to ``archive``."""
    columns = target.schema.names
    rows = target.read_with_row_ids()
    latest_loads = rows.groupBy(*FILE_KEY).agg(F.max("loaded_at").alias("loaded_at"))
    latest_rows = _join_table_rows(
        target, latest_loads, [*FILE_KEY, "loaded_at"], "left_semi"
    )
    deduplicated_rows = latest_rows.groupBy(*columns).agg(F.min(ROW_ID).alias(ROW_ID))
    # Archive the rows before deleting them, so an interruption cannot lose data.
    target.replace(
        archive.append(
            rows.join(deduplicated_rows, ROW_ID, "left_anti").select(*columns, ROW_ID)
        )
    )
    return target.read()
