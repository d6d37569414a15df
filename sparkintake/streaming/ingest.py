"""Incremental validation of the files that have landed since the last run.

A file stream records new files in the small ``waiting`` table. Files whose upload is in the queue are then validated and
removed from that table. The cost of a run therefore depends on its new files, not on the size of the queue or history.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkintake.catalog.model import Feed
from sparkintake.operators import structure
from sparkintake.operators.checks import Rulebook
from sparkintake.operators.reports import build_detail_report
from sparkintake.operators.rules import find_violations
from sparkintake.session import run_concurrently
from sparkintake.sinks.table import Table
from sparkintake.sources.deliveries import (
    Deliveries,
    build_expected_files,
    read_deliveries,
)
from sparkintake.sources.landing import landing_file_name
from sparkintake.storage import Folder
from sparkintake.streaming.runner import (
    MAX_PARTS_BEFORE_COMPACTION,
    NO_AGE_LIMIT,
    process_available_batches,
)

OUTCOME_SCHEMA = "upload_id bigint, outcome string, n_rows bigint, n_ragged bigint, n_findings bigint, n_bad_rows bigint"
_TABLE_NAMES = ("waiting", "due", "findings", "outcomes")
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def ingest_new_files(
    queue: DataFrame,
    feeds: Sequence[Feed],
    config: Rulebook,
    landing_dir: str,
    state_dir: str,
    day: str | None = None,
) -> DataFrame:
    """Validate all new files in ``landing_dir``, then stop and return the outcomes of all runs so far.

    ``state_dir`` holds the checkpoint and the persistent ``findings`` and ``outcomes`` tables. An interrupted run is
    completed by the next one without writing duplicates. A file that lands before its upload is in ``queue`` is
    validated by the first run after the upload appears. A file stream tracks every file in its directory, so land
    files in one subdirectory per ``day``; only that subdirectory is then listed and tracked.
    """
    spark = queue.sparkSession
    waiting, due, findings, outcomes = (
        Table(spark, f"{state_dir}/{name}") for name in _TABLE_NAMES
    )

    def validate_due_files() -> None:
        """Validate the ``due`` batch. Writes are idempotent and ``outcomes`` commits last, so retries are always safe."""
        batch_id = due.last_batch
        deliveries = read_deliveries(
            build_expected_files(due.read(), feeds), landing_dir
        ).matched_by_name()
        new_findings = build_detail_report(
            find_violations(deliveries.data_rows(), feeds, config)
        )
        stored_findings, _ = run_concurrently(
            spark,
            lambda: (
                new_findings
                if findings.has_batch(batch_id)
                else findings.append(new_findings, batch_id)
            ),
            lambda: waiting.overwrite(
                waiting.read().join(deliveries.files, "file_name", "left_anti")
            ),
        )
        outcomes.append(_build_outcomes(deliveries, stored_findings), batch_id)
        for table in (findings, outcomes):
            table.compact(MAX_PARTS_BEFORE_COMPACTION)

    if due.last_batch > outcomes.last_batch:
        validate_due_files()
    prefix = f"{day}/" if day else ""
    checkpoint_dir = f"{state_dir}/progress/{day or 'all'}"
    file_stream = spark.readStream.load(
        f"{landing_dir}/{prefix}", "binaryFile", _FILE_SCHEMA, **NO_AGE_LIMIT
    )
    process_available_batches(
        file_stream,
        checkpoint_dir,
        partial(_record_new_files, waiting, checkpoint_dir, prefix),
    )

    if waiting.exists():
        files_by_name = waiting.read().groupBy(
            F.substring_index("file_name", "/", -1).alias("name")
        )
        matched_uploads = queue.join(
            files_by_name.agg(F.min("file_name").alias("file_name")),
            landing_file_name() == F.col("name"),
        )
        if not matched_uploads.isEmpty():
            due.overwrite(matched_uploads, outcomes.last_batch + 1)
            validate_due_files()
    return (
        outcomes.read()
        if outcomes.exists()
        else spark.createDataFrame([], OUTCOME_SCHEMA)
    )


def _record_new_files(
    waiting: Table, progress: str, prefix: str, batch: DataFrame, batch_id: int
) -> None:
    """Append the batch's file names to ``waiting``, using the checkpoint's source log since empty files yield no rows."""
    source_log = Folder(waiting.spark, f"{progress}/sources/0")
    log_file = (
        str(batch_id) if source_log.holds(str(batch_id)) else f"{batch_id}.compact"
    )
    files = waiting.spark.read.json(
        f"{source_log.uri}/{log_file}", "path string, batchId bigint"
    ).where(f"batchId = {batch_id}")
    waiting.append(
        files.select(
            F.concat(F.lit(prefix), F.substring_index("path", "/", -1)).alias(
                "file_name"
            )
        )
    )


def _build_outcomes(deliveries: Deliveries, findings: DataFrame) -> DataFrame:
    finding_counts = findings.groupBy("upload_id").agg(
        F.count("*").alias("n_findings"),
        F.count_distinct("line_no").alias("n_bad_rows"),
    )
    files = structure.with_row_counts(deliveries.files, deliveries.ragged_lines())
    return files.join(finding_counts, "upload_id", "left").selectExpr(
        "upload_id",
        f"""CASE WHEN kind IS NULL THEN '{structure.BAD_EXTENSION}'
                 WHEN readable THEN 'READ'
                 ELSE '{structure.UNREADABLE}' END AS outcome""",
        "n_rows",
        "n_ragged",
        "IF(readable, coalesce(n_findings, 0), NULL) AS n_findings",
        "IF(readable, coalesce(n_bad_rows, 0), NULL) AS n_bad_rows",
    )
