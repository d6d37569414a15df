"""Load rows into Spark catalog or relational database tables using each feed's own SQL scripts."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkintake.catalog.model import Feed, LoadSettings
from sparkintake.operators.failures import SqlFailure, try_sql, find_failing_uploads
from sparkintake.operators.transform import Branch, split_rows_by_branch, plan_branches
from sparkintake.plans.loading import (
    final_status,
    filter_by_uploads,
    join_load_results,
    write_snapshot,
)
from sparkintake.run import Run
from sparkintake.session import run_concurrently
from sparkintake.sinks.destinations import Destination, fit_audit_columns
from sparkintake.sinks.status_log import record_status
from sparkintake.sinks.table import Table
from sparkintake.storage import new_scratch_path
from sparkintake.vocabulary import LOADING, STAGING_SUFFIX

logger = logging.getLogger(__name__)

_OUTCOME_SCHEMA = (
    "upload_id bigint, failed_stage string, reason string, n_transformed bigint"
)


def promote_with_scripts(
    uploads: DataFrame,
    rows: DataFrame,
    feeds: Sequence[Feed],
    destination: Destination,
    status_log: Table,
    run: Run,
) -> DataFrame:
    """Run ``load_with_scripts`` and record each upload's progress and final ``status`` in ``status_log``."""
    record_status(status_log, uploads, LOADING, run)
    outcomes = load_with_scripts(uploads, rows, feeds, destination, run).withColumn(
        "status", final_status()
    )
    record_status(status_log, outcomes, F.col("status"), run)
    return outcomes


def load_with_scripts(
    uploads: DataFrame,
    rows: DataFrame,
    feeds: Sequence[Feed],
    destination: Destination,
    run: Run,
) -> DataFrame:
    """Transform the rows, then run the pre-load script, populate the staging table and run the promotion script.

    Feeds with the same target and scripts are loaded as one batch. Batches run sequentially because they may share a
    staging table. If a bad value fails a step before anything is promoted, the batch is retried on subsets of its uploads
    so that only the uploads with bad values fail. Any other error fails the whole batch. ``uploads`` is returned with
    ``n_staged``, ``n_loaded``, ``reason`` and ``failed_stage``: 'transform', 'load', 'pre_load', 'staging',
    'promotion' or null.
    """
    spark = rows.sparkSession
    branches, rejected_feeds = plan_branches(
        spark, [feed for feed in feeds if feed.load.target_table]
    )
    batches = defaultdict(dict)
    for branch, branch_rows in split_rows_by_branch(rows, branches).items():
        batches[replace(branch.load, transform_sql=None)][branch] = branch_rows

    def prepare_batch(
        inputs: Mapping[Branch, DataFrame],
    ) -> tuple[DataFrame, DataFrame]:
        return write_snapshot(
            inputs,
            uploads,
            Table(spark, new_scratch_path(spark, "snapshot")),
            None,
            run,
        )

    prepared_batches = run_concurrently(
        spark, *(partial(prepare_batch, inputs) for inputs in batches.values())
    )
    batch_results = [
        _promote(destination, settings, *batch)
        for settings, batch in zip(batches, prepared_batches)
    ]
    results = reduce(
        DataFrame.union, batch_results or [spark.createDataFrame([], _OUTCOME_SCHEMA)]
    )
    return join_load_results(uploads, results, rejected_feeds).selectExpr(
        *uploads.columns,
        "failed_stage",
        "IF(coalesce(failed_stage, 'promotion') = 'promotion', n_transformed, 0) AS n_staged",
        "IF(failed_stage IS NULL, n_transformed, 0) AS n_loaded",
        "reason",
    )


def _promote(
    destination: Destination,
    settings: LoadSettings,
    snapshot: DataFrame,
    results: DataFrame,
) -> DataFrame:
    """Run the load steps for the valid uploads, and return ``results`` updated with any failures."""
    valid_uploads = results.where("failed_stage IS NULL")
    load_batch = partial(_run_load_steps, destination, settings, snapshot)
    if (failure := load_batch(valid_uploads)) is None:
        return results
    logger.error("loading %s failed at %s", settings.target_table, failure.reason)
    if failure.depends_on_values:
        failed_uploads = find_failing_uploads(valid_uploads, load_batch, in_turn=True)
    else:
        failed_uploads = valid_uploads.select("upload_id", F.lit(failure.reason))
    return results.join(
        failed_uploads.toDF("upload_id", "step"), "upload_id", "left"
    ).selectExpr(
        "upload_id",
        "coalesce(failed_stage, substring_index(step, ':', 1)) AS failed_stage",
        "coalesce(reason, step) AS reason",
        "n_transformed",
    )


def _run_load_steps(
    destination: Destination,
    settings: LoadSettings,
    rows: DataFrame,
    uploads: DataFrame,
) -> SqlFailure | None:
    """Run the pre-load, staging and promotion steps for ``uploads``. A failure reason is prefixed with its step name."""
    if (expected_count := uploads.agg(F.sum("n_transformed")).first()[0]) is None:
        return None
    staging_table = settings.target_table + STAGING_SUFFIX

    def load_staging() -> SqlFailure | None:
        destination.append(
            fit_audit_columns(
                filter_by_uploads(rows, uploads), destination, staging_table
            ),
            staging_table,
        )
        actual_count = destination.count(staging_table)
        return (
            None
            if actual_count == expected_count
            else SqlFailure(
                f"{staging_table} holds {actual_count} rows, but {expected_count} were sent"
            )
        )

    def promote() -> SqlFailure | None:
        script = settings.promotion_sql
        return (
            _run_script(destination, script)
            if script
            else SqlFailure("the feed has no promotion script")
        )

    pre_load = partial(_run_script, destination, settings.pre_load_sql or "")
    for name, step in {
        "pre_load": pre_load,
        "staging": load_staging,
        "promotion": promote,
    }.items():
        if failure := try_sql(step):
            return replace(failure, reason=f"{name}: {failure.reason}")
    return None


def _run_script(destination: Destination, script: str) -> SqlFailure | None:
    """Execute the script's transactions in order. A failure after the first commit is never retryable."""
    for index, transaction in enumerate(destination.transactions(script)):
        if failure := try_sql(partial(destination.execute, transaction)):
            return SqlFailure(failure.reason) if index else failure
    return None
