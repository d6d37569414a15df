"""Load pipeline for feed rows: transform, snapshot, check mandatory columns, stage, and write to the target table."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparkintake.catalog.model import Feed
from sparkintake.functions.values import AMOUNT_TYPE
from sparkintake.operators.prepare import check_mandatory, with_audit_columns
from sparkintake.operators.skew import skew_safe_join, slice_id
from sparkintake.operators.transform import (
    LINEAGE_SCHEMA,
    Branch,
    split_rows_by_branch,
    plan_branches,
    run_branches,
    with_branch,
)
from sparkintake.run import Run
from sparkintake.schemas import merge_schemas, conform_to_schema, create_empty_df
from sparkintake.session import run_concurrently
from sparkintake.sinks.status_log import record_status
from sparkintake.sinks.table import Table
from sparkintake.sinks.warehouse import Warehouse
from sparkintake.storage import materialize
from sparkintake.vocabulary import DONE, FAILED, FEED_KEY, LOADING

_OUTCOME_SCHEMA = "upload_id bigint, failed_stage string, reason string, n_loaded bigint, total_amount decimal(28,2)"


def final_status() -> Column:
    return F.when(F.isnull("failed_stage"), DONE).otherwise(FAILED)


def load_and_record(
    uploads: DataFrame,
    rows: DataFrame,
    feeds: Sequence[Feed],
    warehouse: Warehouse,
    run: Run,
) -> DataFrame:
    """Run ``load_uploads`` and record each upload's progress and final ``status`` in the warehouse's status log."""
    record_status(warehouse.status_log, uploads, LOADING, run)
    outcomes = load_uploads(uploads, rows, feeds, warehouse, run).withColumn(
        "status", final_status()
    )
    outcomes = materialize(outcomes, "outcomes")
    record_status(warehouse.status_log, outcomes, F.col("status"), run)
    return outcomes


def load_uploads(
    uploads: DataFrame,
    rows: DataFrame,
    feeds: Sequence[Feed],
    warehouse: Warehouse,
    run: Run,
) -> DataFrame:
    """Load the feed ``rows`` of each upload atomically, skipping uploads that are already in the target.

    ``uploads`` holds each upload's feed and ``width``, plus ``positions`` if the rows have them. It is returned with
    ``failed_stage`` ('transform', 'load' or null), ``reason``, and the target's ``n_loaded`` and ``total_amount``.
    """
    spark = rows.sparkSession
    branches, rejected_feeds = plan_branches(
        spark, [feed for feed in feeds if feed.load.target_table]
    )
    inputs_by_target = defaultdict(dict)
    for branch, branch_rows in split_rows_by_branch(rows, branches).items():
        inputs_by_target[branch.load.target_table][branch] = branch_rows

    load_tasks = [
        partial(_load_target, name, inputs, uploads, warehouse, run)
        for name, inputs in inputs_by_target.items()
    ]
    outcomes = reduce(
        DataFrame.union,
        run_concurrently(spark, *load_tasks)
        or [spark.createDataFrame([], _OUTCOME_SCHEMA)],
    )
    return join_load_results(uploads, outcomes, rejected_feeds).fillna(0, ["n_loaded"])


def join_load_results(
    uploads: DataFrame, results: DataFrame, rejected_feeds: DataFrame
) -> DataFrame:
    """Join uploads to their load results. An upload with no result was never transformed and fails at 'transform'."""
    fallback_reason_sql = "coalesce(of_feed, 'the feed has no target table, or the file lacks a column that its transform names')"
    return (
        uploads.join(
            rejected_feeds.withColumnRenamed("reason", "of_feed"), FEED_KEY, "left"
        )
        .join(results.withColumn("is_judged", F.lit(True)), "upload_id", "left")
        .withColumn("failed_stage", F.expr("IF(is_judged, failed_stage, 'transform')"))
        .withColumn("reason", F.expr(f"IF(is_judged, reason, {fallback_reason_sql})"))
        .select(*uploads.columns, *results.drop("upload_id").columns)
    )


def write_snapshot(
    inputs: Mapping[Branch, DataFrame],
    uploads: DataFrame,
    snapshot: Table,
    target_schema: StructType | None,
    run: Run,
) -> tuple[DataFrame, DataFrame]:
    """Overwrite ``snapshot`` with the transformed rows, cast to the target's types, and check mandatory columns.

    Returns the stored rows and one result per upload in the branches: its ``n_transformed`` row count, plus
    ``failed_stage`` and ``reason`` if it cannot be loaded. A lossy cast to a target type fails the upload.
    """
    spark, branches = snapshot.spark, list(inputs)
    transform_schema = merge_schemas(
        [StructType.fromDDL(LINEAGE_SCHEMA)],
        (branch.transform.schema for branch in branches),
    )
    schema_with_audit = with_audit_columns(
        create_empty_df(spark, transform_schema), run
    ).schema
    schema = merge_schemas([target_schema, snapshot.schema], [schema_with_audit])

    def write_branch(transformed: DataFrame) -> list[str]:
        return snapshot.write_parts(
            conform_to_schema(with_audit_columns(transformed, run), schema)
        )

    written_parts, failures = run_branches(spark, inputs, write_branch)
    rows = snapshot.overwrite_with(
        [part for parts in written_parts for part in parts], schema
    )
    checked_uploads = check_mandatory(
        with_branch(uploads, branches), rows, branches
    ).join(failures, "upload_id", "left")
    missing_columns_sql = "'mandatory columns are absent or blank: ' || nullif(array_join(faults.column_name, ', '), '')"
    results = checked_uploads.selectExpr(
        "upload_id",
        "CASE WHEN reason IS NOT NULL THEN 'transform' WHEN size(faults) > 0 THEN 'load' END AS failed_stage",
        f"coalesce(reason, {missing_columns_sql}) AS reason",
        "n_rows AS n_transformed",
    )
    return rows, materialize(results, "verdicts")


def filter_by_uploads(snapshot: DataFrame, uploads: DataFrame) -> DataFrame:
    salt = slice_id(snapshot.sparkSession, "source_line")
    return skew_safe_join(
        snapshot, uploads.select("upload_id"), "left_semi", slices=salt
    )


def _load_target(
    name: str,
    inputs: Mapping[Branch, DataFrame],
    uploads: DataFrame,
    warehouse: Warehouse,
    run: Run,
) -> DataFrame:
    target = warehouse.table(name)
    schema = target.schema
    rows, results = write_snapshot(
        inputs, uploads, warehouse.snapshot(name), schema, run
    )
    # Upload ids increase over time, so this filter avoids scanning target data from earlier uploads.
    is_recent = F.col("upload_id") >= results.select(F.min("upload_id")).scalar()

    uploads_to_load = results.where("failed_stage IS NULL")
    if schema is not None and "upload_id" in schema.names:
        # Check the target itself for loaded uploads: an earlier run may have stopped before recording their status.
        uploads_to_load = uploads_to_load.join(
            target.read().where(is_recent).select("upload_id").distinct(),
            "upload_id",
            "left_anti",
        )
    staging = warehouse.staging(name)
    staging.overwrite(filter_by_uploads(rows, uploads_to_load))
    appended_rows = target.adopt(staging)

    loaded_rows = appended_rows if schema is None else target.read().where(is_recent)
    amount_sql = (
        f"try_cast(string(amount) AS {AMOUNT_TYPE})"
        if "amount" in loaded_rows.columns
        else f"CAST(NULL AS {AMOUNT_TYPE})"
    )
    totals = loaded_rows.groupBy("upload_id").agg(
        F.count("*").alias("n_loaded"), F.expr(f"sum({amount_sql}) AS total_amount")
    )
    return results.drop("n_transformed").join(totals, "upload_id", "left")
