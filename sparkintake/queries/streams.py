"""Streaming jobs run against an export. Source table files are streamed from the export, or from ``arrivals``."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkintake.operators.prepare import cast_billing_rows
from sparkintake.operators.skew import with_join_hint, skew_safe_join
from sparkintake.queries.export import Export
from sparkintake.sources.landing import land
from sparkintake.streaming import monitors
from sparkintake.streaming.ingest import ingest_new_files
from sparkintake.streaming.merge import merge_stream
from sparkintake.streaming.runner import read_parquet_stream
from sparkintake.vocabulary import BILLING_COLUMNS, UPSERT_KEY

REPLAY_BATCHES = 3


def incremental_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Validate delivered files in two incremental runs, split at the median arrival time. Each is reported once."""
    export = Export(spark, folder)
    files_df = export["delivered_files"].join(
        with_join_hint(export.queue.select("upload_id", "stored_name")), "upload_id"
    )
    median_arrival = (
        export["delivered_files"]
        .selectExpr("string(percentile_approx(arrived_at, 0.5))")
        .first()[0]
    )
    is_early = F.col("arrived_at") <= F.lit(median_arrival).cast("timestamp_ntz")

    feeds = export.feeds()
    landing_dir = export.new_folder("landing")
    output_dir = export.new_folder("ingest")
    land(files_df.where(is_early), landing_dir)
    ingest_new_files(export.queue, feeds, export.rulebook, landing_dir, output_dir)
    land(files_df.where(~is_early), landing_dir)
    return ingest_new_files(
        export.queue, feeds, export.rulebook, landing_dir, output_dir
    )


def stream_violation_counts(
    spark: SparkSession, folder: str, arrivals: str | None = None
) -> DataFrame:
    """Maintain a running count of findings per rule as billing rows arrive."""
    export = Export(spark, folder)
    stream_df = export.as_feed_rows(_replay_as_stream(export, "billing_rows", arrivals))
    return monitors.count_violations(
        stream_df, export.feeds(), export.rulebook, export.new_folder("violations")
    )


def stream_duplicate_keys(
    spark: SparkSession, folder: str, arrivals: str | None = None
) -> DataFrame:
    """Detect duplicate invoice lines across files and micro-batches."""
    export = Export(spark, folder)
    stream_df = _read_billing_stream(export, arrivals, "invoice_no", "item_no")
    keyed_df = stream_df.where("invoice_no <> '' AND item_no <> ''")
    return monitors.monitor_duplicate_keys(
        keyed_df, UPSERT_KEY, export.new_folder("repeats")
    )


def stream_file_status(
    spark: SparkSession, folder: str, arrivals: str | None = None
) -> DataFrame:
    """Track each upload's current status from the status log stream."""
    export = Export(spark, folder)
    return monitors.track_status(
        _replay_as_stream(export, "status_updates", arrivals),
        export.new_folder("status"),
    )


def stream_status_hourly(
    spark: SparkSession, folder: str, arrivals: str | None = None
) -> DataFrame:
    """Count started, finished and failed uploads per client and hour from the status log stream."""
    export = Export(spark, folder)
    updates_df = _replay_as_stream(export, "status_updates", arrivals)
    return monitors.count_status_by_hour(
        updates_df, export.queue, export.new_folder("hourly")
    )


def stream_upsert_final(
    spark: SparkSession, folder: str, arrivals: str | None = None
) -> DataFrame:
    """Upsert billing rows into a final table by key as they arrive, and return its contents."""
    export = Export(spark, folder)
    target_columns = export["billing_final"].columns
    billing_columns = (name for name in target_columns if name in BILLING_COLUMNS)
    stream_df = cast_billing_rows(
        _read_billing_stream(export, arrivals, *billing_columns), export.run
    )
    final_table = export.new_table("billing_final", UPSERT_KEY)
    rejects_table = export.new_table("rejects")
    merge_stream(
        stream_df, UPSERT_KEY, final_table, rejects_table, export.new_folder("progress")
    )
    return final_table.read().select(*target_columns, "upload_id", "line_no")


def _read_billing_stream(
    export: Export, arrivals: str | None, *cells: str
) -> DataFrame:
    """Stream the billing rows of uploads in the import queue, selecting the billing columns named in ``cells``."""
    stream_df = _replay_as_stream(export, "billing_rows", arrivals).select(
        "upload_id", "line_no", *cells
    )
    return skew_safe_join(
        stream_df, export.queue.select("upload_id", "client", "stored_name")
    )


def _replay_as_stream(export: Export, name: str, arrivals: str | None) -> DataFrame:
    """Replay a whole table as a stream, reading a fraction of its files in each micro-batch."""
    path = (arrivals or export.location(name)).rstrip("/")
    schema = export[name].schema
    n_files = len(export.spark.read.schema(schema).parquet(path).inputFiles())
    # The file stream source rejects a path to a single file, but accepts a glob that matches it.
    glob_pattern = f"{path[:-1]}[{path[-1]}]"
    return read_parquet_stream(
        export.spark, glob_pattern, schema, math.ceil(n_files / REPLAY_BATCHES)
    )
