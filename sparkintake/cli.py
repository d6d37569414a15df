"""Validate and load incoming files. Each job prints file counts by outcome."""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession

from sparkintake.catalog.flat import read_feeds, with_load_scripts
from sparkintake.catalog.model import feed_parts
from sparkintake.catalog.normalised import active_layouts, read_catalog_feeds
from sparkintake.connections import Connections
from sparkintake.operators.checks import Rulebook
from sparkintake.operators.queue import get_latest_uploads, filter_by_feed
from sparkintake.plans.by_catalog import check_waiting_files
from sparkintake.plans.pending import process_pending
from sparkintake.plans.validation import validate_landing
from sparkintake.queries.export import RUN_TIME_SETTING
from sparkintake.queries.registry import QUERIES
from sparkintake.run import Run
from sparkintake.session import build_session, default_settings
from sparkintake.sinks.report_folder import ReportFolder
from sparkintake.sinks.status_log import requeue_failed
from sparkintake.sinks.warehouse import Warehouse
from sparkintake.sources.landing import with_stored_path
from sparkintake.sources.tables import Tables
from sparkintake.streaming.ingest import ingest_new_files


class _Jobs:
    """Job entry points, configured from the parsed command-line options."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark, self.options = spark, options
        self.run = Run(
            options.run_time, trigger_name=options.trigger, workspace=options.workspace
        )
        self.rulebook = Rulebook(self.run.day, options.date_floor)
        self.reports = ReportFolder(
            f"{options.output}/reports",
            self.run.stamp,
            options.csv_copies,
            options.outbox,
        )
        self.databases = (
            Connections.from_file(spark, options.databases)
            if options.databases
            else Connections(spark)
        )
        self.warehouse = Warehouse(spark, f"{options.output}/warehouse")

    def process(self) -> DataFrame:
        """Validate and load the pending files of all active feeds."""
        # Finding the latest upload per file name requires the full queue, so filter the feeds instead.
        settings_df = self._table("load_settings")
        settings_df = (
            with_load_scripts(settings_df, self._table("load_scripts"))
            if self.options.load_scripts
            else settings_df
        )
        control_tables = {
            "feed_rules": self._table("feed_rules"),
            "load_settings": settings_df,
        }
        control_tables["feeds"] = self._narrowed(self._table("feeds"))
        queue_df = self._queue()
        locations = (self.options.landing, self.reports, self.warehouse)

        def process_partition(feed_filter: Column) -> DataFrame:
            tables = {
                name: df.where(feed_filter) for name, df in control_tables.items()
            } | {"import_queue": queue_df}
            return process_pending(
                tables, *locations, self.run, self.rulebook, self.databases.destination
            )

        outcomes_df = reduce(
            DataFrame.union,
            map(process_partition, feed_parts(control_tables["feed_rules"])),
        )
        self.databases.report(self.warehouse.status_log)
        return outcomes_df.select("status", "failed_stage")

    def requeue(self) -> DataFrame:
        """Reset failed uploads to pending so the next run retries them with the latest settings."""
        feeds_df = self._narrowed(self._table("feeds"))
        requeued_df = requeue_failed(
            self._queue(), self.warehouse.status_log, self.run, feeds_df
        )
        self.databases.report(self.warehouse.status_log)
        return requeued_df.drop("upload_id")

    def validate(self) -> DataFrame:
        """Validate every file and write the reports without loading any data."""
        queue_df = self._narrowed(self._queue())
        rules_df = self._table("feed_rules")

        def validate_partition(feed_filter: Column) -> DataFrame:
            inputs = (
                queue_df.where(feed_filter),
                read_feeds(rules_df.where(feed_filter)),
                self.rulebook,
            )
            return validate_landing(*inputs, self.options.landing, self.reports).digest

        return reduce(
            DataFrame.union, map(validate_partition, feed_parts(rules_df))
        ).select("verdict")

    def check(self) -> DataFrame:
        """Check the structure of the waiting files against the normalised catalog."""
        queue_df = self._narrowed(self._queue())
        feeds = read_catalog_feeds(
            active_layouts(self._table("layouts"), self._table("catalog_names"))
        )
        return check_waiting_files(
            queue_df, feeds, self.options.landing, self.reports
        ).select("result")

    def ingest(self) -> DataFrame:
        """Validate the files that landed since the last run with this output folder."""
        feeds = read_feeds(self._table("feed_rules"))
        ingest_dir = f"{self.options.output}/ingest"
        return ingest_new_files(
            self._queue(), feeds, self.rulebook, self.options.landing, ingest_dir
        ).select("outcome")

    def _table(self, name: str) -> DataFrame:
        if (df := self.databases.read(name)) is not None:
            return df
        if not self.options.tables:
            raise SystemExit(f"neither --tables nor --databases gives the table {name}")
        return Tables(self.spark, self.options.tables)[name]

    def _queue(self) -> DataFrame:
        queue_df = self._table("import_queue")
        return (
            with_stored_path(get_latest_uploads(queue_df))
            if self.options.stored_paths
            else queue_df
        )

    def _narrowed(self, df: DataFrame) -> DataFrame:
        return filter_by_feed(df, self.options.client, self.options.file_type)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sparkintake", description=__doc__)
    parser.set_defaults(
        client=None, file_type=None, stored_paths=False, csv_copies=False, outbox=False
    )
    subparsers = parser.add_subparsers(required=True)
    for job in (
        _Jobs.process,
        _Jobs.requeue,
        _Jobs.validate,
        _Jobs.check,
        _Jobs.ingest,
    ):
        command = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        command.set_defaults(handler=_run_job, job=job)
        add_option = command.add_argument
        add_option(
            "--tables",
            help="folder with the queue and control tables as <name>.parquet",
        )
        add_option(
            "--databases",
            help="TOML file naming the databases that hold tables or take rows and statuses",
        )
        add_option(
            "--output",
            required=True,
            help="folder for reports and tables; keep it the same from run to run",
        )
        add_option(
            "--run-time",
            type=datetime.fromisoformat,
            default=Run().started_at,
            help="default: now",
        )
        add_option(
            "--date-floor",
            type=date.fromisoformat,
            default=Rulebook.date_floor,
            help="dates must lie after it",
        )
        add_option(
            "--trigger",
            default=Run.trigger_name,
            help="recorded with each status change",
        )
        add_option(
            "--workspace",
            default=Run.workspace,
            help="recorded with each status change",
        )
        if job is not _Jobs.requeue:
            add_option(
                "--landing",
                required=True,
                help="folder with one file per upload, named <upload_id>.<extension>",
            )
        if job is _Jobs.ingest:
            add_option(
                "--day",
                help="the subfolder of the landing folder in which new files arrive",
            )
        else:
            add_option("--client", help="take only this client's uploads")
            add_option("--file-type", help="take only uploads of this type")
        if job is _Jobs.process:
            add_option(
                "--load-scripts",
                action="store_true",
                help="take the feeds' scripts from the table load_scripts",
            )
        if job in (_Jobs.process, _Jobs.validate, _Jobs.check):
            add_option(
                "--stored-paths",
                action="store_true",
                help="files lie at <landing>/<folder>/<stored_name> instead",
            )
            add_option(
                "--csv-copies",
                action="store_true",
                help="also export the reports as CSV files",
            )
        if job in (_Jobs.process, _Jobs.validate):
            add_option(
                "--outbox",
                action="store_true",
                help="also write each sender's message and report workbooks",
            )
    _add_query_commands(
        subparsers.add_parser(
            "query", help="Run a ready-made query on an export of the tables."
        )
    )
    return parser


def _add_query_commands(parser: argparse.ArgumentParser) -> None:
    subparsers = parser.add_subparsers(metavar="NAME", required=True)
    for name, query in QUERIES.items():
        command = subparsers.add_parser(
            name, help=query.__doc__.replace("%", "%%"), description=query.__doc__
        )
        command.set_defaults(handler=_run_query, query=query)
        command.add_argument(
            "--tables",
            required=True,
            help="folder with the exported tables as <name>.parquet",
        )
        command.add_argument(
            "--output",
            help="new folder for the result as Parquet; default: print its first rows",
        )
        command.add_argument(
            "--run-time",
            type=datetime.fromisoformat,
            default=Run().started_at,
            help="default: now",
        )


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    outcomes_df = options.job(_Jobs(spark, options))
    outcomes_df.groupBy(*outcomes_df.columns).count().orderBy(
        *outcomes_df.columns
    ).show(truncate=False)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    with default_settings(spark, {RUN_TIME_SETTING: options.run_time.isoformat()}):
        result_df = options.query(spark, options.tables)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=60)


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    options.handler(build_session(), options)
