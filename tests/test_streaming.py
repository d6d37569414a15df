"""Tests that streams resume from their checkpoints and that replaying a batch is idempotent."""

from __future__ import annotations

import os
from contextlib import contextmanager
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from sparkintake.sinks.table import Table
from sparkintake.sources import landing as landing_folder
from sparkintake.sources.tables import SCHEMAS
from sparkintake.storage import Folder
from sparkintake.streaming import monitors, runner
from sparkintake.streaming.ingest import ingest_new_files
from sparkintake.streaming.merge import merge_stream
from tests.support import golden
from tests.support.helpers import assert_same_rows, create_df

KEYED_ROW_SCHEMA = "upload_id bigint, line_no bigint, invoice_no string, amount string"


@contextmanager
def stopping_after_commit_to(table_name: str):
    """Fail the stream right after a batch is committed to the table, before the checkpoint records it."""
    original_publish_text = Folder.publish_text

    def publish_then_fail(folder, name, text):
        original_publish_text(folder, name, text)
        if folder.uri.endswith(f"/{table_name}/versions"):
            raise RuntimeError("stopped")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        (StreamingQueryException, RuntimeError), match="stopped"
    ):
        patch.setattr(Folder, "publish_text", publish_then_fail)
        yield


def append_to_stream(spark, folder, rows, schema):
    create_df(spark, rows, schema).write.parquet(str(folder / "in"), mode="append")
    return runner.read_parquet_stream(spark, str(folder / "in"), schema)


def test_each_file_is_reported_exactly_once_across_runs_and_failures(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    queue_df = create_df(
        spark,
        [(n, "Acme", "billing", "same name.csv") for n in range(1, 5)],
        SCHEMAS["import_queue"],
    )

    def run_ingest():
        outcomes_df = ingest_new_files(
            queue_df,
            [golden.FEED],
            golden.RULEBOOK,
            str(landing),
            str(tmp_path / "out"),
        )
        return outcomes_df.select("upload_id", "outcome", "n_findings")

    assert run_ingest().isEmpty()
    (landing / "1.csv").write_bytes(golden.CSV_TEXT.encode())
    with stopping_after_commit_to("findings"):
        run_ingest()
    with stopping_after_commit_to("outcomes"):
        run_ingest()
    (landing / "2.csv").write_bytes(golden.CSV_TEXT.encode())
    os.utime(landing / "2.csv", (1e9, 1e9))
    run_ingest()
    (landing / "3.csv").write_bytes(b"")
    for _ in range(2):
        assert_same_rows(
            run_ingest(), [(1, "READ", 20), (2, "READ", 20), (3, "UNREADABLE", None)]
        )
    findings_df = Table(spark, str(tmp_path / "out" / "findings")).read()
    assert_same_rows(findings_df.groupBy("upload_id").count(), [(1, 20), (2, 20)])


def test_file_arriving_before_its_queue_entry_is_ingested_later(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()

    def run_ingest(*queued_ids):
        queue_df = create_df(
            spark,
            [(upload_id, "Acme", "billing", "a.csv") for upload_id in queued_ids],
            SCHEMAS["import_queue"],
        )
        return ingest_new_files(
            queue_df,
            [golden.FEED],
            golden.RULEBOOK,
            str(landing),
            str(tmp_path / "out"),
        )

    for upload_id in (1, 2, 3):
        (landing / f"{upload_id}.csv").write_bytes(golden.CSV_TEXT.encode())
    with stopping_after_commit_to("findings"):
        run_ingest(1)
    assert_same_rows(run_ingest(1, 2).select("upload_id"), [(1,), (2,)])
    (landing / "4.csv").write_bytes(golden.CSV_TEXT.encode())
    expected = [(upload_id, 20) for upload_id in (1, 2, 3, 4)]
    assert_same_rows(run_ingest(1, 2, 3, 4).select("upload_id", "n_findings"), expected)
    assert_same_rows(
        Table(spark, str(tmp_path / "out" / "findings"))
        .read()
        .groupBy("upload_id")
        .count(),
        expected,
    )


def test_ingest_looks_up_only_new_files_for_given_day(spark, tmp_path, monkeypatch):
    queue_df = create_df(
        spark,
        [(upload_id, "Acme", "billing", "a.csv") for upload_id in range(100)],
        SCHEMAS["import_queue"],
    )
    lookup_counts = []
    original_find_landed = landing_folder.find_landed

    def count_lookups(uploads_df, folder):
        lookup_counts.append(uploads_df.count())
        return original_find_landed(uploads_df, folder)

    monkeypatch.setattr(landing_folder, "find_landed", count_lookups)
    for upload_id, day in enumerate(["monday", "tuesday"]):
        (tmp_path / "in" / day).mkdir(parents=True)
        (tmp_path / "in" / day / f"{upload_id}.csv").write_bytes(
            golden.CSV_TEXT.encode()
        )
        outcomes_df = ingest_new_files(
            queue_df,
            [golden.FEED],
            golden.RULEBOOK,
            f"{tmp_path}/in",
            f"{tmp_path}/out",
            day,
        )
    assert_same_rows(outcomes_df.select("upload_id", "n_findings"), [(0, 20), (1, 20)])
    assert (
        lookup_counts == [1, 1]
        and Table(spark, f"{tmp_path}/out/waiting").read().isEmpty()
    )


def test_track_status_handles_duplicates_late_updates_and_restart(spark, tmp_path):
    def run_monitor(*updates):
        rows = [
            (update_id, 1, status, datetime(year, 1, 1), datetime(2025, 1, 1))
            for update_id, status, year in updates
        ]
        status_df = monitors.track_status(
            append_to_stream(spark, tmp_path, rows, SCHEMAS["status_updates"]),
            str(tmp_path / "out"),
        )
        return status_df.select("status", "n_updates", "n_errors")

    with stopping_after_commit_to("result"):
        run_monitor((2, "Concluido", 2025), (1, "Processando", 2025))
    assert_same_rows(
        run_monitor((2, "Concluido", 2025), (3, "Erro", 2001)), [("Concluido", 3, 1)]
    )


def test_detects_duplicate_keys_across_runs_and_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(runner, "MAX_PARTS_BEFORE_COMPACTION", 1)
    for upload_id, invoices in enumerate(["aab", "bc", "bd"]):
        stream_df = append_to_stream(
            spark,
            tmp_path,
            [(upload_id, *line) for line in enumerate(invoices)],
            KEYED_ROW_SCHEMA,
        )
        duplicates_df = monitors.monitor_duplicate_keys(
            stream_df, ["invoice_no"], str(tmp_path / "out")
        )
    assert_same_rows(duplicates_df, [("a", 2, 0, 0), ("b", 3, 0, 2)])
    assert Table(spark, str(tmp_path / "out" / "result")).read().count() == 2


def test_merge_stream_keeps_latest_row_and_is_idempotent_on_replay(spark, tmp_path):
    final_table = Table(spark, str(tmp_path / "final"))
    rejects_table = Table(spark, str(tmp_path / "rejects"))

    def run_merge(*rows):
        stream_df = append_to_stream(spark, tmp_path, rows, KEYED_ROW_SCHEMA)
        merge_stream(
            stream_df,
            ["invoice_no"],
            final_table,
            rejects_table,
            str(tmp_path / "progress"),
        )

    run_merge((5, 1, "a", "first"), (5, 2, "b", "kept"))
    with stopping_after_commit_to("final"):
        run_merge((6, 1, "a", None), (4, 9, "b", "older"), (6, 2, None, "keyless"))
    run_merge((1, 1, "c", "new"))
    assert_same_rows(
        final_table.read(), [(6, 1, "a", None), (5, 2, "b", "kept"), (1, 1, "c", "new")]
    )
    assert_same_rows(rejects_table.read(), [(6, 2, None, "keyless")])
