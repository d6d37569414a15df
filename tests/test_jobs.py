"""Tests for job outputs, crash recovery and idempotency."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta

import pytest

from sparkintake import cli
from sparkintake.catalog.model import Feed, LoadSettings
from sparkintake.operators.queue import get_pending_uploads
from sparkintake.plans import by_catalog, final_table, pending
from sparkintake.plans.loading import load_uploads
from sparkintake.queries.export import Export
from sparkintake.run import Run
from sparkintake.sinks import status_log
from sparkintake.sinks.table import Table
from sparkintake.sinks.warehouse import Warehouse
from sparkintake.vocabulary import UPSERT_KEY
from tests.support.helpers import (
    assert_same_rows,
    create_df,
    collect_rows,
    write_export,
)

RUN = Run(datetime(2025, 3, 6, 12))
LATER_RUN = replace(RUN, started_at=RUN.started_at + timedelta(hours=1))
SINGLE_CELL_SCHEMA = "upload_id bigint, line_no bigint, client string, file_type string, stored_name string, _c0 string"
EXPECTED_LOADED_ROWS = [
    (1, 2, "Acme", "7", "x", "good.csv", datetime(2025, 3, 6, 9)),
    (1, 3, "Acme", "7", None, "good.csv", datetime(2025, 3, 6, 9)),
]


class SimulatedCrash(Exception):
    pass


@pytest.fixture
def small(spark, tmp_path):
    """An export with one feed and four pending uploads: loadable, blank required value, ragged line and missing file."""
    settings = {
        "IsEncoding": "utf-8",
        "IsHeader": "True",
        "IsChaveMD5": "_c0",
        "ColunasObrigatoriasTabela": "n",
    }
    rules = [(name, None, None, value, 0) for name, value in settings.items()]
    rules += [("IsNull", "_c0", "N", None, 1), ("IsTipo", "_c1", "Note", "Inteiro", 0)]
    names = ["good.csv", "blank.csv", "ragged.csv", "absent.csv"]
    contents = [b"N;Note\n7;x\n7;\n", b"N;Note\n;1\n", b"N;Note\n1\n"]
    export_dir = write_export(
        tmp_path / "tables",
        feeds=[(1, "Acme", "billing", 1)],
        feed_rules=[
            (rule_id, "Acme", "billing", *rule) for rule_id, rule in enumerate(rules)
        ],
        load_settings=[
            (
                1,
                "Acme",
                "billing",
                "SELECT Linha, N AS n, Note AS note FROM viewdelta",
                "final",
            )
        ],
        import_queue=[
            (n, "Acme", "billing", name, None, None, "NaoIniciado", 1)
            for n, name in enumerate(names, 1)
        ],
        delivered_files=[
            (upload_id, None, content) for upload_id, content in enumerate(contents, 1)
        ],
        catalog_names=[
            (1, "client", "Acme"),
            (2, "file_type", "billing"),
            (3, "extension", "csv"),
        ],
        layouts=[(1, 1, 2, 3, "utf-8", 1, "N,Note", "N", 1)],
    )
    return Export(spark, export_dir)


@pytest.fixture
def awkward(spark, awkward_export):
    return Export(spark, awkward_export)


def get_status_history(log: Table) -> dict[int, list[str]]:
    statuses = {}
    for update in log.read().orderBy("update_id").collect():
        statuses.setdefault(update.upload_id, []).append(update.status)
    return statuses


def test_process_pending_writes_all_outputs_and_is_idempotent(spark, small):
    landing = small.land_files()
    reports = small.new_reports()
    warehouse = Warehouse(spark, small.new_folder("w"))
    outcomes_df = pending.process_pending(small, landing, reports, warehouse, RUN)
    expected = [(1, None, 2), (2, "load", 0), (3, "read", 0)]
    assert_same_rows(
        outcomes_df.select("upload_id", "failed_stage", "n_loaded"), expected
    )
    row_counts = {
        report: spark.read.parquet(location).count()
        for report, location in reports.locations.items()
    }
    assert row_counts == {
        "detail": 2,
        "grouped": 2,
        "duplicate_keys": 1,
        "ragged_lines": 1,
        "digest": 3,
        "outcomes": 3,
    }
    assert warehouse.snapshot("final").read().count() == 3
    assert_same_rows(warehouse.staging("final").read(), EXPECTED_LOADED_ROWS)
    assert (
        warehouse.staging("final").read().inputFiles()
        == warehouse.table("final").read().inputFiles()
    )

    assert pending.process_pending(small, landing, reports, warehouse, RUN).isEmpty()
    assert_same_rows(warehouse.table("final").read(), EXPECTED_LOADED_ROWS)
    assert get_status_history(warehouse.status_log) == {
        1: ["Homologando", "Processando", "Concluido"],
        2: ["Homologando", "Processando", "Erro"],
        3: ["Homologando", "Erro"],
    }
    audit_df = (
        warehouse.status_log.read()
        .select("job_name", "trigger_name", "workspace", "changed_at")
        .distinct()
    )
    assert collect_rows(audit_df) == [
        ("intake", "manual", "default", datetime(2025, 3, 6, 9))
    ]


def test_requeued_upload_loads_exactly_once_after_settings_are_fixed(spark, small):
    landing = small.land_files()
    warehouse = Warehouse(spark, small.new_folder("w"))

    def run_job(tables):
        outcomes_df = pending.process_pending(
            tables, landing, small.new_reports(), warehouse, RUN
        )
        return outcomes_df.select("upload_id", "failed_stage")

    unconfigured_tables = {
        name: small[name] for name in ("feeds", "feed_rules", "import_queue")
    }
    unconfigured_tables["load_settings"] = small["load_settings"].where("false")
    assert_same_rows(
        run_job(unconfigured_tables), [(1, "transform"), (2, "transform"), (3, "read")]
    )
    assert (
        status_log.requeue_failed(small.queue, warehouse.status_log, RUN).count() == 3
    )
    assert_same_rows(run_job(small), [(1, None), (2, "load"), (3, "read")])
    assert (
        get_pending_uploads(
            status_log.merge_outcomes(small.queue, warehouse.status_log)
        ).count()
        == 1
    )
    assert_same_rows(warehouse.table("final").read(), EXPECTED_LOADED_ROWS)


def test_crash_between_load_and_status_update_does_not_duplicate_rows(
    spark, small, monkeypatch
):
    landing = small.land_files()
    warehouse = Warehouse(spark, small.new_folder("w"))

    def load_then_crash(*args):
        load_uploads(*args)
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(pending, "load_uploads", load_then_crash)
        pending.process_pending(small, landing, small.new_reports(), warehouse, RUN)
    outcomes_df = pending.process_pending(
        small, landing, small.new_reports(), warehouse, LATER_RUN
    )
    assert collect_rows(
        outcomes_df.where("status = 'Concluido'").select("upload_id", "n_loaded")
    ) == [(1, 2)]
    assert_same_rows(warehouse.table("final").read(), EXPECTED_LOADED_ROWS)


def test_target_schema_mismatch_fails_only_the_affected_feed(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))

    def load_feeds(first_id: int, *projections: str):
        settings = {
            n: LoadSettings(f"SELECT {exprs} FROM viewdelta", "t")
            for n, exprs in enumerate(projections, first_id)
        }
        feeds = [
            Feed(str(n), "x", {0: "N"}, load=load_settings)
            for n, load_settings in settings.items()
        ]
        rows_df = create_df(
            spark,
            [(n, 1, str(n), "x", "a.csv", "7") for n in settings],
            SINGLE_CELL_SCHEMA,
        )
        uploads_df = rows_df.selectExpr(
            "upload_id", "client", "file_type", "1 AS width"
        )
        return load_uploads(uploads_df, rows_df, feeds, warehouse, RUN).select(
            "upload_id", "failed_stage", "n_loaded"
        )

    assert_same_rows(
        load_feeds(1, "int(N) AS n, NULL AS note", "NULL AS n"),
        [(1, None, 1), (2, None, 1)],
    )
    outcomes_df = load_feeds(
        3,
        "array(N) AS n",
        "'seven' AS n",
        "N AS n, 'text' AS note",
        "12.75 AS n",
        "12.00 AS n",
    )
    assert_same_rows(
        outcomes_df,
        [*((n, "transform", 0) for n in (3, 4, 6)), (5, None, 1), (7, None, 1)],
    )
    loaded_df = warehouse.table("t").read().select("upload_id", "n", "note")
    assert_same_rows(
        loaded_df, [(1, 7, None), (2, None, None), (5, 7, "text"), (7, 12, None)]
    )


@pytest.mark.parametrize(
    ("arguments", "printed", "written"),
    [
        (
            ["process", "--csv-copies"],
            "Concluido",
            "reports/detail_csv/run=20250306_120000",
        ),
        (["validate"], "fail", "reports/digest/run=20250306_120000"),
        (
            ["check", "--client", "Acme", "--csv-copies"],
            "DUPLICATE_KEY",
            "reports/duplicate_rows_csv",
        ),
        (["ingest"], "READ", "ingest/findings"),
    ],
)
def test_command_line(small, tmp_path, capsys, arguments, printed, written):
    path_args = [
        "--tables",
        small.folder,
        "--landing",
        small.land_files(),
        "--output",
        str(tmp_path / "out"),
    ]
    cli.main([*arguments, *path_args, "--run-time", "2025-03-06T12:00:00"])
    assert printed in capsys.readouterr().out
    assert (tmp_path / "out" / written).is_dir()


def test_cli_query_validates_dates_against_run_time(spark, tmp_path):
    export_dir = write_export(
        tmp_path / "tables",
        import_queue=[(1, "Acme", "billing", "a.csv")],
        feed_rules=[
            (1, "Acme", "billing", "IsTipo", "_c0", "Day", "Data;dd/MM/yyyy", 0)
        ],
        billing_rows=[(1, 2, "15/01/2030"), (1, 3, "15/02/2030")],
    )
    cli.main(
        [
            "query",
            "rule_date",
            "--tables",
            export_dir,
            "--output",
            str(tmp_path / "out"),
            "--run-time",
            "2030-01-02",
        ]
    )
    assert collect_rows(
        spark.read.parquet(str(tmp_path / "out")).select("line_no", "code")
    ) == [(3, "DATE_IN_FUTURE")]


def test_status_log_compaction_preserves_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(status_log, "MAX_PARTS_BEFORE_COMPACTION", 2)
    log = Table(spark, str(tmp_path))
    statuses = ["Homologando", "Erro", "Homologando", "Concluido"]
    for status in statuses:
        status_log.record_status(log, spark.range(2).toDF("upload_id"), status, RUN)
    assert get_status_history(log) == {0: statuses, 1: statuses}
    assert log.n_parts == 2


def test_write_renamed_rows_uses_layout_column_names(spark, small):
    feeds = [replace(small.catalog_feeds()[0], layout={0: "Nº 1.a", 1: "nº 1.A"})]
    output_dir = small.new_folder("renamed")
    by_catalog.write_renamed_rows(
        by_catalog.read_catalog_files(small.queue, feeds, small.land_files()),
        feeds,
        output_dir,
    )
    written_df = spark.read.parquet(f"{output_dir}/layout_1")
    assert written_df.columns == ["upload_id", "line_no", "Nº 1.a", "nº 1.A_1"]
    assert_same_rows(written_df, [(1, 2, "7", "x"), (1, 3, "7", ""), (2, 2, "", "1")])


def test_stale_staging_rows_are_not_loaded_into_final_table(awkward):
    final = awkward.copy_of_final()
    staging = awkward.copy_of_final()
    incoming_df = awkward.pending_typed_rows()
    final_table.load_through_staging(final, staging, incoming_df)
    assert (
        final.read().count() == awkward["billing_final"].count() + incoming_df.count()
    )


def test_upsert_is_idempotent(awkward):
    final = awkward.copy_of_final()
    rejects = awkward.new_table("rejects")
    incoming_df = awkward.pending_typed_rows()
    first_run_rows = collect_rows(
        final_table.upsert(final, rejects, incoming_df, UPSERT_KEY).drop("action")
    )
    assert_same_rows(
        final_table.upsert(final, rejects, incoming_df, UPSERT_KEY).drop("action"),
        first_run_rows,
    )
    null_key_rows = collect_rows(
        incoming_df.where("invoice_no IS NULL OR item_no IS NULL")
    )
    assert null_key_rows
    assert_same_rows(rejects.read(), null_key_rows)


def test_replace_files_is_idempotent(awkward):
    final = awkward.copy_of_final()
    uploads_df = awkward.having_rows(get_pending_uploads(awkward.queue))
    final_table.replace_files(final, uploads_df, awkward.pending_typed_rows())
    first_run_rows = collect_rows(final.read())
    final_table.replace_files(final, uploads_df, awkward.pending_typed_rows())
    assert_same_rows(final.read(), first_run_rows)


def test_resume_after_crash_matches_uninterrupted_run(awkward, monkeypatch):
    def resume(final, log):
        return final_table.resume_uploads(
            final, log, awkward.queue, awkward["billing_rows"], RUN
        )

    def crash(*_):
        raise SimulatedCrash

    baseline = awkward.copy_of_final()
    final = awkward.copy_of_final()
    log = awkward.new_table("log")
    resumed_ids = {
        row.upload_id for row in resume(baseline, awkward.new_table("log")).collect()
    }
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(final_table, "record_status", crash)
        resume(final, log)
    resume(final, log)
    assert resume(final, log).isEmpty()
    assert_same_rows(final.read(), collect_rows(baseline.read()))
    assert resumed_ids and get_status_history(log) == dict.fromkeys(
        resumed_ids, ["Concluido"]
    )


def test_deduplicate_loads_archives_removed_rows_and_is_idempotent(awkward):
    final = awkward.copy_of_final()
    removed = awkward.new_table("removed")
    deduped_rows = collect_rows(final_table.deduplicate_loads(final, removed))
    assert_same_rows(final_table.deduplicate_loads(final, removed), deduped_rows)
    assert_same_rows(
        awkward["billing_final"],
        deduped_rows + collect_rows(removed.read().select(*final.schema.names)),
    )
