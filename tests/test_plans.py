"""Test that physical query plans scale to large inputs."""

from __future__ import annotations

import re
from dataclasses import replace

import pytest

from sparkintake.operators.rules import find_violations
from sparkintake.queries import cell_rules, control, files, jobs, reporting
from sparkintake.queries.export import Export
from sparkintake.sources.deliveries import build_expected_files, read_deliveries
from sparkintake.sources.landing import land
from tests.support.golden import RULEBOOK
from tests.support.helpers import plan_of, saved_frames, settings, write_export

JIT_HUGE_METHOD_LIMIT = 8000


def get_scanned_billing_columns(df) -> list[set[str]]:
    schemas = re.findall(
        r"ReadSchema: struct<(upload_id:bigint,line_no.*)>", plan_of(df)
    )
    return [
        set(re.findall(r"(\w+):", schema)) - {"upload_id", "line_no"}
        for schema in schemas
    ]


def test_rules_use_single_scan_and_no_shuffle_regardless_of_rule_count(
    spark, awkward_export
):
    export = Export(spark, awkward_export)
    rows_df, feeds = export.rows(), export.feeds()
    many_feeds = [
        replace(feed, client=f"{feed.client}{i}") for feed in feeds for i in range(20)
    ]
    plans = [
        plan_of(find_violations(rows_df, feed_list, RULEBOOK), "simple")
        for feed_list in (feeds, many_feeds)
    ]
    assert plans[0].count("\n") == plans[1].count("\n")
    assert plans[0].count("WHEN") == plans[1].count("WHEN")
    assert not re.search("Exchange (hash|range|Round|Single)|Python|Arrow", plans[1])
    assert (
        len(get_scanned_billing_columns(find_violations(rows_df, many_feeds, RULEBOOK)))
        == 1
    )


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (cell_rules.rule_integer, {"item_no", "quantity"}),
        (cell_rules.rule_tax_id, {"tax_id", "person_type"}),
        (cell_rules.custom_rule_check_digits, {"tax_id"}),
        (cell_rules.silent_number_changes, {"item_no", "quantity", "amount"}),
        (reporting.duplicate_keys, {"invoice_no", "item_no"}),
    ],
)
def test_scan_is_pruned_to_validated_columns(spark, awkward_export, query, columns):
    assert get_scanned_billing_columns(query(spark, awkward_export)) == [columns]


def test_few_pending_uploads_in_large_queue_use_single_filtered_scan_and_no_shuffle(
    spark, tmp_path
):
    queue = [
        (n, "Acme", "billing", f"{n}.csv", None, None, "NaoIniciado", int(n > 49_997))
        for n in range(50_000)
    ]
    export = Export(
        spark,
        write_export(
            tmp_path, import_queue=queue, billing_rows=[(n, 2) for n in range(50_000)]
        ),
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        rows_df = export.pending_typed_rows()
        assert len(get_scanned_billing_columns(rows_df)) == 1 and rows_df.count() == 2
        assert "GreaterThanOrEqual(upload_id,49998)" in plan_of(
            rows_df
        ) and "hashpartitioning" not in plan_of(rows_df)


def test_queue_filters_are_pushed_down(spark, awkward_export):
    pushed_filters = re.search(
        "PushedFilters: (.*)", plan_of(control.queued_files(spark, awkward_export))
    )[1]
    assert (
        "In(status" in pushed_filters and "EqualTo(file_type,billing)" in pushed_filters
    )


def test_codegen_methods_stay_under_jit_size_limit(spark, awkward_export):
    export = Export(spark, awkward_export)
    feeds = export.feeds()
    file_rows_df = (
        read_deliveries(build_expected_files(export.queue, feeds), export.land_files())
        .matched_by_name()
        .data_rows()
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        for df in (export.rows(), file_rows_df):
            method_sizes = re.findall(
                r"maxMethodCodeSize:(\d+)",
                plan_of(find_violations(df, feeds, RULEBOOK), "codegen"),
            )
            assert max(map(int, method_sizes)) < JIT_HUGE_METHOD_LIMIT


@pytest.mark.parametrize(
    "query",
    [
        files.encoding_audit,
        files.header_drift,
        files.key_columns_check,
        files.missing_columns,
        jobs.validate_files_by_catalog,
        files.violation_detail,
    ],
)
def test_file_lines_use_hash_aggregate_instead_of_sort(spark, awkward_export, query):
    with saved_frames() as saved_dfs:
        query(spark, awkward_export)
    plans = "".join(plan_of(df, "simple") for df in saved_dfs)
    assert set(re.findall(r"(\w+)Aggregate\(keys?=\[source#\d+, block#", plans)) == {
        "Hash"
    }


@pytest.mark.parametrize(
    "query",
    [
        files.encoding_audit,
        files.header_drift,
        files.key_columns_check,
        files.missing_columns,
        jobs.validate_files_by_catalog,
        files.violation_detail,
    ],
)
def test_contents_and_rows_are_not_sorted_when_uploads_exceed_broadcast_threshold(
    spark, awkward_export, monkeypatch, query
):
    def capture_and_land(contents_df, folder):
        captured_dfs.append(contents_df)
        land(contents_df, folder)

    monkeypatch.setattr("sparkintake.queries.export.land", capture_and_land)
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), saved_frames() as captured_dfs:
        captured_dfs.append(query(spark, awkward_export))
        sort_inputs = re.findall(
            r"\) Sort\b.*\nInput \[\d+\]: (.*)", "".join(map(plan_of, captured_dfs))
        )
    sorted_columns = set(re.findall(r"(\w+)#\d+", "".join(sort_inputs)))
    assert sorted_columns & {"upload_id", "content", "place", "line_no"} == {
        "upload_id"
    }
