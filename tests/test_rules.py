from __future__ import annotations

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from sparkintake.catalog import model
from sparkintake.catalog.model import Rule
from sparkintake.operators import keys, reports
from sparkintake.operators.checks import Rulebook
from sparkintake.operators.rules import find_violations, with_row_findings
from sparkintake.queries import reporting
from tests.support.golden import FEED, RULEBOOK, EXPECTED_VIOLATIONS, split_rows
from tests.support.helpers import assert_same_rows, collect_rows


def select_violations(df, feed=FEED, rulebook=RULEBOOK):
    return find_violations(df, [feed], rulebook).select(
        "line_no", "column_name", "code"
    )


def test_golden_rows_produce_expected_violations(spark):
    assert_same_rows(select_violations(split_rows(spark)), EXPECTED_VIOLATIONS)


def test_with_row_findings_matches_find_violations(spark):
    nested_df = with_row_findings(split_rows(spark), [FEED], RULEBOOK)
    flat_df = find_violations(split_rows(spark), [FEED], RULEBOOK).select(
        "line_no", "slot", "code", "rule_id"
    )
    assert nested_df.count() == 9
    assert_same_rows(
        nested_df.select("line_no", F.inline("findings")), collect_rows(flat_df)
    )


def test_group_findings_sorts_lines_numerically_across_chunks(spark):
    findings_df = find_violations(split_rows(spark), [FEED], RULEBOOK)
    assert reports.group_findings(findings_df).count() == 17
    chunks_df = reports.group_findings(findings_df, lines_per_chunk=2).where(
        "value = 'abc'"
    )
    assert_same_rows(
        chunks_df.select("chunk_no", "first_line", "n_rows", "lines"),
        [(1, 4, 3, "4, 9"), (2, 4, 3, "10")],
    )


def test_finds_duplicate_keys_and_their_rows(spark):
    keyed_df = keys.with_key(split_rows(spark), [FEED])
    assert collect_rows(keys.find_duplicate_keys(keyed_df)) == [
        (1, 3, "1002", 3, ["1002"])
    ]
    assert_same_rows(
        keys.find_duplicate_key_rows(keyed_df).select("line_no"), [(3,), (4,), (10,)]
    )


def test_date_bounds_are_configurable(spark):
    # A month after 31 March is 30 April.
    config = replace(RULEBOOK, run_day=date(2025, 3, 31), date_floor=date(2022, 1, 2))
    out_of_range_df = select_violations(split_rows(spark), rulebook=config).where(
        "code IN ('DATE_TOO_OLD', 'DATE_IN_FUTURE')"
    )
    assert_same_rows(
        out_of_range_df.select("line_no", "code"),
        [(line_no, "DATE_TOO_OLD") for line_no in (3, 4, 7)],
    )
    with pytest.raises(ValueError, match="date floor"):
        Rulebook(run_day=date(2020, 1, 1))


def test_custom_check_runs_alongside_builtin_checks(spark):
    def check_relative_length(cell):
        return F.when(
            F.length(cell.value)
            > F.length(cell.neighbour(0)) * cell.parameter.cast("int"),
            "ODD; SIZE",
        )

    feed = replace(FEED, rules=[*FEED.rules, Rule(9, "Size", 1, "customer_name", "5")])
    custom_config = RULEBOOK.register("Size", check_relative_length)
    length_violations = [(line_no, "customer_name", "ODD; SIZE") for line_no in (5, 7)]
    assert_same_rows(
        select_violations(split_rows(spark), feed, custom_config),
        EXPECTED_VIOLATIONS + length_violations,
    )
    assert_same_rows(select_violations(split_rows(spark), feed), EXPECTED_VIOLATIONS)
    with pytest.raises(ValueError, match="taken"):
        RULEBOOK.register("IsNull", check_relative_length)


def test_no_rules_returns_empty_findings_with_same_schema(spark):
    findings_df = find_violations(split_rows(spark), [], RULEBOOK)
    assert findings_df.isEmpty()
    assert (
        findings_df.dtypes
        == find_violations(split_rows(spark), [FEED], RULEBOOK).dtypes
    )


def test_rejects_oversized_control_table(spark, monkeypatch):
    monkeypatch.setattr(model, "MAX_CONTROL_ROWS", 3)
    with pytest.raises(ValueError, match="at most 3 rows"):
        model.read_control_rows(spark.range(4), "id")


def test_sender_messages_include_digest_and_escape_user_input(spark, awkward_export):
    digests = {
        row.upload_id: row
        for row in reporting.file_digest(spark, awkward_export).collect()
    }
    sample_counts = dict(
        collect_rows(
            reporting.violation_samples(spark, awkward_export)
            .groupBy("upload_id")
            .count()
        )
    )
    messages = reporting.sender_messages(spark, awkward_export).collect()
    assert sorted(message.upload_id for message in messages) == sorted(digests)
    for message in messages:
        assert message.subject.startswith(
            f"Data quality {digests[message.upload_id].verdict}: {message.client}"
        )
        assert "\n" not in message.subject
        assert digests[message.upload_id].summary in message.html
        assert message.html.count("<tr><td>") == sample_counts.get(message.upload_id, 0)
        assert "<1>" not in message.html
    assert any("março &lt;1&gt;" in message.html for message in messages)
