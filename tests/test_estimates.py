"""Tests for the error bounds of approximate queries and the accuracy of the column classifier on unseen files."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

from sparkintake.queries import profiling, profiling_sql
from tests.support.helpers import (
    assert_same_rows,
    collect_rows,
    parametrize_query,
    query_export,
)
from tests.support.plain_uploads import get_delivered_uploads


@parametrize_query(profiling.approx_column_cardinality)
def test_cardinality_is_within_five_percent(result, export):
    exact_sql = "SELECT client, file_type, slot, n_rows - n_null - n_empty, n_distinct FROM ({})"
    exact_counts = {
        row[:-1]: row[-1]
        for row in query_export(export, exact_sql.format(profiling_sql.COLUMN_PROFILE))
    }
    estimates = collect_rows(result)
    assert_same_rows([row[:-1] for row in estimates], exact_counts)
    for *column_key, estimate in estimates:
        n_distinct = exact_counts[tuple(column_key)]
        assert abs(estimate - n_distinct) <= (
            max(2, 0.05 * n_distinct) if n_distinct else 0
        )


@parametrize_query(profiling.approx_amount_quantiles)
def test_quantiles_are_observed_amounts_within_rank_error_bound(result, export):
    amounts_by_feed = {
        row[:2]: row[2] for row in query_export(export, profiling_sql.AMOUNTS_BY_FEED)
    }
    estimates = collect_rows(result)
    expected = [
        (*feed, pct, len(amounts))
        for feed, amounts in amounts_by_feed.items()
        for pct in (1, 25, 50, 75, 99)
    ]
    assert_same_rows([row[:-1] for row in estimates], expected)
    for client, file_type, pct, n_values, estimate in estimates:
        amounts = amounts_by_feed[client, file_type]
        assert estimate in amounts
        assert 100 * bisect_right(amounts, estimate) >= (pct - 0.5) * n_values
        assert 100 * bisect_left(amounts, estimate) <= (pct + 0.5) * n_values


@parametrize_query(profiling.approx_frequent_bad_values)
def test_returns_all_bad_values_meeting_frequency_threshold(result, export):
    counts = query_export(export, profiling_sql.BAD_VALUE_COUNTS)
    expected = [
        (*item, n_total, n) for *item, n_total, n in counts if n >= n_total * 0.0015
    ]
    assert_same_rows(result, expected)


@parametrize_query(profiling.sampled_violation_rates)
def test_sampled_violation_rate_is_within_tolerance(result, export):
    exact_rates = {
        row[:3]: row[3] for row in query_export(export, profiling_sql.BAD_ROW_SHARES)
    }
    estimates = collect_rows(result)
    assert_same_rows(
        [row[:4] for row in estimates],
        [(*feed, min(feed[2], 2000)) for feed in exact_rates],
    )
    for client, file_type, n_rows, n_sampled, rate in estimates:
        assert abs(rate - exact_rates[client, file_type, n_rows]) <= (
            1e-12 if n_sampled == n_rows else 0.05
        )


@parametrize_query(profiling.learn_column_slots)
def test_predicts_column_slots_for_unseen_files(result, export):
    uploads = [
        u
        for u in get_delivered_uploads(export)
        if u.is_csv and u.grid and u.entry["file_type"] == "billing"
    ]
    non_empty_counts = [
        (u.id, position, sum(map(bool, u.grid.column(position))))
        for u in uploads
        for position in range(u.grid.width)
    ]
    predictions = collect_rows(result)
    assert_same_rows(
        [row[:3] for row in predictions],
        [column for column in non_empty_counts if column[2] >= 5],
    )
    assert all(0 < row[4] <= 1 for row in predictions)

    expected_slots = {
        (u.id, position): f"_c{slot}"
        for u in uploads
        if u.grid.header
        for slot, position in u.sent.items()
    }
    matches = [
        expected_slots[row[:2]] == row[3]
        for row in predictions
        if row[:2] in expected_slots
    ]
    assert sum(matches) >= 0.85 * len(matches)
