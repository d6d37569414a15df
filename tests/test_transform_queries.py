"""Tests that compare stored SQL transform results with running the same SQL per upload in a reference engine."""

from __future__ import annotations

import json

from sparkintake.queries import jobs, preparation
from tests.support.helpers import assert_same_rows, collect_rows, parametrize_query
from tests.support.plain_uploads import Upload, get_pre_split_uploads


def get_transformable_uploads(export):
    return [
        upload
        for upload in get_pre_split_uploads(export)
        if upload.transformed is not None
    ]


def get_transformed_rows(export, columns):
    return [
        (u.id, *map(row.get, columns[1:]))
        for u in get_transformable_uploads(export)
        for row in u.transformed.to_pylist()
    ]


@parametrize_query(preparation.restore_names)
def test_restore_names(result, export):
    def build_expected_record(upload: Upload, cells: list) -> list:
        cells_by_name = {
            name: cells[slot]
            for slot, name in sorted(upload.layout.items(), reverse=True)
            if slot in upload.sent
        }
        return sorted(cells_by_name.items())

    actual = [
        (*row_key, sorted(json.loads(record_json).items()))
        for *row_key, record_json in collect_rows(result)
    ]
    uploads_with_layout = [
        upload for upload in get_pre_split_uploads(export) if upload.layout
    ]
    expected = [
        (u.id, line_no, build_expected_record(u, cells))
        for u in uploads_with_layout
        for line_no, cells in u.grid.rows.items()
    ]
    assert_same_rows(actual, expected)


@parametrize_query(preparation.sql_transform)
def test_sql_transform(result, export):
    assert_same_rows(result, get_transformed_rows(export, result.column_names))


@parametrize_query(preparation.empty_to_null)
def test_empty_to_null(result, export):
    transformed_rows = get_transformed_rows(export, result.column_names)
    expected = [
        tuple(None if cell == "" else cell for cell in row) for row in transformed_rows
    ]
    assert_same_rows(result, expected)


@parametrize_query(preparation.target_columns_check)
def test_target_columns_check(result, export):
    expected = [
        (u.id, name, len(u.transformed))
        for u in get_transformable_uploads(export)
        for name, n_blank in u.mandatory_blanks.items()
        if n_blank is None
    ]
    assert_same_rows(result, expected)


@parametrize_query(preparation.target_not_null)
def test_target_not_null(result, export):
    expected = [
        (u.id, name, n_blank, len(u.transformed))
        for u in get_transformable_uploads(export)
        for name, n_blank in u.mandatory_blanks.items()
        if n_blank
    ]
    assert_same_rows(result, expected)


@parametrize_query(jobs.load_files)
def test_load_files(result, export):
    def get_expected_outcome(u: Upload) -> tuple:
        if u.failed_load_stage:
            return "Erro", u.failed_load_stage, len(u.split_rows), 0, None
        amounts = [
            row["amount"]
            for row in u.transformed.to_pylist()
            if row.get("amount") is not None
        ]
        return (
            "Concluido",
            None,
            len(u.split_rows),
            len(u.transformed),
            sum(amounts) if amounts else None,
        )

    expected = [
        (u.id, u.entry["client"], *get_expected_outcome(u))
        for u in get_pre_split_uploads(export)
    ]
    assert_same_rows(result, expected)
