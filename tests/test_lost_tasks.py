"""Retrying a task that failed partway through produces no duplicate or partially written output."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from sparkintake.sinks import text_copies, workbook_files
from sparkintake.sinks.table import Table
from sparkintake.sources import landing
from sparkintake.storage import publish_in_task
from tests.support.helpers import assert_same_rows, create_df


def fail_first_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, but make each task's first attempt fail after yielding all its batches."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    return df.mapInArrow(yield_then_fail, df.schema)


@pytest.fixture
def files_are_cut_short_once(monkeypatch):
    """Make each task's first attempt fail in the middle of writing a file."""

    def fail_first_write(directory, name, chunks):
        def yield_first_byte_then_fail():
            yield next(iter(chunks))[:1]
            raise OSError("executor lost")

        publish_in_task(
            directory,
            name,
            (
                chunks
                if TaskContext.get().attemptNumber()
                else yield_first_byte_then_fail()
            ),
        )

    for module in (landing, text_copies, workbook_files):
        monkeypatch.setattr(module, "publish_in_task", fail_first_write)


def read_visible_files(directory: Path) -> dict[str, bytes]:
    assert any(
        path.name.startswith(".") for path in directory.iterdir()
    ), "no attempt was cut short"
    return {
        path.name: path.read_bytes()
        for path in directory.iterdir()
        if not path.name.startswith(".")
    }


def test_table_append_writes_no_duplicates_on_task_retry(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.append(fail_first_attempt(spark.range(100, numPartitions=2)))
    assert_same_rows(table.read(), [(number,) for number in range(100)])


@pytest.mark.usefixtures("files_are_cut_short_once")
def test_landed_files_are_complete_after_task_retry(spark, tmp_path):
    files = [(1, "a.csv", b"first"), (2, "b.CSV", b"second")]
    landing.land(
        create_df(spark, files, "upload_id bigint, stored_name string, content binary"),
        str(tmp_path),
    )
    assert read_visible_files(tmp_path) == {"1.csv": b"first", "2.csv": b"second"}


@pytest.mark.usefixtures("files_are_cut_short_once")
def test_utf8_copies_are_complete_and_counted_once_after_task_retry(spark, tmp_path):
    lines_df = spark.range(3).selectExpr(
        "7L AS upload_id", "id + 1 AS line_no", "string(id) AS text"
    )
    copies_df = text_copies.write_utf8_copies(
        lines_df.limit(1), lines_df, str(tmp_path)
    )
    assert_same_rows(copies_df.select("upload_id", "n_lines", "n_bytes"), [(7, 3, 6)])
    assert read_visible_files(tmp_path) == {"7.csv": b"0\n1\n2\n"}


@pytest.mark.usefixtures("files_are_cut_short_once")
def test_workbooks_are_listed_once_after_task_retry(spark, tmp_path):
    report_df = create_df(
        spark, [(1, 2, "a"), (1, 3, "b")], "upload_id bigint, line bigint, text string"
    )
    workbooks_df = workbook_files.to_workbooks(
        report_df, {"line": "Line", "text": "Text"}, str(tmp_path)
    )
    assert_same_rows(workbooks_df.drop("location"), [(1, 2, 2)])
    assert list(read_visible_files(tmp_path)) == ["1_2.xlsx"]
