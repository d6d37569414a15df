from __future__ import annotations

from datetime import date
from itertools import product
from types import SimpleNamespace

import pytest
from hypothesis import given
from hypothesis import settings as trial_settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from sparkintake.sinks.csv_files import read_csv, write_csv
from sparkintake.sinks.report_folder import ReportFolder
from sparkintake.sinks.table import DEFAULT_BUCKETS, Table
from sparkintake.sinks.warehouse import Warehouse
from sparkintake.storage import Folder, new_scratch_path
from tests.support.helpers import assert_same_rows, create_df

SPARK_ERRORS = (PySparkException, Py4JJavaError)


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.append(spark.range(2))
    failing_df = spark.range(0, 100, 1, 4).selectExpr(
        "IF(id = 99, raise_error('stop'), id) AS id"
    )
    for write in (
        table.append,
        table.overwrite,
        lambda df: table.replace(table.read_with_row_ids(), df),
    ):
        with pytest.raises(SPARK_ERRORS):
            write(failing_df)
        assert_same_rows(table.read(), [(0,), (1,)])


def test_schema_evolution_matches_by_name_and_never_drops_columns(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.append(create_df(spark, [(1, "a")], "n bigint, name string"))
    table.append(create_df(spark, [("x", "b", 2)], "extra string, NAME string, n int"))
    assert_same_rows(table.read(), [(1, "a", None), (2, "b", "x")])
    table.overwrite(table.read().selectExpr("n + 10 AS n"))
    assert table.read().dtypes == [
        ("n", "bigint"),
        ("name", "string"),
        ("extra", "string"),
    ]
    assert_same_rows(table.read(), [(11, None, None), (12, None, None)])


def test_single_key_update_reads_and_rewrites_one_bucket(spark, tmp_path):
    Table(spark, str(tmp_path), key=["id"]).append(spark.range(200))
    table = Table(spark, str(tmp_path))
    files_before = set(table.read().inputFiles())
    bucket_df = table.read_with_row_ids(near=spark.sql("SELECT 3 AS id"))
    table.replace(bucket_df.where("id = 3"), spark.range(900, 901))
    assert len(files_before) == DEFAULT_BUCKETS and len(bucket_df.inputFiles()) == 1
    assert files_before - set(table.read().inputFiles()) == set(bucket_df.inputFiles())
    assert_same_rows(table.read(), [(key,) for key in (*range(200), 900) if key != 3])


def test_publish_text_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.publish_text("1.json", "second")
    assert folder.read_text("1.json") == "first"


def test_table_names_are_escaped_to_prevent_path_traversal(spark):
    folders = [
        Warehouse(spark, "/root").table(name).folder
        for name in ("..", "../x", "a/b", "a-2f-b", "*", "_hidden")
    ]
    assert len(set(folders)) == len(folders)
    assert all(
        folder.removeprefix("/root/tables/").replace("-", "").isalnum()
        for folder in folders
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster(spark):
    assert new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "x")


def test_reports_preserve_schema_and_do_not_overwrite_previous_runs(spark, tmp_path):
    runs = [ReportFolder(str(tmp_path), stamp) for stamp in ("one", "two", "two")]
    for n_rows, run in enumerate(runs):
        run.save("detail", spark.range(n_rows))
    report_dfs = [spark.read.parquet(run.locations["detail"]) for run in runs]
    assert [(df.columns, df.count()) for df in report_dfs] == [
        (["id"], 0),
        (["id"], 1),
        (["id"], 2),
    ]


def assert_csv_round_trip(spark, texts):
    folder = new_scratch_path(spark, "csv")
    df = create_df(
        spark,
        [(text, n, text) for n, text in enumerate(texts)],
        "first string, n bigint, last string",
    )
    write_csv(df, folder)
    expected = [(text or None, n, text or None) for n, text in enumerate(texts)]
    assert_same_rows(read_csv(spark, folder, df.schema), expected)
    assert_same_rows(
        read_csv(spark, folder, df.schema).select("n", "last"),
        [row[1:] for row in expected],
    )


def test_csv_round_trip_preserves_special_characters(spark):
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product('a,"\\\r\n ', repeat=length)
    ]
    assert_csv_round_trip(
        spark, [*texts, None, "NULL", "#", "\0", "a\0b", "﻿", "\t", "x" * 100_000]
    )


@trial_settings(max_examples=3, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text(), min_size=30))
def test_csv_round_trip_preserves_arbitrary_text(spark, texts):
    assert_csv_round_trip(spark, texts)
