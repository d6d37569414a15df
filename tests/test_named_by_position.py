"""Test that naming columns by position and partitioning rows avoid a full sort of the rows or cells."""

from __future__ import annotations

import re

from sparkintake.operators.columns import name_by_position
from sparkintake.storage import split_by_column
from tests.support.helpers import assert_same_rows, plan_of, saved_frames


def test_name_by_position_sorts_only_lines_containing_a_first_value(spark):
    files_df = spark.range(1, 2).selectExpr(
        "id AS upload_id",
        "true AS readable",
        "true AS has_header",
        "3 AS width",
        "array('x', 'y', 'z') AS header",
        "transform(array('a', 'b', 'c'), (name, slot) -> named_struct('slot', slot, 'name', name || id)) AS layout",
    )
    cells_df = spark.range(500, 1, -1).selectExpr(
        "1L AS upload_id",
        "id AS line_no",
        "posexplode(array(string(id), IF(id < 70, '', string(id)), NULL)) AS (position, value)",
    )
    named_df = name_by_position(files_df, cells_df)
    plan = plan_of(named_df, "simple")
    assert "LeftSemi" in plan.partition("partial_min_by")[2]
    assert not re.search(r"layout#.*Join", plan.partition("Generate")[0], re.DOTALL)
    assert_same_rows(
        named_df,
        [
            (1, 0, "a1", True, 499, "2"),
            (1, 1, "b1", True, 431, "70"),
            (1, 2, "c1", True, 0, None),
        ],
    )


def test_split_by_column_partitions_rows_without_sorting(spark, tmp_path):
    with saved_frames() as saved_dfs:
        partitions = split_by_column(
            spark.range(0, 210, 1, 1).selectExpr("id", "int(id % 70) AS part"),
            "part",
            [0, 69, 70],
        )
    for partition_value, partition_df in partitions.items():
        assert_same_rows(
            partition_df,
            [(row_id,) for row_id in range(210) if row_id % 70 == partition_value],
        )

    (written_df,) = saved_dfs
    spark.sql(
        f"CREATE TABLE divided (id bigint, part int) USING parquet PARTITIONED BY (part) LOCATION '{tmp_path}'"
    )
    plan = written_df.sparkSession.sql(
        "EXPLAIN INSERT INTO divided SELECT * FROM {rows}", rows=written_df
    ).first()[0]
    assert "WriteFiles" in plan and "Sort" not in plan
