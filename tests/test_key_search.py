"""Test that the candidate key search is exact and that task size stays bounded as the input grows."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest

from sparkintake.operators import key_search
from sparkintake.operators.skew import SLICE_SETTING
from tests.support.helpers import (
    assert_same_rows,
    create_df,
    plan_of,
    saved_frames,
    settings,
)


def test_shuffle_partitions_scale_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(key_search, "ROWS_PER_TASK", 100, raising=False)
    df = spark.range(2000).selectExpr(
        "'Acme' client",
        "'billing' file_type",
        "id div 1000 upload_id",
        "id line_no",
        "string(id) a",
        "hex(id) b",
    )
    with settings(spark, {SLICE_SETTING: "50"}), saved_frames() as saved_dfs:
        keys_df = key_search.find_minimal_keys(df, ["a", "b"])
    assert_same_rows(
        keys_df.select("key_columns", "n_distinct"), [("a", 2000), ("b", 2000)]
    )
    shuffles = re.findall(
        r"hashpartitioning\((.*upload_id.*, .*), (\d+)\), [A-Z]",
        "".join(map(plan_of, saved_dfs)),
    )
    assert min(int(n_partitions) for _, n_partitions in shuffles) >= 20
    assert (
        min(
            int(n_partitions)
            for shuffle_keys, n_partitions in shuffles
            if "mask" in shuffle_keys
        )
        >= 40
    )


@pytest.mark.parametrize("batch_rows", [4, 1000])
def test_distinct_counts_are_exact_across_small_and_large_uploads(spark, batch_rows):
    rng = random.Random(3)
    uploads = [
        ("Acme", None, 45),
        ("Acme", 1, 90),
        ("Acme", 2, 20),
        ("Acme", 3, 21),
        ("Long", 4, 60),
    ]
    uploads += [
        (rng.choice(["Acme", "Short"]), upload_id, rng.choice([1, 4, 8, 19]))
        for upload_id in range(5, 60)
    ]
    rows = [
        (
            client,
            None,
            upload_id,
            line_no,
            str(rng.randrange(40)),
            str(line_no % 17),
            rng.choice([None, "", "x"]),
        )
        for client, upload_id, n_rows in uploads
        for line_no in range(n_rows)
    ]
    expected = []
    for client in ("Acme", "Long", "Short"):
        client_rows, minimal_keys = [row for row in rows if row[0] == client], []
        for columns in (
            columns for size in (1, 2, 3) for columns in combinations("abc", size)
        ):
            n_distinct = len(
                {
                    (row[2], *(row[4 + "abc".index(column)] for column in columns))
                    for row in client_rows
                }
            )
            if 100 * n_distinct >= 95 * len(client_rows) and not any(
                key < set(columns) for key in minimal_keys
            ):
                minimal_keys.append(set(columns))
                expected.append(
                    (
                        client,
                        None,
                        ", ".join(columns),
                        len(columns),
                        n_distinct,
                        len(client_rows),
                    )
                )
    schema = "client string, file_type string, upload_id bigint, line_no bigint, a string, b string, c string"
    with settings(
        spark,
        {
            SLICE_SETTING: "20",
            "spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows),
        },
    ):
        assert_same_rows(
            key_search.find_minimal_keys(
                create_df(spark, rows, schema), ["a", "b", "c"]
            ),
            expected,
        )
