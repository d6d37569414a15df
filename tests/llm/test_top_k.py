from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sparkintake.llm import queries, queries_sql
from sparkintake.llm.top_k import quantize, top_k_by_inner_product
from tests.llm import corpus
from tests.support.helpers import assert_same_rows, plan_of, collect_rows


def create_vectors_df(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "vector": pa.list_(pa.int64())})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def brute_force_top_k(rows, query_rows, k):
    for query_id, query in query_rows:
        scores = [
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )


def test_query_matches_sql(spark):
    result_df = queries.nearest_embeddings(spark, corpus.get_test_data_path())
    assert_same_rows(result_df, corpus.query_test_data(queries_sql.NEAREST_EMBEDDINGS))
    assert "Cartesian" not in plan_of(result_df) and "NestedLoop" not in plan_of(
        result_df
    )


@pytest.mark.parametrize(
    ("largest", "n_slices", "k"),
    [(2, 1, 5), (10**5, 3, 1), (2 * 10**8, 8, 7), (9, 2, 1000)],
)
def test_multiple_tiles_with_ties_and_negative_scores_match_brute_force(
    spark, largest, n_slices, k
):
    rng = random.Random(largest)
    rows = [
        (n, rng.choices(range(-largest, largest), k=6) if n % 3 else [largest] * 6)
        for n in range(300)
    ]
    rows += [(300, []), (301, [-largest]), (-1, [0] * 6)]
    query_rows = rows[::11] + rows[-3:]
    result_df = top_k_by_inner_product(
        create_vectors_df(spark, rows),
        create_vectors_df(spark, query_rows),
        k,
        n_slices,
        block_values=150,
    )
    assert_same_rows(result_df, brute_force_top_k(rows, query_rows, k))


def test_ignores_invalid_and_duplicate_rows(spark):
    valid_rows = [(1, [1, 2]), (2, [-3, -1]), (3, [2, 2])]
    ignored_rows = [
        (1, [1, 2]),
        (3, [0, 9]),
        (None, [9, 9]),
        (4, None),
        (5, [9, None]),
        (6, [2**62, 0]),
    ]
    vectors_df = create_vectors_df(spark, valid_rows + ignored_rows).withColumns(
        {name: F.lit(0) for name in ("score", "cutoff", "row_block")}
    )
    assert_same_rows(
        top_k_by_inner_product(vectors_df, vectors_df, 5),
        brute_force_top_k(valid_rows, valid_rows, 5),
    )


def test_returns_no_rows_when_either_input_is_empty(spark):
    non_empty_df = create_vectors_df(spark, [(1, [1])])
    empty_df = create_vectors_df(spark, [])
    assert (
        collect_rows(top_k_by_inner_product(non_empty_df, empty_df, 3))
        == collect_rows(top_k_by_inner_product(empty_df, non_empty_df, 3))
        == []
    )


def test_quantize_floors_values_and_maps_invalid_values_to_null(spark):
    vector = F.expr(
        "CAST(array('0.51', '-0.001', 'NaN', '-Infinity', '1e30', NULL) AS array<float>)"
    )
    assert spark.range(1).select(quantize(vector, 64)).first()[0] == [
        32,
        -1,
        None,
        None,
        None,
        None,
    ]
