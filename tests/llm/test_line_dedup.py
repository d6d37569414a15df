from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from sparkintake.llm import line_dedup, queries, queries_sql
from sparkintake.llm.line_dedup import drop_repeated_lines
from tests.llm import corpus
from tests.support.helpers import assert_same_rows, plan_of, collect_rows, settings


def brute_force_line_dedup(rows, min_docs, min_chars, keep_first):
    def normalize_line(line: str) -> str:
        return "".join(
            char.lower() if char.isascii() else char
            for char in line.strip(" \t\n\v\f\r")
        )

    doc_ids_by_key = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_key[normalize_line(line)] |= {doc_id} - {None}
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        keys = list(map(normalize_line, lines))
        retained_lines = [
            line
            for index, (line, key) in enumerate(zip(lines, keys))
            if len(key) < min_chars
            or len(doc_ids_by_key[key]) < min_docs
            or (
                keep_first
                and doc_id == min(doc_ids_by_key[key])
                and keys.index(key) == index
            )
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def test_query_matches_sql_without_shuffling_documents(spark):
    result_df = queries.repeated_lines(spark, corpus.get_test_data_path())
    assert_same_rows(result_df, corpus.query_test_data(queries_sql.REPEATED_LINES))
    assert "Exchange" not in plan_of(result_df)


@pytest.mark.parametrize("changed", [{}, corpus.NO_BROADCAST_CONFIG])
@pytest.mark.parametrize("options", [(10, 1, False), (2, 3, True)])
def test_edge_cases_match_brute_force(spark, changed, options):
    rng = random.Random(0)
    lines = [
        "Menu",
        " menu\r",
        "",
        " ",
        "éé",
        "ÉÉ",
        "\u00a0menu",
        *(f"line {n}" for n in range(150)),
    ]
    rows = [
        (n, "\n".join(rng.choices(lines, [9] * 7 + [1] * 150, k=n % 12)))
        for n in range(300)
    ]
    rows += [
        *enumerate([*corpus.EDGE_CASE_TEXTS, *corpus.LONG_TEXTS] * 2, start=300),
        *[(400, "only here\nmenu")] * 12,
    ]
    rows += [(None, "menu\nnobody's")] * 12 + [
        (1, "same id\nMENU"),
        (500, "\n".join(map(str, range(20_000)))),
    ]
    docs_df = corpus.create_documents_df(spark, rows).withColumns(
        {name: F.lit("x") for name in ("n_lines", "digest", "version")}
    )
    with settings(spark, changed):
        deduplicated_df = drop_repeated_lines(docs_df, *options).where(
            "digest = 'x' AND version = 'x'"
        )
        assert_same_rows(
            deduplicated_df.select("doc_id", "text", "n_lines", "n_dropped"),
            brute_force_line_dedup(rows, *options),
        )


def test_filters_find_all_duplicates_with_few_false_positives_until_saturated(spark):
    lines_df = spark.range(0, 601_000, 1, 7).selectExpr(
        "id % 600000 AS line", "unhex(sha2(string(line), 256)) AS digest"
    )
    for filter_bytes, max_false_positives in (
        (line_dedup.MAX_FILTER_BYTES, 12_000),
        (1, 300_000),
    ):
        counts = dict(
            line_dedup._find_candidate_duplicates(lines_df, filter_bytes)
            .groupBy(F.expr("line < 1000"))
            .count()
            .collect()
        )
        assert (
            counts[True] == 2000
            and max_false_positives / 10 < counts[False] < max_false_positives
        )


def test_empty_table_returns_no_rows(spark):
    assert (
        collect_rows(drop_repeated_lines(corpus.create_documents_df(spark, []))) == []
    )
