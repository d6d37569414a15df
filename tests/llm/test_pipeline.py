"""End-to-end tests for the corpus pipeline. All texts, including the insult, are synthetic."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from sparkintake.llm.queries import PIECE_MODEL, vocabulary_path
from sparkintake.storage import materialize
from tests.llm import corpus
from tests.support.helpers import create_arrow_table, assert_same_rows, collect_rows

BOILERPLATE_LINE = "All rights reserved."
QUESTION = (
    "Ann has 3 red apples and gives 2 of them to Bob. How many are left in her basket?"
)
CONFLICTING_COLUMN_NAMES = (
    "toxicity",
    "row",
    "n_dropped",
    "kept",
    "version",
    "item_id",
    "a.b",
)


def generate_text(seed: int, n_words: int = 60) -> str:
    return " ".join(corpus.generate_random_words(seed, n_words))


UNCHANGED_DOCS = [
    (1, generate_text(1)),
    (5, None),
    (6, ""),
    *[(7, generate_text(7))] * 2,
    (None, generate_text(8)),
    (9, generate_text(9, 30_000)),
]
DROPPED_DOCS_BY_STAGE = {
    "toxicity": [(0, f"{generate_text(1)}. You are a pathetic idiot.")],
    "line_dedup": [(30, f"{BOILERPLATE_LINE}\n")],
    "near_dedup": [(2, generate_text(1).upper()), (3, f"{generate_text(1)} more")],
    "decontamination": [
        (4, f"{generate_text(4)} {QUESTION.replace('Ann', 'Eva').replace('3', '12')}")
    ],
}
BOILERPLATE_DOCS = [
    (doc_id, f"{generate_text(doc_id)}\n{BOILERPLATE_LINE}") for doc_id in range(10, 20)
]


def write_corpus(data_dir, rows) -> str:
    tables = {
        "documents": create_arrow_table(
            [
                (doc_id, text, None, "web", text and len(text) or 0)
                for doc_id, text in rows
            ],
            "doc_id bigint, text string, lang string, source string, n_chars bigint",
        ),
        "labels": create_arrow_table([], "doc_id bigint, toxic int"),
        "benchmark": create_arrow_table([(1, QUESTION)], "item_id bigint, text string"),
    }
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def test_each_stage_drops_expected_rows_and_preserves_columns(spark, tmp_path):
    rows = [
        *UNCHANGED_DOCS,
        *BOILERPLATE_DOCS,
        *(
            row
            for dropped_docs in DROPPED_DOCS_BY_STAGE.values()
            for row in dropped_docs
        ),
    ]
    data_dir = write_corpus(tmp_path, rows)
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet").withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES}
    )
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
        rows = [row for row in rows if row not in DROPPED_DOCS_BY_STAGE.get(name, [])]
        extra_columns = (f"`{column}`" for column in CONFLICTING_COLUMN_NAMES)
        assert_same_rows(
            docs_df.select("doc_id", *extra_columns),
            [(doc_id, *CONFLICTING_COLUMN_NAMES) for doc_id, _ in rows],
        )
        assert docs_df.dtypes == input_dtypes or name == "sentencepiece"

    encode = SentencePieceProcessor(model_file=vocabulary_path(PIECE_MODEL)).encode
    expected_docs = [
        *UNCHANGED_DOCS,
        BOILERPLATE_DOCS[0],
        *((doc_id, generate_text(doc_id)) for doc_id, _ in BOILERPLATE_DOCS[1:]),
    ]
    expected = [
        (doc_id, len(text or ""), encode(text or "")) for doc_id, text in expected_docs
    ]
    assert_same_rows(
        docs_df.where("n_tokens = size(token_ids)").select(
            "doc_id", "n_chars", "token_ids"
        ),
        expected,
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_pipeline_handles_empty_input_and_null_text(spark, tmp_path, rows):
    actual = collect_rows(corpus_pipeline.run(spark, write_corpus(tmp_path, rows)))
    assert actual == [(doc_id, None, "web", 0, [], 0) for doc_id, _ in rows]
