"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support.helpers import create_df

NO_BROADCAST_CONFIG = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    " \t\r\n\v\f ",
    "a",
    "Two  spaces,\ttab\r\nand an end ",
    "<s> </s> <unk> <|endoftext|> <0x0A>",
    "nul\x00byte and\x1cseparators\x85\u00a0\u2028",
    "ÉCOLE école e\u0301cole İstanbul ΟΔΟΣ straße",
    "梦想 😀 \U0010ffff ▁marked▁ words",
    "it's I'LL 1,234.5",
]
LONG_TEXTS = [
    "a" * 70_001,
    " " * 3_001 + "x",
    "=" * 5_003 + "ab" * 4_000,
    "many short words. " * 9_000,
]


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_df(spark, rows, "doc_id bigint, text string").coalesce(3)


def generate_random_words(
    seed: int, num_words: int, vocabulary: int = 5000
) -> list[str]:
    return [
        f"w{word_id}"
        for word_id in random.Random(seed).choices(range(vocabulary), k=num_words)
    ]


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def get_test_data_path(name: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def read_test_data_rows(
    table_name: str, *columns: str, folder: str = "sf0.01"
) -> list[tuple]:
    table = pq.read_table(f"{get_test_data_path(folder)}/{table_name}.parquet")
    return list(zip(*(table[name].to_pylist() for name in columns)))


def query_test_data(query: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(
                f"{get_test_data_path()}/{name}.parquet"
            ).create_view(name)
        return connection.sql(query).fetchall()
