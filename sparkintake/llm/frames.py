"""Shared DataFrame helpers for the text operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from sparkintake.llm.arrays import text_slices
from sparkintake.operators.skew import skew_safe_join, can_broadcast
from sparkintake.session import default_settings

T = TypeVar("T")

MEGABYTE = 1 << 20
BLOOM_FILTER_WORDS = 1 << 20


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def select_id_and_text(docs_df: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with temporary columns. Null texts become empty."""
    return docs_df.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty())


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"working_{uuid.uuid4().hex}"


def with_struct_fields(
    df: DataFrame, struct: Column, field_names: Sequence[str]
) -> DataFrame:
    """Compute a struct once and add its fields as columns."""
    temp_col = temp_column_name()
    return (
        df.withColumn(temp_col, struct)
        .withColumns({name: F.col(temp_col)[name] for name in field_names})
        .drop(temp_col)
    )


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., T], *args: object
) -> Callable[[], T]:
    """Return a getter for ``factory(*args)``, which is built once per Python worker and reused across tasks.

    The arguments are broadcast, so they must be plain data of bounded size. Any state the object accumulates must only
    affect performance, not results, because a task can be retried on any other worker.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> T:
        if "built" not in broadcast.value:
            broadcast.value["built"] = factory(*broadcast.value["arguments"])
        return broadcast.value["built"]

    return get_or_create


def with_text_results(
    docs_df: DataFrame,
    schema: str,
    batch_fn: Callable[[pa.Array], Sequence[np.ndarray | pa.Array]],
    batch_bytes: int,
) -> DataFrame:
    """Add the columns of ``schema`` by applying ``batch_fn`` to batches of about ``batch_bytes`` of whole texts.

    Only the text column is sent to Python, with nulls as empty strings. Existing columns of the same name are replaced.
    """
    struct_type = StructType.fromDDL(schema)
    field_names = struct_type.fieldNames()
    arrow_type = to_arrow_type(struct_type)

    @F.arrow_udf(struct_type)
    def compute_results(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in text_slices(texts, batch_bytes):
                yield pa.StructArray.from_arrays(
                    batch_fn(texts[batch_slice]), field_names
                ).cast(arrow_type)
            pa.default_memory_pool().release_unused()

    # The optimizer would inline a deterministic UDF into every filter on its results and evaluate it repeatedly.
    return with_struct_fields(
        docs_df, compute_results.asNondeterministic()(text_or_empty()), field_names
    )


def join_salted(
    df: DataFrame, lookup_df: DataFrame, on: str, salt: str, how: str = "inner"
) -> DataFrame:
    """Join on a possibly skewed key, spreading each key's rows across tasks by the ``salt`` column."""
    n_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return skew_safe_join(
        df, lookup_df, how, [on], F.pmod(F.xxhash64(salt), F.lit(n_salts))
    )


def with_lookup_join_hint(lookup_df: DataFrame) -> DataFrame:
    """Add a join hint to a narrow, materialized table that will be joined to full texts.

    A small table is broadcast to avoid shuffling the texts. Otherwise, a shuffle hash join avoids sorting them.
    """
    return (
        F.broadcast(lookup_df)
        if can_broadcast(lookup_df)
        else lookup_df.hint("shuffle_hash")
    )


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Drop most rows whose ``key`` is not in ``keys_df``, to reduce a later join's shuffle. Matches are never dropped.

    The Bloom filter is stored as a table of at most ``BLOOM_FILTER_WORDS`` rows of two integers, regardless of the key
    count, so it is safe to broadcast. Tens of millions of keys only raise the false positive rate.
    """
    hash_sql = f"xxhash64({key})"
    word_index = F.expr(f"pmod({hash_sql}, {BLOOM_FILTER_WORDS})")
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
            for shift in (40, 46, 52)
        )
    )
    bloom_df = keys_df.groupBy(word_index.alias("screen_word")).agg(
        F.bit_or(bitmask).alias("screen_bits")
    )
    might_contain = (word_index == F.col("screen_word")) & (
        F.col("screen_bits").bitwiseAND(bitmask) == bitmask
    )
    return df.join(F.broadcast(bloom_df), might_contain, "left_semi")


def early_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete each job's shuffle files when it ends. Intended for a series of jobs that each write out their result."""
    return default_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )
