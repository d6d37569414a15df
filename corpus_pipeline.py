"""Convert raw documents to token ids for training: filter, clean, deduplicate, decontaminate and encode.

Each stage takes a session, the output of the previous stage, and the corpus directory containing ``labels`` and
``benchmark``. All stages except the last preserve the input columns, regardless of their names, and empty input
produces empty output. Documents with null or empty text are treated as clean and pass every stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkintake.llm import frames
from sparkintake.llm.decontamination import find_leaks
from sparkintake.llm.line_dedup import drop_repeated_lines
from sparkintake.llm.near_duplicates import near_duplicate_groups
from sparkintake.llm.piece_codec import encode_pieces
from sparkintake.llm.queries import (
    LABEL_FOLDS,
    PIECE_MODEL,
    is_held_out,
    read_table,
    vocabulary_path,
)
from sparkintake.llm.toxicity import learn_toxicity, score_toxicity
from sparkintake.storage import materialize

# Spark sends Arrow batches of up to 64 MB to Python, and both the JVM and the worker hold several copies off-heap.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "6m"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with a toxicity score of 0.5 or higher. Scoring uses only the text, so the id may be null."""
    _configure_arrow_batch_size(spark)
    model = learn_toxicity(
        docs, read_table(spark, sf_dir, "labels").where(~is_held_out(LABEL_FOLDS))
    )
    return (
        score_toxicity(_with_row_struct(docs), model)
        .where("toxicity < 0.5")
        .select("row.*")
    )


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by ten or more documents, keeping the first occurrence, and update ``n_chars``.

    Documents reduced to only whitespace are dropped. Documents with no lines removed are returned unchanged.
    """
    _configure_arrow_batch_size(spark)
    deduplicated_df = drop_repeated_lines(
        _with_row_struct(docs), min_docs=10, keep_first=True
    )
    updates = {"text": F.col("text"), "n_chars": F.length("text")}

    def resolve_column(name: str) -> Column:
        original = F.col("row")[name]
        if name not in updates:
            return original
        return F.when(
            F.col("n_dropped") > 0, updates[name].cast(docs.schema[name].dataType)
        ).otherwise(original)

    filtered_df = deduplicated_df.where(
        (F.col("n_dropped") == 0) | F.col("text").rlike(r"\S")
    )
    return filtered_df.select(
        *(resolve_column(name).alias(name) for name in docs.columns)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate group.

    Rows with the same id are kept or dropped together. Rows with a null id are always kept.
    """
    _configure_arrow_batch_size(spark)
    return _exclude_docs(docs, near_duplicate_groups(docs).where("NOT kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark item. Rows with the same id, including null, are kept or dropped together."""
    return _exclude_docs(docs, find_leaks(docs, read_table(spark, sf_dir, "benchmark")))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, replacing ``text`` with ``token_ids`` and the token count ``n_tokens``."""
    _configure_arrow_batch_size(spark)
    encoded_df = encode_pieces(docs, vocabulary_path(PIECE_MODEL))
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long")).drop(
        "text"
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless the session already sets it.

    The setting is not restored afterwards because stages are evaluated lazily, when their output is written.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def _with_row_struct(docs: DataFrame) -> DataFrame:
    """Select the id, the text and a ``row`` struct that protects the input columns from being overwritten by operators."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def _exclude_docs(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    join_key = frames.temp_column_name()
    ids_df = materialize(
        rejected_df.select(F.col("doc_id").alias(join_key)), "rejected"
    )
    return docs.join(
        frames.with_lookup_join_hint(ids_df),
        F.col("doc_id").eqNullSafe(F.col(join_key)),
        "left_anti",
    )
