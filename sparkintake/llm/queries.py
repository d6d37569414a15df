"""Predefined queries, each applying one operator with production settings to a full table in a corpus folder.

The folder contains the Parquet tables ``documents``, ``labels``, ``benchmark`` and ``embeddings``. Models and output
files are written to a new scratch folder, and vocabularies are read from ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkintake.llm.decontamination import flag_contaminated
from sparkintake.llm.kneser_ney import score_documents, train_language_model
from sparkintake.llm.line_dedup import drop_repeated_lines
from sparkintake.llm.minhash import SimilarityConfig
from sparkintake.llm.near_duplicates import near_duplicate_groups
from sparkintake.llm.piece_codec import encode_pieces
from sparkintake.llm.token_counts import count_tokens
from sparkintake.llm.token_files import read_token_files, write_token_files
from sparkintake.llm.top_k import quantize, top_k_by_inner_product
from sparkintake.llm.toxicity import learn_toxicity, score_toxicity
from sparkintake.storage import new_scratch_path

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 4096
LABEL_FOLDS = 5
TEXT_FOLDS = 10


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def is_held_out(n_folds: int) -> Column:
    """Return whether a document is in the held-out fold, one of ``n_folds``. The split is deterministic."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == 0


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents with at least 85% similarity on five-word shingles, and keep the first of each group."""
    return near_duplicate_groups(
        read_table(spark, folder, "documents"), SimilarityConfig(threshold=0.85)
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a trigram model trained on 90% of the corpus, alongside a unigram baseline."""
    docs = read_table(spark, folder, "documents").withColumn(
        "held_out", is_held_out(TEXT_FOLDS)
    )
    model = train_language_model(
        docs.where("NOT held_out"), new_scratch_path(spark, "language-model"), order=3
    )
    return score_documents(docs, model).selectExpr(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        f"bigint({model.n_tokens}) AS train_tokens",
        "unigram_score AS base_score",
        "score",
        "perplexity",
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the context window."""
    counts_df = count_tokens(
        read_table(spark, folder, "documents"), vocabulary_path(PIECE_MODEL)
    )
    n_bytes_expr = "bigint(coalesce(octet_length(text), 0)) AS n_bytes"
    return counts_df.selectExpr(
        "doc_id", n_bytes_expr, "n_tokens", f"n_tokens > {CONTEXT_TOKENS} AS over_limit"
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names and units."""
    return flag_contaminated(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity with a model trained on 80% of the labels."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels")
    scored_df = score_toxicity(
        docs, learn_toxicity(docs, labels.where(~is_held_out(LABEL_FOLDS)))
    )
    return scored_df.withColumn("held_out", is_held_out(LABEL_FOLDS)).selectExpr(
        "doc_id",
        "held_out",
        "toxicity AS score",
        "int(toxicity >= 0.5) AS predicted",
        "worst_clause",
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 inner products for every 20th embedding, using fixed point with six fractional bits."""
    df = read_table(spark, folder, "embeddings").select(
        "vec_id", quantize(F.col("embedding"), 64).alias("vector")
    )
    return top_k_by_inner_product(df, df.where("vec_id % 20 = 0"), k=20)


def piece_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document as SentencePiece ids and report whether they round-trip to the original text."""
    encoded_df = encode_pieces(
        read_table(spark, folder, "documents"),
        vocabulary_path(PIECE_MODEL),
        verify=True,
    )
    return encoded_df.selectExpr(
        "doc_id", "bigint(size(token_ids)) AS n_tokens", "round_trips", "token_ids"
    )


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files, then read back each document's offset, length and checksum."""
    output_dir = new_scratch_path(spark, "token-files")
    write_token_files(
        read_table(spark, folder, "documents"),
        output_dir,
        vocabulary_path(WORD_TOKENIZER),
        end_id=2,
    )
    df = read_token_files(spark, output_dir)
    return df.selectExpr(
        "doc_id",
        "start",
        "length(token_ids) div 4 AS n_tokens",
        "crc32(token_ids) AS ids_crc32",
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that appear in at least ten documents, and hash each document's remaining text."""
    cleaned_df = drop_repeated_lines(
        read_table(spark, folder, "documents"), min_docs=10
    )
    return cleaned_df.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )
