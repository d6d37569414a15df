"""Write a corpus as token ids for training, and read documents back with random access.

The output folder contains shards in the ``seekable`` format, range-partitioned by ``doc_id``, and a Parquet
``manifest`` with each shard's offset in the global token stream. The manifest is written last, and readers ignore any
file it does not list.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sparkintake.llm import arrays, frames
from sparkintake.llm.frames import MEGABYTE
from sparkintake.llm.seekable import TokenFile, iter_file_chunks
from sparkintake.llm.word_cache import WordCache
from sparkintake.operators.skew import estimate_size_bytes, slice_id
from sparkintake.session import get_conf_bytes
from sparkintake.storage import Folder, open_in_task, publish_in_task

MAX_SHARDS = 1_000_000
WORDS_PER_CALL = 256

_WORD_END = "~"
_MANIFEST_SCHEMA = (
    "file string, first_doc_id long, last_doc_id long, n_docs long, n_tokens long"
)
_DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "start": pa.int64(), "token_ids": pa.binary()}
)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    n_shards: int | None = None,
    level: int = 1,
) -> DataFrame:
    """Write each text's token ids plus ``end_id`` to a new folder, sorted by ``doc_id``, and return the manifest.

    ``tokenizer_path`` is a JSON file for the tokenizers library; special tokens, truncation and padding are disabled.
    Null or empty text produces only ``end_id``. Rows with duplicate ids are all written, sorted by text. Rows with a
    null id are dropped because they could not be looked up. Other columns are ignored, and an empty table produces no
    shards. By default, each shard covers about ``spark.sql.files.maxPartitionBytes`` of input.
    """
    spark = docs.sparkSession
    target = Folder(docs.sparkSession, folder)
    if target.exists():
        raise FileExistsError(f"{folder} exists already")
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")
    id_bytes = (
        2
        if max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
        < 1 << 16
        else 4
    )
    get_encoder = frames.cache_per_worker(spark, TextEncoder, tokenizer_json)
    folder_uri = target.uri
    target.create()

    def tokenize_documents(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, np.ndarray]]:
        for batch in batches:
            for chunk in arrays.text_slices(batch["text"], 3 * MEGABYTE):
                encoded = get_encoder().encode(batch["text"][chunk])
                ends = arrays.list_offsets(encoded)[1:]
                ids = np.insert(encoded.flatten().to_numpy(), ends, end_id)
                yield from zip(
                    batch["doc_id"][chunk].to_pylist(),
                    np.split(ids, ends + np.arange(1, len(ends) + 1)),
                )

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first := next(batches, None)) is None:
            return
        fs = open_in_task(folder_uri)
        name = f"shard-{TaskContext.get().partitionId():06d}.zst"
        publish_in_task(
            fs,
            name,
            iter_file_chunks(
                tokenize_documents(chain([first], batches)), id_bytes, level
            ),
        )
        with fs.open_input_file(name) as file:
            shard = TokenFile(file)
        stats = {
            "first_doc_id": shard.doc_ids[:1],
            "last_doc_id": shard.doc_ids[-1:],
            "n_docs": [len(shard.doc_ids)],
        }
        yield pa.record_batch({"file": [name], **stats, "n_tokens": shard.starts[-1:]})

    n_shards = n_shards or math.ceil(
        estimate_size_bytes(docs)
        / get_conf_bytes(spark, "spark.sql.files.maxPartitionBytes")
    )
    texts_df = frames.select_id_and_text(docs).where("doc_id IS NOT NULL")
    partitioned_df = texts_df.repartitionByRange(
        min(max(n_shards, 1), MAX_SHARDS), "doc_id"
    )
    shards_df = partitioned_df.sortWithinPartitions("doc_id", "text").mapInArrow(
        write_shard, _MANIFEST_SCHEMA
    )
    start_offset = F.sum("n_tokens").over(Window.orderBy("first_doc_id")) - F.col(
        "n_tokens"
    )
    shards_df.withColumn("start", start_offset).write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest, which has one row per shard and at most ``MAX_SHARDS`` rows."""
    return spark.read.schema(f"{_MANIFEST_SCHEMA}, start long").parquet(
        f"{folder}/manifest"
    )


def read_token_files(
    spark: SparkSession, folder: str, wanted: DataFrame | None = None
) -> DataFrame:
    """Read all documents, or decompress only those whose ``doc_id`` is in ``wanted``.

    Each row has ``doc_id``, its ``start`` offset in the global token stream, and ``token_ids`` as little-endian
    unsigned 32-bit integers. Unknown and null ids are ignored, and a corrupt frame raises ``CorruptFileError``.
    """
    folder_uri = Folder(spark, folder).uri
    manifest_df = read_manifest(spark, folder)
    last_doc_ids = np.sort(manifest_df.select("last_doc_id").toArrow()[0].to_numpy())
    if wanted is None:
        requests_df = manifest_df.withColumn("doc_ids", F.lit(None).cast("array<long>"))
    else:
        bounds = spark.sparkContext.broadcast(
            np.append(last_doc_ids, np.iinfo(np.int64).max)
        )

        @F.arrow_udf("long")
        def find_shard_end(doc_ids: pa.Array) -> pa.Array:
            return pa.array(
                bounds.value[np.searchsorted(bounds.value, doc_ids.fill_null(0))]
            )

        ids = wanted.selectExpr("bigint(doc_id) AS doc_id").withColumn(
            "last_doc_id", find_shard_end("doc_id")
        )
        by_shard = ids.groupBy("last_doc_id", slice_id(spark, "doc_id")).agg(
            F.collect_set("doc_id").alias("doc_ids")
        )
        requests_df = by_shard.join(manifest_df, "last_doc_id")

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for request in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_in_task(folder_uri).open_input_file(request["file"]) as file:
                yield from _read_documents(
                    TokenFile(file), request["start"], request["doc_ids"]
                )

    partitioned_df = requests_df.select("file", "start", "doc_ids").repartition(
        max(1, len(last_doc_ids))
    )
    return partitioned_df.mapInArrow(
        read_shards, "doc_id long, start long, token_ids binary"
    )


def _read_documents(
    shard: TokenFile, start: int, doc_ids: list[int] | None
) -> Iterator[pa.RecordBatch]:
    indices = (
        np.arange(len(shard.doc_ids))
        if doc_ids is None
        else np.flatnonzero(np.isin(shard.doc_ids, doc_ids))
    )
    for batch_slice in arrays.bounded_slices(np.diff(shard.starts)[indices], MEGABYTE):
        selected = indices[batch_slice]
        token_ids = [
            shard.read(doc_index).astype("<u4").tobytes() for doc_index in selected
        ]
        yield pa.record_batch(
            [shard.doc_ids[selected], start + shard.starts[selected], token_ids],
            _DOCUMENT_SCHEMA,
        )


class TextEncoder:
    """Wrapper around the tokenizers library that caches encodings per word if the tokenizer discards whitespace."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._has_word_end = (
            len(self._tokenizer.encode(_WORD_END, add_special_tokens=False)) == 1
        )
        self._words = WordCache(self._encode_words)
        probe_texts = pa.array(
            [
                f"{space}It's{space}{space}a{space}1{space}.{space}"
                for space in " \t\n\v\f\r"
            ]
        )
        self._is_by_word = self._words.encode(
            arrays.split_words(probe_texts)
        ) == self._encode_texts(probe_texts)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return (
            self._words.encode(arrays.split_words(texts))
            if self._is_by_word
            else self._encode_texts(texts)
        )

    def _encode_texts(self, texts: pa.Array) -> pa.ListArray:
        ids = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return pa.array(ids, pa.list_(pa.int32()))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        starts = range(0, len(words), WORDS_PER_CALL)
        return pa.concat_arrays(
            [
                self._encode_together(words.slice(start, WORDS_PER_CALL))
                for start in starts
            ]
        )

    def _encode_together(self, words: pa.Array) -> pa.ListArray:
        """Encode words as one delimited string, which costs half as much as encoding them separately.

        Falls back to per-word encoding if the delimiter is not a single token or also occurs in the words.
        """
        joined = f" {_WORD_END} ".join([*words.to_numpy(zero_copy_only=False), ""])
        ids = np.array(
            self._tokenizer.encode_batch_fast([joined], add_special_tokens=False)[
                0
            ].ids,
            np.int32,
        )
        ends = np.flatnonzero(ids == ids[-1:])
        if len(ends) != len(words) or not self._has_word_end:
            return self._encode_texts(words)
        return arrays.to_list_array(
            np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))
        )
