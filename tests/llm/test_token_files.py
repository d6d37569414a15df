from __future__ import annotations

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sparkintake.llm import arrays, queries
from sparkintake.llm.seekable import CorruptFileError, TokenFile, iter_file_chunks
from sparkintake.llm.token_files import read_token_files, write_token_files
from sparkintake.llm.word_cache import WordCache
from tests.llm import corpus
from tests.support.helpers import assert_same_rows, create_df, collect_rows

TOKENIZER_PATH = queries.vocabulary_path(queries.WORD_TOKENIZER)


def build_reference_token_stream(
    rows, tokenizer_path=TOKENIZER_PATH, end_id=2
) -> list[tuple[int, int, bytes]]:
    doc_ids, texts = zip(*sorted((doc_id, text or "") for doc_id, text in rows))
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        texts, add_special_tokens=False
    )
    token_ids = [[*encoding.ids, end_id] for encoding in encodings]
    offsets = accumulate(map(len, token_ids), initial=0)
    return list(
        zip(doc_ids, offsets, (np.array(ids, "<u4").tobytes() for ids in token_ids))
    )


def test_query_matches_reference_tokenizer(spark):
    stream = build_reference_token_stream(
        corpus.read_test_data_rows("documents", "doc_id", "text")
    )
    expected = [
        (doc_id, offset, len(ids) // 4, zlib.crc32(ids))
        for doc_id, offset, ids in stream
    ]
    assert_same_rows(
        queries.token_file_index(spark, corpus.get_test_data_path()), expected
    )


@pytest.mark.parametrize(
    ("name", "end_id", "kind"),
    [(queries.WORD_TOKENIZER, 2, "<u2"), ("byte_bpe_50k.json", 70_000, "<u4")],
)
def test_edge_cases_round_trip_and_standard_zstd_reader_returns_raw_token_ids(
    spark, tmp_path, name, end_id, kind
):
    tokenizer_path = queries.vocabulary_path(name)
    output_dir = tmp_path / "tokens"
    rows = [
        *enumerate([*corpus.EDGE_CASE_TEXTS, *corpus.LONG_TEXTS], start=-5),
        (3, "twice"),
        (3, "twice"),
        (2**63 - 1, "z"),
    ]
    docs_df = corpus.create_documents_df(
        spark, [*reversed(rows), (None, "no id")]
    ).withColumn("start", F.lit(9))
    manifest_df = write_token_files(
        docs_df, str(output_dir), tokenizer_path, end_id, n_shards=4
    )
    stream = build_reference_token_stream(rows, tokenizer_path, end_id)
    assert_same_rows(read_token_files(spark, str(output_dir)), stream)

    content = b"".join(
        (output_dir / shard.file).read_bytes()
        for shard in manifest_df.orderBy("start").collect()
    )
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(content, read_across_frames=True)
        .read()
    )
    assert np.frombuffer(decompressed, kind).astype("<u4").tobytes() == b"".join(
        ids for *_, ids in stream
    )


def test_only_requested_documents_are_decompressed(spark, tmp_path):
    rows = [(2 * n, f"text number {n}") for n in range(40)]
    output_dir = tmp_path / "tokens"
    write_token_files(
        corpus.create_documents_df(spark, rows),
        str(output_dir),
        TOKENIZER_PATH,
        2,
        n_shards=3,
    )
    # Deliberately corrupt one token ID in document 0.
    content = bytearray((output_dir / "shard-000000.zst").read_bytes())
    content[10] ^= 1
    (output_dir / "shard-000000.zst").write_bytes(content)

    requested_ids_df = create_df(
        spark, zip([2, 2, 3, 78, 999, -1, None]), "doc_id bigint"
    )
    assert_same_rows(
        read_token_files(spark, str(output_dir), requested_ids_df),
        [build_reference_token_stream(rows)[index] for index in (1, 39)],
    )
    with pytest.raises(PythonException, match="document 0 does not match its checksum"):
        read_token_files(spark, str(output_dir)).collect()


def test_rejects_truncated_file():
    content = b"".join(iter_file_chunks([(1, np.arange(5))], 2, 1))
    for length in (0, 5, len(content) - 1):
        with pytest.raises(CorruptFileError):
            TokenFile(pa.BufferReader(content[:length]))


def test_empty_table_writes_no_shards_and_existing_directory_is_not_overwritten(
    spark, tmp_path
):
    write_args = (
        corpus.create_documents_df(spark, []),
        f"{tmp_path}/tokens",
        TOKENIZER_PATH,
        2,
    )
    assert (
        collect_rows(write_token_files(*write_args))
        == collect_rows(read_token_files(spark, f"{tmp_path}/tokens"))
        == []
    )
    with pytest.raises(FileExistsError):
        write_token_files(*write_args)


def test_word_cache_encodes_correctly_when_full():
    def encode_as_bytes(words: pa.Array) -> pa.Array:
        return pa.array(
            [list(word.encode()) for word in words.to_pylist()], pa.list_(pa.int32())
        )

    cache = WordCache(encode_as_bytes, max_bytes=3000)
    for seed in range(30):
        texts = [
            " ".join(corpus.generate_random_words(seed, n, vocabulary=300))
            for n in (0, 40, 3)
        ]
        expected = [list(text.replace(" ", "").encode()) for text in texts]
        assert cache.encode(arrays.split_words(pa.array(texts))).to_pylist() == expected
