"""Tests that token counting, encoding and decoding match the sentencepiece library."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from sparkintake.llm import queries, token_counts
from sparkintake.llm.piece_codec import (
    PieceCodec,
    decode_pieces,
    encode_pieces,
    suffix_array,
)
from sparkintake.llm.piece_model import load_piece_model
from sparkintake.llm.token_counts import CountingTransducer, count_tokens
from tests.llm import corpus
from tests.support.helpers import assert_same_rows, plan_of, collect_rows

MODEL_PATH = queries.vocabulary_path(queries.PIECE_MODEL)
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=MODEL_PATH)

REPEATED_RUNS_STRATEGY = st.lists(
    st.tuples(st.text(" ▁aeth=-.\r\né梦😀", max_size=4), st.integers(1, 150)),
    max_size=6,
)
TEXTS_STRATEGY = st.lists(
    st.text()
    | REPEATED_RUNS_STRATEGY.map(
        lambda runs: "".join(substring * n for substring, n in runs)
    ),
    min_size=1,
    max_size=5,
)


@pytest.fixture(scope="module")
def model():
    return load_piece_model(MODEL_PATH)


@pytest.fixture(scope="module")
def codec(model):
    return PieceCodec(model)


@pytest.fixture(scope="module")
def transducer(model):
    return CountingTransducer(model)


@settings(deadline=None)
@given(texts=TEXTS_STRATEGY)
def test_encode_and_count_match_reference_for_arbitrary_text(codec, transducer, texts):
    expected = REFERENCE_TOKENIZER.encode(texts)
    assert codec.encode(pa.array(texts)).to_pylist() == expected
    assert transducer.count(pa.array(texts)).tolist() == list(map(len, expected))


def test_encode_and_count_match_reference_for_every_piece_in_random_context(
    model, codec, transducer
):
    rng = random.Random(0)
    texts = [
        piece.join(neighbor.strip() for neighbor in rng.choices(model.pieces, k=2))
        for piece in model.pieces
    ]
    expected = REFERENCE_TOKENIZER.encode(texts)
    assert codec.encode(pa.array(texts)).to_pylist() == expected
    assert transducer.count(pa.array(texts)).tolist() == list(map(len, expected))


@settings(deadline=None)
@given(
    ids=st.lists(
        st.lists(st.integers(0, 300) | st.integers(0, 31_999), max_size=8),
        min_size=1,
        max_size=5,
    )
)
def test_decode_matches_reference_for_arbitrary_ids(codec, ids):
    assert codec.decode(pa.array(ids, pa.list_(pa.int64()))).to_pylist() == [
        REFERENCE_TOKENIZER.decode(row) or "" for row in ids
    ]


def test_counts_are_correct_across_scans_with_state_eviction(model, monkeypatch):
    monkeypatch.setattr(token_counts, "CHUNKS_PER_SCAN", 7)
    texts = [
        " ".join(corpus.generate_random_words(0, 900)),
        "ab" * 3000,
        "x" + "=" * 4001,
    ]
    counts = CountingTransducer(model, max_states=5).count(pa.array(texts))
    assert counts.tolist() == list(map(len, REFERENCE_TOKENIZER.encode(texts)))


def test_suffix_array_is_sorted():
    symbols = np.random.default_rng(0).integers(1, 3, 3000).astype(np.uint16)
    suffixes = [
        symbols[start : start + 16].tolist() for start in suffix_array(symbols, 16)
    ]
    assert suffixes == sorted(suffixes) and len(suffixes) == len(symbols)


def test_counts_encodes_and_decodes_edge_cases_without_shuffle(spark):
    texts = [*corpus.EDGE_CASE_TEXTS * 2, *corpus.LONG_TEXTS]
    docs_df = corpus.create_documents_df(spark, ((None, text) for text in texts))
    docs_df = docs_df.withColumns(
        {"token_ids": F.lit("replaced"), "n_tokens": F.lit(-1), "a.b": F.col("text")}
    )
    result_df = decode_pieces(
        encode_pieces(count_tokens(docs_df, MODEL_PATH), MODEL_PATH, verify=True),
        MODEL_PATH,
    )
    encoded = [(text, REFERENCE_TOKENIZER.encode(text or "")) for text in texts]
    expected = [
        (
            None,
            REFERENCE_TOKENIZER.decode(ids) or "",
            ids,
            len(ids),
            text,
            "▁" not in f"{text}",
        )
        for text, ids in encoded
    ]
    assert_same_rows(result_df, expected)
    assert "Exchange" not in plan_of(result_df)


def test_decode_skips_null_and_out_of_vocabulary_ids(spark):
    (token_id,) = REFERENCE_TOKENIZER.encode("word")
    encoded_df = spark.sql(
        f"VALUES (NULL), (array()), (array(NULL, -5, {token_id}, 1000000))"
    ).toDF("token_ids")
    assert_same_rows(
        decode_pieces(encoded_df, MODEL_PATH).select("text"), [("",), ("",), ("word",)]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_rows(
            decode_pieces(
                encode_pieces(
                    count_tokens(corpus.create_documents_df(spark, []), MODEL_PATH),
                    MODEL_PATH,
                ),
                MODEL_PATH,
            )
        )
        == []
    )


def test_rejects_model_with_unsupported_normalization(tmp_path):
    unsupported_model = ModelProto.FromString(
        REFERENCE_TOKENIZER.serialized_model_proto()
    )
    unsupported_model.normalizer_spec.remove_extra_whitespaces = True
    (tmp_path / "other.model").write_bytes(unsupported_model.SerializeToString())
    with pytest.raises(ValueError, match="normalise"):
        load_piece_model(f"{tmp_path}/other.model")


def test_queries_match_reference_tokenizer(spark):
    rows = [
        (*row, REFERENCE_TOKENIZER.encode(row[1]))
        for row in corpus.read_test_data_rows("documents", "doc_id", "text")
    ]
    expected_counts = [
        (doc_id, len(text.encode()), len(ids), len(ids) > 4096)
        for doc_id, text, ids in rows
    ]
    assert_same_rows(
        queries.token_counts(spark, corpus.get_test_data_path()), expected_counts
    )
    expected_encodings = [(doc_id, len(ids), True, ids) for doc_id, _, ids in rows]
    assert_same_rows(
        queries.piece_encodings(spark, corpus.get_test_data_path()), expected_encodings
    )
