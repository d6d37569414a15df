from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyarrow.fs import SubTreeFileSystem
from pyspark.sql import functions as F

from sparkintake.llm import arrays, hash_arrays, queries
from sparkintake.llm.hash_arrays import HashTable, MappedTable
from sparkintake.llm.kneser_ney import (
    FALLBACK_DISCOUNTS,
    LanguageModel,
    score_documents,
    train_language_model,
)
from sparkintake.storage import open_in_task
from tests.llm import corpus
from tests.support.helpers import plan_of, collect_rows


def tokenize(text: str | None) -> list:
    return [*corpus.split_words(text), "end"]


class ReferenceModel:
    """In-memory reference implementation of the textbook modified Kneser-Ney formulas."""

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.words = Counter(token for text in texts for token in tokenize(text))
        self.counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        for length in range(order, 1, -1):
            self.counts.update(
                [ngram[1:] for ngram in self.counts if len(ngram) == length]
            )
        count_of_counts = Counter(
            (len(ngram), count) for ngram, count in self.counts.items()
        )
        self.discounts = {
            k: [0, *self.estimate([count_of_counts[k, count] for count in range(5)])]
            for k in range(1, order + 1)
        }
        self.totals = Counter()
        self.reserved = defaultdict(float)
        for ngram, count in self.counts.items():
            self.totals[ngram[:-1]] += count
            self.reserved[ngram[:-1]] += self.discounts[len(ngram)][min(count, 3)]

    @staticmethod
    def estimate(n: list[int]):
        discounts = all(n[1:]) and [
            c - (c + 1) * n[1] / (n[1] + 2 * n[2]) * n[c + 1] / n[c] for c in (1, 2, 3)
        ]
        return discounts if discounts and min(discounts) > 0 else FALLBACK_DISCOUNTS

    def ngrams(self, text: str | None):
        tokens = ["begin"] * (self.order - 1) + tokenize(text)
        return zip(*(tokens[start:] for start in range(self.order)))

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.words) + 1)
        lower_order_prob = self.probability(ngram[1:])
        count = self.counts[ngram]
        context = ngram[:-1]
        discounted_count = count - self.discounts[len(ngram)][min(count, 3)]
        return (
            (discounted_count + self.reserved[context] * lower_order_prob)
            / self.totals[context]
            if self.totals[context]
            else lower_order_prob
        )

    def score(self, text: str | None) -> float:
        return sum(math.log10(self.probability(ngram)) for ngram in self.ngrams(text))


def zipf_text(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        f"word{int(rng.paretovariate(0.4))}" for _ in range(rng.randrange(60))
    )


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceModel([zipf_text(seed) for seed in range(100)], 3)
    for context in [
        ("begin", "begin"),
        (b"word1", b"word1"),
        (b"new", b"word2"),
        (b"new", b"new"),
    ]:
        assert sum(
            model.probability((*context, word)) for word in [*model.words, b"new"]
        ) == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 2, 4])
def test_scores_match_reference_model_across_shards(spark, tmp_path, order):
    training_texts = [
        *map(zipf_text, range(200)),
        *corpus.EDGE_CASE_TEXTS,
        *corpus.LONG_TEXTS,
        *["again and again"] * 300,
    ]
    texts = [
        *corpus.EDGE_CASE_TEXTS * 2,
        *corpus.LONG_TEXTS,
        *map(zipf_text, range(190, 230)),
        "never seen WORD1",
    ]
    train_language_model(
        corpus.create_documents_df(spark, enumerate(training_texts)),
        f"{tmp_path}/model",
        order,
        shard_tokens=3000,
    )
    docs_df = corpus.create_documents_df(
        spark, ((None, text) for text in texts)
    ).withColumn("SCORE", F.lit("replaced"))
    scored_df = score_documents(docs_df, LanguageModel.load(spark, f"{tmp_path}/model"))
    rows = collect_rows(scored_df.select("text", "score", "perplexity"))
    reference_model = ReferenceModel(training_texts, order)
    assert len(rows) == len(texts) and "Exchange" not in plan_of(scored_df)
    for text, score, perplexity in rows:
        assert score == pytest.approx(reference_model.score(text))
        assert perplexity == pytest.approx(10 ** (-score / len(tokenize(text))))


def test_query_matches_reference_model_and_beats_unigram_baseline_on_held_out_texts(
    spark,
):
    texts = dict(corpus.read_test_data_rows("documents", "doc_id", "text"))
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    reference_model = ReferenceModel(
        [text for doc_id, text in texts.items() if doc_id not in held_out_ids], 3
    )
    rows = queries.language_model_scores(spark, corpus.get_test_data_path()).collect()
    total_tokens = reference_model.words.total()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        counts = [reference_model.words[token] for token in tokenize(texts[row.doc_id])]
        base_score = sum(
            math.log10(
                (count + 0.1) / (total_tokens + 0.1 * (len(reference_model.words) + 1))
            )
            for count in counts
        )
        assert row[1:5] == (
            row.doc_id in held_out_ids,
            len(counts),
            sum(map(bool, counts)),
            total_tokens,
        )
        assert (row.base_score, row.score) == pytest.approx(
            (base_score, reference_model.score(texts[row.doc_id]))
        )
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_training_and_scoring_handle_empty_input(spark, tmp_path):
    model = train_language_model(
        corpus.create_documents_df(spark, []), f"{tmp_path}/model"
    )
    assert (
        collect_rows(score_documents(corpus.create_documents_df(spark, []), model))
        == []
    )
    assert collect_rows(
        score_documents(corpus.create_documents_df(spark, [(1, "a b")]), model)
    ) == [(1, "a b", 3, 0, 0.0, 0.0, 1.0)]


@pytest.mark.parametrize(
    ("key_bits", "is_mounted"), [(32, True), (64, True), (32, False)]
)
def test_hash_table_lookup_matches_only_stored_keys(
    tmp_path, monkeypatch, key_bits, is_mounted
):
    if not is_mounted:
        filesystem = SubTreeFileSystem(
            tmp_path.name, open_in_task(f"file:{tmp_path.parent}")
        )
        monkeypatch.setattr(hash_arrays, "open_in_task", lambda _: filesystem)
    hashes = np.sort(arrays.mix64(np.arange(20_000, dtype=np.uint64)))
    table = HashTable(f"file:{tmp_path}", "table", 1, 1, key_bits)
    stored_hashes = hashes[100:9000:2]
    table.write_shard(stored_hashes, [np.arange(1, len(stored_hashes) + 1)])
    expected = np.zeros(len(hashes), int)
    expected[100:9000:2] = np.arange(1, len(stored_hashes) + 1)
    assert (
        MappedTable(table).lookup(hashes[::-1])[::-1, 0].tolist() == expected.tolist()
    )


def test_word_hashes_are_consistent_and_collision_free():
    texts = [
        *filter(None, corpus.EDGE_CASE_TEXTS),
        *("X" * n + suffix for n in range(40) for suffix in ("", "x", "\0", "y")),
    ]
    words = [word for text in texts for word in corpus.split_words(text)]
    hashes = arrays.hash_words(pa.array(texts))[0].tolist()
    assert (
        len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes, strict=True)))
    )
