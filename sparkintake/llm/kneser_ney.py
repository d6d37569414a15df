"""An interpolated modified Kneser-Ney language model for scoring documents by perplexity. See Chen and Goodman, "An
Empirical Study of Smoothing Techniques for Language Modeling" (1998).

Text is tokenized by splitting on ASCII whitespace, lowercasing A-Z and appending one end-of-sequence (EOS) token.
N-grams are not pruned. Scoring memory-maps the model files and needs no shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkintake.llm import frames, ngram_counts
from sparkintake.llm.hash_arrays import HashTable, MappedTable
from sparkintake.operators.skew import estimate_size_bytes
from sparkintake.storage import Folder

SHARD_TOKENS = 2_000_000
INPUT_BYTES_PER_WORD_SHARD = 32 * frames.MEGABYTE
MAX_WORD_SHARD_BITS = 20
UNIGRAM_SMOOTHING = 0.1

# Discounts for counts of 1, 2 and 3+, used when the corpus is too small or too repetitive to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_METADATA_FILE = "model.json"


@dataclass(frozen=True)
class LanguageModel:
    """Metadata for a trained model. The count tables are stored in ``folder``."""

    folder: str
    order: int
    word_shard_bits: int
    ngram_shard_bits: int = 0
    n_tokens: int = 0
    n_words: int = 0
    discounts: Sequence[
        Sequence[float]
    ] = ()  # One entry per n-gram order, starting with unigrams.
    empty_context: Sequence[
        int
    ] = ()  # Context columns (see ``ngram_counts``) for the empty context.

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LanguageModel:
        model_dir = Folder(spark, folder)
        return cls(
            **json.loads(model_dir.read_text(_METADATA_FILE))
            | {"folder": model_dir.uri}
        )

    @property
    def words(self) -> HashTable:
        return HashTable(
            self.folder, "words", self.word_shard_bits, n_columns=2, key_bits=64
        )

    @property
    def ngrams(self) -> list[HashTable]:
        shard_bits = [self.word_shard_bits, *[self.ngram_shard_bits] * (self.order - 1)]
        return [
            HashTable(
                self.folder, f"{n}-grams", bits, n_columns=1 if n == self.order else 5
            )
            for n, bits in enumerate(shard_bits, start=1)
        ]


def train_language_model(
    docs_df: DataFrame, folder: str, order: int = 3, shard_tokens: int = SHARD_TOKENS
) -> LanguageModel:
    """Train a model on the ``text`` column and write it to a new folder, which all executors must be able to access.

    A null text is treated as empty and has only the EOS token. Rows are not deduplicated, and no other column is read.
    With empty input, every token is out of vocabulary and has probability 1. ``shard_tokens`` bounds per-task memory.
    """
    spark = docs_df.sparkSession
    model_dir = Folder(docs_df.sparkSession, folder)
    if order < 1:
        raise ValueError("order must be at least 1")
    if model_dir.exists():
        raise FileExistsError(f"{folder} exists already")
    model_dir.create()
    texts_df = docs_df.select(frames.text_or_empty())
    word_shard_bits = (
        estimate_size_bytes(docs_df) // INPUT_BYTES_PER_WORD_SHARD
    ).bit_length()
    model = LanguageModel(
        model_dir.uri, order, min(word_shard_bits, MAX_WORD_SHARD_BITS)
    )
    with frames.early_shuffle_cleanup(spark):
        n_tokens, n_words = ngram_counts.count_words(texts_df, model.words)
        shard_bits = (n_tokens // shard_tokens).bit_length()
        model = replace(
            model, n_tokens=n_tokens, n_words=n_words, ngram_shard_bits=shard_bits
        )
        ngram_counts.count_ngrams(texts_df, model.words, model.ngrams)

    summaries = [_summarize_counts(spark, table) for table in model.ngrams]
    total, n1, n2, *n3_plus = summaries[0]
    discounts = [_estimate_discounts(summary[1:5]) for summary in summaries]
    model = replace(
        model, discounts=discounts, empty_context=[total, n1, n2, sum(n3_plus)]
    )
    model_dir.publish_text(_METADATA_FILE, json.dumps(asdict(model)))
    return model


def score_documents(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``score`` (the log10 probability of the whole text), ``perplexity``, ``n_tokens`` and ``n_known``.

    ``unigram_score`` is the log10 probability under a unigram model with additive smoothing; its difference from
    ``score`` measures the effect of word order. All out-of-vocabulary words share one extra vocabulary entry. A null or
    empty text has only the EOS token. Rows are scored independently, regardless of ids or duplicates.
    """
    get_scorer = frames.cache_per_worker(
        docs_df.sparkSession,
        lambda fields: Scorer(LanguageModel(**fields)),
        asdict(model),
    )
    schema = "n_tokens long, n_known long, unigram_score double, score double"
    scored_df = frames.with_text_results(
        docs_df, schema, lambda texts: get_scorer().score(texts), 3 * frames.MEGABYTE
    )
    return scored_df.withColumn("perplexity", F.expr("pow(10, -score / n_tokens)"))


def _summarize_counts(spark: SparkSession, table: HashTable) -> list[int]:
    """Return the sum of a table's counts, followed by the number of n-grams with counts of 1, 2, 3, 4 and 5+."""
    column_names = ["total", "n1", "n2", "n3", "n4", "more"]

    def summarize_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for counts in map(MappedTable(table).first_column, batch["id"].to_pylist()):
                values = [
                    counts.sum(),
                    *np.bincount(np.minimum(counts, 5), minlength=6)[1:],
                ]
                yield pa.record_batch([[value] for value in values], column_names)

    n_shards = 1 << table.shard_bits
    shards_df = spark.range(
        0, n_shards, 1, min(n_shards, spark.sparkContext.defaultParallelism)
    )
    return list(
        shards_df.mapInArrow(
            summarize_shards, ", ".join(f"{name} long" for name in column_names)
        )
        .groupBy()
        .sum()
        .first()
    )


def _estimate_discounts(count_of_counts: Sequence[int]) -> Sequence[float]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the number of n-grams with counts of 1 to 4."""
    if not all(count_of_counts):
        return list(FALLBACK_DISCOUNTS)
    base_discount = count_of_counts[0] / (count_of_counts[0] + 2 * count_of_counts[1])
    discounts = [
        count
        - (count + 1)
        * base_discount
        * count_of_counts[count]
        / count_of_counts[count - 1]
        for count in (1, 2, 3)
    ]
    return discounts if min(discounts) > 0 else list(FALLBACK_DISCOUNTS)


class Scorer:
    """Scores batches of texts against the memory-mapped model."""

    def __init__(self, model: LanguageModel):
        self._model = model
        self._words = MappedTable(model.words)
        self._ngrams = list(map(MappedTable, model.ngrams))

    def score(self, texts: pa.Array) -> list[np.ndarray]:
        hashes, offsets = ngram_counts.token_hashes(texts)
        token_ids, counts = self._words.lookup(hashes).T
        smoothed_total = self._model.n_tokens + UNIGRAM_SMOOTHING * (
            self._model.n_words + 1
        )
        unigram_probabilities = (counts + UNIGRAM_SMOOTHING) / smoothed_total
        probabilities = self._probabilities(
            ngram_counts.pad_with_bos(token_ids, offsets, self._model.order)
        )
        token_stats = (
            counts > 0,
            np.log10(unigram_probabilities),
            np.log10(probabilities),
        )
        return [
            np.diff(offsets),
            *(np.add.reduceat(values, offsets[:-1]) for values in token_stats),
        ]

    def _probabilities(self, token_ids: np.ndarray) -> np.ndarray:
        """Compute token probabilities by interpolating from the uniform distribution up to the highest order.

        Each n-gram lookup is reused as the context of the next token.
        """
        probabilities = np.full(len(token_ids), 1 / (self._model.n_words + 1))
        context_hashes, (total, *n_extensions) = 0, self._model.empty_context
        for table, discounts in zip(self._ngrams, self._model.discounts):
            hashes = ngram_counts.extend_hash(context_hashes, token_ids)
            counts, *context_stats = table.lookup(hashes).T
            backoff_mass = sum(
                discount * n for discount, n in zip(discounts, n_extensions)
            )
            mass = (
                counts
                - np.array([0, *discounts])[np.minimum(counts, 3)]
                + backoff_mass * probabilities
            )
            np.divide(mass, total, out=probabilities, where=total > 0)
            if context_stats:
                context_hashes, total, *n_extensions = (
                    np.roll(column, 1) for column in (hashes, *context_stats)
                )
        return probabilities[token_ids != ngram_counts.BEGIN_ID]
