"""Toxicity scoring based on ``clause_grammar`` matches, with a lexicon and weights learned from labelled data."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkintake.llm import arrays, frames
from sparkintake.llm import clause_grammar as grammar
from sparkintake.storage import materialize

STEM_LENGTHS = (4, 5, 6)
MAX_PATTERNS = 100_000

# Thresholds for a lexicon term: its toxic document count, and the lower confidence bound of its precision.
MIN_TOXIC_DOCS = 3
MIN_PRECISION = 0.5
CONFIDENCE_Z = 2.0

PRIOR_VARIANCE = 4.0
BATCH_BYTES = 2 * frames.MEGABYTE

# Fitting stops once a step would reduce the loss by less than this.
_CONVERGENCE_TOLERANCE = 1e-10

# Maps the features, labels and document counts of a batch of patterns to a vector of partial sums.
_Summand = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]

_CHAR_REPLACEMENTS = {"’": "'", "…": ".", "\n": ";"}
_IS_PUNCTUATION = np.isin(np.arange(256), list(b".!?;,:"))
_IS_LETTER = np.array([byte > 0x7F or chr(byte).isalnum() for byte in range(256)])


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon and weights for toxicity scoring. The defaults are the grammar's priors, for use without labels."""

    insults: Sequence[
        str
    ] = ()  # In addition to the seed words. A trailing * makes a term a prefix match.
    weights: Sequence[float] = tuple(grammar.PRIOR_WEIGHTS.values())
    bias: float = grammar.PRIOR_BIAS


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1, and ``worst_clause``, the highest-weighted clause if there is one.

    Each event contributes its weight times log2(1 + count) to the log odds, so length alone does not make a text toxic.
    Null and empty texts score the same as texts with no match. Ties between clauses go to the first. Each row is
    scored independently from its text, in a single scan with no shuffle.
    """
    get_matcher = frames.cache_per_worker(
        docs.sparkSession, ClauseMatcher, list(model.insults), list(model.weights)
    )

    def score_batch(texts: pa.Array) -> list[np.ndarray | pa.Array]:
        counts, worst_clauses = get_matcher().match(texts)
        return [
            _sigmoid(model.bias + np.log2(1 + counts) @ model.weights),
            worst_clauses,
        ]

    return frames.with_text_results(
        docs, "toxicity double, worst_clause string", score_batch, BATCH_BYTES
    )


def learn_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_terms: int | None = None,
    max_patterns: int = MAX_PATTERNS,
) -> ToxicityModel:
    """Learn additional insult terms and event weights from the documents listed in ``labels`` (``doc_id, toxic``).

    Terms and events are counted over all labelled documents. Identical texts are deduplicated for the lexicon, but not
    for the weights. If set, ``max_terms`` limits the lexicon to its highest-confidence terms. Weights are fitted on all
    distinct event-count patterns: in memory for up to ``max_patterns`` patterns, otherwise in Spark. Null labels and
    ids are ignored, and a document with conflicting labels counts as toxic. Returns the default model unless both
    classes are present.
    """
    doc_labels = labels.selectExpr(
        "bigint(doc_id) AS doc_id", "int(toxic) <> 0 AS toxic"
    ).dropna()
    doc_labels = materialize(
        doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")), "labels"
    )
    labelled_docs = frames.bloom_prefilter(
        frames.select_id_and_text(docs), doc_labels, "doc_id"
    ).join(doc_labels.hint("shuffle_hash"), "doc_id")
    distinct_texts = labelled_docs.groupBy("text", "toxic").agg(
        F.count("*").alias("n_docs")
    )
    examples = materialize(
        distinct_texts.withColumn("example", F.monotonically_increasing_id()),
        "labelled",
    )
    if examples.select("toxic").distinct().count() < 2:
        return ToxicityModel()

    insults = _learn_insults(examples, max_terms)
    get_matcher = frames.cache_per_worker(
        docs.sparkSession, ClauseMatcher, insults, ToxicityModel().weights
    )
    event_counts = frames.with_text_results(
        examples,
        "counts array<long>",
        lambda texts: [pa.array(list(get_matcher().match(texts)[0]))],
        BATCH_BYTES,
    )
    patterns = materialize(
        event_counts.groupBy("counts", "toxic").agg(F.sum("n_docs").alias("n_docs")),
        "patterns",
    )
    bias, *weights = _fit_logistic_regression(
        _make_pattern_aggregator(patterns, max_patterns)
    ).tolist()
    return ToxicityModel(tuple(insults), tuple(weights), bias)


def tokenize(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts into lowercase word and punctuation tokens. Return the tokens and each token's text index."""
    texts = pc.utf8_lower(texts)
    for char, replacement in _CHAR_REPLACEMENTS.items():
        texts = pc.replace_substring(texts, char, replacement)
    data, offsets = arrays.to_byte_buffer(texts)
    is_letter = _IS_LETTER[data]
    # U+0080 to U+00BF and U+2000 to U+2FFF are punctuation and symbols; code points above U+FFFF are mostly emoji.
    for first_byte, length in ((0xC2, 2), (0xE2, 3), (0xF0, 4)):
        is_letter[np.flatnonzero(data == first_byte)[:, None] + np.arange(length)] = (
            False
        )
    is_letter[1:-1] |= (data[1:-1] == ord("'")) & is_letter[:-2] & is_letter[2:]
    is_punct = _IS_PUNCTUATION[data]
    punct_indices = np.flatnonzero(is_punct)
    in_token = is_letter | is_punct
    edge_indices = np.append(offsets[offsets < len(data)], offsets[offsets > 0] - 1)
    in_token[edge_indices[data[edge_indices] == ord("'")]] = False
    starts, lengths = arrays.word_spans(
        in_token, np.concatenate([offsets, punct_indices, punct_indices + 1])
    )
    tokens = arrays.from_byte_buffer(data[in_token], arrays.lengths_to_offsets(lengths))
    return tokens.dictionary_encode(), arrays.offsets_to_parent_indices(
        np.searchsorted(starts, offsets)
    )


def _words_and_stems(words: pa.Array) -> Iterator[pa.Array]:
    """Yield the words, then their stems for each length: the prefix plus *, or null unless the word is longer."""
    yield words
    lengths = pc.utf8_length(words)
    for length in STEM_LENGTHS:
        stems = pc.utf8_replace_slice(words, length, np.iinfo(np.int32).max, "*")
        yield pc.if_else(pc.greater(lengths, length), stems, None)


def _match_term_indices(words: pa.Array, terms: pa.Array) -> np.ndarray:
    """Return the index of the first term matching each word exactly or by stem, or ``len(terms)`` if none does."""
    return np.min(
        [
            pc.index_in(form, terms).fill_null(len(terms)).to_numpy()
            for form in _words_and_stems(words)
        ],
        axis=0,
    )


class ClauseMatcher:
    """Applies the grammar to clauses that contain an insult or a threat; other clauses produce no events."""

    def __init__(self, insults: Sequence[str], weights: Sequence[float]):
        lexicon = [
            (word, kind)
            for kind, words in grammar.SEED_WORDS.items()
            for word in words.split()
        ]
        terms, kinds = zip(*lexicon, *((term, grammar.INSULT) for term in insults))
        self._terms = pa.array(terms, pa.large_string())
        self._kinds = np.array([*kinds, grammar.OTHER], np.uint8)
        self._grammar = grammar.ClauseGrammar()
        self._weights = weights

    def match(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return the event counts and the highest-weighted clause of each text."""
        tokens, text_indices = tokenize(texts)
        kinds = self._kinds[_match_term_indices(tokens.dictionary, self._terms)][
            tokens.indices.to_numpy()
        ]
        is_boundary = np.ones(len(kinds) + 1, bool)
        is_boundary[1:-1] = (kinds[:-1] == grammar.END) | (
            text_indices[1:] != text_indices[:-1]
        )
        boundaries = np.flatnonzero(is_boundary)
        abusive_indices = np.flatnonzero(
            (kinds == grammar.INSULT) | (kinds == grammar.THREAT)
        )
        end_indices = np.unique(np.searchsorted(boundaries, abusive_indices, "right"))

        counts = np.zeros((len(texts), len(grammar.EVENTS)), np.int64)
        worst_spans = [(0.0, None)] * len(texts)
        for start, stop in zip(boundaries[end_indices - 1], boundaries[end_indices]):
            events, text_index = (
                self._grammar.events(kinds[start:stop].tolist()),
                text_indices[start],
            )
            np.add.at(counts[text_index], events, 1)
            if (weight := sum(self._weights[event] for event in events)) > worst_spans[
                text_index
            ][0]:
                worst_spans[text_index] = weight, slice(start, stop)
        clauses = [
            span and " ".join(tokens[span].to_pylist()) for _, span in worst_spans
        ]
        return counts, pa.array(clauses, pa.string())


def _learn_insults(examples: DataFrame, max_terms: int | None) -> list[str]:
    """Return the terms that are the top-ranked toxicity indicator in at least one toxic document.

    Terms are ranked by the Wilson lower bound of their precision, with ties going to the longer term. Keeping only
    each document's top term excludes harmless words that co-occur with an insult in near-duplicate texts.
    """
    by_term = examples.mapInArrow(
        _count_terms, "term string, n_toxic long, n long"
    ).groupBy("term")
    n_toxic = F.col("n_toxic")
    n = F.col("n")
    z = CONFIDENCE_Z
    frequent_terms = by_term.agg(
        F.sum(n_toxic).alias("n_toxic"), F.sum(n).alias("n")
    ).where(n_toxic >= MIN_TOXIC_DOCS)
    wilson_bound = (
        n_toxic + z * z / 2 - z * F.sqrt(n_toxic * (1 - n_toxic / n) + z * z / 4)
    ) / (n + z * z)
    candidates = frequent_terms.where(wilson_bound >= MIN_PRECISION).select(
        "term", wilson_bound.alias("sureness")
    )
    candidates = materialize(candidates, "candidate-terms")

    example_terms = examples.where("toxic").mapInArrow(
        _list_terms, "example long, term string"
    )
    example_terms = materialize(
        frames.bloom_prefilter(example_terms, candidates, "term"), "held-terms"
    )
    term_length = F.length(F.rtrim("term", F.lit("*")))
    rank = F.struct(-F.col("sureness"), -term_length, "term")
    by_example = frames.join_salted(
        example_terms, candidates, "term", salt="example"
    ).groupBy("example")
    lexicon = by_example.agg(F.min(rank).alias("rank")).select("rank").distinct()
    if max_terms is not None:
        lexicon = lexicon.orderBy("rank").limit(max_terms)
    return sorted(term for (term,) in lexicon.select("rank.term").collect())


def _iter_term_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.Array, np.ndarray, np.ndarray]]:
    """Yield chunks of ``(rows, terms, row indices, term indices)``, with one index pair per distinct term in a row."""
    for batch in batches:
        for chunk in arrays.text_slices(batch["text"], 3 * BATCH_BYTES):
            tokens, text_indices = tokenize(batch["text"][chunk])
            for form in (
                form.dictionary_encode("encode")
                for form in _words_and_stems(tokens.dictionary)
            ):
                packed_pairs = np.sort(
                    text_indices << 32 | form.indices.take(tokens.indices).to_numpy()
                )
                row_indices, term_indices = np.divmod(
                    packed_pairs[arrays.run_offsets(packed_pairs)[:-1]], 1 << 32
                )
                yield batch[chunk], form.dictionary.cast(
                    pa.string()
                ), row_indices, term_indices


def _list_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the distinct words and stems of each example."""
    for rows, terms, row_indices, term_indices in _iter_term_occurrences(batches):
        yield pa.record_batch(
            {
                "example": rows["example"].take(row_indices),
                "term": terms.take(term_indices),
            }
        ).drop_null()


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield per-batch document frequencies of each word and stem, both overall and among toxic documents."""
    for rows, terms, row_indices, term_indices in _iter_term_occurrences(batches):
        is_toxic = np.asarray(rows["toxic"])
        n_toxic, n = (
            np.bincount(indices, minlength=len(terms))
            for indices in (term_indices[is_toxic[row_indices]], term_indices)
        )
        yield pa.record_batch({"term": terms, "n_toxic": n_toxic, "n": n}).drop_null()


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _make_pattern_aggregator(
    patterns: DataFrame, max_in_memory: int
) -> Callable[[_Summand], np.ndarray]:
    """Return a function that sums over all materialized patterns.

    Up to ``max_in_memory`` patterns are collected to the driver once; above that, each sum runs as a Spark job.
    """

    def to_arrays(
        rows: pa.Table | pa.RecordBatch,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        counts = np.asarray(pc.list_flatten(rows["counts"])).reshape(
            -1, len(grammar.EVENTS)
        )
        features = np.column_stack([np.ones(len(counts)), np.log2(1 + counts)])
        return features, np.asarray(rows["toxic"]), np.asarray(rows["n_docs"])

    def aggregate_in_spark(summand: _Summand) -> np.ndarray:
        def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                values = summand(*to_arrays(batch))
                yield pa.record_batch(
                    {"place": np.arange(len(values)), "value": values}
                )

        sums = (
            patterns.mapInArrow(sum_batches, "place long, value double")
            .groupBy("place")
            .sum("value")
        )
        return np.array([value for _, value in sorted(sums.collect())])

    if patterns.count() > max_in_memory:
        return aggregate_in_spark
    local_arrays = to_arrays(patterns.orderBy("counts", "toxic").toArrow())
    return lambda summand: summand(*local_arrays)


def _fit_logistic_regression(aggregate: Callable[[_Summand], np.ndarray]) -> np.ndarray:
    """Fit the bias and weights with damped Newton steps, L2-regularized towards the grammar's priors."""
    weights = prior = np.array([grammar.PRIOR_BIAS, *grammar.PRIOR_WEIGHTS.values()])

    def compute_derivatives(
        coef: np.ndarray, features: np.ndarray, is_toxic: np.ndarray, n_docs: np.ndarray
    ) -> np.ndarray:
        probs = _sigmoid(features @ coef)
        gradient = features.T @ (n_docs * (probs - is_toxic))
        return np.append(
            gradient, (features.T * (n_docs * probs * (1 - probs))) @ features
        )

    def compute_log_loss(
        candidates: np.ndarray,
        features: np.ndarray,
        is_toxic: np.ndarray,
        n_docs: np.ndarray,
    ) -> np.ndarray:
        return (
            np.logaddexp(0, np.where(is_toxic, -1, 1) * (candidates @ features.T))
            @ n_docs
        )

    for _ in range(50):
        derivatives = aggregate(partial(compute_derivatives, weights)).reshape(
            -1, len(prior)
        )
        gradient = derivatives[0] + (weights - prior) / PRIOR_VARIANCE
        step = np.linalg.solve(
            derivatives[1:] + np.eye(len(prior)) / PRIOR_VARIANCE, gradient
        )
        if gradient @ step < _CONVERGENCE_TOLERANCE:
            return weights - step
        candidates = np.array([weights - step / 4**damping for damping in range(5)])
        losses = aggregate(partial(compute_log_loss, candidates)) + (
            (candidates - prior) ** 2
        ).sum(axis=1) / (2 * PRIOR_VARIANCE)
        weights = candidates[losses.argmin()]
    return weights
