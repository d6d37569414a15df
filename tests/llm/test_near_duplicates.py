from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sparkintake.llm import arrays, queries
from sparkintake.llm.minhash import (
    N_HASHES,
    SimilarPairFinder,
    SimilarityConfig,
    sketch,
)
from sparkintake.llm.near_duplicates import near_duplicate_groups
from tests.llm import corpus
from tests.support.helpers import assert_same_rows, collect_rows, settings


def brute_force_near_duplicates(
    rows: list[tuple[int, str | None]], threshold_percent: int
) -> list[tuple]:
    shingles_by_doc = {}
    doc_ids_by_shingle = defaultdict(list)
    for doc_id, text in sorted(rows):
        words = corpus.split_words(text)
        shingles_by_doc[doc_id] = {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
        for shingle in shingles_by_doc[doc_id]:
            doc_ids_by_shingle[shingle].append(doc_id)
    groups = {doc_id: {doc_id} for doc_id in shingles_by_doc}
    for (a, b), n_shared in Counter(
        pair for ids in doc_ids_by_shingle.values() for pair in combinations(ids, 2)
    ).items():
        if 100 * n_shared >= threshold_percent * (
            len(shingles_by_doc[a]) + len(shingles_by_doc[b]) - n_shared
        ):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingles_by_doc[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    ]


def replace_random_words(words: list[str], n_edits: int, seed: int) -> str:
    edit_indices = set(random.Random(seed).sample(range(len(words)), n_edits))
    return " ".join(
        f"new{seed}" if index in edit_indices else word
        for index, word in enumerate(words)
    )


def test_query_matches_brute_force(spark):
    expected = brute_force_near_duplicates(
        corpus.read_test_data_rows("documents", "doc_id", "text"), 85
    )
    assert_same_rows(
        queries.near_duplicates(spark, corpus.get_test_data_path()), expected
    )


def test_multi_block_groups_near_threshold_match_brute_force(spark):
    loose_words, tight_words, chain_words, boundary_words, long_words = (
        corpus.generate_random_words(*pair)
        for pair in enumerate((120, 300, 400, 24, 40_000))
    )
    texts = [
        *(replace_random_words(loose_words, 1 + seed % 4, seed) for seed in range(150)),
        *(replace_random_words(tight_words, 1, seed) for seed in range(100)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)),
        *(" ".join(boundary_words[:n]) for n in (24, 20, 16)),
        *[
            replace_random_words(long_words, 0, 0),
            replace_random_words(long_words, 9, 1),
            *["the SAME", "The\tsame "] * 100,
            *corpus.EDGE_CASE_TEXTS * 2,
        ],
    ]
    rows = list(zip(random.Random(1).sample(range(-500, 10**12), len(texts)), texts))
    docs_df = corpus.create_documents_df(spark, rows).withColumns(
        {name: F.lit(1) for name in ("version", "signature", "kept")}
    )
    with settings(spark, corpus.NO_BROADCAST_CONFIG):
        assert_same_rows(
            near_duplicate_groups(docs_df, block_shingles=12_000),
            brute_force_near_duplicates(rows, 80),
        )


def test_returns_one_row_per_non_null_doc_id(spark):
    rows = [(1, "a b"), (1, "a b"), (2, "a b"), (3, "c"), (3, "d"), (None, "a b")]
    groups_df = near_duplicate_groups(corpus.create_documents_df(spark, rows))
    assert_same_rows(groups_df, [(1, 1, 1, True), (2, 1, 1, False), (3, 1, 3, True)])


def test_empty_table_has_no_groups(spark):
    assert (
        collect_rows(near_duplicate_groups(corpus.create_documents_df(spark, []))) == []
    )


@pytest.mark.parametrize(("miss_probability", "most_missed"), [(1e-6, 0), (0.1, 30)])
def test_pruning_drops_dissimilar_pairs_and_respects_miss_probability(
    miss_probability, most_missed
):
    pair_finder = SimilarPairFinder(SimilarityConfig(miss_probability=miss_probability))
    retained_counts = Counter()
    for seed in range(300):
        words = corpus.generate_random_words(seed, 104)
        *_, signatures = sketch(
            pa.array([" ".join(words[:n]) for n in (104, 84, 44)]), 5
        )
        retained_counts.update(
            pair_finder.prune(
                arrays.to_byte_buffer(signatures)[0].reshape(-1, N_HASHES),
                0,
                np.array([1, 2]),
            )
        )
    assert retained_counts[1] >= 300 - most_missed and retained_counts[2] == 0
