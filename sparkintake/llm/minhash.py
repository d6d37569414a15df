"""MinHash signatures over word shingles, with sequential pruning and exact verification of LSH candidate pairs.

Pruning follows Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast Similarity Search" (2012).
Signatures are compared one batch of hashes at a time, and a pair is pruned as soon as the posterior probability that it
meets the threshold is negligible. The remaining pairs are verified against their full shingle sets.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from sparkintake.llm import arrays

N_HASHES = 256
HASHES_PER_BATCH = 32

# Signatures store only one byte per MinHash value, so distinct values collide with this probability.
_COLLISION_PROBABILITY = 1 / 256
_MULTIPLIERS = (
    arrays.mix64(
        np.arange(1, N_HASHES + 1, dtype=np.uint64) * arrays.GOLDEN_RATIO_64
    ).astype(np.uint32)
    | 1
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity settings. Two texts match if their word shingle sets have a Jaccard similarity >= ``threshold``.

    Banding and pruning each have a false negative rate of about ``miss_probability`` for a pair exactly at the
    threshold, and a much lower rate for more similar pairs. There are no false positives.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_probability: float = 1e-6

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and 0 < self.miss_probability < 1
            and self.shingle_words > 0
        ):
            raise ValueError(
                "threshold and miss_probability must lie between 0 and 1, and shingles need a word"
            )

    @property
    def _agreement(self) -> float:
        return min(
            self.threshold + (1 - self.threshold) * _COLLISION_PROBABILITY, 1 - 1e-9
        )

    def banding(self) -> tuple[int, int]:
        """Return the most selective LSH band count and width that fit in a signature and meet ``miss_probability``."""
        for band_width in range(8, 0, -1):
            n_bands = math.ceil(
                math.log(self.miss_probability)
                / math.log1p(-(self._agreement**band_width))
            )
            if n_bands * band_width <= N_HASHES:
                return n_bands, band_width
        raise ValueError(
            f"{N_HASHES} hashes cannot find so weak a similarity so surely"
        )

    def least_matches(self) -> list[int]:
        """Return the minimum number of matching hashes a pair needs after each batch to avoid being pruned.

        With a uniform prior, m matches out of n give the posterior Beta(m + 1, n - m + 1). Its mass above p equals the
        binomial CDF at m for n + 1 trials with success probability p. ``miss_probability`` is split across the batches.
        """
        hash_counts = range(HASHES_PER_BATCH, N_HASHES + 1, HASHES_PER_BATCH)
        p = self._agreement
        cdfs = (
            accumulate(
                math.comb(n + 1, m) * p**m * (1 - p) ** (n + 1 - m) for m in range(n)
            )
            for n in hash_counts
        )
        return [
            sum(mass < self.miss_probability / len(hash_counts) for mass in cdf)
            for cdf in cdfs
        ]


def _shingle_columns(
    words: np.ndarray, offsets: np.ndarray, shingle_words: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return one array per word position in a shingle, and each text's shingle offset. Short texts are zero-padded."""
    n_words = np.diff(offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    padded = np.insert(words, np.repeat(offsets[1:], shingle_words - 1), 0)
    starts = arrays.concat_ranges(
        offsets[:-1] + (shingle_words - 1) * np.arange(len(n_words)), n_shingles
    )
    return [
        padded[position:][starts] for position in range(shingle_words)
    ], arrays.lengths_to_offsets(n_shingles)


def sketch(texts: pa.Array, shingle_words: int) -> list[pa.Array]:
    """Compute the size, 128-bit fingerprint and MinHash signature of each text's shingle set."""
    (hashes, *remaining_columns), offsets = _shingle_columns(
        *arrays.hash_words(texts), shingle_words
    )
    for column in remaining_columns:
        hashes = hashes * arrays.GOLDEN_RATIO_64 + column
    hashes = arrays.mix64(hashes)

    non_empty = np.flatnonzero(np.diff(offsets))
    values = hashes.astype(np.uint32)
    starts = offsets[non_empty]
    min_hashes = np.stack(
        [
            np.minimum.reduceat(values * multiplier, starts)
            for multiplier in _MULTIPLIERS
        ],
        axis=1,
    )
    signatures = np.zeros((len(texts), N_HASHES), np.uint8)
    signatures[non_empty] = min_hashes * arrays.GOLDEN_RATIO_64 >> 56

    sorted_hashes = (np.sort(hashes[start:stop]) for start, stop in pairwise(offsets))
    shingle_sets = [
        shingles[arrays.run_offsets(shingles)[:-1]] for shingles in sorted_hashes
    ]
    return [
        pa.array(map(len, shingle_sets)),
        pa.array(map(xxhash.xxh3_128_digest, shingle_sets)),
        pa.array(map(bytes, signatures)),
    ]


class ShingleSets:
    """Exact shingle sets for a batch of texts. Shingles are dictionary-encoded, so there are no hash collisions."""

    def __init__(self, texts: pa.Array, shingle_words: int):
        words = arrays.split_words(pc.ascii_lower(texts))
        word_ids = words.flatten().dictionary_encode().indices.to_numpy() + 1
        (shingles, *remaining_columns), offsets = _shingle_columns(
            word_ids, arrays.list_offsets(words), shingle_words
        )
        for column in remaining_columns:
            shingles = pd.factorize(shingles.astype(np.int64) << 32 | column)[0]
        packed_keys = np.sort(
            arrays.offsets_to_parent_indices(offsets) << 32 | shingles
        )
        packed_keys = packed_keys[arrays.run_offsets(packed_keys)[:-1]]
        self._offsets = np.searchsorted(packed_keys >> 32, np.arange(len(texts) + 1))
        self._shingles = packed_keys.astype(np.int32)
        self._is_marked = np.zeros(len(word_ids) + 1, bool)
        self.sizes = np.diff(self._offsets)

    def shared_with(self, doc_index: int, candidates: np.ndarray) -> np.ndarray:
        """Return the intersection size of one text's shingle set with each candidate's. Candidates must be non-empty."""
        doc_shingles = self._shingles[
            self._offsets[doc_index] : self._offsets[doc_index + 1]
        ]
        self._is_marked[doc_shingles] = True
        intersection_sizes = np.empty(len(candidates), np.int64)
        for chunk in arrays.bounded_slices(self.sizes[candidates], 1 << 20):
            sizes = self.sizes[candidates[chunk]]
            is_shared = self._is_marked[
                self._shingles[
                    arrays.concat_ranges(self._offsets[candidates[chunk]], sizes)
                ]
            ]
            intersection_sizes[chunk] = np.add.reduceat(
                is_shared, arrays.lengths_to_offsets(sizes)[:-1]
            )
        self._is_marked[doc_shingles] = False
        return intersection_sizes


class SimilarPairFinder:
    """Finds similar document pairs within one block or across two blocks."""

    def __init__(self, similarity: SimilarityConfig):
        self._shingle_words = similarity.shingle_words
        self._threshold = Fraction(similarity.threshold).limit_denominator()
        self._n_bands, self._band_width = similarity.banding()
        self._least_matches = similarity.least_matches()

    def link(self, docs: pa.Table) -> pa.Table:
        """Return edges from each merged component (``node``) to the lowest component id it merges with (``lower``).

        Documents already in the same component are not compared, so a cluster of near duplicates needs only one pass.
        """
        blocks = docs["block"].to_numpy()
        initial_components = docs["component"].to_numpy()
        signatures = arrays.to_byte_buffer(docs["signature"].combine_chunks())[
            0
        ].reshape(-1, N_HASHES)
        bands = self._bands(signatures)
        shingle_sets = ShingleSets(docs["text"].combine_chunks(), self._shingle_words)
        components = initial_components.copy()
        is_single_block = blocks.min() == blocks.max()
        for i in range(len(docs)):
            is_eligible = (components[:i] != components[i]) & (
                is_single_block | (blocks[:i] != blocks[i])
            )
            candidates = np.flatnonzero(
                is_eligible & (bands[:, :i] == bands[:, i, None]).any(axis=0)
            )
            if len(remaining := self.prune(signatures, i, candidates)):
                intersection_sizes = shingle_sets.shared_with(i, remaining)
                union_sizes = (
                    shingle_sets.sizes[i]
                    + shingle_sets.sizes[remaining]
                    - intersection_sizes
                )
                matches = remaining[
                    intersection_sizes * self._threshold.denominator
                    >= union_sizes * self._threshold.numerator
                ]
                to_merge = components[np.append(matches, i)]
                components[np.isin(components, to_merge)] = to_merge.min()
        return pa.table({"node": initial_components, "lower": components}).filter(
            components != initial_components
        )

    def prune(
        self, signatures: np.ndarray, doc_index: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the candidates that meet the minimum match count after every batch of hashes."""
        match_counts = np.zeros(len(candidates), np.int64)
        for start, min_matches in zip(
            range(0, N_HASHES, HASHES_PER_BATCH), self._least_matches
        ):
            if not len(candidates):
                break
            batch = signatures[:, start : start + HASHES_PER_BATCH]
            match_counts += (batch[candidates] == batch[doc_index]).sum(axis=1)
            candidates = candidates[match_counts >= min_matches]
            match_counts = match_counts[match_counts >= min_matches]
        return candidates

    def _bands(self, signatures: np.ndarray) -> np.ndarray:
        """Return a bucket id for each band and document. Documents share an id when their values in that band match."""
        padded = np.zeros((len(signatures), self._n_bands, 8), np.uint8)
        band_hashes = signatures[:, : self._n_bands * self._band_width]
        padded[..., : self._band_width] = band_hashes.reshape(
            len(signatures), self._n_bands, -1
        )
        bucket_ids = [
            pd.factorize(band)[0] for band in padded.view(np.uint64)[..., 0].T
        ]
        return np.array(bucket_ids).astype(np.min_scalar_type(len(signatures)))
