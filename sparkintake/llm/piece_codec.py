"""SentencePiece encoding (via suffix-array matching) and decoding. Token ids match the sentencepiece library.

The words in a batch that miss the worker's cache are concatenated and indexed with a suffix array. Binary search finds
the range of occurrences of each piece, and each occurrence is an edge in the segmentation lattice. The edges are sorted
by position and relaxed, so each position ends up holding the last piece of the encoding of the prefix that ends there.
BPE models have merge ranks rather than probabilities, so an edge is selected when its merge would apply, not by score.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkintake.llm import arrays
from sparkintake.llm.frames import MEGABYTE, cache_per_worker, with_text_results
from sparkintake.llm.piece_model import (
    FIRST_KNOWN_SYMBOL,
    PieceModel,
    code_points,
    load_piece_model,
    normalize,
)
from sparkintake.llm.word_cache import WordCache

# Few segments of overlapping edges are longer than this, so vectorizing across segments does not pay off beyond it.
LOCKSTEP_DEPTH = 64

_SPACE = ord(" ")
_ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def encode_pieces(docs: DataFrame, model_path: str, verify: bool = False) -> DataFrame:
    """Add ``token_ids``: the full text tokenized with the BPE model at ``model_path``, without special tokens.

    A null or empty text gives an empty list. With ``verify``, the ids are decoded again and ``round_trips`` indicates
    whether the result equals the input. It does unless the text contains U+2581, which the model treats as a space.
    Rows are encoded independently, regardless of ids or duplicates, in a single scan with no shuffle.
    """
    get_codec = _get_worker_codec(docs.sparkSession, model_path)

    def encode(texts: pa.Array) -> list[pa.Array]:
        ids = get_codec().encode(texts)
        return [ids, pc.equal(get_codec().decode(ids), texts)] if verify else [ids]

    schema = (
        "token_ids array<int>, round_trips boolean"
        if verify
        else "token_ids array<int>"
    )
    return with_text_results(docs, schema, encode, 3 * MEGABYTE)


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode ``token_ids`` into the ``text`` column.

    A null or empty list gives an empty string. Control, null and out-of-vocabulary ids are skipped, and each invalid
    UTF-8 byte is replaced with U+FFFD.
    """
    get_codec = _get_worker_codec(encoded.sparkSession, model_path)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for rows in arrays.bounded_slices(
                np.diff(arrays.list_offsets(ids)), MEGABYTE
            ):
                yield get_codec().decode(ids[rows]).cast(pa.string())

    return encoded.withColumn(
        "text", decode(F.coalesce(F.col("token_ids").cast("array<long>"), F.array()))
    )


def _get_worker_codec(spark: SparkSession, model_path: str) -> Callable[[], PieceCodec]:
    return cache_per_worker(
        spark,
        lambda fields: PieceCodec(PieceModel(**fields)),
        vars(load_piece_model(model_path)),
    )


def suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Build a suffix array of 16-bit ``symbols`` by prefix doubling, sorted on at least the first ``depth`` symbols."""
    keys = np.ndarray(
        len(symbols), ">u8", np.pad(symbols, (0, 4)).astype(">u2"), strides=2
    ).astype(np.uint64)
    sort_indices, sorted_depth = np.argsort(keys), 4
    while sorted_depth < depth:
        ranks = np.zeros(len(symbols) + sorted_depth, np.int64)
        ranks[sort_indices] = 1 + arrays.offsets_to_parent_indices(
            arrays.run_offsets(keys[sort_indices])
        )
        keys = ranks[:-sorted_depth] << 32 | ranks[sorted_depth:]
        sort_indices = np.argsort(keys)
        sorted_depth = 2 * sorted_depth
    return sort_indices


class PieceCodec:
    """Encodes and decodes one batch of texts at a time."""

    def __init__(self, model: PieceModel):
        self._symbols = model.symbol_table()
        self._ids = np.array(model.ids, np.int32)
        self._byte_ids = np.array(model.byte_ids, np.int32)
        self._surfaces = pa.array([*model.surfaces, b""], pa.large_binary())
        self._opens_word = np.zeros(len(self._surfaces), bool)
        self._opens_word[self._ids] = [piece.startswith(" ") for piece in model.pieces]

        codepoints, self._lengths = code_points(pa.array(model.pieces))
        self._longest = int(self._lengths.max())
        bounds = np.zeros((2, len(model.pieces), self._longest), ">u2")
        bounds[1] = 0xFFFF
        bounds[:, np.arange(self._longest) < self._lengths[:, None]] = self._symbols[
            codepoints
        ]
        self._lowest_suffix, self._highest_suffix = bounds.view(
            f"S{2 * self._longest}"
        )[..., 0]

        self._right = np.array(
            [parts[1] if parts else piece for piece, parts in enumerate(model.parts)]
        )
        self._place, self._first_before, self._stop_before = _merge_conditions(model)
        self._cache = WordCache(self._encode_words)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = arrays.to_byte_buffer(normalize(texts))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (data[1:] == _SPACE) & (data[:-1] != _SPACE)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return self._cache.encode(
            arrays.to_list_array(
                arrays.from_byte_buffer(data, boundaries),
                np.searchsorted(boundaries, offsets),
            )
        )

    def decode(self, encoded: pa.ListArray) -> pa.Array:
        empty_id = len(self._surfaces) - 1
        ids = encoded.flatten().fill_null(empty_id).to_numpy()
        ids = np.append(np.where((ids < 0) | (ids > empty_id), empty_id, ids), empty_id)
        data, id_offsets = arrays.to_byte_buffer(self._surfaces.take(ids))
        offsets = id_offsets[arrays.list_offsets(encoded)]
        first_non_empty_ids = ids[
            np.searchsorted(id_offsets[:-1], offsets[:-1], "right") - 1
        ]
        starts = offsets[:-1] + self._opens_word[first_non_empty_ids]
        return pa.array(
            [
                _decode_utf8(data[start:stop])
                for start, stop in zip(starts, offsets[1:])
            ],
            pa.large_string(),
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        codepoints, lengths = code_points(words)
        symbols = self._symbols[codepoints]
        ends, pieces = self._find_edges(symbols, arrays.concat_ranges(1, lengths))
        is_token_end, best_pieces = self._best_path(len(symbols), ends, pieces)

        data, offsets = arrays.to_byte_buffer(words)
        char_starts = np.flatnonzero(data & 0xC0 != 0x80)
        is_known = symbols >= FIRST_KNOWN_SYMBOL
        ids = self._byte_ids[data]
        is_token = np.repeat(~is_known, np.diff(char_starts, append=len(data)))
        token_ends = np.flatnonzero(is_token_end & is_known)
        ids[char_starts[token_ends]], is_token[char_starts[token_ends]] = (
            self._ids[best_pieces[token_ends]],
            True,
        )
        return arrays.to_list_array(
            ids[is_token], arrays.lengths_to_offsets(is_token)[offsets]
        )

    def _find_edges(
        self, symbols: np.ndarray, position_in_word: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the position of the last character and the piece index for every piece occurrence within a word."""
        suffix_starts = suffix_array(symbols, self._longest)
        padded = np.pad(symbols, (0, self._longest)).astype(">u2")
        suffixes = np.ndarray(
            len(symbols), self._lowest_suffix.dtype, padded, strides=2
        )[suffix_starts]
        first_matches = np.searchsorted(suffixes, self._lowest_suffix)
        counts = (
            np.searchsorted(suffixes, self._highest_suffix, "right") - first_matches
        )
        pieces = np.repeat(np.arange(len(counts)), counts)
        lengths = np.repeat(self._lengths, counts)
        ends = suffix_starts[arrays.concat_ranges(first_matches, counts)] + lengths - 1
        is_within_word = lengths <= position_in_word[ends]
        return ends[is_within_word], pieces[is_within_word]

    def _best_path(
        self, n_symbols: int, ends: np.ndarray, pieces: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Relax the edges and backtrack. Return a mask of token end positions and the best piece ending at each position."""
        is_merge = self._lengths[pieces] > 1
        best_pieces = np.full(n_symbols, self._lengths.argmin())
        best_pieces[ends[~is_merge]] = pieces[~is_merge]
        ends, pieces = ends[is_merge], pieces[is_merge]
        lengths = self._lengths[pieces]

        # Positions that no edge spans split the lattice into independent segments, so relaxation is vectorized across them.
        coverage_deltas = np.bincount(
            ends - lengths + 1, minlength=n_symbols
        ) - np.bincount(ends, minlength=n_symbols)
        is_token_end = coverage_deltas.cumsum() == 0
        frontier = np.flatnonzero(is_token_end)
        steps = (
            arrays.concat_ranges(0, np.diff(frontier, prepend=-1))[ends] * self._longest
            + lengths
            - 1
        )
        sort_indices = np.argsort(
            steps.astype(np.min_scalar_type(steps.max(initial=0))), kind="stable"
        )
        self._relax(
            best_pieces, ends[sort_indices], pieces[sort_indices], steps[sort_indices]
        )

        while len(frontier):
            frontier = frontier - self._lengths[best_pieces[frontier]]
            frontier = frontier[~is_token_end[frontier]]
            is_token_end[frontier] = True
        return is_token_end, best_pieces

    def _relax(
        self,
        best_pieces: np.ndarray,
        ends: np.ndarray,
        pieces: np.ndarray,
        steps: np.ndarray,
    ) -> None:
        """Select each edge whose right part is the current best piece and whose preceding text ends in its left part."""
        right_parts = self._right[pieces]
        left_ends = ends - self._lengths[right_parts]
        edges = (
            ends,
            pieces,
            right_parts,
            left_ends,
            self._first_before[pieces],
            self._stop_before[pieces],
        )
        n_vectorized = np.searchsorted(steps, LOCKSTEP_DEPTH * self._longest)
        for start, stop in pairwise(arrays.run_offsets(steps[:n_vectorized])):
            end, piece, right, left_end, low, high = (
                column[start:stop] for column in edges
            )
            preorder = self._place[best_pieces[left_end]]
            should_merge = (
                (best_pieces[end] == right) & (low <= preorder) & (preorder < high)
            )
            best_pieces[end[should_merge]] = piece[should_merge]
        best_view = best_pieces.data
        preorder_view = self._place.data
        for end, piece, right, left_end, low, high in zip(
            *(column[n_vectorized:].data for column in edges)
        ):
            if (
                best_view[end] == right
                and low <= preorder_view[best_view[left_end]] < high
            ):
                best_view[end] = piece


def _merge_conditions(model: PieceModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index the pieces so that those ending in a merge's left part when the merge applies form a contiguous range.

    Each piece is a child of its right part, with later merges first, and the forest is numbered in DFS preorder. Return
    each piece's preorder index, and the start and stop of that range for the merge that produces the piece.
    """
    merged_pieces = sorted(
        (piece for piece, parts in enumerate(model.parts) if parts),
        key=lambda piece: -model.ranks[piece],
    )
    children = defaultdict(list)
    for piece in merged_pieces:
        children[model.parts[piece][1]].append(piece)
    preorder, subtree_stop, range_start, range_stop = (
        [0] * len(model.pieces) for _ in range(4)
    )

    def assign_preorder(pieces: list[int], next_index: int) -> int:
        for piece in pieces:
            preorder[piece] = next_index
            next_index = subtree_stop[piece] = assign_preorder(
                children[piece], next_index + 1
            )
        return next_index

    assign_preorder([piece for piece, parts in enumerate(model.parts) if not parts], 0)
    n_later_merges = defaultdict(int)
    for piece in merged_pieces:
        left = model.parts[piece][0]
        while (
            n_later_merges[left] < len(children[left])
            and model.ranks[children[left][n_later_merges[left]]] > model.ranks[piece]
        ):
            n_later_merges[left] += 1
        range_start[piece] = preorder[left]
        range_stop[piece] = (
            subtree_stop[children[left][n_later_merges[left] - 1]]
            if n_later_merges[left]
            else preorder[left] + 1
        )
    return np.array(preorder), np.array(range_start), np.array(range_stop)


def _decode_utf8(data: np.ndarray) -> str:
    try:
        return str(data, "utf-8")
    except UnicodeDecodeError:
        return _ESCAPED_BYTE_PATTERN.sub("�", str(data, "utf-8", "surrogateescape"))
