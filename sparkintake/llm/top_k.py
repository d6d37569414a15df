"""Exact top-k search by inner product, using the three-phase uniform threshold (TPUT) algorithm of Cao and Wang,
"Efficient Top-K Query Calculation in Distributed Networks" (2004).

Queries and rows are partitioned into blocks, and each task processes one *tile*: a query block paired with a row block.
The dimensions are split into m slices, each of which produces a list of partial scores.

1. Each tile reports the full scores of the top rows in its lists. A query's k-th best among them is a safe cutoff.
2. The cutoff is sent to all of the query's tiles. A row can only reach it with a partial score of at least cutoff / m
   in some list, so only those entries are considered; a row is pruned if its upper bound is still below the cutoff.
3. The missing partial scores of the remaining rows are looked up, and the exact sums are ranked.

After the first phase, about k rows per query are shuffled, regardless of the number of tiles.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from sparkintake.llm import arrays
from sparkintake.storage import materialize

BLOCK_VALUES = 1 << 19
SCORES_PER_BATCH = 1 << 20

# Limiting the norm keeps inner products, and sums of their bounds, from overflowing 64 bits.
MAX_SQUARED_NORM = 2.0**58
_NO_SCORE = -(1 << 59)
_FLOAT_EXACT_INT_LIMITS = ((np.float32, 2**24), (np.float64, 2**53))


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component x to ``floor(scale * x)``, or null if the result is non-finite or overflows 64 bits."""
    return F.transform(
        vector.cast("array<double>"),
        lambda x: F.when(F.abs(x * scale) < 2.0**63, F.floor(x * scale)),
    )


def top_k_by_inner_product(
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    n_slices: int = 2,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return up to ``k`` top rows per query, as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. A query never matches the row
    with its own id, and ties are broken by the smaller id. Shorter vectors are zero-padded. A row is dropped if its id,
    its vector or any component is null, or if its squared norm exceeds ``MAX_SQUARED_NORM``. Rows are deduplicated by
    id, keeping the lexicographically greatest vector. The result is empty if either input is empty. ``n_slices``
    (1 to 8) and ``block_values`` (vector components per block) do not affect the result.
    """
    if k < 1 or not 1 <= n_slices <= 8:
        raise ValueError("k must be positive, and n_slices between 1 and 8")
    rows, queries = (
        materialize(_filter_valid_vectors(df), "vectors") for df in (rows, queries)
    )
    n_row_blocks, n_query_blocks = (
        _block_count(df, block_values) for df in (rows, queries)
    )

    def map_tiles(
        queries_df: DataFrame, func: Callable[[_Tile], pa.Table], schema: str
    ) -> DataFrame:
        grouped_queries = _replicate_to_tiles(
            queries_df, "query_block", n_query_blocks, "row_block", n_row_blocks
        )
        grouped_rows = _replicate_to_tiles(
            rows, "row_block", n_row_blocks, "query_block", n_query_blocks
        )
        return grouped_queries.cogroup(grouped_rows).applyInArrow(
            lambda left, right: pa.concat_tables(
                map(func, _Tile.parts(left, right, n_slices))
            ),
            schema,
        )

    # Rows are hash-partitioned, so with many blocks a few top scores per block cover nearly all of the global top k.
    scores_per_tile = min(k, math.ceil(4 * k / n_row_blocks))
    tile_scores_df = map_tiles(
        queries,
        lambda tile: tile.heads(k, scores_per_tile),
        "query_id long, scores array<long>",
    )
    ranked_df = _top_k_per_query(
        tile_scores_df.selectExpr("query_id", "explode(scores) AS score"), k
    )
    cutoffs_df = ranked_df.where(F.col("rank") == k).selectExpr(
        "query_id AS vec_id", "score AS cutoff"
    )
    bounded_df = queries.join(cutoffs_df, "vec_id", "left").withColumn(
        "cutoff", F.coalesce("cutoff", F.lit(_NO_SCORE))
    )
    candidates_df = map_tiles(
        bounded_df, lambda tile: tile.best(k), "query_id long, vec_id long, score long"
    )
    return _top_k_per_query(candidates_df, k, "vec_id").select(
        "query_id", "rank", "vec_id", "score"
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    # The explode prevents the optimizer from recomputing each vector for the filter.
    typed_df = df.selectExpr(
        "bigint(vec_id) AS vec_id",
        "explode(array(CAST(vector AS array<long>))) AS vector",
    )
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    valid_df = typed_df.where(
        F.col("vec_id").isNotNull() & (squared_norm <= MAX_SQUARED_NORM)
    )
    return valid_df.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _block_count(df: DataFrame, block_values: int) -> int:
    n_vectors, n_dimensions = df.agg(F.count("*"), F.max(F.size("vector"))).first()
    return max(1, math.ceil(n_vectors * (n_dimensions or 1) / block_values))


def _replicate_to_tiles(
    df: DataFrame, block_col: str, n_blocks: int, replica_col: str, n_replicas: int
) -> GroupedData:
    """Hash-partition vectors into blocks and replicate each vector to every tile of its block."""
    blocked_df = df.withColumn(
        block_col, F.expr(f"int(pmod(xxhash64(vec_id), {n_blocks}))")
    )
    return blocked_df.withColumn(
        replica_col, F.expr(f"explode(sequence(0, {n_replicas - 1}))")
    ).groupBy("query_block", "row_block")


def _top_k_per_query(scores_df: DataFrame, k: int, *tiebreak_cols: str) -> DataFrame:
    """Return the top ``k`` scores per query. Spark already applies this limit within each task before the shuffle."""
    window = Window.partitionBy("query_id").orderBy(F.desc("score"), *tiebreak_cols)
    return scores_df.withColumn("rank", F.row_number().over(window)).where(
        F.col("rank") <= k
    )


class _Tile:
    """Partial scores for a batch of queries against a block of rows, with one matrix per dimension slice."""

    def __init__(
        self, queries: pa.Table, row_ids: np.ndarray, score_matrices: list[np.ndarray]
    ):
        self._queries = queries
        self._row_ids = row_ids
        self._lists = score_matrices
        self._query_ids = queries["vec_id"].to_numpy()

    @classmethod
    def parts(cls, queries: pa.Table, rows: pa.Table, n_slices: int) -> Iterator[_Tile]:
        """Yield the tile as one or more batches of bounded size, multiplying in floating point when that is exact."""
        lengths = [
            pc.list_value_length(table["vector"]).to_numpy()
            for table in (queries, rows)
        ]
        width = max(length.max(initial=0) for length in lengths)
        query_vecs, row_vecs = matrices = [
            np.zeros((len(length), width), np.int64) for length in lengths
        ]
        for matrix, table, length in zip(matrices, (queries, rows), lengths):
            matrix[np.arange(width) < length[:, None]] = pc.list_flatten(
                table["vector"]
            ).to_numpy()
        max_squared_norm = max(
            (matrix * matrix).sum(axis=1).max(initial=0) for matrix in matrices
        )
        dtype = next(
            (
                dtype
                for dtype, limit in _FLOAT_EXACT_INT_LIMITS
                if max_squared_norm < limit
            ),
            np.int64,
        )
        query_vecs, row_vecs = (
            np.array_split(vecs.astype(dtype), n_slices, axis=1)
            for vecs in (query_vecs, row_vecs)
        )

        row_ids = rows["vec_id"].to_numpy()
        batch_size = max(1, SCORES_PER_BATCH // max(1, len(rows)))
        for start in range(0, max(1, len(queries)), batch_size):
            score_matrices = [
                left[start : start + batch_size] @ right.T
                for left, right in zip(query_vecs, row_vecs)
            ]
            yield cls(queries.slice(start, batch_size), row_ids, score_matrices)

    def heads(self, k: int, n_scores: int) -> pa.Table:
        """Phase 1: return each query's ``n_scores`` best scores among the rows in the top ``k`` of any list."""
        is_top = np.ones(self._lists[0].shape, bool)
        if len(self._row_ids) > k:
            is_top = np.any(
                [
                    matrix >= np.partition(matrix, -k - 1)[:, -k - 1, None]
                    for matrix in self._lists
                ],
                axis=0,
            )
        query, row = self._entries(is_top)
        query, _, scores = self._first(
            n_scores, query, row, self._partial_scores(query, row).sum(axis=0)
        )
        offsets = np.searchsorted(query, np.arange(len(self._query_ids) + 1))
        return pa.table(
            {
                "query_id": self._query_ids,
                "scores": arrays.to_list_array(scores, offsets),
            }
        )

    def best(self, k: int) -> pa.Table:
        """Phases 2 and 3: return the rows that meet their query's cutoff, capped at ``k`` in case of many ties."""
        cutoffs = self._queries["cutoff"].to_numpy()
        thresholds = -(-cutoffs // len(self._lists))
        typed_thresholds = thresholds.astype(self._lists[0].dtype)[:, None]
        query, row = self._entries(
            np.any([matrix >= typed_thresholds for matrix in self._lists], axis=0)
        )
        partial_scores = self._partial_scores(query, row)
        is_candidate = (
            np.maximum(partial_scores, thresholds[query] - 1).sum(axis=0)
            >= cutoffs[query]
        )

        query = query[is_candidate]
        row = row[is_candidate]
        scores = partial_scores[:, is_candidate].sum(axis=0)
        meets_cutoff = scores >= cutoffs[query]
        query, row, scores = self._first(
            k, query[meets_cutoff], row[meets_cutoff], scores[meets_cutoff]
        )
        return pa.table(
            {
                "query_id": self._query_ids[query],
                "vec_id": self._row_ids[row],
                "score": scores,
            }
        )

    def _entries(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        query, row = np.nonzero(mask)
        not_self_match = self._query_ids[query] != self._row_ids[row]
        return query[not_self_match], row[not_self_match]

    def _partial_scores(self, query: np.ndarray, row: np.ndarray) -> np.ndarray:
        return np.array([matrix[query, row] for matrix in self._lists]).astype(np.int64)

    def _first(
        self, n: int, query: np.ndarray, row: np.ndarray, scores: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        order = np.lexsort((self._row_ids[row], -scores, query))
        order = order[
            arrays.concat_ranges(0, np.diff(arrays.run_offsets(query[order]))) < n
        ]
        return query[order], row[order], scores[order]
