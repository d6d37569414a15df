"""Connected components using the large-star/small-star algorithm from Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). The number of iterations is logarithmic in the length of the longest path.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkintake.operators.skew import skew_safe_join, slice_id
from sparkintake.storage import materialize

BATCHES_PER_COMPRESSION = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the minimum node in its component, given edges from a ``node`` to a ``lower`` node.

    The minimum node itself has no row. Each iteration is materialized to truncate lineage and survive executor loss.
    """
    while True:
        edges = materialize(
            edges.distinct().mapInArrow(_compress_paths, "node bigint, lower bigint"),
            "links",
        )
        if _has_converged(edges):
            return edges.distinct()
        edges = _small_star(materialize(_large_star(edges), "links"))


def _lowest_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("lower").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum neighbour of its lower endpoint."""
    min_neighbours = _lowest_neighbour(edges).withColumnRenamed("node", "lower")
    joined = skew_safe_join(
        edges,
        min_neighbours,
        "left",
        on=["lower"],
        slices=slice_id(edges.sparkSession, "node"),
    )
    return joined.selectExpr("node", "coalesce(lowest, lower) AS lower").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other lower neighbours to its minimum neighbour."""
    joined = skew_safe_join(
        edges,
        _lowest_neighbour(edges),
        on=["node"],
        slices=slice_id(edges.sparkSession, "lower"),
    )
    return joined.selectExpr(
        "IF(lower = lowest, node, lower) AS node", "lowest AS lower"
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every non-root node points to exactly one node, which has no outgoing edge itself."""
    endpoints = edges.selectExpr(
        "inline(array((node, lower), (lower AS node, NULL AS lower)))"
    )
    not_converged = F.expr(
        "min(lower) < max(lower) OR count(lower) BETWEEN 1 AND count(*) - 1 AS unsettled"
    )
    return endpoints.groupBy("node").agg(not_converged).where("unsettled").isEmpty()


def _compress_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply path compression within bounded chunks of a partition's edges, to reduce the number of iterations."""
    while chunk := list(islice(batches, BATCHES_PER_COMPRESSION)):
        edges = pa.Table.from_batches(chunk)
        node_ids, endpoints = np.unique(
            np.concatenate([edges["node"], edges["lower"]]), return_inverse=True
        )
        endpoints = endpoints.reshape(2, -1)
        parent = np.arange(len(node_ids))
        while (parent[endpoints[0]] != parent[endpoints[1]]).any():
            roots = parent[endpoints]
            np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
            while (parent[parent] != parent).any():
                parent = parent[parent]
        is_non_root = parent != np.arange(len(node_ids))
        yield pa.record_batch(
            {"node": node_ids[is_non_root], "lower": node_ids[parent[is_non_root]]}
        )
