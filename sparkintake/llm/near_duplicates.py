"""Near-duplicate document clustering with MinHash LSH, without enumerating all pairs within a cluster.

Documents with identical shingle sets are deduplicated first. The rest are candidates if they share an LSH *bucket*,
i.e. one band of their signatures. Related candidates are grouped by a ``family`` key and partitioned into *blocks* of
bounded size. Each task verifies the candidates in one or two blocks (see ``minhash``) and returns only a spanning forest.

The first pass compares documents within each block, together with their family's anchor document. This connects highly
similar documents in linear time, regardless of cluster size. The second pass processes the buckets that still span
multiple components, and resolves all remaining pairs exactly.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkintake.llm import frames
from sparkintake.llm.minhash import (
    N_HASHES,
    SimilarPairFinder,
    SimilarityConfig,
    sketch,
)
from sparkintake.operators.components import connected_components
from sparkintake.storage import materialize

BLOCK_SHINGLES = 400_000


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the lowest id in its cluster) and ``kept`` for each document.

    Texts are split into words on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size forms a
    single shingle. A null or blank text has no shingles and matches nothing. Rows are deduplicated by id, keeping the
    text with the highest ``xxhash64``, and rows with a null id are dropped. Other columns are ignored, and an empty
    input gives an empty result. ``block_shingles`` bounds per-task memory and does not affect the result.
    """
    texts = (
        frames.select_id_and_text(docs)
        .where("doc_id IS NOT NULL")
        .withColumn("version", F.xxhash64("text"))
    )
    with frames.early_shuffle_cleanup(docs.sparkSession):
        sketches = materialize(_compute_sketches(texts, similarity), "sketches")
        canonical_ids = materialize(_resolve_exact_duplicates(sketches), "originals")
        unique_sketches = sketches.join(
            canonical_ids.where("doc_id = original AND n_shingles > 0"),
            ["doc_id", "version"],
            "semi",
        )
        bucket_members = materialize(
            _bucket_members(unique_sketches, similarity), "buckets"
        )
        anchors = materialize(_assign_anchors(bucket_members), "anchors")
        signatures = (
            unique_sketches.join(anchors, "doc_id", "semi")
            .select("doc_id", "version", "signature")
            .distinct()
        )
        candidates = frames.bloom_prefilter(texts, anchors, "doc_id").join(
            signatures.hint("shuffle_hash"), ["doc_id", "version"]
        )
        partitioner = _BlockPartitioner(
            materialize(candidates, "candidates"),
            anchors,
            SimilarPairFinder(similarity),
            block_shingles,
        )
        components = partitioner.components(bucket_members).selectExpr(
            "node AS original", "lower"
        )
    labelled = frames.join_salted(
        canonical_ids, components, "original", salt="doc_id", how="left"
    )
    groups = labelled.selectExpr(
        "doc_id", "n_shingles", "coalesce(lower, original) AS component_id"
    )
    return groups.withColumn("kept", F.expr("doc_id = component_id"))


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    schema = "n_shingles long, fingerprint binary, signature binary"
    sketch_fn = partial(sketch, shingle_words=similarity.shingle_words)
    return frames.with_text_results(
        texts, schema, sketch_fn, frames.MEGABYTE // 2
    ).drop("text")


def _resolve_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Map each id to its ``original``: the lowest id with the same shingle set, or itself if it has no shingles."""
    deduplicated = sketches.groupBy("doc_id").agg(
        F.expr("max(struct(version, n_shingles, fingerprint)) AS row")
    )
    docs = deduplicated.select("doc_id", "row.*")
    fingerprint_stats = docs.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first"), F.expr("count_if(n_shingles > 0) AS n")
    )
    duplicate_fingerprints = materialize(
        fingerprint_stats.where("n > 1").drop("n"), "copied-sets"
    )
    joined = frames.join_salted(
        docs, duplicate_fingerprints, "fingerprint", salt="doc_id", how="left"
    )
    return joined.selectExpr(
        "doc_id", "version", "n_shingles", "coalesce(first, doc_id) AS original"
    )


def _bucket_members(sketches: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the members of each multi-document LSH bucket, with the bucket's ``size`` and lowest id (``first``)."""
    n_bands, band_width = similarity.banding()
    bands = sketches.selectExpr(
        "doc_id",
        f"n_shingles + {N_HASHES} AS weight",
        "signature",
        f"explode(sequence(0, {n_bands - 1})) AS band",
    )
    bucket = F.expr(
        f"xxhash64(band, substr(signature, band * {band_width} + 1, {band_width})) AS bucket"
    )
    doc_buckets = bands.select("doc_id", "weight", bucket)
    bucket_stats = doc_buckets.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min("doc_id").alias("first")
    )
    shared_buckets = materialize(bucket_stats.where("size > 1"), "shared-buckets")
    return frames.join_salted(
        frames.bloom_prefilter(doc_buckets, shared_buckets, "bucket"),
        shared_buckets,
        "bucket",
        salt="doc_id",
    )


def _assign_anchors(bucket_members: DataFrame) -> DataFrame:
    """Assign each candidate an ``anchor``: the lowest id in its largest bucket, which near duplicates tend to share."""
    return bucket_members.groupBy("doc_id", "weight").agg(
        F.expr("min(struct(-size, first)).first AS anchor")
    )


class _BlockPartitioner:
    """Partitions candidates into blocks. Large families get dedicated blocks, and small families share blocks."""

    def __init__(
        self,
        candidates: DataFrame,
        anchors: DataFrame,
        pair_finder: SimilarPairFinder,
        capacity: int,
    ):
        self._candidates = candidates
        self._anchored = anchors
        self._linker = pair_finder
        self._capacity = capacity
        self._heavy = capacity // 8
        self._n_shared = math.ceil(
            (anchors.agg(F.sum("weight")).first()[0] or 1) / capacity
        )

    def components(self, bucket_members: DataFrame) -> DataFrame:
        """Map each matched candidate (``node``) to the id of its connected component (``lower``)."""
        doc_blocks = self._place(self._anchored.withColumn("family", F.col("anchor")))
        with_anchors = doc_blocks.select(
            F.explode(F.array("doc_id", "anchor")).alias("doc_id"), "block"
        ).distinct()
        first_pass = connected_components(
            self._links(
                with_anchors.selectExpr("*", "block AS other", "doc_id AS component")
            )
        )

        joined = doc_blocks.join(
            first_pass.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        )
        doc_components = joined.selectExpr(
            "doc_id",
            "weight",
            "anchor",
            "block",
            "coalesce(lower, doc_id) AS component",
        )
        member_components = bucket_members.select("bucket", "doc_id").join(
            doc_components, "doc_id"
        )
        is_unresolved = F.expr(
            "min(block) < max(block) AND min(component) < max(component) AS is_open"
        )
        unresolved_buckets = materialize(
            member_components.groupBy("bucket")
            .agg(is_unresolved)
            .where("is_open")
            .select("bucket"),
            "open",
        )
        if unresolved_buckets.isEmpty():
            return first_pass
        unresolved_members = materialize(
            frames.join_salted(
                member_components, unresolved_buckets, "bucket", salt="doc_id"
            ),
            "unsettled",
        )
        return connected_components(
            first_pass.unionByName(
                materialize(self._links(self._meetings(unresolved_members)), "links")
            )
        )

    def _meetings(self, bucket_members: DataFrame) -> DataFrame:
        """Pair each document with every block of every family that it shares a bucket with.

        A large component becomes its own family. It is already connected, so its blocks are not compared to each other.
        """
        docs = bucket_members.select(
            "doc_id", "weight", "anchor", "component"
        ).distinct()
        component_flags = docs.groupBy("component").agg(
            (F.sum("weight") > self._heavy).alias("is_connected")
        )
        family_key = F.expr(
            "xxhash64(is_connected, IF(is_connected, component, anchor))"
        )
        doc_blocks = self._place(
            frames.join_salted(
                docs, component_flags, "component", salt="doc_id"
            ).withColumn("family", family_key)
        )
        member_blocks = bucket_members.select("bucket", "doc_id").join(
            doc_blocks, "doc_id"
        )
        bucket_families = member_blocks.selectExpr(
            "bucket", "family AS other_family", "n_blocks AS other_blocks"
        ).distinct()
        family_pairs = frames.join_salted(
            member_blocks, bucket_families, "bucket", salt="doc_id"
        )
        required_pairs = family_pairs.where(
            "family <> other_family OR NOT is_connected"
        )
        block_pairs = required_pairs.select(
            "doc_id", "component", "block", "other_family", "other_blocks"
        ).distinct()
        block_pairs = block_pairs.withColumn(
            "part", F.expr("explode(sequence(0, greatest(other_blocks - 1, 0)))")
        )
        other_block = self._block(
            F.col("other_family"), F.col("other_blocks"), F.col("part")
        )
        return block_pairs.select(
            "doc_id", "component", "block", other_block.alias("other")
        ).distinct()

    def _place(self, docs: DataFrame) -> DataFrame:
        """Add each document's ``block`` and ``n_blocks``, the number of blocks dedicated to its family."""
        n_blocks = F.when(
            F.sum("weight") > self._heavy, F.ceil(F.sum("weight") / self._capacity)
        ).otherwise(0)
        block_counts = materialize(
            docs.groupBy("family").agg(n_blocks.alias("n_blocks")), "families"
        )
        with_block_counts = frames.join_salted(
            docs, block_counts, "family", salt="doc_id"
        )
        block = self._block(
            F.col("family"),
            F.col("n_blocks"),
            F.expr("pmod(xxhash64(doc_id), greatest(n_blocks, 1))"),
        )
        return materialize(with_block_counts.withColumn("block", block), "blocks")

    def _block(
        self, family_key: Column, n_blocks: Column, block_index: Column
    ) -> Column:
        dedicated_block = F.xxhash64(family_key, block_index.cast("long"))
        return F.when(n_blocks > 0, dedicated_block).otherwise(
            F.pmod(F.xxhash64(family_key), F.lit(self._n_shared))
        )

    def _links(self, block_pairs: DataFrame) -> DataFrame:
        """Group the texts by unordered (``block``, ``other``) pair and return the similarity edges in each group."""
        find_edges = self._linker.link
        texts = self._candidates.select("doc_id", "signature", "text").join(
            block_pairs.hint("shuffle_hash"), "doc_id"
        )
        grouped = texts.groupBy(F.least("block", "other"), F.greatest("block", "other"))
        return grouped.applyInArrow(
            lambda group: find_edges(group), "node long, lower long"
        )
