"""Discover minimal approximate keys: the smallest column sets that are nearly unique within each upload.

An exact distinct count for every column set would shuffle the data hundreds of times. Instead, a first pass counts
duplicates for all sets within bounded batches, and prunes any set that already has too many to qualify. An upload no
longer than one slice fits in a single batch, so its counts are final. For *long* uploads, exact counts are computed
only for the minimal remaining candidates, and for their supersets only if those fail. The result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkintake.catalog.model import materialize_feed_summary
from sparkintake.operators.skew import slice_id, slice_rows
from sparkintake.storage import materialize
from sparkintake.vocabulary import FEED_KEY

# Target number of rows for one task to sort or deduplicate. Larger inputs increase the task count, not the task size.
ROWS_PER_TASK = 250_000

# Minimal masks have no subset among the feed's pending masks. Unresolved masks are the rest, minus supersets of found keys.
_MINIMAL_MASKS_SQL = "filter(masks, mask -> NOT exists(masks, other -> other <> mask AND other & mask = other))"
_UNRESOLVED_MASKS_SQL = f"filter(array_except(masks, {_MINIMAL_MASKS_SQL}), mask -> exists(found, key -> key & mask = key) IS NOT TRUE)"


def find_minimal_keys(
    rows: DataFrame, columns: Sequence[str], min_distinct_percent: int = 95
) -> DataFrame:
    """Return each feed's minimal subsets of ``columns`` that are at least ``min_distinct_percent`` distinct.

    Distinct values are counted within each upload. Internally, a subset is represented as a bitmask over ``columns``.
    """
    rows = rows.select(
        F.to_json(F.struct(*FEED_KEY)).alias("feed"), "upload_id", "line_no", *columns
    )
    upload_sizes = materialize(
        rows.groupBy("upload_id").agg(F.count("*").alias("n_rows")), "sizes"
    )
    rows = _flag_long_uploads(rows, upload_sizes)
    candidates = materialize(
        _prune_candidate_keys(
            rows,
            columns,
            min_distinct_percent,
            _estimate_task_count(upload_sizes, "n_rows"),
        ),
        "survivors",
    )
    pending = candidates.groupBy("feed").agg(F.collect_list("mask").alias("masks"))
    keys_by_pass = []
    while not keys_by_pass or not pending.isEmpty():
        minimal_masks = pending.selectExpr(
            "feed", f"explode({_MINIMAL_MASKS_SQL}) AS mask"
        )
        distinct_counts = _count_distinct(
            rows,
            columns,
            materialize(candidates.join(minimal_masks, ["feed", "mask"]), "candidates"),
        )
        keys_by_pass.append(
            materialize(
                distinct_counts.where(
                    f"100 * n_distinct >= {min_distinct_percent} * n_rows"
                ),
                "keys",
            )
        )
        found_keys = (
            keys_by_pass[-1].groupBy("feed").agg(F.collect_list("mask").alias("found"))
        )
        unresolved = pending.join(found_keys, "feed", "left").selectExpr(
            "feed", f"{_UNRESOLVED_MASKS_SQL} AS masks"
        )
        pending = materialize(unresolved.where("size(masks) > 0"), "undecided")

    key_columns = F.filter(
        F.lit(list(columns)), lambda _, bit: F.getbit("mask", bit) == 1
    )
    return (
        reduce(DataFrame.union, keys_by_pass)
        .withColumn("feed", F.from_json("feed", "client string, file_type string"))
        .select(
            "feed.*",
            F.array_join(key_columns, ", ").alias("key_columns"),
            F.bit_count("mask").alias("n_columns"),
            "n_distinct",
            "n_rows",
        )
    )


def _estimate_task_count(counts: DataFrame, n_rows: str) -> int:
    total_rows = counts.agg(F.sum(n_rows)).first()[0] or 0
    return max(
        counts.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_rows / ROWS_PER_TASK),
    )


def _flag_long_uploads(rows: DataFrame, upload_sizes: DataFrame) -> DataFrame:
    """Add ``is_long`` for uploads larger than one slice. Their size means there are few enough to broadcast."""
    long_uploads = upload_sizes.where(
        F.col("n_rows") > slice_rows(rows.sparkSession)
    ).selectExpr("upload_id AS long_id", "n_rows")
    joined = rows.join(
        F.broadcast(long_uploads), F.expr("upload_id <=> long_id"), "left"
    )
    return joined.select(*rows.columns, F.isnotnull("n_rows").alias("is_long"))


def _prune_candidate_keys(
    rows: DataFrame,
    columns: Sequence[str],
    min_distinct_percent: int,
    num_partitions: int,
) -> DataFrame:
    """Return each feed's masks that can still meet the threshold after counting duplicates within batches.

    ``n_long`` of the feed's ``n_rows`` belong to long uploads. ``n_settled`` is the exact distinct count of the rest.
    """
    schema = "feed string, is_long boolean, n_rows bigint, repeats array<bigint>"
    return (
        rows.repartition(
            num_partitions,
            "upload_id",
            F.when(F.col("is_long"), slice_id(rows.sparkSession)),
        )
        .sortWithinPartitions("upload_id", "line_no")
        .mapInArrow(partial(_count_batch_duplicates, columns), schema)
        .selectExpr(
            "feed", "is_long", "n_rows", "posexplode(repeats) AS (mask, n_repeats)"
        )
        .groupBy("feed", "mask")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_repeats").alias("n_repeats"),
            F.expr("sum(IF(is_long, n_rows, 0)) AS n_long"),
            F.expr("sum(IF(is_long, 0, n_rows - n_repeats)) AS n_settled"),
        )
        .where(
            f"mask > 0 AND 100 * (n_rows - n_repeats) >= {min_distinct_percent} * n_rows"
        )
        .drop("n_repeats")
    )


def _rebatch_by_upload(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by upload so that only long uploads span batches. May yield empty batches."""
    buffer, buffered_id = [], None
    for batch in filter(len, batches):
        rows = batch.to_struct_array()
        last_id = batch["upload_id"][-1].as_py()
        if batch["is_long"][-1].as_py():
            split_index = len(batch)
        elif buffer and last_id == buffered_id:
            buffer.append(rows)
            continue
        else:
            split_index = batch["upload_id"].to_pylist().index(last_id)
        yield pa.RecordBatch.from_struct_array(
            pa.concat_arrays([*buffer, rows[:split_index]])
        )
        buffer = [rows[split_index:]]
        buffered_id = last_id
    if buffer:
        yield pa.RecordBatch.from_struct_array(pa.concat_arrays(buffer))


def _count_batch_duplicates(
    columns: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count duplicates for every mask, adding one column at a time and regrouping only rows that are still duplicates.

    Counts go into two buckets per feed: one for its short uploads and one for its long uploads.
    """
    for batch in filter(len, _rebatch_by_upload(batches)):
        feeds = batch["feed"].dictionary_encode()
        row_buckets = 2 * feeds.indices.to_numpy() + batch["is_long"].to_numpy(
            zero_copy_only=False
        )
        buckets = np.arange(2 * len(feeds.dictionary))
        upload_codes, *column_codes = (
            batch[name]
            .dictionary_encode(null_encoding="encode")
            .indices.to_numpy()
            .astype(np.int64)
            for name in ("upload_id", *columns)
        )
        duplicate_counts = np.zeros((len(buckets), 1 << len(columns)), np.int64)
        stack = [(0, np.arange(len(batch)), upload_codes * len(buckets) + row_buckets)]
        while stack:
            mask, row_indices, parent_group_ids = stack.pop()
            for bit in range(mask.bit_length(), len(columns)):
                group_ids, _ = pd.factorize(
                    parent_group_ids * len(batch) + column_codes[bit][row_indices]
                )
                group_sizes = np.bincount(group_ids)
                group_buckets = np.empty_like(group_sizes)
                group_buckets[group_ids] = row_buckets[row_indices]
                duplicate_counts[:, mask | 1 << bit] = np.bincount(
                    group_buckets, group_sizes - 1, len(buckets)
                )
                is_duplicate = group_sizes[group_ids] > 1
                stack.append(
                    (
                        mask | 1 << bit,
                        row_indices[is_duplicate],
                        group_ids[is_duplicate],
                    )
                )
        yield pa.record_batch(
            {
                "feed": feeds.dictionary.take(buckets // 2),
                "is_long": buckets % 2 == 1,
                "n_rows": np.bincount(row_buckets, minlength=len(buckets)),
                "repeats": duplicate_counts.tolist(),
            }
        )


def _count_distinct(
    rows: DataFrame, columns: Sequence[str], candidates: DataFrame
) -> DataFrame:
    """Compute the exact ``n_distinct`` for each candidate key.

    Rows are repartitioned before being exploded by mask, to keep tasks small on both sides of the shuffle.
    """
    num_partitions = _estimate_task_count(candidates, "n_long")
    masks = materialize_feed_summary(
        candidates.where("n_long > 0")
        .groupBy("feed")
        .agg(F.collect_list("mask").alias("masks"))
    )
    masked_columns = (
        f"IF(getbit(mask, {bit}) = 1, {name}, NULL) AS {name}"
        for bit, name in enumerate(columns)
    )
    long_upload_counts = (
        rows.where("is_long")
        .join(masks, "feed")
        .repartition(num_partitions, "upload_id", "line_no")
        .withColumn("mask", F.explode("masks"))
        .selectExpr("feed", "mask", "upload_id", *masked_columns)
        .repartition(num_partitions, "mask", "upload_id", *columns)
        .distinct()
        .groupBy("feed", "mask")
        .agg(F.count("*").alias("n_in_long"))
    )
    joined = candidates.join(long_upload_counts, ["feed", "mask"], "left")
    return joined.selectExpr(
        "feed", "mask", "n_rows", "n_settled + coalesce(n_in_long, 0) AS n_distinct"
    )
