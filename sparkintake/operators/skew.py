"""Skew-safe joins and window functions that stay parallel when one upload or feed holds a large share of the rows.

Each splits an ordered group into *slices* (range buckets of bounded size) and processes them independently. Only
per-slice summaries are combined in a single task. The results do not depend on the slice size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkintake.session import get_conf_bytes
from sparkintake.storage import materialize

SLICE_SETTING = "spark.sparkintake.sliceRows"
DEFAULT_SLICE_ROWS = 100_000
STREAM_SALT_BUCKETS = 32

# A join's hash table cannot spill to disk, and rows take up many times their on-disk size in it.
MAX_STORED_BYTES_PER_HASH_TABLE = 8 * 1024 * 1024


def slice_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(SLICE_SETTING, str(DEFAULT_SLICE_ROWS)))


def slice_id(spark: SparkSession, col_name: str = "line_no") -> Column:
    """Return the slice id for a line number or id column. Slice ids are non-decreasing in the column's value."""
    return F.expr(f"{col_name} div {slice_rows(spark)}")


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and does not trigger a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def can_broadcast(df: DataFrame) -> bool:
    return estimate_size_bytes(df) <= get_conf_bytes(
        df.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    )


def can_shuffle_hash_join(df: DataFrame) -> bool:
    """Return whether each shuffle partition of ``df`` fits in a hash table, assuming evenly distributed keys."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return estimate_size_bytes(df) <= n_partitions * MAX_STORED_BYTES_PER_HASH_TABLE


def with_join_hint(df: DataFrame) -> DataFrame:
    """Hint ``df`` as the build side of a broadcast or shuffle hash join, so the other side needs no sort.

    If it is too large for either, no hint is added and Spark falls back to a sort-merge join, which can spill.
    """
    if can_broadcast(df):
        return F.broadcast(df)
    return df.hint("shuffle_hash") if can_shuffle_hash_join(df) else df


def skew_safe_join(
    df: DataFrame,
    lookup_df: DataFrame,
    how: str = "inner",
    on: Sequence[str] = ("upload_id",),
    slices: Column | None = None,
) -> DataFrame:
    """Join ``df``, whose join key may be skewed, to a lookup table that is unique on ``on``.

    The lookup table grows with the data, so it is broadcast only if it passes a size check. Otherwise the join key is
    salted with ``slices`` (by default derived from ``line_no``) and each lookup row is replicated to the slices that
    need it, spreading a hot key over one task per slice. A stream's slices are not known in advance, so they are
    mapped to a fixed number of salt buckets.
    """
    if can_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(on), how)
    uses_default_keys = slices is None and list(on) == ["upload_id"]
    slices = slice_id(df.sparkSession) if slices is None else slices
    if df.isStreaming:
        salted_df = df.withColumn("_slice", F.pmod(slices, STREAM_SALT_BUCKETS))
        replicated_df = lookup_df.withColumn(
            "_slice", F.explode(F.sequence(F.lit(0), F.lit(STREAM_SALT_BUCKETS - 1)))
        )
    else:
        salted_df = df.withColumn("_slice", slices)
        replicated_df = (
            salted_df.select(*on, "_slice").distinct().join(lookup_df, list(on))
        )
        if uses_default_keys and can_shuffle_hash_join(lookup_df):
            # Few uploads span multiple slices, so this is barely larger than the lookup, and a hash join avoids a sort.
            replicated_df = replicated_df.hint("shuffle_hash")
    return salted_df.join(replicated_df, [*on, "_slice"], how).drop("_slice")


def filter_by_id_range(df: DataFrame, uploads_df: DataFrame) -> DataFrame:
    """Filter to the id range of the materialized ``uploads_df``. Ids increase over time, so the scan skips old data."""
    min_id, max_id = uploads_df.agg(F.min("upload_id"), F.max("upload_id")).first()
    return df.where(F.col("upload_id").between(min_id, max_id))


def with_running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order: str,
    amount: Column,
    slices: Column | None = None,
) -> DataFrame:
    """Add ``running``, the inclusive cumulative sum of ``amount`` within each group, and the group's ``total``.

    ``order`` must be unique within a group, and ``slices`` must be non-decreasing in it. Null keys group together.
    """
    slices = slice_id(df.sparkSession, order) if slices is None else slices
    sliced_df = df.withColumns(
        {"_group": F.struct(*group_cols), "_slice": slices, "_amount": amount}
    )
    group_window = Window.partitionBy("_group")
    offsets_df = (
        sliced_df.groupBy("_group", "_slice")
        .agg(F.sum("_amount").alias("_sum"))
        .select(
            "_group",
            "_slice",
            (F.sum("_sum").over(group_window.orderBy("_slice")) - F.col("_sum")).alias(
                "_before"
            ),
            F.sum("_sum").over(group_window).alias("total"),
        )
    )
    slice_window = (
        Window.partitionBy("_group", "_slice")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        sliced_df.join(offsets_df, ["_group", "_slice"])
        .withColumn("running", F.col("_before") + F.sum("_amount").over(slice_window))
        .drop("_group", "_slice", "_amount", "_before")
    )


def with_previous_row(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    slices: Column | None = None,
) -> DataFrame:
    """Add ``previous``, a struct of the ``carry`` columns from the group's preceding row, or null for the first row.

    In the second window, only the first and last rows of a group's slices share a partition; each other row has its own.
    """
    slices = slice_id(df.sparkSession, order[0]) if slices is None else slices
    slice_window = Window.partitionBy(*group_cols, slices).orderBy(*order)
    carry_struct = F.struct(*carry)
    lagged_df = df.withColumns(
        {
            "previous": F.lag(carry_struct).over(slice_window),
            "_has_next": F.lead(F.lit(True), 1, False).over(slice_window),
        }
    )
    interior_row_key = F.when(
        F.expr("previous IS NOT NULL AND _has_next"), F.struct(*order)
    )
    boundary_window = Window.partitionBy(*group_cols, interior_row_key).orderBy(*order)
    return lagged_df.withColumn(
        "previous", F.coalesce("previous", F.lag(carry_struct).over(boundary_window))
    ).drop("_has_next")


def compute_distribution(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    slices: Column | None = None,
) -> DataFrame:
    """Return each group's distinct values with their count ``n``, cumulative count ``running`` and group ``total``."""
    counts_df = materialize(
        df.groupBy(*group_cols, value_col).agg(F.count("*").alias("n")), "distribution"
    )
    return with_running_total(counts_df, group_cols, value_col, F.col("n"), slices)


def percentile(value_col: str, percent: int | str) -> Column:
    """Aggregate ``compute_distribution`` output to its nearest-rank percentile.

    This is the smallest value with at least ``percent`` percent of the rows at or below it.
    """
    return F.expr(f"min({value_col}) FILTER (WHERE 100 * running >= {percent} * total)")
