"""Detect duplicate keys within an upload."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkintake.catalog.model import FEED_FIELDS, Feed, broadcast_table
from sparkintake.operators.skew import skew_safe_join
from sparkintake.operators.slots import SlotAccess, cell_count, with_cells
from sparkintake.storage import materialize
from sparkintake.vocabulary import FEED_KEY

DUPLICATE_KEY = "DUPLICATE_KEY"

_KEY_FIELDS = {
    **FEED_FIELDS,
    "key_rule_id": pa.int64(),
    "key_slots": pa.list_(pa.int32()),
}


def with_key(rows: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Add ``key_cells`` and ``key_rule_id``, keeping only rows whose feed has a key with all its slots present.

    The key is kept as an array so that it is compared element-wise: nulls equal each other but not '', and a
    delimiter inside a cell cannot cause a key collision.
    """
    records = [
        {**feed.identity, "key_rule_id": feed.key_rule_id, "key_slots": key_slots}
        for feed in feeds
        if (key_slots := [column.slot for column in feed.key]) and None not in key_slots
    ]
    slots = SlotAccess.of(rows)
    # Unroll up to the longest key, because a higher-order function would be interpreted for every row.
    max_key_length = max((len(record["key_slots"]) for record in records), default=1)
    cells = F.array(
        *(slots.cell(F.get("key_slots", index)) for index in range(max_key_length))
    )
    return (
        with_cells(rows, {slot for record in records for slot in record["key_slots"]})
        .join(broadcast_table(rows.sparkSession, records, _KEY_FIELDS), FEED_KEY)
        .where(slots.sends_all("key_slots", cell_count(rows)))
        .withColumn("key_cells", F.slice(cells, 1, F.size("key_slots")))
        .drop("key_slots")
    )


def format_key() -> Column:
    """Format ``key_cells`` as a pipe-delimited string for display."""
    return F.array_join("key_cells", "|", "<null>")


def find_duplicate_keys(keyed_rows: DataFrame) -> DataFrame:
    """Return one row per upload and duplicate key, with ``first_line``, ``key_value``, ``n_rows`` and ``key_cells``."""
    return _count_duplicate_keys(keyed_rows).select(
        "upload_id",
        "first_line",
        format_key().alias("key_value"),
        "n_rows",
        "key_cells",
    )


def find_duplicate_key_rows(keyed_rows: DataFrame) -> DataFrame:
    """Return all rows whose key is duplicated in their upload, with ``key_value`` and ``n_rows``.

    The first occurrence is included. Counts are aggregated and joined back, because a window would send all rows of
    a skewed key, such as a placeholder value, to one task.
    """
    duplicate_keys = materialize(
        _count_duplicate_keys(keyed_rows).drop("first_line"), "repeated-keys"
    )
    return skew_safe_join(
        keyed_rows, duplicate_keys, on=["upload_id", "key_cells"]
    ).withColumn("key_value", format_key())


def _count_duplicate_keys(keyed_rows: DataFrame) -> DataFrame:
    return (
        keyed_rows.groupBy("upload_id", "key_cells")
        .agg(F.min("line_no").alias("first_line"), F.count("*").alias("n_rows"))
        .where("n_rows > 1")
    )
