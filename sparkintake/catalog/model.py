"""Data model for feed layouts, rules and load settings, shared by the flat and normalised catalogs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkintake.storage import materialize
from sparkintake.vocabulary import FEED_KEY

MAX_CONTROL_ROWS = 200_000

FEED_FIELDS = {"client": pa.string(), "file_type": pa.string()}
_NAMED_SLOTS = pa.list_(pa.struct({"slot": pa.int32(), "name": pa.string()}))
_SETTINGS_FIELDS = {
    **FEED_FIELDS,
    "layout_id": pa.int64(),
    "expected_extension": pa.string(),
    "declared_encoding": pa.string(),
    "has_header": pa.bool_(),
    "layout": _NAMED_SLOTS,
    "key_columns": _NAMED_SLOTS,
}


@dataclass(frozen=True)
class Rule:
    """A named validation rule applied to the cell at column index ``slot``."""

    rule_id: int
    rule_name: str
    slot: int
    column_name: str | None = None
    parameter: str | None = None
    required: bool = False


@dataclass(frozen=True)
class KeyColumn:
    """A column of a feed's key. ``slot`` is None if the entry resolves to no column, so no file can supply it."""

    slot: int | None
    name: str


@dataclass(frozen=True)
class LoadSettings:
    """Settings for loading a feed into the warehouse. If ``lenient``, failed casts in the transform return null."""

    transform_sql: str | None = None
    target_table: str | None = None
    pre_load_sql: str | None = None
    promotion_sql: str | None = None
    lenient: bool = False


@dataclass(frozen=True)
class Feed:
    """Configuration for one client and file type. ``layout`` maps each slot (column index) to its column name."""

    client: str
    file_type: str
    layout: Mapping[int, str] = field(default_factory=dict)
    rules: Sequence[Rule] = ()
    key: Sequence[KeyColumn] = ()
    key_rule_id: int | None = None
    encoding: str | None = None
    has_header: bool = True
    mandatory: Sequence[str] = ()
    load: LoadSettings = LoadSettings()
    layout_id: int | None = None
    extension: str | None = None

    @property
    def identity(self) -> dict[str, str]:
        return {"client": self.client, "file_type": self.file_type}


def read_control_rows(df: DataFrame, order_by: str) -> list[dict[str, Any]]:
    """Collect a control table to the driver once, so the whole run uses a consistent snapshot.

    Control tables are maintained by hand and do not grow with data volume. The row limit enforced here also bounds
    the size of everything ``broadcast_table`` later sends to the executors.
    """
    rows = df.limit(MAX_CONTROL_ROWS + 1).collect()
    if len(rows) > MAX_CONTROL_ROWS:
        raise ValueError(
            f"a control table may hold at most {MAX_CONTROL_ROWS} rows at a time; see feed_parts"
        )
    return sorted((row.asDict() for row in rows), key=lambda row: row[order_by])


def feed_parts(control_table: DataFrame) -> list[Column]:
    """Return predicates that hash-partition the feeds so each partition's control rows can be collected at once."""
    n_partitions = 1 + 2 * control_table.count() // MAX_CONTROL_ROWS
    return [
        F.pmod(F.xxhash64(*FEED_KEY), F.lit(n_partitions)) == partition
        for partition in range(n_partitions)
    ]


def broadcast_table(
    spark: SparkSession,
    records: Sequence[Mapping[str, Any]],
    fields: Mapping[str, pa.DataType],
) -> DataFrame:
    """Create a DataFrame with a broadcast join hint from records derived from the control tables."""
    return F.broadcast(
        spark.createDataFrame(pa.Table.from_pylist(list(records), pa.schema(fields)))
    )


def materialize_feed_summary(summary_df: DataFrame) -> DataFrame:
    """Materialize a summary with a few rows per feed, and broadcast it if it has at most ``MAX_CONTROL_ROWS`` rows."""
    materialized_df = materialize(summary_df, "per-feed")
    return (
        F.broadcast(materialized_df)
        if materialized_df.count() <= MAX_CONTROL_ROWS
        else materialized_df
    )


def with_feed_settings(uploads: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Join each upload to its feed's expected file format and layout. The added columns are null for unknown feeds."""
    records = [
        {
            **feed.identity,
            "layout_id": feed.layout_id,
            "expected_extension": feed.extension,
            "declared_encoding": feed.encoding,
            "has_header": feed.has_header,
            "layout": sorted(feed.layout.items()),
            "key_columns": [(column.slot, column.name) for column in feed.key],
        }
        for feed in feeds
    ]
    return uploads.join(
        broadcast_table(uploads.sparkSession, records, _SETTINGS_FIELDS),
        FEED_KEY,
        "left",
    )
