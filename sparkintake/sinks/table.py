"""A versioned Parquet table with atomic commits.

Each commit writes its rows to a new directory, then publishes a small numbered manifest that lists the table's data
parts and schema. A failed job leaves the table unchanged, a job can overwrite the table it is reading, and files are
never deleted. Concurrent writers are not supported.

A table with a key is hash-partitioned into *buckets*. Updates then read and rewrite whole buckets, and only those
that contain the affected keys.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparkintake.schemas import conform_to_schema
from sparkintake.storage import PARQUET_OPTIONS, Folder

BUCKETS_SETTING = "spark.sparkintake.tableBuckets"
DEFAULT_BUCKETS = 16

# Identifies a stored row by its bucket, file name and row index within the file.
ROW_ID = "_row"
_BUCKET_COLUMN = "table_bucket"


@dataclass(frozen=True)
class _Version:
    number: int = 0
    schema: StructType | None = None
    parts: Sequence[str] = ()
    batch_id: int | None = None
    key: Sequence[str] = ()
    n_buckets: int = 1
    n_compacted: int = 0


class Table:
    """A versioned table. ``key`` only applies at creation. Sharing a ``data_folder`` enables zero-copy ``adopt``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str] = (),
        data_folder: str | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.data_folder = data_folder or f"{folder}/data"
        self._key = list(key)
        self._versions = Folder(spark, f"{folder}/versions")

    @property
    def schema(self) -> StructType | None:
        """The stored schema, or None if nothing has been written yet."""
        return self._latest().schema

    @property
    def n_parts(self) -> int:
        """The number of data parts that a read has to open."""
        return len(self._latest().parts)

    def exists(self) -> bool:
        return self._versions.holds(_version_file_name(1))

    @property
    def last_batch(self) -> int:
        """The ID of the last committed batch, or -1 if there is none."""
        batch_id = self._latest().batch_id
        return -1 if batch_id is None else batch_id

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a micro-batch is already committed, in which case its replay must be skipped."""
        return batch_id <= self.last_batch

    def read(self) -> DataFrame:
        """Return a snapshot of the current version. Later commits do not affect the returned DataFrame."""
        version = self._latest()
        if version.schema is None:
            raise FileNotFoundError(f"no table in {self.folder}")
        return self._read(version.schema, version.parts)

    def read_with_row_ids(self, near: DataFrame | None = None) -> DataFrame:
        """Return the rows with row IDs. If ``near`` has the table's key columns, prune to the buckets of its keys."""
        version = self._latest()
        parts = version.parts
        if near is not None and version.key and set(version.key) <= set(near.columns):
            keys_df = near.select(
                *(
                    F.col(name).cast(version.schema[name].dataType)
                    for name in version.key
                )
            )
            parts = _filter_parts_by_bucket(parts, keys_df.select(_bucket_id(version)))
        return _with_row_ids(self._read(version.schema, parts), version)

    def append(self, df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Append rows by column name and return them as stored. New columns are added; missing ones are set to null."""
        version = self._latest()
        return self._commit(version, version.parts, df, batch_id)

    def overwrite(self, df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Replace all rows and return the new ones as stored. Existing columns are kept and new ones are added."""
        return self._commit(self._latest(), (), df, batch_id)

    def replace(
        self,
        deletes_df: DataFrame,
        inserts_df: DataFrame | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Delete and insert rows in a single commit, rewriting only the buckets that contain deleted rows.

        ``deletes_df`` holds row IDs from ``read_with_row_ids``. It is evaluated twice, so it should be materialized.
        """
        version, output_df = self._latest(), inserts_df
        if affected_parts := _filter_parts_by_bucket(
            version.parts, deletes_df.select(f"{ROW_ID}.bucket")
        ):
            existing_df = _with_row_ids(
                self._read(version.schema, affected_parts), version
            )
            output_df = existing_df.join(deletes_df, ROW_ID, "left_anti").drop(ROW_ID)
            output_df = (
                output_df
                if inserts_df is None
                else output_df.unionByName(
                    conform_to_schema(inserts_df, version.schema),
                    allowMissingColumns=True,
                )
            )
        if output_df is not None:
            self._commit(
                version,
                sorted({*version.parts} - {*affected_parts}),
                output_df,
                batch_id,
            )

    def compact(self, max_new_parts: int) -> None:
        """Compact the parts added since the last compaction if they exceed ``max_new_parts``. No row is compacted twice."""
        version = self._latest()
        compacted_parts = version.parts[: version.n_compacted]
        new_parts = version.parts[version.n_compacted :]
        if len(new_parts) > max_new_parts:
            parts = [
                *compacted_parts,
                *self._write(version, self._read(version.schema, new_parts)),
            ]
            self._publish(version, parts=parts, n_compacted=len(parts))

    def write_parts(self, df: DataFrame) -> list[str]:
        """Write uncommitted parts and return their paths. They are not visible until passed to ``overwrite_with``."""
        return self._write(self._latest(), df)

    def overwrite_with(self, parts: Sequence[str], schema: StructType) -> DataFrame:
        """Overwrite the table with previously written parts that share one schema, and return their rows."""
        self._publish(self._latest(), schema=schema, parts=parts)
        return self._read(schema, parts)

    def adopt(self, other: Table) -> DataFrame:
        """Append another table's rows and return them, reusing its files where possible if the data folder is shared."""
        version = self._latest()
        source_version = other._latest()
        source_types = {field.name: field.dataType for field in source_version.schema}
        is_compatible = all(
            source_types.get(field.name) == field.dataType
            for field in version.schema or ()
        )
        if not is_compatible or version.key or other.data_folder != self.data_folder:
            return self.append(other.read())
        self._publish(
            version,
            schema=source_version.schema,
            parts=[*version.parts, *source_version.parts],
        )
        return other.read()

    def _read(self, schema: StructType, parts: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(f"{self.data_folder}/{part}" for part in parts)
        )

    def _write(self, version: _Version, df: DataFrame) -> list[str]:
        part = uuid.uuid4().hex
        folder = f"{self.data_folder}/{part}"
        if not version.key:
            df.write.options(**PARQUET_OPTIONS).parquet(folder)
            return [part]
        # Rebalance to keep the file count per bucket low while still splitting skewed buckets across tasks.
        bucketed_df = df.withColumn(_BUCKET_COLUMN, _bucket_id(version)).hint(
            "rebalance", _BUCKET_COLUMN
        )
        bucketed_df.write.options(**PARQUET_OPTIONS).partitionBy(
            _BUCKET_COLUMN
        ).parquet(folder)
        return [
            f"{part}/{name}"
            for name in Folder(self.spark, folder).names()
            if name.startswith(_BUCKET_COLUMN)
        ]

    def _commit(
        self,
        base: _Version,
        retained_parts: Sequence[str],
        df: DataFrame,
        batch_id: int | None,
    ) -> DataFrame:
        df = conform_to_schema(df, base.schema)
        new_parts = self._write(base, df)
        batch_id = base.batch_id if batch_id is None else batch_id
        self._publish(
            base,
            schema=df.schema,
            parts=[*retained_parts, *new_parts],
            batch_id=batch_id,
        )
        return self._read(df.schema, new_parts)

    def _publish(self, base: _Version, **changes: object) -> None:
        manifest = vars(base) | changes | {"number": base.number + 1}
        self._versions.publish_text(
            _version_file_name(base.number + 1),
            json.dumps(manifest, default=StructType.jsonValue),
        )

    def _latest(self) -> _Version:
        """Return the latest version. Version numbers are contiguous, so exponential search takes O(log n) lookups."""
        upper_bound = 1
        while self._versions.holds(_version_file_name(upper_bound)):
            upper_bound *= 2
        if upper_bound == 1:
            return _Version(
                key=self._key,
                n_buckets=int(
                    self.spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS))
                ),
            )
        candidates = range(upper_bound // 2 + 1, upper_bound)
        number = upper_bound // 2 + bisect_left(
            candidates,
            True,
            key=lambda n: not self._versions.holds(_version_file_name(n)),
        )
        manifest = json.loads(self._versions.read_text(_version_file_name(number)))
        return _Version(
            **manifest
            | {"number": number, "schema": StructType.fromJson(manifest["schema"])}
        )


def _bucket_id(version: _Version) -> Column:
    return (
        F.pmod(F.xxhash64(*version.key), F.lit(version.n_buckets)).cast("int")
        if version.key
        else F.lit(0)
    )


def _filter_parts_by_bucket(parts: Sequence[str], buckets_df: DataFrame) -> list[str]:
    bucket_ids = {bucket for (bucket,) in buckets_df.distinct().collect()}
    return [part for part in parts if int(part.partition("=")[2] or 0) in bucket_ids]


def _with_row_ids(df: DataFrame, version: _Version) -> DataFrame:
    row_id = F.struct(
        _bucket_id(version).alias("bucket"),
        "_metadata.file_name",
        "_metadata.row_index",
    )
    return df.select("*", row_id.alias(ROW_ID))


def _version_file_name(number: int) -> str:
    return f"{number:010d}.json"
