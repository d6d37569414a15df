"""Helpers for running a stream with the ``availableNow`` trigger and persisting its result to a table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparkintake.session import default_settings
from sparkintake.sinks.table import Table

MAX_PARTS_BEFORE_COMPACTION = 32

# By default a file stream ignores files that are more than a week older than the newest one.
NO_AGE_LIMIT = {"maxFileAge": "36500d"}

# Use RocksDB because state that never expires outgrows the default on-heap state store.
_ROCKSDB_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files that arrive in ``folder`` as a stream."""
    reader = spark.readStream.schema(schema).options(**NO_AGE_LIMIT)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(folder)


def process_available_batches(
    stream: DataFrame,
    checkpoint_dir: str,
    handle_batch: Callable[[DataFrame, int], None],
) -> None:
    """Process all data that has arrived since the last run, then stop. An interrupted micro-batch is replayed."""
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_dir
    )
    spark = stream.sparkSession
    # Cap listing parallelism, or Spark would launch one task for each new file in a batch.
    listing_config = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        )
    }
    with default_settings(spark, listing_config):
        writer.trigger(availableNow=True).foreachBatch(
            handle_batch
        ).start().awaitTermination()


def _get_state_store_config(spark: SparkSession) -> dict[str, str]:
    """Return state store settings. State partitions are never coalesced, so a fixed-size cluster gets one per core."""
    if spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true":
        return _ROCKSDB_STATE_STORE_CONFIG
    return {
        **_ROCKSDB_STATE_STORE_CONFIG,
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
    }


@dataclass(frozen=True)
class StreamingAggregateStore:
    """Stores the result of a streaming aggregation by ``key`` in ``folder``, alongside the stream's checkpoint.

    Each micro-batch appends only its changed rows, so its cost does not grow with the table. Reads return the latest
    row per key, and the table is periodically compacted to just those rows.
    """

    spark: SparkSession
    folder: str
    key: Sequence[str]

    @property
    def _table(self) -> Table:
        return Table(self.spark, f"{self.folder}/result")

    def follow(self, aggregate_df: DataFrame) -> DataFrame:
        """Run the streaming aggregation over all available input and return the updated result."""
        with default_settings(self.spark, _get_state_store_config(self.spark)):
            process_available_batches(
                aggregate_df, f"{self.folder}/progress", self._add_changes
            )
        return self.read()

    def read(self) -> DataFrame:
        return self._current().drop("batch_id")

    def _current(self) -> DataFrame:
        changes_df = self._table.read()
        latest_df = changes_df.groupBy(*self.key).agg(
            F.max_by(F.struct(*changes_df.columns), "batch_id").alias("last")
        )
        return latest_df.select("last.*")

    def _add_changes(self, changes_df: DataFrame, batch_id: int) -> None:
        if self._table.has_batch(batch_id):
            # This batch is already written, but it must still be evaluated for the state store to advance.
            changes_df.write.format("noop").mode("append").save()
            return
        self._table.append(
            changes_df.withColumn("batch_id", F.lit(batch_id).cast("bigint")), batch_id
        )
        if self._table.n_parts > MAX_PARTS_BEFORE_COMPACTION:
            self._table.overwrite(self._current())
