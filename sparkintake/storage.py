"""Shared storage utilities: scratch directories, materialized intermediate results and single-file I/O."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterable

import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession

from sparkintake.session import bind_to_session, clone_session

SCRATCH_DIR_CONFIG_KEY = "spark.checkpoint.dir"

# A row group is the smallest unit a task can read, and these tables compress so well that 128 MB would be far too large.
PARQUET_OPTIONS = {"parquet.block.size": str(8 * 1024 * 1024)}

# One open writer per output partition avoids a sort. A task that reaches this limit sorts its remaining rows.
_CONCURRENT_WRITER_CONFIG = {"spark.sql.maxConcurrentOutputFileWriters": "64"}


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Name a new folder, under ``spark.checkpoint.dir``, that every executor can read and write."""
    sc = spark.sparkContext
    root = spark.conf.get(SCRATCH_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SCRATCH_DIR_CONFIG_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="sparkintake-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex[:12]}"


def save(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path``, which must not exist yet, and return a DataFrame that reads it back."""
    df.write.options(**PARQUET_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Compute ``df`` once into scratch storage, where it survives executor loss and has a known size."""
    return save(df, new_scratch_path(df.sparkSession, prefix))


def split_by_column(
    df: DataFrame, column: str, partition_values: Iterable[int]
) -> dict[int, DataFrame]:
    """Partition ``df`` by an integer column in one pass, so that reading all partitions scans each row only once."""
    spark = df.sparkSession
    path = new_scratch_path(spark, "routed")
    writer = bind_to_session(clone_session(spark, _CONCURRENT_WRITER_CONFIG), df).write
    writer.options(**PARQUET_OPTIONS).partitionBy(column).parquet(path)
    partitioned_df = spark.read.schema(df.schema).parquet(path)
    return {
        value: partitioned_df.where(f"{column} = {value}").drop(column)
        for value in partition_values
    }


class Folder:
    """Access to small files in one directory through the session's Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def holds(self, name: str) -> bool:
        return self._files.exists(self._new_path(self._path, name))

    def names(self) -> list[str]:
        return [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._new_path(self._path, name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically, raising ``FileExistsError`` if it already exists."""
        temp_path = self._new_path(self._path, f".{name}.{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.holds(name) or not self._files.rename(
            temp_path, self._new_path(self._path, name)
        ):
            raise FileExistsError(f"{self.uri}/{name} was written by another job")


def open_in_task(folder_uri: str) -> pyarrow.fs.FileSystem:
    """Return a PyArrow file system rooted at a ``Folder.uri``, for use inside Python tasks."""
    if folder_uri.startswith("file:"):
        return pyarrow.fs.SubTreeFileSystem(
            re.sub("^file:/+", "/", folder_uri), pyarrow.fs.LocalFileSystem()
        )
    file_system, path = pyarrow.fs.FileSystem.from_uri(
        re.sub("^s3a:", "s3:", folder_uri)
    )
    return pyarrow.fs.SubTreeFileSystem(path, file_system)


def publish_in_task(
    file_system: pyarrow.fs.FileSystem, name: str, chunks: Iterable[bytes]
) -> None:
    """Write to a hidden temporary file and rename it, so a failed or retried task never exposes a partial file."""
    temp_name = f".{name}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_name, compression=None) as stream:
        for chunk in chunks:
            stream.write(chunk)
    file_system.move(temp_name, name)
