"""The landing folder, which holds one file per upload, named by upload ID.

Files are named ``<upload_id>.csv`` or ``<upload_id>.xlsx``, or ``<upload_id>.other`` if the stored name has any other
extension. A re-sent file therefore never overwrites an earlier one, and paths never contain user input.
Files must be written atomically: write to a dot-prefixed temporary name, then rename.

Other names are supported if the queue has a ``file_name`` column with the path relative to the folder.
"""

from __future__ import annotations

from codecs import BOM_UTF8
from collections.abc import Iterator
from contextlib import suppress

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkintake.functions.text import extension
from sparkintake.storage import Folder, open_in_task, publish_in_task

# Matches a "." or ".." path segment, a colon (which Hadoop parses as a URI scheme delimiter) or a control character.
_UNSAFE_PATH = r"(^|[/\\])\.\.?([/\\]|\z)|[:\x00-\x1f]"
_FILE_METADATA_TYPE = pa.struct(
    {"n_bytes": pa.int64(), "changed": pa.int64(), "has_bom": pa.bool_()}
)


def landing_file_name() -> Column:
    """Build an upload's landing file name from its ``upload_id`` and ``stored_name``."""
    raw_ext = extension(F.col("stored_name"))
    normalized_ext = (
        F.when(raw_ext.rlike(r"(?i)^csv\z"), "csv")
        .when(raw_ext.rlike(r"(?i)^xlsx\z"), "xlsx")
        .otherwise("other")
    )
    return F.concat_ws(".", "upload_id", normalized_ext)


def with_stored_path(queue_df: DataFrame) -> DataFrame:
    """Set ``file_name`` to ``<folder>/<stored_name>``, or to null if that path could escape the landing folder."""
    path = F.regexp_replace(
        F.concat_ws("/", "folder", "stored_name"), "^/+|/+(?=/)", ""
    )
    return queue_df.withColumn("file_name", F.when(~path.rlike(_UNSAFE_PATH), path))


def land(files_df: DataFrame, folder: str) -> None:
    """Write files stored in a table (``upload_id``, ``stored_name``, ``content``) to a landing folder."""
    landing_folder = Folder(files_df.sparkSession, folder)
    landing_folder.create()
    uri = landing_folder.uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem = open_in_task(uri)
        for batch in batches:
            for name, content in zip(batch["name"].to_pylist(), batch["content"]):
                publish_in_task(filesystem, name, [content.as_buffer()])
            yield batch.select(["name"])

    landed_df = files_df.select(
        landing_file_name().alias("name"), "content"
    ).mapInArrow(write_partition, "name string")
    landed_df.write.format("noop").mode("append").save()


def find_landed(uploads: DataFrame, folder_uri: str) -> DataFrame:
    """Filter to uploads whose ``file_name`` exists in the folder, adding ``n_bytes``, ``changed`` and ``has_bom``.

    Tasks look up each file by name rather than listing the directory, so the cost is independent of the folder's size.
    """

    @F.arrow_udf("n_bytes bigint, changed bigint, has_bom boolean")
    def get_file_metadata(file_names: pa.Array) -> pa.Array:
        folder = open_in_task(folder_uri)
        return pa.array(
            [_read_file_metadata(folder, name) for name in file_names.to_pylist()],
            _FILE_METADATA_TYPE,
        )

    return (
        uploads.where("file_name IS NOT NULL")
        .repartition(uploads.sparkSession.sparkContext.defaultParallelism)
        .withColumn("facts", get_file_metadata.asNondeterministic()("file_name"))
        .select(*uploads.columns, "facts.*")
        .where("n_bytes IS NOT NULL")
    )


def filter_unchanged_files(landed_df: DataFrame, folder_uri: str) -> DataFrame:
    """Filter the output of ``find_landed`` to files that still exist with the same size and modification time."""

    @F.arrow_udf("boolean")
    def is_unchanged(
        file_names: pa.Array, sizes: pa.Array, mtimes: pa.Array
    ) -> pa.Array:
        files = zip(
            open_in_task(folder_uri).get_file_info(file_names.to_pylist()),
            sizes.to_pylist(),
            mtimes.to_pylist(),
        )
        return pa.array(
            [
                (info.size, info.mtime_ns) == (size, mtime)
                for info, size, mtime in files
            ],
            pa.bool_(),
        )

    return landed_df.where(
        is_unchanged.asNondeterministic()("file_name", "n_bytes", "changed")
    )


def _read_file_metadata(
    folder: pyarrow.fs.FileSystem, name: str
) -> dict[str, int | bool]:
    if (info := folder.get_file_info(name)).is_file:
        with suppress(FileNotFoundError), folder.open_input_file(name) as file:
            return {
                "n_bytes": info.size,
                "changed": info.mtime_ns,
                "has_bom": file.read(len(BOM_UTF8)) == BOM_UTF8,
            }
    return {}
