"""Normalized UTF-8 copies of delivered text files."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from sparkintake.storage import Folder, materialize, open_in_task, publish_in_task


def write_utf8_copies(files_df: DataFrame, lines: DataFrame, folder: str) -> DataFrame:
    """Write ``<upload_id>.csv`` for each file in ``files_df`` from its numbered ``lines``, ending each line with LF.

    Returns each copy's ``n_lines``, ``n_bytes`` and ``sha256``. Lines are decoded in parallel, but writing and hashing
    are sequential, so each file's lines are then streamed through a single task, one batch at a time.
    """
    output_folder = Folder(files_df.sparkSession, folder)
    output_folder.create()
    uri = output_folder.uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem = open_in_task(uri)
        rows = (row for batch in batches for row in batch.to_pylist())
        for upload_id, file_rows in groupby(rows, itemgetter("upload_id")):
            stats = _FileStats()
            publish_in_task(
                filesystem,
                f"{upload_id}.csv",
                stats.watch(row["piece"] for row in file_rows),
            )
            yield pa.RecordBatch.from_pylist(
                [{"upload_id": upload_id, **stats.result()}]
            )

    stats_df = (
        lines.selectExpr("upload_id", "line_no", r"binary(text || '\n') AS piece")
        .union(files_df.selectExpr("upload_id", "0", "binary('')"))
        .repartition("upload_id")
        .sortWithinPartitions("upload_id", "line_no")
        .mapInArrow(
            write_partition,
            "upload_id bigint, n_lines bigint, n_bytes bigint, sha256 string",
        )
    )
    return materialize(stats_df, "copies")


class _FileStats:
    def __init__(self):
        self._digest = hashlib.sha256()
        self._n_lines = 0
        self._n_bytes = 0

    def watch(self, pieces: Iterable[bytes]) -> Iterator[bytes]:
        for chunk in pieces:
            self._digest.update(chunk)
            self._n_lines += chunk.count(b"\n")
            self._n_bytes += len(chunk)
            yield chunk

    def result(self) -> dict[str, int | str]:
        return {
            "n_lines": self._n_lines,
            "n_bytes": self._n_bytes,
            "sha256": self._digest.hexdigest(),
        }
