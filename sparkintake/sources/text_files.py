"""Parallel reader for text files of any size, with per-file encoding detection and physical line numbers.

Spark's text source reads every file once, in *blocks* (input splits), and each line is saved with its block offset and
position. A window over the small per-block summaries then computes each block's line offset and each file's encoding,
so lines are numbered without ever being shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkintake.functions.text import split_cells
from sparkintake.session import clone_session
from sparkintake.storage import save, new_scratch_path
from sparkintake.vocabulary import ASCII, UTF_8, WINDOWS_1252

BLOCK_SIZE_CONFIG_KEY = "spark.sparkintake.blockBytes"

# Spark holds all file names in memory while planning a scan, so larger file lists are split across several scans.
FILES_PER_SCAN = 100_000

_LINE_SCHEMA = (
    "source string, block bigint, place bigint, is_ascii boolean, is_utf_8 boolean,"
    " cells array<string>, n_cells int, quoted_line string"
)
_BLOCK_SUMMARY_SCHEMA = (
    "source string, block bigint, n_own bigint, first_place bigint, all_ascii boolean, first_invalid_place bigint,"
    " is_ascii boolean, is_utf_8 boolean, cells array<string>, quoted_line string"
)
_GLOB_METACHAR_PATTERN = re.compile(r"[\\*?\[\]{}]")
_SCHEME_AND_HOST_PATTERN = "^[^/]*:(//[^/]*)?"

# Windows-1252 differs from Latin-1 only in this byte range. Undefined bytes keep their Latin-1 code point.
_LATIN_1_TO_WINDOWS_1252 = {
    chr(code): bytes([code]).decode("cp1252", "ignore") or chr(code)
    for code in range(0x80, 0xA0)
}
_BOM_IN_WINDOWS_1252 = "ï»¿"


def save_lines(
    spark: SparkSession, folder_uri: str, file_names: Iterable[str], split: bool
) -> tuple[DataFrame, DataFrame]:
    """Save each line of the given files as a ``cells`` array, which has a single element if ``split`` is false.

    File encodings are not known yet, so each line is decoded as UTF-8 where valid; ``decode_cells`` corrects this later.
    Returns the lines and their per-block summaries.
    """
    scan_config = {
        "spark.sql.files.maxPartitionBytes": spark.conf.get(
            BLOCK_SIZE_CONFIG_KEY, None
        ),
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        ),
    }
    reader = clone_session(spark, scan_config).read.option("ignoreMissingFiles", True)
    scratch_dir = new_scratch_path(spark, "lines")
    name_iter = iter(file_names)
    text = F.col("text")
    scan_dirs = []
    while paths := [
        _GLOB_METACHAR_PATTERN.sub(r"\\\g<0>", f"{folder_uri}/{name}")
        for name in islice(name_iter, FILES_PER_SCAN)
    ]:
        scan_dirs.append(f"{scratch_dir}/{len(scan_dirs)}")
        raw_df = reader.text(paths).selectExpr(
            "_metadata.file_path AS source",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS place",
            "is_valid_utf8(value) AS is_utf_8",
            "value",
        )
        decoded_df = raw_df.withColumn(
            "text",
            F.when(raw_df.is_utf_8, raw_df.value).otherwise(
                _decode_windows_1252(raw_df.value)
            ),
        )
        lines = decoded_df.withColumns(
            {
                "is_ascii": F.expr("is_utf_8 AND octet_length(value) = length(value)"),
                "cells": split_cells(text) if split else F.array(text),
                "quoted_line": F.when(
                    F.lit(split) & F.expr("block = 0") & text.startswith('"'), text
                ),
            }
        )
        saved_df = save(
            lines.withColumn("n_cells", F.size("cells")).drop("value", "text"),
            f"{scan_dirs[-1]}/lines",
        )
        save(_summarise_blocks(saved_df), f"{scan_dirs[-1]}/summaries")
    return (
        spark.read.schema(_LINE_SCHEMA).parquet(
            *(f"{scan_dir}/lines" for scan_dir in scan_dirs)
        ),
        spark.read.schema(_BLOCK_SUMMARY_SCHEMA).parquet(
            *(f"{scan_dir}/summaries" for scan_dir in scan_dirs)
        ),
    )


def _summarise_blocks(lines: DataFrame) -> DataFrame:
    """Aggregate one scan into one row per block. A file's first block also carries the columns of its first line.

    Aggregating ``cells`` would make Spark sort all lines, so first lines are selected by a semi join on ``place``.
    That column is unique within a scan, and at most ``FILES_PER_SCAN`` values are broadcast.
    """
    block_stats = lines.groupBy("source", "block").agg(
        F.count("*").alias("n_own"),
        F.min("place").alias("first_place"),
        F.every("is_ascii").alias("all_ascii"),
        F.expr("min(place) FILTER (WHERE NOT is_utf_8) AS first_invalid_place"),
    )
    first_block_lines = lines.where("block = 0")
    first_positions = (
        first_block_lines.groupBy("source")
        .agg(F.min("place").alias("place"))
        .select("place")
    )
    first_lines = first_block_lines.join(
        F.broadcast(first_positions), "place", "left_semi"
    ).drop("place", "n_cells")
    return block_stats.hint("shuffle_hash").join(
        first_lines, ["source", "block"], "left"
    )


def build_block_metadata(
    summaries: DataFrame, files: DataFrame, folder_uri: str, num_partitions: int
) -> DataFrame:
    """Return one row per block in which a line starts, or a single row for a file with no lines.

    ``files`` has ``upload_id``, ``file_name`` and ``has_bom``. Adds the block's ``source``, its byte offset ``block``
    and the ``shift`` that converts ``place`` to a line number, plus the file-level ``encoding``, ``n_lines``,
    ``width``, ``first_row`` and ``first_invalid_line``.
    """
    path = F.url_decode(
        F.replace(
            F.regexp_replace("source", _SCHEME_AND_HOST_PATTERN, ""),
            F.lit("+"),
            F.lit("%2B"),
        )
    )
    file_name = F.substr(
        path,
        F.lit(len(re.sub(_SCHEME_AND_HOST_PATTERN, "", folder_uri).rstrip("/")) + 2),
    )

    running_window = Window.partitionBy("upload_id").orderBy("block")
    file_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    encoding = F.expr(
        f"IF(all_ascii, '{ASCII}', IF(first_invalid_line IS NULL, '{UTF_8}', '{WINDOWS_1252}'))"
    )
    file_columns = (
        "encoding",
        "n_lines",
        "first_invalid_line",
        "first_row",
        "marked_row",
        "width",
    )
    # Force a sort-merge join: first lines compress so well that Spark would underestimate their size and broadcast them.
    named_summaries = (
        summaries.withColumn("file_name", file_name)
        .repartition(num_partitions, "file_name")
        .hint("merge")
    )
    return (
        files.repartition(num_partitions, "file_name")
        .join(named_summaries, "file_name", "left")
        .repartition(num_partitions, "upload_id")
        .fillna(0, ["block", "n_own"])
        .withColumn(
            "shift",
            F.sum("n_own").over(running_window)
            - F.col("n_own")
            + 1
            - F.col("first_place"),
        )
        .withColumns(
            {
                "n_lines": F.sum("n_own").over(file_window),
                "all_ascii": F.expr("min(all_ascii IS NOT FALSE AND NOT has_bom)").over(
                    file_window
                ),
                "first_invalid_line": F.expr("min(first_invalid_place + shift)").over(
                    file_window
                ),
            }
        )
        .withColumn("encoding", encoding)
        .withColumn("marked_row", _restore_bom_in_row())
        .withColumn(
            "first_row",
            F.first(F.coalesce("marked_row", _redecode_cells())).over(file_window),
        )
        .withColumn("width", F.array_size("first_row"))
        .select(*files.columns, "source", "block", "shift", *file_columns)
    )


def decode_cells() -> Column:
    """Decode a saved line's ``cells`` in its file's encoding. Requires ``line_no`` and the joined block metadata."""
    return F.coalesce(F.expr("IF(line_no = 1, marked_row, NULL)"), _redecode_cells())


def _redecode_cells() -> Column:
    """In a Windows-1252 file, a line that also was valid UTF-8 is decoded anew."""
    is_misdecoded = F.expr(f"is_utf_8 AND NOT is_ascii AND encoding = '{WINDOWS_1252}'")
    return F.when(
        is_misdecoded, F.split(_decode_windows_1252(F.array_join("cells", "\n")), "\n")
    ).otherwise(F.col("cells"))


def _restore_bom_in_row() -> Column:
    """Spark always skips a byte order mark. In Windows-1252 it is text, and keeps a quote from opening a cell."""
    bom = F.lit(_BOM_IN_WINDOWS_1252)
    line = F.col("quoted_line")
    reparsed_cells = split_cells(
        F.concat(
            bom, F.when(F.col("is_utf_8"), _decode_windows_1252(line)).otherwise(line)
        )
    )
    prefixed_cells = F.split(F.concat(bom, F.array_join(_redecode_cells(), "\n")), "\n")
    return F.when(
        F.expr(f"has_bom AND encoding = '{WINDOWS_1252}'"),
        F.coalesce(reparsed_cells, prefixed_cells),
    )


def _decode_windows_1252(text: Column) -> Column:
    """Decode Windows-1252, which Spark does not support, by reading Latin-1 and mapping the characters that differ."""
    latin_1_text = F.decode(text.cast("binary"), "ISO-8859-1")
    return F.translate(
        latin_1_text,
        "".join(_LATIN_1_TO_WINDOWS_1252),
        "".join(_LATIN_1_TO_WINDOWS_1252.values()),
    )
