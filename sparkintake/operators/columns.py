"""Column profiling for uploaded files, and mapping of their columns to a layout."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkintake.operators.skew import can_broadcast
from sparkintake.operators.slots import slot_columns_sql
from sparkintake.storage import materialize

# Number formats accepted by a standard typed read, with a period as the decimal separator.
_INTEGER_PATTERN = r"^[+-]?[0-9]{1,18}\z"
_NUMBER_PATTERN = r"^[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def file_columns(files: DataFrame) -> DataFrame:
    """Return one row per readable file and column ``position``, with its ``header_cell``."""
    columns = files.where("readable").withColumn(
        "position", F.expr("explode(sequence(0, width - 1))")
    )
    return columns.withColumn("header_cell", F.get("header", "position"))


def infer_types(files: DataFrame, cells: DataFrame) -> DataFrame:
    """Infer each column's narrowest type (bigint, double or string) and numeric range from all of its values."""
    value = F.col("value")
    column_stats = (
        cells.where("value <> ''")
        .withColumn("value", F.trim(value))
        .withColumn(
            "number", F.when(value.rlike(_NUMBER_PATTERN), value).try_cast("double")
        )
        .groupBy("upload_id", "position")
        .agg(
            F.count("*").alias("n_values"),
            F.expr("count(number) = count(*) AS all_numbers"),
            F.bool_and(F.isnotnull("number") & value.rlike(_INTEGER_PATTERN)).alias(
                "all_whole"
            ),
            F.min("number").alias("lowest"),
            F.max("number").alias("highest"),
        )
    )
    return (
        file_columns(files)
        .join(column_stats, ["upload_id", "position"], "left")
        .selectExpr(
            "upload_id",
            "position",
            "header_cell AS column_name",
            "CASE WHEN all_whole THEN 'bigint' WHEN all_numbers THEN 'double' ELSE 'string' END AS inferred_type",
            "coalesce(n_values, 0) AS n_values",
            "IF(all_numbers, lowest, NULL) AS min_value",
            "IF(all_numbers, highest, NULL) AS max_value",
        )
    )


def conform_to_slots(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Project feed rows to one column per slot, named by ``names``. Missing slots are null; extra cells are dropped."""
    slot_exprs = slot_columns_sql(rows, range(len(names)))
    return rows.selectExpr("upload_id", "line_no", *slot_exprs).toDF(
        "upload_id", "line_no", *names
    )


def name_by_position(files: DataFrame, cells: DataFrame) -> DataFrame:
    """Return each column's name, non-empty count and first value. Layout names apply if the column counts match.

    Spark falls back to sort-based aggregation when the aggregation buffer holds strings. To avoid sorting every cell,
    counts are computed first, and values are then read only from the few lines that hold a column's first value.
    """
    column_key = ["upload_id", "position"]
    non_empty = cells.where("value <> ''").select(*column_key, "line_no", "value")
    counts = non_empty.groupBy(*column_key).agg(
        F.count("*").alias("n_filled"), F.min("line_no").alias("line_no")
    )
    counts = materialize(counts, "filled")
    first_lines = materialize(
        counts.select("upload_id", "line_no").distinct(), "first-filled"
    )
    first_values = (
        non_empty.join(
            first_lines.hint(
                "broadcast" if can_broadcast(first_lines) else "shuffle_hash"
            ),
            first_lines.columns,
            "left_semi",
        )
        .groupBy(*column_key)
        .agg(F.expr("min_by(value, line_no) AS first_value"))
    )
    return (
        file_columns(files)
        .withColumn("renamed", F.expr("width = size(layout)"))
        .selectExpr(
            *column_key,
            """CASE WHEN renamed THEN get(layout, position).name
                    WHEN has_header THEN header_cell
                    ELSE '_c' || position END AS column_name""",
            "renamed",
        )
        # Force a sort-merge join: the counts compress so well that their on-disk size could trigger a huge broadcast.
        .join(counts.hint("merge"), column_key, "left")
        .join(first_values.hint("merge"), column_key, "left")
        .selectExpr(
            *column_key,
            "column_name",
            "renamed",
            "coalesce(n_filled, 0) AS n_filled",
            "first_value",
        )
    )


def find_non_ascii_characters(lines: DataFrame) -> DataFrame:
    """List each decoded file's non-ASCII characters with their count and first line, to help spot encoding errors."""
    return (
        lines.where("octet_length(text) > length(text)")
        .withColumn(
            "character",
            F.explode(F.regexp_extract_all("text", F.lit(r"([^\x00-\x7f])"))),
        )
        .groupBy("upload_id", "encoding", "character")
        .agg(F.count("*").alias("n_occurrences"), F.min("line_no").alias("first_line"))
    )
