"""File-level validation: extension, encoding, header, column count and key columns.

The checks take one row per file, as returned by ``Deliveries.files``, so all files are validated at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkintake.functions.text import extension
from sparkintake.operators.slots import SlotAccess, slot_label
from sparkintake.vocabulary import ASCII

OK = "OK"
NO_LAYOUT = "NO_LAYOUT"
BAD_SETTINGS = "BAD_SETTINGS"
BAD_EXTENSION = "BAD_EXTENSION"
UNREADABLE = "UNREADABLE"
WRONG_ENCODING = "WRONG_ENCODING"
COLUMN_COUNT = "COLUMN_COUNT"
RAGGED_LINE = "RAGGED_LINE"
MISSING_COLUMN = "MISSING_COLUMN"
KEY_NOT_SENT = "KEY_NOT_SENT"


def has_expected_extension() -> Column:
    """Return whether ``stored_name`` has the catalog layout's extension, ignoring case, or null without a layout."""
    return F.lower(extension(F.col("stored_name"))) == F.lower("expected_extension")


def has_wrong_encoding() -> Column:
    """Return whether a CSV file's detected encoding differs from the declared one. ASCII matches any encoding."""
    return F.expr(f"coalesce(encoding NOT IN ('{ASCII}', declared_encoding), false)")


def _missing_slots(files_df: DataFrame, slots_col: str) -> Column:
    slots = SlotAccess.of(files_df)
    return F.array_distinct(
        F.filter(slots_col, lambda entry: ~slots.is_sent(entry["slot"], F.col("width")))
    )


def check_formats(uploads_df: DataFrame) -> DataFrame:
    """Report whether the extension of each file from ``build_expected_files`` is supported and matches its layout."""
    return uploads_df.select(
        "upload_id",
        "stored_name",
        extension(F.col("stored_name")).alias("extension"),
        F.isnotnull("kind").alias("accepted"),
        "expected_extension",
        has_expected_extension().alias("matches_layout"),
    )


def audit_encodings(files_df: DataFrame) -> DataFrame:
    return files_df.where("encoding IS NOT NULL").select(
        "upload_id",
        F.col("encoding").alias("detected"),
        "has_bom",
        F.col("declared_encoding").alias("declared"),
        has_wrong_encoding().alias("mismatch"),
        "first_invalid_line",
    )


def find_missing_columns(files_df: DataFrame) -> DataFrame:
    """Return one row for each layout column missing from a readable file."""
    missing_df = files_df.where("readable").select(
        "upload_id", F.inline(_missing_slots(files_df, "layout"))
    )
    return missing_df.select(
        "upload_id",
        slot_label(F.col("slot")).alias("slot"),
        F.col("name").alias("column_name"),
    )


def find_missing_key_columns(files_df: DataFrame) -> DataFrame:
    """Return one row per readable file that is missing any of its feed's key columns, listing them in key order."""
    return (
        files_df.where("readable")
        .withColumn("names", _missing_slots(files_df, "key_columns")["name"])
        .where("size(names) > 0")
        .selectExpr(
            "upload_id",
            "array_join(names, ', ') AS missing_columns",
            "size(names) AS n_missing",
        )
    )


def find_width_mismatches(files_df: DataFrame, ragged_lines_df: DataFrame) -> DataFrame:
    """Return column count mismatches between files and their layout, and between lines and their file."""
    file_mismatches_df = files_df.where(
        "layout IS NOT NULL AND size(layout) <> width"
    ).selectExpr(
        "upload_id",
        "1L AS line_no",
        f"'{COLUMN_COUNT}' AS code",
        "size(layout) AS n_expected",
        "width AS n_found",
    )
    line_mismatches_df = ragged_lines_df.selectExpr(
        "upload_id",
        "line_no",
        f"'{RAGGED_LINE}' AS code",
        "width AS n_expected",
        "n_cells AS n_found",
    )
    return file_mismatches_df.unionByName(line_mismatches_df)


def with_row_counts(files_df: DataFrame, ragged_lines_df: DataFrame) -> DataFrame:
    """Add the ragged line count ``n_ragged`` and data row count ``n_rows``. Both are null if the file was not read."""
    ragged_counts_df = ragged_lines_df.groupBy("upload_id").agg(
        F.count("*").alias("n_ragged")
    )
    return (
        files_df.join(ragged_counts_df, "upload_id", "left")
        .withColumn("n_ragged", F.expr("IF(readable, coalesce(n_ragged, 0), NULL)"))
        .withColumn("n_rows", F.expr("n_lines - n_ragged"))
    )


def count_structure_errors(files_df: DataFrame) -> DataFrame:
    """Count structural errors in ``with_row_counts`` output as ``n``, by ``upload_id``, ``code`` and ``column_name``.

    A file that was not read has exactly one error. If the optional ``bad_settings`` column is true, that error is
    ``BAD_SETTINGS``.
    """
    bad_settings = (
        F.col("bad_settings") if "bad_settings" in files_df.columns else F.lit(False)
    )

    def build_error(
        code: Column | str, count: Column | int, column_name: Column | None = None
    ) -> Column:
        name = F.lit(column_name).cast("string").alias("column_name")
        return F.struct(
            F.lit(code).alias("code"), name, F.lit(count).cast("bigint").alias("n")
        )

    missing_names = F.coalesce(_missing_slots(files_df, "layout")["name"], F.array())
    readable_file_errors = F.concat(
        F.array(
            build_error(WRONG_ENCODING, has_wrong_encoding()),
            build_error(RAGGED_LINE, F.col("n_ragged")),
            build_error(KEY_NOT_SENT, F.size(_missing_slots(files_df, "key_columns"))),
        ),
        F.transform(missing_names, lambda name: build_error(MISSING_COLUMN, 1, name)),
    )
    errors = (
        F.when(bad_settings, F.array(build_error(BAD_SETTINGS, 1)))
        .when(F.isnull("kind"), F.array(build_error(BAD_EXTENSION, 1)))
        .when(F.col("readable"), readable_file_errors)
        .otherwise(F.array(build_error(UNREADABLE, 1)))
    )
    return (
        files_df.select("upload_id", F.inline(errors))
        .where("n > 0")
        .groupBy("upload_id", "code", "column_name")
        .agg(F.sum("n").alias("n"))
    )


def build_structure_hints(files_df: DataFrame) -> DataFrame:
    """Return one ``note`` per structural error in ``with_row_counts`` output, telling the sender how to fix it."""

    def format_missing_columns(slots_col: str) -> Column:
        return F.array_join(_missing_slots(files_df, slots_col)["name"], ", ")

    def build_hint(condition: Column, template: str, *args: Column | str) -> Column:
        return F.when(condition, F.format_string(template, *args))

    has_bad_settings = (
        F.isnotnull("bad_settings")
        if "bad_settings" in files_df.columns
        else F.lit(False)
    )
    file_ext = extension(F.col("stored_name"))
    missing_cols = format_missing_columns("layout")
    missing_keys = format_missing_columns("key_columns")
    hints = F.array(
        build_hint(
            F.isnull("kind") & ~has_bad_settings,
            "The extension is '%s'. Send a csv or xlsx file.",
            file_ext,
        ),
        build_hint(
            F.expr("kind IS NOT NULL AND NOT readable"),
            "The %s file is empty or damaged. Send it again.",
            file_ext,
        ),
        build_hint(
            has_wrong_encoding(),
            "The file is encoded as %s. Save it as %s.",
            "encoding",
            "declared_encoding",
        ),
        build_hint(
            F.expr("n_ragged > 0"),
            "Lines that do not have the first line's %s cells: %s.",
            "width",
            "n_ragged",
        ),
        build_hint(
            F.col("readable") & (missing_cols != ""),
            "Add these columns: %s.",
            missing_cols,
        ),
        build_hint(
            F.col("readable") & (missing_keys != ""),
            "The key was not checked, because it lacks: %s.",
            missing_keys,
        ),
    )
    return files_df.select("upload_id", F.explode(hints).alias("note")).dropna()


def first_catalog_error() -> Column:
    """Return the code of the first catalog layout check a file fails, or null. Expects ``with_row_counts`` output."""
    return (
        F.when(F.isnull("layout_id"), NO_LAYOUT)
        .when(~has_expected_extension(), BAD_EXTENSION)
        .when(F.expr("NOT readable"), UNREADABLE)
        .when(has_wrong_encoding(), WRONG_ENCODING)
        .when(F.expr("width <> size(layout) OR n_ragged > 0"), COLUMN_COUNT)
        .when(F.expr("size(array_except(layout.name, header)) > 0"), MISSING_COLUMN)
        .when(F.expr("exists(key_columns, entry -> entry.slot IS NULL)"), KEY_NOT_SENT)
    )
