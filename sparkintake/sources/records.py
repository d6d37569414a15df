"""Assemble numbered lines into multiline CSV records without processing a whole file in a single task.

Parsing is modeled as a two-state machine: at each line boundary, a quoted cell is either open or closed. Each line is
a transition that preserves, toggles or sets the state. The state at any line is therefore the last value set, toggled
once for each toggling line since, which window functions can compute. The scan runs in two passes: first within slices
of lines, then across slices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sparkintake.functions.text import QUOTED_CELL, QUOTED_TEXT, SEPARATOR, split_cells
from sparkintake.operators.skew import with_running_total, slice_id
from sparkintake.storage import materialize

_LINES_PER_RANGE = 10_000

_UNCLOSED_CELL = rf'"{QUOTED_TEXT}\z'
_CELLS_THEN_UNCLOSED = rf"(?:(?!{_UNCLOSED_CELL})(?>{QUOTED_CELL}|[^{SEPARATOR}]*+){SEPARATOR})*+{_UNCLOSED_CELL}"

_ONLY_DOUBLED_QUOTES = rf"^{QUOTED_TEXT}\z"
_STARTS_MULTILINE_RECORD = rf"^{_CELLS_THEN_UNCLOSED}"
_CLOSING_QUOTE_PATTERN = rf'^{QUOTED_TEXT}"(?:{SEPARATOR}|\z)'
_CLOSE_AND_REOPEN_QUOTE_PATTERN = rf'^{QUOTED_TEXT}"{SEPARATOR}{_CELLS_THEN_UNCLOSED}'


def assemble_records(lines_df: DataFrame) -> DataFrame:
    """Group lines (``upload_id``, ``line_no``, ``text``) into ``record_no``, ``first_line``, ``last_line`` and ``cells``.

    Line breaks inside a cell are normalized to LF. A quote that does not enclose a complete cell does not merge lines.
    """
    lines_df = lines_df.select("upload_id", "line_no", "text")
    continuations_df = materialize(
        _find_continuation_lines(lines_df), "continued"
    ).withColumn("continues", F.lit(True))
    flagged_df = lines_df.join(continuations_df, ["upload_id", "line_no"], "left")
    return (
        with_running_total(
            flagged_df, ["upload_id"], "line_no", F.expr("int(continues IS NULL)")
        )
        .groupBy("upload_id", F.col("running").alias("record_no"))
        .agg(
            F.min("line_no").alias("first_line"),
            F.max("line_no").alias("last_line"),
            F.array_join(
                F.sort_array(F.collect_list(F.struct("line_no", "text")))["text"], "\n"
            ).alias("text"),
        )
        .withColumn("cells", split_cells(F.col("text")))
        .drop("text")
    )


def _find_continuation_lines(lines_df: DataFrame) -> DataFrame:
    """Return the lines that start inside a quoted cell."""
    text = F.col("text")
    # Skip lines whose quotes are all escaped (doubled), since they cannot open or close a cell.
    transitions_df = lines_df.where(
        text.contains('"') & ~text.rlike(_ONLY_DOUBLED_QUOTES)
    ).select(
        "upload_id",
        "line_no",
        slice_id(lines_df.sparkSession).alias("slice"),
        text.rlike(_CLOSING_QUOTE_PATTERN).alias("closes"),
        text.rlike(_STARTS_MULTILINE_RECORD).alias("if_shut"),
        F.when(
            text.rlike(_CLOSING_QUOTE_PATTERN),
            text.rlike(_CLOSE_AND_REOPEN_QUOTE_PATTERN),
        )
        .otherwise(text.rlike(_STARTS_MULTILINE_RECORD))
        .alias("if_open"),
    )
    slice_window = Window.partitionBy("upload_id", "slice").orderBy("line_no")
    transitions_df = materialize(
        _compose_state_transitions(transitions_df, slice_window), "quote-marks"
    )

    file_window = Window.partitionBy("upload_id").orderBy("slice")
    slice_ends_df = transitions_df.groupBy("upload_id", "slice").agg(
        F.expr("max(struct(line_no, if_shut, if_open)) AS last")
    )
    slice_starts_df = _compose_state_transitions(
        slice_ends_df.select("upload_id", "slice", "last.*"), file_window
    ).select(
        "upload_id",
        "slice",
        F.lag("if_shut", 1, False).over(file_window).alias("starts_open"),
        F.lag("line_no").over(file_window).alias("mark_before"),
    )

    is_open_after = F.expr("IF(starts_open, if_open, if_shut)")
    return (
        transitions_df.join(slice_starts_df, ["upload_id", "slice"])
        .withColumns(
            {
                "open_before": F.coalesce(
                    F.lag(is_open_after).over(slice_window), "starts_open"
                ),
                "opened_at": F.coalesce(
                    F.lag("line_no").over(slice_window), "mark_before"
                ),
            }
        )
        .where("open_before AND closes")
        .selectExpr(
            "*",
            f"explode(sequence(opened_at + 1, line_no, {_LINES_PER_RANGE})) AS first",
        )
        .selectExpr(
            "upload_id",
            f"explode(sequence(first, least(first + {_LINES_PER_RANGE - 1}, line_no))) AS line_no",
        )
    )


def _compose_state_transitions(
    transitions_df: DataFrame, window: WindowSpec
) -> DataFrame:
    """Replace each row's next states, ``if_shut`` and ``if_open``, with the cumulative result up to that row."""
    parity_df = transitions_df.withColumn(
        "flipped", F.count_if(F.expr("if_shut AND NOT if_open")).over(window) % 2 == 1
    )
    last_set = F.last(
        F.expr("IF(if_shut = if_open, if_shut <> flipped, NULL)"), ignorenulls=True
    ).over(window)

    def compute_end_state(initial_state: bool) -> Column:
        return F.coalesce("last_set", F.lit(initial_state)) != F.col("flipped")

    return (
        parity_df.withColumn("last_set", last_set)
        .withColumns(
            {"if_shut": compute_end_state(False), "if_open": compute_end_state(True)}
        )
        .drop("flipped", "last_set")
    )
