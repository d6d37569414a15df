"""Prepare rows for loading: column naming, type casting, audit columns and mandatory-column validation."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from sparkintake.catalog.model import FEED_FIELDS, Feed, broadcast_table
from sparkintake.functions import values
from sparkintake.functions.text import quote_identifier
from sparkintake.operators.slots import SlotAccess, with_cells
from sparkintake.operators.transform import Branch
from sparkintake.run import Run
from sparkintake.vocabulary import FEED_KEY

_MANDATORY_COLUMN_FIELDS = {
    **FEED_FIELDS,
    "demands": pa.list_(pa.struct({"column_name": pa.string(), "place": pa.int32()})),
}


def blank_to_null(rows: DataFrame) -> DataFrame:
    """Replace '' with null in every string column. Whitespace and the literal 'NULL' are left unchanged."""

    def build_select_expr(name: str, is_string: bool) -> str:
        return f"nullif({name}, '') AS {name}" if is_string else name

    return rows.selectExpr(
        *(
            build_select_expr(
                quote_identifier(f.name), isinstance(f.dataType, StringType)
            )
            for f in rows.schema
        )
    )


def with_load_time(rows: DataFrame, run: Run) -> DataFrame:
    return rows.withColumn("loaded_at", values.timestamp_ntz_literal(run.local_time))


def with_audit_columns(rows: DataFrame, run: Run) -> DataFrame:
    """Prepare rows for storage: replace '' with null and put ``source_file`` and the run's ``loaded_at`` last."""
    data_columns = [
        quote_identifier(name) for name in rows.columns if name != "source_file"
    ]
    return with_load_time(
        blank_to_null(rows.selectExpr(*data_columns, "source_file")), run
    )


def cast_billing_rows(
    rows: DataFrame, run: Run, extra_text_columns: Sequence[str] = ()
) -> DataFrame:
    """Cast billing rows to the final table's schema, preceded by ``upload_id`` and ``line_no``.

    ``rows`` must already be joined to their uploads. Blank or unparseable values become null.
    ``extra_text_columns`` lists additional columns to keep as strings.
    """
    return with_load_time(
        rows.select(*_typed_billing_columns(), *map(_text, extra_text_columns)), run
    )


def _text(name: str) -> Column:
    return F.expr(f"nullif({name}, '') AS {name}")


@cache
def _typed_billing_columns() -> tuple[Column, ...]:
    issue_date = F.col("issue_date")
    has_full_year = F.length(issue_date) == len("dd/MM/yyyy")
    return (
        *map(F.col, ("upload_id", "line_no", "client")),
        _text("invoice_no"),
        values.integer_value(F.col("item_no")).alias("item_no"),
        F.when(has_full_year, values.date_value(issue_date)).alias("issue_date"),
        *map(_text, ("customer_name", "tax_id", "person_type", "product_code")),
        values.integer_value(F.col("quantity")).alias("quantity"),
        values.decimal_value(F.col("amount")).alias("amount"),
        F.col("stored_name").alias("source_file"),
    )


def to_json_records(rows: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Serialize the layout slots present in each row to a JSON ``record``, keyed by the feed's column names.

    Column names differ between feeds, so this is how they are preserved when all feeds share one table.
    """
    slots = SlotAccess.of(rows)
    records = [
        {**feed.identity, "slot_by_name": _first_slot_by_name(feed)}
        for feed in feeds
        if feed.layout
    ]
    fields = {**FEED_FIELDS, "slot_by_name": pa.map_(pa.string(), pa.int32())}
    present_slots = F.map_filter(
        "slot_by_name", lambda _, slot: slots.is_sent(slot, F.size("cells"))
    )
    return (
        with_cells(rows)
        .join(broadcast_table(rows.sparkSession, records, fields), FEED_KEY)
        .select(
            "upload_id",
            "line_no",
            F.to_json(
                F.transform_values(present_slots, lambda _, slot: slots.cell(slot))
            ),
        )
        .toDF("upload_id", "line_no", "record")
    )


def _first_slot_by_name(feed: Feed) -> dict[str, int]:
    slot_by_name = {}
    for slot, name in sorted(feed.layout.items()):
        slot_by_name.setdefault(name, slot)
    return slot_by_name


def check_mandatory(
    uploads: DataFrame, transformed: DataFrame, branches: Sequence[Branch]
) -> DataFrame:
    """Return the ``transformed`` row count (``n_rows``) and ``faults`` for each upload of the branches' feeds.

    Each fault is a mandatory ``column_name`` that is missing from the transform's output (``is_absent``) or is blank
    in ``n_null`` rows.
    """
    feed_outputs = [
        (feed, branch.transform.columns) for branch in branches for feed in branch.feeds
    ]
    checked_columns = sorted(
        {
            name
            for feed, output_columns in feed_outputs
            for name in feed.mandatory
            if name in output_columns
        }
    )
    index_by_name = {name: index for index, name in enumerate(checked_columns)}
    requirements = [
        {
            **feed.identity,
            "demands": [
                (name, index_by_name[name] if name in output_columns else None)
                for name in feed.mandatory
            ],
        }
        for feed, output_columns in feed_outputs
    ]
    blank_counts_sql = ", ".join(
        f"count_if({_is_blank_sql(transformed, name)})" for name in checked_columns
    )
    counts = transformed.groupBy("upload_id").agg(
        F.count("*").alias("n_rows"),
        F.expr(f"CAST(array({blank_counts_sql}) AS ARRAY<BIGINT>) AS blanks"),
    )
    check_result_sql = "(d.column_name, d.place IS NULL AS is_absent, coalesce(get(blanks, d.place), 0) AS n_null)"
    return (
        uploads.select("upload_id", *FEED_KEY)
        .join(
            broadcast_table(
                uploads.sparkSession, requirements, _MANDATORY_COLUMN_FIELDS
            ),
            FEED_KEY,
        )
        .join(counts, "upload_id", "left")
        .selectExpr(
            "upload_id",
            "coalesce(n_rows, 0) AS n_rows",
            f"filter(transform(demands, d -> {check_result_sql}), fault -> fault.is_absent OR fault.n_null > 0) AS faults",
        )
    )


def _is_blank_sql(rows: DataFrame, name: str) -> str:
    is_string = dict(rows.dtypes).get(name, "string") == "string"
    return (
        f"coalesce(string({quote_identifier(name)}), '') = ''"
        if is_string
        else f"{quote_identifier(name)} IS NULL"
    )
