"""Look up a row's cell values by slot (the column's index in the feed layout).

Operators take *feed rows*: ``upload_id``, ``line_no``, ``client``, ``file_type`` and the cells, in one of two formats.
Pre-split rows have one string column per slot, starting at ``_c0``. Rows read from files have ``cells``, an array in
the file's column order. These may also have ``positions``, which maps each slot present in the file to its index in
``cells``, and is null when slots and indexes are identical. This lets files with different headers share one scan.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkintake.functions.text import quote_identifier


def slot_name(slot: int) -> str:
    return f"_c{slot}"


def slot_label(slot: Column) -> Column:
    return F.concat(F.lit("_c"), slot.cast("string"))


@dataclass(frozen=True)
class SlotAccess:
    """Accessor for slots in ``cells``, resolved through ``positions`` if the DataFrame has that column."""

    mapped: bool

    @classmethod
    def of(cls, df: DataFrame) -> SlotAccess:
        return cls("positions" in df.columns)

    @property
    def columns(self) -> list[str]:
        return ["cells", "positions"] if self.mapped else ["cells"]

    def place(self, slot: Column) -> Column:
        return (
            F.when(F.isnull("positions"), slot).otherwise(F.col("positions")[slot])
            if self.mapped
            else slot
        )

    def is_sent(self, slot: Column, width: Column) -> Column:
        return F.coalesce(self.place(slot) < width, F.lit(False))

    def sends_all(self, slots_col: str, width: Column) -> Column:
        """Return whether every slot in the array column ``slots_col`` is present in the file."""
        within_width = F.coalesce(
            F.array_max(slots_col) < width, F.size(slots_col) == 0
        )
        if not self.mapped:
            return within_width
        in_header = F.size(F.array_except(slots_col, F.map_keys("positions"))) == 0
        return F.when(F.isnull("positions"), within_width).otherwise(in_header)

    def cell(self, slot: Column) -> Column:
        """Return the row's value for a slot, or null if the slot is missing from the file."""
        return F.get("cells", self.place(slot))


def _count_slot_columns(df: DataFrame) -> int:
    columns = set(df.columns)
    return next(slot for slot in count() if slot_name(slot) not in columns)


def cell_count(df: DataFrame) -> Column:
    """Return the number of cells per row, for a DataFrame of files or of feed rows in either format."""
    if "width" in df.columns:
        return F.col("width")
    return F.size("cells") if "cells" in df.columns else F.lit(_count_slot_columns(df))


def with_slot_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Copy ``columns``, in order, to slot columns starting at ``_c0``. The original columns are kept."""
    return df.selectExpr(
        "*",
        *(
            f"{quote_identifier(name)} AS {slot_name(slot)}"
            for slot, name in enumerate(columns)
        ),
    )


def with_cells(
    df: DataFrame, required_slots: Collection[int] | None = None
) -> DataFrame:
    """Add the ``cells`` array if absent. Slots outside ``required_slots`` are null, so their columns can be pruned."""
    if "cells" in df.columns:
        return df
    cell_exprs = (
        slot_name(slot) if required_slots is None or slot in required_slots else "NULL"
        for slot in range(_count_slot_columns(df))
    )
    return df.withColumn(
        "cells", F.expr(f"CAST(array({', '.join(cell_exprs)}) AS ARRAY<STRING>)")
    )


def slot_columns_sql(df: DataFrame, slots: Collection[int]) -> list[str]:
    """Return SQL that selects one ``_cN`` column per slot from feed rows in either format. Missing slots are null."""
    if "positions" in df.columns:
        exprs = [
            f"get(cells, IF(positions IS NULL, {slot}, positions[{slot}]))"
            for slot in slots
        ]
    elif "cells" in df.columns:
        exprs = [f"get(cells, {slot})" for slot in slots]
    else:
        width = _count_slot_columns(df)
        exprs = [
            slot_name(slot) if slot < width else "CAST(NULL AS STRING)"
            for slot in slots
        ]
    return [f"{expr} AS {slot_name(slot)}" for expr, slot in zip(exprs, slots)]
