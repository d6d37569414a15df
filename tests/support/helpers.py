from __future__ import annotations

import io
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from sparkintake.sources.tables import SCHEMAS

_PRIMITIVE_TYPES = {str, int, type(None)}
_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
}


def create_arrow_table(rows: Iterable[tuple | dict], schema: str) -> pa.Table:
    fields = {
        name: _ARROW_TYPES[dtype]
        for name, dtype in (column.split() for column in schema.split(", "))
    }
    records = [row if isinstance(row, dict) else dict(zip(fields, row)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(fields))


def create_df(
    spark: SparkSession, rows: Iterable[tuple | dict], schema: str
) -> DataFrame:
    """Create a small DataFrame. Columns omitted from a row are null."""
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def write_export(folder: Path, **tables: Iterable[tuple | dict]) -> str:
    """Write all intake tables to a folder as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def parametrize_query(
    query: Callable[[SparkSession, str], DataFrame],
) -> pytest.MarkDecorator:
    """Parametrize the ``result`` fixture with the output of an end-to-end query on each ``export``."""
    return pytest.mark.parametrize("result", [query], indirect=True)


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def query_export(export: str, query: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for path in Path(export).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(query).fetchall()


def assert_same_rows(
    result: DataFrame | pa.Table | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, ignoring order."""

    def normalize(value):
        if isinstance(value, (list, tuple)):
            return tuple(map(normalize, value))
        return float(f"{value:.12g}") if isinstance(value, float) else value

    def count_rows(rows: Iterable[tuple]) -> Counter:
        return Counter(
            (
                tuple(row)
                if _PRIMITIVE_TYPES.issuperset(map(type, row))
                else normalize(row)
            )
            for row in rows
        )

    actual_counts = count_rows(
        collect_rows(result) if isinstance(result, (DataFrame, pa.Table)) else result
    )
    expected_counts = count_rows(expected)
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    if unexpected or missing:
        raise AssertionError(
            f"{len(unexpected)} surplus: {unexpected[:4]}\n{len(missing)} missing: {missing[:4]}"
        )


def plan_of(result: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        result.explain(mode)
    return buffer.getvalue()


@contextmanager
def saved_frames() -> Iterator[list[DataFrame]]:
    """Capture the DataFrames written as Parquet inside the ``with`` block."""
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        written_dfs.append(writer._df)
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", capture_and_write)
        yield written_dfs


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
