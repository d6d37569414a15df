"""Helpers for merging schemas and losslessly casting DataFrames to a target schema."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    NullType,
    NumericType,
    ShortType,
    StringType,
    StructField,
    StructType,
)

from sparkintake.functions.text import quote_identifier

# Maximum number of decimal digits for each integer type.
_INTEGER_PRECISION = {ByteType(): 3, ShortType(): 5, IntegerType(): 10, LongType(): 19}
_MAX_DECIMAL_PRECISION = 38


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.range(0).select(
        *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    )


def conform_to_schema(df: DataFrame, schema: StructType | None) -> DataFrame:
    """Cast ``df`` to ``schema``, matching column names case-insensitively and keeping extra columns at the end.

    Missing columns are filled with null. A lossy cast, such as 12.75 to an integer, raises an error.
    """
    if schema is None or schema.simpleString() == df.schema.simpleString():
        return df
    source_fields = {field.name.lower(): field for field in df.schema}
    columns = [
        _lossless_cast(
            source_fields.pop(field.name.lower(), None), field.dataType
        ).alias(field.name)
        for field in schema
    ]
    return df.select(
        *columns, *(quote_identifier(field.name) for field in source_fields.values())
    )


def merge_schemas(
    fixed_schemas: Iterable[StructType | None], new_schemas: Iterable[StructType]
) -> StructType:
    """Return the columns of ``fixed_schemas``, then any others in ``new_schemas``, widened to a common type."""
    canonical_names = {}
    column_types = defaultdict(set)
    for field in (field for schema in fixed_schemas for field in schema or ()):
        column_types.setdefault(
            canonical_names.setdefault(field.name.lower(), field.name), {field.dataType}
        )
    fixed_names = set(canonical_names)
    for field in (
        field
        for schema in new_schemas
        for field in schema
        if field.name.lower() not in fixed_names
    ):
        column_types[canonical_names.setdefault(field.name.lower(), field.name)] |= {
            field.dataType
        } - {NullType()}
    return StructType(
        [StructField(name, _common_type(types)) for name, types in column_types.items()]
    )


def _common_type(types: Collection[DataType]) -> DataType:
    """Return a lossless common type, widening integers and decimals where possible and falling back to string."""
    if len(types) == 1 or types and all(dtype in _INTEGER_PRECISION for dtype in types):
        return max(types, key=_INTEGER_PRECISION.get)
    decimals = [
        DecimalType(_INTEGER_PRECISION[dtype]) if dtype in _INTEGER_PRECISION else dtype
        for dtype in types
    ]
    if decimals and all(isinstance(dtype, DecimalType) for dtype in decimals):
        int_digits = max(dtype.precision - dtype.scale for dtype in decimals)
        scale = max(dtype.scale for dtype in decimals)
        if int_digits + scale <= _MAX_DECIMAL_PRECISION:
            return DecimalType(int_digits + scale, scale)
    return StringType()


def _lossless_cast(field: StructField | None, target_type: DataType) -> Column:
    if field is None or field.dataType == NullType():
        return F.lit(None).cast(target_type)
    value = F.col(quote_identifier(field.name))
    if target_type in (field.dataType, StringType()):
        return value.cast(target_type)
    cast_value = value.try_cast(target_type)
    is_lossless = cast_value.try_cast(field.dataType).eqNullSafe(value)
    if field.dataType == StringType() and isinstance(target_type, NumericType):
        is_lossless |= cast_value.try_cast("decimal(38,18)") == value.try_cast(
            "decimal(38,18)"
        )
    error_message = F.lit(
        f"{target_type.simpleString()} cannot hold a value of the column {field.name}"
    )
    return F.when(is_lossless, cast_value).otherwise(F.raise_error(error_message))
