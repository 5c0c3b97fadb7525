"""Lossless round-trip JSON serialization for typed values.

By default, Spark drops null fields, truncates timestamps to milliseconds and writes decimals as numbers, which most
consumers parse as doubles. This module preserves nulls and microsecond precision and writes decimals as strings.
Binary values are base64-encoded.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    MapType,
    StructType,
)

from sqlferry.functions.logic import any_of

FLOATING_TYPES = (FloatType, DoubleType)
NESTED_TYPES = (StructType, ArrayType, MapType)

WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
READ_OPTIONS = {
    "mode": "FAILFAST",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "timeZone": "UTC",
}

DataTypeClasses = type[DataType] | tuple[type[DataType], ...]


def contains_type(data_type: DataType, leaf_types: DataTypeClasses) -> bool:
    """Return whether ``data_type`` contains any of ``leaf_types`` at any depth."""
    if isinstance(data_type, StructType):
        return any(contains_type(field.dataType, leaf_types) for field in data_type)
    if isinstance(data_type, ArrayType):
        return contains_type(data_type.elementType, leaf_types)
    if isinstance(data_type, MapType):
        return contains_type(data_type.valueType, leaf_types)
    return isinstance(data_type, leaf_types)


def map_leaves(
    value: Column,
    data_type: DataType,
    leaf_types: DataTypeClasses,
    func: Callable[[Column], Column],
) -> Column:
    """Recursively apply ``func`` to each leaf of ``value`` whose type matches ``leaf_types``."""
    if not contains_type(data_type, leaf_types):
        return value
    if isinstance(data_type, StructType):
        fields = [
            map_leaves(value[f.name], f.dataType, leaf_types, func).alias(f.name)
            for f in data_type
        ]
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(data_type, ArrayType):
        return F.transform(
            value,
            lambda item: map_leaves(item, data_type.elementType, leaf_types, func),
        )
    if isinstance(data_type, MapType):
        return F.transform_values(
            value,
            lambda _, item: map_leaves(item, data_type.valueType, leaf_types, func),
        )
    return func(value)


def has_non_finite(value: Column, data_type: DataType) -> Column:
    """Recursively check ``value`` for NaN or infinity, which JSON cannot represent. The result is never null."""
    if not contains_type(data_type, FLOATING_TYPES):
        return F.lit(False)
    if isinstance(data_type, StructType):
        fields = [
            field
            for field in data_type
            if contains_type(field.dataType, FLOATING_TYPES)
        ]
        return any_of(
            has_non_finite(value[field.name], field.dataType) for field in fields
        )
    if isinstance(data_type, MapType):
        return has_non_finite(F.map_values(value), ArrayType(data_type.valueType))
    if isinstance(data_type, ArrayType):
        return value.isNotNull() & F.exists(
            value, lambda item: has_non_finite(item, data_type.elementType)
        )
    return F.isnan(value) | F.abs(value).eqNullSafe(float("inf"))


def decimals_as_text(value: Column, data_type: DataType) -> Column:
    """Cast every decimal in ``value`` to a string, without scientific notation."""
    return map_leaves(
        value, data_type, DecimalType, lambda decimal: decimal.try_cast("string")
    )


def to_json_text(value: Column, data_type: DataType) -> Column:
    """Serialize a struct, array or map to single-line JSON. Null input returns null, not the string ``null``."""
    return F.to_json(decimals_as_text(value, data_type), WRITE_OPTIONS)


def from_json_text(text: Column, data_type: DataType) -> Column:
    """Parse JSON written by :func:`to_json_text`. Input that does not match ``data_type`` fails the job."""
    return F.from_json(text, data_type, READ_OPTIONS)
