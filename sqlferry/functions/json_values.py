"""Type inspection and strict casting for parsed JSON stored in Spark's ``variant`` type.

Unlike a plain cast, these expressions never coerce between JSON types: the string ``"12"`` is not an integer, and
neither is ``12.0``.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    MapType,
    StringType,
    StructType,
    TimestampNTZType,
)

from sqlferry.functions import text_cells
from sqlferry.functions.json_text import FLOATING_TYPES

# Maps the Spark types of parsed JSON values to JSON type names.
_JSON_TYPES = {
    "BIGINT": "number",
    "DECIMAL": "number",
    "DOUBLE": "number",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "OBJECT": "object",
    "ARRAY": "array",
}
_TYPE_PREFIX_LENGTH = 4

_BASE64_PATTERN = "[A-Za-z0-9+/]*={0,2}"

MEMBERS_TYPE = "map<string,variant>"


def get_json_type(value: Column) -> Column:
    """Return the JSON type name: ``string``, ``number``, ``boolean``, ``null``, ``object`` or ``array``."""
    pairs = chain.from_iterable(
        (name[:_TYPE_PREFIX_LENGTH], json_type)
        for name, json_type in _JSON_TYPES.items()
    )
    type_map = F.expr(f"map({', '.join(map(repr, pairs))})")
    return type_map[F.substring(F.schema_of_variant(value), 1, _TYPE_PREFIX_LENGTH)]


def is_integer(value: Column) -> Column:
    """Return whether the value is a number that fits in 64 bits and has no fraction or exponent."""
    return F.schema_of_variant(value) == "BIGINT"


def members(value: Column) -> Column:
    """Return a JSON object's members as a map with the original keys, or null for any other JSON type."""
    return value.try_cast(MEMBERS_TYPE)


def escape_pointer_token(key: Column) -> Column:
    """Escape an object key for use in a JSON Pointer (RFC 6901)."""
    return F.replace(F.replace(key, F.lit("~"), F.lit("~0")), F.lit("/"), F.lit("~1"))


def cast_variant(
    value: Column, data_type: DataType, coerce_to_string: bool = False
) -> Column:
    """Cast a variant to ``data_type``, returning null if its JSON type differs or the value does not fit exactly.

    Structs are read from objects, with each field cast independently. An array is null if any element fails to cast.
    Decimals, dates, timestamps and binary values are parsed from strings. With ``coerce_to_string``, non-string values
    in a string column are serialized as JSON instead of becoming null.
    """
    if isinstance(data_type, StructType):
        member_map = members(value)
        fields = [
            cast_variant(member_map[f.name], f.dataType, coerce_to_string).alias(f.name)
            for f in data_type
        ]
        return F.when(member_map.isNotNull(), F.struct(*fields))
    if isinstance(data_type, MapType):
        return F.transform_values(
            members(value),
            lambda _, v: cast_variant(v, data_type.valueType, coerce_to_string),
        )
    if isinstance(data_type, ArrayType):
        return _cast_array(value, data_type.elementType, coerce_to_string)
    if isinstance(data_type, IntegralType):
        return F.when(is_integer(value), value.try_cast(data_type))
    if isinstance(data_type, FLOATING_TYPES):
        return F.when(get_json_type(value) == "number", value.try_cast(data_type))
    if isinstance(data_type, BooleanType):
        return F.when(
            F.schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean")
        )
    if isinstance(data_type, StringType) and coerce_to_string:
        return value.try_cast("string")
    return _cast_string(
        F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string")),
        data_type,
    )


def _cast_array(
    value: Column, element_type: DataType, coerce_to_string: bool
) -> Column:
    items = value.try_cast("array<variant>")
    converted = F.transform(
        items, lambda item: cast_variant(item, element_type, coerce_to_string)
    )
    non_null_count = F.size(F.filter(items, lambda item: ~F.is_variant_null(item)))
    # Bind the converted array once so the expression does not double in size with each level of nesting.
    return F.get(
        F.filter(
            F.array(converted),
            lambda array: F.size(F.array_compact(array)) == non_null_count,
        ),
        0,
    )


def _cast_string(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, DecimalType):
        integer_pattern = (
            rf"-?[0-9]{{1,{max(data_type.precision - data_type.scale, 1)}}}"
        )
        fraction_pattern = (
            rf"(?:\.[0-9]{{1,{data_type.scale}}})?" if data_type.scale else ""
        )
        return F.when(
            text_cells.is_full_match(text, integer_pattern + fraction_pattern),
            text.try_cast(data_type),
        )
    if isinstance(data_type, DateType):
        return text_cells.to_date(text)
    if isinstance(data_type, TimestampNTZType):
        return text_cells.to_datetime(text)
    if isinstance(data_type, BinaryType):
        return F.when(
            text_cells.is_full_match(text, _BASE64_PATTERN),
            F.try_to_binary(text, F.lit("base64")),
        )
    raise ValueError(f"JSON cannot be decoded as {data_type.simpleString()}")
