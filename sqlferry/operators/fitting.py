"""Validate rows against a target schema to prevent silent truncation or rounding on write."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    CharType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

from sqlferry.errors import SchemaMismatchError
from sqlferry.functions.json_text import (
    FLOATING_TYPES,
    NESTED_TYPES,
    has_non_finite,
    to_json_text,
)
from sqlferry.functions.logic import Check
from sqlferry.functions.names import column, find_field, quote_identifier

INVALID_ROW_MESSAGE = "A row does not fit the target: "

# Field metadata keys for database-specific constraints: length in UTF-16 code units, no NaN or infinity, no U+0000.
UTF16_LENGTH = "utf16_length"
FINITE_ONLY = "finite_only"
NO_NUL = "no_nul"

_BOUNDED_STRING_TYPES = (VarcharType, CharType)
_STRING_TYPES = (StringType, *_BOUNDED_STRING_TYPES)
_TIMESTAMPS = (TimestampType, TimestampNTZType)


def match_columns(
    source_schema: StructType, target_schema: StructType
) -> list[tuple[StructField, StructField]]:
    """Pair each input column with its target column, in target column order.

    Names are matched exactly first, then case-insensitively. An unmatched input column is an error, because its
    values would be lost.
    """
    if not source_schema.fields:
        raise SchemaMismatchError("The input has no columns")
    source_by_target = {}
    for field in source_schema:
        name = find_field(target_schema, field.name).name
        if name in source_by_target:
            raise SchemaMismatchError(f"The input has two columns for {name!r}")
        source_by_target[name] = field
    return [
        (source_by_target[field.name], field)
        for field in target_schema
        if field.name in source_by_target
    ]


def _same_type(left: DataType, right: DataType) -> bool:
    return left.simpleString() == right.simpleString()


def _converted(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Cast ``value`` to the target type, returning null if the value cannot be converted."""
    if _same_type(source_type, target_type):
        return value
    if isinstance(source_type, NESTED_TYPES):
        if not isinstance(target_type, _STRING_TYPES):
            raise SchemaMismatchError(
                f"Cannot store {source_type.simpleString()} as {target_type.simpleString()}"
            )
        return F.when(
            ~has_non_finite(value, source_type), to_json_text(value, source_type)
        )
    if isinstance(source_type, BinaryType) and isinstance(target_type, _STRING_TYPES):
        return F.try_validate_utf8(value)
    return value.try_cast(
        "string" if isinstance(target_type, _STRING_TYPES) else target_type
    )


def _loses_precision(
    value: Column, source_type: DataType, target_type: DataType
) -> Column | None:
    """Return whether the cast drops digits or the time of day, or ``None`` for type pairs where it never does."""
    if isinstance(source_type, StringType) and isinstance(target_type, DecimalType):
        max_scale_type = DecimalType(38, 38 - target_type.precision + target_type.scale)
        return value.try_cast(target_type) != value.try_cast(max_scale_type)
    if isinstance(source_type, StringType) and isinstance(target_type, DateType):
        return _loses_precision(
            value.try_cast("timestamp_ntz"), TimestampNTZType(), target_type
        )
    is_numeric_cast = isinstance(source_type, NumericType) and isinstance(
        target_type, (NumericType, BooleanType)
    )
    if is_numeric_cast or (
        isinstance(source_type, _TIMESTAMPS) and isinstance(target_type, DateType)
    ):
        fails_round_trip = (
            ~value.try_cast(target_type).try_cast(source_type).eqNullSafe(value)
        )
        # The double 2^63 is clamped to the maximum 64-bit integer, which round-trips to the same double.
        may_clamp = isinstance(source_type, FLOATING_TYPES) and isinstance(
            target_type, LongType
        )
        return fails_round_trip | (value >= 2.0**63) if may_clamp else fails_round_trip
    return None


def _column_checks(
    source_field: StructField, target_field: StructField
) -> Iterator[Check]:
    value = column(source_field.name)
    name = source_field.name
    if not target_field.nullable:
        yield f"null_{name}", value.isNull()
    converted = _converted(value, source_field.dataType, target_field.dataType)
    if not _same_type(source_field.dataType, target_field.dataType):
        violation = "type"
        if isinstance(source_field.dataType, NumericType) and isinstance(
            target_field.dataType, NumericType
        ):
            violation = (
                "precision"
                if isinstance(target_field.dataType, DecimalType)
                else "range"
            )
        yield f"{name}_{violation}", value.isNotNull() & converted.isNull()
        is_lossy = _loses_precision(value, source_field.dataType, target_field.dataType)
        if is_lossy is not None:
            yield f"{name}_precision", is_lossy
    if isinstance(target_field.dataType, FLOATING_TYPES) and target_field.metadata.get(
        FINITE_ONLY
    ):
        yield f"{name}_range", has_non_finite(converted, target_field.dataType)
    if isinstance(target_field.dataType, _STRING_TYPES) and target_field.metadata.get(
        NO_NUL
    ):
        yield f"{name}_character", converted.contains("\0")
    if isinstance(target_field.dataType, _BOUNDED_STRING_TYPES):
        length = (
            utf16_length(converted)
            if target_field.metadata.get(UTF16_LENGTH)
            else F.length(converted)
        )
        yield f"{name}_length", length > target_field.dataType.length


def utf16_length(text: Column) -> Column:
    """Return the string length in UTF-16 code units, for databases that count a character above U+FFFF twice."""
    return (F.octet_length(F.encode(text, "UTF-16BE")) / 2).cast("int")


def schema_violation_checks(
    source_schema: StructType, target_schema: StructType
) -> list[Check]:
    """Build a check for each way a row can violate the target schema, in target column order.

    The labels are ``null_<column>``, ``<column>_type``, ``<column>_range``, ``<column>_precision``,
    ``<column>_character`` and ``<column>_length``.
    """
    return [
        check
        for pair in match_columns(source_schema, target_schema)
        for check in _column_checks(*pair)
    ]


def conform_to_schema(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Conform ``df`` to the target's column names, order and types. A row that violates the schema fails the job."""
    pairs = match_columns(df.schema, target_schema)
    return df.select([_conform_column(*pair) for pair in pairs]).toDF(
        *[target_field.name for _, target_field in pairs]
    )


def _conform_column(
    source_field: StructField, target_field: StructField
) -> Column | str:
    has_constraints = (
        not target_field.nullable
        or target_field.metadata.get(FINITE_ONLY)
        or target_field.metadata.get(NO_NUL)
    )
    if not has_constraints and _same_type(source_field.dataType, target_field.dataType):
        return quote_identifier(source_field.name)
    value = _converted(
        column(source_field.name), source_field.dataType, target_field.dataType
    )
    for label, condition in reversed(list(_column_checks(source_field, target_field))):
        value = F.when(
            condition, F.raise_error(F.lit(INVALID_ROW_MESSAGE + label))
        ).otherwise(value)
    return value
