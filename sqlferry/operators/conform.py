"""Conform a DataFrame to a declared schema: field order, types, nesting, required fields and descriptions."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    NullType,
    NumericType,
    StringType,
    StructType,
    TimestampType,
)

from sqlferry.errors import SchemaMismatchError
from sqlferry.functions import text_cells
from sqlferry.functions.json_text import (
    FLOATING_TYPES,
    NESTED_TYPES,
    has_non_finite,
    to_json_text,
)
from sqlferry.functions.logic import Check, all_matching_labels
from sqlferry.functions.names import column, columns
from sqlferry.functions.times import format_utc_timestamp
from sqlferry.operators.frames import fail_where
from sqlferry.schema import (
    RECORD,
    REPEATED,
    REQUIRED,
    SCALAR_TYPES,
    DeclaredSchema,
    Field,
    declared_fields,
)

INVALID_FIELDS = "invalid_fields"
MISSING_FIELDS = "missing_fields"
ORIGINAL_ROW = "original_row"

_TEXT_PARSERS = {
    "BOOLEAN": text_cells.to_boolean,
    "INTEGER": text_cells.to_integer,
    "FLOAT": text_cells.to_float,
    "NUMERIC": lambda text: text_cells.to_decimal(text, SCALAR_TYPES["NUMERIC"]),
    "DATE": text_cells.to_date,
    "DATETIME": text_cells.to_datetime,
    "TIMESTAMP": text_cells.epoch_to_datetime,
}

_TypedColumn = tuple[Column, DataType]


def conform(
    df: DataFrame,
    schema: DeclaredSchema,
    strict: bool = False,
    keep_original: bool = False,
) -> DataFrame:
    """Convert ``df`` to exactly the declared fields, in one pass without a shuffle.

    Fields match by name at every depth, and an array maps to a record by position. Undeclared fields are dropped
    and missing ones are null. Strings are parsed strictly (see :mod:`~sqlferry.functions.text_cells`); those declared
    as BYTES, TIME or GEOGRAPHY are unchanged. TIMESTAMP input is in epoch seconds. A BOOLEAN is true only for
    ``true``, ``True`` or 1, and never null. Fractional values are truncated when cast to INTEGER.

    A value that is invalid or overflows becomes null and its path is listed in the added column ``invalid_fields``.
    ``missing_fields`` lists the required fields that are null. With ``strict``, either fails the job instead.
    ``keep_original`` adds the input row as the struct ``original_row``.
    """
    fields = declared_fields(schema)
    raw_row = (F.col(ORIGINAL_ROW), df.schema)
    mappings = list(zip(_members(*raw_row, fields), fields, strict=True))
    converted_df = df.select(F.struct(*columns(df.columns)).alias(ORIGINAL_ROW)).select(
        ORIGINAL_ROW,
        *[
            _convert(*source, field).alias(field.name, metadata=field.metadata)
            for source, field in mappings
        ],
    )
    invalid_checks = [
        check
        for source, field in mappings
        for check in _invalid_field_checks(*source, column(field.name), field)
    ]
    missing_checks = [
        check
        for field in fields
        for check in _missing_field_checks(column(field.name), field)
    ]
    result_df = converted_df.withColumns(
        {
            INVALID_FIELDS: all_matching_labels(invalid_checks),
            MISSING_FIELDS: all_matching_labels(missing_checks),
        }
    )
    result_df = result_df if keep_original else result_df.drop(ORIGINAL_ROW)
    if not strict:
        return result_df
    failed_fields = F.array_union(INVALID_FIELDS, MISSING_FIELDS)
    message = F.concat(
        F.lit("Invalid or missing values in "), F.array_join(failed_fields, ", ")
    )
    return fail_where(result_df, F.size(failed_fields) > 0, message).drop(
        INVALID_FIELDS, MISSING_FIELDS
    )


def format_epochs(
    df: DataFrame, outputs: Mapping[str, str], strict: bool = False
) -> DataFrame:
    """Format epoch seconds as ``YYYY-MM-DD HH:MM:SS.ffffff UTC``. ``outputs`` maps each new column to its source.

    A value that is not a valid timestamp in the years 1 to 9999 becomes null, or fails the job if ``strict`` is set.
    """
    formatted_cols = {}
    for name, source_col in outputs.items():
        seconds = column(source_col).try_cast("string")
        timestamp = text_cells.epoch_to_datetime(seconds)
        formatted_cols[name] = format_utc_timestamp(timestamp)
        if strict:
            message = F.concat(
                F.lit(f"Invalid epoch seconds in {source_col}: "), seconds
            )
            df = fail_where(df, seconds.isNotNull() & timestamp.isNull(), message)
    return df.withColumns(formatted_cols)


def _members(
    value: Column, data_type: DataType, fields: Sequence[Field]
) -> Iterator[_TypedColumn]:
    """Yield the struct field or array element that maps to each of ``fields``, with its type."""
    if not isinstance(data_type, (StructType, ArrayType, NullType)):
        raise SchemaMismatchError(
            f"A RECORD needs a struct or an array, not {data_type.simpleString()}"
        )
    fields_by_name = (
        {f.name.lower(): f for f in data_type}
        if isinstance(data_type, StructType)
        else {}
    )
    for position, field in enumerate(fields):
        if isinstance(data_type, ArrayType):
            yield F.get(value, position), data_type.elementType
        elif source_field := fields_by_name.get(field.name.lower()):
            yield value[source_field.name], source_field.dataType
        else:
            yield F.lit(None), NullType()


def _convert(value: Column, data_type: DataType, field: Field) -> Column:
    if field.mode != REPEATED:
        return _convert_one(value, data_type, field)
    if isinstance(data_type, NullType):
        return value.cast(field.to_spark().dataType)
    if not isinstance(data_type, ArrayType):
        raise SchemaMismatchError(
            f"{field.name!r} is REPEATED and needs an array, not {data_type.simpleString()}"
        )
    return F.transform(
        value, lambda item: _convert_one(item, data_type.elementType, field)
    )


def _convert_one(value: Column, data_type: DataType, field: Field) -> Column:
    if field.type != RECORD:
        return _convert_scalar(value, data_type, field.type)
    members = zip(_members(value, data_type, field.fields), field.fields, strict=True)
    record = F.struct(
        *[
            _convert(*member, f).alias(f.name, metadata=f.metadata)
            for member, f in members
        ]
    )
    is_complete = (
        F.size(value) >= len(field.fields)
        if isinstance(data_type, ArrayType)
        else value.isNotNull()
    )
    return F.when(is_complete, record)


def _convert_scalar(value: Column, data_type: DataType, type_name: str) -> Column:
    target_type = SCALAR_TYPES[type_name]
    if isinstance(data_type, StringType):
        return _TEXT_PARSERS[type_name](value) if type_name in _TEXT_PARSERS else value
    if type_name == "BOOLEAN":
        if isinstance(data_type, BooleanType):
            return value.eqNullSafe(True)
        return (
            value.eqNullSafe(1) if isinstance(data_type, NumericType) else F.lit(False)
        )
    if type_name == "INTEGER" and isinstance(data_type, FLOATING_TYPES):
        return F.when(value < 2.0**63, value.try_cast(target_type))
    if type_name == "TIMESTAMP" and isinstance(data_type, NumericType):
        return text_cells.epoch_to_datetime(value.try_cast("string"))
    if type_name == "TIMESTAMP" and isinstance(data_type, TimestampType):
        return text_cells.epoch_to_datetime(
            F.concat(F.unix_micros(value), F.lit("e-6"))
        )
    if isinstance(data_type, NESTED_TYPES) and isinstance(target_type, StringType):
        return F.when(~has_non_finite(value, data_type), to_json_text(value, data_type))
    return value.try_cast(target_type)


def _invalid_field_checks(
    value: Column, data_type: DataType, converted: Column, field: Field
) -> list[Check]:
    """Build ``(path, condition)`` checks that flag failed conversions in ``field`` and its nested fields."""
    if isinstance(data_type, NullType):
        return []
    if field.mode == REPEATED:
        element_field = Field(field.name, field.type, fields=field.fields)
        pairs = F.zip_with(
            value,
            converted,
            lambda before, after: F.struct(before.alias("a"), after.alias("b")),
        )
        return _array_element_checks(
            pairs,
            lambda pair: _invalid_field_checks(
                pair["a"], data_type.elementType, pair["b"], element_field
            ),
        )
    checks = [(field.name, value.isNotNull() & converted.isNull())]
    for member, child in zip(
        _members(value, data_type, field.fields) if field.fields else (), field.fields
    ):
        child_checks = _invalid_field_checks(*member, converted[child.name], child)
        checks += [
            (f"{field.name}.{path}", converted.isNotNull() & condition)
            for path, condition in child_checks
        ]
    return checks


def _missing_field_checks(converted: Column, field: Field) -> list[Check]:
    """Build checks that flag required fields, at or below ``field``, that are null within a non-null record."""
    if field.mode == REPEATED:
        return _array_element_checks(
            converted,
            lambda item: _missing_field_checks(
                item, Field(field.name, field.type, fields=field.fields)
            ),
        )
    checks = [(field.name, converted.isNull())] if field.mode == REQUIRED else []
    for child in field.fields:
        child_checks = _missing_field_checks(converted[child.name], child)
        checks += [
            (f"{field.name}.{path}", converted.isNotNull() & condition)
            for path, condition in child_checks
        ]
    return checks


def _array_element_checks(
    array: Column, build_checks: Callable[[Column], list[Check]]
) -> list[Check]:
    def any_element_fails(check_index: int) -> Column:
        return F.exists(array, lambda item: build_checks(item)[check_index][1])

    return [
        (path, any_element_fails(check_index))
        for check_index, (path, _) in enumerate(build_checks(F.lit(None)))
    ]
