"""Declared schemas: backend-agnostic table definitions.

A schema is written either as ``"id:INTEGER, name:STRING"`` or as nested dictionaries::

    {"fields": [{"name": "id", "type": "INTEGER", "mode": "REQUIRED", "description": "Primary key"},
                {"name": "owner", "type": "RECORD", "fields": [{"name": "city", "type": "STRING"}]}]}
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FractionalType,
    IntegralType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

RECORD = "RECORD"
NULLABLE = "NULLABLE"
REQUIRED = "REQUIRED"
REPEATED = "REPEATED"

# Maps declared scalar types to Spark types. TIMESTAMP is stored as wall-clock time in UTC.
SCALAR_TYPES: dict[str, DataType] = {
    "STRING": StringType(),
    "BYTES": BinaryType(),
    "BOOLEAN": BooleanType(),
    "INTEGER": LongType(),
    "FLOAT": DoubleType(),
    "NUMERIC": DecimalType(38, 9),
    "DATE": DateType(),
    "TIME": StringType(),
    "DATETIME": TimestampNTZType(),
    "TIMESTAMP": TimestampNTZType(),
    "GEOGRAPHY": StringType(),
}

_DECLARED_NAMES = (
    (StructType, RECORD),
    (BinaryType, "BYTES"),
    (BooleanType, "BOOLEAN"),
    (IntegralType, "INTEGER"),
    (DecimalType, "NUMERIC"),
    (FractionalType, "FLOAT"),
    (DateType, "DATE"),
    (TimestampNTZType, "DATETIME"),
    (TimestampType, "TIMESTAMP"),
)


@dataclass(frozen=True)
class Field:
    """A column or nested record field in a declared schema."""

    name: str
    type: str
    mode: str = NULLABLE
    description: str | None = None
    fields: tuple[Field, ...] = ()

    def __post_init__(self) -> None:
        if self.type != RECORD and self.type not in SCALAR_TYPES:
            raise ValueError(
                f"Unknown type {self.type!r} of {self.name!r}; use one of {[*SCALAR_TYPES, RECORD]}"
            )
        if self.mode not in (NULLABLE, REQUIRED, REPEATED):
            raise ValueError(f"Unknown mode {self.mode!r} of {self.name!r}")
        if (self.type == RECORD) != bool(self.fields):
            raise ValueError(f"{self.name!r}: a RECORD, and only a RECORD, has fields")

    @property
    def metadata(self) -> dict[str, str]:
        """Spark field metadata with the description as the column comment."""
        return {} if self.description is None else {"comment": self.description}

    def to_spark(self) -> StructField:
        """Convert this field to a Spark ``StructField``."""
        data_type = (
            spark_schema(self.fields)
            if self.type == RECORD
            else SCALAR_TYPES[self.type]
        )
        if self.mode == REPEATED:
            data_type = ArrayType(data_type)
        return StructField(self.name, data_type, self.mode != REQUIRED, self.metadata)

    @classmethod
    def from_spark(cls, field: StructField) -> Field:
        """Convert a Spark field to the closest declared field. Maps become repeated key/value records."""
        data_type = field.dataType
        mode = NULLABLE if field.nullable else REQUIRED
        while isinstance(data_type, ArrayType):
            data_type, mode = data_type.elementType, REPEATED
        if isinstance(data_type, MapType):
            entry_type = (
                StructType()
                .add("key", data_type.keyType)
                .add("value", data_type.valueType)
            )
            data_type, mode = entry_type, REPEATED
        type_name = next(
            (
                name
                for spark_type, name in _DECLARED_NAMES
                if isinstance(data_type, spark_type)
            ),
            "STRING",
        )
        fields = tuple(map(cls.from_spark, data_type)) if type_name == RECORD else ()
        return cls(field.name, type_name, mode, field.metadata.get("comment"), fields)


DeclaredSchema = str | Mapping[str, Any] | Sequence[Field | Mapping[str, Any]]


def declared_fields(schema: DeclaredSchema) -> tuple[Field, ...]:
    """Parse a schema string, dictionary or list into fields. Raise ``ValueError`` if it is invalid."""
    if isinstance(schema, str):
        field_specs = (entry.rpartition(":") for entry in schema.split(","))
        schema = [
            Field(name.strip(), type_name.strip()) for name, _, type_name in field_specs
        ]
    elif isinstance(schema, Mapping):
        schema = schema["fields"]
    fields = tuple(
        (
            entry
            if isinstance(entry, Field)
            else Field(**{**entry, "fields": declared_fields(entry.get("fields", ()))})
        )
        for entry in schema
    )
    names = [field.name.lower() for field in fields]
    if "" in names or len(set(names)) < len(names):
        raise ValueError(
            f"Every field needs a name of its own, got {[field.name for field in fields]}"
        )
    return fields


def spark_schema(schema: DeclaredSchema | StructType) -> StructType:
    """Convert a declared schema to a Spark schema. A ``StructType`` is returned unchanged."""
    if isinstance(schema, StructType):
        return schema
    return StructType([field.to_spark() for field in declared_fields(schema)])
