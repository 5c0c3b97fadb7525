"""Helpers for quoting column and table names and sanitizing names derived from data."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType

from sqlferry.errors import SchemaMismatchError

Names = str | Sequence[str]

# PostgreSQL's 63-character identifier limit is the strictest among the supported stores.
_PORTABLE_NAME_PATTERN = re.compile(r"[A-Za-z][A-Za-z0-9_]{0,62}")


def as_list(names: Names) -> list[str]:
    """Normalize a single name or a sequence of names to a list."""
    return [names] if isinstance(names, str) else list(names)


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_literal(text: str) -> str:
    """Quote ``text`` as a Spark SQL string literal, preventing ``${...}`` variable substitution."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def columns_ddl(schema: StructType) -> str:
    """Build Spark SQL column definitions, including comments. All columns are nullable.

    ``toDDL`` does not escape backslashes, so a comment derived from data could break out of its literal.
    """
    definitions = []
    for field in schema:
        comment = (
            f" COMMENT {quote_literal(field.metadata['comment'])}"
            if "comment" in field.metadata
            else ""
        )
        definitions.append(
            f"{quote_identifier(field.name)} {_type_ddl(field.dataType)}{comment}"
        )
    return ", ".join(definitions)


def _type_ddl(data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        return f"STRUCT<{columns_ddl(data_type)}>"
    if isinstance(data_type, ArrayType):
        return f"ARRAY<{_type_ddl(data_type.elementType)}>"
    if isinstance(data_type, MapType):
        return f"MAP<{_type_ddl(data_type.keyType)}, {_type_ddl(data_type.valueType)}>"
    return data_type.simpleString()


def column(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains a dot."""
    return F.col(quote_identifier(name))


def columns(names: Names) -> list[str]:
    """Quote column names for use in ``select``, ``groupBy`` and similar methods."""
    return [quote_identifier(name) for name in as_list(names)]


def find_field(schema: StructType, name: str) -> StructField:
    """Look up a field by exact name, falling back to a case-insensitive match."""
    matches = [field for field in schema if field.name.lower() == name.lower()]
    if not matches:
        raise SchemaMismatchError(f"There is no column {name!r} among {schema.names}")
    return min(matches, key=lambda field: field.name != name)


def hashed_name(name: str) -> str:
    """Build a lowercase identifier from ``name``, with a hash suffix to avoid collisions."""
    stem = re.sub(r"[^a-z0-9]+", "_", name.lower()).strip("_")[:40]
    stem = stem if stem[:1].isalpha() else f"x{stem}"
    return f"{stem}_{hashlib.sha256(name.encode()).hexdigest()[:12]}"


def sanitize_column_names(
    names: Iterable[str], existing_columns: Iterable[str] = ()
) -> dict[str, str]:
    """Map names found in data to column names that are valid in every supported store.

    A valid name is kept unless it differs only in case from another one, because most stores are case-insensitive.
    Pass the target's ``existing_columns`` to keep the mapping stable across loads.
    """
    existing_columns = set(existing_columns)
    used_names = {name.lower() for name in existing_columns}
    mapping = {}
    for name in sorted(set(names), key=lambda name: (name != name.lower(), name)):
        is_available = (
            name.lower() not in used_names and hashed_name(name) not in existing_columns
        )
        keep_original = name in existing_columns or (
            is_available and _PORTABLE_NAME_PATTERN.fullmatch(name)
        )
        mapping[name] = name if keep_original else hashed_name(name)
        used_names.add(mapping[name].lower())
    return mapping
