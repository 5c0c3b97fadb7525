"""Common interface for writable tables. Jobs depend only on this interface, so they work with any backend."""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegralType,
    StructField,
    StructType,
    TimestampNTZType,
)

from sqlferry.errors import InvalidRowError
from sqlferry.functions.names import Names, as_list, column, columns, find_field
from sqlferry.operators.fitting import INVALID_ROW_MESSAGE, conform_to_schema

# Types with the same sort order in Spark and in every database.
_SPAN_TYPES = (IntegralType, DateType, TimestampNTZType)


@contextmanager
def misfits_as_errors() -> Iterator[None]:
    """Re-raise task failures caused by schema violations as :class:`InvalidRowError`."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        match = re.search(rf"{INVALID_ROW_MESSAGE}.*?(?= SQLSTATE)", str(error))
        if match is None:
            raise
        raise InvalidRowError(match.group()) from error


@dataclass(frozen=True)
class KeySpan:
    """The minimum and maximum values of a DataFrame's leading key column, as strings."""

    field: StructField
    least: str | None
    greatest: str | None
    has_null: bool

    @classmethod
    def of(cls, rows: DataFrame, key: Names) -> KeySpan | None:
        """Compute the key range in one scan of ``rows``.

        Return ``None`` without scanning unless the leading key column is an integer, date or ``TIMESTAMP_NTZ``.
        """
        leading_field = find_field(rows.schema, as_list(key)[0])
        if not isinstance(leading_field.dataType, _SPAN_TYPES):
            return None
        key_col = column(leading_field.name)
        bounds = F.min(key_col).cast("string"), F.max(key_col).cast("string")
        min_value, max_value, has_null = rows.agg(
            *bounds, F.bool_or(key_col.isNull())
        ).first()
        return cls(leading_field, min_value, max_value, bool(has_null))

    def is_empty(self) -> bool:
        """Return whether the range was computed from an empty DataFrame."""
        return self.least is None and not self.has_null


class Table(ABC):
    """A handle to a table that may not exist yet.

    All writes match columns by name and raise :class:`InvalidRowError` instead of truncating or rounding a value.
    ``append``, ``replace``, ``recreate`` and ``merge`` return the number of rows written.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark = spark
        self.name = name

    def __repr__(self) -> str:
        return f"{type(self).__name__}({self.name})"

    def is_same_table(self, other: Table) -> bool:
        """Return whether both handles refer to the same table, based only on their fully qualified identifiers."""
        return self._full_address().lower() == other._full_address().lower()

    @abstractmethod
    def exists(self) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def schema(self) -> StructType:
        """Return the schema with constraints: ``NOT NULL`` as ``nullable=False`` and lengths as ``VarcharType``."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the full table."""

    def read_near(
        self, rows: DataFrame, key: Names, span: KeySpan | None = None
    ) -> DataFrame:
        """Read a subset of the table that includes every row whose key appears in ``rows``.

        For integer and temporal keys, only the incoming key range is read. With increasing keys, this keeps the cost
        of a small load independent of table size. Pass a precomputed ``span`` to avoid an extra scan of ``rows``.
        """
        span = span or KeySpan.of(rows, key)
        if span is None or span.has_null:
            return self.read()
        return (
            self.read().limit(0)
            if span.is_empty()
            else self._read_span(span.field, span.least, span.greatest)
        )

    @abstractmethod
    def is_empty(self) -> bool:
        """Return whether the table has no rows."""

    @abstractmethod
    def create(self, schema: StructType, track_loads: bool = False) -> None:
        """Create an empty table. Set ``track_loads`` to support appends with a ``load_id``."""

    @abstractmethod
    def tracks_loads(self) -> bool:
        """Return whether the table supports appends with a ``load_id`` at no extra cost."""

    def prefer_days(self, timestamp_col: str) -> None:
        """Request daily partitioning if this handle creates the table, so :meth:`read_near` can prune partitions."""

    def create_if_missing(
        self, schema: StructType, track_loads: bool = False, key: Names = ()
    ) -> None:
        """Create the table if it does not exist, with all columns nullable.

        If a lookup ``key`` is given, backends that support indexes add one to speed up :meth:`read_near`.
        """
        if self.exists():
            return
        self.create(schema.toNullable(), track_loads)
        leading_field = key and find_field(schema, as_list(key)[0])
        if leading_field and isinstance(leading_field.dataType, _SPAN_TYPES):
            self._add_index(leading_field.name)

    def wide_enough_for(self, schema: StructType) -> StructType:
        """Return ``schema`` with string columns widened as needed to hold any text of the declared character count."""
        return schema

    def add_missing_columns(
        self, schema: StructType, defaults: Mapping[str, bool | str] | None = None
    ) -> None:
        """Add the columns of ``schema`` missing from the table, backfilling existing rows with ``defaults`` or null."""
        existing_names = {name.lower() for name in self.schema().names}
        missing_fields = [
            field
            for field in schema.toNullable()
            if field.name.lower() not in existing_names
        ]
        if missing_fields:
            self._add_columns(StructType(missing_fields), defaults or {})

    def append(self, rows: DataFrame, load_id: str | None = None) -> int:
        """Append rows. Once an append succeeds, further appends with the same ``load_id`` have no effect."""
        with misfits_as_errors():
            return self._append(conform_to_schema(rows, self.schema()), load_id)

    def replace(self, rows: DataFrame) -> int:
        """Overwrite all rows, preserving the schema.

        Existing data is kept until the new data is fully written, so ``rows`` may be derived from this table.
        """
        with misfits_as_errors():
            return self._replace(conform_to_schema(rows, self.schema()))

    def recreate(self, rows: DataFrame, schema: StructType | None = None) -> int:
        """Like :meth:`replace`, but create or redefine the table with ``schema`` (default: the schema of ``rows``)."""
        schema = rows.schema.toNullable() if schema is None else schema
        with misfits_as_errors():
            return self._recreate(
                conform_to_schema(rows, self._as_stored(schema)), schema
            )

    def merge(
        self, upserts: DataFrame, key: Names, deletes: DataFrame | None = None
    ) -> int:
        """Apply ``upserts`` and ``deletes`` by key and return the number of upserted rows.

        ``upserts`` must contain complete rows. Keys must be non-null and unique within each DataFrame. If a key appears
        in both, all existing rows with that key are deleted before the new row is inserted.
        Both DataFrames may be evaluated more than once. The merge is idempotent.
        """
        keys = {name.lower() for name in as_list(key)}
        fields = [
            StructField(
                field.name,
                field.dataType,
                field.nullable and field.name.lower() not in keys,
                field.metadata,
            )
            for field in self.schema()
        ]
        key_schema = StructType(
            [field for field in fields if field.name.lower() in keys]
        )
        with misfits_as_errors():
            keys_df = conform_to_schema(
                (upserts if deletes is None else deletes).select(columns(key)),
                key_schema,
            )
            return self._merge(
                conform_to_schema(upserts, StructType(fields)),
                keys_df.columns,
                None if deletes is None else keys_df,
            )

    def compact(self) -> None:
        """Compact pending merge deltas into the base table. A no-op for backends that merge in place."""

    def _read_span(
        self, field: StructField, min_value: str, max_value: str
    ) -> DataFrame:
        """Read rows where ``field`` is within the inclusive bounds, given as strings and cast to the field's type."""
        bounds = [F.lit(bound).cast(field.dataType) for bound in (min_value, max_value)]
        return self.read().filter(column(field.name).between(*bounds))

    def _as_stored(self, schema: StructType) -> StructType:
        """Map ``schema`` to the backend's storage types."""
        return schema

    def _add_index(self, name: str) -> None:
        """Index a column for range scans. A no-op for file-based tables, which rely on file statistics."""

    @abstractmethod
    def _full_address(self) -> str: ...

    @abstractmethod
    def _add_columns(
        self, schema: StructType, defaults: Mapping[str, bool | str]
    ) -> None: ...

    @abstractmethod
    def _append(self, rows: DataFrame, load_id: str | None) -> int: ...

    @abstractmethod
    def _replace(self, rows: DataFrame) -> int: ...

    @abstractmethod
    def _recreate(self, rows: DataFrame, schema: StructType) -> int: ...

    @abstractmethod
    def _merge(
        self, upserts: DataFrame, key: list[str], deletes: DataFrame | None
    ) -> int: ...
