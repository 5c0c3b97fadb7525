"""JDBC sink for relational database tables."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from enum import StrEnum
from typing import TYPE_CHECKING

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ByteType,
    IntegralType,
    ShortType,
    StringType,
    StructField,
    StructType,
    VarcharType,
)

from sqlferry.errors import IncompleteLoadError
from sqlferry.functions.json_text import NESTED_TYPES
from sqlferry.functions.names import find_field
from sqlferry.operators.fitting import FINITE_ONLY, NO_NUL, UTF16_LENGTH
from sqlferry.operators.frames import observe_metrics
from sqlferry.runtime import unique_name
from sqlferry.sinks.base import Table
from sqlferry.sources.base import Relation, Splitting

if TYPE_CHECKING:
    from sqlferry.sources.database import Database

log = logging.getLogger(__name__)

STAGING_ATTEMPTS = 3

LOAD_LOG = "sqlferry_loads"
_LOAD_LOG_SCHEMA = (
    StructType()
    .add("target", VarcharType(64), False)
    .add("load_id", VarcharType(64), False)
)

# SQLSTATE codes for a missing table or schema in MySQL, PostgreSQL, SQL Server and Derby.
_MISSING_TABLE_STATES = {"42S02", "42P01", "S0002", "42X05", "42Y07"}

# java.sql.Types codes for TINYINT and SMALLINT (which Spark may widen), and for CHAR, VARCHAR, NCHAR and NVARCHAR.
_SMALL_INTEGER_CODES = {-6: ByteType(), 5: ShortType()}
_BOUNDED_TEXT_CODES = {1, 12, -15, -9}
_UNBOUNDED_LENGTH = 2**30 - 1


class Commit(StrEnum):
    """Commit granularity for appends."""

    LOAD = "load"
    """Commit once per load through a staging table. The load is atomic and writes each row exactly once."""

    TASK = "task"
    """Commit once per task, directly to the target. Needs no CREATE TABLE privilege, but retries may duplicate rows."""

    BATCH = "batch"
    """Commit after every batch (autocommit). A failed task's earlier batches are not rolled back."""


class DatabaseTable(Table):
    """A table in a :class:`~sqlferry.sources.database.Database`.

    Up to ``max_connections`` tasks write typed batches of ``batch_size`` rows to a staging table, which is then applied
    to the target in a single database transaction. Only plain appends can bypass staging; see :class:`Commit`.
    """

    def __init__(
        self,
        database: Database,
        name: str,
        batch_size: int,
        commit: Commit,
        max_connections: int,
    ) -> None:
        super().__init__(database.spark, name)
        if batch_size < 1 or max_connections < 1:
            raise ValueError("batch_size and max_connections must be positive")
        self.database = database
        self.dialect = database.dialect
        self.batch_size = batch_size
        self.commit = commit
        self.max_connections = max_connections
        self._address = self.dialect.table_name(name, database.database)

    def exists(self) -> bool:
        try:
            self.database.execute(f"SELECT 1 FROM {self._address} WHERE 1 = 0")
        except Py4JJavaError as error:
            if error.java_exception.getSQLState() in _MISSING_TABLE_STATES:
                return False
            raise
        return True

    def schema(self) -> StructType:
        inferred = self.database.scan(Relation(self.name)).schema
        with self.database.transaction() as connection:
            result_set = connection.createStatement().executeQuery(
                f"SELECT * FROM {self._address} WHERE 1 = 0"
            )
            metadata = result_set.getMetaData()
            return StructType(
                [
                    self._constrained(field, metadata, i)
                    for i, field in enumerate(inferred, start=1)
                ]
            )

    def read(self) -> DataFrame:
        return self.database.read(self.name)

    def is_empty(self) -> bool:
        return not self._finds_row(f"SELECT 1 FROM {self._address}")

    def create(self, schema: StructType, track_loads: bool = False) -> None:
        """Create the table. ``track_loads`` is ignored because a separate load log can track loads for any table."""
        self.database.execute(
            self.dialect.create_table(self._address, schema), *self._forget_loads()
        )

    def tracks_loads(self) -> bool:
        return self.commit == Commit.LOAD

    def wide_enough_for(self, schema: StructType) -> StructType:
        """Double VARCHAR lengths if the dialect counts UTF-16 code units, since characters such as emoji take two."""
        units_per_char = 2 if self.dialect.counts_utf16_units else 1
        widened_schema = StructType()
        for field in schema:
            is_varchar = isinstance(field.dataType, VarcharType)
            data_type = (
                VarcharType(units_per_char * field.dataType.length)
                if is_varchar
                else field.dataType
            )
            widened_schema.add(field.name, data_type, field.nullable)
        return widened_schema

    def _read_span(
        self, field: StructField, min_value: str, max_value: str
    ) -> DataFrame:
        """Push the range filter down to the database, so the read is sized and partitioned on matching rows only."""
        name = find_field(
            self.database.scan(Relation(self.name)).schema, field.name
        ).name
        lower, upper = (
            self.dialect.literal(bound, field.dataType)
            for bound in (min_value, max_value)
        )
        query = f"SELECT * FROM {self._address} WHERE {self.dialect.quote(name)} BETWEEN {lower} AND {upper}"
        return self.database.read(query=query, splitting=Splitting(name))

    def _constrained(
        self, field: StructField, metadata: JavaObject, index: int
    ) -> StructField:
        """Return the Spark field with the constraints that are only available from JDBC result set metadata."""
        jdbc_type = metadata.getColumnType(index)
        length = metadata.getPrecision(index)
        data_type = field.dataType
        if jdbc_type in _BOUNDED_TEXT_CODES and 0 < length < _UNBOUNDED_LENGTH:
            data_type = VarcharType(length)
        elif (
            jdbc_type in _SMALL_INTEGER_CODES
            and isinstance(data_type, IntegralType)
            and metadata.isSigned(index)
        ):
            data_type = _SMALL_INTEGER_CODES[jdbc_type]
        return StructField(
            field.name, data_type, bool(metadata.isNullable(index)), self._limits()
        )

    def _limits(self) -> dict[str, bool]:
        return {
            UTF16_LENGTH: self.dialect.counts_utf16_units,
            FINITE_ONLY: not self.dialect.holds_non_finite,
            NO_NUL: not self.dialect.holds_nul_character,
        }

    def _as_stored(self, schema: StructType) -> StructType:
        storage_schema = StructType()
        for field in schema:
            data_type = (
                StringType()
                if isinstance(field.dataType, NESTED_TYPES)
                else field.dataType
            )
            storage_schema.add(field.name, data_type, field.nullable, self._limits())
        return storage_schema

    def _full_address(self) -> str:
        return f"{self.database.url} {self._address}"

    def _add_index(self, name: str) -> None:
        index_name = unique_name("sqlferry_index")
        self.database.execute(
            f"CREATE INDEX {index_name} ON {self._address} ({self.dialect.quote(name)})"
        )

    def _add_columns(
        self, schema: StructType, defaults: Mapping[str, bool | str]
    ) -> None:
        statements = [
            self.dialect.add_column(self._address, field, defaults.get(field.name))
            for field in schema
        ]
        self.database.execute(*statements)

    def _append(self, rows: DataFrame, load_id: str | None) -> int:
        if load_id is None and self.commit != Commit.LOAD:
            return self._send(rows, self._address)
        if load_id is not None and self._has_load(load_id):
            return 0
        with self._staging(rows) as (staging_table, row_count):
            load_log_statements = (
                [] if load_id is None else [self._record_load(load_id)]
            )
            self.database.execute(
                *load_log_statements, self._insert_from(staging_table, rows.columns)
            )
        return row_count

    def _replace(self, rows: DataFrame) -> int:
        with self._staging(rows) as (staging_table, row_count):
            # TRUNCATE would be faster, but MySQL cannot roll it back.
            self.database.execute(
                f"DELETE FROM {self._address}",
                self._insert_from(staging_table, rows.columns),
                *self._forget_loads(),
            )
        return row_count

    def _recreate(self, rows: DataFrame, schema: StructType) -> int:
        name = self.dialect.sibling(self._address, unique_name("sqlferry_new"))
        new_table = self.database.table(
            name, self.batch_size, Commit.LOAD, self.max_connections
        )
        new_table.create(schema)
        try:
            # The new table has no readers yet, so staging is only needed for columns Spark cannot write directly.
            if self.dialect.takes_null_varchar or not any(
                isinstance(f.dataType, VarcharType) for f in schema
            ):
                row_count = new_table._fill(rows, name, new_table._address)
            else:
                row_count = new_table._append(rows, None)
        except BaseException:
            self.database.execute(f"DROP TABLE {new_table._address}")
            raise
        # If the swap fails on a database without transactional DDL, the new table still holds all the new rows.
        self.database.execute(
            *([f"DROP TABLE {self._address}"] if self.exists() else []),
            self.dialect.rename_table(new_table._address, self._address),
            *self._forget_loads(),
        )
        return row_count

    def _merge(
        self, upserts: DataFrame, key: list[str], deletes: DataFrame | None
    ) -> int:
        condition = " AND ".join(
            self._equals_staged(upserts.schema[name]) for name in key
        )
        value_cols = [name for name in upserts.columns if name not in key]
        with ExitStack() as stack:
            statements = []
            upserts_table, row_count = stack.enter_context(self._staging(upserts))
            if deletes is not None:
                deletes_table, _ = stack.enter_context(self._staging(deletes))
                statements.append(
                    f"DELETE FROM {self._address} WHERE EXISTS (SELECT 1 FROM {deletes_table} s WHERE {condition})"
                )
            if value_cols:
                statements.append(
                    self.dialect.update_from(
                        self._address, upserts_table, condition, value_cols
                    )
                )
            is_new = f"NOT EXISTS (SELECT 1 FROM {self._address} WHERE {condition})"
            self.database.execute(
                *statements,
                f"{self._insert_from(upserts_table, upserts.columns)} s WHERE {is_new}",
            )
        return row_count

    def _equals_staged(self, field: StructField) -> str:
        name = self.dialect.quote(field.name)
        return f"{self._address}.{name} = " + self.dialect.comparable(
            f"s.{name}", field.dataType
        )

    def _finds_row(self, query: str) -> bool:
        with self.database.transaction() as connection:
            statement = connection.createStatement()
            statement.setMaxRows(1)
            return statement.executeQuery(query).next()

    def _insert_from(self, staging_table: str, column_names: list[str]) -> str:
        column_list = self.dialect.column_list(column_names)
        return f"INSERT INTO {self._address} ({column_list}) SELECT {column_list} FROM {staging_table}"

    def _send(self, rows: DataFrame, qualified_name: str) -> int:
        """Insert ``rows`` over JDBC and return the row count.

        Repartitioning lets upstream stages use the whole cluster and surfaces their failures before any row is written.
        """
        observed_df, observation = observe_metrics(
            rows.repartition(self.max_connections)
        )
        isolation = "NONE" if self.commit == Commit.BATCH else "READ_COMMITTED"
        options = {
            **self.database.jdbc_options(),
            "batchsize": str(self.batch_size),
            "isolationLevel": isolation,
        }
        observed_df.write.jdbc(self.database.url, qualified_name, "append", options)
        return observation.get["rows"]

    @contextmanager
    def _staging(self, rows: DataFrame) -> Iterator[tuple[str, int]]:
        """Write ``rows`` to a staging table exactly once, yield its name and row count, and drop it on exit."""
        name = unique_name("sqlferry_stage")
        qualified_name = self.dialect.table_name(name)
        self.database.execute(
            self.dialect.create_staging(qualified_name, self._address, rows.schema)
        )
        try:
            yield qualified_name, self._fill(rows, name, qualified_name)
        finally:
            self.database.execute(f"DROP TABLE {qualified_name}")

    def _fill(self, rows: DataFrame, name: str, qualified_name: str) -> int:
        """Write ``rows`` exactly once to an empty table created by this load, and return the row count.

        If an executor is lost just after committing, its task is retried and writes duplicates. Spark counts each
        task only once, so duplicates cause a row count mismatch, and the table is truncated and reloaded.
        """
        for _ in range(STAGING_ATTEMPTS):
            expected_count = self._send(rows, qualified_name)
            actual_count = self.database.count(Relation(name)).first().row_count
            if actual_count == expected_count:
                return expected_count
            log.warning(
                "Staged %d rows for %s instead of %d",
                actual_count,
                self.name,
                expected_count,
            )
            self.database.execute(f"TRUNCATE TABLE {qualified_name}")
        raise IncompleteLoadError(
            f"Staged {actual_count} rows for {self.name} instead of {expected_count}"
        )

    def _logged_loads(self) -> str:
        """Build the FROM and WHERE clauses that select this table's load log entries."""
        return f"FROM {self.dialect.table_name(LOAD_LOG)} WHERE {self.dialect.quote('target')} = {_load_log_key(self._address)}"

    def _has_load(self, load_id: str) -> bool:
        load_log = self.database.table(LOAD_LOG)
        if not load_log.exists():
            try:
                self.database.execute(
                    self.dialect.create_table(
                        load_log._address, _LOAD_LOG_SCHEMA, _LOAD_LOG_SCHEMA.names
                    )
                )
            except Py4JJavaError:
                if not load_log.exists():
                    raise
        return self._finds_row(
            f"SELECT 1 {self._logged_loads()} AND {self.dialect.quote('load_id')} = {_load_log_key(load_id)}"
        )

    def _record_load(self, load_id: str) -> str:
        """Build the load log INSERT. If two attempts race, the second violates the primary key and rolls back."""
        return f"INSERT INTO {self.dialect.table_name(LOAD_LOG)} VALUES ({_load_log_key(self._address)}, {_load_log_key(load_id)})"

    def _forget_loads(self) -> list[str]:
        return (
            [f"DELETE {self._logged_loads()}"]
            if self.database.table(LOAD_LOG).exists()
            else []
        )


def _load_log_key(text: str) -> str:
    """Return the SHA-256 hash of ``text`` as a SQL literal, for use as a fixed-length load log key."""
    return f"'{hashlib.sha256(text.encode()).hexdigest()}'"
