"""SQL dialects for the supported databases: JDBC URLs, quoting, type mappings and dialect-specific statements."""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from typing import ClassVar

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    ByteType,
    CharType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    NumericType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

from sqlferry.errors import LossyMappingError
from sqlferry.functions.json_text import NESTED_TYPES

CONNECT_TIMEOUT_SECONDS = 60

_NAME_PART = r'"(?:[^"]|"")+"|`(?:[^`]|``)+`|\[(?:[^\]]|\]\])+\]|[^."`\[\]]+'

# Integer type mappings shared by all dialects.
_INTEGER_TYPES = {
    ByteType: "SMALLINT",
    ShortType: "SMALLINT",
    IntegerType: "INTEGER",
    LongType: "BIGINT",
}


class Dialect(ABC):
    """Base dialect with standard SQL defaults. Pass an instance of a custom subclass to support another database."""

    name: ClassVar[str]
    jdbc_class: ClassVar[str]
    default_port: ClassVar[int | None] = None
    connection_properties: ClassVar[Mapping[str, str]] = {}
    column_types: ClassVar[Mapping[type[DataType], str]]
    varchar = "VARCHAR({})"
    count_function = "COUNT"
    booleans = ("FALSE", "TRUE")
    default_clause = "DEFAULT {}"
    page_clause = "OFFSET {offset} ROWS FETCH NEXT {limit} ROWS ONLY"

    max_name_length = 128
    max_varchar_length = 4000
    max_decimal_precision = 38
    max_decimal_scale = 38
    first_year = 1
    holds_non_finite = False
    holds_nul_character = True
    counts_utf16_units = False
    takes_null_varchar = True

    @abstractmethod
    def url(self, host: str, port: int | None, database: str) -> str:
        """Build the JDBC URL for a database."""

    def quote(self, name: str) -> str:
        """Quote ``name`` as an identifier, preserving its exact spelling."""
        return '"' + name.replace('"', '""') + '"'

    def fold(self, name: str) -> str:
        """Apply the database's case folding to an unquoted identifier."""
        return name

    def name_parts(self, name: str, database: str | None = None) -> list[str]:
        """Split an optionally qualified table name into identifiers, normalized as the database stores them.

        A leading ``database`` qualifier is dropped: the connection already selects it, and most databases would
        interpret it as a schema.
        """
        if not re.fullmatch(rf"(?:{_NAME_PART})(?:\.(?:{_NAME_PART}))*", name):
            raise ValueError(f"{name!r} is not a table name")
        parts = re.findall(_NAME_PART, name)
        if len(parts) > 1 and parts[0] == database:
            parts = parts[1:]
        return [
            _unquote_identifier(part) if part[0] in '"`[' else self.fold(part)
            for part in parts
        ]

    def table_name(self, name: str, database: str | None = None) -> str:
        """Quote each part of a table name without changing which table it resolves to."""
        return ".".join(map(self.quote, self.name_parts(name, database)))

    def text_literal(self, text: str) -> str:
        """Escape and quote ``text`` as a SQL string literal."""
        return "'" + text.replace("'", "''") + "'"

    def literal(self, text: str, data_type: DataType) -> str:
        """Format a split boundary, given as a plain or ISO 8601 string, as a SQL literal of ``data_type``."""
        if isinstance(data_type, NumericType) and re.fullmatch(r"[-+.0-9E]+", text):
            return text
        if isinstance(data_type, DateType):
            return f"DATE {Dialect.text_literal(self, text)}"
        if isinstance(data_type, (TimestampNTZType, TimestampType)):
            return (
                f"TIMESTAMP {Dialect.text_literal(self, _iso_to_sql_timestamp(text))}"
            )
        return self.text_literal(text)

    def column_type(self, data_type: DataType) -> str:
        """Map a Spark type to a database column type. Nested types are stored as JSON strings."""
        if isinstance(data_type, DecimalType):
            if (
                data_type.precision > self.max_decimal_precision
                or data_type.scale > self.max_decimal_scale
            ):
                raise LossyMappingError(
                    f"{self.name} would round {data_type.simpleString()}"
                )
            return f"DECIMAL({data_type.precision}, {data_type.scale})"
        if (
            isinstance(data_type, (VarcharType, CharType))
            and data_type.length <= self.max_varchar_length
        ):
            return self.varchar.format(data_type.length)
        if isinstance(data_type, (VarcharType, CharType, *NESTED_TYPES)):
            return self.column_types[StringType]
        if type(data_type) not in self.column_types:
            raise LossyMappingError(
                f"{self.name} has no column type for {data_type.simpleString()}"
            )
        return self.column_types[type(data_type)]

    def column_definition(self, field: StructField) -> str:
        """Build a column definition for a ``CREATE TABLE`` statement."""
        if len(field.name.encode()) > self.max_name_length:
            raise LossyMappingError(
                f"{self.name} would cut the column name {field.name!r}"
            )
        return f"{self.quote(field.name)} {self.column_type(field.dataType)}{'' if field.nullable else ' NOT NULL'}"

    def create_table(
        self, table: str, schema: StructType, primary_key: Sequence[str] = ()
    ) -> str:
        """Build a ``CREATE TABLE`` statement. ``table`` must already be quoted."""
        definitions = [self.column_definition(field) for field in schema]
        if primary_key:
            definitions.append(f"PRIMARY KEY ({self.column_list(primary_key)})")
        return f"CREATE TABLE {table} ({', '.join(definitions)})"

    def add_column(
        self, table: str, field: StructField, default: bool | str | None = None
    ) -> str:
        """Build the DDL to add a column, backfilling existing rows with ``default``."""
        statement = f"ALTER TABLE {table} ADD {self.column_definition(field)}"
        if default is None:
            return statement
        default_literal = (
            self.text_literal(default)
            if isinstance(default, str)
            else self.booleans[default]
        )
        return f"{statement} {self.default_clause.format(default_literal)}"

    def page(
        self, relation: str, order_by: Sequence[str], offset: int, limit: int
    ) -> str:
        """Build a pagination query that sorts a relation, skips ``offset`` rows and returns up to ``limit`` rows."""
        clause = self.page_clause.format(offset=int(offset), limit=int(limit))
        return (
            f"SELECT * FROM {relation} ORDER BY {self.column_list(order_by)} {clause}"
        )

    def column_list(self, column_names: Sequence[str]) -> str:
        """Return a comma-separated list of quoted column names."""
        return ", ".join(map(self.quote, column_names))

    def create_staging(self, staging: str, target: str, schema: StructType) -> str:
        """Build the DDL for an empty staging table with the columns in ``schema``, using the target's column types."""
        return f"CREATE TABLE {staging} AS SELECT {self.column_list(schema.names)} FROM {target} WHERE 1 = 0"

    def sibling(self, table: str, name: str) -> str:
        """Quote the table name ``name`` and qualify it with the same schema as ``table``."""
        return ".".join([*re.findall(_NAME_PART, table)[:-1], self.table_name(name)])

    def rename_table(self, table: str, new_name: str) -> str:
        """Build the statement to rename a table within its schema."""
        return f"ALTER TABLE {table} RENAME TO {_unqualified_name(new_name)}"

    def update_from(
        self, target: str, staging: str, condition: str, columns: Sequence[str]
    ) -> str:
        """Build the statement to update ``columns`` in matching target rows from ``staging``, aliased as ``s``."""
        return f"MERGE INTO {target} USING {staging} s ON {condition} WHEN MATCHED THEN UPDATE SET {self._copies(columns)}"

    def _copies(self, columns: Sequence[str], qualifier: str = "") -> str:
        return ", ".join(
            f"{qualifier}{self.quote(name)} = s.{self.quote(name)}" for name in columns
        )

    def comparable(self, staged_column: str, data_type: DataType) -> str:
        """Return an expression for a staging column that supports comparison with ``=``."""
        return staged_column

    def split_keys(
        self, relation: str, field: StructField, stride: int, row_count: int
    ) -> str:
        """Build the query for split boundaries: every ``stride``-th non-null key, excluding the last row.

        The query returns the key as ``k`` and its sort position as ``n``. Callers must order by ``n``.
        """
        key = self.quote(field.name)
        numbered_sql = f"SELECT {key} AS k, ROW_NUMBER() OVER (ORDER BY {key}) AS n FROM {relation} WHERE {key} IS NOT NULL"
        return f"SELECT k, n FROM ({numbered_sql}) numbered WHERE n % {stride} = 0 AND n < {row_count}"


def _unquote_identifier(identifier: str) -> str:
    return identifier[1:-1].replace(identifier[-1] * 2, identifier[-1])


def _unqualified_name(table: str) -> str:
    return re.findall(_NAME_PART, table)[-1]


def _iso_to_sql_timestamp(iso_text: str) -> str:
    return iso_text.replace("T", " ").removesuffix("Z")


class MySQL(Dialect):
    """Dialect for MySQL 8 and later."""

    name = "mysql"
    jdbc_class = "com.mysql.cj.jdbc.Driver"
    default_port = 3306
    connection_properties = {
        "connectTimeout": str(CONNECT_TIMEOUT_SECONDS * 1000),
        "useCursorFetch": "true",
        "rewriteBatchedStatements": "true",
    }
    column_types = {
        **_INTEGER_TYPES,
        BooleanType: "BOOLEAN",
        FloatType: "DOUBLE",
        DoubleType: "DOUBLE",
        StringType: "LONGTEXT CHARACTER SET utf8mb4 COLLATE utf8mb4_0900_bin",
        BinaryType: "LONGBLOB",
        DateType: "DATE",
        TimestampNTZType: "DATETIME(6)",
        TimestampType: "DATETIME(6)",
    }
    varchar = "VARCHAR({}) CHARACTER SET utf8mb4 COLLATE utf8mb4_0900_bin"
    default_clause = "DEFAULT ({})"
    page_clause = "LIMIT {limit} OFFSET {offset}"
    max_name_length = 64
    max_decimal_scale = 30
    first_year = 1000

    def url(self, host: str, port: int | None, database: str) -> str:
        return f"jdbc:mysql://{host}:{port}/{database}"

    def quote(self, name: str) -> str:
        return "`" + name.replace("`", "``") + "`"

    def text_literal(self, text: str) -> str:
        """Encode ``text`` as a hex literal, because backslash escaping depends on the server's SQL mode."""
        return f"_utf8mb4 X'{text.encode().hex()}'"

    def rename_table(self, table: str, new_name: str) -> str:
        return f"RENAME TABLE {table} TO {new_name}"

    def update_from(
        self, target: str, staging: str, condition: str, columns: Sequence[str]
    ) -> str:
        return f"UPDATE {target} JOIN {staging} s ON {condition} SET {self._copies(columns, target + '.')}"

    def split_keys(
        self, relation: str, field: StructField, stride: int, row_count: int
    ) -> str:
        """Re-sort string boundaries, because an ENUM sorts by index but is compared to literals as a string."""
        boundary_sql = super().split_keys(relation, field, stride, row_count)
        if isinstance(field.dataType, StringType):
            return f"SELECT k, ROW_NUMBER() OVER (ORDER BY CONCAT(k)) AS n FROM ({boundary_sql}) picks"
        return boundary_sql


class PostgreSQL(Dialect):
    """Dialect for PostgreSQL."""

    name = "postgresql"
    jdbc_class = "org.postgresql.Driver"
    default_port = 5432
    connection_properties = {
        "connectTimeout": str(CONNECT_TIMEOUT_SECONDS),
        "reWriteBatchedInserts": "true",
        "stringtype": "unspecified",
    }
    column_types = {
        **_INTEGER_TYPES,
        BooleanType: "BOOLEAN",
        FloatType: "REAL",
        DoubleType: "DOUBLE PRECISION",
        StringType: "TEXT",
        BinaryType: "BYTEA",
        DateType: "DATE",
        TimestampNTZType: "TIMESTAMP(6)",
        TimestampType: "TIMESTAMP(6) WITH TIME ZONE",
    }
    max_name_length = 63
    holds_non_finite = True
    holds_nul_character = False

    def url(self, host: str, port: int | None, database: str) -> str:
        return f"jdbc:postgresql://{host}:{port}/{database}"

    def fold(self, name: str) -> str:
        return name.lower()

    def text_literal(self, text: str) -> str:
        return "E" + super().text_literal(text.replace("\\", "\\\\"))

    def literal(self, text: str, data_type: DataType) -> str:
        if isinstance(data_type, TimestampType):
            return f"TIMESTAMPTZ {self.text_literal(text)}"
        return super().literal(text, data_type)

    def update_from(
        self, target: str, staging: str, condition: str, columns: Sequence[str]
    ) -> str:
        return f"UPDATE {target} SET {self._copies(columns)} FROM {staging} s WHERE {condition}"


class SQLServer(Dialect):
    """Dialect for SQL Server."""

    name = "sqlserver"
    jdbc_class = "com.microsoft.sqlserver.jdbc.SQLServerDriver"
    default_port = 1433
    connection_properties = {"loginTimeout": str(CONNECT_TIMEOUT_SECONDS)}
    column_types = {
        **_INTEGER_TYPES,
        BooleanType: "BIT",
        FloatType: "REAL",
        DoubleType: "FLOAT(53)",
        StringType: "NVARCHAR(MAX)",
        BinaryType: "VARBINARY(MAX)",
        DateType: "DATE",
        TimestampNTZType: "DATETIME2(6)",
        TimestampType: "DATETIME2(6)",
    }
    varchar = "NVARCHAR({})"
    count_function = "COUNT_BIG"
    booleans = ("0", "1")
    default_clause = "DEFAULT {} WITH VALUES"
    counts_utf16_units = True

    def url(self, host: str, port: int | None, database: str) -> str:
        return f"jdbc:sqlserver://{host}:{port};databaseName={database}"

    def quote(self, name: str) -> str:
        return "[" + name.replace("]", "]]") + "]"

    def text_literal(self, text: str) -> str:
        return "N" + super().text_literal(text)

    def literal(self, text: str, data_type: DataType) -> str:
        if isinstance(data_type, (DateType, TimestampNTZType, TimestampType)):
            return f"CAST({self.text_literal(_iso_to_sql_timestamp(text))} AS {self.column_type(data_type)})"
        return super().literal(text, data_type)

    def create_staging(self, staging: str, target: str, schema: StructType) -> str:
        return f"SELECT {self.column_list(schema.names)} INTO {staging} FROM {target} WHERE 1 = 0"

    def rename_table(self, table: str, new_name: str) -> str:
        return f"EXEC sp_rename {self.text_literal(table)}, {self.text_literal(_unquote_identifier(_unqualified_name(new_name)))}"

    def update_from(
        self, target: str, staging: str, condition: str, columns: Sequence[str]
    ) -> str:
        return super().update_from(target, staging, condition, columns) + ";"


class Derby(Dialect):
    """Dialect for embedded Derby, which ships with Spark. It is visible to only one JVM, so it requires local mode."""

    name = "derby"
    jdbc_class = "org.apache.derby.iapi.jdbc.AutoloadedDriver"
    column_types = {
        **_INTEGER_TYPES,
        BooleanType: "BOOLEAN",
        FloatType: "REAL",
        DoubleType: "DOUBLE",
        StringType: "CLOB",
        BinaryType: "BLOB",
        DateType: "DATE",
        TimestampNTZType: "TIMESTAMP",
        TimestampType: "TIMESTAMP",
    }
    max_varchar_length = 32_672
    max_decimal_precision = 31
    max_decimal_scale = 31
    counts_utf16_units = True
    takes_null_varchar = False

    def url(self, host: str, port: int | None, database: str) -> str:
        return f"jdbc:derby:{database};create=true"

    def fold(self, name: str) -> str:
        return name.upper()

    def literal(self, text: str, data_type: DataType) -> str:
        if isinstance(data_type, (DateType, TimestampNTZType, TimestampType)):
            return f"{self.column_type(data_type)}({self.text_literal(_iso_to_sql_timestamp(text))})"
        return super().literal(text, data_type)

    def create_staging(self, staging: str, target: str, schema: StructType) -> str:
        """Build the staging DDL with CLOB string columns, because Spark cannot write a null to a Derby VARCHAR."""
        return self.create_table(staging, schema.toNullable())

    def rename_table(self, table: str, new_name: str) -> str:
        return f"RENAME TABLE {table} TO {_unqualified_name(new_name)}"

    def comparable(self, staged_column: str, data_type: DataType) -> str:
        is_clob = isinstance(data_type, StringType)
        return (
            f"CAST({staged_column} AS VARCHAR({self.max_varchar_length}))"
            if is_clob
            else staged_column
        )

    def split_keys(
        self, relation: str, field: StructField, stride: int, row_count: int
    ) -> str:
        key = self.quote(field.name)
        ordered_sql = (
            f"SELECT {key} AS k FROM {relation} WHERE {key} IS NOT NULL ORDER BY 1"
        )
        numbered_sql = (
            f"SELECT k, ROW_NUMBER() OVER () AS n FROM ({ordered_sql}) ordered"
        )
        return f"SELECT k, n FROM ({numbered_sql}) numbered WHERE MOD(n, {stride}) = 0 AND n < {row_count}"


DIALECTS: Mapping[str, Dialect] = {
    "mysql": MySQL(),
    "postgresql": PostgreSQL(),
    "postgres": PostgreSQL(),
    "sqlserver": SQLServer(),
    "mssql": SQLServer(),
    "derby": Derby(),
}


def dialect_named(dialect: str | Dialect) -> Dialect:
    """Look up a dialect by name, or return a ``Dialect`` instance as is. Raises ``ValueError`` for an unknown name."""
    if isinstance(dialect, Dialect):
        return dialect
    if dialect.lower() not in DIALECTS:
        raise ValueError(f"Unknown dialect {dialect!r}; use one of {list(DIALECTS)}")
    return DIALECTS[dialect.lower()]
