"""JDBC source for MySQL, PostgreSQL and SQL Server."""

from __future__ import annotations

import json
import logging
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from sqlferry import jvm
from sqlferry.functions.names import Names, as_list, find_field
from sqlferry.operators.ranges import KeyRanges, bound_text
from sqlferry.runtime import materialize
from sqlferry.sinks.database_table import Commit, DatabaseTable
from sqlferry.sources.base import SPLIT_NO, Relation, Splitting, Store
from sqlferry.sources.dialects import Dialect, dialect_named

log = logging.getLogger(__name__)

_SPLITTABLE = (NumericType, StringType, DateType, TimestampNTZType, TimestampType)


class Database(Store):
    """A relational database. Queries use its SQL dialect and are pushed down to it.

    Planning a read takes one count and one ordered scan of the split column, both in the database. Each task then
    streams one key range over its own connection. Unlike offset pagination, ranges never overlap or require the
    database to skip rows. Splits do not share a transaction, so for a table with concurrent writes, read with
    ``ONE_SPLIT`` or use :func:`sqlferry.plans.consistent.read_consistent`.

    ``url`` overrides ``host`` and ``port``. ``options`` holds additional JDBC options or connection properties.
    """

    def __init__(
        self,
        spark: SparkSession,
        dialect: str | Dialect = "mysql",
        *,
        host: str = "localhost",
        port: int | None = None,
        database: str | None = None,
        user: str | None = None,
        password: str | None = None,
        url: str | None = None,
        fetch_size: int = 5000,
        options: Mapping[str, str] | None = None,
    ) -> None:
        super().__init__(spark)
        self.dialect = dialect_named(dialect)
        if not (database or url):
            raise ValueError("Give a database or a url")
        self.database = database
        self.url = url or self.dialect.url(
            host, port or self.dialect.default_port, database
        )
        credentials = {
            name: value
            for name, value in (("user", user), ("password", password))
            if value is not None
        }
        self._properties = {
            **self.dialect.connection_properties,
            **credentials,
            **(options or {}),
        }
        self._fetch_size = fetch_size

    @classmethod
    def from_url(cls, spark: SparkSession, url: str, **kwargs) -> Database:
        """Create a ``Database`` from a JDBC URL, inferring the dialect from its subprotocol."""
        return cls(
            spark, url.removeprefix("jdbc:").partition(":")[0], url=url, **kwargs
        )

    def __repr__(self) -> str:
        return f"Database({self.dialect.name}, {self.database})"

    def jdbc_options(self) -> dict[str, str]:
        """Return the options for Spark's JDBC reader and writer."""
        read_options = {
            "fetchsize": str(self._fetch_size),
            "preferTimestampNTZ": "true",
        }
        return {"driver": self.dialect.jdbc_class, **read_options, **self._properties}

    def table(
        self,
        name: str,
        batch_size: int = 1000,
        commit: Commit | str = Commit.LOAD,
        max_connections: int = 8,
    ) -> DatabaseTable:
        """Return a handle for writing to ``table``, ``database.table`` or ``schema.table``."""
        return DatabaseTable(self, name, batch_size, Commit(commit), max_connections)

    def transaction(self) -> AbstractContextManager[JavaObject]:
        """Return a context manager that yields a JDBC connection and commits its transaction on successful exit."""
        return jvm.jdbc_transaction(
            self.spark, self.dialect.jdbc_class, self.url, self._properties
        )

    def execute(self, *statements: str) -> None:
        """Run statements in one transaction."""
        with self.transaction() as connection:
            for statement in statements:
                connection.createStatement().execute(statement)

    def select(self, query: str) -> DataFrame:
        """Read the result of a small query in a single task."""
        return self.scan(Relation(query=query))

    def read_as_written(self, statement: str) -> DataFrame:
        """Run a statement verbatim by commenting out the ``SELECT`` that Spark always appends.

        Spark submits the statement twice: once to resolve the schema and once to fetch rows. The result is materialized
        to shared storage immediately, because any pushed-down filter or projection would be commented out and ignored.
        """
        options = {
            **self.jdbc_options(),
            "prepareQuery": f"{Relation.of(query=statement).query}\n--",
        }
        return materialize(
            self.spark.read.jdbc(self.url, "as_written", properties=options)
        )

    def read_slice(
        self, relation: Relation, offset: int, limit: int, order_by: Names | None = None
    ) -> DataFrame:
        """Push the sort, offset and limit down to the database. Ordering follows the database's collation."""
        if offset < 0 or limit < 0:
            raise ValueError("offset and limit cannot be negative")
        df = self.scan(relation)
        sort_columns = [
            find_field(df.schema, name).name
            for name in as_list(order_by or df.columns[0])
        ]
        page_query = self.dialect.page(
            self._from_clause(relation), sort_columns, offset, limit
        )
        return self.select(page_query) if limit else df.limit(0)

    def _throttled(self, df: DataFrame, splitting: Splitting) -> DataFrame:
        """Coalesce to at most ``max_connections`` tasks, each of which reads its splits sequentially."""
        return df.coalesce(splitting.max_connections)

    def _from_clause(self, relation: Relation) -> str:
        if relation.table:
            return self.dialect.table_name(relation.table, self.database)
        return f"(\n{relation.query}\n) source_rows"

    def scan(self, relation: Relation) -> DataFrame:
        return self.spark.read.jdbc(
            self.url, self._from_clause(relation), properties=self.jdbc_options()
        )

    def _scan_where(self, relation: Relation, predicates: list[str]) -> DataFrame:
        table = self._from_clause(relation)
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=self.jdbc_options()
        )

    def scan_in_parallel(self, relation: Relation, splitting: Splitting) -> DataFrame:
        ranges = self.plan_splits(relation, splitting)
        if ranges.count == 1:
            # A single task has to fetch the rows, so rebalance to parallelize downstream work.
            return self.scan(relation).hint("rebalance")
        return self._throttled(
            self._scan_where(relation, list(self.range_predicates(ranges))), splitting
        )

    def scan_ranges(self, relation: Relation, ranges: KeyRanges) -> DataFrame:
        df = self._scan_where(relation, list(self.range_predicates(ranges)))
        return df.withColumn(SPLIT_NO, F.spark_partition_id())

    def scan_range(
        self, relation: Relation, ranges: KeyRanges, split_no: int
    ) -> DataFrame:
        return self._scan_where(
            relation, [list(self.range_predicates(ranges))[split_no]]
        )

    def range_predicates(self, ranges: KeyRanges) -> Iterator[str]:
        """Yield one SQL predicate per range. Null keys are included in the first range."""
        (key_field,) = ranges.key
        key = self.dialect.quote(key_field.name)
        values = (
            json.loads(bound, parse_int=str, parse_float=str)[key_field.name]
            for bound in ranges.bounds
        )
        lower = None
        for upper in (
            self.dialect.literal(value, key_field.dataType) for value in values
        ):
            yield (
                f"({key} <= {upper} OR {key} IS NULL)"
                if lower is None
                else f"{key} > {lower} AND {key} <= {upper}"
            )
            lower = upper
        yield "1 = 1" if lower is None else f"{key} > {lower}"

    def count(self, relation: Relation) -> DataFrame:
        count_df = self.select(
            f"SELECT {self.dialect.count_function}(*) AS n FROM {self._from_clause(relation)}"
        )
        return count_df.select(F.col("n").cast("bigint").alias("row_count"))

    def greatest(self, relation: Relation, column_name: str) -> Any:
        quoted_column = self.dialect.quote(
            find_field(self.scan(relation).schema, column_name).name
        )
        return self.select(
            f"SELECT MAX({quoted_column}) AS k FROM {self._from_clause(relation)}"
        ).first()[0]

    def _default_split_column(self, relation: Relation, schema: StructType) -> str:
        """Prefer the leading primary key column, since an unindexed column requires a full table scan per split."""
        splittable_columns = [
            field.name for field in schema if isinstance(field.dataType, _SPLITTABLE)
        ] or schema.names
        pk_column = relation.table and self._leading_key_column(relation.table)
        return pk_column if pk_column in splittable_columns else splittable_columns[0]

    def _leading_key_column(self, table: str) -> str | None:
        *qualifiers, name = self.dialect.name_parts(table, self.database)
        with self.transaction() as connection:
            metadata = connection.getMetaData()
            catalog = connection.getCatalog()
            schema = connection.getSchema()
            if qualifiers and metadata.supportsSchemasInDataManipulation():
                catalog, schema = [catalog, *qualifiers][-2:]
            elif qualifiers:
                catalog = qualifiers[-1]
            key_columns = metadata.getPrimaryKeys(catalog, schema, name)
            while key_columns.next():
                if key_columns.getInt("KEY_SEQ") == 1:
                    return key_columns.getString("COLUMN_NAME")
        return None

    def _find_bounds(
        self, relation: Relation, key_field: StructField, splitting: Splitting
    ) -> tuple[str, ...]:
        if not isinstance(key_field.dataType, _SPLITTABLE):
            log.warning(
                "%s cannot be split by ranges, so it is read as one split",
                key_field.simpleString(),
            )
            return ()
        row_count = self.count(relation).first().row_count
        num_splits = splitting.splits_for(row_count)
        if num_splits < 2:
            return ()
        # Select and order the bounds in the database, because its collation may differ from Spark's.
        bounds_query = self.dialect.split_keys(
            self._from_clause(relation),
            key_field,
            -(-row_count // num_splits),
            row_count,
        )
        bound_rows = sorted(
            self.select(bounds_query)
            .select("n", bound_text(F.struct(F.col("k").alias(key_field.name))))
            .collect()
        )
        bounds = tuple(dict.fromkeys(bound for _, bound in bound_rows))
        # Fail fast on types that Spark reads as strings or timestamps but that cannot be compared with such literals.
        probe_predicate = next(
            self.range_predicates(KeyRanges(StructType([key_field]), bounds))
        )
        self.select(
            f"SELECT 1 AS n FROM {self._from_clause(relation)} WHERE {probe_predicate} AND 1 = 0"
        ).collect()
        return bounds
