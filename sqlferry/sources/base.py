"""Base classes for reading a table, query or SQL file from a source, optionally split by key range."""

from __future__ import annotations

import logging
import re
from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from sqlferry.errors import SchemaMismatchError
from sqlferry.functions.names import Names, column, find_field, quote_identifier
from sqlferry.operators.paging import take_slice
from sqlferry.operators.ranges import MAX_RANGES, KeyRanges, bound_text
from sqlferry.sinks.base import Table
from sqlferry.sources.sql_text import Headers, has_row_limit, load_sql, strip_semicolons

log = logging.getLogger(__name__)

SPLIT_NO = "split_no"


@dataclass(frozen=True)
class Relation:
    """A source table or query. Create instances with :meth:`of`."""

    table: str | None = None
    query: str | None = None

    @classmethod
    def of(
        cls,
        table: str | None = None,
        query: str | None = None,
        sql_url: str | None = None,
        sql_url_headers: Headers = None,
    ) -> Relation:
        """Create a relation from exactly one of a table name, a SQL query, or the path or URL of a SQL file."""
        if sum(arg is not None for arg in (table, query, sql_url)) != 1:
            raise ValueError("Give exactly one of table, query and sql_url")
        if sql_url is not None:
            query = load_sql(sql_url, sql_url_headers)
        relation = cls(table, query and strip_semicolons(query))
        if not (relation.table or relation.query):
            raise ValueError("The table name or query is empty")
        return relation


@dataclass(frozen=True)
class Splitting:
    """Options for partitioning a read into splits.

    ``column`` may be of any sortable type and contain gaps, duplicates and nulls; an indexed column is fastest. It
    defaults to the table's primary key, falling back to the first column. A query with a row limit is split only if
    ``column`` is set, because splits could see different rows unless the query's ordering is deterministic.

    A split is the unit of retry when a copy resumes, and has about ``rows_per_split`` rows. The default size gives one
    split per connection, clamped to between 1,000 and 1,000,000 rows. Regardless of the number of splits, at most
    ``max_connections`` are read concurrently.
    """

    column: str | None = None
    rows_per_split: int | None = None
    max_splits: int = MAX_RANGES
    max_connections: int = 64

    def __post_init__(self) -> None:
        if self.max_connections < 1 or (
            self.rows_per_split is not None and self.rows_per_split < 1
        ):
            raise ValueError("rows_per_split and max_connections must be positive")
        if not 1 <= self.max_splits <= MAX_RANGES:
            raise ValueError(f"max_splits must lie between 1 and {MAX_RANGES}")

    def splits_for(self, row_count: int) -> int:
        """Return the number of splits to use for ``row_count`` rows."""
        split_size = self.rows_per_split or min(
            max(-(-row_count // self.max_connections), 1000), 1_000_000
        )
        num_splits = -(-row_count // split_size)
        if num_splits > self.max_splits:
            log.warning(
                "%d rows get %d splits, so each has more than %d rows",
                row_count,
                self.max_splits,
                split_size,
            )
        return min(num_splits, self.max_splits)


DEFAULT_SPLITTING = Splitting()
ONE_SPLIT = Splitting(max_splits=1)


class Source(ABC):
    """A set of tables that can be read by name or through SQL."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark

    def read(
        self,
        table: str | None = None,
        *,
        query: str | None = None,
        sql_url: str | None = None,
        sql_url_headers: Headers = None,
        splitting: Splitting = DEFAULT_SPLITTING,
    ) -> DataFrame:
        """Read a table or query in parallel, with predicate pushdown and column pruning."""
        df = self.scan_in_parallel(
            Relation.of(table, query, sql_url, sql_url_headers), splitting
        )
        if len({name.lower() for name in df.columns}) < len(df.columns):
            raise SchemaMismatchError(
                f"Give each column of the result its own name; it has {df.columns}"
            )
        return df

    def read_splits(
        self, relation: Relation, splitting: Splitting = DEFAULT_SPLITTING
    ) -> DataFrame:
        """Like :meth:`read`, but add a ``split_no`` column identifying each row's key range."""
        return self._throttled(
            self.scan_ranges(relation, self.plan_splits(relation, splitting)), splitting
        )

    def read_as_written(self, statement: str) -> DataFrame:
        """Read the result of a statement that the source cannot run as a subquery, without counting or splitting."""
        return self.scan(Relation.of(query=statement))

    def read_slice(
        self, relation: Relation, offset: int, limit: int, order_by: Names | None = None
    ) -> DataFrame:
        """Read ``limit`` rows from ``offset``, ordered by the unique key ``order_by`` (default: the first column)."""
        return take_slice(self.scan(relation), offset, limit, order_by)

    def plan_splits(
        self, relation: Relation, splitting: Splitting = DEFAULT_SPLITTING
    ) -> KeyRanges:
        """Compute key ranges based on the relation's size. On failure, warn and fall back to a single range."""
        schema = self.scan(relation).schema
        key_field = find_field(
            schema, splitting.column or self._default_split_column(relation, schema)
        )
        single_range = KeyRanges(StructType().add(key_field.name, key_field.dataType))
        if splitting.max_splits == 1:
            return single_range
        if splitting.column is None and has_row_limit(relation.query or ""):
            log.warning(
                "The query limits its own rows, so it is read as one split unless a split column is named"
            )
            return single_range
        try:
            return KeyRanges(
                single_range.key, self._find_bounds(relation, key_field, splitting)
            )
        except (PySparkException, Py4JJavaError) as error:
            cause = str(error).partition("\n\tat ")[0]
            log.warning(
                "Sizing %s failed, so it is read as one split: %s",
                relation.table or "the query",
                cause,
            )
            return single_range

    def _default_split_column(self, relation: Relation, schema: StructType) -> str:
        return schema.names[0]

    def _throttled(self, df: DataFrame, splitting: Splitting) -> DataFrame:
        """Apply the connection limit to a scan. A no-op by default, since file sources need no limit."""
        return df

    @abstractmethod
    def scan(self, relation: Relation) -> DataFrame:
        """Read the relation without counting rows or planning splits."""

    @abstractmethod
    def scan_in_parallel(self, relation: Relation, splitting: Splitting) -> DataFrame:
        """Read the relation in parallel across multiple tasks."""

    @abstractmethod
    def scan_ranges(self, relation: Relation, ranges: KeyRanges) -> DataFrame:
        """Read the relation, adding each row's key range index as ``split_no``."""

    @abstractmethod
    def scan_range(
        self, relation: Relation, ranges: KeyRanges, split_no: int
    ) -> DataFrame:
        """Read the rows in a single key range."""

    @abstractmethod
    def count(self, relation: Relation) -> DataFrame:
        """Return a single-row DataFrame with ``row_count``, computed at the source."""

    @abstractmethod
    def greatest(self, relation: Relation, column_name: str) -> Any:
        """Return a column's maximum value, computed at the source, or ``None`` if it has no non-null values."""

    @abstractmethod
    def _find_bounds(
        self, relation: Relation, key_field: StructField, splitting: Splitting
    ) -> tuple[str, ...]:
        """Return bounds that split the relation into similarly sized ranges, ascending in the source's sort order."""


class Store(Source):
    """A source whose tables can also be written."""

    @abstractmethod
    def table(self, name: str) -> Table:
        """Return a handle to a table, which need not exist yet."""


class SparkSqlSource(Source):
    """A file-based source that runs its queries with Spark SQL."""

    @abstractmethod
    def _read_table(self, name: str) -> DataFrame:
        """Read a table by name, optionally qualified with its database."""

    @abstractmethod
    def _table_addresses(self) -> Mapping[str, str]:
        """Map each unqualified table name to its Spark SQL identifier."""

    def scan(self, relation: Relation) -> DataFrame:
        if relation.table:
            return self._read_table(relation.table)
        # Use CTEs to scope the table names to this query; temp views would affect the whole session.
        tokens = set(re.findall(r"\w+", relation.query.lower()))
        ctes = ", ".join(
            f"{quote_identifier(name)} AS (SELECT * FROM {identifier})"
            for name, identifier in self._table_addresses().items()
            if name.lower() in tokens
        )
        return self.spark.sql(
            f"{ctes and 'WITH'} {ctes} SELECT * FROM (\n{relation.query}\n)"
        )

    def scan_in_parallel(self, relation: Relation, splitting: Splitting) -> DataFrame:
        """Read the relation without key ranges, since Spark partitions file scans automatically."""
        return self.scan(relation)

    def scan_ranges(self, relation: Relation, ranges: KeyRanges) -> DataFrame:
        """Read all ranges in a single scan, since files have no index for range seeks."""
        return ranges.numbered(self.scan(relation), SPLIT_NO)

    def scan_range(
        self, relation: Relation, ranges: KeyRanges, split_no: int
    ) -> DataFrame:
        return self.scan(relation).filter(ranges.between(split_no, split_no))

    def count(self, relation: Relation) -> DataFrame:
        return self.scan(relation).agg(F.count("*").alias("row_count"))

    def greatest(self, relation: Relation, column_name: str) -> Any:
        return self.scan(relation).agg(F.max(column(column_name))).first()[0]

    def _find_bounds(
        self, relation: Relation, key_field: StructField, splitting: Splitting
    ) -> tuple[str, ...]:
        key_col = column(key_field.name)
        keys_df = self.scan(relation).select(key_col)
        min_max_exprs = [
            bound_text(F.struct(agg_func(key_col).alias(key_field.name)))
            for agg_func in (F.min, F.max)
        ]
        row_count, non_null_count, min_bound, max_bound = keys_df.agg(
            F.count("*"), F.count(key_col), *min_max_exprs
        ).first()
        num_splits = splitting.splits_for(row_count)
        if num_splits < 2 or min_bound == max_bound:
            return ()
        sampled_ranges = KeyRanges.sample(
            keys_df.filter(key_col.isNotNull()),
            key_field.name,
            num_splits,
            non_null_count,
        )
        # A bound at the maximum key leaves the last range empty. If only that key was sampled, split at the minimum.
        return tuple(
            bound for bound in sampled_ranges.bounds if bound != max_bound
        ) or (min_bound,)
