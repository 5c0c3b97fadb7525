"""Helpers to open a source by location and to read, count or describe multiple queries or tables."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sqlferry.operators.frames import literal_frame, union_by_name
from sqlferry.runtime import run_concurrently
from sqlferry.schema import REPEATED, Field
from sqlferry.sources.base import DEFAULT_SPLITTING, Relation, Source, Splitting, Store
from sqlferry.sources.database import Database
from sqlferry.sources.folder import ParquetFolder
from sqlferry.sources.warehouse import Warehouse

_DESCRIPTION_SCHEMA = "table_name string, field_path string, field_no int, field_type string, is_repeated boolean"


def open_source(spark: SparkSession, location: str) -> Source:
    """Open ``location`` as a database if it is a JDBC URL, otherwise as a directory of Parquet tables."""
    location = str(location)
    return (
        Database.from_url(spark, location)
        if location.startswith("jdbc:")
        else ParquetFolder(spark, location)
    )


def open_store(spark: SparkSession, name: str) -> Store:
    """Open ``name`` as a JDBC database if it is a JDBC URL, otherwise as a warehouse database."""
    return (
        Database.from_url(spark, name)
        if name.startswith("jdbc:")
        else Warehouse(spark, name)
    )


def read_queries(
    source: Source, queries: Sequence[str], splitting: Splitting = DEFAULT_SPLITTING
) -> DataFrame:
    """Union the query results by column name, keeping duplicates and filling missing columns with nulls."""
    if not queries:
        raise ValueError("Give at least one query")
    result_dfs = run_concurrently(
        source.spark, lambda sql: source.read(query=sql, splitting=splitting), queries
    )
    return union_by_name(result_dfs)


def count_queries(
    source: Source, queries: Mapping[str, str], rows_per_split: int = 1000
) -> DataFrame:
    """Return ``query_name``, ``row_count`` and ``split_count`` for each named query, without fetching its rows."""

    def count_rows(name: str) -> DataFrame:
        return source.count(Relation.of(query=queries[name])).select(
            F.lit(name).alias("query_name"), "row_count"
        )

    counts_df = union_by_name(run_concurrently(source.spark, count_rows, queries))
    return counts_df.withColumn(
        "split_count",
        F.expr(f"(row_count + {rows_per_split - 1}) div {rows_per_split}"),
    )


def describe_tables(source: Source, tables: Sequence[str]) -> DataFrame:
    """List each table's columns and nested fields with their declared types. No rows are read.

    The output columns are ``table_name``, ``field_path``, ``field_no`` (1-based position within the parent),
    ``field_type`` and ``is_repeated``.
    """
    if not tables or not all(tables):
        raise ValueError("Give the name of each table to describe")

    def flatten_fields(
        table: str, fields: Sequence[Field], prefix: str = ""
    ) -> Iterator[tuple]:
        for ordinal, field in enumerate(fields, start=1):
            yield table, prefix + field.name, ordinal, field.type, field.mode == REPEATED
            yield from flatten_fields(table, field.fields, f"{prefix}{field.name}.")

    schemas = {
        table: [
            Field.from_spark(field) for field in source.scan(Relation(table)).schema
        ]
        for table in tables
    }
    field_rows = [
        row
        for table, fields in schemas.items()
        for row in flatten_fields(table, fields)
    ]
    return literal_frame(source.spark, field_rows, _DESCRIPTION_SCHEMA)
