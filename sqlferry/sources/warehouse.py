"""Analytical store backed by a Spark catalog database."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from sqlferry.functions.names import quote_identifier, quote_literal
from sqlferry.runtime import new_checkpoint_path
from sqlferry.sinks.partitioning import Partitioning
from sqlferry.sinks.warehouse_table import WarehouseTable
from sqlferry.sources.base import SparkSqlSource, Store


class Warehouse(SparkSqlSource, Store):
    """A database of standard catalog tables, which any Spark user can query as ``database.table``.

    The database is created if it does not exist, at ``location`` if one is given. Tables persist across sessions
    when a metastore is configured.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        location: str | None = None,
        file_format: str = "parquet",
    ) -> None:
        super().__init__(spark)
        self.database = database
        self.file_format = file_format
        location_clause = f"LOCATION {quote_literal(str(location))}" if location else ""
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)} {location_clause}"
        )

    @classmethod
    def scratch(cls, spark: SparkSession, label: str = "scratch") -> Warehouse:
        """Create an empty warehouse in the cluster's shared checkpoint directory, for test runs."""
        path = new_checkpoint_path(spark, label)
        return cls(spark, path.rpartition("/")[2], path)

    def table(
        self, name: str, partitioning: Partitioning | None = None
    ) -> WarehouseTable:
        """Return a handle to ``table`` or ``database.table``. ``partitioning`` applies only on table creation."""
        database, _, table = name.rpartition(".")
        return WarehouseTable(
            self.spark, database or self.database, table, self.file_format, partitioning
        )

    def _read_table(self, name: str) -> DataFrame:
        return self.table(name).read()

    def _table_addresses(self) -> Mapping[str, str]:
        tables = self.spark.sql(
            f"SHOW TABLES IN {quote_identifier(self.database)}"
        ).collect()
        table_names = [table.tableName for table in tables if not table.isTemporary]
        return {
            name: f"{quote_identifier(self.database)}.{quote_identifier(name)}"
            for name in table_names
        }
