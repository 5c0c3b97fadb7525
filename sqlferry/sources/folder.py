"""Read-only source backed by a directory of Parquet tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from sqlferry import jvm
from sqlferry.functions.names import quote_identifier
from sqlferry.sources.base import SparkSqlSource

_SUFFIX = ".parquet"


class ParquetFolder(SparkSqlSource):
    """A database dump with one ``<table>.parquet`` file or directory per table.

    ``database`` is an optional qualifier for table names. It defaults to the directory name.
    """

    def __init__(
        self, spark: SparkSession, path: str, database: str | None = None
    ) -> None:
        super().__init__(spark)
        self.path = str(path).rstrip("/")
        self.database = database or self.path.rpartition("/")[2]
        self._opened: dict[str, DataFrame] = {}

    def _read_table(self, name: str) -> DataFrame:
        """Read a table. The dump is immutable, so file listing and schema inference run only once per table."""
        path = f"{self.path}/{name.removeprefix(self.database + '.')}{_SUFFIX}"
        if path not in self._opened:
            self._opened[path] = self.spark.read.parquet(path)
        return self._opened[path]

    def _table_addresses(self) -> Mapping[str, str]:
        entries = [
            entry
            for entry in jvm.list_folder(self.spark, self.path)
            if entry.endswith(_SUFFIX)
        ]
        return {
            entry.removesuffix(_SUFFIX): "parquet."
            + quote_identifier(f"{self.path}/{entry}")
            for entry in entries
        }
