"""Lossless table transfers between relational databases, files and a warehouse, using Spark."""

from sqlferry.operators.changes import ChangeFeed
from sqlferry.operators.conform import conform
from sqlferry.plans.snapshot import snapshot
from sqlferry.sinks.base import Table
from sqlferry.sinks.database_table import Commit
from sqlferry.sinks.partitioning import Partitioning
from sqlferry.sinks.writing import CreateDisposition, WriteDisposition, write
from sqlferry.sources.base import ONE_SPLIT, Relation, Source, Splitting, Store
from sqlferry.sources.database import Database
from sqlferry.sources.folder import ParquetFolder
from sqlferry.sources.warehouse import Warehouse

__all__ = [
    "ONE_SPLIT",
    "ChangeFeed",
    "Commit",
    "CreateDisposition",
    "Database",
    "ParquetFolder",
    "Partitioning",
    "Relation",
    "Source",
    "Splitting",
    "Store",
    "Table",
    "Warehouse",
    "WriteDisposition",
    "conform",
    "snapshot",
    "write",
]
