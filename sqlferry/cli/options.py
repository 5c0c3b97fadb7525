"""Shared CLI options and the command context that resolves them into sources and targets."""

from __future__ import annotations

import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from sqlferry.operators.changes import ChangeFeed
from sqlferry.plans.incremental import ChangeTime
from sqlferry.runtime import cached
from sqlferry.sinks.base import Table
from sqlferry.sinks.database_table import Commit
from sqlferry.sources.base import DEFAULT_SPLITTING, Relation, Source, Splitting, Store
from sqlferry.sources.database import Database
from sqlferry.sources.dialects import DIALECTS
from sqlferry.sources.folder import ParquetFolder
from sqlferry.sources.warehouse import Warehouse

MAX_DISPLAY_ROWS = 20

OptionSet = Callable[[ArgumentParser], object]
"""A function that adds options to a command's parser."""


def option(flag: str, **kwargs: Any) -> OptionSet:
    """Return an ``OptionSet`` that adds a single option, forwarding ``kwargs`` to ``add_argument``."""
    return lambda parser: parser.add_argument(flag, **kwargs)


def _add_connection_options(parser: ArgumentParser, prefix: str, title: str) -> None:
    group = parser.add_argument_group(title)
    group.add_argument(f"--{prefix}dialect", choices=list(DIALECTS), default="mysql")
    group.add_argument(f"--{prefix}host", default="localhost")
    group.add_argument(
        f"--{prefix}port", type=int, help="default: the dialect's usual port"
    )
    group.add_argument(f"--{prefix}database")
    group.add_argument(
        f"--{prefix}url", help="a JDBC URL, in place of dialect, host and port"
    )
    group.add_argument(f"--{prefix}user")
    group.add_argument(
        f"--{prefix}password", help="visible to other users of this machine"
    )
    group.add_argument(
        f"--{prefix}password-env",
        metavar="NAME",
        help="environment variable that holds the password",
    )
    group.add_argument(
        f"--{prefix}jdbc-option",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="repeatable",
    )


def source_options(parser: ArgumentParser) -> None:
    """Add options for the source database or Parquet folder."""
    _add_connection_options(parser, "", "source database")
    parser.add_argument(
        "--folder", help="read a folder of <table>.parquet instead of a database"
    )


def rows_options(parser: ArgumentParser) -> None:
    """Add options for the source, the table or query to read, and read partitioning."""
    source_options(parser)
    relation_group = parser.add_mutually_exclusive_group(required=True)
    relation_group.add_argument("--table")
    relation_group.add_argument("--query")
    relation_group.add_argument(
        "--sql-url", help="a file or HTTP(S) URL that holds the query"
    )
    parser.add_argument(
        "--sql-url-headers", metavar="JSON", help="headers for fetching --sql-url"
    )
    parser.add_argument(
        "--split-by",
        metavar="COLUMN",
        help="default: the primary key, or else the first column",
    )
    parser.add_argument(
        "--rows-per-split",
        type=int,
        help="default: from a thousand to a million, by size",
    )
    parser.add_argument("--max-splits", type=int, default=DEFAULT_SPLITTING.max_splits)
    parser.add_argument(
        "--max-source-connections", type=int, default=DEFAULT_SPLITTING.max_connections
    )
    parser.add_argument(
        "--as-written",
        action="store_true",
        help="do not nest, count or split the query",
    )


def store_options(parser: ArgumentParser) -> None:
    """Add options for the target database or warehouse."""
    _add_connection_options(parser, "target-", "target database")
    parser.add_argument(
        "--target-warehouse",
        metavar="DATABASE",
        help="write to a database of Spark's catalog instead",
    )


def target_options(parser: ArgumentParser) -> None:
    """Add options for the target store, target table and database write settings."""
    store_options(parser)
    parser.add_argument("--target-table", required=True)
    parser.add_argument("--batch-size", type=int, default=1000)
    parser.add_argument("--commit", choices=list(Commit), default=Commit.LOAD)
    parser.add_argument("--max-connections", type=int, default=8)


def key_option(parser: ArgumentParser) -> None:
    """Add the ``--key`` option for the columns that identify a row."""
    parser.add_argument(
        "--key",
        nargs="+",
        required=True,
        metavar="COLUMN",
        help="the columns that identify a row",
    )


def change_time_options(parser: ArgumentParser) -> None:
    """Add options for the timestamp columns that track when a row last changed."""
    parser.add_argument(
        "--updated",
        default=ChangeTime.updated,
        metavar="COLUMN",
        help="null if never updated",
    )
    parser.add_argument("--created", default=ChangeTime.created, metavar="COLUMN")


def feed_options(parser: ArgumentParser) -> None:
    """Add options for a change feed's key, sequence and operation columns and its delete marker."""
    key_option(parser)
    parser.add_argument(
        "--sequence",
        default=ChangeFeed.sequence,
        metavar="COLUMN",
        help="the position in the log",
    )
    parser.add_argument(
        "--operation",
        default=ChangeFeed.operation,
        metavar="COLUMN",
        help="the kind of change",
    )
    parser.add_argument(
        "--delete-operation",
        default=ChangeFeed.delete_operation,
        help="the kind that removes a row",
    )


def stream_options(parser: ArgumentParser) -> None:
    """Add options for a streaming file source, its checkpoint location and trigger interval."""
    parser.add_argument("--input", required=True, help="the folder to watch")
    parser.add_argument(
        "--input-format", choices=["json", "parquet", "orc"], default="json"
    )
    parser.add_argument(
        "--schema", required=True, help="the columns, such as 'id:INTEGER,name:STRING'"
    )
    parser.add_argument(
        "--checkpoint", required=True, help="a shared folder for the stream's progress"
    )
    parser.add_argument(
        "--interval",
        help="such as '1 minute'; default: stop after the files that are there",
    )


def report_option(parser: ArgumentParser) -> None:
    """Add the ``--save`` option for the report's output folder."""
    parser.add_argument(
        "--save", metavar="FOLDER", help="write all rows to this new folder as Parquet"
    )


@dataclass
class CommandContext:
    """Context for a command invocation: the Spark session, parsed options and objects built from them."""

    spark: SparkSession
    options: Namespace

    @cached_property
    def source(self) -> Source:
        """The source configured by :func:`source_options`."""
        return (
            ParquetFolder(self.spark, self.options.folder)
            if self.options.folder
            else self._database("")
        )

    @cached_property
    def relation(self) -> Relation:
        """The table or query configured by :func:`rows_options`."""
        return Relation.of(
            self.options.table,
            self.options.query,
            self.options.sql_url,
            self.options.sql_url_headers,
        )

    @cached_property
    def splitting(self) -> Splitting:
        """The read partitioning configured by :func:`rows_options`."""
        options = self.options
        return Splitting(
            options.split_by,
            options.rows_per_split,
            options.max_splits,
            options.max_source_connections,
        )

    @cached_property
    def rows(self) -> DataFrame:
        """The source DataFrame configured by :func:`rows_options`."""
        if self.options.as_written and self.relation.query:
            return self.source.read_as_written(self.relation.query)
        return self.source.read(
            self.relation.table, query=self.relation.query, splitting=self.splitting
        )

    @cached_property
    def store(self) -> Store:
        """The target database or warehouse configured by :func:`store_options`."""
        warehouse = self.options.target_warehouse
        return (
            Warehouse(self.spark, warehouse) if warehouse else self._database("target_")
        )

    @cached_property
    def target(self) -> Table:
        """The target table configured by :func:`target_options`."""
        options = self.options
        if isinstance(self.store, Database):
            return self.store.table(
                options.target_table,
                options.batch_size,
                options.commit,
                options.max_connections,
            )
        return self.store.table(options.target_table)

    @cached_property
    def change_time(self) -> ChangeTime:
        """The timestamp columns configured by :func:`change_time_options`."""
        return ChangeTime(self.options.updated, self.options.created)

    @cached_property
    def feed(self) -> ChangeFeed:
        """The change feed configured by :func:`feed_options`."""
        options = self.options
        return ChangeFeed(
            options.key, options.sequence, options.operation, options.delete_operation
        )

    def _database(self, prefix: str) -> Database:
        def get_arg(name: str) -> Any:
            return getattr(self.options, prefix + name)

        password = (
            os.environ[get_arg("password_env")]
            if get_arg("password_env")
            else get_arg("password")
        )
        jdbc_options = dict(option.split("=", 1) for option in get_arg("jdbc_option"))
        conn_kwargs = {
            "database": get_arg("database"),
            "user": get_arg("user"),
            "password": password,
            "options": jdbc_options,
        }
        if get_arg("url"):
            return Database.from_url(self.spark, get_arg("url"), **conn_kwargs)
        return Database(
            self.spark,
            get_arg("dialect"),
            host=get_arg("host"),
            port=get_arg("port"),
            **conn_kwargs,
        )


def save_or_show(df: DataFrame, folder: str | None) -> None:
    """Write ``df`` as Parquet to a new folder if given; otherwise show its first rows untruncated and its row count."""
    if folder:
        df.write.parquet(folder)
        return
    with cached(df):
        row_count = df.count()
        df.show(MAX_DISPLAY_ROWS, truncate=False)
    print(
        f"{row_count} rows"
        + ("; use --save to get them all" if row_count > MAX_DISPLAY_ROWS else "")
    )
