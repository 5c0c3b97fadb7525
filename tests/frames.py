"""Helpers for building small test DataFrames and tables."""

from __future__ import annotations

import itertools
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sqlferry import Table

EDGE_CASE_SCHEMA = "id int, text string, flag boolean, raw binary, amount decimal(18,4), x double, day date, at timestamp_ntz"
EDGE_CASE_ROWS = [
    (1, None, None, None, None, None, None, None),
    (
        2,
        "None",
        True,
        b"",
        Decimal("0.0000"),
        0.1,
        date(1970, 1, 1),
        datetime(2024, 3, 10, 2, 30, 0, 1),
    ),
    (
        3,
        "",
        False,
        b"\0\xff" * 48,
        Decimal("-99999999999999.9999"),
        3e20,
        date(9999, 12, 31),
        datetime(1969, 12, 31),
    ),
    (
        4,
        'O\'Brien \\ "🧾"\r\n ',
        True,
        b"'",
        Decimal("1.5000"),
        -1.25,
        date(2024, 2, 29),
        datetime(2024, 1, 1),
    ),
    (5, "long " * 20_000, None, None, None, None, None, None),
]


def frame(ddl: str, *rows: tuple) -> DataFrame:
    """Create a DataFrame in the active session from a DDL schema and rows."""
    schema = StructType.fromDDL(ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )
    return SparkSession.active().createDataFrame(table, schema)


def create_with_rows(table: Table, df: DataFrame) -> Table:
    """Recreate ``table`` from ``df`` and return the table."""
    table.recreate(df)
    return table


class Crash(Exception):
    """Simulated job crash."""


def inject_crash(
    table: Table, method: str, call_no: int, after_writing: bool = False
) -> Table:
    """Patch ``table`` to raise ``Crash`` just before or after the ``call_no``-th call to ``method``."""
    original = getattr(table, method)
    call_counter = itertools.count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) != call_no:
            return original(*args, **kwargs)
        if after_writing:
            original(*args, **kwargs)
        raise Crash

    setattr(table, method, wrapper)
    return table
