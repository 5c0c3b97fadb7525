"""Helpers for comparing results, as multisets of rows, against Python values or DuckDB queries."""

from __future__ import annotations

import contextlib
import io
import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow.parquet
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id


def plain(value):
    """Normalize a value to a hashable form in which NaN equals NaN and Spark containers equal Python ones."""
    if isinstance(value, dict):
        return plain(list(value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(plain, value))
    if isinstance(value, bytearray):
        return bytes(value)
    return "not a number" if isinstance(value, float) and math.isnan(value) else value


def row_multiset(rows) -> Counter:
    """Count the occurrences of each row in a DataFrame or iterable."""
    return Counter(map(plain, rows.collect() if isinstance(rows, DataFrame) else rows))


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs contain the same rows with the same counts, ignoring order."""
    actual = row_multiset(actual)
    expected = row_multiset(expected)
    extra = list(actual - expected)
    missing = list(expected - actual)
    message = f"{len(extra)} extra: {extra[:3]!s:.1500}\n{len(missing)} missing: {missing[:3]!s:.1500}"
    assert not (extra or missing), message


def table_rows(folder: str, name: str) -> list[dict]:
    """Read a table's rows with PyArrow, bypassing Spark."""
    return pyarrow.parquet.read_table(f"{folder}/{name}.parquet").to_pylist()


def run_sql(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in ``folder`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(
    actual: DataFrame, folder: str, sql: str, tolerance: float = 0
) -> None:
    """Assert that ``actual`` has the columns and rows of a DuckDB query; doubles may differ by ``tolerance``."""
    columns, expected = run_sql(folder, sql)
    assert actual.columns == columns
    if tolerance:
        for row, expected_row in zip(
            sorted(actual.collect()), sorted(expected), strict=True
        ):
            assert list(row) == [
                pytest.approx(v, abs=tolerance) if isinstance(v, float) else v
                for v in expected_row
            ]
    else:
        assert_same_rows(actual, expected)


def physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by ``explain``."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    sizes = Counter(row[0] for row in df.select(spark_partition_id(), "*").collect())
    return max(sizes.values()) / sizes.total()
