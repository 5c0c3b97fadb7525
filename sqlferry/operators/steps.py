"""Transformations to apply between a read and a write with ``DataFrame.transform``."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sqlferry.functions.names import column


def pseudonymize(rows: DataFrame, name: str, output: str | None = None) -> DataFrame:
    """Replace a column with the hex SHA-256 digest of its string value, preserving column order.

    By default, ``user_id`` is renamed to ``user_ref``. The hash is unkeyed, so it hides IDs from casual inspection
    but does not protect against brute-force enumeration.
    """
    hashed = F.sha2(column(name).cast("string"), 256)
    return rows.withColumn(name, hashed).withColumnRenamed(
        name, output or f"{name.removesuffix('_id')}_ref"
    )


def map_batches(
    rows: DataFrame,
    function: Callable[..., pa.RecordBatch],
    *args: Any,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Apply ``function(batch, *args)`` to each Arrow batch, for logic that cannot be written as column expressions.

    The returned batch can have any length but must match ``schema``, which defaults to the input schema.
    """
    return rows.mapInArrow(
        lambda batches: (function(batch, *args) for batch in batches),
        _resolve_output_schema(rows, schema),
    )


def map_rows(
    rows: DataFrame,
    function: Callable[..., dict[str, Any] | None],
    *args: Any,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Apply ``function`` to each row as a dict, dropping ``None`` results. Much slower than :func:`map_batches`."""
    arrow_schema = to_arrow_schema(_resolve_output_schema(rows, schema))

    def transform_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        results = (function(row, *args) for row in batch.to_pylist())
        return batch.from_pylist(
            [result for result in results if result is not None], arrow_schema
        )

    return map_batches(rows, transform_batch, schema=schema)


def _resolve_output_schema(
    rows: DataFrame, schema: StructType | str | None
) -> StructType:
    return (
        StructType.fromDDL(schema)
        if isinstance(schema, str)
        else schema or rows.schema.toNullable()
    )
