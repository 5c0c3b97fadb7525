"""Store structs and arrays in databases that do not support nested types."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sqlferry.functions.json_text import (
    NESTED_TYPES,
    from_json_text,
    has_non_finite,
    to_json_text,
)
from sqlferry.functions.logic import any_of
from sqlferry.functions.names import Names, column, columns
from sqlferry.operators.frames import observe_metrics
from sqlferry.runtime import run_concurrently, staged
from sqlferry.sinks.base import Table
from sqlferry.sinks.writing import CreateDisposition, write

log = logging.getLogger(__name__)


def write_nested_as_json(df: DataFrame, target: Table) -> DataFrame:
    """Append ``df`` with its nested columns serialized as JSON, creating the target if needed.

    Rows with NaN or infinity in a nested column have no JSON representation. They are skipped and returned, and their
    count is logged.
    """
    nested_fields = [
        field for field in df.schema if isinstance(field.dataType, NESTED_TYPES)
    ]
    non_finite = any_of(
        has_non_finite(column(field.name), field.dataType) for field in nested_fields
    )
    observed_df, observation = observe_metrics(df, set_aside=F.count_if(non_finite))
    json_columns = {
        field.name: to_json_text(column(field.name), field.dataType)
        for field in nested_fields
    }
    write(
        observed_df.filter(~non_finite).withColumns(json_columns),
        target,
        CreateDisposition.CREATE_IF_NEEDED,
    )
    if observation.get["set_aside"]:
        log.warning(
            "Set aside %d rows for %s with NaN or an infinity",
            observation.get["set_aside"],
            target.name,
        )
    return df.filter(non_finite)


def read_json_as_nested(table: Table, schema: StructType) -> DataFrame:
    """Read a table written by :func:`write_nested_as_json`, restoring its original ``schema``."""
    nested_fields = [
        field for field in schema if isinstance(field.dataType, NESTED_TYPES)
    ]
    decoded_columns = {
        field.name: from_json_text(column(field.name), field.dataType)
        for field in nested_fields
    }
    return table.read().select(columns(schema.names)).withColumns(decoded_columns)


@dataclass(frozen=True)
class ChildTable:
    """The target for an exploded array. ``element`` names the value column; ``<element>_no`` is the 1-based index."""

    table: Table
    element: str


def split_into_tables(
    df: DataFrame, key: Names, parent: Table, children: Mapping[str, ChildTable]
) -> None:
    """Append nested rows to a parent table and then to one child table per array column, creating them if needed.

    Structs are flattened to one column per field, named ``<struct>_<field>``. Each child row includes its parent's key.
    """

    def write_child(array_col: str) -> None:
        child = children[array_col]
        position_col = f"{child.element}_no"
        exploded_df = df.select(
            *columns(key),
            F.posexplode(column(array_col)).alias(position_col, child.element),
        )
        child_df = exploded_df.withColumn(position_col, column(position_col) + 1)
        write(
            _flatten_structs(child_df), child.table, CreateDisposition.CREATE_IF_NEEDED
        )

    with staged(df) as df:
        write(
            _flatten_structs(df.drop(*children)),
            parent,
            CreateDisposition.CREATE_IF_NEEDED,
        )
        run_concurrently(df.sparkSession, write_child, children)


def _flatten_structs(df: DataFrame) -> DataFrame:
    def iter_leaf_columns(
        struct_col: Column, schema: StructType, prefix: str
    ) -> Iterator[Column]:
        for field in schema:
            if isinstance(field.dataType, StructType):
                yield from iter_leaf_columns(
                    struct_col[field.name], field.dataType, f"{prefix}{field.name}_"
                )
            else:
                yield struct_col[field.name].alias(prefix + field.name)

    return df.select(*iter_leaf_columns(F.struct(*columns(df.columns)), df.schema, ""))
