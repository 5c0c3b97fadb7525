"""Merge-on-read for warehouse tables: deltas are stored separately and applied by a view until compaction."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sqlferry.functions.logic import all_of
from sqlferry.functions.names import columns, quote_identifier
from sqlferry.operators.changes import get_latest_per_key
from sqlferry.runtime import shuffle_partitions
from sqlferry.sinks.partitioning import Partitioning

IS_DELETE = "_is_delete"

DELTA_PARTITIONING = Partitioning("sqlferry_delta", "0")
"""One numbered partition per merge, so that committing a merge is a single catalog operation."""


def build_merge_on_read_sql(
    base_table: str,
    deltas_table: str,
    col_names: Sequence[str],
    key: Sequence[str],
    partitioning: Partitioning | None,
) -> str:
    """Build SQL that unions unchanged base rows with the latest version of each changed key, omitting deleted keys.

    Only the deltas are sorted, and only their keys are joined to the base table. Within a delta, deletes are applied
    before upserts.
    """
    column_list = ", ".join(columns(col_names))
    key_list = ", ".join(columns(key))
    partition_col, partition_expr = (
        (f", {quote_identifier(partitioning.name)}", f", {partitioning.expression}")
        if partitioning
        else ("", "")
    )
    row_number_expr = f"row_number() OVER (PARTITION BY {key_list} ORDER BY {DELTA_PARTITIONING.name} DESC, {IS_DELETE})"
    return f"""
        SELECT {column_list}{partition_col} FROM {base_table} LEFT ANTI JOIN (SELECT {key_list} FROM {deltas_table}) USING ({key_list})
        UNION ALL
        SELECT {column_list}{partition_expr}
        FROM (SELECT *, {row_number_expr} AS _age FROM {deltas_table})
        WHERE _age = 1 AND NOT {IS_DELETE}
    """


def get_latest_upserts(deltas: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the latest upsert for each key, excluding keys deleted by a later delta.

    Spark sizes tasks by compressed bytes, and deletes are so small that a single task would sort millions of them.
    To avoid this, deletes are shuffled without their null columns into partitions that Spark will not coalesce.
    """
    upserts = get_latest_per_key(
        deltas.filter(~F.col(IS_DELETE)), key, DELTA_PARTITIONING.name
    )
    deletes = deltas.filter(F.col(IS_DELETE)).select(
        *columns(key), DELTA_PARTITIONING.name
    )
    deletes = deletes.repartition(
        shuffle_partitions(deltas.sparkSession), *columns(key)
    )
    keys_match = all_of(
        F.col(f"_upsert.{name}") == F.col(f"_delete.{name}") for name in columns(key)
    )
    is_later_delete = F.col(f"_delete.{DELTA_PARTITIONING.name}") > F.col(
        f"_upsert.{DELTA_PARTITIONING.name}"
    )
    return upserts.alias("_upsert").join(
        deletes.alias("_delete"), keys_match & is_later_delete, "left_anti"
    )
