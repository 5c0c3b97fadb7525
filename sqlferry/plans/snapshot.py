"""Full snapshots of tables and query results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from sqlferry.errors import IncompleteLoadError
from sqlferry.functions.names import column
from sqlferry.operators.frames import literal_frame
from sqlferry.runtime import run_concurrently
from sqlferry.sinks.base import Table
from sqlferry.sources.base import DEFAULT_SPLITTING, Relation, Source, Splitting, Store
from sqlferry.sources.sql_text import Headers

MANIFEST_SCHEMA = "table_name string, column_count int, row_count bigint, distinct_keys bigint, min_key bigint, max_key bigint"


def snapshot(
    source: Source,
    target: Table,
    *,
    table: str | None = None,
    query: str | None = None,
    sql_url: str | None = None,
    sql_url_headers: Headers = None,
    splitting: Splitting = DEFAULT_SPLITTING,
) -> int:
    """Copy a table or query result to ``target``, preserving its schema.

    The target is created if it does not exist. Otherwise its data and schema are replaced once the copy is complete.
    Returns the number of rows written.
    """
    source_df = source.read(
        table,
        query=query,
        sql_url=sql_url,
        sql_url_headers=sql_url_headers,
        splitting=splitting,
    )
    return target.recreate(source_df)


def snapshot_tables(
    source: Source, tables: Sequence[str], store: Store, manifest: Table
) -> None:
    """Snapshot several tables concurrently, validate their row counts, and write their statistics to ``manifest``.

    Statistics are computed from the target tables, using the first column as the key. The manifest is written last,
    so it only ever describes a complete snapshot.
    """

    def copy_and_validate(name: str) -> tuple:
        target = store.table(name.rpartition(".")[2])
        snapshot(source, target, table=name)
        target_df = target.read()
        key = column(target_df.columns[0])
        integer_key = (
            key
            if isinstance(target_df.schema[0].dataType, IntegralType)
            else F.lit(None).cast("bigint")
        )
        stats = target_df.agg(
            F.count("*"), F.count_distinct(key), F.min(integer_key), F.max(integer_key)
        ).first()
        expected_count = source.count(Relation(name)).first().row_count
        if stats[0] != expected_count:
            raise IncompleteLoadError(
                f"{name} has {expected_count} rows but its copy has {stats[0]}"
            )
        return (name, len(target_df.columns), *stats)

    if len({name.rpartition(".")[2].lower() for name in tables}) < len(tables):
        raise ValueError(f"Two of {list(tables)} would be copied to the same table")
    manifest.recreate(
        literal_frame(
            source.spark,
            run_concurrently(source.spark, copy_and_validate, tables),
            MANIFEST_SCHEMA,
        )
    )
