"""Migrate related tables, assigning new surrogate keys and remapping foreign keys to match."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sqlferry.functions.logic import any_of
from sqlferry.functions.names import Names, as_list, column, columns
from sqlferry.operators.joins import enrich
from sqlferry.operators.ordering import with_running_total
from sqlferry.plans.related import ForeignKey
from sqlferry.runtime import ensure_rereadable, run_concurrently
from sqlferry.sinks.base import Table
from sqlferry.sources.base import Store

log = logging.getLogger(__name__)

OLD_ID, NEW_ID = "old_id", "new_id"


@dataclass(frozen=True)
class NumberedTable:
    """A source table with its primary key, the sort columns used to assign new keys, and its foreign keys."""

    rows: DataFrame
    key: str
    order_by: Names = ()
    foreign_keys: Sequence[ForeignKey] = ()

    def __post_init__(self) -> None:
        if any(fk.column == self.key for fk in self.foreign_keys):
            raise ValueError(
                f"{self.key} cannot both get numbers of its own and follow another table's"
            )


@dataclass(frozen=True)
class Destination:
    """The outputs for one source table: its ``rows``, its ``key_map`` from ``old_id`` to ``new_id``, and a report.

    The ``dangling`` report contains the ``old_id`` of each row that referenced a missing parent, with the original
    value of each unmatched foreign key in a column of the same name.
    """

    rows: Table
    key_map: Table
    dangling: Table

    @classmethod
    def named(cls, store: Store, name: str) -> Destination:
        """Build a destination from the tables ``<name>``, ``<name>_keys`` and ``<name>_dangling`` in ``store``."""
        return cls(
            store.table(name),
            store.table(f"{name}_keys"),
            store.table(f"{name}_dangling"),
        )


def build_key_map(table: NumberedTable) -> DataFrame:
    """Map each ``old_id`` to a gapless ``new_id`` from 1, sorting ascending by ``order_by`` (nulls first), then key."""
    order_cols = list(dict.fromkeys([*as_list(table.order_by), table.key]))
    numbered_df = with_running_total(
        table.rows.select(columns(order_cols)), order_cols, F.lit(1), "_number"
    )
    return numbered_df.select(
        column(table.key).alias(OLD_ID), F.col("_number").alias(NEW_ID)
    )


def migrate_renumbered(
    tables: Mapping[str, NumberedTable], destinations: Mapping[str, Destination]
) -> dict[str, int]:
    """Create or replace each table's destination, and return the number of rows with dangling references per table.

    Each foreign key is remapped to its parent's new key, or to null if the parent is missing. No rows are dropped.
    All key maps are written first, so self-references are supported, including cyclic ones. The tables are then
    written, parents first. Key assignment depends only on the data, so an interrupted run can safely be retried.
    """
    dependencies = {
        name: {fk.parent for fk in table.foreign_keys} - {name}
        for name, table in tables.items()
    }
    load_order = list(TopologicalSorter(dependencies).static_order())
    tables = {
        name: replace(tables[name], rows=ensure_rereadable(tables[name].rows))
        for name in load_order
    }
    if not tables:
        return {}

    def save_key_map(name: str) -> DataFrame:
        destinations[name].key_map.recreate(build_key_map(tables[name]))
        return ensure_rereadable(destinations[name].key_map.read())

    spark = tables[load_order[0]].rows.sparkSession
    key_maps = dict(zip(tables, run_concurrently(spark, save_key_map, tables)))
    dangling_counts = {
        name: _migrate_renumbered_table(name, table, key_maps, destinations[name])
        for name, table in tables.items()
    }
    log.info("Rows with dangling references: %s", dangling_counts)
    return dangling_counts


def _migrate_renumbered_table(
    name: str,
    table: NumberedTable,
    key_maps: Mapping[str, DataFrame],
    destination: Destination,
) -> int:
    new_fk_cols = {
        fk.column: f"_new_{index}" for index, fk in enumerate(table.foreign_keys)
    }
    lookups = {
        fk.column: key_maps[fk.parent].toDF(fk.column, new_fk_cols[fk.column])
        for fk in table.foreign_keys
    }
    enriched_df = enrich(table.rows, lookups, table.key)

    numbered_df = enriched_df.join(
        key_maps[name].toDF(table.key, "_new_key"), table.key, "left"
    )
    remapped_keys = {
        old: F.col(new) for old, new in (new_fk_cols | {table.key: "_new_key"}).items()
    }
    destination.rows.recreate(
        numbered_df.withColumns(remapped_keys).select(columns(table.rows.columns))
    )

    unmatched_keys = {
        old: F.when(F.col(new).isNull(), column(old))
        for old, new in new_fk_cols.items()
    }
    dangling_df = enriched_df.filter(
        any_of(value.isNotNull() for value in unmatched_keys.values())
    )
    report_columns = [
        column(table.key).alias(OLD_ID),
        *(value.alias(old) for old, value in unmatched_keys.items()),
    ]
    return destination.dangling.recreate(dangling_df.select(report_columns))
