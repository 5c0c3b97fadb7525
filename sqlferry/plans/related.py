"""Migrate or sample related tables while preserving referential integrity."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial
from graphlib import TopologicalSorter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sqlferry.functions.fingerprints import rows_checksum
from sqlferry.functions.logic import first_matching_label
from sqlferry.functions.names import column, columns
from sqlferry.operators.frames import observe_metrics, union_by_name
from sqlferry.operators.joins import enrich
from sqlferry.runtime import run_independent_steps, staged
from sqlferry.sinks.base import Table
from sqlferry.sinks.writing import REASON, append_once


@dataclass(frozen=True)
class ForeignKey:
    """A nullable column that references a row in the ``parent`` table."""

    column: str
    parent: str


@dataclass(frozen=True)
class RelatedTable:
    """A source table with its primary key and the constraints that its target enforces."""

    rows: DataFrame
    key: str
    required: Sequence[str] = ()
    foreign_keys: Sequence[ForeignKey] = ()


def count_orphans(tables: Mapping[str, RelatedTable]) -> DataFrame:
    """Return one row per foreign key, counting the rows and distinct keys that have no matching parent.

    The output has ``table_name``, ``column_name``, ``parent_table``, ``row_count``, ``null_rows``, ``orphan_rows``
    and ``orphan_keys``. Rows are aggregated by key before the join, so hot keys do not cause skew.
    """
    key, count = F.col("key"), F.col("count")
    is_orphan = key.isNotNull() & F.col("found").isNull()

    def profile_foreign_key(name: str, fk: ForeignKey) -> DataFrame:
        parent = tables[fk.parent]
        parent_keys_df = parent.rows.select(
            column(parent.key).alias("key"), F.lit(True).alias("found")
        )
        key_counts_df = (
            tables[name].rows.groupBy(column(fk.column).alias("key")).count()
        )
        return key_counts_df.join(parent_keys_df, "key", "left").agg(
            F.lit(name).alias("table_name"),
            F.lit(fk.column).alias("column_name"),
            F.lit(fk.parent).alias("parent_table"),
            F.zeroifnull(F.sum(count)).alias("row_count"),
            F.zeroifnull(F.sum(F.when(key.isNull(), count))).alias("null_rows"),
            F.zeroifnull(F.sum(F.when(is_orphan, count))).alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphan_keys"),
        )

    return union_by_name(
        profile_foreign_key(name, fk)
        for name, table in tables.items()
        for fk in table.foreign_keys
    )


def migrate_related(
    tables: Mapping[str, RelatedTable],
    open_target: Callable[[str], Table],
    open_rejects: Callable[[str], Table],
) -> None:
    """Append each table to its target, parents first, routing rows that violate a constraint to its rejects table.

    The reject reason is the first failed check: ``null_<column>``, then, for a foreign key such as ``user_id``,
    ``unknown_user`` or ``rejected_user``. Rejections therefore cascade through any number of tables. For
    self-referencing tables, see :func:`~sqlferry.operators.hierarchy.assign_load_waves`.

    Each append uses the table's checksum as its load ID, so rerunning after a failure adds only what is missing.
    """
    dependencies = {
        name: [fk.parent for fk in table.foreign_keys] for name, table in tables.items()
    }
    is_accepted = F.col(REASON).isNull()
    key_statuses = {}
    with ExitStack() as stack:
        for name in TopologicalSorter(dependencies).static_order():
            checked_df, observation = observe_metrics(
                _with_reject_reasons(tables[name], key_statuses),
                checksum=rows_checksum(tables[name].rows.schema),
            )
            checked_df = stack.enter_context(staged(checked_df))
            append = partial(append_once, load_id=observation.get["checksum"])
            run_independent_steps(
                checked_df.sparkSession,
                partial(
                    append,
                    checked_df.filter(is_accepted).drop(REASON),
                    open_target(name),
                ),
                partial(append, checked_df.filter(~is_accepted), open_rejects(name)),
            )
            key_statuses[name] = checked_df.select(
                column(tables[name].key), is_accepted
            )


def _with_reject_reasons(
    table: RelatedTable, key_statuses: Mapping[str, DataFrame]
) -> DataFrame:
    checks = [(f"null_{name}", column(name).isNull()) for name in table.required]
    lookups = {}
    for fk in table.foreign_keys:
        accepted_col = f"_accepted_{fk.column}"
        entity_name = fk.column.removesuffix("_id")
        lookups[fk.column] = key_statuses[fk.parent].toDF(fk.column, accepted_col)
        checks.append(
            (
                f"unknown_{entity_name}",
                column(fk.column).isNotNull() & column(accepted_col).isNull(),
            )
        )
        checks.append((f"rejected_{entity_name}", ~column(accepted_col)))
    enriched_df = enrich(table.rows, lookups, table.key)
    return enriched_df.select(
        *columns(table.rows.columns), first_matching_label(checks).alias(REASON)
    )


def filter_related_rows(df: DataFrame, selected_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` occurs in ``selected_df``: the children of selected parents, or vice versa."""
    keys_df = (
        selected_df.select(column(key)).distinct().withColumn("_linked", F.lit(True))
    )
    return enrich(df, {key: keys_df}).filter(F.col("_linked")).drop("_linked")


def in_sample(key: str, fraction: float, seed: int = 0) -> Column:
    """Return a deterministic sampling predicate that hashes only ``seed`` and the key's string value.

    A child's foreign key hashes to the same value as its parent's key, so both tables can be sampled without a join.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("fraction must lie between 0 and 1")
    normalized_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), column(key).cast("string")), 11
    ) / float(2**53)
    return normalized_hash < fraction


def copy_sample(
    parent_df: DataFrame,
    child_df: DataFrame,
    key: str,
    fraction: float,
    targets: tuple[Table, Table],
    seed: int = 0,
) -> None:
    """Create or replace two tables with a sample of the parents and all children of the sampled parents."""
    is_sampled = in_sample(key, fraction, seed)
    parent_target, child_target = targets
    parent_target.recreate(parent_df.filter(is_sampled))
    child_target.recreate(
        filter_related_rows(child_df.filter(is_sampled), parent_target.read(), key)
    )
