"""Incremental loads that keep a target table up to date without a full reload."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sqlferry import jvm
from sqlferry.errors import FerryError, IncompleteLoadError
from sqlferry.functions.logic import is_one_of
from sqlferry.functions.names import Names, as_list, column, columns
from sqlferry.operators import changes as versions
from sqlferry.operators.changes import (
    ACTION,
    DELETED,
    INSERTED,
    IS_DELETED,
    UPDATED,
    ChangeFeed,
)
from sqlferry.operators.frames import observe_metrics
from sqlferry.operators.joins import semi_join, anti_join
from sqlferry.operators.reconcile import compare_checksums
from sqlferry.runtime import materialize, ensure_rereadable, staged, unique_name
from sqlferry.sinks.base import Table
from sqlferry.sinks.idempotent import new_keys
from sqlferry.sinks.partitioning import BY_LOAD, partition_values
from sqlferry.sinks.warehouse_table import WarehouseTable

log = logging.getLogger(__name__)

CHANGE_TIME = "change_time"
KEPT, UNCHANGED = "kept", "unchanged"


@dataclass(frozen=True)
class ChangeTime:
    """A row's last-modified time: its update time, or its creation time if it was never updated."""

    updated: str = "updated_at"
    created: str = "created_at"

    def value(self) -> Column:
        """Return the change time as a column expression."""
        return F.coalesce(column(self.updated), column(self.created))

    def is_after(self, timestamp: Column) -> Column:
        """Return ``value() > timestamp`` as a predicate that can use a database index or Parquet statistics."""
        updated = column(self.updated)
        return (updated > timestamp) | (
            updated.isNull() & (column(self.created) > timestamp)
        )


def extract_since_watermark(
    df: DataFrame,
    change_time: ChangeTime,
    target: Table,
    watermarks: Table,
    initial_load_df: DataFrame | None = None,
) -> None:
    """Append rows changed after the saved watermark, with a ``change_time`` column, then advance the watermark.

    The initial watermark is the latest change time in ``initial_load_df``; without one, all rows are extracted. Each
    extract is committed atomically and the watermark is derived from the target, so a failure between writing the
    rows and saving the watermark neither duplicates nor skips rows.
    """

    def watermark_literal(watermark: str) -> Column:
        return F.lit(watermark).cast(timestamped_df.schema[CHANGE_TIME].dataType)

    def advance_watermark(watermark: str | None) -> str | None:
        newer_df = (
            target.read()
            if watermark is None
            else target.read().filter(F.col(CHANGE_TIME) > watermark_literal(watermark))
        )
        (max_change_time,) = newer_df.agg(F.max(CHANGE_TIME).cast("string")).first()
        if max_change_time:
            watermarks.append(
                df.sparkSession.range(1, numPartitions=1).select(
                    watermark_literal(max_change_time).alias("watermark")
                )
            )
        return max_change_time or watermark

    timestamped_df = df.withColumn(CHANGE_TIME, change_time.value())
    target.create_if_missing(timestamped_df.schema, track_loads=True, key=CHANGE_TIME)
    if not watermarks.exists():
        baseline_df = df.limit(0) if initial_load_df is None else initial_load_df
        watermarks.recreate(
            baseline_df.agg(F.max(change_time.value()).alias("watermark"))
        )

    start = advance_watermark(
        watermarks.read().agg(F.max("watermark").cast("string")).first()[0]
    )
    changed_df = (
        timestamped_df
        if start is None
        else timestamped_df.filter(change_time.is_after(watermark_literal(start)))
    )
    if not changed_df.isEmpty():
        target.append(changed_df, load_id=unique_name("extract"))
        advance_watermark(start)


def extract_with_lookback(
    df: DataFrame,
    change_time: ChangeTime,
    key: Names,
    target: Table,
    lookback: timedelta,
) -> None:
    """Append row versions missing from the target, starting ``lookback`` before its latest ``change_time``.

    Unlike a strict watermark, this also captures rows that were backdated or committed late. To choose ``lookback``,
    see :func:`~sqlferry.operators.lateness.count_late_rows_by_lookback`.
    """
    timestamped_df = df.withColumn(CHANGE_TIME, change_time.value())
    start = (
        target.exists()
        and target.read().agg((F.max(CHANGE_TIME) - lookback).cast("string")).first()[0]
    )
    if start:
        timestamped_df = timestamped_df.filter(
            change_time.is_after(
                F.lit(start).cast(timestamped_df.schema[CHANGE_TIME].dataType)
            )
        )
    with new_keys(timestamped_df, target, [CHANGE_TIME, *as_list(key)]) as missing_df:
        target.create_if_missing(
            timestamped_df.schema, track_loads=True, key=CHANGE_TIME
        )
        target.append(missing_df, load_id=unique_name("extract"))


def upsert_newer(
    df: DataFrame,
    target: Table,
    key: Names,
    version: Column,
    record_action: bool = False,
) -> dict[str, int]:
    """Insert new keys, update target rows that have a lower ``version``, and return the row count per action.

    Only inserted and updated rows are sent to the target. With ``record_action``, the target's ``action`` column
    records what this run did to each row: ``inserted``, ``updated`` or ``kept``.
    """
    changes_df = versions.find_rows_to_upsert(df, target.read(), key, version)
    return _merge_changes(
        changes_df,
        target,
        key,
        {ACTION: KEPT} if record_action else {},
        [INSERTED, UPDATED],
    )


def merge_snapshot(
    snapshot_df: DataFrame, target: Table, key: Names, record_action: bool = False
) -> dict[str, int]:
    """Merge a full snapshot into the target, soft-deleting missing rows. ``is_deleted`` is true only for those rows.

    Returns the row count per action. As in :func:`upsert_newer`, only changed rows are sent; all other rows have the
    action ``unchanged``.
    """
    target_df = target.read()
    if IS_DELETED not in map(str.lower, target_df.columns):
        target_df = target_df.withColumn(IS_DELETED, F.lit(False))
    target_df = target_df.unionByName(snapshot_df.limit(0), allowMissingColumns=True)
    audit_defaults = {IS_DELETED: False} | (
        {ACTION: UNCHANGED} if record_action else {}
    )
    changes_df = versions.diff_snapshot(snapshot_df, target_df, key)
    return _merge_changes(
        changes_df, target, key, audit_defaults, [INSERTED, UPDATED, DELETED, None]
    )


def _merge_changes(
    changes_df: DataFrame,
    target: Table,
    key: Names,
    audit_defaults: dict[str, bool | str],
    actions: list[str | None],
) -> dict[str, int]:
    """Merge rows with a non-null action. ``audit_defaults`` holds the audit column values for all other rows."""
    metrics = {
        action or UNCHANGED: F.count_if(F.col(ACTION).eqNullSafe(action))
        for action in actions
    }
    changes_df, observation = observe_metrics(changes_df, **metrics)
    had_audit_columns = not audit_defaults.keys().isdisjoint(
        map(str.lower, target.schema().names)
    )
    with staged(changes_df.filter(F.col(ACTION).isNotNull())) as changes_df:
        counts = {action: observation.get[action] for action in metrics}
        changes_df = changes_df if ACTION in audit_defaults else changes_df.drop(ACTION)
        target.add_missing_columns(changes_df.schema, audit_defaults)
        if had_audit_columns:
            _reset_audit_columns(target, key, audit_defaults)
        if any(counts[action] for action in actions if action):
            target.merge(changes_df, key)
    log.info("Merged into %s: %s", target.name, counts)
    return counts


def _reset_audit_columns(
    target: Table, key: Names, audit_defaults: dict[str, bool | str]
) -> None:
    """Reset the previous run's actions, and fill ``is_deleted`` where another writer left it null."""
    reset_exprs = {
        name: F.lit(default) if name == ACTION else F.coalesce(name, F.lit(default))
        for name, default in audit_defaults.items()
    }
    # Compare as structs to prevent predicate pushdown; some databases cannot compare unbounded text columns.
    stale_df = target.read().filter(
        F.struct(*reset_exprs)
        != F.struct(*[reset_exprs[name].alias(name) for name in reset_exprs])
    )
    with staged(stale_df.withColumns(reset_exprs)) as reset_df:
        if not reset_df.isEmpty():
            target.merge(reset_df, key)


def apply_change_feed(changes_df: DataFrame, target: Table, feed: ChangeFeed) -> None:
    """Merge the latest change per key into the target. The feed must not predate changes already applied."""
    target_columns = {name.lower() for name in target.schema().names}
    shared_columns = columns(
        [name for name in changes_df.columns if name.lower() in target_columns]
    )
    with staged(feed.latest(changes_df)) as latest_df:
        target.merge(
            latest_df.filter(~feed.is_delete()).select(shared_columns),
            feed.key,
            latest_df.filter(feed.is_delete()),
        )


def refresh_partitions(source_df: DataFrame, target: WarehouseTable) -> DataFrame:
    """Sync a partitioned table with ``source_df``, overwriting only the partitions whose checksums differ.

    Returns one row per source or target partition: its value, ``action`` (``added``, ``removed``, ``kept`` or
    ``rewritten``), ``rows_before`` and ``rows_after``. ``rows_after`` is counted in the target after the write, and
    the job fails if it differs from the source row count.
    """
    partitioning = target.partitioning()
    if partitioning in (None, BY_LOAD):
        raise FerryError(f"{target.name} is not partitioned by its own columns")
    source_df = ensure_rereadable(source_df)
    partition_expr = F.expr(partitioning.expression)
    partition_col = partitioning.name
    action = (
        F.when(F.col("matches"), "kept")
        .when(F.col("replica_rows") == 0, "added")
        .when(F.col("source_rows") == 0, "removed")
        .otherwise("rewritten")
    )
    report_df = materialize(
        compare_checksums(
            source_df, target.read(), partition_expr.alias(partition_col)
        ).select(
            column(partition_col),
            action.alias(ACTION),
            F.col("replica_rows").alias("rows_before"),
            "source_rows",
        )
    )
    stale_partitions = partition_values(
        report_df.filter(F.col(ACTION) != "kept"), column(partition_col)
    )
    if stale_partitions:
        target.replace_partitions(
            source_df.filter(is_one_of(partition_expr, stale_partitions)),
            stale_partitions,
        )
    target_counts_df = target.read().groupBy(partition_expr.alias("_stored")).count()
    audit_df = report_df.join(
        target_counts_df, column(partition_col).eqNullSafe(F.col("_stored")), "full"
    )
    audit_df = materialize(audit_df.withColumn("rows_after", F.zeroifnull("count")))
    if mismatch_count := audit_df.filter(
        "rows_after != zeroifnull(source_rows)"
    ).count():
        raise IncompleteLoadError(
            f"{mismatch_count} partitions of {target.name} differ in size from the source after a refresh"
        )
    return audit_df.select(column(partition_col), ACTION, "rows_before", "rows_after")


def deduplicate_in_place(table: Table, key: Names, order_by: Names) -> int:
    """Keep only the latest row per key according to ``order_by``, and return the number of rows removed.

    A table without duplicates is not rewritten. Otherwise, the old rows remain until the rewrite is complete.
    Duplicates are detected from the key columns alone. If the duplicate keys can be broadcast, only their rows are
    shuffled.
    """
    df, rows_per_key = table.read(), F.col("_copies")
    key_counts_df = df.groupBy(*columns(key)).agg(F.count("*").alias("_copies"))
    with staged(key_counts_df.filter(rows_per_key > 1)) as duplicate_keys_df:
        (duplicate_count,) = duplicate_keys_df.agg(
            F.zeroifnull(F.sum(rows_per_key - 1))
        ).first()
        if duplicate_count and jvm.fits_broadcast(duplicate_keys_df):
            latest_df = versions.get_latest_per_key(
                semi_join(df, duplicate_keys_df, key), key, order_by
            )
            table.replace(anti_join(df, duplicate_keys_df, key).unionByName(latest_df))
        elif duplicate_count:
            table.replace(versions.get_latest_per_key(df, key, order_by))
    log.info("Removed %d rows from %s", duplicate_count, table.name)
    return duplicate_count
