"""Change data capture (CDC) operators: deduplication, merge diffs and SCD Type 2 history."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sqlferry.functions.logic import any_of
from sqlferry.functions.names import Names, as_list, column, columns
from sqlferry.operators.joins import prefilter_lookup
from sqlferry.operators.ordering import LagLead, RunningSum, with_group_windows
from sqlferry.runtime import materialize, ensure_rereadable

ACTION = "action"
IS_DELETED = "is_deleted"
INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"


@dataclass(frozen=True)
class ChangeFeed:
    """The key and metadata column names of a CDC feed. All other columns hold the row's after-image.

    ``sequence`` is the position in the source log and alone determines the order. Rows with the same sequence are
    duplicate deliveries of one change. The ``key`` of a change is never null.
    """

    key: Names
    sequence: str = "change_id"
    operation: str = "change_type"
    delete_operation: str = "delete"
    changed_at: str = "changed_at"
    published_at: str = "published_at"

    def is_delete(self) -> Column:
        """Return whether a change is a delete. Any other operation is an upsert."""
        return column(self.operation).eqNullSafe(self.delete_operation)

    def latest(self, changes_df: DataFrame) -> DataFrame:
        """Return the latest change for each key."""
        return get_latest_per_key(changes_df, self.key, self.sequence)


def get_latest_per_key(
    df: DataFrame, key: Names, order_by: Names, **aggregates: Column
) -> DataFrame:
    """Return the latest row for each key by ``order_by``, plus any per-key ``aggregates``.

    Uses an aggregation instead of a window, so a hot key is reduced to one row per task before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in as_list(key)]
    latest = F.max_by(
        F.struct(*columns(value_cols)), F.struct(*columns(order_by))
    ).alias("_latest")
    grouped_df = df.groupBy(*columns(key)).agg(
        latest, *[expr.alias(name) for name, expr in aggregates.items()]
    )
    output_cols = [
        F.col("_latest")[name].alias(name) if name in value_cols else column(name)
        for name in df.columns
    ]
    return grouped_df.select(*output_cols, *aggregates)


def apply_changes(df: DataFrame, changes_df: DataFrame, feed: ChangeFeed) -> DataFrame:
    """Apply ``changes_df`` to the keyed table ``df``, tolerating out-of-order and duplicate deliveries."""
    upserts_df = (
        feed.latest(changes_df).filter(~feed.is_delete()).select(columns(df.columns))
    )
    unchanged_df = df.join(
        changes_df.select(columns(feed.key)).distinct(), as_list(feed.key), "left_anti"
    )
    return upserts_df.unionByName(unchanged_df)


def find_rows_to_upsert(
    source_df: DataFrame, target_df: DataFrame, key: Names, version: Column
) -> DataFrame:
    """Return source rows that are new or have a strictly greater ``version`` than the target, with their ``action``.

    Keys must be unique on both sides. Only the key and version are read from the target.
    """
    versions_df = target_df.select(
        *columns(key), F.struct(version.alias("version")).alias("_stored")
    )
    is_newer = F.struct(version.alias("version")) > F.col("_stored")
    action = F.when(F.col("_stored").isNull(), INSERTED).when(is_newer, UPDATED)
    joined_df = source_df.join(
        prefilter_lookup(versions_df, source_df, key), as_list(key), "left"
    )
    return joined_df.select(*columns(source_df.columns), action.alias(ACTION)).filter(
        F.col(ACTION).isNotNull()
    )


def diff_snapshot(
    snapshot_df: DataFrame, target_df: DataFrame, key: Names
) -> DataFrame:
    """Return the merged values, ``is_deleted`` and ``action`` for every key in the snapshot or the target.

    ``action`` is null for unchanged rows. A row missing from the snapshot keeps its target values and is
    soft-deleted. Keys must be unique on both sides, and ``target_df`` must have an ``is_deleted`` column.
    """
    value_cols = [name for name in snapshot_df.columns if name not in as_list(key)]
    new = F.col("_new")
    old = F.col("_old")
    was_deleted = F.col(IS_DELETED).eqNullSafe(True)
    joined_df = snapshot_df.select(
        *columns(key), F.struct(*columns(value_cols)).alias("_new")
    ).join(
        target_df.select(
            *columns(key), F.struct(*columns(value_cols)).alias("_old"), IS_DELETED
        ),
        as_list(key),
        "full",
    )
    action = (
        F.when(new.isNull(), F.when(~was_deleted, DELETED))
        .when(old.isNull() | was_deleted, INSERTED)
        .when(any_of(~new[name].eqNullSafe(old[name]) for name in value_cols), UPDATED)
    )
    merged_cols = [
        F.when(new.isNull(), old[name]).otherwise(new[name]).alias(name)
        for name in value_cols
    ]
    return joined_df.select(
        *columns(key),
        *merged_cols,
        new.isNull().alias(IS_DELETED),
        action.alias(ACTION),
    )


def build_scd2_history(
    snapshot_df: DataFrame,
    changes_df: DataFrame,
    feed: ChangeFeed,
    snapshot_time: Column,
    tracked: Sequence[str],
) -> DataFrame:
    """Build an SCD Type 2 history: every version of each row with its validity period.

    A key's events are its snapshot row, valid from ``snapshot_time``, followed by its changes in log order. A delete
    closes the previous version without creating a new one. The output has the key, ``version_no``, the feed's
    sequence (null for the snapshot row), the ``tracked`` columns, ``valid_from``, ``valid_to`` and ``is_current``.

    Only the changes are sorted. The snapshot, usually far larger, is just joined to each key's first change time.
    """
    snapshot_df = ensure_rereadable(snapshot_df)
    changes_df = ensure_rereadable(changes_df)
    key_cols = columns(feed.key)
    tracked_cols = columns(tracked)
    sequence = column(feed.sequence)
    changed_at = column(feed.changed_at)
    is_version = F.col("_is_version")
    first_changes_df = changes_df.groupBy(*key_cols).agg(
        F.min_by(changed_at, sequence).alias("valid_to")
    )
    initial_df = snapshot_df.select(
        *key_cols,
        *tracked_cols,
        snapshot_time.alias("valid_from"),
        F.lit(1).alias("version_no"),
    )

    change_events_df = changes_df.select(
        *key_cols,
        sequence,
        *tracked_cols,
        changed_at.alias("valid_from"),
        (~feed.is_delete()).cast("int").alias("_is_version"),
    )
    # A key-only seed row counts the snapshot in the version numbering. It sorts first because its sequence is null.
    seed_df = snapshot_df.select(*key_cols, F.lit(1).alias("_is_version")).join(
        first_changes_df, as_list(feed.key), "left_semi"
    )
    events_df = materialize(
        change_events_df.distinct().unionByName(seed_df, allowMissingColumns=True)
    )
    window_cols = {
        "version_no": RunningSum(is_version),
        "valid_to": LagLead(F.col("valid_from"), following=True),
    }
    revisions_df = with_group_windows(
        events_df, feed.key, feed.sequence, window_cols
    ).filter((is_version == 1) & sequence.isNotNull())

    return (
        revisions_df.select(
            *key_cols, "version_no", sequence, *tracked_cols, "valid_from", "valid_to"
        )
        .unionByName(
            initial_df.join(first_changes_df, as_list(feed.key), "left"),
            allowMissingColumns=True,
        )
        .withColumn("is_current", F.col("valid_to").isNull())
    )
