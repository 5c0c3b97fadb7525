"""Streaming change data capture (CDC) jobs that handle late, duplicate and out-of-order events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from sqlferry.functions.logic import all_of
from sqlferry.functions.names import Names, as_list, column, columns, find_field
from sqlferry.functions.times import micros_between, truncate_to_hour
from sqlferry.operators.changes import ACTION, UPDATED, ChangeFeed, find_rows_to_upsert
from sqlferry.operators.joins import prefilter_lookup, semi_join
from sqlferry.runtime import staged
from sqlferry.sinks.base import Table
from sqlferry.sinks.idempotent import insert_new_keys
from sqlferry.streaming.runner import StreamSettings, start_stream

LAST_CHANGE_ID = "last_change_id"


def apply_change_stream(
    changes_df: DataFrame,
    target: Table,
    tombstones: Table,
    feed: ChangeFeed,
    settings: StreamSettings,
) -> StreamingQuery:
    """Merge each micro-batch of changes into an existing keyed table, adding a ``last_change_id`` column to it.

    A change is applied only if its sequence number is higher than the last one applied to its key. Sequence numbers
    of deletes are stored in the narrow ``tombstones`` table, so that a stale change cannot reinsert a deleted row.
    """
    schema = target.schema()
    target_col_names = {name.lower() for name in schema.names}
    data_cols = columns(
        [name for name in changes_df.columns if name.lower() in target_col_names]
    )
    sequence = F.col(LAST_CHANGE_ID)
    is_delete = F.col("_is_delete")

    def process_batch(batch_df: DataFrame, _load_id: str) -> None:
        metadata_cols = column(feed.sequence).alias(
            LAST_CHANGE_ID
        ), feed.is_delete().alias("_is_delete")
        latest_df = feed.latest(batch_df).select(*data_cols, *metadata_cols)
        candidates_df = _drop_tombstoned_changes(
            latest_df, tombstones.read_near(batch_df, feed.key), feed.key
        )
        with staged(
            find_rows_to_upsert(
                candidates_df, target.read_near(batch_df, feed.key), feed.key, sequence
            )
        ) as pending_df:
            # Write tombstones first. If the job stops before the merge, the replay still finds the rows to delete.
            tombstones.append(
                pending_df.filter(is_delete)
                .select(*columns(feed.key), sequence)
                .hint("rebalance")
            )
            deletes_df = pending_df.filter(is_delete & (F.col(ACTION) == UPDATED))
            target.merge(
                pending_df.filter(~is_delete).select(*data_cols, sequence),
                feed.key,
                deletes_df,
            )

    key_fields = [find_field(schema, name) for name in as_list(feed.key)]
    tombstones.create_if_missing(
        StructType(key_fields).add(LAST_CHANGE_ID, "long"), key=feed.key
    )
    target.add_missing_columns(StructType().add(LAST_CHANGE_ID, "long"))
    return start_stream(changes_df, settings, process_batch)


def _drop_tombstoned_changes(
    changes_df: DataFrame, tombstones_df: DataFrame, key: Names
) -> DataFrame:
    lookup_df = prefilter_lookup(tombstones_df, changes_df, key).alias("deletion")
    keys_match = all_of(
        F.col(f"change.{name}") == F.col(f"deletion.{name}") for name in columns(key)
    )
    is_tombstone_newer = F.col(f"deletion.{LAST_CHANGE_ID}") > F.col(
        f"change.{LAST_CHANGE_ID}"
    )
    return changes_df.alias("change").join(
        lookup_df, keys_match & is_tombstone_newer, "left_anti"
    )


def track_feed_lag(
    changes_df: DataFrame,
    feed: ChangeFeed,
    event_log: Table,
    hourly_metrics: Table,
    settings: StreamSettings,
    late_after: timedelta = timedelta(minutes=10),
) -> StreamingQuery:
    """Maintain the feed's volume and lag metrics in ``hourly_metrics``, with one row per event-time hour.

    The columns are ``hour_start``, ``change_count``, ``delete_count``, ``late_count``, ``min_lag_micros`` and
    ``max_lag_micros``. The narrow ``event_log`` table stores deduplicated changes. Hours affected by a batch are
    recomputed from it rather than incremented, so a replayed batch cannot double count. Missing tables are created.
    In the warehouse, ``event_log`` is partitioned by day, so a late change scans its own partition and no later ones.
    """
    events_df = changes_df.select(
        column(feed.sequence),
        truncate_to_hour(column(feed.changed_at)).alias("hour_start"),
        feed.is_delete().alias("is_delete"),
        micros_between(column(feed.changed_at), column(feed.published_at)).alias(
            "lag_micros"
        ),
    )

    def process_batch(batch_df: DataFrame, _load_id: str) -> None:
        insert_new_keys(batch_df, event_log, ["hour_start", feed.sequence])
        # Aggregate before joining to avoid skew: a single hour can contain a large fraction of all changes.
        hourly_df = _aggregate_by_hour(
            event_log.read_near(batch_df, "hour_start"), late_after
        )
        with staged(semi_join(hourly_df, batch_df, "hour_start")) as affected_hours_df:
            hourly_metrics.merge(affected_hours_df, "hour_start")

    event_log.prefer_days("hour_start")
    hourly_metrics.create_if_missing(
        _aggregate_by_hour(events_df, late_after).schema, key="hour_start"
    )
    return start_stream(events_df, settings, process_batch)


def _aggregate_by_hour(events_df: DataFrame, late_after: timedelta) -> DataFrame:
    lag = F.col("lag_micros")
    return events_df.groupBy("hour_start").agg(
        F.count("*").alias("change_count"),
        F.count_if("is_delete").alias("delete_count"),
        F.count_if(lag > late_after // timedelta(microseconds=1)).alias("late_count"),
        F.min(lag).alias("min_lag_micros"),
        F.max(lag).alias("max_lag_micros"),
    )
