"""Read a consistent snapshot of a table in parallel during concurrent writes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from sqlferry.functions.names import as_list, column
from sqlferry.operators.changes import ChangeFeed, apply_changes
from sqlferry.runtime import materialize
from sqlferry.sources.base import Relation, Source, Splitting


@dataclass(frozen=True)
class ConsistentRead:
    """A table snapshot as of ``position`` in its change log. A CDC stream can resume from that position."""

    rows: DataFrame
    position: int | None


def read_consistent(
    source: Source,
    table: str,
    change_log: str,
    feed: ChangeFeed,
    splitting: Splitting | None = None,
) -> ConsistentRead:
    """Read a consistent snapshot of ``table`` in parallel, without locks or a long-running transaction.

    Each split reads the table at a different time. Only rows that changed during the read can be stale, missing or
    duplicated, and all such changes fall between the low and high watermarks: the log positions before and after
    the read. Replaying that range yields the table as of the high watermark (Andreakis and Papapanagiotou, "DBLog:
    A Watermark Based Change-Data-Capture Framework", 2020).

    The ``change_log`` table must be written in the same transaction as each change, and sequenced in commit order.
    """
    log_relation = Relation(change_log)
    sequence = column(feed.sequence)
    low_watermark = source.greatest(log_relation, feed.sequence)
    raw_snapshot_df = materialize(
        source.read(table, splitting=splitting or Splitting(as_list(feed.key)[0]))
    )
    high_watermark = source.greatest(log_relation, feed.sequence)
    if high_watermark == low_watermark:
        return ConsistentRead(raw_snapshot_df, high_watermark)
    in_replay_range = (
        sequence <= high_watermark
        if low_watermark is None
        else sequence.between(low_watermark + 1, high_watermark)
    )
    return ConsistentRead(
        apply_changes(
            raw_snapshot_df, source.scan(log_relation).filter(in_replay_range), feed
        ),
        high_watermark,
    )
