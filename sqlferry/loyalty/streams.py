"""Structured Streaming jobs for the loyalty message queue and the ledger's change feed.

Each job takes a streaming DataFrame with the schema of ``point_messages`` or ``ledger_changes``, from any
replayable source, and returns the running query.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from sqlferry.loyalty.tables import ACCOUNTS, LEDGER_FEED, MERCHANTS
from sqlferry.runtime import ensure_rereadable
from sqlferry.session import allow_repeated_json_keys
from sqlferry.sinks.base import Table
from sqlferry.sources.base import Source
from sqlferry.streaming.changes import apply_change_stream, track_feed_lag
from sqlferry.streaming.loads import append_stream, insert_stream, load_message_stream
from sqlferry.streaming.runner import StreamSettings
from sqlferry.streaming.totals import AggregationSpec, maintain_totals

ENTRY_MESSAGE_SCHEMA = "user_id bigint, entry_type string, points bigint, note string"
USER_TOTALS_SUMMARY = AggregationSpec(
    "user_id", {"points_sum": "points", "amount_sum": "amount"}, count="entry_count"
)


def load_messages(
    messages: DataFrame, target: Table, dead_letters: Table, settings: StreamSettings
) -> StreamingQuery:
    """Load deduplicated messages as typed rows, routing payloads that are not JSON objects to the dead-letter table."""
    allow_repeated_json_keys(messages.sparkSession)
    return load_message_stream(
        messages,
        "message_id",
        "payload",
        ENTRY_MESSAGE_SCHEMA,
        target,
        dead_letters,
        settings,
    )


def archive_changes(
    changes: DataFrame, archives: Sequence[Table], settings: StreamSettings
) -> StreamingQuery:
    """Append every change event, including redeliveries, to each archive table as an identical audit trail."""
    audit_trail = changes.select(
        "change_id", "change_type", "entry_id", "points", "note", "changed_at"
    )
    return append_stream(audit_trail, archives, settings)


def follow_ledger(
    changes: DataFrame, ledger: Table, deletions: Table, settings: StreamSettings
) -> StreamingQuery:
    """Merge the change feed into a copy of the ledger, applying the latest change per entry in log order."""
    return apply_change_stream(changes, ledger, deletions, LEDGER_FEED, settings)


def load_activity(
    changes: DataFrame, source: Source, target: Table, settings: StreamSettings
) -> StreamingQuery:
    """Load deduplicated inserts and updates, enriched with account tier and merchant details as of stream start."""
    upserts = changes.filter(~LEDGER_FEED.is_delete())
    activity = upserts.select(
        "change_id", "entry_id", "user_id", "merchant_id", "points", "changed_at"
    )
    lookups = {
        "user_id": ensure_rereadable(source.read(ACCOUNTS).select("user_id", "tier")),
        "merchant_id": ensure_rereadable(
            source.read(MERCHANTS).select("merchant_id", "merchant_name", "sector")
        ),
    }
    return insert_stream(activity, target, "change_id", settings, lookups)


def monitor_feed(
    changes: DataFrame, seen: Table, hourly: Table, settings: StreamSettings
) -> StreamingQuery:
    """Track the change feed's hourly volume and lag in ``hourly``. A change is late if its lag exceeds ten minutes."""
    return track_feed_lag(changes, LEDGER_FEED, seen, hourly, settings)


def total_by_user(
    changes: DataFrame,
    ledger: DataFrame,
    contributions: Table,
    totals: Table,
    settings: StreamSettings,
) -> StreamingQuery:
    """Maintain each user's entry count, points and amount in ``totals``, seeded from the initial ledger snapshot."""
    projected = changes.select(
        "change_id", "change_type", "entry_id", "user_id", "points", "amount"
    )
    return maintain_totals(
        projected,
        LEDGER_FEED,
        ledger,
        USER_TOTALS_SUMMARY,
        contributions,
        totals,
        settings,
    )
