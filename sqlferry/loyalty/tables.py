"""Table names, metadata and SQL resources shared by the loyalty jobs."""

from __future__ import annotations

from importlib import resources
from importlib.resources.abc import Traversable

from sqlferry.operators.changes import ChangeFeed
from sqlferry.plans.incremental import ChangeTime

LEDGER = "points_ledger"
"""One row per entry of points earned or spent."""

REPLICA = "ledger_replica"
"""A copy of the ledger populated by faulty loads, with no primary key and an added ``loaded_at`` column."""

CHANGES = "ledger_changes"
"""The change data capture (CDC) feed of ledger inserts, updates and deletes."""

ACCOUNTS = "user_accounts"
"""One row per member, with a nested profile and tags."""

MERCHANTS = "merchants"
"""One row per merchant, with the shard that stores its entries."""

MESSAGES = "point_messages"
"""Entries as JSON payloads from a message queue."""

REDEMPTIONS = "staged_redemptions"
"""Staged rows from inbound files, with all values as raw strings."""

BATCHES = "fetch_batches"
"""Raw cursor results from polling the shard databases."""

FETCH_ORDER = ("fetched_at", "batch_id")
LEDGER_FEED = ChangeFeed(key="entry_id")
LEDGER_CHANGE_TIME = ChangeTime(updated="updated_at", created="created_at")


def query_file(name: str) -> Traversable:
    """Return the packaged SQL file for the named source query."""
    return resources.files(__package__) / "queries" / f"{name}.sql"


def load_expected_sql(package: str = __package__) -> dict[str, str]:
    """Load the DuckDB SQL that computes each job's expected output from the same tables, keyed by job name."""
    files = (resources.files(package) / "expected").iterdir()
    return {file.name.removesuffix(".sql"): file.read_text("utf-8") for file in files}
