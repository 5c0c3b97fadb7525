"""Incremental updates and archival criteria for an existing, keyed replica of the ledger.

Each update returns the updated replica. Its ``action`` column records what the latest run did to each row.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sqlferry.loyalty.tables import LEDGER_CHANGE_TIME
from sqlferry.plans import incremental
from sqlferry.sinks.base import Table


def upsert_ledger(ledger: DataFrame, copy: Table) -> DataFrame:
    """Upsert entries that are new or have a later change time. All other rows get the action ``kept``."""
    incremental.upsert_newer(
        ledger, copy, "entry_id", LEDGER_CHANGE_TIME.value(), record_action=True
    )
    return copy.read()


def mirror_ledger(ledger: DataFrame, copy: Table) -> DataFrame:
    """Sync the replica with the ledger regardless of change times, soft-deleting entries missing from the ledger."""
    incremental.merge_snapshot(ledger, copy, "entry_id", record_action=True)
    return copy.read()


def is_final_before(cutoff: datetime) -> Column:
    """Return whether an entry is eligible for archival: settled and last changed before ``cutoff`` (UTC)."""
    return F.col("settled") & (
        LEDGER_CHANGE_TIME.value() < F.lit(cutoff.isoformat()).cast("timestamp_ntz")
    )
