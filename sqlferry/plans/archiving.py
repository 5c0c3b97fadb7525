"""Archive old rows from an operational table, ensuring every row always exists in at least one of the two tables."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sqlferry.errors import IncompleteLoadError
from sqlferry.functions.names import Names, columns
from sqlferry.operators.frames import observe_metrics
from sqlferry.operators.reconcile import compare_checksums
from sqlferry.runtime import ensure_rereadable, staged
from sqlferry.sinks.base import KeySpan, Table
from sqlferry.sinks.idempotent import insert_new_keys

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ArchiveCounts:
    """Counts of rows added to the archive and deleted from the live table in one run."""

    archived: int = 0
    deleted: int = 0


def archive_rows(
    live_table: Table, archive_table: Table, key: Names, is_eligible: Column
) -> ArchiveCounts:
    """Move rows matching ``is_eligible`` from ``live_table``, whose primary key is ``key``, to ``archive_table``.

    Eligible rows that are not yet archived are appended to the archive, which is created if needed. Both tables are
    then re-read. Unless every eligible row has exactly one identical copy in the archive, the job fails and deletes
    nothing. The job is idempotent: a rerun completes an interrupted run without archiving any row twice.
    """
    if live_table.is_same_table(archive_table):
        raise ValueError(f"{live_table.name} cannot be its own archive")
    eligible_df = ensure_rereadable(live_table.read().filter(is_eligible))
    counts = ArchiveCounts()
    archived_count, archived_df = _copy_missing(eligible_df, archive_table, key)
    if archived_df is not None:
        counts = ArchiveCounts(
            archived_count, _delete_verified(live_table, archived_df, key, is_eligible)
        )
        live_table.compact()
    log.info(
        "Moved rows from %s to %s: %s", live_table.name, archive_table.name, counts
    )
    return counts


def _copy_missing(
    eligible_df: DataFrame, archive_table: Table, key: Names
) -> tuple[int, DataFrame | None]:
    """Append unarchived rows and return their count and the archive rows to verify (``None`` if no row is eligible).

    Every action on ``eligible_df`` scans the live table, so its key range is computed once and reused to check for
    emptiness and to prune archive reads before and after the append. A new archive has no other rows, so it needs
    no key range.
    """
    is_new_archive = not archive_table.exists()
    archive_table.create_if_missing(eligible_df.schema, key=key)
    if is_new_archive:
        archived_count = insert_new_keys(
            eligible_df, archive_table, key, is_unique=True
        )
        return archived_count, archive_table.read() if archived_count else None

    key_range = KeySpan.of(eligible_df, key)
    is_empty = key_range.is_empty() if key_range else eligible_df.isEmpty()
    if is_empty:
        return 0, None
    archived_count = insert_new_keys(
        eligible_df, archive_table, key, is_unique=True, span=key_range
    )
    return archived_count, archive_table.read_near(eligible_df, key, key_range)


def _delete_verified(
    live_table: Table, archived_df: DataFrame, key: Names, is_eligible: Column
) -> int:
    """Verify eligible rows against the archive, delete them from the live table and return the deleted count.

    Rows are hashed map-side, so only keys and checksums are shuffled.
    """
    eligible_df = live_table.read().filter(is_eligible)
    compared_df = compare_checksums(
        eligible_df, archived_df, F.struct(*columns(key)).alias("key")
    ).filter("source_rows > 0")
    compared_df, observation = observe_metrics(
        compared_df.select("key", "matches"), wrong=F.count_if(~F.col("matches"))
    )
    with staged(compared_df) as verified_df:
        if mismatch_count := observation.get["wrong"]:
            raise IncompleteLoadError(
                f"{mismatch_count} rows of {live_table.name} differ from their archived copy; none was deleted"
            )
        live_table.merge(eligible_df.limit(0), key, verified_df.select("key.*"))
    return observation.get["rows"]
