"""Checkpointed copies that can resume after an interruption at any point."""

from __future__ import annotations

import threading

from sqlferry.operators.frames import literal_frame
from sqlferry.operators.ranges import KeyRanges
from sqlferry.runtime import run_concurrently, unique_name
from sqlferry.sinks.base import Table
from sqlferry.sources.base import DEFAULT_SPLITTING, Relation, Source, Splitting

# One row stores the split plan; every other row records a completed split.
PROGRESS_SCHEMA = "copy_id string, ranges string, finished_split int"


def resumable_copy(
    source: Source,
    relation: Relation,
    target: Table,
    progress: Table,
    splitting: Splitting = DEFAULT_SPLITTING,
    max_concurrent_splits: int = 8,
) -> int:
    """Append ``relation`` to ``target`` in splits, and return the number of splits processed by this run.

    The first run saves the key ranges in ``progress``, which must be dedicated to this copy. Later runs skip the
    splits recorded there as completed. Each split has its own load ID, so a split that was written but not yet
    checkpointed is not written twice.
    """

    def save_checkpoint(*entry: object) -> None:
        with checkpoint_lock:
            progress.append(literal_frame(source.spark, [entry], PROGRESS_SCHEMA))

    def copy_split(split_no: int) -> None:
        target.append(
            source.scan_range(relation, ranges, split_no),
            load_id=f"{copy_id}_{split_no}",
        )
        save_checkpoint(copy_id, None, split_no)

    checkpoint_lock = threading.Lock()
    progress.create_if_missing(literal_frame(source.spark, [], PROGRESS_SCHEMA).schema)
    target.create_if_missing(source.scan(relation).schema, track_loads=True)

    checkpoints = progress.read().collect()
    plan = next((entry for entry in checkpoints if entry.ranges is not None), None)
    if plan:
        copy_id = plan.copy_id
        ranges = KeyRanges.from_json(plan.ranges)
    else:
        copy_id = unique_name("copy")
        ranges = source.plan_splits(relation, splitting)
        save_checkpoint(copy_id, ranges.to_json(), None)

    pending_splits = sorted(
        set(range(ranges.count)) - {entry.finished_split for entry in checkpoints}
    )
    run_concurrently(source.spark, copy_split, pending_splits, max_concurrent_splits)
    return len(pending_splits)
