"""Idempotent loads: rerunning with the same input inserts no new rows.

Each load creates the target table if needed and returns the number of rows inserted.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sqlferry import jvm
from sqlferry.functions.logic import any_of
from sqlferry.functions.names import Names, as_list, column
from sqlferry.operators.frames import observe_metrics
from sqlferry.operators.identity import ROW_ID, with_content_ids, with_copy_ids
from sqlferry.operators.joins import (
    find_missing_keys,
    prefilter_lookup,
    semi_join,
    anti_join,
)
from sqlferry.runtime import staged
from sqlferry.sinks.base import KeySpan, Table


def insert_new_keys(
    rows: DataFrame,
    target: Table,
    key: Names,
    is_unique: bool = False,
    span: KeySpan | None = None,
) -> int:
    """Append one row for each key missing from the target. Existing rows are never updated.

    Set ``is_unique`` to skip a shuffle if ``rows`` is already deduplicated by key. Pass a precomputed key range as
    ``span`` to avoid an extra scan.
    """
    with new_keys(rows, target, key, is_unique, span) as new_df:
        target.create_if_missing(rows.schema, key=key)
        return target.append(new_df)


def insert_new_distinct_rows(rows: DataFrame, target: Table) -> int:
    """Append new rows, deduplicated by a ``row_id`` derived from their values. Use for input without a key."""
    return insert_new_keys(with_content_ids(rows), target, ROW_ID, is_unique=True)


def insert_new_rows_with_duplicates(rows: DataFrame, target: Table) -> int:
    """Like :func:`insert_new_distinct_rows`, but preserve duplicate rows, numbering them with ``copy_no``."""
    return insert_new_keys(with_copy_ids(rows), target, ROW_ID, is_unique=True)


@contextmanager
def new_keys(
    rows: DataFrame,
    target: Table,
    key: Names,
    is_unique: bool = False,
    span: KeySpan | None = None,
) -> Iterator[DataFrame]:
    """Yield a DataFrame with one input row per key missing from the target, valid only inside the ``with`` block.

    If the target is too large to broadcast, only the keys are compared first. Retries and nightly reloads have few new
    keys, so the input can then be filtered during the scan instead of being fully shuffled.
    """
    deduped_df = rows if is_unique else rows.dropDuplicates(as_list(key))
    if not target.exists():
        yield deduped_df
        return
    target_df = target.read_near(rows, key, span)
    if jvm.fits_broadcast(target_df):
        yield anti_join(deduped_df, target_df, key)
        return

    has_null = any_of(column(name).isNull() for name in as_list(key))
    missing_keys, observation = observe_metrics(
        find_missing_keys(rows, prefilter_lookup(target_df, rows, key), key),
        with_null=F.count_if(has_null),
    )
    with staged(missing_keys) as missing_keys:
        if observation.get["rows"] == 0:
            yield deduped_df.limit(0)
        elif observation.get["with_null"]:
            yield semi_join(deduped_df, missing_keys, key)
        else:
            # Unlike a null-safe join, a plain equi-join can reuse the deduplication shuffle.
            yield deduped_df.join(missing_keys, as_list(key), "left_semi")
