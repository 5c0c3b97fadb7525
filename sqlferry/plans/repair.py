"""Repair an inconsistent replica in place and report the changes for each source page."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from sqlferry.errors import IncompleteLoadError, InvalidRowError
from sqlferry.functions.fingerprints import row_digest
from sqlferry.functions.logic import all_of
from sqlferry.functions.names import column, find_field
from sqlferry.operators.frames import literal_frame, observe_metrics
from sqlferry.operators.ordering import with_running_total
from sqlferry.operators.reconcile import cast_to_common_types
from sqlferry.runtime import materialize, ensure_rereadable, staged
from sqlferry.sinks.base import Table
from sqlferry.sources.base import Relation, Source

log = logging.getLogger(__name__)


def repair_copy(
    source_df: DataFrame, target: Table, key: str, page_size: int = 1000
) -> DataFrame:
    """Reconcile ``target`` with ``source_df`` on the primary key ``key``, fixing missing, duplicate or corrupt rows.

    One exact match per source row is kept, all other target rows are deleted, and the remaining source rows are
    inserted. This runs as a single merge that leaves matching keys untouched. Identical rows cannot be distinguished,
    so a key with extra rows has its exact match rewritten; the report counts that row as kept.

    Returns one row per page of ``page_size`` source rows in key order: ``page_offset``, ``rows_before``,
    ``rows_deleted``, ``rows_inserted`` and ``rows_after``. A page spans from its minimum key up to the next page's.
    The first and last pages are open-ended, and an empty source has one page. ``rows_after`` is counted in the target,
    and the job fails if it differs from the source row count. A null key or a duplicate source key fails the job
    before any changes are made.
    """
    if page_size < 1:
        raise ValueError("page_size must be positive")
    return _repair(ensure_rereadable(source_df), target, F.lit(True), key, page_size)


def repair_page(
    source: Source,
    relation: Relation,
    target: Table,
    key: str,
    page_offset: int,
    page_size: int = 1000,
) -> DataFrame:
    """Apply :func:`repair_copy` to one page of a table with an integer key, such as a page that failed to load.

    Pagination is pushed down to database sources, which return only the page plus one extra row whose key is the
    exclusive upper bound.
    """
    if page_size < 1:
        raise ValueError("page_size must be positive")
    page_df = source.read_slice(relation, page_offset, page_size + 1, key)
    if not isinstance(find_field(page_df.schema, key).dataType, IntegralType):
        raise ValueError(
            f"{key!r} is not an integer column, so source and target may sort it differently"
        )
    with staged(page_df) as page_df:
        row_count, min_key, max_key = page_df.agg(
            F.count("*"), F.min(column(key)), F.max(column(key))
        ).first()
        if page_offset and not row_count:
            raise ValueError(f"The source has no page at offset {page_offset}")
        lower_bound = [column(key) >= min_key] if page_offset else []
        upper_bound = [column(key) < max_key] if row_count > page_size else []
        in_key_range = all_of(lower_bound + upper_bound)
        report_df = _repair(
            page_df.filter(in_key_range), target, in_key_range, key, page_size
        )
    return report_df.withColumn("page_offset", F.col("page_offset") + page_offset)


def _repair(
    source_df: DataFrame, target: Table, in_key_range: Column, key: str, page_size: int
) -> DataFrame:
    needs_repair = F.expr("wanted != kept OR rows_before != kept")
    is_invalid_key = F.expr("key IS NULL OR wanted > 1")
    key_stats_df = _compare_keys(source_df, target.read().filter(in_key_range), key)
    key_stats_df, observation = observe_metrics(
        key_stats_df, wrong=F.count_if(needs_repair), unfit=F.count_if(is_invalid_key)
    )
    with staged(key_stats_df) as key_stats_df:
        if invalid_key_count := observation.get["unfit"]:
            raise InvalidRowError(
                f"{invalid_key_count} values of {key} are null or occur twice in the source"
            )
        if observation.get["wrong"]:
            insert_keys_df = (
                key_stats_df.filter(needs_repair)
                .filter("wanted > 0")
                .select("key")
                .toDF(key)
            )
            delete_keys_df = (
                key_stats_df.filter(needs_repair)
                .filter("rows_before > 0")
                .select("key")
                .toDF(key)
            )
            rows_written = target.merge(
                source_df.join(insert_keys_df, key, "left_semi"), key, delete_keys_df
            )
            log.info(
                "Repaired %d keys of %s by inserting %d rows",
                observation.get["wrong"],
                target.name,
                rows_written,
            )
        target_counts_df = (
            target.read()
            .filter(in_key_range)
            .groupBy(column(key).alias("key"))
            .agg(F.count("*").alias("rows_after"))
        )
        with staged(key_stats_df.join(target_counts_df, "key", "full")) as audit_df:
            pages_df = materialize(_aggregate_by_page(audit_df, page_size))
    if mismatch_count := pages_df.filter("rows_after != source_rows").count():
        raise IncompleteLoadError(
            f"{mismatch_count} pages of {target.name} differ in size from the source after a repair"
        )
    return pages_df.drop("source_rows")


def _compare_keys(source_df: DataFrame, target_df: DataFrame, key: str) -> DataFrame:
    """Count source rows (``wanted``), target rows (``rows_before``) and exact matches to keep (``kept``) per key.

    Rows are hashed and partially aggregated map-side, so neither wide rows nor duplicates are shuffled.
    """
    digest_dfs = [
        df.select(
            column(key).alias("key"),
            row_digest(df.schema).alias("digest"),
            F.lit(is_target).alias("is_stored"),
        )
        for df, is_target in zip(
            cast_to_common_types(source_df, target_df), (False, True)
        )
    ]
    count_exprs = F.count_if(~F.col("is_stored")).alias("wanted"), F.count_if(
        "is_stored"
    ).alias("copies")
    digest_counts_df = (
        digest_dfs[0].union(digest_dfs[1]).groupBy("key", "digest").agg(*count_exprs)
    )
    return digest_counts_df.groupBy("key").agg(
        F.sum(F.least("wanted", "copies")).alias("kept"),
        F.sum("wanted").alias("wanted"),
        F.sum("copies").alias("rows_before"),
    )


def _aggregate_by_page(key_stats_df: DataFrame, page_size: int) -> DataFrame:
    """Aggregate per-key counts by page.

    Each key is assigned to the page of the last source row at or before it, which avoids a join on page boundaries.
    """
    cumulative_df = with_running_total(key_stats_df, "key", F.col("wanted"), "through")
    paged_df = cumulative_df.withColumn(
        "page_offset", F.expr(f"greatest(through - 1, 0) div {page_size} * {page_size}")
    )
    first_page_df = literal_frame(
        key_stats_df.sparkSession, [(0,)], "page_offset bigint"
    )
    metrics = {
        "rows_before": "rows_before",
        "rows_deleted": "rows_before - kept",
        "rows_inserted": "wanted - kept",
        "rows_after": "rows_after",
        "source_rows": "wanted",
    }
    grouped_by_page = paged_df.unionByName(
        first_page_df, allowMissingColumns=True
    ).groupBy("page_offset")
    return grouped_by_page.agg(
        *[
            F.zeroifnull(F.sum(F.expr(expr))).alias(name)
            for name, expr in metrics.items()
        ]
    )
