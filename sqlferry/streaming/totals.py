"""Incremental maintenance of per-group aggregates from a CDC stream, without re-aggregating unchanged rows."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType, VarcharType

from sqlferry.functions.fingerprints import row_digest
from sqlferry.functions.names import Names, as_list, column, columns
from sqlferry.operators.changes import ChangeFeed
from sqlferry.operators.joins import prefilter_lookup
from sqlferry.runtime import staged
from sqlferry.sinks.base import Table
from sqlferry.streaming.changes import LAST_CHANGE_ID
from sqlferry.streaming.runner import StreamSettings, start_stream

GROUP_ID = "group_id"
"""Hash of the grouping columns, used as the totals table's surrogate key because those columns may be null."""

LAST_BATCH = "last_batch"
"""Load ID of the micro-batch that last updated a group's totals."""

_OLD = "_old"


@dataclass(frozen=True)
class AggregationSpec:
    """Aggregates to maintain per group. ``count`` names the row count; ``sums`` maps output names to input columns.

    Summed columns should be integers or decimals, since floating-point values cannot be retracted exactly.
    """

    group_by: Names
    sums: Mapping[str, str]
    count: str = "row_count"

    def figures(self) -> list[str]:
        """Return the names of the count and sum columns."""
        return [self.count, *self.sums]


def maintain_totals(
    changes_df: DataFrame,
    feed: ChangeFeed,
    snapshot_df: DataFrame,
    spec: AggregationSpec,
    contributions: Table,
    totals: Table,
    settings: StreamSettings,
) -> StreamingQuery:
    """Maintain one row in ``totals`` per non-empty group as rows are inserted, updated, deleted or change groups.

    If ``totals`` does not exist, both tables are initialized from the keyed snapshot ``snapshot_df``. The narrow
    ``contributions`` table stores each row's contribution and last sequence number, including for deletes. Stale or
    redelivered changes are therefore ignored, and a new change retracts exactly the row's previous contribution.
    Null is a valid grouping value, and null measures count as 0. In addition to the columns in ``spec``, ``totals``
    has :data:`GROUP_ID` and :data:`LAST_BATCH`.

    Each micro-batch writes only the totals and contributions it affects. Replays are idempotent, provided that the
    stream restarts from its own checkpoint.
    """
    if not totals.exists():
        contributions.recreate(
            _row_contributions(snapshot_df, feed.key, spec, F.lit(None), F.lit(True))
        )
        initial_df = _aggregate_by_group(contributions.read(), spec)
        schema = (
            initial_df.drop(GROUP_ID)
            .schema.toNullable()
            .add(GROUP_ID, VarcharType(32))
            .add(LAST_BATCH, "string")
        )
        totals.recreate(initial_df, schema)

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        latest_df = _row_contributions(
            feed.latest(batch_df),
            feed.key,
            spec,
            column(feed.sequence),
            ~feed.is_delete(),
        )
        stored_df = prefilter_lookup(
            contributions.read_near(batch_df, feed.key), batch_df, feed.key
        )
        is_stale = F.col(LAST_CHANGE_ID) <= F.col(_OLD)[LAST_CHANGE_ID]
        with staged(
            _join_stored_rows(latest_df, stored_df, feed.key).filter(
                ~is_stale.eqNullSafe(True)
            )
        ) as pending_df:
            # Merge totals first. If the job stops between the two merges, the replay finds the same pending changes.
            with staged(
                _compute_updated_totals(pending_df, totals.read(), spec, load_id)
            ) as updated_df:
                is_empty_group = column(spec.count) == 0
                totals.merge(
                    updated_df.filter(~is_empty_group),
                    GROUP_ID,
                    updated_df.filter(is_empty_group),
                )
            contributions.merge(pending_df.drop(_OLD), feed.key)

    return start_stream(changes_df, settings, process_batch)


def _row_contributions(
    df: DataFrame,
    key: Names,
    spec: AggregationSpec,
    sequence: Column,
    is_active: Column,
) -> DataFrame:
    """Compute each row's contribution to its group. Measures are cast to their sum types, so negating them is safe."""
    sum_schema = df.select(
        [F.sum(column(input_col)).alias(name) for name, input_col in spec.sums.items()]
    ).schema
    measures = {
        name: column(input_col).cast(sum_schema[name].dataType)
        for name, input_col in spec.sums.items()
    }
    return df.select(
        *columns(list(dict.fromkeys(as_list(key) + as_list(spec.group_by)))),
        sequence.cast("bigint").alias(LAST_CHANGE_ID),
        is_active.cast("bigint").alias(spec.count),
        *[F.when(is_active, measure).alias(name) for name, measure in measures.items()],
    )


def _aggregate_by_group(
    df: DataFrame, spec: AggregationSpec, *extra_aggs: Column
) -> DataFrame:
    sums = [
        _cast_to_field_type(F.zeroifnull(F.sum(column(name))), df.schema, name)
        for name in spec.figures()
    ]
    aggregated_df = df.groupBy(*columns(spec.group_by)).agg(*sums, *extra_aggs)
    return aggregated_df.withColumn(
        GROUP_ID, row_digest(aggregated_df.select(columns(spec.group_by)).schema)
    )


def _cast_to_field_type(expr: Column, schema: StructType, name: str) -> Column:
    return expr.cast(schema[name].dataType).alias(name)


def _join_stored_rows(df: DataFrame, stored_df: DataFrame, key: Names) -> DataFrame:
    return df.join(
        stored_df.select(*columns(key), F.struct("*").alias(_OLD)), as_list(key), "left"
    )


def _compute_updated_totals(
    pending_df: DataFrame, totals_df: DataFrame, spec: AggregationSpec, load_id: str
) -> DataFrame:
    """Compute new totals for the affected groups, skipping any already written by an earlier attempt of this batch."""
    old_row = F.col(_OLD)
    row_count = column(spec.count)
    retractions_df = pending_df.select(f"{_OLD}.*").withColumns(
        {name: -column(name) for name in spec.figures()}
    )
    deltas_df = pending_df.drop(_OLD).unionByName(retractions_df).filter(row_count != 0)
    group_deltas_df = _aggregate_by_group(
        deltas_df, spec, F.bool_or(row_count < 0).alias("_had_rows")
    )
    joined_df = _join_stored_rows(
        group_deltas_df,
        prefilter_lookup(totals_df, group_deltas_df, GROUP_ID),
        GROUP_ID,
    )
    # A group with retractions but no stored totals was emptied and deleted by an earlier attempt of this batch.
    is_applied = F.when(old_row.isNull(), F.col("_had_rows")).otherwise(
        old_row[LAST_BATCH].eqNullSafe(load_id)
    )
    measures = [
        _cast_to_field_type(
            column(name) + F.zeroifnull(old_row[name]), deltas_df.schema, name
        )
        for name in spec.figures()
    ]
    metadata_cols = GROUP_ID, F.lit(load_id).alias(LAST_BATCH)
    return joined_df.filter(~is_applied).select(
        *columns(spec.group_by), *measures, *metadata_cols
    )
