"""Compute ranks, running totals and lag/lead values without sending a whole table or group to one task.

A standard window processes each of its partitions in a single task. Here rows are first split into key ranges of
similar size. A window runs within each range, and values needed from preceding or following ranges come from a
summary of at most two rows per range.

Every function reads its input more than once, so database input is first staged in the shared directory.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from sqlferry.functions.names import Names, as_list, columns
from sqlferry.operators.ranges import KeyRanges
from sqlferry.runtime import ensure_rereadable

_RANGE = "_range"
_GROUP = "_group"
_SALT = "_salt"


def range_prefix_sums(
    df: DataFrame, range_col: str, num_ranges: int, value: Column
) -> list[int]:
    """Return the exclusive prefix sum of ``value`` for each range, followed by the grand total."""
    range_totals = dict(df.groupBy(range_col).agg(F.sum(value)).collect())
    return list(
        accumulate(
            (range_totals.get(index) or 0 for index in range(num_ranges)), initial=0
        )
    )


def _lookup_by_range(values: Sequence[int | None]) -> Column:
    return F.from_json(F.lit(json.dumps(values)), "array<bigint>")[F.col(_RANGE)]


def with_rank(df: DataFrame, order_by: Names, output_col: str) -> DataFrame:
    """Add a zero-based global rank: the number of rows that sort strictly earlier. Equal keys share a rank.

    Sampling selects hot keys as range bounds. All rows on a bound have the same known rank, so they do not need
    to be colocated and are salted across the cluster.
    """
    df = ensure_rereadable(df)
    ranges = KeyRanges.sample(df, order_by)
    is_on_bound = ranges.on_bound(F.col(_RANGE))
    hashable_cols = columns(
        [
            field.name
            for field in df.schema
            if isinstance(field.dataType, (NumericType, StringType))
        ]
    )
    bucketed_df = ranges.numbered(df, _RANGE).withColumns(
        {
            _RANGE: 2 * F.col(_RANGE) + is_on_bound.cast("int"),
            _SALT: F.when(
                is_on_bound, F.xxhash64(*hashable_cols, F.spark_partition_id())
            ),
        }
    )
    range_offsets = range_prefix_sums(bucketed_df, _RANGE, 2 * ranges.count, F.lit(1))
    local_window = Window.partitionBy(_RANGE, _SALT).orderBy(*columns(order_by))
    return bucketed_df.withColumn(
        output_col, _lookup_by_range(range_offsets) + F.rank().over(local_window) - 1
    ).drop(_RANGE, _SALT)


def with_running_total(
    df: DataFrame,
    order_by: Names,
    value: Column,
    output_col: str,
    ranges: KeyRanges | None = None,
) -> DataFrame:
    """Add the global running total of the integer ``value``, including the current row.

    ``order_by`` must uniquely identify a row. Pass ``ranges`` on its leading columns if they are already known.
    """
    df = ensure_rereadable(df)
    ranges = ranges or KeyRanges.sample(df, order_by)
    bucketed_df = ranges.numbered(df, _RANGE)
    prefix_sums = range_prefix_sums(bucketed_df, _RANGE, ranges.count, value)
    local_window = Window.partitionBy(_RANGE).orderBy(*columns(order_by))
    return bucketed_df.withColumn(
        output_col,
        RunningSum(value).finish(local_window, _lookup_by_range(prefix_sums)),
    ).drop(_RANGE)


def with_preceding_max(
    df: DataFrame, order_by: Names, value: Column, output_col: str
) -> DataFrame:
    """Add the maximum integer ``value`` over all preceding rows, or null if none. ``order_by`` must be unique."""
    df = ensure_rereadable(df)
    ranges = KeyRanges.sample(df, order_by)
    bucketed_df = ranges.numbered(df, _RANGE)
    range_maxima = dict(bucketed_df.groupBy(_RANGE).agg(F.max(value)).collect())
    prefix_maxima = [None]
    for index in range(ranges.count):
        prefix_maxima.append(
            max({prefix_maxima[-1], range_maxima.get(index)} - {None}, default=None)
        )
    preceding_window = (
        Window.partitionBy(_RANGE)
        .orderBy(*columns(order_by))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return bucketed_df.withColumn(
        output_col,
        F.greatest(
            F.max(value).over(preceding_window), _lookup_by_range(prefix_maxima)
        ),
    ).drop(_RANGE)


@dataclass(frozen=True, eq=False)
class RunningSum:
    """Running sum of ``value`` within a group, including the current row. Nulls count as 0."""

    value: Column

    def summarize(self, order: Column) -> Column:
        """Return the partial aggregate of a group's rows in one range."""
        return F.sum(self.value)

    def carry(self, summary: Column, cross_range_window: WindowSpec) -> Column:
        """Compute a range's carry-over from the partial aggregates of the group's preceding ranges."""
        return F.sum(summary).over(
            cross_range_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def finish(self, local_window: WindowSpec, carry_over: Column) -> Column:
        """Combine a row's running sum within its range with that range's carry-over."""
        local_sum = F.sum(self.value).over(
            local_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.coalesce(local_sum, F.lit(0)) + F.coalesce(carry_over, F.lit(0))


@dataclass(frozen=True, eq=False)
class LagLead:
    """``value`` from the group's previous row, or its next row if ``following`` is set; null if there is none."""

    value: Column
    following: bool = False

    def _boxed(self) -> Column:
        # The struct wrapper distinguishes an adjacent row with a null value from one that is in another range.
        return F.struct(self.value.alias("value"))

    def summarize(self, order: Column) -> Column:
        return (F.min_by if self.following else F.max_by)(self._boxed(), order)

    def carry(self, summary: Column, cross_range_window: WindowSpec) -> Column:
        return (F.lead if self.following else F.lag)(summary).over(cross_range_window)

    def finish(self, local_window: WindowSpec, carry_over: Column) -> Column:
        return F.coalesce(self.carry(self._boxed(), local_window), carry_over)["value"]


def with_group_windows(
    df: DataFrame,
    group_by: Names,
    order_by: Names,
    outputs: Mapping[str, RunningSum | LagLead],
) -> DataFrame:
    """Add running sums and lag/lead values within groups of any size. ``order_by`` must be unique within a group.

    Only a group that contains a range bound can span multiple ranges, so the broadcast summary has at most two rows
    per range.
    """
    df = ensure_rereadable(df)
    ranges = KeyRanges.sample(df, as_list(group_by) + as_list(order_by))
    bucketed_df = ranges.numbered(df, _RANGE).withColumn(
        _GROUP, F.struct(*columns(group_by))
    )
    carry_cols = {name: f"_carried_{index}" for index, name in enumerate(outputs)}

    order = F.struct(*columns(order_by))
    cross_range_window = Window.partitionBy(_GROUP).orderBy(_RANGE)
    summary_df = (
        bucketed_df.filter(
            ranges.on_bound(F.col(_RANGE), group_by)
            | ranges.on_bound(F.col(_RANGE) - 1, group_by)
        )
        .groupBy(_GROUP, _RANGE)
        .agg(
            *[
                window_fn.summarize(order).alias(carry_cols[name])
                for name, window_fn in outputs.items()
            ]
        )
        .withColumns(
            {
                carry_cols[name]: window_fn.carry(
                    F.col(carry_cols[name]), cross_range_window
                )
                for name, window_fn in outputs.items()
            }
        )
    )

    local_window = Window.partitionBy(*columns(group_by), _RANGE).orderBy(
        *columns(order_by)
    )
    return (
        bucketed_df.join(F.broadcast(summary_df), [_GROUP, _RANGE], "left")
        .withColumns(
            {
                name: window_fn.finish(local_window, F.col(carry_cols[name]))
                for name, window_fn in outputs.items()
            }
        )
        .drop(_GROUP, _RANGE, *carry_cols.values())
    )
