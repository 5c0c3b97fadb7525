"""Paginate and slice sorted results at any offset."""

from __future__ import annotations

from bisect import bisect_right

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sqlferry.functions.fingerprints import row_digest
from sqlferry.functions.names import Names, as_list, columns
from sqlferry.operators.ordering import range_prefix_sums, with_rank, with_running_total
from sqlferry.operators.ranges import KeyRanges
from sqlferry.runtime import ensure_rereadable

# A range this many times the average size contains a hot key and must be split further.
_SKEW_FACTOR = 3


def with_pages(
    df: DataFrame, page_size: int = 1000, order_by: Names | None = None
) -> DataFrame:
    """Add zero-based ``page_no`` and ``row_in_page`` columns, ordered by ``order_by`` (default: the first column).

    With a unique key, every page except the last is full. Equal keys share a page and a position, so a hot key
    produces an oversized page followed by a gap in the page numbers.
    """
    if page_size < 1:
        raise ValueError("page_size must be positive")
    ranked_df = with_rank(df, order_by or df.columns[0], "_rank")
    page_cols = {
        "page_no": F.expr(f"_rank div {page_size}"),
        "row_in_page": (F.col("_rank") % page_size).cast("int"),
    }
    return ranked_df.withColumns(page_cols).drop("_rank")


def take_slice(
    df: DataFrame, offset: int, limit: int, order_by: Names | None = None
) -> DataFrame:
    """Return up to ``limit`` rows starting at position ``offset`` in ``order_by`` order (default: the first column).

    ``orderBy().offset().limit()`` sends every skipped row through one task. Here skipped rows are only counted,
    using just the key columns, and full rows are read only for key ranges that overlap the slice. Ties are
    broken by row content, so adjacent slices have no overlaps or gaps.
    """
    if offset < 0 or limit < 0:
        raise ValueError("offset and limit cannot be negative")
    df = ensure_rereadable(df)
    order_by = as_list(order_by or df.columns[0])
    ranges = KeyRanges.sample(df, order_by)
    range_offsets = range_prefix_sums(
        ranges.numbered(df, "_range"), "_range", ranges.count, F.lit(1)
    )
    end = min(offset + limit, range_offsets[-1])
    if end <= offset:
        return df.limit(0)

    first_range = bisect_right(range_offsets, offset) - 1
    last_range = bisect_right(range_offsets, end - 1) - 1
    distinct_df = (
        df.filter(ranges.between(first_range, last_range))
        .groupBy(*columns(order_by), row_digest(df.schema).alias("_digest"))
        .agg(
            F.first(F.struct(*columns(df.columns))).alias("_row"),
            F.count("*").alias("_copies"),
        )
    )
    max_range_size = max(
        range_offsets[index + 1] - range_offsets[index]
        for index in range(first_range, last_range + 1)
    )
    is_skewed = max_range_size > _SKEW_FACTOR * range_offsets[-1] / (
        ranges.count + _SKEW_FACTOR
    )
    cumulative_df = with_running_total(
        distinct_df,
        [*order_by, "_digest"],
        F.col("_copies"),
        "_through",
        None if is_skewed else ranges,
    )
    cumulative_count = F.col("_through") + range_offsets[first_range]
    copies_in_slice = F.least(cumulative_count, F.lit(end)) - F.greatest(
        cumulative_count - F.col("_copies"), F.lit(offset)
    )
    return cumulative_df.select(
        "_row", F.explode(F.array_repeat(F.lit(0), copies_in_slice.try_cast("int")))
    ).select("_row.*")
