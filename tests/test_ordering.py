"""Test range-partitioned ranking, pagination, slicing and window functions."""

from bisect import bisect_left

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from sqlferry.operators.ordering import (
    LagLead,
    RunningSum,
    with_group_windows,
    with_preceding_max,
    with_rank,
    with_running_total,
)
from sqlferry.operators.paging import take_slice, with_pages
from sqlferry.operators.ranges import KeyRanges
from tests.comparing import assert_same_rows, largest_partition_share, physical_plan
from tests.frames import frame

small_values = st.none() | st.integers(-3, 3)


def nulls_first(value):
    return value is not None, value


@given(
    keys=st.lists(
        st.none()
        | st.sampled_from(["", "a", "A", "'\\", "￿", "🧾"])
        | st.text(max_size=2),
        max_size=60,
    )
)
def test_rank_counts_rows_with_smaller_keys(keys):
    sorted_keys = sorted(map(nulls_first, keys))
    expected = [(key, bisect_left(sorted_keys, nulls_first(key))) for key in keys]
    assert_same_rows(with_rank(frame("k string", *zip(keys)), "k", "rank"), expected)


@given(pairs=st.lists(st.tuples(small_values, small_values), max_size=80))
def test_group_windows_match_native_window_functions(pairs):
    df = frame(
        "position int, team int, score int",
        *[(i, *pair) for i, pair in enumerate(pairs)],
    )
    score = F.col("score")
    window = Window.partitionBy("team").orderBy("position")
    outputs = {
        "total": RunningSum(score),
        "before": LagLead(score),
        "after": LagLead(score, following=True),
    }
    native = [
        F.coalesce(F.sum(score).over(window), F.lit(0)),
        F.lag(score).over(window),
        F.lead(score).over(window),
    ]
    assert_same_rows(
        with_group_windows(df, "team", "position", outputs), df.select("*", *native)
    )


@pytest.mark.parametrize("key", ["a", ["a", "b"]])
def test_range_filters_match_range_numbers(key):
    values = [None, None, -1, 0, 2**62]
    df = frame("a bigint, b bigint", *[(a, b) for a in values for b in values])
    ranges = KeyRanges.from_json(KeyRanges.sample(df, key, 6).to_json())
    spans = [(first, last) for last in range(ranges.count) for first in range(last + 1)]
    numbered_df = ranges.numbered(df, "range_no").select(
        "range_no", *[ranges.between(*span) for span in spans]
    )
    for range_no, *matches in numbered_df.collect():
        assert list(map(bool, matches)) == [
            first <= range_no <= last for first, last in spans
        ]


def test_running_total_spans_entire_table(spark):
    totals_df = with_running_total(spark.range(500), "id", F.col("id"), "total")
    assert_same_rows(totals_df, [(i, i * (i + 1) // 2) for i in range(500)])


@given(amounts=st.lists(st.none() | st.integers(-(2**63), 2**63 - 1), max_size=80))
def test_preceding_max_spans_all_ranges(amounts):
    result_df = with_preceding_max(
        frame("id int, amount bigint", *enumerate(amounts)),
        "id",
        F.col("amount"),
        "peak",
    )
    expected = [
        (i, amount, max(set(amounts[:i]) - {None}, default=None))
        for i, amount in enumerate(amounts)
    ]
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("row_count", [0, 1, 9, 10, 11, 20])
def test_all_pages_except_last_are_full(row_count):
    paged_df = with_pages(
        frame("id bigint", *[(3**i,) for i in range(row_count)]), page_size=10
    )
    assert_same_rows(paged_df, [(3**i, *divmod(i, 10)) for i in range(row_count)])


def test_consecutive_slices_return_each_row_once_with_ties_and_duplicates():
    rows = (
        [(None, 0)] * 3
        + [(1, i % 7) for i in range(150)]
        + [(i, 0) for i in range(2, 60)]
    )
    slices = [
        take_slice(frame("k int, v int", *rows), offset, 50).collect()
        for offset in range(0, 300, 50)
    ]
    assert list(map(len, slices)) == [50, 50, 50, 50, 11, 0]
    assert [
        key
        for part in slices
        for key in sorted((row.k for row in part), key=nulls_first)
    ] == [k for k, _ in rows]
    assert_same_rows(sum(slices, []), rows)


@pytest.mark.usefixtures("fixed_partitions")
class TestSkewedKey:
    @pytest.fixture
    def skewed(self, spark):
        return spark.range(40_000).withColumn("k", F.expr("IF(id % 2 = 0, 7, id)"))

    def test_rank_is_distributed_across_partitions(self, skewed):
        ranked_df = with_rank(skewed, "k", "rank")
        assert largest_partition_share(ranked_df) < 0.3
        assert "SinglePartition" not in physical_plan(ranked_df)

    def test_running_sum_is_distributed_across_partitions(self, skewed):
        assert (
            largest_partition_share(
                with_group_windows(
                    skewed, "k", "id", {"total": RunningSum(F.col("id"))}
                )
            )
            < 0.3
        )
