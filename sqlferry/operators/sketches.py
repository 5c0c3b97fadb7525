"""Single-pass, fixed-memory approximate statistics for tables too large to profile exactly."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sqlferry.functions.names import column
from sqlferry.operators.profile import aggregate_per_column

# A KLL sketch of this size has a rank error of about 0.01%.
_QUANTILE_SKETCH_SIZE = 20_000
# 2^15 HyperLogLog registers give a standard error of 0.6%.
_DISTINCT_SKETCH_BITS = 15
_MERGE_GROUPS = 256


def _build_partial_sketches(
    df: DataFrame, column_names: Sequence[str], build_sketch: Callable[[Column], Column]
) -> DataFrame:
    """Aggregate each column into structs of a partial ``sketch``, row count (``rows``) and non-null count (``filled``).

    A scan with a million tasks produces too many sketches for one task to merge, so they are pre-merged in groups.
    """
    partial_aggs = [
        F.struct(
            build_sketch(value).alias("sketch"),
            F.count("*").alias("rows"),
            F.count(value).alias("filled"),
        )
        for value in map(column, column_names)
    ]
    grouped = df.withColumn("_group", F.spark_partition_id() % _MERGE_GROUPS).groupBy(
        "_group"
    )
    return grouped.agg(*partial_aggs).toDF("_group", *column_names)


def estimate_split_bounds(df: DataFrame, key: str, num_splits: int) -> DataFrame:
    """Estimate ``num_splits - 1`` integer key bounds that split the table evenly: ``bound_no`` and ``upper_bound``.

    The sketch preserves 64-bit integers, whereas ``percentile_approx`` would round keys above 2^53 to doubles.
    """
    if num_splits < 2:
        raise ValueError("splits must be at least 2")
    partial_sketches_df = _build_partial_sketches(
        df, [key], lambda value: F.kll_sketch_agg_bigint(value, _QUANTILE_SKETCH_SIZE)
    )
    merged_sketch_df = partial_sketches_df.agg(
        F.kll_merge_agg_bigint(column(key)["sketch"], _QUANTILE_SKETCH_SIZE).alias(
            "sketch"
        ),
        F.sum(column(key)["filled"]).alias("filled"),
    )
    bounds = F.kll_sketch_get_quantile_bigint(
        "sketch", F.lit([i / num_splits for i in range(1, num_splits)])
    )
    bounds_df = merged_sketch_df.filter(F.col("filled") > 0).select(
        F.posexplode(bounds).alias("bound_no", "upper_bound")
    )
    return bounds_df.withColumn("bound_no", F.col("bound_no") + 1)


def estimate_distinct_counts(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Return each column's exact non-null count (``filled_rows``) and a ``distinct_estimate`` that excludes nulls."""

    def build_sketch(value: Column) -> Column:
        return F.hll_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(value)), _DISTINCT_SKETCH_BITS
        )

    def merge_sketches(name: str) -> dict[str, Column]:
        return {
            "filled_rows": F.zeroifnull(F.sum(column(name)["filled"])),
            "distinct_estimate": F.hll_sketch_estimate(
                F.hll_union_agg(column(name)["sketch"])
            ),
        }

    return aggregate_per_column(
        _build_partial_sketches(df, column_names, build_sketch),
        column_names,
        merge_sketches,
    )


def estimate_hot_keys(
    df: DataFrame, column_names: Sequence[str], share: float = 0.01
) -> DataFrame:
    """Find non-null values with a relative frequency of about ``share`` or more: ``key_value`` and ``row_estimate``.

    The sketch's error is less than a tenth of ``share``, so every value with a frequency of at least ``share`` is
    reported, and none with a frequency below ``share / 2``.
    """
    if not 0.0001 <= share <= 1:
        raise ValueError("share must lie between 0.0001 and 1")
    top_k = F.lit(math.ceil(2 / share))
    max_items_tracked = F.lit(math.ceil(40 / share))

    def build_sketch(value: Column) -> Column:
        return F.call_function(
            "approx_top_k_accumulate", value.cast("string"), max_items_tracked
        )

    labeled_sketches = [
        column(name).withField("column_name", F.lit(name)) for name in column_names
    ]
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_items_tracked
    )
    frequent_items_df = (
        _build_partial_sketches(df, column_names, build_sketch)
        .select(F.inline(F.array(*labeled_sketches)))
        .groupBy("column_name")
        .agg(
            F.sum("rows").alias("rows"),
            F.call_function("approx_top_k_estimate", merged_sketch, top_k).alias(
                "frequent"
            ),
        )
        .select(
            "column_name",
            "rows",
            F.inline("frequent").alias("key_value", "row_estimate"),
        )
    )
    is_hot_key = F.col("key_value").isNotNull() & (
        F.col("row_estimate") >= 0.75 * share * F.col("rows")
    )
    return frequent_items_df.filter(is_hot_key).drop("rows")
