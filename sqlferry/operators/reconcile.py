"""Reconcile a replica with its source, from low-cost aggregate checks to column-level diffs.

Values are compared exactly: null equals only null, NaN equals NaN and 0.0 equals -0.0.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sqlferry.functions.fingerprints import rows_checksum
from sqlferry.functions.logic import all_of
from sqlferry.functions.names import Names, as_list, column, columns
from sqlferry.operators.changes import get_latest_per_key
from sqlferry.operators.frames import with_column_evaluated_once
from sqlferry.operators.ordering import with_running_total
from sqlferry.runtime import materialize


def diff_rows(
    source_df: DataFrame, replica_df: DataFrame, key: Names, latest_by: Names
) -> DataFrame:
    """Return one row per mismatched key, with the key, ``status``, ``copies`` and ``changed_columns``.

    ``status`` is ``missing``, ``extra``, ``changed`` or ``repeated``. Keys must be unique in the source. ``copies``
    is the number of replica rows with the key; only the latest by ``latest_by`` is compared.
    """
    value_cols = [name for name in source_df.columns if name not in as_list(key)]
    row_struct = F.struct(*columns(value_cols))
    source_row = F.col("_source")
    replica_row = F.col("_replica")
    latest_replica_df = get_latest_per_key(
        replica_df, key, latest_by, copies=F.count("*")
    )
    joined_df = source_df.select(*columns(key), row_struct.alias("_source")).join(
        latest_replica_df.select(*columns(key), row_struct.alias("_replica"), "copies"),
        as_list(key),
        "full",
    )
    differences = F.concat_ws(
        ",",
        *[
            F.when(~source_row[name].eqNullSafe(replica_row[name]), name)
            for name in value_cols
        ],
    )
    compared_df = with_column_evaluated_once(
        joined_df,
        "changed_columns",
        F.when(source_row.isNotNull() & replica_row.isNotNull(), differences),
    )
    changed_columns = F.nullif("changed_columns", F.lit(""))
    status = (
        F.when(replica_row.isNull(), "missing")
        .when(source_row.isNull(), "extra")
        .when(changed_columns.isNotNull(), "changed")
        .when(F.col("copies") > 1, "repeated")
    )
    return compared_df.filter(status.isNotNull()).select(
        *columns(key),
        status.alias("status"),
        F.zeroifnull("copies").alias("copies"),
        changed_columns.alias("changed_columns"),
    )


def compare_totals(
    source_df: DataFrame,
    replica_df: DataFrame,
    group_by: Column,
    key: Names,
    measures: Mapping[str, Column],
) -> DataFrame:
    """Compare source and replica row counts and control totals for each value of ``group_by``.

    The output has ``source_rows``, ``replica_rows``, ``replica_keys`` (distinct), then ``source_<name>`` and
    ``replica_<name>`` for each of ``measures``, and ``agrees``. Null measures and groups missing from one side
    count as 0.
    """
    (group_col,) = source_df.select(group_by).columns

    def aggregate_totals(df: DataFrame, side: str, *extra_aggs: Column) -> DataFrame:
        sums = [
            F.sum(measure).alias(f"{side}_{label}")
            for label, measure in measures.items()
        ]
        return df.groupBy(group_by.alias(f"_{side}")).agg(
            F.count("*").alias(f"{side}_rows"), *extra_aggs, *sums
        )

    distinct_key_count = F.count_distinct(F.struct(*columns(key))).alias("replica_keys")
    joined_df = _join_source_and_replica(
        aggregate_totals(source_df, "source"),
        aggregate_totals(replica_df, "replica", distinct_key_count),
        group_col,
    )
    metric_pairs = [
        (f"source_{label}", f"replica_{label}") for label in ("rows", *measures)
    ]
    metric_cols = [
        *metric_pairs[0],
        "replica_keys",
        *(metric for pair in metric_pairs[1:] for metric in pair),
    ]
    totals_match = all_of(
        column(left) == column(right)
        for left, right in [*metric_pairs, ("source_rows", "replica_keys")]
    )
    totals_df = joined_df.select(
        column(group_col),
        *[F.coalesce(column(metric), F.lit(0)).alias(metric) for metric in metric_cols],
    )
    return totals_df.withColumn("agrees", totals_match)


def compare_checksums(
    source_df: DataFrame, replica_df: DataFrame, group_by: Column
) -> DataFrame:
    """Check whether both sides contain the same rows, including duplicates, for each value of ``group_by``.

    The output has ``source_rows``, ``replica_rows``, ``source_checksum``, ``replica_checksum`` and ``matches``.
    Only the source's columns are compared. Rows are hashed map-side, so only partial sums are shuffled.
    """
    (group_col,) = source_df.select(group_by).columns

    def aggregate_checksums(df: DataFrame, side: str) -> DataFrame:
        return df.groupBy(group_by.alias(f"_{side}")).agg(
            F.count("*").alias(f"{side}_rows"),
            rows_checksum(source_df.schema).alias(f"{side}_checksum"),
        )

    aligned_dfs = cast_to_common_types(source_df, replica_df)
    return _join_source_and_replica(
        aggregate_checksums(aligned_dfs[0], "source"),
        aggregate_checksums(aligned_dfs[1], "replica"),
        group_col,
    ).select(
        column(group_col),
        *[
            F.coalesce(metric, F.lit(0)).alias(metric)
            for metric in ("source_rows", "replica_rows")
        ],
        "source_checksum",
        "replica_checksum",
        F.col("source_checksum").eqNullSafe(F.col("replica_checksum")).alias("matches"),
    )


def cast_to_common_types(
    source_df: DataFrame, replica_df: DataFrame
) -> list[DataFrame]:
    """Return both sides with the source's columns widened to common types, so equal values have equal hashes."""
    widened_df = source_df.limit(0).unionByName(
        replica_df.select(columns(source_df.columns)).limit(0)
    )
    return [
        widened_df.unionByName(df.select(columns(source_df.columns)))
        for df in (source_df, replica_df)
    ]


def _join_source_and_replica(
    source_df: DataFrame, replica_df: DataFrame, group_col: str
) -> DataFrame:
    joined_df = source_df.join(
        replica_df, F.col("_source").eqNullSafe(F.col("_replica")), "full"
    )
    return joined_df.withColumn(group_col, F.coalesce("_source", "_replica"))


def range_start(key: str, width: int) -> Column:
    """Round an integer key down to a multiple of ``width``, for grouping by key range."""
    return F.try_subtract(column(key), F.pmod(column(key), F.lit(width))).alias(
        "range_start"
    )


def find_missing_key_ranges(
    source_df: DataFrame, replica_df: DataFrame, key: str
) -> DataFrame:
    """Return maximal ranges of source keys missing from the replica: ``first_id``, ``last_id`` and ``lost_rows``.

    Uses gaps-and-islands grouping: missing keys in the same range share a running count of replicated keys. Keys
    must be unique in the source.
    """
    replica_keys_df = (
        replica_df.select(column(key)).distinct().withColumn("_copied", F.lit(1))
    )
    flagged_df = materialize(
        source_df.select(column(key)).join(replica_keys_df, key, "left")
    )
    running_count_df = with_running_total(
        flagged_df, key, F.col("_copied"), "_copied_before"
    )
    return (
        running_count_df.filter(F.col("_copied").isNull())
        .groupBy("_copied_before")
        .agg(
            F.min(column(key)).alias("first_id"),
            F.max(column(key)).alias("last_id"),
            F.count("*").alias("lost_rows"),
        )
        .drop("_copied_before")
    )
