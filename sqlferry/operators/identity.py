"""Deterministic row ids that do not depend on input order or the number of workers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sqlferry.functions.fingerprints import row_digest
from sqlferry.functions.names import columns
from sqlferry.runtime import shuffle_partitions

ROW_ID = "row_id"
COPIES_PER_TASK = 10_000


def _distinct_rows(df: DataFrame) -> DataFrame:
    """Deduplicate rows, returning ``row_id``, the values in ``_row`` and the occurrence count in ``_copies``."""
    return df.groupBy(row_digest(df.schema).alias(ROW_ID)).agg(
        F.first(F.struct(*columns(df.columns))).alias("_row"),
        F.count("*").alias("_copies"),
    )


def with_content_ids(df: DataFrame) -> DataFrame:
    """Deduplicate rows and prepend a ``row_id`` that depends only on each row's values."""
    return _distinct_rows(df).select(ROW_ID, "_row.*")


def with_copy_ids(df: DataFrame, copies_per_task: int = COPIES_PER_TASK) -> DataFrame:
    """Prepend a unique ``row_id`` and a ``copy_no`` that numbers identical rows from 1, keeping every row.

    Duplicates are interchangeable, so they are counted and regenerated instead of being sorted in a window.
    Heavily duplicated rows are regenerated in chunks distributed across the cluster.
    """
    distinct_df = _distinct_rows(df)
    copy_count = F.col("_copies")
    chunk_start = F.col("_first")
    single_chunk_df = distinct_df.filter(copy_count <= copies_per_task).withColumn(
        "_first", F.lit(1)
    )
    multi_chunk_df = (
        distinct_df.filter(copy_count > copies_per_task)
        .withColumn(
            "_first",
            F.explode(F.sequence(F.lit(1), copy_count, F.lit(copies_per_task))),
        )
        .repartition(shuffle_partitions(df.sparkSession), ROW_ID, "_first")
    )
    numbered_df = single_chunk_df.unionByName(multi_chunk_df).withColumn(
        "copy_no",
        F.explode(
            F.sequence(
                chunk_start, F.least(chunk_start + copies_per_task - 1, copy_count)
            )
        ),
    )
    return numbered_df.select(
        F.concat_ws("-", ROW_ID, "copy_no").alias(ROW_ID), "copy_no", "_row.*"
    )
