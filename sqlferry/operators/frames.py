"""DataFrame utilities shared by the operators."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence[Any]], ddl: str
) -> DataFrame:
    """Build a DataFrame from a few metadata rows. Unlike ``createDataFrame``, this needs no Python worker."""
    schema = StructType.fromDDL(ddl)
    rows_json = json.dumps(
        [dict(zip(schema.names, row, strict=True)) for row in rows], default=str
    )
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(schema)))
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def labelled_union(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames with :func:`union_by_name`, adding each one's name in a leading ``label_col`` column."""
    return union_by_name(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def with_column_evaluated_once(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column for an expensive expression, such as a JSON parse, evaluating it once per row.

    Catalyst inlines a plain column's expression into every filter on it. Wrapping it in a generator prevents this.
    """
    return rows.withColumn(name, F.explode(F.array(expr)))


def fail_where(rows: DataFrame, condition: Column, message: Column) -> DataFrame:
    """Return ``rows`` unchanged, but fail the job when a row matching ``condition`` is evaluated.

    The check is a filter so that column pruning cannot remove it. Including the partition ID in the message
    stops Catalyst from pushing it below a join, where it would run on rows that the join drops.
    """
    error_message = F.concat(
        message, F.lit(" (partition "), F.spark_partition_id(), F.lit(")")
    )
    return rows.filter(F.when(condition, F.raise_error(error_message)).otherwise(True))


def observe_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach an observation that collects metrics without changing the data or scanning it twice.

    After the first action on the returned DataFrame, the observation's ``get`` holds the row count as ``rows`` and
    each aggregate in ``metrics``.
    """
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return (
        rows.observe(observation, F.count("*").alias("rows"), *metric_cols),
        observation,
    )
