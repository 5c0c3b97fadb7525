"""Partitioning schemes for warehouse tables, so that updates rewrite only the affected partitions."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField, StructType

from sqlferry import jvm
from sqlferry.errors import FerryError
from sqlferry.functions.names import column, quote_identifier
from sqlferry.operators.ranges import KeyRanges
from sqlferry.runtime import shuffle_partitions

MAX_PARTITIONS = 100_000
"""Maximum number of table partitions one job may touch. Limits the partition lists collected to the driver."""

_LANES = 8
# With fewer hash buckets, large partitions often collide in the same bucket.
_LEAST_BUCKETS = 200


@dataclass(frozen=True)
class Partitioning:
    """A partition column derived from the ``source`` column by a Spark SQL ``expression``.

    The expression must evaluate to a date or an integer.
    """

    name: str
    expression: str
    source: str | None = None

    @classmethod
    def by_day(cls, timestamp_col: str, name: str = "day") -> Partitioning:
        """Partition by the date of a timestamp column."""
        return cls(
            name, f"CAST({quote_identifier(timestamp_col)} AS DATE)", timestamp_col
        )

    @classmethod
    def by_key_ranges(
        cls, rows: DataFrame, key: str, count: int | None = None
    ) -> Partitioning:
        """Partition by integer key ranges with roughly equal row counts, regardless of gaps in the key.

        The bounds are fixed, so increasing keys accumulate in the last range until the table is recreated with new
        bounds.
        """
        if not isinstance(rows.schema[key].dataType, IntegralType):
            raise ValueError(f"{key!r} is not an integer column")
        ranges = KeyRanges.sample(rows.filter(column(key).isNotNull()), key, count)
        return cls(
            "key_range",
            _binary_search_sql(
                quote_identifier(key),
                [json.loads(bound)[key] for bound in ranges.bounds],
            ),
            key,
        )

    def field(self, spark: SparkSession, schema: StructType) -> StructField:
        """Return the partition column's ``StructField``, inferring its type from the table schema."""
        empty_df = spark.range(0).select(
            [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
        )
        return StructField(
            self.name, empty_df.selectExpr(self.expression).schema[0].dataType
        )

    def values_in(self, rows: DataFrame) -> set[str | None]:
        """Return the distinct partition values in ``rows``; see :func:`partition_values`."""
        return partition_values(rows, F.expr(self.expression))

    def label(self, rows: DataFrame) -> DataFrame:
        """Add the partition column to ``rows``."""
        return rows.withColumn(self.name, F.expr(self.expression))

    def arrange(self, rows: DataFrame, lanes: int = _LANES) -> DataFrame:
        """Repartition ``rows`` so that small partitions produce few files and large ones are written by many tasks.

        ``rows`` must already have the partition column. A partition fed by many tasks is salted across ``lanes``
        buckets, and rebalancing splits any bucket that is still too large.
        """
        salted_df = rows.withColumn("_lane", F.spark_partition_id() % lanes)
        num_partitions = shuffle_partitions(rows.sparkSession)
        if jvm.fits_broadcast(rows):
            # Rebalancing would coalesce this small input into one task that writes each partition's file sequentially.
            return salted_df.repartition(
                num_partitions, column(self.name), "_lane"
            ).drop("_lane")
        return salted_df.hint(
            "rebalance", max(num_partitions, _LEAST_BUCKETS), self.name, "_lane"
        ).drop("_lane")


BY_LOAD = Partitioning("load_id", "'untracked'")
"""One partition per load, so that committing a load is a single catalog operation."""


def partition_values(rows: DataFrame, partition_col: Column) -> set[str | None]:
    """Collect the distinct values of ``partition_col``, raising if there are more than :data:`MAX_PARTITIONS`.

    Values are returned as strings because PySpark corrupts early dates in literals.
    """
    partitions = (
        rows.select(partition_col.cast("string"))
        .distinct()
        .limit(MAX_PARTITIONS + 1)
        .collect()
    )
    if len(partitions) > MAX_PARTITIONS:
        raise FerryError(
            f"The rows touch more than {MAX_PARTITIONS} partitions; recreate the table with larger ones"
        )
    return {value for (value,) in partitions}


def _binary_search_sql(key: str, bounds: Sequence[int], first: int = 0) -> str:
    """Build a SQL expression that uses binary search to count the bounds less than the key."""
    if not bounds:
        return str(first)
    mid = len(bounds) // 2
    lower_sql = _binary_search_sql(key, bounds[:mid], first)
    upper_sql = _binary_search_sql(key, bounds[mid + 1 :], first + mid + 1)
    return f"IF({key} > {bounds[mid]}, {upper_sql}, {lower_sql})"
