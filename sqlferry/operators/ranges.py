"""Partition a table into contiguous ranges of a sort key."""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from sqlferry.functions.json_text import WRITE_OPTIONS
from sqlferry.functions.logic import all_of
from sqlferry.functions.names import Names, as_list, column, columns
from sqlferry.operators.frames import with_column_evaluated_once
from sqlferry.runtime import shuffle_partitions

# These limits cap the sample (one million keys) and every per-range summary, regardless of table size.
MAX_RANGES = 20_000
SAMPLE_KEYS_PER_RANGE = 50
ROWS_PER_RANGE = 2_000_000

_KEY = "_sort_key"


def bound_text(key: Column) -> Column:
    """Serialize a key struct to the JSON format that :class:`KeyRanges` uses for its bounds."""
    return F.to_json(key, WRITE_OPTIONS)


@dataclass(frozen=True)
class KeyRanges:
    """Non-overlapping ranges of a sort key that cover the entire key space.

    Range ``i`` runs from bound ``i - 1`` (exclusive) to bound ``i`` (inclusive). The first and last ranges are
    unbounded and nulls sort first. The bounds are fixed values, so a task retried after an executor failure assigns
    every row to the same range as before.
    """

    key: StructType
    bounds: tuple[str, ...] = ()

    @classmethod
    def sample(
        cls,
        df: DataFrame,
        key: Names,
        num_ranges: int | None = None,
        row_count: int | None = None,
    ) -> KeyRanges:
        """Build at most ``num_ranges`` ranges of similar size from a fixed-size sample of the keys.

        The default creates enough ranges to fully use the cluster and keep each range small enough for one task.
        """
        keys_df = df.select(columns(key))
        row_count = keys_df.count() if row_count is None else row_count
        if num_ranges is None:
            num_ranges = max(
                4 * shuffle_partitions(df.sparkSession), row_count // ROWS_PER_RANGE
            )
        num_ranges = min(num_ranges, row_count, MAX_RANGES)
        if num_ranges < 2:
            return cls(keys_df.schema)
        sample_df = keys_df.sample(
            min(1.0, SAMPLE_KEYS_PER_RANGE * num_ranges / row_count), seed=0
        )
        sorted_keys_df = sample_df.agg(
            F.sort_array(F.collect_list(F.struct("*"))).alias("keys")
        )
        quantiles = F.expr(
            f"transform(sequence(1L, {num_ranges - 1}L), i -> get(keys, (i * size(keys) - 1) div {num_ranges}))"
        )
        (bounds,) = sorted_keys_df.select(
            F.array_compact(F.transform(quantiles, bound_text))
        ).first()
        return cls(keys_df.schema, tuple(dict.fromkeys(bounds)))

    @property
    def count(self) -> int:
        """The number of ranges."""
        return len(self.bounds) + 1

    @cached_property
    def _bounds(self) -> Column:
        return F.from_json(F.lit(f"[{','.join(self.bounds)}]"), ArrayType(self.key))

    def numbered(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the zero-based index of each row's range.

        This is a binary search with one projection per step. It compiles to a few comparisons even with many bounds,
        whereas a ``CASE`` would grow linearly and a higher-order function would be interpreted.
        """
        range_index = column(output_col)
        df = df.withColumns(
            {_KEY: F.struct(*columns(self.key.names)), output_col: F.lit(0)}
        )
        for power in reversed(range(len(self.bounds).bit_length())):
            is_above_bound = F.get(
                self._bounds, range_index + (2**power - 1)
            ) < F.col(_KEY)
            df = df.withColumn(
                output_col,
                F.when(is_above_bound, range_index + 2**power).otherwise(range_index),
            )
        return with_column_evaluated_once(df.drop(_KEY), output_col, range_index)

    def on_bound(self, bound_index: Column, key: Names | None = None) -> Column:
        """Check whether a row equals the bound at ``bound_index`` on the ``key`` columns (default: the full key)."""
        bound = F.get(self._bounds, bound_index)
        key_names = self.key.names if key is None else as_list(key)
        return bound.isNotNull() & all_of(
            column(name).eqNullSafe(bound[name]) for name in key_names
        )

    def between(self, first_range: int, last_range: int) -> Column:
        """Check whether a row falls in ranges ``first_range`` through ``last_range``, inclusive.

        Each bound gets two predicates: an exact one on the full key, and one on the leading column for pushdown.
        """
        key = F.struct(*columns(self.key.names))
        leading_col = self.key.names[0]
        conditions = []
        if first_range > 0:
            lower_bound = self._bounds[first_range - 1]
            conditions += [
                key > lower_bound,
                (column(leading_col) >= lower_bound[leading_col])
                | lower_bound[leading_col].isNull(),
            ]
        if last_range < len(self.bounds):
            upper_bound = self._bounds[last_range]
            conditions += [
                key <= upper_bound,
                (column(leading_col) <= upper_bound[leading_col])
                | column(leading_col).isNull(),
            ]
        return all_of(conditions)

    def to_json(self) -> str:
        """Serialize the ranges to JSON so they can be persisted between runs."""
        return json.dumps({"key": self.key.jsonValue(), "bounds": self.bounds})

    @classmethod
    def from_json(cls, json_str: str) -> KeyRanges:
        """Deserialize ranges produced by :meth:`to_json`."""
        payload = json.loads(json_str)
        return cls(StructType.fromJson(payload["key"]), tuple(payload["bounds"]))
