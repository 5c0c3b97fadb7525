"""Salted joins for skewed keys, such as the digest of a heavily duplicated text."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sqlferry.functions.names import Names, as_list
from sqlferry.operators.joins import salt_count

ROWS_PER_SALT = 5_000
"""Keys with more rows than this are hot and are salted into buckets of about this size. Does not affect results."""

MAX_HOT_KEYS = 10_000
"""Maximum number of hot keys to collect, largest first. Any remaining key has under 1/10,000 of the rows."""

_SAMPLE_ROWS_PER_SALT = 50


@dataclass(frozen=True)
class HotKeys:
    """The join key columns and a mapping from each hot key's hash to its number of salt buckets."""

    key: list[str]
    salts: dict[int, int]

    @classmethod
    def of(cls, key_counts: DataFrame, key: Names, size: str) -> HotKeys:
        """Find hot keys in a table with one row per key and the key's row count in the column named by ``size``."""
        key = as_list(key)
        top_keys = (
            key_counts.filter(F.col(size) > ROWS_PER_SALT)
            .orderBy(F.desc(size))
            .limit(MAX_HOT_KEYS)
        )
        return cls(
            key,
            dict(
                top_keys.select(
                    F.xxhash64(*key), F.ceil(F.col(size) / ROWS_PER_SALT)
                ).collect()
            ),
        )

    @classmethod
    def estimated(cls, rows: DataFrame, key: Names) -> HotKeys:
        """Estimate hot keys from a sample, which is enough to size the salt buckets and keeps the shuffle small."""
        fraction = min(1.0, _SAMPLE_ROWS_PER_SALT / ROWS_PER_SALT)
        sample = rows.select(as_list(key)).sample(fraction, seed=0)
        return cls.of(
            sample.groupBy(as_list(key)).agg((F.count("*") / fraction).alias("size")),
            key,
            "size",
        )

    def is_hot(self) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        return F.xxhash64(*self.key).isin(*self.salts) if self.salts else F.lit(False)

    def join(
        self, rows: DataFrame, lookup: DataFrame, spread_by: Names, how: str = "inner"
    ) -> DataFrame:
        """Run a salted inner or left join. The key columns must have the same types on both sides.

        For each hot key, ``rows`` is salted by a hash of the ``spread_by`` columns, and the matching ``lookup`` row
        is replicated to every salt bucket.
        """
        if not self.salts:
            return rows.join(lookup, self.key, how)
        num_salts = salt_count(F.xxhash64(*self.key), self.salts)
        salted = rows.withColumn(
            "salt", F.pmod(F.xxhash64(*as_list(spread_by)), num_salts)
        )
        replicated = lookup.withColumn(
            "salt", F.explode(F.sequence(F.lit(0).cast("bigint"), num_salts - 1))
        )
        return salted.join(replicated, [*self.key, "salt"], how).drop("salt")
