"""Joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sqlferry import jvm
from sqlferry.functions.json_text import WRITE_OPTIONS
from sqlferry.functions.logic import all_of
from sqlferry.functions.names import Names, as_list, column, columns
from sqlferry.runtime import shuffle_partitions

_MAX_SALT_BUCKETS = 20_000
_SAMPLE_ROWS_PER_BUCKET = 20
_SALT = "_salt"


def enrich(
    df: DataFrame, lookups: Mapping[str, DataFrame], spread_by: str | None = None
) -> DataFrame:
    """Left-join ``df`` with each table in ``lookups``, a mapping from shared join key name to lookup table.

    Keys must be unique in each lookup table. A table is broadcast if its size is within the session's broadcast
    threshold. Otherwise the hot keys of ``df``, including null, are detected from a small sample and salted by
    the column ``spread_by`` (default: the first), which should have high cardinality.
    """
    large_lookups = {
        key: prefilter_lookup(lookup_df, df, key)
        for key, lookup_df in lookups.items()
        if not _is_broadcastable(lookup_df)
    }
    salt_counts = _hot_key_salt_counts(df, list(large_lookups)) if large_lookups else {}
    salt_hash = F.xxhash64(column(spread_by or df.columns[0]))
    for key, lookup_df in lookups.items():
        output_cols = columns(
            [*df.columns, *(name for name in lookup_df.columns if name != key)]
        )
        lookup_df = large_lookups.get(key, lookup_df)
        if key not in large_lookups:
            joined_df = df.join(F.broadcast(lookup_df), key, "left")
        elif not salt_counts[key]:
            joined_df = df.join(lookup_df, key, "left")
        else:
            num_buckets = salt_count(
                F.xxhash64(column(key).try_cast(df.schema[key].dataType)),
                salt_counts[key],
            )
            salted_lookup_df = lookup_df.withColumn(
                _SALT, F.explode(F.sequence(F.lit(0).cast("bigint"), num_buckets - 1))
            )
            joined_df = df.withColumn(_SALT, F.pmod(salt_hash, num_buckets)).join(
                salted_lookup_df, [key, _SALT], "left"
            )
        df = joined_df.select(output_cols)
    return df


def _is_broadcastable(lookup_df: DataFrame) -> bool:
    """Check whether a lookup can be broadcast. JDBC lookups are measured, which is cheaper than a needless shuffle."""
    threshold = jvm.get_broadcast_threshold(lookup_df.sparkSession)
    if threshold < 0 or not jvm.has_jdbc_scan(lookup_df):
        return jvm.fits_broadcast(lookup_df)
    (size_bytes,) = lookup_df.agg(
        F.zeroifnull(F.sum(F.octet_length(F.to_json(F.struct("*"), WRITE_OPTIONS))))
    ).first()
    return size_bytes <= threshold


def _hot_key_salt_counts(df: DataFrame, keys: list[str]) -> dict[str, dict[int, int]]:
    """For each key column, map the hash of each hot key to its number of salt buckets.

    A bucket holds a small share of one task's rows. ``_MAX_SALT_BUCKETS`` caps their number, bounding the result size.
    """
    num_buckets = min(8 * shuffle_partitions(df.sparkSession), _MAX_SALT_BUCKETS)
    sample_df = df.sample(
        min(1.0, num_buckets * _SAMPLE_ROWS_PER_BUCKET / max(1, df.count())), seed=0
    )
    hashes_df = sample_df.select(
        F.posexplode(F.array(*map(F.xxhash64, columns(keys)))).alias("key_no", "hash")
    )
    hot_keys_df = (
        hashes_df.groupBy("key_no", "hash")
        .count()
        .filter(F.col("count") >= 2 * _SAMPLE_ROWS_PER_BUCKET)
    )
    salt_counts = {key: {} for key in keys}
    for key_index, key_hash, count in hot_keys_df.collect():
        salt_counts[keys[key_index]][key_hash] = count // _SAMPLE_ROWS_PER_BUCKET
    return salt_counts


def salt_count(key_hash: Column, salt_counts: Mapping[int, int]) -> Column:
    """Look up the number of salt buckets for a key hash, defaulting to 1. ``salt_counts`` must not be empty."""
    entries = ", ".join(
        f"{hash_value}L, {num_buckets}L"
        for hash_value, num_buckets in salt_counts.items()
    )
    # Map lookups are linear scans, so rule out non-skewed keys with a hash set check first.
    return F.when(
        key_hash.isin(*salt_counts), F.expr(f"map({entries})")[key_hash]
    ).otherwise(1)


def _join_on_keys(
    df: DataFrame, other_df: DataFrame, key: Names, how: str
) -> DataFrame:
    aliases = {name: f"_other_{index}" for index, name in enumerate(as_list(key))}
    keys_df = other_df.select(
        [column(name).alias(alias) for name, alias in aliases.items()]
    )
    if not jvm.fits_broadcast(keys_df):
        keys_df = keys_df.distinct()
    return df.join(
        keys_df,
        all_of(
            column(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
        ),
        how,
    )


def semi_join(df: DataFrame, other_df: DataFrame, key: Names) -> DataFrame:
    """Return rows with a null-safe key match in ``other_df``, whose keys are deduplicated before the shuffle."""
    return _join_on_keys(df, other_df, key, "left_semi")


def anti_join(df: DataFrame, other_df: DataFrame, key: Names) -> DataFrame:
    """Return rows with no key match in ``other_df``: the complement of :func:`semi_join`."""
    return _join_on_keys(df, other_df, key, "left_anti")


def find_missing_keys(df: DataFrame, other_df: DataFrame, key: Names) -> DataFrame:
    """Return the distinct keys of ``df`` missing from ``other_df``, using one shuffle of only the key columns."""
    keys_df = df.select(*columns(key), F.lit(False).alias("_known"))
    other_keys_df = other_df.select(*columns(key), F.lit(True).alias("_known"))
    all_keys_df = (
        keys_df.union(other_keys_df)
        .groupBy(*columns(key))
        .agg(F.bool_or("_known").alias("_known"))
    )
    return all_keys_df.filter(~F.col("_known")).drop("_known")


def prefilter_lookup(lookup_df: DataFrame, df: DataFrame, key: Names) -> DataFrame:
    """Return a subset of ``lookup_df`` that includes every row matching a key in ``df``.

    Spark cannot broadcast the left side of an outer or anti join, so a small batch would force a full shuffle of a
    large table. If the batch is within the broadcast threshold, its keys filter that table during the scan.
    """
    should_prefilter = not jvm.fits_broadcast(lookup_df) and jvm.fits_broadcast(df)
    return semi_join(lookup_df, df, key) if should_prefilter else lookup_df
