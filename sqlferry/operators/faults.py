"""Diagnose load faults, and when they occurred, from mismatches between a source and its replica."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DecimalType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from sqlferry.functions.logic import Check, any_of, first_matching_label
from sqlferry.functions.names import Names, as_list, column, columns
from sqlferry.functions.times import MICROS_PER_SECOND, micros_between
from sqlferry.operators.changes import get_latest_per_key

# Sentinel strings that faulty loaders write in place of null.
NULL_MARKERS = ("", "None", "null", "NULL", "\\N")


def diagnose_faults(
    source_df: DataFrame,
    replica_df: DataFrame,
    key: Names,
    loaded_at_col: str,
    change_time: Column,
) -> DataFrame:
    """Return ``row_count``, ``first_load`` and ``last_load`` for each column and fault type.

    The latest replica row for each key is compared with the source, whose keys must be unique. A mismatched value's
    ``fault`` is the first of these that applies:

    - ``null_as_text``: null was loaded as a string such as ``None``.
    - ``stale``: the source row's ``change_time`` is at least one second later than the replica's.
    - ``cut``: a string or binary value was truncated.
    - ``rounded``: a decimal lost trailing digits, or a timestamp lost sub-second precision.
    - ``lost``: a non-null value was loaded as null.
    - ``other``.
    """
    fields = [field for field in source_df.schema if field.name not in as_list(key)]
    values = F.struct(*columns([field.name for field in fields]))
    expected_df = source_df.select(
        *columns(key), values.alias("_original"), change_time.alias("_changed")
    )
    actual_df = get_latest_per_key(replica_df, key, loaded_at_col).select(
        *columns(key),
        values.alias("_copy"),
        change_time.alias("_copied"),
        column(loaded_at_col).alias("_load"),
    )
    mismatched_df = expected_df.join(actual_df, as_list(key)).filter(
        F.col("_original") != F.col("_copy")
    )
    is_stale = micros_between(F.col("_copied"), F.col("_changed")) >= MICROS_PER_SECOND

    def classify_mismatch(field: StructField) -> Column:
        expected = F.col("_original")[field.name]
        actual = F.col("_copy")[field.name]
        fault = F.when(
            ~expected.eqNullSafe(actual),
            first_matching_label(_build_fault_checks(expected, actual, field.dataType)),
        )
        return F.struct(F.lit(field.name).alias("column_name"), fault.alias("fault"))

    return (
        mismatched_df.withColumn("_is_stale", is_stale)
        .select("_load", F.inline(F.array(*map(classify_mismatch, fields))))
        .filter(F.col("fault").isNotNull())
        .groupBy("column_name", "fault")
        .agg(
            F.count("*").alias("row_count"),
            F.min("_load").alias("first_load"),
            F.max("_load").alias("last_load"),
        )
    )


def _build_fault_checks(
    expected: Column, actual: Column, data_type: DataType
) -> list[Check]:
    checks = []
    if isinstance(data_type, StringType):
        checks.append(("null_as_text", expected.isNull() & actual.isin(*NULL_MARKERS)))
    checks.append(("stale", F.col("_is_stale")))
    if isinstance(data_type, (StringType, BinaryType)):
        checks.append(("cut", F.startswith(expected, actual)))
    elif isinstance(data_type, DecimalType):
        checks.append(
            (
                "rounded",
                any_of(
                    _is_rounded(expected, actual, scale)
                    for scale in range(data_type.scale)
                ),
            )
        )
    elif isinstance(data_type, (TimestampType, TimestampNTZType)):
        checks.append(
            ("rounded", F.abs(micros_between(actual, expected)) < MICROS_PER_SECOND)
        )
    return [*checks, ("lost", actual.isNull()), ("other", F.lit(True))]


def _is_rounded(expected: Column, actual: Column, scale: int) -> Column:
    """Return whether ``actual`` equals ``expected`` rounded up or down to ``scale`` decimal places."""
    return actual.isin(F.floor(expected, scale), F.ceil(expected, scale))
