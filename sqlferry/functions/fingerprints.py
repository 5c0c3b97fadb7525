"""Row hashes and checksums.

They follow Spark's equality semantics: null differs from an empty string, column boundaries are preserved, NaN equals
NaN and 0.0 equals -0.0. Column order does not affect the result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from sqlferry.functions.json_text import (
    FLOATING_TYPES,
    NESTED_TYPES,
    WRITE_OPTIONS,
    map_leaves,
)
from sqlferry.functions.names import column

_DIGEST_BITS = 128


def _sort_fields_by_name(schema: StructType) -> list[StructField]:
    return sorted(schema, key=lambda field: field.name)


def _normalize_negative_zero(value: Column, data_type: DataType) -> Column:
    return map_leaves(value, data_type, FLOATING_TYPES, lambda x: x + 0.0)


def row_digest(schema: StructType) -> Column:
    """Return the row's SHA-256 hex digest truncated to 128 bits, suitable as a stable row id.

    The probability of any collision among a trillion distinct rows is about 10^-15.
    """
    values = [
        _normalize_negative_zero(column(f.name), f.dataType).alias(f.name)
        for f in _sort_fields_by_name(schema)
    ]
    return F.substring(
        F.sha2(F.to_json(F.struct(*values), WRITE_OPTIONS), 256), 1, _DIGEST_BITS // 4
    )


def rows_checksum(schema: StructType) -> Column:
    """Return an order-independent aggregate checksum of a group's rows, including duplicates.

    Computes two 64-bit hashes per row and sums each across the group. Summing allows map-side partial aggregation and,
    unlike XOR, does not let duplicate rows cancel out.
    """
    hash_inputs = []
    for field in _sort_fields_by_name(schema):
        value = column(field.name)
        if isinstance(field.dataType, NESTED_TYPES):
            value = F.to_json(
                _normalize_negative_zero(value, field.dataType), WRITE_OPTIONS
            )
        # xxhash64 skips nulls, so also hash a null indicator for each column.
        hash_inputs += [value.isNull(), value]
    hash_sums = [
        F.sum(F.xxhash64(F.lit(seed), *hash_inputs).cast("decimal(28,0)"))
        for seed in (1, 2)
    ]
    return F.md5(F.concat_ws(":", F.count("*"), *hash_sums))
