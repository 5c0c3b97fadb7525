"""Convert positional records from database cursors to named columns.

A *fetched batch* is a row with the cursor's description, ``cursor_columns: array<struct<name, type_code>>``, and
the fetched ``records: array<array<string>>``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sqlferry.functions.names import column, columns
from sqlferry.operators.frames import fail_where

OK, SHORT = "ok", "short"


def _status(record: Column, width: Column | int) -> Column:
    return F.when(record.isNotNull() & (F.size(record) >= width), OK).otherwise(SHORT)


def expand_record_to_columns(
    df: DataFrame, record_col: str, column_names: Sequence[str], strict: bool = False
) -> DataFrame:
    """Replace the array column ``record_col`` with ``status`` and one column per name. Extra values are dropped.

    A null record, or one with too few values, is never padded: its status is ``short`` and all its columns are
    null. If ``strict`` is set, such a record fails the job.
    """
    record = column(record_col)
    status = _status(record, len(column_names))
    if strict:
        df = fail_where(
            df,
            status == SHORT,
            F.lit(
                f"A record in {record_col} has fewer than {len(column_names)} values"
            ),
        )
    value_cols = [
        F.when(status == OK, F.get(record, index)).alias(name)
        for index, name in enumerate(column_names)
    ]
    return df.select(
        *columns([name for name in df.columns if name != record_col]),
        status.alias("status"),
        *value_cols,
    )


def explode_batch_records(batches_df: DataFrame) -> DataFrame:
    """Return one row per record, with the batch's other columns, a 1-based ``record_no``, ``record`` and ``status``."""
    passthrough_cols = columns(
        [name for name in batches_df.columns if name != "records"]
    )
    return batches_df.select(
        *passthrough_cols, F.posexplode("records").alias("record_no", "record")
    ).withColumns(
        {
            "record_no": F.col("record_no") + 1,
            "status": _status(F.col("record"), F.size("cursor_columns")),
        }
    )


def flatten_batches(
    batches_df: DataFrame,
    column_names: Sequence[str] | Mapping[str, str],
    strict: bool = False,
) -> DataFrame:
    """Return one row per record, with the batch's other columns, ``record_no``, ``status`` and the requested columns.

    ``column_names`` are resolved against each batch's own column list by exact match. A duplicate name resolves to
    its last occurrence, and a missing name yields null. Short records are handled as in
    :func:`expand_record_to_columns`. Pass a mapping of cursor names to output names to rename the columns.
    """
    column_mapping = (
        column_names
        if isinstance(column_names, Mapping)
        else {name: name for name in column_names}
    )
    cursor_names = F.col("cursor_columns.name")
    # Resolve column positions once per batch, before exploding the records.
    reverse_positions = [
        F.nullif(F.array_position(F.reverse(cursor_names), name), F.lit(0))
        for name in column_mapping
    ]
    positions = F.array(
        *[(F.size(cursor_names) - offset).cast("int") for offset in reverse_positions]
    )
    records_df = explode_batch_records(batches_df.withColumn("_positions", positions))
    if strict:
        records_df = fail_where(
            records_df,
            F.col("status") == SHORT,
            F.lit("A record has fewer values than its batch"),
        )
    value_cols = [
        F.when(
            F.col("status") == OK, F.get("record", F.col("_positions")[index])
        ).alias(output_name)
        for index, output_name in enumerate(column_mapping.values())
    ]
    passthrough_cols = [
        name
        for name in records_df.columns
        if name not in ("cursor_columns", "_positions", "record")
    ]
    return records_df.select(*columns(passthrough_cols), *value_cols)
