"""Ingest raw data (text lines, JSON messages, fetched batches) into tables and quarantine invalid records."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sqlferry.errors import SchemaMismatchError
from sqlferry.functions.fingerprints import rows_checksum
from sqlferry.functions.logic import Check, first_matching_label
from sqlferry.functions.names import (
    Names,
    as_list,
    column,
    columns,
    sanitize_column_names,
)
from sqlferry.operators import json_rows, records
from sqlferry.operators.changes import get_latest_per_key
from sqlferry.operators.conform import (
    INVALID_FIELDS,
    MISSING_FIELDS,
    ORIGINAL_ROW,
    conform,
)
from sqlferry.operators.frames import observe_metrics
from sqlferry.runtime import ensure_rereadable, run_independent_steps, staged
from sqlferry.schema import DeclaredSchema
from sqlferry.sinks.base import Table
from sqlferry.sinks.writing import (
    REASON,
    CreateDisposition,
    WriteDisposition,
    append_once,
    write,
)
from sqlferry.sources.json_lines import read_json_lines

log = logging.getLogger(__name__)

MAX_COLUMNS = 10_000


@dataclass(frozen=True)
class LineCounts:
    """Staged line counts by outcome, which sum to the input count. ``displaced`` counts superseded duplicates."""

    loaded: int
    displaced: int
    invalid: int


def load_staged_lines(
    lines_df: DataFrame,
    schema: DeclaredSchema,
    key: Names,
    arrival: str,
    target: Table,
    quarantine: Table,
    checks: Sequence[Check] = (),
) -> LineCounts:
    """Cast and validate text lines, then overwrite ``target`` with the latest valid line per key.

    A line is invalid if a field cannot be cast, a required field is null, or one of ``checks`` matches its typed
    values. Invalid lines go to ``quarantine`` unchanged, with a reason, and never supersede a valid line. ``arrival``
    is the declared column that orders lines with the same key. The target also gets a ``valid_lines`` column with the
    number of valid lines per key.
    """
    reason = F.coalesce(
        F.concat(F.lit("invalid_"), F.get(INVALID_FIELDS, 0)),
        F.concat(F.lit("null_"), F.get(MISSING_FIELDS, 0)),
        first_matching_label(checks),
    )
    is_invalid = F.col(REASON).isNotNull()
    checked_df, input_metrics = observe_metrics(
        conform(lines_df, schema, keep_original=True).withColumn(REASON, reason),
        invalid=F.count(REASON),
    )
    checked_df = checked_df.withColumn(
        ORIGINAL_ROW, F.when(is_invalid, F.col(ORIGINAL_ROW))
    ).drop(INVALID_FIELDS, MISSING_FIELDS)
    with staged(checked_df) as checked_df:
        valid_df = checked_df.filter(~is_invalid).drop(ORIGINAL_ROW, REASON)
        latest_df, output_metrics = observe_metrics(
            get_latest_per_key(valid_df, key, arrival, valid_lines=F.count("*"))
        )
        run_independent_steps(
            lines_df.sparkSession,
            lambda: quarantine.recreate(
                checked_df.filter(is_invalid).select(f"{ORIGINAL_ROW}.*", REASON)
            ),
            lambda: write(
                latest_df,
                target,
                CreateDisposition.CREATE_IF_NEEDED,
                WriteDisposition.WRITE_TRUNCATE,
            ),
        )
    loaded_count = output_metrics.get["rows"]
    invalid_count = input_metrics.get["invalid"]
    counts = LineCounts(
        loaded_count,
        input_metrics.get["rows"] - loaded_count - invalid_count,
        invalid_count,
    )
    log.info("Loaded %s: %s", target.name, counts)
    return counts


def load_json_objects(
    messages_df: DataFrame,
    json_col: str,
    target: Table,
    quarantine: Table,
    strict: bool = False,
    **inference_options: Any,
) -> StructType:
    """Create or replace ``target`` with one typed row per JSON object, and return the inferred schema.

    The schema is inferred from all messages by :func:`~sqlferry.operators.json_rows.detect_json_schema`, which
    receives ``inference_options`` such as ``map_paths``. Messages that are not JSON objects go to ``quarantine``, or
    fail the job if ``strict`` is set. If no object has any keys, the schema is empty and the target is not written.
    """
    messages_df = ensure_rereadable(messages_df)
    schema = json_rows.detect_json_schema(messages_df, json_col, **inference_options)
    decoded_df = json_rows.decode_json(
        messages_df, json_col, schema, strict, keep_as_text=True
    )
    is_object = F.col("status") == json_rows.OK
    rejected_df = decoded_df.filter(~is_object).select(
        *columns(messages_df.columns), F.col("status").alias(REASON)
    )
    steps = [lambda: quarantine.recreate(rejected_df)]
    if schema.fields:
        steps.append(
            lambda: target.recreate(
                decoded_df.filter(is_object).select("decoded.*"), schema
            )
        )
    run_independent_steps(messages_df.sparkSession, *steps)
    return schema


def import_json_lines(
    path: str, schema: DeclaredSchema | StructType, target: Table
) -> None:
    """Append a JSON Lines directory to ``target``, creating it if needed. A malformed line fails the whole load."""
    write(
        read_json_lines(target.spark, path, schema),
        target,
        CreateDisposition.CREATE_IF_NEEDED,
        schema=schema,
    )


def load_fetched_batches(
    batches_df: DataFrame, target: Table, quarantine: Table
) -> dict[str, str]:
    """Append the batches' records to ``target``, adding a string column for each new column name.

    Null records and records with too few fields go to ``quarantine`` with their batch. Returns a mapping from source
    to target column names, which differ only where a name had to be sanitized. If no batch declares any columns, the
    target is not written. Both appends use the batches' checksum as their load ID, so rerunning after a failure adds
    only what is missing.
    """
    batches_df = ensure_rereadable(batches_df)
    distinct_names = (
        batches_df.select(F.explode(F.array_compact("cursor_columns.name")))
        .distinct()
        .take(MAX_COLUMNS + 1)
    )
    if len(distinct_names) > MAX_COLUMNS:
        raise SchemaMismatchError(
            f"The batches name over {MAX_COLUMNS} different columns"
        )
    column_mapping = sanitize_column_names(
        (name for (name,) in distinct_names),
        target.schema().names if target.exists() else (),
    )
    (load_id,) = batches_df.agg(rows_checksum(batches_df.schema)).first()

    def load_valid_records() -> None:
        # Use positional aliases first, because a cursor column name may collide with one used during flattening.
        aliases = {name: f"_{index}" for index, name in enumerate(column_mapping)}
        flattened_df = records.flatten_batches(batches_df, aliases).filter(
            F.col("status") == records.OK
        )
        valid_df = flattened_df.select(*aliases.values()).toDF(*column_mapping.values())
        if target.exists():
            target.add_missing_columns(valid_df.schema)
        append_once(valid_df, target, load_id)

    def quarantine_incomplete_records() -> None:
        incomplete_df = records.explode_batch_records(batches_df).filter(
            F.col("status") == records.SHORT
        )
        append_once(
            incomplete_df.withColumnRenamed("status", REASON), quarantine, load_id
        )

    run_independent_steps(
        batches_df.sparkSession,
        quarantine_incomplete_records,
        *([load_valid_records] if column_mapping else []),
    )
    return column_mapping


def consolidate_batches(
    batches_df: DataFrame,
    key: str,
    value_cols: Sequence[str],
    source_col: str,
    fetch_order: Names,
    target: Table,
) -> None:
    """Create or replace ``target`` with the latest record per key across the batches fetched from all sources.

    Batches are ordered by ``fetch_order`` and records by position. Records with too few fields or a null key are
    skipped. The output contains the key, ``value_cols``, the latest record's source and fetch order, ``record_count``
    and ``source_count``.
    """
    order_cols = [*as_list(fetch_order), "record_no"]
    valid_df = records.flatten_batches(batches_df, [key, *value_cols]).filter(
        column(key).isNotNull()
    )
    latest_df = get_latest_per_key(
        valid_df.select(columns([key, *value_cols, source_col, *order_cols])),
        key,
        order_cols,
        record_count=F.count("*"),
        source_count=F.count_distinct(column(source_col)),
    )
    target.recreate(latest_df.drop("record_no"))
