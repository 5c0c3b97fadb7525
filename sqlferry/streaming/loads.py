"""Append-only streaming jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from sqlferry.functions.names import Names, as_list, column, columns
from sqlferry.operators import json_rows
from sqlferry.operators.joins import enrich
from sqlferry.runtime import cached, run_concurrently
from sqlferry.sinks.base import Table
from sqlferry.sinks.idempotent import insert_new_keys, new_keys
from sqlferry.sinks.writing import REASON
from sqlferry.streaming.runner import StreamSettings, start_stream


def append_stream(
    stream_df: DataFrame, targets: Sequence[Table], settings: StreamSettings
) -> StreamingQuery:
    """Append every row to every target exactly once, even if the job stops after writing to only some targets.

    Duplicate rows in the source are preserved. Missing targets are created.
    """

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        for target in targets:
            target.append(batch_df, load_id)

    for target in targets:
        target.create_if_missing(stream_df.schema, track_loads=True)
    return start_stream(stream_df, settings, process_batch)


def insert_stream(
    stream_df: DataFrame,
    target: Table,
    key: Names,
    settings: StreamSettings,
    lookups: Mapping[str, DataFrame] | None = None,
) -> StreamingQuery:
    """Append rows deduplicated by ``key``, no matter how late they arrive. The target is created if missing.

    ``lookups`` add columns as in :func:`~sqlferry.operators.joins.enrich`. They are re-read for each micro-batch.
    """
    lookups = lookups or {}

    def process_batch(batch_df: DataFrame, _load_id: str) -> None:
        with new_keys(batch_df, target, key) as new_rows_df, cached(
            new_rows_df
        ) as cached_df:
            target.append(enrich(cached_df, lookups, as_list(key)[0]))

    lookup_fields = [
        field
        for join_key, lookup_df in lookups.items()
        for field in lookup_df.drop(join_key).schema
    ]
    target.create_if_missing(StructType([*stream_df.schema, *lookup_fields]), key=key)
    return start_stream(stream_df, settings, process_batch)


def load_message_stream(
    messages_df: DataFrame,
    key: Names,
    json_col: str,
    schema: StructType | str,
    target: Table,
    dead_letters: Table,
    settings: StreamSettings,
) -> StreamingQuery:
    """Load JSON messages deduplicated by ``key``, replacing ``json_col`` with the parsed fields of ``schema``.

    Messages that are not JSON objects are routed to ``dead_letters``, also deduplicated, with their raw payload and
    a rejection reason. Missing tables are created.
    """
    envelope_cols = columns([name for name in messages_df.columns if name != json_col])
    is_valid = F.col("status") == json_rows.OK
    reason = F.col("status").alias(REASON)

    def route_messages(decoded_df: DataFrame) -> dict[Table, DataFrame]:
        return {
            target: decoded_df.filter(is_valid).select(*envelope_cols, "decoded.*"),
            dead_letters: decoded_df.filter(~is_valid).select(
                *columns(messages_df.columns), reason
            ),
        }

    def process_batch(batch_df: DataFrame, _load_id: str) -> None:
        routed_dfs = route_messages(batch_df)
        run_concurrently(
            batch_df.sparkSession,
            lambda table: insert_new_keys(routed_dfs[table], table, key),
            routed_dfs,
        )

    stream_df = json_rows.decode_json(messages_df, json_col, schema).withColumn(
        json_col, F.when(~is_valid, column(json_col))
    )
    for table, routed_df in route_messages(stream_df).items():
        table.create_if_missing(routed_df.schema, key=key)
    return start_stream(stream_df, settings, process_batch)
