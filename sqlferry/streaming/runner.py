"""Runner for streaming queries that use a ``foreachBatch`` callback."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from sqlferry.runtime import cached


@dataclass(frozen=True)
class StreamSettings:
    """Checkpoint location and trigger interval for a streaming query. The checkpoint must be on durable storage.

    Without an ``interval`` such as ``"1 minute"``, the query processes all available data and then stops.
    """

    checkpoint: str
    interval: str | None = None


def start_stream(
    stream_df: DataFrame,
    settings: StreamSettings,
    process_batch: Callable[[DataFrame, str], None],
) -> StreamingQuery:
    """Start a streaming query that calls ``process_batch(batch_df, load_id)`` for each non-empty micro-batch.

    A replayed batch has the same ``load_id``. Each batch is cached first, so the source is read only once and joins
    are planned with accurate size statistics.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint, so a stream with a new checkpoint does not reuse old load IDs.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with cached(batch_df):
            if batch_df.count():
                process_batch(batch_df, f"{query_id or settings.checkpoint}_{batch_id}")

    trigger = (
        {"processingTime": settings.interval}
        if settings.interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(handle_batch).option(
        "checkpointLocation", settings.checkpoint
    )
    return writer.trigger(**trigger).start()
