"""Structured Streaming jobs that write to any table sink.

Spark replays a micro-batch if the job stops before committing it, so every job in this package is idempotent.
State is kept in tables rather than in Spark's state store, so no watermark is needed and late-arriving rows are
never dropped.
"""
