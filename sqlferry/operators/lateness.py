"""Measure late-arriving data to size the lookback window of an incremental extract."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sqlferry.functions.names import Names, column, columns
from sqlferry.functions.times import from_epoch_seconds, micros_between
from sqlferry.operators.ordering import with_preceding_max


def count_late_rows_by_lookback(
    df: DataFrame,
    insertion_order: Names,
    timestamp_col: str,
    lookbacks: Sequence[timedelta],
) -> DataFrame:
    """For each lookback, count the rows that an incremental extract on ``timestamp_col`` could have missed.

    ``insertion_order`` must sort rows in the order they were inserted and be unique per row. An extract run just
    before a row's insertion advances its watermark to the maximum timestamp of all earlier rows. The row is at risk
    if its timestamp is at or before that watermark minus the lookback. The output columns are ``lookback_seconds``,
    ``rows_at_risk`` and ``row_count``.
    """
    micros = F.col("_micros")
    epoch_micros = micros_between(from_epoch_seconds(F.lit(0)), column(timestamp_col))
    timestamps_df = df.select(*columns(insertion_order), epoch_micros.alias("_micros"))
    lateness_micros = F.col("_watermark") - micros
    metrics = [
        F.struct(
            F.lit(lookback // timedelta(seconds=1))
            .cast("bigint")
            .alias("lookback_seconds"),
            F.count_if(lateness_micros >= lookback // timedelta(microseconds=1)).alias(
                "rows_at_risk"
            ),
            F.count("*").alias("row_count"),
        )
        for lookback in lookbacks
    ]
    metrics_df = with_preceding_max(
        timestamps_df, insertion_order, micros, "_watermark"
    ).agg(F.array(*metrics).alias("figures"))
    return metrics_df.select(F.inline("figures"))
