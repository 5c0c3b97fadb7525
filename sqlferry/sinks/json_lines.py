"""Export DataFrames as JSON Lines files."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sqlferry.functions.json_text import WRITE_OPTIONS, decimals_as_text, has_non_finite
from sqlferry.functions.names import column, columns
from sqlferry.operators.frames import fail_where, observe_metrics

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExportReport:
    """Row counts and metrics for an export. Evaluating ``set_aside`` (the rejected rows) rereads the source."""

    exported: int
    non_finite: int
    metrics: Mapping[str, Any]
    set_aside: DataFrame


def write_json_lines(
    df: DataFrame,
    folder: str,
    shards: int | None = 1,
    strict: bool = False,
    metrics: Mapping[str, Column] | None = None,
) -> ExportReport:
    """Write one JSON object per row to ``shards`` files named ``*.json`` in ``folder``, which must not already exist.

    Each shard is written by one task, and empty shards produce no file. For large exports, pass ``shards=None`` to
    write one file per input split without a shuffle. Rows containing NaN or infinity are rejected and reported, or
    fail the job if ``strict`` is set. ``metrics`` are aggregates observed over all input rows during the write.
    """
    non_finite = has_non_finite(F.struct(*columns(df.columns)), df.schema)
    validated_df = (
        fail_where(df, non_finite, F.lit("JSON cannot hold NaN or an infinity"))
        if strict
        else df
    )
    sharded_df = validated_df.repartition(shards) if shards else validated_df
    observed_df, observation = observe_metrics(
        sharded_df, non_finite=F.count_if(non_finite), **(metrics or {})
    )
    output_cols = [
        decimals_as_text(column(field.name), field.dataType).alias(field.name)
        for field in df.schema
    ]
    observed_df.filter(~non_finite).select(output_cols).write.options(
        **WRITE_OPTIONS
    ).json(folder)

    observed_metrics = observation.get
    exported_count = observed_metrics["rows"] - observed_metrics["non_finite"]
    log.info("Exported %d rows to %s", exported_count, folder)
    if observed_metrics["non_finite"]:
        log.warning(
            "Set aside %d rows with NaN or an infinity", observed_metrics["non_finite"]
        )
    custom_metrics = {name: observed_metrics[name] for name in metrics or {}}
    return ExportReport(
        exported_count,
        observed_metrics["non_finite"],
        custom_metrics,
        df.filter(non_finite),
    )
