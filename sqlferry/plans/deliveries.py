"""Load each delivered file exactly once and record its load metrics in a journal table."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from sqlferry.errors import InvalidRowError
from sqlferry.functions.logic import any_of
from sqlferry.functions.names import Names, as_list, column, columns, find_field
from sqlferry.operators.changes import get_latest_per_key
from sqlferry.operators.frames import observe_metrics
from sqlferry.operators.joins import enrich, anti_join
from sqlferry.operators.ordering import RunningSum, with_group_windows
from sqlferry.runtime import ensure_rereadable, staged, unique_name
from sqlferry.sinks.base import Table
from sqlferry.sinks.idempotent import insert_new_keys
from sqlferry.sinks.writing import REASON, append_once

log = logging.getLogger(__name__)

JOURNAL_METRICS_SCHEMA = (
    "load_no bigint, run_no int, rows_offered bigint, rows_inserted bigint, rows_skipped bigint, "
    "rows_rejected bigint, table_rows bigint"
)
"""Journal columns that follow the file name. ``table_rows`` is the running total of ``rows_inserted``."""

_FIRST_LINE = "_first_line"


@dataclass(frozen=True)
class DeliveryColumns:
    """Column names of delivered lines: the target's unique ``key``, the file ``name`` and an integer ``line_no``.

    Line numbers are unique across all files and increase in arrival order.
    """

    key: Names
    name: str = "file_name"
    line_no: str = "line_id"

    def lacks_key(self) -> Column:
        """Return a predicate that is true if any key column is null."""
        return any_of(column(name).isNull() for name in as_list(self.key))


def load_deliveries(
    lines_df: DataFrame,
    delivery_cols: DeliveryColumns,
    target: Table,
    rejects: Table,
    journal: Table,
) -> int:
    """Load files not yet recorded in the journal and return the number of rows inserted by this run.

    Files are ordered by their first line number. Lines with a null key are rejected. A line is skipped as a
    duplicate if its key exists in the target, an earlier file or an earlier line of the same file. All other lines
    are inserted unchanged. Missing tables are created. A null file name or line number fails the run before
    anything is loaded.

    All pending files are loaded in a single batch. The journal is written last, with inserted row counts taken from
    the target itself. A rerun therefore completes an interrupted run, with the same journal entries and no
    duplicate rows or rejects.
    """
    file_name = column(delivery_cols.name)
    line_no = column(delivery_cols.line_no)
    lines_df = ensure_rereadable(lines_df)
    _create_missing_tables(lines_df.schema, delivery_cols, target, journal)
    file_stats_df = lines_df.groupBy(file_name).agg(
        F.min(line_no).alias(_FIRST_LINE),
        F.count("*").alias("rows_offered"),
        F.count_if(delivery_cols.lacks_key()).alias("rows_rejected"),
        F.count_if(file_name.isNull() | line_no.isNull()).alias("_unplaced"),
    )
    pending_df = anti_join(file_stats_df, journal.read(), delivery_cols.name)
    pending_df, observation = observe_metrics(
        pending_df, first_line=F.min(_FIRST_LINE), unplaced=F.sum("_unplaced")
    )
    with staged(pending_df) as pending_df:
        if not observation.get["rows"]:
            return 0
        if invalid_count := observation.get["unplaced"]:
            raise InvalidRowError(
                f"{invalid_count} lines have no {delivery_cols.name} or no {delivery_cols.line_no}"
            )
        # This filter lets both the input and target scans skip lines from previous runs.
        is_recent = line_no >= observation.get["first_line"]
        first_line_lookup = {
            delivery_cols.name: pending_df.select(file_name, _FIRST_LINE)
        }
        enriched_df = enrich(
            lines_df.filter(is_recent), first_line_lookup, delivery_cols.line_no
        )
        inserted_count = _load_lines(
            enriched_df.filter(F.col(_FIRST_LINE).isNotNull()),
            delivery_cols,
            target,
            rejects,
        )
        target_counts_df = (
            target.read()
            .filter(is_recent)
            .groupBy(file_name)
            .agg(F.count("*").alias("rows_inserted"))
        )
        _append_to_journal(
            pending_df.join(target_counts_df, delivery_cols.name, "left"), journal
        )
    log.info(
        "Inserted %d rows of %d deliveries into %s",
        inserted_count,
        observation.get["rows"],
        target.name,
    )
    return inserted_count


def _create_missing_tables(
    schema: StructType, delivery_cols: DeliveryColumns, target: Table, journal: Table
) -> None:
    journal_schema = StructType(
        [
            find_field(schema, delivery_cols.name),
            *StructType.fromDDL(JOURNAL_METRICS_SCHEMA),
        ]
    )
    journal.create_if_missing(journal_schema, track_loads=True)
    if not target.exists():
        key_cols = as_list(delivery_cols.key)
        target.create(
            StructType(
                [
                    StructField(field.name, field.dataType, field.name not in key_cols)
                    for field in schema
                ]
            )
        )


def _load_lines(
    lines_df: DataFrame, delivery_cols: DeliveryColumns, target: Table, rejects: Table
) -> int:
    rejected_df = (
        lines_df.filter(delivery_cols.lacks_key())
        .drop(_FIRST_LINE)
        .withColumn(REASON, F.lit("null_key"))
    )
    insert_new_keys(rejected_df, rejects, delivery_cols.line_no, is_unique=True)
    # Bitwise NOT reverses the sort order, so get_latest_per_key keeps the earliest line for each key.
    precedence = F.array(
        F.bitwise_not(_FIRST_LINE), F.bitwise_not(column(delivery_cols.line_no))
    )
    valid_df = lines_df.filter(~delivery_cols.lacks_key()).withColumn(
        "_precedence", precedence
    )
    deduplicated_df = get_latest_per_key(
        valid_df, delivery_cols.key, "_precedence"
    ).drop(_FIRST_LINE, "_precedence")
    return insert_new_keys(deduplicated_df, target, delivery_cols.key, is_unique=True)


def _append_to_journal(loads_df: DataFrame, journal: Table) -> None:
    """Append this run's loads to the journal in a single write, continuing from the last load number."""
    max_aggs = [
        F.zeroifnull(F.max(name)) for name in ("run_no", "load_no", "table_rows")
    ]
    last_run_no, last_load_no, previous_row_count = (
        journal.read().agg(*max_aggs).first()
    )
    loads_df = loads_df.withColumns(
        {
            "run_no": F.lit(last_run_no + 1),
            "rows_inserted": F.zeroifnull("rows_inserted"),
        }
    )
    running_totals = {
        "load_no": RunningSum(F.lit(1)),
        "table_rows": RunningSum(F.col("rows_inserted")),
    }
    with staged(loads_df) as loads_df:
        entries_df = with_group_windows(
            loads_df, "run_no", _FIRST_LINE, running_totals
        ).withColumns(
            {
                "load_no": F.col("load_no") + last_load_no,
                "table_rows": F.col("table_rows") + previous_row_count,
                "rows_skipped": F.expr("rows_offered - rows_inserted - rows_rejected"),
            }
        )
        append_once(
            entries_df.select(columns(journal.schema().names)),
            journal,
            unique_name("run"),
        )
