"""Write rows to a table using create and write dispositions, optionally routing invalid rows to a rejects table."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sqlferry.errors import SchemaMismatchError, TableMissingError, TableNotEmptyError
from sqlferry.functions.fingerprints import rows_checksum
from sqlferry.functions.logic import first_matching_label
from sqlferry.operators.fitting import schema_violation_checks
from sqlferry.operators.frames import observe_metrics
from sqlferry.runtime import staged
from sqlferry.schema import DeclaredSchema, spark_schema
from sqlferry.sinks.base import Table

REASON = "reject_reason"


class CreateDisposition(StrEnum):
    """Whether to create the target table if it does not exist."""

    CREATE_NEVER = "CREATE_NEVER"
    CREATE_IF_NEEDED = "CREATE_IF_NEEDED"


class WriteDisposition(StrEnum):
    """Whether to append, overwrite or fail if the target table is not empty."""

    WRITE_APPEND = "WRITE_APPEND"
    WRITE_TRUNCATE = "WRITE_TRUNCATE"
    WRITE_EMPTY = "WRITE_EMPTY"


@dataclass(frozen=True)
class LoadCounts:
    """Number of rows a run appended to the target table and to the rejects table."""

    loaded: int
    rejected: int


def write(
    rows: DataFrame,
    target: Table,
    create_disposition: CreateDisposition | str = CreateDisposition.CREATE_NEVER,
    write_disposition: WriteDisposition | str = WriteDisposition.WRITE_APPEND,
    schema: DeclaredSchema | StructType | None = None,
) -> int:
    """Write ``rows`` to ``target``, matching columns by name. A failed load leaves the target unchanged.

    ``schema`` defines the table when it is created or truncated. If omitted, a new table uses the schema of
    ``rows`` and a truncated table keeps its existing schema. ``WRITE_EMPTY`` does not lock out concurrent writers.
    Returns the number of rows written.
    """
    create_if_needed = (
        CreateDisposition(create_disposition) == CreateDisposition.CREATE_IF_NEEDED
    )
    disposition = WriteDisposition(write_disposition)
    target_schema = None if schema is None else spark_schema(schema)
    if not rows.columns:
        raise SchemaMismatchError("The input has no columns")

    if not target.exists():
        if not create_if_needed:
            raise TableMissingError(
                f"{target.name} does not exist, and CREATE_NEVER forbids creating it"
            )
        return target.recreate(rows, target_schema)
    if disposition == WriteDisposition.WRITE_TRUNCATE:
        return (
            target.replace(rows)
            if target_schema is None
            else target.recreate(rows, target_schema)
        )
    if disposition == WriteDisposition.WRITE_EMPTY and not target.is_empty():
        raise TableNotEmptyError(
            f"{target.name} has rows, and WRITE_EMPTY forbids adding to them"
        )
    return target.append(rows)


def append_once(rows: DataFrame, target: Table, load_id: str) -> int:
    """Append ``rows`` idempotently by ``load_id``, so a job with multiple appends can be retried safely.

    A missing target is created with load tracking enabled. If an existing target does not track loads, this falls
    back to a regular, non-idempotent append. Returns the number of rows appended.
    """
    target.create_if_missing(rows.schema, track_loads=True)
    return target.append(rows, load_id if target.tracks_loads() else None)


def append_valid_rows(
    rows: DataFrame,
    target: Table,
    rejects: Table,
    schema: StructType | None = None,
    reason_names: Mapping[str, str] | None = None,
    load_id: str | None = None,
) -> LoadCounts:
    """Append rows that pass the target's nullability, type and length checks, and route the rest to ``rejects``.

    Rejected rows keep their original values, plus a ``reject_reason`` column naming the first failed check (see
    :func:`~sqlferry.operators.fitting.schema_violation_checks`); ``reason_names`` maps reasons to custom labels.
    Unique keys, foreign keys and triggers are not validated up front and can still fail the load.

    If ``schema`` is given, rows are also validated against it, and a missing target is created with types wide enough
    for all valid rows. Both appends use :func:`append_once` with ``load_id``, which defaults to a checksum of the rows.
    """
    if not target.exists():
        if schema is None:
            raise TableMissingError(
                f"{target.name} does not exist, so there is nothing to check the rows against"
            )
        target.create(target.wide_enough_for(schema), track_loads=True)
    target_schema = target.schema()
    checks = schema_violation_checks(rows.schema, target_schema)
    if schema not in (None, target_schema):
        checks = schema_violation_checks(rows.schema, schema) + checks
    checks = [
        ((reason_names or {}).get(label, label), condition)
        for label, condition in checks
    ]
    checked_df, observation = observe_metrics(
        rows.withColumn(REASON, first_matching_label(checks)),
        checksum=rows_checksum(rows.schema),
    )
    with staged(checked_df) as checked_df:
        load_id = load_id or observation.get["checksum"]
        # Write to the target last so a failed job can be retried even if the target does not track loads.
        rejected_count = append_once(
            checked_df.filter(F.col(REASON).isNotNull()), rejects, load_id
        )
        return LoadCounts(
            append_once(
                checked_df.filter(F.col(REASON).isNull()).drop(REASON), target, load_id
            ),
            rejected_count,
        )
