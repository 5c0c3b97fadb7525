"""Migrate a table losslessly to a different database dialect."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

from sqlferry.errors import LossyMappingError
from sqlferry.functions.json_text import FLOATING_TYPES, has_non_finite
from sqlferry.functions.names import column
from sqlferry.operators.fitting import utf16_length
from sqlferry.operators.profile import aggregate_per_column
from sqlferry.runtime import run_concurrently, staged
from sqlferry.sinks.base import Table
from sqlferry.sources.dialects import Dialect

# A string column gets the smallest of these lengths that is at least twice its max length, or else an unbounded type.
VARCHAR_LENGTHS = (32, 64, 128, 255)


@dataclass(frozen=True)
class ColumnPlan:
    """A column's definition in a dialect. If it cannot be mapped losslessly, ``refusal`` holds the reason."""

    field: StructField
    definition: str | None
    refusal: str | None


def plan_columns(df: DataFrame, dialects: Sequence[Dialect]) -> list[list[ColumnPlan]]:
    """Profile the data in a single scan and return a list of column plans for each dialect.

    A column is rejected if the dialect does not support its type, would truncate its name, or cannot represent one of
    its values: NaN, infinity, the character U+0000, or an out-of-range year.
    """
    column_stats = aggregate_per_column(
        df, df.columns, lambda name: _column_stats(df.schema[name])
    ).collect()
    return [
        [
            _plan_column(df.schema[stats.column_name], stats, dialect)
            for stats in column_stats
        ]
        for dialect in dialects
    ]


def migrate_table(
    df: DataFrame, targets: Mapping[Table, Dialect], skip_refused: bool = False
) -> dict[Table, list[ColumnPlan]]:
    """Create or replace each target using the column plans for its dialect, load it, and return the plans.

    The source is read once. If any mapping is lossy, :class:`LossyMappingError` is raised and nothing is written;
    with ``skip_refused``, only the affected targets are skipped.
    """

    def load_target(target: Table) -> None:
        target.recreate(df, StructType([plan.field for plan in plans[target]]))

    with staged(df) as df:
        plans = dict(
            zip(targets, plan_columns(df, list(targets.values())), strict=True)
        )
        mapping_errors = {
            target: [plan.refusal for plan in plans[target] if plan.refusal]
            for target in targets
        }
        if any(mapping_errors.values()) and not skip_refused:
            raise LossyMappingError(
                "; ".join(chain.from_iterable(mapping_errors.values()))
            )
        run_concurrently(
            df.sparkSession,
            load_target,
            [target for target in targets if not mapping_errors[target]],
        )
    return plans


def _column_stats(field: StructField) -> dict[str, Column]:
    value = column(field.name)
    text = (
        value if isinstance(field.dataType, StringType) else F.lit(None).cast("string")
    )
    is_temporal = isinstance(
        field.dataType, (DateType, TimestampType, TimestampNTZType)
    )
    year = F.year(value) if is_temporal else F.lit(None).cast("int")
    return {
        "longest": F.max(utf16_length(text)),
        "with_nul": F.count_if(text.contains("\0")),
        "non_finite": F.count_if(has_non_finite(value, field.dataType)),
        "first_year": F.min(year),
        "last_year": F.max(year),
    }


def _plan_column(field: StructField, stats: Row, dialect: Dialect) -> ColumnPlan:
    lengths = [
        length
        for length in VARCHAR_LENGTHS
        if stats.longest is not None and length >= 2 * stats.longest
    ]
    target_field = StructField(
        field.name, VarcharType(lengths[0]) if lengths else field.dataType
    )
    try:
        definition = dialect.column_definition(target_field)
    except LossyMappingError as error:
        return ColumnPlan(target_field, None, f"{field.name}: {error}")

    unsupported = None
    if stats.non_finite and not (
        dialect.holds_non_finite and isinstance(field.dataType, FLOATING_TYPES)
    ):
        unsupported = f"NaN or an infinity ({stats.non_finite} rows)"
    elif stats.with_nul and not dialect.holds_nul_character:
        unsupported = f"the character U+0000 ({stats.with_nul} rows)"
    elif stats.first_year is not None and (
        stats.first_year < dialect.first_year or stats.last_year > 9999
    ):
        unsupported = f"the years {stats.first_year} to {stats.last_year}"
    return ColumnPlan(
        target_field,
        definition,
        unsupported and f"{field.name}: {dialect.name} cannot hold {unsupported}",
    )
