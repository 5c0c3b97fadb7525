"""Load multiple targets from a single read of the source."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sqlferry.errors import TableMissingError
from sqlferry.functions.names import column
from sqlferry.runtime import run_concurrently, staged
from sqlferry.sinks.base import Table
from sqlferry.sinks.writing import CreateDisposition, write

_ROUTE_HASH = "route_hash"


def copy_to_targets(
    df: DataFrame,
    targets: Sequence[Table],
    transform: Callable[..., DataFrame] | None = None,
    *transform_args: Any,
) -> None:
    """Apply ``transform(df, *transform_args)`` once and append the result to every target.

    Each target has its own connection, batch size and commit mode. If one target fails, its load is rolled back and
    the job fails; loads to the other targets are not rolled back.
    """
    missing_tables = [target.name for target in targets if not target.exists()]
    if missing_tables:
        raise TableMissingError(f"{missing_tables} do not exist")
    with staged(
        df.transform(transform, *transform_args) if transform else df
    ) as staged_df:
        run_concurrently(
            df.sparkSession, lambda target: target.append(staged_df), targets
        )


def route_rows(
    df: DataFrame,
    route_col: str,
    open_target: Callable[[str], Table],
    max_targets: int = 10_000,
) -> dict[str, Table]:
    """Append each row to the table ``open_target(name)``, where ``name`` is the row's ``route_col`` value.

    Returns the targets by name; missing ones are created without the routing column. Rows are staged in one partition
    directory per target without a shuffle, so a target that receives most of the rows is still written by many tasks.
    """

    def load_target(name: str) -> None:
        partition_df = staged_df.filter(
            (F.col(_ROUTE_HASH) == route_hashes[name]) & (column(route_col) == name)
        ).drop(route_col, _ROUTE_HASH)
        write(partition_df, targets[name], CreateDisposition.CREATE_IF_NEEDED)

    # Partition by hash because target names come from the data and may not be path-safe.
    with staged(
        df.withColumn(_ROUTE_HASH, F.xxhash64(column(route_col))),
        partition_by=_ROUTE_HASH,
    ) as staged_df:
        route_hashes = dict(
            staged_df.select(column(route_col), _ROUTE_HASH)
            .distinct()
            .take(max_targets + 1)
        )
        if None in route_hashes or len(route_hashes) > max_targets:
            raise ValueError(
                f"Every row needs a route, and there can be at most {max_targets} different ones"
            )
        targets = {name: open_target(name) for name in sorted(route_hashes)}
        run_concurrently(df.sparkSession, load_target, targets)
    return targets
