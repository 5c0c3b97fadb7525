"""Traverse parent-child hierarchies of any depth in self-referencing tables.

Both operators use pointer doubling: each iteration doubles every row's jump distance, so a chain of depth d takes
about log2(d) joins instead of d. Every iteration is checkpointed to shared storage, which truncates the lineage and
survives executor loss. The pointers converge on a few common ancestors, so the joins are salted to handle the skew.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sqlferry.functions.names import column
from sqlferry.operators.frames import observe_metrics, union_by_name
from sqlferry.operators.joins import enrich
from sqlferry.runtime import materialize, staged

READY, ORPHAN, CYCLE = "ready", "orphan", "cycle"


def assign_load_waves(df: DataFrame, key_col: str, parent_col: str) -> DataFrame:
    """Assign load waves so parents are inserted before children. Return the key, ``status``, ``wave`` and ``root_id``.

    A row is ``ready`` if its ancestor chain ends at a root (a row with no parent). It is an ``orphan`` if the chain
    reaches a missing key, and a ``cycle`` if it never terminates. Only ready rows have a wave and a root.
    """
    is_root = column(parent_col).isNull()
    status = F.col("status")
    state_df = df.select(
        column(key_col).alias("node"),
        F.coalesce(column(parent_col), column(key_col)).alias("reached"),
        (~is_root).cast("bigint").alias("steps"),
        F.when(is_root, READY).alias("status"),
    )
    state_df, resolved_dfs = materialize(state_df), []
    while True:
        lookup_df = union_by_name([*resolved_dfs, state_df]).select(
            F.col("node").alias("reached"),
            F.struct("reached", "steps", "status").alias("ahead"),
        )
        resolved_dfs.append(state_df.filter(status.isNotNull()))
        next_state_df = enrich(
            state_df.filter(status.isNull()), {"reached": lookup_df}
        ).select(
            "node",
            F.col("ahead.reached").alias("reached"),
            (F.col("steps") + F.col("ahead.steps")).alias("steps"),
            F.when(F.col("ahead").isNull(), ORPHAN)
            .otherwise(F.col("ahead.status"))
            .alias("status"),
        )
        next_state_df, observation = observe_metrics(
            next_state_df, settled=F.count(status)
        )
        state_df = materialize(next_state_df)
        # Each iteration resolves at least one row of every remaining acyclic chain, so no progress means only cycles.
        if observation.get["settled"] in (0, observation.get["rows"]):
            break

    return union_by_name([*resolved_dfs, state_df]).select(
        F.col("node").alias(key_col),
        F.coalesce(status, F.lit(CYCLE)).alias("status"),
        F.when(status == READY, F.col("steps").cast("int")).alias("wave"),
        F.when(status == READY, F.col("reached")).alias("root_id"),
    )


def find_ancestors(
    df: DataFrame, key_col: str, parent_col: str, start: Column
) -> DataFrame:
    """Return the keys of the rows matching ``start`` and of all their ancestors, each with its minimum ``distance``.

    Loop invariant: exactly the rows closer than ``stride`` are visited, and ``jump`` points ``stride`` levels up.
    """
    state_df = df.select(
        column(key_col).alias("node"),
        column(parent_col).alias("jump"),
        F.when(start, 0).alias("distance"),
    )
    is_new_ancestor = F.col("distance").isNull() & F.col("offer").isNotNull()
    with ExitStack() as stack:
        state_df = stack.enter_context(staged(state_df))
        stride = 1
        found_new = True
        while found_new:
            candidates_df = (
                state_df.dropna(subset=["jump", "distance"])
                .groupBy(F.col("jump").alias("node"))
                .agg((F.min("distance") + stride).alias("offer"))
            )
            lookup_df = (
                state_df.dropna(subset="jump")
                .select("node", "jump")
                .toDF("jump", "next_jump")
            )
            joined_df = enrich(state_df, {"jump": lookup_df}).join(
                candidates_df, "node", "left"
            )
            joined_df, observation = observe_metrics(
                joined_df, found=F.count_if(is_new_ancestor)
            )
            next_state_df = joined_df.select(
                "node", "next_jump", F.coalesce("distance", "offer")
            ).toDF(*state_df.columns)
            state_df = stack.enter_context(staged(next_state_df))
            stride, found_new = 2 * stride, observation.get["found"]
        return materialize(
            state_df.dropna(subset="distance").select(
                F.col("node").alias(key_col), "distance"
            )
        )
