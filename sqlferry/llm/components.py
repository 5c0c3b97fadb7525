"""Connected components of a graph stored as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sqlferry.llm.frames import Materializer

_EDGES_PER_TASK = 500_000


def find_connected_components(
    edges_df: DataFrame, materialize: Materializer
) -> DataFrame:
    """Map each connected node (``high``) to the minimum node of its component (``low``).

    Input edges are (low, high) with ``low < high``. The minimum node has no output row of its own. In each iteration,
    a node connects its other lower neighbours to its minimum neighbour, then relinks to that node's own minimum
    neighbour. This pointer jumping halves every path, so it converges quickly, and the edge count never increases.
    """
    # Size partitions by edge count, since the session default is sized for far more rows.
    num_partitions = edges_df.count() // _EDGES_PER_TASK + 1
    while True:
        parents_df = materialize(
            edges_df.groupBy(F.col("high").alias("via"))
            .agg(F.min("low").alias("least"))
            .coalesce(num_partitions)
        )
        parent_edges_df = parents_df.selectExpr("via AS node", "least AS via")
        neighbour_edges_df = edges_df.selectExpr("low AS node", "high AS via")
        relinked_df = parent_edges_df.union(neighbour_edges_df).join(
            parents_df, "via", "left"
        )
        relinked_df = relinked_df.selectExpr(
            "coalesce(least, via) AS low", "node AS high", "least IS NOT NULL AS is_new"
        )
        deduplicated_df = (
            relinked_df.filter("low != high")
            .groupBy("low", "high")
            .agg(F.max("is_new").alias("is_new"))
        )
        edges_df = materialize(deduplicated_df.coalesce(num_partitions))
        if not edges_df.filter("is_new").count():
            return edges_df.drop("is_new")
