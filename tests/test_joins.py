"""Tests for lookup joins, row IDs and hierarchies, including skewed keys."""

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sqlferry.operators.hierarchy import find_ancestors, assign_load_waves
from sqlferry.operators.identity import with_copy_ids
from sqlferry.operators.joins import enrich, find_missing_keys, prefilter_lookup
from tests.comparing import assert_same_rows, largest_partition_share, physical_plan
from tests.frames import create_with_rows, frame


@pytest.fixture
def entries(spark):
    return spark.range(30_000).withColumn(
        "user", F.expr("CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END")
    )


@pytest.fixture
def users(spark):
    return spark.range(20_000).select(
        F.col("id").cast("int").alias("user"), (-F.col("id")).alias("detail")
    )


def test_large_lookup_uses_salted_join(entries, users, no_broadcast, fixed_partitions):
    enriched_df = enrich(entries, {"user": users})
    assert_same_rows(
        enriched_df, entries.join(users, "user", "left").select("id", "user", "detail")
    )
    assert largest_partition_share(enriched_df) < 0.25
    assert "Broadcast" not in physical_plan(enriched_df)


def test_small_lookup_avoids_shuffle(entries, users):
    assert "hashpartitioning" not in physical_plan(enrich(entries, {"user": users}))


def test_jdbc_lookup_is_broadcast_only_if_measured_size_is_small(
    spark, entries, database
):
    def get_join_plan(note_length):
        lookup_df = spark.range(3).select(
            F.col("id").alias("user"), F.repeat(F.lit("x"), note_length).alias("note")
        )
        return physical_plan(
            enrich(
                entries,
                {"user": create_with_rows(database.table("users"), lookup_df).read()},
            )
        )

    assert "BroadcastHashJoin LeftOuter" in get_join_plan(note_length=1)
    assert "BroadcastHashJoin LeftOuter" not in get_join_plan(note_length=4_000_000)


def test_small_batch_prefilters_large_lookup_before_shuffle(spark):
    lookup_df = spark.range(3_000_000).withColumn("detail", -F.col("id"))
    batch_df = frame("id bigint", (5,), (5,), (None,))
    filtered_df = prefilter_lookup(lookup_df, batch_df, "id")
    assert "BroadcastHashJoin LeftSemi" in physical_plan(filtered_df)
    assert_same_rows(filtered_df, [(5, -5)])
    assert_same_rows(
        enrich(batch_df, {"id": lookup_df}), [(5, -5), (5, -5), (None, None)]
    )


def test_missing_keys_are_found_with_one_shuffle():
    df = frame(
        "a int, b string", (1, None), (1, None), (2, None), (None, "x"), (None, "y")
    )
    missing_df = find_missing_keys(
        df, frame("B string, A bigint", (None, 2), ("x", None), ("z", 9)), ["a", "b"]
    )
    assert physical_plan(missing_df).count("hashpartitioning") == 1
    assert_same_rows(missing_df, [(1, None), (None, "y")])


def test_heavily_duplicated_rows_are_numbered_without_skew(spark, fixed_partitions):
    numbered_df = with_copy_ids(
        spark.range(10_003).select(F.least("id", F.lit(2)).alias("v")),
        copies_per_task=100,
    )
    assert_same_rows(
        numbered_df.drop("row_id"),
        [(1, 0), (1, 1), *[(copy_number, 2) for copy_number in range(1, 10_002)]],
    )
    assert largest_partition_share(numbered_df) < 0.25


def walk_ancestors(parents, node):
    """Follow parent links from ``node`` until a root, a missing node or a cycle is reached.

    Return the visited path and the value that ended the traversal.
    """
    path = []
    while node in parents and node not in path:
        path.append(node)
        node = parents[node]
    return path, node


forests = st.dictionaries(
    st.integers(0, 20), st.none() | st.integers(0, 22), min_size=5
)
LONG_CHAINS = {
    0: None,
    200: 299,
    400: -1,
    **{n: n - 1 for n in (*range(1, 130), *range(201, 320), *range(401, 470))},
}


@settings(max_examples=3)
@given(parents=forests)
@example(parents=LONG_CHAINS)
def test_load_waves_match_reference_traversal(parents):
    expected = []
    for node in parents:
        path, end = walk_ancestors(parents, node)
        status = "cycle" if end in path else "orphan"
        expected.append(
            (node, "ready", len(path) - 1, path[-1])
            if end is None
            else (node, status, None, None)
        )
    assert_same_rows(
        assign_load_waves(frame("id int, up int", *parents.items()), "id", "up"),
        expected,
    )


@settings(max_examples=3)
@given(parents=forests, starts=st.sets(st.integers(0, 20), min_size=1))
@example(parents=LONG_CHAINS, starts={129, 20, 319, 469})
def test_ancestors_match_reference_traversal(parents, starts):
    distances = {}
    for start in starts:
        for distance, node in enumerate(walk_ancestors(parents, start)[0]):
            distances[node] = min(distance, distances.get(node, distance))
    ancestors_df = find_ancestors(
        frame("id int, up int", *parents.items()), "id", "up", F.col("id").isin(*starts)
    )
    assert_same_rows(ancestors_df, distances.items())
