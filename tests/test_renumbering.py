"""Tests for migrating related tables with new surrogate keys."""

import pytest

from sqlferry.plans.related import ForeignKey
from sqlferry.plans.renumbering import (
    Destination,
    NumberedTable,
    migrate_renumbered,
    build_key_map,
)
from tests.comparing import assert_same_rows, largest_partition_share
from tests.frames import Crash, inject_crash, frame


def test_foreign_keys_are_remapped_on_retry_after_crash(store, no_broadcast):
    people_df = frame(
        "id int, age int, boss int",
        (50, 1, 50),
        (40, 2, 30),
        (30, 2, 40),
        (20, None, 99),
        (10, 3, None),
    )
    notes_df = frame(
        "code string, author int, reader int", ("b", 10, 98), ("a", None, 30)
    )
    tables = {
        "notes": NumberedTable(
            notes_df,
            "code",
            (),
            [ForeignKey("author", "people"), ForeignKey("reader", "people")],
        ),
        "people": NumberedTable(people_df, "id", "age", [ForeignKey("boss", "people")]),
    }
    destinations = {name: Destination.named(store, name) for name in tables}
    inject_crash(destinations["people"].rows, "recreate", 1, after_writing=True)
    with pytest.raises(Crash):
        migrate_renumbered(tables, destinations)
    assert not store.table("notes").exists()

    assert migrate_renumbered(tables, destinations) == {"people": 1, "notes": 1}
    assert_same_rows(
        store.read("people_keys"), [(20, 1), (50, 2), (30, 3), (40, 4), (10, 5)]
    )
    assert_same_rows(
        store.read("people"),
        [(1, None, None), (2, 1, 2), (3, 2, 4), (4, 2, 3), (5, 3, None)],
    )
    assert_same_rows(store.read("people_dangling"), [(20, 99)])
    assert_same_rows(store.read("notes"), [(1, None, 3), (2, 5, None)])
    assert_same_rows(store.read("notes_dangling"), [("b", None, 98)])


def test_key_map_avoids_partition_skew_when_sort_values_tie(spark, fixed_partitions):
    key_map_df = build_key_map(
        NumberedTable(spark.range(6000).selectExpr("id", "0 AS age"), "id", "age")
    )
    assert_same_rows(key_map_df, [(i, i + 1) for i in range(6000)])
    assert largest_partition_share(key_map_df) < 0.33


def test_primary_key_cannot_also_be_foreign_key():
    with pytest.raises(ValueError, match="numbers of its own"):
        NumberedTable(frame("id int"), "id", foreign_keys=[ForeignKey("id", "people")])
