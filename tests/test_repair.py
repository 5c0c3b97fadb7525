"""Tests for repairing a target table that differs from its source."""

import pytest

from sqlferry.errors import IncompleteLoadError, InvalidRowError
from sqlferry.plans.repair import repair_copy, repair_page
from sqlferry.sources.base import Relation
from tests.comparing import assert_same_rows
from tests.frames import inject_crash, create_with_rows, frame

ID_NAME_SCHEMA = "id bigint, name string"
SOURCE_ROWS = [(10, "a"), (20, None), (30, "c"), (40, "d"), (50, "e")]
# Synthetic defects: extra rows, duplicates, a stringified null, two versions of one key and a missing row.
CORRUPTED_ROWS = [
    (5, "x"),
    (10, "a"),
    (10, "a"),
    (20, "None"),
    (25, "x"),
    (30, "c"),
    (30, "c "),
    (50, "e"),
    (99, "x"),
]


def test_repair_syncs_target_with_source_and_is_idempotent(store):
    target = inject_crash(
        create_with_rows(store.table("t"), frame(ID_NAME_SCHEMA, *CORRUPTED_ROWS)),
        "merge",
        2,
    )
    repair_args = frame(ID_NAME_SCHEMA, *SOURCE_ROWS), target, "id", 2
    assert_same_rows(
        repair_copy(*repair_args), [(0, 5, 4, 1, 2), (2, 2, 1, 1, 2), (4, 2, 1, 0, 1)]
    )
    assert_same_rows(target.read(), SOURCE_ROWS)
    assert_same_rows(
        repair_copy(*repair_args), [(0, 2, 0, 0, 2), (2, 2, 0, 0, 2), (4, 1, 0, 0, 1)]
    )


def test_equal_values_in_wider_numeric_types_need_no_repair(warehouse):
    target = create_with_rows(
        warehouse.table("t"),
        frame("key bigint, kept double", (1, -0.0), (2, float("nan"))),
    )
    source_df = frame("key int, kept double", (1, 0.0), (2, float("nan")))
    assert_same_rows(repair_copy(source_df, target, "key"), [(0, 2, 0, 0, 2)])


def test_repair_page_modifies_only_its_key_range(database, warehouse):
    create_with_rows(database.table("source"), frame(ID_NAME_SCHEMA, *SOURCE_ROWS))
    target = create_with_rows(
        warehouse.table("t"), frame(ID_NAME_SCHEMA, *CORRUPTED_ROWS, (45, "x"))
    )
    assert_same_rows(
        repair_page(database, Relation("source"), target, "id", 2, 2), [(2, 3, 2, 1, 2)]
    )
    assert_same_rows(
        target.read(),
        [row for row in CORRUPTED_ROWS if row != (30, "c ")] + [(40, "d")],
    )
    with pytest.raises(ValueError, match="no page"):
        repair_page(database, Relation("source"), target, "id", 6, 2)


def test_repair_raises_when_merge_has_no_effect(warehouse, monkeypatch):
    target = create_with_rows(
        warehouse.table("t"), frame(ID_NAME_SCHEMA, *CORRUPTED_ROWS)
    )
    monkeypatch.setattr(target, "merge", lambda *_: 0)
    with pytest.raises(IncompleteLoadError):
        repair_copy(frame(ID_NAME_SCHEMA, *SOURCE_ROWS), target, "id")


def test_rejects_duplicate_source_key_before_writing(warehouse):
    target = create_with_rows(
        warehouse.table("t"), frame(ID_NAME_SCHEMA, *CORRUPTED_ROWS)
    )
    with pytest.raises(InvalidRowError):
        repair_copy(frame(ID_NAME_SCHEMA, *SOURCE_ROWS, (10, "again")), target, "id")
    assert_same_rows(target.read(), CORRUPTED_ROWS)
