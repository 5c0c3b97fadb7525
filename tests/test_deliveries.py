"""Tests for loading delivered files and tracking them in a journal table."""

import pytest

from sqlferry.errors import InvalidRowError
from sqlferry.plans.deliveries import DeliveryColumns, load_deliveries
from tests.comparing import assert_same_rows
from tests.frames import Crash, inject_crash, frame

LINE = "line_id bigint, file_name string, code string"
EARLY_LINES = [
    (1, "b", "x"),
    (2, "a", "y"),
    (3, "a", None),
    (4, "b", "y"),
    (5, "b", "x"),
    (6, "a", ""),
]
LATE_LINES = [(7, "A", "X"), (8, "A", "y"), (9, "", None)]
DELIVERY_COLUMNS = DeliveryColumns("code")


def test_load_is_idempotent_after_crash_before_journal_write(store):
    target, rejects, journal = tables = [
        store.table(name) for name in ("target", "rejects", "journal")
    ]
    inject_crash(journal, "append", 1)
    with pytest.raises(Crash):
        load_deliveries(frame(LINE, *EARLY_LINES), DELIVERY_COLUMNS, *tables)
    runs = EARLY_LINES, EARLY_LINES + LATE_LINES, EARLY_LINES + LATE_LINES
    assert [
        load_deliveries(frame(LINE, *lines), DELIVERY_COLUMNS, *tables)
        for lines in runs
    ] == [0, 1, 0]

    assert_same_rows(
        target.read(), [(1, "b", "x"), (4, "b", "y"), (6, "a", ""), (7, "A", "X")]
    )
    assert_same_rows(
        rejects.read(), [(3, "a", None, "null_key"), (9, "", None, "null_key")]
    )
    first_run_entries = [("b", 1, 1, 3, 2, 1, 0, 2), ("a", 2, 1, 3, 1, 1, 1, 3)]
    second_run_entries = [("A", 3, 2, 2, 1, 1, 0, 4), ("", 4, 2, 1, 0, 0, 1, 4)]
    assert_same_rows(journal.read(), first_run_entries + second_run_entries)
    assert not target.schema()["code"].nullable


def test_load_succeeds_with_broadcast_disabled(warehouse, no_broadcast):
    tables = [warehouse.table(name) for name in ("target", "rejects", "journal")]
    assert (
        load_deliveries(
            frame(LINE, *EARLY_LINES, *LATE_LINES), DELIVERY_COLUMNS, *tables
        )
        == 4
    )


def test_null_file_name_fails_load(warehouse):
    target, _, journal = tables = [
        warehouse.table(name) for name in ("target", "rejects", "journal")
    ]
    with pytest.raises(InvalidRowError, match="no file_name"):
        load_deliveries(
            frame(LINE, *EARLY_LINES, (7, None, "z")), DELIVERY_COLUMNS, *tables
        )
    assert target.is_empty() and journal.is_empty()
