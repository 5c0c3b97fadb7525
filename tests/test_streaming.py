"""Tests for streaming jobs, including restart after an injected crash."""

from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from sqlferry import ChangeFeed, Partitioning
from sqlferry.streaming.changes import apply_change_stream, track_feed_lag
from sqlferry.streaming.loads import append_stream, insert_stream, load_message_stream
from sqlferry.streaming.runner import StreamSettings
from sqlferry.streaming.totals import AggregationSpec, maintain_totals
from tests.comparing import assert_same_rows
from tests.frames import inject_crash, create_with_rows, frame


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a factory that creates a file stream with one micro-batch per list of rows."""

    def create_stream(ddl, *batches):
        for rows in batches:
            frame(ddl, *rows).coalesce(1).write.parquet(
                str(tmp_path / "inbox"), mode="append"
            )
        return (
            spark.readStream.schema(ddl)
            .option("maxFilesPerTrigger", 1)
            .parquet(str(tmp_path / "inbox"))
        )

    return create_stream


@pytest.fixture
def settings(tmp_path):
    return StreamSettings(str(tmp_path / "progress"))


def crash_and_restart(start_query):
    with pytest.raises(StreamingQueryException, match="Crash"):
        start_query().awaitTermination()
    start_query().awaitTermination()


def test_restart_completes_both_targets_after_crash_between_writes(
    deliver, settings, store, warehouse
):
    stream = deliver("id int", [(1,), (1,)], [(2,)], [(1,)])
    targets = [
        store.table("first"),
        inject_crash(warehouse.table("second"), "append", 2),
    ]
    crash_and_restart(lambda: append_stream(stream, targets, settings))
    for target in targets:
        assert_same_rows(target.read(), zip([1, 1, 2, 1]))


def test_stream_with_new_checkpoint_is_not_treated_as_replay(
    deliver, tmp_path, warehouse
):
    stream = deliver("id int", [(1,)])
    target = warehouse.table("t")
    for checkpoint_name in ("one", "two"):
        append_stream(
            stream, [target], StreamSettings(str(tmp_path / checkpoint_name))
        ).awaitTermination()
    assert target.read().count() == 2


def test_each_key_is_enriched_and_inserted_once(deliver, settings, store):
    stream = deliver(
        "id int, shop int", [(5, 1), (5, 1)], [(9, None), (1, 2)], [(5, 1)]
    )
    target = inject_crash(store.table("t"), "append", 2, after_writing=True)
    shops_df = frame("shop int, name string", (1, "a"))
    crash_and_restart(
        lambda: insert_stream(stream, target, "id", settings, {"shop": shops_df})
    )
    assert_same_rows(target.read(), [(5, 1, "a"), (9, None, None), (1, 2, None)])


def test_invalid_messages_are_dead_lettered_once(deliver, settings, store):
    # The truncated payload is synthetic test data.
    valid = (1, '{"n": 1, "n": 2}')
    malformed = (2, '{"n": ')
    stream = deliver(
        "id int, payload string", [valid, malformed], [malformed, valid, (3, "[]")]
    )
    target = inject_crash(store.table("t"), "append", 1, after_writing=True)
    dead_letters = store.table("dead")
    crash_and_restart(
        lambda: load_message_stream(
            stream, "id", "payload", "n bigint", target, dead_letters, settings
        )
    )
    assert_same_rows(target.read(), [(1, 2)])
    assert_same_rows(
        dead_letters.read(), [(*malformed, "malformed"), (3, "[]", "not_object")]
    )


def test_late_change_does_not_overwrite_newer_or_restore_deleted_rows(
    deliver, settings, store
):
    stream = deliver(
        "change_id bigint, change_type string, id int, name string",
        [(5, "delete", 1, None), (6, "update", 2, "newest"), (3, "delete", 4, None)],
        [(1, "update", 1, "late"), (2, "update", 2, "late"), (7, "insert", 4, "back")],
    )
    target = create_with_rows(
        store.table("t"), frame("id int, name string", (1, "a"), (2, "b"), (3, "c"))
    )
    inject_crash(target, "merge", 2, after_writing=True)
    crash_and_restart(
        lambda: apply_change_stream(
            stream, target, store.table("gone"), ChangeFeed("id"), settings
        )
    )
    assert_same_rows(target.read(), [(2, "newest", 6), (3, "c", None), (4, "back", 7)])


def test_pending_tombstone_is_applied_on_restart(deliver, settings, store):
    stream = deliver(
        "change_id bigint, change_type string, id int, name string",
        [(2, "delete", 1, None), (3, "delete", 2, None)],
        [(6, "delete", 2, None)],
        [(5, "insert", 2, "between two deletes")],
    )
    target = store.table("t")
    initial_df = frame("id int, name string", (1, "a"), (2, "b"), (3, "c"))
    target.recreate(
        initial_df, StructType.fromDDL("id int NOT NULL, name string NOT NULL")
    )
    inject_crash(target, "merge", 1)
    crash_and_restart(
        lambda: apply_change_stream(
            stream, target, store.table("gone"), ChangeFeed("id"), settings
        )
    )
    assert_same_rows(target.read(), [(3, "c", None)])


def test_replayed_change_batch_rewrites_no_files(spark, deliver, tmp_path, warehouse):
    stream = deliver(
        "change_id bigint, change_type string, id bigint",
        [(1, "delete", 0), (2, "update", 9)],
    )
    target = create_with_rows(
        warehouse.table("t", Partitioning.by_key_ranges(spark.range(10), "id", 2)),
        spark.range(10),
    )
    files_per_run = []
    for checkpoint_name in ("one", "two"):
        settings = StreamSettings(str(tmp_path / checkpoint_name))
        apply_change_stream(
            stream, target, warehouse.table("gone"), ChangeFeed("id"), settings
        ).awaitTermination()
        files_per_run.append(sorted(target.read().inputFiles()))
    assert files_per_run[0] == files_per_run[1]


def test_late_change_is_counted_once_in_its_event_hour(deliver, settings, store):
    hour = datetime(2024, 3, 10, 2)
    next_year = datetime(2025, 3, 10, 2)
    first_change = (1, "delete", hour, hour + timedelta(minutes=10))
    stream = deliver(
        "change_id bigint, change_type string, changed_at timestamp_ntz, published_at timestamp_ntz",
        [first_change, (2, "update", next_year, next_year - timedelta(microseconds=1))],
        [
            first_change,
            (3, "update", hour + timedelta(minutes=59), hour + timedelta(minutes=70)),
        ],
    )
    hourly_lag = inject_crash(store.table("hourly"), "merge", 2)
    crash_and_restart(
        lambda: track_feed_lag(
            stream, ChangeFeed("id"), store.table("seen"), hourly_lag, settings
        )
    )
    assert_same_rows(
        hourly_lag.read(),
        [(hour, 2, 1, 1, 600_000_000, 660_000_000), (next_year, 1, 0, 0, -1, -1)],
    )


def test_late_change_scans_only_its_day_partition(
    deliver, settings, warehouse, no_broadcast
):
    ddl = "change_id bigint, change_type string, changed_at timestamp_ntz, published_at timestamp_ntz"
    days = [datetime(2024, month, 1) for month in (1, 6, 12)]
    seen_changes = warehouse.table("seen")
    hourly_lag = warehouse.table("hourly")

    def process_changes(changes):
        stream = deliver(
            ddl, [(change_id, "update", day, day) for change_id, day in changes]
        )
        track_feed_lag(
            stream, ChangeFeed("id"), seen_changes, hourly_lag, settings
        ).awaitTermination()

    process_changes(enumerate(days))
    # Corrupt the middle day's partition so that the stream fails if it is scanned.
    (middle_day_file,) = (
        file for file in seen_changes.read().inputFiles() if "day=2024-06-01" in file
    )
    Path(urlsplit(middle_day_file).path).write_text("unreadable")
    process_changes([(3, days[0]), (4, days[2])])
    assert_same_rows(
        hourly_lag.read().select("hour_start", "change_count"), zip(days, [2, 1, 2])
    )


@pytest.mark.parametrize("stopped", ["totals", "shares"])
def test_totals_retract_previous_contributions_of_changed_rows(
    deliver, settings, store, stopped
):
    row_ddl = "id bigint, owner int, points int, amount decimal(18,4)"
    min_int = -(2**31)
    half = Decimal("0.5")
    initial_df = frame(
        row_ddl,
        (1, 7, min_int, half),
        (2, 8, 2, None),
        (3, None, 3, half),
        (4, 9, None, None),
    )
    null_payload = None, None, None
    stream = deliver(
        f"change_id bigint, change_type string, {row_ddl}",
        [
            (5, "update", 1, None, 10, half),
            (6, "delete", 2, *null_payload),
            (7, "insert", 5, 6, 1, None),
        ],
        [
            (5, "update", 1, None, 10, half),
            (2, "update", 2, 8, 99, half),
            (8, "delete", 5, *null_payload),
        ],
        [
            (9, "insert", 2, 7, 4, half),
            (3, "delete", 1, *null_payload),
            (10, "delete", 77, *null_payload),
        ],
    )
    tables = {name: store.table(name) for name in ("shares", "totals")}
    inject_crash(tables[stopped], "merge", 1, after_writing=True)
    spec = AggregationSpec("owner", {"points_sum": "points", "amount_sum": "amount"})
    crash_and_restart(
        lambda: maintain_totals(
            stream, ChangeFeed("id"), initial_df, spec, *tables.values(), settings
        )
    )
    totals_df = tables["totals"].read().select("owner", *spec.figures())
    assert_same_rows(totals_df, [(None, 2, 13, 1), (7, 1, 4, half), (9, 1, 0, 0)])
