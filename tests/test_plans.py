"""Test the persisted output, failure recovery and reporting of multi-step jobs."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from sqlferry import ChangeFeed, Partitioning, Relation, Splitting, Warehouse, snapshot
from sqlferry.errors import (
    FerryError,
    IncompleteLoadError,
    LossyMappingError,
    TableMissingError,
)
from sqlferry.plans import incremental, ingest, nested
from sqlferry.plans.consistent import read_consistent
from sqlferry.plans.fan_out import copy_to_targets, route_rows
from sqlferry.plans.migration import migrate_table
from sqlferry.plans.related import ForeignKey, RelatedTable, in_sample, migrate_related
from sqlferry.plans.resumable import resumable_copy
from sqlferry.plans.snapshot import snapshot_tables
from sqlferry.schema import Field
from tests.comparing import assert_same_rows
from tests.frames import (
    EDGE_CASE_ROWS,
    EDGE_CASE_SCHEMA,
    Crash,
    inject_crash,
    create_with_rows,
    frame,
)

ID_NAME_SCHEMA = "id bigint, name string"
BATCH = (
    "batch int, cursor_columns array<struct<name:string>>, records array<array<string>>"
)


def day(day_of_month):
    return datetime(2024, 1, day_of_month)


def test_snapshot_overwrites_data_and_schema(database, warehouse):
    create_with_rows(database.table("source"), frame(EDGE_CASE_SCHEMA, *EDGE_CASE_ROWS))
    target = create_with_rows(warehouse.table("t"), frame(ID_NAME_SCHEMA, (1, "old")))
    snapshot(
        database,
        target,
        query="SELECT * FROM source;",
        splitting=Splitting(rows_per_split=2),
    )
    assert_same_rows(target.read(), EDGE_CASE_ROWS)
    snapshot(database, target, query="SELECT * FROM source WHERE 1 = 0")
    assert target.is_empty()


def test_row_count_mismatch_fails_without_writing_manifest(
    database, warehouse, monkeypatch
):
    create_with_rows(database.table("source"), frame(ID_NAME_SCHEMA, (1, "a")))
    monkeypatch.setattr(database, "count", lambda _: frame("row_count bigint", (2,)))
    with pytest.raises(IncompleteLoadError):
        snapshot_tables(database, ["source"], warehouse, warehouse.table("manifest"))
    assert not warehouse.table("manifest").exists()


def test_all_targets_receive_identical_rows(spark, database, warehouse):
    def add_uuid(df, column):
        return df.withColumn(
            column, F.reflect(F.lit("java.util.UUID"), F.lit("randomUUID"))
        )

    targets = [database.table("t", batch_size=3, commit="batch"), warehouse.table("t")]
    with pytest.raises(TableMissingError):
        copy_to_targets(spark.range(10), targets)
    copy_to_targets(
        spark.range(10),
        [create_with_rows(target, frame(ID_NAME_SCHEMA)) for target in targets],
        add_uuid,
        "name",
    )
    assert targets[0].read().count() == 10
    assert_same_rows(targets[0].read(), targets[1].read())


def test_rows_are_routed_to_different_stores(database, warehouse):
    stores = {"a": database, "A": warehouse}
    df = frame(ID_NAME_SCHEMA, (1, "a"), (2, "A"), (3, "a"))
    route_rows(df, "name", lambda name: stores[name].table("t"))
    assert_same_rows(database.read("t"), [(1,), (3,)])
    assert_same_rows(warehouse.read("t"), [(2,)])
    with pytest.raises(ValueError):
        route_rows(frame(ID_NAME_SCHEMA, (1, None)), "name", warehouse.table)


def test_interrupted_copy_resumes(spark, store):
    def run_copy(progress):
        return resumable_copy(
            store,
            Relation("source"),
            store.table("t"),
            progress,
            Splitting(rows_per_split=10),
            1,
        )

    create_with_rows(store.table("source"), spark.range(40))
    with pytest.raises(Crash):
        run_copy(inject_crash(store.table("progress"), "append", 3))
    assert store.read("t").count() == 20
    assert [run_copy(store.table("progress")) for _ in range(2)] == [3, 0]
    assert_same_rows(store.read("t"), zip(range(40)))


def test_read_is_consistent_under_concurrent_writes(database, monkeypatch):
    table = create_with_rows(
        database.table("t"), frame("id int, owner int", (1, 1), (2, 2), (3, 1), (4, 2))
    )
    log_schema = "change_id int, change_type string, id int, owner int"
    feed = ChangeFeed("id")
    change_log = create_with_rows(
        database.table("log"), frame(log_schema, (1, "insert", 4, 2))
    )
    changes_df = frame(
        log_schema, (2, "update", 1, 2), (3, "update", 2, 1), (4, "delete", 3, None)
    )
    original_scan = database.scan_in_parallel

    def scan_with_commit_between_splits(relation, splitting):
        if relation.table != "t":
            return original_scan(relation, splitting)
        first_split = database.scan(relation).filter("owner = 1").collect()
        incremental.apply_change_feed(changes_df, table, feed)
        change_log.append(changes_df)
        return frame("id int, owner int", *first_split).union(
            database.scan(relation).filter("owner = 2")
        )

    monkeypatch.setattr(database, "scan_in_parallel", scan_with_commit_between_splits)
    result = read_consistent(database, "t", "log", feed)
    change_log.append(frame(log_schema, (5, "delete", 4, None)))
    assert result.position == 4
    assert_same_rows(result.rows, [(1, 2), (2, 1), (4, 2)])


def test_migration_preserves_values_and_rejects_lossy_mappings(database):
    target = database.table("t")
    migrate_table(
        frame(EDGE_CASE_SCHEMA, *EDGE_CASE_ROWS[:4]), {target: database.dialect}
    )
    assert target.schema()["text"].dataType.simpleString() == "varchar(64)"
    with pytest.raises(LossyMappingError, match="NaN"):
        migrate_table(frame("x double", (float("nan"),)), {target: database.dialect})
    assert_same_rows(target.read(), EDGE_CASE_ROWS[:4])


def test_extract_recovers_from_crash_between_write_and_watermark_commit(store):
    ddl = "id int, created_at timestamp_ntz, updated_at timestamp_ntz"
    target = store.table("t")
    rows = [
        (1, day(1), None),
        (2, day(1), day(3)),
        (3, day(4), None),
        (4, day(5), None),
    ]

    def extract(row_count, watermarks):
        incremental.extract_since_watermark(
            frame(ddl, *rows[:row_count]),
            incremental.ChangeTime(),
            target,
            watermarks,
            frame(ddl, rows[0]),
        )
        return sorted(row.id for row in target.read().collect())

    assert extract(1, store.table("marks")) == []
    with pytest.raises(Crash):
        extract(2, inject_crash(store.table("marks"), "append", 1))
    assert extract(3, store.table("marks")) == [2, 3]
    assert (
        extract(4, store.table("marks"))
        == extract(4, store.table("marks"))
        == [2, 3, 4]
    )


def test_lookback_captures_late_arriving_rows_without_duplicates(store):
    ddl = "id int, created_at timestamp_ntz, updated_at timestamp_ntz"
    target = store.table("t")
    initial_rows = [(1, day(1), None), (2, day(9), None)]
    updated_rows = [
        (1, day(1), day(8)),
        (2, day(9), None),
        (3, day(9), None),
        (4, day(7), None),
    ]
    for rows in ([], initial_rows, updated_rows, updated_rows):
        incremental.extract_with_lookback(
            frame(ddl, *rows), incremental.ChangeTime(), "id", target, timedelta(days=2)
        )
    assert_same_rows(
        target.read().select("id", "change_time"),
        [(1, day(1)), (2, day(9)), (1, day(8)), (3, day(9))],
    )


def test_upsert_applies_only_newer_versions(store):
    ddl = "id int, version int, name string"
    target = create_with_rows(
        store.table("t"), frame(ddl, (1, 1, "old"), (2, 2, "tie"), (3, 1, "alone"))
    )
    source_df = frame(ddl, (1, 2, None), (2, 2, "other"), (4, 1, "new"))
    assert incremental.upsert_newer(source_df, target, "id", F.col("version")) == {
        "inserted": 1,
        "updated": 1,
    }
    assert incremental.upsert_newer(source_df, target, "id", F.col("version")) == {
        "inserted": 0,
        "updated": 0,
    }
    assert_same_rows(
        target.read(), [(1, 2, None), (2, 2, "tie"), (3, 1, "alone"), (4, 1, "new")]
    )


def test_snapshot_merge_soft_deletes_and_restores_rows(store):
    original = [(1, "same"), (2, "None"), (3, "gone")]
    target = create_with_rows(store.table("t"), frame(ID_NAME_SCHEMA, *original))
    counts = incremental.merge_snapshot(
        frame(ID_NAME_SCHEMA, (1, "same"), (2, None), (4, "new")), target, "id"
    )
    assert counts == {"inserted": 1, "updated": 1, "deleted": 1, "unchanged": 1}
    assert_same_rows(target.read().filter("is_deleted"), [(3, "gone", True)])
    assert_same_rows(
        target.read().filter("NOT is_deleted").select("id"), zip([1, 2, 4])
    )
    incremental.merge_snapshot(frame(ID_NAME_SCHEMA, *original), target, "id")
    assert_same_rows(
        target.read().filter("NOT is_deleted").drop("is_deleted"), original
    )


def test_recorded_actions_reflect_latest_merge(store):
    target = create_with_rows(
        store.table("t"),
        frame(
            f"{ID_NAME_SCHEMA}, is_deleted boolean",
            (1, "same", None),
            (2, "gone", None),
        ),
    )
    for actions in (["unchanged", "deleted", "inserted"], ["unchanged"] * 3):
        incremental.merge_snapshot(
            frame(ID_NAME_SCHEMA, (1, "same"), (3, "new")),
            target,
            "id",
            record_action=True,
        )
        assert_same_rows(
            target.read().drop("name"), zip([1, 2, 3], [False, True, False], actions)
        )


def test_refresh_fails_when_partitions_are_not_written(warehouse, monkeypatch):
    target = create_with_rows(
        warehouse.table("t", Partitioning.by_day("at")),
        frame("at timestamp_ntz", (day(1),)),
    )
    monkeypatch.setattr(target, "replace_partitions", lambda *_: None)
    with pytest.raises(IncompleteLoadError):
        incremental.refresh_partitions(frame("at timestamp_ntz", (day(2),)), target)


def test_refresh_skips_unchanged_partitions(warehouse):
    ddl = "at timestamp_ntz, x double"
    existing_df = frame(ddl, (day(1), 0.0), (day(2), 1.0), (day(2), 1.0), (day(3), 1.0))
    source_df = frame(ddl, (day(1), -0.0), (day(2), 1.0), (day(4), 1.0), (None, 1.0))
    target = create_with_rows(
        warehouse.table("t", Partitioning.by_day("at")), existing_df
    )
    files_before = set(target.read().inputFiles())
    report = [("kept", 1, 1), ("rewritten", 2, 1), ("removed", 1, 0), ("added", 0, 1)]
    expected = [
        (date(2024, 1, day_of_month), *entry)
        for day_of_month, entry in enumerate(report, start=1)
    ]
    assert_same_rows(
        incremental.refresh_partitions(source_df, target),
        [*expected, (None, "added", 0, 1)],
    )
    assert_same_rows(target.read(), source_df)
    assert len(files_before & set(target.read().inputFiles())) == 1
    assert_same_rows(
        incremental.refresh_partitions(source_df, target).select("action"),
        [("kept",)] * 4,
    )


@pytest.mark.parametrize("track_loads", [False, True])
def test_refresh_requires_partitioning_by_data_column(warehouse, track_loads):
    warehouse.table("t").create(frame(ID_NAME_SCHEMA).schema, track_loads)
    with pytest.raises(FerryError, match="partitioned"):
        incremental.refresh_partitions(
            frame(ID_NAME_SCHEMA, (1, "a")), warehouse.table("t")
        )


def test_refresh_and_merge_support_pre_gregorian_dates(warehouse):
    ddl = "id int, at timestamp_ntz"
    timestamps = [datetime(1, 1, 1), datetime(1582, 10, 10)]
    target = create_with_rows(
        warehouse.table("t", Partitioning.by_day("at")), frame(ddl)
    )
    incremental.refresh_partitions(frame(ddl, *enumerate(timestamps)), target)
    target.merge(frame(ddl, (0, timestamps[1])), "id")
    assert_same_rows(target.read(), [(0, timestamps[1]), (1, timestamps[1])])


def test_deduplication_returns_removed_row_count(store, any_size):
    expected = [(1, 2, None), (2, 1, "single"), (None, 2, "keyless")]
    df = frame(
        "id int, load int, name string",
        (1, 1, "a"),
        (1, 2, None),
        (None, 1, "older"),
        *expected,
    )
    target = create_with_rows(store.table("t"), df)
    assert [
        incremental.deduplicate_in_place(target, "id", "load") for _ in range(2)
    ] == [3, 0]
    assert_same_rows(target.read(), expected)


def test_staged_load_accounts_for_every_line(store):
    lines = [
        (1, "7", "1"),
        (2, " 7", "2"),
        (3, "7", "x"),
        (4, None, "1"),
        (5, "8", "-1"),
    ]
    schema = [
        Field("id", "INTEGER", "REQUIRED"),
        Field("line", "INTEGER"),
        Field("points", "INTEGER"),
    ]
    target = store.table("t")
    quarantine = store.table("bad")
    checks = [("negative", F.col("points") < 0)]
    for batch, expected_counts in ((lines[3:], (0, 0, 2)), (lines, (1, 1, 3))):
        staged_df = frame("line int, id string, points string", *batch)
        counts = ingest.load_staged_lines(
            staged_df, schema, "id", "line", target, quarantine, checks
        )
        assert counts == ingest.LineCounts(*expected_counts)
    assert_same_rows(target.read(), [(7, 2, 2, 2)])
    reasons = ["invalid_points", "null_id", "negative"]
    assert_same_rows(
        quarantine.read(), [(*line, reason) for line, reason in zip(lines[2:], reasons)]
    )


def test_target_schema_evolves_with_new_batch_columns(store):
    target = store.table("t")
    quarantine = store.table("bad")
    ingest.load_fetched_batches(
        frame(BATCH, (1, [("Tier",)], [["gold"], []])), target, quarantine
    )
    column_map = ingest.load_fetched_batches(
        frame(BATCH, (2, [("tier",), ("Tier",)], [["a", "b"]])), target, quarantine
    )
    assert target.schema().names == ["Tier", column_map["tier"]]
    assert_same_rows(target.read(), [("gold", None), ("b", "a")])
    assert_same_rows(
        quarantine.read().select("batch", "record_no", "reject_reason"),
        [(1, 2, "short")],
    )


def test_nested_columns_are_stored_as_json_or_child_tables(database):
    valid_rows = [(1, (None,), []), (2, None, None), (3, (0.5,), ["a", None])]
    df = frame(
        "id int, profile struct<score:double>, tags array<string>",
        *valid_rows,
        (4, (float("nan"),), None),
    )
    assert_same_rows(
        nested.write_nested_as_json(df, database.table("t")).select("id"), [(4,)]
    )
    assert_same_rows(
        nested.read_json_as_nested(database.table("t"), df.schema), valid_rows
    )

    children = {"tags": nested.ChildTable(database.table("tags"), "tag")}
    nested.split_into_tables(
        df.filter("id < 4"), "id", database.table("parents"), children
    )
    assert database.read("parents").columns == ["id", "profile_score"]
    assert_same_rows(database.read("tags"), [(3, 1, "a"), (3, 2, None)])


def test_rejections_cascade_to_satisfy_foreign_key_constraints(spark, database):
    database.execute(
        "CREATE TABLE shops (id INT PRIMARY KEY, name VARCHAR(9) NOT NULL)",
        "CREATE TABLE tills (id INT PRIMARY KEY, shop_id INT REFERENCES shops)",
        "CREATE TABLE sales (id INT PRIMARY KEY, till_id INT REFERENCES tills)",
    )
    child_rows = [(1, 1), (2, 2), (3, 9), (4, None)]
    rejects = Warehouse.scratch(spark)
    sales_df = frame("id int, till_id int", *child_rows)
    tills_df = frame("id int, shop_id int", *child_rows)
    tables = {
        "sales": RelatedTable(
            sales_df, "id", foreign_keys=[ForeignKey("till_id", "tills")]
        ),
        "tills": RelatedTable(
            tills_df, "id", foreign_keys=[ForeignKey("shop_id", "shops")]
        ),
        "shops": RelatedTable(
            frame("id int, name string", (1, "a"), (2, None)), "id", required=["name"]
        ),
    }
    migrate_related(tables, database.table, rejects.table)
    assert_same_rows(database.read("sales"), [(1, 1), (4, None)])
    assert_same_rows(
        rejects.read("sales"), [(2, 2, "rejected_till"), (3, 9, "unknown_till")]
    )


def test_sample_depends_only_on_key_and_seed(spark):
    def sample_ids(df, seed=0):
        return {row.id for row in df.filter(in_sample("id", 0.1, seed)).collect()}

    ids = spark.range(10_000)
    assert (
        sample_ids(ids)
        == sample_ids(ids.repartition(3).selectExpr("int(id) AS id"))
        != sample_ids(ids, seed=1)
    )
    assert 850 < len(sample_ids(ids)) < 1150
