"""Tests for delta-based merges and recovery from crashes between job steps."""

import itertools

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sqlferry import Partitioning
from sqlferry.errors import FerryError
from sqlferry.plans.ingest import load_fetched_batches
from sqlferry.plans.related import RelatedTable, migrate_related
from sqlferry.sinks import partitioning as partitions
from sqlferry.sinks import warehouse_table
from sqlferry.sinks.writing import append_valid_rows
from tests.comparing import assert_same_rows, row_multiset
from tests.frames import Crash, inject_crash, create_with_rows, frame

ID_NAME_SCHEMA = "id bigint, name string"
OLD, NEW = (1, "old"), (2, "new")
BY_PARITY = Partitioning("parity", "id % 2", "id")


def test_merge_across_partitions_writes_only_changed_rows(spark, warehouse):
    df = spark.range(1000).withColumn("name", F.lit("old"))
    target = create_with_rows(
        warehouse.table("t", Partitioning.by_key_ranges(df, "id", 4)), df
    )
    base_files = set(target.read().inputFiles())
    target.merge(
        df.filter("id % 100 = 0").withColumn("name", F.lit("new")),
        "id",
        df.filter("id % 100 = 1"),
    )
    files = set(target.read().inputFiles())
    assert (
        base_files < files and spark.read.parquet(*(files - base_files)).count() == 20
    )
    assert target.unused_folders() == []

    expected = [(i, "old" if i % 100 else "new") for i in range(1000) if i % 100 != 1]
    assert_same_rows(spark.sql(f"SELECT id, name FROM {target.name}"), expected)
    target.compact()
    assert_same_rows(spark.sql(f"SELECT id, name FROM {target.name}"), expected)
    assert [table.name for table in spark.catalog.listTables(warehouse.database)] == [
        "t"
    ]


def test_merges_are_visible_to_subsequent_writes(warehouse, monkeypatch):
    monkeypatch.setattr(warehouse_table, "MAX_DELTAS", 2)
    target = create_with_rows(warehouse.table("t"), frame(ID_NAME_SCHEMA, OLD))
    for name in "abc":
        target.merge(frame(ID_NAME_SCHEMA, (2, name)), "id", frame(ID_NAME_SCHEMA, OLD))
    assert_same_rows(warehouse.read("t__base"), [(2, "b")])
    target.merge(frame(ID_NAME_SCHEMA, (3, "c")), "name")
    target.append(frame(ID_NAME_SCHEMA, OLD, (4, "c")))
    assert_same_rows(target.read(), [OLD, (3, "c"), (4, "c")])
    target.merge(frame(ID_NAME_SCHEMA, NEW), "id")
    target.replace(target.read().filter("id < 3"))
    assert_same_rows(target.read(), [OLD, NEW])


def test_delete_and_upsert_of_same_key_keeps_one_row(store):
    target = create_with_rows(store.table("t"), frame(ID_NAME_SCHEMA, OLD, OLD, NEW))
    assert (
        target.merge(
            frame(ID_NAME_SCHEMA, (1, "one")), "id", frame(ID_NAME_SCHEMA, OLD, NEW)
        )
        == 1
    )
    assert_same_rows(target.read(), [(1, "one")])
    target.compact()
    assert_same_rows(target.read(), [(1, "one")])


def test_compaction_over_partition_limit_fails_without_data_loss(
    warehouse, monkeypatch
):
    monkeypatch.setattr(partitions, "MAX_PARTITIONS", 1)
    target = create_with_rows(
        warehouse.table("t", BY_PARITY), frame(ID_NAME_SCHEMA, (1, "older"))
    )
    target.merge(frame(ID_NAME_SCHEMA, OLD, NEW), "id")
    with pytest.raises(FerryError, match="more than 1 partitions"):
        target.compact()
    assert_same_rows(target.read(), [OLD, NEW])


def test_folder_is_in_use_while_any_partition_references_it(warehouse):
    target = create_with_rows(
        warehouse.table("t", BY_PARITY), frame(ID_NAME_SCHEMA, OLD, (None, "unkeyed"))
    )
    initial_files = target.read().inputFiles()
    target.replace_partitions(frame(ID_NAME_SCHEMA, (1, "newer")), [1])
    assert target.unused_folders() == []
    target.replace_partitions(frame(ID_NAME_SCHEMA, (None, "newer")), [None])
    (unused_folder,) = target.unused_folders()
    assert all(unused_folder.rpartition("/")[2] in file for file in initial_files)


def test_creating_database_table_writes_each_row_once(database, monkeypatch):
    original_execute = database.execute
    statements = []
    monkeypatch.setattr(
        database,
        "execute",
        lambda *args: (statements.extend(args), original_execute(*args)),
    )
    assert database.table("t").recreate(frame(ID_NAME_SCHEMA, OLD, NEW)) == 2
    assert not [statement for statement in statements if statement.startswith("INSERT")]
    assert_same_rows(database.read("t"), [OLD, NEW])


@pytest.mark.parametrize(
    ("partitioning", "is_merged", "job", "result"),
    [
        (None, False, lambda table: table.recreate(frame("other int", (7,))), [(7,)]),
        (
            BY_PARITY,
            True,
            lambda table: table.replace(frame(ID_NAME_SCHEMA, NEW)),
            [NEW],
        ),
        (
            None,
            False,
            lambda table: table.merge(frame(ID_NAME_SCHEMA, NEW), "id"),
            [OLD, NEW],
        ),
        (None, True, lambda table: table.compact(), [OLD]),
    ],
    ids=["recreate", "replace", "merge", "compact"],
)
def test_write_is_atomic_on_crash_at_any_ddl_statement(
    spark, warehouse, monkeypatch, partitioning, is_merged, job, result
):
    original_sql = spark.sql

    def run_sql_or_crash(statement):
        if (
            statement.startswith(("ALTER", "CREATE", "DROP"))
            and next(ddl_counter) == crash_at
        ):
            raise Crash
        return original_sql(statement)

    for crash_at in itertools.count():
        ddl_counter = itertools.count()
        target = create_with_rows(
            warehouse.table(f"t{crash_at}", partitioning),
            frame(ID_NAME_SCHEMA, (1, "older") if is_merged else OLD),
        )
        if is_merged:
            target.merge(frame(ID_NAME_SCHEMA, OLD), "id")
        try:
            with monkeypatch.context() as patch:
                patch.setattr(spark, "sql", run_sql_or_crash)
                job(target)
        except Crash:
            assert row_multiset(warehouse.read(f"t{crash_at}")) in (
                row_multiset([OLD]),
                row_multiset(result),
            )
            job(target)
            assert_same_rows(target.read(), result)
        else:
            break
    assert crash_at >= 3


@pytest.mark.parametrize(
    ("stopped", "after_writing"), [("rejects", True), ("t", False), ("t", True)]
)
def test_retry_writes_valid_and_rejected_rows_exactly_once(
    store, stopped, after_writing
):
    tables = {name: store.table(name) for name in ("t", "rejects")}
    inject_crash(tables[stopped], "append", 1, after_writing)
    load_args = (
        frame("id int", (1,), (300,), (300,)),
        *tables.values(),
        StructType.fromDDL("id tinyint"),
    )
    with pytest.raises(Crash):
        append_valid_rows(*load_args)
    append_valid_rows(*load_args)
    assert_same_rows(store.read("t"), [(1,)])
    assert_same_rows(store.read("rejects"), [(300, "id_range")] * 2)


def test_migration_retry_is_idempotent(warehouse):
    target = inject_crash(warehouse.table("t"), "append", 1, after_writing=True)
    rejects = warehouse.table("rejects")
    tables = {
        "people": RelatedTable(
            frame(ID_NAME_SCHEMA, OLD, (2, None)), "id", required=["name"]
        )
    }
    with pytest.raises(Crash):
        migrate_related(tables, lambda _: target, lambda _: rejects)
    migrate_related(tables, lambda _: target, lambda _: rejects)
    assert (target.read().count(), rejects.read().count()) == (1, 1)


def test_load_fetched_batches_retry_is_idempotent(warehouse):
    target = inject_crash(warehouse.table("t"), "append", 1, after_writing=True)
    quarantine = warehouse.table("short")
    batches_df = frame(
        "cursor_columns array<struct<name:string>>, records array<array<string>>",
        ([("a",)], [["x"], []]),
    )
    with pytest.raises(Crash):
        load_fetched_batches(batches_df, target, quarantine)
    load_fetched_batches(batches_df, target, quarantine)
    assert (target.read().count(), quarantine.read().count()) == (1, 1)
