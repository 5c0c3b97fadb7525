"""Tests for table writes. Behavior shared by all stores is tested on both the warehouse and a database."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlsplit

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sqlferry import Commit, Partitioning, Warehouse, write
from sqlferry.errors import (
    FerryError,
    IncompleteLoadError,
    InvalidRowError,
    LossyMappingError,
    SchemaMismatchError,
    TableMissingError,
    TableNotEmptyError,
)
from sqlferry.sinks.idempotent import (
    insert_new_distinct_rows,
    insert_new_rows_with_duplicates,
    insert_new_keys,
)
from sqlferry.sinks.writing import LoadCounts, WriteDisposition, append_valid_rows
from tests.comparing import assert_same_rows
from tests.frames import EDGE_CASE_ROWS, EDGE_CASE_SCHEMA, create_with_rows, frame

ID_NAME_SCHEMA = "id bigint, name string"
OLD, NEW = (1, "old"), (2, "new")


@pytest.mark.parametrize("disposition", WriteDisposition)
def test_missing_table_is_created_only_if_allowed(store, disposition):
    target = store.table("t")
    with pytest.raises(TableMissingError):
        write(frame(ID_NAME_SCHEMA, NEW), target, "CREATE_NEVER", disposition)
    assert not target.exists()
    write(frame(ID_NAME_SCHEMA, NEW), target, "CREATE_IF_NEEDED", disposition)
    assert_same_rows(target.read(), [NEW])


@pytest.mark.parametrize("disposition", WriteDisposition)
def test_write_to_empty_table_succeeds_with_any_disposition(store, disposition):
    target = create_with_rows(store.table("t"), frame(ID_NAME_SCHEMA))
    write(frame(ID_NAME_SCHEMA, NEW), target, write_disposition=disposition)
    assert_same_rows(target.read(), [NEW])


def test_write_dispositions_on_non_empty_table(store):
    target = create_with_rows(store.table("t"), frame(ID_NAME_SCHEMA, OLD))
    with pytest.raises(TableNotEmptyError):
        write(frame(ID_NAME_SCHEMA, NEW), target, write_disposition="WRITE_EMPTY")
    write(frame("NAME string, id int", NEW[::-1]), target)
    assert_same_rows(target.read(), [OLD, NEW])
    write(frame("id bigint", (3,)), target, write_disposition="WRITE_TRUNCATE")
    assert_same_rows(target.read(), [(3, None)])
    write(
        frame("day string", ("2024-05-01",)),
        target,
        write_disposition="WRITE_TRUNCATE",
        schema="day:DATE",
    )
    assert_same_rows(target.read(), [(date(2024, 5, 1),)])


def test_write_rejects_invalid_dispositions_and_mismatched_schemas(store):
    target = create_with_rows(store.table("t"), frame(ID_NAME_SCHEMA, OLD))
    for dispositions in (["CREATE_SOMETIMES"], ["CREATE_NEVER", "WRITE_TWICE"]):
        with pytest.raises(ValueError):
            write(frame(ID_NAME_SCHEMA, NEW), target, *dispositions)
    for df in (frame(ID_NAME_SCHEMA, NEW).select(), frame("other int", (1,))):
        with pytest.raises(SchemaMismatchError):
            write(df, target)


def test_edge_case_values_and_column_names_round_trip(store):
    column_names = [
        "order",
        "CREDIT_LIMIT",
        "entry note",
        "a.b",
        "select",
        "x",
        "day",
        "at",
    ]
    df = frame(EDGE_CASE_SCHEMA, *EDGE_CASE_ROWS).toDF(*column_names)
    stored_df = create_with_rows(store.table("order"), df).read()
    assert stored_df.dtypes == df.dtypes
    assert_same_rows(stored_df, EDGE_CASE_ROWS)


@pytest.mark.parametrize("method", ["append", "replace"])
def test_failed_load_leaves_table_unchanged(spark, store, method):
    target = store.table("t")
    target.recreate(
        frame(ID_NAME_SCHEMA, OLD),
        StructType.fromDDL("id bigint NOT NULL, name varchar(3)"),
    )
    df = spark.range(100, numPartitions=4).select(F.nullif("id", F.lit(99)).alias("id"))
    with pytest.raises(InvalidRowError, match="null_id"):
        getattr(target, method)(df)
    assert_same_rows(target.read(), [OLD])


def test_table_can_be_replaced_from_itself(store):
    target = create_with_rows(store.table("t"), frame(ID_NAME_SCHEMA, OLD, OLD, NEW))
    target.replace(target.read().distinct())
    assert_same_rows(target.read(), [OLD, NEW])
    target.recreate(target.read().select("id"))
    assert_same_rows(target.read(), [(1,), (2,)])


def test_append_is_idempotent_per_load_id(store):
    target = store.table("t")
    target.create(StructType.fromDDL(ID_NAME_SCHEMA), track_loads=True)
    for load_id in ("monday", "monday", "Monday's"):
        target.append(frame(ID_NAME_SCHEMA, NEW), load_id)
    assert_same_rows(target.read(), [NEW, NEW])
    target.replace(frame(ID_NAME_SCHEMA, OLD))
    target.append(frame(ID_NAME_SCHEMA, NEW), "monday")
    assert_same_rows(target.read(), [OLD, NEW])


def test_merge_into_table_with_load_tracking(store):
    target = store.table("t")
    target.create(StructType.fromDDL(ID_NAME_SCHEMA), track_loads=True)
    target.append(frame(ID_NAME_SCHEMA, OLD, (3, "doomed")), "monday")
    target.append(frame(ID_NAME_SCHEMA, (2, "old")), "tuesday")
    target.merge(frame(ID_NAME_SCHEMA), "id", frame("id bigint", (3,)))
    target.merge(frame(ID_NAME_SCHEMA, NEW), "id")
    assert_same_rows(target.read(), [OLD, NEW])
    target.append(frame(ID_NAME_SCHEMA, (2, "old")), "tuesday")
    assert_same_rows(target.read(), [OLD, NEW])


def test_merge_inserts_updates_and_deletes(store):
    ddl = "shop string, id int, note string"
    target = store.table("t")
    initial_df = frame(ddl, ("a", 1, "kept"), ("b", 1, "old"), ("b", 2, "doomed"))
    target.recreate(
        initial_df, StructType.fromDDL("shop varchar(5), id int, note string")
    )
    for _ in range(2):
        target.merge(
            frame(ddl, ("b", 1, None), ("c", 1, "new")),
            ["shop", "id"],
            initial_df.filter("id = 2"),
        )
        assert_same_rows(
            target.read(), [("a", 1, "kept"), ("b", 1, None), ("c", 1, "new")]
        )
    with pytest.raises(InvalidRowError):
        target.merge(frame(ddl, (None, 1, "keyless")), ["shop", "id"])


def test_added_columns_are_null_in_existing_rows(store):
    target = create_with_rows(store.table("t"), frame(ID_NAME_SCHEMA, OLD))
    target.add_missing_columns(StructType.fromDDL("ID bigint, city string"))
    assert_same_rows(target.read(), [(*OLD, None)])


def test_writes_return_row_count(store):
    target = store.table("t")
    target.create(StructType.fromDDL(ID_NAME_SCHEMA), track_loads=True)
    assert [
        target.append(frame(ID_NAME_SCHEMA, OLD, NEW), "monday") for _ in range(2)
    ] == [2, 0]
    assert (
        write(frame(ID_NAME_SCHEMA, NEW), target),
        target.append(frame(ID_NAME_SCHEMA)),
    ) == (1, 0)
    assert (
        target.replace(target.read()),
        target.recreate(target.read().distinct()),
    ) == (3, 2)


def test_invalid_rows_are_quarantined_with_first_reject_reason(store, warehouse):
    target = store.table("t")
    rejects = warehouse.table("rejects")
    target.create(
        StructType.fromDDL(
            "id bigint NOT NULL, small smallint, price decimal(4,2), code varchar(2)"
        )
    )
    reason_by_row = {
        ("1", 32767, Decimal("99.990"), "ab"): None,
        (None, 40000, None, None): "null_id",
        ("1.5", None, None, None): "id_type",
        ("2", 32768, None, None): "small_range",
        ("3", None, Decimal("100"), None): "price_precision",
        ("4", None, Decimal("0.001"), None): "price_precision",
        ("5", None, None, "ab "): "code_length",
    }
    counts = append_valid_rows(
        frame("id string, small int, price decimal(6,3), code string", *reason_by_row),
        target,
        rejects,
    )
    assert counts == LoadCounts(loaded=1, rejected=6)
    assert_same_rows(target.read(), [(1, 32767, Decimal("99.99"), "ab")])
    assert_same_rows(
        rejects.read(),
        [(*row, reason) for row, reason in reason_by_row.items() if reason],
    )


def test_varchar_length_counts_characters_in_every_store(store, warehouse):
    df = frame("code string", ("🧾🧾",), ("abc",))
    schema = StructType.fromDDL("code varchar(2)")
    with pytest.raises(TableMissingError):
        append_valid_rows(df, store.table("t"), warehouse.table("rejects"))
    append_valid_rows(df, store.table("t"), warehouse.table("rejects"), schema)
    assert_same_rows(store.read("t"), [("🧾🧾",)])
    assert_same_rows(warehouse.read("rejects"), [("abc", "code_length")])


@pytest.mark.parametrize(
    ("given", "value", "stored"),
    [
        ("double", 1.5, "bigint"),
        ("double", 2.0**63, "bigint"),
        ("bigint", 2**53 + 1, "double"),
        ("string", "1.005", "decimal(5,2)"),
        ("timestamp_ntz", datetime(2024, 1, 1, 12), "date"),
        ("binary", b"\xff", "string"),
        ("array<double>", [float("nan")], "string"),
    ],
)
def test_lossy_casts_are_rejected(warehouse, given, value, stored):
    with pytest.raises(InvalidRowError):
        warehouse.table("t").recreate(
            frame(f"a {given}", (value,)), StructType.fromDDL(f"a {stored}")
        )


def test_insert_new_keys_adds_only_missing_keys(store, any_size):
    target = create_with_rows(store.table("t"), frame(ID_NAME_SCHEMA, OLD, OLD))
    for _ in range(2):
        insert_new_keys(
            frame(ID_NAME_SCHEMA, (1, "ignored"), NEW, NEW, (None, "keyless")),
            target,
            "id",
        )
        assert_same_rows(target.read(), [OLD, OLD, NEW, (None, "keyless")])


def test_insert_new_distinct_rows_deduplicates_without_collisions(store, any_size):
    rows = [
        ("ab", "c"),
        ("a", "bc"),
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("a", "null"),
        ("a", "None"),
    ]
    target = store.table("t")
    insert_new_distinct_rows(frame("x string, y string", *rows, *rows), target)
    insert_new_distinct_rows(
        frame("x string, y string", *rows).select("y", "x"), target
    )
    assert_same_rows(target.read().drop("row_id"), rows)


def test_insert_new_rows_with_duplicates_preserves_source_duplicates(store, any_size):
    target = store.table("t")
    insert_new_rows_with_duplicates(frame(ID_NAME_SCHEMA, OLD, NEW, OLD), target)
    insert_new_rows_with_duplicates(
        frame(ID_NAME_SCHEMA, NEW, OLD, OLD, OLD).repartition(3), target
    )
    assert_same_rows(
        target.read().drop("row_id"), [(1, *OLD), (2, *OLD), (3, *OLD), (1, *NEW)]
    )


class TestDatabaseTables:
    @staticmethod
    def table_names(database):
        tables_df = database.select(
            "SELECT tablename FROM sys.systables WHERE tabletype = 'T'"
        )
        return {name for (name,) in tables_df.collect()}

    @pytest.mark.parametrize(
        ("commit", "keeps_rows"), [("load", False), ("task", False), ("batch", True)]
    )
    def test_constraint_violation_rolls_back_per_commit_mode(
        self, spark, database, commit, keeps_rows
    ):
        database.execute("CREATE TABLE t (id BIGINT CHECK (id <> 25))")
        target = database.table("t", batch_size=10, commit=commit, max_connections=1)
        with pytest.raises(Py4JJavaError):
            target.append(spark.range(30, numPartitions=1))
        assert target.is_empty() != keeps_rows
        assert self.table_names(database) == {"T"}

    @pytest.mark.parametrize("commit", Commit)
    def test_final_partial_batch_is_written(self, spark, database, commit):
        database.execute(
            "CREATE TABLE t (id BIGINT, origin VARCHAR(9) DEFAULT 'default')"
        )
        target = database.table("t", batch_size=10, commit=commit, max_connections=2)
        target.append(spark.range(45))
        assert_same_rows(target.read(), [(i, "default") for i in range(45)])

    @pytest.mark.parametrize("retried_sends", [1, 3])
    def test_duplicate_task_commit_does_not_duplicate_rows(
        self, database, monkeypatch, retried_sends
    ):
        target = create_with_rows(database.table("t"), frame(ID_NAME_SCHEMA, OLD))
        send_counts = [2] * retried_sends + [1]
        original_send = target._send
        monkeypatch.setattr(
            target,
            "_send",
            lambda *args: [original_send(*args) for _ in range(send_counts.pop(0))][0],
        )
        if retried_sends == 1:
            target.append(frame(ID_NAME_SCHEMA, NEW))
        else:
            with pytest.raises(IncompleteLoadError):
                target.append(frame(ID_NAME_SCHEMA, NEW))
        assert_same_rows(target.read(), [OLD, NEW] if retried_sends == 1 else [OLD])

    def test_values_unsupported_by_dialect_are_quarantined(
        self, database, warehouse, monkeypatch
    ):
        monkeypatch.setattr(type(database.dialect), "holds_nul_character", False)
        ddl = "x double, note string"
        rejects = warehouse.table("rejects")
        df = frame(ddl, (1.0, "fine"), (float("nan"), None), (None, "a\0b"))
        append_valid_rows(
            df, create_with_rows(database.table("t"), frame(ddl)), rejects
        )
        assert_same_rows(database.read("t"), [(1.0, "fine")])
        assert_same_rows(
            rejects.read().select("reject_reason"), [("x_range",), ("note_character",)]
        )
        with pytest.raises(InvalidRowError):
            database.table("other").recreate(df)

    def test_insert_new_keys_creates_index_on_new_table(self, database):
        insert_new_keys(frame(ID_NAME_SCHEMA, NEW), database.table("t"), "id")
        query = "SELECT isindex FROM sys.sysconglomerates WHERE conglomeratename LIKE 'SQLFERRY_INDEX%'"
        assert_same_rows(database.select(query), [(True,)])

    def test_nested_columns_are_stored_as_json(self, database):
        target = create_with_rows(
            database.table("t"),
            frame("tags array<decimal(3,2)>", ([Decimal("1.50"), None],), (None,)),
        )
        assert_same_rows(target.read(), [('["1.50",null]',), (None,)])

    def test_lossy_type_mapping_prevents_table_creation(self, database):
        with pytest.raises(LossyMappingError):
            database.table("t").recreate(
                frame("amount decimal(38,9)", (Decimal("1.123456789"),))
            )
        assert not self.table_names(database)


class TestWarehouseTables:
    DAYS = "id int, at timestamp_ntz"
    ROWS = [
        (1, datetime(2024, 1, 1, 9)),
        (2, datetime(2024, 1, 2, 9)),
        (3, datetime(2024, 1, 3, 9)),
        (4, None),
    ]

    def test_compaction_rewrites_only_partitions_affected_by_merges(self, warehouse):
        target = create_with_rows(
            warehouse.table("t", Partitioning.by_day("at")),
            frame(self.DAYS, *self.ROWS),
        )
        original_files = set(target.read().inputFiles())
        updated_row = (2, datetime(2024, 1, 3, 10))
        warehouse.table("t").merge(
            frame(self.DAYS, updated_row), "id", frame("id int", (4,))
        )
        assert_same_rows(target.read(), [self.ROWS[0], updated_row, self.ROWS[2]])
        target.compact()
        assert_same_rows(target.read(), [self.ROWS[0], updated_row, self.ROWS[2]])
        (unchanged_file,) = original_files & set(target.read().inputFiles())
        assert "2024-01-01" in unchanged_file

    def test_merge_on_partition_key_prunes_other_partitions(
        self, spark, warehouse, any_size
    ):
        df = spark.range(40).withColumn("name", F.lit("old"))
        target = create_with_rows(
            warehouse.table("t", Partitioning.by_key_ranges(df, "id", 4)), df
        )
        original_files = set(target.read().inputFiles())
        assert (
            target.read_near(frame(ID_NAME_SCHEMA, NEW, (39, "x")), "id").count() == 20
        )
        target.merge(frame(ID_NAME_SCHEMA, NEW), "id", frame("id bigint", (39,)))
        assert (
            target.read_near(frame(ID_NAME_SCHEMA, NEW, (39, "x")), "id").count() == 19
        )
        target.compact()
        assert_same_rows(
            target.read(), [NEW, *[(i, "old") for i in range(39) if i != 2]]
        )
        unchanged_partitions = {
            file.split("/")[-2]
            for file in original_files & set(target.read().inputFiles())
        }
        assert unchanged_partitions == {"key_range=1", "key_range=2"}

    def test_replace_partitions_rejects_rows_outside_target_partitions(self, warehouse):
        target = create_with_rows(
            warehouse.table("t", Partitioning.by_day("at")),
            frame(self.DAYS, *self.ROWS),
        )
        with pytest.raises(FerryError, match="2024-01-02"):
            target.replace_partitions(
                frame(self.DAYS, (9, datetime(2024, 1, 2))), [date(2024, 1, 1)]
            )
        assert_same_rows(target.read(), self.ROWS)

    def test_externally_created_table_allows_append_but_not_replace(self, warehouse):
        frame(ID_NAME_SCHEMA, OLD).write.saveAsTable(
            f"{warehouse.database}.t", format="orc", partitionBy="name"
        )
        warehouse.table("t").append(frame(ID_NAME_SCHEMA, NEW))
        with pytest.raises(FerryError, match="elsewhere"):
            warehouse.table("t").replace(frame(ID_NAME_SCHEMA))
        assert_same_rows(warehouse.read("t"), [OLD, NEW])

    def test_key_range_partitions_are_balanced_for_sparse_keys(self, spark, warehouse):
        df = spark.range(200).select((F.col("id") ** 7).cast("bigint").alias("id"))
        create_with_rows(
            warehouse.table("t", Partitioning.by_key_ranges(df, "id", 4)), df
        )
        assert_same_rows(
            warehouse.read(query="SELECT count(*) FROM t GROUP BY key_range"),
            [(50,)] * 4,
        )

    def test_replacing_table_preserves_old_files(self, warehouse):
        target = create_with_rows(warehouse.table("t"), frame(ID_NAME_SCHEMA, OLD))
        snapshot_df = target.read()
        target.replace(frame(ID_NAME_SCHEMA, NEW))
        target.recreate(frame("other int", (1,)))
        assert_same_rows(snapshot_df, [OLD])
        assert len(target.unused_folders()) == 2

    def test_replacing_managed_table_preserves_old_files(self, warehouse):
        frame(ID_NAME_SCHEMA, OLD).write.saveAsTable(f"{warehouse.database}.t")
        files = warehouse.read("t").inputFiles()
        assert_same_rows(
            create_with_rows(warehouse.table("t"), frame("other int", (1,))).read(),
            [(1,)],
        )
        assert all(Path(urlsplit(file).path).exists() for file in files)

    def test_supports_orc_format_and_special_characters_in_path(self, spark, tmp_path):
        warehouse = Warehouse(
            spark, "orc_warehouse", tmp_path / "it's 100%", file_format="orc"
        )
        target = create_with_rows(warehouse.table("t"), frame(ID_NAME_SCHEMA, OLD))
        target.append(frame(ID_NAME_SCHEMA, NEW))
        assert_same_rows(target.read(), [OLD, NEW])

    def test_load_id_requires_load_tracking(self, warehouse):
        with pytest.raises(FerryError, match="track_loads"):
            create_with_rows(warehouse.table("t"), frame(ID_NAME_SCHEMA, OLD)).append(
                frame(ID_NAME_SCHEMA, NEW), "monday"
            )
