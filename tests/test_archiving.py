"""Tests for moving rows from a source table to an archive table."""

import pytest
from pyspark.sql import functions as F

from sqlferry.errors import IncompleteLoadError, InvalidRowError
from sqlferry.plans.archiving import ArchiveCounts, archive_rows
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


def test_retry_after_crash_before_delete_is_idempotent(store, warehouse):
    source = inject_crash(
        create_with_rows(store.table("live"), frame(EDGE_CASE_SCHEMA, *EDGE_CASE_ROWS)),
        "merge",
        1,
    )
    archive_args = source, warehouse.table("archive"), "id", F.col("flag")
    with pytest.raises(Crash):
        archive_rows(*archive_args)
    assert_same_rows(source.read(), EDGE_CASE_ROWS)
    assert archive_rows(*archive_args) == ArchiveCounts(archived=0, deleted=2)
    assert archive_rows(*archive_args) == ArchiveCounts(archived=0, deleted=0)
    assert_same_rows(
        warehouse.read("archive"), [row for row in EDGE_CASE_ROWS if row[2]]
    )
    assert_same_rows(source.read(), [row for row in EDGE_CASE_ROWS if not row[2]])


@pytest.mark.parametrize(
    "archived", [[(1, "other")], [(1, "a"), (1, "a")]], ids=["changed", "doubled"]
)
def test_archive_mismatch_prevents_delete(warehouse, no_broadcast, archived):
    rows = [(1, "a"), (2, "b")]
    source = create_with_rows(warehouse.table("live"), frame(ID_NAME_SCHEMA, *rows))
    with pytest.raises(IncompleteLoadError, match="none was deleted"):
        archive_rows(
            source,
            create_with_rows(
                warehouse.table("archive"), frame(ID_NAME_SCHEMA, *archived)
            ),
            "id",
            F.lit(True),
        )
    assert_same_rows(source.read(), rows)


def test_source_table_is_scanned_once_per_step(spark, warehouse, request):
    df = spark.range(90).withColumn("age", F.col("id") % 3)
    source = create_with_rows(warehouse.table("live"), df)
    archive = warehouse.table("archive")

    def archive_and_count_scans(age, expected):
        rows_scanned = spark.sparkContext.accumulator(0)

        @F.udf("boolean")
        def has_age(value):
            rows_scanned.add(1)
            return value == age

        assert archive_rows(source, archive, "id", has_age("age")) == ArchiveCounts(
            expected, expected
        )
        return rows_scanned.value / (source.read().count() + expected)

    assert archive_and_count_scans(2, expected=30) == 2, "copy, verify"
    # From here on, the archive is treated as too large to broadcast, so it is filtered by key range.
    request.getfixturevalue("no_broadcast")
    assert (
        archive_and_count_scans(1, expected=30) == 4
    ), "span, missing keys, copy, verify"
    assert archive_and_count_scans(1, expected=0) == 1, "span"
    assert_same_rows(source.read(), df.filter("age = 0"))
    assert_same_rows(archive.read(), df.filter("age > 0"))


@pytest.mark.parametrize("earlier", [[], [(0, "earlier")]], ids=["new", "existing"])
class TestEdgeCaseRows:
    @pytest.fixture
    def archive(self, warehouse, earlier, no_broadcast):
        table = warehouse.table("archive")
        return (
            create_with_rows(table, frame(ID_NAME_SCHEMA, *earlier))
            if earlier
            else table
        )

    @pytest.mark.parametrize(
        ("rows", "key"), [([], "id"), ([(1, "a"), (None, None)], "name")]
    )
    def test_skips_source_write_when_no_rows_are_eligible(
        self, warehouse, archive, earlier, rows, key
    ):
        source = inject_crash(
            create_with_rows(warehouse.table("live"), frame(ID_NAME_SCHEMA, *rows)),
            "merge",
            1,
        )
        assert archive_rows(source, archive, key, F.col("id") > 1) == ArchiveCounts()
        assert_same_rows(archive.read(), earlier)

    def test_null_key_is_archived_but_delete_fails(self, warehouse, archive, earlier):
        rows = [(None, "due"), (1, "a")]
        source = create_with_rows(warehouse.table("live"), frame(ID_NAME_SCHEMA, *rows))
        with pytest.raises(InvalidRowError):
            archive_rows(source, archive, "id", F.col("name") == "due")
        assert_same_rows(source.read(), rows)
        assert_same_rows(archive.read(), [*earlier, rows[0]])

    def test_archives_all_rows_with_duplicate_key(self, warehouse, archive, earlier):
        eligible_rows = [(1, "a"), (1, "a"), (1, None)]
        source = create_with_rows(
            warehouse.table("live"), frame(ID_NAME_SCHEMA, *eligible_rows, (2, "b"))
        )
        assert archive_rows(source, archive, "id", F.col("id") == 1) == ArchiveCounts(
            archived=3, deleted=1
        )
        assert_same_rows(source.read(), [(2, "b")])
        assert_same_rows(archive.read(), earlier + eligible_rows)


def test_rejects_same_source_and_archive_table(store):
    with pytest.raises(ValueError, match="its own archive"):
        archive_rows(store.table("live"), store.table("LIVE"), "id", F.lit(True))
