"""Test loyalty job results against reference SQL queries."""

import pytest

from sqlferry import Database, ParquetFolder
from sqlferry.loyalty.jobs import JOBS
from sqlferry.loyalty.tables import (
    CHANGES,
    LEDGER,
    MERCHANTS,
    REPLICA,
    load_expected_sql,
)
from sqlferry.plans.migration import migrate_table
from sqlferry.runtime import unique_name
from tests.comparing import assert_matches_sql

EXPECTED = load_expected_sql()


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_job_matches_sql(spark, tables, name):
    tolerance = 1e-9 if name == "learn_load_volume_baseline" else 0
    assert_matches_sql(JOBS[name](spark, tables), tables, EXPECTED[name], tolerance)


@pytest.mark.parametrize(
    "name",
    [
        "check_key_collisions",
        "extract_referential_subset",
        "join_across_databases",
        "migrate_related_tables",
        "order_self_referencing_load",
        "route_rows_to_shards",
    ],
)
def test_job_matches_sql_with_broadcast_disabled(
    spark, awkward_tables, no_broadcast, name
):
    assert_matches_sql(
        JOBS[name](spark, awkward_tables), awkward_tables, EXPECTED[name]
    )


@pytest.fixture(scope="module")
def loyalty_url(spark, small_tables):
    database = Database(spark, "derby", database=f"memory:{unique_name('loyalty')}")
    for name in (LEDGER, REPLICA, CHANGES, MERCHANTS):
        migrate_table(
            ParquetFolder(spark, small_tables).read(name),
            {database.table(name): database.dialect},
        )
    return database.url


@pytest.mark.parametrize(
    "name",
    [
        "build_change_history",
        "copy_to_two_databases",
        "export_query_to_json_files",
        "extract_since_watermark",
        "find_lost_key_runs",
        "read_pages",
        "read_pages_by_text_key",
        "read_slice",
        "read_table_filtered",
        "reconcile_rows",
        "route_rows_to_shards",
        "write_skip_invalid",
    ],
)
def test_job_matches_sql_with_database_source(spark, small_tables, loyalty_url, name):
    assert_matches_sql(JOBS[name](spark, loyalty_url), small_tables, EXPECTED[name])


@pytest.mark.parametrize(
    "name",
    [
        "consolidate_shards",
        "copy_nested_as_json_columns",
        "extract_since_watermark",
        "join_across_databases",
        "load_batches_with_new_columns",
        "load_staged_rows",
        "snapshot_sql_file_to_warehouse",
        "split_nested_into_tables",
        "write_back_balances",
        "write_if_empty",
        "write_skip_invalid",
    ],
)
def test_job_matches_sql_with_database_target(spark, small_tables, database, name):
    assert_matches_sql(
        JOBS[name](spark, small_tables, store=database), small_tables, EXPECTED[name]
    )


def test_copies_to_two_databases_with_per_target_settings(
    spark, small_tables, loyalty_url, database
):
    other_db = Database(spark, "derby", database=f"memory:{unique_name('other')}")
    targets = {
        "first": database.table("first", 500, commit="batch"),
        "second": other_db.table("second", 500),
    }
    copied_df = JOBS["copy_to_two_databases"](spark, loyalty_url, targets)
    assert_matches_sql(copied_df, small_tables, EXPECTED["copy_to_two_databases"])


def test_migrates_ledger_between_databases(spark, small_tables, loyalty_url, database):
    JOBS["copy_across_dialects"](spark, loyalty_url, [database])
    assert_matches_sql(
        database.read("migrated_ledger"), small_tables, "SELECT * FROM points_ledger"
    )
