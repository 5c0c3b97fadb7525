"""Test loyalty jobs that maintain persistent tables, processing each source table as a single batch."""

import pytest

from sqlferry import ParquetFolder
from sqlferry.loyalty import loads, reads, streams, transfers, upkeep
from sqlferry.loyalty.tables import ACCOUNTS, CHANGES, LEDGER, MESSAGES
from sqlferry.streaming.runner import StreamSettings
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    largest_partition_share,
)
from tests.frames import create_with_rows, frame

LATEST_CHANGES_SQL = "SELECT * FROM ledger_changes QUALIFY change_id = max(change_id) OVER (PARTITION BY entry_id)"


@pytest.fixture
def source(spark, small_tables):
    return ParquetFolder(spark, small_tables)


@pytest.fixture
def run(spark, source, tmp_path):
    """Return a function that runs a streaming job over a source table and waits for it to finish."""

    def run_job(job, table, *args):
        reader = spark.readStream.schema(source.read(table).schema).option(
            "pathGlobFilter", f"{table}.parquet"
        )
        job(
            reader.parquet(source.path), *args, StreamSettings(str(tmp_path))
        ).awaitTermination()

    return run_job


@pytest.mark.parametrize(
    ("job", "untouched"),
    [(upkeep.upsert_ledger, "kept"), (upkeep.mirror_ledger, "unchanged")],
)
def test_merge_reports_action_for_each_entry(source, warehouse, job, untouched):
    ledger_df = source.read(LEDGER)
    merged_df = job(
        ledger_df,
        create_with_rows(warehouse.table("copy"), ledger_df.filter("settled")),
    )
    expected_sql = (
        f"SELECT *, if(settled, '{untouched}', 'inserted') AS action FROM points_ledger"
    )
    assert_matches_sql(merged_df.drop("is_deleted"), source.path, expected_sql)


def test_mirror_active_rows_match_ledger(source, warehouse):
    ledger_df = source.read(LEDGER)
    target = create_with_rows(warehouse.table("copy"), ledger_df.filter("settled"))
    for snapshot_df in (ledger_df.filter("points > 0"), ledger_df):
        upkeep.mirror_ledger(snapshot_df, target)
        active_df = warehouse.read(query="SELECT * FROM copy WHERE NOT is_deleted")
        assert_same_rows(active_df.select(ledger_df.columns), snapshot_df)


def test_write_back_balances_overwrites_previous_run(spark, source, warehouse):
    for _ in range(2):
        assert (
            loads.write_back_balances(spark, source.path, warehouse).count()
            == source.read(ACCOUNTS).count()
        )


def test_running_balance_distributes_skewed_user_across_partitions(
    spark, tmp_path, fixed_partitions
):
    columns = (
        "id AS entry_id",
        "if(id % 3 = 0, 0, id) AS user_id",
        "timestamp(NULL) AS created_at",
        "2 AS points",
    )
    spark.range(9000).selectExpr(*columns).write.parquet(
        str(tmp_path / f"{LEDGER}.parquet")
    )
    balances_df = reads.read_query_running_balance(spark, str(tmp_path)).filter(
        "user_id = 0"
    )
    assert_same_rows(
        balances_df.select("entry_no", "balance"), [(i, 2 * i) for i in range(1, 3001)]
    )
    assert largest_partition_share(balances_df) < 0.5


def test_receipt_keys_are_unicode_normalized(spark, tmp_path):
    keys = {
        "straße": "STRASSE",
        "\u3000ｒﬁ\x1c": "RFI",
        "e\u0301": "É",
        "ǰ": "J\u030c",
        " r1 ": "R1",
        None: None,
    }
    receipts_df = frame(
        "entry_id bigint, receipt_no string", *enumerate(keys)
    ).coalesce(1)
    receipts_df.write.parquet(str(tmp_path / f"{LEDGER}.parquet"))
    assert_same_rows(
        transfers.normalize_receipts_in_transit(spark, str(tmp_path)).drop("entry_id"),
        keys.items(),
    )


def test_every_message_is_loaded_or_dead_lettered(run, source, warehouse):
    target = warehouse.table("messages")
    dead_letters = warehouse.table("dead_letters")
    run(streams.load_messages, MESSAGES, target, dead_letters)
    processed_df = (
        target.read()
        .select("message_id")
        .union(dead_letters.read().select("message_id"))
    )
    assert_matches_sql(
        processed_df, source.path, "SELECT DISTINCT message_id FROM point_messages"
    )


def test_archive_retains_redelivered_changes(run, source, warehouse):
    archive = warehouse.table("archive")
    run(streams.archive_changes, CHANGES, [archive])
    assert_same_rows(
        archive.read(), source.read(CHANGES).select(archive.schema().names)
    )


def test_change_feed_populates_empty_ledger_with_active_entries(run, source, warehouse):
    ledger = create_with_rows(warehouse.table("ledger"), source.read(LEDGER).limit(0))
    run(streams.follow_ledger, CHANGES, ledger, warehouse.table("deletions"))
    expected_sql = f"SELECT DISTINCT entry_id, points FROM ({LATEST_CHANGES_SQL}) WHERE change_type <> 'delete'"
    assert_matches_sql(
        ledger.read().select("entry_id", "points"), source.path, expected_sql
    )


def test_activity_is_enriched_with_account_tier(run, source, warehouse):
    run(streams.load_activity, CHANGES, source, warehouse.table("activity"))
    expected_sql = (
        "SELECT DISTINCT change_id, tier FROM ledger_changes LEFT JOIN user_accounts USING (user_id) "
        "WHERE change_type <> 'delete'"
    )
    assert_matches_sql(
        warehouse.read("activity").select("change_id", "tier"),
        source.path,
        expected_sql,
    )


def test_monitor_feed_counts_distinct_changes_per_hour(run, source, warehouse):
    run(
        streams.monitor_feed,
        CHANGES,
        warehouse.table("seen"),
        warehouse.table("hourly"),
    )
    expected_sql = (
        "SELECT date_trunc('hour', changed_at) AS hour_start, count(DISTINCT change_id) AS change_count "
        "FROM ledger_changes GROUP BY 1"
    )
    assert_matches_sql(
        warehouse.read("hourly").select("hour_start", "change_count"),
        source.path,
        expected_sql,
    )
