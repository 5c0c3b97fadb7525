"""Read jobs for the loyalty tables, covering table scans, queries, partitioned reads and pagination."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sqlferry.loyalty.tables import ACCOUNTS, LEDGER, REPLICA, query_file
from sqlferry.operators.ordering import RunningSum, with_group_windows
from sqlferry.operators.paging import with_pages
from sqlferry.sources import inventory
from sqlferry.sources.base import Relation, Splitting
from sqlferry.sources.inventory import open_source

PAGE_SIZE = 1000


def read_table_filtered(spark: SparkSession, location: str) -> DataFrame:
    """Read the settled ``earn`` entries for April to September 2024, with predicate pushdown and column pruning."""
    return (
        open_source(spark, location)
        .read(LEDGER)
        .filter("entry_type = 'earn' AND settled")
        .filter(
            "created_at >= TIMESTAMP_NTZ '2024-04-01' AND created_at < TIMESTAMP_NTZ '2024-10-01'"
        )
        .select("entry_id", "user_id", "points", "amount", "created_at")
    )


def read_query_grouped(spark: SparkSession, location: str) -> DataFrame:
    """Read entry counts, user counts, points and amounts by merchant sector and month, aggregated at the source."""
    return open_source(spark, location).read(
        query=query_file("monthly_sector_totals").read_text()
    )


def read_query_running_balance(spark: SparkSession, location: str) -> DataFrame:
    """Read entries from a query and add a row number and running balance per user.

    Rows are range-partitioned by user and time in a single shuffle, so even a hot user key is spread across many tasks.
    """
    entries = open_source(spark, location).read(
        query=query_file("user_entries").read_text()
    )
    running_totals = {
        "entry_no": RunningSum(F.lit(1)),
        "balance": RunningSum(F.col("points")),
    }
    return with_group_windows(
        entries, "user_id", ["created_at", "entry_id"], running_totals
    )


def read_key_ranges(spark: SparkSession, location: str) -> DataFrame:
    """Read the ledger in up to 64 ranges of the skewed, nullable ``user_id``, tagging each row with ``split_no``."""
    split_config = Splitting("user_id", rows_per_split=1000, max_splits=64)
    ledger = open_source(spark, location).read_splits(Relation(LEDGER), split_config)
    return ledger.select("entry_id", "user_id", "points", "created_at", "split_no")


def read_pages(spark: SparkSession, location: str) -> DataFrame:
    """Paginate the ledger by ``entry_id`` with a fixed page size of 1000, regardless of gaps in the IDs."""
    pages = with_pages(
        open_source(spark, location)
        .read(LEDGER)
        .select("entry_id", "user_id", "points", "created_at")
    )
    return pages.select(
        "entry_id", "page_no", "row_in_page", "user_id", "points", "created_at"
    )


def read_pages_by_text_key(spark: SparkSession, location: str) -> DataFrame:
    """Paginate the keyless replica by ``receipt_no`` into pages of about 1000 rows. Ties stay on the same page."""
    replica = (
        open_source(spark, location)
        .read(REPLICA)
        .select("receipt_no", "entry_id", "points", "loaded_at")
    )
    return with_pages(replica, PAGE_SIZE, "receipt_no").select(
        "page_no", *replica.columns
    )


def read_slice(spark: SparkSession, location: str) -> DataFrame:
    """Read one page of 1000 entries, starting at the midpoint of the ledger."""
    source = open_source(spark, location)
    midpoint = source.count(Relation(LEDGER)).first().row_count // 2
    return source.read_slice(Relation(LEDGER), offset=midpoint, limit=PAGE_SIZE)


def read_limited_query(spark: SparkSession, location: str) -> DataFrame:
    """Read the top 2500 entries by points. The query's limit applies globally, not per partition."""
    return open_source(spark, location).read(
        query=query_file("largest_entries").read_text()
    )


def read_query_list(spark: SparkSession, location: str) -> DataFrame:
    """Read entries from the ledger, its replica and its change feed, and union them by column name."""
    queries = [
        "SELECT entry_id, user_id, points, note FROM points_ledger",
        "SELECT points, entry_id, user_id, loaded_at FROM ledger_replica",
        "SELECT change_type, user_id, entry_id, points FROM ledger_changes",
    ]
    return inventory.read_queries(open_source(spark, location), queries)


def count_query_rows(spark: SparkSession, location: str) -> DataFrame:
    """Return row and split counts for five candidate extracts, for transfer planning."""
    queries = {
        "ledger": "SELECT * FROM points_ledger",
        "replica": "SELECT * FROM ledger_replica",
        "unsettled": "SELECT * FROM points_ledger WHERE NOT settled",
        "receipts": "SELECT DISTINCT receipt_no FROM points_ledger",
        "keyless": "SELECT * FROM points_ledger WHERE entry_id IS NULL",
    }
    return inventory.count_queries(open_source(spark, location), queries)


def describe_tables(spark: SparkSession, location: str) -> DataFrame:
    """Return the columns and declared types of the ledger and accounts tables without reading any rows."""
    return inventory.describe_tables(open_source(spark, location), [LEDGER, ACCOUNTS])
