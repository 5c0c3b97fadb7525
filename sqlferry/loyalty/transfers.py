"""Jobs that copy the loyalty tables to the warehouse, other databases and files."""

from __future__ import annotations

import logging
import unicodedata
from collections.abc import Callable, Mapping, Sequence
from importlib import resources

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sqlferry.functions.names import hashed_name
from sqlferry.loyalty.tables import ACCOUNTS, LEDGER, MERCHANTS, query_file
from sqlferry.operators.frames import labelled_union, literal_frame, observe_metrics
from sqlferry.operators.joins import enrich
from sqlferry.operators.steps import map_batches, pseudonymize
from sqlferry.plans import migration, nested
from sqlferry.plans.fan_out import copy_to_targets, route_rows
from sqlferry.plans.snapshot import snapshot, snapshot_tables
from sqlferry.runtime import new_checkpoint_path
from sqlferry.sinks.base import Table
from sqlferry.sinks.json_lines import write_json_lines
from sqlferry.sources.base import Store
from sqlferry.sources.database import Database
from sqlferry.sources.dialects import dialect_named
from sqlferry.sources.inventory import open_source
from sqlferry.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SALES_TABLES = (
    "lineitem",
    "orders",
    "part",
    "customer",
    "supplier",
    "nation",
    "region",
)

# Schema of the ledger's JSON export, where decimals, binary values, dates and timestamps are serialized as strings.
EXPORTED_LEDGER_SCHEMA = (
    "entry_id bigint, user_id bigint, merchant_id bigint, entry_type string, points int, amount string, "
    "rate double, settled boolean, receipt_no string, note string, signature string, expires_on string, "
    "created_at string, updated_at string"
)


def snapshot_table_to_warehouse(
    spark: SparkSession, location: str, store: Store | None = None
) -> DataFrame:
    """Snapshot the accounts table, including nested columns, to the warehouse."""
    target = (store or Warehouse.scratch(spark)).table("accounts_snapshot")
    snapshot(open_source(spark, location), target, table=ACCOUNTS)
    return target.read()


def snapshot_sql_file_to_warehouse(
    spark: SparkSession, location: str, store: Store | None = None
) -> DataFrame:
    """Snapshot the accounts with no redemptions, using a query from a SQL file."""
    target = (store or Warehouse.scratch(spark)).table("accounts_without_redemptions")
    with resources.as_file(query_file("accounts_without_redemptions")) as path:
        snapshot(open_source(spark, location), target, sql_url=str(path))
    return target.read()


def publish_statement_as_written(
    spark: SparkSession, location: str, store: Store | None = None
) -> DataFrame:
    """Publish monthly activity per signup cohort. The SQL runs verbatim, as WITH and ORDER BY rule out a subquery."""
    target = (store or Warehouse.scratch(spark)).table("cohort_activity")
    row_count = target.recreate(
        open_source(spark, location).read_as_written(
            query_file("cohort_activity").read_text()
        )
    )
    log.info("Published %d rows", row_count)
    return target.read()


def snapshot_many_tables(
    spark: SparkSession, location: str, store: Store | None = None
) -> DataFrame:
    """Snapshot the seven tables of the sales database and return the manifest."""
    store = store or Warehouse.scratch(spark)
    manifest = store.table("manifest")
    snapshot_tables(open_source(spark, location), SALES_TABLES, store, manifest)
    return manifest.read()


def copy_to_two_databases(
    spark: SparkSession, location: str, targets: Mapping[str, Table] | None = None
) -> DataFrame:
    """Read the ledger once, hash its user IDs, and append it to a table in each of two databases.

    For real databases pass ``targets`` such as ``{"first": mysql.table("entries", batch_size=500), ...}``.
    """
    ledger_df = open_source(spark, location).read(LEDGER)
    entries_df = ledger_df.select(
        "entry_id", "user_id", "entry_type", "points", "amount", "note", "created_at"
    )
    targets = targets or {
        name: Warehouse.scratch(spark, name).table(name) for name in ("first", "second")
    }
    for target in targets.values():
        target.create_if_missing(pseudonymize(entries_df, "user_id").schema)
    copy_to_targets(entries_df, list(targets.values()), pseudonymize, "user_id")
    return labelled_union(
        "target", {name: target.read() for name, target in targets.items()}
    )


def normalize_receipts_in_transit(
    spark: SparkSession, location: str, store: Store | None = None
) -> DataFrame:
    """Copy the receipt numbers through a Python step that adds a normalized ``receipt_key``.

    Point-of-sale systems send the same number with different casing, padding or full-width characters. Full-width
    characters require Unicode normalization, for which Spark has no built-in function.
    """

    def add_receipt_key(batch: pa.RecordBatch, form: str) -> pa.RecordBatch:
        receipts = batch["receipt_no"]
        # ASCII is already normalized. Use unicodedata for the rest because Arrow would leave accents decomposed.
        is_non_ascii = pc.invert(pc.string_is_ascii(receipts)).fill_null(False)
        non_ascii = receipts.filter(is_non_ascii).dictionary_encode()
        normalized = pa.array(
            [unicodedata.normalize(form, s) for s in non_ascii.dictionary.to_pylist()],
            receipts.type,
        )
        keys = pc.replace_with_mask(
            receipts, is_non_ascii, normalized.take(non_ascii.indices)
        )
        return batch.append_column("receipt_key", pc.utf8_trim_whitespace(keys))

    receipts_df = (
        open_source(spark, location).read(LEDGER).select("entry_id", "receipt_no")
    )
    keyed_df = map_batches(
        receipts_df,
        add_receipt_key,
        "NFKC",
        schema="entry_id bigint, receipt_no string, receipt_key string",
    )
    keyed_df = keyed_df.withColumn("receipt_key", F.upper("receipt_key"))
    observed_df, observation = observe_metrics(
        keyed_df, respelled=F.count_if(F.col("receipt_key") != F.col("receipt_no"))
    )
    target = (store or Warehouse.scratch(spark)).table("receipt_keys")
    target.recreate(observed_df)
    log.info("Copied receipts: %s", observation.get)
    return target.read()


def export_query_to_json_files(
    spark: SparkSession, location: str, folder: str | None = None
) -> DataFrame:
    """Export the ledger as JSON Lines, one file per partition, and read the export back."""
    folder = folder or new_checkpoint_path(spark, "export")
    ledger_df = open_source(spark, location).read(query="SELECT * FROM points_ledger")
    write_json_lines(
        ledger_df, folder, shards=None, metrics={"points": F.sum("points")}
    )
    return spark.read.json(folder, EXPORTED_LEDGER_SCHEMA, mode="FAILFAST")


def copy_across_dialects(
    spark: SparkSession, location: str, databases: Sequence[Database] = ()
) -> DataFrame:
    """Migrate the ledger to ``databases``, or do a dry run for MySQL, PostgreSQL and SQL Server if none are given.

    Returns one row per dialect and column, with the target column definition or the reason it was rejected, and the
    ``copied_rows`` count read back from the target. No rows are copied to a dialect that rejects a column. A dry run
    simulates each server with a warehouse table that has the planned column widths.
    """
    targets = {
        database.table("migrated_ledger"): database.dialect for database in databases
    }
    if not targets:
        warehouse = Warehouse.scratch(spark)
        targets = {
            warehouse.table(name): dialect_named(name)
            for name in ("mysql", "postgresql", "sqlserver")
        }
    plans = migration.migrate_table(
        open_source(spark, location).read(LEDGER), targets, skip_refused=True
    )
    report_rows = []
    for target, dialect in targets.items():
        copied_count = (
            0 if any(plan.refusal for plan in plans[target]) else target.read().count()
        )
        for position, plan in enumerate(plans[target], start=1):
            report_rows.append(
                (
                    dialect.name,
                    position,
                    plan.field.name,
                    plan.definition,
                    plan.refusal,
                    copied_count,
                )
            )
    schema = "dialect string, column_no int, column_name string, definition string, refusal string, copied_rows bigint"
    return literal_frame(spark, report_rows, schema)


def join_across_databases(
    spark: SparkSession,
    location: str,
    accounts_location: str | None = None,
    store: Store | None = None,
) -> DataFrame:
    """Publish the ledger enriched with account and merchant columns. Accounts may come from a separate source."""
    sales_source = open_source(spark, location)
    accounts_source = open_source(spark, accounts_location or location)
    matched = F.lit(True)
    accounts_df = accounts_source.read(ACCOUNTS).select(
        "user_id", "tier", "profile.city", matched.alias("user_found")
    )
    merchants_df = sales_source.read(MERCHANTS).select(
        "merchant_id", "merchant_name", "sector", matched.alias("merchant_found")
    )
    entries_df = sales_source.read(LEDGER).select(
        "entry_id", "user_id", "merchant_id", "points", "amount", "created_at"
    )

    match_flags = [
        F.col(flag).isNotNull().alias(flag) for flag in ("user_found", "merchant_found")
    ]
    enriched_df = enrich(
        entries_df, {"user_id": accounts_df, "merchant_id": merchants_df}
    )
    target = (store or Warehouse.scratch(spark)).table("wide_ledger")
    target.recreate(
        enriched_df.select(
            *entries_df.columns, "tier", "city", "merchant_name", "sector", *match_flags
        )
    )
    return target.read()


def route_rows_to_shards(
    spark: SparkSession, location: str, open_shard: Callable[[str], Store] | None = None
) -> DataFrame:
    """Route each ledger entry to the database for its merchant's home shard, falling back to ``unrouted``."""

    def open_target(shard: str) -> Table:
        return (
            open_shard(shard)
            if open_shard
            else Warehouse.scratch(spark, hashed_name(shard))
        ).table("entries")

    source = open_source(spark, location)
    shard_lookup_df = source.read(MERCHANTS).select("merchant_id", "home_shard")
    entries_df = enrich(source.read(LEDGER), {"merchant_id": shard_lookup_df}).fillna(
        {"home_shard": "unrouted"}
    )
    shard_dfs = {
        name: target.read()
        for name, target in route_rows(entries_df, "home_shard", open_target).items()
    }
    routed_df = labelled_union("target", shard_dfs or {"unrouted": entries_df.limit(0)})
    return routed_df.select(
        "entry_id", "target", "merchant_id", "user_id", "points", "created_at"
    )


def copy_nested_as_json_columns(
    spark: SparkSession, location: str, store: Store | None = None
) -> DataFrame:
    """Write profiles and tags to a flat table as JSON strings, and read them back as nested columns."""
    accounts_df = (
        open_source(spark, location).read(ACCOUNTS).select("user_id", "profile", "tags")
    )
    target = (store or Warehouse.scratch(spark)).table("flat_accounts")
    nested.write_nested_as_json(accounts_df, target)
    return nested.read_json_as_nested(target, accounts_df.schema)


def split_nested_into_tables(
    spark: SparkSession, location: str, store: Store | None = None
) -> DataFrame:
    """Normalize the accounts into a parent table and a child table of tags, and return their join."""
    store = store or Warehouse.scratch(spark)
    parent_table = store.table("account_profiles")
    child_table = store.table("account_tags")
    accounts_df = open_source(spark, location).read(ACCOUNTS)
    projected_df = accounts_df.select(
        "user_id", "profile.full_name", "profile.city", "profile.balance", "tags"
    )
    nested.split_into_tables(
        projected_df,
        "user_id",
        parent_table,
        {"tags": nested.ChildTable(child_table, "tag")},
    )
    joined_df = (
        parent_table.read()
        .join(child_table.read(), "user_id", "left")
        .fillna({"tag_no": 0})
    )
    return joined_df.select("user_id", "tag_no", "tag", "full_name", "city", "balance")
