"""Load jobs for the loyalty tables, covering validation, type casting, idempotent writes and incremental loads."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DecimalType,
    LongType,
    ShortType,
    StructType,
    VarcharType,
)

from sqlferry.errors import TableNotEmptyError
from sqlferry.functions.names import column
from sqlferry.loyalty import tables
from sqlferry.operators.changes import build_scd2_history
from sqlferry.operators.frames import labelled_union, literal_frame
from sqlferry.operators.json_rows import JSON_KEY
from sqlferry.operators.profile import aggregate_per_column, profile_columns
from sqlferry.operators.renames import match_renamed_columns, undo_renames
from sqlferry.plans import incremental, ingest
from sqlferry.schema import REPEATED, REQUIRED, Field
from sqlferry.session import allow_repeated_json_keys
from sqlferry.sinks.idempotent import (
    insert_new_distinct_rows,
    insert_new_rows_with_duplicates,
)
from sqlferry.sinks.writing import REASON, WriteDisposition, append_valid_rows, write
from sqlferry.sources.base import Store
from sqlferry.sources.inventory import open_source
from sqlferry.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

NARROW_ENTRY_SCHEMA = (
    StructType()
    .add("entry_id", LongType(), nullable=False)
    .add("user_id", LongType(), nullable=False)
    .add("points", ShortType())
    .add("amount", DecimalType(10, 2))
    .add("note", VarcharType(255))
)

BALANCE_SCHEMA = (
    "user_id bigint NOT NULL, entry_count bigint, settled_points bigint, pending_points bigint, "
    "amount_sum decimal(28,4), last_entry_at timestamp_ntz"
)

REDEMPTION_FIELDS = (
    Field("redemption_id", "INTEGER", REQUIRED),
    Field("line_id", "INTEGER", REQUIRED),
    Field("user_id", "INTEGER", REQUIRED),
    Field("voucher", "STRING"),
    Field("approved", "BOOLEAN"),
    Field("points", "INTEGER", REQUIRED),
    Field("valid_until", "DATE"),
)
VOUCHER_LENGTH = 8


def write_if_empty(
    spark: SparkSession, location: str, store: Store | None = None
) -> DataFrame:
    """Load the ledger into an empty table. The fallback replica write is rejected unless the table is still empty."""
    source = open_source(spark, location)
    target = (store or Warehouse.scratch(spark)).table("initial_ledger")
    ledger = source.read(tables.LEDGER)
    target.create_if_missing(ledger.schema)
    write(ledger, target, write_disposition=WriteDisposition.WRITE_EMPTY)
    try:
        write(
            source.read(tables.REPLICA).drop("loaded_at"),
            target,
            write_disposition=WriteDisposition.WRITE_EMPTY,
        )
    except TableNotEmptyError as error:
        log.info("The replica was not needed: %s", error)
    return target.read()


def write_skip_invalid(
    spark: SparkSession, location: str, store: Store | None = None
) -> DataFrame:
    """Load the entries that fit a narrower target schema. Return every entry, labelled as inserted or rejected."""
    store = store or Warehouse.scratch(spark)
    target = store.table("narrow_entries")
    rejects = store.table("rejected_entries")
    entries = (
        open_source(spark, location)
        .read(tables.LEDGER)
        .select(NARROW_ENTRY_SCHEMA.names)
    )
    append_valid_rows(
        entries,
        target,
        rejects,
        NARROW_ENTRY_SCHEMA,
        reason_names={"null_user_id": "null_user"},
    )
    outcomes = labelled_union(
        "outcome", {"rejected": rejects.read(), "inserted": target.read()}
    )
    return outcomes.select(
        "entry_id",
        "outcome",
        F.col(REASON).alias("reason"),
        "user_id",
        "points",
        "amount",
        "note",
    )


def write_idempotent_by_content(
    spark: SparkSession, location: str, store: Store | None = None
) -> DataFrame:
    """Load redemptions deduplicated by content, then retry the load. The retry inserts no rows."""
    staged = open_source(spark, location).read(tables.REDEMPTIONS)
    redemptions = staged.select(
        "redemption_id", "user_id", "voucher", "points", "amount", "redeemed_epoch"
    )
    target = (store or Warehouse.scratch(spark)).table("redemption_texts")
    insert_new_distinct_rows(redemptions, target)
    insert_new_distinct_rows(redemptions, target)
    return target.read()


def write_with_row_ids(
    spark: SparkSession, location: str, store: Store | None = None
) -> DataFrame:
    """Load the keyless replica with its duplicates, then retry in a different row order. The retry inserts no rows."""
    replica = open_source(spark, location).read(tables.REPLICA)
    target = (store or Warehouse.scratch(spark)).table("identified_replica")
    insert_new_rows_with_duplicates(replica, target)
    insert_new_rows_with_duplicates(
        replica.sortWithinPartitions(F.desc("entry_id")), target
    )
    return target.read().select(
        "entry_id", "loaded_at", "copy_no", "row_id", "user_id", "points"
    )


def write_back_balances(
    spark: SparkSession, location: str, store: Store | None = None
) -> DataFrame:
    """Aggregate the ledger by account in Spark, then truncate and reload the operational balances table."""
    source = open_source(spark, location)
    target = (store or Warehouse.scratch(spark)).table("balances")
    if not target.exists():
        target.create(StructType.fromDDL(BALANCE_SCHEMA))
    is_settled = F.col("settled").eqNullSafe(True)
    totals = (
        source.read(tables.LEDGER)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("entry_count"),
            F.sum(F.when(is_settled, F.col("points"))).alias("settled_points"),
            F.sum(F.when(~is_settled, F.col("points"))).alias("pending_points"),
            F.sum("amount").alias("amount_sum"),
            F.max("created_at").alias("last_entry_at"),
        )
    )
    balances = (
        source.read(tables.ACCOUNTS)
        .select("user_id")
        .join(totals, "user_id", "left")
        .fillna(0)
    )
    write(balances, target, write_disposition=WriteDisposition.WRITE_TRUNCATE)
    return target.read()


def load_staged_rows(
    spark: SparkSession, location: str, store: Store | None = None
) -> DataFrame:
    """Cast and validate the staged redemptions, quarantine invalid rows, and keep the latest row per redemption."""
    store = store or Warehouse.scratch(spark)
    target = store.table("redemptions")
    ingest.load_staged_lines(
        open_source(spark, location).read(tables.REDEMPTIONS),
        REDEMPTION_FIELDS,
        key="redemption_id",
        arrival="line_id",
        target=target,
        quarantine=store.table("invalid_lines"),
        checks=[("voucher_length", F.length("voucher") > VOUCHER_LENGTH)],
    )
    return target.read()


def load_json_messages_to_warehouse(
    spark: SparkSession, location: str, store: Store | None = None
) -> DataFrame:
    """Load the messages into a table with an inferred schema. Return each column's type and non-null count."""
    allow_repeated_json_keys(spark)
    store = store or Warehouse.scratch(spark)
    target = store.table("messages")
    messages = open_source(spark, location).read(tables.MESSAGES)
    schema = ingest.load_json_objects(
        messages, "payload", target, store.table("malformed_messages")
    )
    if not schema.fields:
        return literal_frame(
            spark,
            [],
            "field_name string, field_type string, filled_rows bigint, table_rows bigint",
        )

    def build_column_stats(name: str) -> dict[str, Column]:
        field = schema[name]
        type_name = (
            REPEATED
            if isinstance(field.dataType, ArrayType)
            else Field.from_spark(field).type
        )
        return {
            "field_name": F.lit(field.metadata[JSON_KEY]),
            "field_type": F.lit(type_name),
            "filled_rows": F.count(column(name)),
            "table_rows": F.count("*"),
        }

    return aggregate_per_column(target.read(), schema.names, build_column_stats).drop(
        "column_name"
    )


def load_batches_with_new_columns(
    spark: SparkSession, location: str, store: Store | None = None
) -> DataFrame:
    """Load all batches into one table with schema evolution. Return each column's first fetch time and statistics."""
    store = store or Warehouse.scratch(spark)
    target = store.table("polled_balances")
    batches = open_source(spark, location).read(tables.BATCHES)
    column_map = ingest.load_fetched_batches(
        batches, target, store.table("short_records")
    )
    stats_schema = "column_name string, filled_rows bigint, distinct_values bigint, table_rows bigint"
    stats = literal_frame(spark, [], stats_schema)
    if column_map:
        cursor_names = F.create_map(
            *[F.lit(name) for src, dst in column_map.items() for name in (dst, src)]
        )
        stats = (
            profile_columns(target.read())
            .select(
                cursor_names[F.col("column_name")],
                F.expr("row_count - null_count"),
                "distinct_count",
                "row_count",
            )
            .toDF(*stats.columns)
        )
    exploded = batches.select(
        F.explode("cursor_columns.name").alias("column_name"), "fetched_at"
    )
    return (
        exploded.groupBy("column_name")
        .agg(F.min("fetched_at").alias("first_fetched_at"))
        .join(stats, "column_name")
    )


def _consolidate(batches: DataFrame, store: Store | None) -> DataFrame:
    target = (store or Warehouse.scratch(batches.sparkSession)).table("latest_balances")
    ingest.consolidate_batches(
        batches, "user_id", ["tier", "balance"], "shard", tables.FETCH_ORDER, target
    )
    return (
        target.read().drop("batch_id").withColumnRenamed("source_count", "shard_count")
    )


def consolidate_shards(
    spark: SparkSession, location: str, store: Store | None = None
) -> DataFrame:
    """Merge the batches from all shards into one table with each user's latest tier and balance."""
    return _consolidate(open_source(spark, location).read(tables.BATCHES), store)


def consolidate_shards_across_renames(
    spark: SparkSession, location: str, store: Store | None = None
) -> DataFrame:
    """Like ``consolidate_shards``, but restore the original names of renamed columns so they are not read as null."""
    batches = open_source(spark, location).read(tables.BATCHES)
    renames = match_renamed_columns(batches, "shard", tables.FETCH_ORDER)
    return _consolidate(undo_renames(batches, renames, "shard"), store)


def extract_since_watermark(
    spark: SparkSession, location: str, store: Store | None = None
) -> DataFrame:
    """Extract the entries that changed after the replica's last change, then poll again from the saved watermark."""
    source = open_source(spark, location)
    store = store or Warehouse.scratch(spark)
    ledger = source.read(tables.LEDGER)
    change_time = tables.LEDGER_CHANGE_TIME
    target = store.table("recent_entries")
    watermarks = store.table("watermarks")
    incremental.extract_since_watermark(
        ledger, change_time, target, watermarks, source.read(tables.REPLICA)
    )
    incremental.extract_since_watermark(ledger, change_time, target, watermarks)
    return target.read()


def build_change_history(
    spark: SparkSession, location: str, store: Store | None = None
) -> DataFrame:
    """Build and write an SCD Type 2 history of the entries from the ledger snapshot and its change feed."""
    source = open_source(spark, location)
    target = (store or Warehouse.scratch(spark)).table("entry_history")
    history = build_scd2_history(
        source.read(tables.LEDGER),
        source.read(tables.CHANGES),
        tables.LEDGER_FEED,
        snapshot_time=tables.LEDGER_CHANGE_TIME.value(),
        tracked=["user_id", "points", "amount", "settled"],
    )
    target.recreate(history)
    return target.read()
