"""Pre-transfer profiling and post-transfer reconciliation jobs for the loyalty tables."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sqlferry.loyalty.tables import (
    ACCOUNTS,
    BATCHES,
    FETCH_ORDER,
    LEDGER,
    LEDGER_CHANGE_TIME,
    MESSAGES,
    REDEMPTIONS,
    REPLICA,
)
from sqlferry.operators import (
    drift,
    faults,
    lateness,
    profile,
    reconcile,
    renames,
    sketches,
)
from sqlferry.operators.frames import labelled_union
from sqlferry.operators.volume import score_daily_volume
from sqlferry.session import allow_repeated_json_keys
from sqlferry.sources.inventory import open_source


def _read_ledger_and_replica(
    spark: SparkSession, location: str
) -> tuple[DataFrame, DataFrame]:
    source = open_source(spark, location)
    return source.read(LEDGER), source.read(REPLICA)


def reconcile_rows(spark: SparkSession, location: str) -> DataFrame:
    """Return the entries that are missing, extra, changed or duplicated in the replica."""
    return reconcile.diff_rows(
        *_read_ledger_and_replica(spark, location), "entry_id", latest_by="loaded_at"
    )


def reconcile_daily_totals(spark: SparkSession, location: str) -> DataFrame:
    """Compare daily row counts, points and amounts between the ledger and the replica."""
    day = F.col("created_at").cast("date").alias("created_on")
    measures = {"points": F.col("points"), "amount": F.col("amount")}
    return reconcile.compare_totals(
        *_read_ledger_and_replica(spark, location), day, "entry_id", measures
    )


def reconcile_range_checksums(spark: SparkSession, location: str) -> DataFrame:
    """Compare ledger and replica checksums for each range of 1000 entry IDs."""
    return reconcile.compare_checksums(
        *_read_ledger_and_replica(spark, location),
        reconcile.range_start("entry_id", 1000),
    )


def find_lost_key_runs(spark: SparkSession, location: str) -> DataFrame:
    """Find the entry ID ranges that are missing from the replica and need a backfill."""
    return reconcile.find_missing_key_ranges(
        *_read_ledger_and_replica(spark, location), "entry_id"
    )


def diagnose_replica_faults(spark: SparkSession, location: str) -> DataFrame:
    """Report the fault types and affected load periods per replica column, to identify what to fix and reload."""
    ledger, replica = _read_ledger_and_replica(spark, location)
    return faults.diagnose_faults(
        ledger, replica, "entry_id", "loaded_at", LEDGER_CHANGE_TIME.value()
    )


def measure_watermark_lookback(spark: SparkSession, location: str) -> DataFrame:
    """Count the backdated entries that a ``created_at`` watermark could miss, for lookbacks of 0 to 30 days."""
    lookbacks = [
        timedelta(hours=hours) for hours in (0, 1, 6, 24, 3 * 24, 7 * 24, 30 * 24)
    ]
    return lateness.count_late_rows_by_lookback(
        open_source(spark, location).read(LEDGER), "entry_id", "created_at", lookbacks
    )


def profile_split_columns(spark: SparkSession, location: str) -> DataFrame:
    """Profile the null count, cardinality and skew of each ledger column, to help choose a key or split column."""
    return profile.profile_columns(open_source(spark, location).read(LEDGER))


def size_target_columns(spark: SparkSession, location: str) -> DataFrame:
    """Return the target widths and character sets required by the ledger, account and message text columns."""
    source = open_source(spark, location)
    profiles = {
        name: profile.profile_text_columns(source.read(name))
        for name in (LEDGER, ACCOUNTS, MESSAGES)
    }
    return labelled_union("table_name", profiles)


def detect_text_column_types(spark: SparkSession, location: str) -> DataFrame:
    """Infer a type for each text column of the staged redemptions and count the values that do not match it."""
    return profile.detect_text_types(open_source(spark, location).read(REDEMPTIONS))


def check_key_collisions(spark: SparkSession, location: str) -> DataFrame:
    """Find accounts that would violate a unique email index under a collation that ignores case and trailing spaces."""
    return profile.find_key_collisions(
        open_source(spark, location).read(ACCOUNTS), "user_id", "email"
    )


def batch_schema_drift(spark: SparkSession, location: str) -> DataFrame:
    """Detect added columns, dropped columns and type changes across each shard's batches."""
    changes = drift.batch_schema_drift(
        open_source(spark, location).read(BATCHES), "shard", FETCH_ORDER
    )
    return changes.select(
        "batch_id",
        "column_name",
        "shard",
        "fetched_at",
        "change_kind",
        "old_type_code",
        "new_type_code",
    )


def json_schema_drift(spark: SparkSession, location: str) -> DataFrame:
    """Report the JSON keys and value types in each topic, with their first and last seen timestamps."""
    allow_repeated_json_keys(spark)
    messages = open_source(spark, location).read(MESSAGES).distinct()
    field_usage = drift.json_schema_drift(messages, "topic", "payload", "published_at")
    topic_total = F.col("sender_messages").alias("topic_messages")
    return field_usage.select(
        "topic",
        "field_name",
        "kind",
        "message_count",
        topic_total,
        "first_seen",
        "last_seen",
    )


def match_renamed_columns(spark: SparkSession, location: str) -> DataFrame:
    """Detect column renames in each shard by matching the values of added and dropped columns."""
    return renames.match_renamed_columns(
        open_source(spark, location).read(BATCHES), "shard", FETCH_ORDER
    )


def approx_split_bounds(spark: SparkSession, location: str) -> DataFrame:
    """Estimate 31 entry ID boundaries that divide the ledger into 32 nearly equal splits, despite large ID gaps."""
    return sketches.estimate_split_bounds(
        open_source(spark, location).read(LEDGER), "entry_id", 32
    )


def approx_distinct_counts(spark: SparkSession, location: str) -> DataFrame:
    """Estimate distinct counts for six columns in the ledger and the replica, as a cheap first reconciliation check."""
    source = open_source(spark, location)
    columns = ["entry_id", "user_id", "merchant_id", "receipt_no", "note", "created_at"]
    counts = {
        name: sketches.estimate_distinct_counts(source.read(name), columns)
        for name in (LEDGER, REPLICA)
    }
    return labelled_union("table_name", counts)


def approx_hot_keys(spark: SparkSession, location: str) -> DataFrame:
    """Find users, merchants and receipt numbers with about 1% or more of the ledger's rows, which would skew splits."""
    ledger = open_source(spark, location).read(LEDGER)
    return sketches.estimate_hot_keys(
        ledger, ["user_id", "merchant_id", "receipt_no"], share=0.01
    )


def learn_load_volume_baseline(spark: SparkSession, location: str) -> DataFrame:
    """Score each merchant's last 28 days against its baseline volume to flag likely incomplete or duplicate loads."""
    scored = score_daily_volume(
        open_source(spark, location).read(LEDGER), "merchant_id", "created_at"
    )
    return scored.withColumnRenamed("day", "created_on")
