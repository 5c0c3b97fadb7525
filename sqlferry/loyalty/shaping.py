"""Jobs that flatten the loyalty tables, conform them to schemas, and encode or decode JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sqlferry.loyalty.tables import ACCOUNTS, BATCHES, LEDGER, MESSAGES, REDEMPTIONS
from sqlferry.operators import json_rows, records
from sqlferry.operators.conform import (
    INVALID_FIELDS,
    MISSING_FIELDS,
    conform,
    format_epochs,
)
from sqlferry.session import allow_repeated_json_keys
from sqlferry.sources.inventory import open_source

CAMPAIGN_SCHEMA = (
    "entry_id:INTEGER, user_id:STRING, points:BOOLEAN, rate:INTEGER, amount:FLOAT, merchant_id:NUMERIC, "
    "settled:BOOLEAN, created_at:DATE, campaign:STRING"
)

MAILING_SCHEMA = {
    "fields": [
        {
            "name": "user_id",
            "type": "INTEGER",
            "mode": "REQUIRED",
            "description": "The account's id",
        },
        {
            "name": "profile",
            "type": "RECORD",
            "description": "What is known about the member",
            "fields": [
                {
                    "name": "balance",
                    "type": "NUMERIC",
                    "description": "Money left on the account",
                },
                {
                    "name": "full_name",
                    "type": "STRING",
                    "mode": "REQUIRED",
                    "description": "The name on letters",
                },
                {
                    "name": "nickname",
                    "type": "STRING",
                    "description": "The name in greetings",
                },
            ],
        },
        {
            "name": "email",
            "type": "STRING",
            "mode": "REQUIRED",
            "description": "Where mailings go",
        },
        {
            "name": "joined_at",
            "type": "DATETIME",
            "description": "When the account was opened, in UTC",
        },
    ]
}

REDEMPTION_SCHEMA = {
    "fields": [
        {"name": "line_id", "type": "INTEGER"},
        {"name": "redemption_id", "type": "INTEGER"},
        {"name": "user_id", "type": "INTEGER"},
        {"name": "voucher", "type": "STRING"},
        {"name": "approved", "type": "BOOLEAN"},
        {"name": "points", "type": "INTEGER"},
        {"name": "rate", "type": "FLOAT"},
        {"name": "amount", "type": "NUMERIC"},
        {"name": "redeemed_epoch", "type": "TIMESTAMP"},
        {"name": "barcode", "type": "BYTES"},
        {"name": "valid_until", "type": "DATE"},
        {"name": "shop_datetime", "type": "DATETIME"},
        {"name": "pickup_time", "type": "TIME"},
        {"name": "place", "type": "GEOGRAPHY"},
        {
            "name": "outlet",
            "type": "RECORD",
            "fields": [
                {"name": "outlet_id", "type": "INTEGER"},
                {"name": "outlet_name", "type": "STRING"},
            ],
        },
    ]
}

PAYLOAD_SCHEMA = (
    "user_id bigint, points bigint, amount decimal(18,4), settled boolean, event_time double, note string, "
    "device struct<kind:string>, tags array<string>"
)


def name_columns(spark: SparkSession, location: str) -> DataFrame:
    """Expand positional outlet records into ``outlet_id`` and ``outlet_name``, marking incomplete ones as ``short``."""
    outlets = open_source(spark, location).read(REDEMPTIONS).select("line_id", "outlet")
    return records.expand_record_to_columns(
        outlets, "outlet", ["outlet_id", "outlet_name"]
    )


def flatten_batches(spark: SparkSession, location: str) -> DataFrame:
    """Flatten batches into one row per balance record, resolving columns by name since their order varies by shard."""
    columns = ["user_id", "tier", "balance", "as_of", "city"]
    flattened = records.flatten_batches(
        open_source(spark, location).read(BATCHES), columns
    )
    return flattened.select("batch_id", "record_no", "shard", "status", *columns)


def conform_flat_schema(spark: SparkSession, location: str) -> DataFrame:
    """Conform the ledger to a schema string. ``overflow`` flags rows with a value that does not fit its target type."""
    conformed = conform(open_source(spark, location).read(LEDGER), CAMPAIGN_SCHEMA)
    return conformed.withColumn("overflow", F.size(INVALID_FIELDS) > 0).drop(
        INVALID_FIELDS, MISSING_FIELDS
    )


def conform_nested_schema(spark: SparkSession, location: str) -> DataFrame:
    """Conform the accounts to a nested schema with descriptions. ``violation`` names the first null required field."""
    conformed = conform(open_source(spark, location).read(ACCOUNTS), MAILING_SCHEMA)
    return conformed.withColumn("violation", F.get(MISSING_FIELDS, 0)).drop(
        INVALID_FIELDS, MISSING_FIELDS
    )


def coerce_text_columns(spark: SparkSession, location: str) -> DataFrame:
    """Cast staged text columns to a schema covering all twelve types. ``bad_cells`` counts failed casts per row."""
    typed = conform(open_source(spark, location).read(REDEMPTIONS), REDEMPTION_SCHEMA)
    with_error_counts = typed.withColumn("bad_cells", F.size(INVALID_FIELDS)).drop(
        INVALID_FIELDS, MISSING_FIELDS
    )
    return with_error_counts.withColumnRenamed("redeemed_epoch", "redeemed_at")


def format_epoch_columns(spark: SparkSession, location: str) -> DataFrame:
    """Return each redemption's epoch seconds alongside a formatted UTC timestamp string."""
    epochs = (
        open_source(spark, location)
        .read(REDEMPTIONS)
        .select("line_id", "redeemed_epoch")
    )
    return format_epochs(epochs, {"redeemed_utc": "redeemed_epoch"})


def encode_json_rows(spark: SparkSession, location: str) -> DataFrame:
    """Serialize each account to a JSON object and extract its balance and ``joined_at`` as a consumer would."""
    return json_rows.encode_json(open_source(spark, location).read(ACCOUNTS)).select(
        "user_id",
        F.col("json_text").isNotNull().alias("encodable"),
        "json_text",
        F.get_json_object("json_text", "$.profile.balance").alias("balance_text"),
        F.get_json_object("json_text", "$.joined_at").alias("joined_text"),
    )


def decode_json_rows(spark: SparkSession, location: str) -> DataFrame:
    """Parse each message's payload into typed columns. ``status`` distinguishes malformed JSON from missing values."""
    allow_repeated_json_keys(spark)
    messages = open_source(spark, location).read(MESSAGES)
    decoded = json_rows.decode_json(messages, "payload", PAYLOAD_SCHEMA).select(
        "message_id", "status", "decoded.*"
    )
    return decoded.withColumn("device", F.col("device.kind")).withColumnRenamed(
        "device", "device_kind"
    )


def decode_json_without_schema(spark: SparkSession, location: str) -> DataFrame:
    """Explode each distinct message into one path/value row per JSON leaf, for storage in any relational database."""
    allow_repeated_json_keys(spark)
    messages = (
        open_source(spark, location)
        .read(MESSAGES)
        .select("message_id", "payload")
        .distinct()
    )
    return json_rows.explode_json_leaves(messages, "payload")
