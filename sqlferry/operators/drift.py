"""Schema drift detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sqlferry.functions.names import Names, as_list, column, columns
from sqlferry.operators.json_rows import explode_json_members
from sqlferry.operators.joins import enrich
from sqlferry.operators.ordering import LagLead, with_group_windows
from sqlferry.runtime import materialize


def _index_columns_by_name(cursor_description: Column) -> Column:
    """Convert a cursor description to a map keyed by column name, keeping the last entry for duplicate names."""
    entries = F.reverse(
        F.filter(cursor_description, lambda entry: entry["name"].isNotNull())
    )
    deduplicated = F.filter(
        entries,
        lambda entry, index: F.array_position(entries["name"], entry["name"])
        == index + 1,
    )
    return F.map_from_arrays(deduplicated["name"], deduplicated)


def batch_schema_drift(
    batches_df: DataFrame, source_col: str, order_by: Names
) -> DataFrame:
    """Return the columns added, dropped or retyped in each batch relative to the previous batch from its source.

    ``order_by`` must uniquely identify a batch within ``source_col``. The output has those columns, ``column_name``,
    ``change_kind``, ``old_type_code`` and ``new_type_code``. Column order is ignored.
    """
    key_cols = columns([source_col, *as_list(order_by)])
    current_schema = F.col("cursor_columns")
    previous_schema = F.col("_previous")
    lagged_df = with_group_windows(
        batches_df.select(*key_cols, current_schema),
        source_col,
        order_by,
        {"_previous": LagLead(current_schema)},
    )
    column_pairs = F.map_zip_with(
        _index_columns_by_name(previous_schema),
        _index_columns_by_name(current_schema),
        lambda _, old, new: F.struct(old.alias("old"), new.alias("new")),
    )
    diff_df = lagged_df.filter(previous_schema != current_schema).select(
        *key_cols, F.explode(column_pairs).alias("column_name", "_entries")
    )

    old = F.col("_entries.old")
    new = F.col("_entries.new")
    change_kind = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "dropped")
        .when(~old["type_code"].eqNullSafe(new["type_code"]), "retyped")
    )
    return diff_df.filter(change_kind.isNotNull()).select(
        *key_cols,
        "column_name",
        change_kind.alias("change_kind"),
        old["type_code"].alias("old_type_code"),
        new["type_code"].alias("new_type_code"),
    )


def json_schema_drift(
    messages_df: DataFrame, sender_col: str, json_col: str, sent_at_col: str
) -> DataFrame:
    """Return the message count and time range for each sender, top-level JSON key and value type.

    The output has the sender, ``field_name``, ``kind``, ``message_count``, ``first_seen``, ``last_seen`` and
    ``sender_messages``, the total number of JSON objects from that sender.
    """
    members_df = explode_json_members(
        messages_df.select(columns([sender_col, json_col, sent_at_col])), json_col
    )
    # Each object yields exactly one first-member row (a placeholder if empty). Counting those avoids a second parse.
    is_first_member = F.coalesce("member_no", F.lit(0)) == 0
    field_stats_df = materialize(
        members_df.groupBy(
            column(sender_col), F.col("key").alias("field_name"), "kind"
        ).agg(
            F.count("*").alias("message_count"),
            F.min(column(sent_at_col)).alias("first_seen"),
            F.max(column(sent_at_col)).alias("last_seen"),
            F.count_if(is_first_member).alias("objects"),
        )
    )
    totals_df = field_stats_df.groupBy(column(sender_col)).agg(
        F.sum("objects").alias("sender_messages")
    )
    return enrich(
        field_stats_df.filter(F.col("field_name").isNotNull()).drop("objects"),
        {sender_col: totals_df},
        "field_name",
    )
