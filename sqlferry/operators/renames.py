"""Detect renamed source columns from their values, so each keeps mapping to the same target column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sqlferry.functions.names import Names, as_list, column, columns
from sqlferry.operators.changes import get_latest_per_key
from sqlferry.operators.joins import enrich
from sqlferry.operators.ordering import LagLead, with_group_windows
from sqlferry.operators.records import OK, explode_batch_records
from sqlferry.runtime import materialize

_FEATURE_KINDS = ("value", "shape", "character")


def match_renamed_columns(
    batches_df: DataFrame,
    source_col: str,
    order_by: Names,
    min_similarity: float = 0.5,
    max_cooccurrence: float = 0.25,
) -> DataFrame:
    """Match each source's renamed columns to their previous names.

    An old column is a candidate if it was in the batch just before the new column first appeared, and occurs in at
    most a ``max_cooccurrence`` fraction of the new column's batches. Their ``similarity``, from 0 to 1, is the mean
    overlap of three distributions: whole values, value patterns and characters. Patterns and characters allow
    matching columns whose values never repeat, such as timestamps. Only mutual best matches are reported.

    ``order_by`` must uniquely identify a batch within its source and start with the fetch time. The output has
    ``source_col``, ``old_column``, ``new_column``, ``renamed_at`` and ``similarity``.
    """
    position = F.struct(*columns(order_by)).alias("position")
    batches_df = batches_df.select(
        position, column(source_col).alias("source"), "cursor_columns", "records"
    )
    candidates_df = materialize(_find_rename_candidates(batches_df, max_cooccurrence))
    candidate_columns_df = candidates_df.select(
        "source",
        F.explode(F.array_append("candidates", F.col("new_column"))).alias("name"),
    )
    frequencies_df = _feature_frequencies(
        batches_df,
        candidate_columns_df.groupBy("source").agg(
            F.collect_set("name").alias("involved")
        ),
    )

    def prefix_frequency_columns(prefix: str) -> DataFrame:
        return frequencies_df.withColumnsRenamed(
            {"name": f"{prefix}_column", "share": f"{prefix}_share"}
        )

    join_key = F.struct("source", "new_column").alias("arrival")
    renamed_at = F.col("position")[as_list(order_by)[0]].alias("renamed_at")
    candidate_lookup = {
        "arrival": candidates_df.select(join_key, renamed_at, "candidates")
    }
    scored_df = materialize(
        enrich(
            prefix_frequency_columns("new").select("*", join_key),
            candidate_lookup,
            spread_by="feature",
        )
        .withColumn("old_column", F.explode("candidates"))
        .join(
            prefix_frequency_columns("old"), ["source", "old_column", "view", "feature"]
        )
        .groupBy("source", "old_column", "new_column", "renamed_at")
        .agg(
            F.round(
                F.sum(F.least("old_share", "new_share")) / len(_FEATURE_KINDS), 6
            ).alias("similarity")
        )
        .filter(F.col("similarity") >= min_similarity)
    )
    best_old_match_df = get_latest_per_key(
        scored_df, ["source", "new_column"], ["similarity", "old_column"]
    )
    best_new_match_df = get_latest_per_key(
        scored_df, ["source", "old_column"], ["similarity", "new_column"]
    )
    return best_old_match_df.intersect(best_new_match_df).withColumnRenamed(
        "source", source_col
    )


def _find_rename_candidates(
    batches_df: DataFrame, max_cooccurrence: float
) -> DataFrame:
    """Return one row per source and ``new_column`` that may have replaced other columns, listed in ``candidates``."""
    batch_columns_df = batches_df.select(
        "source",
        "position",
        F.array_distinct(F.array_compact("cursor_columns.name")).alias("now"),
    )
    lagged_df = with_group_windows(
        batch_columns_df, "source", "position", {"before": LagLead(F.col("now"))}
    )
    added_columns = F.coalesce(F.array_except("now", "before"), "now")
    first_seen_df = (
        lagged_df.select(
            "source",
            F.explode(added_columns).alias("new_column"),
            F.struct("position", "before").alias("first"),
        )
        .groupBy("source", "new_column")
        .agg(F.min("first").alias("first"))
    )
    # A source has few distinct schemas, regardless of the number of batches.
    schema_counts_df = batch_columns_df.groupBy(
        "source", F.array_sort("now").alias("now")
    ).count()
    cooccurrence = F.sum(
        F.when(F.array_contains("now", F.col("old_column")), F.col("count")).otherwise(
            0
        )
    ) / F.sum("count")
    return (
        schema_counts_df.withColumn("new_column", F.explode("now"))
        .join(first_seen_df, ["source", "new_column"])
        .select("*", "first.position", F.explode("first.before").alias("old_column"))
        .groupBy("source", "new_column", "position", "old_column")
        .agg(cooccurrence.alias("shared"))
        .filter(F.col("shared") <= max_cooccurrence)
        .groupBy("source", "new_column", "position")
        .agg(F.collect_list("old_column").alias("candidates"))
    )


def _value_pattern(value: Column) -> Column:
    """Reduce a value to its character-class pattern, e.g. ``Gold-2024`` becomes ``Aa-9999``."""
    return F.regexp_replace(
        F.regexp_replace(F.regexp_replace(value, r"\p{Ll}+", "a"), r"\p{Lu}+", "A"),
        r"\d",
        "9",
    )


def _feature_frequencies(
    batches_df: DataFrame, candidate_columns_df: DataFrame
) -> DataFrame:
    """Compute the relative frequency of each feature, per candidate column and feature kind."""
    records_df = explode_batch_records(
        enrich(batches_df, {"source": candidate_columns_df}).filter(
            F.col("involved").isNotNull()
        )
    )
    name_value_pairs = F.arrays_zip(
        F.col("cursor_columns.name").alias("name"), F.col("record").alias("value")
    )
    value = F.col("value")
    value_counts_df = (
        records_df.filter(F.col("status") == OK)
        .select("source", "involved", F.inline(name_value_pairs))
        .filter(F.array_contains("involved", F.col("name")) & value.isNotNull())
        .groupBy("source", "name", "value")
        .count()
    )
    features_by_kind = F.array(
        F.array(value),
        F.array(_value_pattern(value)),
        F.array_distinct(F.split(value, "")),
    )
    feature_counts_df = materialize(
        value_counts_df.select(
            "source",
            "name",
            "count",
            F.posexplode(features_by_kind).alias("view", "features"),
        )
        .select(
            F.struct("source", "name", "view").alias("profile"),
            F.explode("features").alias("feature"),
            "count",
        )
        .groupBy("profile", "feature")
        .agg(F.sum("count").alias("count"))
    )
    totals_df = feature_counts_df.groupBy("profile").agg(F.sum("count").alias("total"))
    enriched_df = enrich(feature_counts_df, {"profile": totals_df}, spread_by="feature")
    return enriched_df.select(
        "profile.*", "feature", (F.col("count") / F.col("total")).alias("share")
    )


def undo_renames(
    batches_df: DataFrame, renames_df: DataFrame, source_col: str
) -> DataFrame:
    """Restore each renamed column's original name, unless the batch already has a column with that name."""
    entries = F.collect_list(F.struct("new_column", "old_column"))
    old_names_df = renames_df.groupBy(column(source_col)).agg(
        F.map_from_entries(entries).alias("_old_names")
    )

    def get_previous_name(name: Column, _: Column) -> Column:
        return F.coalesce(F.try_element_at("_old_names", name), name)

    def restore_original_name(cursor_column: Column) -> Column:
        original_name = F.aggregate(
            F.map_keys("_old_names"), cursor_column["name"], get_previous_name
        )
        is_name_available = ~F.array_contains(
            F.array_compact("cursor_columns.name"), original_name
        )
        return cursor_column.withField(
            "name",
            F.when(is_name_available, original_name).otherwise(cursor_column["name"]),
        )

    restored_df = enrich(batches_df, {source_col: old_names_df}).withColumn(
        "cursor_columns", F.transform("cursor_columns", restore_original_name)
    )
    return restored_df.drop("_old_names")
