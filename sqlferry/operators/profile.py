"""Profile a table before migration to choose a partition column, size target columns and detect key collisions."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from sqlferry.functions import text_cells
from sqlferry.functions.logic import first_matching_label
from sqlferry.functions.names import column, columns
from sqlferry.operators.joins import enrich

# The predicate a string must satisfy for each detectable type, in order of precedence.
_TYPE_CHECKS: Mapping[str, Callable[[Column], Column]] = {
    "INTEGER": lambda text: text_cells.to_integer(text).isNotNull(),
    "FLOAT": text_cells.is_number,
    "BOOLEAN": lambda text: text.isin(
        *text_cells.TRUE_VALUES, *text_cells.FALSE_VALUES
    ),
    "DATE": lambda text: text_cells.to_date(text).isNotNull(),
    "TIME": text_cells.is_time,
    "DATETIME": lambda text: text_cells.to_datetime(text).isNotNull(),
}

# Strings that represent a missing value in source files.
_NULL_MARKERS = ("", "None")


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the top-level string columns."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def aggregate_per_column(
    df: DataFrame,
    column_names: Sequence[str],
    build_metrics: Callable[[str], Mapping[str, Column]],
) -> DataFrame:
    """Return one row per column, with ``column_name`` and the aggregates from ``build_metrics``, in a single scan.

    An empty table still produces one row per column.
    """
    metric_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            *[expr.alias(metric) for metric, expr in build_metrics(name).items()],
        )
        for name in column_names
    ]
    if not metric_structs:
        raise ValueError(f"None of the columns {df.columns} can be measured")
    return df.agg(F.array(*metric_structs).alias("measured")).select(
        F.inline("measured")
    )


def _fill_missing_column_counts(
    metrics_df: DataFrame, column_names: Sequence[str]
) -> DataFrame:
    """Replace ``column_no`` with ``column_name`` and fill in zero counts for columns that had no values."""
    metric_names = [name for name in metrics_df.columns if name != "column_no"]
    indices_df = metrics_df.sparkSession.range(
        len(column_names), numPartitions=1
    ).selectExpr("int(id) AS column_no")
    grouped = metrics_df.unionByName(indices_df, allowMissingColumns=True).groupBy(
        "column_no"
    )
    return grouped.agg(
        *[F.coalesce(F.max(metric), F.lit(0)).alias(metric) for metric in metric_names]
    ).select(
        F.lit(list(column_names))[F.col("column_no")].alias("column_name"),
        *metric_names,
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact ``row_count``, ``null_count``, ``distinct_count``, ``top_count`` and ``is_key`` per column.

    ``top_count`` is the number of rows with the most frequent value. A single scan unpivots the table, with one
    value column per data type to avoid casts. Frequent values are partially aggregated before the shuffle.
    """
    data_types = list(dict.fromkeys(field.dataType for field in df.schema))
    value_cols = [f"slot_{index}" for index in range(len(data_types))]
    null_fields = [
        F.lit(None).cast(data_type).alias(name)
        for data_type, name in zip(data_types, value_cols, strict=True)
    ]
    cell_structs = []
    for index, field in enumerate(df.schema):
        type_index = data_types.index(field.dataType)
        cell_fields = [
            *null_fields[:type_index],
            column(field.name).alias(value_cols[type_index]),
            *null_fields[type_index + 1 :],
        ]
        cell_structs.append(F.struct(F.lit(index).alias("column_no"), *cell_fields))
    value_counts_df = (
        df.select(F.inline(F.array(*cell_structs)))
        .groupBy("column_no", *value_cols)
        .count()
    )

    has_value = F.coalesce(
        *[F.when(F.col(name).isNotNull(), True) for name in value_cols]
    )
    count = F.col("count")
    metrics_df = value_counts_df.groupBy("column_no").agg(
        F.sum(count).alias("row_count"),
        F.sum(F.when(has_value.isNull(), count)).alias("null_count"),
        F.count(has_value).alias("distinct_count"),
        F.max(F.when(has_value, count)).alias("top_count"),
    )
    return _fill_missing_column_counts(metrics_df, df.columns).withColumn(
        "is_key", F.expr("distinct_count = row_count")
    )


def profile_text_columns(df: DataFrame) -> DataFrame:
    """For each string column, compute maximum lengths and count values with non-ASCII or four-byte characters.

    The output has ``filled_rows``, ``max_chars`` (code points), ``max_bytes`` and ``total_bytes`` (UTF-8),
    ``non_ascii_rows`` and ``four_byte_rows``.
    """

    def build_metrics(name: str) -> dict[str, Column]:
        text = column(name)
        char_length = F.length(text)
        byte_length = F.octet_length(text)
        length_metrics = {
            "max_chars": F.max(char_length),
            "max_bytes": F.max(byte_length),
            "total_bytes": F.sum(byte_length),
        }
        return {
            "filled_rows": F.count(text),
            **{
                metric: F.coalesce(expr, F.lit(0)).cast("bigint")
                for metric, expr in length_metrics.items()
            },
            "non_ascii_rows": F.count_if(byte_length > char_length),
            "four_byte_rows": F.count_if(
                (byte_length > char_length) & text.rlike(r"[\x{10000}-\x{10FFFF}]")
            ),
        }

    return aggregate_per_column(df, text_columns(df), build_metrics)


def detect_text_types(df: DataFrame, min_percent: int = 90) -> DataFrame:
    """Infer each string column's type: the first that matches at least ``min_percent`` of its values, else STRING.

    Values are trimmed; nulls, empty strings and the string ``None`` are ignored. The output has ``value_count``,
    ``detected_type`` and ``misfit_count``.
    """
    column_names = text_columns(df)
    text = F.col("text")
    unpivoted_df = df.select(
        F.posexplode(F.array(*map(F.trim, columns(column_names)))).alias(
            "column_no", "text"
        )
    )
    metrics_df = (
        unpivoted_df.filter(~text.isin(*_NULL_MARKERS))
        .groupBy("column_no")
        .agg(
            F.count("*").alias("value_count"),
            *[
                F.count_if(predicate(text)).alias(name)
                for name, predicate in _TYPE_CHECKS.items()
            ],
        )
    )
    value_count = F.col("value_count")
    threshold_checks = [
        (name, (value_count > 0) & (100 * F.col(name) >= min_percent * value_count))
        for name in _TYPE_CHECKS
    ]
    match_count = F.coalesce(
        *[
            F.when(meets_threshold, F.col(name))
            for name, meets_threshold in threshold_checks
        ],
        value_count,
    )
    return _fill_missing_column_counts(metrics_df, column_names).select(
        "column_name",
        value_count,
        F.coalesce(first_matching_label(threshold_checks), F.lit("STRING")).alias(
            "detected_type"
        ),
        (value_count - match_count).alias("misfit_count"),
    )


def find_key_collisions(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Return the rows whose ``text_col`` would collide in a unique index that ignores case and trailing spaces.

    The output has both input columns, ``folded_<text_col>``, ``group_size``, ``spellings`` and ``first_<id_col>``.
    """
    normalized_col = f"folded_{text_col}"
    first_id_col = f"first_{id_col}"
    # With an explicit collation, lower() follows Unicode's default rules regardless of the system locale.
    normalized_text = F.collate(
        F.lower(F.collate(F.rtrim(column(text_col)), "UTF8_LCASE")), "UTF8_BINARY"
    )
    normalized_df = df.filter(column(text_col).isNotNull()).select(
        *columns([id_col, text_col]), normalized_text.alias(normalized_col)
    )
    collisions_df = (
        normalized_df.groupBy(column(normalized_col))
        .agg(
            F.count("*").alias("group_size"),
            F.count_distinct(column(text_col)).alias("spellings"),
            F.min(column(id_col)).alias(first_id_col),
        )
        .filter(F.col("group_size") > 1)
    )
    return enrich(normalized_df, {normalized_col: collisions_df}).filter(
        F.col("group_size").isNotNull()
    )
