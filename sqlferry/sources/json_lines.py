"""Reader for directories of JSON Lines files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from sqlferry.functions.json_text import from_json_text
from sqlferry.operators.frames import with_column_evaluated_once, fail_where
from sqlferry.schema import DeclaredSchema, spark_schema

_LINE_HASH = "_line_hash"


def read_json_lines(
    spark: SparkSession, path: str, schema: DeclaredSchema | StructType
) -> DataFrame:
    """Read the JSON Lines files at ``path`` using ``schema``. See :func:`parse_json_lines`."""
    return parse_json_lines(spark.read.text(path), schema)


def parse_json_lines(
    lines_df: DataFrame, schema: DeclaredSchema | StructType
) -> DataFrame:
    """Parse each line in the ``value`` column of a batch or streaming DataFrame into a typed row.

    Blank lines are skipped; any other line that is not exactly one JSON object fails the job.

    Spark's built-in JSON reader ignores anything after the first object on a line, so a missing newline between
    two records would silently drop the second. To detect this, each line is wrapped in an array with a sentinel
    object holding the line's hash. The sentinel must be parsed immediately after the first object.
    """
    line_hash = F.xxhash64("value")
    element_type = StructType(
        [*spark_schema(schema), StructField(_LINE_HASH, LongType())]
    )
    wrapped_json = F.concat(
        F.lit("["), "value", F.lit(f',{{"{_LINE_HASH}":'), line_hash, F.lit("}]")
    )
    non_blank_df = lines_df.filter(F.col("value").rlike(r"\S"))
    parsed_df = with_column_evaluated_once(
        non_blank_df, "parsed", from_json_text(wrapped_json, ArrayType(element_type))
    )
    record = F.get("parsed", 0)
    sentinel = F.get("parsed", 1)
    is_valid = record.isNotNull() & sentinel[_LINE_HASH].eqNullSafe(line_hash)
    validated_df = fail_where(
        parsed_df, ~is_valid, F.concat(F.lit("Malformed JSON line: "), "value")
    )
    return validated_df.select(record.alias("row")).select("row.*").drop(_LINE_HASH)
