"""Convert DataFrames to and from JSON strings, with an explicit schema, an inferred schema or no schema.

Parsing is strict: a string must be exactly one JSON value, with no single quotes, trailing commas or NaN. Keys are
case-sensitive and duplicates keep the last value, which requires :func:`sqlferry.session.allow_repeated_json_keys`.
Typical documents are parsed in the JVM; see :mod:`~sqlferry.functions.json_outliers` for the fallback.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from sqlferry.errors import FerryError, SchemaMismatchError
from sqlferry.functions import json_outliers, json_values
from sqlferry.functions.json_text import has_non_finite, to_json_text
from sqlferry.functions.names import column, columns, sanitize_column_names
from sqlferry.operators.frames import with_column_evaluated_once, fail_where
from sqlferry.session import REPEATED_JSON_KEYS

log = logging.getLogger(__name__)

OK = "ok"
NOT_OBJECT = "not_object"
MALFORMED = "malformed"

JSON_KEY = "json_key"
"""Metadata key that stores a field's original JSON key, for when it differs from the field name."""

MAX_DETECTED_PATHS = 10_000
MAX_COLUMN_DEPTH = 15
LEVELS_IN_JVM = 6

_VALUE = "_value"
_IS_VALID = "_is_valid"
_PATH = "_path"
_OUTLIER = "_outlier"
# After escaping, "~" is always followed by 0 or 1, so these wildcard tokens cannot collide with a real key.
_ANY_ELEMENT, _ANY_KEY = "~2", "~3"


def encode_json(rows: DataFrame, strict: bool = False) -> DataFrame:
    """Serialize each row as a JSON object in a new ``json_text`` column; see :mod:`~sqlferry.functions.json_text`.

    The column is null for rows containing NaN or infinity at any depth. With ``strict``, such rows fail the job.
    """
    row_struct = F.struct(*columns(rows.columns))
    contains_non_finite = has_non_finite(row_struct, rows.schema)
    if strict:
        rows = fail_where(
            rows, contains_non_finite, F.lit("JSON cannot hold NaN or an infinity")
        )
    return rows.withColumn(
        "json_text", F.when(~contains_non_finite, to_json_text(row_struct, rows.schema))
    )


def _parse_json(rows: DataFrame, text: str, target_type: str) -> DataFrame:
    """Add ``_is_valid`` and ``_value``: the parsed JSON, or null if it is malformed or not of ``target_type``.

    Spark's parser ignores trailing content after the first value. To detect it, the input is wrapped in an array
    with its own hash as a sentinel, and is valid only if that sentinel directly follows the first value.
    """
    if rows.sparkSession.conf.get(REPEATED_JSON_KEYS).lower() != "true":
        raise FerryError(
            f"Set {REPEATED_JSON_KEYS} to true, or valid texts with a repeated key count as malformed"
        )
    sentinel = F.xxhash64(column(text))
    wrapped_json = F.try_parse_json(
        F.concat(F.lit("["), column(text), F.lit(","), sentinel, F.lit("]"))
    )
    is_valid = F.try_variant_get(_VALUE, "$[1]", "bigint").eqNullSafe(sentinel)
    validated_df = with_column_evaluated_once(rows, _VALUE, wrapped_json).withColumn(
        _IS_VALID, is_valid
    )
    return with_column_evaluated_once(
        validated_df,
        _VALUE,
        F.when(F.col(_IS_VALID), F.try_variant_get(_VALUE, "$[0]", target_type)),
    )


def _may_exceed_limits(text: str) -> Column:
    return ~F.col(_IS_VALID) & (
        F.octet_length(column(text)) >= json_outliers.MIN_OUTLIER_LENGTH
    )


def _parse_json_objects(rows: DataFrame, text: str) -> DataFrame:
    """Parse objects with :func:`_parse_json`, using the fallback parser for long documents that Spark rejects."""
    outlier = F.col(_OUTLIER)
    parsed_df = _parse_json(rows, text, json_values.MEMBERS_TYPE)
    parsed_df = parsed_df.withColumn(
        _OUTLIER, json_outliers.members(F.when(_may_exceed_limits(text), column(text)))
    )
    members = F.coalesce(
        _VALUE,
        F.transform_values(outlier["members"], lambda _, value: F.parse_json(value)),
    )
    merged_df = with_column_evaluated_once(parsed_df, _VALUE, members)
    return merged_df.withColumn(_IS_VALID, F.col(_IS_VALID) | outlier.isNotNull()).drop(
        _OUTLIER
    )


def decode_json(
    rows: DataFrame,
    text: str,
    schema: StructType | str,
    strict: bool = False,
    keep_as_text: bool = False,
) -> DataFrame:
    """Parse a JSON column, adding ``status`` (``ok``, ``not_object`` or ``malformed``) and a ``decoded`` struct.

    A missing value or type mismatch sets only the affected field to null; see
    :func:`~sqlferry.functions.json_values.cast_variant`. With ``strict``, any status other than ``ok`` fails the job.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    parsed_df = _parse_json_objects(rows, text)
    members = F.col(_VALUE)
    status = (
        F.when(members.isNotNull(), OK)
        .when(F.col(_IS_VALID), NOT_OBJECT)
        .otherwise(MALFORMED)
    )
    if strict:
        parsed_df = fail_where(
            parsed_df,
            members.isNull(),
            F.concat(F.lit(f"A value of {text} is "), status),
        )
    fields = [
        json_values.cast_variant(
            members[field.metadata.get(JSON_KEY, field.name)],
            field.dataType,
            keep_as_text,
        ).alias(field.name, metadata=field.metadata)
        for field in schema
    ]
    return parsed_df.withColumns({"status": status, "decoded": F.struct(*fields)}).drop(
        _VALUE, _IS_VALID
    )


def explode_json_members(rows: DataFrame, text: str) -> DataFrame:
    """Explode each JSON object into one row per key, with the other columns, ``member_no``, ``key`` and ``kind``.

    An empty object produces one row in which all three new columns are null.
    """
    passthrough_cols = columns([name for name in rows.columns if name != text])
    return (
        _parse_json_objects(rows, text)
        .filter(F.col(_VALUE).isNotNull())
        .select(
            *passthrough_cols,
            F.posexplode_outer(_VALUE).alias("member_no", "key", "kind"),
        )
        .withColumn("kind", json_values.get_json_type(F.col("kind")))
    )


def _explode_levels(
    nodes_df: DataFrame, levels: int, element_token: Column
) -> DataFrame:
    """Explode objects and arrays into their children, up to ``levels`` deep. Leaves are unchanged."""
    token = F.coalesce(
        json_values.escape_pointer_token(F.col("_key")),
        F.when(F.col("_position").isNotNull(), element_token),
    )
    child_exprs = {
        _PATH: F.concat_ws("/", _PATH, token),
        _VALUE: F.coalesce("_part", _VALUE),
    }
    output_cols = [
        child_exprs[name].alias(name) if name in child_exprs else column(name)
        for name in nodes_df.columns
    ]
    for _ in range(levels):
        children_df = nodes_df.sparkSession.tvf.variant_explode_outer(
            F.col(_VALUE).outer()
        ).toDF("_position", "_key", "_part")
        nodes_df = nodes_df.lateralJoin(children_df).select(output_cols)
    return nodes_df


def _exceeds_depth(text: Column, max_depth: int) -> Column:
    """Check whether valid JSON nests deeper than ``max_depth`` by repeatedly removing the innermost bracket pairs."""
    brackets = F.translate(
        F.regexp_replace(text, r'"(?:[^"\\]++|\\.)*+"|[^"\[\]{}]++', ""), "{}", "[]"
    )
    for _ in range(max_depth):
        brackets = F.replace(brackets, F.lit("[]"))
    return (F.regexp_count(text, F.lit(r"[\[{]")) > max_depth) & (brackets != "")


def _extract_leaves(
    rows: DataFrame, text: str, element_token: str | None = None
) -> DataFrame:
    """Return one row per leaf with ``_path`` and ``_value``, in one pass. The fallback pre-flattens outliers."""
    is_outlier = _may_exceed_limits(text) | (
        F.col(_IS_VALID) & _exceeds_depth(column(text), LEVELS_IN_JVM)
    )
    outlier = F.col(_OUTLIER)
    roots_df = (
        _parse_json(rows, text, "variant")
        .withColumn(
            _OUTLIER,
            json_outliers.extract_leaves(
                F.when(is_outlier, column(text)), element_token
            ),
        )
        .withColumn(_OUTLIER, F.explode_outer(outlier))
        .filter(F.col(_IS_VALID) | outlier.isNotNull())
        .withColumn(_PATH, F.coalesce(outlier["path"], F.lit("")))
        .withColumn(_VALUE, F.coalesce(F.parse_json(outlier["leaf"]), _VALUE))
        .drop(text, _IS_VALID, _OUTLIER)
    )
    return _explode_levels(
        roots_df,
        LEVELS_IN_JVM,
        F.lit(element_token) if element_token else F.col("_position").cast("string"),
    )


def explode_json_leaves(rows: DataFrame, text: str) -> DataFrame:
    """Flatten JSON to one row per leaf: the other columns, ``path``, ``kind``, ``text_value`` and ``number_value``.

    ``path`` is a JSON Pointer. Empty objects and arrays count as leaves; malformed documents are skipped. Runs in one
    pass without a shuffle, regardless of nesting depth.
    """
    value, json_type = F.col(_VALUE), F.col("kind")
    return (
        _extract_leaves(rows, text)
        .withColumnRenamed(_PATH, "path")
        .withColumn("kind", json_values.get_json_type(value))
        .withColumn(
            "text_value",
            F.when(json_type.isin("string", "boolean"), value.try_cast("string")),
        )
        .withColumn(
            "number_value", F.when(json_type == "number", value.try_cast("double"))
        )
        .drop(_VALUE)
    )


def detect_json_schema(
    rows: DataFrame,
    text: str,
    map_paths: Sequence[str] = (),
    max_paths: int = MAX_DETECTED_PATHS,
    max_depth: int = MAX_COLUMN_DEPTH,
) -> StructType:
    """Infer a schema covering every JSON object in a column, for use with ``decode_json(..., keep_as_text=True)``.

    Each field is inferred independently: boolean, bigint, double, struct or array if all its values fit, otherwise
    string. Objects at the JSON Pointers in ``map_paths``, where ``*`` matches any index, become maps, as do objects
    whose keys are not valid column names. More than ``max_paths`` other paths raises ``SchemaMismatchError``.

    Data stores limit column nesting, so values deeper than ``max_depth`` stay JSON strings and a warning is logged.
    """
    leaves_df = _extract_leaves(
        rows.select(column(text)).filter(column(text).rlike(r"\A\s*\{")),
        text,
        _ANY_ELEMENT,
    )
    path = F.col(_PATH)
    for pointer in map_paths:
        prefix = (
            "/".join(
                _ANY_ELEMENT if token == "*" else token for token in pointer.split("/")
            )
            + "/"
        )
        path = F.when(F.col(_PATH).startswith(prefix), prefix + _ANY_KEY).otherwise(
            path
        )
    json_type = F.when(json_values.is_integer(F.col(_VALUE)), "integer").otherwise(
        json_values.get_json_type(F.col(_VALUE))
    )
    path_types_df = leaves_df.select(
        path.alias(_PATH), json_type.alias("kind")
    ).distinct()
    paths = path_types_df.groupBy(_PATH).agg(F.collect_list("kind")).take(max_paths + 1)
    if len(paths) > max_paths:
        raise SchemaMismatchError(
            f"{text} has over {max_paths} distinct paths; name its map-like objects in map_paths, or use json_leaves"
        )

    root = _SchemaNode()
    for pointer, json_types in paths:
        tokens = pointer.split("/")[1:]
        root.add(
            tokens[:max_depth], ["string"] if len(tokens) > max_depth else json_types
        )
    if any(pointer.count("/") > max_depth for pointer, _ in paths):
        log.warning(
            "%s nests deeper than %d levels; what lies below is kept as JSON text",
            text,
            max_depth,
        )
    schema = StructType()
    for key, name in sorted(sanitize_column_names(root.members).items()):
        schema.add(
            name,
            root.members[key].data_type(),
            metadata={JSON_KEY: key, "comment": key},
        )
    return schema


class _SchemaNode:
    """Schema inference node holding the JSON types observed at one path and its child nodes."""

    def __init__(self) -> None:
        self.kinds: set[str] = set()
        self.members: dict[str, _SchemaNode] = defaultdict(_SchemaNode)
        self.element: _SchemaNode | None = None

    def add(self, tokens: list[str], json_types: list[str]) -> None:
        if not tokens:
            self.kinds |= set(json_types) - {"null"}
        elif tokens[0] == _ANY_ELEMENT:
            self.kinds.add("array")
            self.element = self.element or _SchemaNode()
            self.element.add(tokens[1:], json_types)
        else:
            self.kinds.add("object")
            self.members[tokens[0].replace("~1", "/").replace("~0", "~")].add(
                tokens[1:], json_types
            )

    def data_type(self) -> DataType:
        if self.kinds == {"boolean"}:
            return BooleanType()
        if self.kinds == {"integer"}:
            return LongType()
        if self.kinds in ({"number"}, {"integer", "number"}):
            return DoubleType()
        if self.kinds == {"array"}:
            return ArrayType((self.element or _SchemaNode()).data_type())
        if self.kinds != {"object"}:
            return StringType()
        if self.members and all(
            key == name for key, name in sanitize_column_names(self.members).items()
        ):
            return StructType(
                [
                    StructField(key, child.data_type())
                    for key, child in sorted(self.members.items())
                ]
            )
        return MapType(StringType(), StringType())
