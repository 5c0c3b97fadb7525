"""Fallback parsing for rare JSON documents that exceed Spark's parser limits or are deeply nested.

Spark limits numbers to 1000 digits, keys to 50,000 characters and nesting to 1000 levels. These Arrow UDFs use a
non-recursive Python parser to split such documents into fragments that Spark can parse. Pass null in place of
ordinary documents so that they never leave the JVM.
"""

from __future__ import annotations

import hashlib
import json
import math
import re
import sys
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_OUTLIER_LENGTH = 1000
"""JSON strings shorter than this cannot reach any of Spark's parser limits."""

_MAX_LEVELS = 200
_MAX_KEY_LENGTH = 25_000
_MAX_INTEGER_LENGTH = 900
_WHITESPACE_PATTERN = re.compile(r"[ \t\r\n]*")
_MALFORMED = ...


def members(text: Column) -> Column:
    """Return a struct whose ``members`` field maps an object's keys to JSON strings, or null for malformed JSON.

    Within the values, oversized numbers are rounded to the nearest double, containers nested beyond 200 levels are
    encoded as JSON strings, and keys longer than 25,000 characters are replaced with their SHA-256 hash.
    """

    def convert(value: Any) -> dict:
        is_object = isinstance(value, dict)
        return {
            "members": (
                {
                    _replace_lone_surrogates(k): _serialize_json(v, _MAX_LEVELS)
                    for k, v in value.items()
                }
                if is_object
                else None
            )
        }

    return _make_json_udf(convert, "struct<members: map<string, string>>")(text)


def extract_leaves(text: Column, index_placeholder: str | None = None) -> Column:
    """Return each leaf's JSON Pointer and JSON text, or null if malformed. ``index_placeholder`` replaces indexes."""

    def convert(value: Any) -> list:
        return [
            (_replace_lone_surrogates(path), _serialize_json(leaf))
            for path, leaf in _iter_leaves(value, index_placeholder)
        ]

    return _make_json_udf(convert, "array<struct<path: string, leaf: string>>")(text)


def _make_json_udf(
    convert: Callable[[Any], Any], ddl: str
) -> Callable[[Column], Column]:
    data_type = DataType.fromDDL(ddl)
    arrow_type = to_arrow_type(data_type)

    def parse_batch(batch: pa.Array) -> pa.Array:
        encoded = batch.dictionary_encode()
        values = map(parse, encoded.dictionary.to_pylist())
        return pa.array(
            [None if v is _MALFORMED else convert(v) for v in values], arrow_type
        ).take(encoded.indices)

    return F.arrow_udf(parse_batch, data_type).asNondeterministic()


def parse(text: str) -> Any:
    """Strictly parse ``text`` as a single JSON value of any depth. Return the ``...`` sentinel if it is malformed."""
    decode_scalar = json.JSONDecoder(
        parse_int=_parse_integer, parse_constant=int
    ).raw_decode
    stack, pos = [[]], _skip_whitespace(text, 0)
    try:
        while True:
            parent = stack[-1]
            if isinstance(parent, dict):
                key, pos = decode_scalar(text, _expect(text, pos, '"'))
                pos = _skip_whitespace(
                    text, _expect(text, _skip_whitespace(text, pos), ":") + 1
                )
            opens_container = text[pos] in "[{"
            value, pos = (
                ([] if text[pos] == "[" else {}, pos + 1)
                if opens_container
                else decode_scalar(text, pos)
            )
            if isinstance(parent, dict):
                parent[key] = value
            else:
                parent.append(value)
            if opens_container:
                stack.append(value)
            pos = _skip_whitespace(text, pos)
            while len(stack) > 1 and text[pos] == (
                "}" if isinstance(stack[-1], dict) else "]"
            ):
                stack.pop()
                opens_container, pos = False, _skip_whitespace(text, pos + 1)
            if len(stack) == 1:
                return stack[0][0] if pos == len(text) else _MALFORMED
            pos = (
                pos
                if opens_container
                else _skip_whitespace(text, _expect(text, pos, ",") + 1)
            )
    except (ValueError, IndexError):
        return _MALFORMED


def _skip_whitespace(text: str, pos: int) -> int:
    return _WHITESPACE_PATTERN.match(text, pos).end()


def _expect(text: str, pos: int, char: str) -> int:
    return text.index(char, pos, pos + 1)


def _parse_integer(digits: str) -> int | float:
    return int(digits) if len(digits) <= _MAX_INTEGER_LENGTH else float(digits)


def _replace_lone_surrogates(text: str) -> str:
    """Replace unpaired surrogates with question marks, matching Spark's behavior."""
    return text.encode(errors="replace").decode()


def _iter_leaves(
    value: Any, index_placeholder: str | None
) -> Iterator[tuple[str, Any]]:
    stack = [("", value)]
    while stack:
        path, value = stack.pop()
        if value and isinstance(value, dict):
            stack += [
                (f"{path}/{key.replace('~', '~0').replace('/', '~1')}", child)
                for key, child in value.items()
            ]
        elif value and isinstance(value, list):
            stack += [
                (f"{path}/{index_placeholder or index}", child)
                for index, child in enumerate(value)
            ]
        else:
            yield path, value


def _serialize_json(value: Any, remaining_depth: float = math.inf) -> str:
    """Serialize ``value`` to JSON iteratively. The stack holds both pending values and serialized fragments."""
    fragments, stack = [], [(value, remaining_depth)]
    while stack:
        value, remaining_depth = stack.pop()
        if remaining_depth is None:
            fragments.append(value)
        elif not isinstance(value, (dict, list)):
            text = json.dumps(value)
            fragments.append(
                text.replace("Infinity", "1e999") if isinstance(value, float) else text
            )
        elif remaining_depth == 0:
            fragments.append(json.dumps(_serialize_json(value)))
        else:
            is_object = isinstance(value, dict)
            fragments.append("{" if is_object else "[")
            stack.append(("}" if is_object else "]", None))
            for index, entry in reversed(list(enumerate(value))):
                key_prefix = (
                    f"{json.dumps(_hash_long_key(entry))}:" if is_object else ""
                )
                stack += [
                    (value[entry] if is_object else entry, remaining_depth - 1),
                    ("," * bool(index) + key_prefix, None),
                ]
    return "".join(fragments)


def _hash_long_key(key: str) -> str:
    return (
        key
        if len(key) <= _MAX_KEY_LENGTH
        else hashlib.sha256(_replace_lone_surrogates(key).encode()).hexdigest()
    )
