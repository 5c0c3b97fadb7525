"""Tests for JSON string columns and JSON Lines files. The malformed inputs are synthetic."""

import json
from decimal import Decimal
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException, SparkRuntimeException
from pyspark.sql import functions as F

from sqlferry.errors import FerryError, SchemaMismatchError
from sqlferry.functions import json_outliers
from sqlferry.operators.json_rows import (
    decode_json,
    detect_json_schema,
    encode_json,
    explode_json_leaves,
    explode_json_members,
)
from sqlferry.plans.ingest import import_json_lines, load_json_objects
from sqlferry.session import REPEATED_JSON_KEYS, allow_repeated_json_keys
from sqlferry.sinks.json_lines import write_json_lines
from tests import brute_force as slow
from tests.comparing import assert_same_rows
from tests.frames import EDGE_CASE_ROWS, EDGE_CASE_SCHEMA, frame

finite_floats = st.floats(allow_nan=False, allow_infinity=False)
cells = (
    st.integers(-(2**63), 2**63 - 1),
    st.text(),
    st.binary(),
    st.decimals(-99, 99, places=9),
    st.datetimes(),
    st.lists(finite_floats),
)


@given(
    rows=st.lists(
        st.tuples(*(st.none() | cell for cell in cells)), min_size=5, max_size=20
    )
)
def test_encode_decode_round_trip(rows):
    df = frame(
        "a bigint, b string, c binary, d decimal(20,9), e timestamp_ntz, f array<double>",
        *rows,
    )
    assert_same_rows(
        decode_json(encode_json(df), "json_text", df.schema, strict=True).select(
            "decoded.*"
        ),
        rows,
    )


def test_encoding_preserves_nulls_and_writes_fixed_point_decimals():
    df = frame(
        "a struct<b:decimal(20,9),c:string>, d map<string,double>",
        ((Decimal(0), None), None),
    )
    assert (
        encode_json(df).first().json_text
        == '{"a":{"b":"0.000000000","c":null},"d":null}'
    )


def test_encoding_detects_nested_non_finite_numbers():
    df = frame(
        "a map<string,array<struct<x:float>>>", ({"k": [None, (float("-inf"),)]},)
    )
    assert encode_json(df).first().json_text is None
    with pytest.raises(SparkRuntimeException):
        encode_json(df, strict=True).count()


@pytest.mark.parametrize("text", [None, "{}{}", "[]"])
def test_strict_decoding_requires_single_object(text):
    with pytest.raises(SparkRuntimeException):
        decode_json(
            frame("text string", (text,)), "text", "a bigint", strict=True
        ).count()


def test_infers_nested_types_without_data_loss(warehouse):
    documents = [
        '{"n": 1, "mixed": {"a": [1]}, "box": {"size": [1, 2.5], "on": true}, "odd": {"a b": 1}}',
        '{"n": null, "mixed": "text", "box": {}, "odd": {"A B": "x"}}',
        "{'n': 1}",
    ]
    target = warehouse.table("t")
    quarantine = warehouse.table("bad")
    schema = load_json_objects(
        frame("text string", *zip(documents)), "text", target, quarantine
    )
    assert schema.simpleString() == (
        "struct<box:struct<on:boolean,size:array<double>>,mixed:string,n:bigint,odd:map<string,string>>"
    )
    assert sorted(target.read().collect(), key=lambda row: row.mixed) == [
        ((None, None), "text", None, {"A B": "x"}),
        ((True, [1.0, 2.5]), '{"a":[1]}', 1, {"a b": "1"}),
    ]
    assert_same_rows(quarantine.read(), [(documents[2], "malformed")])


def test_keys_with_special_characters_are_preserved_as_column_comments(warehouse):
    keys = ["ends in \\", "\\' OPTIONS", "${env:HOME}", "two\nlines"]
    target = warehouse.table("t")
    load_json_objects(
        frame("text string", (json.dumps(dict.fromkeys(keys, 1)),)),
        "text",
        target,
        warehouse.table("b"),
    )
    assert [field.metadata["comment"] for field in target.schema()] == sorted(keys)
    assert_same_rows(target.read(), [(1, 1, 1, 1)])


def test_wide_object_requires_map_path_and_leaves_other_types_unchanged(spark):
    object_concat_args = """'{"k', id, '": 1}'"""
    df = spark.range(50).selectExpr(
        f"""concat('{{"box": {{"n": [1]}}, "by_id": [', {object_concat_args}, ']}}') AS text"""
    )
    with pytest.raises(SchemaMismatchError, match="map_paths"):
        detect_json_schema(df, "text", max_paths=10)
    schema = detect_json_schema(df, "text", ["/by_id/*"], max_paths=10)
    assert (
        schema.simpleString()
        == "struct<box:struct<n:array<bigint>>,by_id:array<map<string,string>>>"
    )


def test_infers_full_schema_of_deeply_nested_objects(warehouse):
    df = frame("text string", ('{"a": [' * 5 + "12.0" + "]}" * 5,))
    schema = load_json_objects(df, "text", warehouse.table("t"), warehouse.table("bad"))
    assert schema.simpleString() == "struct<a:array<" * 5 + "double" + ">>" * 5
    assert warehouse.read("t").selectExpr(".".join(["a[0]"] * 5)).first()[0] == 12.0


def test_handles_documents_exceeding_spark_parser_limits(warehouse):
    long_key = "k" * 50_001
    deep_array = "[" * 20_000 + "7" + "]" * 20_000
    documents = [
        f'{{"n": 1, "x": {"9" * 1001}}}',
        f'{{"n": 2, "{long_key}": "é"}}',
        f'{{"n": 3, "y": {deep_array}}}',
    ]
    df = frame(
        "text string",
        *zip([*documents, deep_array, documents[2][:-1], f"{documents[0]} 1"]),
    )
    statuses = [
        ("ok", 1),
        ("ok", 2),
        ("ok", 3),
        ("not_object", None),
        ("malformed", None),
        ("malformed", None),
    ]
    assert_same_rows(
        decode_json(df, "text", "n bigint").select("status", "decoded.n"), statuses
    )
    kinds = [("n", "number")] * 3 + [
        ("x", "number"),
        (long_key, "string"),
        ("y", "array"),
    ]
    assert_same_rows(explode_json_members(df, "text").select("key", "kind"), kinds)
    leaves = [
        ("/n", 1),
        ("/n", 2),
        ("/n", 3),
        ("/x", float("inf")),
        (f"/{long_key}", None),
    ]
    leaves += [(prefix + "/0" * 20_000, 7) for prefix in ("", "/y")]
    assert_same_rows(
        explode_json_leaves(df, "text").select("path", "number_value"), leaves
    )
    load_json_objects(df, "text", warehouse.table("t"), warehouse.table("bad"))
    assert_same_rows(
        warehouse.read("t").selectExpr("n", "y IS NULL"),
        [(1, True), (2, True), (3, False)],
    )


@settings(max_examples=2000)
@given(
    st.lists(
        st.sampled_from([*"[]{},: 1-", '"a"', '{"a":', "[1,", "null", "NaN", "0.5"]),
        max_size=9,
    ).map("".join)
)
def test_outlier_parser_matches_strict_reference_parser(text):
    expected = slow.parse_strict_json(text)
    assert json_outliers.parse(text) == (
        ... if expected is slow.MALFORMED else expected
    )


def test_decoding_fails_if_session_disallows_duplicate_keys(spark):
    spark.conf.set(REPEATED_JSON_KEYS, "false")
    try:
        with pytest.raises(FerryError, match=REPEATED_JSON_KEYS):
            decode_json(frame("text string", ("{}",)), "text", "a bigint")
    finally:
        allow_repeated_json_keys(spark)


def test_export_import_round_trip(store, tmp_path):
    non_finite_row = (6, None, None, None, None, float("nan"), None, None)
    df = frame(EDGE_CASE_SCHEMA, *EDGE_CASE_ROWS, non_finite_row)
    export_dir = str(tmp_path / "out")
    report = write_json_lines(df, export_dir, metrics={"last": F.max("id")})
    assert (report.exported, report.non_finite, report.metrics) == (5, 1, {"last": 6})
    assert_same_rows(report.set_aside, [non_finite_row])
    (file,) = Path(export_dir).glob("*.json")
    assert file.read_bytes().count(b"\n") == 5
    import_json_lines(export_dir, df.schema, store.table("t"))
    assert_same_rows(store.read("t"), EDGE_CASE_ROWS)


def test_export_writes_requested_shard_count_and_does_not_overwrite(spark, tmp_path):
    write_json_lines(spark.range(100), str(tmp_path / "out"), shards=3)
    with pytest.raises(PySparkException):
        write_json_lines(spark.range(1), str(tmp_path / "out"))
    assert len(list(tmp_path.glob("out/*.json"))) == 3


def test_strict_export_fails_on_infinity(tmp_path):
    with pytest.raises(SparkRuntimeException):
        write_json_lines(
            frame("x double", (float("inf"),)), str(tmp_path / "out"), strict=True
        )


@pytest.mark.parametrize(
    "line",
    [
        '{"a": 1',
        '{"a": 1}{"a": 2}',
        '{"a": 1}}',
        "{'a': 1}",
        '{"a": "x"}',
        "null",
        '{"a": 1}, "b": 2',
        '{"a": 1}, {}',
    ],
)
def test_import_fails_on_malformed_line(warehouse, tmp_path, line):
    (tmp_path / "rows.json").write_text(f'{{"a": 0}}\n\n{line}\n')
    with pytest.raises((PySparkException, Py4JJavaError)):
        import_json_lines(str(tmp_path), "a:INTEGER", warehouse.table("t"))
    assert not warehouse.table("t").exists()
