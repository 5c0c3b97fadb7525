"""Tests for declared schemas, type conversion, positional records and user-defined transforms."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from sqlferry import conform
from sqlferry.errors import SchemaMismatchError
from sqlferry.operators.conform import format_epochs
from sqlferry.operators.records import flatten_batches, expand_record_to_columns
from sqlferry.operators.steps import map_rows
from sqlferry.schema import Field, declared_fields
from tests import brute_force as slow
from tests.comparing import assert_same_rows, physical_plan
from tests.frames import frame


@pytest.mark.parametrize(
    ("given_as", "value", "declared", "expected"),
    [
        ("string", "XYZ", "STRING", "XYZ"),
        ("decimal(20,9)", Decimal(0), "STRING", "0.000000000"),
        ("string", "True", "BOOLEAN", True),
        ("string", "TRUE", "BOOLEAN", False),
        ("string", None, "BOOLEAN", False),
        ("double", 1.0, "BOOLEAN", True),
        ("int", 2, "BOOLEAN", False),
        ("string", " +123 ", "INTEGER", 123),
        ("string", "1.5", "INTEGER", None),
        ("double", -1.9, "INTEGER", -1),
        ("double", 2.0**63, "INTEGER", None),
        ("string", "1.23", "FLOAT", 1.23),
        ("string", "1.50", "NUMERIC", Decimal("1.5")),
        (
            "double",
            1700000000.000125,
            "TIMESTAMP",
            datetime(2023, 11, 14, 22, 13, 20, 125),
        ),
        (
            "timestamp",
            datetime(2024, 11, 3, 6, 30, tzinfo=UTC),
            "TIMESTAMP",
            datetime(2024, 11, 3, 6, 30),
        ),
        ("string", "AAEC", "BYTES", "AAEC"),
        ("binary", b"\0", "BYTES", b"\0"),
        ("string", "2024-02-29", "DATE", date(2024, 2, 29)),
        ("string", "2024-02-29T08:15:00", "DATETIME", datetime(2024, 2, 29, 8, 15)),
        ("string", "08:15:00", "TIME", "08:15:00"),
        ("string", "POINT(1 2)", "GEOGRAPHY", "POINT(1 2)"),
    ],
)
def test_converts_value_to_declared_type(given_as, value, declared, expected):
    invalid_fields = ["cell"] if expected is None else []
    assert_same_rows(
        conform(frame(f"cell {given_as}", (value,)), f"cell:{declared}"),
        [(expected, invalid_fields, [])],
    )


numeric_strings = st.from_regex(
    r" ?[+-]?[0-9]{0,13}(\.[059]{0,30})?([eE]-?[0-9]{1,2})?", fullmatch=True
)


@given(texts=st.lists(numeric_strings, min_size=40))
def test_numeric_rounding_matches_reference_implementation(texts):
    df = frame("a string", *zip(texts)).selectExpr("a", "a AS b", "a AS c", "a AS d")
    conformed_df = conform(df, "a:INTEGER, b:FLOAT, c:NUMERIC, d:TIMESTAMP").select(
        df.columns
    )
    assert_same_rows(
        conformed_df,
        [
            (slow.integer(t), slow.double(t), slow.numeric(t), slow.epoch(t))
            for t in texts
        ],
    )


def test_repeated_records_are_converted_and_validated():
    line_fields = [
        {"name": "n", "type": "INTEGER", "mode": "REQUIRED", "description": "How many"}
    ]
    schema = [
        {
            "name": "lines",
            "type": "RECORD",
            "mode": "REPEATED",
            "description": "Items",
            "fields": line_fields,
        }
    ]
    df = frame(
        "lines array<struct<extra:int,N:string>>",
        ([(0, "1"), None],),
        ([(0, "x")],),
        (None,),
    )
    conformed_df = conform(df, schema)
    assert_same_rows(
        conformed_df,
        [([(1,), None], [], []), ([(None,)], ["lines.n"], ["lines.n"]), (None, [], [])],
    )
    assert conformed_df.schema["lines"].metadata == {"comment": "Items"}
    assert conformed_df.schema["lines"].dataType.elementType["n"].metadata == {
        "comment": "How many"
    }


def test_missing_record_and_repeated_fields_are_null():
    owner_field = Field("owner", "RECORD", fields=(Field("id", "INTEGER", "REQUIRED"),))
    schema = [owner_field, Field("tags", "STRING", "REPEATED")]
    assert_same_rows(
        conform(frame("other int", (1,)), schema, strict=True), [(None, None)]
    )


@pytest.mark.parametrize("schema", ["a:VARCHAR", "a", "a:STRING, A:STRING", "a:RECORD"])
def test_rejects_invalid_schema(schema):
    with pytest.raises(ValueError):
        declared_fields(schema)


def test_rejects_scalar_column_declared_as_record():
    with pytest.raises(SchemaMismatchError):
        conform(frame("a int"), [Field("a", "RECORD", fields=(Field("b", "STRING"),))])


def test_declared_fields_round_trip_through_spark_types():
    field = Field(
        "a",
        "RECORD",
        "REPEATED",
        "Parts",
        (Field("b", "NUMERIC", "REQUIRED"), Field("c", "BYTES")),
    )
    assert Field.from_spark(field.to_spark()) == field


@pytest.mark.parametrize(
    "strictly",
    [
        lambda: conform(frame("a string", ("1.5",)), "a:INTEGER", strict=True),
        lambda: conform(frame("a double", (1e19,)), "a:INTEGER", strict=True),
        lambda: conform(
            frame("a string", (None,)), [Field("a", "STRING", "REQUIRED")], strict=True
        ),
        lambda: format_epochs(
            frame("a string", ("1700000000000",)), {"b": "a"}, strict=True
        ),
        lambda: expand_record_to_columns(
            frame("a array<string>", (["1"],)), "a", ["x", "y"], strict=True
        ),
        lambda: flatten_batches(
            frame(
                "cursor_columns array<struct<name:string>>, records array<array<string>>",
                ([("x",)], [[]]),
            ),
            ["x"],
            strict=True,
        ),
    ],
)
def test_strict_mode_raises_even_when_all_columns_are_pruned(strictly):
    with pytest.raises(SparkRuntimeException):
        strictly().count()


def test_strict_mode_ignores_rows_dropped_by_upstream_join(spark):
    df = spark.range(2).selectExpr("id", "IF(id = 0, '5', 'bad') AS a")
    assert_same_rows(
        conform(df.join(spark.range(1), "id"), "a:INTEGER", strict=True), [(5,)]
    )


def test_conversion_uses_no_python_udf_or_shuffle(spark):
    plan = physical_plan(
        conform(
            spark.range(5).selectExpr("string(id) AS a", "id AS b"),
            "a:TIMESTAMP, b:NUMERIC",
        )
    )
    assert "Python" not in plan
    assert "Exchange" not in plan


def test_map_rows_can_transform_and_drop_rows():
    def uppercase_column(row, column):
        return row[column] and {"loud": row[column].upper(), "id": row["id"]}

    df = frame("id bigint, word string", (2**53 + 1, "hi"), (None, "ho"), (3, None))
    mapped_df = df.transform(
        map_rows, uppercase_column, "word", schema="id bigint, loud string"
    )
    assert_same_rows(mapped_df, [(2**53 + 1, "HI"), (None, "HO")])
