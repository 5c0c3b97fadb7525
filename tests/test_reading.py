"""Tests for reading tables and queries, with and without splits."""

import io
import logging
import urllib.error
import urllib.response
from datetime import date, datetime, timedelta
from decimal import Decimal
from email.message import Message

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sqlferry import ONE_SPLIT, ParquetFolder, Relation, Splitting
from sqlferry.errors import SchemaMismatchError, SqlFetchError
from sqlferry.sources import inventory
from sqlferry.sources.sql_text import has_row_limit, load_sql, strip_semicolons
from tests.comparing import assert_same_rows, row_multiset, physical_plan
from tests.frames import create_with_rows, frame

KEY_SCHEMA = "ID bigint, NAME string, BORN date, SEEN timestamp_ntz, PRICE decimal(10,2), RATE double"
NAMES = ["O'Brien", "back\\", "", "pad ", "pad", "Ünï", "🧾", "z"]


def key_row(index):
    if index % 10 == 0:
        return (None,) * 6
    seen_at = datetime(2024, 1, 1, microsecond=index) + timedelta(days=index % 9)
    skewed_id = 7 if index % 3 == 0 else (index - 20) * 2**40
    return (
        skewed_id,
        NAMES[index % 8],
        date(2024, 1, 1 + index % 9),
        seen_at,
        Decimal(index) / 4,
        index * 1e-9,
    )


KEY_ROWS = [key_row(i) for i in range(60)]


@pytest.fixture
def keyed(store):
    store.table("things").recreate(
        frame(KEY_SCHEMA, *KEY_ROWS),
        StructType.fromDDL(KEY_SCHEMA.replace("string", "varchar(20)")),
    )
    return store


def test_splits_cover_each_row_once_for_all_key_types(keyed):
    for column in StructType.fromDDL(KEY_SCHEMA).names:
        rows = keyed.read_splits(
            Relation("things"), Splitting(column, rows_per_split=10)
        ).collect()
        assert_same_rows([row[:-1] for row in rows], KEY_ROWS)
        assert 2 < len({row.split_no for row in rows}) <= 6, column
        assert len({(row[column], row.split_no) for row in rows}) == len(
            {row[column] for row in rows}
        )


def test_union_of_range_scans_matches_table(keyed):
    ranges = keyed.plan_splits(Relation("things"), Splitting("NAME", rows_per_split=20))
    splits = [
        keyed.scan_range(Relation("things"), ranges, split_no).collect()
        for split_no in range(ranges.count)
    ]
    assert_same_rows(sum(splits, []), KEY_ROWS)


@given(
    keys=st.lists(
        st.none() | st.integers(-(2**63), 2**63 - 1) | st.just(7), max_size=40
    ),
    size=st.integers(1, 9),
)
def test_split_read_matches_unsplit_read(database, keys, size):
    create_with_rows(database.table("keys"), frame("k bigint", *zip(keys)))
    assert_same_rows(
        database.read("keys", splitting=Splitting(rows_per_split=size)), zip(keys)
    )


@pytest.mark.parametrize(
    ("row_count", "sizes"),
    [(0, []), (1, [1]), (10, [10]), (11, [5, 6]), (20, [10, 10])],
)
def test_database_splits_are_balanced_with_sparse_keys(database, row_count, sizes):
    create_with_rows(
        database.table("gappy"),
        frame("k bigint", *[(3**power,) for power in range(row_count)]),
    )
    df = database.read_splits(Relation("gappy"), Splitting(rows_per_split=10))
    assert sorted(row_multiset(df.select("split_no")).values()) == sizes


@pytest.mark.parametrize(
    ("definition", "chosen"),
    [
        ("t (flag BOOLEAN, name VARCHAR(5), id INT)", "NAME"),
        ("t (name VARCHAR(5), line INT, id INT, PRIMARY KEY (line, id))", "LINE"),
        ("audit.t (name VARCHAR(5), id INT PRIMARY KEY)", "ID"),
    ],
)
def test_split_column_defaults_to_primary_key_or_first_sortable_column(
    database, definition, chosen
):
    database.execute(f"CREATE TABLE {definition}")
    assert database.plan_splits(Relation(definition.split()[0])).key.names == [chosen]


def test_skew_on_max_key_still_produces_two_splits(spark, warehouse):
    create_with_rows(
        warehouse.table("lopsided"),
        spark.range(50_000).select(F.least("id", F.lit(1)).alias("k")),
    )
    df = warehouse.read_splits(Relation("lopsided"), Splitting(max_splits=2))
    assert_same_rows(df.distinct(), [(0, 0), (1, 1)])


def test_split_planning_failure_warns_and_falls_back_to_one_split(
    keyed, monkeypatch, caplog
):
    def raise_timeout(*_):
        raise PySparkException("timed out")

    monkeypatch.setattr(keyed, "_find_bounds", raise_timeout)
    with caplog.at_level(logging.WARNING):
        df = keyed.read_splits(Relation("things"), Splitting(rows_per_split=10))
    assert_same_rows(df, [(*row, 0) for row in KEY_ROWS])
    assert "one split" in caplog.text


def test_inline_and_file_queries_run_on_source(keyed, tmp_path):
    query = ";SELECT ID, count(*) AS N\nFROM things WHERE ID = 7 GROUP BY ID; -- the hot key\n"
    (tmp_path / "query.sql").write_text(query)
    assert_same_rows(keyed.read(query=query), [(7, 18)])
    assert_same_rows(
        keyed.read(sql_url=str(tmp_path / "query.sql"), splitting=ONE_SPLIT), [(7, 18)]
    )


def test_query_with_row_limit_is_split_only_with_explicit_column(
    database, spark, caplog
):
    create_with_rows(database.table("numbers"), spark.range(100).toDF("N"))
    relation = Relation.of(
        query="SELECT N FROM numbers ORDER BY N DESC\nFETCH FIRST 25 ROWS ONLY;"
    )
    assert database.plan_splits(relation, Splitting(rows_per_split=10)).count == 1
    assert "one split" in caplog.text
    assert database.plan_splits(relation, Splitting("N", rows_per_split=10)).count == 3
    for column in (None, "N"):
        assert_same_rows(
            database.read(query=relation.query, splitting=Splitting(column, 10)),
            zip(range(75, 100)),
        )


def test_split_size_is_independent_of_max_connections(database, spark):
    create_with_rows(database.table("numbers"), spark.range(140))
    df = database.read_splits(
        Relation("numbers"), Splitting(rows_per_split=2, max_connections=3)
    )
    assert_same_rows(df, [(i, i // 2) for i in range(140)])
    assert len(row_multiset(df.select(F.spark_partition_id()))) == 3
    assert [Splitting().splits_for(10**power) for power in (3, 4, 6, 9)] == [
        1,
        10,
        64,
        1000,
    ]


def test_read_slice_applies_offset_and_limit(store, spark):
    create_with_rows(store.table("numbers"), spark.range(30).repartition(3))
    for offset, limit in [(10, 5), (28, 5), (3, 0)]:
        assert_same_rows(
            store.read_slice(Relation("numbers"), offset, limit),
            zip(range(30)[offset : offset + limit]),
        )


def test_read_as_written_supports_filters_and_projection(keyed):
    df = keyed.read_as_written(
        "SELECT NAME, ID FROM things ORDER BY ID; -- it's sorted"
    )
    assert_same_rows(df.filter("ID = 7").select("ID"), [(7,)] * 18)


def test_query_read_pushes_down_filters_and_prunes_columns(keyed):
    plan = physical_plan(
        keyed.read(query="SELECT * FROM things").filter("ID > 5").select("NAME")
    )
    assert "GreaterThan(ID,5)" in plan
    assert "PRICE" not in plan


def test_reads_and_counts_multiple_queries(keyed):
    queries = {
        "hot": "SELECT ID FROM things WHERE ID = 7",
        "none": "SELECT NAME, ID FROM things WHERE 1 = 0;",
    }
    assert_same_rows(
        inventory.read_queries(keyed, [*queries.values(), queries["hot"]]),
        [(7, None)] * 36,
    )
    assert_same_rows(
        inventory.count_queries(keyed, queries, rows_per_split=10),
        [("hot", 18, 2), ("none", 0, 0)],
    )


def test_describe_tables_returns_declared_types(keyed):
    field_types = [
        row.field_type for row in inventory.describe_tables(keyed, ["things"]).collect()
    ]
    assert field_types == ["INTEGER", "STRING", "DATE", "DATETIME", "NUMERIC", "FLOAT"]
    with pytest.raises(ValueError, match="name"):
        inventory.describe_tables(keyed, [None])


def test_accepts_database_qualified_table_name(spark, keyed, small_tables):
    assert keyed.read(f"{keyed.database}.things").count() == len(KEY_ROWS)
    assert ParquetFolder(spark, small_tables, "sales").read("sales.region").count() == 5


def test_rejects_duplicate_column_names(warehouse):
    with pytest.raises(SchemaMismatchError):
        warehouse.read(query="SELECT 1 AS a, 2 AS A")


@pytest.mark.parametrize(
    "given_as",
    [{}, {"table": "t", "query": "SELECT 1"}, {"table": ""}, {"query": " ; "}],
)
def test_relation_requires_exactly_one_table_or_query(given_as):
    with pytest.raises(ValueError):
        Relation.of(**given_as)


@pytest.mark.parametrize(
    ("text", "stripped"),
    [
        ("; SELECT 1 ;;\n", "SELECT 1"),
        ("SELECT '; -- x'", "SELECT '; -- x'"),
        ("SELECT ';'; /* end */", "SELECT ';'"),
        ("SELECT 1; -- it's done", "SELECT 1"),
    ],
)
def test_strips_only_leading_and_trailing_semicolons(text, stripped):
    assert strip_semicolons(text) == stripped


@pytest.mark.parametrize(
    ("query", "is_limited"),
    [
        ("SELECT * FROM t\nLIMIT 5", True),
        ("SELECT TOP 5 * FROM t", True),
        ("SELECT 'it\\'s' FROM t LIMIT 5 -- it's", True),
        ("SELECT TOP(5) * FROM t", True),
        ("SELECT a FROM (SELECT a FROM t LIMIT 5) s, u", True),
        ("WITH s AS (SELECT a FROM t OFFSET 5 ROWS) SELECT count(*) FROM s", True),
        ("SELECT a FROM t WHERE a IN (SELECT a FROM u LIMIT 5)", True),
        ("SELECT m.offset, [top], top, limit1 FROM m WHERE offset > 5", False),
        (
            "SELECT a, (SELECT b FROM u ORDER BY b LIMIT 1) FROM t WHERE a = (SELECT TOP 1 max(c) FROM v)",
            False,
        ),
        ("SELECT CREDIT_LIMIT FROM t", False),
        ("SELECT \"limit\" FROM t WHERE note = ' limit ' -- limit", False),
    ],
)
def test_detects_row_limits_without_false_positives(query, is_limited):
    assert has_row_limit(query) == is_limited


class TestFetchingSql:
    # The URL and token are dummy values; these tests make no network requests.
    URL = "https://queries.example/ledger.sql"

    @staticmethod
    def answer_with(monkeypatch, status):
        requests = []

        def fake_urlopen(request, timeout):
            requests.append(request)
            if status >= 400:
                raise urllib.error.HTTPError(
                    request.full_url, status, "", Message(), None
                )
            return urllib.response.addinfourl(
                io.BytesIO("SELECT 'é'".encode()), Message(), request.full_url, status
            )

        monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
        return requests

    def test_headers_are_sent(self, monkeypatch):
        requests = self.answer_with(monkeypatch, 200)
        assert load_sql(self.URL, '{"Authorization": "made-up"}') == "SELECT 'é'"
        assert requests[0].get_header("Authorization") == "made-up"

    @pytest.mark.parametrize("status", [204, 404])
    def test_non_200_status_raises(self, monkeypatch, status):
        self.answer_with(monkeypatch, status)
        with pytest.raises(SqlFetchError, match=str(status)):
            load_sql(self.URL)

    def test_malformed_headers_raise_without_leaking_values(self):
        with pytest.raises(ValueError) as exc_info:
            load_sql(self.URL, "{made-up")
        assert "made-up" not in str(exc_info.value)

    def test_missing_file_raises(self, tmp_path):
        with pytest.raises(SqlFetchError):
            load_sql(str(tmp_path / "missing.sql"))
