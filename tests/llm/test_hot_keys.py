"""Test that salting distributes hot keys across tasks without changing results."""

import pytest
from pyspark.sql import functions as F

from sqlferry.llm import hot_keys
from sqlferry.llm.hot_keys import HotKeys
from sqlferry.llm.jaccard_join import near_duplicate_groups
from sqlferry.llm.line_dedup import remove_repeated_lines
from sqlferry.llm.warc import read_archive, write_archive
from tests.comparing import assert_same_rows, largest_partition_share, physical_plan
from tests.frames import frame
from tests.llm.corpora import make_documents, edge_case_rows

DOCUMENT_SCHEMA = "doc_id bigint, text string"


@pytest.fixture(autouse=True)
def small_parts(monkeypatch):
    monkeypatch.setattr(hot_keys, "ROWS_PER_SALT", 3)


@pytest.fixture
def skewed(spark):
    return spark.range(3000).selectExpr(
        "id", "CASE WHEN id % 2 = 0 THEN -1 WHEN id > 9 THEN id END AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_hot_key_across_partitions(
    skewed, no_broadcast, fixed_partitions, how
):
    key_counts = skewed.groupBy("key").count().filter("key IS NULL OR key < 2000")
    joined = HotKeys.of(key_counts, "key", "count").join(skewed, key_counts, "id", how)
    assert_same_rows(joined, skewed.join(key_counts, "key", how))
    assert largest_partition_share(joined) < 0.2


def test_salted_join_preserves_join_hint(skewed):
    key_counts = skewed.groupBy("key").count()
    plan = physical_plan(
        HotKeys.of(key_counts, "key", "count").join(
            skewed, key_counts.hint("merge"), "id"
        )
    )
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_keys_beyond_hot_key_limit_are_joined_unsalted(spark, monkeypatch):
    monkeypatch.setattr(hot_keys, "MAX_HOT_KEYS", 2)
    df = spark.range(1, 64).withColumn("key", F.floor(F.log2(F.col("id") + 0.5)))
    key_counts = df.groupBy("key").count()
    hot = HotKeys.of(key_counts, "key", "count")
    assert list(hot.salts.values()) == [11, 6]
    assert_same_rows(hot.join(df, key_counts, "id"), df.join(key_counts, "key"))


def test_sampling_detects_hot_key(skewed, monkeypatch):
    monkeypatch.setattr(hot_keys, "ROWS_PER_SALT", 500)
    hot = HotKeys.estimated(skewed, "key")
    assert_same_rows(skewed.filter(hot.is_hot()), skewed.filter("key = -1"))
    assert_same_rows(skewed.filter(~hot.is_hot()), skewed.filter("NOT key <=> -1"))


def test_large_exact_and_near_duplicate_groups_are_not_split():
    def make_text(prefix):
        return " ".join(f"{prefix}{i}" for i in range(80))

    texts = (
        [make_text("a")] * 20
        + [f"{make_text('b')} end{i}" for i in range(20)]
        + [make_text("c"), None]
    )
    groups = near_duplicate_groups(frame(DOCUMENT_SCHEMA, *enumerate(texts)))
    expected = [(i, i // 20 * 20, 20) for i in range(40)] + [(40, 40, 1), (41, 41, 1)]
    assert_same_rows(
        groups.select("doc_id", "component_id", "component_size"), expected
    )


def test_deduplicates_line_across_partitions():
    docs = frame(
        DOCUMENT_SCHEMA, *[(i, f"shared line\nown {i}") for i in range(40)]
    ).repartition(10)
    expected = [(0, "shared line\nown 0")] + [(i, f"own {i}") for i in range(1, 40)]
    assert_same_rows(
        remove_repeated_lines(docs).select("doc_id", "kept_text"), expected
    )


def test_line_dedup_result_is_independent_of_hot_keys(monkeypatch, no_broadcast):
    passage = " ".join(f"word{i}" for i in range(70))
    ids = [None, None, 3, 3, *range(20)]
    rows = [
        (doc_id, f"shared line\nleft{i} {passage} right{i}\npair {i // 2}")
        for i, doc_id in enumerate(ids)
    ]
    docs = make_documents(
        [*rows, rows[4], (50, "tick tock " * 60), *edge_case_rows(long_words=100)]
    ).repartition(10)
    with_hot_keys = remove_repeated_lines(docs).collect()
    monkeypatch.setattr(hot_keys, "MAX_HOT_KEYS", 0)
    assert_same_rows(remove_repeated_lines(docs), with_hot_keys)
    assert [
        row.doc_id for row in with_hot_keys if "word0" in (row.kept_text or "")
    ] == [0, 0]


def test_heavily_duplicated_page_has_one_response_record(spark, tmp_path, no_broadcast):
    pages = [(page_id, None, "x" * 100) for page_id in range(30)] + [
        (30, None, "y" * 100)
    ]
    write_archive(
        frame("page_id bigint, url string, html string", *pages),
        str(tmp_path / "archive"),
    )
    records = read_archive(spark, str(tmp_path / "archive")).select(
        "page_id", "refers_to"
    )
    assert_same_rows(
        records, [(0, None), *[(page_id, 0) for page_id in range(1, 30)], (30, None)]
    )
