"""Tests for the five pipeline stages on a synthetic corpus with a test case for each stage."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from sqlferry.llm.frames import keep
from sqlferry.llm.queries import VOCABULARY
from sqlferry.llm.tokens import resolve_tokenizer_path
from tests.comparing import assert_same_rows, row_multiset
from tests.frames import frame
from tests.llm.corpora import (
    make_documents,
    apply_random_edits,
    edge_case_rows,
    random_prose,
)
from tests.llm.test_packing import sequence_count, reference_chunks
from tests.llm.test_quality import make_low_quality_text

CONFLICTING_COLUMNS = [
    "keep",
    "document",
    "kept_text",
    "contaminated",
    "leading_rows",
    "length",
]


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    rng = random.Random(0)
    texts, benchmark_text = {
        doc_id: random_prose(rng, 300) for doc_id in range(100)
    }, random_prose(rng, 15)
    texts |= {doc_id: make_low_quality_text(rng) for doc_id in range(100, 125)}
    texts |= {
        200: texts[0],
        201: apply_random_edits(rng, texts[1], 2),
        300: f"{random_prose(rng, 200)} {texts[2][:700]} {random_prose(rng, 9)}",
    }
    texts[400] = f"{random_prose(rng, 100)} {benchmark_text} {random_prose(rng, 100)}"
    frame("item_id bigint, text string", (0, benchmark_text)).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    docs_df = make_documents(
        [*texts.items(), *edge_case_rows()], *CONFLICTING_COLUMNS
    ).withColumn("n_chars", F.length("text").cast("bigint"))

    removed_ids_by_stage = [
        [*range(100, 125), 9001, 9002, 9003, None],
        [200, 201, 9007, None],
        [],
        [400],
    ]
    for (_, stage), removed_ids in zip(corpus_pipeline.STAGES, removed_ids_by_stage):
        input_df = docs_df
        docs_df = keep(stage(spark, docs_df, str(tmp_path)))
        assert docs_df.dtypes == input_df.dtypes
        assert row_multiset(input_df.select("doc_id")) == row_multiset(
            docs_df.select("doc_id")
        ) + row_multiset(zip(removed_ids))

    rows = docs_df.collect()
    assert [
        row.doc_id for row in rows if texts.get(row.doc_id, row.text) != row.text
    ] == [300]
    assert all(
        row.n_chars == len(row.text)
        and {row[name] for name in CONFLICTING_COLUMNS} == {"extra"}
        for row in rows
    )
    chunks = corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path)).collect()
    expected = reference_chunks(
        [row[:2] for row in rows], resolve_tokenizer_path(VOCABULARY), 2048
    )
    assert_same_rows([chunk[:5] for chunk in chunks], expected)
    assert sequence_count(chunks, 2048) < len(chunks)


def test_deduplicates_short_lines_regardless_of_frequency(spark, tmp_path):
    rows = [
        (doc_id, f"Share this page\nOwn {doc_id}\nPair {doc_id // 2}")
        for doc_id in range(20)
    ]
    deduplicated_df = corpus_pipeline.cut_repeated_passages(
        spark, make_documents([*rows, (20, "Share this page")]), str(tmp_path)
    )
    expected_tail = [
        (doc_id, f"Own {doc_id}\n" + ("" if doc_id % 2 else f"Pair {doc_id // 2}"))
        for doc_id in range(1, 20)
    ]
    assert_same_rows(deduplicated_df, [rows[0], *expected_tail])


def test_handles_empty_tables(spark, tmp_path):
    make_documents([]).write.parquet(str(tmp_path / "documents.parquet"))
    frame("item_id bigint, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
