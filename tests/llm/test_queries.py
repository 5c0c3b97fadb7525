"""Tests for report queries on the sample tables against SQL, Python references or held-out labels."""

import hashlib
import zlib

import pytest

from sqlferry.llm import expected, queries
from sqlferry.llm.line_dedup import remove_repeated_lines
from sqlferry.llm.tokens import resolve_tokenizer_path
from tests.comparing import assert_matches_sql, assert_same_rows, table_rows
from tests.llm.corpora import make_documents
from tests.llm.test_line_dedup import normalized_words, reference_line_dedup
from tests.llm.test_packing import sequence_count, reference_chunks
from tests.llm.test_suffix_dedup import reference_span_removal


def texts(folder):
    return [(row["doc_id"], row["text"]) for row in table_rows(folder, "documents")]


@pytest.mark.parametrize(
    "name", ["benchmark_overlap", "similar_document_groups", "archived_pages"]
)
def test_report_matches_reference_sql(spark, usual_tables, name):
    assert_matches_sql(
        getattr(queries, name)(spark, usual_tables),
        usual_tables,
        getattr(expected, name.upper()),
    )


def test_document_quality_matches_labels(spark, usual_tables):
    keep_by_doc_id = {
        row.doc_id: row.keep
        for row in queries.document_quality(spark, usual_tables).collect()
    }
    for label in (0, 1):
        predictions = [
            keep_by_doc_id[row["doc_id"]]
            for row in table_rows(usual_tables, "labels")
            if row["quality"] == label
        ]
        assert predictions.count(bool(label)) >= 0.98 * len(predictions)


def test_repeated_bytes(spark, small_tables):
    expected_rows = []
    for doc_id, spans, kept_bytes in reference_span_removal(texts(small_tables), 200):
        removed_length = sum(stop - start for start, stop in spans)
        expected_rows.append(
            (
                doc_id,
                len(kept_bytes) + removed_length,
                removed_length,
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    assert_same_rows(queries.repeated_bytes(spark, small_tables), expected_rows)


def test_document_licenses(spark, usual_tables):
    keywords = {
        "Apache-2.0": "Apache",
        "CC-BY-NC-4.0": "BY-NC",
        "GPL-3.0": "GNU",
        "MIT": "MIT Li",
        "Proprietary": "rights",
    }
    licenses_by_doc_id = {
        row.doc_id: row.licenses
        for row in queries.document_licenses(spark, usual_tables).collect()
    }
    declared = {
        (doc_id, name)
        for doc_id, text in texts(usual_tables)
        for name, keyword in keywords.items()
        if keyword in text
    }
    detected = {
        (doc_id, name) for doc_id, names in licenses_by_doc_id.items() for name in names
    }
    assert detected <= declared and len(detected) >= 0.9 * len(declared)


def test_first_occurrences_deduplicates_long_passages_across_documents(
    spark, usual_tables
):
    rows = queries.first_occurrences(spark, usual_tables).collect()
    doc_id_by_ngram_hash = {}
    for row in rows:
        words = [word for word in row.text.split() if any(map(str.isalnum, word))]
        for start in range(len(words) - 49):
            assert (
                doc_id_by_ngram_hash.setdefault(
                    hash(tuple(words[start : start + 50])), row.doc_id
                )
                == row.doc_id
            )


def test_most_documents_have_no_long_duplicate_lines_or_passages(usual_tables):
    rows = remove_repeated_lines(
        make_documents(texts(usual_tables)), min_words=20
    ).collect()
    assert sum(not row.removed_spans for row in rows) > 0.7 * len(rows)


def test_first_occurrences_removes_duplicate_lines_and_preserves_unique_text(
    spark, usual_tables
):
    rows_by_doc_id = {
        row.doc_id: row
        for row in queries.first_occurrences(spark, usual_tables).collect()
    }
    original_texts = dict(texts(usual_tables))
    seen = {}
    for doc_id, reference_text in reference_line_dedup(original_texts.items(), 1):
        words = normalized_words(original_texts[doc_id])
        positions = [(doc_id, start) for start in range(len(words) - 25)]
        if positions == [
            seen.setdefault(words[start : start + 26], (doc_id, start))
            for _, start in positions
        ]:
            assert rows_by_doc_id[doc_id].text == reference_text
        else:
            remaining = iter(reference_text)
            assert all(
                character in remaining for character in rows_by_doc_id[doc_id].text
            )


def test_packed_pieces(spark, usual_tables):
    rows = queries.packed_pieces(spark, usual_tables).collect()
    expected_chunks = reference_chunks(
        texts(usual_tables), resolve_tokenizer_path(queries.VOCABULARY), 2048
    )
    assert_same_rows(
        [row[:5] for row in rows],
        [(*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected_chunks],
    )
    assert (
        sequence_count(rows, 2048) <= 1.005 * sum(row.length for row in rows) / 2048 + 1
    )
