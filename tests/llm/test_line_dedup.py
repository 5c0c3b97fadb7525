"""Tests for line and passage deduplication against a single-pass reference in rank order."""

import random
import re
import unicodedata
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from sqlferry import runtime
from sqlferry.llm import line_dedup
from sqlferry.llm.line_dedup import PARAGRAPHS, remove_repeated_lines
from tests.comparing import assert_same_rows, physical_plan
from tests.llm.corpora import make_documents, edge_case_rows, random_prose

WORD_PATTERN = r"[^\x00-/:-@\[-`{-\x7f]+"


def normalized_words(text):
    return tuple(
        re.findall(WORD_PATTERN, unicodedata.normalize("NFC", text.casefold()))
    )


def reference_line_dedup(rows, min_words):
    seen = set()
    for doc_id, text in sorted(rows):
        kept_text = ""
        for line in re.findall(r".*\n?", text):
            line_words = normalized_words(line)
            kept_text += (
                "" if len(line_words) >= min_words and line_words in seen else line
            )
            seen.add(line_words)
        yield doc_id, kept_text


def deduplicated_texts(rows, **options):
    result = remove_repeated_lines(make_documents(rows), **options).collect()
    for row in result:
        boundaries = [
            0,
            *(offset for span in row.removed_spans for offset in span),
            None,
        ]
        assert row.kept_text == "".join(
            row.text[start:stop]
            for start, stop in zip(boundaries[::2], boundaries[1::2])
        )
    return {row.doc_id: row.kept_text for row in result}


@pytest.fixture
def shuffled_rows(monkeypatch):
    """Record the row count of each shuffle used to materialize the intermediate tables."""
    counts = []
    original_write = runtime._through_parquet

    def counting_write(df, *args):
        df.collect()
        counts.extend(
            map(
                float,
                re.findall(
                    r"ShuffleQueryStage .*rowCount=([\d.E+]+)", physical_plan(df)
                ),
            )
        )
        return original_write(df, *args)

    monkeypatch.setattr(runtime, "_through_parquet", counting_write)
    return counts


@pytest.mark.parametrize("min_words", [1, 6])
def test_keeps_only_first_occurrence_of_each_line(min_words, any_size):
    rng = random.Random(0)
    lines = [random_prose(rng, rng.randint(1, 12)) for _ in range(150)] + ["", "---"]
    transforms = [
        str,
        str.upper,
        lambda line: f"  {line}!\r",
        lambda line: unicodedata.normalize("NFD", line),
    ]
    rows = [
        (
            doc_id,
            "\n".join(
                rng.choice(transforms)(line)
                for line in [*rng.choices(lines, k=5), lines[0]]
            ),
        )
        for doc_id in range(80)
    ]
    assert deduplicated_texts(rows, min_words=min_words, passage_words=None) == dict(
        reference_line_dedup(rows, min_words)
    )


def test_deduplicates_paragraphs_by_custom_rank():
    rows = [(1, "one two\nthree\n\nfour"), (2, "One\ntwo three\n \nthree")]
    assert deduplicated_texts(rows, separator=PARAGRAPHS, rank=-F.col("doc_id")) == {
        1: "four",
        2: rows[1][1],
    }


def test_removes_inline_duplicate_passages_and_preserves_unique_text():
    rng = random.Random(1)
    passages = [random_prose(rng, length) for length in [50] * 40 + [300]]
    doc_parts = [
        (random_prose(rng, 30), passage, random_prose(rng, 30))
        for passage in passages * 2
    ]
    deduplicated = deduplicated_texts(
        [(doc_id, " ".join(parts)) for doc_id, parts in enumerate(doc_parts)],
        min_words=20,
    )
    for doc_id, (prefix, passage, suffix) in enumerate(doc_parts):
        assert (passage in deduplicated[doc_id]) == (doc_id < len(passages))
        assert deduplicated[doc_id].startswith(prefix[:-20]) and deduplicated[
            doc_id
        ].endswith(suffix[20:])
    assert len(deduplicated[len(doc_parts) - 1].split()) < 60 + 50


def test_removes_entire_passage_when_its_ngrams_first_occur_in_other_documents():
    words = [f"word{i}" for i in range(51)]
    passage = " ".join(words)
    rows = [
        (start, " ".join([f"left{start}", *words[start : start + 49], f"right{start}"]))
        for start in range(3)
    ]
    deduplicated = deduplicated_texts(
        [*rows, (3, f"one {passage} two"), (4, f"three {passage} four")]
    )
    assert deduplicated[4] == "three  four"


@pytest.mark.parametrize("passage_words", [7, 50])
def test_removed_spans_cover_duplicate_passages_and_only_repeated_words(
    passage_words, no_broadcast
):
    rng = random.Random(2)
    source = random_prose(rng, 1500).split()

    def make_text():
        excerpts = [
            " ".join(source[offset : offset + rng.randint(5, 120)])
            for offset in rng.sample(range(len(source)), 2)
        ]
        return " ".join(
            f"{random_prose(rng, rng.randint(0, 30))} {rng.choice([excerpt, excerpt.upper()])}"
            for excerpt in excerpts
        )

    def find_repeated_positions(ngram_size):
        seen, positions = {}, set()
        for doc_id, words in [
            (doc_id, normalized_words(text)) for doc_id, text in rows
        ]:
            for offset in range(len(words) - ngram_size + 1):
                if seen.setdefault(
                    words[offset : offset + ngram_size], (doc_id, offset)
                ) <= (doc_id, offset - ngram_size):
                    positions |= {
                        (doc_id, position)
                        for position in range(offset, offset + ngram_size)
                    }
        return positions

    rows = list(
        enumerate(
            [*(make_text() for _ in range(40)), "start " + "tick tock " * 90 + "end"]
        )
    )
    removed_positions = {
        (row.doc_id, position)
        for row in remove_repeated_lines(
            make_documents(rows), passage_words=passage_words
        ).collect()
        for position, word in enumerate(re.finditer(WORD_PATTERN, row.text))
        if any(
            start <= word.start() and word.end() <= stop
            for start, stop in row.removed_spans
        )
    }
    assert (
        find_repeated_positions(passage_words)
        <= removed_positions
        <= find_repeated_positions(passage_words // 2 + 1)
    )


def test_each_line_is_shuffled_once(shuffled_rows, no_broadcast):
    rows = [
        (doc_id, "heading\n" + "\n".join(f"line {doc_id} {i}" for i in range(500)))
        for doc_id in range(10)
    ]
    assert deduplicated_texts(rows, passage_words=None) == dict(
        reference_line_dedup(rows, 1)
    )
    assert 5000 <= sum(shuffled_rows) < 6000


def test_merges_spans_before_joining_to_documents():
    passage = " ".join(f"word{i}" for i in range(200))
    rows = [
        (1, f"one {passage} two\na\nb\nc"),
        (2, f"three {passage} four\na\nb\n\nc"),
        (None, "a\nb"),
        (3, None),
    ]
    with patch.object(
        line_dedup, "with_findings", wraps=line_dedup.with_findings
    ) as join_spy:
        deduplicated_df = remove_repeated_lines(
            make_documents([*rows, rows[1]])
        ).select("doc_id", "kept_text")
    assert_same_rows(
        deduplicated_df, [rows[0], *[(2, "three  four\n\n")] * 2, (None, ""), (3, None)]
    )
    end = len(f"three {passage}")
    expected = [([(6, end), (end + 6, end + 10), (end + 11, end + 12)],), ([(0, 3)],)]
    assert_same_rows(join_spy.call_args.args[1].select("removed_spans"), expected)


def test_handles_edge_case_rows():
    rows = edge_case_rows()
    deduplicated_df = remove_repeated_lines(
        make_documents(rows, "kept_text", "rank", "start", "text_hash")
    )
    assert deduplicated_df.columns == [
        "doc_id",
        "text",
        "rank",
        "start",
        "text_hash",
        "removed_spans",
        "kept_text",
    ]
    duplicate_text = dict(rows)[9008]
    expected = [
        (doc_id, "" if (doc_id, text) == (None, duplicate_text) else text)
        for doc_id, text in rows
    ]
    assert_same_rows(deduplicated_df.select("doc_id", "kept_text"), expected)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_table_and_null_text(rows):
    assert_same_rows(
        remove_repeated_lines(make_documents(rows)).select("doc_id", "kept_text"), rows
    )
