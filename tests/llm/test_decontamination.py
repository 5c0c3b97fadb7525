"""Test benchmark contamination detection against a brute-force sliding-window search."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sqlferry.llm.decontamination import find_contamination
from sqlferry.llm.texts import Texts
from sqlferry.llm.wu_manber import PatternTable, TokenizedTexts
from tests.comparing import assert_same_rows, physical_plan
from tests.frames import frame
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    make_documents,
    edge_case_rows,
    random_prose,
)

ITEM_SCHEMA = "item_id bigint, text string"
RESULT_COLUMNS = ["doc_id", "n_words", "hit_words", "item_ids", "contaminated"]


def split(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def reference_hits(rows, items, window):
    ngram_index = {}
    for item_id, text in items:
        item = split(text)
        for start in range(max(len(item) - window + 1, bool(item))):
            ngram_index.setdefault(item[start : start + window], set()).add(item_id)
    lengths = set(map(len, ngram_index))
    for doc_id, text in rows:
        doc, hit_positions, item_ids = split(text), set(), set()
        for start, length in (
            (start, length)
            for length in lengths
            for start in range(len(doc) - length + 1)
        ):
            if matched_ids := ngram_index.get(doc[start : start + length]):
                hit_positions.update(range(start, start + length))
                item_ids |= matched_ids
        yield doc_id, len(doc), sorted(hit_positions), sorted(
            map(str, item_ids - {None})
        ), bool(hit_positions)


def make_phrases(texts):
    return TokenizedTexts(Texts.of(pa.array(texts, pa.string())))


small_vocab_texts = st.lists(
    st.lists(st.sampled_from("abc"), max_size=90).map(" ".join), min_size=1, max_size=4
)


@settings(max_examples=200)
@given(small_vocab_texts, small_vocab_texts, st.integers(1, 7))
def test_shifts_do_not_skip_matches(items, texts, length):
    table = PatternTable(make_phrases(items), length, np.ones(len(items), bool))
    expected, offset = {}, 0
    for text in map(str.split, texts):
        for start in range(len(text) - length + 1):
            if item_ids := {
                n
                for n, item in enumerate(items)
                if " ".join(text[start : start + length]) in item
            }:
                expected[offset + start] = item_ids
        offset += len(text)
    assert dict(table.search(make_phrases(texts))) == expected


def test_hash_collisions_are_resolved_by_comparing_words(monkeypatch):
    monkeypatch.setattr(
        TokenizedTexts,
        "hashes",
        lambda self, starts, length: np.zeros(len(starts), np.uint64),
    )
    table = PatternTable(make_phrases(["one two", "three four"]), 2, np.ones(2, bool))
    assert dict(table.search(make_phrases(["two one four three four"]))) == {3: {1}}


@pytest.mark.parametrize("shard_bytes", [1 << 20, 600])
def test_hits_match_brute_force_search(shard_bytes):
    rng = random.Random(0)
    items = [(item_id, random_prose(rng, 25)) for item_id in range(7, 13)]
    items += [
        items[0],
        (2, items[3][1]),
        (3, "Zebra crossing!"),
        (4, None),
        (5, "?!"),
        (None, random_prose(rng, 12)),
    ]
    rows = [
        (n, f"{random_prose(rng, 30)} {text or ''} {random_prose(rng, 30)}")
        for n, (_, text) in enumerate(items)
    ]
    passage = items[1][1].split()
    rows += [
        (50, " ".join(passage[:9])),
        (51, " ".join(passage[9:15])),
        (52, " --\n".join(passage[5:15])),
    ]
    rows += [
        (53, "ZEBRA, crossing"),
        (53, "ZEBRA, crossing"),
        (None, "zebra crossings"),
        *edge_case_rows(),
    ]
    docs = make_documents(rows, "n_words", "item_id", "text_hash", "contaminated")
    result = find_contamination(
        docs, frame(ITEM_SCHEMA, *items), shard_bytes=shard_bytes
    )
    assert result.columns == [
        "doc_id",
        "text",
        "item_id",
        "text_hash",
        *RESULT_COLUMNS[1:],
    ]
    assert_same_rows(result.select(RESULT_COLUMNS), reference_hits(rows, items, 10))


def test_corpus_is_not_shuffled():
    assert "Exchange" not in physical_plan(
        find_contamination(
            frame(DOCUMENT_SCHEMA, (1, "a")), frame(ITEM_SCHEMA, (1, "a"))
        )
    )


@pytest.mark.parametrize(
    ("rows", "items"),
    [([], [(1, "a b")]), ([(1, "a b")], []), ([(1, None)], [(1, None)])],
)
def test_empty_tables(rows, items):
    result = find_contamination(make_documents(rows), frame(ITEM_SCHEMA, *items))
    assert_same_rows(result.select(RESULT_COLUMNS), reference_hits(rows, items, 10))
