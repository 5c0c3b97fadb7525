"""Tests for suffix sorting against Python's sort, and for substring deduplication against brute-force window counts."""

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sqlferry.llm import suffix_dedup
from sqlferry.llm.frames import rebatch_by_key
from sqlferry.llm.hashing import BASE
from sqlferry.llm.suffix_dedup import remove_repeated_strings
from sqlferry.llm.suffix_sort import sort_suffixes
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    make_documents,
    apply_random_edits,
    edge_case_rows,
    random_prose,
)


def reference_span_removal(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if counts[text[start : start + length]] > 1:
                duplicate_mask[start : start + length] = b"x" * length
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        yield doc_id, spans, bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )


def assert_matches_reference(rows, length):
    deduplicated_df = remove_repeated_strings(
        make_documents(rows, "removed_spans", "bucket", "doc_rank"), length
    )
    assert deduplicated_df.columns == [
        "doc_id",
        "text",
        "bucket",
        "doc_rank",
        "removed_spans",
        "kept",
    ]
    assert_same_rows(
        deduplicated_df.select("doc_id", "removed_spans", "kept"),
        reference_span_removal(rows, length),
    )


def suffix_array(text, bucket_size=1000, **options):
    starts = np.arange(len(text))
    return sort_suffixes(
        np.frombuffer(text, np.uint8),
        starts,
        len(text) - starts,
        starts // bucket_size,
        **options,
    )


@settings(max_examples=200)
@given(st.text("ab\0", max_size=80).map(str.encode), st.integers(1, 80))
def test_suffixes_are_sorted_within_buckets(text, bucket_size):
    suffixes = suffix_array(text, bucket_size)
    assert suffixes.order.tolist() == sorted(
        range(len(text)), key=lambda start: (start // bucket_size, text[start:])
    )
    for rank, (previous_start, start) in enumerate(
        zip(np.roll(suffixes.order, 1), suffixes.order)
    ):
        lcp_length = len(os.path.commonprefix([text[previous_start:], text[start:]]))
        assert suffixes.common[rank] == (lcp_length if rank % bucket_size else -1)


def test_detects_hash_collision_and_retries_with_next_base():
    # With a base of 1, a hash is the sum of its bytes, so all anagrams collide.
    text = b"abbabaabbaababba"
    with pytest.raises(ValueError, match="collision"):
        suffix_array(text, bases=[1])
    assert suffix_array(text, bases=[1, BASE]).order.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@given(st.lists(st.integers(0, 4), min_size=1).map(sorted), st.integers(1, 4))
def test_rebatching_keeps_each_key_in_one_batch(keys, batch_size):
    batches = [
        batch["key"].to_pylist()
        for batch in rebatch_by_key(
            pa.table({"key": keys}).to_batches(batch_size), "key"
        )
    ]
    assert sum(batches, []) == keys and sum(
        len(set(batch)) for batch in batches
    ) == len(set(keys))


def test_handles_repeated_passages_duplicates_and_edge_case_rows():
    rng = random.Random(0)
    passage = random_prose(rng, 120)
    long_text = dict(edge_case_rows())[9006]
    block = "".join(rng.choices("abcdefgh", k=200))
    texts = [
        apply_random_edits(rng, passage, edit_count) for edit_count in range(8)
    ] + [passage] * 12
    texts += [f"<{block}>", f"[{block}]", f"({block[:199]})", block[:100], block[100:]]
    texts += [
        "z" * 200,
        "y" * 201,
        "tick tock " * 500,
        "é" * 150,
        random_prose(rng, 60) * 2,
        long_text[480_000:520_000],
    ]
    assert_matches_reference([*enumerate(texts), *edge_case_rows()], 200)


@pytest.mark.parametrize("length", [1, 13])
def test_matches_reference_on_binary_alphabet(length):
    rng = random.Random(length)
    assert_matches_reference(
        [
            (doc_id, "".join(rng.choices("ab", k=rng.randrange(60))))
            for doc_id in range(120)
        ],
        length,
    )


def test_hot_buckets_are_split_without_changing_the_result(monkeypatch):
    monkeypatch.setattr(suffix_dedup, "_SAMPLE_SHARE", 1.0)
    rng = random.Random(1)
    footer = random_prose(rng, 40)[:180]
    passage = random_prose(rng, 60)
    rows = [
        (
            doc_id,
            f"{random_prose(rng, 40)} {rng.choice([footer, passage])} {random_prose(rng, 40)}",
        )
        for doc_id in range(300)
    ]
    rows += rows[:1] * 150
    assert_matches_reference(rows, 200)

    hot_buckets = suffix_dedup._find_hot_buckets(make_documents(rows), 200)
    doc_ids, texts = zip(*rows)
    batch = pa.record_batch({"doc_rank": doc_ids, "text_hash": doc_ids, "text": texts})
    bucket_sizes = Counter(
        bucket
        for columns in suffix_dedup._locate_segments([batch], 200, hot_buckets)
        for bucket in columns[2].tolist()
    )
    assert (
        max(count for bucket, count in bucket_sizes.items() if bucket is not None) < 16
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_table_and_null_text(rows):
    assert_matches_reference(rows, 200)
