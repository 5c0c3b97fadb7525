"""Tests for token chunking against the reference tokenizer, and for bin packing against exhaustive search."""

import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sqlferry.llm.packing import (
    assemble_sequences,
    pack_best_fit,
    bin_count_lower_bound,
    pack_pieces,
)
from sqlferry.llm.texts import Texts
from sqlferry.llm.tokens import (
    TOKEN_DTYPE,
    Encoder,
    tokenize_into_pieces,
    resolve_tokenizer_path,
)
from tests.comparing import assert_same_rows
from tests.frames import frame
from tests.llm.corpora import make_documents, edge_case_rows

FRAGMENTS = [
    *"aJsTΣİß1'.,!#<|> \t\n\x0b\x01\x1c\xa0\u0301\u030c\u0338🧾",
    "'re",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


def optimal_bin_count(lengths, capacity):
    packings = {()}
    for length in lengths:
        packings = {
            tuple(sorted([*bins[:i], load + length, *bins[i + 1 :]]))
            for bins in packings
            for i, load in enumerate([*bins, 0])
            if load + length <= capacity
        }
    return min(map(len, packings))


def sequence_count(rows, capacity):
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert (
            row.offset == sequence_lengths[row.sequence_id]
            and row.offset + row.length <= capacity
        )
        sequence_lengths[row.sequence_id] += row.length
    return len(sequence_lengths)


def reference_chunks(rows, tokenizer_path, max_tokens):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in rows:
        token_ids = np.array(
            tokenizer.encode(text or "", add_special_tokens=False).ids + [0],
            TOKEN_DTYPE,
        )
        for chunk_index, start in enumerate(range(0, len(token_ids), max_tokens)):
            chunk = token_ids[start : start + max_tokens]
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request):
    tokenizer_json = Path(resolve_tokenizer_path(request.param)).read_text("utf-8")
    encoder = Encoder(tokenizer_json)
    assert encoder.goes_by_word == request.param.startswith("word")
    return encoder, Tokenizer.from_str(tokenizer_json)


@settings(max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    token_ids, offsets = encoder.encode(Texts.of(pa.array(texts)))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(token_ids, offsets[1:-1])] == expected


@settings(max_examples=300)
@given(st.lists(st.integers(1, 30), max_size=9), st.integers(30, 33))
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(lengths, capacity):
    bin_ids, _ = pack_best_fit(sorted(lengths, reverse=True), capacity)
    assert (
        bin_count_lower_bound(np.array(lengths, int), capacity)
        <= optimal_bin_count(lengths, capacity)
        <= len(set(bin_ids))
    )


def test_lower_bound_is_tighter_than_total_length_bound():
    assert bin_count_lower_bound(np.full(100, 34), 100) == 50
    assert bin_count_lower_bound(np.array([70] * 10 + [35] * 10), 100) == 15


def test_best_fit_chooses_the_fullest_bin():
    assert pack_best_fit([7, 5, 4, 1], 10) == ([0, 1, 1, 1], [0, 0, 5, 9])


def test_chunking_packing_and_assembly_preserve_tokens():
    rows = edge_case_rows()
    tokenizer_path = resolve_tokenizer_path("word_bpe_49k.json")
    packed_df = pack_pieces(
        tokenize_into_pieces(
            make_documents(rows, "length", "piece"), tokenizer_path, 256
        ),
        256,
    )
    chunks = packed_df.collect()
    assert_same_rows(
        [chunk[:5] for chunk in chunks], reference_chunks(rows, tokenizer_path, 256)
    )
    sequences = {
        row.sequence_id: row.token_ids
        for row in assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == sequence_count(chunks, 256)
    assert all(
        sequences[chunk.sequence_id][4 * chunk.offset :].startswith(chunk.token_ids)
        for chunk in chunks
    )


def test_repacking_across_partitions_reduces_sequence_count():
    lengths = random.Random(0).choices(range(15, 75), k=3000)
    chunks_df = frame("length int", *zip(lengths))
    baseline, repacked = (
        pack_pieces(chunks_df, 100, 300, exchange_rounds).collect()
        for exchange_rounds in (0, 3)
    )
    assert not all(row.certified for row in baseline)
    assert sorted(row.length for row in repacked) == sorted(lengths)
    assert (
        bin_count_lower_bound(np.array(lengths), 100)
        <= sequence_count(repacked, 100)
        < sequence_count(baseline, 100)
    )


def test_handles_invalid_lengths_and_conflicting_columns():
    chunks_df = frame("length int", (5,), (5,), (None,), (0,), (11,)).withColumns(
        {"row": F.lit(1), "offset": F.lit("x")}
    )
    packed_df = pack_pieces(chunks_df, 10).drop("sequence_id")
    assert_same_rows(
        packed_df,
        [
            (5, 1, 0, True),
            (5, 1, 5, True),
            *[(length, 1, None, None) for length in (None, 0, 11)],
        ],
    )


def test_handles_empty_table():
    assert (
        pack_pieces(
            tokenize_into_pieces(
                make_documents([]), resolve_tokenizer_path("word_bpe_49k.json")
            )
        ).collect()
        == []
    )
