"""Detection of evaluation benchmark contamination in a text corpus."""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sqlferry.llm.frames import (
    DOC_KEY_COLUMNS,
    annotate,
    keep,
    select_key_and_text,
    scratch_tables,
    text_column,
    with_findings,
)
from sqlferry.llm.texts import Texts
from sqlferry.llm.wu_manber import PatternTable, TokenizedTexts

_HITS_SCHEMA = "n_words bigint, hit_words array<bigint>, item_ids array<string>"


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = 10,
    shard_bytes: int = 8 << 20,
) -> DataFrame:
    """Flag the words in each document that are part of an n-gram from ``benchmark_df`` (item_id, text).

    Words are runs of letters, digits and non-ASCII characters, compared after ASCII lowercasing. An n-gram is
    ``window`` consecutive words of an item, or the whole item if it is shorter. Adds or replaces these columns:

    - ``n_words`` and ``hit_words``: the word count and the zero-based indices of the matched words;
    - ``item_ids``: the IDs of the items with an n-gram in the document, sorted as strings;
    - ``contaminated``: whether any word matched.

    Null or empty text has no words in either input. Items with a null ID are matched but not listed. Duplicate
    items count once, duplicate documents each get the same result, and an empty benchmark matches nothing.

    Each task holds the pattern tables for about ``shard_bytes`` of the benchmark, which avoids shuffling the corpus.
    A larger benchmark requires one corpus scan per shard, plus one join to combine the hits.
    """
    if min(window, shard_bytes) < 1:
        raise ValueError("window and shard_bytes must be positive")
    shards = _shard_benchmark(benchmark_df, shard_bytes)
    if len(shards) == 1:
        annotated_df = _match_benchmark_shard(docs_df, shards[0], window)
    else:
        with scratch_tables() as materialize:
            shard_hits = [
                materialize(
                    _match_benchmark_shard(
                        select_key_and_text(docs_df), shard_df, window
                    ).drop("text")
                )
                for shard_df in shards
            ]
            hits_by_doc = reduce(DataFrame.union, shard_hits).groupBy(
                *DOC_KEY_COLUMNS, "n_words"
            )
            annotated_df = with_findings(
                docs_df,
                keep(
                    hits_by_doc.agg(
                        _collect_array_union("hit_words"),
                        _collect_array_union("item_ids"),
                    )
                ),
            )
    return annotated_df.drop("contaminated").withColumn(
        "contaminated", F.size("hit_words") > 0
    )


def _collect_array_union(name: str) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(F.collect_set(name)))).alias(name)


def _shard_benchmark(benchmark_df: DataFrame, shard_bytes: int) -> list[DataFrame]:
    """Hash-partition the benchmark into shards of at most ``shard_bytes``, excluding each shard's longest item."""
    items_df = benchmark_df.select(
        F.col("item_id").cast("string"), text_column()
    ).distinct()
    item_bytes = F.octet_length(F.concat_ws(" ", "item_id", "text"))
    num_shards = 1
    while True:
        shard_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards))
        sizes_df = items_df.groupBy(shard_id).agg(
            (F.sum(item_bytes) - F.max(item_bytes)).alias("bytes")
        )
        (largest_shard_bytes,) = sizes_df.agg(F.zeroifnull(F.max("bytes"))).first()
        if largest_shard_bytes <= shard_bytes:
            return [items_df.filter(shard_id == i) for i in range(num_shards)]
        num_shards = num_shards * largest_shard_bytes // shard_bytes + 1


def _match_benchmark_shard(
    docs_df: DataFrame, shard_df: DataFrame, window: int
) -> DataFrame:
    items = shard_df.toArrow()
    item_ids = items["item_id"].to_pylist()
    tokenized_items = TokenizedTexts(Texts.of(items["text"].combine_chunks()))
    # Build one table per pattern length, so a short item does not reduce the Wu-Manber shifts for all the others.
    lengths = np.minimum(tokenized_items.words.counts(), window)
    tables = [
        PatternTable(tokenized_items, length, lengths == length)
        for length in set(lengths.tolist()) - {0}
    ]

    def find_hits(texts: Texts) -> list:
        tokenized_docs = TokenizedTexts(texts)
        words = tokenized_docs.words
        doc_indices = tokenized_docs.words.owners()
        is_hit = np.zeros(len(words), bool)
        items_by_doc = defaultdict(set)
        for table in tables:
            for start, item_indices in table.search(tokenized_docs):
                is_hit[start : start + table.length] = True
                items_by_doc[doc_indices[start]] |= item_indices
        hits = np.flatnonzero(is_hit)
        hit_words = pa.ListArray.from_arrays(
            np.searchsorted(hits, words.offsets),
            hits - words.offsets[doc_indices[hits]],
        )
        matched_ids = [
            sorted({item_ids[item] for item in items_by_doc[doc]} - {None})
            for doc in range(len(texts))
        ]
        return [words.counts(), hit_words, matched_ids]

    return annotate(docs_df, _HITS_SCHEMA, find_hits)
