"""Exact substring deduplication of a corpus using sparse suffix arrays.

A *window* is a substring of the minimum match length. Its *anchor* is the position of its minimizer, the quarter-length
n-gram with the smallest hash, which depends only on the window's bytes. Equal windows therefore have equal anchors at
the same offset, so it is enough to bucket by anchor hash and sort only the suffixes that start at anchors, forwards and
backwards. Adjacent windows usually share an anchor; together they form a *segment*, the unit that is shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sqlferry.llm.frames import (
    DOC_KEY_COLUMNS,
    DOC_KEY_DDL,
    Batches,
    annotate,
    keep,
    select_key_and_text,
    map_batches,
    scratch_tables,
    rebatch_by_key,
    with_findings,
)
from sqlferry.llm.hashing import (
    PrefixHashes,
    distinct,
    run_start_mask,
    mix_hashes,
    sliding_argmin,
)
from sqlferry.llm.suffix_sort import sort_suffixes
from sqlferry.llm.texts import (
    BLOCK_BYTES,
    SPANS_TYPE,
    Texts,
    lengths_to_offsets,
    iter_text_blocks,
)

# A bucket with about a thousand distinct segments counts as hot. These settings affect only task skew, not the result.
_SAMPLE_SHARE = 1 / 128
_CROWDED_IN_SAMPLE = 8
_MAX_CROWDED = 1_000_000

_SEGMENT = np.dtype(
    [
        ("bucket", np.int64),
        ("start", np.int64),
        ("stop", np.int64),
        ("anchor", np.int64),
    ]
)
_SEGMENT_DDL = f"{DOC_KEY_DDL}, bucket bigint, start bigint, stop bigint, anchor bigint"


def remove_repeated_strings(docs: DataFrame, length: int = 200) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that occurs more than once in the corpus.

    Adds or replaces two columns: ``removed_spans``, the maximal removed spans as byte offsets into the UTF-8 text, and
    ``kept``, the remaining bytes. ``kept`` is binary because a span may split a character. The result is exact.

    All occurrences are removed, including the first. They may overlap or be in the same document, but never cross
    documents. Null text is treated as empty, text shorter than ``length`` is unchanged, and empty input gives empty
    output. Rows with the same text count as duplicates regardless of their ids, which may be null.

    Only segment offsets are shuffled at first; the bytes are shuffled only for buckets with more than one segment.
    """
    if length < 1:
        raise ValueError("The length must be at least one byte")
    texts = select_key_and_text(docs)
    hot_keys = _find_hot_buckets(texts, length)
    with scratch_tables() as save:
        segments = save(
            map_batches(
                texts,
                _SEGMENT_DDL,
                partial(_locate_segments, length=length, crowded=hot_keys),
            )
        )
        is_known_duplicate = F.col("bucket").isNull()
        counted = segments.filter(~is_known_duplicate).withColumn(
            "peers", F.expr("count(*) OVER (PARTITION BY bucket)")
        )
        candidates = (
            counted.filter("peers > 1")
            .groupBy(DOC_KEY_COLUMNS)
            .agg(F.collect_list(F.struct(*_SEGMENT.names)).alias("segments"))
        )
        with_bytes = map_batches(
            texts.join(save(candidates), DOC_KEY_COLUMNS),
            f"{_SEGMENT_DDL}, bytes binary",
            _copy_segments,
        )
        bucketed = with_bytes.repartition("bucket").sortWithinPartitions("bucket")
        spans = map_batches(
            bucketed,
            f"{DOC_KEY_DDL}, start bigint, stop bigint",
            partial(_find_repeated_spans, length=length),
        )
        spans = spans.union(segments.filter(is_known_duplicate).select(spans.columns))
        removed = keep(
            spans.groupBy(DOC_KEY_COLUMNS).agg(
                F.collect_list(F.struct("start", "stop")).alias("removed_spans")
            )
        )
    return annotate(
        with_findings(docs, removed),
        f"removed_spans {SPANS_TYPE}, kept binary",
        _remove_spans,
        "removed_spans",
    )


def _iter_segments(texts: Texts, length: int) -> Iterator[np.recarray]:
    """Yield segments that cover every window of the texts exactly once, one block of the buffer at a time."""
    ngram_size = max(1, length // 4)
    for offset in range(0, len(texts.data) - length + 1, BLOCK_BYTES):
        hashes = mix_hashes(
            PrefixHashes(
                texts.codes()[offset : offset + BLOCK_BYTES + length - 1]
            ).windows(ngram_size)
        )
        anchors = sliding_argmin(hashes, length - ngram_size + 1)
        text_bounds = texts.offsets - offset
        bounds = np.concatenate(
            [
                np.flatnonzero(run_start_mask(anchors)),
                text_bounds,
                text_bounds - length + 1,
            ]
        )
        bounds = distinct(bounds.clip(0, len(anchors)))
        starts = bounds[:-1] + offset
        stops = bounds[1:] + offset + length - 1
        anchors = anchors[bounds[:-1]]
        segments = np.rec.fromarrays(
            [hashes[anchors].view(np.int64), starts, stops, anchors + offset], _SEGMENT
        )
        yield segments[stops <= texts.offsets[texts.owners(starts) + 1]]


def _find_hot_buckets(texts: DataFrame, length: int) -> np.ndarray:
    """Sample the texts to find buckets with many distinct segments, such as those anchored in a common footer."""

    def extract_segments(batches: Batches) -> Iterator[list]:
        for block, _ in iter_text_blocks(batches):
            for segments in _iter_segments(block, length):
                yield [
                    segments.bucket,
                    list(block.slices(segments.start, segments.stop)),
                ]

    sample = map_batches(
        texts.select("text").sample(_SAMPLE_SHARE, seed=0),
        "bucket bigint, bytes binary",
        extract_segments,
    )
    counts = sample.groupBy("bucket").agg(
        F.count_distinct(F.xxhash64("bytes")).alias("variants")
    )
    hot_keys = (
        counts.filter(F.col("variants") >= _CROWDED_IN_SAMPLE)
        .orderBy(F.desc("variants"))
        .limit(_MAX_CROWDED)
    )
    return np.sort(hot_keys.toArrow()["bucket"].to_numpy())


class _CopyCounter:
    """Counts segment copies within a task to reduce shuffle volume: two copies are enough to detect a duplicate."""

    _SLOTS, _MAX_REMEMBERED = 1 << 23, 100_000

    def __init__(self) -> None:
        self._tally = np.zeros(self._SLOTS, np.uint8)
        self._copies = Counter()

    def is_surplus(self, texts: Texts, segments: np.recarray) -> np.ndarray:
        """Return a mask of the segments already emitted twice. Only segments in recurring buckets are tracked."""
        slots, inverse, counts = np.unique(
            segments.bucket % self._SLOTS, return_inverse=True, return_counts=True
        )
        self._tally[slots] = np.minimum(self._tally[slots] + counts, 3)
        recurring = np.flatnonzero(self._tally[slots][inverse] == 3)
        is_redundant = np.zeros(len(segments), bool)
        for index, content in zip(
            recurring, texts.slices(segments.start[recurring], segments.stop[recurring])
        ):
            if len(self._copies) > self._MAX_REMEMBERED:
                self._copies.clear()
            self._copies[content] += 1
            is_redundant[index] = self._copies[content] > 2
        return is_redundant


def _split_into_windows(
    texts: Texts, segments: np.recarray, length: int
) -> np.recarray:
    """Split segments into one segment per window, bucketed by the hash of the full window."""
    if not len(segments):
        return segments
    counts = segments.stop - segments.start - length + 1
    starts = np.repeat(
        segments.start - lengths_to_offsets(counts)[:-1], counts
    ) + np.arange(counts.sum())
    hashes = PrefixHashes(texts.codes()[starts[0] : starts[-1] + length])
    buckets = mix_hashes(
        hashes.of(starts - starts[0], starts - starts[0] + length)
    ).view(np.int64)
    return np.rec.fromarrays([buckets, starts, starts + length, starts], _SEGMENT)


def _locate_segments(
    batches: Batches, length: int, crowded: np.ndarray
) -> Iterator[list]:
    """Yield the segments to sort. Rows with a null bucket are spans this task has already identified as duplicates."""
    segment_counter = _CopyCounter()
    window_counter = _CopyCounter()
    for texts, rows in iter_text_blocks(batches):
        for segments in _iter_segments(texts, length):
            is_redundant = segment_counter.is_surplus(texts, segments)
            is_hot = np.searchsorted(
                crowded, segments.bucket, "right"
            ) > np.searchsorted(crowded, segments.bucket)
            windows = _split_into_windows(
                texts, segments[is_hot & ~is_redundant], length
            )
            is_redundant_window = window_counter.is_surplus(texts, windows)

            to_shuffle = np.concatenate(
                [segments[~is_hot & ~is_redundant], windows[~is_redundant_window]]
            )
            keys, doc_offsets = _locate_documents(texts, rows, to_shuffle["start"])
            yield [
                *keys,
                to_shuffle["bucket"],
                *(to_shuffle[name] - doc_offsets for name in _SEGMENT.names[1:]),
            ]

            redundant = np.concatenate(
                [segments[is_redundant], windows[is_redundant_window]]
            )
            duplicate_spans = texts.merged(redundant["start"], redundant["stop"])
            keys, doc_offsets = _locate_documents(texts, rows, duplicate_spans.starts)
            nulls = pa.nulls(len(duplicate_spans), pa.int64())
            yield [
                *keys,
                nulls,
                duplicate_spans.starts - doc_offsets,
                duplicate_spans.stops - doc_offsets,
                nulls,
            ]


def _locate_documents(
    texts: Texts, rows: pa.RecordBatch, positions: np.ndarray
) -> tuple[list[pa.Array], np.ndarray]:
    doc_indices = texts.owners(positions)
    return (
        rows.select(DOC_KEY_COLUMNS).take(doc_indices).columns,
        texts.offsets[doc_indices],
    )


def _copy_segments(batches: Batches) -> Iterator[list]:
    for texts, rows in iter_text_blocks(batches):
        doc_indices = np.repeat(
            np.arange(len(rows)), rows["segments"].value_lengths().to_numpy()
        )
        buckets, starts, stops, anchors = (
            field.to_numpy() for field in rows["segments"].flatten().flatten()
        )
        contents = list(
            texts.slices(
                starts + texts.offsets[doc_indices], stops + texts.offsets[doc_indices]
            )
        )
        yield [
            *rows.select(DOC_KEY_COLUMNS).take(doc_indices).columns,
            buckets,
            starts,
            stops,
            anchors,
            contents,
        ]


def _find_repeated_spans(batches: Batches, length: int) -> Iterator[list]:
    """Yield the span covered by each segment's repeated windows. It is contiguous because they share an anchor."""
    for rows in rebatch_by_key(batches, "bucket"):
        anchors = rows["anchor"].to_numpy()
        max_offsets, min_offsets = _find_repeated_window_offsets(
            Texts.of(rows["bytes"]),
            rows["bucket"].to_numpy(),
            anchors - rows["start"].to_numpy(),
            length,
        )
        found = max_offsets >= 0
        yield [
            *rows.select(DOC_KEY_COLUMNS).filter(found).columns,
            (anchors - max_offsets)[found],
            (anchors - min_offsets + length)[found],
        ]


def _find_repeated_window_offsets(
    segments: Texts, buckets: np.ndarray, before: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return how many bytes before the anchor each segment's first and last repeated windows start.

    The first offset is -1 if the segment has none. A window starting ``n`` bytes before the anchor is repeated if
    another segment matches both those ``n`` bytes and the ``length - n`` bytes from the anchor onwards.
    """
    codes = segments.codes()
    anchors = segments.offsets[:-1] + before
    after = segments.offsets[1:] - anchors
    forward = sort_suffixes(codes, anchors, after, buckets)
    backward = sort_suffixes(codes[::-1], len(codes) - anchors, before, buckets)

    def get_group_ids(
        bytes_before: int | np.ndarray, bytes_after: int | np.ndarray
    ) -> np.ndarray:
        return forward.classes(bytes_after) << 32 | backward.classes(bytes_before)

    group_ids = get_group_ids(before[backward.order], after[forward.order])
    _, unique_idx, inverse, counts = np.unique(
        group_ids, return_index=True, return_inverse=True, return_counts=True
    )
    upper_bounds = before[unique_idx]
    lower_bounds = length - after[unique_idx]
    max_offsets = np.where(counts > 1, upper_bounds, -1)
    min_offsets = np.where(counts > 1, lower_bounds, length)
    shares_bucket = _is_duplicated(buckets[unique_idx])
    for offset in range(upper_bounds[shares_bucket].max(initial=-1) + 1):
        candidates = np.flatnonzero(
            shares_bucket & (lower_bounds <= offset) & (offset <= upper_bounds)
        )
        hits = candidates[
            _is_duplicated(
                get_group_ids(offset, length - offset)[unique_idx[candidates]]
            )
        ]
        max_offsets[hits], min_offsets[hits] = np.maximum(
            max_offsets[hits], offset
        ), np.minimum(min_offsets[hits], offset)
    return max_offsets[inverse], min_offsets[inverse]


def _is_duplicated(values: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse] > 1


def _remove_spans(texts: Texts, spans: pa.ListArray) -> list:
    removed = texts.read_spans(spans)
    return [texts.write_spans(removed), texts.without(removed).to_arrow()]
