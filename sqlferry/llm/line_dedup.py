"""Corpus-wide line and paragraph deduplication that keeps the first occurrence."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sqlferry.llm.frames import (
    DOC_KEY_COLUMNS,
    DOC_KEY_DDL,
    MAX_RANK,
    Batches,
    Materializer,
    annotate,
    keep,
    select_key_and_text,
    map_batches,
    scratch_tables,
    split_by_bloom_filter,
    with_findings,
)
from sqlferry.llm.hashing import (
    PrefixHashes,
    run_start_mask,
    mix_hashes,
    sliding_argmin,
)
from sqlferry.llm.hot_keys import HotKeys
from sqlferry.llm.texts import (
    ALPHANUMERIC,
    SPANS_TYPE,
    Spans,
    Texts,
    lengths_to_offsets,
    iter_text_blocks,
)

LINES = rb"\n"
PARAGRAPHS = rb"\n(?:[ \t\r]*\n)+"

_DIGEST = ["digest_high", "digest_low"]
_PLACE = ["rank", *DOC_KEY_COLUMNS, "start", "stop"]
# ``before`` and ``after`` are the bytes of context on each side of a phrase, covering the passages that selected it.
_UNITS = (
    f"rank bigint, {DOC_KEY_DDL}, start bigint, stop bigint, before bigint, after bigint, "
    "digest_high bigint, digest_low bigint"
)


def remove_repeated_lines(
    docs: DataFrame,
    separator: bytes = LINES,
    min_words: int = 1,
    passage_words: int | None = 50,
    rank: Column | None = None,
) -> DataFrame:
    """Remove every unit of text that also occurs earlier in the corpus.

    A unit is a segment delimited by ``separator`` with at least ``min_words`` words. Units are compared by their words,
    ignoring case, Unicode composition, whitespace and ASCII punctuation. The first occurrence is kept, ordered by the
    integer ``rank``, then ``doc_id``, then position in the text.

    Line digests miss a passage pasted into the middle of a line, so phrases of ``passage_words // 2 + 1`` words are
    also treated as units. They are selected by winnowing, so every passage of ``passage_words`` words contains one. If
    words remain next to a duplicate phrase, all passages around its occurrences are compared as well. As a result, a
    later copy of at least ``passage_words`` words is removed in full, while a shorter copy loses only the units it
    contains. Set ``passage_words`` to ``None`` to disable passage matching.

    Adds or replaces ``removed_spans`` (code point offsets into the original text) and ``kept_text`` (null if the text
    is null). Null ranks and ids sort last. Rows with the same id and text are treated as one document and get the same
    result; other ties are broken by text hash. Empty input produces empty output.
    """
    if min_words < 1 or (passage_words is not None and passage_words < 1):
        raise ValueError("A unit needs at least one word")
    rank = F.coalesce(
        (F.lit(0) if rank is None else rank).cast("bigint"), F.lit(MAX_RANK)
    )
    texts = select_key_and_text(docs, rank.alias("rank"))
    find_units = partial(
        _extract_units,
        separator=re.compile(separator),
        min_words=min_words,
        passage_words=passage_words,
    )
    with scratch_tables() as save:
        duplicates, hot_keys = _find_duplicate_units(
            save(map_batches(texts, _UNITS, find_units)), save
        )
        if passage_words:
            duplicates = save(duplicates)
            candidate_spans = save(_find_candidate_spans(duplicates, hot_keys))
            candidate_docs, _ = split_by_bloom_filter(
                texts, candidate_spans.select(DOC_KEY_COLUMNS)
            )
            find_passages = partial(_extract_passages, passage_words=passage_words)
            passages = save(
                map_batches(
                    candidate_docs.join(candidate_spans.hint("merge"), DOC_KEY_COLUMNS),
                    _UNITS,
                    find_passages,
                )
            )
            duplicates = duplicates.union(_find_duplicate_units(passages, save)[0])
        removed_spans = keep(
            _merge_spans(duplicates.filter("is_later"), "removed_spans")
        )
    deduped = annotate(
        with_findings(docs, removed_spans),
        f"removed_spans {SPANS_TYPE}, kept_text binary",
        _remove_spans,
        "removed_spans",
    )
    return deduped.withColumn(
        "kept_text",
        F.when(F.col("text").isNotNull(), F.col("kept_text").cast("string")),
    )


def _find_duplicate_units(
    found: DataFrame, save: Materializer
) -> tuple[DataFrame, HotKeys]:
    """Return all occurrences of duplicate units, with ``is_later`` marking those to remove, and the hot digests.

    Most digests are rare, so a groupBy and join would shuffle nearly every unit twice; a window needs one shuffle.
    Hot digests bypass the window to avoid skew. Their number is bounded, so their aggregates are broadcast instead.
    """
    has_digest = F.col("digest_high").isNotNull()
    hot_keys = HotKeys.estimated(found.filter(has_digest), _DIGEST)
    is_rare = has_digest & ~hot_keys.is_hot()
    units = _with_first_occurrence_by_window(found.filter(is_rare))
    remaining = found.filter(~is_rare)
    if hot_keys.salts:
        remaining = save(remaining)
        units = units.unionByName(
            _with_first_occurrence_by_broadcast(remaining.filter(has_digest), save)
        )
    is_later = F.expr(
        "doc_rank != first.doc_rank OR text_hash != first.text_hash OR start >= first.stop"
    )
    duplicates = units.filter("occurrences > 1").select(
        *found.columns, is_later.alias("is_later")
    )
    local_duplicates = remaining.filter(~has_digest)
    return (
        duplicates.union(local_duplicates.withColumn("is_later", F.lit(True))),
        hot_keys,
    )


def _with_first_occurrence_by_window(units: DataFrame) -> DataFrame:
    """Add each digest's ``first`` position and ``occurrences`` count using a window."""
    ordered_window = Window.partitionBy(_DIGEST).orderBy(_PLACE)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # A struct passed to F.first would be built before the shuffle and shuffled along with its source columns.
    first = F.struct(*(F.first(name).over(full_window).alias(name) for name in _PLACE))
    return units.withColumns(
        {"first": first, "occurrences": F.count("*").over(full_window)}
    )


def _with_first_occurrence_by_broadcast(
    units: DataFrame, save: Materializer
) -> DataFrame:
    """Add ``first`` and ``occurrences`` by broadcast join, without shuffling the units. Assumes few distinct digests."""
    digest_stats = units.groupBy(_DIGEST).agg(
        F.min(F.struct(*_PLACE)).alias("first"), F.count("*").alias("occurrences")
    )
    return units.join(F.broadcast(save(digest_stats)), _DIGEST)


def _find_candidate_spans(duplicates: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Return the spans of each document to search for duplicate passages.

    If a later occurrence of a phrase has context outside the spans already marked for removal, the context of every
    occurrence is included. The first occurrence is not enough, because two later ones may share words that it lacks.
    """
    context = F.struct(
        F.expr("start - before").alias("start"), F.expr("stop + after").alias("stop")
    )
    doc_window = Window.partitionBy(DOC_KEY_COLUMNS).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    removals = duplicates.filter("is_later").withColumn(
        "opens_cut", F.col("start") > F.coalesce(prev_max_stop, F.lit(-1))
    )
    removals = removals.withColumn(
        "cut_start", F.max(F.when(F.col("opens_cut"), F.col("start"))).over(doc_window)
    )
    removals = removals.withColumn(
        "cut_stop",
        F.max("stop").over(Window.partitionBy(*DOC_KEY_COLUMNS, "cut_start")),
    )
    boundary_units = removals.filter(
        (context["start"] < F.col("cut_start")) | (context["stop"] > F.col("cut_stop"))
    )
    occurrences = hot_keys.join(
        duplicates, boundary_units.select(_DIGEST).distinct(), DOC_KEY_COLUMNS
    )
    return _merge_spans(
        occurrences.withColumns({"start": context["start"], "stop": context["stop"]}),
        "stretches",
    )


def _merge_spans(spans: DataFrame, name: str) -> DataFrame:
    """Merge overlapping or adjacent spans per document, so a long duplicate is one span instead of one per word.

    With starts and stops sorted independently, there is a gap wherever a start exceeds the previous stop.
    """
    bounds = spans.groupBy(DOC_KEY_COLUMNS).agg(
        *(
            F.sort_array(F.collect_list(bound)).alias(bound)
            for bound in ("start", "stop")
        )
    )
    starts = F.filter(
        "start", lambda start, i: F.coalesce(start > F.get("stop", i - 1), F.lit(True))
    )
    stops = F.filter(
        "stop", lambda stop, i: F.coalesce(stop < F.get("start", i + 1), F.lit(True))
    )
    return bounds.select(
        *DOC_KEY_COLUMNS, F.arrays_zip(starts, stops).cast(SPANS_TYPE).alias(name)
    )


def _extract_units(
    batches: Batches, separator: re.Pattern, min_words: int, passage_words: int | None
) -> Iterator[list]:
    """Yield unit records for each text's lines or paragraphs and its selected phrases."""
    for texts, rows in iter_text_blocks(batches):
        words = texts.words(ALPHANUMERIC)
        normalised = _normalise_words(texts.spaced(words, ALPHANUMERIC))
        yield from _build_unit_records(
            texts, rows, normalised, _split_units(texts, words, separator, min_words)
        )
        if passage_words:
            yield from _build_unit_records(
                texts,
                rows,
                normalised,
                *_phrase_units(words, normalised, passage_words),
            )


def _extract_passages(batches: Batches, passage_words: int) -> Iterator[list]:
    """Yield unit records for every window of ``passage_words`` words within the spans in the ``stretches`` column."""
    for texts, rows in iter_text_blocks(batches):
        words = texts.words(ALPHANUMERIC)
        candidate_spans = texts.read_spans(rows["stretches"])
        normalised = _normalise_words(texts.spaced(words, ALPHANUMERIC))
        word_starts, word_stops = np.searchsorted(
            words.starts, [candidate_spans.starts, candidate_spans.stops]
        )
        counts = np.maximum(word_stops - word_starts - passage_words + 1, 0)
        starts = np.arange(counts.sum()) + np.repeat(
            word_starts - lengths_to_offsets(counts)[:-1], counts
        )
        yield from _build_unit_records(
            texts,
            rows,
            normalised,
            _word_ranges_to_units(words, starts, starts + passage_words),
        )


def _build_unit_records(
    texts: Texts,
    rows: pa.RecordBatch,
    normalised: Texts,
    units: np.ndarray,
    contexts: np.ndarray | None = None,
) -> Iterator[list]:
    """Yield each unit's document key, byte offsets, context size and a 128-bit digest of its normalised words.

    Units whose entire context is duplicated within the block are resolved locally and emitted with a null digest, so
    even a very common line enters the shuffle only about once per block.
    """
    digests = _hash_units(normalised, units)
    contexts, context_digests = (
        (units, digests)
        if contexts is None
        else (contexts, _hash_units(normalised, contexts))
    )
    is_local_duplicate = _is_later_occurrence(
        _locate_spans(texts, rows, *contexts[:2]), context_digests
    )
    columns = np.vstack(
        [
            _locate_spans(texts, rows, *units[:2]),
            units[0] - contexts[0],
            contexts[1] - units[1],
            digests,
        ]
    )
    yield [column[~is_local_duplicate] for column in columns]
    duplicates = texts.merged(*contexts[:2, is_local_duplicate])
    yield [
        *_locate_spans(texts, rows, duplicates.starts, duplicates.stops),
        *[pa.nulls(len(duplicates), pa.int64())] * 4,
    ]


def _hash_units(normalised: Texts, units: np.ndarray) -> np.ndarray:
    """Return a (2, n) array with the high and low 64 bits of each unit's digest."""
    unit_bytes = normalised.slices(*normalised.offsets[units[2:]])
    return (
        np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, unit_bytes)), np.int64)
        .reshape(-1, 2)
        .T
    )


def _locate_spans(
    texts: Texts, rows: pa.RecordBatch, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return a (5, n) array with each span's document rank and key, and its document-relative start and stop."""
    doc_indices = texts.owners(starts)
    doc_columns = [
        rows[name].to_numpy()[doc_indices] for name in ("rank", *DOC_KEY_COLUMNS)
    ]
    return np.stack(
        [
            *doc_columns,
            starts - texts.offsets[doc_indices],
            stops - texts.offsets[doc_indices],
        ]
    )


def _is_later_occurrence(places: np.ndarray, digests: np.ndarray) -> np.ndarray:
    """Return a mask of units whose digest first occurs in another document or in an earlier, non-overlapping span."""
    order = np.lexsort([*places[::-1], *digests])
    is_group_start = run_start_mask(digests[0, order]) | run_start_mask(
        digests[1, order]
    )
    first = np.empty_like(places)
    first[:, order] = places[:, order[is_group_start][np.cumsum(is_group_start) - 1]]
    return np.any(first[1:3] != places[1:3], axis=0) | (first[4] <= places[3])


def _normalise_words(words: Texts) -> Texts:
    casefolded = unicodedata.normalize(
        "NFC", words.data.decode(errors="surrogateescape").casefold()
    )
    data = casefolded.encode(errors="surrogateescape")
    return Texts(
        data,
        np.append(0, np.flatnonzero(np.frombuffer(data, np.uint8) == ord(" ")) + 1),
    )


def _split_units(
    texts: Texts, words: Spans, separator: re.Pattern, min_words: int
) -> np.ndarray:
    """Return the byte range (including the trailing separator) and word range of each line or paragraph."""
    doc_bounds = pairwise(texts.offsets.tolist())
    breaks = [
        match.end()
        for start, stop in doc_bounds
        for match in separator.finditer(texts.data, start, stop)
    ]
    bounds = np.sort(np.append(texts.offsets, np.array(breaks, np.int64)))
    word_bounds = np.searchsorted(words.starts, bounds)
    return np.stack([bounds[:-1], bounds[1:], word_bounds[:-1], word_bounds[1:]])[
        :, np.diff(word_bounds) >= min_words
    ]


def _phrase_units(
    words: Spans, normalised: Texts, passage_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte and word ranges of each passage's minimum-hash phrase and of that phrase's context.

    The context covers all passages that selected the phrase.
    """
    length = passage_words // 2 + 1
    hashes = mix_hashes(
        PrefixHashes(normalised.codes()).of(
            normalised.offsets[:-length], normalised.offsets[length:]
        )
    )
    starts = sliding_argmin(hashes, passage_words - length + 1)
    doc_indices = words.owners()
    passages = np.flatnonzero(
        doc_indices[: len(starts)] == doc_indices[passage_words - 1 :]
    )
    is_context_start = run_start_mask(starts[passages])
    earliest = passages[is_context_start]
    latest = passages[np.roll(is_context_start, -1)]
    starts = starts[earliest]
    return _word_ranges_to_units(words, starts, starts + length), _word_ranges_to_units(
        words, earliest, latest + passage_words
    )


def _word_ranges_to_units(
    words: Spans, word_starts: np.ndarray, word_stops: np.ndarray
) -> np.ndarray:
    return np.stack(
        [
            words.starts[word_starts],
            words.stops[word_stops - 1],
            word_starts,
            word_stops,
        ]
    )


def _remove_spans(texts: Texts, spans: pa.ListArray) -> list:
    removed_spans = texts.read_spans(spans)
    return [
        texts.write_spans(removed_spans, code_points=True),
        texts.without(removed_spans).to_arrow(),
    ]
