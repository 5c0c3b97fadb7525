"""Word shingling, and a corpus-wide ordering that sorts rare shingles first."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame

from sqlferry.llm.frames import Batches, lean, map_batches
from sqlferry.llm.hashing import PrefixHashes, distinct, mix_hashes
from sqlferry.llm.texts import NOT_SPACE, Texts, lengths_to_offsets, iter_text_blocks

# Number of hash buckets for the shingle and word counts, and the slice size used to sum them across tasks.
_SHINGLE_SLOTS = 1 << 21
_WORD_SLOTS = 1 << 19
_SLICE = 1 << 10


class Shingles:
    """The ``width``-word shingles of a batch of texts. A shorter text has a single shingle of all its words."""

    def __init__(self, texts: Texts, width: int) -> None:
        words = texts.words(NOT_SPACE)
        word_hashes = texts.lower().hashes(words)
        self.word_slots = word_hashes.view(np.int64) & (_WORD_SLOTS - 1)
        counts = np.maximum(words.counts() - width + 1, words.counts() > 0)
        self._offsets = lengths_to_offsets(counts)
        self.firsts = np.repeat(
            words.offsets[:-1] - self._offsets[:-1], counts
        ) + np.arange(self._offsets[-1])
        self.afters = self.firsts + np.repeat(np.minimum(words.counts(), width), counts)
        self.hashes = mix_hashes(
            PrefixHashes(word_hashes).of(self.firsts, self.afters)
        ).view(np.int64)

    def sets(self, values: np.ndarray | None = None) -> list[np.ndarray]:
        """Return each text's distinct shingle hashes, or per-shingle ``values`` if given, in ascending order."""
        values = self.hashes if values is None else values
        return [
            distinct(values[start:stop])
            for start, stop in pairwise(self._offsets.tolist())
        ]


@dataclass(frozen=True, eq=False)
class RarityOrder:
    """Orders shingles by how far their hash bucket's count exceeds the median, then by word frequency, then by hash.

    The first sort key puts boilerplate and text shared by near-duplicates last. The second still identifies rare
    shingles when the corpus is large enough to saturate every bucket. The ordering does not affect the join result.
    """

    excess: np.ndarray
    word_commonness: np.ndarray

    def sorted_sets(self, shingles: Shingles) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingles in this order, encoded as a word frequency score above a 56-bit hash."""
        prefix_sums = lengths_to_offsets(self.word_commonness[shingles.word_slots])
        mean_log_freq = (
            prefix_sums[shingles.afters] - prefix_sums[shingles.firsts]
        ) // (shingles.afters - shingles.firsts)
        for tokens in shingles.sets(
            mean_log_freq << 56 | shingles.hashes & (2**56 - 1)
        ):
            yield tokens[
                np.argsort(self.excess[tokens & (_SHINGLE_SLOTS - 1)], kind="stable")
            ]


def measure_rarity(texts: DataFrame, width: int) -> RarityOrder:
    """Build a fixed-size :class:`RarityOrder` from the word and shingle counts of all ``texts``."""

    def count_partition(batches: Batches) -> Iterator[list]:
        counts = np.zeros(_SHINGLE_SLOTS + _WORD_SLOTS, np.uint32)
        for block, _ in iter_text_blocks(batches):
            shingles = Shingles(block, width)
            np.add.at(counts, shingles.hashes & (_SHINGLE_SLOTS - 1), np.uint32(1))
            np.add.at(counts, shingles.word_slots + _SHINGLE_SLOTS, np.uint32(1))
        slices = counts.reshape(-1, _SLICE)
        nonzero_slice_ids = np.flatnonzero(slices.any(axis=1))
        yield [nonzero_slice_ids, [row.tobytes() for row in slices[nonzero_slice_ids]]]

    def merge_counts(batches: Batches) -> Iterator[list]:
        sums = defaultdict(lambda: np.zeros(_SLICE))
        for batch in batches:
            for slice_id, counts in zip(batch["slice"].to_pylist(), batch["counts"]):
                sums[slice_id] += np.frombuffer(counts.as_buffer(), np.uint32)
        yield [
            list(sums),
            [total.astype(np.float32).tobytes() for total in sums.values()],
        ]

    schema = "slice int, counts binary"
    slices = map_batches(
        map_batches(texts.select("text"), schema, count_partition).repartition("slice"),
        schema,
        merge_counts,
    )
    totals = np.zeros(_SHINGLE_SLOTS + _WORD_SLOTS, np.float32)
    with lean(texts.sparkSession):
        for slice_id, counts in slices.collect():
            totals.reshape(-1, _SLICE)[slice_id] = np.frombuffer(counts, np.float32)
    shingle_counts = totals[:_SHINGLE_SLOTS]
    word_counts = totals[_SHINGLE_SLOTS:]
    excess = np.maximum(shingle_counts - max(1, np.median(shingle_counts)), 0)
    return RarityOrder(
        (4 * np.log2(1 + excess)).astype(np.uint8),
        (2 * np.log2(1 + word_counts)).astype(np.uint8),
    )
