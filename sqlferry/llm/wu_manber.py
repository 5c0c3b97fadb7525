"""Wu-Manber multi-pattern matching over words instead of characters."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from sqlferry.llm.hashing import PrefixHashes, mix_hashes
from sqlferry.llm.texts import ALPHANUMERIC, Texts

BLOCK_WORDS = 3

# The text is split into short lanes scanned in lockstep, so one vectorized operation shifts all of them.
_LANE_WORDS = 64


class TokenizedTexts:
    """Texts split into words: runs of letters, digits and non-ASCII characters, with ASCII letters lowercased."""

    def __init__(self, texts: Texts) -> None:
        self.words = texts.words(ALPHANUMERIC)
        self.spelling = texts.lower().spaced(self.words, ALPHANUMERIC)
        self._hashes = PrefixHashes(self.spelling.codes())

    def extent(self, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte ranges in ``spelling`` of the ``length``-word phrases at the word indices ``starts``."""
        return self.spelling.offsets[starts], self.spelling.offsets[starts + length]

    def hashes(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Return a 32-bit hash of each ``length``-word phrase at the word indices ``starts``."""
        return mix_hashes(self._hashes.of(*self.extent(starts, length))) >> 32


class PatternTable:
    """Shift table and hash buckets for all ``length``-word phrases in the ``source`` texts selected by ``mask``."""

    def __init__(self, source: TokenizedTexts, length: int, mask: np.ndarray) -> None:
        self.length = length
        self._block = min(BLOCK_WORDS, (length + 1) // 2)
        text_ids = source.words.owners()
        starts = np.flatnonzero(
            mask[text_ids]
            & (np.arange(len(text_ids)) + length <= source.words.offsets[text_ids + 1])
        )

        # A window can safely shift by the minimum distance from its last block to the end of any pattern containing it.
        max_shift = length - self._block + 1
        self._shifts = np.full(
            8 * int(mask[text_ids].sum()) + 1, max_shift, np.min_scalar_type(max_shift)
        )
        for offset in range(max_shift):
            self._shifts[
                source.hashes(starts + offset, self._block) % len(self._shifts)
            ] = (max_shift - 1 - offset)

        keys = self._bucket_keys(source, starts)
        order = np.argsort(keys)
        self._keys = keys[order]
        self._owners = text_ids[starts[order]].astype(np.int32)
        self._extents = np.stack(source.extent(starts[order], length), axis=1).astype(
            np.int32
        )
        self._spelling = source.spelling.data

    def search(self, text: TokenizedTexts) -> Iterator[tuple[int, frozenset[int]]]:
        """Yield each match's starting word index and the indices of the source texts containing the pattern.

        Matches never cross text boundaries.
        """
        starts = self._stopping_places(text)
        text_ends = text.words.offsets[
            np.searchsorted(text.words.offsets, starts, "right")
        ]
        keys = self._bucket_keys(text, starts)
        lows = np.searchsorted(self._keys, keys)
        highs = np.searchsorted(self._keys, keys, "right")
        candidates = np.stack(
            [starts, *text.extent(starts, self.length), lows, highs], axis=1
        )
        match_cache = {}
        for word_index, start, stop, low, high in candidates[
            (lows < highs) & (starts + self.length <= text_ends)
        ].tolist():
            window = text.spelling.data[start:stop]
            if window not in match_cache:
                bucket = zip(
                    self._owners[low:high].tolist(), self._extents[low:high].tolist()
                )
                match_cache[window] = frozenset(
                    text_id
                    for text_id, span in bucket
                    if self._spelling[slice(*span)] == window
                )
            if match_cache[window]:
                yield word_index, match_cache[window]

    def _suffix_hashes(self, phrases: TokenizedTexts, starts: np.ndarray) -> np.ndarray:
        return phrases.hashes(starts + self.length - self._block, self._block)

    def _bucket_keys(self, phrases: TokenizedTexts, starts: np.ndarray) -> np.ndarray:
        """Build lookup keys: the suffix block hash selects a bucket and the prefix block hash filters its patterns."""
        return self._suffix_hashes(phrases, starts) << 32 | phrases.hashes(
            starts, self._block
        )

    def _stopping_places(self, text: TokenizedTexts) -> np.ndarray:
        """Return the starting word indices of candidate windows, those with a shift of zero."""
        num_windows = max(0, len(text.words) - self.length + 1)
        cursors = np.arange(0, num_windows, _LANE_WORDS)
        limits = np.minimum(cursors + _LANE_WORDS, num_windows)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[
                self._suffix_hashes(text, cursors) % len(self._shifts)
            ]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, limits = cursors[cursors < limits], limits[cursors < limits]
        return np.concatenate(candidates)
