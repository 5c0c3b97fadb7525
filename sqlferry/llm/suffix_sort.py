"""Suffix array construction using a mergesort that compares suffixes by binary search over prefix hashes."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import count

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from sqlferry.llm.hashing import BASE, PrefixHashes, run_start_mask


@dataclass(frozen=True)
class SuffixArray:
    """Suffix indices in sorted order, with their longest common prefix (LCP) array.

    ``common`` holds each suffix's LCP length with its predecessor, or -1 at the start of a bucket.
    """

    order: np.ndarray
    common: np.ndarray

    def classes(self, length: int | np.ndarray) -> np.ndarray:
        """Return a group id per suffix, shared by suffixes with the same bucket and the same first ``length`` bytes."""
        group_ids = np.empty_like(self.order)
        group_ids[self.order] = np.cumsum(self.common < length)
        return group_ids


def sort_suffixes(
    codes: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    buckets: np.ndarray,
    bases: Iterable[int] | None = None,
) -> SuffixArray:
    """Sort the suffixes ``codes[start:start + length]`` within each run of equal ``buckets``.

    The order is verified against the actual bytes. If a hash collision corrupted it, the sort is retried with the next
    of the odd hash ``bases``, so the result is always exact.
    """
    is_bucket_start = run_start_mask(buckets)
    non_first = np.flatnonzero(~is_bucket_start)
    for base in bases or count(BASE, 8):
        suffixes = _HashedSuffixes(codes, starts, lengths, base)
        order = _mergesort(suffixes, is_bucket_start)
        lcp = np.full(len(order), -1)
        lcp[non_first] = suffixes.common_extension(
            order[non_first - 1], order[non_first]
        )
        if suffixes.confirm(order[non_first - 1], order[non_first], lcp[non_first]):
            return SuffixArray(order, lcp)
    raise ValueError("Every hash base gave a collision")


class _HashedSuffixes:
    """Vectorized suffix comparisons. Each method takes two arrays of suffix indices and compares them pairwise."""

    def __init__(
        self, codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, base: int
    ) -> None:
        self._starts = starts
        self._lengths = lengths
        self._hashes = PrefixHashes(codes, base)
        self._width = lengths.max(initial=0) + 1
        self._codes = np.pad(codes, (0, self._width))

    def common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Find each pair's LCP length by binary search. Full matches are common, so the full length is tried first."""
        low = np.zeros(len(left), np.int64)
        high = np.minimum(self._lengths[left], self._lengths[right])
        left = self._starts[left]
        right = self._starts[right]
        active = np.flatnonzero(high)
        probe = high[active]
        while len(active):
            left_pos, right_pos = left[active], right[active]
            is_match = self._hashes.of(left_pos, left_pos + probe) == self._hashes.of(
                right_pos, right_pos + probe
            )
            low[active[is_match]], high[active[~is_match]] = (
                probe[is_match],
                probe[~is_match] - 1,
            )
            active = active[low[active] < high[active]]
            probe = (low[active] + high[active] + 1) >> 1
        return low

    def in_order(
        self, left: np.ndarray, right: np.ndarray, lcp: np.ndarray
    ) -> np.ndarray:
        """Return whether each left suffix is <= the right one, based on the byte after their common prefix."""
        is_byte_less = (
            self._codes[self._starts[left] + lcp]
            < self._codes[self._starts[right] + lcp]
        )
        return (lcp == self._lengths[left]) | (
            (lcp < self._lengths[right]) & is_byte_less
        )

    def confirm(self, left: np.ndarray, right: np.ndarray, lcp: np.ndarray) -> bool:
        """Check against the actual bytes that every pair is in order and shares exactly ``lcp`` leading bytes."""
        windows = sliding_window_view(self._codes, self._width)
        mismatches = windows[self._starts[left]] != windows[self._starts[right]]
        mismatches[:, -1] = True
        return bool(
            np.all((mismatches.argmax(axis=1) >= lcp) & self.in_order(left, right, lcp))
        )


def _mergesort(suffixes: _HashedSuffixes, is_bucket_start: np.ndarray) -> np.ndarray:
    """Run a bottom-up mergesort on all buckets at once, merging each right run into its left run by binary search."""
    order = np.arange(len(is_bucket_start))
    bucket_positions = order - np.maximum.accumulate(order * is_bucket_start)
    for level in range(int(bucket_positions.max(initial=0)).bit_length()):
        width = 1 << level
        in_right_run = bucket_positions & width > 0
        right_suffixes = order[in_right_run]
        run_positions = bucket_positions[in_right_run] & (width - 1)
        high = np.flatnonzero(in_right_run) - run_positions
        low = high - width
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) >> 1
            pair = order[middle], right_suffixes[active]
            sorts_after = suffixes.in_order(*pair, suffixes.common_extension(*pair))
            low[active[sorts_after]], high[active[~sorts_after]] = (
                middle[sorts_after] + 1,
                middle[~sorts_after],
            )
        # The running maximum keeps the result a permutation even if a hash collision corrupted a binary search.
        is_right_slot = np.zeros(len(order), bool)
        is_right_slot[np.maximum.accumulate(low) + run_positions] = True
        order[~is_right_slot], order[is_right_slot] = (
            order[~in_right_run],
            right_suffixes,
        )
    return order
