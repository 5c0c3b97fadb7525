"""Vectorized rolling hashes over array slices, for use inside a task."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15

_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)
_POWERS_PER_ROW = 1024


def _powers(base: int, count: int) -> np.ndarray:
    """Return powers 1 to ``count`` of ``base``. An outer product is faster than one long cumulative product."""
    row = np.cumprod(np.full(_POWERS_PER_ROW, base, np.uint64))
    return np.outer(
        row[-1] ** np.arange(count // _POWERS_PER_ROW + 1, dtype=np.uint64), row
    ).ravel()[:count]


class PrefixHashes:
    """Polynomial prefix hashes of an array, modulo 2**64, for hashing any slice in constant time."""

    def __init__(self, symbols: np.ndarray, base: int = BASE) -> None:
        self._sums = _powers(base, len(symbols) + 1)
        self._sums[1:] *= symbols + 1
        np.cumsum(self._sums, out=self._sums)
        self._inverse_powers = _powers(pow(base, -1, 2**64), len(self._sums))

    def of(self, starts: np.ndarray | slice, stops: np.ndarray | slice) -> np.ndarray:
        """Return the position-independent hash of ``symbols[start:stop]`` for each (start, stop) pair."""
        return (self._sums[stops] - self._sums[starts]) * self._inverse_powers[starts]

    def windows(self, width: int) -> np.ndarray:
        """Return the hash of each sliding window of ``width`` symbols, in order."""
        return self.of(slice(None, -width), slice(width, None))


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer so that all bits of each hash are equally well distributed."""
    hashes = (hashes ^ (hashes >> 32)) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> 29)


def sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each window of ``width`` hashes. Identical windows pick the same offset."""
    minima = (hashes & ~_LOW_32_BITS_MASK) | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return (minima & _LOW_32_BITS_MASK).view(np.int64)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and for each value that differs from the previous one."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted unique values."""
    values = np.sort(values)
    return values[run_start_mask(values)]
