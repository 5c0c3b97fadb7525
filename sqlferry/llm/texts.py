"""The texts of an Arrow batch as one contiguous buffer, for vectorized processing within a task."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sqlferry.llm.hashing import PrefixHashes, mix_hashes

BLOCK_BYTES = 1 << 19
SPANS_TYPE = "array<struct<start: bigint, stop: bigint>>"


def build_byte_table(*patterns: bytes) -> bytes:
    """Build a lookup table for :meth:`Texts.classes` that sets bit ``i`` for bytes matching pattern ``i``."""
    return bytes(
        sum(
            1 << bit
            for bit, pattern in enumerate(patterns)
            if re.fullmatch(pattern, bytes([code]))
        )
        for code in range(256)
    )


NOT_SPACE = build_byte_table(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = build_byte_table(rb"[0-9A-Za-z\x80-\xFF]")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets in a concatenated buffer, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


@dataclass(frozen=True)
class Spans:
    """Sorted, disjoint byte ranges in a :class:`Texts` buffer. Spans of text ``i`` start at index ``offsets[i]``."""

    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        """Return the number of spans in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each span."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts())

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-span ``values`` for each text."""
        return np.bincount(self.owners(), values, len(self.offsets) - 1)


@dataclass(frozen=True)
class Texts:
    """Concatenated UTF-8 texts. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, array: pa.Array) -> Texts:
        """Create an instance from an Arrow string or binary array. Nulls become empty texts."""
        array = array.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        return cls(
            data[offsets[0] : offsets[-1]].to_pybytes() if data else b"",
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def to_arrow(self) -> pa.Array:
        """Return the texts as an Arrow binary array."""
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)

    def codes(self) -> np.ndarray:
        """Return the buffer as a ``uint8`` array."""
        return np.frombuffer(self.data, np.uint8)

    def classes(self, table: bytes) -> np.ndarray:
        """Map each byte through a lookup table from :func:`build_byte_table`."""
        return np.frombuffer(self.data.translate(table), np.uint8)

    def lower(self) -> Texts:
        """Return the texts with ASCII letters lowercased."""
        return Texts(self.data.lower(), self.offsets)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def slices(self, starts: np.ndarray, stops: np.ndarray) -> Iterator[bytes]:
        """Yield the bytes of each range."""
        return (
            self.data[start:stop]
            for start, stop in zip(starts.tolist(), stops.tolist())
        )

    def words(self, table: bytes) -> Spans:
        """Return the maximal runs of bytes within each text that match a single-pattern lookup ``table``."""
        in_word = self.classes(table).view(bool)
        is_boundary = np.ones(len(in_word) + 1, bool)
        is_boundary[1:-1] = in_word[1:] != in_word[:-1]
        is_boundary[self.offsets] = True
        starts = np.flatnonzero(is_boundary[:-1] & in_word)
        return Spans(
            starts,
            np.flatnonzero(is_boundary[1:] & in_word) + 1,
            np.searchsorted(starts, self.offsets),
        )

    def hashes(self, spans: Spans) -> np.ndarray:
        """Return a 64-bit hash of each span's bytes."""
        return mix_hashes(PrefixHashes(self.codes()).of(spans.starts, spans.stops))

    def spaced(self, words: Spans, table: bytes) -> Texts:
        """Return each of ``self.words(table)`` as a space-terminated text, so that a phrase is a contiguous slice."""
        offsets = lengths_to_offsets(words.stops - words.starts + 1)
        in_word = np.ones(offsets[-1], bool)
        in_word[offsets[1:] - 1] = False
        codes = np.full(offsets[-1], ord(" "), np.uint8)
        codes[in_word] = self.codes()[self.classes(table).view(bool)]
        return Texts(codes.tobytes(), offsets)

    def merged(self, starts: np.ndarray, stops: np.ndarray) -> Spans:
        """Merge overlapping or adjacent ranges within each text. Ranges must be non-empty and must not cross texts."""
        order = np.argsort(starts)
        starts = starts[order]
        max_stops = np.maximum.accumulate(stops[order])
        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = (starts[1:] > max_stops[:-1]) | (
            np.diff(self.owners(starts)) > 0
        )
        starts = starts[is_boundary[:-1]]
        return Spans(
            starts, max_stops[is_boundary[1:]], np.searchsorted(starts, self.offsets)
        )

    def read_spans(self, span_lists: pa.ListArray) -> Spans:
        """Convert a :data:`SPANS_TYPE` column of byte offsets relative to each text into merged spans."""
        text_offsets = np.repeat(
            self.offsets[:-1], span_lists.value_lengths().fill_null(0).to_numpy()
        )
        starts, stops = (
            field.to_numpy() + text_offsets for field in span_lists.flatten().flatten()
        )
        return self.merged(starts, stops)

    def write_spans(self, spans: Spans, code_points: bool = False) -> pa.ListArray:
        """Convert spans into a :data:`SPANS_TYPE` column of byte or code point offsets relative to each text."""
        positions = np.stack([self.offsets[spans.owners()], spans.starts, spans.stops])
        if code_points:
            positions -= np.searchsorted(
                np.flatnonzero(self.codes() >> 6 == 0b10), positions
            )
        pairs = pa.StructArray.from_arrays(
            list(positions[1:] - positions[0]), ["start", "stop"]
        )
        return pa.ListArray.from_arrays(spans.offsets, pairs)

    def without(self, spans: Spans) -> Texts:
        """Return the texts with the given spans removed."""
        gaps = self.slices(
            np.append(0, spans.stops), np.append(spans.starts, len(self.data))
        )
        return Texts(
            b"".join(gaps),
            self.offsets
            - lengths_to_offsets(spans.stops - spans.starts)[spans.offsets],
        )


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[Texts, pa.RecordBatch]]:
    """Yield the ``text`` column and its rows in non-empty blocks of at most :data:`BLOCK_BYTES`.

    A text that exceeds the limit gets a block of its own.
    """
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        )
        start = 0
        while start < len(batch):
            stop = max(
                start + 1,
                int(np.searchsorted(offsets, offsets[start] + BLOCK_BYTES, "right"))
                - 1,
            )
            rows = batch[start:stop]
            yield Texts.of(rows["text"]), rows
            start = stop
