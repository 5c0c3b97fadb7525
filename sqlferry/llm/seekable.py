"""Reader and writer for the Zstandard seekable format: independent frames, then a seek table in a skippable frame.

Any Zstandard decoder can read these files sequentially. The seek table stores frame sizes to allow random access.
"""

from __future__ import annotations

import struct
from itertools import accumulate
from typing import BinaryIO

import zstandard

# Magic numbers, and the struct formats of the skippable frame header, a seek table entry and the seek table footer.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HEAD, _ENTRY, _FOOTER = "<II", "<II", "<IBI"


class SeekableWriter:
    """Groups whole records into frames of about ``frame_bytes`` before compression."""

    def __init__(self, file: BinaryIO, frame_bytes: int) -> None:
        self._file, self._frame_bytes = file, frame_bytes
        self._compressor = zstandard.ZstdCompressor(write_checksum=True)
        self._frame, self._entries = bytearray(), []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset within that frame."""
        position = len(self._entries), len(self._frame)
        self._frame += record
        if len(self._frame) >= self._frame_bytes:
            self._end_frame()
        return position

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        if self._frame:
            self._end_frame()
        seek_table = b"".join(self._entries) + struct.pack(
            _FOOTER, len(self._entries), 0, _SEEKABLE_MAGIC
        )
        self._file.write(
            struct.pack(_HEAD, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _end_frame(self) -> None:
        compressed = self._compressor.compress(self._frame)
        self._file.write(compressed)
        self._entries.append(struct.pack(_ENTRY, len(compressed), len(self._frame)))
        self._frame.clear()


class SeekableReader:
    """Reads individual frames from a complete file written by :class:`SeekableWriter`."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        file.seek(-struct.calcsize(_FOOTER), 2)
        self.frame_count, descriptor, magic = struct.unpack(_FOOTER, file.read())
        if (descriptor, magic) != (0, _SEEKABLE_MAGIC):
            raise ValueError("The file does not end in a plain seek table")
        table_bytes = self.frame_count * struct.calcsize(_ENTRY)
        file.seek(-table_bytes - struct.calcsize(_FOOTER), 2)
        entries = struct.iter_unpack(_ENTRY, file.read(table_bytes))
        self._starts = list(
            accumulate((compressed_size for compressed_size, _ in entries), initial=0)
        )

    def frame(self, index: int) -> bytes:
        """Return the decompressed frame at ``index``. A corrupt frame fails checksum verification."""
        self._file.seek(self._starts[index])
        return zstandard.decompress(
            self._file.read(self._starts[index + 1] - self._starts[index])
        )
