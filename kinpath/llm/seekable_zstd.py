"""The Zstandard seekable format: independent frames followed by a seek table in a skippable frame.

Any Zstandard reader can decode the file as one stream. The seek table gives random frame access.
"""

from itertools import accumulate
from os import SEEK_END
from struct import calcsize, iter_unpack, pack, unpack
from typing import BinaryIO

import xxhash
import zstandard

# Magic numbers and struct layouts defined by the format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_HEADER = "<II"
_ENTRY = "<III"
_FOOTER = "<IBI"


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


class SeekableWriter:
    """Writes records into frames of about ``frame_bytes``, never splitting a record."""

    def __init__(self, file: BinaryIO, frame_bytes: int, level: int) -> None:
        self._file = file
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._pending = bytearray()
        self._entries: list[bytes] = []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and offset in the uncompressed frame."""
        location = len(self._entries), len(self._pending)
        self._pending += record
        if len(self._pending) >= self._frame_bytes:
            self._end_frame()
        return location

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        if self._pending:
            self._end_frame()
        footer = pack(_FOOTER, len(self._entries), _HAS_CHECKSUMS, _SEEKABLE_MAGIC)
        seek_table = b"".join(self._entries) + footer
        self._file.write(pack(_HEADER, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table)

    def _end_frame(self) -> None:
        frame = self._compressor.compress(self._pending)
        self._file.write(frame)
        self._entries.append(
            pack(_ENTRY, len(frame), len(self._pending), _checksum(self._pending))
        )
        self._pending.clear()


class SeekableReader:
    """Reads byte ranges from frames using the seek table, caching the most recently read frame."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        file.seek(-calcsize(_FOOTER), SEEK_END)
        n_frames, flags, magic = unpack(_FOOTER, file.read(calcsize(_FOOTER)))
        if (flags, magic) != (_HAS_CHECKSUMS, _SEEKABLE_MAGIC):
            raise ValueError("the file does not end in a seek table with checksums")
        file.seek(-calcsize(_FOOTER) - n_frames * calcsize(_ENTRY), SEEK_END)
        self._entries = list(
            iter_unpack(_ENTRY, file.read(n_frames * calcsize(_ENTRY)))
        )
        self._starts = [
            0,
            *accumulate(compressed_size for compressed_size, _, _ in self._entries),
        ]
        self._frame, self._content = None, b""

    def read(self, frame: int, offset: int, length: int) -> bytes:
        if frame != self._frame:
            compressed_size, decompressed_size, checksum = self._entries[frame]
            self._file.seek(self._starts[frame])
            content = zstandard.decompress(self._file.read(compressed_size))
            if (len(content), _checksum(content)) != (decompressed_size, checksum):
                raise ValueError(f"frame {frame} does not match the seek table")
            self._frame, self._content = frame, content
        return self._content[offset : offset + length]
