"""The Zstandard seekable format: independent frames, followed by a seek table of their sizes.

The table is stored in a skippable frame, so any Zstandard reader can also stream the whole file.
"""

from __future__ import annotations

import hashlib
import os
import struct
from itertools import accumulate
from typing import BinaryIO

import xxhash
import zstandard

# Magic numbers, checksum flag and struct layouts from the format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_HEADER, _ENTRY, _FOOTER = "<II", "<III", "<IBI"


class SeekableWriter:
    """Groups records into frames of about ``frame_bytes``. No record spans two frames."""

    def __init__(self, sink: BinaryIO, frame_bytes: int, level: int):
        self.size = 0
        self.digest = hashlib.sha256()
        self._sink, self._frame_bytes = sink, frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._pending, self._entries = bytearray(), []

    def append(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and offset within the uncompressed frame."""
        if len(self._pending) + len(record) > self._frame_bytes:
            self._end_frame()
        location = len(self._entries), len(self._pending)
        self._pending += record
        return location

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        self._end_frame()
        footer = struct.pack(
            _FOOTER, len(self._entries), _HAS_CHECKSUMS, _SEEKABLE_MAGIC
        )
        table = b"".join(self._entries) + footer
        self._write(struct.pack(_HEADER, _SKIPPABLE_MAGIC, len(table)) + table)

    def _end_frame(self) -> None:
        content, self._pending = self._pending, bytearray()
        if content:
            frame = self._compressor.compress(content)
            self._entries.append(
                struct.pack(_ENTRY, len(frame), len(content), _checksum(content))
            )
            self._write(frame)

    def _write(self, data: bytes) -> None:
        self._sink.write(data)
        self.digest.update(data)
        self.size += len(data)


class SeekableReader:
    """Reads individual frames using the seek table. Raises ``ValueError`` on corrupt data."""

    def __init__(self, source: BinaryIO):
        self._source = source
        footer_bytes = struct.calcsize(_FOOTER)
        n_frames, flags, magic = struct.unpack(_FOOTER, self._tail(footer_bytes))
        if (magic, flags) != (_SEEKABLE_MAGIC, _HAS_CHECKSUMS):
            raise ValueError("the file does not end in a seek table with checksums")
        table = self._tail(n_frames * struct.calcsize(_ENTRY) + footer_bytes)[
            :-footer_bytes
        ]
        self._entries = list(struct.iter_unpack(_ENTRY, table))
        self._starts = [0, *accumulate(entry[0] for entry in self._entries)]

    def frame(self, index: int) -> bytes:
        """Read, decompress and verify one frame."""
        compressed_size, decompressed_size, checksum = self._entries[index]
        self._source.seek(self._starts[index])
        try:
            content = zstandard.decompress(
                self._source.read(compressed_size), decompressed_size
            )
        except zstandard.ZstdError as error:
            raise ValueError(f"frame {index} is damaged") from error
        if (len(content), _checksum(content)) != (decompressed_size, checksum):
            raise ValueError(f"frame {index} does not match the seek table")
        return content

    def _tail(self, n_bytes: int) -> bytes:
        file_size = self._source.seek(0, os.SEEK_END)
        if file_size < n_bytes:
            raise ValueError("the file is too short for its seek table")
        self._source.seek(file_size - n_bytes)
        return self._source.read(n_bytes)


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
