"""The Zstandard seekable format: independent frames followed by a seek table of their sizes.

The seek table is stored in a skippable frame, so any Zstandard tool can decompress the whole file.
Each entry includes the low 32 bits of the XXH64 hash of its frame's uncompressed content.
"""

from __future__ import annotations

import struct
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from scholarweave.llm.arrays import lengths_to_offsets

# Magic numbers, checksum flag and struct layouts defined by the format, all little-endian.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_HEADER_FORMAT = "<II"  # magic, payload size
_ENTRY_FORMAT = "<III"  # compressed size, uncompressed size, checksum
_FOOTER_FORMAT = "<IBI"  # frame count, flags, magic


class DamagedFile(ValueError):
    """Raised when a file is truncated or corrupted."""


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


class SeekableWriter:
    """Appends compressed frames to a stream."""

    def __init__(self, stream: BinaryIO, level: int):
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries = bytearray()

    def add(self, content: bytes) -> None:
        """Compress ``content`` and write it as one frame."""
        frame = self._compressor.compress(content)
        self._stream.write(frame)
        self._entries += struct.pack(
            _ENTRY_FORMAT, len(frame), len(content), _checksum(content)
        )

    def finish(self) -> None:
        """Write the seek table."""
        n_frames = len(self._entries) // struct.calcsize(_ENTRY_FORMAT)
        table = bytes(self._entries) + struct.pack(
            _FOOTER_FORMAT, n_frames, _HAS_CHECKSUMS, _SEEKABLE_MAGIC
        )
        self._stream.write(
            struct.pack(_HEADER_FORMAT, _SKIPPABLE_MAGIC, len(table)) + table
        )


class SeekableReader:
    """Random-access reader that fetches only the seek table and the requested frames."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        header_size, entry_size, footer_size = map(
            struct.calcsize, (_HEADER_FORMAT, _ENTRY_FORMAT, _FOOTER_FORMAT)
        )
        n_frames, flags, magic = struct.unpack(_FOOTER_FORMAT, self._tail(footer_size))
        if (flags, magic) != (_HAS_CHECKSUMS, _SEEKABLE_MAGIC):
            raise DamagedFile("the file does not end in a seek table with checksums")
        table = self._tail(header_size + n_frames * entry_size + footer_size)
        entries = np.frombuffer(table[header_size:-footer_size], "<u4").reshape(
            n_frames, 3
        )
        compressed_sizes, self.sizes, self._checksums = entries.astype(np.int64).T
        self._offsets = lengths_to_offsets(compressed_sizes)
        has_valid_header = struct.unpack_from(_HEADER_FORMAT, table) == (
            _SKIPPABLE_MAGIC,
            len(table) - header_size,
        )
        if not has_valid_header or self._offsets[-1] + len(table) != file.size():
            raise DamagedFile("the seek table does not fit the file")

    def read(self, first: int, end: int) -> list[bytes]:
        """Fetch frames ``[first, end)`` in one read, decompress them and verify their checksums."""
        offsets = self._offsets[first : end + 1] - self._offsets[first]
        data = memoryview(self._file.read_at(offsets[-1], self._offsets[first]))
        decompressor = zstandard.ZstdDecompressor()
        contents = []
        for frame, start, stop in zip(
            range(first, end), offsets[:-1], offsets[1:], strict=True
        ):
            try:
                content = decompressor.decompressobj().decompress(data[start:stop])
            except zstandard.ZstdError as error:
                raise DamagedFile(f"frame {frame} cannot be decompressed") from error
            if (len(content), _checksum(content)) != (
                self.sizes[frame],
                self._checksums[frame],
            ):
                raise DamagedFile(f"frame {frame} does not match its checksum")
            contents.append(content)
        return contents

    def _tail(self, size: int) -> bytes:
        if size > self._file.size():
            raise DamagedFile("the file is too short for its seek table")
        return self._file.read_at(size, self._file.size() - size)
