"""Read and write WARC 1.1 records in the IIPC's Zstandard file format.

A file begins with a skippable frame that holds a compression dictionary. Each record is a separate
frame compressed with that dictionary, so it can be read independently while markup shared across
pages still compresses well.
"""

from __future__ import annotations

import io
import struct
from collections.abc import Iterator, Mapping, Sequence
from typing import BinaryIO, NamedTuple

import zstandard

from scholarweave.llm.seekable import DamagedFile

# The WARC version line, and the dictionary frame header (magic number and content length).
_VERSION_LINE = b"WARC/1.1\r\n"
_DICTIONARY_MAGIC = 0x184D2A5D
_FRAME_HEADER_FORMAT = "<II"
_BLANK_LINE = b"\r\n\r\n"

DICTIONARY_BYTES = 112 * 2**10
# A dictionary is only worth its size if the training samples are at least this many times larger.
_SAMPLE_TO_DICTIONARY_RATIO = 32
# Trainer limits: minimum dictionary size, minimum sample count and maximum sample size.
_MIN_DICTIONARY_BYTES = 1_024
_MIN_SAMPLES = 8
_MAX_SAMPLE_BYTES = 2**17


class Record(NamedTuple):
    """A WARC record's header fields and content block."""

    fields: Mapping[str, str]
    block: bytes

    def encode(self) -> bytes:
        """Serialize the record in WARC format. Fields must not contain line breaks."""
        fields = {**self.fields, "Content-Length": len(self.block)}
        header = "\r\n".join(f"{name}: {value}" for name, value in fields.items())
        return b"".join(
            [_VERSION_LINE, header.encode(), _BLANK_LINE, self.block, _BLANK_LINE]
        )


def train_dictionary(
    records: Sequence[bytes], level: int
) -> zstandard.ZstdCompressionDict:
    """Train a compression dictionary on ``records``, which must not be empty."""
    samples = [
        record[start : start + _MAX_SAMPLE_BYTES]
        for record in records
        for start in range(0, len(record), _MAX_SAMPLE_BYTES)
    ]
    dict_size = min(
        DICTIONARY_BYTES, sum(map(len, samples)) // _SAMPLE_TO_DICTIONARY_RATIO
    )
    samples *= -(-_MIN_SAMPLES // len(samples))
    # Fixing the segment and match lengths (k and d) skips the trainer's parameter search.
    return zstandard.train_dictionary(
        max(dict_size, _MIN_DICTIONARY_BYTES),
        samples,
        k=512,
        d=8,
        f=18,
        split_point=1.0,
        level=level,
    )


class ArchiveWriter:
    """Writes a dictionary to a stream, and then appends records."""

    def __init__(
        self, stream: BinaryIO, dictionary: zstandard.ZstdCompressionDict, level: int
    ):
        content = dictionary.as_bytes()
        frame = (
            struct.pack(_FRAME_HEADER_FORMAT, _DICTIONARY_MAGIC, len(content)) + content
        )
        stream.write(frame)
        self._stream, self.size = stream, len(frame)
        dictionary.precompute_compress(level=level)
        self._compressor = zstandard.ZstdCompressor(
            level, dictionary, write_checksum=True
        )

    def add(self, record: bytes) -> tuple[int, int]:
        """Write one record, and return the offset and the length of its frame."""
        frame = self._compressor.compress(record)
        self._stream.write(frame)
        self.size += len(frame)
        return self.size - len(frame), len(frame)


class ArchiveReader:
    """Reads records from a seekable file, either sequentially or by byte range."""

    def __init__(self, file: BinaryIO):
        header = file.read(struct.calcsize(_FRAME_HEADER_FORMAT))
        magic, dict_size = struct.unpack(
            _FRAME_HEADER_FORMAT, header.ljust(struct.calcsize(_FRAME_HEADER_FORMAT))
        )
        if magic != _DICTIONARY_MAGIC:
            raise DamagedFile("the archive does not begin with a dictionary")
        self._file = file
        self._first = len(header) + dict_size
        self._dictionary = zstandard.ZstdCompressionDict(file.read(dict_size))

    def __iter__(self) -> Iterator[Record]:
        self._file.seek(self._first)
        return self._records(self._file)

    def at(self, offset: int, length: int) -> Iterator[Record]:
        """Read only the records in the given byte range, which must cover whole frames."""
        self._file.seek(offset)
        return self._records(io.BytesIO(self._file.read(length)))

    def _records(self, frames: BinaryIO) -> Iterator[Record]:
        try:
            decompressor = zstandard.ZstdDecompressor(self._dictionary)
            decompressed = decompressor.stream_reader(
                frames, read_across_frames=True, closefd=False
            )
            stream = io.BufferedReader(decompressed, 2**16)
            while version_line := stream.readline():
                yield _parse_record(version_line, stream)
        except zstandard.ZstdError as error:
            raise DamagedFile(
                "a record cannot be decompressed, or fails its checksum"
            ) from error


def _parse_record(version_line: bytes, stream: BinaryIO) -> Record:
    fields = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode(errors="replace").partition(": ")
        fields[name] = value
    content_length = fields.pop("Content-Length", "")
    if version_line != _VERSION_LINE or not (
        content_length.isascii() and content_length.isdigit()
    ):
        raise DamagedFile("a record has no valid header")
    block = stream.read(int(content_length))
    if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
        raise DamagedFile("a record is cut short")
    return Record(fields, block)
