"""Vectorized 64-bit hashing of words and word n-grams over batches of texts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from scholarweave.llm.arrays import texts_to_buffers

# The constants of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
# Words longer than this are rare, so they are hashed individually.
_LONG_WORD_BYTES = 64


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def _mix64(values: np.ndarray) -> np.ndarray:
    values ^= values >> 30
    values *= _MIX_MULTIPLIER_1
    values ^= values >> 27
    values *= _MIX_MULTIPLIER_2
    values ^= values >> 31
    return values


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    return _mix64(first * _GOLDEN_GAMMA + second)


@dataclass(frozen=True)
class WordSpans:
    """Word byte spans for a batch of texts. Text ``i`` has words ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> WordSpans:
        """Split texts on ASCII whitespace. Null texts have no words."""
        data, text_offsets = texts_to_buffers(texts)
        is_word_byte = ~is_space(data)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    def hashes(self) -> np.ndarray:
        """Hash the full contents of each word, eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = uint64_view[self.starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
        hashes = combine_hashes(lengths.view(np.uint64), hashes)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            chunks = uint64_view[self.starts[pending] + offset] & _LOW_BYTE_MASKS.take(
                remaining_bytes, mode="clip"
            )
            hashes[pending] = combine_hashes(hashes[pending], chunks)
            pending = pending[remaining_bytes > 8]
        for word_idx in pending:
            hashes[word_idx] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_idx] : self.ends[word_idx]]
            )
        return hashes

    def stretch(self, start: int, end: int) -> bytes:
        """Return the text of words ``start:end``, including the whitespace between them."""
        return self.data[self.starts[start] : self.ends[end - 1]].tobytes()


def _doubling_shifts(width: int) -> Iterator[int]:
    """Yield the shifts that grow a window from one element to ``width`` by repeated doubling."""
    window_size = 1
    while window_size < width:
        shift = min(window_size, width - window_size)
        yield shift
        window_size += shift


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a combined hash for each sliding window of ``width`` hashes."""
    for shift in _doubling_shifts(width):
        hashes = combine_hashes(hashes[:-shift], hashes[shift:])
    return hashes


def rolling_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    for shift in _doubling_shifts(width):
        values = np.minimum(values[:-shift], values[shift:])
    return values
