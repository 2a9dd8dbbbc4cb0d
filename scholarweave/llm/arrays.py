"""NumPy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Text is processed in slices of about this size, so that temporary arrays fit in the CPU cache.
SLICE_BYTES = 2**19


def texts_to_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def buffers_to_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array of the segments between consecutive offsets, without copying ``data``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(np.asarray(lengths, np.int64), out=offsets[1:])
    return offsets


def positions_in_segments(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its segment, given the segment lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and each value that differs from the previous."""
    starts = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=starts[1:])
    return starts


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    starts = np.flatnonzero(run_start_mask(values))
    return starts, np.diff(starts, append=len(values))


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return a stable argsort of non-negative integers, downcast because narrow dtypes sort faster."""
    return np.argsort(
        values.astype(np.min_scalar_type(values.max(initial=0))), kind="stable"
    )


def split_ranges_by_size(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Group the segments between ``offsets`` into index ranges of about ``size`` elements each."""
    starts, _ = find_runs(offsets[:-1] // size)
    return pairwise([*starts.tolist(), len(offsets) - 1])


def iter_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with about ``SLICE_BYTES`` of ``text`` each."""
    for batch in batches:
        for start, end in split_ranges_by_size(
            texts_to_buffers(batch["text"])[1], SLICE_BYTES
        ):
            yield batch.slice(start, end - start)


def iter_blocks(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[list[pa.RecordBatch]]:
    """Group slices into blocks of about ``size`` bytes, bounding how much a task buffers at once."""
    block, buffered_bytes = [], 0
    for batch_slice in iter_slices(batches):
        block.append(batch_slice)
        buffered_bytes += batch_slice.nbytes
        if buffered_bytes >= size:
            yield block
            block, buffered_bytes = [], 0
    if block:
        yield block
