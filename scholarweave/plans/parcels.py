"""Columnar batching for shuffling many small rows to the blocks of their owner ids.

A shuffled row of a few ids is mostly serialization overhead. Each task therefore packs its rows for
a block into a single row whose payload (the ``parcel`` column) is a compressed Parquet table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame

# A task buffers about this many bytes before it flushes them as payloads.
_BUFFER_BYTES = 32 * 2**20
# Fibonacci hashing: multiplying by 2^64 / golden ratio spreads even patterned ids uniformly.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_OWNERS_COLUMN = "_owners"


def assign_blocks(ids: np.ndarray, blocks: int) -> np.ndarray:
    """Hash each 64-bit id to a block id in ``[0, blocks)``."""
    return ((ids.view(np.uint64) * _HASH_MULTIPLIER >> 32) * blocks >> 32).astype(
        np.int64
    )


def group_positions_by_block(
    blocks: np.ndarray, positions: np.ndarray
) -> dict[int, np.ndarray]:
    """Map each block id to its sorted, distinct positions, given two parallel arrays."""
    keys = np.sort(blocks << 32 | positions)
    keys = keys[np.diff(keys, prepend=-1) > 0]
    starts = np.flatnonzero(np.diff(keys >> 32, prepend=-1))
    groups = np.split(keys.astype(np.uint32), starts)[1:]
    return dict(zip((keys[starts] >> 32).tolist(), groups, strict=True))


def packed(table: pa.Table) -> bytes:
    """Serialize a table to compressed Parquet bytes.

    Byte stream split encoding groups the high bytes of integers, which then compress very well.
    """
    int_cols = [field.name for field in table.schema if pa.types.is_integer(field.type)]
    lists = [field for field in table.schema if pa.types.is_list(field.type)]
    int_cols += [
        f"{f.name}.list.element"
        for f in lists
        if pa.types.is_integer(f.type.value_type)
    ]
    options = dict.fromkeys(
        ["use_dictionary", "write_statistics", "store_schema"], False
    )
    sink = pa.BufferOutputStream()
    pq.write_table(
        table, sink, compression="zstd", use_byte_stream_split=int_cols, **options
    )
    return sink.getvalue().to_pybytes()


def unpack_batches(payloads: Iterable[bytes]) -> pa.Table:
    """Deserialize Parquet payloads and concatenate them into one table."""
    files = (pq.ParquetFile(pa.BufferReader(payload)) for payload in payloads)
    return pa.concat_tables(file.read(use_threads=False) for file in files)


def flattened(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list column, returning its elements and the row index of each."""
    lengths = pc.list_value_length(lists).to_numpy()
    return pc.list_flatten(lists).to_numpy(), np.repeat(np.arange(len(lists)), lengths)


def pair_within_lists(
    positions: np.ndarray, row_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each given position in ``flattened`` output with every position in the same list."""
    lengths = np.bincount(row_idx)
    counts = lengths[row_idx[positions]]
    ends = np.cumsum(lengths)[row_idx[positions]]
    paired_positions = np.arange(counts.sum()) + np.repeat(
        ends - np.cumsum(counts), counts
    )
    return np.repeat(positions, counts), paired_positions


def pack_by_block(df: DataFrame, owner_ids: Column, blocks: int) -> DataFrame:
    """Pack ``df`` into ``(block, parcel)`` rows.

    Each input row is included once in every block that one of its ``owner_ids`` hashes to.
    """

    def flush(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).combine_chunks()
        (ids, row_idx), data = flattened(table[_OWNERS_COLUMN]), table.drop_columns(
            _OWNERS_COLUMN
        )
        for block, indices in group_positions_by_block(
            assign_blocks(ids, blocks), row_idx
        ).items():
            yield pa.record_batch(
                {"block": [block], "parcel": [packed(data.take(indices))]}
            )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            buffer.append(batch)
            if (buffered_bytes := buffered_bytes + batch.nbytes) >= _BUFFER_BYTES:
                yield from flush(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield from flush(buffer)

    return df.withColumn(_OWNERS_COLUMN, owner_ids).mapInArrow(
        pack, "block bigint, parcel binary"
    )


def map_blocks(
    df: DataFrame,
    owner_ids: Column,
    blocks: int,
    func: Callable[[int, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to the id and rows of each block; see ``pack_by_block``."""

    def process_block(group: pa.Table) -> pa.Table:
        return func(
            group["block"][0].as_py(), unpack_batches(group["parcel"].to_pylist())
        )

    shuffled = pack_by_block(df, owner_ids, blocks).repartition(blocks, "block")
    return shuffled.groupBy("block").applyInArrow(process_block, schema)
