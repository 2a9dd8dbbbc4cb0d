"""Batched shuffle for billions of small records.

Spark's per-row overhead is several times the size of a 12-byte record. Each task therefore
serializes all records for a bucket into one compressed binary value, called a parcel, and Spark
shuffles the parcels instead.

The bucket count grows with the data while the input per task does not, so parcels would shrink to
one record each. Above a maximum fan-out, the shuffle therefore runs in multiple hops: intermediate
relay stages merge parcels and repartition the records into progressively narrower bucket ranges.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, xxhash64

from scholarweave.llm.arrays import find_runs, stable_argsort

Records = Mapping[str, np.ndarray]

PARCEL_SCHEMA = "bucket int, parcel binary"

# Each bucket is deserialized into memory at once, so the bucket count scales with the data.
RECORDS_PER_BUCKET = 1_000_000
MIN_BUCKETS = 64
# Maximum number of parcels that a task partitions its records into.
FAN_OUT = 768


def get_bucket_count(record_count: int) -> int:
    """Return the number of buckets needed for ``record_count`` records."""
    return max(MIN_BUCKETS, math.ceil(record_count / RECORDS_PER_BUCKET))


def hash_to_bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Map each hash to a bucket ID, using the smallest dtype because it sorts fastest."""
    return (hashes % buckets).astype(np.min_scalar_type(buckets))


def select(records: Records, indexer: np.ndarray | slice) -> Records:
    """Select records by boolean mask, index array or slice."""
    return {name: values[indexer] for name, values in records.items()}


class RecordLayout:
    """Record schema (field names and NumPy dtypes) with methods to serialize records."""

    def __init__(self, **types: type):
        self._types = {
            name: np.dtype(dtype).newbyteorder("<") for name, dtype in types.items()
        }

    def extended(self, **types: type) -> RecordLayout:
        """Return a copy of this layout with additional fields."""
        return RecordLayout(**self._types, **types)

    def concatenate(self, parts: list[Records]) -> Records:
        """Concatenate batches of records. ``parts`` may be empty."""
        return {
            name: np.concatenate(
                [np.empty(0, dtype), *(part[name] for part in parts)], dtype=dtype
            )
            for name, dtype in self._types.items()
        }

    def pack(self, records: Records) -> bytes:
        """Serialize records into a single compressed parcel."""
        return _compress_planes(
            zstandard.ZstdCompressor(level=1), *self._split(records, slice(None))
        )

    def unpack(self, parcel: bytes) -> Records:
        """Deserialize the records in a single parcel."""
        return self.unpack_all(pa.array([parcel], pa.binary()))

    def unpack_all(self, parcels: pa.ChunkedArray) -> Records:
        """Deserialize and concatenate the records in a column of parcels."""
        decompress = zstandard.ZstdDecompressor().decompress
        payloads = [
            np.frombuffer(decompress(parcel.as_buffer()), np.uint8)
            for parcel in parcels
        ]
        widths = [payload[: len(self._types)].tolist() for payload in payloads]
        counts = [
            (len(p) - len(w)) // sum(w) for p, w in zip(payloads, widths, strict=True)
        ]
        records = {
            name: np.zeros(sum(counts), dtype) for name, dtype in self._types.items()
        }
        field_planes = [_split_byte_planes(values) for values in records.values()]
        start = 0
        for payload, field_widths, count in zip(payloads, widths, counts, strict=True):
            offset = len(field_widths)
            for planes, width in zip(field_planes, field_widths, strict=True):
                for plane in planes[:width]:
                    end = offset + count * plane.itemsize
                    plane[start : start + count], offset = (
                        payload[offset:end].view(plane.dtype),
                        end,
                    )
            start += count
        return records

    def deal(self, records: Records, bucket: np.ndarray) -> pa.RecordBatch:
        """Partition records into one ``(bucket, parcel)`` row per non-empty bucket.

        Record order is preserved within each bucket.
        """
        order = stable_argsort(bucket)
        bucket_starts, _ = find_runs(bucket[order])
        compressor = zstandard.ZstdCompressor(level=1)
        widths, planes = self._split(records, order)
        parcels = [
            _compress_planes(compressor, widths, [plane[start:end] for plane in planes])
            for start, end in pairwise([*bucket_starts.tolist(), len(order)])
        ]
        return pa.record_batch(
            {
                "bucket": bucket[order[bucket_starts]].astype(np.int32),
                "parcel": pa.array(parcels, pa.binary()),
            }
        )

    def _split(
        self, records: Records, order: np.ndarray | slice
    ) -> tuple[bytes, list[np.ndarray]]:
        """Return the byte width that each field needs and the byte planes holding the data."""
        widths, planes = [], []
        for name, dtype in self._types.items():
            values, width = np.ascontiguousarray(records[name], dtype), dtype.itemsize
            if dtype.kind == "i":
                max_value = int(values.view(f"<u{width}").max(initial=1))
                width = (max_value.bit_length() + 7) // 8
            widths.append(width)
            planes += (
                np.ascontiguousarray(plane)[order]
                for plane in _split_byte_planes(values)[:width]
            )
        return bytes(widths), planes


def _split_byte_planes(values: np.ndarray) -> list[np.ndarray]:
    """Split values into byte planes, least significant first, to improve compression.

    Only signed integers are split, since hashes and floats repeat as whole values or not at all.
    """
    if values.dtype.kind != "i":
        return [values]
    return list(values.view(np.uint8).reshape(-1, values.itemsize).T)


def _compress_planes(
    compressor: zstandard.ZstdCompressor, widths: bytes, planes: list[np.ndarray]
) -> bytes:
    stream = compressor.compressobj(len(widths) + sum(plane.nbytes for plane in planes))
    chunks = [stream.compress(widths)]
    for plane in planes:
        chunks += [
            stream.compress(plane),
            stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
        ]
    return b"".join([*chunks, stream.flush()])


@dataclass(frozen=True)
class Exchange:
    """Multi-hop shuffle of records to buckets. After hop ``i``, a parcel covers ``spans[i]`` buckets.

    Records sent to the same bucket in a single call stay contiguous and in order.
    """

    layout: RecordLayout
    spans: tuple[int, ...]

    @classmethod
    def to(cls, layout: RecordLayout, buckets: int) -> Exchange:
        """Create an exchange with the fewest hops ``FAN_OUT`` allows and equal fan-out per hop."""
        num_hops = next(n for n in range(1, 32) if FAN_OUT**n >= buckets)
        fan_out = math.ceil(buckets ** (1 / num_hops))
        return cls(layout, tuple(fan_out**hop for hop in reversed(range(num_hops))))

    @property
    def has_relays(self) -> bool:
        return len(self.spans) > 1

    def send(
        self, records: Records, bucket: np.ndarray, hop: int = 0
    ) -> pa.RecordBatch:
        """Serialize records into ``(bucket, parcel)`` rows for ``deliver``. Runs inside a task."""
        if self.spans[hop] == 1:
            return self.layout.deal(records, bucket)
        return self._in_transit.deal(
            {**records, "bound_for": bucket}, bucket // self.spans[hop]
        )

    def deliver(self, parcels: DataFrame) -> DataFrame:
        """Run the remaining hops and return the parcels with their final ``bucket``.

        Extra columns act as grouping keys, so parcels that differ in them are never merged.
        """
        for hop in range(1, len(self.spans)):
            parcels = self._relayed(parcels, hop)
        return parcels

    @property
    def _in_transit(self) -> RecordLayout:
        return self.layout.extended(bound_for=np.int32)

    def _relayed(self, parcels: DataFrame, hop: int) -> DataFrame:
        extra_columns = parcels.drop("bucket", "parcel").columns

        def repartition_group(group: pa.Table) -> pa.Table:
            # Sort the input so that a retried task produces identical parcels.
            records = self._in_transit.unpack_all(group.sort_by("parcel")["parcel"])
            output = pa.table(self.send(records, records["bound_for"], hop))
            for name in extra_columns:
                output = output.append_column(
                    name, pa.repeat(group[name][0], output.num_rows)
                )
            return output

        # Salt with one relay per bucket in the range, so each group is about the size of a bucket.
        salted = parcels.withColumn(
            "relay", pmod(xxhash64("parcel"), self.spans[hop - 1])
        )
        return salted.groupBy("bucket", "relay", *extra_columns).applyInArrow(
            repartition_group, parcels.schema
        )


def with_constant_column(
    batch: pa.RecordBatch, name: str, value: bool | int
) -> pa.RecordBatch:
    """Append a constant column to a record batch."""
    return batch.append_column(name, pa.repeat(value, batch.num_rows))
