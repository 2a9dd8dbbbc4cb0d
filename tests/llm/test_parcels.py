"""Tests that records are routed to their buckets and the parcel count is bounded for any bucket count."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from scholarweave.llm import parcels

LAYOUT = parcels.RecordLayout(
    key=np.uint64, place=np.int32, odd=np.bool_, share=np.float64
)


def _records(count: int) -> dict[str, np.ndarray]:
    keys = np.random.default_rng(0).integers(2**64, size=count, dtype=np.uint64)
    positions = np.arange(count)
    return {
        "key": keys,
        "place": positions - 7,
        "odd": positions % 2 == 1,
        "share": positions / 3,
    }


@pytest.mark.parametrize("count", [0, 1, 1_000])
def test_pack_unpack_round_trip(count):
    records = _records(count)
    unpacked = LAYOUT.unpack_all(pa.array([LAYOUT.pack(records)] * 2))
    assert all(
        list(unpacked[name]) == 2 * list(values) for name, values in records.items()
    )


@pytest.mark.parametrize("buckets", [64, 400_000, 2**31 - 1])
def test_parcels_per_task_are_bounded_by_fan_out(buckets):
    records = _records(100_000)
    exchange = parcels.Exchange.to(LAYOUT, buckets)
    batch = exchange.send(records, parcels.hash_to_bucket(records["key"], buckets))
    assert batch.num_rows <= parcels.FAN_OUT


def test_multi_stage_shuffle_preserves_record_order_and_separates_labels(
    spark, monkeypatch
):
    monkeypatch.setattr(parcels, "FAN_OUT", 3)
    records = _records(500)
    exchange = parcels.Exchange.to(LAYOUT, 20)
    buckets = parcels.hash_to_bucket(records["key"], 20)
    batches = [
        parcels.with_constant_column(exchange.send(records, buckets), "label", n)
        for n in range(2)
    ]
    delivered = exchange.deliver(
        spark.createDataFrame(pa.Table.from_batches(batches))
    ).collect()
    assert (len(exchange.spans), len(delivered)) == (3, 2 * 20)
    for bucket, parcel, _ in delivered:
        positions = LAYOUT.unpack_all(pa.array([bytes(parcel)]))["place"]
        assert list(positions) == list(records["place"][buckets == bucket])
