"""Candidate pair generation for finding every repeated word window in a corpus.

Documents are chunked into pieces with a fixed number of windows. Pieces overlap so that every
window is fully contained in one. A route is a candidate pair that links a piece to a piece of an
earlier document with the same fingerprint. Routes only select what to compare, so a hash collision
never causes text to be removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    inline,
    lit,
    octet_length,
    struct,
)

from scholarweave.llm import parcels
from scholarweave.llm.arrays import (
    iter_slices,
    positions_in_segments,
    run_start_mask,
    find_runs,
)
from scholarweave.llm.corpus import hint_shuffle_hash, total_text_bytes
from scholarweave.llm.words import WordSpans, rolling_hashes, rolling_min
from scholarweave.plans.workspace import materialize, materialize_measured

WINDOWS_PER_PIECE = 512
RECORDS_PER_BLOCK = 2_000_000

# Routes found within a block are shuffled in this layout too, with ``to_id`` in ``fingerprint``.
_FINGERPRINT_LAYOUT = parcels.RecordLayout(
    fingerprint=np.uint64, doc_id=np.int64, piece=np.int32, to_piece=np.int32
)
_UNROUTED = -1
_ROUTE_LAYOUT = parcels.RecordLayout(
    doc_id=np.int64, piece=np.int32, to_id=np.int64, to_piece=np.int32
)
_ROUTE_SCHEMA = "doc_id bigint, piece int, to_id bigint, to_piece int"
# A low estimate of the average word size, used to estimate the number of fingerprints.
_BYTES_PER_WORD = 5


def _winnow_fingerprints(
    batch: pa.RecordBatch, window: int, gram: int
) -> parcels.Records:
    """Fingerprint each window with the minimum hash of its ``gram``-word n-grams.

    Consecutive duplicates within a piece are dropped. This is winnowing (Schleimer, Wilkerson and
    Aiken, 2003): shorter n-grams produce fewer fingerprints.
    """
    words = WordSpans.of(batch["text"])
    fingerprints = rolling_min(rolling_hashes(words.hashes(), gram), window - gram + 1)
    window_counts = np.maximum(np.diff(words.offsets) - window + 1, 0)
    row_indices = np.repeat(np.arange(batch.num_rows), window_counts)
    positions = positions_in_segments(window_counts)
    fingerprints = fingerprints[words.offsets[row_indices] + positions]
    selected = np.flatnonzero(
        run_start_mask(fingerprints) | (positions % WINDOWS_PER_PIECE == 0)
    )
    pieces = (
        batch["piece"].to_numpy()[row_indices[selected]]
        + positions[selected] // WINDOWS_PER_PIECE
    )
    return {
        "fingerprint": fingerprints[selected],
        "doc_id": batch["doc_id"].to_numpy()[row_indices[selected]],
        "piece": pieces.astype(np.int32),
        "to_piece": np.full(len(selected), _UNROUTED, np.int32),
    }


def _route_to_earliest(
    records: parcels.Records, rough: bool
) -> tuple[parcels.Records, parcels.Records]:
    """Route records to the earliest piece with their fingerprint; return ``(unrouted, routes)``.

    The earliest document's other pieces also stay unrouted, unless ``rough`` is set and another
    document shares the fingerprint. A rough fingerprint covers many windows, so any of those
    pieces could contain the actual match.
    """
    order = np.argsort(records["fingerprint"])
    is_group_start = run_start_mask(records["fingerprint"][order])
    duplicate_indices = order[~(is_group_start & np.roll(is_group_start, -1))]
    group_starts, group_sizes = find_runs(records["fingerprint"][duplicate_indices])
    doc_ids = records["doc_id"][duplicate_indices]
    pieces = records["piece"][duplicate_indices]
    to_id = np.repeat(np.minimum.reduceat(doc_ids, group_starts), group_sizes)
    needs_route = doc_ids != to_id
    earliest_doc_pieces = np.where(needs_route, np.iinfo(np.int32).max, pieces)
    to_piece = np.repeat(
        np.minimum.reduceat(earliest_doc_pieces, group_starts), group_sizes
    )
    if rough:
        needs_route |= (pieces != to_piece) & np.repeat(
            np.logical_or.reduceat(needs_route, group_starts), group_sizes
        )

    routes = pa.table(
        {"doc_id": doc_ids, "piece": pieces, "to_id": to_id, "to_piece": to_piece}
    )
    routes = (
        routes.filter(needs_route)
        .group_by(routes.column_names, use_threads=False)
        .aggregate([])
    )
    is_unrouted = np.ones(len(order), bool)
    is_unrouted[duplicate_indices[needs_route]] = False
    return parcels.select(records, is_unrouted), {
        n: routes[n].to_numpy() for n in routes.column_names
    }


def _fingerprint_blocks(
    batches: Iterator[pa.RecordBatch],
    window: int,
    gram: int,
    buckets: int,
    exchange: parcels.Exchange,
) -> Iterator[pa.RecordBatch]:
    """Fingerprint the input and route within each block before the shuffle.

    This map-side combine forwards one occurrence of a passage per block, however common it is.
    """

    def flush_block(parts: list[parcels.Records]) -> Iterator[pa.RecordBatch]:
        records = _FINGERPRINT_LAYOUT.concatenate(parts)
        parts.clear()
        records, routes = _route_to_earliest(records, rough=gram < window)
        yield exchange.send(
            records, parcels.hash_to_bucket(records["fingerprint"], buckets)
        )
        routes = {**routes, "fingerprint": routes["to_id"].view(np.uint64)}
        yield exchange.send(routes, parcels.hash_to_bucket(routes["doc_id"], buckets))

    block, buffered_count = [], 0
    for batch in iter_slices(batches):
        block.append(_winnow_fingerprints(batch, window, gram))
        buffered_count += len(block[-1]["piece"])
        if buffered_count >= RECORDS_PER_BLOCK:
            yield from flush_block(block)
            buffered_count = 0
    if buffered_count:
        yield from flush_block(block)


def _build_routes(
    pieces: DataFrame, text_bytes: int, window: int, gram: int
) -> DataFrame:
    """Build routes from ``(doc_id, piece, text)`` rows, where ``text`` starts at ``piece``.

    The result may contain duplicates.
    """

    def route_bucket(bucket: pa.Table) -> pa.Table:
        records = _FINGERPRINT_LAYOUT.unpack_all(bucket["parcel"])
        is_routed = records["to_piece"] != _UNROUTED
        _, routes = _route_to_earliest(
            parcels.select(records, ~is_routed), rough=gram < window
        )
        block_routes = parcels.select(records, is_routed)
        block_routes["to_id"] = block_routes["fingerprint"].view(np.int64)
        return pa.table(_ROUTE_LAYOUT.concatenate([routes, block_routes]))

    fingerprints_per_word = 2 / (window - gram + 2)
    buckets = parcels.get_bucket_count(
        int(fingerprints_per_word * text_bytes / _BYTES_PER_WORD)
    )
    exchange = parcels.Exchange.to(_FINGERPRINT_LAYOUT, buckets)
    fingerprint_fn = partial(
        _fingerprint_blocks,
        window=window,
        gram=gram,
        buckets=buckets,
        exchange=exchange,
    )
    fingerprint_parcels = exchange.deliver(
        pieces.mapInArrow(fingerprint_fn, parcels.PARCEL_SCHEMA)
    )
    return fingerprint_parcels.groupBy("bucket").applyInArrow(
        route_bucket, _ROUTE_SCHEMA
    )


def _extract_pieces(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in iter_slices(batches):
        words = WordSpans.of(batch["text"])
        pieces = batch["pieces"].flatten()
        row_indices = np.repeat(
            np.arange(batch.num_rows), batch["pieces"].value_lengths()
        )
        starts = (
            words.offsets[row_indices]
            + pieces.to_numpy().astype(np.int64) * WINDOWS_PER_PIECE
        )
        ends = np.minimum(
            starts + WINDOWS_PER_PIECE + window - 1, words.offsets[row_indices + 1]
        )
        texts = pa.array(list(map(words.stretch, starts, ends)), pa.string())
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "piece": pieces,
                "text": texts,
            }
        )


def build_pieces_and_routes(
    texts: DataFrame, window: int
) -> tuple[DataFrame, DataFrame]:
    """Return the pieces ``(doc_id, piece, text)`` that may share a window, and their routes.

    For every window that also occurs in an earlier document, its piece has a route ``(doc_id,
    piece, to_id, to_piece)`` to a piece of an earlier document with the same 64-bit fingerprint.

    A coarse pass with sparse fingerprints filters out most of the corpus. Only the remaining
    candidates are fingerprinted at every window.
    """
    full_texts = texts.withColumn("piece", lit(0))
    coarse_routes = _build_routes(
        full_texts, total_text_bytes(texts), window, gram=max(1, window // 2)
    )
    endpoints = array(
        struct("doc_id", "piece"),
        struct(col("to_id").alias("doc_id"), col("to_piece").alias("piece")),
    )
    candidates = coarse_routes.select(inline(endpoints)).distinct()
    candidates = candidates.groupBy("doc_id").agg(collect_list("piece").alias("pieces"))
    extract_fn = partial(_extract_pieces, window=window)
    pieces = texts.join(hint_shuffle_hash(materialize(candidates)), "doc_id")
    pieces = pieces.mapInArrow(extract_fn, "doc_id bigint, piece int, text string")
    pieces, text_bytes = materialize_measured(pieces, F.sum(octet_length("text")))
    return (
        pieces,
        _build_routes(pieces, text_bytes or 0, window, gram=window).distinct(),
    )
