"""Verify candidate document pairs by Jaccard similarity over their full shingle sets.

When documents appear in few pairs, each pair is joined directly to its two texts. However,
documents generated from one template can all be candidates of each other. In that case they are
grouped into bands by their highest-degree neighbour, and each text is shuffled once per tile (a
pair of bands), where all of its pairs in that tile are verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from scholarweave.llm.arrays import iter_slices
from scholarweave.llm.corpus import hint_shuffle_hash
from scholarweave.llm.prefixes import shingle_sets
from scholarweave.plans.skew import HotKeys, salted_join
from scholarweave.plans.workspace import materialize, materialize_measured

# Use tiled verification when the average number of pairs per document exceeds this.
PAIRS_PER_DOCUMENT = 16
# A tile costs about as much as this many individual pairs, so the average tile must hold more.
PAIRS_PER_TILE = 64
# Target text size per band, and the minimum size that each document counts for.
BAND_BYTES, _MIN_DOCUMENT_BYTES = 2 * 2**20, 2**13

_LINK_SCHEMA = "members array<bigint>, similarity double"


def _build_similarity_links(
    members: pa.Array,
    intersection_sizes: np.ndarray,
    total_sizes: np.ndarray,
    threshold: Fraction,
) -> pa.RecordBatch:
    union_sizes = total_sizes - intersection_sizes
    scored = pa.record_batch(
        {"members": members, "similarity": intersection_sizes / union_sizes}
    )
    return scored.filter(
        intersection_sizes * threshold.denominator >= union_sizes * threshold.numerator
    )


def _verify_pairs(
    batches: Iterator[pa.RecordBatch], width: int, threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    for pairs in iter_slices(batches):
        set_pairs = zip(
            *(shingle_sets(pairs[column], width) for column in ("text", "other")),
            strict=True,
        )
        counts = [
            (len(np.intersect1d(a, b, True)), len(a) + len(b)) for a, b in set_pairs
        ]
        yield _build_similarity_links(pairs["members"], *np.array(counts).T, threshold)


def _verify_tile(
    pairs: pa.Table, texts: pa.Table, width: int, threshold: Fraction
) -> pa.Table:
    """Verify a tile's pairs, shingling each text once into a bitset of the tile's shared shingles."""
    texts = texts.sort_by("doc_id")
    members = pairs["members"].combine_chunks()
    doc_shingles = shingle_sets(texts["text"].combine_chunks(), width)
    set_sizes = np.array(list(map(len, doc_shingles)))
    _, shingle_ids, doc_freq = np.unique(
        np.concatenate(doc_shingles), return_inverse=True, return_counts=True
    )
    is_shared = doc_freq[shingle_ids] > 1
    bit_idx = np.cumsum(doc_freq > 1)[shingle_ids[is_shared]]
    doc_idx = np.repeat(range(len(doc_shingles)), set_sizes)[is_shared]
    bitsets = np.zeros((len(doc_shingles), bit_idx.max(initial=0) // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitsets, (doc_idx, bit_idx // 64), np.uint64(1) << np.uint64(bit_idx % 64)
    )

    pair_idx = np.searchsorted(
        texts["doc_id"].to_numpy(), members.flatten().to_numpy()
    ).reshape(-1, 2)
    chunks = np.array_split(
        pair_idx.T, len(pair_idx) * bitsets.shape[1] // 2**20 + 1, axis=1
    )
    intersection_sizes = [
        np.bitwise_count(bitsets[left] & bitsets[right]).sum(1, np.int64)
        for left, right in chunks
    ]
    return pa.table(
        _build_similarity_links(
            members,
            np.concatenate(intersection_sizes),
            set_sizes[pair_idx].sum(axis=1),
            threshold,
        )
    )


def in_tiles(
    pairs: DataFrame, size: int, texts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Tile ``size`` pairs, returning ``(tile, members)`` and distinct ``(tile, doc_id, text)``."""
    edges = pairs.select(
        col("members")[0].alias("one"), col("members")[1].alias("other")
    )
    symmetric_edges = edges.union(edges.select("other", "one"))
    degrees = materialize(symmetric_edges.groupBy("other").count())
    neighbours = salted_join(symmetric_edges, degrees, ["other"], size).groupBy("one")
    anchors = neighbours.agg(F.max(struct("count", "other"))["other"]).toDF(
        "doc_id", "anchor"
    )
    weight = greatest(octet_length("text"), lit(_MIN_DOCUMENT_BYTES)).alias("weight")
    doc_weights = materialize(texts.select("doc_id", weight).join(anchors, "doc_id"))
    doc_weights = HotKeys.find(doc_weights, ["anchor"], size=size).with_totals(
        doc_weights, all=F.sum("weight")
    )
    bucket = pmod(xxhash64("doc_id"), ceil(col("all") / BAND_BYTES))
    bands = doc_weights.select("doc_id", xxhash64("anchor", bucket))
    for endpoint in edges.columns:
        edges = salted_join(
            edges, bands.toDF(endpoint, f"{endpoint}_band"), [endpoint], size
        )
    tile = xxhash64(sort_array(array("one_band", "other_band"))).alias("tile")
    tiled_pairs = materialize(
        edges.select(tile, array("one", "other").alias("members"))
    )
    tile_docs = tiled_pairs.select(
        "tile", explode("members").alias("doc_id")
    ).distinct()
    # Re-alias the columns: Spark prunes a cogroup's right-side column if the left has the same attribute.
    return tiled_pairs, hint_shuffle_hash(tile_docs.toDF(*tile_docs.columns)).join(
        texts, "doc_id"
    )


def verify(
    candidates: DataFrame, texts: DataFrame, width: int, threshold: Fraction
) -> tuple[DataFrame, DataFrame, int]:
    """Return the materialized candidates, the ``(members, similarity)`` links, and the link count.

    Candidates must be distinct pairs of ``members``, with the smaller id first. A link is a
    candidate whose similarity is at least ``threshold``.
    """
    metrics = count("*"), *(
        approx_count_distinct(col("members")[side]) for side in (0, 1)
    )
    pairs, (n_pairs, *doc_counts) = materialize_measured(candidates, array(*metrics))
    if not n_pairs:
        return pairs, pairs.withColumn("similarity", lit(None).cast("double")), 0

    def verify_tile(pair_table: pa.Table, text_table: pa.Table) -> pa.Table:
        return _verify_tile(pair_table, text_table, width, threshold)

    if n_pairs > PAIRS_PER_DOCUMENT * sum(doc_counts):
        tiled_pairs, tiled_texts = in_tiles(pairs, n_pairs, texts)
        if (
            n_pairs
            > PAIRS_PER_TILE * tiled_pairs.agg(approx_count_distinct("tile")).first()[0]
        ):
            tiles = tiled_pairs.groupBy("tile").cogroup(tiled_texts.groupBy("tile"))
            return pairs, *materialize_measured(
                tiles.applyInArrow(verify_tile, _LINK_SCHEMA)
            )
    pair_docs = pairs.select("members", explode("members").alias("doc_id"))
    pair_docs = HotKeys.find(pair_docs, ["doc_id"], size=n_pairs).join(
        hint_shuffle_hash(pair_docs), texts
    )
    text_list = collect_list("text")
    text_pairs = pair_docs.groupBy("members").agg(
        text_list[0].alias("text"), text_list[1].alias("other")
    )
    verify_partition = partial(_verify_pairs, width=width, threshold=threshold)
    return pairs, *materialize_measured(
        text_pairs.mapInArrow(verify_partition, _LINK_SCHEMA)
    )
