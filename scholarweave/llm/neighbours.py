"""Exact nearest-neighbour search by inner product, using a block matrix join over int8 codes.

Queries and candidates are hash-partitioned into blocks of bounded size, quantised once and shuffled
as serialised tiles. Each task takes one query block and one candidate block and multiplies their
int8 codes tile by tile. Every product has a bound on its quantisation error, and only pairs that
could still be in a query's top k are rescored from the original vectors and pushed onto its heap.
No true neighbour is ever pruned, so recall is 1.
"""

from __future__ import annotations

import heapq
import io
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, pmod, sequence, xxhash64

from scholarweave.llm.arrays import positions_in_segments, find_runs
from scholarweave.llm.corpus import deduplicate_by_key
from scholarweave.plans.ranking import top_n_per_group

# Target number of vector components per query or candidate block.
BLOCK_COMPONENTS = 2**22
QUERIES_PER_TILE = 256
CANDIDATES_PER_TILE = 2_048

_MAX_QUANTIZED_VALUE = 127
# Allowance for rounding error in double-precision sums, relative to the vector's norm.
_ROUNDING_TOLERANCE = 1e-9

_PACKED_TILE_SCHEMA = "block int, dimension int, tile binary"
_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class Tile:
    """A batch of quantised vectors, each within L2 distance ``error`` of ``scale * codes``."""

    ids: np.ndarray
    components: np.ndarray
    codes: np.ndarray
    scale: np.ndarray
    length: np.ndarray
    error: np.ndarray

    @classmethod
    def quantise(cls, ids: np.ndarray, vectors: np.ndarray) -> Tile:
        """Quantise to int8, scaling each vector so its largest magnitude maps to the max code."""
        components = np.ascontiguousarray(vectors.T)
        vectors = vectors.astype(np.float64)
        max_abs = np.abs(vectors).max(axis=1)
        scaled = vectors / max_abs[:, None] * _MAX_QUANTIZED_VALUE
        codes = np.rint(scaled).astype(np.int8)
        scale = max_abs / _MAX_QUANTIZED_VALUE
        norm = scale * np.linalg.norm(scaled, axis=1)
        error = (
            scale * np.linalg.norm(scaled - codes, axis=1) + _ROUNDING_TOLERANCE * norm
        )
        return cls(ids, components, codes, scale, norm, error)

    @classmethod
    def unpack(cls, packed: pa.BinaryScalar) -> Tile:
        """Deserialise a tile produced by ``pack``."""
        return cls(**np.load(io.BytesIO(packed.as_py())))

    def pack(self) -> bytes:
        """Serialise the tile to one binary value that Spark can copy without decoding it."""
        buffer = io.BytesIO()
        np.savez(buffer, **vars(self))
        return buffer.getvalue()

    def score_bounds(self, other: Tile) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on each inner product, using Cauchy-Schwarz."""
        # BLAS has no integer matmul, but floats represent these integer sums exactly.
        dtype = (
            np.float32
            if self.codes.shape[1] * _MAX_QUANTIZED_VALUE**2 < 2**24
            else np.float64
        )
        products = self.codes.astype(dtype) @ other.codes.astype(dtype).T
        estimate = products * self.scale[:, None] * other.scale
        error_terms = np.column_stack([self.error, self.length + self.error])
        error_bound = error_terms @ np.vstack([other.length, other.error])
        return estimate - error_bound, estimate + error_bound

    def scores(self, rows: np.ndarray, other: Tile, columns: np.ndarray) -> np.ndarray:
        """Compute exact inner products, summed in a fixed order so identical vectors always tie."""
        scores = np.zeros(len(rows))
        for left, right in zip(self.components, other.components, strict=True):
            scores += left[rows].astype(np.float64) * right[columns]
        return scores


def _build_tiles(block: pa.Table, size: int) -> list[Tile]:
    """Quantise a block's finite, non-zero vectors into tiles. All must have the same dimension."""
    if not block.num_rows:
        return []
    components = (
        block["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    )
    vectors = components.reshape(block.num_rows, -1)
    ids = block["vec_id"].to_numpy()
    valid_idx = np.flatnonzero(np.isfinite(vectors).all(axis=1) & vectors.any(axis=1))
    chunks = (
        valid_idx[start : start + size] for start in range(0, len(valid_idx), size)
    )
    return [Tile.quantise(ids[chunk], vectors[chunk]) for chunk in chunks]


def _search_top_k(
    queries: Tile, tiles: list[Tile], count: int, skip_own: bool
) -> list[list[tuple[float, int]]]:
    """Return a min-heap of the top ``count`` ``(score, -vec_id)`` entries for each query."""
    heaps = [[] for _ in queries.ids]
    thresholds = np.full(len(heaps), -np.inf)
    for tile in tiles:
        lower, upper = queries.score_bounds(tile)
        excluded = (queries.ids[:, None] == tile.ids) & skip_own
        if len(tile.ids) >= count and np.isneginf(thresholds).any():
            lower[excluded] = -np.inf
            thresholds = np.maximum(
                thresholds, np.partition(lower, -count, axis=1)[:, -count]
            )
        rows, columns = np.nonzero((upper >= thresholds[:, None]) & ~excluded)
        scores = queries.scores(rows, tile, columns)
        ids = tile.ids[columns]
        # Duplicate vectors all pass pruning, but a query needs at most ``count`` hits per tile.
        top_k = np.lexsort((ids, -scores, rows))[
            positions_in_segments(find_runs(rows)[1]) < count
        ]
        hits = zip(
            rows[top_k].tolist(),
            scores[top_k].tolist(),
            ids[top_k].tolist(),
            strict=True,
        )
        for row, score, vec_id in hits:
            heap = heaps[row]
            (heapq.heappush if len(heap) < count else heapq.heappushpop)(
                heap, (score, -vec_id)
            )
            if len(heap) == count:
                thresholds[row] = max(thresholds[row], heap[0][0])
    return heaps


def _pack_tile_blocks(
    table: DataFrame, tile_size: int, cores: int = 1
) -> tuple[DataFrame, int]:
    """Return packed tiles with their ``block``, and the block count, chosen to occupy ``cores``."""

    def quantise_block(block: pa.Table) -> pa.Table:
        tiles = pa.array(
            [tile.pack() for tile in _build_tiles(block, tile_size)], pa.binary()
        )
        return block.select(["block", "dimension"])[: len(tiles)].append_column(
            "tile", tiles
        )

    vectors = deduplicate_by_key(table, "vec_id", "embedding").filter(
        F.size("embedding") > 0
    )
    n_vectors, n_components = vectors.agg(
        F.count("*"), F.sum(F.size("embedding"))
    ).first()
    parallelism = min(cores, n_vectors // CANDIDATES_PER_TILE)
    n_blocks = max(1, parallelism, math.ceil((n_components or 0) / BLOCK_COMPONENTS))
    block = pmod(xxhash64("vec_id"), lit(n_blocks)).cast("int")
    with_blocks = vectors.withColumns(
        {"block": block, "dimension": F.size("embedding")}
    )
    grouped = with_blocks.repartitionById(n_blocks, "block").groupBy(
        "block", "dimension"
    )
    return grouped.applyInArrow(quantise_block, _PACKED_TILE_SCHEMA), n_blocks


def nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, count: int, skip_own: bool = True
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's top ``count`` inner products.

    Both tables have ``vec_id`` and ``embedding``; other columns are ignored. ``skip_own`` excludes
    the candidate with the same id as the query. Scores are in double precision, and ties are broken
    by the smaller ``vec_id``. A query with fewer than ``count`` candidates returns all of them, and
    one with no candidates returns no rows.

    A row is skipped if its id is null, or its vector is null, empty, all zeros, or has a null or
    non-finite component. Duplicate ids are deduplicated by keeping the greatest vector. Only
    vectors of the same dimension are compared.
    """
    if count < 1:
        raise ValueError("count must be positive")
    cores = candidates.sparkSession.sparkContext.defaultParallelism
    query_tiles, n_rows = _pack_tile_blocks(queries, QUERIES_PER_TILE)
    candidate_tiles, n_columns = _pack_tile_blocks(
        candidates, CANDIDATES_PER_TILE, cores
    )

    def replicate_to_cells(
        tiles: DataFrame, block_axis: str, replica_axis: str, n_replicas: int
    ) -> DataFrame:
        replica_idx = explode(sequence(lit(0), lit(n_replicas - 1)))
        replicated = tiles.withColumnRenamed("block", block_axis).withColumn(
            replica_axis, replica_idx
        )
        cell = (col("row") * n_columns + col("column")).alias("cell")
        return replicated.select(
            cell, "dimension", lit(block_axis == "row").alias("asks"), "tile"
        )

    def search_cell(cell: pa.Table) -> pa.Table:
        is_query = cell["asks"].to_numpy()
        tiles = list(map(Tile.unpack, cell["tile"].filter(~is_query)))
        hits = []
        for query_tile in map(Tile.unpack, cell["tile"].filter(is_query)):
            heaps = _search_top_k(query_tile, tiles, count, skip_own)
            columns = [
                np.repeat(query_tile.ids, [len(heap) for heap in heaps]),
                [-negated_id for heap in heaps for _, negated_id in heap],
                [score for heap in heaps for score, _ in heap],
            ]
            hits.append(pa.record_batch(columns, _HITS_SCHEMA))
        return pa.Table.from_batches(hits, _HITS_SCHEMA)

    replicated = replicate_to_cells(query_tiles, "row", "column", n_columns)
    replicated = replicated.union(
        replicate_to_cells(candidate_tiles, "column", "row", n_rows)
    )
    # Cells are small but compute-heavy, so each gets one task and Spark must not coalesce them.
    cells = replicated.repartitionById(n_rows * n_columns, "cell").groupBy(
        "cell", "dimension"
    )
    hits = cells.applyInArrow(
        search_cell, "query_id bigint, vec_id bigint, score double"
    )
    top_k = top_n_per_group(hits, ["query_id"], [desc("score"), "vec_id"], count)
    return top_k.select("query_id", col("position").alias("rank"), "vec_id", "score")
