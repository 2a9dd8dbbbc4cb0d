"""Per-member triangle counts and local clustering coefficients.

A member's closed neighbourhood is the member plus its neighbours. Triangle counts are derived from
the closed walks of length three within it, self-loops included. These are counted without expanding
large groups into pairs:

* A neighbour from a small group contributes the overlap of the two closed neighbourhoods. Overlap
  from the member's large groups counts twice, to include the reverse walk.
* Walks between two large-group neighbours are the same for a whole cohort, and are computed by
  matrix multiplication.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    shiftright,
    size,
    struct,
    try_divide,
    when,
)

from scholarweave.functions.reuse import with_pushdown_barrier
from scholarweave.operators.bands import BAND_PAIR_KEY, COHORT_PAIR_KEY, Band, map_tiles
from scholarweave.operators.cohorts import Cohorts
from scholarweave.operators.neighbourhoods import (
    COHORT,
    MEMBER,
    closed_neighbourhood_entries,
    compute_large_group_overlaps,
)
from scholarweave.operators.network import Network
from scholarweave.plans import limits
from scholarweave.plans.skew import salted_join
from scholarweave.plans.workspace import materialize, materialize_measured


def count_triangles(network: Network, vertices: DataFrame) -> DataFrame:
    """Add ``n_partners``, ``n_triangles`` and the ``clustering`` coefficient to ``vertices``."""
    cohorts = Cohorts.of(network)
    size_expr = F.sum(when(col("whole"), col("n")))
    entries = network.hot_members.with_totals(
        closed_neighbourhood_entries(network, cohorts), size=size_expr
    )
    entries, count = materialize_measured(entries)
    neighbourhood_sizes = materialize(entries.select("id", "size").distinct())
    walks = _walks_through_small_groups(entries, count, neighbourhood_sizes, cohorts)
    if cohorts is not None:
        cohort_walks = cohorts.hot.join(
            cohorts.members, _count_walks_in_large_groups(entries, cohorts)
        )
        walks = walks.union(cohort_walks.select("id", "walks"))
    totals = neighbourhood_sizes.join(
        walks.groupBy("id").agg(F.sum("walks").alias("walks")), "id"
    )

    # The total includes two walks per triangle, three per neighbour, and one of only self-loops.
    degree = coalesce(col("size") - 1, lit(0))
    triangles = coalesce(shiftright(col("walks") - 3 * degree - 1, 1), lit(0))
    return vertices.join(totals, "id", "left").select(
        *vertices.columns,
        degree.alias("n_partners"),
        triangles.alias("n_triangles"),
        try_divide(2 * triangles, degree.cast("double") * (degree - 1)).alias(
            "clustering"
        ),
    )


def _walks_through_small_groups(
    entries: DataFrame,
    count: int,
    neighbourhood_sizes: DataFrame,
    cohorts: Cohorts | None,
) -> DataFrame:
    """Return ``(id, walks)`` for both endpoints of each small-group edge.

    Members of the smaller neighbourhood are looked up in the larger one.
    """
    members = entries.filter(col("kind") == MEMBER)
    edges = members.select("id", "size", "key").toDF("node1", "size1", "node2")
    edges = salted_join(
        edges, neighbourhood_sizes.toDF("node2", "size2"), ["node2"], count
    )
    edges = edges.filter(array("size1", "node1") <= array("size2", "node2"))
    edges = materialize(edges.select("node1", "node2", "size2"))
    columns = ["node1", "node2", "n", "whole1", "whole2"]
    overlaps = _count_common_members(edges, members, count).select(
        "*", lit(False), lit(False)
    )
    overlaps = overlaps.toDF(*columns)
    edges = edges.drop("size2")
    if cohorts is not None:
        overlaps = overlaps.union(
            compute_large_group_overlaps(edges, entries, cohorts.bands, count).select(
                *columns
            )
        )
    endpoints = []
    for side, should_count in ((1, lit(True)), (2, col("node1") != col("node2"))):
        n_directions = when(col(f"whole{side}"), 2).otherwise(1)
        walks = when(should_count, n_directions * col("n").cast("long")).otherwise(0)
        endpoints.append(struct(col(f"node{side}").alias("id"), walks.alias("walks")))
    return overlaps.select(inline(array(*endpoints)))


def _count_common_members(ties: DataFrame, members: DataFrame, count: int) -> DataFrame:
    """Return ``(node1, node2, n)`` rows that sum to each edge's number of common members.

    Uses an array intersection, or a join if the larger neighbourhood exceeds ``MAX_LISTED_SIZE``.
    """
    is_small = col("size") <= limits.MAX_LISTED_SIZE
    is_large = col("size2") > limits.MAX_LISTED_SIZE
    adjacency = members.filter(is_small).groupBy("id").agg(collect_list("key"))
    small_pairs = ties.filter(~is_large)
    for side in (1, 2):
        small_pairs = small_pairs.join(
            adjacency.toDF(f"node{side}", f"keys{side}"), f"node{side}"
        )
    n = with_pushdown_barrier(size(array_intersect("keys1", "keys2"))).alias("n")
    left, right = (
        df.select("id", "key") for df in (members, members.filter(~is_small))
    )
    probes = salted_join(
        ties.filter(is_large), left.toDF("node1", "key"), ["node1"], count
    )
    joined = probes.join(right.toDF("node2", "key"), ["node2", "key"])
    return small_pairs.select("node1", "node2", n).union(
        joined.select("node1", "node2", lit(1))
    )


def _count_walks_in_large_groups(entries: DataFrame, cohorts: Cohorts) -> DataFrame:
    """Count ordered edges among each cohort's large-group neighbours, as ``(cohort, walks)``."""
    bands = cohorts.bands
    cohort_entries = entries.filter(col("kind") == COHORT).join(cohorts.members, "id")
    edge_counts = (
        cohort_entries.groupBy("cohort", "key")
        .agg(F.sum("n"))
        .toDF(*COHORT_PAIR_KEY, "n")
    )
    cells = bands.placed(edge_counts, "band").select(
        *BAND_PAIR_KEY, struct(*edge_counts.columns).alias("cell")
    )
    tiles = cells.unionByName(bands.touching, allowMissingColumns=True).groupBy(
        *BAND_PAIR_KEY
    )
    triples = bands.between(tiles.agg(collect_list("cell").alias("ties")))
    walks = map_tiles(triples, _count_walks_across_bands, "cohort long, walks long")
    return walks.groupBy("cohort").agg(F.sum("walks").alias("walks"))


def _count_walks_across_bands(
    first: Band, second: Band, home: Band, ties: pa.StructArray
) -> dict:
    """Count ``home -> first -> second -> home`` walks per cohort; the middle hop uses any edge."""
    src_cohorts, dst_cohorts, edge_counts = ties.flatten()
    small_group_edges = np.zeros((len(first.cohorts), len(second.cohorts)))
    small_group_edges[first.places_of(src_cohorts), second.places_of(dst_cohorts)] = (
        edge_counts.to_numpy()
    )
    first_hop = home.meets(first)
    two_hop_walks = ((first_hop * first.sizes) @ first.meets(second)).astype(
        np.int64
    ) * second.sizes
    two_hop_walks += (first_hop @ small_group_edges).astype(np.int64)
    return {
        "cohort": home.cohorts,
        "walks": (two_hop_walks * (home.meets(second) > 0)).sum(axis=1),
    }
