"""Top-N candidate generation for nodes that share hubs or large groups with a source.

Hubs or large groups with nearly the same nodes form a bundle, and bundles are sorted by descending
size. A node's profile in a bundle consists of its entries in that bundle and all larger ones, plus
its large groups. For a pair that shares nothing else, the two profiles give the exact overlap in
the last bundle the pair shares, and a lower bound in any other bundle. Each source therefore needs
only its top few candidates per bundle.

Each pair of profiles is scored once, using tiled matrix multiplication. A tile receives the cohort
bands reachable from both of its sides and derives each profile's neighbours locally. Of the nodes
that share a profile, only those with the smallest neighbour sets (``leaders``) are candidates.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from scholarweave.operators.bands import Band, BandIndex, bundle_sort_key
from scholarweave.operators.neighbourhoods import BLOCK_KEY, PAIR_COLUMNS, SEAT
from scholarweave.plans import limits
from scholarweave.plans.ranking import top_n_per_group
from scholarweave.plans.skew import HotKeys, salted_join
from scholarweave.plans.workspace import materialize, materialize_measured

_PROFILE_KEY = ["bundle", "profile"]
_TILE_KEY = ["bundle", "row", "column"]
_CANDIDATE_SCHEMA = "bundle long, profile long, size1 long, node2 long, size2 long, shared long, tied boolean"


def bundle_hub_entries(
    entries: DataFrame, hubs: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Return the hub entries with their bundle's sort key as ``order`` and a null ``band``.

    ``hubs`` has each hub's node count as ``holders`` and the MinHash of their ids as ``bundle``.
    """
    max_hub_size = F.max("holders").over(Window.partitionBy("bundle"))
    hub_order = hubs.select(
        *BLOCK_KEY, bundle_sort_key(max_hub_size), lit(None).cast("long").alias("band")
    )
    return hot_keys.join(entries, materialize(hub_order))


def find_hub_candidates(
    bundled_entries: DataFrame,
    bands: BandIndex | None,
    sources: DataFrame,
    top_n: int,
    exclude_adjacent: bool,
) -> DataFrame:
    """Return each source's ``top_n`` candidates per bundle, as pairs with their profile overlap."""
    node_profiles, row_count = materialize_measured(_seats(bundled_entries))
    source_nodes = node_profiles.join(sources, "id", "semi")
    profiles = materialize(
        _build_profiles(bundled_entries, bands, node_profiles, source_nodes, top_n)
    )
    all_slices = explode(sequence(lit(0), col("slices") - 1))
    source_profiles = profiles.dropna(subset="sizes")
    profile_columns = [*_PROFILE_KEY, "held", "crowds"]
    rows = source_profiles.select(
        *profile_columns, "sizes", col("slice").alias("row"), all_slices.alias("column")
    )
    columns = profiles.select(
        *profile_columns,
        "leaders",
        all_slices.alias("row"),
        col("slice").alias("column"),
    )
    if bands is not None:
        row_bands = _find_reachable_bands(source_profiles, bands, "row")
        column_bands = _find_reachable_bands(profiles, bands, "column")
        tile_bands = row_bands.join(column_bands, ["bundle", "band"]).join(
            bands.packed, "band"
        )
        columns = columns.unionByName(
            tile_bands.select(*_TILE_KEY, "packed"), allowMissingColumns=True
        )
    # Re-alias: Spark prunes a column from the right side of a cogroup if the left has the same one.
    columns = columns.toDF(*columns.columns)

    def score_tile(source_profiles: pa.Table, candidate_profiles: pa.Table) -> pa.Table:
        return _top_candidates_in_tile(
            source_profiles, candidate_profiles, top_n, exclude_adjacent
        )

    candidates = (
        rows.groupBy(*_TILE_KEY)
        .cogroup(columns.groupBy(*_TILE_KEY))
        .applyInArrow(score_tile, _CANDIDATE_SCHEMA)
    )
    score = (col("shared") - 2 * col("tied").cast("int")) / (
        col("size1") + col("size2")
    )
    ranking_key = [*_PROFILE_KEY, "size1"]
    candidates = top_n_per_group(
        candidates, ranking_key, [score.desc(), "node2"], top_n
    )
    source_nodes = source_nodes.select(
        *_PROFILE_KEY, col("id").alias("node1"), col("size").alias("size1")
    )
    pairs = salted_join(source_nodes, candidates, ranking_key, row_count)
    return pairs.where(col("node1") != col("node2")).select(
        *PAIR_COLUMNS, "shared", "tied"
    )


def _seats(bundled_entries: DataFrame) -> DataFrame:
    """Compute each node's ``profile`` per bundle. A node has few enough bundles to use a window."""
    entry_hash = xxhash64(*BLOCK_KEY, "n", "whole")
    is_membership = col("kind") == SEAT
    per_bundle = bundled_entries.groupBy("id", "size", "order").agg(
        F.max(when(is_membership, col("key"))).alias("cohort"),
        bit_xor(when(~is_membership, entry_hash)).alias("marks"),
    )
    node_window = Window.partitionBy("id")
    cohort = F.max("cohort").over(node_window)
    running_hash = bit_xor("marks").over(node_window.orderBy("order"))
    profile = xxhash64(cohort, running_hash).alias("profile")
    return per_bundle.select(
        "id", "size", "order", "order.bundle", cohort.alias("cohort"), profile
    )


def _build_profiles(
    bundled_entries: DataFrame,
    bands: BandIndex | None,
    node_profiles: DataFrame,
    source_nodes: DataFrame,
    top_n: int,
) -> DataFrame:
    """Build one row per profile.

    Each row has the profile's large groups (``crowds``), other entries (``held``), top candidate
    nodes (``leaders``) and the distinct neighbour set sizes of its sources (``sizes``).
    """
    ranked = materialize(
        top_n_per_group(node_profiles, _PROFILE_KEY, ["size", "id"], top_n)
    )
    top_nodes = ranked.groupBy(*_PROFILE_KEY).agg(
        collect_list(struct("id", "size")).alias("leaders")
    )
    hub = when(col("whole"), xxhash64(*BLOCK_KEY)).otherwise(col("key"))
    entry = when(col("kind") != SEAT, struct(hub.alias("hub"), "n", "whole", "band"))
    profile_entries = (
        ranked.where(col("position") == 1)
        .select(*_PROFILE_KEY, "id", "cohort", col("order").alias("last"))
        .join(bundled_entries, "id")
        .where(col("order") <= col("last"))
        .groupBy(*_PROFILE_KEY, "cohort", "last")
        .agg(collect_list(entry).alias("held"))
    )
    large_groups = array().cast("array<long>")
    if bands is not None:
        profile_entries = profile_entries.join(
            bands.places.select("cohort", "crowds"), "cohort", "left"
        )
        large_groups = coalesce("crowds", large_groups)
    source_sizes = source_nodes.groupBy(*_PROFILE_KEY).agg(
        collect_set("size").alias("sizes")
    )
    num_slices = ceil(count("*") / limits.PROFILES_PER_TILE).alias("slices")
    profiles = profile_entries.join(top_nodes, _PROFILE_KEY).join(
        source_sizes, _PROFILE_KEY, "left"
    )
    profiles = profiles.join(top_nodes.groupBy("bundle").agg(num_slices), "bundle")
    return profiles.withColumns(
        {"crowds": large_groups, "slice": pmod("profile", "slices")}
    )


def _find_reachable_bands(
    profiles: DataFrame, bands: BandIndex, axis: str
) -> DataFrame:
    """Find the bands, in the same or a larger bundle, where each profile slice has neighbours."""
    large_groups = profiles.select(
        "bundle", "slice", "last", explode("crowds").alias("group")
    )
    group_bands = (
        large_groups.distinct()
        .join(bands.contacts, "group")
        .where(col("order") <= col("last"))
    )
    partial_bands = profiles.select("bundle", "slice", explode("held.band")).dropna()
    reachable = group_bands.select("bundle", "slice", "band").union(partial_bands)
    return reachable.distinct().withColumnRenamed("slice", axis)


def _get_profile_counts(
    profiles: pa.Table, whole: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ``(row, key, n)`` arrays for hub entries if ``whole``, else partial cohort entries."""
    entries = profiles["held"].combine_chunks()
    keys, counts, is_whole = (
        entries.flatten().field(f).to_numpy(False) for f in ("hub", "n", "whole")
    )
    rows = np.repeat(np.arange(len(entries)), entries.value_lengths())
    mask = is_whole == whole
    return rows[mask], keys[mask], counts[mask]


def _build_profile_matrix(
    profiles: pa.Table, whole: bool, column_keys: np.ndarray
) -> np.ndarray:
    """Build a count matrix with one row per profile and one column per given hub or cohort."""
    rows, keys, counts = _get_profile_counts(profiles, whole)
    # Keys not in column_keys get index -1, an extra last column that is then dropped.
    matrix = np.zeros((profiles.num_rows, len(column_keys) + 1))
    matrix[rows, pd.Index(column_keys).get_indexer(keys)] = counts
    return matrix[:, :-1]


def _count_common_neighbours(
    source_profiles: pa.Table, candidate_profiles: pa.Table, bands: pa.Array
) -> tuple[np.ndarray, ...]:
    """Return each profile pair's common neighbour count and whether it shares a large group."""
    sides = source_profiles, candidate_profiles
    hubs = np.intersect1d(*(_get_profile_counts(side, True)[1] for side in sides))
    source_band, candidate_band = (
        Band.of(
            side["profile"].to_numpy(),
            np.ones(len(side)),
            side["crowds"].combine_chunks(),
        )
        for side in sides
    )
    shared_groups = source_band.shared_crowds(candidate_band)
    shared = (
        shared_groups
        + _build_profile_matrix(source_profiles, True, hubs)
        @ _build_profile_matrix(candidate_profiles, True, hubs).T
    )
    for band in map(Band.read, bands):
        whole1 = source_band.meets(band)
        whole2 = candidate_band.meets(band)
        partial1, partial2 = (
            _build_profile_matrix(side, False, band.cohorts) for side in sides
        )
        shared += whole1 @ (whole2 * band.sizes + partial2).T + partial1 @ whole2.T
    return shared.astype(np.int64), shared_groups > 0


def _top_candidates_in_tile(
    source_profiles: pa.Table,
    candidate_profiles: pa.Table,
    top_n: int,
    exclude_adjacent: bool,
) -> pa.Table:
    bands = (
        candidate_profiles["packed"].drop_null()
        if "packed" in candidate_profiles.column_names
        else []
    )
    candidate_profiles = candidate_profiles.filter(
        candidate_profiles["leaders"].is_valid()
    )
    shared, adjacent = _count_common_neighbours(
        source_profiles, candidate_profiles, bands
    )

    top_nodes = candidate_profiles["leaders"].combine_chunks()
    ids, sizes = (top_nodes.flatten().field(name).to_numpy() for name in ("id", "size"))
    profile_index = np.repeat(np.arange(len(top_nodes)), top_nodes.value_lengths())
    id_order = np.argsort(ids)
    eligible = (shared > 0) & ~(adjacent & exclude_adjacent)
    matches = []
    for row, source_sizes in enumerate(source_profiles["sizes"].to_pylist()):
        candidates = id_order[eligible[row, profile_index[id_order]]]
        overlap = (shared[row] - 2 * adjacent[row])[profile_index[candidates]]
        for size in source_sizes:
            top_indices = np.argsort(
                -overlap / (size + sizes[candidates]), kind="stable"
            )[:top_n]
            matches += [
                (row, size, candidate) for candidate in candidates[top_indices].tolist()
            ]

    row, size, candidate = np.array(matches, np.int64).reshape(-1, 3).T
    pair_index = row, profile_index[candidate]
    return pa.table(
        {name: source_profiles[name].take(row) for name in _PROFILE_KEY}
        | {"size1": size, "node2": ids[candidate], "size2": sizes[candidate]}
        | {"shared": shared[pair_index], "tied": adjacent[pair_index]}
    )
