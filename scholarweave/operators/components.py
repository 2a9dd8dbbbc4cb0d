"""Connected components by iterative graph contraction.

Each task merges the groups in its partition and picks a root for every merged set. A vertex that
is assigned different roots in different tasks links those roots, and these links form the much
smaller graph of the next level (compare Lulli et al., 2017). Roots are picked in hash order, so
that even a long chain shrinks by a constant factor at every level.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    broadcast,
    coalesce,
    collect_set,
    when,
)

from scholarweave.operators.network import Network
from scholarweave.plans import limits
from scholarweave.plans.skew import HotKeys, salted_join
from scholarweave.plans.workspace import materialize, materialize_measured

# Multiplying by an odd number permutes the 64-bit ids. This is 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def _union_find(groups: pa.ListArray, level: int) -> pa.RecordBatch:
    """Return ``(id, root)`` for every member of the groups, using vectorised union-find."""
    members = groups.flatten().to_numpy()
    hashed_ids = members.view(np.uint64) * np.uint64(
        pow(_HASH_MULTIPLIER, level + 1, 2**64)
    )
    _, first_index, vertex_index = np.unique(
        hashed_ids, return_index=True, return_inverse=True
    )
    group_index = groups.value_parent_indices().to_numpy()
    same_group = group_index[1:] == group_index[:-1]
    left = vertex_index[1:][same_group]
    right = vertex_index[:-1][same_group]
    parent = np.arange(len(first_index))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        unmerged = parent[left] != parent[right]
        left = parent[left[unmerged]]
        right = parent[right[unmerged]]
    ids = members[first_index]
    return pa.record_batch({"id": ids, "root": ids[parent]})


def _find_local_roots(
    batches: Iterator[pa.RecordBatch], level: int, capacity: int
) -> Iterator[pa.RecordBatch]:
    buffer, size = [], 0
    for batch in batches:
        buffer.append(batch.column(0))
        size += len(buffer[-1].flatten())
        if size >= capacity:
            yield _union_find(pa.concat_arrays(buffer), level)
            buffer, size = [], 0
    if size:
        yield _union_find(pa.concat_arrays(buffer), level)


def _contract_groups(groups: DataFrame, level: int, capacity: int) -> DataFrame:
    """Contract groups to ``(id, root)`` rows, in chunks of up to about ``capacity`` memberships."""
    # A retried task must pick the same roots, so its row order has to be deterministic.
    sorted_groups = groups.select("members").sortWithinPartitions(
        array_min("members"), "members"
    )
    contract = partial(_find_local_roots, level=level, capacity=capacity)
    return sorted_groups.mapInArrow(contract, "id bigint, root bigint")


def find_roots(groups: DataFrame) -> tuple[DataFrame, int]:
    """Return ``(id, root)`` for every id in a table of short ``members`` lists, and the row count.

    Ids connected through these lists, directly or transitively, share one of those ids as root.
    """
    levels = []
    capacity = limits.MEMBERSHIPS_PER_CONTRACTION
    needs_merge = F.size("members") > 1
    metrics = array(F.count("*"), F.sum(when(needs_merge, F.size("members"))))
    for level in count():
        # An id has at most one root per contraction, so these lists stay short.
        roots = _contract_groups(groups, level, capacity).groupBy("id")
        roots = roots.agg(collect_set("root").alias("members"))
        roots, (size, remaining) = materialize_measured(roots, metrics)
        levels.append((roots.select("id", array_min("members").alias("root")), size))
        if not remaining:
            break
        if remaining <= capacity:
            # The remaining links fit in one contraction, so no roots need reconciling afterwards.
            final_roots = _contract_groups(
                roots.filter(needs_merge).repartition(1), level + 1, capacity
            )
            levels.append((materialize(final_roots), remaining))
            break
        # Fuller partitions let each task merge more groups locally.
        groups = roots.filter(needs_merge).repartition(
            math.ceil(remaining / capacity), "id"
        )

    labelled, size = levels.pop()
    for roots, size in reversed(levels):
        parent_roots = labelled.toDF("root", "top")
        joined = salted_join(roots, parent_roots, ["root"], size, "left")
        labelled = joined.select("id", coalesce("top", "root").alias("root"))
    return labelled, size


def merge_groups(groups: DataFrame) -> DataFrame:
    """Merge overlapping groups into ``(id, component, n_members)``, labelled by smallest id."""
    return label_by_min_id(*find_roots(groups))


def label_by_min_id(roots: DataFrame, size: int) -> DataFrame:
    """Return ``(id, component, n_members)`` for ``size`` rows of ``(id, root)``.

    The input may be heavily skewed, with most rows under a single root.
    """
    if size > limits.ROWS_PER_SLICE:
        roots = materialize(roots)
    hot_keys = HotKeys.find(roots, ["root"], size=size)
    return hot_keys.with_totals(
        roots, component=F.min("id"), n_members=F.count("*")
    ).drop("root")


def compute_member_components(network: Network) -> DataFrame:
    """Return ``(id, component, n_members)`` for every vertex that belongs to a group."""
    groups = network.rosters().select("members")
    if network.crowds is not None:
        with_anchor = network.hot_groups.with_totals(network.crowds, anchor=F.min("id"))
        groups = groups.union(with_anchor.select(array("id", "anchor")))
    return merge_groups(groups)


def with_component(vertices: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``component`` to every vertex, defaulting to its own id if it is not in ``components``."""
    joined = vertices.join(components.select("id", "component"), "id", "left")
    return joined.withColumn("component", coalesce("component", "id"))


def connected_components(network: Network, vertices: DataFrame) -> DataFrame:
    """Return the vertices with ``component``, the smallest id reachable from each."""
    return with_component(vertices, compute_member_components(network))


def filter_to_seed_component(labelled: DataFrame, seed: DataFrame) -> DataFrame:
    """Keep the rows of ``labelled`` whose ``component`` contains the seed ``id`` (at most one)."""
    seed_component = labelled.join(
        broadcast(seed.select("id").limit(1)), "id", "semi"
    ).select("component")
    return labelled.join(broadcast(seed_component), "component", "semi").select(
        *labelled.columns
    )
