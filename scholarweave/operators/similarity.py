"""Exact top-k member similarity, using the Jaccard index of neighbour sets.

Candidate pairs are generated from shared blocks. Large groups and hubs (blocks with very many
members) would produce a quadratic number of pairs, so within them each source is paired only with
candidates that can reach its top k.
"""

from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_repeat,
    col,
    collect_list,
    count_distinct,
    desc,
    isnull,
    lit,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from scholarweave.operators.hubs import bundle_hub_entries, find_hub_candidates
from scholarweave.operators.neighbourhoods import (
    BLOCK_KEY,
    GROUP,
    EXPLICIT_KINDS,
    PAIR_COLUMNS,
    Neighbourhoods,
    sum_overlaps,
    as_pair_side,
    in_common,
    compute_pair_overlaps,
    with_jaccard,
)
from scholarweave.operators.network import Network
from scholarweave.plans import limits
from scholarweave.plans.combining import union_all
from scholarweave.plans.parcels import (
    assign_blocks,
    flattened,
    map_blocks,
    pair_within_lists,
)
from scholarweave.plans.partitioning import estimate_partitions
from scholarweave.plans.ranking import top_n_per_group
from scholarweave.plans.skew import HotKeys, salted_join
from scholarweave.plans.workspace import materialize, materialize_measured

MAX_MATCHES = 10
# Matches are two hops from the source, and computing their set sizes takes one more hop.
SIMILARITY_MAX_HOPS = 3
# Sources with at most this fraction of all entries touch few blocks, so the rest are pruned.
_SMALL_PROBE_FRACTION = 0.02
_MATCH_SCHEMA = (
    "node1 bigint, node2 bigint, shared bigint, similarity double, position int"
)


def find_most_similar(
    sets: Neighbourhoods,
    sources: DataFrame | None = None,
    count: int = MAX_MATCHES,
    strangers_only: bool = False,
) -> DataFrame:
    """Return each source's top matches as ``(node1, node2, shared, similarity, position)``.

    Ties are broken by id. ``sources`` has an ``id`` column and defaults to all members. With
    ``strangers_only``, members that share a group with the source are excluded before ranking.
    """
    probes = sets.listed
    if sources is not None:
        sources = materialize(sources.select("id").distinct())
        probes, n_probes = materialize_measured(_filter_to_sources(sources, probes))
        sets = replace(sets, meetings=sets.meetings * n_probes // max(sets.count, 1))
        if n_probes <= _SMALL_PROBE_FRACTION * sets.count:
            sets = _within_reach(sets, probes)
    return union_all(_compute_matches(sets, sources, probes, count, strangers_only))


def find_most_overlapping(network: Network, count: int = MAX_MATCHES) -> DataFrame:
    """Rank matches like ``find_most_similar``, comparing only groups (e.g. a field's articles)."""
    sizes = materialize(network.memberships.groupBy("id").count())
    pairs = (
        network.edges(few_members=True)
        .toDF("node1", "node2", "shared")
        .join(sizes.toDF("node1", "size1"), "node1")
        .join(sizes.toDF("node2", "size2"), "node2")
    )
    return select_top_matches(
        with_jaccard(pairs.withColumn("tied", lit(False))).drop("tied"), count
    )


def select_top_matches(pairs: DataFrame, count: int) -> DataFrame:
    """Keep the top ``count`` matches per ``node1`` with their ``position``, breaking ties by id."""
    return top_n_per_group(pairs, ["node1"], [desc("similarity"), "node2"], count)


def _filter_to_sources(sources: DataFrame | None, df: DataFrame) -> DataFrame:
    return df if sources is None else df.join(sources.select("id"), "id", "semi")


def _within_reach(sets: Neighbourhoods, probes: DataFrame) -> Neighbourhoods:
    """Prune explicit blocks that match no probe. Entries keep their original set size."""
    blocks = materialize(probes.select(*BLOCK_KEY).distinct())
    entries = sets.listed.join(blocks, BLOCK_KEY, "semi").select(*sets.entries.columns)
    if sets.bands is not None:
        entries = entries.union(sets.entries.filter(~col("kind").isin(*EXPLICIT_KINDS)))
    return replace(sets, entries=materialize(entries))


def _find_hubs(entries: DataFrame) -> DataFrame:
    """Return non-group blocks with more than ``HUB_SIZE`` members, with a MinHash of their ids."""
    min_hash = F.min(xxhash64("id")).alias("bundle")
    blocks = entries.filter(col("kind") != GROUP).groupBy(*BLOCK_KEY)
    blocks = blocks.agg(F.count("*").alias("holders"), min_hash)
    return blocks.filter(col("holders") > limits.HUB_SIZE)


def _join_on_shared_blocks(
    probes: DataFrame, entries: DataFrame, hot: HotKeys
) -> DataFrame:
    return in_common(hot.join(as_pair_side(entries, 2), as_pair_side(probes, 1)))


def _compute_matches(
    sets: Neighbourhoods,
    sources: DataFrame | None,
    probes: DataFrame,
    count: int,
    strangers_only: bool,
) -> list[DataFrame]:
    """Return the top matches as a list of DataFrames. No source is split across DataFrames."""
    entries = sets.listed
    if not sets.hub_meetings:
        return [
            _top_matches_from_posting_lists(
                sets, probes, entries, count, strangers_only
            )
        ]
    hubs = _find_hubs(entries).withColumn("askers", col("holders"))
    use_tiles = sets.bands is not None
    all_hubs = hubs = materialize(hubs)
    if sources is not None:
        n_probes = (
            probes.join(hubs, BLOCK_KEY, "semi")
            .groupBy(*BLOCK_KEY)
            .agg(F.count("*").alias("askers"))
        )
        hubs = materialize(hubs.drop("askers").join(n_probes, BLOCK_KEY))
        implicit_entries = sets.entries.filter(~col("kind").isin(*EXPLICIT_KINDS))
        use_tiles = (
            use_tiles and not _filter_to_sources(sources, implicit_entries).isEmpty()
        )
    n_pairs = F.sum(col("askers").cast("double") * col("holders"))
    n_pairs, n_probes, max_hub_size = hubs.agg(
        n_pairs, F.max("askers"), F.max("holders")
    ).first()
    members_per_slice = max(1, limits.ROWS_PER_SLICE // (n_probes or 1))
    hot = HotKeys.find(entries, BLOCK_KEY, members_per_slice, max_hub_size or 0)
    parts = []
    if use_tiles or (n_pairs or 0) > limits.HUB_MEETINGS_PER_ENTRY * sets.count:
        overlaps, hub_sources = _compute_overlaps_with_hubs(
            sets, sources, hubs, hot, count, strangers_only
        )
        parts.append(overlaps)
    elif n_pairs:
        hub_sources = materialize(
            hot.join(probes, hubs, "semi").select("id").distinct()
        )
        hub_source_probes = materialize(_filter_to_sources(hub_sources, probes))
        parts.append(
            sum_overlaps(_join_on_shared_blocks(hub_source_probes, entries, hot))
        )
    non_hub_probes = probes.join(hub_sources, "id", "anti") if parts else probes
    non_hub_entries = entries.join(all_hubs, BLOCK_KEY, "anti")
    scored = (
        with_jaccard(part.filter("NOT tied") if strangers_only else part)
        for part in parts
    )
    hub_matches = [select_top_matches(pairs.drop("tied"), count) for pairs in scored]
    return [
        *hub_matches,
        _top_matches_from_posting_lists(
            sets, non_hub_probes, non_hub_entries, count, strangers_only
        ),
    ]


def _build_posting_lists(probes: DataFrame, entries: DataFrame, size: int) -> DataFrame:
    """Build a ``(tied, ids, sizes, asking)`` posting list per block; ``asking`` flags the probes.

    Partitions are sized by row count: entries compress so well that sizing by bytes would put too
    many in each task.
    """
    postings = entries.select(*BLOCK_KEY, "id", "size")
    probe_mask = array_repeat(lit(True), F.size("holders"))
    if probes is not entries:
        postings = postings.unionByName(
            probes.select(*BLOCK_KEY, "id"), allowMissingColumns=True
        )
        probe_mask = transform("holders.id", lambda id_: array_contains("askers", id_))
    n_tasks = estimate_partitions(entries.sparkSession, size)
    is_probe = isnull("size")
    blocks = postings.repartition(n_tasks, *BLOCK_KEY).groupBy(*BLOCK_KEY)
    blocks = blocks.agg(
        sort_array(collect_list(when(~is_probe, struct("size", "id")))).alias(
            "holders"
        ),
        collect_list(when(is_probe, col("id"))).alias("askers"),
    )
    blocks = blocks.filter(
        (F.size("holders") > 1) & ((F.size("askers") > 0) | (probes is entries))
    )
    posting_lists = blocks.select(
        col("kind") == GROUP, "holders.id", "holders.size", probe_mask
    )
    return posting_lists.toDF("tied", "ids", "sizes", "asking")


def _top_matches_from_posting_lists(
    sets: Neighbourhoods,
    probes: DataFrame,
    entries: DataFrame,
    count: int,
    strangers_only: bool,
) -> DataFrame:
    """Compute the top matches over non-hub entries, partitioning the work by source.

    Each block is sent as one short posting list to every task that owns one of its sources, so
    pairs are never shuffled.
    """
    n_tasks = estimate_partitions(entries.sparkSession, sets.meetings)
    batch_size = limits.MAX_ROWS_PER_TASK

    def rank_partition(task_id: int, posting_lists: pa.Table) -> pa.Table:
        (ids, rows), (sizes, _), (is_probe, _) = map(
            flattened, posting_lists.drop_columns("tied").columns
        )
        members, first_idx, member_idx = np.unique(
            ids, return_index=True, return_inverse=True
        )
        is_group = posting_lists["tied"].to_numpy()[rows]
        results = []
        sources = np.flatnonzero(is_probe & (assign_blocks(ids, n_tasks) == task_id))
        n_batches = math.ceil(np.bincount(rows)[rows[sources]].sum() / batch_size)
        for batch_id in range(n_batches):
            left, right = pair_within_lists(
                sources[member_idx[sources] % n_batches == batch_id], rows
            )
            packed_pairs = (
                member_idx[left] << 32 | member_idx[right] << 1 | is_group[left]
            )
            results.append(
                _rank_cooccurrences(
                    packed_pairs, members, sizes[first_idx], count, strangers_only
                )
            )
        return pa.concat_tables(results)

    probe_ids = col("ids")
    if probes is not entries:
        probe_ids = F.filter(probe_ids, lambda _, i: col("asking")[i])
    return map_blocks(
        _build_posting_lists(probes, entries, sets.count),
        probe_ids,
        n_tasks,
        rank_partition,
        _MATCH_SCHEMA,
    )


def _rank_cooccurrences(
    meetings: np.ndarray,
    ids: np.ndarray,
    sizes: np.ndarray,
    count: int,
    strangers_only: bool,
) -> pa.Table:
    """Count co-occurrences per pair and return each source's top ``count`` matches.

    Each value in ``meetings`` bit-packs two indices into ``ids`` and a shared-group flag.
    """
    meetings = np.sort(meetings)
    run_ends = np.flatnonzero(np.diff(meetings >> 1, append=-1))
    pairs = meetings[run_ends]
    left = pairs >> 32
    right = (pairs & 0xFFFFFFFF) >> 1
    adjacent = (pairs & 1) > 0
    shared = np.diff(run_ends, prepend=-1) - 2 * adjacent
    mask = (left != right) & (shared > 0) & ~(adjacent & strangers_only)
    left = left[mask]
    right = right[mask]
    shared = shared[mask]
    similarity = shared / (sizes[left] + sizes[right] - shared)
    position = np.arange(1, len(left) + 1) - np.searchsorted(left, left)
    top_idx = np.lexsort((-similarity, left))[position <= count]
    return pa.table(
        {
            "node1": ids[left[top_idx]],
            "node2": ids[right[top_idx]],
            "shared": shared[top_idx],
        }
        | {
            "similarity": similarity[top_idx],
            "position": position[position <= count].astype(np.int32),
        }
    )


def _compute_overlaps_with_hubs(
    sets: Neighbourhoods,
    sources: DataFrame | None,
    hubs: DataFrame,
    hot: HotKeys,
    count: int,
    strangers_only: bool,
) -> tuple[DataFrame, DataFrame]:
    """Compute total overlaps for candidates in hubs and large groups, and all pairs outside them.

    A candidate's overlap can be lower than its bundle estimate if it shares a small group with the
    source. To allow for this, ``count`` extra candidates are kept; a source that exhausts them
    falls back to comparing against every member of its bundles.
    Only sources in hubs or large groups are covered; the second DataFrame holds their ``id``.
    """
    entries, bands = sets.listed, sets.bands
    bundled = bundle_hub_entries(entries, hubs, hot)
    if bands is not None:
        bundled = bundled.unionByName(sets.in_bundles())
    bundled, size = materialize_measured(bundled)
    hub_entries = bundled.filter(col("kind").isin(*EXPLICIT_KINDS)).select(
        *entries.columns
    )
    hub_sources = materialize(
        _filter_to_sources(sources, bundled).select("id").distinct()
    )
    candidates = materialize(
        find_hub_candidates(bundled, bands, hub_sources, 2 * count + 1, strangers_only)
    )

    def complete_overlaps(partial: DataFrame) -> DataFrame:
        """Add each pair's overlap in hubs and large groups to its overlap outside them."""
        partial, n_pairs = materialize_measured(partial)
        parts = partial.union(compute_pair_overlaps(partial, hub_entries, n_pairs))
        if bands is not None and n_pairs:
            parts = parts.union(sets.shared_in_crowds(partial, n_pairs))
        return materialize(sum_overlaps(parts)) if n_pairs else partial

    non_hub_entries = _filter_to_sources(hub_sources, entries).join(
        hub_entries, ["id", *BLOCK_KEY], "anti"
    )
    exact = complete_overlaps(
        sum_overlaps(_join_on_shared_blocks(non_hub_entries, entries, hot))
    )

    net_overlap = col("shared") - 2 * col("tied").cast("int")
    is_overestimate = col("tied") if strangers_only else net_overlap < col("promise")
    overestimated = (
        candidates.select(*PAIR_COLUMNS, net_overlap.alias("promise"))
        .join(exact, PAIR_COLUMNS)
        .filter(is_overestimate)
    )
    fallback_sources = overestimated.groupBy("node1").agg(
        count_distinct("node2").alias("misleading")
    )
    fallback_sources, n_fallback = materialize_measured(
        fallback_sources.filter(col("misleading") > count)
    )
    overlaps = candidates.union(exact)
    if n_fallback:
        members = bundled.select("id", "size", "order.bundle").distinct()
        probes = as_pair_side(members, 1).join(fallback_sources, "node1", "semi")
        remaining = salted_join(
            as_pair_side(members, 2), probes, ["bundle"], size
        ).filter("node1 != node2")
        remaining = (
            remaining.select(*PAIR_COLUMNS).distinct().join(exact, PAIR_COLUMNS, "anti")
        )
        overlaps = overlaps.union(
            complete_overlaps(
                remaining.withColumns({"shared": lit(0), "tied": lit(False)})
            )
        )

    deduplicated = overlaps.groupBy(*PAIR_COLUMNS).agg(
        *(F.max(name).alias(name) for name in ("shared", "tied"))
    )
    return deduplicated, hub_sources
