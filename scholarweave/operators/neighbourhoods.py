"""Compact neighbour sets for the members of a network, growing only with the number of links.

A member's neighbours are its groups, the other members of those groups, and any tags. Each set is
stored as entries ``(id, kind, key, n, whole, size)``, meaning that ``id`` has ``n`` neighbours in
the block ``(kind, key)``:

* A small group, a member or a tag is a block of size one. These are the explicit (``listed``)
  entries, and two sets overlap on those present in both.
* A member of large groups has a ``CROWD`` entry for each of them, and a cohort membership entry
  (``SEAT``) that counts all members of those groups. The individual members are not stored:
  ``BandIndex`` derives them on demand.
* A member connected to part of a cohort only through small groups has an entry for each of those
  neighbours, and also counts them in a partial ``COHORT`` entry, where ``whole`` is false.

Sets are stored as closed neighbourhoods, which include the member itself, so members of the same
large groups have matching entries; ``with_jaccard`` corrects for this. ``size`` is the true size
of the set, excluding the member itself.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    count_if,
    explode,
    least,
    lit,
    struct,
    when,
)

from scholarweave.operators.bands import COHORT_PAIR_KEY, BandIndex
from scholarweave.operators.cohorts import Cohorts
from scholarweave.operators.network import Network
from scholarweave.plans import limits
from scholarweave.plans.combining import union_all
from scholarweave.plans.skew import salted_join
from scholarweave.plans.workspace import materialize, materialize_measured

GROUP, MEMBER, TAG, COHORT, CROWD, SEAT, BUNDLE = range(7)
EXPLICIT_KINDS = (GROUP, MEMBER, TAG)
BLOCK_KEY = ["kind", "key"]
PAIR_COLUMNS = ["node1", "node2", "size1", "size2"]


@dataclass(frozen=True)
class Neighbourhoods:
    """Neighbour set entries with their row count, maximum set size and a flag for large groups.

    ``hub_meetings`` is an upper bound on the pairs that co-occur in explicit blocks shared by many
    nodes (hubs), and ``meetings`` is an estimate of those that co-occur in the other blocks.
    """

    entries: DataFrame
    count: int
    largest: int
    has_cohorts: bool
    meetings: int
    hub_meetings: float
    bands: BandIndex | None

    @classmethod
    def of(cls, network: Network, tags: Network | None = None) -> Neighbourhoods:
        """Build all neighbour sets. Groups in ``tags`` count as neighbours but create no edges."""
        cohorts = Cohorts.of(network)
        group_entries = _entries(network.outside_crowds, GROUP, "group")
        hot_members = network.hot_members
        if cohorts is not None:
            group_entries = group_entries.union(
                _entries(network.crowds, CROWD, "group")
            )
        if tags is not None:
            group_entries = group_entries.union(
                _entries(tags.memberships, TAG, "group")
            )
            hot_members = hot_members or tags.hot_members
        # Co-partition the group entries with the member entries to avoid reshuffling the latter.
        entry_dfs = [
            group_entries if hot_members else network.by_member(group_entries),
            closed_neighbourhood_entries(network, cohorts),
        ]
        entries = hot_members.with_totals(
            union_all(entry_dfs),
            held=F.sum(when(col("whole"), col("n"))),
            owner=F.max(col("kind").isin(GROUP, CROWD).cast("int")),
        )
        entries = entries.withColumn("size", col("held") - col("owner")).drop(
            "held", "owner"
        )
        return cls.written(entries, cohorts and cohorts.bands, complete=tags is None)

    @classmethod
    def written(
        cls, entries: DataFrame, bands: BandIndex | None, complete: bool = False
    ) -> Neighbourhoods:
        """Materialize the final entries and collect their statistics in the same pass.

        In the ``complete`` entries of a network without tags, a member appears in about as many
        sets as it has entries, and in no more than it has neighbours. This bounds the number of
        co-occurring pairs without counting them.
        """
        size = col("size")
        is_implicit = ~col("kind").isin(*EXPLICIT_KINDS)
        hub_pair_count = F.sum(when(size > limits.HUB_SIZE, size.cast("double")))
        pair_count = F.sum(
            when(col("kind") == MEMBER, least(size, lit(limits.HUB_SIZE)))
        )
        metrics = struct(
            F.count("*"), F.max(size), count_if(is_implicit), pair_count, hub_pair_count
        )
        entries, stats = materialize_measured(entries, metrics)
        count, max_size, implicit_count, pair_count, hub_pair_count = (
            value or 0 for value in stats
        )
        hub_pair_count = hub_pair_count if complete and not implicit_count else math.inf
        return cls(
            entries,
            count,
            max_size,
            implicit_count > 0,
            pair_count,
            hub_pair_count,
            bands,
        )

    @property
    def listed(self) -> DataFrame:
        """The explicit entries: small groups, members and tags."""
        return (
            self.entries.filter(col("kind").isin(*EXPLICIT_KINDS))
            if self.bands
            else self.entries
        )

    def in_bundles(self) -> DataFrame:
        """Return the ``SEAT`` and ``COHORT`` entries with the ``order`` of each bundle they reach.

        Two sets that share a member of a large group both reach that member's bundle. ``COHORT``
        entries also get their ``band``.
        """
        cohort_index = self.bands.places.withColumnRenamed("cohort", "key")
        group_bundles = self.bands.contacts.select("group", "order").distinct()
        cohort_groups = cohort_index.select("key", explode("crowds").alias("group"))
        reachable_bundles = (
            salted_join(cohort_groups, group_bundles, ["group"], self.bands.size)
            .drop("group")
            .distinct()
        )
        blocks = cohort_index.select(lit(COHORT).alias("kind"), "key", "order", "band")
        blocks = blocks.unionByName(
            reachable_bundles.withColumn("kind", lit(SEAT)), True
        )
        entries = self.entries.filter(col("kind").isin(COHORT, SEAT))
        return salted_join(entries, blocks, BLOCK_KEY, self.count)

    def outlines(self) -> DataFrame:
        """Summarise the sets as ``(id, size, kind, key, n)``, counting large-group members by bundle.

        The overlap of two sets is at most the smaller ``n``, summed over their common blocks.
        """
        kind = col("kind")
        columns = ["id", "size", *BLOCK_KEY, "n"]
        if self.bands is None:
            return self.entries.select(*columns)
        bundle_reach = self.bands.reach_by_bundle().toDF("key", "bundle", "n")
        membership_entries = salted_join(
            self.entries.filter(kind == SEAT).drop("n"),
            bundle_reach,
            ["key"],
            self.count,
        )
        cohort_bundles = self.bands.places.select(
            col("cohort").alias("key"), "order.bundle"
        )
        partial_entries = salted_join(
            self.entries.filter(kind == COHORT), cohort_bundles, ["key"], self.count
        )
        bundle_entries = membership_entries.unionByName(partial_entries).withColumn(
            "kind", lit(BUNDLE)
        )
        bundle_counts = bundle_entries.groupBy("id", "size", "kind", "bundle").agg(
            F.sum("n")
        )
        singleton_entries = self.entries.filter(
            kind.isin(*EXPLICIT_KINDS, CROWD)
        ).select(*columns)
        return singleton_entries.union(materialize(bundle_counts.toDF(*columns)))

    def shared_in_crowds(self, pairs: DataFrame, max_pairs: int) -> DataFrame:
        """Compute ``in_common`` for up to ``max_pairs`` distinct pairs, excluding explicit entries."""
        overlaps = compute_large_group_overlaps(
            pairs.select(*PAIR_COLUMNS), self.entries, self.bands, max_pairs
        )
        shared = col("n") + col("crowds")
        adjacent = col("crowds") > 0
        return overlaps.select(
            *PAIR_COLUMNS, shared.alias("shared"), adjacent.alias("tied")
        )


def count_partners(network: Network, cohorts: Cohorts | None = None) -> DataFrame:
    """Return ``(id, partners)``, the number of distinct other members sharing a group with ``id``."""
    entries = closed_neighbourhood_entries(
        network, cohorts or Cohorts.of(network)
    ).filter("whole")
    return entries.groupBy("id").agg((F.sum("n") - 1).alias("partners"))


def as_pair_side(entries: DataFrame, side: int) -> DataFrame:
    """Rename the entry columns for side 1 or 2 of a pair."""
    base_names = {"id": "node", "n": "n", "whole": "whole", "size": "size"}
    return entries.withColumnsRenamed(
        {old: f"{new}{side}" for old, new in base_names.items()}
    )


def in_common(joined: DataFrame) -> DataFrame:
    """Return each pair's overlap per joined block, and whether that block makes it adjacent."""
    contributes = (col("node1") != col("node2")) & (col("whole1") | col("whole2"))
    adjacent = (col("kind") == GROUP).alias("tied")
    return joined.filter(contributes).select(
        *PAIR_COLUMNS, least("n1", "n2").alias("shared"), adjacent
    )


def sum_overlaps(overlaps: DataFrame) -> DataFrame:
    """Aggregate the output of ``in_common`` to one row per pair."""
    return overlaps.groupBy(*PAIR_COLUMNS).agg(
        F.sum("shared").alias("shared"), F.max("tied").alias("tied")
    )


def with_jaccard(totals: DataFrame) -> DataFrame:
    """Return ``(node1, node2, tied, shared, similarity)`` for pairs with a common neighbour."""
    shared = col("shared") - 2 * col("tied").cast("int")
    similarity = shared / (col("size1") + col("size2") - shared)
    return totals.filter(shared > 0).select(
        "node1", "node2", "tied", shared.alias("shared"), similarity.alias("similarity")
    )


def compute_pair_overlaps(
    pairs: DataFrame, entries: DataFrame, max_pairs: int
) -> DataFrame:
    """Compute ``in_common`` for up to ``max_pairs`` pairs, looking up the smaller set in the larger."""
    should_swap = col("size1") > col("size2")
    oriented = pairs.select(
        struct(*PAIR_COLUMNS).alias("pair"),
        when(should_swap, col("node2")).otherwise(col("node1")).alias("node1"),
        when(should_swap, col("node1")).otherwise(col("node2")).alias("node2"),
    )
    smaller_entries = salted_join(
        oriented, as_pair_side(entries, 1), ["node1"], max_pairs
    )
    matched = salted_join(
        smaller_entries, as_pair_side(entries, 2), ["node2", *BLOCK_KEY], max_pairs
    )
    return in_common(matched.select("pair.*", "kind", "n1", "n2", "whole1", "whole2"))


def compute_large_group_overlaps(
    pairs: DataFrame, entries: DataFrame, bands: BandIndex, max_pairs: int
) -> DataFrame:
    """Compute overlaps outside explicit entries for up to ``max_pairs`` distinct ``(node1, node2)``.

    Each pair gets rows counting shared members (``n``) and shared large groups (``crowds``).
    ``whole1`` and ``whole2`` indicate which nodes reach those members through their own large groups.
    """
    memberships = entries.filter(col("kind") == SEAT).select("id", "key")
    columns = pairs.columns
    for node, cohort in zip(("node1", "node2"), COHORT_PAIR_KEY, strict=True):
        pairs = salted_join(
            pairs, memberships.toDF(node, cohort), [node], max_pairs, "left"
        )
    pairs, max_pairs = materialize_measured(pairs.dropna("all", subset=COHORT_PAIR_KEY))

    def join_counts(counts: DataFrame, join_key: list[str], *whole: bool) -> DataFrame:
        flag_columns = (
            lit(flag).alias(f"whole{side}") for side, flag in enumerate(whole, 1)
        )
        matched = salted_join(
            pairs.dropna(subset=join_key), counts, join_key, max_pairs
        )
        return matched.select(*columns, "n", "crowds", *flag_columns)

    cohort_pairs = pairs.dropna(subset=COHORT_PAIR_KEY)
    cohort_overlaps = (
        bands.in_common(cohort_pairs)
        .join(bands.meeting(cohort_pairs), COHORT_PAIR_KEY, "left")
        .fillna(0)
    )

    lookup_keys = pairs.select("node1", "cohort2").union(
        pairs.select("node2", "cohort1")
    )
    partial_entries = entries.filter(col("kind") == COHORT).select("id", "key", "n")
    partial_entries = partial_entries.toDF("node1", "cohort1", "n")
    partial_overlaps = salted_join(
        lookup_keys.dropna().distinct(), partial_entries, ["node1"], max_pairs
    )
    partial_overlaps = bands.placed(partial_overlaps, "crowds").filter(
        arrays_overlap("crowds1", "crowds2")
    )
    partial_overlaps = materialize(
        partial_overlaps.groupBy("node1", "cohort2").agg(F.sum("n"), lit(0))
    )
    node1_key = ["node1", "cohort2"]
    node2_key = ["node2", "cohort1"]
    return union_all(
        [
            join_counts(cohort_overlaps, COHORT_PAIR_KEY, True, True),
            join_counts(
                partial_overlaps.toDF(*node1_key, "n", "crowds"), node1_key, False, True
            ),
            join_counts(
                partial_overlaps.toDF(*node2_key, "n", "crowds"), node2_key, True, False
            ),
        ]
    )


def _entries(
    rows: DataFrame, kind: int, key: str, n: Column | int = 1, whole: bool = True
) -> DataFrame:
    return rows.select(
        "id",
        lit(kind).alias("kind"),
        col(key).alias("key"),
        lit(n).cast("bigint").alias("n"),
        lit(whole).alias("whole"),
    )


def edges_outside_large_groups(network: Network, cohorts: Cohorts) -> DataFrame:
    """Return ``(id, dst, cohort1, cohort2)`` for edges and self-loops not implied by a large group."""
    edges, edge_count = materialize_measured(
        network.ties(with_self=True).select("id", "dst")
    )
    for endpoint, cohort in zip(("id", "dst"), COHORT_PAIR_KEY, strict=True):
        edges = salted_join(
            edges,
            cohorts.members.toDF(endpoint, cohort),
            [endpoint],
            edge_count,
            "left",
        )
    edges = materialize(edges)
    both_in_cohorts = col("cohort1").isNotNull() & col("cohort2").isNotNull()
    cohort_edges = edges.filter(both_in_cohorts)
    uncovered_edges = salted_join(
        cohort_edges,
        cohorts.bands.meeting(cohort_edges),
        COHORT_PAIR_KEY,
        edge_count,
        "anti",
    )
    return edges.filter(~both_in_cohorts).unionByName(materialize(uncovered_edges))


def closed_neighbourhood_entries(
    network: Network, cohorts: Cohorts | None
) -> DataFrame:
    """Return the entries that count the members sharing a group with ``id``, including itself."""
    if cohorts is None:
        return _entries(network.ties(with_self=True), MEMBER, "dst")
    edges = edges_outside_large_groups(network, cohorts)
    partial_counts = edges.dropna(subset="cohort2").groupBy("id", "cohort2").count()
    memberships = cohorts.hot.join(cohorts.members, cohorts.bands.reach())
    return union_all(
        [
            _entries(edges, MEMBER, "dst"),
            _entries(partial_counts, COHORT, "cohort2", col("count"), whole=False),
            _entries(memberships, SEAT, "cohort", col("reach")),
        ]
    )
