"""Merge large summaries, such as sketches, across a network without sending one along every edge.

Each group is assigned to one of its members, the host, and all rows of a host share a partition.
A member's summary is stored at one of its hosts, its home. In each step it is replicated once to
each of the other hosts, however many groups they own, merged with those groups and sent back. This
is a vertex cut (Gonzalez et al., 2012): fewer summaries are shuffled in each direction than there
are memberships.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    min_by,
    size,
    sort_array,
    xxhash64,
)

from scholarweave.operators.network import Network
from scholarweave.plans import limits
from scholarweave.plans.loop import Loop
from scholarweave.plans.skew import SALT_COLUMN, HotKeys

_HOST_KEY = HotKeys(("host",))


class HostMessagePasser:
    """Message passing for a loop whose state is ``(host, id)`` plus one summary column.

    The aggregate ``merge_agg`` must keep that column's name and be idempotent, as it may receive a
    summary twice. Members without neighbours are excluded from the state.
    """

    def __init__(self, loop: Loop, network: Network, merge_agg: Column):
        loop.join_in_place()
        self._loop, self._merged = loop, merge_agg
        hot_members = HotKeys.find(
            network.memberships, ["id"], limits.GROUPS_PER_HOST, network.size
        )
        # Priorities are hashes, so overlapping groups tend to pick the same host regardless of how
        # ids are assigned. The salted slices of a hot member take precedence, which limits both the
        # groups per host and the hosts per member.
        priority = (
            F.hash("id") + col(SALT_COLUMN) * 2**32 if hot_members else F.hash("id")
        )
        members = sort_array(collect_list("id")).alias("members")
        by_group = hot_members.split(network.outside_crowds).groupBy("group")
        groups = by_group.agg(F.hash(F.max(priority)).alias("host"), members)
        groups = loop.pin(groups.filter(size("members") > 1), _HOST_KEY).rows
        distinct_groups = groups.groupBy("host", "members").agg(
            F.min("group").alias("group")
        )
        memberships = distinct_groups.select(
            "host", explode("members").alias("id"), "group"
        )
        replicas = memberships.select("host", "id").distinct()
        large_groups = network.crowds
        if large_groups is not None:
            large_groups = hot_members.split(large_groups).select(
                F.hash(priority).alias("host"), "id", "group"
            )
            replicas = replicas.union(large_groups.drop("group"))
        home = min_by("host", xxhash64("id", "host")).over(Window.partitionBy("id"))
        replicas = (
            replicas.repartition(loop.partitions, "id")
            .distinct()
            .withColumn("home", home)
        )
        mirrors = loop.pin(replicas.filter(col("home") != col("host")), _HOST_KEY).rows
        routes = mirrors.select(
            col("home").alias("host"), "id", col("host").alias("to")
        )
        self._trips = loop.pin(routes, _HOST_KEY).rows
        self._seats = loop.pin(
            _join_on_host_and_id(memberships, mirrors, "left"), _HOST_KEY
        ).rows
        self._crowd_seats = self._crowds = None
        if large_groups is not None:
            self._crowd_seats = loop.pin(
                _join_on_host_and_id(large_groups, mirrors, "left"), _HOST_KEY
            ).rows
            self._crowds = loop.pin(self._crowd_seats, network.hot_groups)

    def start(self, summary_agg: Column) -> DataFrame:
        """Return the state after one step, given an aggregate over ``id`` aliased like ``merge_agg``."""
        return self._step(lambda memberships: memberships, summary_agg)

    def advance(self, state: DataFrame) -> DataFrame:
        """Merge each member's summary with the summaries of its neighbours."""
        messages = (
            _join_on_host_and_id(self._trips, state)
            .withColumn("host", col("to"))
            .select(*state.columns)
        )
        # A step reads these more than once. Truncate the lineage so Spark shuffles them only once.
        summaries = state.union(
            self._loop.advance(messages.repartition(self._loop.partitions, "host"))
        )
        return self._step(
            lambda memberships: _join_on_host_and_id(memberships, summaries),
            self._merged,
        )

    def _step(
        self, attach_inputs: Callable[[DataFrame], DataFrame], summary_agg: Column
    ) -> DataFrame:
        """Aggregate each group at its host. ``home`` is null for memberships at their home host."""
        group_summaries = (
            attach_inputs(self._seats).groupBy("host", "group").agg(summary_agg)
        )
        updates = self._seats.join(
            group_summaries.hint("shuffle_hash"), ["host", "group"]
        )
        remote_updates = (
            updates.filter(col("home").isNotNull())
            .groupBy("host", "home", "id")
            .agg(self._merged)
            .drop("host")
            .withColumnRenamed("home", "host")
        )
        if self._crowds is not None:
            totals = attach_inputs(self._crowd_seats).groupBy("group").agg(summary_agg)
            large_group_updates = self._crowds.join(totals).withColumn(
                "host", coalesce("home", "host")
            )
            remote_updates = remote_updates.union(
                large_group_updates.select(*remote_updates.columns)
            )
        local_updates = updates.filter(col("home").isNull()).select(
            *remote_updates.columns
        )
        all_updates = local_updates.union(
            remote_updates.repartition(self._loop.partitions, "host")
        )
        return all_updates.groupBy("host", "id").agg(self._merged)


def _join_on_host_and_id(
    left: DataFrame, right: DataFrame, how: str = "inner"
) -> DataFrame:
    return left.join(right.hint("shuffle_hash"), ["host", "id"], how)
