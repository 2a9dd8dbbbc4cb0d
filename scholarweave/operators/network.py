"""A co-membership graph in which members are connected by the groups they share.

Authors are connected by articles, articles by authors, and fields by articles. A group of k members
implies k(k-1) edges, so the graph is stored as a membership table. Algorithms only expand groups of
bounded size into edges; large groups (``crowds``) stay at one row per member and are handled
through per-group aggregates. Both representations give the same, exact results.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, explode, lit, sort_array

from scholarweave.operators.relay import MessagePasser
from scholarweave.plans import limits
from scholarweave.plans.loop import Loop
from scholarweave.plans.partitioning import estimate_partitions
from scholarweave.plans.skew import HotKeys, salted_fanout_join
from scholarweave.plans.workspace import materialize, materialize_measured


@dataclass(frozen=True)
class Network:
    """Distinct ``(id, group)`` rows that are cheap to scan, with an upper bound on their count."""

    memberships: DataFrame
    size: int

    @classmethod
    def of(
        cls, links: DataFrame, member_col: str = "id", group_col: str = "group"
    ) -> Network:
        """Build a network from a DataFrame of distinct, non-null id pairs."""
        memberships = links.select(
            col(member_col).alias("id"), col(group_col).alias("group")
        )
        return cls(*materialize_measured(memberships))

    @property
    def spark(self) -> SparkSession:
        return self.memberships.sparkSession

    @cached_property
    def hot_members(self) -> HotKeys:
        """Skewed member keys: members with too many groups for a single task."""
        return HotKeys.find(self.memberships, ["id"], size=self.size)

    @cached_property
    def hot_groups(self) -> HotKeys:
        """Skewed group keys: the largest of the groups that exceed ``CROWD_SIZE``."""
        return HotKeys.find(self.memberships, ["group"], limits.CROWD_SIZE, self.size)

    @cached_property
    def _sized(self) -> DataFrame:
        return materialize(
            self.hot_groups.with_totals(self.memberships, group_size=count("*"))
        )

    @cached_property
    def spelled_size(self) -> int:
        """Membership count plus small-group pair count. Tiny networks skip the pair count."""
        if self.size <= limits.MIN_ROWS_PER_TASK:
            return self.size
        sizes = (
            self.memberships.groupBy("group")
            .count()
            .filter(col("count") <= limits.CROWD_SIZE)
        )
        return self.size + (
            sizes.agg(F.sum(col("count") * (col("count") - 1))).first()[0] or 0
        )

    @property
    def crowds(self) -> DataFrame | None:
        """``(id, group, group_size)`` for members of large groups, or None if there are none."""
        if not self.hot_groups:
            return None
        return self._sized.filter(col("group_size") > limits.CROWD_SIZE)

    @property
    def outside_crowds(self) -> DataFrame:
        """Memberships of small groups, those with at most ``CROWD_SIZE`` members."""
        if not self.hot_groups:
            return self.memberships
        return self._sized.filter(col("group_size") <= limits.CROWD_SIZE).drop(
            "group_size"
        )

    def transposed(self) -> Network:
        """Swap members and groups, so that groups are connected by the members they share."""
        return replace(
            self, memberships=self.memberships.select("group", "id").toDF("id", "group")
        )

    def among(self, members: DataFrame) -> Network:
        """Return the subgraph induced by the ``id`` values in ``members``."""
        return Network.of(self.memberships.join(members.select("id"), "id", "semi"))

    def near(self, members: DataFrame, max_hops: int) -> DataFrame:
        """Return the ``id`` of every member within ``max_hops`` hops of ``members``."""
        reached = members.select("id")
        for _ in range(max_hops):
            groups = (
                self.memberships.join(reached, "id", "semi").select("group").distinct()
            )
            reached = (
                self.memberships.join(groups, "group", "semi").select("id").distinct()
            )
        return reached

    def by_member(self, df: DataFrame) -> DataFrame:
        """Repartition by member ``id``, salting hot keys. Every input gets the same partitioning.

        Partitions are sized by edge count, which can be many times the membership count.
        """
        hot_keys = self.hot_members
        num_partitions = estimate_partitions(self.spark, self.spelled_size)
        salted = hot_keys.split(df).repartition(num_partitions, *hot_keys.sliced_key)
        return salted.select(*df.columns)

    def rosters(self) -> DataFrame:
        """Return ``(group, members)`` for small groups only, so each array is bounded in size."""
        members = sort_array(collect_list("id")).alias("members")
        return self.outside_crowds.groupBy("group").agg(members)

    def ties(self, with_self: bool = False, few_members: bool = False) -> DataFrame:
        """Return ``(id, dst, weight)``, where weight counts the small groups two members share.

        Most pairs occur once, so the more compact member arrays are shuffled instead of the pairs.
        With ``few_members``, pairs repeat and are pre-aggregated map-side without repartitioning.
        """
        exploded = self.rosters().select(
            explode("members").alias("id"), "group", "members"
        )
        exploded = exploded if few_members else self.by_member(exploded)
        pairs = exploded.select("id", explode("members").alias("dst"))
        if not with_self:
            pairs = pairs.filter(col("id") != col("dst"))
        return pairs.groupBy("id", "dst").agg(count("*").alias("weight"))

    def edges(self, few_members: bool = False) -> DataFrame:
        """Return ``(src, dst, weight)`` for every ordered pair that shares a group of any size.

        Intended for jobs that output the edge table itself. Pairs from large groups are spread
        across many tasks by a salted join.
        """
        edges = self.ties(few_members=few_members)
        if self.crowds is not None:
            src_members = self.crowds
            dst_members = self.crowds.withColumnRenamed("id", "dst")
            num_partitions = estimate_partitions(
                self.spark, src_members.agg(F.sum("group_size")).first()[0]
            )
            large_group_edges = (
                salted_fanout_join(
                    src_members, dst_members, "group", "group_size", num_partitions
                )
                .filter(col("id") != col("dst"))
                .select("id", "dst", lit(1).alias("weight"))
            )
            pairs = edges.unionByName(large_group_edges)
            edges = pairs.groupBy("id", "dst").agg(F.sum("weight").alias("weight"))
        return edges.withColumnRenamed("id", "src")

    def degrees(self) -> DataFrame:
        """Return ``(id, in_degree)`` for non-isolated members, counting parallel edges."""
        hot_keys = HotKeys.find(self.memberships, ["group"], size=self.size)
        return (
            hot_keys.with_totals(self.memberships, group_size=count("*"))
            .filter(col("group_size") > 1)
            .groupBy("id")
            .agg(F.sum(col("group_size") - 1).alias("in_degree"))
        )

    def relay(self, loop: Loop) -> MessagePasser:
        """Cache the network for the duration of ``loop`` and return a message passer over it."""
        if self.crowds is None:
            return MessagePasser(loop.pin(self.ties(), self.hot_members))
        self_loop_corrections = self.crowds.groupBy("id").agg(
            (-count("*")).alias("weight")
        )
        edges = self.ties().unionByName(
            self_loop_corrections.withColumn("dst", col("id"))
        )
        return MessagePasser(
            loop.pin(edges, self.hot_members),
            loop.pin(self.crowds, self.hot_members),
            loop.pin(self.crowds, self.hot_groups),
        )
