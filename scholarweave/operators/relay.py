"""Message passing for iterative graph algorithms, where each step is a join and an aggregation."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from scholarweave.plans.loop import CachedTable


@dataclass(frozen=True)
class MessagePasser:
    """Passes messages over a graph's cached ``(id, dst, weight)`` edges and any large groups.

    Large groups (``crowds``) are too big to expand into edges. Their ``(id, group, group_size)``
    memberships are cached both by member and by group: messages are aggregated once per group, and
    the result is joined back to each member. Members therefore also receive their own messages; in
    weighted sums, a negative-weight self-loop in ``edges`` cancels this out.
    """

    edges: CachedTable
    crowds_by_member: CachedTable | None = None
    crowds_by_group: CachedTable | None = None

    def send(self, values: DataFrame) -> DataFrame:
        """Send ``values`` along each outgoing edge. In the result, ``id`` is the receiver."""
        return self.edges.join(values).drop("id").withColumnRenamed("dst", "id")

    def messages(self, values: DataFrame, *aggregates: Column) -> DataFrame:
        """Return all messages from edges and large groups, before aggregation by receiver."""
        messages = self.send(values)
        if self.crowds_by_member is None:
            return messages
        outgoing = self.crowds_by_member.join(values).withColumn("weight", lit(1))
        incoming = self.crowds_by_group.join(outgoing.groupBy("group").agg(*aggregates))
        return messages.unionByName(
            incoming.withColumn("weight", lit(1)).select(*messages.columns)
        )

    def gather(self, values: DataFrame, *aggregates: Column) -> DataFrame:
        """Aggregate the values of each vertex's in-neighbours.

        Each aggregate must be aliased to its input column's name, may use ``weight``, and must
        give the same result when reapplied to its own partial results.
        """
        return self.messages(values, *aggregates).groupBy("id").agg(*aggregates)

    def out_weights(self) -> DataFrame:
        """Return ``(id, out_weight)``: the total weight of each vertex's outgoing edges."""
        weights = self.edges.rows.select("id", "weight")
        if self.crowds_by_member is not None:
            weights = weights.union(
                self.crowds_by_member.rows.select("id", "group_size")
            )
        return weights.groupBy("id").agg(F.sum("weight").alias("out_weight"))


def weighted_sum(column: str) -> Column:
    """Sum ``column`` multiplied by ``weight``, so each value counts once per parallel edge."""
    return F.sum(col("weight") * col(column)).alias(column)
