"""Community detection by synchronous label propagation (Raghavan et al., 2007)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, struct

from scholarweave.operators.cohorts import Cohorts
from scholarweave.operators.network import Network
from scholarweave.plans.loop import Loop
from scholarweave.plans.ranking import top_n_per_group
from scholarweave.plans.skew import HotKeys
from scholarweave.plans.workspace import materialize

ITERATIONS = 10


def detect_communities(
    network: Network, vertices: DataFrame, iterations: int = ITERATIONS
) -> DataFrame:
    """Return ``(id, community, n_members)`` for all vertices.

    Each vertex starts with its id as its label. In each iteration, neighbours vote for their own
    label, weighted by the edge, and the vertex adds one vote for its current label. The label with
    the most votes wins, with ties broken by the smallest label.
    """
    self_loops = vertices.select("id", col("id").alias("dst"), lit(1).alias("weight"))
    cohorts = Cohorts.of(network)
    with Loop(network.spark, network.size) as loop:
        edges = loop.pin(network.ties().unionByName(self_loops), network.hot_members)
        labels = vertices.select("id", col("id").alias("community"))
        for _ in range(iterations):
            labels = loop.save(labels)[0] if cohorts else loop.advance(labels)
            votes = edges.join(labels).select(
                col("dst").alias("id"), "community", "weight"
            )
            if cohorts:
                votes = votes.unionByName(
                    _compute_large_group_votes(network, cohorts, labels, votes)
                )
            labels = _select_winning_labels(votes)
        labels, size = loop.save(labels)
    hot_keys = HotKeys.find(labels, ["community"], size=size)
    return hot_keys.with_totals(labels, n_members=count("*"))


def _select_winning_labels(votes: DataFrame) -> DataFrame:
    negated_totals = votes.groupBy("id", "community").agg(
        (-F.sum("weight")).alias("behind")
    )
    winning_label = F.min(struct("behind", "community"))["community"]
    return negated_totals.groupBy("id").agg(winning_label.alias("community"))


def _compute_large_group_votes(
    network: Network, cohorts: Cohorts, labels: DataFrame, votes: DataFrame
) -> DataFrame:
    """Compute the votes that members receive from their large groups, for candidate labels only.

    The candidates are the labels already in ``votes`` plus the top two across all of the member's
    large groups. Two are needed because one may rank there only through the member's own votes.
    No other label can win: it has no more large-group votes than these, and no other votes.
    """
    labelled_memberships = network.hot_members.join(
        network.crowds.select("id", "group"), labels
    )
    group_votes = materialize(
        labelled_memberships.groupBy("group", "community").agg(
            count("*").alias("weight")
        )
    )
    cohort_votes = (
        network.hot_groups.join(group_votes, cohorts.seats)
        .groupBy("cohort", "community")
        .agg(F.sum("weight").alias("weight"))
    )
    top_labels = top_n_per_group(
        cohort_votes, ["cohort"], [desc("weight"), "community"], 2
    )
    candidates = (
        cohorts.hot.join(cohorts.members, top_labels)
        .select("id", "community")
        .union(votes.select("id", "community").join(cohorts.members, "id", "semi"))
        .distinct()
    )
    self_vote = (col("community") == col("own")).cast("int")
    return materialize(
        candidates.join(
            labelled_memberships.withColumnRenamed("community", "own"), "id"
        )
        .join(group_votes, ["group", "community"])
        .select("id", "community", (col("weight") - self_vote).alias("weight"))
    )
