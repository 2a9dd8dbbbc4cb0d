"""Stored co-authorship connected components, merged incrementally as authorships are imported."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from scholarweave.operators.components import compute_member_components, with_component
from scholarweave.operators.network import Network
from scholarweave.plans.skew import HotKeys
from scholarweave.plans.workspace import materialize, materialize_measured
from scholarweave.sources.store import Store, Table, merge_latest

# An author with no row defaults to their own id as the component.
COMPONENTS = Table("components", "id bigint, component bigint", merge_latest("id"))
# One representative author per article. Authors added later join that author's component.
ARTICLE_ANCHORS = Table("anchors", "article_id bigint, author_id bigint")


class ComponentTable:
    """Maps each author to a connected component, identified by its smallest author id."""

    def __init__(self, spark: SparkSession, location: str):
        self.store = Store(spark, location)

    def components(self, authors: DataFrame) -> DataFrame:
        """Add each author's current ``component`` to a DataFrame with an ``id`` column."""
        return with_component(authors, self.store.read(COMPONENTS))

    def merge(self, authorships: DataFrame) -> None:
        """Merge ``(author_id, article_id)`` rows into the table. This operation is idempotent.

        Earlier authorships are not reprocessed: new ones connect entire stored components, and only
        the authors whose component changes are written.
        """
        stored = self.store.read(COMPONENTS)
        authorships = materialize(authorships)
        articles = authorships.groupBy("article_id").agg(
            F.min("author_id").alias("author_id")
        )
        anchors = self.store.read(ARTICLE_ANCHORS).join(
            articles.select("article_id"), "article_id", "semi"
        )
        memberships = authorships.unionByName(anchors).withColumnRenamed(
            "author_id", "id"
        )
        memberships = (
            with_component(memberships, stored)
            .select("component", "article_id")
            .distinct()
        )
        merged = compute_member_components(
            Network.of(memberships, "component", "article_id")
        )
        relabeled_roots = materialize(
            merged.filter(col("id") != col("component")).drop("n_members")
        )
        relabeled_members = (
            stored.toDF("follower", "id").join(relabeled_roots, "id").drop("id")
        )
        self.store.commit(
            append={
                COMPONENTS: relabeled_roots.union(relabeled_members),
                ARTICLE_ANCHORS: articles.join(anchors, "article_id", "anti"),
            }
        )


def component_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return ``(id, old_component, component, n_merged)`` for two snapshots of the same authors."""
    joined = before.withColumnRenamed("component", "old_component").join(after, "id")
    joined, size = materialize_measured(joined)
    n_old_roots = count_if(col("id") == col("old_component"))
    return HotKeys.find(joined, ["component"], size=size).with_totals(
        joined, n_merged=n_old_roots
    )
