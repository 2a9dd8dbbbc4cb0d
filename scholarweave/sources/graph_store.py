"""Property graph storage, with vertices partitioned by label and edges by type.

A store can also hold precomputed data: ranks for recommendations, lookup tables for links and
names, and the authors' groups and converged ranks.
"""

from __future__ import annotations

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from scholarweave.operators.bibliography import (
    AUTHOR,
    ENTITY_TABLES,
    LABELS,
    LINK_TABLES,
    Bibliography,
)
from scholarweave.operators.centrality import compute_global_ranks
from scholarweave.operators.integrity import FINDING_SCHEMA, find_broken_links
from scholarweave.operators.property_graph import (
    EDGE_SCHEMA,
    EDGE_ENDPOINT_LABELS,
    ALL_LABELS_AND_TYPES,
    VERTEX_SCHEMA,
    PropertyGraph,
    get_projection_contents,
)
from scholarweave.operators.recommend import recommend_for_visits
from scholarweave.plans.combining import union_all
from scholarweave.plans.concurrency import run_in_parallel
from scholarweave.sources.adjacency import build_adjacency_rows
from scholarweave.sources.site_index import SiteIndex, build_lookup_rows
from scholarweave.sources.store import Store, Table, merge_sums

log = logging.getLogger(__name__)

VERTICES = Table("vertices", VERTEX_SCHEMA, partition_by="label")
EDGES = Table("edges", EDGE_SCHEMA, partition_by="type")
QUARANTINE = Table("set_aside", FINDING_SCHEMA)
AUTHOR_RANKS = Table("author_ranks", "id bigint, pagerank double")
# Incremental imports since the base vertex and edge tables were written.
ADDED_VERTICES = Table("added_vertices", VERTEX_SCHEMA)
ADDED_EDGES = Table("added_edges", EDGE_SCHEMA)
# Tombstones for all withdrawn articles, and co-author weight decrements for uncompacted ones.
WITHDRAWN_ARTICLES = Table("withdrawn", "article_id bigint")
WEIGHT_DECREMENTS = Table(
    "lowered", "src bigint, dst bigint, weight bigint", merge_sums("src", "dst")
)
# Metadata for a fully compacted graph, and for a graph with no derived data yet.
_COMPACTED_METADATA = {"grown": False, "withdrawn": False}
_INITIAL_METADATA = {
    "ranked": False,
    "linked": False,
    "tiers": 0,
    "tolerance": None,
    "retired": False,
}
# The two edge types that hold the imported links. The other four are derived from them.
_LINK_TYPES = ("WRITE", "contain")


class PartialGraphError(ValueError):
    """A store lacks required labels, edge types, ranks or an index, or a write would drop some."""


class GraphStore:
    """A graph stored at one location. It becomes visible only once it is fully written."""

    def __init__(self, spark: SparkSession, location: str):
        self.store = Store(spark, location)

    def exists(self) -> bool:
        """Return whether a load has completed at this location."""
        return self.store.exists()

    def require(self, contents: frozenset[str] = ALL_LABELS_AND_TYPES) -> None:
        """Raise if no load has completed or any of the given labels and edge types are missing."""
        if not self.exists():
            raise FileNotFoundError(f"{self.store.location} holds no graph")
        if missing := ", ".join(sorted(contents - self._contents())):
            raise PartialGraphError(
                f"{self.store.location} holds part of a graph, without {missing}"
            )

    def write(self, graph: PropertyGraph, quarantined: DataFrame | None = None) -> None:
        """Overwrite the graph and quarantine table. Raise if a label or edge type would be lost."""
        if missing := ", ".join(sorted(self._contents() - graph.contents)):
            raise PartialGraphError(
                f"the graph at {self.store.location} would lose {missing}"
            )
        if quarantined is None:
            quarantined = self.set_aside().limit(0)
        tables = {VERTICES: graph.vertices, EDGES: graph.edges, QUARANTINE: quarantined}
        metadata = {
            "implied": graph.implied,
            "contents": sorted(graph.contents),
            **_INITIAL_METADATA,
        }
        self.store.commit(replace=tables, notes=metadata | _COMPACTED_METADATA)

    def load(self, bibliography: Bibliography) -> None:
        """Store the graph with all edges materialized. Quarantine broken links with the reason."""
        self.write(PropertyGraph.of(bibliography), find_broken_links(bibliography))

    def load_if_absent(
        self, bibliography: Bibliography, labels: Collection[str] = LABELS
    ) -> bool:
        """Store the graph in compact form unless one exists, and return whether it was written.

        Raises ``PartialGraphError`` if an existing graph does not cover the requested projection.
        """
        if self.exists():
            self.require(get_projection_contents(labels))
            log.warning(
                "Skipped the load: %s already holds a graph", self.store.location
            )
            return False
        self.write(
            PropertyGraph.compact(bibliography, labels), find_broken_links(bibliography)
        )
        return True

    def rank_if_unranked(self) -> None:
        """Compute ranks for all authors if missing. They persist until the graph is replaced."""
        bibliography = self.bibliography()
        if AUTHOR not in bibliography.ranks:
            ranks = compute_global_ranks(bibliography, AUTHOR)
            self.store.commit(replace={AUTHOR_RANKS: ranks}, notes={"ranked": True})

    def link_if_unlinked(self) -> None:
        """Build the adjacency tables if missing. They persist until the graph is replaced."""
        bibliography = self.bibliography()
        if not self.store.notes().get("linked"):
            self.store.commit(
                replace=_build_adjacency_tables(bibliography), notes={"linked": True}
            )

    def index_if_unindexed(self) -> None:
        """Build the search and drill-down index if missing. It persists until the graph is replaced."""
        bibliography = self.bibliography()
        if not self.store.notes().get("tiers"):
            tasks = [lambda: build_lookup_rows(bibliography), self.link_if_unlinked]
            (tables, metadata), _ = run_in_parallel(self.store.spark, tasks)
            self.store.commit(replace=tables, notes=metadata)

    def index(self) -> SiteIndex:
        """Return the search and drill-down index. The store must already be indexed."""
        self.require()
        if not self.store.notes().get("tiers"):
            raise PartialGraphError(
                f"the graph at {self.store.location} has not been indexed"
            )
        return SiteIndex(self.store, self.store.notes()["tiers"])

    def compact(self) -> None:
        """Merge imports and withdrawals into the vertex and edge tables to avoid merging on read.

        If there were imports, also rebuild the index with tiers sized for the current data.
        """
        graph, metadata = self.graph(), self.store.notes()
        tables = {VERTICES: graph.vertices, EDGES: graph.edges}
        index_metadata = {}
        if metadata.get("grown"):
            bibliography = self.bibliography()
            lookup_tables, index_metadata = build_lookup_rows(bibliography)
            tables |= lookup_tables | _build_adjacency_tables(bibliography)
        if any(map(metadata.get, _COMPACTED_METADATA)):
            self.store.commit(
                replace=tables, notes=index_metadata | _COMPACTED_METADATA
            )

    def graph(self) -> PropertyGraph:
        """Return the stored graph. Projections prune partitions by label and edge type."""
        self.require(frozenset())
        vertices = self.store.read(VERTICES)
        edges = self.store.read(EDGES)
        implied_types = tuple(self.store.notes()["implied"])
        graph = PropertyGraph(vertices, edges, implied_types, self._contents())
        if self.store.notes().get("grown"):
            graph = graph.extended(
                self.store.read(ADDED_VERTICES), self.store.read(ADDED_EDGES)
            )
        if not self.store.notes().get("withdrawn"):
            return graph
        return graph.without(
            self.store.read(WITHDRAWN_ARTICLES), self.store.read(WEIGHT_DECREMENTS)
        )

    def coauthor_degrees(self) -> DataFrame:
        """Return ``(id, degree)``, the weighted in-degree of each author with co-author edges.

        Sums are order-independent, so imports and withdrawals need not be joined to their edges.
        """
        metadata = self.store.notes()
        if "coauthor" in metadata["implied"]:
            return self.bibliography().coauthors.degrees().toDF("id", "degree")
        tables = [EDGES, ADDED_EDGES] if metadata.get("grown") else [EDGES]
        edges = union_all(map(self.store.read, tables)).filter(
            col("type") == "coauthor"
        )
        weights = edges.select("dst", "weight")
        if metadata.get("withdrawn"):
            weights = weights.union(
                self.store.read(WEIGHT_DECREMENTS).select("dst", -col("weight"))
            )
        return weights.groupBy("dst").sum("weight").toDF("id", "degree")

    def retired(self) -> DataFrame:
        """Return the ``article_id`` of every article withdrawn since the graph was loaded."""
        withdrawn = self.store.read(WITHDRAWN_ARTICLES)
        return withdrawn if self.store.notes().get("retired") else withdrawn.limit(0)

    def set_aside(self) -> DataFrame:
        """Return the quarantined input rows as ``(table_name, finding, row)``."""
        return self.store.read(QUARANTINE)

    def bibliography(self) -> Bibliography:
        """Return the full graph and its ranks for operators to use in place of the raw tables."""
        self.require()
        graph = self.graph()
        tables = {
            table: graph.vertices.filter(col("label") == label).select("id", "name")
            for label, table in ENTITY_TABLES.items()
        }
        for edge_type in _LINK_TYPES:
            src_label, dst_label = EDGE_ENDPOINT_LABELS[edge_type]
            links = graph.edges.filter(col("type") == edge_type).select("src", "dst")
            tables[LINK_TABLES[src_label]] = links.toDF(
                f"{src_label}_id", f"{dst_label}_id"
            )
        ranks = (
            {AUTHOR: self.store.read(AUTHOR_RANKS)}
            if self.store.notes().get("ranked")
            else {}
        )
        return Bibliography(tables, checked=True, ranks=ranks)

    def recommendations(self, visits: DataFrame) -> DataFrame:
        """Return recommendations for page visits from only the stored graph and ranks (read-only)."""
        bibliography = self.bibliography()
        if AUTHOR not in bibliography.ranks:
            raise PartialGraphError(
                f"the authors at {self.store.location} have not been ranked"
            )
        return recommend_for_visits(bibliography, visits)

    def _contents(self) -> frozenset[str]:
        return frozenset(
            self.store.notes().get("contents", ALL_LABELS_AND_TYPES)
            if self.exists()
            else ()
        )


def _build_adjacency_tables(bibliography: Bibliography) -> dict[Table, DataFrame]:
    tables = {}
    for label in LINK_TABLES:
        tables |= build_adjacency_rows(label, bibliography.link_rows(label))
    return tables


def open_bibliography(spark: SparkSession, location: str) -> Bibliography:
    """Read the graph stored at a location, falling back to the raw tables there."""
    graph_store = GraphStore(spark, location)
    return (
        graph_store.bibliography()
        if graph_store.exists()
        else Bibliography.read(spark, location)
    )


def open_index(spark: SparkSession, location: str) -> SiteIndex | None:
    """Return the index of the graph stored at a location, or ``None`` if either is missing."""
    graph_store = GraphStore(spark, location)
    return graph_store.index() if graph_store.store.notes().get("tiers") else None
