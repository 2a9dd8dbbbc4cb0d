"""Jobs that build, store, validate and export the property graph."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from scholarweave.operators.bibliography import ARTICLE, AUTHOR, FIELD, Bibliography
from scholarweave.operators.integrity import build_integrity_report
from scholarweave.operators.property_graph import (
    FULL_GRAPH_NAME,
    PropertyGraph,
    get_projection_contents,
    summarize_graph,
)
from scholarweave.operators.reports import link_counts
from scholarweave.operators.search import find_first_by_name
from scholarweave.plans.workspace import new_scratch_path
from scholarweave.queries import defaults
from scholarweave.sources import drawing, graph_dump
from scholarweave.sources.graph_store import GraphStore


def graph_build(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Build and store the graph with all six relationship types, and return the stored edges."""
    store = GraphStore(spark, location or new_scratch_path(spark, "graph"))
    store.load(Bibliography.read(spark, data_dir))
    return store.graph().edges


def graph_load_if_absent(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Load the graph unless one is already stored, and return the stored vertex and edge counts.

    A second load with only the field label simulates a restart, and is skipped like any later load.
    """
    store = GraphStore(spark, location or new_scratch_path(spark, "graph"))
    bibliography = Bibliography.read(spark, data_dir)
    store.load_if_absent(bibliography)
    store.load_if_absent(bibliography, labels=[FIELD])
    return store.graph().census()


def graph_dump_restore(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Dump the graph to text files, restore a store from them, and count each vertex's links."""
    location = location or new_scratch_path(spark, "transfer")
    graph_dump.dump_graph(Bibliography.read(spark, data_dir), f"{location}/dump")
    store = GraphStore(spark, f"{location}/graph")
    graph_dump.restore_graph(f"{location}/dump", store)
    return link_counts(store.bibliography())


def graph_summary(
    spark: SparkSession, data_dir: str, *, name: str = FULL_GRAPH_NAME
) -> DataFrame:
    """Return the node and relationship counts of the full graph used for recommendations."""
    return summarize_graph(Bibliography.read(spark, data_dir), name)


def graph_projection(
    spark: SparkSession,
    data_dir: str,
    *,
    labels: Sequence[str] = (AUTHOR, ARTICLE),
    types: Sequence[str] = ("WRITE", "contain", "coauthor"),
    location: str | None = None,
) -> DataFrame:
    """Store the subgraph with the given vertex labels and edge types, and return its edges."""
    store = GraphStore(spark, location or new_scratch_path(spark, "projection"))
    store.write(PropertyGraph.of(Bibliography.read(spark, data_dir), labels, types))
    return store.graph().edges


def vertex_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    labels: Sequence[str] = (AUTHOR, FIELD),
    location: str | None = None,
) -> DataFrame:
    """Read stored vertices with the given labels. A new store is first loaded with all vertices."""
    store = GraphStore(spark, location or new_scratch_path(spark, "vertices"))
    if not store.exists():
        store.write(PropertyGraph.of(Bibliography.read(spark, data_dir), types=()))
    store.require(get_projection_contents(labels, types=()))
    return store.graph().project(labels, types=()).vertices


def graph_integrity_report(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Count dangling or duplicate links and unnamed or isolated vertices, and save those rows."""
    bibliography = Bibliography.read(spark, data_dir)
    return build_integrity_report(
        bibliography, location or new_scratch_path(spark, "repair")
    )


def coauthor_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-author edges in both directions, weighted by the number of shared articles."""
    return Bibliography.read(spark, data_dir).network(AUTHOR).edges()


def sameauthor_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return article edges in both directions, weighted by the number of shared authors."""
    return Bibliography.read(spark, data_dir).network(ARTICLE).edges()


def author_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's weighted degree in the co-author network."""
    return Bibliography.read(spark, data_dir).network(AUTHOR).degrees()


def article_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's degree, with edges weighted by the number of shared authors."""
    return Bibliography.read(spark, data_dir).network(ARTICLE).degrees()


def author_network_export(
    spark: SparkSession,
    data_dir: str,
    *,
    name: str = defaults.AUTHOR_NAME,
    steps: int = drawing.DEFAULT_HOPS,
    location: str | None = None,
) -> DataFrame:
    """Export an author's co-author ego network as node and link files for visualization."""
    bibliography = Bibliography.read(spark, data_dir)
    author = find_first_by_name(bibliography.authors, name)
    output_dir = location or new_scratch_path(spark, "drawing")
    return drawing.export_ego_network(bibliography, author, output_dir, steps)
