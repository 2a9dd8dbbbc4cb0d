"""Jobs on the directed graph of research organisations, an edge list with no vertex table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from scholarweave.operators import link_list
from scholarweave.operators.link_list import Digraph
from scholarweave.operators.pagerank import ITERATIONS, pagerank
from scholarweave.operators.strong_components import (
    find_strong_component_of,
    find_strong_components,
)
from scholarweave.queries import defaults
from scholarweave.sources.tables import read_table


def _read_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return link_list.drop_incomplete_links(read_table(spark, data_dir, "graph_links"))


def edge_scan_undirected(
    spark: SparkSession, data_dir: str, *, link_type: str = defaults.LINK_TYPE
) -> DataFrame:
    """Return every edge of the given type in both directions."""
    edges = _read_edges(spark, data_dir).filter(col("type") == link_type)
    return link_list.add_reverse_edges(edges.drop("type"))


def vertices_from_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the organisation vertices from the edge endpoints."""
    return link_list.get_nodes(_read_edges(spark, data_dir)).withColumnRenamed(
        "id", "name"
    )


def vertex_total_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each organisation's total degree and a display radius based on it."""
    return link_list.compute_node_sizes(_read_edges(spark, data_dir)).withColumnRenamed(
        "id", "name"
    )


def pagerank_directed(
    spark: SparkSession, data_dir: str, *, iterations: int = ITERATIONS
) -> DataFrame:
    """Compute each organisation's PageRank on the directed graph."""
    graph = Digraph.of(_read_edges(spark, data_dir))
    ranks = pagerank(graph, link_list.get_nodes(graph.edges), iterations)
    return ranks.withColumnRenamed("id", "name")


def scc_directed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the organisations into strongly connected components."""
    return find_strong_components(
        Digraph.of(_read_edges(spark, data_dir))
    ).withColumnRenamed("id", "name")


def induced_subgraph(
    spark: SparkSession, data_dir: str, *, name: str = defaults.ORGANISATION
) -> DataFrame:
    """Return the subgraph induced by an organisation's strongly connected component."""
    graph = Digraph.of(_read_edges(spark, data_dir))
    members = find_strong_component_of(graph, name)
    return link_list.get_induced_edges(graph.edges, members).withColumnRenamed(
        "weight", "n_edges"
    )
