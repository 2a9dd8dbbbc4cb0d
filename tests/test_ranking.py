"""Tests for node degrees, PageRank and PageRank-based reports."""

from __future__ import annotations

import pytest

from scholarweave.operators import centrality, link_list
from scholarweave.operators.bibliography import ARTICLE, AUTHOR
from scholarweave.operators.pagerank import (
    converged_pagerank,
    pagerank,
    personalized_pagerank,
)
from scholarweave.operators.search import find_first_by_name
from tests.comparing import column_by_position, sorted_rows

DIRECTED_EDGES = [
    (1, 2),
    (1, 2),
    (1, 3),
    (2, 3),
    (3, 1),
    (3, 4),
    (4, 5),
    (5, 4),
    (5, 6),
    (7, 1),
]


def _column_by_id(df, column):
    return [value for _, value in sorted_rows(df, "id", column)]


def test_degrees_count_parallel_edges(spark, small):
    assert sorted_rows(small.coauthors.degrees()) == [
        (1, 3),
        (2, 3),
        (3, 3),
        (4, 1),
        (5, 1),
        (6, 1),
    ]
    sizes = link_list.compute_node_sizes(
        spark.createDataFrame(DIRECTED_EDGES, "src long, dst long")
    )
    assert _column_by_id(sizes, "degree") == [5, 3, 4, 3, 3, 1, 1]


def test_directed_pagerank_handles_source_sink_and_parallel_edge(spark):
    graph = link_list.Digraph.of(
        spark.createDataFrame(DIRECTED_EDGES, "src long, dst long")
    )
    ranks = _column_by_id(pagerank(graph, link_list.get_nodes(graph.edges)), "pagerank")
    assert ranks == [
        0.979774,
        0.806139,
        1.213624,
        1.408905,
        1.462859,
        0.883236,
        0.245463,
    ]


def test_global_ranks_include_isolated_authors(small):
    ranks = _column_by_id(centrality.compute_global_ranks(small, AUTHOR), "pagerank")
    assert ranks == [
        1.456323,
        1.456323,
        1.527456,
        0.639263,
        1.269841,
        1.269841,
        0.190476,
        0.190476,
    ]


def test_top_ranked_in_component_breaks_ties_by_id(small):
    top_ranked = centrality.top_ranked_in_component(small, AUTHOR, "Ann Lee", count=99)
    assert column_by_position(top_ranked) == [3, 1, 2, 4]
    assert column_by_position(top_ranked, "pagerank") == [
        1.217058,
        1.143409,
        1.143409,
        0.496123,
    ]


def test_top_ranked_in_component_handles_isolated_node_and_unknown_name(small):
    isolated = centrality.top_ranked_in_component(small, ARTICLE, "Orphan Note")
    assert sorted_rows(isolated) == [(1, 106, "Orphan Note", 1.0)]
    assert (
        sorted_rows(centrality.top_ranked_in_component(small, AUTHOR, "No \"body's"))
        == []
    )


def test_personalized_pagerank_of_isolated_source_equals_reset_probability(small):
    ranks = personalized_pagerank(
        small.coauthors, find_first_by_name(small.authors, "Gil Solo"), 2
    )
    assert sorted_rows(ranks) == [(7, 0.15)]


def test_converged_pagerank_rejects_zero_tolerance(small):
    with pytest.raises(ValueError, match="tolerance"):
        converged_pagerank(small.coauthors, small.authors, tolerance=0)
